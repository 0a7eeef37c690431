"""Declared schemas of the raw (bronze) and cleaned (silver) retail tables.

Raw ids are 64-bit; numbers and dates of the seven cleaned entities arrive as
loosely typed text, while the customer, product and store dimensions are typed.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, DT, TS = StringType(), LongType(), IntegerType(), DoubleType(), DateType(), TimestampType()

BRONZE_SCHEMAS = {
    "bronze_orders": _schema(
        ("order_id", L), ("customer_id", L), ("store_id", L), ("order_date", S),
        ("sales_channel", S), ("payment_method", S), ("order_status", S),
        ("total_amount", S), ("ingested_at", TS)),
    "bronze_order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", S),
        ("item_amount", S)),
    "bronze_customers": _schema(
        ("customer_id", L), ("customer_name", S), ("email", S), ("phone", S), ("city", S),
        ("state", S), ("registration_date", DT), ("loyalty_level", S), ("last_updated", DT)),
    "bronze_stores": _schema(
        ("store_id", L), ("store_name", S), ("city", S), ("state", S), ("region", S)),
    "bronze_products": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("subcategory", S),
        ("brand", S), ("sku", S), ("unit_cost", D), ("unit_price", D),
        ("product_rating", D), ("last_updated", DT)),
    "bronze_inventory": _schema(
        ("inventory_id", L), ("product_id", L), ("store_id", L), ("stock_quantity", S),
        ("reorder_level", S), ("safety_stock", S), ("last_updated", S)),
    "bronze_suppliers": _schema(
        ("supplier_id", L), ("supplier_name", S), ("contact_person", S), ("phone", S),
        ("email", S), ("city", S), ("country", S), ("supplier_rating", S), ("last_updated", S)),
    "bronze_product_suppliers": _schema(("product_id", L), ("supplier_id", L)),
    "bronze_purchase_orders": _schema(
        ("purchase_order_id", L), ("supplier_id", L), ("purchase_order_date", S),
        ("expected_delivery_date", S), ("status", S)),
    "bronze_purchase_order_items": _schema(
        ("purchase_order_item_id", L), ("purchase_order_id", L), ("product_id", L),
        ("quantity", S), ("unit_cost", S)),
}

SILVER_SCHEMAS = {
    "silver_orders": _schema(
        ("order_id", L), ("customer_id", L), ("store_id", L), ("order_date", DT),
        ("sales_channel", S), ("payment_method", S), ("order_status", S),
        ("total_amount", D), ("ingested_at", TS)),
    "silver_order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
        ("item_amount", D)),
    "silver_inventory": _schema(
        ("inventory_id", L), ("product_id", L), ("store_id", L), ("stock_quantity", I),
        ("reorder_level", I), ("safety_stock", I), ("last_updated", DT)),
    "silver_suppliers": _schema(
        ("supplier_id", L), ("supplier_name", S), ("contact_person", S), ("phone", S),
        ("email", S), ("city", S), ("country", S), ("supplier_rating", D), ("last_updated", DT)),
    "silver_product_suppliers": _schema(("product_id", L), ("supplier_id", L)),
    "silver_purchase_orders": _schema(
        ("purchase_order_id", L), ("supplier_id", L), ("purchase_order_date", DT),
        ("expected_delivery_date", DT), ("status", S)),
    "silver_purchase_order_items": _schema(
        ("purchase_order_item_id", L), ("purchase_order_id", L), ("product_id", L),
        ("quantity", I), ("unit_cost", D)),
}

"""Supplier and procurement KPIs. Purchase orders of every status count.

Lines are aggregated per purchase order before joining orders, and orders per
supplier before joining the supplier rows; a hot supplier is absorbed by partial
aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import exact, ratio_half_up, round_half_up
from tillsight.functions.sqltext import r2_sql, ratio_sql
from tillsight.operators.silver import (SILVER_PRODUCT_SUPPLIERS_SQL, SILVER_PURCHASE_ORDER_ITEMS_SQL,
                                        SILVER_PURCHASE_ORDERS_SQL, SILVER_SUPPLIERS_SQL)


def _line_spend():
    return exact("unit_cost") * F.col("quantity")


def procurement_metrics(purchase_orders: DataFrame, po_items: DataFrame) -> DataFrame:
    """One row: total_purchase_orders, procurement_volume (units) and
    procurement_spend (quantity x unit_cost). No join: orphan lines count."""
    orders = purchase_orders.agg(F.count(F.lit(1)).alias("total_purchase_orders"))
    lines = po_items.agg(F.sum(F.col("quantity").cast("long")).alias("procurement_volume"),
                         F.sum(_line_spend()).alias("_spend"))
    return orders.crossJoin(lines).select("total_purchase_orders", "procurement_volume",
                                          round_half_up("_spend").alias("procurement_spend"))


def supplier_performance(purchase_orders: DataFrame, suppliers: DataFrame, po_items: DataFrame) -> DataFrame:
    """Per supplier: purchase orders with lines, units and spend."""
    per_po = po_items.groupBy("purchase_order_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("_qty"), F.sum(_line_spend()).alias("_spend"))
    per_supplier = (per_po.join(purchase_orders.select("purchase_order_id", "supplier_id"), "purchase_order_id")
                    .groupBy("supplier_id").agg(
                        F.count_distinct("purchase_order_id").alias("total_purchase_orders"),
                        F.sum("_qty").alias("purchase_volume"), F.sum("_spend").alias("_spend")))
    keys = ["supplier_id", "supplier_name", "city", "country", "supplier_rating"]
    dims = suppliers.select(*keys).dropDuplicates()
    return per_supplier.join(dims, "supplier_id").select(
        *keys, "total_purchase_orders", "purchase_volume", round_half_up("_spend").alias("supplier_spend"))


def supplier_summary(suppliers: DataFrame) -> DataFrame:
    """One row: total_suppliers and avg_supplier_rating (half-up to 2 places)."""
    agg = suppliers.agg(F.count(F.lit(1)).alias("total_suppliers"),
                        F.sum(exact("supplier_rating")).alias("_sum"))
    return agg.select("total_suppliers", ratio_half_up("_sum", "total_suppliers").alias("avg_supplier_rating"))


def supplier_dependency(links: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per clean supplier: products_supplied = distinct linked products."""
    per = links.groupBy("supplier_id").agg(F.count_distinct("product_id").alias("products_supplied"))
    keys = ["supplier_id", "supplier_name", "supplier_rating", "city", "country"]
    dims = suppliers.select(*keys).dropDuplicates()
    return per.join(dims, "supplier_id").select(*keys, "products_supplied")


def supplier_single_source_products(links: DataFrame) -> DataFrame:
    """Products linked to exactly one distinct supplier."""
    return (links.groupBy("product_id").agg(F.count_distinct("supplier_id").alias("supplier_count"))
            .where(F.col("supplier_count") == 1))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

_SPEND = "sum(CAST(unit_cost AS DECIMAL(38,6)) * quantity)"

PROCUREMENT_METRICS_SQL = f"""WITH po AS ({SILVER_PURCHASE_ORDERS_SQL}), poi AS ({SILVER_PURCHASE_ORDER_ITEMS_SQL})
SELECT (SELECT count(*) FROM po) AS total_purchase_orders,
       (SELECT CAST(sum(quantity) AS BIGINT) FROM poi) AS procurement_volume,
       (SELECT {r2_sql(_SPEND)} FROM poi) AS procurement_spend"""

SUPPLIER_PERFORMANCE_SQL = f"""WITH po AS ({SILVER_PURCHASE_ORDERS_SQL}), poi AS ({SILVER_PURCHASE_ORDER_ITEMS_SQL}),
sup AS ({SILVER_SUPPLIERS_SQL})
SELECT s.supplier_id, s.supplier_name, s.city, s.country, s.supplier_rating,
       count(DISTINCT po.purchase_order_id) AS total_purchase_orders,
       CAST(sum(poi.quantity) AS BIGINT) AS purchase_volume, {r2_sql(_SPEND)} AS supplier_spend
FROM poi JOIN po ON poi.purchase_order_id = po.purchase_order_id
JOIN (SELECT DISTINCT supplier_id, supplier_name, city, country, supplier_rating FROM sup) s
  ON po.supplier_id = s.supplier_id
GROUP BY 1, 2, 3, 4, 5"""

SUPPLIER_SUMMARY_SQL = f"""WITH sup AS ({SILVER_SUPPLIERS_SQL})
SELECT count(*) AS total_suppliers,
       {ratio_sql('sum(CAST(supplier_rating AS DECIMAL(38,6)))', 'count(*)')} AS avg_supplier_rating
FROM sup"""

SUPPLIER_DEPENDENCY_SQL = f"""WITH l AS ({SILVER_PRODUCT_SUPPLIERS_SQL}), sup AS ({SILVER_SUPPLIERS_SQL})
SELECT s.supplier_id, s.supplier_name, s.supplier_rating, s.city, s.country,
       count(DISTINCT l.product_id) AS products_supplied
FROM l JOIN (SELECT DISTINCT supplier_id, supplier_name, supplier_rating, city, country FROM sup) s
  ON l.supplier_id = s.supplier_id
GROUP BY 1, 2, 3, 4, 5"""

SUPPLIER_SINGLE_SOURCE_PRODUCTS_SQL = f"""WITH l AS ({SILVER_PRODUCT_SUPPLIERS_SQL})
SELECT product_id, count(DISTINCT supplier_id) AS supplier_count FROM l
GROUP BY product_id HAVING count(DISTINCT supplier_id) = 1"""

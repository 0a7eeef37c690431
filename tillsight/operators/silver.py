"""Silver tables: raw rows de-duplicated, normalised, typed and rule-filtered.

Every builder runs the same steps: drop rows equal in every raw column (before
any normalising, so rows differing only in case both survive), normalise text,
parse typed columns, drop rows missing a required column, keep rows meeting the
entity's rules, and apply the entity's repairs.

The steps after de-duplication are deterministic functions of a row, so
Catalyst pushes the filters below the de-duplicating shuffle and only rows
that survive the rules are shuffled.
"""

from __future__ import annotations

import datetime as _dt

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.keys import key_hash
from tillsight.functions.parse import decimal_text, integer_text, iso_date_text
from tillsight.functions.sqltext import date_sql, double_sql, int_sql, key_hash_sql, title_sql
from tillsight.params import DEFAULT_AS_OF
from tillsight.functions.text import lower_trim, phone_last10, title_trim, trim_spaces, upper_trim
from tillsight.operators.repeats import distinct_rows, equal_rows_together

# Allowed values after normalising.
SALES_CHANNELS = ("Ecommerce", "In-store")
PAYMENT_METHODS = ("Cash", "Credit Card", "Debit Card", "Upi")
ORDER_STATUSES = ("Completed", "Pending", "Cancelled")


def as_date(value) -> Column:
    """A date parameter (date, ISO text or Column) as a date Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


RECEIVED = "received"  # optional input column: the raw row, carried through cleaning so that it can be judged


def _carried(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == RECEIVED]


def _once(raw: DataFrame) -> DataFrame:
    """Raw rows without exact repeats. Rows that carry ``received`` are distinct already, see :func:`judged_rows`."""
    return raw if _carried(raw) else distinct_rows(raw)


def _accepted(typed: DataFrame, required: list[str], rule: Column, parsed: list[str] | None = None) -> DataFrame:
    """The rows without NULL in a ``required`` column (empty strings pass) that meet the ``rule``.

    ``parsed`` names further required columns whose NULLs the rule refuses by itself. Rows that carry
    ``received`` all stay instead, with the ``reason`` why cleaning refuses them, or NULL."""
    if not _carried(typed):
        return typed.dropna(how="any", subset=required).where(rule)
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in [*required, *(parsed or [])]])
    return typed.withColumn("reason", F.when(incomplete, "incomplete").when(~rule, "breaks a rule"))


ORDER_COLUMNS = ["order_id", "customer_id", "store_id", "order_date", "sales_channel", "payment_method",
                 "order_status", "total_amount", "ingested_at"]


def clean_orders(raw_orders: DataFrame, as_of, carry: list[str] | None = None) -> DataFrame:
    """Normalise, type, filter and repair raw order rows (no de-duplication).

    ``carry`` names extra input columns passed through unchanged, such as the
    raw columns a streaming job keeps to recognise repeats."""
    carry = carry or []
    typed = raw_orders.select(
        "order_id", "customer_id", "store_id",
        iso_date_text("order_date").alias("order_date"),
        title_trim("sales_channel").alias("sales_channel"),
        title_trim("payment_method").alias("payment_method"),
        title_trim("order_status").alias("order_status"),
        decimal_text("total_amount").alias("total_amount"),
        "ingested_at", *carry,
    )
    # The rules reject NULL in every derived column, so only the ids need an
    # explicit check; the expensive parsers then run once in the filter.
    kept = _accepted(
        typed, ["order_id", "customer_id", "store_id"],
        (F.col("total_amount") > 0)
        & (F.col("order_date") <= as_date(as_of))
        & F.col("sales_channel").isin(*SALES_CHANNELS)
        & F.col("payment_method").isin(*PAYMENT_METHODS)
        & F.col("order_status").isin(*ORDER_STATUSES),
        parsed=["order_date", "sales_channel", "payment_method", "order_status", "total_amount"])
    return kept.withColumn("order_status", repaired_instore_status())


def silver_orders(bronze_orders: DataFrame, as_of) -> DataFrame:
    """Clean raw orders.

    Drops exact repeats, then keeps total_amount > 0, order_date <= as_of, a known
    channel, payment method and status; last, an In-store order that is Pending
    or Cancelled becomes Completed. Re-sent versions of an order stay as separate
    rows."""
    return clean_orders(_once(bronze_orders), as_of, _carried(bronze_orders))


def repaired_instore_status() -> Column:
    """An In-store order cannot be pending or cancelled: it was paid at the till."""
    return (F.when((F.col("sales_channel") == "In-store")
                   & F.col("order_status").isin("Pending", "Cancelled"), F.lit("Completed"))
            .otherwise(F.col("order_status")))


def silver_order_items(bronze_items: DataFrame) -> DataFrame:
    """Clean raw order lines: keep quantity > 0 and item_amount > 0.

    item_amount is the line total. Orphan lines and lines of cancelled orders stay."""
    typed = _once(bronze_items).select(
        "order_item_id", "order_id", "product_id",
        integer_text("quantity").alias("quantity"),
        decimal_text("item_amount").alias("item_amount"), *_carried(bronze_items))
    return _accepted(typed, ["order_item_id", "order_id", "product_id"],
                     (F.col("quantity") > 0) & (F.col("item_amount") > 0), parsed=["quantity", "item_amount"])


def silver_inventory(bronze_inventory: DataFrame, as_of, keep_understocked: bool = False) -> DataFrame:
    """Clean raw stock records: 0 <= safety_stock <= reorder_level <= stock_quantity,
    last_updated <= as_of. With ``keep_understocked`` records below their reorder
    level are kept too, so real shortages can be reported; stock below zero never is."""
    typed = _once(bronze_inventory).select(
        "inventory_id", "product_id", "store_id",
        integer_text("stock_quantity").alias("stock_quantity"),
        integer_text("reorder_level").alias("reorder_level"),
        integer_text("safety_stock").alias("safety_stock"),
        iso_date_text("last_updated").alias("last_updated"), *_carried(bronze_inventory))
    rule = ((F.col("safety_stock") >= 0) & (F.col("stock_quantity") >= 0)
            & (F.col("safety_stock") <= F.col("reorder_level"))
            & (F.col("last_updated") <= as_date(as_of)))
    if not keep_understocked:
        rule = rule & (F.col("reorder_level") <= F.col("stock_quantity"))
    return _accepted(typed, typed.columns, rule)


def silver_suppliers(bronze_suppliers: DataFrame, as_of, country: str = "USA") -> DataFrame:
    """Clean raw suppliers: normalised text, 10-digit phones, rating in [0, 5],
    last_updated <= as_of, and the given country only."""
    typed = _once(bronze_suppliers).select(
        "supplier_id",
        trim_spaces("supplier_name").alias("supplier_name"),
        title_trim("contact_person").alias("contact_person"),
        phone_last10("phone").alias("phone"),
        lower_trim("email").alias("email"),
        title_trim("city").alias("city"),
        upper_trim("country").alias("country"),
        decimal_text("supplier_rating").alias("supplier_rating"),
        iso_date_text("last_updated").alias("last_updated"), *_carried(bronze_suppliers))
    return _accepted(
        typed, typed.columns,
        F.col("supplier_rating").between(0, 5)
        & (F.col("last_updated") <= as_date(as_of))
        & (F.col("country") == country)
        & (F.length("phone") == 10))


def silver_product_suppliers(bronze_links: DataFrame) -> DataFrame:
    """Distinct product-supplier pairs of positive ids."""
    links = _once(bronze_links.select("product_id", "supplier_id", *_carried(bronze_links)))
    return _accepted(links, ["product_id", "supplier_id"], (F.col("product_id") > 0) & (F.col("supplier_id") > 0))


def reschedule_days(purchase_order_id, seed: int) -> Column:
    """Days (7..24) an overdue Created order is pushed past as_of, drawn from its id."""
    return (F.lit(7) + F.pmod(key_hash(purchase_order_id, seed), F.lit(18))).cast("int")


def silver_purchase_orders(bronze_pos: DataFrame, as_of, seed: int = 42) -> DataFrame:
    """Clean raw purchase orders.

    Before filtering: an overdue Created order is rescheduled to as_of + 7..24
    days, and a Delivered order expected after as_of is demoted to Approved. Then
    keeps positive ids, order date <= as_of and expected date >= order date."""
    as_of_col = as_date(as_of)
    typed = _once(bronze_pos).select(
        "purchase_order_id", "supplier_id",
        iso_date_text("purchase_order_date").alias("purchase_order_date"),
        iso_date_text("expected_delivery_date").alias("expected_delivery_date"),
        title_trim("status").alias("status"), *_carried(bronze_pos))
    overdue = (F.col("status") == "Created") & (F.col("expected_delivery_date") < as_of_col)
    early = (F.col("status") == "Delivered") & (F.col("expected_delivery_date") > as_of_col)
    repaired = typed.select(
        "purchase_order_id", "supplier_id", "purchase_order_date",
        F.when(overdue, F.date_add(as_of_col, reschedule_days("purchase_order_id", seed)))
         .otherwise(F.col("expected_delivery_date")).alias("expected_delivery_date"),
        F.when(early, F.lit("Approved")).otherwise(F.col("status")).alias("status"), *_carried(bronze_pos))
    return _accepted(
        repaired, repaired.columns,
        (F.col("purchase_order_id") > 0) & (F.col("supplier_id") > 0)
        & (F.col("purchase_order_date") <= as_of_col)
        & (F.col("expected_delivery_date") >= F.col("purchase_order_date")))


def silver_purchase_order_items(bronze_po_items: DataFrame) -> DataFrame:
    """Clean raw purchase order lines: unit_cost rounded half-up to cents on its
    written decimal value, then quantity > 0 and rounded unit_cost > 0 (so 0.004
    is dropped and 0.005 kept as 0.01)."""
    typed = _once(bronze_po_items).select(
        "purchase_order_item_id", "purchase_order_id", "product_id",
        integer_text("quantity").alias("quantity"),
        F.round(decimal_text("unit_cost", "decimal(38,18)"), 2).cast("double").alias("unit_cost"), *_carried(bronze_po_items))
    return _accepted(typed, ["purchase_order_item_id", "purchase_order_id", "product_id"],
                     (F.col("quantity") > 0) & (F.col("unit_cost") > 0), parsed=["quantity", "unit_cost"])


def judged_rows(bronze: DataFrame, clean) -> DataFrame:
    """Each distinct raw row as ``received``, its number of ``copies``, and the ``reason`` why ``clean`` refuses it, if it does."""
    counted = equal_rows_together(bronze).groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))
    carrying = counted.select(*bronze.columns, F.struct(*counted.columns).alias(RECEIVED))
    return clean(carrying).select(F.struct(*(F.col(f"{RECEIVED}.{c}").alias(c) for c in bronze.columns)).alias(RECEIVED),
                                  f"{RECEIVED}.copies", "reason")


def row_accounting(judged: DataFrame, table_name: str) -> DataFrame:
    """One row: how many raw rows are repeats, incomplete, against a rule, or kept. They add up to raw_rows."""
    return judged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
        F.count_if(F.col("reason") == "incomplete").alias("incomplete_rows"),
        F.count_if(F.col("reason") == "breaks a rule").alias("rule_breaking_rows"),
        F.count_if(F.col("reason").isNull()).alias("silver_rows")).select(F.lit(table_name).alias("table_name"), "*")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, for the silver tables, over the raw tables as views.
# They use the default as_of date and seed of the jobs.

SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, store_id, order_date, sales_channel, payment_method,
       CASE WHEN sales_channel = 'In-store' AND order_status IN ('Pending', 'Cancelled')
            THEN 'Completed' ELSE order_status END AS order_status,
       total_amount, ingested_at
FROM (
  SELECT order_id, customer_id, store_id, {date_sql('order_date')} AS order_date,
         {title_sql('sales_channel')} AS sales_channel, {title_sql('payment_method')} AS payment_method,
         {title_sql('order_status')} AS order_status, {double_sql('total_amount')} AS total_amount, ingested_at
  FROM (SELECT DISTINCT * FROM bronze_orders)
)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL
  AND order_date IS NOT NULL AND sales_channel IS NOT NULL AND payment_method IS NOT NULL
  AND order_status IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount > 0 AND order_date <= DATE '{DEFAULT_AS_OF}'
  AND sales_channel IN ('Ecommerce', 'In-store')
  AND payment_method IN ('Cash', 'Credit Card', 'Debit Card', 'Upi')
  AND order_status IN ('Completed', 'Pending', 'Cancelled')
"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT * FROM (
  SELECT order_item_id, order_id, product_id, {int_sql('quantity')} AS quantity,
         {double_sql('item_amount')} AS item_amount
  FROM (SELECT DISTINCT * FROM bronze_order_items))
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND item_amount IS NOT NULL AND quantity > 0 AND item_amount > 0
"""

SILVER_INVENTORY_SQL = f"""
SELECT * FROM (
  SELECT inventory_id, product_id, store_id, {int_sql('stock_quantity')} AS stock_quantity,
         {int_sql('reorder_level')} AS reorder_level, {int_sql('safety_stock')} AS safety_stock,
         {date_sql('last_updated')} AS last_updated
  FROM (SELECT DISTINCT * FROM bronze_inventory))
WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
  AND stock_quantity IS NOT NULL AND reorder_level IS NOT NULL AND safety_stock IS NOT NULL
  AND last_updated IS NOT NULL AND 0 <= safety_stock AND safety_stock <= reorder_level
  AND reorder_level <= stock_quantity AND last_updated <= DATE '{DEFAULT_AS_OF}'
"""

SILVER_SUPPLIERS_SQL = f"""
SELECT * FROM (
  SELECT supplier_id, trim(supplier_name, ' ') AS supplier_name,
         {title_sql('contact_person')} AS contact_person,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
              THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS phone,
         trim(lower(email), ' ') AS email, {title_sql('city')} AS city,
         trim(upper(country), ' ') AS country, {double_sql('supplier_rating')} AS supplier_rating,
         {date_sql('last_updated')} AS last_updated
  FROM (SELECT DISTINCT * FROM bronze_suppliers))
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL AND contact_person IS NOT NULL
  AND phone IS NOT NULL AND email IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
  AND supplier_rating IS NOT NULL AND last_updated IS NOT NULL
  AND supplier_rating BETWEEN 0 AND 5 AND last_updated <= DATE '{DEFAULT_AS_OF}'
  AND country = 'USA' AND length(phone) = 10
"""

SILVER_PRODUCT_SUPPLIERS_SQL = """
SELECT DISTINCT product_id, supplier_id FROM bronze_product_suppliers
WHERE product_id > 0 AND supplier_id > 0
"""

SILVER_PURCHASE_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT purchase_order_id, supplier_id, purchase_order_date,
         CASE WHEN status = 'Created' AND expected_delivery_date < DATE '{DEFAULT_AS_OF}'
              THEN CAST(DATE '{DEFAULT_AS_OF}' + CAST(7 + {key_hash_sql('purchase_order_id', 42)} % 18 AS INTEGER) AS DATE)
              ELSE expected_delivery_date END AS expected_delivery_date,
         CASE WHEN status = 'Delivered' AND expected_delivery_date > DATE '{DEFAULT_AS_OF}'
              THEN 'Approved' ELSE status END AS status
  FROM (
    SELECT purchase_order_id, supplier_id, {date_sql('purchase_order_date')} AS purchase_order_date,
           {date_sql('expected_delivery_date')} AS expected_delivery_date, {title_sql('status')} AS status
    FROM (SELECT DISTINCT * FROM bronze_purchase_orders)))
WHERE purchase_order_id IS NOT NULL AND supplier_id IS NOT NULL AND purchase_order_date IS NOT NULL
  AND expected_delivery_date IS NOT NULL AND status IS NOT NULL
  AND purchase_order_id > 0 AND supplier_id > 0 AND purchase_order_date <= DATE '{DEFAULT_AS_OF}'
  AND expected_delivery_date >= purchase_order_date
"""

SILVER_PURCHASE_ORDER_ITEMS_SQL = f"""
SELECT * FROM (
  SELECT purchase_order_item_id, purchase_order_id, product_id, {int_sql('quantity')} AS quantity,
         CAST(round(CASE WHEN regexp_full_match(unit_cost, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
                         THEN TRY_CAST(trim(unit_cost, ' ') AS DECIMAL(38,18)) END, 2) AS DOUBLE) AS unit_cost
  FROM (SELECT DISTINCT * FROM bronze_purchase_order_items))
WHERE purchase_order_item_id IS NOT NULL AND purchase_order_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND unit_cost IS NOT NULL AND quantity > 0 AND unit_cost > 0
"""

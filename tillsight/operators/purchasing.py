"""What to buy next, and what the sold goods had cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import exact, round_half_up
from tillsight.functions.sqltext import r2_sql
from tillsight.operators.sales import completed_orders
from tillsight.operators.silver import (SILVER_INVENTORY_SQL, SILVER_ORDER_ITEMS_SQL, SILVER_PRODUCT_SUPPLIERS_SQL,
                                        SILVER_PURCHASE_ORDER_ITEMS_SQL, SILVER_PURCHASE_ORDERS_SQL, SILVER_SUPPLIERS_SQL)
from tillsight.session import checkpointed
from tillsight.streaming.orders import ORDERS_UPSERT_LATEST_SQL

ON_THE_WAY = ("Created", "Approved")


def replenishment_plan(inventory: DataFrame, purchase_orders: DataFrame, po_items: DataFrame, product_suppliers: DataFrame,
                       suppliers: DataFrame) -> DataFrame:
    """Products whose stores lack more units than are on order, with the best rated supplier and the expected cost.

    A store lacks what it needs to reach its reorder level plus safety stock; ``inventory`` includes stock below
    the reorder level. The cost is that of the latest purchase, or NULL for a product never bought."""
    needed = F.col("reorder_level").cast("long") + F.col("safety_stock") - F.col("stock_quantity")
    short = inventory.groupBy("product_id").agg(F.sum(F.greatest(needed, F.lit(0))).alias("units_short"))
    lines = po_items.join(purchase_orders.select("purchase_order_id", "purchase_order_date", "status"), "purchase_order_id")
    bought = lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("status").isin(*ON_THE_WAY), F.col("quantity").cast("long"))).alias("on_order"),
        F.max_by("unit_cost", F.struct("purchase_order_date", "purchase_order_item_id")).alias("last_unit_cost"))
    best = (product_suppliers.join(suppliers.select("supplier_id", "supplier_rating"), "supplier_id")
            .groupBy("product_id").agg(F.max_by("supplier_id", F.struct("supplier_rating", -F.col("supplier_id"))).alias("supplier_id")))
    on_order = F.coalesce("on_order", F.lit(0))
    plan = short.join(bought, "product_id", "left").select(
        "product_id", "units_short", on_order.alias("units_on_order"), (F.col("units_short") - on_order).alias("units_to_order"),
        "last_unit_cost").where("units_to_order > 0")
    return plan.join(best, "product_id", "left").select(
        "product_id", "units_short", "units_on_order", "units_to_order", "supplier_id", "last_unit_cost",
        round_half_up(exact("last_unit_cost") * F.col("units_to_order")).alias("order_cost"))


def fifo_gross_margin(orders: DataFrame, items: DataFrame, purchase_orders: DataFrame, po_items: DataFrame) -> DataFrame:
    """Monthly gross profit per product, if the units bought first are sold first.

    Lining up a product's units in the order of their sale, each month sells one stretch of them; in the order of
    their purchase, each purchase line supplies one. A month costs what the lines supply that overlap its stretch.
    Units sold beyond all purchases are ``uncosted_units`` and leave the profit unknown (NULL). ``orders`` are
    current orders, one row per order."""
    sold = items.join(completed_orders(orders).select("order_id", "order_date"), "order_id")
    by_month = Window.partitionBy("product_id").orderBy("year", "month")
    months = checkpointed(
        sold.groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum(F.col("quantity").cast("long")).alias("units_sold"), F.sum(exact("item_amount")).alias("revenue"))
        .withColumn("sold_to", F.sum("units_sold").over(by_month)).withColumn("sold_from", F.col("sold_to") - F.col("units_sold")))
    costs = (_supplied(purchase_orders, po_items).join(months.select("product_id", "year", "month", "sold_from", "sold_to"), "product_id")
             .where("bought_from < sold_to and sold_from < bought_to")
             .withColumn("units", F.least("bought_to", "sold_to") - F.greatest("bought_from", "sold_from"))
             .groupBy("product_id", "year", "month")
             .agg(F.sum("units").alias("costed"), F.sum(exact("unit_cost") * F.col("units")).alias("cost")))
    revenue, cost = (F.round(F.coalesce(c, F.lit(0)), 2) for c in ("revenue", "cost"))
    uncosted = F.col("units_sold") - F.coalesce("costed", F.lit(0))
    return months.join(costs, ["product_id", "year", "month"], "left").select(
        "product_id", "year", "month", "units_sold", revenue.cast("double").alias("revenue"), uncosted.alias("uncosted_units"),
        cost.cast("double").alias("cost_of_sales"), F.when(uncosted == 0, (revenue - cost).cast("double")).alias("gross_profit"))


def _supplied(purchase_orders: DataFrame, po_items: DataFrame) -> DataFrame:
    """Delivered lines with the stretch of their product's units that they supply, from ``bought_from`` to ``bought_to``.

    Units are added up by day, then within each day, so that no task gets all lines of a hot product."""
    delivered = purchase_orders.where("status = 'Delivered'").select("purchase_order_id", F.col("purchase_order_date").alias("day"))
    lines = checkpointed(po_items.join(delivered, "purchase_order_id").select(
        "product_id", "day", "purchase_order_item_id", F.col("quantity").cast("long").alias("quantity"), "unit_cost"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("units")).select(
        "product_id", "day", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before"))
    that_day = Window.partitionBy("product_id", "day").orderBy("purchase_order_item_id").rowsBetween(Window.unboundedPreceding, 0)
    return (lines.withColumn("within", F.sum("quantity").over(that_day)).join(days, ["product_id", "day"])
            .select("product_id", "unit_cost", (F.col("before") + F.col("within") - F.col("quantity")).alias("bought_from"),
                    (F.col("before") + F.col("within")).alias("bought_to")))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

REPLENISHMENT_PLAN_SQL = f"""WITH stock AS (
  SELECT product_id, CAST(sum(greatest(reorder_level + safety_stock - stock_quantity, 0)) AS BIGINT) AS units_short
  FROM ({SILVER_INVENTORY_SQL.replace("AND reorder_level <= stock_quantity AND", "AND stock_quantity >= 0 AND")}) GROUP BY 1),
lines AS (SELECT i.*, o.status, o.purchase_order_date FROM ({SILVER_PURCHASE_ORDER_ITEMS_SQL}) i
          JOIN ({SILVER_PURCHASE_ORDERS_SQL}) o ON i.purchase_order_id = o.purchase_order_id),
way AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS n FROM lines WHERE status IN ('Created', 'Approved') GROUP BY 1),
latest AS (SELECT product_id, unit_cost FROM lines
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY purchase_order_date DESC, purchase_order_item_id DESC) = 1),
best AS (SELECT l.product_id, l.supplier_id FROM ({SILVER_PRODUCT_SUPPLIERS_SQL}) l JOIN ({SILVER_SUPPLIERS_SQL}) s ON l.supplier_id = s.supplier_id
         QUALIFY row_number() OVER (PARTITION BY l.product_id ORDER BY supplier_rating DESC, l.supplier_id) = 1)
SELECT stock.product_id, units_short, coalesce(way.n, 0) AS units_on_order, units_short - coalesce(way.n, 0) AS units_to_order,
       best.supplier_id, latest.unit_cost AS last_unit_cost,
       CAST(CAST(latest.unit_cost AS DECIMAL(18,2)) * (units_short - coalesce(way.n, 0)) AS DOUBLE) AS order_cost
FROM stock LEFT JOIN way ON stock.product_id = way.product_id LEFT JOIN latest ON stock.product_id = latest.product_id
LEFT JOIN best ON stock.product_id = best.product_id
WHERE units_short > coalesce(way.n, 0)"""

# One row per unit: the n-th unit sold is the n-th unit bought.
FIFO_GROSS_MARGIN_SQL = f"""WITH sales AS (
  SELECT i.product_id, o.order_date, i.order_item_id, i.quantity, i.item_amount FROM ({SILVER_ORDER_ITEMS_SQL}) i
  JOIN ({ORDERS_UPSERT_LATEST_SQL}) o ON i.order_id = o.order_id WHERE o.order_status = 'Completed'),
sold AS (SELECT product_id, order_date, row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_item_id) AS n
         FROM (SELECT *, unnest(range(quantity)) FROM sales)),
bought AS (SELECT product_id, unit_cost, row_number() OVER (PARTITION BY product_id ORDER BY purchase_order_date, purchase_order_item_id) AS n
           FROM (SELECT i.*, o.purchase_order_date, unnest(range(i.quantity)) FROM ({SILVER_PURCHASE_ORDER_ITEMS_SQL}) i
                 JOIN ({SILVER_PURCHASE_ORDERS_SQL}) o ON i.purchase_order_id = o.purchase_order_id WHERE o.status = 'Delivered')),
units AS (SELECT s.product_id, year(order_date) AS year, month(order_date) AS month, count(*) AS units_sold, count(*) - count(unit_cost) AS uncosted_units,
                 coalesce(sum(CAST(unit_cost AS DECIMAL(18,2))), 0) AS cost
          FROM sold s LEFT JOIN bought b ON s.product_id = b.product_id AND s.n = b.n GROUP BY 1, 2, 3),
amounts AS (SELECT product_id, year(order_date) AS year, month(order_date) AS month, round(sum(CAST(item_amount AS DECIMAL(38,6))), 2) AS revenue
            FROM sales GROUP BY 1, 2, 3)
SELECT product_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, units_sold, {r2_sql('revenue')} AS revenue, uncosted_units,
       {r2_sql('cost')} AS cost_of_sales, CASE WHEN uncosted_units = 0 THEN CAST(revenue - cost AS DOUBLE) END AS gross_profit
FROM units JOIN amounts USING (product_id, year, month)"""

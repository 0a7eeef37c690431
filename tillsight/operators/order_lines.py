"""Reports that set order lines against orders, stock and each other.

``orders`` are current orders, one row per order_id, so that re-sent versions of an
order never multiply its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import exact
from tillsight.operators.sales import completed_orders
from tillsight.operators.silver import SILVER_INVENTORY_SQL, SILVER_ORDER_ITEMS_SQL, as_date
from tillsight.params import DEFAULT_AS_OF
from tillsight.session import checkpointed
from tillsight.streaming.orders import ORDERS_UPSERT_LATEST_SQL

COVER_DAYS = 90


def order_line_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose amount isn't the sum of their lines, orders without lines, and lines without an order.

    Amounts are compared to the cent. An order or line that cleaning refused counts as missing."""
    lines = items.groupBy("order_id").agg(F.round(F.sum(exact("item_amount")), 2).alias("lines_amount"),
                                          F.count(F.lit(1)).alias("line_count"))
    amounts = orders.select("order_id", F.round(exact("total_amount"), 2).alias("order_amount"))
    difference = F.col("order_amount") - F.col("lines_amount")
    issue = (F.when(F.col("order_amount").isNull(), "No order").when(F.col("lines_amount").isNull(), "No lines")
             .when(difference != 0, "Amounts differ"))
    return amounts.join(lines, "order_id", "full").select(
        "order_id", F.col("order_amount").cast("double").alias("order_amount"),
        F.col("lines_amount").cast("double").alias("lines_amount"), F.coalesce("line_count", F.lit(0)).alias("line_count"),
        difference.cast("double").alias("difference"), issue.alias("issue")).where("issue is not null")


def inventory_stock_cover(inventory: DataFrame, orders: DataFrame, items: DataFrame, as_of, days: int = COVER_DAYS) -> DataFrame:
    """How many days each store's stock of a product lasts at the rate it sold over the last ``days`` days.

    ``inventory`` includes stock below its reorder level. ``days_of_cover`` is NULL if nothing was sold."""
    stock = inventory.groupBy("product_id", "store_id").agg(F.sum(F.col("stock_quantity").cast("long")).alias("current_stock"))
    recent = completed_orders(orders).where(
        (F.col("order_date") > F.date_sub(as_date(as_of), days)) & (F.col("order_date") <= as_date(as_of)))
    sold = (items.select("order_id", "product_id", "quantity").join(recent.select("order_id", "store_id"), "order_id")
            .groupBy("product_id", "store_id").agg(F.sum(F.col("quantity").cast("long")).alias("units_sold")))
    return stock.join(sold, ["product_id", "store_id"], "left").select(
        "product_id", "store_id", "current_stock", F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
        F.when(F.col("units_sold") > 0, F.col("current_stock") * days / F.col("units_sold")).alias("days_of_cover"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how often, and how much more often than by chance (``lift``).

    The pairs of a basket grow with the square of its products, so this suits orders of people, not bulk feeds."""
    baskets = checkpointed(items.select("order_id", "product_id").repartition("order_id").dropDuplicates())
    orders = baskets.select("order_id").distinct().count()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders
                         / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

_ITEMS = f"items AS ({SILVER_ORDER_ITEMS_SQL})"
_ORDERS = f"current_orders AS ({ORDERS_UPSERT_LATEST_SQL})"

ORDER_LINE_RECONCILIATION_SQL = f"""WITH {_ITEMS}, {_ORDERS},
l AS (SELECT order_id, round(sum(CAST(item_amount AS DECIMAL(38,6))), 2) AS amount, count(*) AS n FROM items GROUP BY order_id),
o AS (SELECT order_id, round(CAST(total_amount AS DECIMAL(38,6)), 2) AS amount FROM current_orders)
SELECT coalesce(o.order_id, l.order_id) AS order_id, CAST(o.amount AS DOUBLE) AS order_amount, CAST(l.amount AS DOUBLE) AS lines_amount,
       coalesce(l.n, 0) AS line_count, CAST(o.amount - l.amount AS DOUBLE) AS difference,
       CASE WHEN o.order_id IS NULL THEN 'No order' WHEN l.order_id IS NULL THEN 'No lines' ELSE 'Amounts differ' END AS issue
FROM o FULL JOIN l ON o.order_id = l.order_id WHERE o.amount IS DISTINCT FROM l.amount"""

INVENTORY_STOCK_COVER_SQL = f"""WITH {_ITEMS}, {_ORDERS},
stock AS (SELECT product_id, store_id, CAST(sum(stock_quantity) AS BIGINT) AS current_stock
          FROM ({SILVER_INVENTORY_SQL.replace("AND reorder_level <= stock_quantity AND", "AND stock_quantity >= 0 AND")}) GROUP BY 1, 2),
sold AS (SELECT i.product_id, o.store_id, CAST(sum(i.quantity) AS BIGINT) AS units_sold
         FROM items i JOIN current_orders o ON i.order_id = o.order_id
         WHERE o.order_status = 'Completed' AND o.order_date > DATE '{DEFAULT_AS_OF}' - {COVER_DAYS} GROUP BY 1, 2)
SELECT stock.product_id, stock.store_id, current_stock, coalesce(units_sold, 0) AS units_sold,
       CAST(current_stock * {COVER_DAYS} AS DOUBLE) / units_sold AS days_of_cover
FROM stock LEFT JOIN sold ON stock.product_id = sold.product_id AND stock.store_id = sold.store_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_ITEMS},
b AS (SELECT DISTINCT order_id, product_id FROM items),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, ca.n AS orders_a, cb.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b"""

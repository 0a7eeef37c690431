"""Revenue by the loyalty level that customers held when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.functions.money import exact, round_half_up
from tillsight.functions.sqltext import r2_sql, title_sql
from tillsight.functions.text import title_trim
from tillsight.operators.sales import completed_orders
from tillsight.streaming.orders import ORDERS_UPSERT_LATEST_SQL


def customer_versions(customers: DataFrame) -> DataFrame:
    """One row per customer and day of change, with the level held from ``first_day`` to ``last_day``.

    The latest version has no last day. The one marked ``earliest`` also covers all days before it.
    If rows of one day disagree, the alphabetically last level counts."""
    versions = customers.groupBy("customer_id", F.col("last_updated").alias("first_day")).agg(
        F.max(title_trim("loyalty_level")).alias("loyalty_level"))
    changes = W.partitionBy("customer_id").orderBy("first_day")
    return versions.select("customer_id", "loyalty_level", "first_day",
                           F.date_sub(F.lead("first_day").over(changes), 1).alias("last_day"),
                           (F.row_number().over(changes) == 1).alias("earliest"))


def loyalty_revenue_history(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Per month and loyalty level: revenue, orders and customers of completed orders.

    ``orders`` has one row per order. They are added up per customer and day before the versions are
    joined, so a customer with very many orders brings few rows. Unlisted customers have no level."""
    daily = completed_orders(orders).groupBy("customer_id", "order_date").agg(
        F.sum(exact("total_amount")).alias("amount"), F.count(F.lit(1)).alias("orders"))
    held = ((daily["customer_id"] == versions["customer_id"])
            & (versions["earliest"] | (versions["first_day"] <= daily["order_date"]))
            & (versions["last_day"].isNull() | (versions["last_day"] >= daily["order_date"])))
    return (daily.join(versions, held, "left")
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "loyalty_level")
            .agg(round_half_up(F.sum("amount")).alias("revenue"), F.sum("orders").alias("orders"),
                 F.count_distinct(daily["customer_id"]).alias("customers")))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

LOYALTY_REVENUE_HISTORY_SQL = f"""WITH current_orders AS ({ORDERS_UPSERT_LATEST_SQL}),
levels AS (SELECT customer_id, last_updated, max({title_sql('loyalty_level')}) AS loyalty_level FROM bronze_customers GROUP BY 1, 2),
held AS (SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
                coalesce(max(l.last_updated) FILTER (WHERE l.last_updated <= o.order_date), min(l.last_updated)) AS since
         FROM current_orders o LEFT JOIN levels l ON l.customer_id = o.customer_id
         WHERE o.order_status = 'Completed' GROUP BY 1, 2, 3, 4)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, loyalty_level,
       {r2_sql('sum(CAST(total_amount AS DECIMAL(38,6)))')} AS revenue, count(*) AS orders, count(DISTINCT held.customer_id) AS customers
FROM held LEFT JOIN levels ON levels.customer_id = held.customer_id AND levels.last_updated = since
GROUP BY 1, 2, 3"""

"""Customers followed by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import exact, round_half_up
from tillsight.functions.sqltext import r2_sql
from tillsight.operators.sales import completed_orders
from tillsight.streaming.orders import ORDERS_UPSERT_LATEST_SQL


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first month order again later, and what the cohort has spent so far.

    ``orders`` are current orders, one row per order; completed ones count. They are first added up per
    customer and month, so that even the guest account has only one row for each month."""
    active = completed_orders(orders).groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(exact("total_amount")).alias("spent"))
    followed = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = followed.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    size = F.first("active_customers").over(so_far)  # in month 0 all of them order
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers",
                          (F.col("active_customers") / size * 100).alias("retention_pct"), round_half_up("spent").alias("revenue"),
                          round_half_up(F.sum("spent").over(so_far)).alias("revenue_to_date"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH o AS (
  SELECT customer_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM ({ORDERS_UPSERT_LATEST_SQL}) WHERE order_status = 'Completed'),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month),
m AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             count(DISTINCT o.customer_id) AS active_customers, sum(CAST(total_amount AS DECIMAL(38,6))) AS spent
      FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY 1, 2)
SELECT m.cohort_month, months_since, cohort_customers, active_customers,
       CAST(active_customers AS DOUBLE) / cohort_customers * 100 AS retention_pct, {r2_sql('spent')} AS revenue,
       {r2_sql('(SELECT sum(e.spent) FROM m e WHERE e.cohort_month = m.cohort_month AND e.months_since <= m.months_since)')} AS revenue_to_date
FROM m JOIN s ON m.cohort_month = s.cohort_month"""

"""Daily sales kept current from each day's new arrivals, with how late orders changed them.

The store of this job is one small table of partial sums: revenue and orders per order
date and arrival day, partitioned by arrival day. Taking in an arrival day reads that day's rows of
the raw feed alone and replaces its partition, so taking it in again changes nothing. Everything
reported is added up from the partial sums; orders of earlier days are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.functions.money import exact, round_half_up
from tillsight.operators.silver import SILVER_ORDERS_SQL, silver_orders

PARTIAL_SUMS = "order_date date, revenue decimal(38,6), orders long, arrival_date date"


def arrivals(bronze_orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The raw orders that arrived from ``first`` to ``last`` (UTC days); the scan skips files and row groups of other days."""
    start = lambda day: F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))
    return bronze_orders.where((F.col("ingested_at") >= start(first)) & (F.col("ingested_at") < start(last + dt.timedelta(days=1))))


def take_in_arrivals(bronze_orders: DataFrame, store: str, first: dt.date, last: dt.date, as_of) -> None:
    """Add the orders that arrived from ``first`` to ``last`` to the partial sums in the folder ``store``.

    Exact repeats of a row share their time of arrival, so they are dropped within the day. A day
    without valid arrivals leaves nothing behind, also if it was taken in with some before."""
    day = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    sums = silver_orders(arrivals(bronze_orders, first, last), as_of).groupBy("order_date", day.alias("arrival_date")).agg(
        F.sum(exact("total_amount")).alias("revenue"), F.count("*").alias("orders"))
    days = bronze_orders.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("arrival_date"))
    # Every day gets a partition, if only with an empty row, so that its earlier figures are replaced.
    (days.join(sums, "arrival_date", "left").select("order_date", "revenue", "orders", "arrival_date").coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(store))


def partial_sums(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(PARTIAL_SUMS).parquet(store).where("order_date is not null")


def current_daily_sales(sums: DataFrame) -> DataFrame:
    """order_date, total_revenue and total_orders after all arrivals so far."""
    return sums.groupBy("order_date").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("total_orders")).select(
        "order_date", round_half_up("revenue").alias("total_revenue"), "total_orders")


def restatements(sums: DataFrame) -> DataFrame:
    """How each order date's figures grew: one row per arrival day, numbered by ``revision``."""
    by_arrival = W.partitionBy("order_date").orderBy("arrival_date")
    so_far = lambda column: F.sum(column).over(by_arrival.rowsBetween(W.unboundedPreceding, 0))
    return sums.select("order_date", "arrival_date", F.row_number().over(by_arrival).alias("revision"), F.col("orders").alias("new_orders"),
                       round_half_up("revenue").alias("new_revenue"), so_far("orders").alias("total_orders"), round_half_up(so_far("revenue")).alias("total_revenue"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

DAILY_SALES_RESTATEMENTS_SQL = f"""
WITH o AS (SELECT order_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, CAST(total_amount AS DECIMAL(38, 6)) AS amount FROM ({SILVER_ORDERS_SQL})),
d AS (SELECT order_date, arrival_date, count(*) AS n, sum(amount) AS revenue FROM o GROUP BY ALL)
SELECT order_date, arrival_date, CAST(row_number() OVER w AS INTEGER) AS revision, n AS new_orders, CAST(round(revenue, 2) AS DOUBLE) AS new_revenue,
       CAST(sum(n) OVER w AS BIGINT) AS total_orders, CAST(round(sum(revenue) OVER w, 2) AS DOUBLE) AS total_revenue
FROM d WINDOW w AS (PARTITION BY order_date ORDER BY arrival_date)"""

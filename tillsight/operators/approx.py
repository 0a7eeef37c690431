"""Approximate distinct counts and quantiles. Both are mergeable sketches
(HyperLogLog++ and quantile summaries), so they aggregate partially before the
shuffle and a hot store or day costs no more than any other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order_date: distinct_customers, an estimate within a few ``rsd``."""
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).alias("distinct_customers"))


def approx_store_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store_id: order_count (exact), median and 90th percentile order value
    (values of the store whose rank is within count / accuracy of the target)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q")).select(
        "store_id", "order_count", F.col("_q")[0].alias("median_order_value"),
        F.col("_q")[1].alias("p90_order_value"))

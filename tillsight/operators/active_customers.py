"""Distinct customers over any period, from stored summaries.

Counts of distinct customers can't be added up over days, but sketches can be merged. Each
order day has one sketch of its customers. Days are also merged to blocks of 2, 4, 8, ... days, so a
period is put together from a few blocks (20 for three years) instead of all its days.
The summaries' size depends on the number of days alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %, also after merging.
SKETCH_SIZE = 14
LEVELS = 11            # blocks of 1 to 1,024 days
PERIODS = (7, 30, 365)
SUMMARIES = "level int, block int, customers binary"


def daily_summaries(orders: DataFrame) -> DataFrame:
    """(level 0, block, customers): a sketch of each order day's customers; blocks are days since 1970."""
    return orders.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")).select(
        F.lit(0).alias("level"), F.unix_date("order_date").alias("block"), "customers")


def merged_summaries(days: DataFrame) -> DataFrame:
    """``days`` with the sketches of all larger blocks."""
    larger = [days.groupBy(F.lit(level).alias("level"), F.floor(F.col("block") / 2 ** level).cast("int").alias("block"))
              .agg(F.hll_union_agg("customers").alias("customers")) for level in range(1, LEVELS)]
    return reduce(DataFrame.union, larger, days)


def active_customers(periods: DataFrame, summaries: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day and further columns) with ``active_customers``, the estimate for each.

    Orders aren't read. Days without a summary count as days without customers; a period that ends
    before it starts has none."""
    names = [c for c in periods.columns]

    def blocks(level: int):
        """The blocks of one size that belong to the period, but to no larger block inside it."""
        size = 2 ** level
        first, end = F.ceil(F.unix_date("first_day") / size), F.floor((F.unix_date("last_day") + 1) / size)
        top = level == LEVELS - 1
        inside = F.when(first < end, F.sequence(first, end - 1) if top else F.array(
            F.when(first % 2 != 0, first), F.when(end % 2 != 0, end - 1)))
        return F.transform(F.array_distinct(F.coalesce(F.array_compact(inside), F.array().cast("array<long>"))),
                           lambda block: F.struct(F.lit(level).alias("level"), block.cast("int").alias("block")))
    needed = periods.select(*names, F.explode_outer(F.concat(*map(blocks, range(LEVELS)))).alias("part")).select(*names, "part.level", "part.block")
    merged = needed.join(summaries, ["level", "block"], "left").groupBy(*names).agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select(*names, F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("long").alias("active_customers"))


def rolling_active_customers(summaries: DataFrame, lengths: tuple[int, ...] = PERIODS) -> DataFrame:
    """For each day with orders the distinct customers of the last 7, 30 and 365 days, that day included."""
    days = summaries.where("level = 0").select(F.date_from_unix_date("block").alias("last_day"))
    periods = days.select(F.explode(F.array(*map(F.lit, lengths))).alias("days"), "last_day").select("days", F.expr("date_sub(last_day, days - 1)").alias("first_day"), "last_day")
    found = active_customers(periods, summaries)
    return found.groupBy(F.col("last_day").alias("order_date")).agg(
        *(F.max(F.when(F.col("days") == n, F.col("active_customers"))).alias(f"active_{n}_days") for n in lengths))

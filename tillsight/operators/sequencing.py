"""Number rows within groups without putting a whole group into one task.

``row_number().over(Window.partitionBy(g))`` sends every row of a group to one
task, so one hot group (a guest account holding a third of all orders) becomes a
single straggler. Here rows are range-partitioned on (group, order) keys, which
splits a hot group across many tasks; each task numbers its rows locally, and a
small table of per-(group, task) counts turns local positions into global ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import checkpointed

_PART_SHIFT = 33  # monotonically_increasing_id() keeps the partition index above bit 33


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                         seq: str = "seq", size: str = "group_size",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``seq`` (1..n within each group, in ``order_cols`` order) and ``size`` (n).

    Rows equal in every order column are numbered in an arbitrary order among
    themselves; pass enough order columns to make that irrelevant. The numbered
    rows are checkpointed so the positions are computed exactly once."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_pos", F.monotonically_increasing_id())
    tagged = checkpointed(tagged.withColumn("_part", F.shiftright("_pos", _PART_SHIFT)))

    per_part = tagged.groupBy(*group_cols, "_part").agg(F.min("_pos").alias("_first"),
                                                         F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], F.col("_part").alias("_gpart"), "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*group_cols)).alias(size))
    cond = reduce(lambda a, b: a & b,
                  [tagged[c].eqNullSafe(offsets[f"_g{i}"]) for i, c in enumerate(group_cols)],
                  tagged["_part"] == offsets["_gpart"])
    joined = tagged.join(offsets, cond)
    return joined.select(*df.columns, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).alias(seq),
                         F.col(size))

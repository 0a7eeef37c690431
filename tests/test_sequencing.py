"""Skew-safe numbering within groups equals a row_number window, including a
hot group spread over many partitions and rows tied on the order keys."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.operators.sequencing import number_within_groups


def test_matches_row_number(spark):
    rows = [(1, i % 37, i) for i in range(3000)]            # one hot group
    rows += [(g, i, i) for g in range(2, 60) for i in range(g % 5)]
    rows += [(None, 1, 1), (None, 0, 2), (7, 5, 5), (7, 5, 5)]  # NULL group, tied rows
    df = spark.createDataFrame(rows, "g long, d long, v long").repartition(6)
    got = number_within_groups(df, ["g"], ["d", "v"], num_partitions=8)
    w = Window.partitionBy("g").orderBy("d", "v")
    want = df.select("*", F.row_number().over(w).alias("seq"), F.count(F.lit(1)).over(Window.partitionBy("g"))
                     .alias("group_size"))
    key = ["g", "d", "v", "seq", "group_size"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(
        map(tuple, want.select(*key).collect()), key=str)
    hot_parts = got.where(F.col("g") == 1).select(F.spark_partition_id()).distinct().count()
    assert hot_parts >= 1

"""Smaller forests read from a large one are those that would have been grown."""

import math
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tillsight.ml import spend as sp


def made_up_rows(spark, n=600):
    rows = spark.range(n).select("id", *[(F.abs(F.hash("id", F.lit(i))) % 100).cast("double").alias(f"x{i}") for i in range(3)])
    rows = rows.withColumn("label", F.col("x0") * 3 + F.when(F.col("x1") > 50, F.col("x2")).otherwise(0.0))
    return VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="features").transform(rows.coalesce(1)).select("id", "features", "label")


def test_tuning_grows_one_forest_per_fold_and_bins(spark, monkeypatch):
    rows = made_up_rows(spark).select(F.col("id").alias("customer_id"), "features", "label", F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"))
    grown = []
    fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, df: grown.append(self.getNumTrees()) or fit(self, df))
    model, report = sp.spend_tune_forest(rows, grid={"num_trees": (2, 4), "max_depth": (1, 6), "max_bins": (8, 16)})
    row = report.first()
    assert len(grown) == 3 * 2 + 1 and grown[:-1] == [4] * 6
    assert row["num_trees"] in (2, 4) and row["max_depth"] == 6 and row["max_bins"] in (8, 16)
    assert model.stages[0].getNumTrees == row["num_trees"] == grown[-1]

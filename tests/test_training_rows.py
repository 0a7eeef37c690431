"""Learners read few rows in few tasks, whatever plan made them."""

import pytest
from pyspark.sql import functions as F

from tillsight.ml import forecast as fc
from tillsight.ml import spend as sp


class Stopped(Exception):
    pass


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def noting(seen):
    """A learner that only notes the number of tasks that read its rows."""
    class Learner:
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            raise Stopped
    return lambda *args: Learner()


def test_forecast_models_read_few_rows_in_one_task(spark, many_partitions, monkeypatch):
    months = spark.range(40).select((F.col("id") % 2).alias("store_id"), F.expr("add_months(date'2020-01-01', int(id))").alias("forecast_date"),
                                    F.col("id").cast("double").alias("monthly_revenue"), *[F.col("id").alias(c) for c in fc.FORECAST_INPUTS])
    seen = []
    monkeypatch.setattr(fc, "forecast_regressor", noting(seen))
    with pytest.raises(Stopped):
        fc.forecast_model_comparison(months, ["store_id"])
    assert seen == [1]


def test_spend_models_read_few_rows_in_one_task(spark, many_partitions, monkeypatch):
    customers = spark.range(40).distinct().select(F.col("id").alias("customer_id"), F.array(F.col("id").cast("double")).alias("features"),
                                                  F.col("id").cast("double").alias("label"), F.lit("train").alias("split"))
    seen = []
    monkeypatch.setattr(sp, "spend_regressor", noting(seen))
    with pytest.raises(Stopped):
        sp.spend_model_comparison(customers)
    assert seen == [1]

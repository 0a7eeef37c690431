"""Ranges around the store forecasts, from how far earlier forecasts missed.

The forecast is repeated as of every earlier month. Its errors, relative to the forecast and separate for
each number of months ahead, give the width of the range: the error that the stated share of them doesn't exceed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.ml.forecast import forecast_future
from tillsight.operators.sequencing import number_within_groups

EARLIER_ROWS = 11  # rows that a store must have before a month to forecast from it
COVERAGE = 90      # percent


def _with_lead(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """``forecasts`` with the number of months that each lies ahead of its series' latest row."""
    return forecasts.withColumn("lead", F.row_number().over(Window.partitionBy(*keys).orderBy("forecast_date")))


def forecast_backtest(features: DataFrame) -> DataFrame:
    """What :func:`forecast_future` would have said of the known months, and how far that was off.

    Takes store features; returns store_id, latest_month, lead, forecast_date, forecast_revenue, actual_revenue and
    error, which is relative to the forecast. Forecasts of 0 have none and are left out. A store's rows are
    months, so repeating them for each latest month stays small."""
    row = F.row_number().over(Window.partitionBy("store_id").orderBy("forecast_date"))
    starts = features.select("store_id", F.unix_date("forecast_date").cast("long").alias("latest"), row.alias("row")).where(
        F.col("row") > EARLIER_ROWS).drop("row")
    known = features.join(starts, "store_id").where(F.unix_date("forecast_date") <= F.col("latest"))
    keys = ["store_id", "latest"]
    actual = features.select("store_id", "forecast_date", F.col("monthly_revenue").alias("actual_revenue"))
    return _with_lead(forecast_future(known, keys), keys).where("forecast_revenue != 0").join(actual, ["store_id", "forecast_date"]).select(
        "store_id", F.date_from_unix_date(F.col("latest").cast("int")).alias("latest_month"), "lead", "forecast_date", "forecast_revenue",
        "actual_revenue", (F.abs(F.col("actual_revenue") - F.col("forecast_revenue")) / F.col("forecast_revenue")).alias("error"))


def forecast_ranges(future: DataFrame, backtest: DataFrame, coverage: int = COVERAGE) -> DataFrame:
    """Each store forecast with the range that holds ``coverage`` times in a hundred.

    Of n errors at a lead, the one at place ceil(coverage * (n + 1) / 100) counts; with too few errors
    for such a place the range is NULL."""
    place = F.expr(f"({coverage} * (group_size + 1) + 99) div 100")
    widths = number_within_groups(backtest.select("lead", "error"), ["lead"], ["error"]).groupBy("lead").agg(
        F.first("group_size").alias("errors"), F.max(F.when(F.col("seq") == place, F.col("error"))).alias("width"))
    forecast, width = F.col("forecast_revenue"), F.col("width")
    lower = F.when(width.isNotNull(), forecast * F.greatest(1 - width, F.lit(0.0)))
    return _with_lead(future, ["store_id"]).join(widths, "lead", "left").select(
        "store_id", "forecast_date", "lead", "forecast_revenue", F.coalesce("errors", F.lit(0)).alias("backtest_errors"),
        lower.alias("lower_revenue"), (forecast * (1 + width)).alias("upper_revenue"))

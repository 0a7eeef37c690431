"""Revenue forecasting per series (the whole chain, or each store).

Every step takes ``keys``: ``[]`` is one series for all stores and
``["store_id"]`` forecasts every store in parallel. Windows are partitioned by
the series keys, so a series (one row per month) never grows with the data.
Least squares runs once per series in a grouped pandas function; the projection
is a fold over the forecast steps inside one Spark expression.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import exact, ratio_half_up, round_half_up
from tillsight.ml.linear import ExactLeastSquares
from tillsight.ml.metrics import regression_metrics
from tillsight.ml.training import training_rows
from tillsight.session import checkpointed, side_by_side

FORECAST_INPUTS = ["year", "month", "quarter", "monthly_orders", "lag_1_revenue", "lag_2_revenue", "lag_3_revenue",
                   "lag_1_orders", "rolling_avg_revenue", "revenue_growth_pct"]
PROJECTION_INPUTS = ["year", "month", "monthly_orders"]
FORECAST_MODELS = ("Linear Regression", "Decision Tree", "Random Forest", "Gradient Boosting")
# Singular values below this fraction of the largest are treated as zero, so an
# input that is a linear combination of others (the trailing average of the
# three lags) gives the minimum-norm solution.
RELATIVE_RANK_CUTOFF = 1e-10


def monthly_series(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Per series and calendar month: monthly_revenue (exact sum, half-up to
    cents) and monthly_orders (order rows)."""
    agg = orders.groupBy(*keys, F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum(exact("total_amount")).alias("_revenue"), F.count(F.lit(1)).alias("monthly_orders"))
    return agg.select(*keys, "year", "month", round_half_up("_revenue").alias("monthly_revenue"), "monthly_orders")


def forecast_features(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Calendar, three revenue lags, order lag, trailing three-row average and
    growth; rows with any NULL (each series' first three) are dropped."""
    w = Window.partitionBy(*keys).orderBy("year", "month")
    rev, lag1 = F.col("monthly_revenue"), F.lag("monthly_revenue", 1).over(w)
    date = F.make_date("year", "month", F.lit(1))
    out = monthly.select(
        *keys, date.alias("forecast_date"), "year", "month", F.quarter(date).alias("quarter"),
        "monthly_revenue", "monthly_orders",
        lag1.alias("lag_1_revenue"), F.lag("monthly_revenue", 2).over(w).alias("lag_2_revenue"),
        F.lag("monthly_revenue", 3).over(w).alias("lag_3_revenue"),
        F.lag("monthly_orders", 1).over(w).alias("lag_1_orders"),
        F.avg("monthly_revenue").over(w.rowsBetween(-3, -1)).alias("rolling_avg_revenue"),
        F.when(lag1 != 0, (rev - lag1) / lag1 * 100).alias("revenue_growth_pct"))
    return out.dropna()


def _fit_frame(keys: list[str], inputs: list[str]):
    key_schema = ", ".join(f"{k} long" for k in keys)
    schema = (f"{key_schema + ', ' if keys else ''}model_name string, feature_count int, training_rows long, "
              f"intercept double, coefficients array<double>")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[inputs].to_numpy(dtype=float)
        y = pdf["monthly_revenue"].to_numpy(dtype=float)
        x_mean, y_mean = x.mean(axis=0), y.mean()
        beta = np.linalg.lstsq(x - x_mean, y - y_mean, rcond=RELATIVE_RANK_CUTOFF)[0]
        row = {k: [int(pdf[k].iloc[0])] for k in keys}
        row.update(model_name=["Linear Regression"], feature_count=[len(inputs)], training_rows=[len(y)],
                   intercept=[float(y_mean - x_mean @ beta)], coefficients=[beta.tolist()])
        return pd.DataFrame(row)

    return fit, schema


def forecast_fit(features: DataFrame, keys: list[str], inputs: list[str] = FORECAST_INPUTS) -> DataFrame:
    """One least-squares model per series on all its rows (with intercept;
    minimum-norm when the inputs are dependent): model_name, feature_count,
    training_rows, intercept, coefficients (in input order)."""
    fit, schema = _fit_frame(keys, inputs)
    return features.select(*keys, *inputs, "monthly_revenue").groupBy(*keys).applyInPandas(fit, schema)


def linear_prediction(inputs: list[str]) -> F.Column:
    """intercept + coefficients . inputs, evaluated in Spark."""
    x = F.array(*[F.col(c).cast("double") for c in inputs])
    return F.aggregate(F.zip_with("coefficients", x, lambda b, v: b * v), F.col("intercept"),
                       lambda acc, v: acc + v)


def forecast_fitted_errors(features: DataFrame, fits: DataFrame, keys: list[str],
                           inputs: list[str] = FORECAST_INPUTS) -> DataFrame:
    """In-sample predictions per series and month with error, absolute error and
    percentage error (NULL when revenue is 0)."""
    joined = features.join(fits.select(*keys, "intercept", "coefficients"), keys) if keys else \
        features.crossJoin(F.broadcast(fits.select("intercept", "coefficients")))
    pred = linear_prediction(inputs)
    err = F.col("monthly_revenue") - F.col("predicted_revenue")
    return joined.select(*keys, "forecast_date", "year", "month", "monthly_orders", "monthly_revenue",
                         pred.alias("predicted_revenue")).select(
        "*", err.alias("forecast_error"), F.abs(err).alias("absolute_error"),
        F.when(F.col("monthly_revenue") != 0, F.abs(err) / F.col("monthly_revenue") * 100).alias("error_percent"))


def next_orders(orders: F.Column, series_id: F.Column, step: F.Column) -> F.Column:
    """Orders one step later, by a fixed schedule of growth between -2% and +2.9%:
    ((id * 7 + step * 13) mod 50 - 20) thousandths. Whole-number arithmetic; the fraction is dropped."""
    thousandths = orders * (F.pmod(series_id * 7 + step * 13, F.lit(50)) + 980)
    return ((thousandths - F.pmod(thousandths, F.lit(1000))) / 1000).cast("long")


def forecast_future(features: DataFrame, keys: list[str], horizon: int = 6) -> DataFrame:
    """Project each series ``horizon`` months past its latest row.

    Revenue is fitted on year, month and orders. Each step drifts orders by the
    growth schedule (truncated toward zero), predicts revenue (floored at 0) and
    clamps it to [0.95, 1.08] x the previous step's unrounded revenue."""
    fits = forecast_fit(features, keys, PROJECTION_INPUTS).select(*keys, "intercept", "coefficients")
    latest = features.groupBy(*keys).agg(F.max_by(F.struct("forecast_date", "monthly_orders", "monthly_revenue"),
                                                  "forecast_date").alias("_last"))
    start = latest.join(fits, keys) if keys else latest.crossJoin(F.broadcast(fits))
    series_id = F.col(keys[0]).cast("long") if keys else F.lit(0).cast("long")
    b = F.col("coefficients")
    step_type = "struct<step:int,orders:long,revenue:double>"

    def advance(acc, s):
        date = F.add_months(F.col("_last.forecast_date"), s)
        orders = next_orders(acc["orders"], series_id, s)
        model = (F.col("intercept") + b[0] * F.year(date) + b[1] * F.month(date) + b[2] * orders.cast("double"))
        revenue = F.least(F.greatest(F.greatest(model, F.lit(0.0)), acc["revenue"] * 0.95), acc["revenue"] * 1.08)
        step = F.struct(s.cast("int").alias("step"), orders.alias("orders"), revenue.alias("revenue"))
        return F.struct(orders.alias("orders"), revenue.alias("revenue"),
                        F.concat(acc["steps"], F.array(step)).alias("steps"))

    init = F.struct(F.col("_last.monthly_orders").cast("long").alias("orders"),
                    F.col("_last.monthly_revenue").cast("double").alias("revenue"),
                    F.array().cast(f"array<{step_type}>").alias("steps"))
    folded = start.select(*keys, "_last", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, advance)
                          .alias("_fold"))
    steps = folded.select(*keys, "_last", F.explode("_fold.steps").alias("_s"))
    date = F.add_months(F.col("_last.forecast_date"), F.col("_s.step"))
    return steps.select(*keys, date.alias("forecast_date"), F.year(date).alias("year"), F.month(date).alias("month"),
                        F.col("_s.orders").alias("monthly_orders"),
                        F.round(F.col("_s.revenue").cast("decimal(38,10)"), 2).cast("double").alias("forecast_revenue"))


def forecast_time_split(features: DataFrame, keys: list[str], fraction: float = 0.8) -> DataFrame:
    """split = 'train' for the first floor(fraction * n) rows of each series by date."""
    w = Window.partitionBy(*keys).orderBy("forecast_date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cutoff = F.floor(n * F.lit(str(fraction)).cast("decimal(10,6)"))
    return features.withColumn("split", F.when(F.row_number().over(w) <= cutoff, "train").otherwise("test"))


def forecast_regressor(name: str, seed: int = 42):
    return {
        "Linear Regression": lambda: ExactLeastSquares("features", "monthly_revenue"),
        "Decision Tree": lambda: DecisionTreeRegressor(featuresCol="features", labelCol="monthly_revenue",
                                                       seed=seed),
        "Random Forest": lambda: RandomForestRegressor(featuresCol="features", labelCol="monthly_revenue",
                                                       numTrees=100, seed=seed),
        "Gradient Boosting": lambda: GBTRegressor(featuresCol="features", labelCol="monthly_revenue",
                                                  maxIter=100, seed=seed),
    }[name]()


def forecast_model_comparison(features: DataFrame, keys: list[str], seed: int = 42,
                              models=FORECAST_MODELS) -> DataFrame:
    """Four regressors pooled over the series, trained on each series' earlier
    rows and scored on its later ones: model, mae, rmse, r2_score, mape, test_rows."""
    rows = checkpointed(VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features").transform(
        forecast_time_split(features, keys)).select(*keys, "forecast_date", "split", "features", "monthly_revenue"))
    test = rows.where(F.col("split") == "test")
    with training_rows(rows.where(F.col("split") == "train"), [*keys, "forecast_date"]) as train:
        def predictions(name: str) -> DataFrame:
            return forecast_regressor(name, seed).fit(train).transform(test).select(
                F.lit(name).alias("model"), "monthly_revenue", "prediction")

        # The first runs alone, so that rows no model can use stop the comparison at once.
        first, *others = [partial(predictions, name) for name in models]
        parts = [first(), *side_by_side(train.sparkSession, others)]
        scored = reduce(DataFrame.unionByName, parts)
        out = regression_metrics(scored, label="monthly_revenue", keys=["model"], with_mape=True).select(
            "model", "mae", "rmse", F.col("r2").alias("r2_score"), "mape", F.col("rows").alias("test_rows"))
        return checkpointed(out)


def forecast_best_model(features: DataFrame, keys: list[str], seed: int = 42) -> DataFrame:
    """The rows of :func:`forecast_model_comparison` with the number of training rows, ranked by test
    error (rmse, ties by name); ``is_best`` marks the winner."""
    train_rows = forecast_time_split(features, keys).agg(F.count_if(F.col("split") == "train").alias("train_rows"))
    rank = F.row_number().over(Window.orderBy("rmse", "model"))  # four rows
    return (forecast_model_comparison(features, keys, seed).crossJoin(F.broadcast(train_rows)).withColumn("model_rank", rank)
            .select("model", "mae", "rmse", "r2_score", "mape", "train_rows", "test_rows", "model_rank",
                    (F.col("model_rank") == 1).alias("is_best")).orderBy("model_rank"))


def reconciled_forecasts(stores: DataFrame, chain: DataFrame) -> DataFrame:
    """Store forecasts and the chain's forecast, changed so that the stores add up to the chain in every month.

    Of all such values, these change least, by squared changes relative to each forecast. Takes rows of
    :func:`forecast_future`; returns forecast_date, store_id (NULL for the chain), original_revenue and
    reconciled_revenue. Months that only one side reaches are left out."""
    sums = stores.groupBy("forecast_date").agg(F.sum(exact("forecast_revenue")).cast("double").alias("stores_sum"))
    months = chain.join(sums, "forecast_date").select("forecast_date", F.col("forecast_revenue").alias("chain_revenue"), "stores_sum")
    factor = lambda other: F.coalesce(F.try_divide(2 * F.col(other), F.col("chain_revenue") + F.col("stores_sum")), F.lit(0.0))
    of_stores = stores.join(months, "forecast_date").select(
        "forecast_date", "store_id", F.col("forecast_revenue").alias("original_revenue"), (F.col("forecast_revenue") * factor("chain_revenue")).alias("reconciled_revenue"))
    return of_stores.union(months.select("forecast_date", F.lit(None).cast("long"), "chain_revenue", F.col("chain_revenue") * factor("stores_sum")))


MONTH_NAMES = "MMMM"
MONTH_LABEL = "MMM yyyy"


def forecast_dashboard(forecast: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Forecast rows with month name, year, quarter label, period label, the
    previous step's forecast and growth in percent (half-up to 2 places)."""
    w = Window.partitionBy(*keys).orderBy("forecast_date")
    prev = F.lag("forecast_revenue", 1).over(w)
    out = forecast.select(*forecast.columns, prev.alias("previous_forecast"))
    growth = ratio_half_up((exact("forecast_revenue") - exact("previous_forecast")) * 100, exact("previous_forecast"))
    return out.select(
        *forecast.columns, F.date_format("forecast_date", MONTH_NAMES).alias("month_name"),
        F.col("year").alias("forecast_year"), F.concat(F.lit("Q"), F.quarter("forecast_date")).alias("forecast_quarter"),
        F.date_format("forecast_date", MONTH_LABEL).alias("forecast_label"), "previous_forecast",
        growth.alias("forecast_growth_percent"), F.lit(run_ts).cast("timestamp").alias("dashboard_refresh_time"))


def forecast_dashboard_summary(dashboard: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Per series: total, average, highest and lowest forecast revenue and the
    average of the non-NULL growth percentages."""
    return dashboard.groupBy(*keys).agg(
        F.sum(exact("forecast_revenue")).cast("double").alias("total_forecast_revenue"),
        (F.sum(exact("forecast_revenue")).cast("double") / F.count(F.lit(1))).alias("average_forecast_revenue"),
        F.max("forecast_revenue").alias("highest_forecast_revenue"),
        F.min("forecast_revenue").alias("lowest_forecast_revenue"),
        F.avg("forecast_growth_percent").alias("average_growth_percent"),
        F.lit(run_ts).cast("timestamp").alias("dashboard_refresh_time"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views, with the default as_of.

def _features_sql(keys: list[str]) -> str:
    from tillsight.operators.silver import SILVER_ORDERS_SQL
    k = ", ".join(keys)
    kc = f"{k}, " if keys else ""
    part = f"PARTITION BY {k} " if keys else ""
    w = f"OVER ({part}ORDER BY year, month)"
    return f"""WITH silver_orders AS ({SILVER_ORDERS_SQL}),
m AS (SELECT {kc}CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS monthly_revenue,
             count(*) AS monthly_orders
      FROM silver_orders GROUP BY ALL),
f AS (SELECT {kc}make_date(year, month, 1) AS forecast_date, year, month,
             CAST(quarter(make_date(year, month, 1)) AS INTEGER) AS quarter, monthly_revenue, monthly_orders,
             lag(monthly_revenue, 1) {w} AS lag_1_revenue, lag(monthly_revenue, 2) {w} AS lag_2_revenue,
             lag(monthly_revenue, 3) {w} AS lag_3_revenue, lag(monthly_orders, 1) {w} AS lag_1_orders,
             avg(monthly_revenue) OVER ({part}ORDER BY year, month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_avg_revenue,
             CASE WHEN lag(monthly_revenue, 1) {w} <> 0
                  THEN (monthly_revenue - lag(monthly_revenue, 1) {w}) / lag(monthly_revenue, 1) {w} * 100 END AS revenue_growth_pct
      FROM m)
SELECT * FROM f WHERE lag_1_revenue IS NOT NULL AND lag_2_revenue IS NOT NULL AND lag_3_revenue IS NOT NULL
  AND lag_1_orders IS NOT NULL AND rolling_avg_revenue IS NOT NULL AND revenue_growth_pct IS NOT NULL"""


FORECAST_FEATURE_TABLE_SQL = _features_sql([])
FORECAST_STORE_FEATURES_SQL = _features_sql(["store_id"])

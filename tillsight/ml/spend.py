"""Customer spend prediction: features from completed-order history, encoding,
a seeded key-hash split, four regressors, tuning, batch scoring, monitoring and
dashboard tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.keys import key_draw, train_test_label
from tillsight.functions.money import exact
from tillsight.ml.forest_grid import forest_errors
from tillsight.ml.linear import ExactLeastSquares
from tillsight.ml.metrics import regression_metrics
from tillsight.ml.training import training_rows
from tillsight.operators.sales import completed_orders
from tillsight.operators.sequencing import number_within_groups
from tillsight.operators.silver import PAYMENT_METHODS, SALES_CHANNELS, as_date
from tillsight.session import checkpointed, side_by_side

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "city", "state",
                    "registration_date", "loyalty_level", "last_updated"]
HISTORY_COLUMNS = ["historical_total_orders", "historical_total_spend", "historical_avg_order_value",
                   "historical_max_order", "historical_min_order"]
CATEGORICAL_COLUMNS = ["city", "state", "loyalty_level", "preferred_payment_method", "preferred_sales_channel"]
# Order of a customer's orders: by date, then id, arrival, amount; the rest only
# make ties between otherwise equal rows deterministic.
ORDER_SEQUENCE = ["order_date", "order_id", "ingested_at", "total_amount", "payment_method",
                  "sales_channel", "store_id"]


def spend_history_split(orders: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Completed orders numbered per customer (order_sequence, total_completed_orders)
    with is_history = order_sequence <= floor(fraction * n)."""
    done = completed_orders(orders).select("customer_id", *ORDER_SEQUENCE)
    numbered = number_within_groups(done, ["customer_id"], ORDER_SEQUENCE,
                                    seq="order_sequence", size="total_completed_orders")
    cutoff = F.floor(F.col("total_completed_orders") * F.lit(str(fraction)).cast("decimal(10,6)"))
    return numbered.withColumn("historical_cutoff", cutoff.cast("long")).withColumn(
        "is_history", F.col("order_sequence") <= F.col("historical_cutoff"))


def _most_frequent(column: str, values: tuple[str, ...], history) -> F.Column:
    """The value with the most history rows, ties to the alphabetically smallest.

    Silver orders only hold the listed values, so one pass of conditional counts
    replaces a group-and-rank per value."""
    counts = [F.struct((-F.count_if(history & (F.col(column) == v))).alias("n"), F.lit(v).alias("v"))
              for v in sorted(values)]
    return F.array_min(F.array(*counts))["v"]


def spend_customer_history(orders: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Per customer with at least one history order: the five history features,
    preferred payment method and channel, and future_customer_spend."""
    split = spend_history_split(orders, fraction)
    hist, fut = F.col("is_history"), ~F.col("is_history")
    amount = F.col("total_amount")
    per = split.groupBy("customer_id").agg(
        F.count_if(hist).alias("historical_total_orders"),
        F.sum(F.when(hist, exact(amount))).alias("_hist_sum"),
        F.max(F.when(hist, amount)).alias("historical_max_order"),
        F.min(F.when(hist, amount)).alias("historical_min_order"),
        _most_frequent("payment_method", PAYMENT_METHODS, hist).alias("preferred_payment_method"),
        _most_frequent("sales_channel", SALES_CHANNELS, hist).alias("preferred_sales_channel"),
        F.sum(F.when(fut, exact(amount))).alias("_future_sum"),
    ).where(F.col("historical_total_orders") > 0)
    return per.select(
        "customer_id", "historical_total_orders",
        F.col("_hist_sum").cast("double").alias("historical_total_spend"),
        (F.col("_hist_sum").cast("double") / F.col("historical_total_orders")).alias("historical_avg_order_value"),
        "historical_max_order", "historical_min_order", "preferred_payment_method", "preferred_sales_channel",
        F.coalesce(F.col("_future_sum").cast("double"), F.lit(0.0)).alias("future_customer_spend"))


def spend_feature_table(customers: DataFrame, orders: DataFrame, as_of, fraction: float = 0.8) -> DataFrame:
    """Customers with two or more completed orders: tenure, history features,
    preferences and the spend of their later orders as the target."""
    dims = customers.select(*CUSTOMER_COLUMNS).dropDuplicates()
    joined = dims.join(spend_customer_history(orders, fraction), "customer_id")
    return joined.select(
        *CUSTOMER_COLUMNS,
        F.datediff(as_date(as_of), F.col("registration_date")).cast("int").alias("customer_tenure_days"),
        *HISTORY_COLUMNS, "preferred_payment_method", "preferred_sales_channel", "future_customer_spend")


def spend_encoding_pipeline() -> Pipeline:
    """Frequency-ordered indexes one-hot encoded (an unseen or NULL value is all
    zeros), assembled after tenure and the five history values."""
    indexed = [f"{c}_index" for c in CATEGORICAL_COLUMNS]
    encoded = [f"{c}_vec" for c in CATEGORICAL_COLUMNS]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL_COLUMNS, outputCols=indexed,
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
        VectorAssembler(inputCols=["customer_tenure_days", *HISTORY_COLUMNS, *encoded], outputCol="features"),
    ])


def spend_encode(features: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoding on the feature rows with a tenure; returns the fitted
    pipeline and (customer_id, features vector, label) rows."""
    usable = features.where(F.col("customer_tenure_days").isNotNull())
    model = spend_encoding_pipeline().fit(usable)
    encoded = model.transform(usable).select(
        "customer_id", "features", F.col("future_customer_spend").cast("double").alias("label"))
    return model, encoded


def spend_split(encoded: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Adds split = 'train' / 'test' drawn from customer_id."""
    return encoded.withColumn("split", train_test_label("customer_id", seed, train_percent))


def spend_encode_split(features: DataFrame, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """(customer_id, split, features as array<double>, label); saves the fitted
    encoding to ``model_path`` when given so scoring reuses it."""
    model, encoded = spend_encode(features)
    if model_path:
        model.write().overwrite().save(model_path)
    return spend_split(encoded, seed).select("customer_id", "split", vector_to_array("features").alias("features"),
                                             "label")


# ---------------------------------------------------------------------------
# Training, tuning and scoring.

SPEND_MODELS = ("Linear Regression", "Decision Tree", "Random Forest", "Gradient Boosted Trees")
TUNING_GRID = {"num_trees": (50, 100, 150), "max_depth": (5, 10, 15), "max_bins": (32, 64)}


def as_vectors(split_rows: DataFrame) -> DataFrame:
    """Encoded rows with ``features`` as an ML vector (arrays are accepted)."""
    if dict(split_rows.dtypes)["features"].startswith("array"):
        return split_rows.withColumn("features", array_to_vector("features"))
    return split_rows


def spend_regressor(name: str, seed: int = 42, num_trees: int = 100, rounds: int = 100):
    """One of the four spend regressors with the workflow's settings. Least
    squares is solved exactly (minimum norm), since the one-hot blocks make the
    design rank-deficient."""
    return {
        "Linear Regression": lambda: ExactLeastSquares(),
        "Decision Tree": lambda: DecisionTreeRegressor(seed=seed),
        "Random Forest": lambda: RandomForestRegressor(numTrees=num_trees, seed=seed),
        "Gradient Boosted Trees": lambda: GBTRegressor(maxIter=rounds, seed=seed),
    }[name]()


def model_settings(name: str, seed: int = 42) -> str:
    """The settings a comparison model runs with, as 'param=value' text."""
    model = spend_regressor(name, seed)
    if not hasattr(model, "extractParamMap"):
        return "minimum-norm least squares with intercept"
    explicit = {p.name: v for p, v in model.extractParamMap().items() if model.isSet(p)}
    return ", ".join(f"{k}={v}" for k, v in sorted(explicit.items()))


def spend_model_settings(spark, models=SPEND_MODELS, seed: int = 42) -> DataFrame:
    """(model, settings) for the comparison models: a few rows, one per model."""
    return spark.createDataFrame([(m, model_settings(m, seed)) for m in models], "model string, settings string")


def select_split(rows: DataFrame, which: str) -> DataFrame:
    """(customer_id, features vector, label) of the 'train' or 'test' rows."""
    return as_vectors(rows).where(F.col("split") == which).select("customer_id", "features", "label")


def spend_model_comparison(split_rows: DataFrame, seed: int = 42, models=SPEND_MODELS) -> DataFrame:
    """Fit each regressor on the 'train' rows; report test rmse, mae, r2 and the
    row counts used. Training rows are cached for the fits and then released."""
    test = select_split(split_rows, "test")
    with training_rows(select_split(split_rows, "train"), ["customer_id"]) as train:
        train_rows = train.count()

        def predictions(name: str) -> DataFrame:
            return spend_regressor(name, seed).fit(train).transform(test).select(
                F.lit(name).alias("model"), "label", "prediction")

        # The first runs alone, so that rows no model can use stop the comparison at once.
        first, *others = [partial(predictions, name) for name in models]
        parts = [first(), *side_by_side(train.sparkSession, others)]
        scored = reduce(DataFrame.unionByName, parts)
        result = regression_metrics(scored, keys=["model"]).select(
            "model", "rmse", "mae", "r2", F.lit(train_rows).cast("long").alias("train_rows"),
            F.col("rows").alias("test_rows"))
        return checkpointed(result)


def spend_train_forest(split_rows: DataFrame, seed: int = 42, num_trees: int = 100) -> PipelineModel:
    """The 100-tree spend forest fitted on the 'train' rows, as a pipeline model."""
    with training_rows(select_split(split_rows, "train"), ["customer_id"]) as train:
        return PipelineModel(stages=[spend_regressor("Random Forest", seed, num_trees).fit(train)])


def spend_tune_forest(split_rows: DataFrame, seed: int = 42, grid: dict = TUNING_GRID, folds: int = 3,
                      parallelism: int = 6) -> tuple[PipelineModel, DataFrame]:
    """Cross-validate the forest over the grid on the 'train' rows by RMSE, refit
    the best setting on all of them, and score the 'test' rows.

    Forests of fewer trees or levels are part of the largest one, so each fold grows one forest per number of
    bins and reads the errors of all settings from it. ``parallelism`` forests grow at once.

    Returns the refit model (as a pipeline model) and one row: model, rmse, mae,
    r2, num_trees, max_depth, max_bins."""
    trees, depths, bins = (list(grid[name]) for name in ("num_trees", "max_depth", "max_bins"))
    fold = key_draw("customer_id", seed, folds)
    with training_rows(select_split(split_rows, "train"), ["customer_id"]) as train:
        def errors(task: tuple[int, int]) -> dict[tuple[int, int], float]:
            held_out, max_bins = task
            forest = RandomForestRegressor(numTrees=max(trees), maxDepth=max(depths), maxBins=max_bins, seed=seed, cacheNodeIds=True)
            return forest_errors(forest.fit(train.where(fold != held_out)), train.where(fold == held_out), trees, depths)

        tasks = [(held_out, b) for held_out in range(folds) for b in bins]
        found = dict(zip(tasks, side_by_side(train.sparkSession, [partial(errors, task) for task in tasks], parallelism)))
        settings = [(n, d, b) for n in trees for d in depths for b in bins]
        n, d, b = min(settings, key=lambda s: sum(found[held_out, s[2]][s[:2]] for held_out in range(folds)))
        best = RandomForestRegressor(numTrees=n, maxDepth=d, maxBins=b, seed=seed, cacheNodeIds=True).fit(train)
    model = PipelineModel(stages=[best])
    scored = model.transform(select_split(split_rows, "test"))
    row = regression_metrics(scored).select(
        F.lit("Random Forest (tuned)").alias("model"), "rmse", "mae", "r2",
        F.lit(best.getNumTrees).cast("int").alias("num_trees"),
        F.lit(best.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        F.lit(best.getOrDefault("maxBins")).cast("int").alias("max_bins"))
    return model, row


def spend_batch_score(model_path: str, split_rows: DataFrame, run_ts) -> DataFrame:
    """Load the saved spend model and score the 'test' rows:
    customer_id, label, prediction, prediction_timestamp = run_ts."""
    model = PipelineModel.load(model_path)
    return model.transform(select_split(split_rows, "test")).select(
        "customer_id", "label", "prediction", F.lit(run_ts).cast("timestamp").alias("prediction_timestamp"))


def spend_score_features(model_path: str, features: DataFrame, run_ts, seed: int = 42) -> DataFrame:
    """Load a saved encoding with its forest and score the 'test' feature rows, which keep all their columns.

    Adds label, prediction and prediction_timestamp = run_ts."""
    test = features.where(F.col("customer_tenure_days").isNotNull() & (train_test_label("customer_id", seed) == "test"))
    return PipelineModel.load(model_path).transform(test).select(
        *features.columns, F.col("future_customer_spend").alias("label"), "prediction",
        F.lit(run_ts).cast("timestamp").alias("prediction_timestamp"))


# ---------------------------------------------------------------------------
# Monitoring and dashboard tables over scored rows (label, prediction, ...).

HEALTH_LIMITS = {"rmse_limit": 60000.0, "mae_limit": 50000.0, "r2_floor": -0.05, "warning_factor": 1.10}
PREDICTION_BANDS = ((10000, "Below 10K"), (25000, "10K - 25K"), (50000, "25K - 50K"), (100000, "50K - 100K"))
DETAIL_BANDS = ((25000, "<25K"), (50000, "25K-50K"), (100000, "50K-100K"))


def _band(column: str, edges, last: str):
    expr = None
    for edge, label in edges:
        cond = F.col(column) < edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(last)


def spend_model_health(predictions: DataFrame, run_ts, limits: dict = HEALTH_LIMITS) -> DataFrame:
    """One row: prediction_count, mae, rmse, r2 and model_status (Healthy,
    Warning or Critical against the limits), monitoring_timestamp = run_ts."""
    m = regression_metrics(predictions)
    healthy = ((F.col("rmse") <= limits["rmse_limit"]) & (F.col("mae") <= limits["mae_limit"])
               & (F.col("r2") >= limits["r2_floor"]))
    warning = F.col("rmse") <= limits["warning_factor"] * limits["rmse_limit"]
    status = F.when(healthy, "Healthy").when(warning, "Warning").otherwise("Critical")
    return m.select(F.col("rows").alias("prediction_count"), "mae", "rmse", "r2", status.alias("model_status"),
                    F.lit(run_ts).cast("timestamp").alias("monitoring_timestamp"))


def spend_monitoring_history(history: DataFrame, n: int | None = None) -> DataFrame:
    """History rows, newest first; only the n latest when n is given."""
    ordered = history.orderBy(F.col("monitoring_timestamp").desc())
    return ordered.limit(n) if n else ordered


def spend_dashboard_kpi(predictions: DataFrame, run_ts) -> DataFrame:
    return predictions.agg(
        F.count(F.lit(1)).alias("total_predictions"), F.avg("prediction").alias("average_predicted_spend"),
        F.avg("label").alias("average_actual_spend"), F.max("prediction").alias("maximum_predicted_spend"),
        F.min("prediction").alias("minimum_predicted_spend"),
        F.lit(run_ts).cast("timestamp").alias("dashboard_refresh_time"))


def spend_prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Prediction rows per band; a NULL prediction lands in the last band."""
    return predictions.groupBy(_band("prediction", PREDICTION_BANDS, "Above 100K").alias("prediction_band")).agg(
        F.count(F.lit(1)).alias("count"))


def spend_loyalty_summary(scored: DataFrame) -> DataFrame:
    """Per loyalty_level of the scored feature rows: customers, mean prediction and label."""
    return scored.groupBy("loyalty_level").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("prediction").alias("avg_predicted_spend"),
        F.avg("label").alias("avg_actual_spend"))


def spend_top_customers(predictions: DataFrame, n: int = 10) -> DataFrame:
    return predictions.orderBy(F.col("prediction").desc(), F.col("customer_id").asc(), F.col("label").asc()).limit(
        n).select("customer_id", "prediction", "label")


def spend_prediction_summary(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.count(F.lit(1)).alias("total_customers"), F.avg("prediction").alias("average_prediction"),
        F.max("prediction").alias("highest_prediction"), F.min("prediction").alias("lowest_prediction"))


def spend_dashboard_detail(scored: DataFrame) -> DataFrame:
    """Scored feature rows with all their features and a coarse spend band, for drill-down."""
    features = [c for c in scored.columns if c not in ("prediction", "label", "prediction_timestamp")]
    return scored.select(
        *features, "prediction", "label",
        _band("prediction", DETAIL_BANDS, "100K+").alias("spend_band"))


def spend_best_model(comparison: DataFrame, metric: str = "rmse") -> DataFrame:
    """The row with the lowest metric, ties to the smaller model name."""
    return comparison.orderBy(F.col(metric).asc(), F.col("model").asc()).limit(1)


def spend_tuning_gain(baseline: DataFrame, tuned: DataFrame) -> DataFrame:
    """From one-row metrics (rmse) of a baseline and a tuned model: improvement
    and improvement percentage."""
    b = baseline.select(F.col("rmse").alias("baseline_rmse"))
    t = tuned.select(F.col("rmse").alias("tuned_rmse"))
    both = b.crossJoin(t)
    improvement = F.col("baseline_rmse") - F.col("tuned_rmse")
    return both.select("baseline_rmse", "tuned_rmse", improvement.alias("improvement"),
                       F.when(F.col("baseline_rmse") != 0, improvement / F.col("baseline_rmse") * 100)
                       .alias("improvement_percent"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views, with the default as_of
# and seed of the jobs.

def _spend_sql():
    from tillsight.functions.sqltext import key_hash_sql
    from tillsight.operators.silver import SILVER_ORDERS_SQL
    from tillsight.params import DEFAULT_AS_OF, DEFAULT_SEED

    order = ", ".join(ORDER_SEQUENCE)
    features = f"""WITH silver_orders AS ({SILVER_ORDERS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {order}) AS seq,
             count(*) OVER (PARTITION BY customer_id) AS cnt
      FROM silver_orders WHERE order_status = 'Completed'),
h AS (SELECT *, seq <= floor(0.8 * cnt) AS hist FROM n),
pay AS (SELECT customer_id, payment_method AS v, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) AS r
        FROM h WHERE hist GROUP BY customer_id, payment_method),
chan AS (SELECT customer_id, sales_channel AS v, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, sales_channel) AS r
         FROM h WHERE hist GROUP BY customer_id, sales_channel),
agg AS (SELECT customer_id, count(*) FILTER (WHERE hist) AS hto,
               CAST(sum(CAST(total_amount AS DECIMAL(38,6))) FILTER (WHERE hist) AS DOUBLE) AS hts,
               max(total_amount) FILTER (WHERE hist) AS hmax, min(total_amount) FILTER (WHERE hist) AS hmin,
               coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,6))) FILTER (WHERE NOT hist) AS DOUBLE), 0.0) AS fut
        FROM h GROUP BY customer_id HAVING count(*) FILTER (WHERE hist) > 0)
SELECT c.customer_id, c.customer_name, c.email, c.phone, c.city, c.state, c.registration_date, c.loyalty_level,
       c.last_updated, CAST(DATE '{DEFAULT_AS_OF}' - c.registration_date AS INTEGER) AS customer_tenure_days,
       agg.hto AS historical_total_orders, agg.hts AS historical_total_spend,
       agg.hts / agg.hto AS historical_avg_order_value, agg.hmax AS historical_max_order,
       agg.hmin AS historical_min_order, pay.v AS preferred_payment_method, chan.v AS preferred_sales_channel,
       agg.fut AS future_customer_spend
FROM (SELECT DISTINCT * FROM bronze_customers) c
JOIN agg ON c.customer_id = agg.customer_id
JOIN pay ON pay.customer_id = agg.customer_id AND pay.r = 1
JOIN chan ON chan.customer_id = agg.customer_id AND chan.r = 1"""

    def labels(col):
        return (f"(SELECT list(v ORDER BY n DESC, v ASC) FROM (SELECT {col} AS v, count(*) AS n FROM f "
                f"WHERE {col} IS NOT NULL GROUP BY {col}))")

    blocks = ", ".join(f"list_transform({labels(c)}, lambda v: CASE WHEN v = f.{c} THEN 1.0 ELSE 0.0 END)"
                       for c in CATEGORICAL_COLUMNS)
    encode = f"""WITH f AS (SELECT * FROM ({features}) WHERE customer_tenure_days IS NOT NULL)
SELECT customer_id,
       CASE WHEN {key_hash_sql('customer_id', DEFAULT_SEED)} % 100 < 80 THEN 'train' ELSE 'test' END AS split,
       flatten([[CAST(customer_tenure_days AS DOUBLE), CAST(historical_total_orders AS DOUBLE),
                 historical_total_spend, historical_avg_order_value, historical_max_order, historical_min_order],
                {blocks}]) AS features,
       future_customer_spend AS label
FROM f"""
    return features, encode


SPEND_FEATURE_TABLE_SQL, SPEND_ENCODE_SPLIT_SQL = _spend_sql()

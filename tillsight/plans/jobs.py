"""One job per report, each a function of (spark, source_dir).

A job reads the raw tables it needs from ``source_dir`` with their declared
schemas and runs the cleaning and the report. Most jobs publish their result as a named
table, which later queries can read by name, and return the stored rows. The business
date and run time come from :mod:`tillsight.params`.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.ml import drift
from tillsight.ml import forecast as fc_ml
from tillsight.ml import forecast_ranges as fc_ranges
from tillsight.ml import risk as risk_ml
from tillsight.ml import segments as seg_ml
from tillsight.ml import spend as spend_ml
from tillsight.operators import active_customers, approx, cohorts
from tillsight.operators import customers as cust
from tillsight.operators import inventory as inv
from tillsight.operators import identity, loyalty_history, order_lines
from tillsight.operators import products as prod
from tillsight.operators import purchasing
from tillsight.operators import quality as dq
from tillsight.operators import restatements, rules, sales
from tillsight.operators import silver
from tillsight.operators import suppliers as sup
from tillsight.params import DEFAULT_SEED, job_as_of, job_run_ts
from tillsight.session import checkpointed, run_folder
from tillsight.sources.bronze import BRONZE_TABLES, read_bronze, read_bronze_tables, table_path
from tillsight.sources import versions
from tillsight.sources.sinks import lasting_view, origin_key, publish_table, published_as, published_from
from tillsight.streaming import orders as order_stream
from tillsight.streaming import visits


CLEANING = {
    "silver_orders": ("bronze_orders", lambda raw, src: silver.silver_orders(raw, src.as_of)),
    "silver_order_items": ("bronze_order_items", lambda raw, src: silver.silver_order_items(raw)),
    "silver_inventory": ("bronze_inventory", lambda raw, src: silver.silver_inventory(raw, src.as_of)),
    "silver_suppliers": ("bronze_suppliers", lambda raw, src: silver.silver_suppliers(raw, src.as_of)),
    "silver_product_suppliers": ("bronze_product_suppliers", lambda raw, src: silver.silver_product_suppliers(raw)),
    "silver_purchase_orders": ("bronze_purchase_orders", lambda raw, src: silver.silver_purchase_orders(raw, src.as_of, src.seed)),
    "silver_purchase_order_items": ("bronze_purchase_order_items", lambda raw, src: silver.silver_purchase_order_items(raw)),
}


class Sources:
    """Raw and cleaned tables of one source folder, built lazily and shared
    within a job so each cleaning plan is declared once.

    A cleaned table is read as published, if it was made from the same raw files with the same
    settings; else it is cleaned anew as part of the job's own plan."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED):
        self.spark, self.source_dir = spark, source_dir
        self.as_of = as_of or job_as_of(spark)
        self.seed = seed
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return self._memo(f"raw:{name}", lambda: read_bronze(self.spark, self.source_dir, name))

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def cleaned(self, name: str) -> DataFrame:
        """A silver table, cleaned from its raw table."""
        raw, clean = CLEANING[name]
        return clean(self.raw(raw), self)

    def origin(self, name: str) -> str:
        """What a silver table depends on, as a short key."""
        return origin_key(self.spark, table_path(self.source_dir, CLEANING[name][0]), self.as_of, self.seed)

    def _silver(self, name: str) -> DataFrame:
        return self._memo(name, lambda: published_from(self.spark, name, lambda: self.origin(name)) or self.cleaned(name))

    @property
    def orders(self) -> DataFrame:
        return self._silver("silver_orders")

    @property
    def current_orders(self) -> DataFrame:
        """One row per order, its latest arrival."""
        return self._memo("current", lambda: order_stream.latest_per_order(self.orders))

    @property
    def order_items(self) -> DataFrame:
        return self._silver("silver_order_items")

    @property
    def inventory(self) -> DataFrame:
        return self._silver("silver_inventory")

    @property
    def understocked_inventory(self) -> DataFrame:
        """Stock records including those below their reorder level."""
        return self._memo("understocked", lambda: silver.silver_inventory(
            self.raw("bronze_inventory"), self.as_of, keep_understocked=True))

    @property
    def suppliers(self) -> DataFrame:
        return self._silver("silver_suppliers")

    @property
    def product_suppliers(self) -> DataFrame:
        return self._silver("silver_product_suppliers")

    @property
    def purchase_orders(self) -> DataFrame:
        return self._silver("silver_purchase_orders")

    @property
    def purchase_order_items(self) -> DataFrame:
        return self._silver("silver_purchase_order_items")

    @property
    def customers(self) -> DataFrame:
        return self.raw("bronze_customers")

    @property
    def products(self) -> DataFrame:
        return self.raw("bronze_products")

    @property
    def stores(self) -> DataFrame:
        return self.raw("bronze_stores")


# --- silver -----------------------------------------------------------------

def _publish_silver(spark, source_dir, name):
    src = Sources(spark, source_dir)
    return publish_table(src.cleaned(name), name, src.origin(name))


def silver_orders(spark, source_dir):
    return _publish_silver(spark, source_dir, "silver_orders")


def silver_order_items(spark, source_dir):
    return _publish_silver(spark, source_dir, "silver_order_items")


def silver_inventory(spark, source_dir):
    return _publish_silver(spark, source_dir, "silver_inventory")


def silver_suppliers(spark, source_dir):
    return _publish_silver(spark, source_dir, "silver_suppliers")


def silver_product_suppliers(spark, source_dir):
    return _publish_silver(spark, source_dir, "silver_product_suppliers")


def silver_purchase_orders(spark, source_dir):
    return _publish_silver(spark, source_dir, "silver_purchase_orders")


def silver_purchase_order_items(spark, source_dir):
    return _publish_silver(spark, source_dir, "silver_purchase_order_items")


# --- data quality -------------------------------------------------------------

def dq_duplicate_count(spark, source_dir):
    return dq.dq_duplicate_count(read_bronze_tables(spark, source_dir))


def dq_inventory_rule_violations(spark, source_dir):
    return dq.dq_inventory_rule_violations(read_bronze(spark, source_dir, "bronze_inventory"))


def dq_unsummable_orders(spark, source_dir):
    return dq.dq_unsummable_orders(read_bronze(spark, source_dir, "bronze_orders"))


def dq_null_profile(spark, source_dir):
    return dq.dq_null_profile(read_bronze_tables(spark, source_dir))


def dq_table_audit(spark, source_dir):
    return dq.dq_table_audit(spark, list(BRONZE_TABLES), lambda name: table_path(source_dir, name))


def dq_declared_rules(spark, source_dir):
    """Every id of a raw table must exist in its own table, and stock levels must be in order."""
    return rules.rule_violations(read_bronze_tables(spark, source_dir))


def silver_row_accounting(spark, source_dir):
    """What became of every raw row that cleaning receives. Refused rows are published, as received and
    with the reason, as ``quarantine_<raw table>``."""
    as_of = job_as_of(spark)
    cleaners = {
        "bronze_orders": partial(silver.silver_orders, as_of=as_of),
        "bronze_order_items": silver.silver_order_items,
        "bronze_inventory": partial(silver.silver_inventory, as_of=as_of),
        "bronze_suppliers": partial(silver.silver_suppliers, as_of=as_of),
        "bronze_product_suppliers": silver.silver_product_suppliers,
        "bronze_purchase_orders": partial(silver.silver_purchase_orders, as_of=as_of),
        "bronze_purchase_order_items": silver.silver_purchase_order_items,
    }
    counts = []
    for name, clean in cleaners.items():
        judged = checkpointed(silver.judged_rows(read_bronze(spark, source_dir, name), clean))
        publish_table(judged.where("reason is not null").select("received.*", "reason"), f"quarantine_{name}")
        counts.append(silver.row_accounting(judged, name))
    return reduce(DataFrame.union, counts)


# --- sales ----------------------------------------------------------------------

def daily_sales_restatements(spark, source_dir, store: str | None = None):
    """How late orders changed each day's figures. The daily totals are published, too.

    Without the ``store`` of earlier runs, all arrivals up to the day before the last are taken in
    first, as for a new installation, then the last day's, as every night. With it, only those days that it
    hasn't yet, and its last one again."""
    raw = read_bronze(spark, source_dir, "bronze_orders")
    day = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    first, last = raw.agg(F.min(day), F.max(day)).first()
    if first is None:
        first = last = job_as_of(spark)
    if store is None:
        store = run_folder(spark, "daily-sales")
        restatements.take_in_arrivals(raw, store, first, last, job_as_of(spark))
    known = restatements.partial_sums(spark, store)
    known = known.agg(F.max("arrival_date")).first()[0] or first
    restatements.take_in_arrivals(raw, store, known, max(known, last), job_as_of(spark))
    sums = restatements.partial_sums(spark, store)
    publish_table(restatements.current_daily_sales(sums), "current_daily_sales")
    return restatements.restatements(sums)


def store_sales_versions(spark, source_dir, runs=None, keep_days: int = 100):
    """Publish ranked store sales for several business dates as versions of ``store_sales``.

    ``runs`` lists (run time in UTC, as_of); by default the ends of the last six months, then the
    session's business date, each run on the day after."""
    as_of = job_as_of(spark)
    if runs is None:
        ends = [as_of.replace(day=1) - dt.timedelta(days=1)]
        while len(ends) < 6:
            ends.append(ends[-1].replace(day=1) - dt.timedelta(days=1))
        runs = [(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), day) for day in [*reversed(ends), as_of]]
    s = Sources(spark, source_dir, max(day for _, day in runs))
    totals = checkpointed(sales.store_day_totals(s.orders))
    for run_ts, day in runs:
        versions.publish_version(sales.sales_store_rank_share(sales.sales_by_store_until(totals, s.stores, day)), "store_sales", run_ts)
    versions.expire_versions(spark, "store_sales", keep_days)
    return versions.read_versions(spark, "store_sales")


@published_as("gold_daily_sales")
def sales_daily(spark, source_dir):
    return sales.sales_daily(Sources(spark, source_dir).orders)


@published_as("gold_monthly_sales")
def sales_monthly(spark, source_dir):
    return sales.sales_monthly(Sources(spark, source_dir).orders)


@published_as("gold_sales_channel_performance")
def sales_by_channel(spark, source_dir):
    return sales.sales_by_channel(Sources(spark, source_dir).orders)


@published_as("gold_sales_summary")
def sales_summary(spark, source_dir):
    return sales.sales_summary(Sources(spark, source_dir).orders)


@published_as("gold_order_status_performance")
def sales_by_status(spark, source_dir):
    return sales.sales_by_status(Sources(spark, source_dir).orders)


def sales_completed_orders(spark, source_dir): return sales.completed_orders(Sources(spark, source_dir).orders)


@published_as("gold_store_totals")
def sales_by_store(spark, source_dir):
    s = Sources(spark, source_dir)
    return sales.sales_by_store(s.orders, s.stores)


@published_as("gold_store_monthly_sales")
def sales_store_monthly(spark, source_dir):
    s = Sources(spark, source_dir)
    return sales.sales_store_monthly(s.orders, s.stores)


@published_as("gold_state_sales")
def sales_by_state(spark, source_dir):
    s = Sources(spark, source_dir)
    return sales.sales_by_state(s.orders, s.stores)


@published_as("gold_top_stores")
def sales_top_stores(spark, source_dir):
    return sales.sales_top_stores(sales_by_store(spark, source_dir))


@published_as("gold_bottom_stores")
def sales_bottom_stores(spark, source_dir):
    return sales.sales_bottom_stores(sales_by_store(spark, source_dir))


@published_as("gold_store_sales")
def sales_store_rank_share(spark, source_dir):
    return sales.sales_store_rank_share(sales_by_store(spark, source_dir))


def store_revenue_views(spark, source_dir):
    """Publish ranked store sales, with views of the best and the worst ten stores over them.

    With a catalog that outlives the application, such as a Hive metastore, so do the table and views."""
    sales_store_rank_share(spark, source_dir)
    views = [lasting_view(spark, name, query).select(F.lit(name).alias("view_name"), "*")
             for name, query in sales.STORE_REVENUE_VIEWS.items()]
    return views[0].union(views[1])


# --- customers ------------------------------------------------------------------

@published_as("gold_customer_metrics")
def customer_loyalty_metrics(spark, source_dir):
    return cust.customer_loyalty_metrics(Sources(spark, source_dir).customers)


def customer_repeat(spark, source_dir):
    return cust.customer_repeat(Sources(spark, source_dir).orders)


@published_as("gold_customer_summary")
def customer_summary(spark, source_dir):
    s = Sources(spark, source_dir)
    return cust.customer_summary(s.customers, s.orders)


def customer_purchase_totals(spark, source_dir):
    s = Sources(spark, source_dir)
    return cust.customer_purchase_totals(s.customers, s.orders)


@published_as("gold_customer_purchase_summary")
def customer_purchase_summary(spark, source_dir):
    s = Sources(spark, source_dir)
    return cust.customer_purchase_summary(s.customers, s.orders)


@published_as("gold_loyalty_revenue")
def loyalty_revenue_history(spark, source_dir):
    s = Sources(spark, source_dir)
    versions = publish_table(loyalty_history.customer_versions(s.customers), "customer_history")
    return loyalty_history.loyalty_revenue_history(s.current_orders, versions)


@published_as("gold_customer_cohorts")
def customer_cohort_retention(spark, source_dir):
    return cohorts.customer_cohort_retention(Sources(spark, source_dir).current_orders)


# --- products -------------------------------------------------------------------

@published_as("gold_product_gross_margin")
def fifo_gross_margin(spark, source_dir):
    """Monthly gross profit per product, the units bought first being sold first."""
    s = Sources(spark, source_dir)
    return purchasing.fifo_gross_margin(s.current_orders, s.order_items, s.purchase_orders, s.purchase_order_items)


@published_as("gold_product_performance")
def product_performance(spark, source_dir):
    s = Sources(spark, source_dir)
    return prod.product_performance(s.order_items, s.products)


@published_as("gold_top_selling_products")
def product_top_selling(spark, source_dir):
    return prod.product_top_selling(product_performance(spark, source_dir))


@published_as("gold_product_category_performance")
def product_category_performance(spark, source_dir):
    s = Sources(spark, source_dir)
    return prod.product_category_performance(s.order_items, s.products)


@published_as("gold_product_summary")
def product_summary(spark, source_dir):
    return prod.product_summary(Sources(spark, source_dir).order_items)


@published_as("gold_product_pairs")
def products_bought_together(spark, source_dir):
    return order_lines.products_bought_together(Sources(spark, source_dir).order_items)


@published_as("gold_order_line_issues")
def order_line_reconciliation(spark, source_dir):
    s = Sources(spark, source_dir)
    return order_lines.order_line_reconciliation(s.current_orders, s.order_items)


# --- inventory ------------------------------------------------------------------

@published_as("gold_inventory_summary")
def inventory_summary(spark, source_dir):
    return inv.inventory_summary(Sources(spark, source_dir).inventory)


def inventory_by_store(spark, source_dir):
    s = Sources(spark, source_dir)
    return inv.inventory_by_store(s.inventory, s.stores)


def inventory_by_product(spark, source_dir):
    s = Sources(spark, source_dir)
    return inv.inventory_by_product(s.inventory, s.products)


def inventory_store_coverage(spark, source_dir):
    s = Sources(spark, source_dir)
    return inv.inventory_store_coverage(s.inventory, s.products)


@published_as("gold_inventory_metrics")
def inventory_metrics(spark, source_dir):
    s = Sources(spark, source_dir)
    return inv.inventory_metrics(s.inventory, s.products, s.stores)


@published_as("gold_low_stock_products")
def inventory_low_stock(spark, source_dir):
    s = Sources(spark, source_dir)
    return inv.inventory_low_stock(s.inventory, s.products, s.stores)


@published_as("gold_stock_cover")
def inventory_stock_cover(spark, source_dir):
    s = Sources(spark, source_dir)
    return order_lines.inventory_stock_cover(s.understocked_inventory, s.current_orders, s.order_items, s.as_of)


# --- suppliers ------------------------------------------------------------------

@published_as("gold_procurement_metrics")
def procurement_metrics(spark, source_dir):
    s = Sources(spark, source_dir)
    return sup.procurement_metrics(s.purchase_orders, s.purchase_order_items)


@published_as("gold_supplier_performance")
def supplier_performance(spark, source_dir):
    s = Sources(spark, source_dir)
    return sup.supplier_performance(s.purchase_orders, s.suppliers, s.purchase_order_items)


@published_as("gold_supplier_summary")
def supplier_summary(spark, source_dir):
    return sup.supplier_summary(Sources(spark, source_dir).suppliers)


@published_as("gold_supplier_dependency")
def supplier_dependency(spark, source_dir):
    s = Sources(spark, source_dir)
    return sup.supplier_dependency(s.product_suppliers, s.suppliers)


@published_as("gold_supplier_risk_products")
def supplier_single_source_products(spark, source_dir):
    return sup.supplier_single_source_products(Sources(spark, source_dir).product_suppliers)


# --- customer spend prediction ------------------------------------------------


@published_as("customer_spend_ml_features")
def spend_feature_table(spark, source_dir):
    s = Sources(spark, source_dir)
    return spend_ml.spend_feature_table(s.customers, s.orders, s.as_of)


def spend_encode_split(spark, source_dir):
    """Encoded customers, published whole and as the tables ``customer_spend_train`` and ``customer_spend_test``."""
    rows = publish_table(spend_ml.spend_encode_split(spend_feature_table(spark, source_dir), DEFAULT_SEED,
                                                     model_path=run_folder(spark, "models/spend_encoding")), "customer_spend_splits")
    for split in ("train", "test"):
        publish_table(rows.where(F.col("split") == split), f"customer_spend_{split}")
    return rows


def spend_feature_drift(spark, source_dir, base_as_of=None):
    """How far the spend model's inputs have shifted since ``base_as_of``, by default a year earlier."""
    s = Sources(spark, source_dir)
    base_as_of = base_as_of or spark.range(1).select(F.add_months(F.lit(s.as_of), -12)).first()[0]
    at = lambda day: checkpointed(spend_ml.spend_feature_table(s.customers, s.orders.where(F.col("order_date") <= F.lit(day)), day))
    return drift.spend_feature_drift(at(base_as_of), at(s.as_of))


# --- customer segmentation -------------------------------------------------------


@published_as("customer_cluster_features")
def segment_feature_table(spark, source_dir):
    return seg_ml.segment_feature_table(customer_purchase_summary(spark, source_dir))


def segment_k_sweep(spark, source_dir):
    return seg_ml.segment_k_sweep(segment_feature_table(spark, source_dir),
                                  seed=DEFAULT_SEED)


@published_as("customer_segments")
def segment_assign(spark, source_dir):
    features = segment_feature_table(spark, source_dir)
    return seg_ml.segment_assign(features, seg_ml.segment_k_sweep(features, seed=DEFAULT_SEED), seed=DEFAULT_SEED)


def segment_centers(spark, source_dir):
    features = segment_feature_table(spark, source_dir)
    k = seg_ml.best_k(seg_ml.segment_k_sweep(features, seed=DEFAULT_SEED))
    return seg_ml.segment_centers(seg_ml.assign_segments(features, k, DEFAULT_SEED))


# --- inventory risk ----------------------------------------------------------------


@published_as("inventory_risk_features")
def risk_feature_table(spark, source_dir):
    s = Sources(spark, source_dir)
    return risk_ml.risk_feature_table(s.inventory, s.products, s.stores, s.as_of)


def inventory_risk_shortages(spark, source_dir):
    """Risk features that keep stock below its reorder level."""
    s = Sources(spark, source_dir)
    return risk_ml.risk_feature_table(s.understocked_inventory, s.products, s.stores, s.as_of)


@published_as("inventory_model_comparison")
def risk_model_comparison(spark, source_dir):
    return risk_ml.risk_model_comparison(risk_feature_table(spark, source_dir), DEFAULT_SEED)


@published_as("inventory_batch_predictions")
def risk_batch_score(spark, source_dir):
    """Train the forest, save it, reload it and score every record.

    The records it wasn't trained on are also published alone, as ``inventory_risk_predictions``."""
    features = risk_feature_table(spark, source_dir)
    path = run_folder(spark, "models/inventory_risk_forest")
    risk_ml.risk_train_forest(features, DEFAULT_SEED).write().overwrite().save(path)
    unseen = risk_ml.risk_split(features, DEFAULT_SEED).where(F.col("split") == "test")
    publish_table(risk_ml.risk_batch_score(path, unseen), "inventory_risk_predictions")
    return risk_ml.risk_batch_score(path, features)


@published_as("inventory_dashboard_summary")
def risk_dashboard_summary(spark, source_dir):
    return risk_ml.risk_dashboard_summary(risk_feature_table(spark, source_dir))


@published_as("inventory_category_summary")
def risk_by_category(spark, source_dir):
    return risk_ml.risk_by_category(risk_feature_table(spark, source_dir))


@published_as("inventory_store_summary")
def risk_by_store(spark, source_dir):
    return risk_ml.risk_by_store(risk_feature_table(spark, source_dir))


@published_as("inventory_risk_distribution")
def risk_distribution(spark, source_dir):
    return risk_ml.risk_distribution(risk_feature_table(spark, source_dir))


# --- revenue forecasting -----------------------------------------------------------

STORE_SERIES = ["store_id"]


@published_as("sales_forecast_features")
def forecast_feature_table(spark, source_dir):
    return fc_ml.forecast_features(fc_ml.monthly_series(Sources(spark, source_dir).orders, []), [])


@published_as("store_forecast_features")
def forecast_store_features(spark, source_dir):
    return fc_ml.forecast_features(fc_ml.monthly_series(Sources(spark, source_dir).orders, STORE_SERIES),
                                   STORE_SERIES)


@published_as("sales_forecast_model_comparison")
def forecast_model_comparison(spark, source_dir):
    return fc_ml.forecast_model_comparison(forecast_store_features(spark, source_dir), STORE_SERIES,
                                           DEFAULT_SEED)


@published_as("best_sales_forecast_model")
def forecast_fit(spark, source_dir):
    return fc_ml.forecast_fit(forecast_store_features(spark, source_dir), STORE_SERIES)


@published_as("sales_forecast_predictions")
def forecast_fitted_errors(spark, source_dir):
    features = forecast_store_features(spark, source_dir)
    return fc_ml.forecast_fitted_errors(features, fc_ml.forecast_fit(features, STORE_SERIES), STORE_SERIES)


@published_as("future_sales_forecast")
def forecast_future(spark, source_dir):
    return fc_ml.forecast_future(forecast_store_features(spark, source_dir), STORE_SERIES)


@published_as("sales_forecast_dashboard")
def forecast_dashboard(spark, source_dir):
    return fc_ml.forecast_dashboard(forecast_future(spark, source_dir), STORE_SERIES, job_run_ts(spark))


@published_as("sales_forecast_dashboard_summary")
def forecast_dashboard_summary(spark, source_dir):
    return fc_ml.forecast_dashboard_summary(forecast_dashboard(spark, source_dir), STORE_SERIES, job_run_ts(spark))


def chain_revenue_forecast(spark, source_dir):
    """Six months ahead for the whole chain, as dashboard rows. The projection and its summary are published too."""
    run_ts = job_run_ts(spark)
    future = publish_table(fc_ml.forecast_future(forecast_feature_table(spark, source_dir), []), "chain_future_forecast")
    dashboard = publish_table(fc_ml.forecast_dashboard(future, [], run_ts), "chain_forecast_dashboard")
    publish_table(fc_ml.forecast_dashboard_summary(dashboard, [], run_ts), "chain_forecast_dashboard_summary")
    return dashboard


@published_as("reconciled_sales_forecast")
def forecast_reconciled(spark, source_dir):
    """Store and chain forecasts that add up."""
    return fc_ml.reconciled_forecasts(forecast_future(spark, source_dir), chain_revenue_forecast(spark, source_dir))


@published_as("sales_forecast_ranges")
def forecast_ranges(spark, source_dir):
    """Store forecasts with a range that holds nine times in ten. The errors of earlier forecasts are published, too."""
    features = forecast_store_features(spark, source_dir)
    backtest = publish_table(fc_ranges.forecast_backtest(features), "sales_forecast_backtest")
    return fc_ranges.forecast_ranges(fc_ml.forecast_future(features, STORE_SERIES), backtest)


@published_as("chain_forecast_model_comparison")
def forecast_best_model(spark, source_dir):
    """Four models of the chain's monthly revenue, best first."""
    return fc_ml.forecast_best_model(forecast_feature_table(spark, source_dir), [], DEFAULT_SEED)


# --- spend models ---------------------------------------------------------------------


@published_as("model_comparison_results")
def spend_model_comparison(spark, source_dir):
    return spend_ml.spend_model_comparison(spend_encode_split(spark, source_dir),
                                           DEFAULT_SEED)


@published_as("tuned_customer_spend_model")
def spend_tune_forest(spark, source_dir):
    """Tune the forest, save the refit model for batch scoring, report test error."""
    rows = spend_encode_split(spark, source_dir)
    model, report = spend_ml.spend_tune_forest(rows, DEFAULT_SEED)
    model.write().overwrite().save(run_folder(spark, "models/spend_tuned_forest"))
    return report


@published_as("customer_spend_scored")
def spend_scored_feature_rows(spark, source_dir):
    """Fit and save the encoding with the 100-tree spend forest, then load both by path and score the test rows."""
    features = spend_feature_table(spark, source_dir)
    encoding, encoded = spend_ml.spend_encode(features)
    forest = spend_ml.spend_train_forest(spend_ml.spend_split(encoded, DEFAULT_SEED), DEFAULT_SEED)
    path = run_folder(spark, "models/spend_scoring")
    PipelineModel(stages=[*encoding.stages, *forest.stages]).write().save(path)
    return spend_ml.spend_score_features(path, features, job_run_ts(spark), DEFAULT_SEED)


@published_as("customer_spend_predictions")
def spend_batch_score(spark, source_dir):
    """The predictions of ``spend_scored_feature_rows`` without the customers' features."""
    return spend_scored_feature_rows(spark, source_dir).select("customer_id", "label", "prediction", "prediction_timestamp")


# --- approximate reports ---------------------------------------------------------------


@published_as("customer_identities")
def customer_identity_groups(spark, source_dir):
    """Which customer ids belong to one person."""
    return identity.customer_identity_groups(read_bronze(spark, source_dir, "bronze_customers"))


def rolling_active_customers(spark, source_dir):
    """Distinct customers of the last 7, 30 and 365 days, from the published table ``customer_summaries``."""
    days = checkpointed(active_customers.daily_summaries(Sources(spark, source_dir).orders))
    return active_customers.rolling_active_customers(publish_table(active_customers.merged_summaries(days), "customer_summaries"))


def approx_daily_distinct_customers(spark, source_dir):
    return approx.approx_daily_distinct_customers(Sources(spark, source_dir).orders)


def approx_store_order_value_quantiles(spark, source_dir):
    return approx.approx_store_order_value_quantiles(Sources(spark, source_dir).orders)


# --- streaming -------------------------------------------------------------------------
# Give these jobs the ``folder`` of an earlier run to go on from where it stopped.


def orders_stream_to_silver(spark, source_dir, folder: str | None = None):
    """Run the cleaning stream over the raw order feed until caught up and
    return the streamed silver table."""
    base = folder or run_folder(spark, "streams/orders_to_silver")
    order_stream.run_silver_stream(spark, table_path(source_dir, "bronze_orders"), f"{base}/silver_orders",
                                   f"{base}/_checkpoint", job_as_of(spark))
    return order_stream.streamed_silver_orders(spark, f"{base}/silver_orders")


def orders_stream_daily_revenue(spark, source_dir, folder: str | None = None):
    base = folder or run_folder(spark, "streams/orders_daily_revenue")
    order_stream.run_silver_stream(spark, table_path(source_dir, "bronze_orders"), f"{base}/silver_orders",
                                   f"{base}/_checkpoint", job_as_of(spark), daily_path=f"{base}/daily_deltas")
    return order_stream.streamed_daily_revenue(spark, f"{base}/daily_deltas")


def orders_upsert_latest(spark, source_dir, folder: str | None = None):
    base = folder or run_folder(spark, "streams/orders_current")
    order_stream.run_upsert_stream(spark, table_path(source_dir, "bronze_orders"), f"{base}/current_orders",
                                   f"{base}/_checkpoint", job_as_of(spark))
    return order_stream.current_orders(spark, f"{base}/current_orders")


@published_as("customer_visits")
def customer_visits(spark, source_dir, folder: str | None = None):
    """Take in the stream of events until caught up and return all visits."""
    base = folder or run_folder(spark, "streams/customer_visits")
    visits.run_visit_stream(spark, table_path(source_dir, "events"), base)
    return visits.customer_visits(spark, base)


def inventory_shortages(spark, source_dir):
    s = Sources(spark, source_dir)
    return inv.inventory_shortages(s.understocked_inventory, s.products, s.stores)


@published_as("replenishment_plan")
def replenishment_plan(spark, source_dir):
    """What to buy next, from whom, and at what cost."""
    s = Sources(spark, source_dir)
    return purchasing.replenishment_plan(s.understocked_inventory, s.purchase_orders, s.purchase_order_items, s.product_suppliers, s.suppliers)

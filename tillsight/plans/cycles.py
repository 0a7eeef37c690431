"""End-to-end runs: the nightly silver/gold refresh and the three ML cycles.

Each run writes its tables under a warehouse folder (by default a new folder
under the session's shared storage root), reads written tables back for later
steps so every step starts from stored data rather than a growing lineage, and
returns an audit of the tables it wrote: existence and row counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.ml import forecast as fc
from tillsight.ml import risk as rk
from tillsight.ml import segments as sg
from tillsight.ml import spend as sp
from tillsight.operators import customers as cust
from tillsight.operators import inventory as inv
from tillsight.operators import products as prod
from tillsight.operators import quality as dq
from tillsight.operators import sales
from tillsight.operators import suppliers as sup
from tillsight.params import DEFAULT_SEED, job_run_ts
from tillsight.plans.jobs import CLEANING, STORE_SERIES, Sources
from tillsight.session import run_folder, side_by_side
from tillsight.sources.sinks import append_table, overwrite_table, read_table, replace_view, table_location


class Warehouse:
    """Tables written by one run, by layer and name."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark, self.root = spark, root or run_folder(spark, "warehouse")
        self.written: dict[str, str] = {}

    def put(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        overwrite_table(df, self.root, layer, name, partition_by=partition_by)
        self.written[name] = layer
        return read_table(self.spark, self.root, layer, name).select(*df.columns)

    def put_all(self, layer: str, tables: dict[str, DataFrame]) -> None:
        """Write tables that don't need each other, several at a time."""
        self.written.update(dict.fromkeys(tables, layer))
        side_by_side(self.spark, [partial(overwrite_table, df, self.root, layer, name) for name, df in tables.items()])

    def append(self, layer: str, name: str, df: DataFrame, commit: str) -> DataFrame:
        append_table(df, self.root, layer, name, commit)
        self.written[name] = layer
        return read_table(self.spark, self.root, layer, name)

    def audit(self) -> DataFrame:
        return dq.dq_table_audit(self.spark, list(self.written),
                                 lambda name: table_location(self.root, self.written[name], name))


# Silver tables stored partitioned by a date, with the key that splits a hot date.
DATE_PARTITIONED = {"silver_orders": ("order_date", "order_id"),
                    "silver_purchase_orders": ("purchase_order_date", "purchase_order_id")}


def refresh_silver(src: Sources, wh: Warehouse) -> dict[str, DataFrame]:
    """Write the seven silver tables and return them as stored.

    Orders and purchase orders are partitioned by date so later reads of a date
    range prune files. They are range-partitioned on (date, id) first: each task
    then writes a contiguous range of dates, and a hot date spans several tasks.
    Several tables are written at a time."""
    def write(name: str) -> DataFrame:
        df = src.cleaned(name)
        if name in DATE_PARTITIONED:
            date, key = DATE_PARTITIONED[name]
            return wh.put("silver", name, df.repartitionByRange(date, key), partition_by=[date])
        return wh.put("silver", name, df)
    wh.written.update(dict.fromkeys(CLEANING, "silver"))  # the audit lists them in this order
    return dict(zip(CLEANING, side_by_side(src.spark, [partial(write, name) for name in CLEANING])))


def refresh_gold(s: dict[str, DataFrame], customers: DataFrame, products: DataFrame, stores: DataFrame,
                 wh: Warehouse) -> None:
    """Write every gold KPI table from stored silver tables."""
    orders, items, stock = s["silver_orders"], s["silver_order_items"], s["silver_inventory"]
    store_sales = wh.put("gold", "gold_store_sales", sales.sales_store_rank_share(sales.sales_by_store(orders, stores)))
    base_store_sales = store_sales.drop("revenue_rank", "revenue_contribution_pct")
    performance = wh.put("gold", "gold_product_performance", prod.product_performance(items, products))
    gold = {
        "gold_daily_sales": sales.sales_daily(orders),
        "gold_monthly_sales": sales.sales_monthly(orders),
        "gold_sales_channel_performance": sales.sales_by_channel(orders),
        "gold_sales_summary": sales.sales_summary(orders),
        "gold_order_status_performance": sales.sales_by_status(orders),
        "gold_store_monthly_sales": sales.sales_store_monthly(orders, stores),
        "gold_state_sales": sales.sales_by_state(orders, stores),
        "gold_top10_store_revenue": sales.sales_top_stores(base_store_sales),
        "gold_bottom10_store_revenue": sales.sales_bottom_stores(base_store_sales),
        "gold_customer_metrics": cust.customer_loyalty_metrics(customers),
        "gold_customer_summary": cust.customer_summary(customers, orders),
        "gold_customer_purchase_summary": cust.customer_purchase_summary(customers, orders),
        "gold_top_selling_products": prod.product_top_selling(performance),
        "gold_product_category_performance": prod.product_category_performance(items, products),
        "gold_product_summary": prod.product_summary(items),
        "gold_inventory_summary": inv.inventory_summary(stock),
        "gold_inventory_by_store": inv.inventory_by_store(stock, stores),
        "gold_inventory_by_product": inv.inventory_by_product(stock, products),
        "gold_inventory_store_coverage": inv.inventory_store_coverage(stock, products),
        "gold_inventory_metrics": inv.inventory_metrics(stock, products, stores),
        "gold_low_stock_products": inv.inventory_low_stock(stock, products, stores),
        "gold_procurement_metrics": sup.procurement_metrics(s["silver_purchase_orders"],
                                                            s["silver_purchase_order_items"]),
        "gold_supplier_performance": sup.supplier_performance(s["silver_purchase_orders"], s["silver_suppliers"],
                                                              s["silver_purchase_order_items"]),
        "gold_supplier_summary": sup.supplier_summary(s["silver_suppliers"]),
        "gold_supplier_dependency": sup.supplier_dependency(s["silver_product_suppliers"], s["silver_suppliers"]),
        "gold_supplier_risk_products": sup.supplier_single_source_products(s["silver_product_suppliers"]),
    }
    wh.put_all("gold", gold)
    replace_view(read_table(wh.spark, wh.root, "gold", "gold_top10_store_revenue"), "top10_store_revenue")
    replace_view(read_table(wh.spark, wh.root, "gold", "gold_bottom10_store_revenue"), "bottom10_store_revenue")


def nightly_retail_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every silver and gold table from the raw tables in dependency
    order, then audit that all of them exist, with their row counts."""
    src, wh = Sources(spark, source_dir), Warehouse(spark, warehouse)
    stored = refresh_silver(src, wh)
    refresh_gold(stored, src.customers, src.products, src.stores, wh)
    return wh.audit()


def spend_prediction_cycle(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           grid: dict = sp.TUNING_GRID) -> DataFrame:
    """Features, encoding and split, four-model comparison, forest tuning, a saved
    scoring pipeline (encoding + tuned forest), batch scoring of the test
    customers, health monitoring and the dashboard tables."""
    src, wh = Sources(spark, source_dir), Warehouse(spark, warehouse)
    run_ts = job_run_ts(spark)
    features = wh.put("gold", "customer_spend_ml_features", sp.spend_feature_table(src.customers, src.orders,
                                                                                   src.as_of))
    encoding, encoded = sp.spend_encode(features)
    encoding.write().overwrite().save(f"{wh.root}/models/spend_encoding")
    split = wh.put("gold", "customer_spend_splits", sp.spend_split(encoded, DEFAULT_SEED))
    wh.put("gold", "customer_spend_train", split.where(F.col("split") == "train"))
    wh.put("gold", "customer_spend_test", split.where(F.col("split") == "test"))
    compared, (tuned, tuned_row) = side_by_side(spark, [partial(sp.spend_model_comparison, split, DEFAULT_SEED),
                                                        partial(sp.spend_tune_forest, split, DEFAULT_SEED, grid)])
    comparison = wh.put("gold", "model_comparison_results", compared.join(sp.spend_model_settings(spark), "model", "left"))
    wh.put("gold", "best_customer_spend_model", sp.spend_best_model(comparison).drop("settings"))
    tuned_row = wh.put("gold", "tuned_customer_spend_model", tuned_row)
    baseline = comparison.where(F.col("model") == "Random Forest").drop("settings")
    wh.put("gold", "spend_tuning_gain", sp.spend_tuning_gain(baseline, tuned_row))
    scoring_path = f"{wh.root}/models/spend_scoring"
    PipelineModel(stages=[*encoding.stages, *tuned.stages]).write().overwrite().save(scoring_path)
    scored = wh.put("gold", "customer_spend_scored", sp.spend_score_features(scoring_path, features, run_ts, DEFAULT_SEED))
    predictions = wh.put("gold", "customer_spend_predictions", scored.select(
        "customer_id", "label", "prediction", "prediction_timestamp"))
    wh.append("monitoring", "model_monitoring_results", sp.spend_model_health(predictions, run_ts), commit=str(run_ts))
    wh.put_all("gold", {
        "customer_spend_dashboard_kpi": sp.spend_dashboard_kpi(predictions, run_ts),
        "customer_spend_prediction_distribution": sp.spend_prediction_distribution(predictions),
        "customer_spend_loyalty_summary": sp.spend_loyalty_summary(scored),
        "customer_spend_top_customers": sp.spend_top_customers(predictions),
        "customer_prediction_summary": sp.spend_prediction_summary(predictions),
        "customer_spend_dashboard_detail": sp.spend_dashboard_detail(scored),
    })
    return wh.audit()


def inventory_risk_cycle(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Features and labels, four-classifier comparison, a saved forest reloaded
    for batch scoring of every record, decoding and the dashboard tables."""
    src, wh = Sources(spark, source_dir), Warehouse(spark, warehouse)
    features = wh.put("gold", "inventory_risk_features",
                      rk.risk_feature_table(src.inventory, src.products, src.stores, src.as_of))
    wh.put("gold", "inventory_model_comparison", rk.risk_model_comparison(features, DEFAULT_SEED))
    model_path = f"{wh.root}/models/inventory_risk_forest"
    rk.risk_train_forest(features, DEFAULT_SEED).write().overwrite().save(model_path)
    predictions = wh.put("gold", "inventory_batch_predictions", rk.risk_batch_score(model_path, features))
    wh.put("gold", "inventory_risk_predictions",
           rk.risk_batch_score(model_path, rk.risk_split(features, DEFAULT_SEED).where(F.col("split") == "test")))
    labels = rk.risk_labels(features)
    decoded = rk.decode_predictions(predictions, labels)
    wh.put("gold", "inventory_final_predictions", rk.risk_decode(predictions, labels))
    wh.put("gold", "inventory_risk_probabilities", rk.risk_probabilities(predictions, labels))
    wh.put("gold", "inventory_prediction_counts", rk.risk_prediction_counts(decoded))
    wh.put("gold", "inventory_confusion_matrix", rk.risk_confusion_matrix(decoded))
    wh.put("gold", "inventory_dashboard_detail", rk.risk_dashboard_detail(features, predictions, labels))
    wh.put("gold", "inventory_dashboard_summary", rk.risk_dashboard_summary(features))
    wh.put("gold", "inventory_category_summary", rk.risk_by_category(features))
    wh.put("gold", "inventory_store_summary", rk.risk_by_store(features))
    wh.put("gold", "inventory_risk_distribution", rk.risk_distribution(features))
    return wh.audit()


def customer_segmentation_cycle(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Purchase summary, scaled features, the k-means sweep, segments with the
    best k, centroids, sizes and profiles."""
    src, wh = Sources(spark, source_dir), Warehouse(spark, warehouse)
    summary = wh.put("gold", "gold_customer_purchase_summary", cust.customer_purchase_summary(src.customers,
                                                                                            src.orders))
    features = wh.put("gold", "customer_cluster_features", sg.segment_feature_table(summary))
    sweep = wh.put("gold", "customer_segment_k_sweep", sg.segment_k_sweep(features, seed=DEFAULT_SEED))
    assigned = sg.assign_segments(features, sg.best_k(sweep), DEFAULT_SEED)
    stored = wh.put("gold", "customer_segments_detail", assigned)
    wh.put("gold", "customer_segments", stored.select("customer_id", "k", "cluster"))
    wh.put("gold", "customer_segment_centers", sg.segment_centers(stored))
    wh.put("gold", "customer_segment_sizes", sg.segment_sizes(stored))
    wh.put("gold", "customer_segment_profiles", sg.segment_profile(stored))
    wh.put("gold", "customer_segment_silhouette", sg.silhouette(stored))
    return wh.audit()


def revenue_forecast_cycle(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per store: monthly roll-up, features, model comparison, least-squares fit,
    in-sample errors, six-month projection and the dashboard tables."""
    src, wh = Sources(spark, source_dir), Warehouse(spark, warehouse)
    run_ts = job_run_ts(spark)
    orders = wh.put("silver", "silver_orders", src.orders)
    chain = fc.monthly_series(orders, [])
    wh.put("gold", "sales_forecast_features", fc.forecast_features(chain, []))
    monthly = wh.put("gold", "store_monthly_revenue", fc.monthly_series(orders, STORE_SERIES))
    features = wh.put("gold", "store_forecast_features", fc.forecast_features(monthly, STORE_SERIES))
    wh.put("gold", "sales_forecast_model_comparison",
           fc.forecast_model_comparison(features, STORE_SERIES, DEFAULT_SEED))
    fits = wh.put("gold", "best_sales_forecast_model", fc.forecast_fit(features, STORE_SERIES))
    wh.put("gold", "sales_forecast_predictions", fc.forecast_fitted_errors(features, fits, STORE_SERIES))
    future = wh.put("gold", "future_sales_forecast", fc.forecast_future(features, STORE_SERIES))
    dashboard = wh.put("gold", "sales_forecast_dashboard", fc.forecast_dashboard(future, STORE_SERIES, run_ts))
    wh.put("gold", "sales_forecast_dashboard_summary",
           fc.forecast_dashboard_summary(dashboard, STORE_SERIES, run_ts))
    return wh.audit()

"""End-to-end runs write every table they promise, and the nightly refresh
writes the same gold rows as the standalone reports."""

import os

import pytest

from tests.support import rows_of_spark
from tillsight.plans import cycles, jobs
from tillsight.session import run_folder
from tillsight.sources.sinks import read_table


@pytest.fixture(scope="module")
def small(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.001")


def _all_written(audit):
    rows = audit.collect()
    assert rows and all(r["table_exists"] and r["row_count"] is not None for r in rows)
    assert rows[0]["required_tables"] == rows[0]["available_tables"] == len(rows)
    return {r["table_name"]: r["row_count"] for r in rows}


def test_nightly_refresh(spark, small):
    warehouse = run_folder(spark, "test-warehouse")
    counts = _all_written(cycles.nightly_retail_refresh(spark, small, warehouse))
    assert len(counts) == 7 + 28
    stored = read_table(spark, warehouse, "gold", "gold_store_sales")
    assert sorted(rows_of_spark(stored), key=str) == sorted(
        rows_of_spark(jobs.sales_store_rank_share(spark, small)), key=str)
    assert counts["silver_orders"] == jobs.silver_orders(spark, small).count()
    daily = read_table(spark, warehouse, "gold", "gold_daily_sales")
    assert sorted(rows_of_spark(daily), key=str) == sorted(rows_of_spark(jobs.sales_daily(spark, small)), key=str)
    assert dict(read_table(spark, warehouse, "silver", "silver_orders").dtypes)["order_date"] == "date"
    assert spark.table("top10_store_revenue").count() == min(10, stored.count())


def test_inventory_risk_cycle(spark, small):
    warehouse = run_folder(spark, "test-warehouse")
    counts = _all_written(cycles.inventory_risk_cycle(spark, small, warehouse))
    assert counts["inventory_batch_predictions"] == counts["inventory_risk_features"]
    features = read_table(spark, warehouse, "gold", "inventory_risk_features")
    test_rows = jobs.risk_ml.risk_split(features).where("split = 'test'").count()
    comparison = read_table(spark, warehouse, "gold", "inventory_model_comparison").collect()
    assert len(comparison) == 4
    assert all(0 <= r["accuracy"] <= 1 and r["test_rows"] == test_rows for r in comparison)


def test_revenue_forecast_cycle(spark, small):
    warehouse = run_folder(spark, "test-warehouse")
    counts = _all_written(cycles.revenue_forecast_cycle(spark, small, warehouse))
    assert counts["future_sales_forecast"] == 6 * counts["best_sales_forecast_model"]
    for r in read_table(spark, warehouse, "gold", "sales_forecast_model_comparison").collect():
        assert 0 <= r["mae"] <= r["rmse"] + 1e-9 and r["r2_score"] <= 1 and r["test_rows"] > 0


def test_spend_prediction_cycle(spark, small):
    warehouse = run_folder(spark, "test-warehouse")
    counts = _all_written(cycles.spend_prediction_cycle(spark, small, warehouse))
    assert counts["customer_spend_predictions"] == counts["customer_spend_scored"]
    assert counts["model_monitoring_results"] == 1
    tuned = read_table(spark, warehouse, "gold", "tuned_customer_spend_model").first()
    assert tuned["num_trees"] in (50, 100, 150) and tuned["max_depth"] in (5, 10, 15)
    assert tuned["max_bins"] in (32, 64) and 0 <= tuned["mae"] <= tuned["rmse"] and tuned["r2"] <= 1
    for r in read_table(spark, warehouse, "gold", "model_comparison_results").collect():
        assert 0 <= r["mae"] <= r["rmse"] + 1e-9 and r["r2"] <= 1 and r["settings"]
    assert counts["customer_spend_train"] + counts["customer_spend_test"] == counts["customer_spend_splits"]


def test_customer_segmentation_cycle(spark, small):
    warehouse = run_folder(spark, "test-warehouse")
    counts = _all_written(cycles.customer_segmentation_cycle(spark, small, warehouse))
    assert counts["customer_segments"] == counts["customer_cluster_features"]
    sizes = read_table(spark, warehouse, "gold", "customer_segment_sizes").collect()
    assert sum(r["count"] for r in sizes) == counts["customer_segments"] and all(r["count"] > 0 for r in sizes)

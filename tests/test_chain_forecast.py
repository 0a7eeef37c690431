"""The chain-wide forecast, its best model, shortages in the risk features, and the run-time stamp."""

import time

import numpy as np
import pytest

from tillsight.plans import jobs


def test_chain_forecast_follows_its_recurrence(spark, sf001):
    history = jobs.forecast_feature_table(spark, sf001).orderBy("forecast_date").toPandas()
    rows = jobs.chain_revenue_forecast(spark, sf001).orderBy("forecast_date").toPandas()
    x = history[["year", "month", "monthly_orders"]].to_numpy(float)
    y = history["monthly_revenue"].to_numpy(float)
    beta = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    orders, revenue = int(history["monthly_orders"].iloc[-1]), y[-1]
    assert len(rows) == 6
    for step, row in enumerate(rows.itertuples(), 1):
        orders = orders * (980 + 13 * step % 50) // 1000
        fitted = max(0.0, y.mean() + (np.array([row.year, row.month, orders]) - x.mean(axis=0)) @ beta)
        revenue = min(max(fitted, 0.95 * revenue), 1.08 * revenue)
        assert row.monthly_orders == orders
        assert row.forecast_revenue == pytest.approx(revenue, abs=0.011)


def test_best_model_has_the_lowest_error(spark, sf001):
    rows = jobs.forecast_best_model(spark, sf001).collect()
    assert [r["model_rank"] for r in rows] == [1, 2, 3, 4]
    assert [r["is_best"] for r in rows] == [True, False, False, False]
    assert [r["rmse"] for r in rows] == sorted(r["rmse"] for r in rows)


def test_risk_features_with_shortages_add_only_high_risk_rows(spark, sf001):
    own = ["category_index", "brand_index", "city_index", "state_index", "label"]
    usual = jobs.risk_feature_table(spark, sf001).drop(*own)
    more = jobs.inventory_risk_shortages(spark, sf001).drop(*own)
    assert usual.exceptAll(more).isEmpty()
    added = more.exceptAll(usual)
    assert added.count() > 0
    assert added.where("stock_gap >= 0 or inventory_risk != 'High Risk'").isEmpty()


def test_run_time_does_not_depend_on_the_machines_time_zone(spark, sf001, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        stamps = jobs.chain_revenue_forecast(spark, sf001).selectExpr("cast(dashboard_refresh_time as string)").distinct().collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [s[0] for s in stamps] == ["2026-01-01 00:00:00"]

"""Model workflows checked against brute-force versions and their laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.ml import forecast as fc
from tillsight.ml import spend as sp
from tillsight.operators import approx
from tillsight.plans import jobs
from tillsight.session import run_folder


@pytest.fixture(scope="module")
def small(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.001")


def test_forecast_fit_matches_numpy(spark, sf001):
    feats = jobs.forecast_store_features(spark, sf001)
    fits = {r["store_id"]: r for r in fc.forecast_fit(feats, ["store_id"]).collect()}
    pdf = feats.toPandas()
    for store, grp in pdf.groupby("store_id"):
        x = grp[fc.FORECAST_INPUTS].to_numpy(float)
        y = grp["monthly_revenue"].to_numpy(float)
        xm, ym = x.mean(0), y.mean()
        beta = np.linalg.lstsq(x - xm, y - ym, rcond=fc.RELATIVE_RANK_CUTOFF)[0]
        fitted_np = ym + (x - xm) @ beta
        r = fits[store]
        fitted = r["intercept"] + x @ np.array(r["coefficients"])
        assert np.allclose(fitted, fitted_np, rtol=1e-9, atol=1e-6 * np.abs(y).max())
        assert r["training_rows"] == len(y) and r["feature_count"] == 10


def test_forecast_future_matches_brute_force(spark, sf001):
    feats = jobs.forecast_store_features(spark, sf001)
    fits = {r["store_id"]: r for r in fc.forecast_fit(feats, ["store_id"], fc.PROJECTION_INPUTS).collect()}
    got = {(r["store_id"], r["forecast_date"]): r for r in fc.forecast_future(feats, ["store_id"]).collect()}
    last = {r["store_id"]: r for r in feats.groupBy("store_id").agg(
        F.max_by(F.struct("forecast_date", "monthly_orders", "monthly_revenue"), "forecast_date").alias("l"))
        .select("store_id", "l.*").collect()}
    for store, start in last.items():
        b0, b = fits[store]["intercept"], fits[store]["coefficients"]
        orders, rev = start["monthly_orders"], start["monthly_revenue"]
        for s in range(1, 7):
            month0 = start["forecast_date"].month - 1 + s
            year, month = start["forecast_date"].year + month0 // 12, month0 % 12 + 1
            g = ((store * 7 + s * 13) % 50 - 20) / 1000
            orders = int(orders * (1 + g))
            p = max(b0 + b[0] * year + b[1] * month + b[2] * orders, 0.0)
            rev = min(max(p, 0.95 * rev), 1.08 * rev)
            row = got[(store, start["forecast_date"].replace(year=year, month=month))]
            assert row["monthly_orders"] == orders
            assert math.isclose(row["forecast_revenue"], round(rev + 1e-12, 2), abs_tol=0.011)


def test_fitted_errors_and_dashboards_brute_force(spark, sf001):
    feats = jobs.forecast_store_features(spark, sf001)
    fits = fc.forecast_fit(feats, ["store_id"])
    coef = {r["store_id"]: (r["intercept"], np.array(r["coefficients"])) for r in fits.collect()}
    for r in fc.forecast_fitted_errors(feats, fits, ["store_id"]).join(
            feats.select("store_id", "forecast_date", *fc.FORECAST_INPUTS), ["store_id", "forecast_date"]).collect():
        b0, b = coef[r["store_id"]]
        pred = b0 + np.array([float(r[c]) for c in fc.FORECAST_INPUTS]) @ b
        assert math.isclose(r["predicted_revenue"], pred, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r["forecast_error"], r["monthly_revenue"] - r["predicted_revenue"], abs_tol=1e-9)
        assert r["absolute_error"] == abs(r["forecast_error"])
    future = fc.forecast_future(feats, ["store_id"])
    dash = fc.forecast_dashboard(future, ["store_id"], "2026-01-01 00:00:00").toPandas()
    summary = {r["store_id"]: r for r in fc.forecast_dashboard_summary(
        fc.forecast_dashboard(future, ["store_id"], "2026-01-01 00:00:00"), ["store_id"],
        "2026-01-01 00:00:00").collect()}
    for store, grp in dash.sort_values("forecast_date").groupby("store_id"):
        revs = grp["forecast_revenue"].tolist()
        assert grp["previous_forecast"].isna().iloc[0] and grp["previous_forecast"].tolist()[1:] == revs[:-1]
        for prev, cur, got in zip(revs, revs[1:], grp["forecast_growth_percent"].tolist()[1:]):
            assert abs(got - (cur - prev) / prev * 100) <= 0.005 + 1e-9
        assert grp["forecast_label"].iloc[0] == grp["forecast_date"].iloc[0].strftime("%b %Y")
        assert grp["month_name"].iloc[0] == grp["forecast_date"].iloc[0].strftime("%B")
        s = summary[store]
        assert math.isclose(s["total_forecast_revenue"], sum(revs), rel_tol=1e-12)
        assert s["highest_forecast_revenue"] == max(revs) and s["lowest_forecast_revenue"] == min(revs)


def test_clamp_example(spark):
    # revenue 100 then predictions 200, 50, 104 give 108, 102.6, 104
    rev, out = 100.0, []
    for p in (200.0, 50.0, 104.0):
        rev = min(max(p, 0.95 * rev), 1.08 * rev)
        out.append(round(rev, 6))
    assert out == [108.0, 102.6, 104.0]


def test_spend_models_laws(spark, small):
    rows = jobs.spend_encode_split(spark, small).checkpoint(eager=True)
    comparison = sp.spend_model_comparison(rows, models=("Linear Regression", "Decision Tree")).collect()
    for r in comparison:
        assert 0 <= r["mae"] <= r["rmse"] + 1e-9 and r["r2"] <= 1
    # the least-squares model minimises training squared error (matches numpy)
    train = sp.as_vectors(rows).where(F.col("split") == "train")
    model = sp.spend_regressor("Linear Regression").fit(train)
    pdf = train.select(F.col("features"), "label").toPandas()
    x = np.vstack([v.toArray() for v in pdf["features"]])
    y = pdf["label"].to_numpy()
    ours = model.transform(train).select("prediction").toPandas()["prediction"].to_numpy()
    xa = np.hstack([x, np.ones((len(x), 1))])
    best = xa @ np.linalg.lstsq(xa, y, rcond=None)[0]
    assert ((y - ours) ** 2).sum() <= ((y - best) ** 2).sum() * (1 + 1e-6) + 1e-6


def test_spend_batch_score_reload_agrees(spark, small):
    rows = jobs.spend_encode_split(spark, small).checkpoint(eager=True)
    model = sp.spend_train_forest(rows, num_trees=10)
    path = run_folder(spark, "test-models/spend")
    model.write().overwrite().save(path)
    scored = sp.spend_batch_score(path, rows, "2026-01-01 00:00:00")
    again = model.transform(sp.select_split(rows, "test")).select("customer_id", "prediction")
    a = sorted((r[0], r[1]) for r in scored.select("customer_id", "prediction").collect())
    b = sorted((r[0], r[1]) for r in again.collect())
    assert a == b and all(math.isfinite(p) for _, p in a)


def test_approx_reports_within_tolerance(spark, sf001):
    orders = jobs.Sources(spark, sf001).orders
    exact = {r[0]: r[1] for r in orders.groupBy("order_date").agg(F.countDistinct("customer_id")).collect()}
    for r in approx.approx_daily_distinct_customers(orders).collect():
        assert abs(r[1] - exact[r[0]]) <= 0.05 * exact[r[0]] + 1
    values = {}
    for r in orders.select("store_id", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_store_order_value_quantiles(orders).collect():
        v = sorted(values[r["store_id"]])
        n = len(v)
        assert r["order_count"] == n
        for q, got in ((0.5, r["median_order_value"]), (0.9, r["p90_order_value"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)

"""Forecast ranges against a plain repetition of the forecasts, store by store."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from tillsight.ml.forecast_ranges import forecast_ranges
from tillsight.plans import jobs


def month_after(day, steps):
    months = day.year * 12 + day.month - 1 + steps
    return dt.date(months // 12, months % 12 + 1, 1)


def plain_forecast(store, rows):
    x = np.array([[r.year, r.month, r.monthly_orders] for r in rows], float)
    y = np.array([r.monthly_revenue for r in rows])
    beta = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    orders, revenue = rows[-1].monthly_orders, y[-1]
    for step in range(1, 7):
        day = month_after(rows[-1].forecast_date, step)
        orders = orders * (980 + (7 * store + 13 * step) % 50) // 1000
        fitted = max(0.0, y.mean() + (np.array([day.year, day.month, orders]) - x.mean(axis=0)) @ beta)
        revenue = min(max(fitted, 0.95 * revenue), 1.08 * revenue)
        yield step, day, revenue


def test_ranges_come_from_the_errors_of_repeated_forecasts(spark, sf001):
    series = defaultdict(list)
    for row in jobs.forecast_store_features(spark, sf001).orderBy("store_id", "forecast_date").collect():
        series[row.store_id].append(row)
    errors = defaultdict(list)
    for store, rows in series.items():
        actual = {r.forecast_date: r.monthly_revenue for r in rows}
        for end in range(12, len(rows) + 1):
            for lead, day, revenue in plain_forecast(store, rows[:end]):
                if day in actual and round(revenue, 2):
                    errors[lead].append(abs(actual[day] - revenue) / revenue)
    result = jobs.forecast_ranges(spark, sf001).collect()
    assert len(result) == 6 * len(series)
    for row in result:
        known = sorted(errors[row.lead])
        place = math.ceil(90 * (len(known) + 1) / 100)
        assert row.backtest_errors == len(known)
        if place > len(known):
            assert row.lower_revenue is None and row.upper_revenue is None
        else:
            width = known[place - 1]
            assert row.upper_revenue == pytest.approx(row.forecast_revenue * (1 + width), rel=1e-4)
            assert row.lower_revenue == pytest.approx(row.forecast_revenue * max(0, 1 - width), rel=1e-3, abs=0.01)
    stored = spark.table("sales_forecast_backtest")
    assert stored.count() == sum(map(len, errors.values()))


def test_too_few_errors_give_no_range(spark):
    future = spark.createDataFrame([(1, dt.date(2025, 1, 1), 100.0), (1, dt.date(2025, 2, 1), 100.0), (1, dt.date(2025, 3, 1), 100.0)],
                                   "store_id long, forecast_date date, forecast_revenue double")
    backtest = spark.createDataFrame([(1, e / 10) for e in range(1, 10)] + [(2, 0.5)] * 8, "lead int, error double")
    rows = forecast_ranges(future, backtest).orderBy("lead").collect()
    assert [r.backtest_errors for r in rows] == [9, 8, 0]
    assert [r.upper_revenue for r in rows] == [pytest.approx(190.0), None, None]
    assert [r.lower_revenue for r in rows] == [pytest.approx(10.0), None, None]

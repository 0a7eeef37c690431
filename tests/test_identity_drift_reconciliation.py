"""Customer identities, input drift and reconciled forecasts against plain versions.

The customers here are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import rows_of_spark
from tillsight.ml import drift
from tillsight.plans import jobs
from tillsight.sources.bronze import read_bronze


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def _groups(rows):
    """(customer_id, person_id, ids_of_person) by comparing all pairs of rows; fields are id, email, phone, name, city, state."""
    plain = lambda text: (text or "").lower().strip()
    cleaned = [(r[0], plain(r[1]), "".join(c for c in r[2] or "" if c in "0123456789"), *map(plain, r[3:6])) for r in rows if r[0] is not None]
    person = {r[0]: r[0] for r in cleaned}
    for i, a in enumerate(cleaned):
        for b in cleaned[:i]:
            if ("@" in a[1] and a[1] == b[1] or len(a[2]) >= 10 and len(b[2]) >= 10 and a[2][-10:] == b[2][-10:]
                    or all(a[3:]) and all(b[3:]) and a[4:] == b[4:] and _one_edit(a[3], b[3])):
                low, high = sorted((person[a[0]], person[b[0]]))
                person = {k: low if v == high else v for k, v in person.items()}
    sizes = Counter(person.values())
    return sorted((k, v, sizes[v]) for k, v in person.items())


SCHEMA = "customer_id long, email string, phone string, customer_name string, city string, state string"


def test_identities_of_the_customers(spark, sf001):
    rows = rows_of_spark(read_bronze(spark, sf001, "bronze_customers").select("customer_id", "email", "phone", "customer_name", "city", "state").distinct())
    assert sorted(rows_of_spark(jobs.customer_identity_groups(spark, sf001))) == _groups(rows)


def _psi(base, current, bin_of):
    p, q = (Counter(map(bin_of, rows)) for rows in (base, current))
    bins = set(p) | set(q)
    share = lambda counts, rows, b: (counts[b] + 0.5) / (len(rows) + 0.5 * len(bins))
    return sum((share(q, current, b) - share(p, base, b)) * math.log(share(q, current, b) / share(p, base, b)) for b in bins)


def test_drift_matches_plain_bins(spark, sf001):
    tables = []
    for day in ("2024-12-31", "2025-12-31"):
        spark.conf.set("spark.tillsight.asOf", day)
        tables.append([row.asDict() for row in jobs.spend_feature_table(spark, sf001).collect()])
    spark.conf.unset("spark.tillsight.asOf")
    cents = lambda x: float(Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    read = {name: lambda row, name=name: row[name] for name in (*drift.SPEND_NUMBERS, *drift.CATEGORICAL_COLUMNS)}
    read |= {name: lambda row, name=name: cents(row[name]) for name in ("historical_total_spend", "historical_max_order", "historical_min_order")}
    read["historical_avg_order_value"] = lambda row: float((Decimal(str(row["historical_total_spend"])) / row["historical_total_orders"]).quantize(Decimal("0.01"), ROUND_HALF_UP))
    found = {row["feature"]: row for row in jobs.spend_feature_drift(spark, sf001).collect()}
    assert set(found) == set(read)
    for name, value in read.items():
        base, current = ([value(row) for row in rows] for rows in tables)
        bin_of = lambda x: x
        if name in drift.SPEND_NUMBERS:
            known = sorted(x for x in base if x is not None)
            edges = {known[(j * len(known) + 9) // 10 - 1] for j in range(1, 10)}
            bin_of = lambda x: None if x is None else sum(edge < x for edge in edges)
        psi = _psi(base, current, bin_of)
        assert found[name]["psi"] == pytest.approx(psi, abs=1e-12) and (found[name]["base_rows"], found[name]["current_rows"]) == (len(base), len(current))
        assert found[name]["drift"] == ("Stable" if psi < 0.1 else "Moderate" if psi < 0.25 else "Shifted")


def test_drift_of_equal_and_empty_tables(spark):
    rows = spark.createDataFrame([(float(i % 7), "a" if i % 3 else None) for i in range(40)], "number double, word string")
    numbers = {"number": lambda: rows["number"]}
    same = drift.feature_drift(rows, rows, numbers, ["word"]).collect()
    assert {(r["feature"], r["psi"], r["drift"]) for r in same} == {("number", 0.0, "Stable"), ("word", 0.0, "Stable")}
    none = drift.feature_drift(rows.limit(0), rows.limit(0), numbers, ["word"]).collect()
    assert {(r["base_rows"], r["psi"], r["drift"]) for r in none} == {(0, 0.0, "Stable")}


def test_reconciled_forecasts_add_up(spark, sf001):
    rows = rows_of_spark(jobs.forecast_reconciled(spark, sf001))
    chain = {row[0]: row for row in rows if row[1] is None}
    original = {row[0]: row[3] for row in rows_of_spark(spark.table("chain_forecast_dashboard").select("forecast_date", "year", "month", "forecast_revenue"))}
    assert chain and all(isinstance(day, dt.date) for day in chain)
    for day, row in chain.items():
        stores = [r for r in rows if r[0] == day and r[1] is not None]
        total = sum(r[2] for r in stores)
        assert row[2] == original[day] and sum(r[3] for r in stores) == pytest.approx(row[3])
        assert row[3] == pytest.approx(2 * row[2] * total / (row[2] + total)) and min(row[2], total) <= row[3] + 1e-6
        assert all(r[3] / row[3] == pytest.approx(r[2] / total) for r in stores)

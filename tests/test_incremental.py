"""Figures kept current from new rows alone: restated sales, distinct customers, visits.

The events here are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, duck, rows_of_spark
from tillsight.operators import active_customers, restatements
from tillsight.plans import jobs
from tillsight.sources.bronze import read_bronze
from tillsight.streaming import visits

AS_OF = dt.date(2025, 12, 31)


@pytest.mark.parametrize("source", ["sf001", "odd_dir"])
def test_restatements(spark, source, request):
    source = request.getfixturevalue(source)
    assert_same_rows(jobs.daily_sales_restatements(spark, source), duck(source), restatements.DAILY_SALES_RESTATEMENTS_SQL)
    assert sorted(rows_of_spark(spark.table("current_daily_sales"))) == sorted(row[:3] for row in rows_of_spark(jobs.sales_daily(spark, source)))


def test_arrivals_taken_in_day_by_day_or_twice(spark, sf001, tmp_path):
    raw = read_bronze(spark, sf001, "bronze_orders")
    first, last = dt.date(2024, 5, 1), dt.date(2024, 5, 6)
    found = []
    for name, parts in {"once": [(first, last)], "daily": [(first + dt.timedelta(days=n),) * 2 for n in (0, 3, 1, 2, 3, 5, 4)]}.items():
        for part in parts:
            restatements.take_in_arrivals(raw, str(tmp_path / name), *part, AS_OF)
        found.append(sorted(rows_of_spark(restatements.restatements(restatements.partial_sums(spark, str(tmp_path / name))))))
    assert found[0] == found[1] and len(found[0]) > 6
    restatements.take_in_arrivals(raw.limit(0), str(tmp_path / "once"), first, last, AS_OF)
    assert restatements.partial_sums(spark, str(tmp_path / "once")).isEmpty()


def test_taking_in_a_day_reads_that_day(spark, sf001):
    day = dt.date(2024, 5, 1)
    execution = restatements.arrivals(read_bronze(spark, sf001, "bronze_orders"), day, day)._jdf.queryExecution()
    plan = execution.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    plan = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(ingested_at,2024-05-01" in plan and "LessThan(ingested_at,2024-05-02" in plan


def test_active_customers_of_any_period(spark, sf001):
    got = {row[0]: row[1:] for row in rows_of_spark(jobs.rolling_active_customers(spark, sf001))}
    customers = {}
    for day, customer in rows_of_spark(jobs.silver_orders(spark, sf001).select("order_date", "customer_id").distinct()):
        customers.setdefault(day, set()).add(customer)
    assert set(got) == set(customers)

    def exact(first, last):
        return len(set().union(*(customers.get(first + dt.timedelta(days=n), ()) for n in range((last - first).days + 1))))
    for day in random.Random(1).sample(sorted(customers), 150):
        for length, estimate in zip((7, 30, 365), got[day]):
            true = exact(day - dt.timedelta(days=length - 1), day)
            assert abs(estimate - true) <= 0.05 * true + 1
    draw = random.Random(2)
    periods = [(i, start, start + dt.timedelta(days=draw.choice((0, 1, 2, 63, 64, 500, 1500)))) for i in range(60)
               for start in [dt.date(2022, 12, 1) + dt.timedelta(days=draw.randrange(1200))]] + [(90, AS_OF, AS_OF - dt.timedelta(days=3))]
    asked = spark.createDataFrame(periods, "id int, first_day date, last_day date")
    found = rows_of_spark(active_customers.active_customers(asked, spark.table("customer_summaries")))
    assert len(found) == 61
    assert all(abs(estimate - exact(first, last)) <= 0.05 * exact(first, last) + 1 for _, first, last, estimate in found)


def _visits(source):
    con = duck(source)
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{source}/events.parquet')")
    return con


@pytest.mark.parametrize("source", ["sf001", "odd_dir"])
def test_visits_of_all_events(spark, source, request):
    source = request.getfixturevalue(source)
    assert_same_rows(jobs.customer_visits(spark, source), _visits(source), visits.CUSTOMER_VISITS_SQL)


def test_visits_do_not_depend_on_arrival(spark, tmp_path):
    """Events in random order over several files, repeated in later ones, with a stop between them."""
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 1, 23)
    rows = [(i, start + dt.timedelta(minutes=draw.randrange(900), seconds=draw.choice((0, 0, 1))), draw.randrange(4), draw.choice((None, " Purchase", "view")), None, "{}")
            for i in range(160)]
    rows += [(900, start, None, "view", 1.0, None), (901, None, 1, "view", 1.0, None), (902, start, 9, None, 1.0, None), (903, start + dt.timedelta(minutes=30), 9, None, 1.0, None)]
    draw.shuffle(rows)
    feed, folder = f"{tmp_path}/events.parquet", f"{tmp_path}/visits"
    for part in range(4):
        (spark.createDataFrame(rows[part * 41:(part + 1) * 41] + rows[:10], visits.EVENTS).coalesce(1).write.mode("append").parquet(feed))
        if part != 1:
            visits.run_visit_stream(spark, feed, folder, files_per_batch=1)
    con = duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{feed}/*.parquet')")
    assert_same_rows(visits.customer_visits(spark, folder), con, visits.CUSTOMER_VISITS_SQL)
    assert visits.customer_visits(spark, folder).where(F.col("user_id") == 9).count() == 2

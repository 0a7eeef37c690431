"""Declared rules, appended and versioned tables, and stock rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, duck, rows_of_spark
from tillsight.ml import spend
from tillsight.operators import rules, silver
from tillsight.plans import jobs
from tillsight.sources import versions
from tillsight.sources.schemas import BRONZE_SCHEMAS
from tillsight.sources.sinks import append_table, publish_table, read_table


@pytest.mark.parametrize("source", ["sf001", "odd_dir"])
def test_default_rules(spark, source, request):
    source = request.getfixturevalue(source)
    assert_same_rows(jobs.dq_declared_rules(spark, source), duck(source), rules.DQ_DECLARED_RULES_SQL)


def test_any_rule_can_be_declared(spark):
    lines = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (2, None, None), (3, -1, "c")], "id long, amount int, code string")
    codes = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "code string")
    declared = (rules.Condition("positive", "lines", lambda: F.col("amount") > 0),
                rules.Condition("never", "lines", lambda: F.lit(None).cast("boolean")),
                rules.Reference("known", "lines", "code", "codes", "code"),
                rules.Reference("by number", "codes", "code", "lines", "id"),
                rules.Condition("nothing there", "empty", lambda: F.col("id") > 0))
    found = rules.rule_violations({"lines": lines, "codes": codes.where("code is null"), "empty": lines.limit(0)}, declared[:2] + declared[4:])
    assert sorted(rows_of_spark(found)) == [("never", "lines", 4, 4, 0), ("nothing there", "empty", 0, 0, 0), ("positive", "lines", 4, 1, 1)]
    found = rules.rule_violations({"lines": lines, "codes": codes}, declared[2:3])
    assert rows_of_spark(found) == [("known", "lines", 4, 1, 1)]
    numbers = spark.createDataFrame([("1",), ("7",)], "code string")
    assert rows_of_spark(rules.rule_violations({"lines": lines, "codes": numbers}, declared[3:4])) == [("by number", "codes", 2, 0, 1)]
    with pytest.raises(ValueError, match="same name"):
        rules.rule_violations({"lines": lines}, declared[:1] * 2)


def test_a_repeated_run_appends_once(spark, tmp_path):
    for run, value in (("2026-01-01 00:00:00", 1), ("2026-01-02 00:00:00", 2), ("2026-01-01 00:00:00", 3)):
        append_table(spark.range(2).select(F.lit(value).alias("value")), str(tmp_path), "monitoring", "history", commit=run)
    assert sorted(rows_of_spark(read_table(spark, str(tmp_path), "monitoring", "history"))) == [(2,), (2,), (3,), (3,)]


def test_a_name_moves_without_being_dropped(spark, monkeypatch):
    publish_table(spark.range(3), "moving_table")
    said, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *rest: said.append(text) or run(self, text, *rest))
    publish_table(spark.range(5), "moving_table")
    assert spark.table("moving_table").count() == 5 and not [text for text in said if text.startswith("DROP")]
    publish_table(spark.range(5).withColumn("more", F.lit(1)), "moving_table")
    assert spark.table("moving_table").columns == ["id", "more"]


def test_versions_are_replaced_and_expire(spark):
    days = [dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 9)]
    folders = []
    for n, day in [(1, days[0]), (2, days[2]), (3, days[1]), (4, days[2])]:
        versions.publish_version(spark.range(n), "counted", day)
        folders.append(versions._made_here[versions.version_table("counted", day)])
        assert spark.table("counted").count() == {1: 1, 2: 2, 3: 2, 4: 4}[n]
    versions.expire_versions(spark, "counted", 10)
    found = versions.read_versions(spark, "counted").groupBy("run_ts", "is_current").count()
    assert sorted(rows_of_spark(found)) == [(days[1], False, 3), (days[2], True, 4)]
    assert [os.path.exists(folder.removeprefix("file:")) for folder in folders] == [False, False, True, True]


def test_store_sales_versions(spark, sf001):
    first = sorted(rows_of_spark(jobs.store_sales_versions(spark, sf001)), key=str)
    assert sorted(rows_of_spark(jobs.store_sales_versions(spark, sf001)), key=str) == first
    assert {row[0] for row in first} == {dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1)}
    current = sorted(rows_of_spark(spark.table("store_sales")), key=str)
    assert current == sorted((row[2:] for row in first if row[1]), key=str) == sorted(rows_of_spark(jobs.sales_store_rank_share(spark, sf001)), key=str)
    spark.conf.set("spark.tillsight.asOf", "2025-09-30")
    try:
        earlier = rows_of_spark(jobs.sales_store_rank_share(spark, sf001))
    finally:
        spark.conf.unset("spark.tillsight.asOf")
    assert sorted(earlier, key=str) == sorted((row[2:] for row in first if row[0] == dt.datetime(2025, 10, 1)), key=str)


def test_stock_below_zero_is_never_kept(spark):
    raw = spark.createDataFrame([(1, 1, 1, "-2", "5", "1", "2025-01-01"), (2, 1, 1, "2", "5", "1", "2025-01-01"), (3, 1, 1, "7", "5", "1", "2025-01-01")],
                                BRONZE_SCHEMAS["bronze_inventory"])
    kept = lambda short: sorted(r["inventory_id"] for r in silver.silver_inventory(raw, dt.date(2025, 12, 31), keep_understocked=short).collect())
    assert kept(True) == [2, 3] and kept(False) == [3]


def test_spend_detail_has_every_feature(spark, sf001):
    features = jobs.spend_feature_table(spark, sf001)
    scored = features.withColumn("prediction", F.lit(30000.0)).withColumn("label", F.lit(1.0)).withColumn("prediction_timestamp", F.current_timestamp())
    detail = spend.spend_dashboard_detail(scored)
    assert detail.columns == [*features.columns, "prediction", "label", "spend_band"] and len(detail.columns) == 21
    assert detail.select(features.columns).exceptAll(features).isEmpty() and detail.first()["spend_band"] == "25K-50K"

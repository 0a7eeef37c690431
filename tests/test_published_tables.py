"""Published tables, lasting views, and the accounting of raw rows."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of_spark
from tillsight.operators import silver
from tillsight.plans import jobs
from tillsight.session import run_folder
from tillsight.sources.sinks import point_table, publish_table
from tillsight.sources.schemas import BRONZE_SCHEMAS


def test_views_follow_the_table_they_stand_on(spark, sf001):
    first = rows_of_spark(jobs.store_revenue_views(spark, sf001))
    assert rows_of_spark(jobs.store_revenue_views(spark, sf001)) == first
    before = rows_of_spark(spark.table("gold_top10_store_revenue"))
    spark.conf.set("spark.tillsight.asOf", "2023-06-30")
    try:
        jobs.sales_store_rank_share(spark, sf001)
        after = rows_of_spark(spark.newSession().table("gold_top10_store_revenue"))
    finally:
        spark.conf.unset("spark.tillsight.asOf")
    assert len(after) == 10 and after != before


def test_a_table_owned_by_the_catalog_is_not_replaced(spark, monkeypatch):
    monkeypatch.setattr(type(spark.catalog), "tableExists", lambda *_: True)
    monkeypatch.setattr(type(spark.catalog), "getTable", lambda *_: type("Table", (), {"tableType": "MANAGED"}))
    with pytest.raises(ValueError, match="wasn't published"):
        publish_table(spark.range(1), "somebody_elses")


@pytest.mark.parametrize("source", ["sf001", "odd_dir"])
def test_every_raw_row_is_accounted_for(spark, source, request):
    source = request.getfixturevalue(source)
    rows = jobs.silver_row_accounting(spark, source).collect()
    assert len(rows) == 7
    for row in rows:
        raw = spark.read.parquet(f"{source}/{row.table_name}.parquet")
        assert row.raw_rows == raw.count() and row.repeated_rows == raw.count() - raw.distinct().count()
        assert row.raw_rows == row.repeated_rows + row.incomplete_rows + row.rule_breaking_rows + row.silver_rows
        assert row.silver_rows == getattr(jobs, row.table_name.replace("bronze", "silver"))(spark, source).count()
        refused = spark.table(f"quarantine_{row.table_name}")
        assert refused.columns == [*raw.columns, "reason"]
        assert refused.count() == row.incomplete_rows + row.rule_breaking_rows


def test_reasons(spark):
    schema = BRONZE_SCHEMAS["bronze_order_items"]
    lines = [(1, 1, 1, "2", "3.00"), (1, 1, 1, "2", "3.00"), (2, 1, 1, "two", "3.00"), (3, 1, None, "0", "3.00"), (4, 1, 1, "0", "3.00")]
    for rows, counts in ((lines, (5, 1, 2, 1, 1)), ([], (0, 0, 0, 0, 0))):
        judged = silver.judged_rows(spark.createDataFrame(rows, schema), silver.silver_order_items)
        assert rows_of_spark(silver.row_accounting(judged, "lines")) == [("lines", *counts)]
    link = spark.createDataFrame([(None, 1), (0, 1), (1, 1)], BRONZE_SCHEMAS["bronze_product_suppliers"])
    judged = silver.judged_rows(link, silver.silver_product_suppliers)
    assert {(r.received.product_id, r.reason) for r in judged.collect()} == {(None, "incomplete"), (0, "breaks a rule"), (1, None)}


def test_raw_rows_are_grouped_once_to_be_judged(spark):
    links = spark.createDataFrame([(1, 2)] * 3 + [(0, 1)], "product_id long, supplier_id long")
    judged = silver.judged_rows(links, silver.silver_product_suppliers)
    assert sorted((r.received.product_id, r.copies, r.reason) for r in judged.collect()) == [(0, 1, "breaks a rule"), (1, 3, None)]
    steps = judged._jdf.queryExecution().optimizedPlan().toString()
    assert steps.count("Aggregate") == 1 and "RepartitionByExpression" in steps.split("Aggregate")[1]


def test_scored_rows_keep_their_customer(spark, sf001):
    scored = jobs.spend_scored_feature_rows(spark, sf001)
    features = spark.table("customer_spend_ml_features")
    assert scored.columns == [*features.columns, "label", "prediction", "prediction_timestamp"]
    assert scored.select(features.columns).exceptAll(features).isEmpty()
    first = scored.first()
    assert first.label == first.future_customer_spend and first.prediction_timestamp == dt.datetime(2026, 1, 1)


def test_training_and_test_customers_have_their_own_tables(spark, sf001):
    rows = jobs.spend_encode_split(spark, sf001)
    for split in ("train", "test"):
        stored, wanted = spark.table(f"customer_spend_{split}"), rows.where(F.col("split") == split)
        assert stored.count() == wanted.count() > 0
        assert stored.exceptAll(wanted).isEmpty()


def test_risk_predictions_of_unseen_records_have_their_own_table(spark, sf001):
    scored = jobs.risk_batch_score(spark, sf001)
    unseen = spark.table("inventory_risk_predictions")
    assert unseen.columns == scored.columns
    assert 0 < unseen.count() < scored.count()
    ids = ["inventory_id", "product_id", "store_id", "inventory_risk", "prediction"]
    assert unseen.select(ids).exceptAll(scored.select(ids)).isEmpty()


def _reads(df):
    return {"silver" if "/tables/silver_orders/" in file else "raw" for file in df.inputFiles()}


def test_reports_read_the_published_silver_table_only_while_it_fits(spark, tmp_path):
    folder, schema = str(tmp_path), BRONZE_SCHEMAS["bronze_orders"]
    rows = spark.read.schema(schema).parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/bronze_orders.parquet")
    rows.write.parquet(f"{folder}/bronze_orders.parquet")
    assert _reads(jobs.Sources(spark, folder).orders) == {"raw"}
    published = rows_of_spark(jobs.silver_orders(spark, folder))
    stored = jobs.Sources(spark, folder)
    assert _reads(stored.orders) == {"silver"} and rows_of_spark(stored.orders) == published == rows_of_spark(stored.cleaned("silver_orders"))
    assert _reads(jobs.Sources(spark, folder, as_of=dt.date(2023, 6, 30)).orders) == {"raw"}
    rows.limit(5).write.mode("append").parquet(f"{folder}/bronze_orders.parquet")
    assert _reads(jobs.Sources(spark, folder).orders) == {"raw"}


def test_a_published_table_without_files_is_cleaned_anew(spark, sf001):
    jobs.silver_suppliers(spark, sf001)
    origin = jobs.Sources(spark, sf001).origin("silver_suppliers")
    point_table(spark, "silver_suppliers", f"{run_folder(spark, f'tables/silver_suppliers/{origin}')}", spark.table("silver_suppliers").schema)
    assert jobs.Sources(spark, sf001).suppliers.count() == jobs.silver_suppliers(spark, sf001).count() > 0


def test_jobs_can_publish_a_new_name_at_the_same_time(spark):
    with ThreadPoolExecutor(4) as pool:
        assert [rows.count() for rows in pool.map(lambda n: publish_table(spark.range(n), "made_by_many"), (1, 2, 3, 4))] == [1, 2, 3, 4]
    assert spark.table("made_by_many").count() in (1, 2, 3, 4)

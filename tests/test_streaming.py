"""The order streams: stop and restart over several files, replayed batches and
re-merged batches give exactly the batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.support import rows_of_spark
from tillsight.operators.silver import silver_orders
from tillsight.plans import jobs
from tillsight.sources.bronze import read_bronze
from tillsight.streaming import orders as st

AS_OF = "2025-12-31"


def _split_feed(spark, source, folder, parts=4):
    raw = read_bronze(spark, source, "bronze_orders")
    # exact repeats across files: the first rows appear again in the last file
    repeats = raw.orderBy("ingested_at").limit(25)
    feed = raw.withColumn("_part", F.pmod(F.xxhash64("order_id", "ingested_at"), F.lit(parts)))
    for p in range(parts):
        chunk = feed.where(F.col("_part") == p).drop("_part")
        if p == parts - 1:
            chunk = chunk.unionByName(repeats)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging/part{p}")
    return raw


def _rows(df):
    return sorted(rows_of_spark(df), key=str)


def test_stream_restarts_without_loss_or_repeats(spark, sf001):
    source = os.path.join(os.path.dirname(sf001), "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    raw = _split_feed(spark, source, work)
    feed, silver, daily, ckpt = f"{work}/feed", f"{work}/silver", f"{work}/daily", f"{work}/ckpt"
    os.makedirs(feed)
    staged = sorted(os.listdir(f"{work}/staging"))
    for i, part in enumerate(staged):
        for name in os.listdir(f"{work}/staging/{part}"):
            if name.endswith(".parquet"):
                os.link(f"{work}/staging/{part}/{name}", f"{feed}/{i}-{name}")
        st.run_silver_stream(spark, feed, silver, ckpt, AS_OF, daily_path=daily, files_per_batch=1)
    want = silver_orders(raw, AS_OF)
    assert _rows(st.streamed_silver_orders(spark, silver)) == _rows(want)
    # a replayed batch rewrites only its own partitions
    batch = spark.read.parquet(f"{feed}/0-*")
    before = _rows(st.streamed_silver_orders(spark, silver))
    st.process_silver_batch(batch, 0, silver, daily, AS_OF)
    assert _rows(st.streamed_silver_orders(spark, silver)) == before
    daily_rows = {r["order_date"]: r for r in st.streamed_daily_revenue(spark, daily).collect()}
    assert sum(r["total_orders"] + r["late_orders"] for r in daily_rows.values()) == want.count()


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    source = os.path.join(os.path.dirname(sf001), "sf0.001")
    clean = silver_orders(read_bronze(spark, source, "bronze_orders"), AS_OF)
    work = tempfile.mkdtemp(prefix="upsert-test-")
    halves = clean.randomSplit([0.5, 0.5], seed=7)
    for batch_id, half in ((5, halves[1]), (6, halves[0]), (5, halves[1])):
        st.upsert_latest(half, f"{work}/current", batch_id)
    got = st.current_orders(spark, f"{work}/current")
    want = st.latest_per_order(clean).select(*got.columns)
    assert _rows(got) == _rows(want)
    assert got.count() == clean.select("order_id").distinct().count()
    st.compact_orders(spark, f"{work}/current", f"{work}/compacted")
    st.upsert_latest(halves[0], f"{work}/compacted", 7)
    assert _rows(st.current_orders(spark, f"{work}/compacted")) == _rows(want)


def test_feed_without_valid_rows_gives_empty_tables(spark, sf001, tmp_path):
    source = os.path.join(os.path.dirname(sf001), "sf0.001")
    # made up for the test: every order has an amount that cleaning rejects
    broken = read_bronze(spark, source, "bronze_orders").withColumn("total_amount", F.lit("N/A"))
    broken.coalesce(1).write.parquet(f"{tmp_path}/bronze_orders.parquet")
    assert jobs.orders_stream_to_silver(spark, str(tmp_path)).count() == 0
    assert jobs.orders_stream_daily_revenue(spark, str(tmp_path)).count() == 0
    assert jobs.orders_upsert_latest(spark, str(tmp_path)).count() == 0


def test_stream_job_resumes_in_its_folder(spark, sf001, tmp_path):
    source = os.path.join(os.path.dirname(sf001), "sf0.001")
    first = _rows(jobs.orders_upsert_latest(spark, source, str(tmp_path)))
    assert _rows(jobs.orders_upsert_latest(spark, source, str(tmp_path))) == first
    assert len(os.listdir(tmp_path / "_checkpoint" / "commits")) <= 4  # one batch and its checksum files

"""Visits of users, kept current from a stream of events.

Events of a user belong to one visit as long as each comes less than 30 minutes after the one
before. Events can arrive in any order and any time later, so no event is ever too late. What is
stored are partial visits: those that the events of one batch amount to by themselves. Partial
visits that overlap or lie less than 30 minutes apart belong together, so merging all of them gives the
visits of all events, however the stream was cut into batches.

A batch first drops events that earlier batches had already, by looking at the same days of the
stored events. All it writes goes to partitions of its own number; a batch that runs again after
a failure replaces them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.session import checkpointed
from tillsight.streaming.orders import file_stream, overwrite_partitions, stored_table

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
VISITS = "user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count long, purchase_count long"
PAUSE = "INTERVAL 30 MINUTES"


def as_visits(events: DataFrame) -> DataFrame:
    """Each event as a visit of its own."""
    purchase = F.coalesce((F.lower(F.trim("event_type")) == "purchase").cast("long"), F.lit(0))
    return events.select("user_id", F.col("ts").alias("visit_start"), F.col("ts").alias("visit_end"), F.lit(1).cast("long").alias("event_count"), purchase.alias("purchase_count"))


def merged_visits(visits: DataFrame) -> DataFrame:
    """Visits of a user less than 30 minutes apart, joined.

    Those of one day are joined first, so a user with a large share of all events is spread over tasks by day."""
    per_day = _joined(visits.withColumn("day", F.to_date("visit_start")), ["user_id", "day"])
    return _joined(per_day, ["user_id"])


def _joined(visits: DataFrame, key: list[str]) -> DataFrame:
    order = W.partitionBy(*key).orderBy("visit_start", "visit_end")
    before = F.max("visit_end").over(order.rowsBetween(W.unboundedPreceding, -1))
    starts = F.coalesce(F.col("visit_start") >= before + F.expr(PAUSE), F.lit(True)).cast("int")
    numbered = visits.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(order.rowsBetween(W.unboundedPreceding, 0)))
    return numbered.groupBy(*key, "visit").agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                                               F.sum("event_count").alias("event_count"), F.sum("purchase_count").alias("purchase_count")).drop("visit")


def _new_events(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Distinct events with a user and a time that no other batch has stored."""
    columns = batch.columns
    events = batch.where("user_id is not null and ts is not null").distinct().withColumn("event_day", F.to_date("ts"))
    schema = T.StructType([*batch.schema.fields, T.StructField("event_day", T.DateType()), T.StructField("batch_id", T.LongType())])
    seen = stored_table(batch.sparkSession, seen_path, schema).where(F.col("batch_id") != batch_id)
    seen = seen.join(events.select("event_day").distinct(), "event_day", "left_semi")
    same = reduce(lambda a, b: a & b, (events[c].eqNullSafe(seen[c]) for c in columns), events["event_day"] == seen["event_day"])
    return events.join(seen, same, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))


def process_events(batch: DataFrame, batch_id: int, folder: str) -> None:
    new = checkpointed(_new_events(batch, f"{folder}/events", batch_id))
    visits = merged_visits(as_visits(new)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(visits.select(*T._parse_datatype_string(VISITS).names, "batch_id"), f"{folder}/visits", ["batch_id"])
    overwrite_partitions(new, f"{folder}/events", ["event_day", "batch_id"])


def run_visit_stream(spark: SparkSession, source_path: str, folder: str, files_per_batch: int | None = None) -> None:
    """Take in all events at ``source_path`` that ``folder`` hasn't yet; its progress is saved there as well."""
    query = (file_stream(spark, source_path, EVENTS, files_per_batch).writeStream
             .foreachBatch(lambda batch, batch_id: process_events(batch, batch_id, folder))
             .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    """All visits so far: user_id, visit_start, visit_end, event_count and purchase_count."""
    return merged_visits(stored_table(spark, f"{folder}/visits", T._parse_datatype_string(f"{VISITS}, batch_id long")).drop("batch_id"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the events as a view.

CUSTOMER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first_one FROM e),
v AS (SELECT *, sum(first_one) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count, count(*) FILTER (lower(trim(event_type)) = 'purchase') AS purchase_count
FROM v GROUP BY user_id, visit"""

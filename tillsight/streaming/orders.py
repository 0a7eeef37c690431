"""Continuous cleaning of the raw order feed.

The feed is read with Structured Streaming and each micro-batch is applied by
``foreachBatch`` to tables that are their own state:

* the streamed silver table keeps, next to the cleaned columns, the raw columns
  of each accepted row. A new batch is anti-joined on the raw row against the
  rows already written for the same ingest months (exact repeats share
  ``ingested_at``), so a repeat arriving in a later batch is dropped and the
  state never has to fit in memory;
* every write replaces only the partitions of its own batch id (dynamic
  partition overwrite), so a batch replayed after a failure rewrites exactly
  what it wrote before: no loss and no double writes. Progress is kept in the
  query's checkpoint folder, so a stopped stream resumes where it left off;
* daily revenue is kept as per-batch, per-day partial sums, added up on read;
* the current-order table gets the latest row per order of each batch, written
  next to the earlier ones; a reader takes the latest of them. Merging therefore
  costs as much as the batch, whatever the table's size, and compaction is a
  separate job that writes a new table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillsight.functions.money import exact, round_half_up
from tillsight.operators.repeats import distinct_rows
from tillsight.operators.silver import ORDER_COLUMNS, clean_orders
from tillsight.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from tillsight.session import checkpointed

RAW = [f"raw_{c}" for c in BRONZE_SCHEMAS["bronze_orders"].fieldNames()]
LATE_AFTER_DAYS = 4  # an order is late when it arrives after order_date + 4 days, 00:00 UTC


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet rows at ``path`` as a stream: a folder that new files land in, or a
    single file (watched in its folder)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_order_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw order feed at ``path`` as a stream."""
    return file_stream(spark, path, BRONZE_SCHEMAS["bronze_orders"], files_per_batch)


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, read with its declared schema; empty if nothing was written there yet.

    Any other problem with the path is an error, never an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _silver_table(spark: SparkSession, path: str) -> DataFrame:
    raw = [T.StructField(f"raw_{f.name}", f.dataType) for f in BRONZE_SCHEMAS["bronze_orders"]]
    own = [T.StructField("ingest_month", T.DateType()), T.StructField("batch_id", T.LongType())]
    return stored_table(spark, path, T.StructType([*SILVER_SCHEMAS["silver_orders"], *raw, *own]))


def overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def new_silver_rows(batch: DataFrame, silver_path: str, as_of, batch_id: int) -> DataFrame:
    """Cleaned rows of a raw batch that are not exact repeats of rows accepted
    by earlier batches, with their raw columns, ingest_month and batch_id."""
    spark = batch.sparkSession
    raw = distinct_rows(batch)
    with_raw = raw.select(*raw.columns, *[F.col(c).alias(f"raw_{c}") for c in raw.columns])
    cleaned = clean_orders(with_raw, as_of, carry=RAW)
    cleaned = cleaned.withColumn("ingest_month", F.trunc(F.to_date("ingested_at"), "month"))
    months = cleaned.select("ingest_month").distinct()
    prior = (_silver_table(spark, silver_path).where(F.col("batch_id") != batch_id)
             .join(months, "ingest_month", "left_semi").select("ingest_month", *RAW))
    cond = reduce(lambda a, b: a & b, [cleaned[c].eqNullSafe(prior[c]) for c in RAW],
                  cleaned["ingest_month"] == prior["ingest_month"])
    return cleaned.join(prior, cond, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))


def daily_deltas(rows: DataFrame) -> DataFrame:
    """Per order_date of cleaned rows: exact revenue and count of on-time rows,
    and the count of late rows."""
    cutoff = F.timestamp_seconds(F.unix_date(F.date_add("order_date", LATE_AFTER_DAYS)).cast("long") * 86400)
    late = F.col("ingested_at") > cutoff
    return rows.groupBy("order_date", "batch_id").agg(
        F.sum(F.when(~late, exact("total_amount"))).alias("revenue"),
        F.count_if(~late).alias("orders"), F.count_if(late).alias("late_orders"))


def process_silver_batch(batch: DataFrame, batch_id: int, silver_path: str, daily_path: str | None,
                         as_of) -> None:
    new = checkpointed(new_silver_rows(batch, silver_path, as_of, batch_id))
    if daily_path:
        overwrite_partitions(daily_deltas(new), daily_path, ["batch_id"])
    overwrite_partitions(new, silver_path, ["ingest_month", "batch_id"])


def run_silver_stream(spark: SparkSession, source_path: str, silver_path: str, checkpoint_path: str, as_of,
                      daily_path: str | None = None, files_per_batch: int | None = None,
                      until_caught_up: bool = True):
    """Start (or resume) the cleaning stream; with ``until_caught_up`` it
    processes everything available and stops."""
    writer = (read_order_stream(spark, source_path, files_per_batch).writeStream
              .foreachBatch(lambda df, epoch: process_silver_batch(df, epoch, silver_path, daily_path, as_of))
              .option("checkpointLocation", checkpoint_path))
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def streamed_silver_orders(spark: SparkSession, silver_path: str) -> DataFrame:
    """The streamed silver orders table (cleaned columns only); empty if no row was valid."""
    return _silver_table(spark, silver_path).select(*ORDER_COLUMNS)


def streamed_daily_revenue(spark: SparkSession, daily_path: str) -> DataFrame:
    """Daily revenue from the per-batch partial sums: total_revenue of on-time
    rows (NULL if all are late), total_orders and late_orders."""
    deltas = stored_table(spark, daily_path, daily_deltas(_silver_table(spark, daily_path)).schema)
    agg = deltas.groupBy("order_date").agg(F.sum("revenue").alias("_revenue"),
                                           F.sum("orders").alias("total_orders"),
                                           F.sum("late_orders").alias("late_orders"))
    return agg.select("order_date", round_half_up("_revenue").alias("total_revenue"), "total_orders", "late_orders")


# ---------------------------------------------------------------------------
# Current-state table: one row per order, the latest arrival winning.

LATEST_ORDER = ["ingested_at", "order_status", "total_amount", "customer_id", "store_id", "order_date",
                "sales_channel", "payment_method"]


def latest_per_order(rows: DataFrame) -> DataFrame:
    """One row per order_id: greatest ingested_at, then order_status, then
    total_amount (then the remaining columns, for determinism)."""
    best = F.max(F.struct(*LATEST_ORDER)).alias("_best")
    return rows.groupBy("order_id").agg(best).select("order_id", *[F.col(f"_best.{c}").alias(c) for c in LATEST_ORDER])


def upsert_latest(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge cleaned order rows into the current-state table.

    Only the batch's own rows are written, under its ``batch_id``; merging it again
    replaces them, so it changes nothing."""
    overwrite_partitions(latest_per_order(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), table_path, ["batch_id"])


def run_upsert_stream(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, as_of,
                      files_per_batch: int | None = None):
    """Stream raw orders, clean each batch and merge it into the current-state table."""
    query = (read_order_stream(spark, source_path, files_per_batch).writeStream
             .foreachBatch(lambda df, epoch: upsert_latest(clean_orders(df, as_of), table_path, epoch))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per order of the current-state table, the latest arrival of each."""
    schema = T.StructType([*SILVER_SCHEMAS["silver_orders"], T.StructField("batch_id", T.LongType())])
    return latest_per_order(stored_table(spark, table_path, schema)).select(*ORDER_COLUMNS)


def compact_orders(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the current orders to ``new_path`` as a table of one batch (-1), for the stream to go on with.

    Run it between two runs of the stream, and give the next run the new path; its batch ids go on, so
    later batches add to the table. The old table stays for its owner to remove."""
    upsert_latest(current_orders(spark, table_path), new_path, -1)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views, with the default as_of.

def _stream_sql():
    from tillsight.functions.sqltext import r2_sql
    from tillsight.operators.silver import SILVER_ORDERS_SQL

    silver = f"WITH silver_orders AS ({SILVER_ORDERS_SQL})"
    late = f"ingested_at > CAST(order_date + {LATE_AFTER_DAYS} AS TIMESTAMP)"
    daily = f"""{silver}
SELECT order_date, {r2_sql(f'sum(CAST(total_amount AS DECIMAL(38,6))) FILTER (WHERE NOT ({late}))')} AS total_revenue,
       count(*) FILTER (WHERE NOT ({late})) AS total_orders, count(*) FILTER (WHERE {late}) AS late_orders
FROM silver_orders GROUP BY order_date"""
    latest = f"""{silver}
SELECT {", ".join(ORDER_COLUMNS)} FROM silver_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {", ".join(c + " DESC" for c in LATEST_ORDER)}) = 1"""
    return SILVER_ORDERS_SQL, daily, latest


ORDERS_STREAM_TO_SILVER_SQL, ORDERS_STREAM_DAILY_REVENUE_SQL, ORDERS_UPSERT_LATEST_SQL = _stream_sql()

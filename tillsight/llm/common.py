"""What the corpus operators share: reading tables, Arrow batch sizes, bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one Arrow batch sent to Python. Documents can be long, so batches are
# kept short and a worker never holds more than a few megabytes of text at once.
BATCH_ROWS = 256
BROADCAST_IDS = 1_000_000  # up to so many ids (about 16 MB) are sent to all executors


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``source_dir``; Python tasks over it get short Arrow batches."""
    short_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def short_batches(spark: SparkSession) -> None:
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def key_remainder(key: Column, modulus: int) -> Column:
    """crc32 of a key written as text, modulo ``modulus``; NULL keys count as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df``, or all of them if it has no more.

    The choice is a hash of ``key``, so a retried task picks the same rows."""
    rows = df.count()
    if rows <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("training sample")), F.lit(1_000_000))
                    < int(1_000_000 * max_rows / rows))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """(doc_id, text, ``columns``) of about ``max_rows`` labelled documents.

    They are chosen by their ids alone and sent to all executors, so no other text is moved. Of
    labels that repeat an id, the smallest counts."""
    named = labels.where("doc_id is not null")
    picked = bounded_sample(named, F.col("doc_id"), max_rows).groupBy("doc_id").agg(*(F.min(c).alias(c) for c in columns))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row, however often or deep ``body`` uses it.

    An expression that appears inside a lambda would be evaluated for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small_or_shuffled(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else left to a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df

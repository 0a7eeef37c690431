"""Table sinks: overwrite, append, named tables, and views.

The tables of a cycle are folders under a warehouse root, one per ``layer/name``. Gold
tables are fully recomputed and overwritten; history tables are appended to. Single
reports publish their rows as named tables of the session's catalog.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight import __version__
from tillsight.session import run_folder


def table_location(warehouse: str, layer: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{name}"


def overwrite_table(df: DataFrame, warehouse: str, layer: str, name: str,
                    fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Replace a table with ``df``; returns its location."""
    path = table_location(warehouse, layer, name)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


COMMIT = "commit_key"  # the column that tells which run appended a row


def append_table(df: DataFrame, warehouse: str, layer: str, name: str, commit: str, fmt: str = "parquet") -> str:
    """Add rows to a table, creating it on first use.

    ``commit`` names the run, for instance by its time. Appending again under the same name
    replaces the rows of that run, so a repeated run leaves them once."""
    path = table_location(warehouse, layer, name)
    (df.withColumn(COMMIT, F.lit(commit)).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(COMMIT).save(path))
    return path


def read_table(spark: SparkSession, warehouse: str, layer: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_location(warehouse, layer, name)).drop(COMMIT)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view over ``df``."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, name: str, origin: str = "rows") -> DataFrame:
    """Make ``df`` the content of the named table ``name``; returns the stored rows.

    ``origin`` is a key of what the rows were made from, for :func:`published_from`. It is part
    of the folder's name, so that it changes in the same step as the rows.

    The rows go to a new folder before the name moves to it, so nobody reads a half-written table
    and readers of the earlier version finish undisturbed. Earlier folders stay;
    :mod:`tillsight.sources.versions` is for tables whose earlier versions expire."""
    spark = df.sparkSession
    path = run_folder(spark, f"tables/{name}/{origin}")
    df.write.parquet(path)
    point_table(spark, name, path, df.schema)
    return spark.read.schema(df.schema).parquet(path)


def origin_key(spark: SparkSession, path: str, *settings) -> str:
    """A key of the files in ``path`` (names, sizes and times of change), the settings and this library's version."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count("*"), F.sum("length"), F.max(F.unix_micros("modificationTime")),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    facts = [__version__, spark.conf.get("spark.sql.session.timeZone"), path, *settings, *state]
    return hashlib.sha256("\n".join(map(str, facts)).encode()).hexdigest()[:32]


def published_from(spark: SparkSession, name: str, origin: Callable[[], str]) -> DataFrame | None:
    """The rows of the named table ``name``, or None if there are none that were made from ``origin()``.

    They are read from their folder, so a later version of the table doesn't change them midway."""
    if not spark.catalog.tableExists(name):
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    if about is None or f"/tables/{name}/{origin()}/" not in about["data_type"]:
        return None
    try:
        return spark.read.schema(spark.table(name).schema).parquet(about["data_type"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # the storage's clean-up removed the files


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the named table ``name`` show the Parquet files in ``path``.

    An existing name moves in one step, so it can be read at any moment; only if its columns
    change is it made anew. A table whose files belong to the catalog is refused, since replacing
    it would delete them."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and wasn't published by a report")
        columns = lambda fields: [(field.name, field.dataType.simpleString()) for field in fields]
        if columns(spark.table(name).schema) == columns(schema):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    try:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        point_table(spark, name, path, schema)  # another job made the name in the meantime


def published_as(name: str):
    """Let a job of (spark, source_dir) publish its result as the named table ``name``."""
    def publishing(job):
        @wraps(job)
        def run(spark: SparkSession, source_dir: str) -> DataFrame:
            return publish_table(job(spark, source_dir), name)
        return run
    return publishing


def lasting_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view of the catalog, which shows what its tables hold when it is read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)

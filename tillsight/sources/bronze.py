"""Read raw tables from a folder of Parquet tables, always with the declared schema.

A declared schema keeps a job from inferring types from whatever files happen to
be present, and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.schemas import BRONZE_SCHEMAS

BRONZE_TABLES = tuple(BRONZE_SCHEMAS)


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table: ``<source_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, typed by its declared schema."""
    if name not in BRONZE_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(BRONZE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_bronze_tables(spark: SparkSession, source_dir: str,
                       names: tuple[str, ...] = BRONZE_TABLES) -> dict[str, DataFrame]:
    """Several raw tables by name."""
    return {name: read_bronze(spark, source_dir, name) for name in names}

"""Tables published run after run under one name, with earlier versions kept for a while.

Every version is a named table of its own, ``<name>_at_<run time>``; ``<name>`` itself shows the
latest one. All of them are entries of the session's catalog that point to a folder,
so moving a name to another folder is one step, and readers find a complete version at any moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import run_folder
from tillsight.sources.sinks import point_table

_STAMP = "%Y%m%d%H%M%S"
_made_here: dict[str, str] = {}  # version table -> its folder, for versions that this application wrote


def version_table(name: str, run_ts: dt.datetime) -> str:
    return f"{name}_at_{run_ts.strftime(_STAMP)}"


def version_times(spark: SparkSession, name: str) -> list[dt.datetime]:
    """The run times of all versions that can be read, oldest first."""
    start = f"{name}_at_"
    return sorted(dt.datetime.strptime(table.name[len(start):], _STAMP) for table in spark.catalog.listTables(pattern=f"{start}*")
                  if table.name.startswith(start) and table.name[len(start):].isdigit())


def publish_version(df: DataFrame, name: str, run_ts: dt.datetime) -> None:
    """Store ``df`` as the version of ``run_ts`` (UTC, whole seconds); a version of the same time is replaced.

    ``name`` moves to it, unless a later version exists."""
    spark = df.sparkSession
    table, folder = version_table(name, run_ts), run_folder(spark, f"versions/{name}")
    df.write.parquet(folder)
    point_table(spark, table, folder, df.schema)
    if run_ts == version_times(spark, name)[-1]:
        point_table(spark, name, folder, df.schema)
    _delete_folder(spark, _made_here.pop(table, None))
    _made_here[table] = folder


def expire_versions(spark: SparkSession, name: str, keep_days: int) -> None:
    """Remove versions from more than ``keep_days`` days before the latest one.

    Their names go. So do their files, if this application wrote them; files of earlier applications
    are left to the storage's own clean-up rules."""
    times = version_times(spark, name)
    for run_ts in times:
        if times[-1] - run_ts > dt.timedelta(days=keep_days):
            table = version_table(name, run_ts)
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            _delete_folder(spark, _made_here.pop(table, None))


def read_versions(spark: SparkSession, name: str) -> DataFrame:
    """The rows of all versions, with ``run_ts`` and ``is_current`` in front."""
    times, rows = version_times(spark, name), None
    for run_ts in times:
        version = spark.table(version_table(name, run_ts)).select(
            F.timestamp_seconds(F.lit(int(run_ts.replace(tzinfo=dt.timezone.utc).timestamp()))).alias("run_ts"), F.lit(run_ts == times[-1]).alias("is_current"), "*")
        rows = version if rows is None else rows.unionByName(version)
    if rows is None:
        raise ValueError(f"{name} has no versions")
    return rows


def _delete_folder(spark: SparkSession, folder: str | None) -> None:
    """Delete a folder that this application made."""
    if folder:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

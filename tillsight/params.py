"""Default job parameters.

The nightly jobs close the books at a business date (``as_of``) and stamp their
outputs with a run time (``run_ts``). Both are parameters of every job; these
defaults are used when a job is run without them, and can be overridden per
session with ``spark.tillsight.asOf`` and ``spark.tillsight.runTs``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

DEFAULT_AS_OF = "2025-12-31"
DEFAULT_RUN_TS = "2026-01-01 00:00:00"
DEFAULT_SEED = 42


def job_as_of(spark: SparkSession) -> _dt.date:
    return _dt.date.fromisoformat(spark.conf.get("spark.tillsight.asOf", DEFAULT_AS_OF))


def job_run_ts(spark: SparkSession) -> str:
    """As text, which Spark reads in the session's time zone; a Python datetime would take the machine's."""
    return spark.conf.get("spark.tillsight.runTs", DEFAULT_RUN_TS)

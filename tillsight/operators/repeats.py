"""Exact repeats among raw rows, which differ nearly always."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_WORTH_A_TASK = 5_000
MOST_ROWS_OF_A_TASK = 500_000


def tasks_for(rows: DataFrame, most: int = MOST_ROWS_OF_A_TASK) -> int:
    """How many tasks should share ``rows``: one a core, fewer for few rows, and more if one would get over ``most``.

    So a task's memory doesn't grow with the table. Counting the rows of Parquet files costs next to nothing."""
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, -(-count // ROWS_WORTH_A_TASK)), -(-count // most))


def equal_rows_together(rows: DataFrame) -> DataFrame:
    """``rows``, dealt so that equal ones are in one task.

    Grouped where they are read, nearly all rows of a file would be held by one task, and hardly one spared
    from the shuffle."""
    return rows.repartition(tasks_for(rows), *rows.columns)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each of the equal ``rows`` once; NULLs are equal and text is compared exactly."""
    return equal_rows_together(rows).dropDuplicates()

"""Ranks and one-row totals that stay distributed.

A window with no partition key runs in a single task. Ranking by a value only
needs the distinct values, so both ranks are computed over the distinct values
(at most one row per value) and joined back to the rows; the join is a shuffle
join unless the planner finds the distinct side small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, name: str, dense: bool = False) -> DataFrame:
    """Add ``name``: 1 + the number of rows (or, when dense, of distinct values)
    with a strictly greater ``value``. Ties share a rank."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    if dense:
        ranked = counts.select(value, (F.row_number().over(Window.orderBy(F.col(value).desc())))
                               .cast("int").alias(name))
    else:
        ranked = counts.select(value, (F.coalesce(F.sum("_rows").over(order), F.lit(0)) + 1)
                               .cast("int").alias(name))
    return df.join(ranked, on=value, how="left")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must come from a global aggregate (exactly one row), so the
    broadcast is bounded by construction."""
    return df.crossJoin(F.broadcast(one_row))

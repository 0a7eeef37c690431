"""Text normalisation used by the cleaning steps. Trimming removes spaces only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.parse import _col


def title_trim(c) -> Column:
    """First letter of each space-separated word upper-cased, the rest lower-cased,
    then surrounding spaces trimmed: ``' in-store '`` -> ``'In-store'``."""
    return F.trim(F.initcap(_col(c)))


def lower_trim(c) -> Column:
    return F.trim(F.lower(_col(c)))


def upper_trim(c) -> Column:
    return F.trim(F.upper(_col(c)))


def trim_spaces(c) -> Column:
    return F.trim(_col(c))


def phone_last10(c) -> Column:
    """Every non-digit removed; with 10 or more digits the last 10 are kept, else NULL."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))

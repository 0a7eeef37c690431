"""Parse loosely typed raw text into typed columns; anything malformed becomes NULL.

Each parser first checks the text against an explicit pattern, so the accepted
forms do not depend on the casting rules of a Spark version or of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, with surrounding spaces allowed ("2.0", "two" and "" are rejected).
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# A decimal or scientific number with surrounding spaces allowed ("1e3" is 1000;
# "N/A", "1,204.50", "USD 12.00" and "" are rejected).
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
# Only yyyy-MM-dd is a date.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c) -> Column:
    """Integer text to int; out-of-range or malformed text is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def decimal_text(c, dtype: str = "double") -> Column:
    """Decimal or scientific text to ``dtype`` (double, or an exact decimal type)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(dtype))


def iso_date_text(c) -> Column:
    """yyyy-MM-dd text to a date; other layouts and impossible dates are NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))

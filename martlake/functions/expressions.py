"""Built-in Spark expressions for the warehouse's derived values.

All of these stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TOTAL_TYPE = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Price plus freight, each NULL read as zero, as an exact decimal(38,9).

    The two decimal(18,2) inputs are added first and cast afterwards: adding
    two decimal(38,9) values would drop a digit of scale.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    return (F.coalesce(_col(price), zero) + F.coalesce(_col(freight), zero)).cast(LINE_TOTAL_TYPE)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar dates crossed from ``start`` to ``end``: 23:00 to 01:00 the next day is 1.

    NULL when either side is NULL; negative when ``end`` precedes ``start``.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def month_label(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp or date; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def round_half_away_to_long(x: str | Column) -> Column:
    """Round to the nearest whole number, halves away from zero, as a bigint.

    A bare cast truncates 2.5 to 2; ``round`` uses HALF_UP, which is away from zero.
    """
    return F.round(_col(x)).cast("long")


def category_or_unknown(c: str | Column = "product_category_name") -> Column:
    """The product category with NULL reported as ``'unknown'``."""
    return F.coalesce(_col(c), F.lit("unknown"))


def sunday_week_of_year(d: str | Column) -> Column:
    """Week of the year 0-53 with weeks starting on Sunday; days before the first Sunday are week 0.

    This is the C ``%U`` week, not the ISO week that ``weekofyear`` returns.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def half_open_day_window(ts: str | Column, ds: str | _dt.date) -> Column:
    """True for timestamps in ``[ds - 1 day 00:00, ds 00:00)``: the day before the run date.

    Both bounds are literals, so the predicate reaches Parquet and JDBC scans.
    """
    day = _dt.date.fromisoformat(ds) if isinstance(ds, str) else ds
    lo = F.lit(f"{day - _dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    c = _col(ts)
    return (c >= lo) & (c < hi)


def all_not_null(cols: list[str] | tuple[str, ...]) -> Column:
    """True when every named column is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])

"""Scalar column expressions shared by the staging models, marts and analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: ColumnLike, data_type: DataType | str) -> Column:
    """Cast that fails the job on bad input or overflow (the session runs ANSI mode)."""
    return _col(c).cast(data_type)


def blank_to_null(c: ColumnLike) -> Column:
    """The empty string becomes NULL; whitespace and every other value are kept."""
    return F.nullif(_col(c), F.lit(""))


def coalesce_default(c: ColumnLike, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def surrogate_key(*cols: ColumnLike, null_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the parts joined with '|'.

    By default a NULL part makes the whole key NULL (plain concatenation);
    with ``null_as_empty`` a NULL part is written as the empty string.
    """
    parts = []
    for i, c in enumerate(cols):
        text = _col(c).cast("string")
        if null_as_empty:
            text = F.coalesce(text, F.lit(""))
        if i:
            parts.append(F.lit("|"))
        parts.append(text)
    return F.md5(F.concat(*parts))


def timestamp_text(c: ColumnLike) -> Column:
    """A UTC timestamp as 'YYYY-MM-DD HH:MM:SS[.fraction]+00'.

    The fraction keeps its significant digits only, which is what a cast to
    string prints in a UTC session.
    """
    return F.concat(_col(c).cast("string"), F.lit("+00"))


def title_case(c: ColumnLike) -> Column:
    """Capitalise each run of letters and digits and lower-case the rest of it.

    Characters outside such runs (spaces, hyphens, ...) are kept, so a word
    starts after any of them: 'e-sports live' becomes 'E-Sports Live'.
    """
    runs = F.regexp_extract_all(
        _col(c), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1
    )
    capped = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(capped, ""))


def readable_label(c: ColumnLike) -> Column:
    """Underscores to spaces, then title case: 'game_event' gives 'Game Event'."""
    return title_case(F.replace(_col(c), F.lit("_"), F.lit(" ")))


def to_day(c: ColumnLike) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(c))


def date_key(d: ColumnLike) -> Column:
    """A date as the integer YYYYMMDD."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: ColumnLike) -> Column:
    """Inverse of ``date_key``."""
    return F.to_date(_col(k).cast("string"), "yyyyMMdd")


def month_label(d: ColumnLike) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def iso_dow(d: ColumnLike) -> Column:
    """Monday 1 ... Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def iso_week(d: ColumnLike) -> Column:
    return F.weekofyear(_col(d)).cast("int")


def week_start(d: ColumnLike) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def weekend_flag(d: ColumnLike) -> Column:
    return F.when(iso_dow(d).isin(6, 7), F.lit(1)).otherwise(F.lit(0)).cast("int")


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    den = _col(den)
    return F.when(den != 0, _col(num).cast("double") / den.cast("double"))


def far_future_ts() -> Column:
    """The open end of a validity range: 9999-12-31 00:00:00 UTC."""
    return F.lit("9999-12-31 00:00:00").cast("timestamp")

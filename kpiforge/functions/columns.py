"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_minutes(ts: str | Column, minutes: int) -> Column:
    """Start of the ``minutes``-wide bucket holding ``ts``, aligned to the epoch (so 15 minutes
    gives :00, :15, :30 and :45). Keeps ``timestamp_ntz`` input as ``timestamp_ntz``."""
    return F.window(col(ts), f"{minutes} minutes").start


def floor_hour(ts: str | Column) -> Column:
    return F.window(col(ts), "1 hour").start


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round to ``digits`` places with ties to even on the binary value (``rint(x * 10^d) / 10^d``),
    the rule of NumPy and pandas ``round``."""
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def ratio(num: str | Column, den: str | Column) -> Column:
    """Floating division that is NULL for a zero or NULL denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def relative_change(cur: str | Column, prev: str | Column) -> Column:
    """``(cur - prev) / prev``; NULL when either side is NULL or ``prev`` is 0."""
    return F.try_divide(col(cur).cast("double") - col(prev).cast("double"), col(prev).cast("double"))


def drop_deviation(cur: str | Column, prev: str | Column) -> Column:
    """``1 - cur / prev``: positive for a drop; NULL when ``prev`` is NULL or 0."""
    return F.lit(1.0) - F.try_divide(col(cur).cast("double"), col(prev).cast("double"))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (``timestamp_ntz``), rounded toward zero,
    measured on the wall clock so the session zone's daylight-saving shifts do not matter."""
    diff = ntz_micros(end) - ntz_micros(start)
    day = F.lit(86_400_000_000)
    return F.when(diff >= 0, F.floor(diff / day)).otherwise(-F.floor(-diff / day)).cast("long")


def signed_percent(x: str | Column) -> Column:
    """``+12.34%`` style text with two decimals (ties to even), ``n/a`` for NULL."""
    pct = round_half_even(col(x) * F.lit(100.0), 2)
    return F.when(col(x).isNull(), F.lit("n/a")).otherwise(F.format_string("%+.2f%%", pct))


def fixed(x: str | Column, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals (ties to even), ``n/a`` for NULL."""
    return F.when(col(x).isNull(), F.lit("n/a")).otherwise(
        F.format_string(f"%.{digits}f", round_half_even(col(x), digits)))


def unpivot_columns(df, ids: list[str], columns: list[str], name: str = "metric",
                    value: str = "value", cast: str | None = None):
    """Long form of ``columns``: one row per (ids, column) with the column's name and value."""
    cols = [F.col(c).cast(cast) if cast else F.col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias(name), v.alias(value)) for c, v in zip(columns, cols)])
    return df.select(*ids, F.inline(pairs))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a date, datetime or ISO string, built from its text so no
    time zone is involved. Comparisons against it reach the Parquet scan as pushed filters."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(str(value)[:10]).cast("date")


_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall-clock value, with no time
    zone involved: subtracting two ``timestamp_ntz`` values gives an exact day-time interval
    (``timestamp_diff`` and casts to ``timestamp`` go through the session zone)."""
    iv = col(ts) - F.lit(_EPOCH).cast("timestamp_ntz")
    parts = [F.extract(F.lit(unit), iv).cast("long") * F.lit(scale) for unit, scale in
             (("DAY", 86_400_000_000), ("HOUR", 3_600_000_000), ("MINUTE", 60_000_000))]
    seconds = (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long")
    return parts[0] + parts[1] + parts[2] + seconds


def micros_to_ntz(micros: str | Column) -> Column:
    """Inverse of :func:`ntz_micros`, by interval arithmetic on ``timestamp_ntz``."""
    m = col(micros).cast("long")
    day = F.lit(86_400_000_000)
    days = F.floor(m / day).cast("int")
    rest = (m - days.cast("long") * day).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(days=days, secs=rest.cast("decimal(18,6)"))


def ntz_to_instant(ts: str | Column) -> Column:
    """The ``timestamp`` instant whose UTC wall clock is the ``timestamp_ntz`` value (for APIs such
    as watermarks that need instants)."""
    return F.timestamp_micros(ntz_micros(ts))


def instant_to_ntz(ts: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return micros_to_ntz(F.unix_micros(col(ts)))

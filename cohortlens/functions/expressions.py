"""Scalar column expressions used by the reports (all native Spark expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORGANIC = "Organic"
UNKNOWN = "Unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def effective_publisher(reengagement: Column | str, install: Column | str) -> Column:
    """The re-engagement publisher when it is above 0, else the install publisher.

    A NULL or negative re-engagement publisher falls back to the install publisher.
    """
    re = _c(reengagement)
    return F.when(re > 0, re).otherwise(_c(install))


def effective_publisher_strict(reengagement: Column | str, install: Column | str) -> Column:
    """The install publisher only when the re-engagement publisher is exactly 0.

    Unlike :func:`effective_publisher`, a NULL re-engagement publisher stays NULL.
    """
    re = _c(reengagement)
    return F.when(re == 0, _c(install)).otherwise(re)


def is_assist(publisher: Column | str, attributed: Column | str) -> Column:
    """True when the credited publisher is a real partner (> 0) other than the touch's."""
    p, a = _c(publisher), _c(attributed)
    return F.coalesce((a > 0) & (p != a), F.lit(False))


def day_of(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def week_label(ts: Column | str) -> Column:
    """Monday-to-Sunday week of the date, labelled with the Sunday before its Monday."""
    d = F.to_date(_c(ts))
    return F.date_sub(d, F.weekday(d) + 1)


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def period_24h(anchor: Column | str, ts: Column | str) -> Column:
    """24-hour period after install: ``ceil(h / 24)`` of whole elapsed hours ``h``.

    ``h <= 0`` gives period 1. Hours are truncated first, so period 1 spans up to
    24:59 elapsed. NULL times give a NULL period.
    """
    h = F.timestamp_diff("HOUR", _c(anchor), _c(ts))
    return F.when(h <= 0, F.lit(1).cast("bigint")).otherwise(F.ceil(h / F.lit(24)).cast("bigint"))


def period_calendar(anchor: Column | str, ts: Column | str) -> Column:
    """Calendar days from anchor date to activity date; 0 or less gives 1."""
    d = F.datediff(F.to_date(_c(ts)), F.to_date(_c(anchor)))
    return F.when(d <= 0, F.lit(1)).otherwise(d).cast("bigint")


def to_double(col: Column | str) -> Column:
    """Money is summed as decimal (exact, order independent) and output as double."""
    return _c(col).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))

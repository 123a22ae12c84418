"""Row filters of the reports.

The reports differ in which of these they apply; there is deliberately no shared
"clean rows" filter. Every filter is a plain comparison, so Catalyst pushes it to
the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.params import ReportParams, date_literal, ts_literal


def for_tenant(df: DataFrame, advertiser_id: int | None) -> DataFrame:
    """Keep one advertiser's rows; ``None`` keeps every tenant."""
    if advertiser_id is None:
        return df
    return df.filter(F.col("advertiser_id") == F.lit(advertiser_id))


def valid_traffic(df: DataFrame, approved: bool = True, debug: bool = True, test: bool = True) -> DataFrame:
    """Drop unapproved (exact text ``approved``), debug and test rows, each optionally."""
    cond = F.lit(True)
    if approved:
        cond = cond & (F.col("log_status") == "approved")
    if debug:
        cond = cond & (F.col("debug_mode") == 0)
    if test:
        cond = cond & (F.col("test_profile_id") == 0)
    return df.filter(cond)


def of_types(df: DataFrame, types: list[str] | tuple[str, ...], column: str = "log_type") -> DataFrame:
    return df.filter(F.col(column).isin(list(types)))


def between_ts(col: str, lo: dt.date, hi_exclusive: dt.date) -> Column:
    return (F.col(col) >= ts_literal(lo)) & (F.col(col) < ts_literal(hi_exclusive))


def in_window(df: DataFrame, col: str, start: dt.date, end: dt.date, days_after_end: int = 1) -> DataFrame:
    """Keep rows with ``col`` in ``[start, end + days_after_end)``.

    When the table is stored partitioned by ``log_date`` and the bound is on
    ``log_created``, the same bound on ``log_date`` prunes whole partitions.
    """
    hi = end + dt.timedelta(days=days_after_end)
    out = df.filter(between_ts(col, start, hi))
    if col == "log_created" and "log_date" in df.columns:
        out = out.filter((F.col("log_date") >= date_literal(start)) & (F.col("log_date") < date_literal(hi)))
    return out


def in_report_window(df: DataFrame, params: ReportParams, col: str = "log_created") -> DataFrame:
    return in_window(df, col, params.start, params.end)


def in_cohort(df: DataFrame, params: ReportParams, horizon_days: int | None, inclusive_end: bool = False) -> DataFrame:
    """Install in the window and activity within ``horizon_days`` after the window end.

    ``horizon_days=None`` leaves activity unbounded. With ``inclusive_end`` the
    activity bound is ``BETWEEN start AND end + horizon`` (both instants included).
    """
    out = in_window(df, "install_created", params.start, params.end)
    if horizon_days is None:
        return out
    if inclusive_end:
        hi = params.end + dt.timedelta(days=horizon_days)
        out = out.filter(F.col("log_created").between(ts_literal(params.start), ts_literal(hi)))
        if "log_date" in df.columns:
            out = out.filter(F.col("log_date").between(date_literal(params.start), date_literal(hi)))
        return out
    return in_window(out, "log_created", params.start, params.end, horizon_days)


def reengaged(df: DataFrame, paid_only: bool = False) -> DataFrame:
    """Rows that are re-engagement anchors or follow one; with ``paid_only``,
    rows whose re-engagement came from a paid publisher (id above 0)."""
    if paid_only:
        return df.filter(F.col("reengagement_publisher_id") > 0)
    return df.filter((F.col("is_reengagement") == 1) | F.col("reengagement_id").isNotNull())


def paid_reengagement(df: DataFrame) -> DataFrame:
    return reengaged(df, paid_only=True)


def conversions(
    tables,
    params: ReportParams | None,
    approved: bool = True,
    debug: bool = True,
    test: bool = True,
    types: tuple[str, ...] | None = ("install", "open", "event"),
    window_col: str | None = "log_created",
) -> DataFrame:
    """The conversion log with a report's standard filters applied."""
    df = tables.table("log_conversions")
    if params is not None:
        df = for_tenant(df, params.advertiser_id)
    df = valid_traffic(df, approved=approved, debug=debug, test=test)
    if types is not None:
        df = of_types(df, types)
    if params is not None and window_col is not None:
        df = in_report_window(df, params, window_col)
    return df

"""Refresh jobs: recompute reports for a window and store them as typed datasets.

A refresh compares the requested window with the stored one and reuses the
stored result only when the window is equal and the last run succeeded (new
source rows alone never trigger a recompute; ``force=True`` always does). A
recompute writes a new dataset version and records the window only after the
write succeeded (:class:`cohortlens.sources.datasets.DatasetStore`), so a
failed or stopped run leaves the previous dataset readable and is recomputed
next time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cohortlens.functions.expressions import day_of
from cohortlens.functions.filters import between_ts, for_tenant, in_window, of_types, valid_traffic
from cohortlens.operators.aggregates import active_users
from cohortlens.plans.activity import ACTIVE_KEYS, DAILY_COLUMNS, finish_daily_all_tenants
from cohortlens.plans.cohorts import ltv_activity, ltv_anchors, ltv_curve_from
from cohortlens.plans.params import ReportParams, date_literal
from cohortlens.plans.registry import CONVERSION_COLUMNS, CONVERSION_TIMES, REPORT_SCHEMAS, REPORTS, run_report
from cohortlens.sources.datasets import DatasetStore

log = logging.getLogger(__name__)

ROWS_SCHEMA = "report string, rows_written bigint"

#: Reports that a refresh of all tenants computes at the same time.
REPORTS_AT_ONCE = 4


def stale_report_ranges(
    ranges: DataFrame, start: dt.date, end: dt.date, force: bool = False, reports: list[str] | None = None
) -> DataFrame:
    """For each registered report, 'reuse' when its stored window equals the
    requested one and its outcome is 'ok', else 'recompute' (no row, NULL
    range, another range, a failed run, or ``force``). Names outside the
    registry are ignored; names match exactly."""
    names = list(reports or REPORTS)
    spark = ranges.sparkSession
    registry = spark.createDataFrame([(n,) for n in names], "report_name string")
    stored = ranges.select(
        F.col("report_name").alias("stored_name"),
        F.col("range_start").alias("stored_start"),
        F.col("range_end").alias("stored_end"),
        "outcome",
    )
    joined = registry.join(stored, registry["report_name"] == stored["stored_name"], "left")
    same = (
        (F.col("stored_start") == date_literal(start))
        & (F.col("stored_end") == date_literal(end))
        & (F.col("outcome") == "ok")
    )
    action = F.lit("recompute") if force else F.when(F.coalesce(same, F.lit(False)), "reuse").otherwise("recompute")
    return joined.select("report_name", action.alias("action"), "stored_start", "stored_end")


def _unchanged(store: DatasetStore, name: str, params: ReportParams) -> bool:
    row = stale_report_ranges(store.latest(), params.start, params.end, False, [name]).first()
    return row["action"] == "reuse" and store.exists(name)


def refresh_report(
    store: DatasetStore,
    tables,
    name: str,
    params: ReportParams,
    force: bool = False,
) -> DataFrame:
    """The stored dataset of ``name`` for the tenant of ``params`` after refreshing it for its window."""
    store = store.for_tenant(params.advertiser_id)
    if not force and _unchanged(store, name, params):
        return store.read(name)
    store.replace(name, run_report(name, tables, params), REPORT_SCHEMAS[name], params.start, params.end)
    return store.read(name)


def log_slice(log: DataFrame, reports: list[str], params: ReportParams) -> DataFrame:
    """The rows and columns of the conversion log that ``reports`` read, for the tenant and window of ``params``."""
    wanted = {CONVERSION_TIMES[r] for r in reports}
    times = [between_ts(col, params.start, params.end + dt.timedelta(days=days)) for col, days in sorted(wanted)]
    rows = for_tenant(log, params.advertiser_id).filter(reduce(lambda a, b: a | b, times))
    if {col for col, _ in wanted} == {"log_created"}:
        # The same bound on the stored date prunes whole days.
        rows = in_window(rows, "log_created", params.start, params.end, max(days for _, days in wanted))
    columns = {"advertiser_id"}.union(*[CONVERSION_COLUMNS[r] for r in reports])
    return valid_traffic(rows, debug=False, test=False).select(*[c for c in log.columns if c in columns])


@contextmanager
def shared_scan(store: DatasetStore, tables, reports: list[str], params: ReportParams) -> Iterator:
    """Tables whose conversion log is read once for several ``reports``: a stored slice of it serves them all.

    A report that needs every tenant's conversions reads the log itself.
    """
    sharing = [r for r in reports if params.advertiser_id is None or r != "assisted_installs"]
    if len(sharing) < 2:
        yield lambda report: tables
        return
    log, delete = store.keep_slice(log_slice(tables.table("log_conversions"), sharing, params))
    narrowed = tables.with_table("log_conversions", log)
    try:
        yield lambda report: narrowed if report in sharing else tables
    finally:
        delete()


def refresh_module(
    store: DatasetStore,
    tables,
    reports: list[str],
    params: ReportParams,
    force: bool = True,
    dataset_names: dict[str, str] | None = None,
) -> DataFrame:
    """Refresh ``reports`` in order for the tenant of ``params``; one row per
    report with the row count of its stored dataset after the run.

    The conversion log is read once, for the tenant, window and columns that the
    reports need; they share what was read.

    A failing report keeps its previous dataset and window (its count is that of
    the previous dataset, NULL if none) and does not stop the others.
    """
    names = dataset_names or {r: r for r in reports}
    store = store.for_tenant(params.advertiser_id)
    stale = [r for r in reports if force or not _unchanged(store, names[r], params)]
    with shared_scan(store, tables, stale, params) as tables_of:
        for report in stale:
            try:
                df = run_report(report, tables_of(report), params)
                store.replace(names[report], df, REPORT_SCHEMAS[report], params.start, params.end)
            except Exception:
                log.exception("refresh of %s failed; keeping its previous dataset", names[report])
    rows = dict(store.latest().filter("version IS NOT NULL").select("report_name", "rows_written").collect())
    return store.spark.createDataFrame([(r, rows.get(names[r])) for r in reports], ROWS_SCHEMA)


def refresh_all_tenants(
    store: DatasetStore, tables, params: ReportParams, reports: list[str] | None = None, force: bool = True
) -> DataFrame:
    """Refresh ``reports`` (default: all) for every tenant that has an app; one row per tenant and report.

    Each report runs once for all tenants, over one shared slice of the log,
    and its rows are stored apart per tenant, with a window each. A few reports
    run side by side: while one is planned or ends in a few tasks, others use the
    free cores. Without
    ``force``, tenants whose stored window is the same keep what they have. A
    failing report keeps its previous datasets and doesn't stop the others.
    """
    names, everyone = list(reports or REPORTS), params.for_tenant(None)
    # One row per tenant.
    tenants = sorted(r[0] for r in tables.table("sites").select("advertiser_id").distinct().collect())
    same = (F.col("range_start") == date_literal(params.start)) & (F.col("range_end") == date_literal(params.end))
    stored = store.latest(all_tenants=True).filter(same & (F.col("outcome") == "ok") & F.col("version").isNotNull())
    fresh = set() if force else {tuple(r) for r in stored.select("report_name", "advertiser_id").collect()}
    stale = {name: [t for t in tenants if (name, t) not in fresh] for name in names}
    due = [name for name in names if stale[name]]
    with shared_scan(store, tables, due, everyone) as tables_of:

        def renew(name: str) -> None:
            try:
                df = run_report(name, tables_of(name), everyone)
                store.replace_by_tenant(name, df, REPORT_SCHEMAS[name], stale[name], params.start, params.end)
            except Exception:
                log.exception("refresh of %s failed; keeping its previous datasets", name)

        with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
            runs = [pool.submit(inheritable_thread_target(store.spark)(renew), name) for name in due]
        for run in runs:
            run.result()
    written = store.latest(all_tenants=True).filter("version IS NOT NULL")
    every = store.spark.createDataFrame([(t, n) for t in tenants for n in names], "advertiser_id bigint, report string")
    return every.join(
        written.select("advertiser_id", F.col("report_name").alias("report"), "rows_written"),
        ["advertiser_id", "report"],
        "left",
    )


def monthly_backfill(
    store: DatasetStore,
    tables,
    advertiser_id: int,
    windows: list[tuple[dt.date, dt.date]],
    reports: list[str] | None = None,
) -> DataFrame:
    """Refresh every report for each of ``windows`` (calendar months) and store one dataset per
    report and month (``{report}/month={start}``). Rerunning a month replaces
    only that month's datasets; a failing month leaves the others intact."""
    names = list(reports or REPORTS)
    parts = []
    for start, end in windows:
        params = ReportParams(advertiser_id, start, end)
        targets = {r: f"{r}/month={start.isoformat()}" for r in names}
        done = refresh_module(store, tables, names, params, force=True, dataset_names=targets)
        parts.append(done.select("report", F.lit(start).alias("month"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_report(store: DatasetStore, name: str, df: DataFrame, params: ReportParams | None = None) -> DataFrame:
    """Store a report result under its declared schema as the dataset ``name``
    (replacing, never appending) and return the published rows."""
    if params:
        store = store.for_tenant(params.advertiser_id)
    start = params.start if params else None
    end = params.end if params else None
    store.replace(name, df, REPORT_SCHEMAS.get(name), start, end)
    return store.read(name)


def _valid_active_rows(log: DataFrame) -> DataFrame:
    rows = of_types(valid_traffic(log), ("install", "open", "event"))
    return rows.select(
        "advertiser_id", day_of("log_created").alias("date"), *ACTIVE_KEYS, "install_id_unique1", "revenues_usd"
    )


def on_days(log: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows of ``log`` created on ``days``; a log stored by ``log_date`` is read for those days only."""
    if not days:
        return log.limit(0)
    if "log_date" in log.columns:
        return log.filter(F.col("log_date").isin(days))
    return in_window(log, "log_created", min(days), max(days)).filter(day_of("log_created").isin(days))


def apply_late_rows(store: DatasetStore, name: str, tables, new_rows: DataFrame, batch: str) -> DataFrame:
    """Bring a stored all-tenant daily active users dataset up to date with a
    load of new, partly late rows.

    ``tables`` must already include the new rows in its conversion log, and the
    dataset be stored by ``date``. Only the days the new rows reach are read
    from the log, recomputed and replaced; files of all other days stay. A load
    already applied (same ``batch``) is a no-op.
    """
    if store.batch(name) != batch:
        # One row per calendar day.
        reached = _valid_active_rows(new_rows).select("date").distinct().collect()
        days = sorted(row["date"] for row in reached)
        if days:
            rows = _valid_active_rows(on_days(tables.table("log_conversions"), days))
            renewed = finish_daily_all_tenants(active_users(rows, ["advertiser_id", "date", *ACTIVE_KEYS]), tables)
            store.replace_days(name, renewed, "date", batch)
    return store.read(name).select(*DAILY_COLUMNS)


COHORT = ["advertiser_id", "site_id", "install_publisher_id", "date"]


def _by_cohort(rows: DataFrame, cohorts: DataFrame, how: str) -> DataFrame:
    """``rows`` whose cohort is among ``cohorts`` (``left_semi``) or isn't (``left_anti``); NULL is a value like others."""
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(cohorts[c]) for c in COHORT])
    return rows.join(cohorts, same, how)


def apply_late_ltv_rows(
    store: DatasetStore, name: str, tables, new_rows: DataFrame, params: ReportParams, batch: str
) -> DataFrame:
    """Bring stored install LTV curves of all tenants up to date with a load of late rows.

    ``tables`` must already include the new rows in its conversion log, and the
    dataset be stored by ``date``. A late row reaches the cohorts of every
    install of its user, whether it is an install itself or activity. Only
    those cohorts are recomputed, from the rows of their own users; all others keep
    their stored rows. A load already applied (same ``batch``) is a no-op.
    """
    if store.batch(name) != batch:
        everyone, log = params.for_tenant(None), tables.table("log_conversions")
        user = ["advertiser_id", "install_id_unique1"]
        anchors = ltv_anchors(log, everyone)
        late_users = ltv_activity(new_rows, everyone).select(*user).distinct()
        # Read three times below; at most one row per cohort.
        reached, delete = store.keep_slice(anchors.join(late_users, user, "left_semi").select(*COHORT).distinct())
        try:
            # One row per calendar day.
            days = [r["date"] for r in reached.select("date").distinct().collect()]
            if days:
                renewed = _by_cohort(anchors, reached, "left_semi")
                activity = ltv_activity(log.join(renewed.select(*user).distinct(), user, "left_semi"), everyone)
                curves = ltv_curve_from(renewed, activity, tables, everyone)
                stored = store.read(name)
                kept = _by_cohort(stored.filter(F.col("date").isin(days)), reached, "left_anti")
                store.replace_days(name, kept.unionByName(curves.select(*kept.columns)), "date", batch)
        finally:
            delete()
    return store.read(name).select(*REPORT_SCHEMAS["install_ltv_curve"].names)

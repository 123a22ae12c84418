"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They run a report or job with the standard parameters of a monthly reporting
run (tenant :data:`DEFAULT_TENANT`, window :data:`DEFAULT_START` to
:data:`DEFAULT_END`) over the tables in ``tables_dir``. Jobs that store
datasets write under a fresh folder from
:func:`cohortlens.sources.datasets.storage_root`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import (
    acquisition,
    activity,
    cohorts,
    credit,
    engagement,
    forecast,
    prediction,
    quality,
    refresh,
    storage,
    users,
)
from cohortlens.plans.params import ReportParams, month_windows
from cohortlens.plans.registry import MODULES, REPORT_SCHEMAS, REPORTS
from cohortlens.plans.sql import REPORT_SQL
from cohortlens.sources.datasets import DatasetStore, storage_root
from cohortlens.sources.tables import TableSet
from cohortlens.sources.text import read_csv_typed, write_csv
from cohortlens.sources.casts import normalize_empty

DEFAULT_TENANT = 117
DEFAULT_START = dt.date(2026, 4, 1)
DEFAULT_END = dt.date(2026, 4, 30)
# The period of the logs, for runs over all of it.
LOG_START = dt.date(2026, 3, 1)
LOG_END = dt.date(2026, 6, 30)


def default_params(advertiser_id: int | None = DEFAULT_TENANT) -> ReportParams:
    return ReportParams(advertiser_id, DEFAULT_START, DEFAULT_END)


def _t(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


# The fifteen reports -----------------------------------------------------------
def assisted_installs(spark, tables_dir):
    return acquisition.assisted_installs(_t(spark, tables_dir), default_params())


def acquisition_funnel(spark, tables_dir):
    return acquisition.acquisition_funnel(_t(spark, tables_dir), default_params())


def reengagement_clicks(spark, tables_dir):
    return engagement.reengagement_clicks(_t(spark, tables_dir), default_params())


def engagement_by_event(spark, tables_dir):
    return engagement.engagement_by_event(_t(spark, tables_dir), default_params())


def lifetime_value(spark, tables_dir):
    return cohorts.lifetime_value(_t(spark, tables_dir), default_params())


def lifetime_value_geo(spark, tables_dir):
    return cohorts.lifetime_value_geo(_t(spark, tables_dir), default_params())


def retention_24h(spark, tables_dir):
    return cohorts.retention_24h(_t(spark, tables_dir), default_params())


def cohort_revenue(spark, tables_dir):
    return cohorts.cohort_revenue(_t(spark, tables_dir), default_params())


def daily_active_users(spark, tables_dir):
    return activity.daily_active_users(_t(spark, tables_dir), default_params())


def device_funnel(spark, tables_dir):
    return acquisition.device_funnel(_t(spark, tables_dir), default_params())


def install_ltv_curve(spark, tables_dir):
    return cohorts.install_ltv_curve(_t(spark, tables_dir), default_params())


def monthly_active_users(spark, tables_dir):
    return activity.monthly_active_users(_t(spark, tables_dir), default_params())


def active_users_daily_detail(spark, tables_dir):
    return activity.active_users_daily_detail(_t(spark, tables_dir), default_params())


def reengagement_value_curve(spark, tables_dir):
    return cohorts.reengagement_value_curve(_t(spark, tables_dir), default_params())


def weekly_active_users(spark, tables_dir):
    return activity.weekly_active_users(_t(spark, tables_dir), default_params())


# All-tenant and longer-window variants ------------------------------------------
def retention_24h_all_tenants(spark, tables_dir):
    return cohorts.retention_24h(_t(spark, tables_dir), default_params(None))


def acquisition_funnel_all_tenants(spark, tables_dir):
    return acquisition.acquisition_funnel(_t(spark, tables_dir), default_params(None))


def reengagement_value_curve_all_tenants(spark, tables_dir):
    return cohorts.reengagement_value_curve(_t(spark, tables_dir), default_params(None))


def install_ltv_curve_all_tenants(spark, tables_dir):
    return cohorts.install_ltv_curve(_t(spark, tables_dir), default_params(None))


def daily_active_users_all_tenants(spark, tables_dir):
    return activity.daily_active_users_all_tenants(_t(spark, tables_dir))


def monthly_active_users_all_tenants(spark, tables_dir):
    return activity.monthly_active_users_all_tenants(_t(spark, tables_dir))


def daily_active_users_backfill(spark, tables_dir):
    return activity.daily_active_users(_t(spark, tables_dir), ReportParams(DEFAULT_TENANT, LOG_START, LOG_END))


# Derived analyses -------------------------------------------------------------
def approx_daily_active_users(spark, tables_dir):
    return activity.approx_daily_active_users(_t(spark, tables_dir))


def approx_weekly_active_users(spark, tables_dir):
    return activity.approx_weekly_active_users(_t(spark, tables_dir))


def approx_monthly_active_users(spark, tables_dir):
    return activity.approx_monthly_active_users(_t(spark, tables_dir))


def approx_publisher_reach(spark, tables_dir):
    return activity.approx_publisher_reach(_t(spark, tables_dir))


def cohort_revenue_cumulative(spark, tables_dir):
    return cohorts.cohort_revenue_cumulative(_t(spark, tables_dir), default_params())


def shared_publisher_names(spark, tables_dir):
    return quality.shared_publisher_names(_t(spark, tables_dir))


def weekly_distinct_users(spark, tables_dir):
    return activity.weekly_distinct_users(_t(spark, tables_dir), default_params())


def dau_mau_stickiness(spark, tables_dir):
    return activity.dau_mau_stickiness(_t(spark, tables_dir), default_params())


def daily_monetization(spark, tables_dir):
    return activity.daily_monetization(_t(spark, tables_dir), default_params())


def retention_rate_24h(spark, tables_dir):
    return cohorts.retention_rate_24h(_t(spark, tables_dir), default_params())


def retention_rate_by_campaign(spark, tables_dir):
    return cohorts.retention_rate_by_campaign(_t(spark, tables_dir), default_params())


def publisher_revenue_per_install(spark, tables_dir):
    return cohorts.publisher_revenue_per_install(_t(spark, tables_dir), default_params())


def install_to_first_purchase(spark, tables_dir):
    return cohorts.install_to_first_purchase(_t(spark, tables_dir), default_params())


def payer_conversion_by_device(spark, tables_dir):
    return cohorts.payer_conversion_by_device(_t(spark, tables_dir), default_params())


def campaign_ltv_curve(spark, tables_dir):
    return cohorts.campaign_ltv_curve(_t(spark, tables_dir), default_params())


def ltv_per_install_curve(spark, tables_dir):
    return cohorts.ltv_per_install_curve(_t(spark, tables_dir), default_params())


def cost_per_install_daily(spark, tables_dir):
    return acquisition.cost_per_install_daily(_t(spark, tables_dir), default_params())


def click_install_conversion(spark, tables_dir):
    return acquisition.click_install_conversion(_t(spark, tables_dir), default_params())


def publisher_return_on_spend(spark, tables_dir):
    return cohorts.publisher_return_on_spend(_t(spark, tables_dir), default_params())


def assist_share_by_publisher(spark, tables_dir):
    return acquisition.assist_share_by_publisher(_t(spark, tables_dir), default_params())


def attribution_window_mix(spark, tables_dir):
    return acquisition.attribution_window_mix(_t(spark, tables_dir))


def reengagement_publisher_value(spark, tables_dir):
    return engagement.reengagement_publisher_value(_t(spark, tables_dir), default_params())


def reengagement_retention(spark, tables_dir):
    return engagement.reengagement_retention(_t(spark, tables_dir), default_params())


def reengagement_touch_latency(spark, tables_dir):
    return engagement.reengagement_touch_latency(_t(spark, tables_dir), default_params())


def revenue_and_refunds_daily(spark, tables_dir):
    return activity.revenue_and_refunds_daily(_t(spark, tables_dir), default_params())


def revenue_by_country(spark, tables_dir):
    return activity.revenue_by_country(_t(spark, tables_dir), default_params())


def organic_install_share(spark, tables_dir):
    return acquisition.organic_install_share(_t(spark, tables_dir), default_params())


def campaign_touch_daily(spark, tables_dir):
    return acquisition.campaign_touch_daily(_t(spark, tables_dir), default_params())


def installs_without_attribution(spark, tables_dir):
    return acquisition.installs_without_attribution(_t(spark, tables_dir), default_params())


def lookup_miss_counts(spark, tables_dir):
    return quality.lookup_miss_counts(_t(spark, tables_dir))


def text_variants(spark, tables_dir):
    return quality.text_variants(_t(spark, tables_dir))


def traffic_quality_daily(spark, tables_dir):
    return quality.traffic_quality_daily(_t(spark, tables_dir))


def tenant_monthly_summary(spark, tables_dir):
    return activity.tenant_monthly_summary(_t(spark, tables_dir))


def user_sessions(spark, tables_dir):
    return users.user_sessions(_t(spark, tables_dir))


def user_growth_weekly(spark, tables_dir):
    return users.user_growth_weekly(_t(spark, tables_dir))


def rolling_active_users(spark, tables_dir):
    return users.rolling_active_users(_t(spark, tables_dir))


def touch_to_install_latency(spark, tables_dir):
    return credit.touch_to_install_latency(_t(spark, tables_dir))


def multi_touch_credit(spark, tables_dir):
    return credit.multi_touch_credit(_t(spark, tables_dir))


def onboarding_funnel(spark, tables_dir):
    return users.onboarding_funnel(_t(spark, tables_dir))


def reattribute_installs(spark, tables_dir):
    return credit.reattribute_installs(_t(spark, tables_dir))


def forecast_daily_revenue(spark, tables_dir):
    """Forecast June from the months before."""
    return forecast.forecast_daily_revenue(_t(spark, tables_dir), dt.date(2026, 6, 1), days=30)


def predict_install_revenue(spark, tables_dir):
    """Learn from the installs of March, score those of May."""
    march, may = (dt.date(2026, 3, 1), dt.date(2026, 4, 1)), (dt.date(2026, 5, 1), dt.date(2026, 6, 1))
    return prediction.predict_install_revenue(_t(spark, tables_dir), march, may)


# Storage and refresh -------------------------------------------------------------
def store_logs_by_date(spark, tables_dir):
    """Land the conversion log partitioned by date and return the stored rows."""
    tables = _t(spark, tables_dir)
    path = f"{storage_root(spark)}/log_conversions_by_date"
    storage.store_logs_by_date(tables.table("log_conversions"), path)
    return storage.read_logs_by_date(spark, path)


def dedup_conversion_logs(spark, tables_dir):
    """Write the deduplicated conversion log and return it as stored."""
    tables = _t(spark, tables_dir)
    path = f"{storage_root(spark)}/log_conversions_dedup"
    storage.write_dedup(tables.table("log_conversions"), path)
    return spark.read.parquet(path)


def _refresh(spark, tables_dir, reports: list[str]) -> DataFrame:
    store = DatasetStore(spark, storage_root(spark))
    return refresh.refresh_module(store, _t(spark, tables_dir), reports, default_params(), force=True)


def refresh_module_ua(spark, tables_dir):
    return _refresh(spark, tables_dir, MODULES["UA"])


def refresh_module_ltv(spark, tables_dir):
    return _refresh(spark, tables_dir, MODULES["LTV"])


def refresh_module_engagement(spark, tables_dir):
    return _refresh(spark, tables_dir, MODULES["Engagement"])


def refresh_all_reports(spark, tables_dir):
    return _refresh(spark, tables_dir, list(REPORTS))


def refresh_all_tenants(spark, tables_dir):
    store = DatasetStore(spark, storage_root(spark))
    return refresh.refresh_all_tenants(store, _t(spark, tables_dir), default_params(None))


def monthly_backfill_all_reports(spark, tables_dir):
    store = DatasetStore(spark, storage_root(spark))
    return refresh.monthly_backfill(store, _t(spark, tables_dir), DEFAULT_TENANT, month_windows(LOG_START, LOG_END))


def stale_report_ranges(spark, tables_dir):
    ranges = _t(spark, tables_dir).table("report_ranges")
    return refresh.stale_report_ranges(ranges, DEFAULT_START, DEFAULT_END, force=False)


def refresh_report_if_changed(spark, tables_dir):
    """Take over the recorded windows, then ask for the same window twice: the
    first run computes and records it, the second reuses what is stored."""
    tables = _t(spark, tables_dir)
    store = DatasetStore(spark, storage_root(spark), DEFAULT_TENANT)
    store.seed(tables.table("report_ranges"))
    refresh.refresh_report(store, tables, "daily_active_users", default_params())
    return refresh.refresh_report(store, tables, "daily_active_users", default_params())


def publish_report_dataset(spark, tables_dir):
    store = DatasetStore(spark, storage_root(spark), DEFAULT_TENANT)
    result = activity.monthly_active_users(_t(spark, tables_dir), default_params())
    return refresh.publish_report(store, "monthly_active_users", result, default_params())


def append_report_rows(spark, tables_dir):
    """Store daily active users for the first half of the month, then append the second half."""
    tables = _t(spark, tables_dir)
    store = DatasetStore(spark, storage_root(spark), DEFAULT_TENANT)
    first = ReportParams(DEFAULT_TENANT, DEFAULT_START, dt.date(2026, 4, 15))
    second = ReportParams(DEFAULT_TENANT, dt.date(2026, 4, 16), DEFAULT_END)
    name = "daily_active_users"
    store.replace(name, activity.daily_active_users(tables, first), REPORT_SCHEMAS[name], first.start, first.end)
    store.append(name, activity.daily_active_users(tables, second), second.start, second.end)
    return store.read(name)


def export_report_csv(spark, tables_dir):
    """Write engagement by event as CSV with a header and read it back typed."""
    name = "engagement_by_event"
    result = engagement.engagement_by_event(_t(spark, tables_dir), default_params())
    path = f"{storage_root(spark)}/{name}.csv"
    write_csv(result, path)
    return read_csv_typed(spark, path, REPORT_SCHEMAS[name], header=True)


def report_schema_conformance(spark, tables_dir):
    """Refresh all reports, then compare the declaration with each stored dataset's
    columns, order and types, and with the columns that the report itself gives;
    one row per report."""
    store = DatasetStore(spark, storage_root(spark), DEFAULT_TENANT)
    tables = _t(spark, tables_dir)
    refresh.refresh_module(store, tables, list(REPORTS), default_params(), force=True)
    rows = []
    for name, declared in REPORT_SCHEMAS.items():
        actual = store.read(name).schema if store.exists(name) else None
        got = [(f.name, f.dataType.simpleString()) for f in actual.fields] if actual else []
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        computed = REPORTS[name](tables, default_params()).columns
        rows.append((name, got == want and computed == declared.names, ", ".join(f"{n} {t}" for n, t in want), ", ".join(f"{n} {t}" for n, t in got)))
    return spark.createDataFrame(rows, "report string, conforms boolean, declared string, stored string")


def normalize_text(df: DataFrame, name: str) -> DataFrame:
    """Report rows as they come back from text: NULL text becomes ''."""
    return normalize_empty(df, REPORT_SCHEMAS[name])


# DuckDB reference SQL of the jobs above, composed from the reports' SQL.
def _rows_written_sql(reports: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{r}' AS report, CAST(COUNT(*) AS BIGINT) AS rows_written FROM ({REPORT_SQL[r]})" for r in reports
    )


REFRESH_MODULE_LTV_SQL = _rows_written_sql(MODULES["LTV"])
REFRESH_MODULE_ENGAGEMENT_SQL = _rows_written_sql(MODULES["Engagement"])

DAILY_ACTIVE_USERS_BACKFILL_SQL = activity.DAILY_ACTIVE_USERS_SQL.replace("2026-04-01", "2026-03-01").replace(
    "2026-05-01", "2026-07-01"
)

STORE_LOGS_BY_DATE_SQL = "SELECT *, CAST(log_created AS DATE) AS log_date FROM log_conversions"

DEDUP_CONVERSION_LOGS_SQL = "SELECT DISTINCT * FROM log_conversions"

STALE_REPORT_RANGES_SQL = (
    "SELECT n.report_name, CASE WHEN r.range_start = DATE '2026-04-01' AND r.range_end = DATE '2026-04-30' "
    "AND r.outcome = 'ok' THEN 'reuse' ELSE 'recompute' END AS action, "
    "r.range_start AS stored_start, r.range_end AS stored_end "
    "FROM (VALUES " + ", ".join(f"('{n}')" for n in REPORTS) + ") n(report_name) "
    "LEFT JOIN report_ranges r ON r.report_name = n.report_name"
)

EXPORT_REPORT_CSV_SQL = (
    "SELECT advertiser_id, COALESCE(site_name, '') AS site_name, COALESCE(event_type, '') AS event_type, "
    "COALESCE(site_event_name, '') AS site_event_name, COALESCE(publisher_name, '') AS publisher_name, date, "
    f"open_count, event_count, install_count FROM ({engagement.ENGAGEMENT_BY_EVENT_SQL})"
)

"""The fifteen stored reports: their functions, declared output schemas and modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlens.plans import activity, cohorts, engagement
from cohortlens.plans.params import ReportParams
from cohortlens.sources.casts import schema_of

ReportFn = Callable[[object, ReportParams], DataFrame]

# Report name -> function of (tables, params). Order is the refresh order.
REPORTS: dict[str, ReportFn] = {
    "reengagement_clicks": engagement.reengagement_clicks,
    "engagement_by_event": engagement.engagement_by_event,
    "lifetime_value": cohorts.lifetime_value,
    "lifetime_value_geo": cohorts.lifetime_value_geo,
    "retention_24h": cohorts.retention_24h,
    "cohort_revenue": cohorts.cohort_revenue,
    "daily_active_users": activity.daily_active_users,
    "install_ltv_curve": cohorts.install_ltv_curve,
    "monthly_active_users": activity.monthly_active_users,
    "active_users_daily_detail": activity.active_users_daily_detail,
    "reengagement_value_curve": cohorts.reengagement_value_curve,
    "weekly_active_users": activity.weekly_active_users,
}

_DAU = (
    "date date, site_name string, install_publisher_id bigint, install_publisher_name string, "
    "daily_distinct_users bigint, daily_distinct_paying_users bigint, daily_revenue_sum double"
)
_MAU = (
    "date date, site_id bigint, site_name string, install_publisher_id bigint, install_publisher_name string, "
    "install_ad_network_id bigint, distinct_users bigint, distinct_paying_users bigint, revenues double"
)

# Declared output columns of each report, in order.
REPORT_SCHEMAS: dict[str, StructType] = {
    "reengagement_clicks": schema_of(
        "Date date, Partner string, campaign string, Apps string, clicks bigint, Reengagements bigint"
    ),
    "engagement_by_event": schema_of(
        "advertiser_id bigint, site_name string, event_type string, site_event_name string, publisher_name string, "
        "date date, open_count bigint, event_count bigint, install_count bigint"
    ),
    "lifetime_value": schema_of(
        "advertiser_id bigint, site_id bigint, site_name string, package_name string, publisher_id bigint, "
        "publisher_name string, ad_network_id bigint, date date, install_interval_day bigint, installs bigint, "
        "events bigint, revenues double, costs double"
    ),
    "lifetime_value_geo": schema_of(
        "advertiser_id bigint, country string, postal_code string, latitude double, longitude double, "
        "installs bigint, events bigint, revenues double, costs double, opens bigint"
    ),
    "retention_24h": schema_of(
        "advertiser_id bigint, site_id bigint, site_name string, install_publisher_id bigint, "
        "publisher_name string, date date, period bigint, retained_users bigint"
    ),
    "cohort_revenue": schema_of(
        "advertiser_id bigint, site_name string, date date, period bigint, revenue double, events bigint, name string"
    ),
    "daily_active_users": schema_of(_DAU),
    "install_ltv_curve": schema_of(
        "advertiser_id bigint, site_id bigint, site_name string, install_publisher_id bigint, "
        "install_publisher_name string, install_ad_network_id bigint, date date, cohort_interval_day bigint, "
        "installs1 bigint, installs bigint, revenues_total double, events_total bigint, revenues_cum double, "
        "events_cum bigint, revenues double, events bigint"
    ),
    "monthly_active_users": schema_of(_MAU),
    "active_users_daily_detail": schema_of(_MAU),
    "reengagement_value_curve": schema_of(
        "advertiser_id bigint, site_id bigint, site_name string, package_name string, "
        "reengagement_publisher_id bigint, reengagement_publisher_name string, reengagement_ad_network_id bigint, "
        "date date, cohort_interval_day bigint, reengagements bigint, revenues_total double, "
        "view_through_reengagements bigint, click_through_reengagements bigint, revenues double, revenues_cum double"
    ),
    "weekly_active_users": schema_of(
        "week date, publisher string, device_type string, events bigint, weekly_users bigint, revenues_usd double"
    ),
}

_ACTIVE = "advertiser_id log_status debug_mode test_profile_id log_type log_created site_id install_publisher_id"

# Columns of the conversion log that each report reads.
CONVERSION_COLUMNS: dict[str, set[str]] = {
    name: set(cols.split())
    for name, cols in {
        "reengagement_clicks": "advertiser_id log_status log_type reengagement_publisher_id reengagement_created "
        "reengagement_attributable_type reengagement_attributable_id_unique1 reengagement_id log_id campaign_id site_id",
        "engagement_by_event": f"{_ACTIVE} event_type site_event_id reengagement_publisher_id opens installs",
        "lifetime_value": "advertiser_id log_status log_type install_created log_created site_id package_name "
        "reengagement_publisher_id install_publisher_id install_interval_day installs events revenues_usd costs",
        "lifetime_value_geo": "advertiser_id log_status log_type install_created country_code region_code "
        "postal_code installs events revenues_usd costs opens",
        "retention_24h": f"{_ACTIVE} install_created package_name campaign_id install_id_unique1",
        "cohort_revenue": "advertiser_id log_status debug_mode test_profile_id install_created log_created site_id "
        "install_publisher_id revenues_usd events",
        "daily_active_users": f"{_ACTIVE} install_ad_network_id install_id_unique1 revenues_usd",
        "install_ltv_curve": f"{_ACTIVE} install_id_unique1 install_interval_day installs revenues_usd events",
        "monthly_active_users": f"{_ACTIVE} install_ad_network_id install_id_unique1 revenues_usd",
        "active_users_daily_detail": f"{_ACTIVE} install_ad_network_id install_id_unique1 revenues_usd",
        "reengagement_value_curve": "advertiser_id log_status debug_mode test_profile_id log_type log_created "
        "is_reengagement log_id site_id package_name reengagement_publisher_id reengagement_ad_network_id "
        "reengagement_id reengagement_interval_day reengagement_attributable_type revenues_usd",
        "weekly_active_users": f"{_ACTIVE} device_type site_event_id revenues_usd events install_id_unique1",
    }.items()
}

# Rows of the conversion log that each report reads: the time that must lie in its
# window, and how many days after the window's end still count.
CONVERSION_TIMES: dict[str, tuple[str, int]] = {name: ("log_created", 1) for name in REPORTS} | {
    "reengagement_clicks": ("reengagement_created", 1),
    "lifetime_value": ("install_created", 1),
    "lifetime_value_geo": ("install_created", 1),
    "retention_24h": ("install_created", 1),
    "cohort_revenue": ("install_created", 1),
    "install_ltv_curve": ("log_created", 30),
}

# Named, ordered groups of reports refreshed together.
MODULES: dict[str, list[str]] = {
    "Engagement": ["retention_24h"],
    "LTV": ["retention_24h", "lifetime_value_geo", "install_ltv_curve"],
}


def run_report(name: str, tables, params: ReportParams) -> DataFrame:
    return REPORTS[name](tables, params)

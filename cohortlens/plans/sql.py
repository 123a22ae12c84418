"""DuckDB reference SQL of each stored report (default run), by report name."""

from cohortlens.plans import activity, cohorts, engagement

REPORT_SQL: dict[str, str] = {
    "reengagement_clicks": engagement.REENGAGEMENT_CLICKS_SQL,
    "engagement_by_event": engagement.ENGAGEMENT_BY_EVENT_SQL,
    "lifetime_value": cohorts.LIFETIME_VALUE_SQL,
    "lifetime_value_geo": cohorts.LIFETIME_VALUE_GEO_SQL,
    "retention_24h": cohorts.RETENTION_24H_SQL,
    "cohort_revenue": cohorts.COHORT_REVENUE_SQL,
    "daily_active_users": activity.DAILY_ACTIVE_USERS_SQL,
    "install_ltv_curve": cohorts.INSTALL_LTV_CURVE_SQL,
    "monthly_active_users": activity.MONTHLY_ACTIVE_USERS_SQL,
    "active_users_daily_detail": activity.ACTIVE_USERS_DAILY_DETAIL_SQL,
    "weekly_active_users": activity.WEEKLY_ACTIVE_USERS_SQL,
}

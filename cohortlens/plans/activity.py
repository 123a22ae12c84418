"""Active-user reports: daily, weekly and monthly users, payers and revenue.

All of them read approved, non-debug, non-test install/open/event rows of the
conversion log and count distinct ``install_id_unique1`` exactly (see
:func:`cohortlens.operators.aggregates.active_users`). Distinct counts do not add
up, so weeks and months are counted from rows, never from daily results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import day_of, month_start, to_double, week_label
from cohortlens.functions.filters import conversions, in_report_window, of_types, valid_traffic
from cohortlens.operators.aggregates import active_users
from cohortlens.operators.joins import lookup, publisher_attrs, site_names
from cohortlens.plans.params import ReportParams

ACTIVE_KEYS = ["site_id", "install_publisher_id", "install_ad_network_id"]


def _active_by(tables, params: ReportParams, period_col, period_name: str) -> DataFrame:
    rows = conversions(tables, params).select(
        period_col.alias(period_name),
        "advertiser_id",
        *ACTIVE_KEYS,
        "install_id_unique1",
        "revenues_usd",
    )
    return active_users(rows, [*params.tenant_keys, period_name, *ACTIVE_KEYS])


def daily_active_users(tables, params: ReportParams) -> DataFrame:
    """Daily distinct users, paying users and revenue per app, install
    publisher and (hidden) network. Rows may look alike when two
    groups differ only in app or network."""
    agg = _active_by(tables, params, day_of("log_created"), "date")
    agg = site_names(agg, tables, params.advertiser_id)
    agg = publisher_attrs(agg, tables, "install_publisher_id", {"name": "install_publisher_name"})
    return agg.select(
        *params.tenant_keys,
        "date",
        "site_name",
        "install_publisher_id",
        "install_publisher_name",
        F.col("users").alias("daily_distinct_users"),
        F.col("paying_users").alias("daily_distinct_paying_users"),
        to_double("revenues").alias("daily_revenue_sum"),
    )


def _ids_report(tables, params: ReportParams, period_col) -> DataFrame:
    agg = _active_by(tables, params, period_col, "date")
    agg = site_names(agg, tables, params.advertiser_id)
    agg = publisher_attrs(agg, tables, "install_publisher_id", {"name": "install_publisher_name"})
    return agg.select(
        *params.tenant_keys,
        "date",
        "site_id",
        "site_name",
        "install_publisher_id",
        "install_publisher_name",
        "install_ad_network_id",
        F.col("users").alias("distinct_users"),
        F.col("paying_users").alias("distinct_paying_users"),
        to_double("revenues").alias("revenues"),
    )


def monthly_active_users(tables, params: ReportParams) -> DataFrame:
    """Monthly users, payers and revenue with all ids shown; a window that
    cuts a month gives that month's partial counts."""
    return _ids_report(tables, params, month_start("log_created"))


def active_users_daily_detail(tables, params: ReportParams) -> DataFrame:
    """The monthly measures per calendar day (grouped by date, not timestamp)."""
    return _ids_report(tables, params, day_of("log_created"))


def weekly_active_users(tables, params: ReportParams) -> DataFrame:
    """Weekly events and distinct users by install publisher, device and the
    raw revenue amount (a grouping key, not a sum); app and named event are hidden
    keys, so these user counts do not add up to weekly users."""
    rows = conversions(tables, params, types=("open", "event")).select(
        *params.tenant_keys,
        week_label("log_created").alias("week"),
        "install_publisher_id",
        "device_type",
        "site_id",
        "site_event_id",
        "revenues_usd",
        "events",
        "install_id_unique1",
    )
    ids = ["install_publisher_id", "device_type", "site_id", "site_event_id", "revenues_usd"]
    keys = [*params.tenant_keys, "week", *ids]
    per_user = rows.groupBy(*keys, "install_id_unique1").agg(F.sum("events").alias("events"))
    agg = per_user.groupBy(*keys).agg(
        F.sum("events").alias("events"), F.count("install_id_unique1").alias("weekly_users")
    )
    agg = publisher_attrs(agg, tables, "install_publisher_id", {"name": "publisher"})
    return agg.select(
        *params.tenant_keys,
        "week",
        "publisher",
        "device_type",
        F.col("events").cast("bigint").alias("events"),
        "weekly_users",
        to_double("revenues_usd").alias("revenues_usd"),
    )


def weekly_distinct_users(tables, params: ReportParams) -> DataFrame:
    """True weekly active users, payers and revenue per app and install publisher.
    Weeks cut by the window count only the days inside it."""
    rows = conversions(tables, params).select(
        week_label("log_created").alias("week"), "site_id", "install_publisher_id", "install_id_unique1", "revenues_usd"
    )
    agg = active_users(rows, ["week", "site_id", "install_publisher_id"])
    return agg.select(
        "week", "site_id", "install_publisher_id", "users", "paying_users", to_double("revenues").alias("revenues")
    )


def daily_active_users_all_tenants(tables, params: ReportParams | None = None) -> DataFrame:
    """Daily users, payers and revenue for every tenant at once, per app, install
    publisher and network. With no window, the whole log counts."""
    rows = valid_traffic(tables.table("log_conversions"))
    rows = of_types(rows, ("install", "open", "event"))
    if params is not None:
        rows = in_report_window(rows, params)
    rows = rows.select(
        "advertiser_id", day_of("log_created").alias("date"), *ACTIVE_KEYS, "install_id_unique1", "revenues_usd"
    )
    agg = active_users(rows, ["advertiser_id", "date", *ACTIVE_KEYS])
    return finish_daily_all_tenants(agg, tables)


def finish_daily_all_tenants(agg: DataFrame, tables) -> DataFrame:
    """Name lookup and output columns of the all-tenant daily active users."""
    agg = site_names(agg, tables, None)
    return agg.select(
        "advertiser_id",
        "date",
        "site_id",
        "site_name",
        "install_publisher_id",
        "install_ad_network_id",
        "users",
        "paying_users",
        to_double("revenues").alias("revenues"),
    )


DAILY_KEY = ["advertiser_id", "date", "site_id", "install_publisher_id", "install_ad_network_id"]
DAILY_NUMBERS = ["users", "paying_users", "revenues"]
DAILY_COLUMNS = [*DAILY_KEY[:3], "site_name", *DAILY_KEY[3:], *DAILY_NUMBERS]


def restated_daily_numbers(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Rows of the all-tenant daily active users that differ between two runs.

    ``change`` is ``added`` for a key that wasn't published, else ``changed``;
    each number comes before and after. Both sides are stacked and met by key,
    so NULL key parts match; a NULL number differs from any other.
    """

    def side(df: DataFrame, name: str, other: str) -> DataFrame:
        return df.select(*DAILY_KEY, F.struct(*DAILY_NUMBERS).alias(name), F.lit(None).alias(other))

    both = side(published, "before", "after").unionByName(side(restated, "after", "before"))
    met = both.groupBy(*DAILY_KEY).agg(
        F.first("before", ignorenulls=True).alias("before"), F.first("after", ignorenulls=True).alias("after")
    )
    numbers = [F.col(f"{when}.{n}").alias(f"{n}_{when}") for n in DAILY_NUMBERS for when in ("before", "after")]
    change = F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change")
    return met.filter(~F.col("before").eqNullSafe(F.col("after"))).select(*DAILY_KEY, change, *numbers)


def monthly_active_users_all_tenants(tables) -> DataFrame:
    """Monthly users, payers and revenue per tenant, month, app and install publisher."""
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event")).select(
        "advertiser_id",
        month_start("log_created").alias("month"),
        "site_id",
        "install_publisher_id",
        "install_id_unique1",
        "revenues_usd",
    )
    agg = active_users(rows, ["advertiser_id", "month", "site_id", "install_publisher_id"])
    return agg.select(
        "advertiser_id",
        "month",
        "site_id",
        "install_publisher_id",
        "users",
        "paying_users",
        to_double("revenues").alias("revenues"),
    )


def dau_mau_stickiness(tables, params: ReportParams) -> DataFrame:
    """Average daily users over monthly users per app for one window (a month).

    ``dau_avg`` divides the sum of daily distinct users by the number of days in
    the window, so days without users add 0.
    """
    days = (params.end - params.start).days + 1
    rows = conversions(tables, params).filter(F.col("install_id_unique1").isNotNull())
    rows = rows.select("site_id", day_of("log_created").alias("date"), "install_id_unique1")
    per_user_day = rows.select("site_id", "install_id_unique1", "date").distinct()
    per_user = per_user_day.groupBy("site_id", "install_id_unique1").agg(F.count(F.lit(1)).alias("active_days"))
    agg = per_user.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("mau"), F.sum("active_days").alias("user_days")
    )
    return agg.select(
        "site_id",
        "mau",
        (F.col("user_days") / F.lit(float(days))).alias("dau_avg"),
        (F.col("user_days") / F.lit(float(days)) / F.col("mau")).alias("stickiness"),
    )


def daily_monetization(tables, params: ReportParams) -> DataFrame:
    """Daily users, payers, payer rate and revenue per daily active user per app."""
    rows = conversions(tables, params).select(
        day_of("log_created").alias("date"), "site_id", "install_id_unique1", "revenues_usd"
    )
    agg = active_users(rows, ["date", "site_id"])
    rev = F.coalesce(to_double("revenues"), F.lit(0.0))
    return agg.select(
        "date",
        "site_id",
        "users",
        "paying_users",
        rev.alias("revenues"),
        F.when(F.col("users") != 0, F.col("paying_users") / F.col("users")).alias("payer_rate"),
        F.when(F.col("users") != 0, rev / F.col("users")).alias("arpdau"),
    )


def revenue_and_refunds_daily(tables, params: ReportParams) -> DataFrame:
    """Gross revenue, refunds (negative revenue, shown positive) and net revenue
    per day and app, with the users who paid and the users who were refunded.
    Rows are reduced per (day, app, user) first, so both user counts come from
    one plan without row expansion; rows without a user count in the money only."""
    rows = conversions(tables, params).select(
        day_of("log_created").alias("date"), "site_id", "install_id_unique1", "revenues_usd"
    )
    rev = F.col("revenues_usd")
    per_user = rows.groupBy("date", "site_id", "install_id_unique1").agg(
        F.sum(F.when(rev > 0, rev)).alias("gross"),
        F.sum(F.when(rev < 0, -rev)).alias("refunds"),
        F.sum(rev).alias("net"),
    )
    user = F.col("install_id_unique1")
    agg = per_user.groupBy("date", "site_id").agg(
        F.sum("gross").alias("gross"),
        F.sum("refunds").alias("refunds"),
        F.sum("net").alias("net"),
        F.count(F.when(F.col("gross").isNotNull() & user.isNotNull(), 1)).alias("paying_users"),
        F.count(F.when(F.col("refunds").isNotNull() & user.isNotNull(), 1)).alias("refunded_users"),
    )
    zero = F.lit(0.0)
    return agg.select(
        "date",
        "site_id",
        F.coalesce(to_double("gross"), zero).alias("gross_revenue"),
        F.coalesce(to_double("refunds"), zero).alias("refunds"),
        F.coalesce(to_double("net"), zero).alias("net_revenue"),
        "paying_users",
        "refunded_users",
    )


def revenue_by_country(tables, params: ReportParams) -> DataFrame:
    """Users, payers and revenue per country code, with the country name."""
    rows = conversions(tables, params).select("country_code", "install_id_unique1", "revenues_usd")
    agg = active_users(rows, ["country_code"])
    agg = lookup(agg, tables, "countries", {"country_code": "code"}, {"name": "country"})
    return agg.select(
        "country_code",
        "country",
        "users",
        "paying_users",
        F.coalesce(to_double("revenues"), F.lit(0.0)).alias("revenues"),
    )


def tenant_monthly_summary(tables) -> DataFrame:
    """Per tenant and month: installs, users, payers, revenue, install cost and touch spend."""
    conv = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    conv = conv.select(
        "advertiser_id",
        month_start("log_created").alias("month"),
        "install_id_unique1",
        "revenues_usd",
        "installs",
        "costs",
    )
    per_user = conv.groupBy("advertiser_id", "month", "install_id_unique1").agg(
        F.max(F.col("revenues_usd") > 0).alias("paid"),
        F.sum("revenues_usd").alias("rev"),
        F.sum("installs").alias("installs"),
        F.sum("costs").alias("cost"),
    )
    conv_agg = per_user.groupBy("advertiser_id", "month").agg(
        F.sum("installs").alias("installs"),
        F.count("install_id_unique1").alias("users"),
        F.count(F.when(F.col("paid") & F.col("install_id_unique1").isNotNull(), 1)).alias("paying_users"),
        F.sum("rev").alias("revenue"),
        F.sum("cost").alias("install_cost"),
    )
    touches = valid_traffic(tables.table("log_attributables"), approved=False)
    touch_agg = touches.groupBy("advertiser_id", month_start("log_created").alias("month")).agg(
        F.sum("costs").alias("touch_spend")
    )
    out = conv_agg.join(touch_agg, ["advertiser_id", "month"], "full")
    return out.select(
        "advertiser_id",
        "month",
        F.coalesce(F.col("installs").cast("bigint"), F.lit(0).cast("bigint")).alias("installs"),
        F.coalesce("users", F.lit(0).cast("bigint")).alias("users"),
        F.coalesce("paying_users", F.lit(0).cast("bigint")).alias("paying_users"),
        F.coalesce(to_double("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(to_double("install_cost"), F.lit(0.0)).alias("install_cost"),
        F.coalesce(to_double("touch_spend"), F.lit(0.0)).alias("touch_spend"),
    )


# Binary logarithm of the registers in a user sketch: a standard error near 0.6%,
# so a 3% error is over five of them. Small groups keep small sketches.
SKETCH_SIZE = 15


def estimated_users(ids: Column, size: int = SKETCH_SIZE) -> Column:
    """Approximate number of distinct ``ids``; 0 for a group without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(ids, size)), F.lit(0))


def approx_active_users(tables, period: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Approximate distinct users per tenant, period and app over the whole log.

    Each group keeps a HyperLogLog sketch instead of a set of users, which grows
    with the group up to a fixed size, so the shuffle carries sketches, not ids.
    The estimate is capped at the group's count of user ids, which it can never
    truly exceed.
    """
    col = day_of("log_created") if period == "date" else week_label("log_created")
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    agg = rows.groupBy("advertiser_id", col.alias(period), "site_id").agg(
        estimated_users(F.col("install_id_unique1"), size).alias("users"),
        F.count("install_id_unique1").alias("__ids"),
        F.sum("revenues_usd").alias("revenues"),
    )
    users = F.least(F.col("users"), F.col("__ids")).cast("bigint").alias("users")
    if period == "date":
        return agg.select(
            "advertiser_id", "date", "site_id", users, F.coalesce(to_double("revenues"), F.lit(0.0)).alias("revenues")
        )
    return agg.select("advertiser_id", "week", "site_id", users)


def approx_daily_active_users(tables) -> DataFrame:
    return approx_active_users(tables, "date")


def approx_weekly_active_users(tables) -> DataFrame:
    return approx_active_users(tables, "week")


def approx_monthly_active_users(tables, size: int = SKETCH_SIZE) -> DataFrame:
    """Approximate monthly users and paying users per tenant over the whole log."""
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    agg = rows.groupBy("advertiser_id", month_start("log_created").alias("month")).agg(
        estimated_users(F.col("install_id_unique1"), size).alias("users"),
        estimated_users(F.when(F.col("revenues_usd") > 0, F.col("install_id_unique1")), size).alias("paying"),
        F.count("install_id_unique1").alias("__ids"),
        F.sum("revenues_usd").alias("revenues"),
    )
    return agg.select(
        "advertiser_id",
        "month",
        F.least("users", "__ids").cast("bigint").alias("users"),
        F.least("paying", "users", "__ids").cast("bigint").alias("paying_users"),
        F.coalesce(to_double("revenues"), F.lit(0.0)).alias("revenues"),
    )


def approx_publisher_reach(tables, size: int = SKETCH_SIZE) -> DataFrame:
    """Approximate distinct users per install publisher across all tenants, and
    the exact number of tenants each publisher served."""
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    agg = rows.groupBy("install_publisher_id").agg(
        estimated_users(F.col("install_id_unique1"), size).alias("users"),
        F.count("install_id_unique1").alias("__ids"),
        F.count_distinct("advertiser_id").alias("tenants"),
    )
    return agg.select(
        "install_publisher_id", F.least("users", "__ids").cast("bigint").alias("users"), "tenants"
    )


# DuckDB reference SQL for the default run (tenant 117, April 2026), used by tests.
_ACTIVE_ROWS = """
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND log_type IN ('install', 'open', 'event')
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT a.d AS date, s.name AS site_name, a.install_publisher_id, p.name AS install_publisher_name,
       a.users AS daily_distinct_users, a.payers AS daily_distinct_paying_users,
       CAST(a.rev AS DOUBLE) AS daily_revenue_sum
FROM (
  SELECT CAST(log_created AS DATE) AS d, site_id, install_publisher_id, install_ad_network_id,
         COUNT(DISTINCT install_id_unique1) AS users,
         COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS payers,
         SUM(revenues_usd) AS rev
  {_ACTIVE_ROWS}
  GROUP BY 1, 2, 3, 4
) a
LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = a.site_id
LEFT JOIN publishers p ON p.id = a.install_publisher_id
"""


def _ids_sql(period: str) -> str:
    return f"""
SELECT a.d AS date, a.site_id, s.name AS site_name, a.install_publisher_id, p.name AS install_publisher_name,
       a.install_ad_network_id, a.users AS distinct_users, a.payers AS distinct_paying_users,
       CAST(a.rev AS DOUBLE) AS revenues
FROM (
  SELECT {period} AS d, site_id, install_publisher_id, install_ad_network_id,
         COUNT(DISTINCT install_id_unique1) AS users,
         COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS payers,
         SUM(revenues_usd) AS rev
  {_ACTIVE_ROWS}
  GROUP BY 1, 2, 3, 4
) a
LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = a.site_id
LEFT JOIN publishers p ON p.id = a.install_publisher_id
"""


MONTHLY_ACTIVE_USERS_SQL = _ids_sql("CAST(date_trunc('month', log_created) AS DATE)")
ACTIVE_USERS_DAILY_DETAIL_SQL = _ids_sql("CAST(log_created AS DATE)")

# The Sunday before the week's Monday: ISO day of week is 1 on Monday, 7 on Sunday.
_WEEK = "CAST(log_created AS DATE) - CAST(isodow(CAST(log_created AS DATE)) AS INTEGER)"

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT a.week, p.name AS publisher, a.device_type, CAST(a.events AS BIGINT) AS events,
       a.weekly_users, CAST(a.revenues_usd AS DOUBLE) AS revenues_usd
FROM (
  SELECT {_WEEK} AS week, install_publisher_id, device_type, site_id, site_event_id, revenues_usd,
         SUM(events) AS events, COUNT(DISTINCT install_id_unique1) AS weekly_users
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_type IN ('open', 'event') AND log_status = 'approved'
    AND debug_mode = 0 AND test_profile_id = 0
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
  GROUP BY 1, 2, 3, 4, 5, 6
) a
LEFT JOIN publishers p ON p.id = a.install_publisher_id
"""

WEEKLY_DISTINCT_USERS_SQL = f"""
SELECT {_WEEK} AS week, site_id, install_publisher_id,
       COUNT(DISTINCT install_id_unique1) AS users,
       COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS paying_users,
       CAST(SUM(revenues_usd) AS DOUBLE) AS revenues
{_ACTIVE_ROWS}
GROUP BY 1, 2, 3
"""

_ALL_ROWS = """
  FROM log_conversions
  WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND log_type IN ('install', 'open', 'event')
"""

DAILY_ACTIVE_USERS_ALL_TENANTS_SQL = f"""
SELECT a.advertiser_id, a.d AS date, a.site_id, s.name AS site_name, a.install_publisher_id,
       a.install_ad_network_id, a.users, a.payers AS paying_users, CAST(a.rev AS DOUBLE) AS revenues
FROM (
  SELECT advertiser_id, CAST(log_created AS DATE) AS d, site_id, install_publisher_id, install_ad_network_id,
         COUNT(DISTINCT install_id_unique1) AS users,
         COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS payers,
         SUM(revenues_usd) AS rev
  {_ALL_ROWS}
  GROUP BY 1, 2, 3, 4, 5
) a
LEFT JOIN sites s ON s.id = a.site_id AND s.advertiser_id = a.advertiser_id
"""

MONTHLY_ACTIVE_USERS_ALL_TENANTS_SQL = f"""
SELECT advertiser_id, CAST(date_trunc('month', log_created) AS DATE) AS month, site_id, install_publisher_id,
       COUNT(DISTINCT install_id_unique1) AS users,
       COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS paying_users,
       CAST(SUM(revenues_usd) AS DOUBLE) AS revenues
{_ALL_ROWS}
GROUP BY 1, 2, 3, 4
"""

DAU_MAU_STICKINESS_SQL = f"""
SELECT m.site_id, m.mau, d.dau_sum / 30.0 AS dau_avg, d.dau_sum / 30.0 / m.mau AS stickiness
FROM (
  SELECT site_id, COUNT(DISTINCT install_id_unique1) AS mau
  {_ACTIVE_ROWS} AND install_id_unique1 IS NOT NULL
  GROUP BY site_id
) m
JOIN (
  SELECT site_id, SUM(u) AS dau_sum FROM (
    SELECT site_id, CAST(log_created AS DATE) AS d, COUNT(DISTINCT install_id_unique1) AS u
    {_ACTIVE_ROWS} AND install_id_unique1 IS NOT NULL
    GROUP BY 1, 2) GROUP BY 1
) d ON d.site_id IS NOT DISTINCT FROM m.site_id
"""

DAILY_MONETIZATION_SQL = f"""
SELECT d AS date, site_id, users, payers AS paying_users, rev AS revenues,
       CASE WHEN users <> 0 THEN payers / users END AS payer_rate,
       CASE WHEN users <> 0 THEN rev / users END AS arpdau
FROM (
  SELECT CAST(log_created AS DATE) AS d, site_id,
         COUNT(DISTINCT install_id_unique1) AS users,
         COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS payers,
         COALESCE(CAST(SUM(revenues_usd) AS DOUBLE), 0.0) AS rev
  {_ACTIVE_ROWS}
  GROUP BY 1, 2
)
"""

REVENUE_AND_REFUNDS_DAILY_SQL = f"""
SELECT CAST(log_created AS DATE) AS date, site_id,
       COALESCE(CAST(SUM(revenues_usd) FILTER (WHERE revenues_usd > 0) AS DOUBLE), 0.0) AS gross_revenue,
       COALESCE(CAST(-SUM(revenues_usd) FILTER (WHERE revenues_usd < 0) AS DOUBLE), 0.0) AS refunds,
       COALESCE(CAST(SUM(revenues_usd) AS DOUBLE), 0.0) AS net_revenue,
       COUNT(DISTINCT install_id_unique1) FILTER (WHERE revenues_usd > 0) AS paying_users,
       COUNT(DISTINCT install_id_unique1) FILTER (WHERE revenues_usd < 0) AS refunded_users
{_ACTIVE_ROWS}
GROUP BY 1, 2
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT a.country_code, c.name AS country, a.users, a.payers AS paying_users, a.rev AS revenues
FROM (
  SELECT country_code, COUNT(DISTINCT install_id_unique1) AS users,
         COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS payers,
         COALESCE(CAST(SUM(revenues_usd) AS DOUBLE), 0.0) AS rev
  {_ACTIVE_ROWS}
  GROUP BY 1
) a LEFT JOIN countries c ON c.code = a.country_code
"""

TENANT_MONTHLY_SUMMARY_SQL = f"""
WITH conv AS (
  SELECT advertiser_id, CAST(date_trunc('month', log_created) AS DATE) AS month,
         SUM(installs) AS installs, COUNT(DISTINCT install_id_unique1) AS users,
         COUNT(DISTINCT CASE WHEN revenues_usd > 0 THEN install_id_unique1 END) AS paying_users,
         SUM(revenues_usd) AS revenue, SUM(costs) AS install_cost
  {_ALL_ROWS}
  GROUP BY 1, 2
), touch AS (
  SELECT advertiser_id, CAST(date_trunc('month', log_created) AS DATE) AS month, SUM(costs) AS touch_spend
  FROM log_attributables WHERE debug_mode = 0 AND test_profile_id = 0
  GROUP BY 1, 2
)
SELECT COALESCE(c.advertiser_id, t.advertiser_id) AS advertiser_id, COALESCE(c.month, t.month) AS month,
       CAST(COALESCE(c.installs, 0) AS BIGINT) AS installs, COALESCE(c.users, 0) AS users,
       COALESCE(c.paying_users, 0) AS paying_users,
       COALESCE(CAST(c.revenue AS DOUBLE), 0.0) AS revenue,
       COALESCE(CAST(c.install_cost AS DOUBLE), 0.0) AS install_cost,
       COALESCE(CAST(t.touch_spend AS DOUBLE), 0.0) AS touch_spend
FROM conv c FULL OUTER JOIN touch t ON c.advertiser_id = t.advertiser_id AND c.month = t.month
"""

"""Engagement reports: re-engagement clicks, named events and re-engagement value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import ORGANIC, day_of, effective_publisher
from cohortlens.functions.filters import (
    conversions,
    for_tenant,
    in_window,
    of_types,
    paid_reengagement,
    reengaged,
    valid_traffic,
)
from cohortlens.operators.aggregates import count_where
from cohortlens.operators.joins import publisher_attrs, site_names, tenant_names
from cohortlens.plans.params import ReportParams


def reengagement_clicks(tables, params: ReportParams) -> DataFrame:
    """Distinct re-engagement clicks and click-driven re-engagements per
    re-engagement day, partner, campaign and app name.

    Rows are first reduced per (day, partner id, campaign id, app id, clicked
    touch), then named; names of different ids merge in the second grouping.
    """
    rows = conversions(tables, params, debug=False, test=False, types=("open", "event"), window_col=None)
    rows = in_window(paid_reengagement(rows), "reengagement_created", params.start, params.end)
    is_click = F.col("reengagement_attributable_type") == "click"
    per_touch = rows.groupBy(
        *params.tenant_keys,
        day_of("reengagement_created").alias("Date"),
        "reengagement_publisher_id",
        "campaign_id",
        "site_id",
        F.when(is_click, F.col("reengagement_attributable_id_unique1")).alias("click_id"),
    ).agg(count_where((F.col("reengagement_id") == F.col("log_id")) & is_click).alias("reengagements"))
    named = publisher_attrs(per_touch, tables, "reengagement_publisher_id", {"name": "Partner"}, active_only=True)
    named = tenant_names(named, tables, "campaigns", "campaign_id", "campaign", params.advertiser_id)
    named = site_names(named, tables, params.advertiser_id, out="Apps")
    named = named.select(
        *params.tenant_keys,
        "Date",
        F.coalesce("Partner", F.lit(ORGANIC)).alias("Partner"),
        F.coalesce("campaign", F.lit(ORGANIC)).alias("campaign"),
        "Apps",
        "click_id",
        "reengagements",
    )
    return named.groupBy(*params.tenant_keys, "Date", "Partner", "campaign", "Apps").agg(
        F.count_distinct("click_id").alias("clicks"),
        F.sum("reengagements").cast("bigint").alias("Reengagements"),
    )


def engagement_by_event(tables, params: ReportParams) -> DataFrame:
    """Daily opens, event rows and installs per app, event type, named event
    and effective publisher. ``event_count`` counts rows of type 'event'."""
    rows = conversions(tables, params, types=None)
    agg = rows.groupBy(
        *params.tenant_keys,
        "site_id",
        "event_type",
        "site_event_id",
        effective_publisher("reengagement_publisher_id", "install_publisher_id").alias("publisher_id"),
        day_of("log_created").alias("date"),
    ).agg(
        F.sum("opens").cast("bigint").alias("open_count"),
        count_where(F.col("log_type") == "event").alias("event_count"),
        F.sum("installs").cast("bigint").alias("install_count"),
    )
    agg = site_names(agg, tables, params.advertiser_id)
    agg = tenant_names(agg, tables, "site_events", "site_event_id", "site_event_name", params.advertiser_id)
    agg = publisher_attrs(agg, tables, "publisher_id", {"name": "publisher_name"})
    tenant = F.col("advertiser_id") if params.tenant_keys else F.lit(params.advertiser_id)
    return agg.select(
        tenant.cast("bigint").alias("advertiser_id"),
        "site_name",
        "event_type",
        "site_event_name",
        F.coalesce("publisher_name", F.lit(ORGANIC)).alias("publisher_name"),
        "date",
        "open_count",
        "event_count",
        "install_count",
    )


def reengagement_publisher_value(tables, params: ReportParams) -> DataFrame:
    """Per re-engagement publisher: anchors, view- and click-through anchors,
    followers and the revenue of all of them in the window."""
    rows = reengaged(conversions(tables, params, types=("open", "event")))
    anchor = F.col("is_reengagement") == 1
    kind = F.col("reengagement_attributable_type")
    agg = rows.groupBy("reengagement_publisher_id").agg(
        count_where(anchor).alias("anchors"),
        count_where(anchor & (kind == "impression")).alias("view_through"),
        count_where(anchor & (kind == "click")).alias("click_through"),
        count_where(F.col("reengagement_id").isNotNull() & (F.col("is_reengagement") == 0)).alias("followers"),
        F.coalesce(F.sum("revenues_usd"), F.lit(0).cast("decimal(18,6)")).cast("double").alias("revenue"),
    )
    agg = publisher_attrs(agg, tables, "reengagement_publisher_id", {"name": "publisher_name"})
    return agg.select(
        "reengagement_publisher_id",
        "publisher_name",
        "anchors",
        "view_through",
        "click_through",
        "followers",
        "revenue",
    )


def reengagement_retention(tables, params: ReportParams) -> DataFrame:
    """Share of re-engaged users active again within 7 and 30 days, per
    re-engagement publisher.

    A user re-engaged by a publisher in the window (an open or event flagged as
    re-engagement) counts as retained within N days when they have any valid
    row on one of the N calendar days after one of those anchors' days.

    Each user becomes a short timeline of distinct days (anchor days and
    activity days, at most one row per day), and the next activity day after
    each anchor comes from a window over that timeline, so even a device with
    millions of rows is a few hundred rows and no anchor is paired with every
    later row.
    """
    valid = valid_traffic(for_tenant(tables.table("log_conversions"), params.advertiser_id)).filter(
        F.col("install_id_unique1").isNotNull()
    )
    anchors = (
        of_types(valid.filter(F.col("is_reengagement") == 1), ("open", "event"))
        .transform(lambda df: in_window(df, "log_created", params.start, params.end))
        .select(
            "install_id_unique1",
            "reengagement_publisher_id",
            F.unix_date(day_of("log_created")).alias("day"),
            F.lit(True).alias("is_anchor"),
        )
        .distinct()
    )
    activity = (
        in_window(valid, "log_created", params.start, params.end, 31)
        .select(
            "install_id_unique1",
            F.lit(None).cast("bigint").alias("reengagement_publisher_id"),
            F.unix_date(day_of("log_created")).alias("day"),
            F.lit(False).alias("is_anchor"),
        )
        .distinct()
    )
    later = Window.partitionBy("install_id_unique1").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    timeline = anchors.unionByName(activity).withColumn(
        "next_day", F.min(F.when(~F.col("is_anchor"), F.col("day"))).over(later)
    )
    gaps = timeline.filter("is_anchor").groupBy("reengagement_publisher_id", "install_id_unique1").agg(
        F.min(F.col("next_day") - F.col("day")).alias("gap")
    )
    agg = gaps.groupBy("reengagement_publisher_id").agg(
        F.count(F.lit(1)).alias("reengaged_users"),
        count_where(F.col("gap") <= 7).alias("retained_7d"),
        count_where(F.col("gap") <= 30).alias("retained_30d"),
    )
    return agg.select(
        "reengagement_publisher_id",
        "reengaged_users",
        "retained_7d",
        "retained_30d",
        (F.col("retained_7d") / F.col("reengaged_users")).alias("retention_7d"),
        (F.col("retained_30d") / F.col("reengaged_users")).alias("retention_30d"),
    )


def reengagement_touch_latency(tables, params: ReportParams) -> DataFrame:
    """Time from the ad touch behind each re-engagement to the re-engagement,
    per re-engagement publisher: how many anchors found their touch, how many
    came within a minute (a sign of injected clicks), an hour, a day or later,
    how many precede their touch (bad data) and the mean latency in hours.

    Only touches behind these anchors are grouped, to one row per touch id
    (repeated deliveries are copies).
    """
    anchors = of_types(
        valid_traffic(for_tenant(tables.table("log_conversions"), params.advertiser_id)).filter(
            F.col("is_reengagement") == 1
        ),
        ("open", "event"),
    )
    anchors = in_window(anchors, "log_created", params.start, params.end).select(
        "reengagement_publisher_id", "reengagement_attributable_id_unique1", "log_created"
    )
    wanted = anchors.select(F.col("reengagement_attributable_id_unique1").alias("log_id"))
    touches = (
        tables.table("log_attributables")
        .join(wanted, "log_id", "left_semi")
        .groupBy(F.col("log_id").alias("touch_id"))
        .agg(F.min("log_created").alias("touched_at"))
    )
    joined = anchors.join(touches, anchors["reengagement_attributable_id_unique1"] == touches["touch_id"], "left")
    seconds = F.timestamp_diff("MICROSECOND", F.col("touched_at"), F.col("log_created")) / 1e6
    found = F.col("touch_id").isNotNull()
    agg = joined.groupBy("reengagement_publisher_id").agg(
        F.count(F.lit(1)).alias("anchors"),
        count_where(found).alias("with_touch"),
        count_where(found & (seconds >= 0) & (seconds <= 60)).alias("within_minute"),
        count_where(found & (seconds > 60) & (seconds <= 3600)).alias("within_hour"),
        count_where(found & (seconds > 3600) & (seconds <= 86400)).alias("within_day"),
        count_where(found & (seconds > 86400)).alias("later"),
        count_where(found & (seconds < 0)).alias("before_touch"),
        F.avg(F.when(found, seconds / 3600)).alias("mean_latency_hours"),
    )
    return agg


# DuckDB reference SQL for the default run (tenant 117, April 2026), used by tests.
REENGAGEMENT_CLICKS_SQL = """
SELECT CAST(l.reengagement_created AS DATE) AS Date, COALESCE(p.name, 'Organic') AS Partner,
       COALESCE(c.name, 'Organic') AS campaign, s.name AS Apps,
       COUNT(DISTINCT CASE WHEN l.reengagement_attributable_type = 'click'
                           THEN l.reengagement_attributable_id_unique1 END) AS clicks,
       COUNT(*) FILTER (WHERE l.reengagement_id = l.log_id AND l.reengagement_attributable_type = 'click')
         AS Reengagements
FROM log_conversions l
LEFT JOIN (SELECT id, name FROM publishers WHERE status = 'active') p ON p.id = l.reengagement_publisher_id
LEFT JOIN (SELECT id, name FROM campaigns WHERE advertiser_id = 117) c ON c.id = l.campaign_id
LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = l.site_id
WHERE l.advertiser_id = 117 AND l.log_status = 'approved' AND l.log_type IN ('open', 'event')
  AND l.reengagement_publisher_id > 0
  AND l.reengagement_created >= TIMESTAMP '2026-04-01' AND l.reengagement_created < TIMESTAMP '2026-05-01'
GROUP BY 1, 2, 3, 4
"""

ENGAGEMENT_BY_EVENT_SQL = """
SELECT 117::BIGINT AS advertiser_id, s.name AS site_name, g.event_type, e.name AS site_event_name,
       COALESCE(p.name, 'Organic') AS publisher_name, g.d AS date, CAST(g.o AS BIGINT) AS open_count,
       g.ev AS event_count, CAST(g.i AS BIGINT) AS install_count
FROM (
  SELECT site_id, event_type, site_event_id,
         CASE WHEN reengagement_publisher_id > 0 THEN reengagement_publisher_id ELSE install_publisher_id END AS pub,
         CAST(log_created AS DATE) AS d, SUM(opens) AS o, COUNT(*) FILTER (WHERE log_type = 'event') AS ev,
         SUM(installs) AS i
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
  GROUP BY 1, 2, 3, 4, 5
) g
LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = g.site_id
LEFT JOIN (SELECT id, name FROM site_events WHERE advertiser_id = 117) e ON e.id = g.site_event_id
LEFT JOIN publishers p ON p.id = g.pub
"""

REENGAGEMENT_PUBLISHER_VALUE_SQL = """
SELECT g.reengagement_publisher_id, p.name AS publisher_name, g.anchors, g.view_through, g.click_through,
       g.followers, g.revenue
FROM (
  SELECT reengagement_publisher_id, COUNT(*) FILTER (WHERE is_reengagement = 1) AS anchors,
         COUNT(*) FILTER (WHERE is_reengagement = 1 AND reengagement_attributable_type = 'impression') AS view_through,
         COUNT(*) FILTER (WHERE is_reengagement = 1 AND reengagement_attributable_type = 'click') AS click_through,
         COUNT(*) FILTER (WHERE reengagement_id IS NOT NULL AND is_reengagement = 0) AS followers,
         COALESCE(CAST(SUM(revenues_usd) AS DOUBLE), 0.0) AS revenue
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_type IN ('open', 'event') AND log_status = 'approved' AND debug_mode = 0
    AND test_profile_id = 0 AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
    AND (is_reengagement = 1 OR reengagement_id IS NOT NULL)
  GROUP BY 1
) g LEFT JOIN publishers p ON p.id = g.reengagement_publisher_id
"""

REENGAGEMENT_RETENTION_SQL = """
WITH v AS (
  SELECT * FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND install_id_unique1 IS NOT NULL
), a AS (
  SELECT DISTINCT install_id_unique1 AS u, reengagement_publisher_id AS p, CAST(log_created AS DATE) AS d
  FROM v WHERE log_type IN ('open', 'event') AND is_reengagement = 1
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
), x AS (
  SELECT DISTINCT install_id_unique1 AS u, CAST(log_created AS DATE) AS d
  FROM v WHERE log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-31'
), g AS (
  SELECT a.p, a.u, MIN((SELECT MIN(x.d) FROM x WHERE x.u = a.u AND x.d > a.d) - a.d) AS gap
  FROM a GROUP BY 1, 2
)
SELECT p AS reengagement_publisher_id, COUNT(*) AS reengaged_users,
       COUNT(*) FILTER (WHERE gap <= 7) AS retained_7d, COUNT(*) FILTER (WHERE gap <= 30) AS retained_30d,
       COUNT(*) FILTER (WHERE gap <= 7) / COUNT(*) AS retention_7d,
       COUNT(*) FILTER (WHERE gap <= 30) / COUNT(*) AS retention_30d
FROM g GROUP BY 1
"""

REENGAGEMENT_TOUCH_LATENCY_SQL = """
WITH a AS (
  SELECT reengagement_publisher_id, reengagement_attributable_id_unique1 AS tid, log_created
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND is_reengagement = 1 AND log_type IN ('open', 'event')
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
), t AS (
  SELECT log_id AS touch_id, MIN(log_created) AS touched_at FROM log_attributables GROUP BY 1
), j AS (
  SELECT a.reengagement_publisher_id, t.touch_id,
         (epoch_us(a.log_created) - epoch_us(t.touched_at)) / 1e6 AS s
  FROM a LEFT JOIN t ON t.touch_id = a.tid
)
SELECT reengagement_publisher_id, COUNT(*) AS anchors, COUNT(touch_id) AS with_touch,
       COUNT(*) FILTER (WHERE touch_id IS NOT NULL AND s >= 0 AND s <= 60) AS within_minute,
       COUNT(*) FILTER (WHERE touch_id IS NOT NULL AND s > 60 AND s <= 3600) AS within_hour,
       COUNT(*) FILTER (WHERE touch_id IS NOT NULL AND s > 3600 AND s <= 86400) AS within_day,
       COUNT(*) FILTER (WHERE touch_id IS NOT NULL AND s > 86400) AS later,
       COUNT(*) FILTER (WHERE touch_id IS NOT NULL AND s < 0) AS before_touch,
       AVG(CASE WHEN touch_id IS NOT NULL THEN s / 3600 END) AS mean_latency_hours
FROM j GROUP BY 1
"""

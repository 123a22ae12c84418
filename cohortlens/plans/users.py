"""How single users behave: their sessions, and weekly growth of an app's user base."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import day_of, to_double, week_label
from cohortlens.functions.filters import of_types, valid_traffic
from cohortlens.operators.aggregates import count_where
from cohortlens.operators.sets import stack_measures

USER = ["advertiser_id", "site_id", "install_id_unique1"]
SESSION_GAP_MINUTES = 30


def _active_rows(tables) -> DataFrame:
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    return rows.filter(F.col("install_id_unique1").isNotNull())


def user_sessions(tables, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of every user of an app over the whole log.

    A session goes on until the user does nothing for more than ``gap_minutes``;
    repeated deliveries of a log row count once. The rows are dealt by user and
    sorted once; every later step follows that order and holds only a few rows at
    a time. Copies lie next to each other, and what a session adds up to is the
    running total at its end less that at the end of the one before.
    """
    rows = _active_rows(tables).select(*USER, "log_id", "log_created", "events", "revenues_usd")
    in_order = Window.partitionBy(*USER).orderBy("log_created", "log_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeated = (F.row_number().over(in_order) > 1) & F.lag("log_id").over(in_order).eqNullSafe(F.col("log_id"))
    rows = rows.withColumn("repeated", repeated).filter(~F.col("repeated"))

    created, gap = F.col("log_created"), F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    previous, following = F.lag("log_created").over(in_order), F.lead("log_created").over(in_order)
    begins = previous.isNull() | (created > previous + gap)
    ends = F.lead(F.lit(1)).over(in_order).isNull() | F.coalesce(following > created + gap, F.lit(False))
    totals = {
        "row_count": F.row_number().over(in_order).cast("bigint"),
        "events": F.coalesce(F.sum("events").over(so_far), F.lit(0)),
        "revenue": F.coalesce(F.sum("revenues_usd").over(so_far), F.lit(0)),
    }
    rows = rows.withColumn("begun", F.when(begins, created)).select(
        *USER,
        "log_id",
        "log_created",
        F.max("begun").over(so_far).alias("session_start"),
        ends.alias("ends"),
        *[total.alias(name) for name, total in totals.items()],
    )
    own = {name: F.col(name) - F.coalesce(F.lag(name).over(in_order), F.lit(0)) for name in totals}
    return rows.filter("ends").select(
        *USER,
        "session_start",
        F.col("log_created").alias("session_end"),
        own["row_count"].alias("row_count"),
        own["events"].alias("events"),
        to_double(own["revenue"]).alias("revenue"),
    )


def _changes(active_days: DataFrame, measure: str, days: int) -> DataFrame:
    """When users of an app begin and cease to have been active within ``days`` days: 1 and -1 per ``date``.

    Days of a user that lie closer together than that make up one stretch, so
    a user counts once however often they come.
    """
    in_order = Window.partitionBy(*USER).orderBy("date")
    gap = F.datediff("date", F.lag("date").over(in_order))
    until = F.datediff(F.lead("date").over(in_order), "date")
    edges = active_days.select(
        "advertiser_id",
        "site_id",
        F.array_compact(
            F.array(
                F.when(gap.isNull() | (gap > days), F.struct("date", F.lit(1).alias("change"))),
                F.when(until.isNull() | (until > days), F.struct(F.date_add("date", days).alias("date"), F.lit(-1).alias("change"))),
            )
        ).alias("edges"),
    )
    edge = edges.select("advertiser_id", "site_id", F.explode("edges").alias("edge"))
    return edge.select("advertiser_id", "site_id", "edge.date", F.col("edge.change").alias(measure))


def rolling_active_users(tables, days: int = 28) -> DataFrame:
    """Per app and day: exact users, and paying users, active on any of the last ``days`` days.

    The log is first reduced to the days of each user. Every user adds
    one where a stretch of activity begins and takes it away ``days`` days after it ends, so no
    row is copied to the windows that it lies in. Days without activity of their own
    have a row as long as someone counts.
    """
    paid = F.coalesce(F.max(F.col("revenues_usd") > 0), F.lit(False)).alias("paid")
    active_days = _active_rows(tables).groupBy(*USER, day_of("log_created").alias("date")).agg(paid)
    app = ["advertiser_id", "site_id"]
    users, payers = _changes(active_days, "users", days), _changes(active_days.filter("paid"), "paying_users", days)
    changes = stack_measures(users, payers, [*app, "date"]).groupBy(*app, "date").agg(
        F.sum("users").alias("users"), F.sum("paying_users").alias("paying_users")
    )
    in_order = Window.partitionBy(*app).orderBy("date")
    # The last activity of anyone ends the table: the latest change lies ``days`` days behind it.
    latest = changes.agg(F.date_sub(F.max("date"), days).alias("latest"))
    levels = changes.select(
        *app,
        "date",
        F.lead("date").over(in_order).alias("next"),
        F.sum("users").over(in_order).alias("users"),
        F.sum("paying_users").over(in_order).alias("paying_users"),
    )
    levels = levels.crossJoin(F.broadcast(latest)).filter((F.col("users") > 0) & (F.col("date") <= F.col("latest")))
    until = F.least(F.date_sub("next", 1), F.col("latest"))
    return levels.select(*app, F.explode(F.sequence("date", until)).alias("date"), "users", "paying_users")


def user_growth_weekly(tables) -> DataFrame:
    """Per app and week: users that are new, stayed, came back or were lost.

    A user is lost in the week after one with activity, unless that week lies
    behind the last one in the log. Users are first reduced to their active
    weeks, which all later steps read.
    """
    weeks = _active_rows(tables).select(*USER, week_label("log_created").alias("week")).distinct()
    in_order = Window.partitionBy(*USER).orderBy("week")
    weeks = weeks.select(
        *USER, "week", F.lag("week").over(in_order).alias("before"), F.lead("week").over(in_order).alias("after")
    )
    last = _active_rows(tables).agg(F.max(week_label("log_created")).alias("last"))
    next_week = F.date_add("week", 7)
    stays = F.coalesce(F.col("before") == F.date_sub("week", 7), F.lit(False))
    kind = F.when(F.col("before").isNull(), "new_users").when(stays, "retained_users").otherwise("returned_users")
    goes = F.coalesce(F.col("after") != next_week, F.lit(True))
    moves = F.array(F.struct("week", kind.alias("kind")), F.struct(next_week.alias("week"), F.when(goes, "lost_users").alias("kind")))
    moves = weeks.select("advertiser_id", "site_id", F.inline(moves)).filter("kind IS NOT NULL")
    kinds = ["new_users", "retained_users", "returned_users", "lost_users"]
    counts = moves.groupBy("advertiser_id", "site_id", "week").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds]
    )
    # One row: the last week with any activity.
    return counts.join(F.broadcast(last), F.col("week") <= F.col("last")).drop("last")


#: Steps that a new user takes after the install, in order: column and event type.
ONBOARDING = {"tutorials": "tutorial_complete", "registrations": "registration", "purchases": "purchase"}


def onboarding_funnel(tables) -> DataFrame:
    """Per app: users who installed it, and how many of them took each step of :data:`ONBOARDING` in order.

    A step counts only at or after the one before it; other rows may lie between.
    Each day of a user is first reduced to how far it leads from every
    step, and the days are then followed in order. So a device with a
    large part of all rows is spread over tasks by day.
    """
    rows = valid_traffic(tables.table("log_conversions")).filter(F.col("install_id_unique1").isNotNull())
    last = len(ONBOARDING) + 1
    is_step = [F.col("log_type") == "install"]
    is_step += [(F.col("log_type") == "event") & (F.col("event_type") == event) for event in ONBOARDING.values()]
    step = F.coalesce(*[F.when(found, k) for k, found in enumerate(is_step)])
    rows = rows.select(*USER, "log_created", step.alias("step")).filter(F.col("step").isNotNull())
    rows = rows.withColumn("day", day_of("log_created"))
    # Rows of the same time count as in order.
    so_far = Window.partitionBy(*USER, "day").orderBy("log_created", "step").rowsBetween(Window.unboundedPreceding, 0)
    reached = []
    for start in range(last):
        ready = F.lit(True)
        for k in range(start, last):
            rows = rows.withColumn(f"from_{start}_to_{k}", F.max(ready & (F.col("step") == k)).over(so_far))
            ready = F.col(f"from_{start}_to_{k}")
        taken = [F.max(f"from_{start}_to_{k}").cast("int") for k in range(start, last)]
        reached.append(sum(taken, F.lit(start)))
    days = rows.groupBy(*USER, "day").agg(F.array(*reached, F.lit(last)).alias("reached"))
    in_order = F.array_sort(F.collect_list(F.struct("day", "reached")))
    steps = F.aggregate(in_order, F.lit(0), lambda taken, day: F.element_at(day["reached"], taken + 1))
    users = days.groupBy(*USER).agg(steps.alias("steps")).filter(F.col("steps") > 0)
    counts = [count_where(F.col("steps") > k).alias(name) for k, name in enumerate(["installs", *ONBOARDING])]
    return users.groupBy("advertiser_id", "site_id").agg(*counts)


# DuckDB reference SQL, used by tests.
_ACTIVE = """
  SELECT DISTINCT * FROM log_conversions
  WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND log_type IN ('install', 'open', 'event') AND install_id_unique1 IS NOT NULL
"""

USER_SESSIONS_SQL = f"""
WITH r AS ({_ACTIVE}),
marked AS (
  SELECT *, (SELECT MAX(p.log_created) FROM r p
             WHERE p.advertiser_id = r.advertiser_id AND p.site_id = r.site_id
               AND p.install_id_unique1 = r.install_id_unique1 AND p.log_created < r.log_created) AS earlier
  FROM r
), starts AS (
  SELECT DISTINCT advertiser_id, site_id, install_id_unique1, log_created AS s FROM marked
  WHERE earlier IS NULL OR log_created - earlier > INTERVAL 30 MINUTE
)
SELECT r.advertiser_id, r.site_id, r.install_id_unique1, starts.s AS session_start, MAX(r.log_created) AS session_end,
       COUNT(*) AS row_count, CAST(SUM(r.events) AS BIGINT) AS events,
       COALESCE(CAST(SUM(r.revenues_usd) AS DOUBLE), 0.0) AS revenue
FROM r ASOF JOIN starts ON r.advertiser_id = starts.advertiser_id AND r.site_id = starts.site_id
  AND r.install_id_unique1 = starts.install_id_unique1 AND r.log_created >= starts.s
GROUP BY 1, 2, 3, 4
"""

USER_GROWTH_WEEKLY_SQL = f"""
WITH a AS (
  SELECT DISTINCT advertiser_id, site_id, install_id_unique1 AS u,
         CAST(log_created AS DATE) - CAST(isodow(CAST(log_created AS DATE)) AS INTEGER) AS week
  FROM ({_ACTIVE})
), firsts AS (SELECT advertiser_id, site_id, u, MIN(week) AS first FROM a GROUP BY 1, 2, 3),
apps AS (
  SELECT DISTINCT advertiser_id, site_id, week FROM a
  UNION SELECT DISTINCT advertiser_id, site_id, week + 7 FROM a WHERE week < (SELECT MAX(week) FROM a)
), per_user AS (
  SELECT p.advertiser_id, p.site_id, p.week, f.first,
         now.u IS NOT NULL AS here, prev.u IS NOT NULL AS was
  FROM apps p JOIN firsts f USING (advertiser_id, site_id)
  LEFT JOIN a now ON now.advertiser_id = p.advertiser_id AND now.site_id = p.site_id AND now.u = f.u AND now.week = p.week
  LEFT JOIN a prev ON prev.advertiser_id = p.advertiser_id AND prev.site_id = p.site_id AND prev.u = f.u
    AND prev.week = p.week - 7
)
SELECT advertiser_id, site_id, week, COUNT(*) FILTER (WHERE here AND first = week) AS new_users,
       COUNT(*) FILTER (WHERE here AND was) AS retained_users,
       COUNT(*) FILTER (WHERE here AND NOT was AND first < week) AS returned_users,
       COUNT(*) FILTER (WHERE was AND NOT here) AS lost_users
FROM per_user GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (WHERE here OR was) > 0
"""


ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (
  SELECT advertiser_id, site_id, install_id_unique1, CAST(log_created AS DATE) AS day,
         COALESCE(MAX(revenues_usd > 0), FALSE) AS paid
  FROM log_conversions
  WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND log_type IN ('install', 'open', 'event') AND install_id_unique1 IS NOT NULL
  GROUP BY 1, 2, 3, 4
), days AS (
  SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS date FROM active
)
SELECT advertiser_id, site_id, date, COUNT(DISTINCT install_id_unique1) AS users,
       COUNT(DISTINCT install_id_unique1) FILTER (WHERE paid) AS paying_users
FROM days JOIN active ON day BETWEEN date - 27 AND date
GROUP BY 1, 2, 3
"""

ONBOARDING_FUNNEL_SQL = """
WITH r AS (
  SELECT advertiser_id AS a, site_id AS s, install_id_unique1 AS u, log_created AS t, log_type, event_type
  FROM log_conversions
  WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0 AND install_id_unique1 IS NOT NULL
), i AS (SELECT a, s, u, MIN(t) AS t FROM r WHERE log_type = 'install' GROUP BY ALL),
e AS (SELECT * FROM r WHERE log_type = 'event'),
t AS (SELECT a, s, u, MIN(e.t) AS t FROM e JOIN i USING (a, s, u) WHERE event_type = 'tutorial_complete' AND e.t >= i.t GROUP BY ALL),
g AS (SELECT a, s, u, MIN(e.t) AS t FROM e JOIN t USING (a, s, u) WHERE event_type = 'registration' AND e.t >= t.t GROUP BY ALL),
p AS (SELECT a, s, u, MIN(e.t) AS t FROM e JOIN g USING (a, s, u) WHERE event_type = 'purchase' AND e.t >= g.t GROUP BY ALL)
SELECT a AS advertiser_id, s AS site_id, COUNT(*) AS installs, COUNT(t.t) AS tutorials, COUNT(g.t) AS registrations,
       COUNT(p.t) AS purchases
FROM i LEFT JOIN t USING (a, s, u) LEFT JOIN g USING (a, s, u) LEFT JOIN p USING (a, s, u)
GROUP BY 1, 2
"""

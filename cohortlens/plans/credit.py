"""How publishers earn their credit: touch-to-install times and shared credit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import to_double
from cohortlens.functions.filters import of_types, valid_traffic
from cohortlens.operators.aggregates import count_where

REVENUE_DAYS = 30
WINDOW_HOURS = 24


def _installs(tables, *columns: str) -> DataFrame:
    """Approved conversions that aren't re-engagements, once per ``log_id``."""
    rows = valid_traffic(tables.table("log_conversions"), test=False).filter(F.col("is_reengagement") == 0)
    return rows.select(F.col("log_id").alias("conversion_id"), *columns).dropDuplicates(["conversion_id"])


def touch_to_install_latency(tables) -> DataFrame:
    """Per publisher, the time from its credited touch to the install.

    Very short times point to clicks injected just before an install, very long
    ones to old touches claimed for it; touches later than their install are
    counted apart. Repeated rows count once.
    """
    credited = tables.table("log_attributions").filter(
        (F.col("conversion_type") == "install")
        & (F.col("attributed_publisher_id") > 0)
        & (F.col("attributed_publisher_id") == F.col("publisher_id"))
    )
    credited = credited.select("attribution_id", "publisher_id", "conversion_id", "conversion_created")
    touched = tables.table("attribution_touches").filter(F.col("touch_id").isNotNull())
    touches = tables.table("log_attributables").select(F.col("log_id").alias("touch_id"), F.col("log_created").alias("at"))
    found = (
        credited.dropDuplicates(["attribution_id"])
        .join(_installs(tables), "conversion_id", "left_semi")
        .join(touched.dropDuplicates(["attribution_id"]), "attribution_id")
        .join(touches.dropDuplicates(["touch_id"]), "touch_id")
    )
    late = F.col("at") > F.col("conversion_created")
    seconds = F.when(~late, F.timestamp_diff("SECOND", F.col("at"), F.col("conversion_created")))
    found = found.select("publisher_id", late.alias("late"), seconds.alias("seconds"))

    def percentile(share: float, name: str):
        return F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY seconds) AS BIGINT)").alias(name)

    return found.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("touches"),
        count_where(F.col("late")).alias("late_touches"),
        percentile(0.1, "p10_seconds"),
        percentile(0.5, "median_seconds"),
        percentile(0.9, "p90_seconds"),
    )


def multi_touch_credit(tables, revenue_days: int = REVENUE_DAYS) -> DataFrame:
    """Per publisher, installs and their early revenue by credit and by equal shares.

    Equal shares split each install among all publishers that touched it. An
    install's revenue is that of its user from the install until ``revenue_days``
    later. Repeated rows count once.
    """
    touched = tables.table("log_attributions").filter(F.col("conversion_type") == "install")
    touched = touched.select("conversion_id", "publisher_id").distinct()
    installs = _installs(
        tables, "advertiser_id", "install_id_unique1", "install_publisher_id", F.col("log_created").alias("installed")
    ).join(touched, "conversion_id", "left_semi")
    earned = valid_traffic(tables.table("log_conversions"), test=False).filter(F.col("revenues_usd") != 0)
    earned = earned.select("log_id", "advertiser_id", "install_id_unique1", "log_created", "revenues_usd")
    window = F.col("installed") + F.expr(f"INTERVAL {int(revenue_days)} DAYS")
    revenue = (
        installs.select("conversion_id", "advertiser_id", "install_id_unique1", "installed")
        .join(earned.dropDuplicates(["log_id"]), ["advertiser_id", "install_id_unique1"])
        .filter((F.col("log_created") >= F.col("installed")) & (F.col("log_created") < window))
        .groupBy("conversion_id")
        .agg(F.sum("revenues_usd").alias("revenue"))
    )
    installs = installs.join(revenue, "conversion_id", "left").select(
        "conversion_id", "install_publisher_id", F.coalesce(to_double("revenue"), F.lit(0.0)).alias("revenue")
    )
    shares = touched.groupBy("conversion_id").agg(F.count(F.lit(1)).alias("n"))
    shared = installs.join(shares, "conversion_id").join(touched, "conversion_id")
    none = F.lit(0.0)
    stacked = installs.select(
        F.col("install_publisher_id").alias("publisher_id"),
        F.lit(1).alias("credited_installs"),
        F.col("revenue").alias("credited_revenue"),
        none.alias("shared_installs"),
        none.alias("shared_revenue"),
    ).unionByName(
        shared.select(
            "publisher_id",
            F.lit(0).alias("credited_installs"),
            none.alias("credited_revenue"),
            (F.lit(1.0) / F.col("n")).alias("shared_installs"),
            (F.col("revenue") / F.col("n")).alias("shared_revenue"),
        )
    )
    measures = ["credited_installs", "credited_revenue", "shared_installs", "shared_revenue"]
    return stacked.groupBy("publisher_id").agg(*[F.sum(m).alias(m) for m in measures])


def reattribute_installs(tables, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """How installs and their cost move between publishers if the last ad touch gets the credit.

    The latest touch at most ``window_hours`` before an install wins, among
    equally late ones that with the smallest id; clicks and impressions count
    alike. An install without such a touch goes to publisher 0 (organic).
    Repeated rows count once.
    """
    installs = of_types(valid_traffic(tables.table("log_conversions")), ("install",)).filter(F.col("is_reengagement") == 0)
    installs = installs.select(
        F.col("log_id").alias("conversion_id"), "advertiser_id", "install_publisher_id", "costs", F.col("log_created").alias("installed")
    ).dropDuplicates(["conversion_id"])
    credited = tables.table("log_attributions").filter(F.col("conversion_type") == "install")
    touched = tables.table("attribution_touches").filter(F.col("touch_id").isNotNull())
    touches = tables.table("log_attributables").select(F.col("log_id").alias("touch_id"), "publisher_id", F.col("log_created").alias("at"))
    # Repeats of a touch lose nothing here: the winner among them is the same.
    candidates = (
        credited.select("attribution_id", "conversion_id")
        .join(touched.select("attribution_id", "touch_id"), "attribution_id")
        .join(touches, "touch_id")
        .select("conversion_id", "at", "publisher_id", "touch_id")
    )
    earliest = F.col("installed") - F.expr(f"INTERVAL {int(window_hours)} HOURS")
    winner = F.max(F.struct("at", -F.col("touch_id"), "publisher_id"))["publisher_id"]
    won = (
        installs.join(candidates, "conversion_id")
        .filter(F.col("at").between(earliest, F.col("installed")))
        .groupBy("conversion_id")
        .agg(winner.alias("new_publisher_id"))
    )
    return (
        installs.join(won, "conversion_id", "left")
        .groupBy("advertiser_id", "install_publisher_id", F.coalesce("new_publisher_id", F.lit(0)).alias("new_publisher_id"))
        .agg(F.count(F.lit(1)).alias("installs"), to_double(F.sum("costs")).alias("costs"))
    )


# DuckDB reference SQL, used by tests.
_INSTALLS = """
  SELECT DISTINCT * FROM log_conversions WHERE log_status = 'approved' AND debug_mode = 0 AND is_reengagement = 0
"""

TOUCH_TO_INSTALL_LATENCY_SQL = f"""
WITH pairs AS (
  SELECT a.publisher_id, epoch_us(a.conversion_created) - epoch_us(t.log_created) AS us
  FROM (SELECT DISTINCT * FROM log_attributions) a
  JOIN (SELECT DISTINCT * FROM attribution_touches) x USING (attribution_id)
  JOIN (SELECT DISTINCT * FROM log_attributables) t ON t.log_id = x.touch_id
  WHERE a.conversion_type = 'install' AND a.attributed_publisher_id > 0 AND a.attributed_publisher_id = a.publisher_id
    AND a.conversion_id IN (SELECT log_id FROM ({_INSTALLS}))
)
SELECT publisher_id, COUNT(*) AS touches, COUNT(*) FILTER (WHERE us < 0) AS late_touches,
       quantile_disc(us // 1000000, 0.1) FILTER (WHERE us >= 0) AS p10_seconds,
       quantile_disc(us // 1000000, 0.5) FILTER (WHERE us >= 0) AS median_seconds,
       quantile_disc(us // 1000000, 0.9) FILTER (WHERE us >= 0) AS p90_seconds
FROM pairs GROUP BY 1
"""

MULTI_TOUCH_CREDIT_SQL = f"""
WITH pubs AS (SELECT DISTINCT conversion_id, publisher_id FROM log_attributions WHERE conversion_type = 'install'),
i AS (
  SELECT c.log_id, c.install_publisher_id, (SELECT COUNT(*) FROM pubs WHERE conversion_id = c.log_id) AS n,
         COALESCE((SELECT CAST(SUM(r.revenues_usd) AS DOUBLE) FROM (SELECT DISTINCT * FROM log_conversions) r
          WHERE r.log_status = 'approved' AND r.debug_mode = 0 AND r.advertiser_id = c.advertiser_id
            AND r.install_id_unique1 = c.install_id_unique1 AND r.log_created >= c.log_created
            AND r.log_created < c.log_created + INTERVAL 30 DAY), 0.0) AS revenue
  FROM ({_INSTALLS}) c WHERE c.log_id IN (SELECT conversion_id FROM pubs)
), both_sides AS (
  SELECT install_publisher_id AS publisher_id, 1 AS ci, revenue AS cr, 0.0::DOUBLE AS si, 0.0::DOUBLE AS sr FROM i
  UNION ALL
  SELECT p.publisher_id, 0, 0.0, 1.0::DOUBLE / n, revenue / n FROM i JOIN pubs p ON p.conversion_id = i.log_id
)
SELECT publisher_id, CAST(SUM(ci) AS BIGINT) AS credited_installs, SUM(cr) AS credited_revenue,
       SUM(si) AS shared_installs, SUM(sr) AS shared_revenue
FROM both_sides GROUP BY 1
"""

REATTRIBUTE_INSTALLS_SQL = """
WITH i AS (
  SELECT DISTINCT log_id, advertiser_id, install_publisher_id, costs, log_created FROM log_conversions
  WHERE log_type = 'install' AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0 AND is_reengagement = 0
), won AS (
  SELECT i.log_id, t.publisher_id
  FROM i JOIN log_attributions a ON a.conversion_id = i.log_id AND a.conversion_type = 'install'
  JOIN attribution_touches x USING (attribution_id)
  JOIN log_attributables t ON t.log_id = x.touch_id
  WHERE t.log_created <= i.log_created AND t.log_created >= i.log_created - INTERVAL 24 HOUR
  QUALIFY ROW_NUMBER() OVER (PARTITION BY i.log_id ORDER BY t.log_created DESC, t.log_id) = 1
)
SELECT advertiser_id, install_publisher_id, COALESCE(won.publisher_id, 0) AS new_publisher_id, COUNT(*) AS installs,
       CAST(SUM(costs) AS DOUBLE) AS costs
FROM i LEFT JOIN won USING (log_id) GROUP BY 1, 2, 3
"""

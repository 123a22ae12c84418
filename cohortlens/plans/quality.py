"""Data-quality checks of the logs and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import day_of
from cohortlens.operators.aggregates import count_where

# Id columns of the conversion log and the lookup column each must match.
CHECKED_COLUMNS = [
    ("site_id", "sites", "id"),
    ("install_publisher_id", "publishers", "id"),
    ("reengagement_publisher_id", "publishers", "id"),
    ("campaign_id", "campaigns", "id"),
    ("site_event_id", "site_events", "id"),
    ("country_code", "countries", "code"),
]


def lookup_miss_counts(tables) -> DataFrame:
    """For each id column of the conversion log: rows with a value, rows whose
    value has no lookup row, and distinct missing values. NULL and 0 (none) are
    not checked; lookups of any status or tenant count as a match.

    One pass over the log counts the rows per (column, value); only these counts
    meet the lookup keys, so a frequent value is a single row there. Every
    checked column has a row, also one without values.
    """
    log = tables.table("log_conversions")
    log_types = dict(log.dtypes)

    def checked(col: str):
        c = F.col(col)
        if log_types[col] == "string":
            return c
        return F.when(c != 0, c.cast("string"))

    pairs = log.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(col).alias("checked_column"), checked(col).alias("value"))
                    for col, _, _ in CHECKED_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.checked_column", "p.value").groupBy("checked_column", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = None
    for col, table, key in CHECKED_COLUMNS:
        part = tables.table(table).select(F.lit(col).alias("k_column"), F.col(key).cast("string").alias("k_value"))
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.filter(F.col("k_value").isNotNull()).distinct()
    if keys.limit(tables.broadcast_rows + 1).count() <= tables.broadcast_rows:
        keys = F.broadcast(keys)
    joined = pairs.join(
        keys, (pairs["checked_column"] == keys["k_column"]) & (pairs["value"] == keys["k_value"]), "left"
    )
    found = F.col("value").isNotNull()
    missing = found & F.col("k_value").isNull()
    counted = joined.groupBy("checked_column").agg(
        F.sum(F.when(found, F.col("n"))).alias("checked_rows"),
        F.sum(F.when(missing, F.col("n"))).alias("missing_rows"),
        count_where(missing).alias("missing_ids"),
    )
    names = tables.spark.createDataFrame([(c,) for c, _, _ in CHECKED_COLUMNS], "checked_column string")
    return names.join(counted, "checked_column", "left").na.fill(0)


def traffic_quality_daily(tables) -> DataFrame:
    """Daily conversion-log volume per tenant with unapproved, debug, test and
    repeated rows. Copies share a log_id, so rows are first grouped per log_id
    (copies meet in one task) and the day totals are sums of those groups."""
    log = tables.table("log_conversions")
    approved = F.col("log_status") == "approved"
    clean = approved & (F.col("debug_mode") == 0) & (F.col("test_profile_id") == 0)
    per_id = log.groupBy("advertiser_id", day_of("log_created").alias("date"), "log_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(approved).alias("n_approved"),
        count_where(F.col("debug_mode") == 1).alias("n_debug"),
        count_where(F.coalesce(F.col("test_profile_id") != 0, F.lit(True))).alias("n_test"),
        F.max(F.coalesce(clean, F.lit(False))).alias("is_clean"),
    )
    return per_id.groupBy("advertiser_id", "date").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("n_approved").cast("bigint").alias("approved"),
        F.sum("n_debug").cast("bigint").alias("debug"),
        F.sum("n_test").cast("bigint").alias("test"),
        (F.sum("n") - F.count("log_id")).cast("bigint").alias("repeated"),
        count_where(F.col("is_clean") & F.col("log_id").isNotNull()).alias("clean"),
    )


# Text columns of the conversion log that reports compare exactly.
TEXT_COLUMNS = ["log_status", "log_type", "device_type", "device_carrier"]


def text_variants(tables) -> DataFrame:
    """Values of exactly compared text columns that differ only in case or
    surrounding blanks (``Approved`` against ``approved``): per column and
    normalised value, how many spellings and rows it has. Reports that match
    text exactly drop or split these rows, so they are worth fixing upstream.

    One pass over the log; rows are reduced per (column, spelling) before the
    spellings of one normalised value meet.
    """
    log = tables.table("log_conversions")
    pairs = log.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("checked_column"), F.col(c).alias("value")) for c in TEXT_COLUMNS])
        ).alias("p")
    ).select("p.checked_column", "p.value").filter(F.col("value").isNotNull())
    spellings = pairs.groupBy("checked_column", "value").agg(F.count(F.lit(1)).alias("n"))
    agg = spellings.groupBy("checked_column", F.lower(F.trim("value")).alias("normalized")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return agg.filter(F.col("variants") > 1)


def shared_publisher_names(tables) -> DataFrame:
    """Publisher names held by several ids; reports that group by name merge their traffic."""
    pubs = tables.table("publishers").filter(F.col("name").isNotNull())
    agg = pubs.groupBy("name").agg(
        F.count(F.lit(1)).alias("ids"), count_where(F.col("status") == "active").alias("active_ids")
    )
    return agg.filter(F.col("ids") >= 2)


# DuckDB reference SQL, used by tests.
LOOKUP_MISS_COUNTS_SQL = """
WITH v AS (
  SELECT 'site_id' AS checked_column, CAST(site_id AS VARCHAR) AS value FROM log_conversions WHERE site_id <> 0
  UNION ALL SELECT 'install_publisher_id', CAST(install_publisher_id AS VARCHAR) FROM log_conversions
    WHERE install_publisher_id <> 0
  UNION ALL SELECT 'reengagement_publisher_id', CAST(reengagement_publisher_id AS VARCHAR) FROM log_conversions
    WHERE reengagement_publisher_id <> 0
  UNION ALL SELECT 'campaign_id', CAST(campaign_id AS VARCHAR) FROM log_conversions WHERE campaign_id <> 0
  UNION ALL SELECT 'site_event_id', CAST(site_event_id AS VARCHAR) FROM log_conversions WHERE site_event_id <> 0
  UNION ALL SELECT 'country_code', country_code FROM log_conversions WHERE country_code IS NOT NULL
), k AS (
  SELECT 'site_id' AS c, CAST(id AS VARCHAR) AS k FROM sites
  UNION ALL SELECT 'install_publisher_id', CAST(id AS VARCHAR) FROM publishers
  UNION ALL SELECT 'reengagement_publisher_id', CAST(id AS VARCHAR) FROM publishers
  UNION ALL SELECT 'campaign_id', CAST(id AS VARCHAR) FROM campaigns
  UNION ALL SELECT 'site_event_id', CAST(id AS VARCHAR) FROM site_events
  UNION ALL SELECT 'country_code', code FROM countries
)
SELECT checked_column, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.c = v.checked_column AND k.k = v.value))
         AS missing_rows,
       COUNT(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.c = v.checked_column AND k.k = v.value)
                           THEN value END) AS missing_ids
FROM v GROUP BY 1
"""

TRAFFIC_QUALITY_DAILY_SQL = """
SELECT advertiser_id, CAST(log_created AS DATE) AS date, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE log_status = 'approved') AS approved,
       COUNT(*) FILTER (WHERE debug_mode = 1) AS debug,
       COUNT(*) FILTER (WHERE test_profile_id IS NULL OR test_profile_id <> 0) AS test,
       COUNT(*) - COUNT(DISTINCT log_id) AS repeated,
       COUNT(DISTINCT CASE WHEN log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0 THEN log_id END)
         AS clean
FROM log_conversions GROUP BY 1, 2
"""

TEXT_VARIANTS_SQL = """
WITH v AS (
  SELECT 'log_status' AS checked_column, log_status AS value FROM log_conversions
  UNION ALL SELECT 'log_type', log_type FROM log_conversions
  UNION ALL SELECT 'device_type', device_type FROM log_conversions
  UNION ALL SELECT 'device_carrier', device_carrier FROM log_conversions
)
SELECT checked_column, lower(trim(value)) AS normalized, COUNT(DISTINCT value) AS variants, COUNT(*) AS rows
FROM v WHERE value IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT value) > 1
"""

SHARED_PUBLISHER_NAMES_SQL = """
SELECT name, COUNT(*) AS ids, COUNT(*) FILTER (WHERE status = 'active') AS active_ids
FROM publishers WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2
"""

"""Erasure of users from the stored logs.

Removing a user's conversions also removes what refers to them: the credits of
those conversions, the touches behind the credits and the touches that led to
re-engagements. The ids to remove are stored first, because they can't be found
again once the first log has been rewritten; an interrupted erasure therefore
goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.datasets import DatasetStore

# Column of each log that names the rows to remove, in the order of rewriting.
ERASED_BY = {
    "log_conversions": "install_id_unique1",
    "log_attributions": "conversion_id",
    "attribution_touches": "attribution_id",
    "log_attributables": "log_id",
}


def _ids(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(column).cast("bigint").alias("id")).filter("id IS NOT NULL")


def erase_users(store: DatasetStore, tables, requests: DataFrame, request: str) -> DataFrame:
    """Store the four logs without the users in ``requests`` (``install_id_unique1``).

    A log is taken from ``store`` if it holds it, else from ``tables``; either
    way the remaining rows become its new version in ``store``, unchanged and
    with their repeats. ``request`` names the erasure: run again under the same
    name, it goes on with the logs that weren't finished and removes nothing
    from the others. Once all logs are done the lists of ids are emptied too. Earlier
    versions stay until :meth:`~cohortlens.sources.datasets.DatasetStore.expire` deletes them.

    Returns per log ``table_name``, ``rows_before``, ``rows_removed`` and ``rows_after``.
    """
    logs = {name: store.read(name) if store.exists(name) else tables.table(name) for name in ERASED_BY}

    def remembered(name: str, ids: DataFrame) -> DataFrame:
        key = f"erasures/{request}/{name}"
        if not store.exists(key):
            store.replace(key, ids.distinct())
        return store.read(key)

    def matching(name: str, ids: DataFrame) -> DataFrame:
        return logs[name].join(ids, F.col(ERASED_BY[name]) == F.col("id"), "left_semi")

    gone = {"log_conversions": remembered("log_conversions", _ids(requests, "install_id_unique1"))}
    conversions = matching("log_conversions", gone["log_conversions"])
    gone["log_attributions"] = remembered("log_attributions", _ids(conversions, "log_id"))
    credits = matching("log_attributions", gone["log_attributions"])
    gone["attribution_touches"] = remembered("attribution_touches", _ids(credits, "attribution_id"))
    touches = _ids(matching("attribution_touches", gone["attribution_touches"]), "touch_id")
    touches = touches.unionByName(_ids(conversions, "reengagement_attributable_id_unique1"))
    gone["log_attributables"] = remembered("log_attributables", touches)

    counts = []
    for name, ids in gone.items():
        before = logs[name].count()
        if store.batch(name) == request:
            after = before
        else:
            kept = logs[name].join(ids, F.col(ERASED_BY[name]) == F.col("id"), "left_anti")
            after = store.replace(name, kept, batch=request)
        counts.append((name, before, before - after, after))
    for name, ids in gone.items():
        if not ids.isEmpty():
            store.replace(f"erasures/{request}/{name}", ids.limit(0))
    return store.spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
    )


# DuckDB reference SQL, used by tests: erases every user with test traffic.
ERASE_TEST_USERS_SQL = """
WITH c AS (
  SELECT *, COALESCE(install_id_unique1 IN (
    SELECT install_id_unique1 FROM log_conversions WHERE test_profile_id > 0 AND install_id_unique1 IS NOT NULL
  ), FALSE) AS gone FROM log_conversions
), a AS (
  SELECT attribution_id, conversion_id IN (SELECT log_id FROM c WHERE gone) AS gone FROM log_attributions
), x AS (
  SELECT touch_id, attribution_id IN (SELECT attribution_id FROM a WHERE gone) AS gone FROM attribution_touches
), t AS (
  SELECT log_id IN (
    SELECT touch_id FROM x WHERE gone AND touch_id IS NOT NULL UNION ALL
    SELECT reengagement_attributable_id_unique1 FROM c WHERE gone AND reengagement_attributable_id_unique1 IS NOT NULL
  ) AS gone FROM log_attributables
), marked AS (
  SELECT 'log_conversions' AS table_name, gone FROM c UNION ALL SELECT 'log_attributions', gone FROM a
  UNION ALL SELECT 'attribution_touches', gone FROM x UNION ALL SELECT 'log_attributables', gone FROM t
)
SELECT table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE gone) AS rows_removed,
       COUNT(*) FILTER (WHERE NOT gone) AS rows_after
FROM marked GROUP BY 1
"""

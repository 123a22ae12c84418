"""Early forecast of what an install will earn.

A random forest learns from one period's installs how activity in the first
seven days relates to revenue in the rest of the first thirty, and is applied to
the installs of a later period. All features are sums, counts and maxima, so
each install is reduced to one row before the model sees it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import to_double
from cohortlens.functions.filters import between_ts, of_types, valid_traffic
from cohortlens.plans.params import ts_literal

USER = "install_id_unique1"
EARLY_DAYS = 7
HORIZON_DAYS = 30
FEATURES = ["active_days", "last_day", "row_count", "opens", "purchases", "revenue_7d", "largest"]


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


def early_activity(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per install started in ``[start, end)``: ``FEATURES`` of its first
    seven days, and ``later_revenue`` of the days after them up to the thirtieth.

    An install starts with its earliest row of type ``install``. Repeated
    deliveries count once.
    """
    installs = rows.filter(F.col("log_type") == "install").groupBy(USER).agg(F.min("log_created").alias("started"))
    installs = installs.filter(between_ts("started", start, end))
    own = rows.join(installs, USER).filter(F.col("log_created") < F.col("started") + _days(HORIZON_DAYS))
    early = F.col("log_created") < F.col("started") + _days(EARLY_DAYS)
    revenue = F.coalesce("revenues_usd", F.lit(0))
    # Rows from before the start count for its first day.
    day = F.greatest(F.floor(F.timestamp_diff("SECOND", F.col("started"), F.col("log_created")) / 86_400), F.lit(0)).cast("int")

    def total(value: Column) -> Column:
        return F.coalesce(to_double(F.sum(value)), F.lit(0.0))

    return (
        own.dropDuplicates([USER, "log_id"])
        .groupBy(USER, "started")
        .agg(
            F.bit_count(F.bit_or(F.when(early, F.call_function("shiftleft", F.lit(1), day)))).alias("active_days"),
            F.max(F.when(early, day)).alias("last_day"),
            F.count(F.when(early, 1)).alias("row_count"),
            F.count(F.when(early & (F.col("log_type") == "open"), 1)).alias("opens"),
            F.count(F.when(early & (revenue > 0), 1)).alias("purchases"),
            total(F.when(early, revenue)).alias("revenue_7d"),
            to_double(F.max(F.when(early, revenue))).alias("largest"),
            total(F.when(~early, revenue)).alias("later_revenue"),
        )
    )


def predict_install_revenue(
    tables, learn_from: tuple[dt.date, dt.date], score: tuple[dt.date, dt.date], trees: int = 60, depth: int = 5
) -> DataFrame:
    """Expected revenue from day 7 to day 30 of every install started in ``score``.

    Both periods are ``[start, end)``. The model learns from the installs started in
    ``learn_from`` and their rows up to 30 days after its end; scored installs
    give only rows of their first seven days. Without installs to learn from,
    every prediction is 0.
    """
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    rows = rows.filter(F.col(USER).isNotNull()).select(USER, "log_id", "log_type", "log_created", "revenues_usd")

    def until(day: dt.date, days: int) -> DataFrame:
        return rows.filter(F.col("log_created") < ts_literal(day + dt.timedelta(days=days)))

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = early_activity(until(learn_from[1], HORIZON_DAYS), *learn_from)
    known = vectors.transform(known).select("features", "later_revenue")
    scored = vectors.transform(early_activity(until(score[1], EARLY_DAYS), *score))
    if known.isEmpty():
        scored = scored.withColumn("prediction", F.lit(0.0))
    else:
        forest = RandomForestRegressor(labelCol="later_revenue", numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=7)
        scored = forest.fit(known).transform(scored)
    return scored.select(
        USER, F.to_date("started").alias("install_date"), "revenue_7d", F.col("prediction").alias("predicted_revenue")
    )

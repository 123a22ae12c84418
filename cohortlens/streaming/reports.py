"""Reports maintained from log streams.

Each report defines the partials one micro-batch contributes and how stored
partials turn into the report; both reuse the batch report code, so a streamed
result equals the batch result over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.expressions import day_of
from cohortlens.functions.filters import of_types, valid_traffic
from cohortlens.operators.aggregates import count_user_partials, merge_user_partials, user_partials
from cohortlens.plans import acquisition, cohorts
from cohortlens.plans.activity import ACTIVE_KEYS, finish_daily_all_tenants
from cohortlens.plans.params import ReportParams
from cohortlens.plans.refresh import log_slice
from cohortlens.plans.registry import CONVERSION_COLUMNS
from cohortlens.streaming.partials import compact, read_log_stream, read_partials, start_partials_query

DAU_KEYS = ["advertiser_id", "date", *ACTIVE_KEYS]


def report_stream(spark, source: str, schema, report: str, params: ReportParams | None, files_per_trigger: int | None):
    """A conversion log as a stream of the rows and columns that ``report`` needs.

    A micro-batch reaches its sink as finished rows, so what isn't left out here
    is read from every new file. Without ``params`` all tenants and times count.
    """
    stream = read_log_stream(spark, source, schema, files_per_trigger or FILES_PER_TRIGGER)
    if params is not None:
        return log_slice(stream, [report], params)
    return valid_traffic(stream).select(*[c for c in stream.columns if c in CONVERSION_COLUMNS[report]])


# Daily active users of every tenant ---------------------------------------------
def dau_partials(batch: DataFrame) -> dict[str, DataFrame]:
    rows = of_types(valid_traffic(batch), ("install", "open", "event")).select(
        "advertiser_id", day_of("log_created").alias("date"), *ACTIVE_KEYS, "install_id_unique1", "revenues_usd"
    )
    return {"user_days": user_partials(rows, DAU_KEYS)}


def dau_result(spark: SparkSession, state_root: str, tables) -> DataFrame:
    merged = merge_user_partials(read_partials(spark, state_root, "user_days"), DAU_KEYS)
    return finish_daily_all_tenants(count_user_partials(merged, DAU_KEYS), tables)


# Micro-batches between automatic compactions of a stream's state.
COMPACT_EVERY = 50

# New log files taken per micro-batch.
FILES_PER_TRIGGER = 1000


def run_daily_active_users(
    spark, source: str, schema, state_root: str, checkpoint: str, available_now: bool = True,
    files_per_trigger: int | None = None,
):
    stream = report_stream(spark, source, schema, "daily_active_users", None, files_per_trigger)
    return start_partials_query(
        stream, dau_partials, state_root, checkpoint, available_now, merges=state_merges(), compact_every=COMPACT_EVERY
    )


# Acquisition funnel of one tenant from two streams --------------------------------
def funnel_stream(
    spark, conversions_source, conversions_schema, touches_source, touches_schema, params, files_per_trigger=None
):
    """Both logs as one stream of funnel rows (the union of two file streams)."""
    n = files_per_trigger or FILES_PER_TRIGGER
    conv = acquisition.funnel_conversion_rows(read_log_stream(spark, conversions_source, conversions_schema, n), params)
    touch = acquisition.funnel_touch_rows(read_log_stream(spark, touches_source, touches_schema, n), params)
    return conv.unionByName(touch)


def funnel_partials_fn(params: ReportParams):
    def fn(batch: DataFrame) -> dict[str, DataFrame]:
        return {"funnel": acquisition.funnel_partials(batch, params)}

    return fn


def funnel_result(spark: SparkSession, state_root: str, tables, params: ReportParams) -> DataFrame:
    merged = acquisition.funnel_partials(read_partials(spark, state_root, "funnel"), params)
    return acquisition.funnel_from_partials(merged, tables, params)


def run_acquisition_funnel(
    spark, conversions_source, conversions_schema, touches_source, touches_schema, params, state_root, checkpoint,
    available_now: bool = True, files_per_trigger: int | None = None,
):
    stream = funnel_stream(
        spark, conversions_source, conversions_schema, touches_source, touches_schema, params, files_per_trigger
    )
    return start_partials_query(
        stream, funnel_partials_fn(params), state_root, checkpoint, available_now,
        merges=state_merges(params), compact_every=COMPACT_EVERY,
    )


# Install LTV curve: installs and activity in any order -----------------------------
def ltv_partials_fn(params: ReportParams):
    """Unmatched installs and activity are both kept as partials; they pair when
    the curve is read, whatever order they arrived in."""

    def fn(batch: DataFrame) -> dict[str, DataFrame]:
        return {"anchors": cohorts.ltv_anchors(batch, params), "activity": cohorts.ltv_activity(batch, params)}

    return fn


def ltv_result(spark: SparkSession, state_root: str, tables, params: ReportParams) -> DataFrame:
    merges = state_merges(params)
    anchors = merges["anchors"](read_partials(spark, state_root, "anchors"))
    activity = merges["activity"](read_partials(spark, state_root, "activity"))
    return cohorts.ltv_curve_from(anchors, activity, tables, params)


def run_install_ltv_curve(
    spark, source, schema, params, state_root, checkpoint, available_now: bool = True,
    files_per_trigger: int | None = None,
):
    stream = report_stream(spark, source, schema, "install_ltv_curve", params, files_per_trigger)
    return start_partials_query(
        stream, ltv_partials_fn(params), state_root, checkpoint, available_now,
        merges=state_merges(params), compact_every=COMPACT_EVERY,
    )


# 24-hour retention: distinct users per group -----------------------------------
def retention_partials_fn(params: ReportParams):
    def fn(batch: DataFrame) -> dict[str, DataFrame]:
        return {"pairs": cohorts.retention_pairs(cohorts.retention_rows(batch, params), params)}

    return fn


def retention_result(spark: SparkSession, state_root: str, tables, params: ReportParams) -> DataFrame:
    pairs = read_partials(spark, state_root, "pairs").distinct()
    return cohorts.retention_from_pairs(pairs, tables, params)


def run_retention_24h(
    spark, source, schema, params, state_root, checkpoint, available_now: bool = True,
    files_per_trigger: int | None = None,
):
    stream = report_stream(spark, source, schema, "retention_24h", params, files_per_trigger)
    return start_partials_query(
        stream, retention_partials_fn(params), state_root, checkpoint, available_now,
        merges=state_merges(params), compact_every=COMPACT_EVERY,
    )


# How stored partials of each state merge when compacted --------------------------
def state_merges(params: ReportParams | None = None) -> dict[str, object]:
    """Merge function of every stored partial, by state name."""
    tk = ["advertiser_id"] if params is not None and params.advertiser_id is None else []
    merges = {
        "user_days": lambda df: merge_user_partials(df, DAU_KEYS),
        "pairs": lambda df: df.distinct(),
        "anchors": lambda df: df.groupBy(*tk, "install_id_unique1", "site_id", "install_publisher_id", "date").agg(
            F.sum("n").alias("n")
        ),
        "activity": lambda df: df.groupBy(*tk, "install_id_unique1", "age").agg(
            F.sum("a_installs").alias("a_installs"),
            F.sum("a_revenues").alias("a_revenues"),
            F.sum("a_events").alias("a_events"),
        ),
    }
    if params is not None:
        merges["funnel"] = lambda df: acquisition.funnel_partials(df, params)
    return merges


def compact_state(spark: SparkSession, state_root: str, names: list[str], params: ReportParams | None = None) -> None:
    """Compact the named states of one stream (see :func:`compact`)."""
    merges = state_merges(params)
    for name in names:
        compact(spark, state_root, name, merges[name])

"""Streamed reports equal the batch reports, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens import TableSet
from cohortlens.plans import activity, cohorts, jobs
from cohortlens.plans.registry import CONVERSION_COLUMNS
from cohortlens.streaming import reports as streams
from cohortlens.streaming.partials import read_partials, write_partials
from tests.oracle import normalise

P = jobs.default_params()


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    return TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _land(df, folder, parts):
    for i in parts:
        df.filter(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def _in_parts(df, n):
    # Parts cut by id, so rows of one user land in different batches in any order.
    return df.withColumn("__part", F.abs(F.hash("log_id")) % n)


def _run_two_rounds(spark, log, start):
    root = tempfile.mkdtemp(prefix="stream-")
    source, state, checkpoint = f"{root}/in", f"{root}/state", f"{root}/checkpoint"
    parts = _in_parts(log, 6).cache()
    for rounds in (range(0, 3), range(3, 6)):
        _land(parts, source, rounds)
        query = start(source, log.schema, state, checkpoint)
        query.awaitTermination()
    # A third run with nothing new must not change the state.
    start(source, log.schema, state, checkpoint).awaitTermination()
    return state


def test_streamed_daily_active_users_equal_batch(spark, tables):
    log = tables.table("log_conversions")
    state = _run_two_rounds(
        spark, log, lambda s, sch, st, ck: streams.run_daily_active_users(spark, s, sch, st, ck, files_per_trigger=1)
    )
    assert rows_of(streams.dau_result(spark, state, tables)) == rows_of(activity.daily_active_users_all_tenants(tables))


def test_streamed_ltv_curve_pairs_in_any_order(spark, tables):
    log = tables.table("log_conversions")
    state = _run_two_rounds(
        spark, log, lambda s, sch, st, ck: streams.run_install_ltv_curve(spark, s, sch, P, st, ck, files_per_trigger=1)
    )
    assert rows_of(streams.ltv_result(spark, state, tables, P)) == rows_of(cohorts.install_ltv_curve(tables, P))


def test_streamed_retention_counts_distinct_users(spark, tables):
    log = tables.table("log_conversions")
    doubled = log.unionByName(log.filter(F.col("log_type") == "open"))
    state = _run_two_rounds(
        spark, doubled, lambda s, sch, st, ck: streams.run_retention_24h(spark, s, sch, P, st, ck, files_per_trigger=1)
    )
    assert rows_of(streams.retention_result(spark, state, tables, P)) == rows_of(cohorts.retention_24h(tables, P))


def test_compacted_state_gives_the_same_result(spark, tables):
    log = tables.table("log_conversions")
    state = _run_two_rounds(
        spark, log, lambda s, sch, st, ck: streams.run_install_ltv_curve(spark, s, sch, P, st, ck, files_per_trigger=1)
    )
    before = rows_of(streams.ltv_result(spark, state, tables, P))
    streams.compact_state(spark, state, ["anchors", "activity"], P)
    assert rows_of(streams.ltv_result(spark, state, tables, P)) == before
    streams.compact_state(spark, state, ["anchors", "activity"], P)  # nothing new: unchanged
    assert rows_of(streams.ltv_result(spark, state, tables, P)) == before


def test_compaction_inside_the_stream_keeps_results(spark, tables, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    log = tables.table("log_conversions")
    state = _run_two_rounds(
        spark, log, lambda s, sch, st, ck: streams.run_daily_active_users(spark, s, sch, st, ck, files_per_trigger=1)
    )
    assert os.path.isdir(os.path.join(state, "user_days_compacted"))
    assert rows_of(streams.dau_result(spark, state, tables)) == rows_of(activity.daily_active_users_all_tenants(tables))


def test_replayed_batch_is_not_counted_twice(spark, tables):
    state = tempfile.mkdtemp(prefix="replay-")
    log = tables.table("log_conversions")
    sink = write_partials(state, streams.dau_partials)
    sink(log, 0)
    once = rows_of(streams.dau_result(spark, state, tables))
    sink(log, 0)  # the same batch again, as after a restart
    assert rows_of(streams.dau_result(spark, state, tables)) == once
    assert once == rows_of(activity.daily_active_users_all_tenants(tables))


def test_compaction_leaves_larger_segments_alone_and_removes_old_files(spark):
    state = tempfile.mkdtemp(prefix="segments-")
    add_up = {"n": lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))}
    sink = write_partials(state, lambda df: {"n": df}, add_up, compact_every=1)
    written = {}
    for batch in range(22):
        sink(spark.range(3).select((F.col("id") + batch % 2).alias("k"), F.lit(1 << batch).alias("n")), batch)
        folders = {f for f in os.listdir(f"{state}/n_compacted")}
        for folder in folders & written.keys():
            assert os.stat(f"{state}/n_compacted/{folder}").st_mtime_ns == written[folder]
        written = {f: os.stat(f"{state}/n_compacted/{f}").st_mtime_ns for f in folders}
        # The batch of this compaction, and what it replaced.
        assert len([f for f in os.listdir(f"{state}/n") if f.startswith("batch_id")]) <= 2
    # 22 batches are 16 + 4 + 1 + 1; one replaced folder may wait for the next compaction.
    assert {"upto=15", "upto=19", "upto=20", "upto=21"} <= written.keys() and len(written) <= 7
    found = dict(map(tuple, add_up["n"](read_partials(spark, state, "n")).collect()))
    even, odd = sum(1 << b for b in range(0, 22, 2)), sum(1 << b for b in range(1, 22, 2))
    assert found == {0: even, 1: even + odd, 2: even + odd, 3: odd}


def _streamed_columns(monkeypatch, start, schema):
    """Columns of the stream that ``start`` would run."""
    found = []
    monkeypatch.setattr(streams, "start_partials_query", lambda stream, *args, **kwargs: found.extend(stream.columns))
    start(tempfile.mkdtemp(prefix="narrow-"), schema)
    return set(found)


def test_ltv_stream_reads_only_the_columns_of_its_report(spark, tables, monkeypatch):
    schema = tables.table("log_conversions").schema
    found = _streamed_columns(monkeypatch, lambda s, sch: streams.run_install_ltv_curve(spark, s, sch, P, s, s), schema)
    assert found == CONVERSION_COLUMNS["install_ltv_curve"]


def test_daily_active_users_stream_reads_only_the_columns_of_its_report(spark, tables, monkeypatch):
    schema = tables.table("log_conversions").schema
    found = _streamed_columns(monkeypatch, lambda s, sch: streams.run_daily_active_users(spark, s, sch, s, s), schema)
    assert found == CONVERSION_COLUMNS["daily_active_users"]


def test_retention_24h_stream_reads_only_the_columns_of_its_report(spark, tables, monkeypatch):
    schema = tables.table("log_conversions").schema
    found = _streamed_columns(monkeypatch, lambda s, sch: streams.run_retention_24h(spark, s, sch, P, s, s), schema)
    assert found == CONVERSION_COLUMNS["retention_24h"]

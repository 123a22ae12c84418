"""Typed datasets, refresh decisions, text round trips and log landing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from cohortlens import TableSet
from cohortlens.plans import activity, engagement, jobs, refresh, registry, storage
from cohortlens.plans.params import month_windows
from cohortlens.plans.registry import REPORT_SCHEMAS, REPORTS, run_report
from cohortlens.sources.datasets import DatasetStore
from cohortlens.sources.text import read_csv_typed, write_csv
from cohortlens.sources.casts import cast_columns, schema_of
from tests.oracle import normalise

P = jobs.default_params()


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.fixture()
def store(spark):
    return DatasetStore(spark, tempfile.mkdtemp(prefix="store-"), P.advertiser_id)


@pytest.fixture(scope="module")
def tables(spark):
    return TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_replace_keeps_declared_schema_and_rows(spark, store, tables):
    result = activity.monthly_active_users(tables, P)
    published = refresh.publish_report(store, "monthly_active_users", result, P)
    assert published.schema == REPORT_SCHEMAS["monthly_active_users"]
    assert rows_of(published) == rows_of(result)
    again = refresh.publish_report(store, "monthly_active_users", result, P)
    assert again.count() == result.count()  # replaced, not appended


def test_failed_write_keeps_previous_dataset(spark, store, tables):
    name = "daily_active_users"
    good = activity.daily_active_users(tables, P)
    store.replace(name, good, REPORT_SCHEMAS[name], P.start, P.end)
    failing = good.withColumn("daily_distinct_users", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        store.replace(name, failing, REPORT_SCHEMAS[name], P.start, dt.date(2026, 4, 29))
    assert rows_of(store.read(name)) == rows_of(good)
    latest = store.latest().filter(F.col("report_name") == name).first()
    assert latest["range_end"] == P.end and latest["outcome"] == "ok"


def test_append_fits_rows_to_stored_schema(spark, store, tables):
    name = "daily_active_users"
    first = jobs.ReportParams(117, dt.date(2026, 4, 1), dt.date(2026, 4, 15))
    second = jobs.ReportParams(117, dt.date(2026, 4, 16), dt.date(2026, 4, 30))
    store.replace(name, activity.daily_active_users(tables, first), REPORT_SCHEMAS[name])
    store.append(name, activity.daily_active_users(tables, second))
    assert rows_of(store.read(name)) == rows_of(activity.daily_active_users(tables, P))
    bad = spark.createDataFrame([("x",)], "date string")
    with pytest.raises(Exception):
        store.append(name, bad)
    assert store.read(name).count() == activity.daily_active_users(tables, P).count()


def test_stale_ranges_decide_reuse(spark):
    ranges = spark.createDataFrame(
        [
            ("daily_active_users", dt.date(2026, 4, 1), dt.date(2026, 4, 30), None, "ok"),
            ("retention_24h", dt.date(2026, 4, 1), dt.date(2026, 4, 30), None, "failed"),
            ("weekly_active_users", None, None, None, None),
            ("no_longer_used", dt.date(2026, 4, 1), dt.date(2026, 4, 30), None, "ok"),
        ],
        "report_name string, range_start date, range_end date, refreshed_at timestamp_ntz, outcome string",
    )
    got = {r["report_name"]: r["action"] for r in refresh.stale_report_ranges(ranges, P.start, P.end).collect()}
    assert set(got) == set(REPORTS)
    assert got["daily_active_users"] == "reuse"
    assert got["retention_24h"] == "recompute" and got["weekly_active_users"] == "recompute"
    forced = refresh.stale_report_ranges(ranges, P.start, P.end, force=True).collect()
    assert {r["action"] for r in forced} == {"recompute"}


def test_refresh_reuses_unchanged_window(spark, store, tables):
    first = refresh.refresh_report(store, tables, "daily_active_users", P)
    version = store.current_version("daily_active_users")
    second = refresh.refresh_report(store, tables, "daily_active_users", P)
    assert store.current_version("daily_active_users") == version
    assert rows_of(first) == rows_of(second)
    refresh.refresh_report(store, tables, "daily_active_users", P, force=True)
    assert store.current_version("daily_active_users") != version


def test_invalid_window_fails_before_reading():
    with pytest.raises(ValueError):
        jobs.ReportParams.of(117, "2026-04-30", "2026-04-01")
    with pytest.raises(ValueError):
        jobs.ReportParams.of(117, "2026/04/01", "2026-04-30")
    assert jobs.ReportParams.of(117, "2026-04-01").end == dt.date.today()


def test_csv_round_trip_keeps_rows(spark, tables):
    result = engagement.engagement_by_event(tables, P)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(result, path)
    back = read_csv_typed(spark, path, REPORT_SCHEMAS["engagement_by_event"])
    expected = jobs.normalize_text(result, "engagement_by_event")
    assert back.dtypes == [(f.name, f.dataType.simpleString()) for f in REPORT_SCHEMAS["engagement_by_event"]]
    assert rows_of(back) == rows_of(expected)


def test_csv_typing_rules(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as fh:
        fh.write('n,label,day,flag,extra\n,,2026-04-01,TRUE,x\n7,"a, ""b""",2026-04-02,0,y\n')
    schema = schema_of("n bigint, label string, day date, flag boolean")
    rows = read_csv_typed(spark, path, schema).collect()
    assert rows[0]["n"] is None and rows[0]["label"] == "" and rows[0]["flag"] is True
    assert rows[1]["label"] == 'a, "b"' and rows[1]["flag"] is False
    assert rows[0]["extra"] == "x"
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("n,day\n1,2026-04-01 10:00:00\n")
    with pytest.raises(Exception):
        read_csv_typed(spark, bad, schema_of("n bigint, day date")).collect()


def test_store_logs_by_date_replaces_only_rewritten_days(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="logs-"), "by_date")
    log = tables.table("log_conversions")
    storage.store_logs_by_date(log, path)
    stored = spark.read.parquet(path)
    assert stored.count() == log.count()
    one_day = log.filter(F.to_date("log_created") == F.lit("2026-04-10").cast("date"))
    storage.store_logs_by_date(one_day.limit(1), path)
    after = spark.read.parquet(path)
    assert after.filter(F.col("log_date") == F.lit("2026-04-10").cast("date")).count() == 1
    assert after.filter(F.col("log_date") != F.lit("2026-04-10").cast("date")).count() == log.count() - one_day.count()


def test_stored_log_is_pruned_by_date(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="logs-"), "by_date")
    storage.store_logs_by_date(tables.table("log_conversions"), path)
    stored = tables.with_table("log_conversions", spark.read.parquet(path))
    plan = activity.daily_active_users(stored, P)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert rows_of(activity.daily_active_users(stored, P)) == rows_of(activity.daily_active_users(tables, P))


def test_dedup_leaves_one_row_per_log_id(spark, tables):
    log = tables.table("log_conversions")
    out = storage.dedup_conversion_logs(log)
    assert out.count() == log.select("log_id").distinct().count()
    assert out.schema == log.schema


def test_dedup_groups_only_rows_that_come_twice(spark):
    ids = [1, 2, 2, 3, None, None]
    log = spark.createDataFrame([(i, f"app.{i}") for i in ids], "log_id bigint, package_name string")
    out = storage.dedup_conversion_logs(log)
    assert "LeftAnti" in out._jdf.queryExecution().executedPlan().toString()
    expected = rows_of(spark.createDataFrame([(i, f"app.{i}") for i in [1, 2, 3, None, None]], log.schema))
    assert rows_of(out) == expected
    assert rows_of(storage.dedup_conversion_logs(log, broadcast_rows=0)) == expected


def test_late_rows_merge_equals_full_recompute(spark, store, tables):
    log = tables.table("log_conversions")
    new = log.filter(F.col("log_id") % 10 == 0)
    old = log.filter(F.col("log_id") % 10 != 0)
    name = "dau"
    store.replace(name, activity.daily_active_users_all_tenants(tables.with_table("log_conversions", old)), day="date")
    full = tables.with_table("log_conversions", old.unionByName(new))
    first = refresh.apply_late_rows(store, name, full, new, batch="b1")
    version = store.current_version(name)
    second = refresh.apply_late_rows(store, name, full, new, batch="b1")
    assert store.current_version(name) == version
    expected = rows_of(activity.daily_active_users_all_tenants(tables))
    assert rows_of(first) == expected and rows_of(second) == expected


def test_late_rows_touch_only_their_days(spark, store, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="logs-"), "by_date")
    storage.store_logs_by_date(tables.table("log_conversions"), path)
    log = spark.read.parquet(path)
    day = dt.date(2026, 4, 10)
    plan = refresh.on_days(log, [day])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    by_date = tables.with_table("log_conversions", log)
    store.replace("dau", activity.daily_active_users_all_tenants(by_date), day="date")
    before = set(store.read("dau").inputFiles())
    refresh.apply_late_rows(store, "dau", by_date, log.filter(F.col("log_date") == F.lit(day)), batch="b1")
    changed = before ^ set(store.read("dau").inputFiles())
    assert changed and all("/date=2026-04-10/" in file for file in changed)


def test_late_rows_renew_only_the_ltv_cohorts_they_reach(spark, store, tables):
    log, everyone, name = tables.table("log_conversions"), P.for_tenant(None), "curves"
    late = F.col("log_id") % 50 == 0
    early = tables.with_table("log_conversions", log.filter(~late))
    store.replace(name, run_report("install_ltv_curve", early, everyone), day="date")
    for batch in ("b1", "b1", "b2"):
        done = refresh.apply_late_ltv_rows(store, name, tables, log.filter(late), everyone, batch)
        assert rows_of(done) == rows_of(run_report("install_ltv_curve", tables, everyone))
    # A cohort that no late row reaches isn't computed again, even from a changed log.
    one = run_report("install_ltv_curve", tables, everyone).select("site_id", "install_publisher_id", "date").first()
    user = log.filter("log_type = 'install' AND log_status = 'approved' AND install_id_unique1 IS NOT NULL").filter(
        F.to_date("log_created") == one["date"]
    )
    changed = tables.with_table("log_conversions", log.withColumn("events", F.col("events") + 1))
    after = refresh.apply_late_ltv_rows(store, name, changed, user.limit(1), everyone, "b3")
    before = {tuple(r) for r in run_report("install_ltv_curve", tables, everyone).collect()}
    renewed = {r[:7] for r in map(tuple, after.collect()) if r not in before}
    assert 0 < len(renewed) <= 3


def test_monthly_backfill_rows_equal_each_month_report(spark, store, tables):
    names = ["daily_active_users", "install_ltv_curve"]
    windows = month_windows(dt.date(2026, 4, 1), dt.date(2026, 5, 31))
    out = refresh.monthly_backfill(store, tables, 117, windows, names).collect()
    assert len(out) == len(names) * len(windows)
    for r in out:
        start = r["month"]
        end = next(e for s, e in windows if s == start)
        expected = run_report(r["report"], tables, jobs.ReportParams(117, start, end)).count()
        assert r["rows_written"] == expected
        assert store.read(f"{r['report']}/month={start.isoformat()}").count() == expected


def test_stored_reports_conform_to_declared_schemas(spark, store, tables):
    refresh.refresh_module(store, tables, list(REPORTS), P)
    for name, declared in REPORT_SCHEMAS.items():
        stored = store.read(name).schema
        assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in declared], name


def test_failing_report_is_isolated_in_module_refresh(spark, store, tables, monkeypatch):
    names = ["daily_active_users", "monthly_active_users"]
    first = {r["report"]: r["rows_written"] for r in refresh.refresh_module(store, tables, names, P).collect()}
    version = store.current_version("daily_active_users")

    def broken(t, p):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setitem(registry.REPORTS, "daily_active_users", broken)
    other = jobs.ReportParams(117, dt.date(2026, 4, 1), dt.date(2026, 4, 15))
    second = {r["report"]: r["rows_written"] for r in refresh.refresh_module(store, tables, names, other).collect()}
    assert second["daily_active_users"] == first["daily_active_users"]
    assert store.current_version("daily_active_users") == version
    latest = store.latest().filter(F.col("report_name") == "monthly_active_users").first()
    assert latest["range_end"] == dt.date(2026, 4, 15)


def test_tenants_have_datasets_of_their_own(spark, store, tables):
    other, name = P.for_tenant(103), "daily_active_users"
    for params in (P, other, P, other):
        assert rows_of(refresh.refresh_report(store, tables, name, params)) == rows_of(run_report(name, tables, params))
        refresh.refresh_module(store, tables, [name], params, force=False)
    assert store.read(name).count() != store.for_tenant(103).read(name).count()


def test_appended_window_is_recorded_whole(spark, store, tables):
    name, first, second = "daily_active_users", P.with_window("2026-04-01", "2026-04-15"), P.with_window("2026-04-16", "2026-04-30")
    refresh.refresh_report(store, tables, name, first)
    store.append(name, run_report(name, tables, second), second.start, second.end)
    version = store.current_version(name)
    assert rows_of(refresh.refresh_report(store, tables, name, P)) == rows_of(run_report(name, tables, P))
    assert store.current_version(name) == version  # both halves together are the whole month
    assert rows_of(refresh.refresh_report(store, tables, name, second)) == rows_of(run_report(name, tables, second))
    store.append(name, run_report(name, tables, P), dt.date(2026, 6, 1), dt.date(2026, 6, 2))
    assert store.latest().filter(F.col("report_name") == name).first()["range_start"] is None


def test_imported_windows_never_stand_for_stored_rows(spark, store, tables):
    name, march = "daily_active_users", P.with_window("2026-03-01", "2026-03-31")
    refresh.refresh_report(store, tables, name, march)
    store.seed(
        spark.createDataFrame(
            [(name, P.start, P.end, dt.datetime(2100, 1, 1), "ok")],
            "report_name string, range_start date, range_end date, refreshed_at timestamp_ntz, outcome string",
        )
    )
    assert rows_of(refresh.refresh_report(store, tables, name, P)) == rows_of(run_report(name, tables, P))


def test_typed_frames_are_stored_by_name(spark, store, tables):
    name = "daily_active_users"
    result = run_report(name, tables, P)
    store.replace(name, result.select(*reversed(result.columns)), REPORT_SCHEMAS[name])
    assert rows_of(store.read(name)) == rows_of(result)
    with pytest.raises(ValueError):
        store.replace(name, result.withColumnRenamed("site_name", "site"), REPORT_SCHEMAS[name])


def test_text_timestamps_ignore_the_session_zone(spark):
    frame = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-03-08 02:30:00.25",), ("",)], "at string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [str(r["at"]) for r in cast_columns(frame, schema_of("at timestamp_ntz")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == ["2026-03-08 02:30:00", "2026-03-08 02:30:00.250000", "None"]


@pytest.fixture(scope="module")
def all_tenants(spark, tables):
    store = DatasetStore(spark, tempfile.mkdtemp(prefix="store-"))
    done = refresh.refresh_all_tenants(store, tables, P.for_tenant(None)).collect()
    apps = tables.table("sites").select("advertiser_id").distinct().count()
    assert len(done) == apps * len(REPORTS) and all(r["rows_written"] is not None for r in done)
    return store, tables


def test_module_reads_one_bounded_slice_of_the_log(stored_by_date, store, monkeypatch):
    scans = []
    keep = DatasetStore.keep_slice

    def watched(self, df):
        scans.append(df._jdf.queryExecution().executedPlan().toString())
        sliced, delete = keep(self, df)
        span = sliced.agg(F.min("log_created"), F.max("log_created")).first()
        assert span[0].date() >= P.start and span[1].date() <= P.end
        assert "device_carrier" not in sliced.columns
        return sliced, delete

    monkeypatch.setattr(DatasetStore, "keep_slice", watched)
    read = []

    def spied(name, tables, params):
        read.append(tables.table("log_conversions").inputFiles())
        return run_report(name, tables, params)

    monkeypatch.setattr(refresh, "run_report", spied)
    refresh.refresh_module(store, stored_by_date, registry.MODULES["UA"], P)
    assert len(scans) == 1 and "PartitionFilters: [isnotnull(log_date" in scans[0]
    assert read[0] == read[1] and all("/slices/" in file for file in read[0])
    assert not os.path.exists(read[0][0].removeprefix("file://"))


def stops_before_record(monkeypatch):
    def stopped(self, rows):
        raise RuntimeError("made-up stop for the test")

    monkeypatch.setattr(DatasetStore, "_record", stopped)


def test_stopped_append_changes_nothing(spark, store, tables, monkeypatch):
    name, first, second = "daily_active_users", P.with_window("2026-04-01", "2026-04-15"), P.with_window("2026-04-16", "2026-04-30")
    before = rows_of(refresh.refresh_report(store, tables, name, first))
    more = run_report(name, tables, second)
    with monkeypatch.context() as patched:
        stops_before_record(patched)
        with pytest.raises(RuntimeError):
            store.append(name, more, second.start, second.end)
    assert rows_of(refresh.refresh_report(store, tables, name, first)) == before
    for _ in range(2):  # the repeated load is known by its name
        store.append(name, more, second.start, second.end, batch="second half")
        assert rows_of(store.read(name)) == rows_of(run_report(name, tables, P))


def test_stopped_renewal_of_days_changes_nothing(spark, store, monkeypatch):
    day = F.to_date(F.concat(F.lit("2026-04-0"), F.col("id") + 1)).alias("date")
    store.replace("numbers", spark.range(4).select("id", day), day="date")
    before = rows_of(store.read("numbers"))
    newer = spark.range(1, 3).select((F.col("id") + 10).alias("id"), day)
    with monkeypatch.context() as patched:
        stops_before_record(patched)
        with pytest.raises(RuntimeError):
            store.replace_days("numbers", newer, "date", "b")
    assert rows_of(store.read("numbers")) == before
    reader = store.read("numbers")
    store.replace_days("numbers", newer, "date", "b")
    assert rows_of(reader) == before  # a reader keeps the rows it began with
    assert sorted(r["id"] for r in store.read("numbers").collect()) == [0, 3, 11, 12]
    store.append("numbers", spark.range(8, 9).select("id", day))
    assert sorted(r["id"] for r in store.read("numbers").collect()) == [0, 3, 8, 11, 12]


def test_expired_versions_leave_the_disk(spark):
    now = [dt.datetime(2026, 7, 1)]
    store = DatasetStore(spark, tempfile.mkdtemp(prefix="store-"), clock=lambda: now[0])
    day = F.when(F.col("id") < 5, F.lit("2026-04-01")).otherwise(F.lit("2026-04-02")).cast("date").alias("date")
    store.replace("log", spark.range(10).select("id", day), day="date")
    first = store.read("log").inputFiles()
    now[0] = dt.datetime(2026, 7, 2)
    store.replace_days("log", spark.range(3).select("id", day), "date", "b")
    now[0] = dt.datetime(2026, 7, 9)
    assert not any(r["due"] for r in store.expire(dt.timedelta(days=7, seconds=1)).collect())
    # Versions of other runs are named, but left alone.
    other = DatasetStore(spark, store.root, clock=lambda: now[0])
    assert [(r["number"], r["due"], r["deleted"]) for r in sorted(other.expire(dt.timedelta(days=7)).collect(), key=lambda r: r["number"])] == [(1, True, False), (2, False, False)]
    done = {r["number"]: r["deleted"] for r in store.expire(dt.timedelta(days=7)).collect()}
    assert done == {1: True, 2: False}
    left = [os.path.exists(file.removeprefix("file://")) for file in first]
    assert left == ["date=2026-04-02" in file for file in first]  # the second version still needs this day
    assert sorted(r["id"] for r in store.read("log").collect()) == [0, 1, 2, 5, 6, 7, 8, 9]
    assert not any(r["deleted"] for r in store.expire(dt.timedelta(days=7)).collect())


@pytest.fixture(scope="module")
def stored_by_date(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="logs-"), "by_date")
    storage.store_logs_by_date(tables.table("log_conversions"), path)
    return tables.with_table("log_conversions", spark.read.parquet(path))


@pytest.mark.parametrize(
    "name", ["lifetime_value", "retention_24h", "cohort_revenue", "install_ltv_curve", "reengagement_value_curve"]
)
def test_reports_on_date_partitioned_log_match(stored_by_date, tables, name):
    expected = rows_of(run_report(name, tables, P))
    assert rows_of(run_report(name, stored_by_date, P)) == expected

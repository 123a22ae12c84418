"""Erasing users from the stored logs, and forecasting what installs will earn."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlens import TableSet
from cohortlens.plans.erasure import ERASE_TEST_USERS_SQL, ERASED_BY, erase_users
from cohortlens.plans.prediction import predict_install_revenue
from cohortlens.sources.datasets import DatasetStore
from tests.builders import conversion, make_tables, ts
from tests.oracle import assert_same_rows

MARCH = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
MAY = dt.date(2026, 5, 1), dt.date(2026, 6, 1)


@pytest.fixture()
def store(spark):
    return DatasetStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_erasure_removes_users_and_what_refers_to_them(spark, store, sf0001):
    tables = TableSet(spark, sf0001)
    requests = tables.table("log_conversions").filter("test_profile_id > 0").select("install_id_unique1")
    done = erase_users(store, tables, requests, "first")
    assert_same_rows(done, ERASE_TEST_USERS_SQL, sf0001)
    left = store.read("log_conversions")
    assert left.filter("test_profile_id > 0 AND install_id_unique1 IS NOT NULL").isEmpty()
    assert left.schema == tables.table("log_conversions").schema
    for request in ("first", "second"):  # neither the same run nor a new one finds more
        assert [r["rows_removed"] for r in erase_users(store, tables, requests, request).collect()] == [0] * 4


def test_no_file_holds_an_erased_user_after_the_grace_period(spark, sf0001):
    now = [dt.datetime(2026, 7, 1)]
    store = DatasetStore(spark, tempfile.mkdtemp(prefix="store-"), clock=lambda: now[0])
    tables = TableSet(spark, sf0001)
    log = tables.table("log_conversions")
    store.replace("log_conversions", log)
    requests = log.select("install_id_unique1").na.drop().distinct().orderBy("install_id_unique1").limit(20)
    erased = [r[0] for r in requests.collect()]
    erase_users(store, tables, requests, "first")
    now[0] += dt.timedelta(days=30)
    store.expire(dt.timedelta(days=30))
    files = glob.glob(f"{store.root}/datasets/**/*.parquet", recursive=True)
    assert files and erased
    for file in files:
        held = pq.read_table(file)
        for column in {"install_id_unique1", "id"} & set(held.column_names):
            if "log_attrib" not in file and "attribution_touches" not in file:
                assert not set(held[column].to_pylist()) & set(erased), file
    assert store.read("log_conversions").count() > 0


def test_interrupted_erasure_goes_on(spark, store, sf0001, monkeypatch):
    tables = TableSet(spark, sf0001)
    requests = tables.table("log_conversions").filter("test_profile_id > 0").select("install_id_unique1")
    write = store.replace

    def stops(name, *args, **kwargs):
        if name == "attribution_touches":
            raise RuntimeError("made-up failure for the test")
        return write(name, *args, **kwargs)

    monkeypatch.setattr(store, "replace", stops)
    with pytest.raises(RuntimeError):
        erase_users(store, tables, requests, "first")
    monkeypatch.setattr(store, "replace", write)
    erase_users(store, tables, requests, "first")
    whole = erase_users(DatasetStore(spark, tempfile.mkdtemp(prefix="store-")), tables, requests, "whole")
    expected = {r["table_name"]: r["rows_after"] for r in whole.collect()}
    assert {name: store.read(name).count() for name in ERASED_BY} == expected


def test_predicted_top_fifth_earns_most(spark, sf0001):
    tables = TableSet(spark, os.path.join(os.path.dirname(sf0001), "sf0.1"))
    found = predict_install_revenue(tables, MARCH, MAY).toPandas()
    assert found["predicted_revenue"].notna().all() and found["install_id_unique1"].is_unique
    later = tables.table("log_conversions").dropDuplicates(["log_id"]).filter(
        "log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0 AND log_type IN ('install', 'open', 'event')"
    )
    starts = later.filter("log_type = 'install'").groupBy("install_id_unique1").agg(F.min("log_created").alias("t"))
    earned = later.join(starts, "install_id_unique1").filter(
        "log_created >= t + INTERVAL 7 DAYS AND log_created < t + INTERVAL 30 DAYS"
    )
    earned = earned.groupBy("install_id_unique1").agg(F.sum("revenues_usd").cast("double").alias("earned")).toPandas()
    both = found.merge(earned, "left").fillna({"earned": 0.0}).sort_values("predicted_revenue", ascending=False)
    assert both["earned"].head(len(both) // 5).sum() >= 0.4 * both["earned"].sum()


def test_prediction_without_history_and_later_rows(spark):
    rows = [
        conversion(log_id=1, log_created=ts("2026-05-31 23:00:00"), revenues_usd=1),
        conversion(log_id=1, log_created=ts("2026-05-31 23:00:00"), revenues_usd=1),
        conversion(log_id=2, log_created=ts("2026-06-07 22:59:59"), log_type="event", revenues_usd=None),
        conversion(log_id=3, log_created=ts("2026-06-07 22:00:00"), log_type="event", revenues_usd=-3),
        conversion(log_id=4, log_created=ts("2026-06-07 23:00:00"), log_type="event", revenues_usd=50),
        conversion(log_id=5, log_created=ts("2026-06-01 00:00:00"), install_id_unique1=2000),
        conversion(log_id=6, log_created=ts("2026-05-05 00:00:00"), install_id_unique1=None),
    ]
    found = predict_install_revenue(make_tables(spark, log_conversions=rows), MARCH, MAY)
    assert [tuple(r) for r in found.collect()] == [(1000, dt.date(2026, 5, 31), -2.0, 0.0)]

"""Typed, versioned report datasets and the registry of what each holds.

Layout under a storage root (any path Spark can write, e.g. shared storage)::

    {root}/datasets/{tenant}/{name}/v={version}/part-*.parquet   one folder per write
    {root}/registry/part-*.parquet                               append-only records

Every tenant has datasets and windows of its own; results that cover all
tenants are kept apart from both. Files never change once written. Every write
goes to a fresh folder, and only after it has committed is a registry record
appended, which lists the folders that now make up the dataset: an append adds
one to those of before, and new days take the place of old ones. Readers
resolve a name through its latest record, so they see the dataset as it was
before a write or after it, never in between, and a failed or stopped write
leaves the previous rows and window in force. :meth:`DatasetStore.expire`
removes what no reader needs any more.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import threading
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cohortlens.sources.casts import cast_to_schema

REGISTRY_SCHEMA = StructType(
    [
        StructField("report_name", StringType(), False),
        StructField("range_start", DateType(), True),
        StructField("range_end", DateType(), True),
        StructField("refreshed_at", TimestampNTZType(), True),
        StructField("outcome", StringType(), True),
        StructField("version", StringType(), True),
        StructField("rows_written", LongType(), True),
        StructField("batch", StringType(), True),
        StructField("advertiser_id", LongType(), True),
        # Folders of the dataset below {root}/datasets, and its schema as JSON.
        StructField("parts", ArrayType(StringType()), True),
        StructField("schema", StringType(), True),
    ]
)

#: Outcome of records that say that a version's files are gone.
EXPIRED = "expired"
#: Folder keys of the layout; they are no columns of a dataset.
_FOLDER_KEYS = ("v", "tenant")


def storage_root(spark: SparkSession, name: str = "cohortlens") -> str:
    """A fresh folder for one job run's datasets.

    It lies under the cluster's shared ``spark.checkpoint.dir`` when set, else
    under the SQL warehouse folder; a new run id keeps runs apart.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        if base.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = base.rstrip("/")
    return f"{base}/{name}-{dt.datetime.now(dt.UTC).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder of any storage that Spark writes to; callers pass only folders that they wrote."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_version() -> str:
    return f"{dt.datetime.now(dt.UTC).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def registry_path(root: str) -> str:
    return f"{root}/registry"


def write_extract(df: DataFrame, path: str, schema: StructType | None = None, day: str | None = None) -> None:
    """Store a result as a typed Parquet table under its declared schema, in one folder per ``day`` if given."""
    out = cast_to_schema(df, schema) if schema is not None else df
    if day:
        out.hint("rebalance", day).write.partitionBy(day).mode("errorifexists").parquet(path)
    else:
        out.write.mode("errorifexists").parquet(path)


def joined_window(
    a: tuple[dt.date | None, dt.date | None], b: tuple[dt.date | None, dt.date | None]
) -> tuple[dt.date | None, dt.date | None]:
    """The window that two adjoining or overlapping ones cover, else ``(None, None)``."""
    if None in (*a, *b):
        return None, None
    first, second = sorted([a, b])
    if second[0] > first[1] + dt.timedelta(days=1):
        return None, None
    return first[0], max(first[1], second[1])


class DatasetStore:
    """Versioned datasets of one tenant (``None``: of all together) plus the registry under a storage root.

    A dataset has one writer at a time; threads that share a store may write different ones at once.
    ``clock`` gives the time that records carry.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        advertiser_id: int | None = None,
        clock: Callable[[], dt.datetime] = utc_now,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.advertiser_id = advertiser_id
        self.clock = clock
        # Folders below {root}/datasets that this store wrote itself; it deletes no others.
        self._written: set[str] = set()
        # Spark's appends to one folder must not overlap.
        self._recording = threading.Lock()

    def for_tenant(self, advertiser_id: int | None) -> DatasetStore:
        """The datasets of another tenant under the same root."""
        other = DatasetStore(self.spark, self.root, advertiser_id, self.clock)
        other._written, other._recording = self._written, self._recording
        return other

    # registry -----------------------------------------------------------------
    def registry(self) -> DataFrame:
        try:
            return self.spark.read.schema(REGISTRY_SCHEMA).parquet(registry_path(self.root))
        except Exception as exc:  # no record has been written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], REGISTRY_SCHEMA)
            raise

    def latest(self, all_tenants: bool = False) -> DataFrame:
        """The latest record per report name of the tenant, or of each; imported windows yield to stored datasets."""
        w = Window.partitionBy("advertiser_id", "report_name").orderBy(
            F.col("version").isNull(), F.col("refreshed_at").desc_nulls_last(), F.col("version").desc()
        )
        records = self.registry().filter(~F.col("outcome").eqNullSafe(EXPIRED))
        if not all_tenants:
            records = records.filter(F.col("advertiser_id").eqNullSafe(F.lit(self.advertiser_id).cast("bigint")))
        return records.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")

    def _record(self, rows: list[dict]) -> None:
        """Append records, all of them or none."""
        filled = [tuple(({"refreshed_at": self.clock()} | row).get(c) for c in REGISTRY_SCHEMA.names) for row in rows]
        records = self.spark.createDataFrame(filled, REGISTRY_SCHEMA).coalesce(1)
        with self._recording:
            records.write.mode("append").parquet(registry_path(self.root))

    def seed(self, ranges: DataFrame) -> None:
        """Import stored windows (``report_name, range_start, range_end, refreshed_at, outcome``)."""
        given = {"report_name", "range_start", "range_end", "refreshed_at", "outcome"}
        own = {"advertiser_id": F.lit(self.advertiser_id)}
        rows = ranges.select(
            *[
                (F.col(f.name) if f.name in given else own.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                for f in REGISTRY_SCHEMA
            ]
        )
        rows.write.mode("append").parquet(registry_path(self.root))

    # datasets -----------------------------------------------------------------
    def _current(self, name: str) -> Row | None:
        return self.latest().filter((F.col("report_name") == name) & F.col("version").isNotNull()).first()

    def _stored(self, name: str) -> Row:
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"no stored dataset named {name}")
        return current

    def current_version(self, name: str) -> str | None:
        current = self._current(name)
        return current["version"] if current else None

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        current = self._stored(name)
        return self._load(current["parts"], StructType.fromJson(json.loads(current["schema"])))

    def _load(self, parts: list[str], schema: StructType) -> DataFrame:
        """The rows of folders below {root}/datasets."""
        by_base: dict[str, list[str]] = {}
        for part in parts:
            by_base.setdefault(part[: part.index("/v=")], []).append(f"{self.root}/datasets/{part}")
        frames = [
            self.spark.read.schema(schema).option("basePath", f"{self.root}/datasets/{base}").parquet(*paths).drop(*_FOLDER_KEYS)
            for base, paths in by_base.items()
        ]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)

    def batch(self, name: str) -> str | None:
        """The load that the latest write of ``name`` took in, if it named one."""
        row = self.latest().filter(F.col("report_name") == name).select("batch").first()
        return row["batch"] if row else None

    def _write(
        self, folder: str, df: DataFrame, schema: StructType | None = None, day: str | None = None
    ) -> tuple[list[str], StructType, str]:
        """Write ``df`` to a new version below ``folder``; its parts (one per ``day``), schema and version."""
        version = new_version()
        part = f"{folder}/v={version}"
        self._written.add(part)
        write_extract(df, f"{self.root}/datasets/{part}", schema, day)
        fields = list(schema or df.schema)
        # Spark reads the column that names folders last.
        stored = StructType(sorted(fields, key=lambda f: f.name == day))
        if not day:
            return [part], stored, version
        files = self.spark.read.schema(stored).parquet(f"{self.root}/datasets/{part}").inputFiles()
        days = {found[1] for file in files if (found := re.search(rf"/v={version}/({re.escape(day)}=[^/]+)/", file))}
        return [f"{part}/{d}" for d in sorted(days)], stored, version

    def _folder(self, name: str) -> str:
        tenant = "all-tenants" if self.advertiser_id is None else f"tenant-{self.advertiser_id}"
        return f"{tenant}/{name}"

    def _commit(self, name: str, parts: list[str], schema: StructType, version: str, **record) -> int:
        """Make ``parts`` the dataset ``name``; its rows, counted from the files."""
        rows = self._load(parts, schema).count()
        own = {"report_name": name, "advertiser_id": self.advertiser_id, "outcome": "ok", "version": version}
        self._record([own | {"parts": parts, "schema": schema.json(), "rows_written": rows} | record])
        return rows

    def replace(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        start: dt.date | None = None,
        end: dt.date | None = None,
        batch: str | None = None,
        day: str | None = None,
    ) -> int:
        """Write ``df`` as a new version of ``name`` and make it current.

        The window and outcome 'ok' are recorded only after the write committed.
        With ``day``, a date column, :meth:`replace_days` can renew single days.
        Returns the rows written, counted from the stored files.
        """
        written = self._write(self._folder(name), df, schema, day)
        return self._commit(name, *written, range_start=start, range_end=end, batch=batch)

    def replace_days(self, name: str, df: DataFrame, day: str, batch: str) -> None:
        """Put the days that ``df`` holds in the place of those of ``name``, which is stored by ``day``.

        Other days keep their files. Readers see all new days or none.
        """
        current = self._stored(name)
        if not all(f"/{day}=" in part for part in current["parts"]):
            raise ValueError(f"{name} isn't stored by {day}")
        schema = StructType.fromJson(json.loads(current["schema"]))
        parts, schema, version = self._write(self._folder(name), df.select(*schema.names), schema, day)
        renewed = {part.rpartition("/")[2] for part in parts}
        kept = [part for part in current["parts"] if part.rpartition("/")[2] not in renewed]
        self._commit(name, kept + parts, schema, version, batch=batch)

    def append(
        self,
        name: str,
        df: DataFrame,
        start: dt.date | None = None,
        end: dt.date | None = None,
        batch: str | None = None,
    ) -> int:
        """Add the rows of ``df`` to ``name`` under its stored schema; the rows that it then has.

        A frame that doesn't fit the schema fails before anything is written. A
        stopped append leaves the dataset as it was, so it can simply run again;
        one whose ``batch`` the dataset has already taken in adds nothing.
        Records the window that the dataset then covers: both together if they
        adjoin or overlap, else none, so that the result is never reused for it.
        """
        current = self._stored(name)
        if batch is not None and self._has_taken(name, batch):
            return current["rows_written"]
        start, end = joined_window((current["range_start"], current["range_end"]), (start, end))
        schema = StructType.fromJson(json.loads(current["schema"]))
        by_day = re.search(r"/v=[^/]+/([^/=]+)=", (current["parts"] or [""])[0])
        parts, _, version = self._write(self._folder(name), df.to(schema), schema, by_day and by_day[1])
        return self._commit(
            name, current["parts"] + parts, schema, version, range_start=start, range_end=end, batch=batch
        )

    def _has_taken(self, name: str, batch: str) -> bool:
        own = F.col("advertiser_id").eqNullSafe(F.lit(self.advertiser_id).cast("bigint"))
        return not self.registry().filter(own & (F.col("report_name") == name) & (F.col("batch") == batch)).isEmpty()

    def replace_by_tenant(
        self, name: str, df: DataFrame, schema: StructType, tenants: list[int], start: dt.date, end: dt.date
    ) -> None:
        """Replace the dataset ``name`` of each of ``tenants`` by its rows of ``df``, in a single write.

        ``df`` says in ``advertiser_id`` whose rows are whose. Every tenant gets a
        dataset and a window of its own, also without rows; others keep theirs.
        """
        own = df.filter(F.col("advertiser_id").isin(tenants))
        own = own.select(*schema.names, F.col("advertiser_id").alias("tenant"))
        written = StructType([*schema, StructField("tenant", LongType())])
        parts, _, version = self._write(f"by-tenant/{name}", own, written, "tenant")
        folders = {int(part.rpartition("=")[2]): part for part in parts}
        # One row per tenant.
        stored = self.spark.read.schema(written).parquet(f"{self.root}/datasets/by-tenant/{name}/v={version}")
        rows = dict(stored.groupBy("tenant").count().collect())
        same = {"report_name": name, "range_start": start, "range_end": end, "outcome": "ok", "version": version}
        self._record(
            [
                same
                | {
                    "advertiser_id": tenant,
                    "rows_written": rows.get(tenant, 0),
                    "parts": [folders[tenant]] if tenant in folders else [],
                    "schema": schema.json(),
                }
                for tenant in tenants
            ]
        )

    # retention ----------------------------------------------------------------
    def expire(self, grace: dt.timedelta) -> DataFrame:
        """Delete versions that were superseded at least ``grace`` ago.

        The newest version of a dataset always stays, and so do files that a
        version within its grace period still needs. This store deletes only
        folders that it wrote itself; versions of earlier runs are listed as
        ``due``, for the owner of the storage to remove. An interrupted run is
        finished by the next.

        Returns a row per version of every tenant's datasets: ``advertiser_id``,
        ``report_name``, ``number`` (from 1, oldest first), ``version``,
        ``rows_written``, ``due`` and ``deleted`` (by this run).
        """
        lineage = Window.partitionBy("advertiser_id", "report_name").orderBy("refreshed_at", "version")
        records = self.registry().filter(F.col("version").isNotNull())
        gone = records.filter(F.col("outcome") == EXPIRED).select("advertiser_id", "report_name", "version")
        versions = records.filter(F.col("outcome") != EXPIRED).select(
            "*", F.row_number().over(lineage).alias("number"), F.lead("refreshed_at").over(lineage).alias("superseded_at")
        )
        same = [versions[c].eqNullSafe(gone[c]) for c in gone.columns]
        versions = versions.join(gone, reduce(lambda a, b: a & b, same), "left_anti")
        due = F.coalesce(F.col("superseded_at") <= F.lit(self.clock() - grace).cast("timestamp_ntz"), F.lit(False))
        # Records only, without any rows of the datasets.
        found = versions.withColumn("due", due).collect()
        needed = {part for v in found if not v["due"] for part in v["parts"]}
        results, records_of_deleted = [], []
        for v in found:
            mine = all(re.match(r".*?/v=[^/]+", part)[0] in self._written for part in v["parts"])
            deleted = v["due"] and mine
            if deleted:
                for part in set(v["parts"]) - needed:
                    self._delete(part)
                keys = ("report_name", "advertiser_id", "version", "rows_written", "schema")
                records_of_deleted.append({k: v[k] for k in keys} | {"outcome": EXPIRED, "parts": []})
            results.append((v["advertiser_id"], v["report_name"], v["number"], v["version"], v["rows_written"], v["due"], deleted))
        if records_of_deleted:
            self._record(records_of_deleted)
        return self.spark.createDataFrame(
            results,
            "advertiser_id bigint, report_name string, number int, version string, rows_written bigint, "
            "due boolean, deleted boolean",
        )

    def _delete(self, part: str) -> None:
        delete_folder(self.spark, f"{self.root}/datasets/{part}")

    # intermediate results -------------------------------------------------------
    def keep_slice(self, df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
        """``df`` as written to the store for a while, and a function that deletes it."""
        parts, schema, _ = self._write("slices/log", df)
        return self._load(parts, schema), lambda: self._delete(parts[0])

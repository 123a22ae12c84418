"""Access to the input tables: three fact logs and seven lookups.

Facts are large and read lazily, so column pruning and the reports' time and
tenant filters reach the Parquet scan. Lookups are small but their size is
checked before any broadcast: :meth:`TableSet.lookup_is_small` runs a bounded
count (``limit(n + 1).count()``) once per table and caches the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.schemas import INPUT_SCHEMAS

FACT_TABLES = ("log_conversions", "log_attributables", "log_attributions")
LOOKUP_TABLES = (
    "sites",
    "publishers",
    "campaigns",
    "site_events",
    "countries",
    "regions",
    "postal_codes",
)

# Lookups with more rows than this are joined with a shuffle instead of a broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Size checks of lookup paths already made in this process: (path, limit) -> small.
_CHECKED_LOOKUPS: dict[tuple[str, int], bool] = {}


class TableSet:
    """The input tables of one data root.

    ``location`` maps a table name to its path; by default ``{root}/{name}.parquet``.
    A table stored by :func:`cohortlens.plans.storage.store_logs_by_date` (a folder
    partitioned by ``log_date``) can be plugged in with ``overrides``. Tables
    with a declared schema (``schemas``) are read with it, so Spark does not
    infer one from Parquet footers; columns match by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        location: str = "{root}/{name}.parquet",
        overrides: dict[str, DataFrame] | None = None,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        schemas: dict[str, StructType] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.location = location
        self.overrides = dict(overrides or {})
        self.broadcast_rows = broadcast_rows
        self._small: dict[str, bool] = {}
        self._frames: dict[str, DataFrame] = {}
        self.schemas = INPUT_SCHEMAS if schemas is None else schemas

    def path(self, name: str) -> str:
        return self.location.format(root=self.root, name=name)

    def table(self, name: str) -> DataFrame:
        """Scan a fact or lookup table."""
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._frames:
            reader = self.spark.read
            if name in self.schemas:
                reader = reader.schema(self.schemas[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def scan(self, name: str, columns: list[str]) -> DataFrame:
        return self.table(name).select(*columns)

    def with_table(self, name: str, df: DataFrame) -> TableSet:
        """A copy of this set with ``name`` replaced by ``df``."""
        out = TableSet(
            self.spark, self.root, self.location, {**self.overrides, name: df}, self.broadcast_rows, self.schemas
        )
        out._small = {k: v for k, v in self._small.items() if k != name}
        out._frames = {k: v for k, v in self._frames.items() if k != name}
        return out

    def lookup_is_small(self, name: str) -> bool:
        """True when the lookup has at most ``broadcast_rows`` rows (a bounded count).

        A stored lookup is checked once per process; an override once per set.
        """
        if name not in self._small:
            key = (self.path(name), self.broadcast_rows)
            if name not in self.overrides and key in _CHECKED_LOOKUPS:
                self._small[name] = _CHECKED_LOOKUPS[key]
            else:
                n = self.table(name).limit(self.broadcast_rows + 1).count()
                self._small[name] = n <= self.broadcast_rows
                if name not in self.overrides:
                    _CHECKED_LOOKUPS[key] = self._small[name]
        return self._small[name]

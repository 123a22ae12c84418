"""Landing the conversion log: partitioned by log date, and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.expressions import day_of
from cohortlens.sources.tables import DEFAULT_BROADCAST_ROWS


def files_per_day(spark: SparkSession) -> int:
    """How many tasks share one day's rows: 1 on small setups, growing with the
    configured shuffle parallelism so a day of a large log is never one task."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(setting) // 16) if str(setting).isdigit() else 1


def cluster_by_day(df: DataFrame, date_col: str, id_col: str, buckets: int) -> DataFrame:
    """Shuffle rows so each task holds few days, and each day spreads over up to
    ``buckets`` tasks (by a hash of the row id)."""
    return df.repartition(F.col(date_col), F.pmod(F.xxhash64(id_col), F.lit(buckets)))


def store_logs_by_date(df: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write the log partitioned by ``log_date`` (the date of ``log_created``).

    Every delivered row is kept. Dynamic partition overwrite replaces only the
    dates present in ``df`` and leaves other dates as they were, so a late load
    rewrites just the days it touches. Rows are clustered by day (and spread
    over ``buckets`` tasks per day) so each task writes few files. Report scans
    of the stored table prune partitions through the ``log_date`` bounds the
    filters add.
    """
    out = df.withColumn("log_date", day_of("log_created"))
    n = buckets or files_per_day(df.sparkSession)
    (
        cluster_by_day(out, "log_date", "log_id", n)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .parquet(path)
    )


def read_logs_by_date(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def dedup_conversion_logs(df: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per ``log_id``: repeated deliveries of a log row are identical, so
    any copy stands for all. Rows without a log_id are kept as they are.

    Few rows come twice. Their ids are found first, so that only their rows are
    grouped and all others stay where they lie. With more than ``broadcast_rows``
    such ids, all rows are grouped.
    """
    repeated = df.filter(F.col("log_id").isNotNull()).groupBy("log_id").count().filter("count > 1").select("log_id")
    if repeated.limit(broadcast_rows + 1).count() > broadcast_rows:
        with_id = df.filter(F.col("log_id").isNotNull()).dropDuplicates(["log_id"])
        return with_id.unionByName(df.filter(F.col("log_id").isNull()))
    repeated = F.broadcast(repeated)
    once = df.join(repeated, "log_id", "left_anti")
    copies = df.join(repeated, "log_id", "left_semi").dropDuplicates(["log_id"])
    return once.unionByName(copies).select(*df.columns)


def write_dedup(df: DataFrame, path: str) -> None:
    """Write the deduplicated log; later report scans may read it instead."""
    dedup_conversion_logs(df).write.mode("overwrite").parquet(path)

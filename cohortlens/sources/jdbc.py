"""Copy a log table from a SQL database into date-partitioned Parquet.

The table is read in parallel key ranges: one small query finds the key bounds,
then Spark issues one range query per partition. Spark's JDBC reader adds
``OR key IS NULL`` to the first range and makes the outer ranges open-ended, so
rows at the edges, beyond the bounds found, or with a NULL key are read exactly
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.storage import cluster_by_day, files_per_day


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, computed by the database."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties)
    row = bounds.first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return 0, 0
    return int(lo), int(hi)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``key``."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=max(hi, lo + 1),
        numPartitions=num_partitions,
        properties=props,
    )


def copy_attributions(
    spark: SparkSession,
    url: str,
    table: str,
    path: str,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the attribution log into ``path`` partitioned by ``conversion_date``
    and return the stored rows."""
    rows = read_jdbc(spark, url, table, "attribution_id", num_partitions, properties)
    out = rows.withColumn("conversion_date", F.to_date("conversion_created"))
    (
        cluster_by_day(out, "conversion_date", "attribution_id", files_per_day(spark))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("conversion_date")
        .parquet(path)
    )
    return spark.read.parquet(path)

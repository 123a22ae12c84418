"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and decides on all of
them; ``run`` writes its result as Parquet to the shared folder of the cluster
and hands it to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm import exact_dedup, quality, queries, simhash
from cohortlens.llm.storage import free_name, new_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quality resampling leaves out."""
    return quality.resample(docs, queries.table(spark, tables_dir, "labels")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, also where rows repeat or texts share a ``doc_id``."""
    path = new_folder(spark, "text-index")
    exact_dedup.write_index(docs, path)
    digest = free_name("text_sha256", docs.columns)
    kept = exact_dedup.read_index(spark, path).select(F.col("text_sha256").alias(digest), "keep_id")
    hashed = docs.withColumn(digest, F.sha2(exact_dedup.normalized(F.col("text")), 256))
    same = (hashed[digest] == kept[digest]) & hashed["doc_id"].eqNullSafe(kept["keep_id"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    Texts that share a ``doc_id`` are told apart by a hash of both.
    """
    name = free_name("row_key", docs.columns)
    keyed = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    found = simhash.near_duplicates(
        keyed.select(F.col(name).alias("doc_id"), "text"), queries.SHINGLE_WORDS, queries.NEAR_BITS
    ).select(F.col("doc_id").alias(name), "component_id")
    first = F.min(F.struct("doc_id", name))[name].alias(name)
    kept = keyed.select("doc_id", name).join(found, name).groupBy("component_id").agg(first)
    return keyed.join(kept, name, "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return queries.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the pieces of the packed sequences."""
    docs = queries.table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_folder(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

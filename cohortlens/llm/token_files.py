"""Token ids in Parquet files that allow selective reads.

Files follow ``doc_id``, and so do the rows within each. The ids are a
dictionary-encoded list column; ids and positions of documents are
delta-encoded. Small row groups and pages, with Parquet's page indexes, let a
reader of a few documents or of the metadata alone skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from cohortlens.llm import bpe
from cohortlens.llm.chunks import Lists, by_size

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1_000


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of all ``docs`` to new files at ``path``, in ascending ``doc_id`` order.

    Every document is its ids from ``tokenizer_file`` (a ``tokenizers`` JSON
    file) and ``end_id``; a null text counts as empty. A row has ``doc_id``,
    ``part`` (its file's place), ``part_start`` (ids before it in the file),
    ``n_tokens`` and ``ids``.
    """
    numbers = ["part", "part_start", "n_tokens"]
    schema = StructType(
        [
            docs.schema["doc_id"],
            *(StructField(n, LongType()) for n in numbers),
            StructField("ids", ArrayType(IntegerType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part_id, written = bpe.load(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in by_size(batch, "text"):
                ids = tokenizer.encode_documents(part.column("text"), end_id)
                columns = [
                    part.column("doc_id"),
                    pa.array(np.full(len(part), part_id, np.int64)),
                    pa.array(ids.offsets[:-1] + written),
                    pa.array(np.diff(ids.offsets)),
                    ids.to_arrow(),
                ]
                written += len(ids.values)
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = ordered.mapInArrow(run, schema).write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
    )
    for column in ("doc_id", "part_start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, of which Spark keeps a list on the driver in any case.
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, of the ids as little-endian 32-bit integers, for ``ids``."""
    kept = [f for f in tokens.schema if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Lists.from_arrow(batch.column("ids"))
            values, edges = ids.values.astype("<u4"), ids.offsets.tolist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], [*(f.name for f in kept), "ids_crc32"])

    return tokens.mapInArrow(run, StructType([*kept, StructField("ids_crc32", LongType())]))

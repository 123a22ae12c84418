"""Exactly-once incremental aggregation with Structured Streaming.

A streaming query reads new log files as they land (``readStream``, file source
with bounded files per trigger). For each micro-batch, ``foreachBatch`` computes
mergeable partial aggregates of just that batch (sums, counts, per-user flags)
and writes each to ``{state_root}/{name}/batch_id={id}``, overwriting that one
folder. Spark's checkpoint records which files form each batch, so a batch that
is replayed after a failure or restart reads the same files and rewrites the
same folder: nothing is counted twice or missed. The stored partials are the
durable state; results merge them with the same aggregation the batch reports
use, so late rows simply land in their own day's partials.

Partials of many batches are compacted (:func:`compact`) into segments, and
segments of like size into larger ones. So reads of a long-running stream stay
fast, while most of its state is left alone by each compaction.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens.sources.datasets import delete_folder

#: Segments of one size that make up one of the next.
FAN_IN = 4

PartialFn = Callable[[DataFrame], dict[str, DataFrame]]


def read_log_stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet folder as a stream, taking files in the order they arrive."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def partial_path(state_root: str, name: str) -> str:
    return f"{state_root.rstrip('/')}/{name}"


Merge = Callable[[DataFrame], DataFrame]


def write_partials(
    state_root: str,
    partial_fn: PartialFn,
    merges: dict[str, Merge] | None = None,
    compact_every: int = 0,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that stores each partial of a batch under its batch id.

    With ``merges`` and ``compact_every`` > 0, every ``compact_every``-th batch
    also compacts the stored state (a replayed batch repeats the same, idempotent
    compaction), so reads of a long-running stream stay bounded. Folders that this
    sink wrote and a compaction replaced are deleted at the next one, when
    readers that began before have ended.
    """
    written: dict[str, set[str]] = {}
    replaced: dict[str, set[str]] = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        parts = partial_fn(batch)
        if len(parts) > 1:
            batch.persist()  # the new files are then read once for all partials
        for name, part in parts.items():
            folder = f"{partial_path(state_root, name)}/batch_id={batch_id}"
            part.write.mode("overwrite").parquet(folder)
            written.setdefault(name, set()).add(folder)
        batch.unpersist()
        if merges and compact_every > 0 and (batch_id + 1) % compact_every == 0:
            for name in parts:
                upto = compact(batch.sparkSession, state_root, name, merges[name])
                written[name].add(_segment_path(state_root, name, upto))
                in_use = {_segment_path(state_root, name, s.upto) for s in _segments(batch.sparkSession, state_root, name)}
                for folder in replaced.get(name, ()):
                    delete_folder(batch.sparkSession, folder)
                replaced[name] = written[name] - in_use
                written[name] &= in_use

    return sink


def start_partials_query(
    stream: DataFrame,
    partial_fn: PartialFn,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
    merges: dict[str, Merge] | None = None,
    compact_every: int = 0,
) -> StreamingQuery:
    """Run ``partial_fn`` on every micro-batch of ``stream`` and store the partials.

    With ``available_now`` the query processes everything present and stops (a
    scheduled incremental run); otherwise it keeps running every 10 seconds.
    """
    sink = write_partials(state_root, partial_fn, merges, compact_every)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def compacted_path(state_root: str, name: str) -> str:
    return f"{state_root.rstrip('/')}/{name}_compacted"


def compactions_path(state_root: str, name: str) -> str:
    return f"{state_root.rstrip('/')}/{name}_compactions"


def _segment_path(state_root: str, name: str, upto: int) -> str:
    return f"{compacted_path(state_root, name)}/upto={upto}"


def _segments(spark: SparkSession, state_root: str, name: str) -> list[Row]:
    """Segments of the latest finished compaction, oldest first: the last batch
    (``upto``) and ``level`` of each. Its record is appended only after its data."""
    try:
        done = spark.read.parquet(compactions_path(state_root, name))
    except Exception as exc:  # nothing compacted yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return done.orderBy(F.desc(F.element_at("segments", -1)["upto"])).first()["segments"]


def _with_segments(spark: SparkSession, state_root: str, name: str, parts: DataFrame, segments: list[Row]) -> DataFrame:
    # Sums widen their types, so each segment is read with its own.
    stored = [spark.read.parquet(_segment_path(state_root, name, s.upto)) for s in segments]
    return reduce(DataFrame.unionByName, stored, parts.drop("batch_id"))


def read_partials(spark: SparkSession, state_root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The stored state of ``name``: compacted segments (if any) plus the
    partials of every later batch, without batch columns. Callers merge them."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    parts = reader.parquet(partial_path(state_root, name))
    segments = _segments(spark, state_root, name)
    if segments:
        parts = parts.filter(F.col("batch_id") > segments[-1].upto)
    return _with_segments(spark, state_root, name, parts, segments)


def compact(spark: SparkSession, state_root: str, name: str, merge: Merge) -> int | None:
    """Merge the partials stored since the last compaction of ``name`` into a
    segment; later reads start from it. Returns the last batch covered.

    Whenever that makes :data:`FAN_IN` segments of one level, they become one
    of the next level in the same write. So a row is rewritten once per level,
    however long the stream runs, and files of larger segments stay as they are.
    A segment is recorded after its write committed: readers never use a half-written one.
    """
    parts = spark.read.parquet(partial_path(state_root, name))
    upto = parts.agg(F.max("batch_id")).first()[0]
    segments = _segments(spark, state_root, name)
    if upto is None or (segments and upto <= segments[-1].upto):
        return upto
    if segments:
        parts = parts.filter(F.col("batch_id") > segments[-1].upto)
    level, joined = 0, []
    while [s.level for s in segments[1 - FAN_IN :]] == [level] * (FAN_IN - 1):
        segments, joined, level = segments[: 1 - FAN_IN], segments[1 - FAN_IN :] + joined, level + 1
    merge(_with_segments(spark, state_root, name, parts, joined)).write.mode("overwrite").parquet(_segment_path(state_root, name, upto))
    record = [([*map(tuple, segments), (upto, level)],)]
    record = spark.createDataFrame(record, "segments array<struct<upto: bigint, level: int>>")
    record.coalesce(1).write.mode("append").parquet(compactions_path(state_root, name))
    return upto

"""Exact duplicates through an extendible-hash index on shared files.

A first pass over the hashes of all texts builds the directory: while a bucket
has too many different hashes, the directory doubles by one more leading bit
and overfull buckets split. Rows then go to their buckets, where texts of equal hash form a
chain and are told apart by their bytes; the groups of equal texts come from
there. Copies are combined before rows are moved, so a text that fills a
third of the table is one row per task. One task writes each bucket, in hash
order.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.storage import checkpointed

#: A bucket with more different hashes splits.
BUCKET_ENTRIES = 20_000
#: A directory with at most so many slots, some 16 MB, is broadcast.
BROADCAST_SLOTS = 1 << 20
#: So many hashes that several texts share are listed in the plan.
LISTED_KEYS = 1_000

Hash = Callable[[Column], Column]


def normalized(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _slot(bits: int) -> Column:
    """The leading ``bits`` (1 to 64) of a hash."""
    return F.shiftrightunsigned("key", 64 - bits)


def _depth(keys: DataFrame, bucket_entries: int) -> int:
    """How many leading bits keep all buckets small enough."""
    bits = max(1, math.ceil(math.log2(max(1, keys.count()) / bucket_entries)))
    while bits < 64:
        fullest = keys.groupBy(_slot(bits)).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= bucket_entries:
            break
        bits += 1
    return bits


def directory(keys: DataFrame, bits: int, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``slot`` and ``bucket`` for every prefix of ``bits`` bits among different hashes ``key``.

    Slots that fit into one bucket together share it; it has the number of its first slot.
    """
    slots = keys.groupBy(_slot(bits).alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(1), F.lit(bits))).alias("bits"))
    levels = levels.withColumn("first", F.expr(f"shiftleft(shiftrightunsigned(slot, {bits} - bits), {bits} - bits)"))
    sizes = levels.groupBy("bits", "first").agg(F.sum("n").alias("size"))
    fitting = sizes.where((F.col("size") <= bucket_entries) | (F.col("bits") == bits))
    return levels.join(fitting, ["bits", "first"]).groupBy("slot").agg(F.min_by("first", "bits").alias("bucket"))


def write_index(docs: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES, hash_text: Hash = F.xxhash64) -> None:
    """Index the distinct normalised texts of ``docs`` in files under ``path``, by bucket.

    An entry has ``bucket``, ``key`` (the hash), ``text_sha256``, ``keep_id``
    (the largest ``doc_id`` with the text) and ``group_size``; texts that share
    their hash with another also have their ``content``.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("content")).withColumn("key", hash_text(F.col("content")))
    keys = checkpointed(texts.select("key").distinct())
    bits = _depth(keys, bucket_entries)
    slots = checkpointed(directory(keys, bits, bucket_entries))
    if slots.count() <= BROADCAST_SLOTS:
        slots = F.broadcast(slots)
    placed = texts.join(slots, _slot(bits) == F.col("slot")).drop("slot")
    # Within a bucket, rows of equal hash and equal bytes are one entry.
    chains = placed.groupBy("bucket", "key", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    digest = F.sha2("content", 256).alias("text_sha256")
    entries = checkpointed(chains.select("bucket", "key", digest, "keep_id", "group_size"))
    shared = entries.groupBy("key").count().where("count > 1").select("key")
    contents = texts.join(shared, "key", "left_semi").select("key", "content").distinct() if not shared.isEmpty() else None
    if contents is None:
        entries = entries.withColumn("content", F.lit(None).cast("string"))
    else:
        entries = entries.join(contents.select("key", digest, "content"), ["key", "text_sha256"], "left")
    entries.repartition("bucket").sortWithinPartitions("bucket", "key", "text_sha256").write.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    schema = "bucket bigint, key bigint, text_sha256 string, keep_id bigint, group_size bigint, content string"
    return spark.read.schema(schema).parquet(path)


def look_up(docs: DataFrame, index: DataFrame, hash_text: Hash = F.xxhash64) -> DataFrame:
    """Each row of ``docs`` with the group of equal texts that it belongs to.

    ``index`` must hold all of ``docs`` and have been written with the same
    ``hash_text``. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when identical after lower-casing A-Z;
    null counts as empty. The row with the largest ``doc_id`` is kept; if that
    id is repeated, all its rows are.
    """
    content = normalized(F.col("text"))
    chained = index.where("content IS NOT NULL")
    listed = [r["key"] for r in chained.select("key").distinct().limit(LISTED_KEYS + 1).collect()]
    # Where a hash belongs to one text only, bytes have been compared already and needn't be moved.
    several = F.col("key").isin(listed) if len(listed) <= LISTED_KEYS else F.lit(True)
    probes = docs.select("doc_id", hash_text(content).alias("key"), content.alias("own_content"))
    probes = probes.select("doc_id", "key", F.when(several, F.col("own_content")).alias("own_content"))
    same = (probes["key"] == index["key"]) & (index["content"].isNull() | (index["content"] == probes["own_content"]))
    return probes.join(index, same).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )

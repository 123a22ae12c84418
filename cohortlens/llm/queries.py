"""Runnable jobs over the tables ``documents``, ``embeddings``, ``pages`` and ``labels``.

Each takes a session and the folder of the Parquet tables. Tokenizer files come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm import (
    alignment,
    encoding,
    exact_dedup,
    main_text,
    nearest,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    token_files,
)
from cohortlens.llm.storage import new_folder

#: Two regions of three racks with four equal shards each.
SHARDS: sharding.Tree = [[[1.0] * 4] * 3] * 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS = 3
NEAR_BITS = 3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    docs = table(spark, tables_dir, "documents")
    return encoding.round_trip(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece with a checksum of its ids."""
    return packed_pieces(table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, length=SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence."""
    docs = table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of equal texts that it belongs to, through a stored index."""
    docs = table(spark, tables_dir, "documents")
    path = new_folder(spark, "text-index")
    exact_dedup.write_index(docs, path)
    return exact_dedup.look_up(docs, exact_dedup.read_index(spark, path))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files; positions and checksums read back from them."""
    path = new_folder(spark, "token-ids")
    docs = table(spark, tables_dir, "documents")
    token_files.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.with_checksums(token_files.read_tokens(spark, path))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents on 24 shards by id, and on 25 for comparison."""
    placed = sharding.shard(table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), SHINGLE_WORDS, NEAR_BITS)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that quality resampling keeps, with their log weights."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return quality.resample(docs, labels, columns=["doc_id"])


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return alignment.weigh_links(aligned, alignment.PieceTokenizer(files[1]).size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(table(spark, tables_dir, "pages"))

"""Encoding whole documents to token ids and back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cohortlens.llm import bpe
from cohortlens.llm.chunks import Lists, by_size


#: Token ids turned into text at once.
IDS_AT_ONCE = 1 << 20

_IDS = StructField("ids", ArrayType(IntegerType()))
_TEXT = StructField("text", StringType())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    ``tokenizer_file`` is a byte-level ``tokenizers`` JSON file that every
    executor can read. A null text counts as empty and has no ids. Special
    tokens are added nowhere, but their strings inside a text become their ids.
    Repeated rows give repeated results; other columns are left out.
    """
    schema = StructType([docs.schema["doc_id"], _IDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.load(tokenizer_file)
        for batch in batches:
            for part in by_size(batch, "text"):
                ids = tokenizer.encode(part.column("text")).to_arrow()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text``, which the ``ids`` of every row of ``tokens`` spell.

    Special tokens are written out. Null ids count as none and give an empty text.
    """
    schema = StructType([tokens.schema["doc_id"], _TEXT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.load(tokenizer_file)
        for batch in batches:
            for part in by_size(batch, "ids", IDS_AT_ONCE):
                texts = tokenizer.decode(Lists.from_arrow(part.column("ids")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], schema.names)

    return tokens.select("doc_id", "ids").mapInArrow(run, schema)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` decoded from them, in one pass over ``docs``."""
    schema = StructType([docs.schema["doc_id"], _IDS, _TEXT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.load(tokenizer_file)
        for batch in batches:
            for part in by_size(batch, "text"):
                ids = tokenizer.encode(part.column("text"))
                columns = [part.column("doc_id"), ids.to_arrow(), pa.array(tokenizer.decode(ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)

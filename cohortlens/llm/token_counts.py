"""Exact token counts of documents without their token ids.

Symbols of a chunk form a linked list and its mergeable neighbours a heap. The
lowest-rank pair is popped and merged until none is left; the count is the
number of initial symbols less the merges. Chunks end between bytes that no
vocabulary entry holds next to each other, so no merge crosses their edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.chunks import by_size, chunked, text_buffer

#: The character that vocabulary files write for a blank.
BLANK = "▁"
#: Counts of so many distinct chunks are remembered per process.
REMEMBERED = 1 << 18


class PieceCounter:
    """Counts tokens as a ``sentencepiece`` byte-pair model with byte fallback does."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        entries = range(model.get_piece_size())
        if not any(map(model.is_byte, entries)) or model.encode("a  b ") == model.encode("a b"):
            raise ValueError(f"{path} must fall back to bytes and keep white space")
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        #: Merges happen in ascending rank.
        self.rank = {
            model.id_to_piece(i).replace(BLANK, " "): -model.get_score(i)
            for i in entries
            if not any(is_special(i) for is_special in special)
        }
        self.together = np.zeros((256, 256), bool)
        for piece in self.rank:
            data = np.frombuffer(piece.encode(), np.uint8)
            self.together[data[:-1], data[1:]] = True
        self.together[:, 0x80:0xC0] = True  # inside a character
        self.remembered = lru_cache(REMEMBERED)(self.count)

    def count(self, chunk: bytes) -> int:
        """Tokens of a chunk in which a blank stands for itself."""
        symbols: list[str | None] = list(chunk.decode())
        rank = self.rank
        # A character that isn't in the vocabulary falls back to its bytes.
        tokens = sum(1 if s in rank else len(s.encode()) for s in symbols)
        pairs = [a + b for a, b in zip(symbols, symbols[1:])]
        heap = [(rank[p], k, p) for k, p in enumerate(pairs) if p in rank]
        heapify(heap)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            _, k, pair = heappop(heap)
            right = after[k]
            if symbols[k] is None or right == end or symbols[k] + symbols[right] != pair:
                continue  # one of the two has merged with another neighbour
            symbols[k], symbols[right] = pair, None
            tokens -= 1
            after[k] = following = after[right]
            if following < end:
                before[following] = k
                if (wider := pair + symbols[following]) in rank:
                    heappush(heap, (rank[wider], k, wider))
            if (left := before[k]) >= 0 and (wider := symbols[left] + pair) in rank:
                heappush(heap, (rank[wider], left, wider))
        return tokens

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        filled = pc.greater(pc.binary_length(texts), 0)
        # The model sets a blank before every text that isn't empty.
        spaced = pc.binary_join_element_wise(
            pc.if_else(filled, " ", "").cast(pa.large_string()),
            pc.replace_substring(texts, BLANK, " "),
            pa.scalar("", pa.large_string()),
        )
        data, offsets = text_buffer(spaced)
        cuts = np.flatnonzero(~self.together[data[:-1], data[1:]]) + 1 if len(data) else np.zeros(0, np.int64)
        parts = chunked(data, offsets, cuts)
        counts = np.array([self.remembered(c) for c in parts.distinct.to_pylist()], np.int64)
        before = np.concatenate([[0], np.cumsum(counts[parts.codes])])
        return np.diff(before[parts.starts])


@lru_cache(maxsize=4)
def load(path: str) -> PieceCounter:
    """The counter of a model file, read once per process."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model_file: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Counts cover the whole text, as the ``sentencepiece`` model at
    ``model_file`` splits it, without begin or end tokens. A null text counts
    as empty: no bytes, no tokens.
    """
    schema = StructType(
        [
            docs.schema["doc_id"],
            StructField("n_bytes", LongType()),
            StructField("n_tokens", LongType()),
            StructField("over_limit", BooleanType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(model_file)
        for batch in batches:
            for part in by_size(batch, "text"):
                texts = part.column("text")
                tokens = counter.count_all(texts)
                size = pc.binary_length(texts).fill_null(0).cast(pa.int64())
                columns = [part.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)

"""Texts as sequences of repeated chunks.

Running text repeats its words, so work per word is done once per distinct
chunk of a batch and copied to every place where the chunk occurs. Chunks end
where no tokenizer in use here joins symbols: at a single blank or line feed
between two visible characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, in bytes; a longer text is handled alone.
BATCH_BYTES = 10 << 20

_BYTES = np.arange(256)
_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
# Lead bytes whose characters are never white space: it is ASCII or starts with C2, E1, E2 or E3.
_LEAD_OF_TWO = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)
_LEAD_OF_THREE = (_BYTES >= 0xE4) & (_BYTES <= 0xEF)


def by_size(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold about ``limit`` bytes of text, or list items, each."""
    values = batch.column(column)
    sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = used = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, used + limit, "right")))
        yield batch.slice(start, stop - start)
        start, used = stop, int(ends[stop - 1])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_edges(data: np.ndarray) -> np.ndarray:
    """Positions before a blank and around a line feed that stand between visible characters."""
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at >= 3) & (at < len(data) - 1)]
    before = (
        _VISIBLE_ASCII[data[at - 1]]
        | _LEAD_OF_TWO[data[at - 2]]
        | _LEAD_OF_THREE[data[at - 3]]
    )
    after = data[at + 1]
    at = at[before & (_VISIBLE_ASCII[after] | _LEAD_OF_TWO[after] | _LEAD_OF_THREE[after])]
    return np.concatenate([at, at[data[at] == 0x0A] + 1])


@dataclass(frozen=True)
class Chunked:
    """Texts cut into chunks: ``distinct[codes[k]]`` is the k-th chunk of all texts in a row."""

    distinct: pa.Array
    codes: np.ndarray
    #: The first chunk of each text, with the end.
    starts: np.ndarray


def chunked(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> Chunked:
    """Cut the texts at ``offsets`` of ``data`` also at the positions ``cuts``."""
    marks = np.zeros(len(data) + 1, bool)
    marks[cuts] = True
    marks[offsets] = True
    edges = np.flatnonzero(marks)
    if len(edges) < 2:
        return Chunked(pa.array([], pa.large_binary()), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(edges) - 1,
        [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).dictionary_encode()
    return Chunked(
        pieces.dictionary,
        pieces.indices.to_numpy(zero_copy_only=False),
        np.searchsorted(edges, offsets),
    )


@dataclass(frozen=True)
class Lists:
    """Lists of numbers in a row: list k is ``values[offsets[k]:offsets[k + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Lists:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Lists:
        """The numbers of a list column; a null list is empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def take(self, picks: np.ndarray) -> Lists:
        """The lists at ``picks``, one after another."""
        lengths = np.diff(self.offsets)[picks]
        ends = np.cumsum(lengths, dtype=np.int64)
        shift = np.repeat(self.offsets[picks] - (ends - lengths), lengths)
        return Lists.of_lengths(self.values[np.arange(len(shift)) + shift], lengths)

    def joined(self, starts: np.ndarray) -> Lists:
        """Neighbouring lists joined, from each of ``starts`` to the next."""
        return Lists(self.values, self.offsets[starts])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets.astype(np.int32)), pa.array(self.values.astype(np.int32))
        )

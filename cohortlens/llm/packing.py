"""Packing documents into training sequences of a fixed length.

Documents stay in the order in which their partition holds them, so their ids
form one long row. Cuts through it are chosen by dynamic programming: a
sequence costs its padding, and a cut costs nothing between documents, a little
between sentences and more inside a sentence. The cheapest earlier cut within
reach comes from a monotone queue, so the work grows with the number of places
where a cut may fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cohortlens.llm import bpe
from cohortlens.llm.chunks import by_size

#: Costs of a cut, in padding tokens.
SENTENCE_CUT = 16
INNER_CUT = 64
#: Places inside a sentence where a cut may fall are so many tokens apart.
INNER_STEP = 256
#: Cost of each sequence at the end of a partition, in padding tokens, against many tiny ones.
SHORT_SEQUENCE = 64


def choose_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """Ends of consecutive sequences from 0 on that cost least in padding and cuts.

    ``places`` ascend from above 0, no more than ``length`` apart; a cut at
    ``places[k]`` costs ``costs[k]``. The last end is the cheapest within
    ``length`` of the last place; what lies behind it is left over.
    """
    places, costs = [0, *places], [0, *costs]
    # total[k]: least cost up to place k plus that place, so that it depends on k alone.
    total, back = [0] * len(places), [0] * len(places)
    queue, head = [0], 0
    for k, (place, cost) in enumerate(zip(places, costs)):
        if not k:
            continue
        while places[queue[head]] < place - length:
            head += 1
        back[k] = best = queue[head]
        total[k] = cost = total[best] + length + cost
        while len(queue) > head and total[queue[-1]] >= cost:
            queue.pop()
        queue.append(k)
    within_reach = range(int(np.searchsorted(places, places[-1] - length, "right")), len(places))
    k, cuts = min(within_reach, key=lambda k: total[k] - places[k]), []
    while k:
        cuts.append(places[k])
        k = back[k]
    return cuts[::-1]


def choose_last_cuts(costs: list[int], length: int) -> list[int]:
    """Ends of the sequences that use up the last ``len(costs) - 1`` tokens, at most ``length``, at least cost.

    A cut at position k costs ``costs[k]``. Lengths that are powers of two need
    no padding; the last sequence may have any length and is then padded.
    """
    left = len(costs) - 1
    total, back = [0], [0]
    for k in range(1, left + 1):
        cost, best = min((total[k - (1 << b)], k - (1 << b)) for b in range(min(k, length).bit_length()))
        total.append(cost + costs[k] + SHORT_SEQUENCE)
        back.append(best)
    padded = min(range(left), key=lambda k: total[k] - (left - k), default=0)
    if left and total[padded] + length - (left - padded) + costs[left] + SHORT_SEQUENCE < total[left]:
        back[left] = padded
    k, cuts = left, []
    while k:
        cuts.append(k)
        k = back[k]
    return cuts[::-1]


class Packer:
    """Packs the documents of one partition, a batch at a time."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.places = self.costs = np.zeros(0, np.int64)
        #: Documents that aren't used up: their keys, first positions and lengths.
        self.keys: list = []
        self.begins = self.sizes = np.zeros(0, np.int64)

    def add(self, keys: list, ids: np.ndarray, offsets: np.ndarray, sentence_ends: np.ndarray) -> list:
        """Take more documents; give the pieces of all sequences that are complete."""
        held = len(self.ids)
        cost = np.full(len(ids) + 1, INNER_CUT)
        cost[sentence_ends] = SENTENCE_CUT
        cost[offsets[1:]] = 0
        allowed = cost < INNER_CUT
        allowed[INNER_STEP::INNER_STEP] = True
        places = np.flatnonzero(allowed[1:]) + 1
        self.places = np.concatenate([self.places, places + held])
        self.costs = np.concatenate([self.costs, cost[places]])
        self.ids = np.concatenate([self.ids, ids])
        self.keys += keys
        self.begins = np.concatenate([self.begins, offsets[:-1] + held])
        self.sizes = np.concatenate([self.sizes, np.diff(offsets)])
        if len(self.ids) <= self.length:
            return []
        return self._emit(choose_cuts(self.places.tolist(), self.costs.tolist(), self.length))

    def finish(self) -> list:
        """The pieces of the rest, in few sequences that are cut between documents or sentences where possible."""
        costs = np.full(len(self.ids) + 1, INNER_CUT)
        costs[self.places] = self.costs
        return self._emit(choose_last_cuts(costs.tolist(), self.length))

    def _emit(self, cuts: list[int]) -> list:
        """Pieces up to the last cut, which then becomes position 0."""
        if not cuts:
            return []
        ends = np.array(cuts)
        firsts = np.concatenate([[0], ends[:-1]])
        edges = np.unique(np.concatenate([firsts, self.begins[(self.begins > 0) & (self.begins < ends[-1])], ends]))
        a, b = edges[:-1], edges[1:]
        doc = np.searchsorted(self.begins, a, "right") - 1
        inside = np.searchsorted(firsts, a, "right") - 1
        pieces = [
            [self.keys[d] for d in doc.tolist()],
            a - self.begins[doc],
            b - a,
            self.sizes[doc],
            self.sequence + inside,
            a - firsts[inside],
            [self.ids[x:y].astype("<u4").tobytes() for x, y in zip(a.tolist(), b.tolist(), strict=True)],
        ]
        done = int(ends[-1])
        self.sequence += len(cuts)
        self.ids = self.ids[done:]
        later = self.places > done
        self.places, self.costs = self.places[later] - done, self.costs[later]
        used = int(np.searchsorted(self.begins + self.sizes, done, "right"))
        self.keys = self.keys[used:]
        self.begins, self.sizes = self.begins[used:] - done, self.sizes[used:]
        return pieces


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pieces of documents that fill sequences of at most ``length`` tokens.

    Every document is its ids from ``tokenizer_file`` (a ``tokenizers`` JSON
    file) followed by ``end_id``; a null text counts as empty, so it is the end
    id alone. Each id lies in exactly one piece. Returns per piece ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place in the sequence) and ``ids`` (32-bit
    little-endian). Sequences never span partitions. Each partition may
    end in sequences whose lengths are powers of two, for batches of that shape;
    all others are to be padded to ``length``. ``length`` is a power of two.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = StructType(
        [docs.schema["doc_id"], *(StructField(n, LongType()) for n in names), StructField("ids", BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.load(tokenizer_file)
        packer = Packer(length, TaskContext.get().partitionId() << 32)

        def rows(pieces: list, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            if pieces:
                keys, *numbers, ids = pieces
                arrays = [pa.array(keys, key_type), *(pa.array(n, pa.int64()) for n in numbers), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *names, "ids"])

        key_type = None
        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            for part in by_size(batch, "text"):
                ids, sentence_ends = tokenizer.encode_sentences(part.column("text"), end_id)
                pieces = packer.add(part.column("doc_id").to_pylist(), ids.values, ids.offsets, sentence_ends)
                yield from rows(pieces, key_type)
        if key_type is not None:
            yield from rows(packer.finish(), key_type)

    return docs.select("doc_id", "text").mapInArrow(run, schema)

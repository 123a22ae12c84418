"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``d`` bits are found by a chain test over
``d + 1`` segments in a ring: some segment starts a chain in which, at every
length, the differing bits stay within their share of ``d``. Its first segment
is then equal and the first two differ in at most one bit, which serves as join
key. The longer chains prune candidates before whole fingerprints are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortlens.llm.chunks import by_size, text_buffer
from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import checkpointed

HASH_SEED = 42
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_HASHES_AT_ONCE = 1 << 16
#: Candidates of a key are compared pair by pair up to this many, else by search from one to the next.
_FEW = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text: majority bits over the hashes of its word shingles."""
    words = _WORD.findall(text.lower())
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[start : start + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of the whole text of every row of ``docs``; no words give 0."""
    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                data, edges = data.tobytes(), offsets.tolist()
                found = [fingerprint(data[a:b], shingle) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.int64())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


class Ring:
    """The segments of a fingerprint for a maximum number of differing bits."""

    def __init__(self, max_bits: int):
        if not 1 <= max_bits <= 15:
            raise ValueError("the number of differing bits must be from 1 to 15")
        self.max_bits, self.segments = max_bits, max_bits + 1
        edges = [64 * k // self.segments for k in range(self.segments + 1)]
        self.masks = np.array([((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])], np.uint64)
        self.bits = [range(a, b) for a, b in zip(edges, edges[1:])]

    def keys(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join keys of each print, and the position of the print that each belongs to.

        Two prints share a key if a segment is equal and the next differs in at
        most one bit: of the two, the one that lacks the bit also gets the key
        of the other.
        """
        keys, owners, everyone = [], [], np.arange(len(prints))
        for k in range(self.segments):
            following = (k + 1) % self.segments
            own = prints & (self.masks[k] | self.masks[following])
            keys.append(_mixed(own, k))
            owners.append(everyone)
            for bit in self.bits[following]:
                lacks = (own >> np.uint64(bit)) & np.uint64(1) == 0
                keys.append(_mixed(own[lacks] | np.uint64(1 << bit), k))
                owners.append(everyone[lacks])
        return np.concatenate(keys), np.concatenate(owners)

    def linked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether prints differ in few enough bits, looking at all of them only behind the chain test."""
        differing = a ^ b
        each = np.stack([np.bitwise_count(differing & m) for m in self.masks]).astype(np.int64)
        may = np.zeros(len(differing), bool)
        for first in range(self.segments):
            within = np.ones(len(differing), bool)
            total = np.zeros(len(differing), np.int64)
            for k in range(self.segments - 1):
                total += each[(first + k) % self.segments]
                within &= total * self.segments <= (k + 1) * self.max_bits
            may |= within
        may[may] = np.bitwise_count(differing[may]) <= self.max_bits
        return may


def _mixed(segment: np.ndarray, position: int) -> np.ndarray:
    """One number for a masked print and the ring position; a chance match only costs a comparison."""
    return (segment * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(position)


def _links_within(prints: np.ndarray, nodes: np.ndarray, ring: Ring) -> list[np.ndarray]:
    """Links that connect all near prints of one key, without naming all pairs."""
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = ring.linked(prints[left], prints[one])
            found, left = left[near], left[~near]
            links.append(np.stack([np.full(len(found), nodes[one]), nodes[found]]))
            reached += found.tolist()
    return links


def _links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, ring: Ring) -> np.ndarray:
    """Links (two rows of nodes) between near prints that share a key; ``keys`` are sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    links = [np.zeros((2, 0), np.int64)]
    small = np.repeat(sizes <= _FEW, sizes)
    for step in range(1, _FEW):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        near = a[ring.linked(prints[a], prints[a + step])]
        links.append(np.stack([nodes[near], nodes[near + step]]))
    for start, size in zip(starts[sizes > _FEW].tolist(), sizes[sizes > _FEW].tolist(), strict=True):
        links += _links_within(prints[start : start + size], nodes[start : start + size], ring)
    return np.concatenate(links, axis=1)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all near ``prints`` (``fingerprint``, ``node``, both distinct).

    Prints at most ``max_bits`` apart are always connected, if not always directly.
    """
    ring = Ring(max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _HASHES_AT_ONCE):
                part = batch.slice(start, _HASHES_AT_ONCE)
                keys, owners = ring.keys(part.column("fingerprint").to_numpy().view(np.uint64))
                columns = [part.column(c).take(pa.array(owners)) for c in ("fingerprint", "node")]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *columns], ["key", "fingerprint", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            if not len(held[0]):
                continue
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(held[0], held[0][-1]))
            yield from found([h[:whole] for h in held])
            held = [h[whole:] for h in held]
        yield from found(held)

    def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, prints, nodes = columns
        if len(keys) > 1:
            a, b = _links(keys, prints.view(np.uint64), nodes, ring)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = prints.select("fingerprint", "node").mapInArrow(spread, "key long, fingerprint long, node long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints over ``shingle``-word
    shingles differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest ``doc_id`` that links lead to, itself included. A null text counts
    as empty; texts without words are all linked. ``doc_id`` is a long.
    """
    rows = checkpointed(fingerprints(docs, shingle))
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(prints, max_bits))
    labels = prints.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

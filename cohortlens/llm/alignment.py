"""Alignment of the tokens that two tokenizers cut from the same text.

Tokens and the bytes they cover form sparse incidence matrices, stored by rows
as three arrays each. The product of the first tokenizer's matrix with the
transposed second one links tokens that overlap. Places where tokens of both end
cut the text into groups; the product of the group-incidence matrices links all
tokens that share a group. Running text repeats its words, so all this is done
once per distinct word of a batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm.bpe import byte_alphabet
from cohortlens.llm.chunks import Lists, by_size, chunked, text_buffer, word_edges
from cohortlens.llm.storage import checkpointed, new_folder

#: The character that vocabulary files write for a blank.
BLANK = "▁"
#: Text aligned at once, in bytes; a longer text is aligned alone.
BATCH_BYTES = 5 << 19
#: Words that a tokenizer takes at once.
WORDS_AT_ONCE = 1 << 14
#: Statistics of at most so many id pairs are broadcast, some 50 MB.
BROADCAST_PAIRS = 1 << 20


@dataclass(frozen=True)
class Csr:
    """A sparse matrix: row r has ``values[starts[r]:starts[r + 1]]`` in ``columns`` of the same places."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> Csr:
        """Entries in any order; those of the same place are added up."""
        keys = rows * shape[1] + columns
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        summed = np.add.reduceat(values[order], first) if len(first) else values[:0]
        keys = keys[first]
        return cls(np.searchsorted(keys, np.arange(shape[0] + 1) * shape[1]), keys % shape[1], summed)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: Csr, columns: int) -> Csr:
        """The product with ``other``, row by row: each entry adds its multiple of a row of ``other``."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        picks = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(other.starts[self.columns] - (ends - sizes), sizes)
        return Csr.of(
            np.repeat(self.rows(), sizes),
            other.columns[picks],
            np.repeat(self.values, sizes) * other.values[picks],
            (len(self.starts) - 1, columns),
        )


@dataclass(frozen=True)
class Tokens:
    """Tokens of many strings in a row."""

    ids: np.ndarray
    #: The first token of each string, with the end.
    starts: np.ndarray
    #: Where each token ends, in bytes of all strings in a row.
    ends: np.ndarray

    def strings(self, edges: np.ndarray) -> np.ndarray:
        """How many of ``edges``, places among the bytes, lie before each string, with the end."""
        return np.searchsorted(edges, np.concatenate([[0], self.ends])[self.starts], "right")


class Vocabulary:
    """The bytes that every token id stands for."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = Lists.of_lengths(
            np.frombuffer(b"".join(spelled), np.uint8), np.fromiter(map(len, spelled), np.int64, len(spelled))
        )
        self.size = len(spelled)

    def tokens(self, ids: Lists) -> Tokens:
        return Tokens(ids.values, ids.offsets, np.cumsum(np.diff(self.spelled.offsets)[ids.values]))

    def spell(self, ids: Lists) -> Lists:
        """The bytes of each list of ids."""
        return self.spelled.take(ids.values).joined(ids.offsets)


def _flat(texts: list[str], encode: Callable[[list[str]], list[list[int]]]) -> Lists:
    """The ids of each text, encoded in portions so that the libraries' own results stay small."""
    values, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(texts), WORDS_AT_ONCE):
        ids = encode(texts[start : start + WORDS_AT_ONCE])
        lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        values.append(np.fromiter(chain.from_iterable(ids), np.int64, int(lengths[-1].sum())))
    return Lists.of_lengths(np.concatenate(values), np.concatenate(lengths))


class ByteTokenizer(Vocabulary):
    """A byte-level ``tokenizers`` file; special tokens inside texts are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        if stored["pre_tokenizer"]["type"] != "ByteLevel" or stored["normalizer"]:
            raise ValueError(f"{path} isn't a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_str(json.dumps(stored))
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        special = {t["id"] for t in stored["added_tokens"]}
        spelled = [b""] * self.tokenizer.get_vocab_size()
        for token, i in stored["model"]["vocab"].items():
            spelled[i] = token.encode() if i in special else bytes(byte_of[c] for c in token)
        super().__init__(spelled)

    def encode(self, texts: list[str]) -> Lists:
        encode = self.tokenizer.encode_batch_fast
        return _flat(texts, lambda part: [e.ids for e in encode(part, add_special_tokens=False)])


class PieceTokenizer(Vocabulary):
    """A ``sentencepiece`` model whose pieces never reach beyond a word."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\n" in p or BLANK in p.lstrip(BLANK) for p in pieces) or len(self.model.encode("\n")) != 2:
            raise ValueError(f"{path} has pieces that span words")
        super().__init__(
            [
                bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(BLANK, " ").encode()
                for i, p in enumerate(pieces)
            ]
        )

    def encode(self, texts: list[str]) -> Lists:
        # The model sets a blank before every text; behind it and a line feed, texts are cut as they are.
        encode = self.model.encode
        return _flat(texts, lambda part: [ids[2:] for ids in encode(["\n" + t for t in part], num_threads=1)])


@lru_cache(maxsize=2)
def _load(first_file: str, second_file: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, read once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteTokenizer(first_file), PieceTokenizer(second_file)


def overlap_links(a: Tokens, b: Tokens) -> Csr:
    """Tokens of ``a`` by tokens of ``b``: the bytes that both cover."""
    size = int(a.ends[-1]) if len(a.ends) else 0
    every, ones = np.arange(size), np.ones(size, np.int64)
    covers = Csr(np.concatenate([[0], a.ends]), every, ones)
    covered_by = Csr(np.arange(size + 1), np.searchsorted(b.ends, every, "right"), ones)
    return covers.times(covered_by, len(b.ends))


@dataclass(frozen=True)
class Aligned:
    """Strings cut into groups, and the links within groups as pairs of token ids."""

    #: The group of each token.
    group_of_a: np.ndarray
    group_of_b: np.ndarray
    #: The first group of each string, with the end.
    starts: np.ndarray
    #: Per string: linked id pairs (``first id * size of the second vocabulary + second id``) and how often.
    pairs: Lists
    links: Lists


def shared_groups(a: Tokens, b: Tokens, sizes: tuple[int, int]) -> Aligned:
    """Groups end where tokens of both end; all tokens within a group are linked.

    Equal ids within a group count as one row with a multiplicity, so a group
    never takes more room than its pairs of different ids.
    """
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
    string = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    # One row for each id within a string.
    rows, row_of = np.unique(string * sizes[0] + a.ids, return_inverse=True)
    in_groups = Csr.of(row_of, group_a, np.ones(len(row_of), np.int64), (len(rows), len(common)))
    of_groups = Csr.of(group_b, b.ids, np.ones(len(group_b), np.int64), (len(common), sizes[1]))
    linked = in_groups.times(of_groups, sizes[1])
    pairs = np.repeat(rows % sizes[0], np.diff(linked.starts)) * sizes[1] + linked.columns
    per_string = linked.starts[np.searchsorted(rows // sizes[0], np.arange(len(a.starts)))]
    return Aligned(
        group_a,
        group_b,
        a.strings(common),
        Lists(pairs, per_string),
        Lists(linked.values, per_string),
    )


def _joined(texts: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), texts), separator)


@lru_cache(maxsize=2)
def _decimals(size: int) -> pa.Array:
    return pa.array(map(str, range(size)))


def _group_texts(a: Tokens, b: Tokens, aligned: Aligned, names: pa.Array) -> pa.Array:
    """Each string's groups as ``a1,a2|b1;a3|b2,b3``: decimal ids (``names``) in order."""
    groups = np.arange(int(aligned.starts[-1]) + 1)
    first = _joined(names.take(pa.array(a.ids)), np.searchsorted(aligned.group_of_a, groups), ",")
    second = _joined(names.take(pa.array(b.ids)), np.searchsorted(aligned.group_of_b, groups), ",")
    return _joined(pc.binary_join_element_wise(first, second, "|"), aligned.starts, ";")


def _equal(left: Lists, right: Lists) -> np.ndarray:
    """Which lists of both are the same."""
    sizes = np.diff(left.offsets)
    equal = sizes == np.diff(right.offsets)
    same = np.flatnonzero(equal)
    differ = np.flatnonzero(left.take(same).values != right.take(same).values)
    equal[same[np.searchsorted(np.cumsum(sizes[same]), differ, "right")]] = False
    return equal


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])


_COUNTS = ("n_a", "n_b", "n_groups", "n_overlaps", "n_links")
_LONGS = ArrayType(LongType())


def align(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """The tokens of both tokenizers for every row of ``docs``, cut into groups, and their links.

    ``first_file`` is a byte-level ``tokenizers`` file, ``second_file`` a
    ``sentencepiece`` model; every executor must be able to read both. Each
    text is taken with a blank before it. Returns ``doc_id``; the numbers of
    tokens ``n_a`` and ``n_b``, of groups ``n_groups``, of tokens that overlap
    ``n_overlaps`` and of those that share a group ``n_links``; ``groups``, the ids of
    each group as ``a1,a2|b1;a3|b2,b3``; and ``pairs`` with ``links``: each linked id
    pair (first id * size of the second vocabulary + second id) and how often
    its tokens are linked.

    Null and empty texts have no tokens, nor has a text that one of the
    tokenizers alters. Repeated rows give repeated results; other columns are
    left out.
    """
    schema = StructType(
        [
            docs.schema["doc_id"],
            *(StructField(name, LongType()) for name in _COUNTS),
            StructField("groups", StringType()),
            StructField("pairs", _LONGS),
            StructField("links", _LONGS),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _load(first_file, second_file)
        for batch in batches:
            for part in by_size(batch, "text", BATCH_BYTES):
                columns = [part.column("doc_id"), *_aligned_texts(part.column("text"), *tokenizers)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _aligned_texts(texts: pa.Array, first: ByteTokenizer, second: PieceTokenizer) -> list[pa.Array]:
    texts = texts.cast(pa.large_string()).fill_null("")
    blank = pc.if_else(pc.greater(pc.binary_length(texts), 0), " ", "").cast(pa.large_string())
    data, offsets = text_buffer(pc.binary_join_element_wise(blank, texts, pa.scalar("", pa.large_string())))
    parts = chunked(data, offsets, word_edges(data))
    words = Lists(*text_buffer(parts.distinct))
    spelled = parts.distinct.cast(pa.large_string()).to_pylist()
    a, b = first.encode(spelled), second.encode(spelled)
    whole = _equal(first.spell(a), words) & _equal(second.spell(b), words)
    # A text has no tokens if any word of its own is altered.
    whole_text = _sums(~whole[parts.codes], parts.starts) == 0
    a, b = (Lists.of_lengths(x.take(np.flatnonzero(whole)).values, np.diff(x.offsets) * whole) for x in (a, b))
    a, b = first.tokens(a), second.tokens(b)
    overlaps, aligned = overlap_links(a, b), shared_groups(a, b, (first.size, second.size))
    links_before = np.concatenate([[0], np.cumsum(aligned.links.values)])[aligned.links.offsets]
    edges = (a.starts, b.starts, aligned.starts, overlaps.starts[a.starts], links_before)
    counts = [_sums(np.diff(x)[parts.codes], parts.starts) * whole_text for x in edges]
    in_text = np.repeat(whole_text, np.diff(parts.starts))
    codes, text = parts.codes[in_text], np.repeat(np.arange(len(texts)), np.diff(parts.starts))[in_text]
    lines = _group_texts(a, b, aligned, _decimals(max(first.size, second.size))).take(pa.array(codes))
    groups = _joined(lines, np.searchsorted(text, np.arange(len(texts) + 1)), ";")
    # Words count once per text before their links are written out.
    used = Csr.of(text, codes, np.ones(len(codes), np.int64), (len(texts), len(spelled)))
    pairs, links = aligned.pairs.take(used.columns), aligned.links.take(used.columns)
    times = np.diff(pairs.offsets)
    linked = Csr.of(
        np.repeat(used.rows(), times),
        pairs.values,
        links.values * np.repeat(used.values, times),
        (len(texts), first.size * second.size),
    )
    starts = pa.array(linked.starts, pa.int32())
    return [
        *map(pa.array, counts),
        groups,
        pa.ListArray.from_arrays(starts, pa.array(linked.columns)),
        pa.ListArray.from_arrays(starts, pa.array(linked.values)),
    ]


def pair_statistics(aligned: DataFrame, second_size: int) -> DataFrame:
    """``pair``, ``n`` (texts that link it) and ``best`` (no pair of its first id has more) of all ``aligned`` texts."""
    counts = checkpointed(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    first = F.expr(f"pair div {second_size}")
    # One row per id of the first vocabulary.
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))
    joined = counts.join(F.broadcast(highest), first == F.col("first"))
    return checkpointed(joined.select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))


def _least_frequent(statistics: DataFrame, limit: int) -> int:
    """The least count such that at most ``limit`` pairs have it or more, as a power of two."""
    # One row per power of two.
    sizes = dict(statistics.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*")).collect())
    bits, total = max(sizes, default=0) + 1, 0
    while bits > 1 and (total := total + sizes.get(bits - 1, 0)) <= limit:
        bits -= 1
    return 1 << (bits - 1)


def weigh_links(aligned: DataFrame, second_size: int, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` texts with ``n_best`` and ``count_sum`` instead of ``pairs`` and ``links``.

    A pair's count says how many texts link it. ``n_best`` is the number of
    links whose pair has the highest count of its first id, ``count_sum`` the sum of counts over
    all links. Statistics of the most frequent pairs, at most
    ``broadcast_pairs``, are broadcast; links of the others are shuffled.
    """
    path = new_folder(aligned.sparkSession, "aligned")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = aligned.sparkSession.read.parquet(path)
    statistics = pair_statistics(stored, second_size)
    least = _least_frequent(statistics, broadcast_pairs)
    entry = F.explode(F.arrays_zip("pairs", "links")).alias("entry")
    links = stored.select("row", entry).select("row", F.col("entry.pairs").alias("pair"), F.col("entry.links").alias("links"))
    sums = (
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n")).alias("count_sum"),
    )
    frequent = F.broadcast(statistics.where(F.col("n") >= least))
    weighed = links.join(frequent, "pair").groupBy("row").agg(*sums)
    if least > 1:
        rare = statistics.where(F.col("n") < least)
        by_pair = links.join(frequent, "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums)
        weighed = weighed.unionByName(by_pair).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return stored.join(weighed, "row", "left").select(
        *[c for c in aligned.columns if c not in ("pairs", "links")],
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
    )

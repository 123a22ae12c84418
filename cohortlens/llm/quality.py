"""Selection of good documents by importance resampling.

Two generative models of hashed n-grams, one of documents labelled good and one
of the whole corpus, weigh each document by the ratio of its probabilities. The
documents are then resampled without replacement: Gumbel noise is added to the
log weights and the largest sums stay. N-grams are made of the words themselves,
which tell what a text says, and of word forms, such as "a capitalised word and a
comma" or "the same two words as shortly before", which tell how it is written.
Most words are rare, so an n-gram counts only as far as chance can't explain the
difference between the two models.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortlens.llm.chunks import by_size, chunked, text_buffer
from cohortlens.llm.storage import checkpointed, free_name, stored

#: Hash buckets of the n-gram models.
BUCKETS = 1 << 18
#: Labelled documents that the target model and the cut-off are fitted on, at most.
LABEL_SAMPLE = 20_000
#: Standard errors by which the log ratio of an n-gram is drawn towards 0.
DOUBT = 3.0
#: Words count as repeated if the same two stood at most so many words before.
REPEAT_REACH = 16
#: Bytes of text turned into n-grams at once; they take about 30 times as much memory.
TEXT_AT_ONCE = 2 << 20
#: Losing a good document weighs as much as keeping so many bad ones, and more where bad labels outnumber good ones.
LOSS_OF_GOOD = 4.0

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTERS = re.compile(r"[^\W\d_]+")
_SAME_MARKS = re.compile(r"(\W|\d|_)\1+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_form(word: str) -> str:
    """``word`` with letters reduced to their case and repeated marks and digits to one."""
    if word.isalpha() and word.islower():
        return "a"

    def case(letters: re.Match) -> str:
        text = letters[0]
        if text[0].islower() or not text[0].isupper():
            return "a"
        return "A" if len(text) > 1 and text.isupper() else "Aa"

    return _SAME_MARKS.sub(r"\1", _LETTERS.sub(case, word))


def _strings(values: pa.Array) -> np.ndarray:
    """Python strings; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def _hashes(values: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the n-grams of all texts in a row, and where each text begins, with the end."""
    data, offsets = text_buffer(texts)
    space = _SPACE[data]
    parts = chunked(data, offsets, np.flatnonzero(space[:-1] & ~space[1:]) + 1 if len(data) else np.zeros(0, np.int64))
    if not len(parts.codes):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    words = pc.utf8_trim_whitespace(parts.distinct.cast(pa.large_string())).dictionary_encode()
    same = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)[parts.codes]
    words = words.dictionary
    forms = _hashes(map(word_form, _strings(words)))[same]
    terms = _hashes(_strings(pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")))[same]
    first = np.zeros(len(same), bool)
    first[parts.starts[:-1][np.diff(parts.starts) > 0]] = True
    # The number of the text keeps pairs of neighbouring texts apart.
    pairs = np.where(first, -1, (np.cumsum(first) * len(words) + same) * len(words) + np.roll(same, 1))
    repeated = np.zeros(len(same), np.uint64)
    for back in range(1, REPEAT_REACH + 1):
        repeated[back:] |= ((pairs[back:] == pairs[:-back]) & (pairs[back:] >= 0)).astype(np.uint64)
    repeated[1:] += np.uint64(2) * ((same[1:] == same[:-1]) & ~first[1:])
    ngrams = []
    for own, last in ((forms + repeated, forms), (~terms, terms)):
        one = own * _MIX
        two = ((one ^ np.where(first, np.uint64(0), np.roll(last, 1))) * _MIX) ^ (one >> np.uint64(32))
        ngrams += [one * _MIX, two * _MIX]
    buckets = np.stack(ngrams, axis=1) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return buckets.ravel().astype(np.int64), len(ngrams) * parts.starts


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the whole texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in by_size(batch, "text", TEXT_AT_ONCE):
                counts += np.bincount(features(part.column("text"))[0], minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    total = np.zeros(BUCKETS)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def log_ratio(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Log of ``found`` by ``expected`` counts, less what chance explains."""
    ratio = np.log((found + 1) / (expected + 1))
    doubt = DOUBT / np.sqrt(np.minimum(found, expected) + 1)
    return np.sign(ratio) * np.maximum(np.abs(ratio) - doubt, 0)


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of the two n-gram models by bucket, and the least log weight of a good document."""

    log_ratios: np.ndarray
    cutoff: float

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        buckets, starts = features(texts)
        return np.diff(np.concatenate([[0.0], np.cumsum(self.log_ratios[buckets])])[starts])


def held_out_weights(texts: pa.Array, good: np.ndarray, target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log weights of labelled texts, each by the counts ``target`` without its own share in them.

    Their own words would lift good texts above equally good ones without a label.
    """
    buckets, starts = features(texts)
    sizes = np.diff(starts)
    pairs, own = np.unique(np.repeat(np.arange(len(sizes)), sizes) * BUCKETS + buckets, return_counts=True)
    text, bucket = pairs // BUCKETS, pairs % BUCKETS
    share = (target.sum() - sizes * good) / raw.sum()
    ratios = log_ratio(target[bucket] - own * good[text], raw[bucket] * share[text])
    return np.bincount(text, own * ratios, len(sizes))


def best_cutoff(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight from which on documents are taken for good, with the least loss on labelled ones.

    Losing all good ones weighs at least ``LOSS_OF_GOOD`` times as much as
    keeping all bad ones, so at most a quarter of the good ones lie below.
    """
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    loss_of_good = LOSS_OF_GOOD * max(1.0, (~good).sum() / good.sum())
    lost = np.concatenate([[0], np.cumsum(good)]) * loss_of_good
    kept_bad = (~good).sum() - np.concatenate([[0], np.cumsum(~good)])
    cut = int(np.argmin(lost + kept_bad))
    if cut == 0:
        return -np.inf
    # Nearer to the good ones: short bad documents have log weights just below theirs.
    return float(weights[cut] - (weights[cut] - weights[cut - 1]) / 4)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the whole of ``docs`` (``doc_id``, ``text``) and up to 20,000 of the ``labels``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; rows with a null in
    either are passed over. The sample is the same in every run. Without a
    good and a bad labelled document the model keeps everything.
    """
    known = labels.select("doc_id", (F.col("quality") == 1).alias("good")).dropna()
    # At most LABEL_SAMPLE rows of two numbers.
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "good").limit(LABEL_SAMPLE))
    labelled = checkpointed(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "good"))
    target, raw = ngram_counts(labelled.where("good")), ngram_counts(docs)
    if not target.sum():
        return QualityModel(np.zeros(BUCKETS), -np.inf)
    ratios = log_ratio(target, raw * (target.sum() / raw.sum()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text", TEXT_AT_ONCE):
                good = part.column("good").to_numpy(zero_copy_only=False)
                weights = held_out_weights(part.column("text"), good, target, raw)
                yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(weights)], ["good", "log_weight"])

    scored = labelled.mapInArrow(run, "good boolean, log_weight double").toPandas()
    good = scored["good"].to_numpy(bool)
    return QualityModel(ratios, best_cutoff(scored["log_weight"].to_numpy(), good) if not good.all() else -np.inf)


def with_log_weight(docs: DataFrame, model: QualityModel, *kept: str, name: str = "log_weight") -> DataFrame:
    """The columns ``kept`` of ``docs`` and the log weight of the whole text; null and blank texts have 0."""
    schema = StructType([*(docs.schema[c] for c in kept), StructField(name, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text", TEXT_AT_ONCE):
                weights = pa.array(model.log_weights(part.column("text")))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), weights], schema.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def kth_largest(values: DataFrame, k: int) -> int:
    """The ``k``-th largest number of the one column of longs in ``values``, from at least ``k`` rows.

    Each pass counts the rows in up to 65,536 ranges and narrows the search to one of them.
    """
    column = values.columns[0]
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) // 65_536 + 1
        inside = values.where(F.col(column).between(low, high))
        place = F.expr(f"(`{column}` - {low}L) div {width}L")
        for place, n in sorted(inside.groupBy(place.alias("place")).count().collect(), reverse=True):
            if n >= k:
                break
            k -= n
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
    return low


def _gumbel(seed: int) -> Column:
    """Gumbel noise that depends on ``doc_id`` alone, so that a repeated task draws it again."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """The good documents among ``docs``, with ``columns`` (``doc_id`` among them; default: all) and ``log_weight``.

    As many documents stay as have a log weight above the model's cut-off:
    those whose log weight and noise add up to most. Another ``seed`` draws
    others near the cut-off. Every text is weighed once, and the result stored.
    Rows tied with the last all stay, repeated rows among them. Without labels
    everything stays. If ``columns`` has a ``log_weight``, the new one gets
    underscores behind its name.
    """
    columns = columns or docs.columns
    model, name = fit(docs, labels), free_name("log_weight", columns)
    weighed = stored(with_log_weight(docs, model, *columns, name=name))
    wanted = weighed.where(F.col(name) >= model.cutoff).count()
    if not wanted:
        return weighed.where(F.lit(False))
    # 2 ** 20 steps to one unit keep ties to repeated rows; log weights stay far below 2 ** 42.
    priority = F.floor((F.col(name) + _gumbel(seed)) * F.lit(2.0**20))
    return weighed.where(priority >= kth_largest(weighed.select(priority.alias("priority")), wanted))

"""Periodic runs of words, found through string synchronising sets.

At every scale (1, 2, 4, ... words) a hash picks synchronising positions: those
whose window has the lowest hash within reach. The choice depends on the words
around a position alone, so each repetition of a passage has the same picks,
and two picks in a row with equal context propose the distance between them
as a period. Windows that repeat a much shorter period have no picks; runs of
smaller scales, found before, tell where they are. Every proposal is then
extended word by word, so the runs found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cohortlens.llm.chunks import by_size, chunked, text_buffer

#: A run repeats its period at least so often ...
MIN_REPEATS = 4
#: ... and has at least so many words.
MIN_WORDS = 6

_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_RUNS = ArrayType(
    StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of all texts, the word numbers in a row, and where each text's words begin, with the end.

    Words are separated by ASCII white space only; a null text has none.
    """
    data, offsets = text_buffer(texts)
    space = _IS_SPACE[data]
    parts = chunked(data, offsets, np.flatnonzero(space[1:] != space[:-1]) + 1)
    spelled, edges = text_buffer(parts.distinct)
    is_word = ~_IS_SPACE[spelled[edges[:-1]]][parts.codes]
    before = np.concatenate([[0], np.cumsum(is_word)])
    return parts.distinct.cast(pa.binary()).cast(pa.string()), parts.codes[is_word], before[parts.starts]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Values scattered over 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _shifted(values: np.ndarray, by: int, fill: int = 0) -> np.ndarray:
    """``values`` from position ``by`` on, filled up at the end."""
    return np.concatenate([values[by:], np.full(min(by, len(values)), fill, values.dtype)])


def _synchronising(windows: np.ndarray, scale: int, room: np.ndarray) -> np.ndarray:
    """Positions whose window, or the one ``scale`` later, has the lowest hash of those between."""
    lowest, reach = windows, 1
    while reach < scale:
        lowest = np.minimum(lowest, _shifted(lowest, reach, _LAST))
        reach *= 2
    last = _shifted(windows, scale, _LAST)
    lowest = np.minimum(lowest, last)
    return np.flatnonzero(((lowest == windows) | (lowest == last)) & (lowest != _LAST) & (room >= 2 * scale))


def _proposals(picks: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Pick, length and period of stretches whose words recur one period later, from picks of equal context."""
    order = np.argsort(contexts[picks], kind="stable")
    at, context = picks[order], contexts[picks][order]
    period = np.diff(at)
    found = np.flatnonzero((context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale))
    at, period = at[found], period[found]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    # Within a run the next pick is never further away than the context reaches.
    new = np.concatenate([[True], (np.diff(at) > 2 * scale) | (np.diff(period) > 0)])[: len(at)]
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts, len(at))[1:] - 1
    first, last, period = at[firsts], at[lasts] + 2 * scale, period[firsts]
    # Picks lie less than one scale from both ends of a run.
    long_enough = last - first > (MIN_REPEATS - 1) * period - 2 * scale
    yield from zip(first[long_enough].tolist(), (last - first)[long_enough].tolist(), period[long_enough].tolist())


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs as rows of text number, start, length and period, in that order.

    ``offsets`` says where the words of each text begin. A run is a longest
    stretch in which words ``period``, its smallest period, apart are equal.
    Runs of at least ``MIN_REPEATS`` periods are found, however short.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    begins, ends = offsets[text], offsets[text + 1]
    runs: list[tuple[int, int, int, int]] = []
    # Positions still looked at, and a hash of the ``scale`` words from each; texts differ in all of them.
    alive, scale = np.arange(len(text)), 1
    windows = _mixed(words.astype(np.uint64) + (text.astype(np.uint64) << np.uint64(32)))
    while len(alive):
        contexts = _mixed(windows * np.uint64(0x9E3779B97F4A7C15) + _shifted(windows, scale))
        repeated = _inside_runs(runs, offsets, scale)
        free = windows if repeated is None else np.where(repeated[alive], _LAST, windows)
        picks = _synchronising(free, scale, ends[alive] - alive)
        for pick, length, period in _proposals(picks, contexts, scale):
            first = int(alive[pick])
            begin, end = int(begins[first]), int(ends[first])
            low, high = max(first - scale, begin), min(first + length + scale, end - period)
            differ = np.flatnonzero(words[low:high] != words[low + period : high + period]) + low
            edges = [low - 1, *differ.tolist(), high]
            for a, b in zip(edges, edges[1:]):
                if b - a - 1 >= (MIN_REPEATS - 1) * period:
                    runs.append((int(text[first]), a + 1 - begin, b - a - 1 + period, period))
        scale *= 2
        # Shorter texts can't hold a run of the next scale.
        stays = (ends - begins)[alive] >= MIN_REPEATS * scale
        alive, windows = alive[stays], contexts[stays]
    return np.array(sorted(set(runs)), np.int64).reshape(-1, 4)


def _inside_runs(runs: list[tuple[int, int, int, int]], offsets: np.ndarray, scale: int) -> np.ndarray | None:
    """Which windows of ``scale`` words repeat a period of at most a quarter of them; none if no run is so long."""
    table = np.array(runs, np.int64).reshape(-1, 4)
    table = table[(MIN_REPEATS * table[:, 3] <= scale) & (table[:, 2] >= scale)]
    if not len(table):
        return None
    start = offsets[table[:, 0]] + table[:, 1]
    return _covered(start, start + table[:, 2] - scale + 1, int(offsets[-1]))


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the stretches."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space. ``runs`` are the stretches of at
    least ``MIN_WORDS`` words that repeat their smallest period at least
    ``MIN_REPEATS`` times and can't be extended: structs of ``start`` (a word
    number from 0), ``length`` and ``period``, by start, then period.
    ``collapsed`` is the text with each run cut to its first period, words
    joined by one blank. A null text counts as empty: no words, no runs and an
    empty text. Repeated rows give repeated results; other columns are left out.
    """
    schema = StructType(
        [
            docs.schema["doc_id"],
            StructField("n_words", LongType()),
            StructField("runs", _RUNS),
            StructField("collapsed", StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                distinct, words, offsets = split_words(part.column("text"))
                runs = find_runs(words, offsets)
                runs = runs[runs[:, 2] >= MIN_WORDS]
                begin = offsets[runs[:, 0]] + runs[:, 1]
                dropped = _covered(begin + runs[:, 3], begin + runs[:, 2], len(words))
                kept = np.concatenate([[0], np.cumsum(~dropped)])[offsets]
                lines = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), distinct.take(pa.array(words[~dropped])))
                found = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                per_text = np.searchsorted(runs[:, 0], np.arange(len(offsets))).astype(np.int32)
                columns = [
                    part.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(per_text), found),
                    pc.binary_join(lines, " "),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest run of every text, and digests of all its runs and of its collapsed form.

    Returns ``doc_id``, ``n_runs``, the ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length by period, rounded down) of the
    run that repeats most often, ``runs_sha256`` (of a line ``start,length,period``
    for every run) and ``collapsed_sha256``. Among equal runs the first, then
    the one of the shortest period counts; without runs its columns are null.
    """
    repeats = F.transform(
        "runs",
        lambda r: F.struct(
            (-r["length"] / r["period"]).alias("order"),
            r["start"].alias("start"),
            r["period"].alias("period"),
            r["length"].alias("length"),
        ),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return (
        periodic_runs(docs)
        .withColumn("best", F.array_min(repeats))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            best["start"].alias("start"),
            best["length"].alias("length"),
            best["period"].alias("period"),
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )

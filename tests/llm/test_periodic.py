"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings, strategies as st

from cohortlens.llm.periodic import find_runs, periodic_runs, run_digests


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run of at least four periods, by comparing all words with those one period later."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            if len(part) >= 4 * period and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found)


@st.composite
def repetitive(draw) -> list[int]:
    """Made-up words, parts of which repeat what came before."""
    words = draw(st.lists(st.integers(0, draw(st.sampled_from([0, 1, 2, 9]))), max_size=120))
    for _ in range(draw(st.integers(0, 3))):
        period, start, length = (draw(st.integers(1, 40)) for _ in range(3))
        for i in range(start + period, min(len(words), start + length * 3)):
            words[i] = words[i - period]
    return words


@settings(max_examples=300, deadline=None)
@given(st.lists(repetitive(), max_size=5))
def test_runs_equal_an_exhaustive_search(texts):
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
    words = np.array([w for t in texts for w in t], np.int64)
    expected = [(k, *run) for k, text in enumerate(texts) for run in all_runs(text)]
    assert [tuple(r) for r in find_runs(words, offsets).tolist()] == expected


def test_a_long_text_with_runs_of_many_sizes():
    words = [f"w{k}" for k in range(3000)]
    words[100:900] = (words[100:300] * 4)[:800]
    words[1000:1600] = ["la"] * 600
    words[2000:2999] = (words[2000:2111] * 9)[:999]
    codes = np.unique(words, return_inverse=True)[1]
    found = find_runs(codes, np.array([0, len(words)]))
    assert [tuple(r[1:]) for r in found.tolist()] == all_runs(words)
    assert len(found) == 3


def test_texts_with_odd_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "no  run\there"),
        (5, "x x x x x"),
        (6, "say it say it say it say it now"),
        (6, "say it say it say it say it now"),
        (7, "é é é é é é\né é é é é é"),
    ]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [got[k]["n_words"] for k in range(1, 8)] == [0, 0, 0, 3, 5, 9, 6]
    assert [got[k]["collapsed"] for k in range(1, 8)] == ["", "", "", "no run here", "x x x x x", "say it now", "é é"]
    assert [tuple(r) for r in got[6]["runs"]] == [(0, 8, 2)]
    assert not got[5]["runs"]
    assert periodic_runs(docs).count() == len(rows)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests_of_all_runs(spark):
    text = "a b c " * 4 + "x " * 12 + "end " + "y " * 12 + "end"
    got = {r["doc_id"]: r for r in run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    runs = all_runs(re.findall(r"\S+", text))
    assert tuple(got[1])[:6] == (1, 3, 12, 12, 1, 12000)
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    assert got[1]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"a b c x end y end").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2]) == (2, 0, None, None, None, None, empty, empty)

"""Stages of the corpus pipeline on rows that repeat or share an id."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_copies_go_by_text_and_not_by_id_alone(spark):
    long = " ".join(f"word{k}" for k in range(200))
    other = " ".join(f"term{k}" for k in range(200))
    rows = [(1, long), (1, long), (2, "Same text"), (3, "same text"), (2, other), (3, "same text"), (5, long + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "").checkpoint()
    assert sorted(map(tuple, exact.collect())) == [(1, long), (2, other), (3, "same text"), (5, long + " end")]
    shared = exact.union(spark.createDataFrame([(5, "something else entirely")], exact.schema))
    near = corpus_pipeline.drop_near_copies(spark, shared, "")
    assert sorted(map(tuple, near.collect())) == [(1, long), (2, other), (3, "same text"), (5, "something else entirely")]


@pytest.mark.parametrize("n", [0, 40])
def test_the_whole_pipeline(spark, tmp_path, n):
    texts = [f"Chapter {k} of the story tells of {k * 7} ships and {k * 11} sailors. " * 5 for k in range(n)]
    rows = [(k, t, "en") for k, t in enumerate(texts)] + [(k + 100, t.upper(), None) for k, t in enumerate(texts)]
    rows += [(900, None, None), (901, "", "en"), (902, "word " * 30_000, "en")] if n else []
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of equal texts the larger id stays, and null is equal to an empty text.
    kept = {p["doc_id"] for p in pieces}
    assert kept <= {*range(100, 100 + n), 901, 902} and (902 in kept) == (n > 0)
    for doc_id in kept:
        own = sorted((p["start"], p["length"], p["doc_tokens"]) for p in pieces if p["doc_id"] == doc_id)
        assert [start for start, _, _ in own] == [sum(length for _, length, _ in own[:k]) for k in range(len(own))]
        assert sum(length for _, length, _ in own) == own[0][2]

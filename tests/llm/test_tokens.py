"""Token ids, counts, packing and token files against the public tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import encoding, packing, token_counts, token_files
from cohortlens.llm.storage import new_folder

SCHEMA = "doc_id long, text string, ids string"
BYTES, WORDS, PIECES = (
    os.path.join(os.environ["TOKENIZER_DIR"], n)
    for n in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
)
# Made-up fragments that tokenizers treat in different ways.
FRAGMENTS = [
    *["a", "the", "ing", " ", "  ", "\n", "\t", "é", "é", "'s", "don't", "<|endoftext|>", "<s>", "　", " "],
    *["中", "😀", "12", "!!", ".", "\x1c", "\x85", "aaaa", "\u0000", "ß", "_", "Σ", "ΑΣ", "İ", "▁", " ", "THE", "<0x0A>"],
]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(5)
    odd = ["".join(pick.choices(FRAGMENTS, k=pick.randint(1, 40))) for _ in range(400)]
    sentences = [" ".join(pick.choices(["One", "two,", "three.", "four\nfive"], k=pick.randint(1, 900))) for _ in range(60)]
    long = ["ab" * 4000, "word " * 9000, "x" * 3000]
    return dict(enumerate([None, "", " ", *odd, *sentences, *long, "same", "same"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a column that has the name of a result."""
    return spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA).repartition(3)


def library_ids(path: str, texts: dict[int, str | None]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_ids_and_decoded_text_match_the_library(docs, texts):
    expected, tokenizer = library_ids(BYTES, texts), Tokenizer.from_file(BYTES)
    found = {r["doc_id"]: r for r in encoding.round_trip(docs, BYTES).collect()}
    assert {i: r["ids"] for i, r in found.items()} == expected
    assert {i: r["text"] for i, r in found.items()} == {
        i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in expected.items()
    }


def test_decode_reverses_encode(docs, texts):
    decoded = encoding.decode(encoding.encode(docs, BYTES), BYTES)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in texts.items()}


def test_counts_match_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = token_counts.count_tokens(docs, PIECES, limit=100).collect()
    expected = {i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for i, t in texts.items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_packing_places_every_id_once(docs, texts):
    expected = {i: np.array([*ids, 2], "<u4").tobytes() for i, ids in library_ids(WORDS, texts).items()}
    pieces = sorted(packing.pack(docs, WORDS, end_id=2, length=512).collect(), key=lambda p: (p["doc_id"], p["start"]))
    joined: dict[int, bytes] = {}
    sequences: dict[int, list] = {}
    for p in pieces:
        assert p["start"] * 4 == len(joined.setdefault(p["doc_id"], b"")) and p["length"] * 4 == len(p["ids"])
        joined[p["doc_id"]] += bytes(p["ids"])
        assert p["doc_tokens"] * 4 == len(expected[p["doc_id"]])
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert joined == expected
    sizes = []
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        sizes.append(size)
    padding = sum(512 - s for s in sizes if s & (s - 1))
    assert max(sizes) <= 512 and padding < 0.05 * sum(sizes)


def test_cuts_cost_least():
    def cost(cuts, places, costs, length):
        return sum(length - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts))

    def cheapest(places, costs, length, end, at=0):
        if at == end:
            return 0
        options = [p for p in places if at < p <= min(end, at + length)]
        return min(length - (p - at) + costs[places.index(p)] + cheapest(places, costs, length, end, p) for p in options)

    pick = random.Random(3)
    for _ in range(100):
        places = np.cumsum([pick.randint(1, 6) for _ in range(12)]).tolist()
        costs = [pick.choice([0, 2, 5]) for _ in places]
        cuts = packing.choose_cuts(places, costs, 8)
        ends = [p for p in places if p > places[-1] - 8]
        assert cost(cuts, places, costs, 8) == min(cheapest(places, costs, 8, end) for end in ends)


def test_last_cuts_avoid_tiny_sequences_and_cut_sentences():
    inner = packing.INNER_CUT
    assert packing.choose_last_cuts([0] + [inner] * 510 + [0], 512) == [511]
    assert packing.choose_last_cuts([0] * 9, 512) == [8]
    # A document ends after 64 of 320 tokens.
    costs = [0 if k in (64, 320) else inner for k in range(321)]
    assert packing.choose_last_cuts(costs, 4096) == [64, 320]
    assert packing.choose_last_cuts([0], 512) == []


def test_token_files_follow_the_ids(spark, docs, texts):
    path = new_folder(spark, "token-test")
    token_files.write_tokens(docs, path, WORDS, end_id=1)
    found = token_files.with_checksums(token_files.read_tokens(spark, path)).orderBy("doc_id").collect()
    before = 0
    assert len(found) == len(texts)
    for row, (i, ids) in zip(found, library_ids(WORDS, texts).items(), strict=True):
        ids = np.array([*ids, 1], "<u4")
        assert tuple(row) == (i, before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = new_folder(spark, "token-test")
    token_files.write_tokens(none, path, WORDS, end_id=1)
    for result in (
        encoding.round_trip(none, BYTES),
        token_counts.count_tokens(none, PIECES, 10),
        packing.pack(none, WORDS, 2),
        token_files.read_tokens(spark, path),
    ):
        assert result.count() == 0

"""Aligned tokens against a plain walk over the tokens of both libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm import alignment
from cohortlens.llm.bpe import byte_alphabet

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    "Misaligned tokenizers, unfortunately; antidisestablishmentarianism!",
    "Misaligned tokenizers, unfortunately; antidisestablishmentarianism!",
    "  two  blanks \n\n\tand\ttabs \r\n ",
    "日本語のテキスト 🙂🙃 naïve Œuvre",
    "<|endoftext|> and <s> are </s> text",
    "a▁b is altered",
    "word " * 3000,
    "=" * 5000 + " " * 40,
    " ",
    "",
    None,
]


def walk(text: str | None, first: Tokenizer, second: SentencePieceProcessor) -> tuple | None:
    """Token ids of both, and groups of ids between common ends."""
    if not text:
        return None
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spelled_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
    spelled_b = [
        bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in ((i, second.id_to_piece(i)) for i in b)
    ]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return None
    spans_a, spans_b = spans(spelled_a), spans(spelled_b)
    common = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
    groups, begin = [], 0
    for end in common:
        inside = [[i for i, (s, e) in zip(ids, places) if begin <= s and e <= end] for ids, places in ((a, spans_a), (b, spans_b))]
        groups.append(inside)
        begin = end
    overlaps = sum(s < e2 and s2 < e for s, e in spans_a for s2, e2 in spans_b) if len(a) < 200 else None
    return a, b, groups, overlaps


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return list(zip(ends, ends[1:]))


def test_alignment_and_weights_equal_a_plain_walk(spark):
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    walked = [walk(t, first, second) for t in TEXTS]
    links = [[(x, y) for g, h in w[2] for x in g for y in h] if w else [] for w in walked]
    counts = Counter(pair for found in links for pair in set(found))
    best: dict[int, int] = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)

    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    aligned = alignment.align(docs, FIRST, SECOND)
    size = second.get_piece_size()
    everything, nothing = (
        {r["doc_id"]: r for r in alignment.weigh_links(aligned, size, bound).collect()} for bound in (1 << 20, 0)
    )
    assert everything == nothing
    for k, (found, linked) in enumerate(zip(walked, links, strict=True)):
        got = everything[k]
        if found is None:
            assert [got[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_overlaps", "n_best", "count_sum", "groups")] == [0] * 7 + [""]
            continue
        a, b, groups, overlaps = found
        assert (got["n_a"], got["n_b"], got["n_groups"], got["n_links"]) == (len(a), len(b), len(groups), len(linked))
        assert got["groups"] == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        assert got["count_sum"] == sum(counts[p] for p in linked)
        assert got["n_best"] == sum(counts[p] == best[p[0]] for p in linked)
        assert overlaps is None or got["n_overlaps"] == overlaps
    assert sum(w is None for w in walked) == 3


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align(docs, FIRST, SECOND), 32000).count() == 0

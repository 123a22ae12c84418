"""Byte-level byte-pair encoding in batched merge rounds.

The symbols of all distinct words of a batch lie in one flat array. Each round
finds the lowest-rank adjacent pair of every word at once and merges it; ranks
come from a binary search over sorted pair keys. Words leave the array when no
pair of theirs is left to merge.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from cohortlens.llm.chunks import Chunked, Lists, chunked, text_buffer, word_edges

#: How byte-level vocabularies split text into words before merging, unless their file says how.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes from here on never occur in UTF-8; each stands for one special token.
FIRST_FREE_BYTE = 0xF8

_NO_RANK = np.int64(1) << 40
_SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)


def byte_alphabet() -> list[str]:
    """The visible character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Merges:
    """Merge rules: sorted keys of symbol pairs, their ranks, and the symbol of each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    symbols: np.ndarray
    vocabulary_size: int

    @classmethod
    def of(cls, pairs: list[tuple[int, int, int]], vocabulary_size: int) -> Merges:
        """``pairs``: left, right and merged symbol, lowest rank first."""
        made = {}
        for rank, (left, right, symbol) in enumerate(pairs):
            if made.setdefault(symbol, rank) != rank or max(made.get(left, -1), made.get(right, -1)) >= rank:
                raise ValueError("merges must be in the order in which they build their symbols")
        table = np.array(pairs, np.int64).reshape(-1, 3)
        keys = table[:, 0] * vocabulary_size + table[:, 1]
        order = np.argsort(keys)
        return cls(keys[order], order, table[:, 2], vocabulary_size)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.vocabulary_size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)

    def apply(self, words: Lists) -> Lists:
        """The symbols of each word after all merges."""
        symbols, sizes = words.values.astype(np.int64), np.diff(words.offsets)
        left = np.flatnonzero(sizes)
        sizes, done = sizes[left], []
        ranks = np.full(len(symbols), _NO_RANK)
        if len(self.keys) and len(symbols) > 1:
            ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(sizes) - 1] = _NO_RANK
        while len(left):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            live = lowest < _NO_RANK
            if not live.all():
                stays = np.repeat(live, sizes)
                done.append((symbols[~stays], left[~live], sizes[~live]))
                symbols, ranks = symbols[stays], ranks[stays]
                left, sizes, lowest = left[live], sizes[live], lowest[live]
                if not len(left):
                    break
            symbols, ranks, sizes = self._merge_round(symbols, ranks, sizes, lowest)
        return _in_order(done, len(words.offsets) - 1)

    def _merge_round(self, symbols, ranks, sizes, lowest):
        word = np.repeat(np.arange(len(sizes)), sizes)
        at = np.flatnonzero(ranks == lowest[word])
        # In a run such as "aaa" the same pair overlaps itself: every second one merges.
        new_run = np.concatenate([[True], np.diff(at) > 1])
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
        symbols[at] = self.symbols[lowest[word[at]]]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        sizes = sizes - np.bincount(word[at], minlength=len(sizes))
        symbols, ranks = symbols[stays], ranks[stays]
        merged = at - np.arange(len(at))
        changed = np.concatenate([merged, merged[merged > 0] - 1])
        changed = changed[changed < len(symbols) - 1]
        ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        ranks[np.cumsum(sizes) - 1] = _NO_RANK
        return symbols, ranks, sizes


def _in_order(done: list[tuple[np.ndarray, np.ndarray, np.ndarray]], words: int) -> Lists:
    """Finished words put back into their order."""
    lengths = np.zeros(words, np.int64)
    if not done:
        return Lists.of_lengths(np.zeros(0, np.int64), lengths)
    values, word, sizes = (np.concatenate(x) for x in zip(*done, strict=True))
    found = Lists.of_lengths(values, sizes).take(np.argsort(word))
    lengths[word] = sizes
    return Lists.of_lengths(found.values, lengths)


def _splitting(stored: dict) -> tuple[bool, str]:
    """Whether text is composed and lowered first, and the pattern of its words."""
    normalizer, splitter = stored["normalizer"], stored["pre_tokenizer"]
    if not normalizer and splitter["type"] == "ByteLevel":
        return False, WORD_PATTERN
    steps = [s["type"] for s in (normalizer or {}).get("normalizers", [])]
    splitters = splitter.get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splitters] != ["Split", "ByteLevel"]:
        raise ValueError("this kind of tokenizer isn't supported")
    return True, splitters[0]["pattern"]["Regex"]


def _with_end(texts: Lists, end_id: int) -> Lists:
    values = np.insert(texts.values, texts.offsets[1:], end_id)
    return Lists(values, texts.offsets + np.arange(len(texts.offsets)))


class BytePairTokenizer:
    """A byte-level tokenizer read from a ``tokenizers`` JSON file.

    Two kinds are known: one splits text as it is by ``WORD_PATTERN``, the other
    composes characters, lowers case, keeps only what a pattern of its own
    matches and marks word ends.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, alphabet = stored["model"], byte_alphabet()
        self.lowers, pattern = _splitting(stored)
        vocabulary, suffix = dict(model["vocab"]), model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        if len(special) > 0x100 - FIRST_FREE_BYTE:
            raise ValueError("too many special tokens")
        size = max([*vocabulary.values(), *special.values()]) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges.of([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], size)
        self.symbol_of_byte = np.array([vocabulary.get(c, 0) for c in alphabet])
        self.symbol_of_last_byte = np.array([vocabulary.get(c + suffix, 0) for c in alphabet])
        for symbols in (self.symbol_of_byte, self.symbol_of_last_byte):
            symbols[FIRST_FREE_BYTE : FIRST_FREE_BYTE + len(special)] = [*special.values()]
        # Undecodable on purpose: only special tokens are written with these characters.
        self.mark_of_special = {s: chr(0xDC00 + FIRST_FREE_BYTE + k) for k, s in enumerate(special)}
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        byte_of = {c: b for b, c in enumerate(alphabet)}
        texts = [b""] * size
        for token, i in vocabulary.items():
            end = " " if suffix and token.endswith(suffix) else ""
            texts[i] = bytes(byte_of[c] for c in token.removesuffix(suffix)) + end.encode()
        for token, i in special.items():
            texts[i] = token.encode()
        self.text_of_token = pa.array(texts, pa.large_binary())
        self.find_words = regex.compile(pattern).findall

    def words(self, text: str) -> list[str]:
        if self.lowers:
            # Letter by letter, so a sigma at the end of a word is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.find_words(text)

    def split(self, chunk: str) -> list[str]:
        """The words of a chunk; a special token inside it is one word."""
        found, at = [], 0
        for match in self.special.finditer(chunk):
            found += [*self.words(chunk[at : match.start()]), self.mark_of_special[match[0]]]
            at = match.end()
        return found + self.words(chunk[at:])

    def encode(self, texts: pa.Array) -> Lists:
        """The token ids of each text; null counts as empty."""
        by_chunk, parts = self._encode_chunks(texts)
        return by_chunk.take(parts.codes).joined(parts.starts)

    def encode_documents(self, texts: pa.Array, end_id: int) -> Lists:
        """The ids of each text followed by ``end_id``; a null text is empty."""
        return _with_end(self.encode(texts), end_id)

    def encode_sentences(self, texts: pa.Array, end_id: int) -> tuple[Lists, np.ndarray]:
        """As ``encode_documents``, and where sentences end: positions among all ids in a row."""
        by_chunk, parts = self._encode_chunks(texts)
        in_order = by_chunk.take(parts.codes)
        spelled, edges = text_buffer(parts.distinct)
        closes = np.isin(spelled[edges[1:] - 1], _SENTENCE_ENDS)
        closing = np.flatnonzero(closes[parts.codes])
        # One end id goes behind each text, so text k moves by k.
        texts_before = np.searchsorted(parts.starts[1:], closing, "right")
        return _with_end(in_order.joined(parts.starts), end_id), in_order.offsets[closing + 1] + texts_before

    def _encode_chunks(self, texts: pa.Array) -> tuple[Lists, Chunked]:
        data, offsets = text_buffer(texts)
        parts = chunked(data, offsets, word_edges(data))
        whole = data.tobytes()
        split_chunk = self.split if any(s.encode() in whole for s in self.mark_of_special) else self.words
        number: dict[str, int] = {}
        words, lengths = [], []
        for chunk in parts.distinct.to_pylist():
            split = split_chunk(chunk.decode())
            lengths.append(len(split))
            words += [number.setdefault(w, len(number)) for w in split]
        encoded = [w.encode("utf-8", "surrogateescape") for w in number]
        spelled = Lists.of_lengths(
            np.frombuffer(b"".join(encoded), np.uint8), np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        symbols, last = self.symbol_of_byte[spelled.values], spelled.offsets[1:] - 1
        symbols[last] = self.symbol_of_last_byte[spelled.values[last]]
        by_word = self.merges.apply(Lists(symbols, spelled.offsets)).take(np.array(words, np.int64))
        return by_word.joined(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])), parts

    def decode(self, ids: Lists) -> list[str]:
        """The text of each list of token ids; bytes that aren't UTF-8 become U+FFFD."""
        texts = self.text_of_token.take(pa.array(ids.values))
        _, edges, data = texts.buffers()
        edges = np.frombuffer(edges, np.int64)[: len(texts) + 1][ids.offsets].tolist()
        data = data.to_pybytes() if data else b""
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=4)
def load(path: str) -> BytePairTokenizer:
    """The tokenizer of a file, read once per process."""
    return BytePairTokenizer(path)

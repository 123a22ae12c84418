"""Exact and near duplicates against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, simhash
from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import new_folder

SCHEMA = "doc_id long, text string, fingerprint string, key long"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(7)
    words = ["alpha", "Beta", "gamma", "DELTA", "épée", "Éa", "x\ty", "omega,"]
    found: list[str | None] = [None, "", "  \n", "one", "One", "one two", "É", "é"]
    for _ in range(40):
        base = [pick.choice(words) + str(pick.randint(0, 99)) for _ in range(150)]
        for _ in range(pick.choice([1, 2, 25])):
            copy = base.copy()
            if pick.random() < 0.7:
                copy[pick.randrange(150)] = "changed"
            found.append(" ".join(copy))
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA).repartition(3)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def one_of_seven(content):
    """A hash with many collisions, all of them among its last bits."""
    return F.pmod(F.xxhash64(content), F.lit(7))


@pytest.mark.parametrize(
    ("bucket_entries", "hash_text"), [(1_000_000, F.xxhash64), (10, F.xxhash64), (1, F.xxhash64), (2, one_of_seven)]
)
def test_exact_groups(spark, docs, texts, bucket_entries, hash_text):
    path = new_folder(spark, "index-test")
    exact_dedup.write_index(docs, path, bucket_entries, hash_text)
    index = exact_dedup.read_index(spark, path)
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(lowered(t), []).append(i)
    expected = [
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    ]
    assert sorted(map(tuple, exact_dedup.look_up(docs, index, hash_text).collect())) == sorted(expected)
    sizes = [r["n"] for r in index.groupBy("bucket").agg(F.count_distinct("key").alias("n")).collect()]
    assert index.count() == len(groups)
    assert max(sizes) <= bucket_entries
    # A bucket has one owner.
    places = index.select("bucket", F.input_file_name().alias("file")).distinct()
    assert places.count() == len(sizes)
    assert bucket_entries < 1_000_000 or len(sizes) <= 2


def test_the_directory_grows_as_deep_as_it_must(spark):
    # Hashes that differ only behind their first 40 bits.
    keys = spark.range(64).select((F.col("id") * (1 << 18)).alias("key"))
    bits = exact_dedup._depth(keys, 4)
    assert bits == 64 - 20
    assert exact_dedup.directory(keys, bits, 4).select("bucket").distinct().count() == 16


def test_an_index_of_no_texts(spark, docs):
    path = new_folder(spark, "index-test")
    exact_dedup.write_index(docs.limit(0), path)
    assert exact_dedup.look_up(docs.limit(0), exact_dedup.read_index(spark, path)).count() == 0


def test_ordinary_tables_split_into_buckets(spark):
    path = new_folder(spark, "index-test")
    exact_dedup.write_index(spark.range(100_000).selectExpr("id AS doc_id", "string(id) AS text"), path)
    index = exact_dedup.read_index(spark, path)
    assert index.count() == 100_000
    assert index.select("bucket").distinct().count() >= 5


def slow_fingerprint(text: str) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(docs, texts):
    prints = {i: slow_fingerprint(lowered(t)) for i, t in texts.items()}
    lowest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if lowest[b] < lowest[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    lowest[a], changed = lowest[b], True
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3).collect()
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", lowest[i]) for i, p in prints.items()}
    assert len(set(lowest.values())) < len(texts) - 20


@pytest.mark.parametrize("max_bits", [1, 3, 6])
def test_links_connect_all_near_prints(spark, max_bits):
    pick = random.Random(max_bits)
    prints = {0, 1, (1 << 64) - 1}
    for _ in range(60):
        base = pick.getrandbits(64)
        for _ in range(pick.choice([1, 12])):
            prints.add(base ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, max_bits + 1))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame(list(zip(signed, range(len(signed)))), "fingerprint long, node long")
    group = list(range(len(signed)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    values = [p % (1 << 64) for p in signed]
    for r in simhash.near_links(frame, max_bits).collect():
        assert (values[r["a"]] ^ values[r["b"]]).bit_count() <= max_bits
        group[root(r["a"])] = root(r["b"])
    for a in range(len(values)):
        for b in range(a):
            assert (values[a] ^ values[b]).bit_count() > max_bits or root(a) == root(b)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 460)] + [(9, 9), (3, 2), (2, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 141)}, **{k: 7 for k in range(200, 460)}, 3: 2}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = new_folder(spark, "index-test")
    exact_dedup.write_index(none, path)
    assert exact_dedup.look_up(none, exact_dedup.read_index(spark, path)).count() == 0
    assert simhash.near_duplicates(none, 3, 3).count() == 0

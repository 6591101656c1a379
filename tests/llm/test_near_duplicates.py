"""Fingerprints, Golay keys and near-duplicate groups against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from lakeworks.llm.components import connected_components
from lakeworks.llm.golay import nearest_codewords
from lakeworks.llm.near_duplicates import fingerprint_keys, keep_first_of_groups, near_duplicate_groups, text_fingerprint


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """Union of all pairs at most 3 bits apart; the smallest id names a group."""
    prints = [plain_fingerprint(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                parent[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, f"{prints[i]:016x}", least[find(i)]) for i, (doc, _) in enumerate(rows))


def test_codewords_are_nearest():
    vectors = np.random.default_rng(1).integers(0, 1 << 24, 300)
    every = np.arange(4096) << 12 | __import__("lakeworks.llm.golay", fromlist=["_tables"])._tables()[0]
    indices, count = nearest_codewords(vectors)
    for v, found, n in zip(vectors, indices, count):
        away = np.bitwise_count(every ^ v)
        assert sorted(found[:n]) == np.flatnonzero(away == away.min()).tolist()


@pytest.mark.parametrize("segments", [3, 4])
def test_close_fingerprints_share_a_key(segments):
    rng = random.Random(5)
    for _ in range(1500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        rows, keys = fingerprint_keys(np.array([a, b], np.uint64), 3, segments)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_components_of_long_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(1, 200)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    odd = [(None, 5), (7, None), (2000, 2000), (1, 2), (2, 1)]
    got = connected_components(spark.createDataFrame(path + hub + odd, "u long, v long")).collect()
    assert sorted(map(tuple, got)) == [(i, 1) for i in range(2, 201)] + [(1000 + i, 1000) for i in range(1, 300)]


def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([3, 30, 300]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            rows.append((" ".join(copy)))
    rows += [None, "", " \t\n", "One", "one", "one\x0btwo", "One two", "é É ü", " a b", "x " * 50_000]
    rng.shuffle(rows)
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component_id string, fp int")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == plain_groups(rows)


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    repeated = rows + rows[:5] + [(None, "alone")]
    docs = spark.createDataFrame(repeated, "doc_id long, text string")
    kept = keep_first_of_groups(docs)
    assert kept.columns == ["doc_id", "text"]
    want = {least for _, _, least in plain_groups(rows)}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert text_fingerprint(None) == 0

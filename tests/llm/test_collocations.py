"""Collocations against reference SQL, and against a plain count with many small shards."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeworks.llm import collocations
from lakeworks.llm.collocations import MINE_COLLOCATIONS_SQL, mine_collocations, phrase_counts, run_mine_collocations
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(run_mine_collocations(spark, root), root, MINE_COLLOCATIONS_SQL)


def plain_counts(rows, min_count):
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update((lang, " ".join(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return {(*key, count, totals[key[0]]) for key, count in found.items() if count >= min_count}


def test_many_small_shards(spark):
    rng = random.Random(13)
    words = ["New", "york", "CITY", "Été", " ", "x\x1fy", "\U0001F600", "a", "the"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!?", "\x0b"]
    rows = [(rng.choice(["en", "en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(40)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("de", "..."), ("", "New york " * 30), ("en", "same words again " * 5000)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, total int, phrase string").repartition(5)
    for min_count, shard_words in ((20, 50), (20, 10**6), (3, 300)):
        got = phrase_counts(docs, min_count=min_count, shard_words=shard_words)
        assert {tuple(r) for r in got.collect()} == plain_counts(rows, min_count)


def test_shared_bits_add_nothing(spark):
    # With 2^15 bits for everything, many phrases share a bit with a candidate.
    rng = random.Random(1)
    rows = [("en", " ".join(f"w{int(rng.paretovariate(0.7)) % 4000}" for _ in range(200))) for _ in range(200)]
    got = phrase_counts(spark.createDataFrame(rows, "lang string, text string"), min_count=10, slot_bits=15)
    assert {tuple(r) for r in got.collect()} == plain_counts(rows, 10)


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = [("en", "a b", 3 * 10**12, 10**14), ("en", "a", 10**13 + 7, 10**14), ("en", "b", 10**13 + 9, 10**14)]
    row = collocations.score_collocations(spark.createDataFrame(counts, "lang string, phrase string, count long, total long")).first()
    assert row.score == 1000 * 3 * 10**12 * 10**14 // ((10**13 + 7) * (10**13 + 9))


def test_longer_phrases_are_counted_from_kept_parts():
    ids = np.array([1, 2, 3, 0, 1, 2, 3, 0, 2, 3, 4, 0])
    got = {(length, tuple(ids[p:p + length])): int(n) for length, places, counts in collocations.count_phrases(ids, 3, lambda _, __, c: c > 1) for p, n in zip(places, counts)}
    assert got == {(1, (1,)): 2, (1, (2,)): 3, (1, (3,)): 3, (2, (1, 2)): 2, (2, (2, 3)): 3, (3, (1, 2, 3)): 2}


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrases_sorted_in_parts(monkeypatch):
    ids = np.random.default_rng(4).zipf(1.4, 20_000).clip(0, 500).astype(np.int32) - 1

    def counted():
        found = collocations.count_phrases(ids, 4, lambda _, __, counts: counts >= 5)
        return sorted((*map(int, ids[p:p + length]), int(n)) for length, places, counts in found for p, n in zip(places, counts))

    at_once = counted()
    monkeypatch.setattr(collocations, "SORTED_AT_ONCE", 700)
    assert counted() == at_once and len(at_once) > 500

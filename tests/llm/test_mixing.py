"""Targets against a step-by-step sharing; copies against their rates."""

import random
from collections import Counter

import pytest

from lakeworks.llm.mixing import measure_mix, mix_documents


def plain_targets(sizes):
    """Share by weight, cut what exceeds three times a source's size, and share the excess again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full, rest = dict.fromkeys(names, 0.0), set(), float(sum(sizes.values()))
    while rest > 1e-6:
        open_weight = sum(weight[s] for s in names if s not in full)
        for s in names:
            if s not in full:
                target[s] += rest * weight[s] / open_weight
        rest = 0.0
        for s in names:
            if target[s] > 3 * sizes[s]:
                rest += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                full.add(s)
    return target


def corpus():
    rng = random.Random(7)
    names = ["a", "B", "é", None, "tiny", "z", "empty", ""]
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(names[:4]), "extra", i) for i in range(3000)]
    return rows + [(5000 + i, "one\ttwo\x0bthree\x1cx", s, None, 1) for i, s in enumerate(["tiny", "z", ""])] + [(6000, None, "empty", None, 1), (6001, "", "empty", None, 2)]


SCHEMA = "doc_id long, text string, source string, target string, copies long"


def test_mix_comes_near_its_targets(spark):
    rows = corpus()
    got = {r.doc_id: r for r in measure_mix(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    sizes = Counter()
    size = {d: len((t or "").replace("\x0b", " ").replace("\x1c", "_").split()) for d, t, *_ in rows}
    for doc, _, source, *_ in rows:
        sizes[source] += size[doc]
    want = plain_targets(sizes)
    taken = Counter()
    for doc, _, source, *_ in rows:
        r = got[doc]
        assert (r.size, r.source_size) == (size[doc], sizes[source]) and r.target == pytest.approx(want[source])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[source] += r.taken
    for source in ("a", "B", "é", None):
        assert taken[source] == pytest.approx(want[source], rel=0.01)
    again = measure_mix(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {r.doc_id: r.taken for r in again} == {d: r.taken for d, r in got.items()}


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    mixed = mix_documents(docs)
    assert mixed.schema == docs.schema
    want = {r.doc_id: r.taken // r.size for r in measure_mix(docs).collect() if r.size}
    counts = Counter(r.doc_id for r in mixed.collect())
    assert all(counts[d] == n for d, n in want.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert measure_mix(docs).count() == mix_documents(docs).count() == 0

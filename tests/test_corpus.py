"""Corpus operators against plain Python on small rows."""

from __future__ import annotations

import hashlib
import json
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from lakeworks.operators import corpus as c
from lakeworks.plans.corpus import build_finetune_dataset


def nearest(vectors, k):
    """Every valid vector's k most similar ones with the same label, by brute force."""
    valid = {i: (label, np.array(v, float) / np.linalg.norm(v)) for i, v, label in vectors
             if v is not None and None not in v and np.isfinite(v).all() and np.linalg.norm(v) > 0}
    out = {}
    for i, (label, v) in valid.items():
        ranked = sorted((-round(float(v @ w), 9), j) for j, (other, w) in valid.items() if other == label and j != i)
        out.update({(i, rank): (j, -score) for rank, (score, j) in enumerate(ranked[:k], 1)})
    return out


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=4).astype(np.float32)], i % 3) for i in range(90)]
    rows += [(100, [float("nan"), 1.0, 1.0, 1.0], 0), (101, [float("inf"), 1.0, 1.0, 1.0], 0), (102, [0.0] * 4, 0), (103, None, 0), (104, [1.0, None, 1.0, 1.0], 0),
             (105, [1.0] * 4, 7), (106, rows[0][1], 0), (107, rows[0][1], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for block_rows in (7, 2048):
        got = {(r.query_id, r.rank): (r.vec_id, round(r.score, 9)) for r in c.retrieve_top_k(vectors, k=5, dim=4, block_rows=block_rows).collect()}
        want = nearest(rows, 5)
        assert got.keys() == want.keys() and all(got[q][0] == want[q][0] and abs(got[q][1] - want[q][1]) < 1e-6 for q in want)


def test_refresh_encodes_only_what_changed(spark):
    text = " ".join(f"w{i}" for i in range(230))
    before = spark.createDataFrame([(1, text), (2, "same"), (3, "old"), (9, "deleted")], "doc_id long, text string")
    now = spark.createDataFrame([(1, text), (2, "same"), (3, "Old"), (4, "new"), (5, None)], "doc_id long, text string")
    encoder = c.hashed_bag_of_words(8)
    index = c.refresh_index(c.empty_index(spark), before, encoder)
    got = c.refresh_index(index, now, encoder)
    assert sorted((r.doc_id, r.chunk_index, r.embedded) for r in got.collect()) == [(1, 0, False), (1, 1, False), (2, 0, False), (3, 0, True), (4, 0, True)]
    scratch = c.refresh_index(c.empty_index(spark), now, encoder)
    assert got.drop("embedded").exceptAll(scratch.drop("embedded")).count() == 0 and scratch.count() == 5


def test_duplicates_and_chunks(spark):
    texts = ["One  two", "one TWO ", "Café", "CAFÉ", None, None, "", " 　\n", " ".join(map(str, range(350))), " ".join(map(str, range(351)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(i if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split()), []).append(i)
    assert {(r.doc_id, r.group_size) for r in c.dedupe_corpus(docs).collect()} == {(min(g), len(g)) for g in groups.values()}
    want = set()
    for i, t in enumerate(texts):
        words = (t or "").split()
        want |= {(i, k, " ".join(words[150 * k:150 * k + 200])) for k in range(len(words)) if k == 0 or 150 * k + 50 < len(words)}
    assert {(r.doc_id, r.chunk_index, r.chunk_text) for r in c.chunk_documents(docs).collect()} == want


def test_finetune_lines(spark):
    turns = [(1, 2, "assistant", 'quote " and \n'), (1, 1, "user", "made-up question é"), (1, 3, None, "x"), (2, 1, "user", None)]
    lines = c.finetune_lines(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns, json.loads(r.line)) for r in lines] == [
        (1, 2, {"messages": [{"role": "user", "content": "made-up question é"}, {"role": "assistant", "content": 'quote " and \n'}]})]


def test_distant_groups_are_skipped(spark):
    """Vectors in clusters: same neighbours as brute force, from a small share of the block pairs."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(12, 8)) * 10
    rows = [(i, [float(x) for x in (middles[i % 12] + rng.normal(size=8) * 0.2).astype(np.float32)], "all") for i in range(1200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    got = {(r.query_id, r.rank): (r.vec_id, round(r.score, 9)) for r in c.retrieve_top_k(vectors, k=5, dim=8, block_rows=40).collect()}
    want = nearest(rows, 5)
    assert got.keys() == want.keys() and all(abs(got[key][1] - want[key][1]) < 1e-8 for key in want)
    blocks, centres = c.group_vectors(vectors.selectExpr("vec_id AS _id", "embedding AS _v", "label AS _g"), 40)
    searched = c.blocks_to_search(blocks, c.search_own_blocks(blocks, centres, 5)).count()
    count = blocks.select("_c", "_p").distinct().count()
    assert searched < 0.3 * count * (count - 1)


def test_finetune_sets_hold_no_repeats_or_personal_data(spark, tmp_path):
    """Chat turns and addresses are made up for the test."""
    turns = [(1, 1, "user", "Write to ann@example.com"), (1, 2, "assistant", "Done"), (2, 1, "user", "write  to bob@example.org"), (2, 2, "assistant", "DONE"),
             (3, 1, "user", "Write to ann@example.com"), (4, 1, "assistant", "Write to ann@example.com"), (4, 2, "assistant", "Done"), (5, 1, None, "x"), (6, 1, "user", ""),
             (7, 2, "assistant", "Done"), (7, 1, "user", "Write to cy@example.com")]
    made = build_finetune_dataset(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), str(tmp_path / "set"), "made up", seed=1)
    rows = {r.conv_id: r for r in made.collect()}
    assert sorted(rows) == [1, 3, 4, 6] and not any("example" in r.line for r in rows.values())
    assert [m["role"] for m in json.loads(rows[4].line)["messages"]] == ["assistant", "assistant"]
    written = spark.read.text(str(tmp_path / "set" / "jsonl")).collect()
    assert sorted((r.dataset, r.value) for r in written) == sorted((r.dataset, r.line) for r in rows.values())
    assert {(r.source, r.seed) for r in spark.read.json(str(tmp_path / "set" / "origin")).collect()} == {("made up", 1)}

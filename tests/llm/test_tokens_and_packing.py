"""Packing and edit-aware counts against the plain tokenizer."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeworks.llm.packing import Limits, pack_documents
from lakeworks.llm.token_counts import CountedText, count_tokens, cut_leaves, edited, edited_text, recount, token_tree
from lakeworks.llm.tokens import load_encoding, ranks_path


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def texts():
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "\t ", "é", "ß", "it's", "12", "!?", " ", " ", "漢字", "\x1c", "<|endoftext|>", " a", "mail@example.org"]
    made = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 20, 900]))) for _ in range(60)]
    return made + [None, "", " ", "x" * 30_000, "a b " * 5_000, made[0], made[0]]


def test_pieces_restore_every_document(spark, plain):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    limits = Limits(tokens=256, segments=5, loss_tokens=256)
    pieces = pack_documents(docs, limits=limits).collect()
    found, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        found.setdefault(p.doc_id, []).append((p.start, ids.tolist(), p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(found) == len(rows)
    for doc, text in rows:
        want, got = plain(text or "") + [1], []
        for start, ids, total in sorted(found[doc]):
            assert start == len(got) and total == len(want)
            got += ids
        assert got == want
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert len(parts) <= limits.segments and size <= limits.tokens and size & (size - 1) == 0


def test_limits_on_loss_bearing_tokens(spark):
    # Prompts and answers made up for the test.
    rows = [(i, "question " * (i % 40), "answer " * (i % 90)) for i in range(200)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    pieces = pack_documents(docs, limits=Limits(128, 4, 60), prompt_col="prompt").collect()
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    loss, count = {}, {}
    for p in pieces:
        loss[p.sequence_id] = loss.get(p.sequence_id, 0) + p.loss_tokens
        count[p.sequence_id] = count.get(p.sequence_id, 0) + 1
    assert max(loss.values()) <= 60 and max(count.values()) <= 4


def test_leaves_are_encoded_alone(plain):
    for text in texts():
        leaves = list(cut_leaves(text or "", 7))
        assert "".join(leaves) == (text or "")
        assert [i for leaf in leaves for i in plain(leaf)] == plain(text or "")


def test_counts_follow_random_edits(plain):
    encode, rng = load_encoding(ranks_path()).encode_ordinary, random.Random(4)
    for text in filter(None, texts()):
        for _ in range(4):
            cuts = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.choice([1, 2, 5])))
            edits = [(a, b, rng.choice(["", " ", "new", " new words ", "\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
            leaves = list(cut_leaves(text, 16))
            counted = CountedText(text, list(map(len, leaves)), [len(encode(x)) for x in leaves], encode)
            counted.apply(edits)
            want = text
            for a, b, new in sorted(edits, reverse=True):
                want = want[:a] + new + want[b:]
            assert counted.text == want == edited(text, edits)
            assert counted.tree.total() == len(plain(want)) == sum(counted.lengths["tokens"])


def test_rounds_of_edits(spark, plain):
    long = " ".join(f"word{i}" for i in range(3000))
    rounds = [[(5, 9, "new words"), (20, 20, " and")], [(0, 1, ""), (2000, 2600, "x")], None, [(4, 5, "\n\n")]]
    kind = "array<struct<start:int,end:int,text:string>>"
    frame = spark.createDataFrame([(long, *rounds), (None, *[None] * 4), ("", *[[(0, 0, "a b")], None, [(1, 1, "c")], []])],
                                  "text string, " + ", ".join(f"e{i} {kind}" for i in range(4)))
    frame = frame.withColumn("tree", token_tree(F.col("text")))
    for i in range(4):
        frame = frame.withColumn("after", recount(F.col("text"), F.col("tree"), F.col(f"e{i}"))).withColumn("text", edited_text(F.col("text"), F.col(f"e{i}")))
        frame = frame.withColumn("tree", F.struct("after.chars", "after.tokens")).withColumn(f"n{i}", F.col("after.n_tokens")).withColumn(f"cost{i}", F.col("after.encoded_chars"))
        got = frame.select("text", f"n{i}", f"cost{i}").collect()
        assert [r[1] for r in got] == [len(plain(r.text or "")) for r in got]
        assert got[0][2] < 3000
    assert got[0].text.startswith("ord0\n\n" + "ew words") and got[2].text == "ac b"


def test_counts_of_documents(spark, plain):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, "same line\nsame line\nwrite to me@example.org now"), (2, None), (3, ""), (None, "a"), (5, long + "\nend\nend"), (5, long)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = ["same line\nwrite to [email] now", "", "", "a", long + "\nend", long]
    assert [r.n_tokens for r in got] == [len(plain(t or "")) for _, t in rows]
    assert [r.n_tokens_edited for r in got] == [len(plain(t)) for t in want]
    assert 0 < got[4].encoded_chars < 2_000
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_checksum_matches_little_endian_ids(spark, plain):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = pack_documents(docs).selectExpr("sum(length) n", "min(crc32(ids)) c", "count(*) k").first()
    ids = np.array(plain("some words") + [1], "<u4")
    assert row.n == len(ids) and (row.k > 1 or row.c == zlib.crc32(ids.tobytes()))


def test_short_documents_fill_sequences(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(["word"] * rng.randrange(4, 40))) for i in range(20_000)], "doc_id long, text string").coalesce(1)
    lengths = [r[0] for r in pack_documents(docs).groupBy("sequence_id").agg({"length": "sum"}).select("sum(length)").collect()]
    assert sum(n < 2048 for n in lengths) <= 24 and sum(lengths) > 100 * 2048


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x")], "doc_id long, text string, length int, ids string")
    assert pack_documents(docs).agg({"length": "sum"}).first()[0] == 3
    assert pack_documents(docs.limit(0)).count() == 0

"""The chain's accuracy on held-out documents made up for the test."""

import random

from lakeworks.llm.toxicity import score_documents

RUDE = ["blorg", "snarfle", "vexcrumb"]


def corpus():
    """Invented prose; a third of the loud texts, and no calm one, hold invented insults."""
    rng, rows = random.Random(5), []
    for i in range(2400):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 4))) for _ in range(rng.choice([10, 40, 200]))]
        loud = i % 2 == 0
        toxic = loud and i % 3 == 0
        words += ["shout", "hey"] * loud + rng.sample(RUDE, 2) * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(loud), int(toxic)))
    return rows


def test_chain_on_held_out_documents(spark):
    rows = corpus()
    odd = [(5000, None), (5001, ""), (None, "Blorg SNARFLE shout hey"), (5002, "calm " * 100_000), (3, rows[3][1])]
    docs = spark.createDataFrame([(d, t, "x") for d, t, *_ in rows] + [(*o, None) for o in odd], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(d, lo, tx) for d, _, lo, tx in rows if d % 5 < 3] + [(None, 1, 1), (4, None, 0)], "doc_id long, is_loud int, is_toxic int")
    got = score_documents(docs, labels, {"loud": "is_loud = 1", "toxic": "is_toxic = 1"}).collect()
    assert len(got) == len(rows) + len(odd)
    flagged = {r.doc_id: r.toxic for r in got}
    held_out = [(flagged[d], tx) for d, _, _, tx in rows if d % 5 >= 3]
    assert sum(f != tx for f, tx in held_out) <= 0.02 * len(held_out)
    assert flagged[None] and not any(flagged[d] for d in (5000, 5001, 5002))


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.toxic for r in score_documents(docs, labels, {"toxic": "toxic = 1"}).collect()] == [False, False]
    assert score_documents(docs.limit(0), labels, {"toxic": "toxic = 1"}).count() == 0

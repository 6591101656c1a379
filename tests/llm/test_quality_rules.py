"""Text statistics against plain loops; the forest on held-out made-up documents."""

import random
import re
from collections import Counter

from lakeworks.llm import quality_rules
from lakeworks.llm.quality_rules import COUNTS, judge_documents, keep_good_documents, text_statistics


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_loops():
    rng = random.Random(3)
    parts = ["a", "b", "c", " ", "\n", "\x0b", " ", "é", "#", "|", "\x1c", "\n\n", "A "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(300)]
    for text in [*texts, None, "", "\n\n", "a b c", "a a a a", "x y z x y z", "w " * 100_000]:
        assert text_statistics(text)[:5] == plain_statistics(text)


def test_texts_without_repeats_are_not_sorted(monkeypatch):
    def sorted_anyway(*_, **__):
        raise AssertionError("no window repeats")

    monkeypatch.setattr(quality_rules.np, "unique", sorted_anyway)
    assert text_statistics(" ".join(map(str, range(1000))))[4] == 0


def test_capitals_of_every_script():
    for text in ["", "aBC", "Été ÉTÉ", "ΑΒγ Ж ж", "漢字 A", "\U0001D400 \U00010400 Ⅷ Ⓐ ǅ", "\ud800 X"]:
        assert text_statistics(text)[COUNTS.index("n_upper")] == sum(c.isupper() for c in text)


def document(rng, junk):
    """Prose or junk made up for the test."""
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 200))]
    if junk:
        words = [w + rng.choice(["###", "$$$", "%%"]) for w in words] if rng.random() < 0.5 else [w.upper() + "|" for w in words]
    return " ".join(words)


def test_forest_finds_junk_and_keeps_prose(spark):
    rng = random.Random(8)
    rows = [(i, document(rng, i % 10 == 0), "s", "clash") for i in range(1500)]
    odd = [(2000, None, None, None), (2001, "", "s", None), (2002, "few words", "s", None), (None, document(rng, False), "s", None), (3, rows[3][1], "s", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, kept string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0), 0) for i in range(0, 1500) if i % 4 < 2] + [(None, 1, 0), (7, None, 0), (99999, 1, 0)], "doc_id long, quality int, toxic int")
    got = judge_documents(docs, labels, max_loss=0.01)
    assert set(COUNTS) < set(got.columns)
    verdict = [(r.doc_id, r.kept, r.base_failed) for r in got.collect()]
    held_out = [(d, kept) for d, kept, _ in verdict if d is not None and d < 1500 and d % 4 >= 2]
    assert sum(kept for d, kept in held_out if d % 10 == 0) == 0
    assert sum(not kept for d, kept in held_out if d % 10) <= 0.04 * len(held_out)
    assert all(failed and not kept for d, kept, failed in verdict if d is not None and d >= 2000)
    kept = keep_good_documents(docs, labels, max_loss=0.01)
    assert kept.schema == docs.schema and kept.count() == sum(k for _, k, _ in verdict)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "word " + " ".join(f"w{i}" for i in range(60))), (2, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in judge_documents(docs, labels).collect()] == [True, False]
    assert judge_documents(docs.limit(0), labels).count() == 0

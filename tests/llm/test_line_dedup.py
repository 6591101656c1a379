"""Passages planted in made-up documents, and documents that must stay as they are."""

import random

from lakeworks.llm.line_dedup import covering, cut_chunks, remove_repeated_passages


def line(rng, words):
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(5)) for _ in range(words))


def test_planted_passages_stay_once(spark):
    rng = random.Random(6)
    passages = [[line(rng, n) for n in sizes] for sizes in ([51], [26, 25], [17, 17, 17], [5] * 12, [1] * 60, [9, 40, 3], [60, 2, 60])]
    short = [line(rng, 12), line(rng, 12)]
    rows, want = [], []
    for doc in range(120):
        own = [line(rng, rng.randrange(1, 30)) for _ in range(6)]
        passage = passages[doc % 8] if doc % 8 < 7 else short
        at = rng.randrange(7)
        rows.append((doc, "\n".join(own[:at] + passage + own[at:]), "x", "clash"))
        want.append("\n".join(own if 8 <= doc and doc % 8 < 7 else own[:at] + passage + own[at:]))
    odd = [(500, None), (501, ""), (502, "\n\n"), (None, rows[0][1]), (503, rows[0][1]), (504, "same\n" * 20_000)]
    docs = spark.createDataFrame(rows + [(*o, None, None) for o in odd], "doc_id long, text string, source string, passages string")
    got = remove_repeated_passages(docs)
    assert got.schema == docs.schema
    text = {r.doc_id: r.text for r in got.collect()}
    assert [text[doc] for doc in range(120)] == want
    assert len(text) == 126 and text[500] is None and text[501] == "" and text[502] == "\n\n"
    assert text[None] == rows[0][1] and text[503] in ("", *want) and text[504] == "same\n" * 20_000


def test_partial_copies_don_t_hide_full_ones(spark):
    rng, rows, want = random.Random(3), [], []
    for group in range(40):
        passage = [line(rng, 14) for _ in range(4)]
        for held in (passage[1:], passage[:3], passage, passage, passage):
            before, after = [line(rng, rng.randrange(1, 20))], [line(rng, rng.randrange(1, 20))]
            first = len(rows) % 5 < 3
            rows.append((len(rows), "\n".join(before + held + after)))
            want.append("\n".join(before + (held if first else []) + after))
    # Two shared runs that are too short, next to each other, stay.
    parts = [[line(rng, 15) for _ in range(3)] for _ in range(2)]
    rows += [(1000, "\n".join(parts[0])), (1001, "\n".join(parts[1])), (1002, "\n".join(parts[0] + parts[1]))]
    want += [text for _, text in rows[-3:]]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == want


def test_chunks_cover_every_long_passage():
    rng = random.Random(5)
    for _ in range(300):
        lines = [rng.choice(["", " ", line(rng, rng.randrange(1, 70)), line(rng, rng.randrange(1, 9))]) for _ in range(rng.randrange(30))]
        first, last = sorted(rng.randrange(len(lines) + 1) for _ in range(2))
        chunks = cut_chunks(lines)
        inside = [c for c in chunks if first <= c.first and c.last <= last]
        lines_of = [{i for c in some for i in range(c[0], c[1])} for some in (inside, covering(inside))]
        assert lines_of[0] == lines_of[1]
        if sum(len(x.split()) for x in lines[first:last]) >= 50:
            assert {i for i in range(first, last) if lines[i].split()} <= lines_of[0]
        assert all(sum(len(x.split()) for x in lines[c.first:c.last]) >= 50 for c in chunks)


def test_chunks_don_t_shift():
    rng = random.Random(2)
    lines = [line(rng, rng.randrange(1, 12)) for _ in range(200)]
    own = {c.digest for c in cut_chunks(lines)}
    moved = {c.digest for c in cut_chunks([line(rng, 3), *lines[1:]])}
    assert len(own - moved) <= 4


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_very_common_passage(spark):
    rng = random.Random(7)
    passage = "\n".join(line(rng, 20) for _ in range(4))
    own = [line(rng, 5) for _ in range(1300)]
    docs = spark.createDataFrame([(i, f"{text}\n{passage}") for i, text in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert got == {i: f"{text}\n{passage}" if i == 0 else text for i, text in enumerate(own)}

"""Texts cut into prefix, middle and suffix, against reference SQL and by putting them together again."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from lakeworks.llm.fill_in_middle import FILL_IN_MIDDLE_SQL, fill_in_middle, restored, run_fill_in_middle
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(run_fill_in_middle(spark, root), root, FILL_IN_MIDDLE_SQL)


def rearranged(doc_id, text):
    """The same by list slices."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(lines)
    return (f"<S>{s}<P>{p}<M>{m}", "spm", len(lines)) if order % 100 < 50 else (f"<P>{p}<S>{s}<M>{m}", "psm", len(lines))


def test_odd_texts(spark):
    texts = [None, "", "\n", "\n\n\n", "no end", "a\r\nb\r\n", "$1 \\2\n{3}\n", "<P>\nx", "< P>\n<\n<S", "\U0001F600\n\u2028é\x00\n", "\x85\n\x0b\n",
             "short\n" * 200_000, "long " * 200_000, "long " * 100_000 + "\n" + "x"]
    rows = [(i, t, "clash", None) for t in texts for i in (1, 2, 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim_text string, n long")
    got = fill_in_middle(docs).withColumn("back", restored(F.col("fim_text"), F.col("fim_form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.fim_text, r.fim_form, r.fim_units) == rearranged(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_share_of_texts_and_other_units(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"))
    got = fill_in_middle(docs, unit=r"\S++\s*+", percent=30, suffix_first_percent=0)
    forms = {r.fim_form: r["count"] for r in got.groupBy("fim_form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 500 < forms["psm"] < 700
    assert got.filter((F.col("fim_units") != 4) | (restored(F.col("fim_text"), F.col("fim_form")) != F.col("text"))).count() == 0


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0

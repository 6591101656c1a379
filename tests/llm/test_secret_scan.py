"""Secrets planted in texts, and random-looking strings that are none. All values are made up for the tests."""

import base64
import hashlib
import random
import re
import uuid

from lakeworks.llm.secret_scan import find_secrets, known_patterns, run_find_secrets, secret_spans
from lakeworks.llm.tokens import load_encoding, ranks_path

rng = random.Random(11)


def key(size):
    return base64.b64encode(rng.randbytes(size)).decode().rstrip("=")


def encode(text):
    return load_encoding(ranks_path()).encode_ordinary(text)


def found(text):
    return [(kind, text[start:end]) for kind, start, end in secret_spans(text, encode)]


def test_fixed_patterns():
    assert found('password = "abcdef123456"') == [("assign", 'password = "abcdef123456')]
    assert found("Api_Key':'abcdefabcdef'") == [("assign", "Api_Key':'abcdefabcdef")]
    assert found("token: short") == [] and found("\u017fecret=abcdefghijklm") == [] and found("to\u212aen=abcdefghijklm") == []
    # A match that fails still takes its characters.
    assert found("token=secret:abcdefghijklmn") == []
    assert found("AKIA" + "Q7" * 7) == [("access", "AKIA" + "Q7" * 7)] and found("AKIA" + "Q" * 13) == []
    assert found("é0123456789abcdefg") == [("hex", "0123456789abcdef")]
    value = "0123456789abcdef" * 2
    assert found(f"token={value}") == [("assign", f"token={value}"), ("hex", value)]


def test_plain_version_of_the_fixed_patterns():
    parts = ["password", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCD1234", "deadbeef", "0123", "xyz", ".", "\n", "é"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        want = []
        for kind, pattern, group, least in (
                ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)):
            want += [(kind, *m.span()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert known_patterns(text) == want


def test_random_strings():
    for _ in range(200):
        secret = key(30)
        if any(c.isdigit() for c in secret):
            assert found(f"see {secret} here") == [("random", secret)]
    public = [hashlib.sha256(b"x").hexdigest().upper(), str(uuid.uuid4()).upper(), "sha512-" + key(48), "the_second_quarter_report_2024",
              "getElementsByClassName2ndVersion", "Rechtsschutzversicherungsgesellschaften", "2024-01-31T00:00:00-05:00",
              "https://example.com/articles/2024/05/how-to-write-better-tests"]
    for text in public:
        assert found(f"a {text} b") == [], text


def test_odd_rows(spark):
    long_text = "word " * 200_000 + "password=abcdefabcdefxyz" + " word" * 10 + "a1" * 500_000
    rows = [(1, None, "clash"), (2, "", "clash"), (3, long_text, None), (3, long_text, None), (None, "secret=abcdefghijkl", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret_spans string")
    got = find_secrets(docs).collect()
    spans = sorted((r.doc_id or 0, [tuple(s)[:2] for s in r.secret_spans]) for r in got)
    assert [s for s in spans if s[0] in (0, 1, 2)] == [(0, [("assign", 0)]), (1, []), (2, [])]
    assert spans[3] == spans[4] and spans[3][1][0] == ("assign", 1_000_000)
    assert find_secrets(docs.limit(0)).count() == 0


def test_query_over_all_documents(spark, medium):
    got = run_find_secrets(spark, medium)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = secret_spans(texts[r.doc_id], encode)
        fixed = [s for s in spans if s[0] != "random"]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in fixed) for kind in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in fixed).encode()).hexdigest()
        assert r.spans == ",".join("%s:%d:%d" % s for s in spans)

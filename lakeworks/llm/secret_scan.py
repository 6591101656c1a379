"""Finding secrets in texts: assignments, access keys, hex runs, and strings that a tokenizer finds random."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeworks.llm.tokens import load_encoding, ranks_path
from lakeworks.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# A secret's name, and the value given to it; letters of the name in either case.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE, MIN_ACCESS_KEY = 12, 18

# Strings that could be keys: long, with letters and digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LETTER, DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
# Random to look at, but public: digests of the usual lengths, UUIDs, integrity values.
KNOWN = re.compile(
    r"[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|sha(1|256|384|512)-[A-Za-z0-9+/]+=*")
# English and source code have 3 to 5 characters per token, random letters and digits 1.3 to 1.7.
MAX_CHARS_PER_TOKEN = 2.0
ENCODED_AT_ONCE = 1000


def known_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of assignments, access keys and hex runs; each kind leftmost first, without overlaps of its own."""
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    return spans + [("hex", *m.span()) for m in HEX_RUN.finditer(text)]


def chars_per_token(value: str, encode) -> float:
    """Characters per token; long values are encoded in parts, so that time stays linear."""
    return len(value) / sum(len(encode(value[i:i + ENCODED_AT_ONCE])) for i in range(0, len(value), ENCODED_AT_ONCE))


def random_strings(text: str, encode, max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Spans of strings with few characters per token, without known digests and identifiers."""
    return [("random", *m.span()) for m in CANDIDATE.finditer(text)
            if LETTER.search(m[0]) and DIGIT.search(m[0]) and not KNOWN.fullmatch(m[0])
            and chars_per_token(m[0], encode) < max_ratio]


def secret_spans(text: str | None, encode, max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) by start, then kind; random strings count where no other span touches them."""
    if not text:
        return []
    spans = known_patterns(text)
    extra = random_strings(text, encode, max_ratio)
    if extra and spans:
        taken = sorted(span[1:] for span in spans)
        extra = [e for e in extra if not any(start < e[2] and e[1] < end for start, end in taken)]
    return sorted(spans + extra, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, text_col: str = "text", ranks: str | None = None, max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with ``secret_spans``: kind, start and end (exclusive) of every secret, in code points.

    Null and empty texts have none. Rows stay as they are, repeated ones included; a column of the
    same name is replaced. Texts are read whole, in Arrow batches, and nothing is shuffled.
    """
    path = ranks_path(ranks)

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        encode = load_encoding(path).encode_ordinary
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, encode, max_ratio)] for t in texts])

    return docs.withColumn("secret_spans", spans(F.col(text_col)))


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_find_secrets(spark, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a checksum of the fixed patterns' spans, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secret_spans")
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans(spans).alias("spans"))

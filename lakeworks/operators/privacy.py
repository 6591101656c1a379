"""Privacy and governance operators: PII detection and masking, pseudonyms, access views, lineage."""

from __future__ import annotations

import datetime as dt
import hmac
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Detector patterns (Java regex syntax; \d, \b and [A-Za-z] are ASCII-only).
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
SSN_PATTERN = r"\b\d{3}-\d{2}-\d{4}\b"
ACCESS_KEY_PATTERN = r"\bAKIA[0-9A-Z]{16}\b"
CARD_PATTERN = r"\b(?:\d[ -]?){12,18}\d\b"

DETECTORS = {"email": EMAIL_PATTERN, "ssn": SSN_PATTERN, "access_key": ACCESS_KEY_PATTERN, "card": CARD_PATTERN}
# A literal every match of a kind contains: texts without it are skipped by a fast substring
# test before the regex runs (exactly the same results, far less regex work on clean text).
REQUIRED_LITERAL = {"email": "@", "access_key": "AKIA", "ssn": "-"}
# Masking order and the token each kind is replaced with.
MASKS = [("email", "[EMAIL]"), ("access_key", "[KEY]"), ("ssn", "[SSN]"), ("card", "[CARD]")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _luhn_valid(match: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(match, "[ -]", ""))


def _may_match(c: Column, kind: str) -> Column:
    literal = REQUIRED_LITERAL.get(kind)
    return c.contains(literal) if literal else c.isNotNull()


def count_matches(c: Column | str, kind: str) -> Column:
    """Non-overlapping matches of a detector in a text; cards must also pass the Luhn check."""
    c = _col(c)
    if kind == "card":
        found = F.regexp_extract_all(c, F.lit(CARD_PATTERN), 0)
        return F.size(F.filter(found, _luhn_valid)).cast("bigint")
    n = F.regexp_count(c, F.lit(DETECTORS[kind])).cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(_may_match(c, kind), n).otherwise(F.lit(0).cast("bigint"))


def scan_pii(df: DataFrame, source: str, key: Column, text: Column | str,
             kinds: Sequence[str] = tuple(DETECTORS)) -> DataFrame:
    """One finding row per (row, kind) with at least one match: source, row_key, kind, match_count."""
    t = _col(text)
    found = df.filter(t.isNotNull()).select(
        F.lit(source).alias("source"), key.cast("string").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), count_matches(t, k).alias("match_count"))
                            for k in kinds])).alias("f"))
    return found.select("source", "row_key", "f.kind", "f.match_count").filter(F.col("match_count") > 0)


def _replace_valid_cards(text: Column, token: str) -> tuple[Column, Column]:
    """Replace Luhn-valid card matches only: split around every match and rejoin."""
    matches = F.regexp_extract_all(text, F.lit(CARD_PATTERN), 0)
    pieces = F.split(text, CARD_PATTERN, -1)
    masked = F.transform(matches, lambda m: F.when(_luhn_valid(m), F.lit(token)).otherwise(m))
    joined = F.array_join(F.zip_with(pieces, F.concat(masked, F.array(F.lit(""))),
                                     lambda p, m: F.concat(p, F.coalesce(m, F.lit("")))), "")
    n = F.size(F.filter(matches, _luhn_valid)).cast("bigint")
    return F.when(text.isNull(), text).otherwise(joined), F.coalesce(n, F.lit(0).cast("bigint"))


def mask_pii(df: DataFrame, text: str, out: str = "masked_text", count: str = "masked_count") -> DataFrame:
    """Replace emails, access keys, SSNs and Luhn-valid cards, in that order, each pass on the
    previous pass's output; ``count`` is the total number of replacements."""
    cur = F.col(text)
    total = F.lit(0).cast("bigint")
    for kind, token in MASKS:
        if kind == "card":
            masked, n = _replace_valid_cards(cur, token)
        else:
            hit = F.coalesce(_may_match(cur, kind), F.lit(False))
            n = F.when(hit, F.regexp_count(cur, F.lit(DETECTORS[kind]))).otherwise(F.lit(0)).cast("bigint")
            masked = F.when(hit, F.regexp_replace(cur, DETECTORS[kind], token)).otherwise(cur)
        # Materialise each pass as a column so the next pass reads it instead of re-nesting.
        df = df.withColumns({f"_p_{kind}": masked, f"_t_{kind}": total + n})
        cur, total = F.col(f"_p_{kind}"), F.col(f"_t_{kind}")
    df = df.withColumns({out: cur, count: total})
    return df.drop(*[f"_p_{k}" for k, _ in MASKS], *[f"_t_{k}" for k, _ in MASKS])


def hmac_sha256_hex(value: Column, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA-256 of the UTF-8 text ``value`` under ``key``; null stays null.

    The key travels inside the function that runs in the tasks, so no plan, event log or output shows it.
    """

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.new(key, t.encode(), "sha256").hexdigest(), na_action="ignore")

    return digest(value)


def tokenize_columns(df: DataFrame, cols: Sequence[str], key: bytes, suffix: str = "_token") -> DataFrame:
    """Replace ``cols`` by keyed pseudonyms that still join across tables."""
    out = df
    for c in cols:
        out = out.withColumn(c + suffix, hmac_sha256_hex(F.col(c), key)).drop(c)
    return out


def apply_access_policy(df: DataFrame, row_rule: Column, clear: Sequence[str],
                        masked: Mapping[str, Column]) -> DataFrame:
    """A principal's view: rows passing ``row_rule``, granted columns in the clear, masked columns
    through their cell rule; every other column is absent (deny by default)."""
    visible = df.filter(row_rule)
    return visible.select(*[F.col(c) for c in clear], *[expr.alias(c) for c, expr in masked.items()])


def redact(c: Column | str, token: str = "REDACTED") -> Column:
    """A non-null value becomes ``token``; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.lit(token))


def column_match_fractions(df: DataFrame, table: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Per string column: the share of non-null values with at least one ``pattern`` match."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in cols:
        aggs.append(F.count(c).alias(f"n_{c}"))
        hit = F.col(c).contains("@") & F.col(c).rlike(pattern) if pattern == EMAIL_PATTERN else F.col(c).rlike(pattern)
        aggs.append(F.count_if(hit).alias(f"m_{c}"))
    row = df.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"n_{c}").alias("n"), F.col(f"m_{c}").alias("m")) for c in cols])).alias("x")).select("x.*")
    return long.select("table_name", "column_name",
                       F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("m") / F.col("n")).alias("match_fraction"))


def tag_columns(df: DataFrame, tags: Mapping[str, str], key: str = "sensitivity") -> DataFrame:
    """Attach a sensitivity tag to column metadata so later jobs can select columns by tag."""
    return df.select(*[F.col(c).alias(c, metadata={key: tags[c]}) if c in tags else F.col(c) for c in df.columns])


def stamp_lineage(df: DataFrame, source: str, run_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Add caller-supplied source, run id and ingestion instant to every row."""
    return df.withColumns({
        "_source": F.lit(source), "_run_id": F.lit(run_id),
        "_ingested_at": F.lit(ingested_at).cast("timestamp")})


def audit_access(log: DataFrame, by: Sequence[str] = ("principal", "resource", "action")) -> DataFrame:
    """Access counts, denials, first and last time and rows touched per principal/resource/action."""
    return log.groupBy(*by).agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count_if(F.col("outcome") == "denied").alias("denied"),
        F.min("accessed_at").alias("first_at"),
        F.max("accessed_at").alias("last_at"),
        F.sum("rows_touched").alias("rows_touched"),
    )


def apply_retention(df: DataFrame, ts: str, as_of: dt.date,
                    tiers: Sequence[tuple[int, str]] = ((30, "hot"), (90, "warm"), (365, "cold"))) -> DataFrame:
    """Assign each row to the first tier whose age limit (days) holds it; older rows expire."""
    age = F.datediff(F.lit(as_of), F.to_date(F.col(ts)))
    tier = None
    for limit, name in tiers:
        tier = F.when(age <= limit, F.lit(name)) if tier is None else tier.when(age <= limit, F.lit(name))
    return df.withColumn("age_days", age.cast("int")).withColumn("tier", tier).filter(F.col("tier").isNotNull())

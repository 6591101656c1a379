"""Text normalisation and parsing expressions; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens read as null in raw text exports (the pandas defaults in use),
# in addition to the empty string.
NULL_TOKENS = ("N/A", "NA", "n/a", "null", "NULL", "NaN", "nan", "None", "#N/A")

# Characters Python's str.strip() and str.split() treat as whitespace, as a Java regex class.
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A decimal number with optional sign, fraction and exponent (12.5, -3, .5, 1e3).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Empty strings and missing-value tokens (exact matches) become null."""
    c = _col(c)
    return F.when((c == "") | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def normalize_id(c: Column | str) -> Column:
    """Upper-case an identifier without trimming it."""
    return F.upper(_col(c))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normalize_email(c: Column | str, unicode_strip: bool = True) -> Column:
    """Strip, lower-case, and turn an empty result into null.

    ``unicode_strip=True`` strips every kind of Unicode whitespace (tabs, newlines,
    no-break spaces); ``False`` strips only U+0020 spaces, as SQL ``trim`` does.
    """
    c = _col(c)
    stripped = strip_unicode_space(c) if unicode_strip else F.trim(c)
    return F.nullif(F.lower(stripped), F.lit(""))


def normalize_status(c: Column | str) -> Column:
    """Map free-text equipment status onto operational, degraded, offline or unknown.

    Lower-case and keep only a-z, then: ``op``/``operational`` -> operational,
    starts with ``degrad`` -> degraded, contains ``off`` -> offline, anything else
    (null included) -> unknown.
    """
    s = F.regexp_replace(F.lower(_col(c)), "[^a-z]", "")
    return (
        F.when(s.isin("op", "operational"), F.lit("operational"))
        .when(s.startswith("degrad"), F.lit("degraded"))
        .when(s.contains("off"), F.lit("offline"))
        .otherwise(F.lit("unknown"))
    )


def parse_number(c: Column | str) -> Column:
    """Parse messy numeric text: keep digits, ``.`` and ``-``, then read a double.

    ``$1,234.50`` -> 1234.5, ``2.5 hrs`` -> 2.5; empty, ``abc`` or ``1.2.3`` -> null.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.\-]", "")
    return F.nullif(kept, F.lit("")).try_cast("double")


def parse_decimal_text(c: Column | str) -> Column:
    """Read trimmed text spelling a decimal number (sign, fraction, exponent) as a double.

    Anything else (``abc``, ``12,50``, empty) gives null.
    """
    t = strip_unicode_space(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def split_words(c: Column | str) -> Column:
    """Words: maximal runs of non-whitespace characters (Unicode whitespace separates)."""
    parts = F.split(_col(c), f"{UNICODE_SPACE}+")
    return F.filter(parts, lambda w: w != "")

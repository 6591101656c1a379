"""Rearranging documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

# A line with its end, or the last line without one. It never gives back what it took.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on the seed and the row's id alone (a null id counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINE, seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` with ``fim_units``, ``fim_form`` and ``fim_text``.

    A text is cut at two random places between its units (lines) into prefix, middle and suffix. The
    form ``psm`` puts them as prefix, suffix, middle; ``spm`` as suffix, prefix, middle; each part follows
    its mark. ``plain`` leaves the text alone: for empty and null texts (the latter become empty), for texts
    that hold a mark, and for all but ``percent`` of the others. ``suffix_first_percent`` of the rest are ``spm``.

    One match per text does the cut. Its pattern counts the units of the first two parts with possessive
    quantifiers, so the match never goes back and takes linear time on texts of any length.
    Columns with the names of the new ones are replaced. Equal ids are cut at equal draws.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    one, two, chosen, order = draws(id_col, seed)
    counted = docs.withColumns({"fim_text": text, "fim_units": F.regexp_count(text, F.lit(unit)).cast("long")})
    places = F.col("fim_units") + 1
    cuts = F.array_sort(F.array(one % places, two % places))
    plain = (F.col("fim_text") == "") | F.col("fim_text").rlike(ANY_MARK) | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    pattern = F.concat(F.lit(rf"(?s)\A((?:{unit}){{"), cuts[0].cast("string"), F.lit(rf"}}+)((?:{unit}){{"),
                       (cuts[1] - cuts[0]).cast("string"), F.lit("}+)(.*+)"))
    parts = F.when(F.col("fim_form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    return counted.withColumn("fim_form", form).withColumn(
        "fim_text", F.when(F.col("fim_form") == "plain", F.col("fim_text")).otherwise(F.regexp_replace("fim_text", pattern, parts)))


def parts_of(text: Column, form: Column) -> dict[str, Column]:
    """Prefix, middle and suffix of a rearranged text; null for plain ones."""
    parts = F.split(text, ANY_MARK)
    at = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return {name: F.when(form == "psm", parts[at["psm"][i]]).when(form == "spm", parts[at["spm"][i]])
            for i, name in enumerate(("prefix", "middle", "suffix"))}


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    return F.coalesce(F.concat(*parts_of(text, form).values()), text)


def run_fill_in_middle(spark, root: str) -> DataFrame:
    """Form and part lengths of every rearranged document, with checksums of its text and of the text restored from it."""
    done = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    text, form = F.col("fim_text"), F.col("fim_form")
    parts = parts_of(text, form)
    return done.select("doc_id", F.col("fim_units").alias("n"), form.alias("form"),
                       F.char_length(parts["prefix"]).cast("long").alias("prefix_chars"),
                       F.char_length(parts["middle"]).cast("long").alias("middle_chars"),
                       F.sha2(text, 256).alias("output_sha256"), F.sha2(restored(text, form), 256).alias("restored_sha256"))


# The same result in DuckDB, cutting the list of lines instead of matching.
FILL_IN_MIDDLE_SQL = r"""
WITH lines AS (
  SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS l,
    sha256('7:' || coalesce(CAST(doc_id AS VARCHAR), '')) AS h FROM documents),
drawn AS (
  SELECT *, len(l) AS n, CAST('0x' || h[1:8] AS BIGINT) % (len(l) + 1) AS x, CAST('0x' || h[9:16] AS BIGINT) % (len(l) + 1) AS y,
    CASE WHEN t = '' OR regexp_matches(t, '<[PSM]>') THEN 'plain'
      WHEN CAST('0x' || h[25:32] AS BIGINT) % 100 < 50 THEN 'spm' ELSE 'psm' END AS form FROM lines),
parts AS (
  SELECT *, array_to_string(l[1:least(x, y)], '') AS p, array_to_string(l[least(x, y) + 1:greatest(x, y)], '') AS m,
    array_to_string(l[greatest(x, y) + 1:], '') AS s FROM drawn)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(p) END AS prefix_chars,
  CASE WHEN form <> 'plain' THEN length(m) END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN t WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
    ELSE '<S>' || s || '<P>' || p || '<M>' || m END) AS output_sha256,
  sha256(t) AS restored_sha256
FROM parts
"""

"""Projection, filtering and cleansing operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.text import parse_decimal_text


def case_tiers(c: Column | str, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """First matching ``value > threshold`` branch in order, else ``default`` (null included)."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for limit, label in thresholds:
        expr = F.when(c > limit, F.lit(label)) if expr is None else expr.when(c > limit, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def resolve_choice(json_col: Column | str) -> tuple[Column, Column]:
    """Settle a JSON value that is sometimes a number and sometimes a string.

    Returns ``(source_type, value)``: ``number`` gives its value, ``string`` the
    decimal its trimmed text spells (else null), JSON null gives null.
    """
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    v = F.try_parse_json(c)
    kind = F.schema_of_variant(v)
    source = (
        F.when(v.isNull() | (kind == "VOID"), F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT"), F.lit("number"))
        .otherwise(F.lit("other"))
    )
    value = (
        F.when(source == "number", F.try_variant_get(v, "$", "double"))
        .when(source == "string", parse_decimal_text(F.try_variant_get(v, "$", "string")))
    )
    return source, value


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None,
                  keep: str = "first") -> DataFrame:
    """One row per key: ``any`` (no order needed), else the first or last row under ``order``."""
    if keep == "any":
        return df.dropDuplicates(list(keys))
    if not order:
        raise ValueError("an explicit order is needed to keep the first or last row")
    ordering = list(order) if keep == "first" else [o.desc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

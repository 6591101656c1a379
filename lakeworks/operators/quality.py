"""Data-quality rules, quarantine, reconciliation, trends, fail-closed promotion and table diffs.

Row-level rules are fused into one aggregate per table; rules that need a
grouping or a join (uniqueness, relationships) run as their own aggregate and
the reports are unioned, so a suite costs one pass per kind of rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.temporal import wall_clock


def completeness(df: DataFrame, cols: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Per column: non-null fraction (null for an empty input), passing only when strictly above."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])).alias("x"))
    metric = F.when(F.col("_rows") > 0, F.col("x.n") / F.col("_rows"))
    return long.select(F.lit("completeness").alias("rule"), F.col("x.column_name").alias("column_name"),
                       metric.alias("metric"), F.lit(threshold).alias("threshold"),
                       F.coalesce(metric > F.lit(threshold), F.lit(False)).alias("passed"))


def uniqueness(df: DataFrame, col: str, label: str | None = None) -> DataFrame:
    """Distinct non-null values occurring more than once, and the rows carrying them."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    dup = counts.filter(F.col("n") > 1).agg(F.count(F.lit(1)).alias("metric"),
                                             F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_rows"))
    return dup.select(F.lit("uniqueness").alias("rule"), F.lit(label or col).alias("column_name"),
                      F.col("metric").cast("bigint"), F.col("duplicate_rows").cast("bigint"),
                      F.lit(0).cast("bigint").alias("threshold"), (F.col("metric") == 0).alias("passed"))


@dataclass(frozen=True)
class ValidityRule:
    """A row-level validity rule: ``valid`` is evaluated on non-null values of ``column``."""

    rule: str
    column: str
    valid: Column


def allowed_values(column: str, values: Sequence) -> ValidityRule:
    return ValidityRule("allowed_values", column, F.col(column).isin(list(values)))


def value_range(column: str, low=None, high=None) -> ValidityRule:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) >= low)
    if high is not None:
        cond = cond & (F.col(column) <= high)
    return ValidityRule("range", column, cond)


def pattern(column: str, regex: str) -> ValidityRule:
    """Values matching a Java regex; anchor full matches with ``^...\\z`` (``$`` also matches
    before a trailing newline)."""
    return ValidityRule("pattern", column, F.col(column).rlike(regex))


def validity(df: DataFrame, rules: Sequence[ValidityRule]) -> DataFrame:
    """checked (non-null), invalid, metric (share valid, 1.0 when nothing checked) and passed per rule."""
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count(r.column).alias(f"c{i}"))
        aggs.append(F.count_if(F.col(r.column).isNotNull() & ~F.coalesce(r.valid, F.lit(False))).alias(f"i{i}"))
    row = df.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"),
                 F.col(f"c{i}").alias("checked"), F.col(f"i{i}").alias("invalid"))
        for i, r in enumerate(rules)])).alias("x")).select("x.*")
    metric = F.when(F.col("checked") == 0, F.lit(1.0)).otherwise(
        (F.col("checked") - F.col("invalid")) / F.col("checked"))
    return long.withColumn("metric", metric).withColumn("passed", F.col("invalid") == 0)


def accuracy(df: DataFrame, truth: DataFrame, keys: Sequence[str], col: str, min_share: float = 0.99,
             rule: str = "accuracy") -> DataFrame:
    """Share of rows whose ``col`` equals the source of truth (null-safe) among rows with a truth row."""
    t = truth.select(*keys, F.col(col).alias("_truth"))
    j = df.join(t, list(keys), "inner")
    out = j.agg(F.count(F.lit(1)).alias("compared"),
                F.count_if(F.col(col).eqNullSafe(F.col("_truth"))).alias("agreeing"))
    metric = F.when(F.col("compared") > 0, F.col("agreeing") / F.col("compared"))
    return out.select(F.lit(rule).alias("rule"), "compared", "agreeing", metric.alias("metric"),
                      F.coalesce(metric >= F.lit(min_share), F.lit(False)).alias("passed"))


def consistency(df: DataFrame, contradiction: Column, rule: str = "consistency") -> DataFrame:
    """Rows contradicting a cross-table predicate: checked, contradictions, share, passed when none."""
    out = df.agg(F.count(F.lit(1)).alias("checked"), F.count_if(contradiction).alias("contradictions"))
    metric = F.when(F.col("checked") > 0, F.col("contradictions") / F.col("checked"))
    return out.select(F.lit(rule).alias("rule"), "checked", "contradictions", metric.alias("metric"),
                      (F.col("contradictions") == 0).alias("passed"))


def freshness(df: DataFrame, by: Sequence[str], ts: str, as_of: dt.datetime, max_age_hours: float) -> DataFrame:
    """Newest ``ts`` at or before ``as_of`` per group, its age in hours, and whether it is fresh enough."""
    at = wall_clock(as_of)
    newest = df.filter(F.col(ts) <= at).groupBy(*by).agg(F.max(ts).alias("newest_ts"))
    age = F.timestamp_diff("MICROSECOND", F.col("newest_ts"), at) / F.lit(3.6e9)
    return newest.withColumn("age_hours", age).withColumn("passed", F.col("age_hours") <= max_age_hours)


def referential(child: DataFrame, fk: str, parent: DataFrame, pk: str, child_name: str) -> DataFrame:
    """Orphan foreign keys (non-null, no parent) with their row counts.

    Rows are counted per key first, so a frequent key is one row when the join shuffles it.
    """
    counts = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("asset_id")).agg(F.count(F.lit(1)).alias("row_count"))
    orphans = counts.join(parent.select(F.col(pk).alias("asset_id")), "asset_id", "left_anti")
    return orphans.select(F.lit(child_name).alias("child_table"), "asset_id", "row_count")


def quarantine_invalid(df: DataFrame, checks: Sequence[tuple[str, Column]], errors: str = "errors") -> DataFrame:
    """Add an array of the names of failed checks (in order); nothing is dropped."""
    flags = [F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in checks]
    return df.withColumn(errors, F.filter(F.array(*flags), lambda x: x.isNotNull()))


def split_valid(df: DataFrame, errors: str = "errors") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with reasons); together they are the whole input."""
    return df.filter(F.size(errors) == 0).drop(errors), df.filter(F.size(errors) > 0)


def suite_report(spark: SparkSession, parts: Sequence[DataFrame]) -> DataFrame:
    """Union rule reports of shape (rule, column_name, failing_rows) and add ``passed``."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def not_null_rules(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row.select(F.explode(F.array(*[F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                                                   F.col(c).alias("failing_rows")) for c in cols])).alias("x")
                      ).select("x.*")


def unique_rule(df: DataFrame, col: str) -> DataFrame:
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failing_rows")) \
        .select(F.lit("unique").alias("rule"), F.lit(col).alias("column_name"), "failing_rows")


def accepted_values_rule(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).alias("failing_rows")) \
        .select(F.lit("accepted_values").alias("rule"), F.lit(col).alias("column_name"), "failing_rows")


def relationship_rule(df: DataFrame, col: str, parent: DataFrame, pk: str) -> DataFrame:
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    orphans = counts.join(parent.select(F.col(pk).alias(col)), col, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows")) \
        .select(F.lit("relationship").alias("rule"), F.lit(col).alias("column_name"), "failing_rows")


def reconcile(source: DataFrame, target: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate the same control aggregates (rendered as text) on both sides and compare them."""
    names = list(checks)
    def side(df):
        return df.agg(*[checks[n].alias(n) for n in names])
    s, t = side(source), side(target)
    s_long = s.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("v"))
                                          for n in names])).alias("x")).select("x.*")
    t_long = t.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("v"))
                                          for n in names])).alias("x")).select("x.*")
    j = s_long.withColumnRenamed("v", "source_value").join(t_long.withColumnRenamed("v", "target_value"),
                                                          "check_name", "full_outer")
    return j.withColumn("passed", F.col("source_value").eqNullSafe(F.col("target_value")))


def metric_trend(metrics: DataFrame, order: str, value: str, window: int = 7, limit: float = 0.05,
                 rise: float = 1.5) -> DataFrame:
    """Trailing mean of ``value`` over the previous ``window`` batches (excluding the current one)
    and a breach flag: above ``limit``, or above ``rise`` times the trailing mean.

    The window runs over the per-batch metrics table, one row per batch.
    """
    w = Window.orderBy(order).rowsBetween(-window, -1)
    ma = F.avg(value).over(w)
    out = metrics.withColumn(f"{value.replace('_rate', '')}_ma{window}", ma)
    ma_col = F.col(f"{value.replace('_rate', '')}_ma{window}")
    return out.withColumn("breach", (F.col(value) > limit) | (ma_col.isNotNull() & (F.col(value) > rise * ma_col)))


def compare_tables(got: DataFrame, expected: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   float_tolerance: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per compared column, the number of keys in both tables whose values differ; plus
    ``_missing`` (expected keys absent from got) and ``_extra`` (got keys absent from expected).

    Nulls equal nulls. ``float_tolerance[col] = (abs, rel)`` accepts |g - e| <= abs + rel * |e|.
    Fails when a compared column is missing from ``got``.
    """
    missing_cols = [c for c in columns if c not in got.columns]
    if missing_cols:
        raise ValueError(f"required columns missing from the result: {missing_cols}")
    tol = dict(float_tolerance or {})
    g = got.select(*keys, *[F.col(c).alias(f"g_{c}") for c in columns]).withColumn("_g", F.lit(True))
    e = expected.select(*keys, *[F.col(c).alias(f"e_{c}") for c in columns]).withColumn("_e", F.lit(True))
    j = g.join(e, list(keys), "full_outer")
    both = F.col("_g").isNotNull() & F.col("_e").isNotNull()
    aggs = []
    for c in columns:
        gv, ev = F.col(f"g_{c}"), F.col(f"e_{c}")
        if c in tol:
            a, r = tol[c]
            same = (gv.isNull() & ev.isNull()) | (F.abs(gv - ev) <= F.lit(a) + F.lit(r) * F.abs(ev))
            same = F.coalesce(same, F.lit(False))
        else:
            same = gv.eqNullSafe(ev)
        aggs.append(F.count_if(both & ~same).alias(c))
    aggs.append(F.count_if(F.col("_g").isNull()).alias("_missing"))
    aggs.append(F.count_if(F.col("_e").isNull()).alias("_extra"))
    row = j.agg(*aggs)
    names = list(columns) + ["_missing", "_extra"]
    return row.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("mismatches"))
                                          for n in names])).alias("x")).select("x.*")

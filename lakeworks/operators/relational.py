"""Joins, aggregations and reshaping.

Skew handling follows two rules: decomposable aggregates rely on Spark's
map-side partial aggregation (a hot key collapses to one row per map task
before the shuffle), and joins spread hot keys by salting the big side and
replicating only the hot keys' rows of the small side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import is_small

Keys = str | Sequence[str]


def _keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def enrich(fact: DataFrame, dim: DataFrame, on: str, how: str = "left", max_rows: int = 2_000_000,
           salts: int = 64, salt_by: Sequence[str] | None = None) -> DataFrame:
    """Join a dimension onto a fact table: broadcast when the dimension is provably small, else a
    salted shuffle join, so hot keys of the fact table never land in one task."""
    if is_small(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return salted_join(fact, dim, on, salts=salts, salt_by=salt_by, how=how)


def semi_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Left rows with at least one match, each once. The right side is reduced to its keys before it is shuffled."""
    return left.join(right.select(*_keys(on)).distinct(), _keys(on), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Left rows with no match (``NOT EXISTS``). The right side is reduced to its keys before it is shuffled."""
    return left.join(right.select(*_keys(on)).distinct(), _keys(on), "left_anti")


def join_with_indicator(
    left: DataFrame, right: DataFrame, on: Keys, indicator: str = "match"
) -> DataFrame:
    """Full outer join labelled ``both``, ``left_only`` or ``right_only``.

    Written as a left join plus the right rows without a match, so that a key with very many left
    rows can be broadcast to or split by Spark, which a full outer join allows neither of.
    """
    keys = _keys(on)
    matched = left.join(right.withColumn("_found", F.lit(True)), keys, "left").withColumn(
        indicator, F.when(F.col("_found"), "both").otherwise("left_only")).drop("_found")
    unmatched = anti_join(right, left, keys).withColumn(indicator, F.lit("right_only"))
    return matched.unionByName(unmatched, allowMissingColumns=True)


def key_shares(df: DataFrame, key: str, min_share: float = 0.01) -> dict:
    """The keys holding at least ``min_share`` of the rows, each with its share.

    A frequent-items sketch names the candidates, and a second pass counts them. At most ``1 / min_share`` keys come
    back, whatever the size of ``df``.
    """
    found = df.select(key).stat.freqItems([key], support=min_share).collect()
    candidates = [k for k in (found[0][0] if found else []) if k is not None]
    if not candidates:
        return {}
    counts = df.groupBy(F.when(F.col(key).isin(candidates), F.col(key)).alias("key")).count().collect()
    total = sum(n for _, n in counts)
    return {k: n / total for k, n in counts if k is not None and n >= min_share * total}


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    salts: int = 64,
    salt_by: Sequence[str] | None = None,
    how: str = "inner",
    min_share: float | None = None,
) -> DataFrame:
    """Equi-join that keeps tasks near an even share of ``fact``, however its keys are spread.

    ``salts`` is the number of even shares. A key that holds ``min_share`` of the rows or more (default: one even share)
    is spread over as many salts as it fills shares, by a hash of ``salt_by`` (default: all fact columns), and its
    ``dim`` rows are repeated that often. Every fact row still meets each matching dim row exactly once, so the
    result equals the plain join whatever the salt count.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spread = {k: math.ceil(share * salts) for k, share in key_shares(fact, on, min_share or 1 / salts).items()}
    if not spread:
        return fact.join(dim, on, how)
    own_salts = F.coalesce(F.create_map(*[F.lit(x) for pair in spread.items() for x in pair])[F.col(on)], F.lit(1))
    fact_s = fact.withColumn("_salt", F.pmod(F.xxhash64(*(salt_by or fact.columns)), own_salts).cast("int"))
    dim_s = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), own_salts - 1)))
    return fact_s.join(dim_s, [on, "_salt"], how).drop("_salt")


def salted_aggregate(
    df: DataFrame, keys: Keys, value: str, salts: int = 16, salt_by: Sequence[str] | None = None
) -> DataFrame:
    """count, non-null count, sum, min, max and mean of ``value`` per key in two steps.

    Step one aggregates per (key, salt), spreading a hot key over ``salts`` tasks;
    step two recombines. The mean is carried as sum and count, so it equals the
    unsalted mean.
    """
    keys = _keys(keys)
    salt_cols = list(salt_by) if salt_by else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    part = salted.groupBy(*keys, "_salt").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_n"),
        F.sum(value).alias("_sum"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    return part.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_n").alias("non_null"),
        F.sum("_sum").alias("sum"),
        F.min("_min").alias("min"),
        F.max("_max").alias("max"),
        (F.sum("_sum") / F.sum("_n")).alias("mean"),
    )


def melt(df: DataFrame, ids: Keys, values: Sequence[str], var: str = "metric", val: str = "value",
         value_type: str = "double") -> DataFrame:
    """Wide to long: one row per id and value column, nulls kept."""
    cast = df.select(*_keys(ids), *[F.col(v).cast(value_type).alias(v) for v in values])
    return cast.unpivot(_keys(ids), list(values), var, val)


def exact_quantiles(df: DataFrame, keys: Keys, value: str, at: dict[str, float], width: float = 1.0) -> DataFrame:
    """Exact quantiles of ``value`` per key, interpolated linearly, one column for each name in ``at``.

    Values are first counted in ranges of ``width``. Only the ranges that hold a wanted position are then ordered, so no
    task sorts a whole key. Null keys form their own group; null values are left out.
    """
    keys = _keys(keys)
    # One column per key that is never null, so that joins find null keys too.
    group = F.struct(*keys)
    rows = df.filter(F.col(value).isNotNull()).select(group.alias("_k"), F.floor(F.col(value) / width).alias("_range"), F.col(value).alias("_value"))
    up_to = Window.partitionBy("_k").orderBy("_range")
    ranges = rows.groupBy("_k", "_range").count().select(
        "_k", "_range", "count", (F.sum("count").over(up_to) - F.col("count")).alias("_before"), F.sum("count").over(Window.partitionBy("_k")).alias("_n"))
    wanted = F.array(*[edge(F.lit(q) * (F.col("_n") - 1)) for q in at.values() for edge in (F.floor, F.ceil)])
    held = ranges.withColumn("_wanted", F.filter(wanted, lambda p: (p >= F.col("_before")) & (p < F.col("_before") + F.col("count")))).filter(F.size("_wanted") > 0)
    order = Window.partitionBy("_k", "_range").orderBy("_value")
    placed = rows.join(held, ["_k", "_range"]).withColumn("_at", F.row_number().over(order) - 1 + F.col("_before")).filter(F.array_contains("_wanted", F.col("_at")))

    def quantile(q: float) -> Column:
        position = F.lit(q) * (F.col("_n") - 1)
        low, high = (F.max(F.when(F.col("_at") == edge(position), F.col("_value"))) for edge in (F.floor, F.ceil))
        return low + (high - low) * F.max(position - F.floor(position))

    return placed.groupBy("_k").agg(*[quantile(q).alias(name) for name, q in at.items()]).select("_k.*", *at)

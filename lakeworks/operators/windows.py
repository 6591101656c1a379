"""Window operators.

Per-key orderings over event streams (previous / next row, gaps, sessions,
trailing frames) are computed over *time buckets* of each key instead of whole
keys: rows are windowed per (key, bucket), and the few rows at bucket edges take
their neighbour from a small per-bucket summary. A key holding a third of all
rows is therefore spread over as many tasks as it has buckets, while the result
equals the plain per-key window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.temporal import hours_between, ntz_micros

Keys = str | Sequence[str]

DAY_MICROS = 86_400_000_000


def _keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def time_bucket(ts: str, bucket_micros: int = DAY_MICROS) -> Column:
    """Bucket number of a wall-clock timestamp for buckets of ``bucket_micros``."""
    return F.floor(ntz_micros(ts) / F.lit(bucket_micros)).cast("bigint")


def latest_per_key(df: DataFrame, keys: Keys, order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (newest first when ordered descending).

    Planned as a per-task partial top-1 before the shuffle, then a final top-1.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def running_total(df: DataFrame, value: str, order: str, by: Keys = (), frame: str = "range",
                  name: str = "running_total") -> DataFrame:
    """Cumulative sum from the start. ``range`` (the SQL default) gives tied rows one total."""
    w = Window.partitionBy(*_keys(by)).orderBy(order)
    w = w.rangeBetween(Window.unboundedPreceding, 0) if frame == "range" else w.rowsBetween(
        Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


def moving_average(df: DataFrame, value: str, order: str, by: Keys = (), n: int = 7,
                   name: str = "moving_average") -> DataFrame:
    """Mean over this row and the ``n - 1`` rows before it (rows, not calendar units)."""
    w = Window.partitionBy(*_keys(by)).orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(name, F.avg(value).over(w))


def neighbour_values(
    df: DataFrame,
    by: Keys,
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    prev_prefix: str | None = "prev_",
    next_prefix: str | None = None,
) -> DataFrame:
    """Add the previous and/or next row's ``cols`` within each key under ``order``.

    ``order`` should be unique within a key (ties are broken arbitrarily
    otherwise); ``bucket`` must be non-decreasing along ``order`` (such as
    :func:`time_bucket` of the first order column). Edge values are null.

    All rows pass one window. A bucket's first and last row take the missing neighbour from a
    summary with one row per bucket.
    """
    by, order, cols = _keys(by), list(order), list(cols)
    rows = df.withColumn("_bkt", bucket)
    in_bucket = Window.partitionBy(*by, "_bkt").orderBy(*order)
    buckets = Window.partitionBy(*by).orderBy("_bkt")

    def edge(last: bool) -> Column:
        if cols == order and len(order) == 1:
            # The value is the order column itself: a plain max/min, which Spark hash-aggregates.
            return F.struct((F.max if last else F.min)(order[0]).alias(order[0]))
        return (F.max_by if last else F.min_by)(F.struct(*cols), F.struct(*order))

    sides = []
    if prev_prefix is not None:
        sides.append((prev_prefix, F.lag, "_before", edge(last=True)))
    if next_prefix is not None:
        sides.append((next_prefix, F.lead, "_after", edge(last=False)))
    summary = rows.groupBy(*by, "_bkt").agg(*[value.alias(name) for _, _, name, value in sides]).select(
        *by, "_bkt", *[step(name).over(buckets).alias(name) for _, step, name, _ in sides])
    found = rows.withColumns({name + "_row": step(F.struct(*cols)).over(in_bucket) for _, step, name, _ in sides})
    joined = found.join(summary, [*by, "_bkt"], "left")
    values = {prefix + c: F.when(F.col(name + "_row").isNull(), F.col(name)[c]).otherwise(F.col(name + "_row")[c])
              for prefix, _, name, _ in sides for c in cols}
    return joined.withColumns(values).select(*[F.col(f"`{c}`") for c in df.columns], *values)


def carry_forward(
    df: DataFrame, by: Keys, order: Sequence[str], col: str, bucket: Column, name: str
) -> DataFrame:
    """``name`` = the latest non-null ``col`` of an earlier row of the same key (exclusive).

    All rows pass one window. Where a bucket has no earlier value, the latest of the buckets before it
    comes from a summary with one row per bucket.
    """
    by, order = _keys(by), list(order)
    rows = df.withColumn("_bkt", bucket)
    earlier = Window.partitionBy(*by, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(*by, "_bkt").agg(
        F.max_by(col, F.when(F.col(col).isNotNull(), F.struct(*order))).alias("_last")).select(
        *by, "_bkt", F.last("_last", ignorenulls=True).over(buckets).alias("_carried"))
    found = rows.withColumn("_found", F.last(col, ignorenulls=True).over(earlier)).join(summary, [*by, "_bkt"], "left")
    return found.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce("_found", "_carried").alias(name))


def trailing_window(df: DataFrame, by: Keys, ts: str, value: str, span_micros: int, avg_name: str, count_name: str) -> DataFrame:
    """Mean of non-null ``value`` and row count over ``[ts - span, ts]`` per key, both ends inclusive.

    Time is cut into buckets as long as the span. A frame is then the start of its own bucket up to the
    row, and the end of the bucket before it from ``ts - span`` on. Both are running totals, one forward
    and one backward, so the work grows with the rows, however dense they are, and no key is held
    whole by one task.
    """
    keys = [f"_key{i}" for i in range(len(_keys(by)))]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), F.col(value).alias("_value"), ntz_micros(ts).alias("_at"),
                       *[F.col(k).alias(name) for k, name in zip(_keys(by), keys)], F.explode(F.array(F.lit(True), F.lit(False))).alias("_home"))
    # A copy of each row one span later stands for it in the next bucket.
    home = F.col("_home")
    rows = packed.filter(home | F.col("_at").isNotNull()).withColumns(
        {"_row": F.when(home, F.col("_row")), "_at": F.col("_at") + F.when(home, 0).otherwise(span_micros)})
    bucket = Window.partitionBy(*keys, F.floor(F.col("_at") / F.lit(span_micros)))
    upto = bucket.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    since = bucket.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, 0)
    known = F.col("_value").isNotNull()
    counted = rows.withColumns({
        "_sum": F.sum(F.when(home & known, F.col("_value")).otherwise(0.0)).over(upto) + F.sum(F.when(~home & known, F.col("_value")).otherwise(0.0)).over(since),
        "_known": F.count_if(home & known).over(upto) + F.count_if(~home & known).over(since),
        "_n": F.count_if(home).over(upto) + F.count_if(~home).over(since)})
    return counted.filter(home).select("_row.*", F.when(F.col("_known") > 0, F.col("_sum") / F.col("_known")).alias(avg_name), F.col("_n").alias(count_name))


def lag_lead_delta(df: DataFrame, value: str, order: Sequence[str], by: Keys, bucket: Column) -> DataFrame:
    """Previous and next ``value`` within ``by`` and the change from the previous one."""
    out = neighbour_values(df, by, order, [value], bucket, prev_prefix="prev_", next_prefix="next_")
    return out.withColumn("delta_" + value, F.col(value) - F.col("prev_" + value))


def detect_gaps(df: DataFrame, by: Keys, ts: str, threshold_hours: float, bucket: Column) -> DataFrame:
    """One row per interval between consecutive ``ts`` of a key strictly longer than the threshold.

    Columns: keys, ``prev_ts``, ``ts`` and ``gap_hours`` (exact microseconds / 3.6e9).
    """
    by = _keys(by)
    slim = df.select(*by, ts)
    with_prev = neighbour_values(slim, by, [ts], [ts], bucket, prev_prefix="prev_")
    limit_micros = int(round(threshold_hours * 3_600_000_000))
    gaps = with_prev.filter(
        F.col("prev_" + ts).isNotNull()
        & (F.timestamp_diff("MICROSECOND", F.col("prev_" + ts), F.col(ts)) > F.lit(limit_micros))
    )
    return gaps.select(*by, F.col("prev_" + ts).alias("prev_ts"), F.col(ts),
                       hours_between(F.col("prev_" + ts), F.col(ts)).alias("gap_hours"))


def session_flags(df: DataFrame, by: Keys, order: Sequence[str], gap_micros: int, bucket: Column,
                  name: str = "new_session") -> DataFrame:
    """1 where the time since the key's previous row is strictly over the gap, else 0 (first row 0)."""
    ts = order[0]
    out = neighbour_values(df, by, order, [ts], bucket, prev_prefix="_prev_")
    delta = F.timestamp_diff("MICROSECOND", F.col("_prev_" + ts), F.col(ts))
    flag = F.when(F.col("_prev_" + ts).isNotNull() & (delta > F.lit(gap_micros)), 1).otherwise(0)
    return out.withColumn(name, flag.cast("int")).drop("_prev_" + ts)


def sessionize(df: DataFrame, by: Keys, order: Sequence[str], gap_micros: int, bucket: Column,
               name: str = "session_no") -> DataFrame:
    """Number each key's sessions 1, 2, ... (gaps and islands) on every row.

    The session number is 1 plus the running count of session starts; it is the
    sum of the starts in earlier buckets (from a per-bucket summary) and the
    running count within the row's own bucket.
    """
    by, order = _keys(by), list(order)
    flagged = session_flags(df, by, order, gap_micros, bucket, "_start").withColumn("_bkt", bucket)
    w_in = Window.partitionBy(*by, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = flagged.groupBy(*by, "_bkt").agg(F.sum("_start").alias("_n"))
    wb = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    out = flagged.withColumn("_within", F.sum("_start").over(w_in)).join(offsets, [*by, "_bkt"], "left")
    return out.withColumn(name, (F.lit(1) + F.col("_before") + F.col("_within")).cast("bigint")).drop(
        "_bkt", "_within", "_before")

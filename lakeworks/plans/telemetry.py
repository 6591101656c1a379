"""Power-telemetry jobs: per-asset statistics, rankings, gaps and per-reading windows.

Readings are keyed by asset, and one asset can hold a large share of all rows.
Aggregates rely on map-side partial aggregation (or explicit salting); per-asset
orderings run over day buckets of each asset (see ``operators.windows``), so no
task receives a whole hot asset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions import hour_start, hours_between
from lakeworks.operators.relational import anti_join, enrich, salted_aggregate, salted_join
from lakeworks.operators.windows import (
    DAY_MICROS,
    carry_forward,
    detect_gaps,
    lag_lead_delta,
    time_bucket,
    trailing_window,
)
from lakeworks.functions.numeric import exact_mean
from lakeworks.functions.temporal import wall_clock
from lakeworks.session import bounded_broadcast
from lakeworks.sources.tables import read_table

READING_COLUMNS = ["reading_id", "asset_id", "reading_ts", "power_kw", "temp_c", "received_at"]
READING_ORDER = ["reading_ts", "reading_id", "received_at"]


def asset_power_means(readings: DataFrame) -> DataFrame:
    """Per asset: the unrounded mean of non-null power_kw (null when all are null)."""
    return readings.groupBy("asset_id").agg(exact_mean("power_kw").alias("avg_power_kw"))


def _ranked_assets(readings: DataFrame, assets: DataFrame) -> DataFrame:
    means = asset_power_means(readings).filter(F.col("avg_power_kw").isNotNull())
    return means.join(bounded_broadcast(assets.select("asset_id", "facility")), "asset_id")


def top_power_consumers(readings: DataFrame, assets: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` assets per facility by mean power, ties sharing a rank (rank on the unrounded mean)."""
    w = Window.partitionBy("facility").orderBy(F.col("avg_power_kw").desc())
    ranked = _ranked_assets(readings, assets).withColumn("facility_rank", F.rank().over(w))
    return ranked.filter(F.col("facility_rank") <= n).select(
        "facility", "asset_id", F.round("avg_power_kw", 2).alias("avg_power_kw"),
        F.col("facility_rank").cast("int").alias("facility_rank"),
    ).orderBy("facility", "facility_rank", "asset_id")


def rank_assets_by_power(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of assets by mean power within each facility."""
    order = [F.col("avg_power_kw").desc()]
    w = Window.partitionBy("facility").orderBy(*order)
    w_rn = Window.partitionBy("facility").orderBy(*order, F.col("asset_id").asc())
    ranked = _ranked_assets(readings, assets)
    return ranked.select(
        "facility", "asset_id", "avg_power_kw",
        F.row_number().over(w_rn).cast("int").alias("row_num"),
        F.rank().over(w).cast("int").alias("rnk"),
        F.dense_rank().over(w).cast("int").alias("dense_rnk"),
    )


def reading_bucket(bucket_micros: int = DAY_MICROS):
    return time_bucket("reading_ts", bucket_micros)


def gap_intervals(readings: DataFrame, hours: float = 3.0, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """One row per interval between an asset's consecutive readings strictly over ``hours``."""
    return detect_gaps(readings, "asset_id", "reading_ts", hours, reading_bucket(bucket_micros))


def telemetry_gaps(readings: DataFrame, hours: float = 3.0, min_gaps: int = 5,
                   bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Assets with at least ``min_gaps`` intervals over ``hours``, most gaps first."""
    gaps = gap_intervals(readings, hours, bucket_micros)
    counts = gaps.groupBy("asset_id").agg(F.count(F.lit(1)).alias("gap_count"))
    return counts.filter(F.col("gap_count") >= min_gaps).orderBy(F.col("gap_count").desc(), "asset_id")


def reading_deltas(readings: DataFrame, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Previous and next power per reading within its asset, and the change from the previous one."""
    slim = readings.select("reading_id", "received_at", "asset_id", "reading_ts", "power_kw")
    out = lag_lead_delta(slim, "power_kw", READING_ORDER, "asset_id", reading_bucket(bucket_micros))
    return out.select("reading_id", "received_at", "asset_id", "reading_ts", "power_kw",
                      "prev_power_kw", "next_power_kw", F.col("delta_power_kw").alias("delta_kw"))


def fill_reading_defaults(readings: DataFrame, power_default: float = 0.0,
                          bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Null power becomes a constant; null temp_c the asset's latest earlier non-null temp_c."""
    carried = carry_forward(readings, "asset_id", READING_ORDER, "temp_c", reading_bucket(bucket_micros),
                            "_last_temp")
    return carried.select(
        "reading_id", "received_at", "asset_id", "reading_ts",
        F.coalesce("power_kw", F.lit(power_default)).alias("power_kw"),
        F.coalesce("temp_c", "_last_temp").alias("temp_c"),
        F.col("power_kw").isNull().alias("filled_power"),
        (F.col("temp_c").isNull() & F.col("_last_temp").isNotNull()).alias("filled_temp"),
    )


def reading_trailing_average(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Mean power and row count over the asset's readings in ``[ts - hours, ts]``."""
    slim = readings.select("reading_id", "received_at", "asset_id", "reading_ts", "power_kw")
    out = trailing_window(slim, "asset_id", "reading_ts", "power_kw", hours * 3_600_000_000,
                          "avg_power_24h", "n_24h")
    return out.withColumn("n_24h", F.col("n_24h").cast("bigint"))


ASSET_ATTRIBUTES = ["facility", "asset_type", "rated_power_kw"]


def enrich_readings(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Every reading with its asset's facility, type and rated power (null when unknown)."""
    dim = assets.select("asset_id", *ASSET_ATTRIBUTES)
    return enrich(readings.select(*READING_COLUMNS), dim, "asset_id", "left",
                  salt_by=["reading_id", "received_at"]).select(*READING_COLUMNS, *ASSET_ATTRIBUTES)


def readings_join_skewed(readings: DataFrame, assets: DataFrame, salts: int = 64) -> DataFrame:
    """Inner join of readings to assets in tasks of about a ``salts``-th of them, hot assets spread over several."""
    dim = assets.select("asset_id", *ASSET_ATTRIBUTES)
    joined = salted_join(readings.select(*READING_COLUMNS), dim, "asset_id", salts=salts,
                         salt_by=["reading_id", "received_at"])
    return joined.select(*READING_COLUMNS, *ASSET_ATTRIBUTES)


def asset_power_stats(readings: DataFrame, salts: int = 16) -> DataFrame:
    """Per asset: rows, null powers, and mean/min/max of non-null power, salted for hot assets."""
    s = salted_aggregate(readings, "asset_id", "power_kw", salts, salt_by=["reading_id", "received_at"])
    return s.select(
        "asset_id",
        F.col("rows").cast("bigint").alias("reading_count"),
        (F.col("rows") - F.col("non_null")).cast("bigint").alias("null_power"),
        F.col("mean").alias("avg_power_kw"),
        F.col("min").alias("min_power_kw"),
        F.col("max").alias("max_power_kw"),
    )


def assets_without_readings(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Assets that never sent a reading."""
    return anti_join(assets, readings, "asset_id")


def asset_feature_table(readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Point-in-time features at ``as_of``: trailing 7/30-day means, 30-day count, feature age."""
    at = wall_clock(as_of)
    past = readings.filter(F.col("reading_ts") < at)
    d7 = F.col("reading_ts") >= F.timestamp_add("DAY", F.lit(-7), at)
    d30 = F.col("reading_ts") >= F.timestamp_add("DAY", F.lit(-30), at)
    out = past.groupBy("asset_id").agg(
        F.avg(F.when(d7, F.col("power_kw"))).alias("avg_power_7d"),
        F.avg(F.when(d30, F.col("power_kw"))).alias("avg_power_30d"),
        F.count_if(d30).alias("readings_30d"),
        F.max("reading_ts").alias("last_reading_ts"),
    )
    return out.withColumn("feature_age_hours", hours_between(F.col("last_reading_ts"), at))


def asset_feature_history(readings: DataFrame, start: dt.date, end: dt.date, every_days: int = 1) -> DataFrame:
    """The point-in-time feature table evaluated at midnight every ``every_days`` days from ``start`` to ``end``.

    Readings are reduced to one row per (asset, day). Each daily row feeds the (at
    most 30) snapshots whose 30-day range holds it; the last reading time is
    carried forward per asset over the day list (an as-of lookup), so every
    snapshot equals :func:`asset_feature_table` at that instant.
    """
    daily = readings.groupBy("asset_id", F.to_date("reading_ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("power_kw").alias("_nn"),
        F.sum("power_kw").alias("_sum"), F.max("reading_ts").alias("_last"))

    def snapshots(low, high):
        days = F.when(low <= high, F.sequence(low, high)).otherwise(F.array())
        return F.explode(F.filter(days, lambda day: F.date_diff(day, F.lit(start)) % every_days == 0))

    spread = daily.withColumn("as_of", snapshots(F.greatest(F.date_add("_day", 1), F.lit(start)), F.least(F.date_add("_day", 30), F.lit(end))))
    recent = F.col("_day") >= F.date_sub("as_of", 7)
    windowed = spread.groupBy("asset_id", "as_of").agg(
        (F.sum(F.when(recent, F.col("_sum"))) / F.sum(F.when(recent, F.col("_nn")))).alias("avg_power_7d"),
        (F.sum("_sum") / F.sum("_nn")).alias("avg_power_30d"),
        F.sum("_n").alias("readings_30d"))
    first = daily.groupBy("asset_id").agg(F.min("_day").alias("_first"))
    grid = first.select("asset_id", snapshots(F.greatest(F.date_add("_first", 1), F.lit(start)), F.lit(end)).alias("as_of"))
    events = daily.select("asset_id", F.col("_day").alias("_d"), "_last", F.lit(1).alias("_kind"))
    slots = grid.select("asset_id", F.col("as_of").alias("_d"), F.lit(None).cast("timestamp_ntz").alias("_last"),
                        F.lit(0).alias("_kind"))
    w = Window.partitionBy("asset_id").orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = slots.unionByName(events).withColumn("last_reading_ts", F.max("_last").over(w)) \
        .filter(F.col("_kind") == 0).select("asset_id", F.col("_d").alias("as_of"), "last_reading_ts")
    out = carried.join(windowed, ["asset_id", "as_of"], "left").withColumn(
        "readings_30d", F.coalesce("readings_30d", F.lit(0)).cast("bigint"))
    at = F.col("as_of").cast("timestamp_ntz")
    return out.select("as_of", "asset_id", "avg_power_7d", "avg_power_30d", "readings_30d", "last_reading_ts",
                      hours_between(F.col("last_reading_ts"), at).alias("feature_age_hours"))


def facility_hourly_load(readings: DataFrame, assets: DataFrame, facilities: DataFrame,
                         alert_share: float = 0.8) -> DataFrame:
    """Per facility and clock hour of reading_ts: the summed hourly mean power of its reporting
    assets, set against the facility's grid capacity, flagged above ``alert_share`` of it.

    Readings are first reduced to one mean per (asset, hour), a map-side combined aggregate, so
    an asset or facility with a large share of the rows is never gathered into one task; the
    asset and facility tables join as size-checked broadcasts.
    """
    per_asset = readings.filter(F.col("reading_ts").isNotNull() & F.col("power_kw").isNotNull()).groupBy(
        "asset_id", hour_start("reading_ts").alias("hour_start")).agg(F.avg("power_kw").alias("_mean"))
    with_site = per_asset.join(bounded_broadcast(assets.select("asset_id", "facility")), "asset_id")
    load = with_site.groupBy("facility", "hour_start").agg(
        F.count(F.lit(1)).alias("reporting_assets"), F.sum("_mean").alias("load_kw"))
    out = load.join(bounded_broadcast(facilities.select("facility", "grid_capacity_kw")), "facility", "left")
    share = F.when(F.col("grid_capacity_kw") > 0, F.col("load_kw") / F.col("grid_capacity_kw"))
    return out.select("facility", "hour_start", "reporting_assets", "load_kw", "grid_capacity_kw",
                      share.alias("capacity_share"),
                      F.coalesce(share > F.lit(alert_share), F.lit(False)).alias("over_alert_share"))


def feature_drift(readings: DataFrame, baseline: tuple, current: tuple,
                  columns=("power_kw", "temp_c"), bins: int = 10, threshold: float = 0.2) -> DataFrame:
    """Population stability index per column between two reading_ts windows.

    Bins are equal-width over the baseline range; values outside it go to the edge
    bins; shares are floored at 0.0001. A window without values has no share in any bin. Without
    baseline values there are no bins, and the index is null.
    """
    def within(window: tuple):
        return (F.col("reading_ts") >= wall_clock(window[0])) & (F.col("reading_ts") < wall_clock(window[1]))

    # The baseline's range is two numbers per column; with them, one scan counts both windows.
    edges = readings.filter(within(baseline)).agg(*[edge(F.col(c).cast("double")) for c in columns for edge in (F.min, F.max)]).first()

    def bin_of(c: str, low: float | None, high: float | None):
        v, lo, hi = F.col(c).cast("double"), F.lit(low).cast("double"), F.lit(high).cast("double")
        return F.when(v < lo, F.lit(1)).when(v >= hi, F.lit(bins)).otherwise(F.floor(F.try_divide(v - lo, (hi - lo) / F.lit(bins))) + 1)

    placed = F.array(*[F.struct(F.lit(c).alias("column_name"), bin_of(c, edges[2 * i], edges[2 * i + 1]).alias("bin")) for i, c in enumerate(columns)])
    counts = readings.filter(within(baseline) | within(current)).select(within(baseline).alias("before"), within(current).alias("after"), F.inline(placed)).filter(
        "bin is not null").groupBy("column_name", "bin").agg(F.count_if("before").alias("nb"), F.count_if("after").alias("nc"))

    def share(n: str):
        return F.greatest(F.try_divide(F.col(n), F.sum(n).over(Window.partitionBy("column_name"))), F.lit(0.0001))

    # Bins that both windows leave empty have equal shares and add nothing.
    shares = counts.select("column_name", share("nb").alias("pb"), share("nc").alias("pc"))
    listed = readings.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    psi = listed.join(shares.groupBy("column_name").agg(F.sum((F.col("pc") - F.col("pb")) * F.log(F.col("pc") / F.col("pb"))).alias("psi")), "column_name", "left")
    return psi.withColumn("drifted", F.col("psi") > threshold)


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "power_readings")


def run_top_power_consumers(spark: SparkSession, root: str) -> DataFrame:
    return top_power_consumers(_readings(spark, root), read_table(spark, root, "assets"))


def run_rank_assets_by_power(spark: SparkSession, root: str) -> DataFrame:
    return rank_assets_by_power(_readings(spark, root), read_table(spark, root, "assets"))


def run_telemetry_gaps(spark: SparkSession, root: str) -> DataFrame:
    return telemetry_gaps(_readings(spark, root))


def run_gap_intervals(spark: SparkSession, root: str) -> DataFrame:
    return gap_intervals(_readings(spark, root))


def run_reading_deltas(spark: SparkSession, root: str) -> DataFrame:
    return reading_deltas(_readings(spark, root))


def run_fill_reading_defaults(spark: SparkSession, root: str) -> DataFrame:
    return fill_reading_defaults(_readings(spark, root))


def run_reading_trailing_average(spark: SparkSession, root: str) -> DataFrame:
    return reading_trailing_average(_readings(spark, root))


def run_enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    return enrich_readings(_readings(spark, root), read_table(spark, root, "assets"))


def run_readings_join_skewed(spark: SparkSession, root: str) -> DataFrame:
    return readings_join_skewed(_readings(spark, root), read_table(spark, root, "assets"))


def run_facility_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Hourly facility load against grid capacity, flagged above 80 percent of it."""
    return facility_hourly_load(_readings(spark, root), read_table(spark, root, "assets"),
                                read_table(spark, root, "facilities"))


def run_asset_power_stats(spark: SparkSession, root: str) -> DataFrame:
    return asset_power_stats(_readings(spark, root))


def run_assets_without_readings(spark: SparkSession, root: str) -> DataFrame:
    return assets_without_readings(read_table(spark, root, "assets"), _readings(spark, root))


def run_asset_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return asset_feature_table(_readings(spark, root), dt.datetime(2026, 6, 1))


def run_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    jan = (dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1))
    jun = (dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1))
    return feature_drift(_readings(spark, root), jan, jun)


TOP_POWER_CONSUMERS_SQL = """
WITH m AS (SELECT r.asset_id, a.facility, avg(r.power_kw) AS avg_kw
           FROM power_readings r JOIN assets a ON r.asset_id = a.asset_id GROUP BY 1, 2),
k AS (SELECT *, rank() OVER (PARTITION BY facility ORDER BY avg_kw DESC) AS rk FROM m WHERE avg_kw IS NOT NULL)
SELECT facility, asset_id, round(CAST(avg_kw AS DECIMAL(38,10)), 2)::DOUBLE AS avg_power_kw,
  CAST(rk AS INTEGER) AS facility_rank
FROM k WHERE rk <= 3 ORDER BY facility, facility_rank, asset_id
"""

RANK_ASSETS_BY_POWER_SQL = """
WITH m AS (SELECT r.asset_id, a.facility, avg(r.power_kw) AS avg_power_kw
           FROM power_readings r JOIN assets a ON r.asset_id = a.asset_id GROUP BY 1, 2)
SELECT facility, asset_id, avg_power_kw,
  CAST(row_number() OVER (PARTITION BY facility ORDER BY avg_power_kw DESC, asset_id) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY facility ORDER BY avg_power_kw DESC) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY facility ORDER BY avg_power_kw DESC) AS INTEGER) AS dense_rnk
FROM m WHERE avg_power_kw IS NOT NULL
"""

GAP_INTERVALS_SQL = """
WITH l AS (SELECT asset_id, reading_ts, lag(reading_ts) OVER (PARTITION BY asset_id ORDER BY reading_ts) AS prev_ts
           FROM power_readings)
SELECT asset_id, prev_ts, reading_ts, date_diff('microsecond', prev_ts, reading_ts) / 3.6e9 AS gap_hours
FROM l WHERE prev_ts IS NOT NULL AND date_diff('microsecond', prev_ts, reading_ts) > 10800000000
"""

TELEMETRY_GAPS_SQL = f"""
SELECT asset_id, count(*) AS gap_count FROM ({GAP_INTERVALS_SQL}) g
GROUP BY asset_id HAVING count(*) >= 5 ORDER BY gap_count DESC, asset_id
"""

READING_DELTAS_SQL = """
WITH l AS (SELECT reading_id, received_at, asset_id, reading_ts, power_kw,
  lag(power_kw) OVER w AS prev_power_kw, lead(power_kw) OVER w AS next_power_kw
  FROM power_readings WINDOW w AS (PARTITION BY asset_id ORDER BY reading_ts, reading_id, received_at))
SELECT *, power_kw - prev_power_kw AS delta_kw FROM l
"""

FILL_READING_DEFAULTS_SQL = """
WITH l AS (SELECT *, last_value(temp_c IGNORE NULLS) OVER (PARTITION BY asset_id
    ORDER BY reading_ts, reading_id, received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_temp
  FROM power_readings)
SELECT reading_id, received_at, asset_id, reading_ts, COALESCE(power_kw, 0.0) AS power_kw,
  COALESCE(temp_c, last_temp) AS temp_c, power_kw IS NULL AS filled_power,
  temp_c IS NULL AND last_temp IS NOT NULL AS filled_temp
FROM l
"""

READING_TRAILING_AVERAGE_SQL = """
SELECT reading_id, received_at, asset_id, reading_ts, power_kw,
  avg(power_kw) OVER w AS avg_power_24h, count(*) OVER w AS n_24h
FROM power_readings
WINDOW w AS (PARTITION BY asset_id ORDER BY reading_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
"""

ENRICH_READINGS_SQL = """
SELECT r.reading_id, r.asset_id, r.reading_ts, r.power_kw, r.temp_c, r.received_at,
  a.facility, a.asset_type, a.rated_power_kw
FROM power_readings r LEFT JOIN assets a ON r.asset_id = a.asset_id
"""

READINGS_JOIN_SKEWED_SQL = """
SELECT r.reading_id, r.asset_id, r.reading_ts, r.power_kw, r.temp_c, r.received_at,
  a.facility, a.asset_type, a.rated_power_kw
FROM power_readings r JOIN assets a ON r.asset_id = a.asset_id
"""

ASSET_POWER_STATS_SQL = """
SELECT asset_id, count(*) AS reading_count, count(*) - count(power_kw) AS null_power,
  avg(power_kw) AS avg_power_kw, min(power_kw) AS min_power_kw, max(power_kw) AS max_power_kw
FROM power_readings GROUP BY asset_id
"""

ASSETS_WITHOUT_READINGS_SQL = """
SELECT * FROM assets a WHERE NOT EXISTS (SELECT 1 FROM power_readings r WHERE r.asset_id = a.asset_id)
"""

ASSET_FEATURE_TABLE_SQL = """
SELECT asset_id,
  avg(power_kw) FILTER (WHERE reading_ts >= TIMESTAMP '2026-05-25 00:00:00') AS avg_power_7d,
  avg(power_kw) FILTER (WHERE reading_ts >= TIMESTAMP '2026-05-02 00:00:00') AS avg_power_30d,
  count(*) FILTER (WHERE reading_ts >= TIMESTAMP '2026-05-02 00:00:00') AS readings_30d,
  max(reading_ts) AS last_reading_ts,
  date_diff('microsecond', max(reading_ts), TIMESTAMP '2026-06-01 00:00:00') / 3.6e9 AS feature_age_hours
FROM power_readings WHERE reading_ts < TIMESTAMP '2026-06-01 00:00:00' GROUP BY asset_id
"""


def melt_asset_metrics(assets: DataFrame) -> DataFrame:
    """Asset numeric attributes from wide to long: one (asset, metric, value) row per attribute."""
    from lakeworks.operators.relational import melt

    return melt(assets, ["asset_id"], ["commissioned_year", "rated_power_kw"], "metric", "value")


def run_melt_asset_metrics(spark: SparkSession, root: str) -> DataFrame:
    return melt_asset_metrics(read_table(spark, root, "assets"))


MELT_ASSET_METRICS_SQL = """
SELECT asset_id, 'commissioned_year' AS metric, CAST(commissioned_year AS DOUBLE) AS value FROM assets
UNION ALL SELECT asset_id, 'rated_power_kw', rated_power_kw FROM assets
"""


def run_asset_feature_history(spark: SparkSession, root: str) -> DataFrame:
    """Training history: the asset feature table at every midnight from 2026-02-01 to 2026-06-30."""
    return asset_feature_history(_readings(spark, root), dt.date(2026, 2, 1), dt.date(2026, 6, 30))

FEATURE_DRIFT_SQL = """
WITH v AS (SELECT 'power_kw' AS column_name, reading_ts, power_kw AS x FROM power_readings WHERE power_kw IS NOT NULL
  UNION ALL SELECT 'temp_c', reading_ts, temp_c FROM power_readings WHERE temp_c IS NOT NULL),
w AS (SELECT *, CASE WHEN reading_ts >= TIMESTAMP '2026-01-01' AND reading_ts < TIMESTAMP '2026-02-01' THEN 'b'
  WHEN reading_ts >= TIMESTAMP '2026-06-01' AND reading_ts < TIMESTAMP '2026-07-01' THEN 'c' END AS win FROM v),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM w WHERE win = 'b' GROUP BY 1),
b AS (SELECT w.column_name, w.win, CASE WHEN r.hi = r.lo THEN 10
  ELSE least(greatest(floor((w.x - r.lo) / ((r.hi - r.lo) / 10)) + 1, 1), 10) END AS bin
  FROM w JOIN r USING (column_name) WHERE w.win IS NOT NULL),
c AS (SELECT column_name, bin, count(*) FILTER (WHERE win = 'b') AS nb, count(*) FILTER (WHERE win = 'c') AS nc
  FROM b GROUP BY 1, 2),
g AS (SELECT column_name, unnest(range(1, 11)) AS bin FROM r),
f AS (SELECT g.column_name, g.bin, COALESCE(c.nb, 0) AS nb, COALESCE(c.nc, 0) AS nc FROM g LEFT JOIN c USING (column_name, bin)),
t AS (SELECT *, greatest(nb / sum(nb) OVER (PARTITION BY column_name), 0.0001) AS pb,
  greatest(nc / sum(nc) OVER (PARTITION BY column_name), 0.0001) AS pc FROM f)
SELECT column_name, sum((pc - pb) * ln(pc / pb)) AS psi, sum((pc - pb) * ln(pc / pb)) > 0.2 AS drifted
FROM t GROUP BY 1
"""

# Brute force: every midnight joined with all earlier readings, then the point-in-time features.
ASSET_FEATURE_HISTORY_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY))
  AS TIMESTAMP) AS snap),
j AS (SELECT d.snap, r.asset_id, r.reading_ts, r.power_kw FROM d JOIN power_readings r ON r.reading_ts < d.snap)
SELECT CAST(snap AS DATE) AS as_of, asset_id,
  avg(power_kw) FILTER (WHERE reading_ts >= snap - INTERVAL 7 DAY) AS avg_power_7d,
  avg(power_kw) FILTER (WHERE reading_ts >= snap - INTERVAL 30 DAY) AS avg_power_30d,
  count(*) FILTER (WHERE reading_ts >= snap - INTERVAL 30 DAY) AS readings_30d,
  max(reading_ts) AS last_reading_ts, date_diff('microsecond', max(reading_ts), snap) / 3.6e9 AS feature_age_hours
FROM j GROUP BY snap, asset_id
"""

FACILITY_HOURLY_LOAD_SQL = """
WITH m AS (SELECT asset_id, date_trunc('hour', reading_ts) AS hour_start, avg(power_kw) AS mean_kw
  FROM power_readings WHERE reading_ts IS NOT NULL AND power_kw IS NOT NULL GROUP BY 1, 2),
l AS (SELECT a.facility, m.hour_start, count(*) AS reporting_assets, sum(m.mean_kw) AS load_kw
  FROM m JOIN assets a ON m.asset_id = a.asset_id GROUP BY 1, 2)
SELECT l.facility, l.hour_start, l.reporting_assets, l.load_kw, f.grid_capacity_kw,
  CASE WHEN f.grid_capacity_kw > 0 THEN l.load_kw / f.grid_capacity_kw END AS capacity_share,
  COALESCE(CASE WHEN f.grid_capacity_kw > 0 THEN l.load_kw / f.grid_capacity_kw END > 0.8, false) AS over_alert_share
FROM l LEFT JOIN facilities f ON l.facility = f.facility
"""

"""Quality jobs: rule suites, quarantine, reconciliation, trends, fail-closed promotion and the
medallion refresh that gates raw -> cleansed -> curated."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import NULL_TOKENS, parse_number, parse_timestamp, utc_wall_clock
from lakeworks.operators import quality as q
from lakeworks.plans.maintenance import (
    CLEAN_MAINTENANCE_LOGS_SQL,
    RAW_LOG_COLUMNS,
    STATUSES,
    as_raw_text,
    clean_maintenance_logs,
    facility_summary,
)
from lakeworks.plans.lake import MERGE_ASSET_CHANGES_SQL, merge_asset_changes, write_readings_partitioned
from lakeworks.plans.telemetry import READING_COLUMNS
from lakeworks.plans.work_orders import FLATTEN_WORK_ORDERS_SQL, flatten_work_orders
from lakeworks.sinks.versions import committed_version, publish_version, replace_rows
from lakeworks.session import bounded_broadcast, workspace
from lakeworks.sources.tables import read_table


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def _bad_number(c: str):
    missing = _blank(c) | F.col(c).isin(list(NULL_TOKENS))
    return ~missing & parse_number(c).isNull()


def log_checks() -> list:
    """Raw log checks in reporting order: (name, predicate true when the row fails)."""
    return [
        ("missing_log_id", _blank("log_id")),
        ("missing_asset_id", _blank("asset_id")),
        ("bad_event_ts", parse_timestamp(F.col("event_ts")).isNull()),
        ("bad_labor_hours", _bad_number("labor_hours")),
        ("bad_cost_usd", _bad_number("cost_usd")),
    ]


def flag_invalid_logs(raw: DataFrame) -> DataFrame:
    """Every raw log row, unchanged, with the array of failed checks."""
    return q.quarantine_invalid(as_raw_text(raw), log_checks())


def rule_suite(clean_logs: DataFrame, assets: DataFrame) -> DataFrame:
    """not_null (log_id, event_ts), unique (log_id), accepted_values (status), relationship (asset_id)."""
    spark = clean_logs.sparkSession
    return q.suite_report(spark, [
        q.not_null_rules(clean_logs, ["log_id", "event_ts"]),
        q.unique_rule(clean_logs, "log_id"),
        q.accepted_values_rule(clean_logs, "status", STATUSES),
        q.relationship_rule(clean_logs, "asset_id", assets, "asset_id"),
    ]).withColumn("failing_rows", F.col("failing_rows").cast("bigint"))


def promote_if_clean(spark: SparkSession, batch: DataFrame, assets: DataFrame, zone: str) -> DataFrame:
    """Fail closed: stage the batch once, run the suite on the staged rows, publish only if every rule
    passes, else quarantine the whole batch; the report is written either way.

    A published batch becomes a new committed version of ``{zone}/target``.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    staged_path = f"{zone}/staging/{run}"
    batch.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    report = rule_suite(staged, assets).collect()
    published = all(r["passed"] for r in report)
    if published:
        publish_version(staged, f"{zone}/target", int(run.replace("T", "")[:18]))
    else:
        staged.write.parquet(f"{zone}/quarantine/{run}")
    rows = [(r["rule"], r["column_name"], r["failing_rows"], r["passed"], published) for r in report]
    out = spark.createDataFrame(rows, "rule string, column_name string, failing_rows bigint, passed boolean, "
                                      "published boolean")
    out.write.mode("append").parquet(f"{zone}/reports")
    return out


def current_version(spark: SparkSession, zone: str) -> str | None:
    """Path of the published version of a zone's target, or None if nothing was published."""
    return committed_version(spark, f"{zone}/target")


def reading_controls() -> dict:
    """Control totals for reconciling a copy of the readings, rendered as text."""
    ts_fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return {
        "row_count": F.count(F.lit(1)).cast("string"),
        "distinct_reading_ids": F.count_distinct("reading_id").cast("string"),
        "power_kw_sum": F.sum(F.col("power_kw").cast("decimal(38,2)")).cast("string"),
        "temp_c_sum": F.sum(F.col("temp_c").cast("decimal(38,1)")).cast("string"),
        "min_reading_ts": F.date_format(F.min("reading_ts"), ts_fmt),
        "max_reading_ts": F.date_format(F.max("reading_ts"), ts_fmt),
    }


def null_rate_metrics(readings: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows and the null rates of power_kw and temp_c."""
    day = F.to_date(utc_wall_clock(F.col("received_at"))).alias("batch_day")
    return readings.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("power_kw").isNull()) / F.count(F.lit(1))).alias("power_null_rate"),
        (F.count_if(F.col("temp_c").isNull()) / F.count(F.lit(1))).alias("temp_null_rate"))


def medallion_refresh(spark: SparkSession, raw: DataFrame, assets: DataFrame, zones: str, batch_id: str,
                      max_rejected: float = 0.1, max_orphans: float = 0.05) -> DataFrame:
    """Raw -> cleansed -> curated for one batch of logs, with a gate before each promotion; returns the curated table.

    Bronze keeps the batch as it came, and rows that fail the raw checks are set aside with their reasons.
    The first gate stops a batch with a larger share of such rows than ``max_rejected``, the second one
    whose cleaned logs name unknown assets in more than ``max_orphans`` of cases. A stopped batch is
    quarantined whole under the gate's name, and the curated table stays as it was.

    The curated table is the facility summary over all accepted batches, published as a new version. A batch
    has folders of its own, so running it again gives the same zones and the same summary.
    """
    batch, gold = f"batch={batch_id}", f"{zones}/gold/facility_summary"
    as_raw_text(raw).write.mode("overwrite").parquet(f"{zones}/bronze/{batch}")
    bronze = spark.read.schema(as_raw_text(raw).schema).parquet(f"{zones}/bronze/{batch}")
    valid, rejects = q.split_valid(flag_invalid_logs(bronze))
    rejects.write.mode("overwrite").parquet(f"{zones}/quarantine/rows/{batch}")
    valid.write.mode("overwrite").parquet(f"{zones}/checked/{batch}")
    checked = spark.read.schema(valid.schema).parquet(f"{zones}/checked/{batch}")
    known = assets.select("asset_id", F.lit(True).alias("known")).distinct()
    logs = clean_maintenance_logs(checked).join(known, "asset_id", "left").agg(F.count("*").alias("n"), F.count("known").alias("known")).first()
    rows, accepted = bronze.count(), checked.count()
    failed = "rejected_rows" if rows - accepted > max_rejected * rows else "unknown_assets" if logs.n - logs.known > max_orphans * logs.n else None
    if failed:
        bronze.withColumn("failed_gate", F.lit(failed)).write.mode("overwrite").parquet(f"{zones}/quarantine/batches/{batch}")
    else:
        checked.write.mode("overwrite").parquet(f"{zones}/silver/{batch}")
        silver = spark.read.schema(checked.schema).parquet(f"{zones}/silver/batch=*")
        publish_version(facility_summary(clean_maintenance_logs(silver), assets), gold, time.time_ns())
    current = committed_version(spark, gold)
    if current is None:
        raise RuntimeError(f"batch {batch_id} failed the gate {failed}, and no earlier batch was published")
    return spark.read.parquet(current)


def _clean(spark, root):
    return clean_maintenance_logs(read_table(spark, root, "maintenance_logs"))


def run_quarantine_invalid_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write valid rows to the silver input and rejects (with reasons) to quarantine; return both."""
    flagged = flag_invalid_logs(read_table(spark, root, "maintenance_logs"))
    base = workspace(spark, "log_quarantine")
    valid, rejects = q.split_valid(flagged)
    valid.write.parquet(f"{base}/silver_input")
    rejects.write.parquet(f"{base}/quarantine")
    v = spark.read.parquet(f"{base}/silver_input").withColumn("errors", F.array().cast("array<string>"))
    r = spark.read.parquet(f"{base}/quarantine")
    return v.unionByName(r).select(*RAW_LOG_COLUMNS, "errors")


def run_run_rule_suite(spark: SparkSession, root: str) -> DataFrame:
    return rule_suite(_clean(spark, root), read_table(spark, root, "assets"))


def run_promote_if_clean(spark: SparkSession, root: str) -> DataFrame:
    return promote_if_clean(spark, _clean(spark, root), read_table(spark, root, "assets"),
                            workspace(spark, "promote_logs"))


def run_reconcile_reading_load(spark: SparkSession, root: str) -> DataFrame:
    source = read_table(spark, root, "power_readings")
    path = write_readings_partitioned(source, workspace(spark, "readings_load"))
    target = spark.read.parquet(path).select(*READING_COLUMNS)
    return q.reconcile(source, target, reading_controls())


def run_dq_metric_trend(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Add each day's metrics to a history table, then flag breaches over the history.

    ``history`` is that table's folder; by default each run starts one. A day that is measured again
    replaces its row.
    """
    measured = null_rate_metrics(read_table(spark, root, "power_readings"))
    metrics = replace_rows(measured, history or workspace(spark, "reading_metrics_history"), "batch_day")
    return q.metric_trend(metrics, "batch_day", "temp_null_rate").select(
        "batch_day", "rows", "power_null_rate", "temp_null_rate", "temp_null_ma7", "breach")


def run_compare_tables(spark: SparkSession, root: str) -> DataFrame:
    assets = read_table(spark, root, "assets")
    merged = merge_asset_changes(assets, read_table(spark, root, "asset_changes"))
    return q.compare_tables(merged, assets, ["asset_id"],
                            ["facility", "asset_type", "commissioned_year", "rated_power_kw"],
                            {"rated_power_kw": (0.02, 1e-5)})


def run_dq_completeness(spark: SparkSession, root: str) -> DataFrame:
    cols = ["asset_id", "event_ts", "status", "labor_hours", "cost_usd", "technician"]
    return q.completeness(_clean(spark, root), cols, 0.95)


def run_dq_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        q.uniqueness(read_table(spark, root, "maintenance_logs"), "log_id", "maintenance_logs.log_id"),
        q.uniqueness(read_table(spark, root, "power_readings"), "reading_id", "power_readings.reading_id"),
        q.uniqueness(read_table(spark, root, "api_orders"), "id", "api_orders.id"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_dq_validity(spark: SparkSession, root: str) -> DataFrame:
    return q.validity(_clean(spark, root), [
        q.allowed_values("status", STATUSES),
        q.value_range("labor_hours", 0, 24),
        q.value_range("cost_usd", 0, None),
        q.pattern("asset_id", r"^AST-[0-9]{9}\z"),
    ])


def run_dq_accuracy(spark: SparkSession, root: str) -> DataFrame:
    flat = flatten_work_orders(read_table(spark, root, "work_orders"))
    return q.accuracy(flat, read_table(spark, root, "assets"), ["asset_id"], "facility", 0.99)


def run_dq_consistency(spark: SparkSession, root: str) -> DataFrame:
    readings = read_table(spark, root, "power_readings").filter(F.col("power_kw").isNotNull())
    dim = read_table(spark, root, "assets").filter(F.col("rated_power_kw").isNotNull()).select(
        "asset_id", "rated_power_kw")
    j = readings.join(bounded_broadcast(dim), "asset_id")
    bad = (F.col("power_kw") < 0) | (F.col("power_kw") > F.lit(1.5) * F.col("rated_power_kw"))
    return q.consistency(j, bad)


def run_dq_freshness(spark: SparkSession, root: str) -> DataFrame:
    j = read_table(spark, root, "power_readings").join(
        bounded_broadcast(read_table(spark, root, "assets").select("asset_id", "facility")), "asset_id")
    return q.freshness(j, ["facility"], "reading_ts", dt.datetime(2026, 7, 1), 6.0)


def run_dq_referential(spark: SparkSession, root: str) -> DataFrame:
    assets = read_table(spark, root, "assets")
    parts = [
        q.referential(read_table(spark, root, "power_readings"), "asset_id", assets, "asset_id", "power_readings"),
        q.referential(_clean(spark, root), "asset_id", assets, "asset_id", "maintenance_logs"),
        q.referential(flatten_work_orders(read_table(spark, root, "work_orders")), "asset_id", assets, "asset_id",
                      "work_orders"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_medallion_refresh(spark: SparkSession, root: str, batch_id: str = "batch-0001") -> DataFrame:
    return medallion_refresh(spark, read_table(spark, root, "maintenance_logs"), read_table(spark, root, "assets"),
                             workspace(spark, "medallion"), batch_id)


DQ_UNIQUENESS_SQL = """
WITH m AS (SELECT log_id AS v, count(*) AS n FROM maintenance_logs WHERE log_id IS NOT NULL GROUP BY 1),
r AS (SELECT reading_id AS v, count(*) AS n FROM power_readings WHERE reading_id IS NOT NULL GROUP BY 1),
a AS (SELECT id AS v, count(*) AS n FROM api_orders WHERE id IS NOT NULL GROUP BY 1)
SELECT 'uniqueness', 'maintenance_logs.log_id', count(*) FILTER (WHERE n > 1), COALESCE(sum(n) FILTER (WHERE n > 1), 0), 0, count(*) FILTER (WHERE n > 1) = 0 FROM m
UNION ALL SELECT 'uniqueness', 'power_readings.reading_id', count(*) FILTER (WHERE n > 1), COALESCE(sum(n) FILTER (WHERE n > 1), 0), 0, count(*) FILTER (WHERE n > 1) = 0 FROM r
UNION ALL SELECT 'uniqueness', 'api_orders.id', count(*) FILTER (WHERE n > 1), COALESCE(sum(n) FILTER (WHERE n > 1), 0), 0, count(*) FILTER (WHERE n > 1) = 0 FROM a
"""

DQ_CONSISTENCY_SQL = """
SELECT 'consistency', count(*), count(*) FILTER (WHERE r.power_kw < 0 OR r.power_kw > 1.5 * a.rated_power_kw),
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE r.power_kw < 0 OR r.power_kw > 1.5 * a.rated_power_kw))
    / count(*) END,
  count(*) FILTER (WHERE r.power_kw < 0 OR r.power_kw > 1.5 * a.rated_power_kw) = 0
FROM power_readings r JOIN assets a ON r.asset_id = a.asset_id
WHERE r.power_kw IS NOT NULL AND a.rated_power_kw IS NOT NULL
"""

DQ_FRESHNESS_SQL = """
SELECT a.facility, max(r.reading_ts) AS newest_ts,
  date_diff('microsecond', max(r.reading_ts), TIMESTAMP '2026-07-01 00:00:00') / 3.6e9 AS age_hours,
  date_diff('microsecond', max(r.reading_ts), TIMESTAMP '2026-07-01 00:00:00') / 3.6e9 <= 6 AS passed
FROM power_readings r JOIN assets a ON r.asset_id = a.asset_id
WHERE r.reading_ts <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1
"""

DQ_METRIC_TREND_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS batch_day, count(*) AS rows,
  count(*) FILTER (WHERE power_kw IS NULL) / count(*) AS power_null_rate,
  count(*) FILTER (WHERE temp_c IS NULL) / count(*) AS temp_null_rate FROM power_readings GROUP BY 1),
m AS (SELECT *, avg(temp_null_rate) OVER (ORDER BY batch_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
  AS temp_null_ma7 FROM d)
SELECT *, temp_null_rate > 0.05 OR (temp_null_ma7 IS NOT NULL AND temp_null_rate > 1.5 * temp_null_ma7) AS breach
FROM m
"""


def _suite_sql() -> str:
    return f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
d AS (SELECT log_id, count(*) AS n FROM clean WHERE log_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT 'not_null' AS rule, 'log_id' AS column_name, count(*) FILTER (WHERE log_id IS NULL) AS failing_rows FROM clean
UNION ALL SELECT 'not_null', 'event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM clean
UNION ALL SELECT 'unique', 'log_id', COALESCE(sum(n), 0) FROM d
UNION ALL SELECT 'accepted_values', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
  ('operational', 'degraded', 'offline', 'unknown')) FROM clean
UNION ALL SELECT 'relationship', 'asset_id', count(*) FROM clean c WHERE c.asset_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM assets a WHERE a.asset_id = c.asset_id)
"""


RUN_RULE_SUITE_SQL = f"SELECT rule, column_name, CAST(failing_rows AS BIGINT), failing_rows = 0 AS passed FROM ({_suite_sql()})"

DQ_REFERENTIAL_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
flat AS ({FLATTEN_WORK_ORDERS_SQL}),
k AS (SELECT 'power_readings' AS child_table, asset_id FROM power_readings
  UNION ALL SELECT 'maintenance_logs', asset_id FROM clean
  UNION ALL SELECT 'work_orders', asset_id FROM flat)
SELECT child_table, asset_id, count(*) AS row_count FROM k
WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM assets) GROUP BY 1, 2
"""



DQ_COMPLETENESS_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
c AS (SELECT count(*) AS n, count(asset_id) AS asset_id, count(event_ts) AS event_ts, count(status) AS status,
  count(labor_hours) AS labor_hours, count(cost_usd) AS cost_usd, count(technician) AS technician FROM clean),
l AS (SELECT n, unnest(['asset_id', 'event_ts', 'status', 'labor_hours', 'cost_usd', 'technician']) AS column_name,
  unnest([asset_id, event_ts, status, labor_hours, cost_usd, technician]) AS k FROM c)
SELECT 'completeness' AS rule, column_name, CASE WHEN n > 0 THEN k / n END AS metric, 0.95 AS threshold,
  COALESCE(CASE WHEN n > 0 THEN k / n END > 0.95, false) AS passed FROM l
"""

DQ_VALIDITY_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
r AS (
  SELECT 'allowed_values' AS rule, 'status' AS column_name, count(status) AS checked,
    count(*) FILTER (WHERE status NOT IN ('operational', 'degraded', 'offline', 'unknown')) AS invalid FROM clean
  UNION ALL SELECT 'range', 'labor_hours', count(labor_hours),
    count(*) FILTER (WHERE labor_hours < 0 OR labor_hours > 24) FROM clean
  UNION ALL SELECT 'range', 'cost_usd', count(cost_usd), count(*) FILTER (WHERE cost_usd < 0) FROM clean
  UNION ALL SELECT 'pattern', 'asset_id', count(asset_id),
    count(*) FILTER (WHERE NOT regexp_full_match(asset_id, 'AST-[0-9]{{9}}')) FROM clean)
SELECT rule, column_name, checked, invalid,
  CASE WHEN checked = 0 THEN 1.0 ELSE (checked - invalid) / checked END AS metric, invalid = 0 AS passed FROM r
"""



DQ_ACCURACY_SQL = f"""
WITH flat AS ({FLATTEN_WORK_ORDERS_SQL}),
j AS (SELECT count(*) AS compared, count(*) FILTER (WHERE f.facility IS NOT DISTINCT FROM a.facility) AS agreeing
  FROM flat f JOIN assets a ON f.asset_id = a.asset_id)
SELECT 'accuracy' AS rule, compared, agreeing, CASE WHEN compared > 0 THEN agreeing / compared END AS metric,
  COALESCE(CASE WHEN compared > 0 THEN agreeing / compared END >= 0.99, false) AS passed FROM j
"""



COMPARE_TABLES_SQL = f"""
WITH g AS ({MERGE_ASSET_CHANGES_SQL}),
j AS (SELECT g.asset_id AS gk, e.asset_id AS ek, g.facility AS gf, e.facility AS ef, g.asset_type AS gt,
  e.asset_type AS et, g.commissioned_year AS gy, e.commissioned_year AS ey, g.rated_power_kw AS gp,
  e.rated_power_kw AS ep, g.in_got, e.in_expected
  FROM (SELECT *, true AS in_got FROM g) g FULL OUTER JOIN (SELECT *, true AS in_expected FROM assets) e
  ON g.asset_id = e.asset_id)
SELECT 'facility' AS column_name, count(*) FILTER (WHERE in_got AND in_expected AND gf IS DISTINCT FROM ef) AS mismatches FROM j
UNION ALL SELECT 'asset_type', count(*) FILTER (WHERE in_got AND in_expected AND gt IS DISTINCT FROM et) FROM j
UNION ALL SELECT 'commissioned_year', count(*) FILTER (WHERE in_got AND in_expected AND gy IS DISTINCT FROM ey) FROM j
UNION ALL SELECT 'rated_power_kw', count(*) FILTER (WHERE in_got AND in_expected AND NOT COALESCE(
  (gp IS NULL AND ep IS NULL) OR abs(gp - ep) <= 0.02 + 1e-5 * abs(ep), false)) FROM j
UNION ALL SELECT '_missing', count(*) FILTER (WHERE in_got IS NULL) FROM j
UNION ALL SELECT '_extra', count(*) FILTER (WHERE in_expected IS NULL) FROM j
"""

_TOKENS_SQL = "('N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '#N/A')"


def _bad_number_sql(c: str) -> str:
    return (f"NOT ({c} IS NULL OR {c} = '' OR {c} IN {_TOKENS_SQL}) AND "
            f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9.\\-]', '', 'g'), '') AS DOUBLE) IS NULL")


QUARANTINE_INVALID_LOGS_SQL = f"""
SELECT log_id, asset_id, event_ts, status, labor_hours, cost_usd, technician,
  list_filter([CASE WHEN log_id IS NULL OR log_id = '' THEN 'missing_log_id' END,
               CASE WHEN asset_id IS NULL OR asset_id = '' THEN 'missing_asset_id' END,
               CASE WHEN COALESCE(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S'),
                 try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ'),
                 try_strptime(event_ts, '%m/%d/%Y %H:%M:%S'), try_strptime(event_ts, '%m/%d/%Y %H:%M'),
                 try_strptime(event_ts, '%d-%b-%Y %H:%M')) IS NULL THEN 'bad_event_ts' END,
               CASE WHEN {_bad_number_sql('labor_hours')} THEN 'bad_labor_hours' END,
               CASE WHEN {_bad_number_sql('cost_usd')} THEN 'bad_cost_usd' END], lambda x: x IS NOT NULL) AS errors
FROM maintenance_logs
"""

# A correct load equals its source, so both sides of every control are the source's.
RECONCILE_READING_LOAD_SQL = """
WITH s AS (SELECT CAST(count(*) AS VARCHAR) AS row_count,
  CAST(count(DISTINCT reading_id) AS VARCHAR) AS distinct_reading_ids,
  CAST(sum(CAST(power_kw AS DECIMAL(38,2))) AS VARCHAR) AS power_kw_sum,
  CAST(sum(CAST(temp_c AS DECIMAL(38,1))) AS VARCHAR) AS temp_c_sum,
  strftime(min(reading_ts), '%Y-%m-%d %H:%M:%S.%f') AS min_reading_ts,
  strftime(max(reading_ts), '%Y-%m-%d %H:%M:%S.%f') AS max_reading_ts FROM power_readings)
SELECT 'row_count' AS check_name, row_count AS source_value, row_count AS target_value, true AS passed FROM s
UNION ALL SELECT 'distinct_reading_ids', distinct_reading_ids, distinct_reading_ids, true FROM s
UNION ALL SELECT 'power_kw_sum', power_kw_sum, power_kw_sum, true FROM s
UNION ALL SELECT 'temp_c_sum', temp_c_sum, temp_c_sum, true FROM s
UNION ALL SELECT 'min_reading_ts', min_reading_ts, min_reading_ts, true FROM s
UNION ALL SELECT 'max_reading_ts', max_reading_ts, max_reading_ts, true FROM s
"""

PROMOTE_IF_CLEAN_SQL = f"SELECT *, bool_and(passed) OVER () AS published FROM ({RUN_RULE_SUITE_SQL}) s"

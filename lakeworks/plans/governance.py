"""Governance jobs: PII findings and masking, pseudonyms, access views, tags, lineage and audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import normalize_email
from lakeworks.operators import privacy
from lakeworks.operators.windows import session_flags, sessionize, time_bucket
from lakeworks.plans.maintenance import CLEAN_MAINTENANCE_LOGS_SQL, RAW_LOG_COLUMNS, clean_maintenance_logs
from lakeworks.session import bounded_broadcast, workspace
from lakeworks.sinks.writes import write_partitioned
from lakeworks.sources.tables import read_table

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
ACCESS_ORDER = ["accessed_at", "access_id"]


def pii_findings(documents: DataFrame, api_orders: DataFrame) -> DataFrame:
    """Findings in document text (keyed by doc_id) and API emails (keyed by page:position)."""
    docs = privacy.scan_pii(documents, "documents.text", F.col("doc_id"), "text")
    emails = privacy.scan_pii(api_orders, "api_orders.email",
                              F.concat_ws(":", F.col("page").cast("string"), F.col("position").cast("string")),
                              "email")
    return docs.unionByName(emails)


def mask_documents(documents: DataFrame) -> DataFrame:
    """Document text with personal data and secrets redacted, and the number of redactions."""
    return privacy.mask_pii(documents.select("doc_id", "text"), "text").select("doc_id", "masked_text", "masked_count")


def tokenize_emails(api_orders: DataFrame, key: bytes) -> DataFrame:
    """API records with the normalised email replaced by a keyed HMAC pseudonym."""
    norm = api_orders.select("page", "position", "id", normalize_email("email").alias("email"))
    return privacy.tokenize_columns(norm, ["email"], key)


def analyst_view(clean_logs: DataFrame, assets: DataFrame, facilities: DataFrame, region: str = "west") -> DataFrame:
    """A regional analyst's view of cleaned logs: own region only, technician redacted."""
    joined = clean_logs.join(bounded_broadcast(assets.select("asset_id", "facility")), "asset_id").join(
        bounded_broadcast(facilities.select("facility", "region")), "facility")
    return privacy.apply_access_policy(
        joined, F.col("region") == region,
        clear=["log_id", "asset_id", "facility", "event_ts", "status", "cost_usd"],
        masked={"technician": privacy.redact("technician")})


def classify_columns(tables: dict[str, DataFrame], threshold: float = 0.5) -> DataFrame:
    """Per string column of each table: email match share and tag (pii.email or none)."""
    parts = [privacy.column_match_fractions(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("tag", F.when(F.col("match_fraction") >= threshold, "pii.email").otherwise("none"))


def tag_tables(tables: dict[str, DataFrame], classes: list) -> dict[str, DataFrame]:
    """Attach each column's tag to its metadata (``sensitivity``)."""
    out = {}
    for name, df in tables.items():
        tags = {r["column_name"]: r["tag"] for r in classes if r["table_name"] == name}
        out[name] = privacy.tag_columns(df, tags)
    return out


def access_bucket():
    return time_bucket("accessed_at")


def access_session_flags(log: DataFrame) -> DataFrame:
    """1 for each access more than 30 minutes after the principal's previous one, else 0."""
    slim = log.select("access_id", "principal", "accessed_at")
    return session_flags(slim, "principal", ACCESS_ORDER, SESSION_GAP_MICROS, access_bucket())


def access_sessions(log: DataFrame) -> DataFrame:
    """One row per principal session: number, start, end, accesses and denials."""
    slim = log.select("access_id", "principal", "accessed_at", "outcome")
    numbered = sessionize(slim, "principal", ACCESS_ORDER, SESSION_GAP_MICROS, access_bucket())
    return numbered.groupBy("principal", "session_no").agg(
        F.min("accessed_at").alias("session_start"), F.max("accessed_at").alias("session_end"),
        F.count(F.lit(1)).alias("access_count"), F.count_if(F.col("outcome") == "denied").alias("denied_count"))


def run_scan_pii(spark: SparkSession, root: str) -> DataFrame:
    return pii_findings(read_table(spark, root, "documents"), read_table(spark, root, "api_orders"))


def run_mask_pii(spark: SparkSession, root: str) -> DataFrame:
    return mask_documents(read_table(spark, root, "documents"))


def run_tokenize_columns(spark: SparkSession, root: str, key: bytes = b"k-test-0001") -> DataFrame:
    return tokenize_emails(read_table(spark, root, "api_orders"), key)


def run_apply_access_policy(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_maintenance_logs(read_table(spark, root, "maintenance_logs"))
    return analyst_view(clean, read_table(spark, root, "assets"), read_table(spark, root, "facilities"))


def run_classify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Classify the string columns, attach the tags to column metadata, and register the tagged
    tables as ``tagged_<table>`` views for later jobs."""
    tables = {n: read_table(spark, root, n) for n in ["api_orders", "order_updates", "maintenance_logs"]}
    classes = classify_columns(tables)
    stored = classes.collect()
    for name, df in tag_tables(tables, stored).items():
        df.createOrReplaceTempView(f"tagged_{name}")
    return spark.createDataFrame(stored, classes.schema)


def run_stamp_lineage(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "maintenance_logs").select(*RAW_LOG_COLUMNS)
    at = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
    return privacy.stamp_lineage(raw, "bronze.maintenance_logs", "run-0001", at)


def run_audit_access(spark: SparkSession, root: str) -> DataFrame:
    return privacy.audit_access(read_table(spark, root, "access_log"))


def run_apply_retention_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Tier the audit log by age at 2026-07-01, write it partitioned by tier, read it back."""
    log = read_table(spark, root, "access_log")
    tiered = privacy.apply_retention(log, "accessed_at", dt.date(2026, 7, 1))
    path = workspace(spark, "access_log_tiers")
    write_partitioned(tiered, path, ["tier"])
    return spark.read.parquet(path).select(*log.columns, "tier", "age_days")


def run_access_session_flags(spark: SparkSession, root: str) -> DataFrame:
    return access_session_flags(read_table(spark, root, "access_log"))


def run_access_sessions(spark: SparkSession, root: str) -> DataFrame:
    return access_sessions(read_table(spark, root, "access_log"))


AUDIT_ACCESS_SQL = """
SELECT principal, resource, action, count(*) AS accesses, count(*) FILTER (WHERE outcome = 'denied') AS denied,
  min(accessed_at) AS first_at, max(accessed_at) AS last_at, sum(rows_touched) AS rows_touched
FROM access_log GROUP BY 1, 2, 3
"""

APPLY_RETENTION_TIERS_SQL = """
WITH a AS (SELECT *, CAST(date_diff('day', CAST(accessed_at AS DATE), DATE '2026-07-01') AS INTEGER) AS age_days
  FROM access_log)
SELECT access_id, principal, resource, action, outcome, accessed_at, rows_touched,
  CASE WHEN age_days <= 30 THEN 'hot' WHEN age_days <= 90 THEN 'warm' ELSE 'cold' END AS tier, age_days
FROM a WHERE age_days <= 365
"""

ACCESS_SESSION_FLAGS_SQL = """
SELECT access_id, principal, accessed_at,
  CAST(CASE WHEN date_diff('microsecond', lag(accessed_at) OVER w, accessed_at) > 1800000000 THEN 1 ELSE 0 END
    AS INTEGER) AS new_session
FROM access_log WINDOW w AS (PARTITION BY principal ORDER BY accessed_at, access_id)
"""

ACCESS_SESSIONS_SQL = f"""
WITH f AS ({ACCESS_SESSION_FLAGS_SQL.replace('SELECT access_id,', 'SELECT access_id, outcome,')}),
s AS (SELECT *, 1 + sum(new_session) OVER (PARTITION BY principal ORDER BY accessed_at, access_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM f)
SELECT principal, CAST(session_no AS BIGINT) AS session_no, min(accessed_at) AS session_start,
  max(accessed_at) AS session_end, count(*) AS access_count,
  count(*) FILTER (WHERE outcome = 'denied') AS denied_count
FROM s GROUP BY 1, 2
"""


STAMP_LINEAGE_SQL = """
SELECT log_id, asset_id, event_ts, status, labor_hours, cost_usd, technician,
  'bronze.maintenance_logs' AS _source, 'run-0001' AS _run_id,
  TIMESTAMPTZ '2026-07-02 00:00:00+00' AS _ingested_at
FROM maintenance_logs
"""


APPLY_ACCESS_POLICY_SQL = f"""
SELECT c.log_id, c.asset_id, a.facility, c.event_ts, c.status, c.cost_usd,
  CASE WHEN c.technician IS NOT NULL THEN 'REDACTED' END AS technician
FROM ({CLEAN_MAINTENANCE_LOGS_SQL}) c JOIN assets a ON c.asset_id = a.asset_id JOIN facilities f ON a.facility = f.facility
WHERE f.region = 'west'
"""

# The string columns of the classified tables, for the reference SQL below.
_CLASSIFIED_STRING_COLUMNS = {
    "api_orders": ["id", "email", "amount"],
    "order_updates": ["order_id", "customer_id", "email"],
    "maintenance_logs": ["log_id", "asset_id", "event_ts", "status", "labor_hours", "cost_usd", "technician"],
}

CLASSIFY_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT table_name, column_name, match_fraction, CASE WHEN match_fraction >= 0.5 THEN 'pii.email' ELSE 'none' END "
    f"FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN 0.0 ELSE "
    f"count(*) FILTER (WHERE regexp_matches({c}, '{privacy.EMAIL_PATTERN}')) / count({c}) END AS match_fraction "
    f"FROM {t})"
    for t, cols in _CLASSIFIED_STRING_COLUMNS.items() for c in cols)

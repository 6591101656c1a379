"""Order jobs: curating bronze order versions and cleaning paged API order records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import normalize_email, ntz_micros, parse_decimal_text
from lakeworks.operators.cleansing import dedupe_by_key
from lakeworks.operators.windows import latest_per_key
from lakeworks.session import workspace
from lakeworks.sinks.versions import publish_version
from lakeworks.sinks.writes import land_ndjson
from lakeworks.sources.tables import location_table_name, read_table, register_external_table

ORDER_COLUMNS = ["order_id", "customer_id", "order_total", "order_ts", "email", "updated_at"]


def curate_orders(orders: DataFrame) -> DataFrame:
    """Newest version per order, valid totals, normalised email and date, then latest order per customer.

    The newest version is chosen before validating, so an order whose newest
    version is invalid disappears. The last step is an aggregate (``max_by``), which
    Spark combines map-side, so a customer with a large share of orders is never
    gathered into one task.
    """
    newest = latest_per_key(orders.select(*ORDER_COLUMNS), "order_id", [
        F.col("updated_at").desc_nulls_last(), F.col("order_total").desc_nulls_last(),
        F.col("order_ts").desc_nulls_last(), F.col("email").desc_nulls_last()])
    valid = newest.filter(F.col("order_total").isNotNull() & (F.col("order_total") > 0))
    shaped = valid.withColumn("order_date", F.to_date("order_ts")).withColumn(
        "email", F.lower(F.trim(F.col("email"))))
    cols = ORDER_COLUMNS + ["order_date"]
    latest = shaped.groupBy("customer_id").agg(F.max_by(
        F.struct(*cols), F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("order_id"))
    ).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def clean_api_records(records: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Drop null ids, keep the first record per id in (page, position) order, normalise email,
    read amount as a decimal number, and stamp one ingestion instant for the whole run."""
    at = ingested_at or dt.datetime.now(dt.timezone.utc)
    firsts = dedupe_by_key(records.filter(F.col("id").isNotNull()), ["id"],
                           [F.col("page"), F.col("position")], "first")
    return firsts.select(
        "id",
        normalize_email("email").alias("email"),
        parse_decimal_text("amount").alias("amount"),
        F.lit(at).cast("timestamp").alias("ingested_at"),
    )


def run_curate_orders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Read the bronze table from the catalog, curate it, and publish it as Parquet by order_date.

    ``table`` is the folder of the curated table; by default each run has its own. The version committed
    there is the newest ``updated_at`` that it covers, so a rerun over the same orders replaces it by the same rows.
    """
    source = f"{root.rstrip('/')}/order_updates.parquet"
    bronze = register_external_table(spark, location_table_name("bronze_order_updates", source), source)
    covered = bronze.agg(F.coalesce(F.max(ntz_micros("updated_at")), F.lit(0))).first()[0]
    path = publish_version(curate_orders(bronze), table or workspace(spark, "curated_orders"), covered, ["order_date"])
    return spark.read.parquet(path).select(*ORDER_COLUMNS, "order_date")


def run_clean_api_records(spark: SparkSession, root: str, batch_id: str = "batch-0001",
                          landing_date: dt.date = dt.date(2026, 7, 2)) -> DataFrame:
    """Clean the API records and land them as NDJSON under dt=.../batch=...; returns the landed rows."""
    cleaned = clean_api_records(read_table(spark, root, "api_orders"))
    zone = workspace(spark, "raw_api_clean")
    target = land_ndjson(cleaned, zone, landing_date, batch_id)
    schema = "id string, email string, amount double, ingested_at timestamp"
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(target)


CURATE_ORDERS_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
    order_total DESC NULLS LAST, order_ts DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM order_updates) WHERE rn = 1),
v AS (SELECT order_id, customer_id, order_total, order_ts, lower(trim(email, ' ')) AS email, updated_at,
    CAST(order_ts AS DATE) AS order_date FROM n WHERE order_total > 0)
SELECT order_id, customer_id, order_total, order_ts, email, updated_at, order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, order_id DESC) AS rn
  FROM v) WHERE rn = 1
"""

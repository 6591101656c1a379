"""Work-order jobs over records of the paged work-order API.

Each record holds a nested ``work_order`` struct and a ``parts`` array of
(qty, unit_cost) structs. Flattening is a projection (no shuffle); reports that
count work orders first keep the earliest served copy of each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions import (
    array_count,
    array_weighted_sum,
    flatten_struct_columns,
    month_start,
    parse_iso_wall_clock,
)
from lakeworks.functions.temporal import hours_between
from lakeworks.operators.cleansing import dedupe_by_key
from lakeworks.operators.relational import exact_quantiles
from lakeworks.plans.maintenance import clean_maintenance_logs
from lakeworks.session import bounded_broadcast
from lakeworks.sources.tables import read_table

# One record as the API sends it.
WORK_ORDER_RECORD = ("work_order struct<id:string,asset:struct<id:string,facility:string>,priority:string,opened_at:string,"
                     "assigned_to:struct<user:string>>, parts array<struct<qty:bigint,unit_cost:double>>")
PRIORITIES = ["low", "medium", "high", "critical"]


def flatten_work_orders(records: DataFrame, *others: str) -> DataFrame:
    """One typed row per record: ids, facility, priority, opened_at, assignee, part count and cost, and the columns ``others``."""
    return records.select(
        "page",
        "position",
        F.col("work_order.id").alias("work_order_id"),
        F.col("work_order.asset.id").alias("asset_id"),
        F.col("work_order.asset.facility").alias("facility"),
        F.col("work_order.priority").alias("priority"),
        parse_iso_wall_clock(F.col("work_order.opened_at")).alias("opened_at"),
        F.col("work_order.assigned_to.user").alias("assigned_user"),
        array_count("parts").alias("parts_count"),
        F.round(array_weighted_sum("parts"), 2).alias("parts_total_cost"),
        *others,
    )


def first_served(flat: DataFrame, *required: str) -> DataFrame:
    """Rows with non-null ``required`` columns, keeping the first record per id in arrival order."""
    cond = F.col("work_order_id").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return dedupe_by_key(flat.filter(cond), ["work_order_id"], [F.col("page"), F.col("position")], "first")


def last_served(flat: DataFrame) -> DataFrame:
    """The last record of each order, if it has a time of opening."""
    return dedupe_by_key(flat.filter("work_order_id is not null"), ["work_order_id"], [F.col("page"), F.col("position")], "last").filter("opened_at is not null")


def explode_work_order_parts(records: DataFrame) -> DataFrame:
    """One row per part line with its 0-based index and line cost (null if qty or cost is null)."""
    exploded = records.select("page", "position", F.col("work_order.id").alias("work_order_id"),
                              F.posexplode("parts").alias("part_index", "part"))
    return exploded.select(
        "page", "position", F.col("part_index").cast("int").alias("part_index"), "work_order_id",
        F.col("part.qty").alias("qty"), F.col("part.unit_cost").alias("unit_cost"),
        (F.col("part.qty") * F.col("part.unit_cost")).alias("line_cost"),
    )


def json_normalize_work_orders(records: DataFrame) -> DataFrame:
    """Every struct leaf as a top-level column named by its underscore-joined path."""
    return flatten_struct_columns(records, "_")


def top_parts_spend_dense(flat: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` dense-ranked assets per (record) facility by summed part spend."""
    firsts = first_served(flat, "facility", "asset_id")
    spend = firsts.groupBy("facility", "asset_id").agg(
        F.sum(F.col("parts_total_cost").cast("decimal(38,2)")).cast("double").alias("spend"))
    w = Window.partitionBy("facility").orderBy(F.col("spend").desc())
    ranked = spend.withColumn("dense_rnk", F.dense_rank().over(w).cast("int"))
    return ranked.filter(F.col("dense_rnk") <= n)


def parts_spend_by_facility_month(flat: DataFrame) -> DataFrame:
    """Work orders and part spend per (facility, month), with a count per normalised priority."""
    firsts = first_served(flat, "facility", "opened_at")
    prio = F.lower(F.trim(F.col("priority")))
    return firsts.groupBy("facility", month_start("opened_at").alias("month")).agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum(F.col("parts_total_cost").cast("decimal(38,2)")).cast("double").alias("parts_spend"),
        *[F.count_if(prio == p).alias(p) for p in PRIORITIES],
    )


def offline_assets_without_work_orders(clean_logs: DataFrame, flat: DataFrame, assets: DataFrame) -> DataFrame:
    """Assets whose latest cleaned log is offline and that have no work order opened at or after it."""
    dim = bounded_broadcast(assets.select("asset_id", "facility"))
    logs = clean_logs.filter(F.col("event_ts").isNotNull()).join(dim, "asset_id")
    latest = logs.groupBy("asset_id").agg(
        F.max_by(F.struct("event_ts", "log_id", "status", "facility"), F.struct("event_ts", "log_id")).alias("l"))
    offline = latest.filter(F.col("l.status") == "offline").select(
        "asset_id", F.col("l.facility").alias("facility"), F.col("l.log_id").alias("log_id"),
        F.col("l.event_ts").alias("event_ts"))
    # The newest work order per asset decides: any order at or after the log means the latest one is.
    newest = flat.filter(F.col("opened_at").isNotNull() & F.col("asset_id").isNotNull()).groupBy(
        "asset_id").agg(F.max("opened_at").alias("_newest"))
    joined = offline.join(newest, "asset_id", "left")
    return joined.filter(F.col("_newest").isNull() | (F.col("_newest") < F.col("event_ts"))).drop("_newest")


def work_order_backlog(flat: DataFrame, events: DataFrame) -> DataFrame:
    """Open orders per month end, facility and priority, with the earliest opening among them.

    An order's last record counts. It is open from the month of its opening on, but for months at whose end
    its latest event is a closing. Events are first reduced to one state per order and month, so the list
    that an order carries is as long as the calendar at most.
    """
    orders = last_served(flat)
    monthly = events.filter(F.col("event").isin("closed", "reopened")).groupBy("work_order_id", month_start("event_at").alias("month")).agg(
        F.max_by("event", F.struct("event_at", "event_id")).alias("event"))
    states = monthly.groupBy("work_order_id").agg(F.collect_list(F.struct("month", "event")).alias("states"))
    newest = orders.agg(F.max(month_start("opened_at"))).scalar()
    months = F.sequence(month_start("opened_at"), newest, F.expr("interval 1 month"))

    followed = orders.join(states, "work_order_id", "left").select(
        "facility", F.lower(F.trim("priority")).alias("priority"), "opened_at", "states", F.explode(months).alias("month"))
    latest = F.array_max(F.filter("states", lambda state: state["month"] <= F.col("month")))["event"]
    return followed.filter(F.coalesce(latest != "closed", F.lit(True))).groupBy(F.last_day("month").alias("month_end"), "facility", "priority").agg(
        F.count("*").alias("open_orders"), F.min("opened_at").alias("oldest_opened_at"))


def work_order_turnaround(flat: DataFrame, events: DataFrame) -> DataFrame:
    """Hours from opening to final closing per facility and priority, and how many resolved orders were reopened.

    An order's final closing is its first one after it was last reopened. Orders without one are still open and left out,
    as are those closed before they were opened.
    """
    moments = events.filter(F.col("event").isin("closed", "reopened")).select("work_order_id", "event", F.struct("event_at", "event_id").alias("moment"))
    reopened = moments.filter("event = 'reopened'").groupBy("work_order_id").agg(F.max("moment").alias("reopened"))
    closed = moments.filter("event = 'closed'").join(reopened, "work_order_id", "left").filter("reopened is null or moment > reopened").groupBy("work_order_id").agg(
        F.min("moment.event_at").alias("closed_at"), F.max(F.col("reopened").isNotNull()).alias("was_reopened"))
    resolved = last_served(flat).join(closed, "work_order_id").filter("closed_at >= opened_at").select(
        "facility", F.lower(F.trim("priority")).alias("priority"), "was_reopened", hours_between(F.col("opened_at"), F.col("closed_at")).alias("hours"))
    counts = resolved.groupBy("facility", "priority").agg(F.count("*").alias("resolved_orders"), F.count_if("was_reopened").alias("reopened_orders"))
    quantiles = exact_quantiles(resolved, ["facility", "priority"], "hours", {"median_hours": 0.5, "p90_hours": 0.9}, width=24.0)
    same = counts["facility"].eqNullSafe(quantiles["facility"]) & counts["priority"].eqNullSafe(quantiles["priority"])
    return counts.join(quantiles, same).select(counts["*"], "median_hours", "p90_hours")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "work_orders")


def run_flatten_work_orders(spark: SparkSession, root: str) -> DataFrame:
    return flatten_work_orders(_records(spark, root))


def run_explode_work_order_parts(spark: SparkSession, root: str) -> DataFrame:
    return explode_work_order_parts(_records(spark, root))


def run_json_normalize_work_orders(spark: SparkSession, root: str) -> DataFrame:
    return json_normalize_work_orders(_records(spark, root))


def run_top_parts_spend_dense(spark: SparkSession, root: str) -> DataFrame:
    return top_parts_spend_dense(flatten_work_orders(_records(spark, root)))


def run_parts_spend_by_facility_month(spark: SparkSession, root: str) -> DataFrame:
    return parts_spend_by_facility_month(flatten_work_orders(_records(spark, root)))


def run_work_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    return work_order_backlog(flatten_work_orders(_records(spark, root)), read_table(spark, root, "work_order_events"))


def run_work_order_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return work_order_turnaround(flatten_work_orders(_records(spark, root)), read_table(spark, root, "work_order_events"))


def run_offline_assets_without_work_orders(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_maintenance_logs(read_table(spark, root, "maintenance_logs"))
    return offline_assets_without_work_orders(
        clean, flatten_work_orders(_records(spark, root)), read_table(spark, root, "assets"))


FLATTEN_WORK_ORDERS_SQL = """
SELECT page, position, work_order.id AS work_order_id, work_order.asset.id AS asset_id,
  work_order.asset.facility AS facility, work_order.priority AS priority,
  CASE WHEN regexp_matches(work_order.opened_at, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z?$')
       THEN try_cast(replace(replace(work_order.opened_at, 'Z', ''), 'T', ' ') AS TIMESTAMP) END AS opened_at,
  work_order.assigned_to."user" AS assigned_user,
  CAST(COALESCE(len(parts), 0) AS BIGINT) AS parts_count,
  round(CAST(COALESCE(list_sum(list_transform(parts, lambda x: COALESCE(x.qty * x.unit_cost, 0.0))), 0.0)
        AS DECIMAL(38,10)), 2)::DOUBLE AS parts_total_cost
FROM work_orders
"""

EXPLODE_WORK_ORDER_PARTS_SQL = """
SELECT page, position, CAST(i - 1 AS INTEGER) AS part_index, work_order.id AS work_order_id,
  parts[i].qty AS qty, parts[i].unit_cost AS unit_cost, parts[i].qty * parts[i].unit_cost AS line_cost
FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM work_orders WHERE len(parts) > 0)
"""

_FIRSTS = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY page, position) AS rn
  FROM ({FLATTEN_WORK_ORDERS_SQL}) f WHERE work_order_id IS NOT NULL AND {{cond}}) WHERE rn = 1
"""

TOP_PARTS_SPEND_DENSE_SQL = f"""
WITH s AS (SELECT facility, asset_id, CAST(sum(CAST(parts_total_cost AS DECIMAL(38,2))) AS DOUBLE) AS spend
  FROM ({_FIRSTS.replace('{cond}', 'facility IS NOT NULL AND asset_id IS NOT NULL')}) GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY facility ORDER BY spend DESC) AS INTEGER) AS dense_rnk FROM s)
SELECT * FROM r WHERE dense_rnk <= 3
"""

PARTS_SPEND_BY_FACILITY_MONTH_SQL = f"""
WITH f AS ({_FIRSTS.replace('{cond}', 'facility IS NOT NULL AND opened_at IS NOT NULL')})
SELECT facility, CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS work_orders,
  CAST(sum(CAST(parts_total_cost AS DECIMAL(38,2))) AS DOUBLE) AS parts_spend,
  count(*) FILTER (WHERE lower(trim(priority)) = 'low') AS low,
  count(*) FILTER (WHERE lower(trim(priority)) = 'medium') AS medium,
  count(*) FILTER (WHERE lower(trim(priority)) = 'high') AS high,
  count(*) FILTER (WHERE lower(trim(priority)) = 'critical') AS critical
FROM f GROUP BY 1, 2
"""


def _offline_sql() -> str:
    from lakeworks.plans.maintenance import CLEAN_MAINTENANCE_LOGS_SQL

    return f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}), flat AS ({FLATTEN_WORK_ORDERS_SQL}),
l AS (SELECT c.*, a.facility AS fac FROM clean c JOIN assets a ON c.asset_id = a.asset_id WHERE c.event_ts IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY event_ts DESC, log_id DESC) AS rn
  FROM l) WHERE rn = 1 AND status = 'offline')
SELECT asset_id, fac AS facility, log_id, event_ts FROM latest x
WHERE NOT EXISTS (SELECT 1 FROM flat f WHERE f.asset_id = x.asset_id AND f.opened_at >= x.event_ts)
"""


OFFLINE_ASSETS_WITHOUT_WORK_ORDERS_SQL = _offline_sql()

JSON_NORMALIZE_WORK_ORDERS_SQL = """
SELECT page, position, fetched_at, work_order.id AS work_order_id, work_order.asset.id AS work_order_asset_id,
  work_order.asset.facility AS work_order_asset_facility, work_order.priority AS work_order_priority,
  work_order.opened_at AS work_order_opened_at, work_order.assigned_to."user" AS work_order_assigned_to_user, parts
FROM work_orders
"""

WORK_ORDER_BACKLOG_SQL = f"""
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY page DESC, position DESC) AS rn
  FROM ({FLATTEN_WORK_ORDERS_SQL}) WHERE work_order_id IS NOT NULL) WHERE rn = 1 AND opened_at IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', min(opened_at))::TIMESTAMP, date_trunc('month', max(opened_at))::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM o),
s AS (SELECT m.month, o.work_order_id, o.facility, lower(trim(o.priority, ' ')) AS priority, o.opened_at, e.event,
    row_number() OVER (PARTITION BY m.month, o.work_order_id ORDER BY e.event_at DESC NULLS LAST, e.event_id DESC) AS latest
  FROM m JOIN o ON o.opened_at < m.month + INTERVAL 1 MONTH
  LEFT JOIN work_order_events e ON e.work_order_id = o.work_order_id AND e.event IN ('closed', 'reopened') AND e.event_at < m.month + INTERVAL 1 MONTH)
SELECT last_day(month) AS month_end, facility, priority, count(*) AS open_orders, min(opened_at) AS oldest_opened_at
FROM s WHERE latest = 1 AND event IS DISTINCT FROM 'closed' GROUP BY 1, 2, 3
"""

WORK_ORDER_TURNAROUND_SQL = f"""
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY page DESC, position DESC) AS rn
  FROM ({FLATTEN_WORK_ORDERS_SQL}) WHERE work_order_id IS NOT NULL) WHERE rn = 1 AND opened_at IS NOT NULL),
e AS (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY event_at, event_id) AS place FROM work_order_events WHERE event IN ('closed', 'reopened')),
r AS (SELECT work_order_id, coalesce(max(place) FILTER (WHERE event = 'reopened'), 0) AS reopened FROM e GROUP BY 1),
c AS (SELECT work_order_id, reopened, min(event_at) AS closed_at FROM e JOIN r USING (work_order_id) WHERE event = 'closed' AND place > reopened GROUP BY 1, 2),
h AS (SELECT facility, lower(trim(priority, ' ')) AS priority, reopened, (epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9 AS hours
  FROM o JOIN c USING (work_order_id) WHERE closed_at >= opened_at)
SELECT facility, priority, count(*) AS resolved_orders, count(*) FILTER (WHERE reopened > 0) AS reopened_orders,
  quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours FROM h GROUP BY 1, 2
"""

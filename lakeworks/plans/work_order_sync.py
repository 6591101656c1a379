"""Keeping a table of current work orders in step with an API that pages by cursor or by offset.

A commit holds the records of some replies together with their cursors, so progress and data can't differ:
a run that fails loses what it had not committed, and the next one goes on from the last commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.work_orders import WORK_ORDER_RECORD, flatten_work_orders
from lakeworks.sinks.merged import add_changes, compact, read_newest
from lakeworks.sinks.versions import committed_versions
from lakeworks.sources.api import read_replies

KEY, SERVED = ["work_order_id"], ["page", "position"]


def typed_records(replies: DataFrame) -> DataFrame:
    """Work orders of the replies, with the cursors of their reply; fails on a record of another shape."""
    record = F.from_json("record", WORK_ORDER_RECORD, {"mode": "FAILFAST"})
    parsed = replies.select(F.col("reply").alias("page"), "position", record.alias("r"), "cursor", "next_cursor")
    orders = flatten_work_orders(parsed.select("page", "position", "r.*", F.struct("cursor", "next_cursor").alias("at")), "at")
    return orders.select("*", "at.*").drop("at")


def last_reply(spark: SparkSession, path: str) -> tuple[int, str, str | None]:
    """Number, cursor and next cursor of the last reply in a commit."""
    return tuple(spark.read.parquet(path).agg(F.max_by(F.struct("page", "cursor", "next_cursor"), "page").alias("at")).first()["at"])


def sync_work_orders(spark: SparkSession, table: str, url_template: str, offsets: bool = False, replies_per_commit: int = 500,
                     compact_after: int = 20, max_commits: int | None = None, **connection) -> int:
    """Fetch what the API has served since the last commit; returns the number of new commits.

    A finished feed is read again from its last reply, which may have grown since. ``max_commits`` ends a run early.
    ``connection`` goes to :func:`lakeworks.sources.api.read_replies`.
    """
    versions = committed_versions(spark, f"{table}/changes")
    version, number, start = -1, -1, "0" if offsets else ""
    if versions:
        version = max(versions)
        number, cursor, following = last_reply(spark, versions[version])
        start = cursor if following is None else following
    done = 0
    while max_commits is None or done < max_commits:
        replies = read_replies(spark, url_template, start, replies_per_commit, offsets, number + 1, **connection)
        version, done = version + 1, done + 1
        number, _, start = last_reply(spark, add_changes(typed_records(replies), table, version))
        compact(spark, table, KEY, SERVED, at_least=compact_after)
        if start is None:
            break
    return done


def current_work_orders(spark: SparkSession, table: str) -> DataFrame:
    """One row per work order: its record served last, as of the last commit. Records without an id are left out."""
    return read_newest(spark, table, KEY, SERVED).filter(F.col("work_order_id").isNotNull()).drop(*SERVED, "cursor", "next_cursor")

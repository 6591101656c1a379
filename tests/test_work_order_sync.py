"""Syncing work orders from an API whose replies are files made up for the test."""

from __future__ import annotations

import json
import random

import pytest

from lakeworks.plans.work_order_sync import current_work_orders, sync_work_orders
from lakeworks.sources.api import follow_replies


def record(order, priority):
    return {"work_order": {"id": order, "asset": {"id": "A1", "facility": None}, "priority": priority, "opened_at": "2026-01-02T03:04:05Z",
                           "assigned_to": None}, "parts": [{"qty": 2, "unit_cost": 1.5}]}


def serve(folder, replies, upto=None):
    """Write replies as files, by cursor and by offset; those after ``upto`` are missing, as if the API were down."""
    for i, records in enumerate(replies[:upto]):
        body = {"results": records, "next": f"c{i + 1}" if i + 1 < len(replies) else None}
        (folder / f"cursor-{f'c{i}' if i else ''}.json").write_text(json.dumps(body))
    served = [r for records in replies[:upto] for r in records]
    for offset in range(len(served)):
        (folder / f"offset-{offset}.json").write_text(json.dumps({"results": served[offset:offset + 3]}))
    return f"file://{folder}/cursor-{{cursor}}.json", f"file://{folder}/offset-{{cursor}}.json"


def rows(spark, table):
    return sorted(tuple(r) for r in current_work_orders(spark, table).collect())


def test_interrupted_runs_and_both_ways_of_paging_agree(spark, tmp_path):
    rng = random.Random(4)
    replies = [[record(rng.choice(["w1", "w2", "w3", "w4", "w5", None]), str(10 * i + j)) for j in range(3)] for i in range(7)]
    want = {r["work_order"]["id"]: r["work_order"]["priority"] for page in replies for r in page if r["work_order"]["id"]}

    table = str(tmp_path / "whole")
    (tmp_path / "api").mkdir()
    by_cursor, by_offset = serve(tmp_path / "api", replies, upto=5)
    with pytest.raises(Exception, match="has no next"):  # the sixth reply is not there yet
        sync_work_orders(spark, table, by_cursor, replies_per_commit=2, transport="file")
    first_four = {r["work_order"]["id"]: r["work_order"]["priority"] for page in replies[:4] for r in page if r["work_order"]["id"]}
    assert {r[0]: r[3] for r in rows(spark, table)} == first_four

    serve(tmp_path / "api", replies)
    assert sync_work_orders(spark, table, by_cursor, replies_per_commit=2, compact_after=3, transport="file") == 2
    done = rows(spark, table)
    assert {r[0]: r[3] for r in done} == want and done[0][6:] == (1, 3.0)
    assert sync_work_orders(spark, table, by_cursor, transport="file") == 1 and rows(spark, table) == done

    other = str(tmp_path / "offsets")
    sync_work_orders(spark, other, by_offset, offsets=True, replies_per_commit=3, max_commits=1, transport="file")
    sync_work_orders(spark, other, by_offset, offsets=True, transport="file")
    assert rows(spark, other) == done

    # The last reply has grown, and another follows.
    serve(tmp_path / "api", [*replies[:-1], [*replies[-1], record("w6", "new")], [record("w1", "newest")]])
    for path, url, offsets in ((table, by_cursor, False), (other, by_offset, True)):
        sync_work_orders(spark, path, url, offsets=offsets, transport="file")
        assert {r[0]: r[3] for r in rows(spark, path)} == want | {"w6": "new", "w1": "newest"}


@pytest.mark.parametrize("body", [{"results": []}, {"next": None}, {"results": None, "next": "b"}, [], None, {"results": [], "next": "a"}])
def test_replies_without_records_or_cursor_are_errors(body):
    with pytest.raises(ValueError):
        list(follow_replies(lambda cursor: json.dumps(body).encode(), "a", 5))


def test_an_empty_reply_in_the_middle_is_not_the_end():
    replies = {"": {"results": [], "next": 2}, "2": {"results": [{"a": 1}], "next": None}}
    got = list(follow_replies(lambda cursor: json.dumps(replies[cursor]).encode(), "", 5))
    assert got == [[(0, 0, "", "2", None)], [(1, 0, "2", None, '{"a": 1}')]]

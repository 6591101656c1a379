"""Hand-computed edge cases for the cleaning functions and the core jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeworks.functions import normalize_status, parse_number, parse_timestamp
from lakeworks.operators.windows import running_total, session_flags, time_bucket
from lakeworks.plans.maintenance import clean_maintenance_logs, facility_summary
from lakeworks.plans.orders import clean_api_records
from lakeworks.plans.telemetry import telemetry_gaps, top_power_consumers
from lakeworks.plans.work_orders import flatten_work_orders

LOG_SCHEMA = ("log_id string, asset_id string, event_ts string, status string, labor_hours string, "
              "cost_usd string, technician string")


def test_status_normalisation(spark):
    df = spark.createDataFrame([("OP",), ("Degraded!",), ("OFF-LINE",), ("degraded-off",), ("operating",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(normalize_status("s")).collect()]
    assert got == ["operational", "degraded", "offline", "degraded", "unknown", "unknown"]


def test_number_parsing(spark):
    df = spark.createDataFrame([("$1,234.50",), ("2.5 hrs",), ("-3",), ("",), ("abc",), ("1.2.3",)], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [1234.5, 2.5, -3.0, None, None, None]


def test_slash_dates_are_month_first(spark):
    df = spark.createDataFrame([("3/4/2026 5:06",), ("13/4/2026 5:06",), ("2026-02-30 01:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2026, 3, 4, 5, 6), None, None]


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "s string")
        assert df.select(parse_timestamp("s")).collect()[0][0] == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_real_timestamp_beats_missing_one(spark):
    raw = spark.createDataFrame([
        ("LOG-1", "ast-1", "TBD", "op", "1", "10", "A"),
        ("LOG-1", "ast-1", "2026-01-02 03:04:05", "op", "1", "10", "A"),
        ("LOG-1", "ast-1", "2026-01-02 03:04:05", "op", "1", "10", "A"),
    ], LOG_SCHEMA)
    rows = clean_maintenance_logs(raw).collect()
    assert len(rows) == 1
    assert rows[0]["event_ts"] == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert rows[0]["asset_id"] == "AST-1"


def test_null_tokens_and_blank_technician(spark):
    raw = spark.createDataFrame([("LOG-2", "N/A", "", "n/a", "NaN", "None", "")], LOG_SCHEMA)
    r = clean_maintenance_logs(raw).collect()[0]
    assert (r["asset_id"], r["event_ts"], r["status"], r["labor_hours"], r["cost_usd"], r["technician"]) == (
        None, None, "unknown", None, None, None)


def test_parts_count_and_cost(spark):
    schema = ("page bigint, position int, fetched_at timestamp, work_order struct<id:string,asset:struct<id:string,"
              "facility:string>,priority:string,opened_at:string,assigned_to:struct<user:string>>, "
              "parts array<struct<qty:bigint,unit_cost:double>>")
    wo = ("W", ("A", "F"), "low", "2026-01-01T00:00:00.5Z", None)
    df = spark.createDataFrame([
        (1, 0, None, wo, [(2, 1.25), (1, 3.0)]),
        (1, 1, None, wo, []),
        (1, 2, None, wo, None),
        (1, 3, None, wo, [(None, 2.0), (1, None)]),
    ], schema)
    rows = {r["position"]: r for r in flatten_work_orders(df).collect()}
    assert (rows[0]["parts_count"], rows[0]["parts_total_cost"]) == (2, 5.5)
    assert (rows[1]["parts_count"], rows[1]["parts_total_cost"]) == (0, 0.0)
    assert (rows[2]["parts_count"], rows[2]["parts_total_cost"]) == (0, 0.0)
    assert (rows[3]["parts_count"], rows[3]["parts_total_cost"]) == (2, 0.0)
    assert rows[0]["opened_at"] == dt.datetime(2026, 1, 1, 0, 0, 0, 500000)
    assert rows[0]["assigned_user"] is None


def test_facility_summary_null_costs_and_orphans(spark):
    logs = spark.createDataFrame([
        ("L1", "A1", None, "offline", None, None, None),
        ("L2", "A1", None, "operational", None, None, None),
        ("L3", "ZZ", None, "offline", 5.0, 9.0, None),
        ("L4", None, None, "offline", 5.0, 9.0, None),
    ], "log_id string, asset_id string, event_ts timestamp_ntz, status string, labor_hours double, "
       "cost_usd double, technician string")
    assets = spark.createDataFrame([("A1", "F1")], "asset_id string, facility string")
    rows = facility_summary(logs, assets).collect()
    assert [tuple(r) for r in rows] == [("F1", 2, 0.0, None, 0.5)]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, a, t, p, None, None) for i, (a, t, p) in enumerate(rows)],
        "reading_id bigint, asset_id string, reading_ts timestamp_ntz, power_kw double, temp_c double, "
        "received_at timestamp")


def test_top_consumers_ties_share_a_rank(spark):
    t = dt.datetime(2026, 1, 1)
    readings = _readings(spark, [(f"A{i}", t, p) for i, p in enumerate([100.0, 90.0, 80.0, 80.0, 70.0])] +
                         [("B1", t, 10.004), ("B2", t, 10.001)])
    assets = spark.createDataFrame([(f"A{i}", "F") for i in range(5)] + [("B1", "G"), ("B2", "G")],
                                   "asset_id string, facility string")
    rows = [tuple(r) for r in top_power_consumers(readings, assets).collect()]
    assert rows == [("F", "A0", 100.0, 1), ("F", "A1", 90.0, 2), ("F", "A2", 80.0, 3), ("F", "A3", 80.0, 3),
                    ("G", "B1", 10.0, 1), ("G", "B2", 10.0, 2)]


def test_gaps_are_strictly_longer_than_three_hours(spark):
    base = dt.datetime(2026, 1, 1)
    three, more = dt.timedelta(hours=3), dt.timedelta(hours=3, seconds=1)

    def series(asset, gaps):
        ts, out = base, [(asset, base, 1.0)]
        for g in gaps:
            ts = ts + g
            out.append((asset, ts, 1.0))
        return out

    rows = series("X", [three] * 6 + [more] * 4) + series("Y", [more] * 5)
    got = [tuple(r) for r in telemetry_gaps(_readings(spark, rows), bucket_micros=3_600_000_000).collect()]
    assert got == [("Y", 5)]


def test_running_total_range_frame_shares_ties(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1), 1.0), (dt.date(2026, 1, 1), 2.0)], "d date, amount double")
    got = [r["running_total"] for r in running_total(df, "amount", "d").collect()]
    assert got == [3.0, 3.0]


def test_session_flags_first_row_is_zero(spark):
    t = dt.datetime(2026, 1, 1, 23, 20)
    df = spark.createDataFrame([(1, "p", t), (2, "p", t + dt.timedelta(minutes=30)),
                                (3, "p", t + dt.timedelta(minutes=61))],
                               "access_id long, principal string, accessed_at timestamp_ntz")
    out = session_flags(df, "principal", ["accessed_at", "access_id"], 30 * 60 * 1_000_000,
                        time_bucket("accessed_at"))
    assert [r["new_session"] for r in out.orderBy("access_id").collect()] == [0, 0, 1]


def test_api_records_cleaning(spark):
    # Made-up records for the test.
    df = spark.createDataFrame([
        (1, 0, None, " A@X.COM ", "1"),
        (1, 1, "R1", "\tb@y.org\n", " 7.5 "),
        (2, 0, "R1", "late@y.org", "9"),
        (2, 1, "R2", "   ", "0"),
        (2, 2, "R3", None, "12,50"),
        (2, 3, "R4", "x@y.org", "1e3"),
    ], "page bigint, position int, id string, email string, amount string")
    at = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
    rows = {r["id"]: r for r in clean_api_records(df, at).collect()}
    assert set(rows) == {"R1", "R2", "R3", "R4"}
    assert (rows["R1"]["email"], rows["R1"]["amount"]) == ("b@y.org", 7.5)
    assert (rows["R2"]["email"], rows["R2"]["amount"]) == (None, 0.0)
    assert rows["R3"]["amount"] is None and rows["R4"]["amount"] == 1000.0


@pytest.mark.parametrize("statuses,expect", [
    ([(429, {"Retry-After": "0"}), (200, {})], "ok"),
    ([(429, {"Retry-After": "0"})] * 3, "raise"),
    ([(404, {})], "raise-once"),
    ([(503, {}), (200, {})], "ok"),
])
def test_api_retry_policy(statuses, expect):
    from lakeworks.sources.api import ApiError, fetch_with_retries

    calls = []

    def get(url, headers, timeout):
        status, hdrs = statuses[min(len(calls), len(statuses) - 1)]
        calls.append(headers.get("Authorization"))
        return status, hdrs, b'{"results": [1]}'

    if expect == "ok":
        assert fetch_with_retries(get, "u", token="t", sleep=lambda s: None) == b'{"results": [1]}'
        assert calls[0] == "Bearer t"
    else:
        with pytest.raises(ApiError):
            fetch_with_retries(get, "u", sleep=lambda s: None)
        assert len(calls) == (1 if expect == "raise-once" else 3)


def test_completeness_threshold_is_strict(spark):
    from lakeworks.operators.quality import completeness

    df = spark.createDataFrame([(i if i < 95 else None,) for i in range(100)], "v long")
    r = completeness(df, ["v"], 0.95).collect()[0]
    assert r["metric"] == 0.95 and r["passed"] is False


def test_failing_batch_leaves_target_untouched(spark):
    from lakeworks.plans.quality_checks import current_version, promote_if_clean
    from lakeworks.session import workspace

    assets = spark.createDataFrame([("A1",)], "asset_id string")
    schema = ("log_id string, asset_id string, event_ts timestamp_ntz, status string, labor_hours double, "
              "cost_usd double, technician string")
    good = spark.createDataFrame([("L1", "A1", dt.datetime(2026, 1, 1), "offline", 1.0, 1.0, None)], schema)
    bad = spark.createDataFrame([("L2", "A9", dt.datetime(2026, 1, 1), "offline", 1.0, 1.0, None)], schema)
    zone = workspace(spark, "promote_test")
    first = promote_if_clean(spark, good, assets, zone).collect()
    assert all(r["published"] for r in first)
    published = current_version(spark, zone)
    second = promote_if_clean(spark, bad, assets, zone).collect()
    assert not any(r["published"] for r in second)
    assert current_version(spark, zone) == published
    assert [r["log_id"] for r in spark.read.parquet(published).collect()] == ["L1"]
    quarantined = spark.read.parquet(f"{zone}/quarantine/*")
    assert [r["log_id"] for r in quarantined.collect()] == ["L2"]


def test_scan_counts_luhn_valid_cards_only(spark):
    from lakeworks.operators.privacy import count_matches, mask_pii

    # Made-up card numbers for the test: the first passes the Luhn check, the second does not.
    df = spark.createDataFrame([("pay 4111 1111 1111 1111 or 4111 1111 1111 1112, mail a.b@example.com",)],
                               "text string")
    r = df.select(count_matches("text", "card").alias("c"), count_matches("text", "email").alias("e")).collect()[0]
    assert (r["c"], r["e"]) == (1, 1)
    m = mask_pii(df, "text").collect()[0]
    assert m["masked_text"] == "pay [CARD] or 4111 1111 1111 1112, mail [EMAIL]"
    assert m["masked_count"] == 2


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from lakeworks.session import bounded_broadcast

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    dim = spark.createDataFrame([("k1", "x" * 100), ("k2", None), ("k3", "y")], "k string, v string")
    assert hinted(bounded_broadcast(dim))
    assert not hinted(bounded_broadcast(dim, max_rows=2))
    assert not hinted(bounded_broadcast(dim, max_bytes=50))


def test_facility_hourly_load_on_odd_rows(spark):
    """Hourly facility load against brute force on made-up readings with nulls, an unknown asset,
    a facility without capacity and one with zero capacity."""
    import datetime as dt

    from lakeworks.plans.telemetry import facility_hourly_load

    t = dt.datetime
    readings = spark.createDataFrame([
        ("a1", t(2026, 3, 1, 10, 5), 50.0), ("a1", t(2026, 3, 1, 10, 55), 70.0), ("a1", t(2026, 3, 1, 11, 0), 10.0),
        ("a2", t(2026, 3, 1, 10, 30), 30.0), ("a2", t(2026, 3, 1, 10, 40), None), ("a2", None, 99.0),
        ("a3", t(2026, 3, 1, 10, 0), 5.0), ("a4", t(2026, 3, 1, 10, 0), 7.0), ("zz", t(2026, 3, 1, 10, 0), 500.0),
        (None, t(2026, 3, 1, 10, 0), 1.0), ("a1", t(2026, 3, 1, 12, 0), None),
    ], "asset_id string, reading_ts timestamp_ntz, power_kw double")
    assets = spark.createDataFrame([("a1", "F1"), ("a2", "F1"), ("a3", "F2"), ("a4", "F3")],
                                   "asset_id string, facility string")
    facilities = spark.createDataFrame([("F1", 100.0), ("F2", None), ("F3", 0.0)],
                                       "facility string, grid_capacity_kw double")
    rows = {(r.facility, r.hour_start): r for r in facility_hourly_load(readings, assets, facilities).collect()}
    assert set(rows) == {("F1", t(2026, 3, 1, 10)), ("F1", t(2026, 3, 1, 11)), ("F2", t(2026, 3, 1, 10)),
                         ("F3", t(2026, 3, 1, 10))}
    f1 = rows[("F1", t(2026, 3, 1, 10))]
    assert (f1.reporting_assets, f1.load_kw, f1.capacity_share, f1.over_alert_share) == (2, 90.0, 0.9, True)
    assert rows[("F1", t(2026, 3, 1, 11))].over_alert_share is False
    assert rows[("F2", t(2026, 3, 1, 10))].capacity_share is None
    assert rows[("F3", t(2026, 3, 1, 10))].capacity_share is None

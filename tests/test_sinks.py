"""Round trips and idempotence of the writers and table-maintenance operations."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeworks.session import workspace
from lakeworks.sinks.writes import compact_files, land_ndjson, write_clustered, write_partitioned


def test_dynamic_overwrite_replaces_only_written_dates(spark):
    path = workspace(spark, "dyn")
    df = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2))], "v int, d date")
    write_partitioned(df, path, ["d"])
    write_partitioned(spark.createDataFrame([(3, dt.date(2026, 1, 2))], "v int, d date"), path, ["d"],
                      dynamic=True)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, dt.date(2026, 1, 1)),
                                                                           (3, dt.date(2026, 1, 2))]
    assert sorted(os.listdir(path.split(":", 1)[-1]))[-2:] == ["d=2026-01-01", "d=2026-01-02"]


def test_landing_rerun_replaces_its_own_folder(spark):
    zone = workspace(spark, "land")
    df = spark.createDataFrame([(1, " a\tb ", "é")], "page long, s string, u string")
    for _ in range(2):
        land_ndjson(df, zone, dt.date(2026, 7, 2), "b1")
    back = spark.read.schema("page long, s string, u string").json(zone)
    assert [tuple(r)[:3] for r in back.collect()] == [(1, " a\tb ", "é")]


def test_small_files_are_packed_without_a_shuffle(spark, tmp_path):
    src, dst, size = str(tmp_path / "small"), str(tmp_path / "packed"), lambda folder: [f.stat().st_size for f in folder.glob("*.parquet")]
    spark.range(200_000).selectExpr("id", "sha2(cast(id AS string), 256) AS text").repartition(60).write.parquet(src)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    compact_files(spark, src, dst, target_bytes=2_000_000)
    packed = sorted(size(tmp_path / "packed"))
    assert len(size(tmp_path / "small")) == 60 and 3 <= len(packed) <= 8
    assert packed[1] >= 1_000_000 and packed[-1] <= 4_500_000
    assert spark.read.parquet(dst).exceptAll(spark.read.parquet(src)).count() == 0 and spark.read.parquet(dst).count() == 200_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_clustered_files_grow_with_the_rows_and_share_no_range(spark, tmp_path):
    rows = spark.range(10_000).selectExpr("id * 7919 % 10000 AS key", "id")
    write_clustered(rows, str(tmp_path / "clustered"), ["key"], rows_per_file=2_500)
    ranges = sorted((r.low, r.high, r.rows) for r in spark.read.parquet(str(tmp_path / "clustered")).groupBy(F.input_file_name()).agg(
        F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("rows")).collect())
    assert len(ranges) == 4 and sum(r[2] for r in ranges) == 10_000 and max(r[2] for r in ranges) < 4_000
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))

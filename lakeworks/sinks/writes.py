"""Writers: partitioned Parquet, NDJSON landing, CTAS, bucketed and clustered tables, compaction."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, compression: str = "snappy") -> str:
    """Write compressed Parquet partitioned by ``by`` in ``key=value`` folders.

    ``dynamic=True`` with overwrite replaces only the partitions present in ``df``.
    Rows are rebalanced on the partition columns first, so each task writes few files;
    adaptive execution splits a partition value holding a large share of the rows over
    several tasks and merges small ones, instead of sending each value to a single task.
    """
    (df.hint("rebalance", *by).write.mode(mode).option("compression", compression)
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static").partitionBy(*by).parquet(path))
    return path


def land_ndjson(df: DataFrame, root: str, date: dt.date, batch_id: str) -> str:
    """Land rows as NDJSON under ``root/dt=YYYY-MM-DD/batch=ID``; a rerun replaces only that folder."""
    target = f"{root.rstrip('/')}/dt={date.isoformat()}/batch={batch_id}"
    (df.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT).option("ignoreNullFields", "false").json(target))
    return target


def ctas(spark: SparkSession, name: str, query: DataFrame, partition_by: Sequence[str], location: str) -> DataFrame:
    """Create a new partitioned Parquet catalog table from a query; fails if the table exists."""
    view = f"_ctas_src_{abs(hash(name))}"
    query.createOrReplaceTempView(view)
    parts = ", ".join(partition_by)
    spark.sql(
        f"CREATE TABLE {name} USING PARQUET PARTITIONED BY ({parts}) LOCATION '{location}' AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(name)


def write_bucketed(df: DataFrame, name: str, key: str, n: int, path: str) -> DataFrame:
    """Save a catalog table with ``n`` hash buckets on ``key`` (sorted by key within buckets).

    Rows are first rebalanced into ``n`` partitions on ``key`` (the same hash the buckets
    use), so a task writes one bucket file instead of up to ``n``; adaptive execution
    splits a bucket holding a hot key over several tasks (several files of that bucket)
    and merges small ones, so no single task writes a skewed bucket alone.
    """
    (df.hint("rebalance", n, key).write.mode("errorifexists").format("parquet").option("path", path)
     .bucketBy(n, key).sortBy(key).saveAsTable(name))
    return df.sparkSession.table(name)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], rows_per_file: int = 4_000_000) -> str:
    """Write files of about ``rows_per_file`` rows, each with its own range of ``keys`` and sorted by them.

    The count that sets the number of files reads only the footers of a Parquet table.
    """
    files = math.ceil(df.count() / rows_per_file) or 1
    ranged = df.repartitionByRange(files, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    ranged.write.mode("errorifexists").parquet(path)
    return path


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite the Parquet files under ``src`` at ``dst``, each new file from ``target_bytes`` to twice as many bytes of old ones.

    Spark's file scan packs small files into one task by size, and each task writes one file, so no row is shuffled.
    The limits hold in a session of their own and leave the caller's as they were. ``src`` is never modified.
    """
    packing = spark.newSession()
    for name, value in {"maxPartitionBytes": 2 * target_bytes, "openCostInBytes": 0, "minPartitionNum": 1}.items():
        packing.conf.set(f"spark.sql.files.{name}", str(value))
    packing.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    packing.read.parquet(src).write.mode("errorifexists").parquet(dst)
    return dst

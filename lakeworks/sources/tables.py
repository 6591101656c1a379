"""Loading named Parquet tables and catalog tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lakeworks.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``{root}/{name}.parquet`` (columns are pruned at the scan)."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def location_table_name(prefix: str, path: str) -> str:
    """A catalog name for files at ``path``, stable per location."""
    return f"{prefix}_{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register files as an external catalog table (if absent) and read it by name."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)

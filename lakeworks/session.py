"""Session helpers: time zone, shared working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, so instants and wall-clock values round-trip."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode (one machine, as in tests), a
    fresh folder under the system temp directory is set instead; on a cluster an
    unset checkpoint folder is an error, since executors need a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        try:
            local = spark.sparkContext.master.startswith("local")
        except Exception:
            local = False
        if not local:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="lakeworks-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job.

    Every call returns a new path, so a job never overwrites a folder that a
    previous run (or a reader) still uses.
    """
    return f"{checkpoint_root(spark)}/lakeworks/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (``checkpoint``) so lost executors do not replay its lineage."""
    return df.checkpoint(eager=True)


# Bytes per value of fixed-width types, for sizing a broadcast side.
_FIXED_WIDTH = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "float": 4, "date": 4, "long": 8, "double": 8,
                "timestamp": 8, "timestamp_ntz": 8, "decimal": 16}


def is_small(dim: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 256 * 1024 * 1024) -> bool:
    """Whether ``dim`` provably holds at most ``max_rows`` rows and about ``max_bytes`` of data.

    The check reads at most ``max_rows + 1`` rows in one bounded pass and measures
    them (text and binary by their byte length, other values by their fixed width),
    so it stays cheap however large the table turns out to be.
    """
    widths = []
    for field in dim.schema.fields:
        name, col = field.dataType.typeName(), F.col(f"`{field.name}`")
        if name in ("string", "binary", "varchar", "char"):
            widths.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif name in ("array", "map", "struct"):
            widths.append(F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)))
        else:
            widths.append(F.lit(_FIXED_WIDTH.get(name, 16)))
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    probe = dim.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"),
                                         F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).collect()[0]
    return probe["n"] <= max_rows and probe["bytes"] <= max_bytes


def bounded_broadcast(dim: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Broadcast ``dim`` only when it is small, see :func:`is_small`.

    Otherwise it is returned unchanged and Spark plans a shuffle join (adaptive execution can
    still switch to a broadcast from runtime statistics).
    """
    return F.broadcast(dim) if is_small(dim, max_rows, max_bytes) else dim


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value into the Python tasks that use them.

    Executors then need no installed copy of this package to run its Arrow UDFs,
    ``mapInPandas`` or ``applyInPandas`` functions (they still need numpy and pandas).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import checkpoint_root, cut_lineage, workspace
from lakeworks.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 32


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of every document (null texts have none), materialized with its id and source."""
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return cut_lineage(docs.select("doc_id", "source", size.alias("size")))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target`` and the repetition ``rate``.

    Sources take ``weights`` in turn, by name with null last, and share the total size by weight. No
    target exceeds ``max_repeats`` times its source's size; what is cut off is shared among the others
    by weight. With sources in the order in which they reach that bound, the words for one unit of
    weight are the largest quotient of the total not yet given and the weights not yet served.

    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
                .withColumn("bound", F.col("source_size") * float(max_repeats)))
    filling = Window.orderBy(F.col("bound") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    return (weighted.withColumn("unit", left / F.sum("weight").over(onward))
            .withColumn("target", F.least("bound", F.max("unit").over(everything) * F.col("weight")))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))


def chance(seed: Column | int) -> Column:
    """A number from 0 to 1 (exclusive) that depends on the seed and the document's id alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, "doc_id"), 11) / F.lit(float(1 << 53))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """Targets of each source with the ``seed`` for its documents' extra copies.

    Each of ``seeds`` seeds is tried on all documents at once, and a source gets the one whose extra copies come nearest to its target.
    """
    spark = sizes.sparkSession
    targets = _written(source_targets(sizes, weights, max_repeats), workspace(spark, "mix-targets"))
    part = F.col("rate") - F.floor("rate")
    drawn = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        targets["source"], "source_size", "target", "rate", "size", "doc_id", part.alias("part"))
    misses = [F.abs(F.sum(F.when(chance(seed) < F.col("part"), F.col("size")).otherwise(0)) - F.first(F.col("part") * F.col("source_size"))) for seed in range(seeds)]
    tried = drawn.groupBy("source", "source_size", "target", "rate").agg(
        F.array_min(F.array(*[F.struct(miss.alias("miss"), F.lit(seed).alias("seed")) for seed, miss in enumerate(misses)])).alias("best"))
    return _written(tried.select("source", "source_size", "target", "rate", "best.seed"), workspace(spark, "mix-plan"))


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` from files, whose size Spark knows when it plans a join."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's ``source_size`` and ``target`` and their own number of ``copies``.

    A document is taken as many whole times as the rate holds, and once more with a probability of the rate's fraction.
    """
    own = [rows[f"`{c}`"] for c in rows.columns]
    copies = F.floor("rate") + (chance(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("int")
    joined = rows.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")))
    return joined.select(*own, "source_size", "target", copies.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target size; columns as in ``docs``.

    Rows that repeat an id get equally many copies. Documents without words are taken like the others of their source.
    Rows come in an order that depends on ids alone, all first copies before all second ones in each task, so that copies
    of a document lie far apart.
    """
    plan = mixing_plan(document_sizes(docs), **options)
    packed = docs.select("doc_id", "source", F.struct([f"`{c}`" for c in docs.columns]).alias("row"))
    copies = with_copies(packed, plan).filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64("row.doc_id", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("copy", "place").select("row.*")


def measure_mix(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes from each document: one row per input row, repeats counted in ``taken``."""
    sizes = document_sizes(docs)
    return with_copies(sizes, mixing_plan(sizes, **options)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def run_measure_mix(spark, root: str) -> DataFrame:
    """Words taken from every document when its source is mixed to a target weight."""
    return measure_mix(read_table(spark, root, "documents"))

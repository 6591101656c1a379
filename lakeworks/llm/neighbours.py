"""Nearest vectors by inner product, found by counting collisions of single projections."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import checkpoint_root, cut_lineage
from lakeworks.sources.tables import read_table

PROJECTIONS = 64
VECTOR_BLOCK = 8_192
QUERY_BLOCK = 512
WIDENING = 1.5
FOUND = "query_id long, vec_id long, score double"


def collision_bound(projections: int, misses: float = 1.3) -> int:
    """Collisions that a vector at the search radius reaches but for ``misses`` standard deviations; nearer ones miss less often.

    Projected on a random direction, two vectors at the radius lie within it of each other with probability 0.683.
    """
    near = math.erf(1 / math.sqrt(2))
    return max(1, math.floor(projections * near - misses * math.sqrt(projections * near * (1 - near))))


def share_of_nearest(k: int, held: int, total: int) -> int:
    """How many of a query's ``k`` nearest among ``total`` vectors a random block of ``held`` may have, with three standard deviations to spare."""
    mean = k * held / total
    return min(k, math.ceil(mean + 3 * math.sqrt(mean)) + 1)


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, longest: float, k: int,
                 total: int, projections: int = PROJECTIONS, seed: int = 11) -> pd.DataFrame:
    """Up to ``k`` nearest vectors of a block for each query; the block is a random part of ``total`` vectors.

    Each projection keeps the block's vectors in sorted order. Around a query's own projections, windows widen
    from radius to radius; vectors inside enough windows are verified by their exact inner product. The search of a
    query ends when the block's share of the nearest, as verified, lies within the radius.

    An extra coordinate gives all vectors the length ``longest``, so that near ones have large inner products.
    """
    directions = np.random.default_rng(seed).standard_normal((projections, vectors.shape[1] + 1))
    lift = np.sqrt(np.maximum(0, longest ** 2 - np.einsum("ij,ij->i", vectors, vectors)))
    places = directions @ np.column_stack((vectors, lift)).T
    order = np.argsort(places, axis=1, kind="stable")
    lines = np.take_along_axis(places, order, 1)
    rank = np.empty(order.shape, np.uint16)
    np.put_along_axis(rank, order, np.arange(len(vectors), dtype=np.uint16)[None, :], 1)
    lengths = np.linalg.norm(queries, axis=1)
    centres = queries @ directions[:, :-1].T / lengths[:, None] * longest
    need, enough = collision_bound(projections), share_of_nearest(k, len(ids), total)
    scores = np.full((len(queries), len(ids)), -np.inf)
    radius, searching = np.full(len(queries), 0.95 * longest), np.arange(len(queries))
    while len(searching):
        ends = [np.stack([np.searchsorted(line, centres[searching, i] + side * radius[searching], where) for i, line in enumerate(lines)], 1)
                for side, where in ((-1, "left"), (1, "right"))]
        first, width = ends[0].astype(np.uint16), (ends[1] - ends[0]).astype(np.uint16)
        again = []
        for row, query in enumerate(searching):
            inside = (rank - first[row][:, None]) < width[row][:, None]
            hits = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= need
            if radius[query] >= 2 * longest:
                hits[:] = True
            score = scores[query]
            fresh = np.flatnonzero(hits & (score == -np.inf) & (ids != query_ids[query]))
            score[fresh] = vectors[fresh] @ queries[query]
            if radius[query] >= 2 * longest:
                continue
            least = np.partition(score, -enough)[-enough] / lengths[query] * longest if len(score) >= enough else -np.inf
            away = math.sqrt(max(0.0, 2 * longest ** 2 - 2 * least))
            if away > radius[query]:
                radius[query] = min(away, WIDENING * radius[query]) if hits.any() else WIDENING * radius[query]
                again.append(query)
        searching = np.array(again, int)
    found = []
    for query_id, score in zip(query_ids, scores):
        likely = np.flatnonzero(score >= np.partition(score, -k)[-k]) if len(score) > k else np.arange(len(score))
        best = likely[np.lexsort((ids[likely], -score[likely]))][:k]
        best = best[score[best] > -np.inf]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
    return pd.concat(found)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that take part: an id, and a vector that isn't null, empty or zero and has only finite components."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.select("vec_id", values.alias("values")).filter(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("values", lambda x: x != 0), F.lit(False)))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, projections: int = PROJECTIONS) -> DataFrame:
    """The ``k`` nearest vectors found for every query, among all rows but the query's own id.

    ``is_query`` is a condition on ``vec_id``. Vectors and queries are dealt into blocks of bounded size, and each pair of blocks is searched by
    itself, so neither side is ever held or sent whole. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the inner product in double precision; ties go to the smaller id. Rows that repeat an id count once.
    All vectors must have equally many components.
    """
    checkpoint_root(vectors.sparkSession)
    rows = cut_lineage(usable_vectors(vectors).groupBy("vec_id").agg(F.min("values").alias("values")))
    square = F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x)
    size = rows.agg(F.count("*").alias("n"), F.sum(F.when(is_query, 1).otherwise(0)).alias("queries"), F.sqrt(F.max(square)).alias("longest")).first()
    blocks, query_blocks = max(1, math.ceil(size.n / VECTOR_BLOCK)), max(1, math.ceil((size.queries or 0) / QUERY_BLOCK))
    longest = size.longest

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return side.select("vec_id", "values", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block, queries = block.sort_values("vec_id"), queries.sort_values("vec_id")
        return search_block(np.stack(block["values"]), block["vec_id"].to_numpy(), np.stack(queries["values"]), queries["vec_id"].to_numpy(), longest, k, size.n, projections)

    asked = dealt(rows.filter(is_query), "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    held = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.cogroup(held).applyInPandas(search, FOUND).withColumn("rank", F.row_number().over(nearest))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)

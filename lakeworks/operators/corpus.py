"""Corpus operators: duplicate removal, chunking, embedding, exact top-k retrieval, index refresh."""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeworks.functions.text import split_words
from lakeworks.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)


def _normalized_digest(text: str | None) -> str | None:
    if text is None:
        return None
    norm = " ".join(unicodedata.normalize("NFC", text).lower().split())
    return hashlib.sha256(norm.encode("utf-8")).hexdigest()


@F.pandas_udf(StringType())
def normalized_text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of text after NFC, full lower-casing and whitespace collapsing (Arrow batches)."""
    return texts.map(_normalized_digest)


def dedupe_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per group of equal normalised texts: its lowest id and the group size.

    Documents are grouped by a digest of the normalised text, so only 64-character
    keys are shuffled; null texts each form their own group.
    """
    key = F.coalesce(normalized_text_digest(F.col(text_col)), F.concat(F.lit("null:"), F.col(id_col).cast("string")))
    return docs.select(id_col, key.alias("_k")).groupBy("_k").agg(
        F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("group_size")).drop("_k")


def chunk_documents(docs: DataFrame, size: int = 200, overlap: int = 50, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Overlapping word windows: chunk k holds words [k*step, k*step + size) with step = size - overlap;
    a chunk after the first exists only when it adds words."""
    step = size - overlap
    words = split_words(F.col(text_col))
    with_words = docs.select(id_col, words.alias("_w")).filter(F.size("_w") > 0)
    w = F.col("_w")
    n2 = F.size(w)
    last2 = F.greatest(F.lit(0), F.ceil((n2 - F.lit(overlap)) / F.lit(step)).cast("int") - 1)
    chunks = F.transform(F.sequence(F.lit(0), last2), lambda k: F.struct(
        k.alias("chunk_index"),
        F.array_join(F.slice(w, k * step + 1, size), " ").alias("chunk_text"),
        F.least(F.lit(size), n2 - k * step).alias("n_words")))
    out = with_words.select(id_col, F.explode(chunks).alias("c"))
    return out.select(id_col, F.col("c.chunk_index").cast("int").alias("chunk_index"), "c.chunk_text",
                      F.col("c.n_words").cast("int").alias("n_words"))


def hashed_bag_of_words(dim: int = 64) -> Callable[[pd.Series], list]:
    """A lexical stand-in encoder: signed feature hashing of lower-cased words, L2-normalised."""
    def encode(texts: pd.Series) -> list:
        out = []
        for t in texts:
            v = np.zeros(dim, dtype=np.float64)
            for word in (t or "").lower().split():
                h = int.from_bytes(hashlib.md5(word.encode("utf-8")).digest()[:8], "little")
                v[h % dim] += 1.0 if (h >> 63) & 1 else -1.0
            norm = np.linalg.norm(v)
            out.append((v / norm if norm > 0 else v).astype(np.float32).tolist())
        return out
    return encode


def embed_chunks(chunks: DataFrame, encoder: Callable[[pd.Series], list], keys=("doc_id", "chunk_index"),
                 text_col: str = "chunk_text") -> DataFrame:
    """One vector per chunk from a caller-supplied encoder, run over Arrow batches on executors."""
    keys = list(keys)
    key_fields = [chunks.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + ", embedding array<float>"

    def run(batches):
        for b in batches:
            out = b[keys].copy()
            out["embedding"] = encoder(b[text_col])
            yield out

    return chunks.select(*dict.fromkeys([*keys, text_col])).mapInPandas(run, schema)


def valid_vectors(df: DataFrame, vec_col: str, dim: int) -> Column:
    """Non-null, of length ``dim``, without null or non-finite elements, and of non-zero norm."""
    v = F.col(vec_col)
    sq = F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return v.isNotNull() & (F.size(v) == dim) & ~F.exists(v, lambda x: x.isNull()) & (sq > 0) & (sq < float("inf"))


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(query_ids: np.ndarray, ids: np.ndarray, similar: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query id, vector id, similarity) of each query's ``k`` most similar vectors but itself, ties to the smaller id."""
    similar[query_ids[:, None] == ids[None, :]] = -np.inf
    found, k = [], min(k, len(ids))
    for query, row in zip(query_ids.tolist(), similar):
        near = np.nonzero((row >= np.partition(row, len(row) - k)[len(row) - k]) & np.isfinite(row))[0]
        found += [(query, int(ids[i]), float(row[i])) for i in near[np.lexsort((ids[near], -row[near]))][:k]]
    return found


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


def group_vectors(valid: DataFrame, block_rows: int, max_centres: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Vectors (``_g``, ``_id``, ``_v``) with their group ``_c`` and block ``_p`` in it, and the groups' centres.

    Centres are vectors drawn by a hash of their ids, at most ``max_centres``. Each label uses as many of them as it
    fills blocks, and a vector joins the centre nearest to it. Groups beyond ``block_rows`` are cut into blocks.
    ``_radius`` is the largest angle between a centre and its group.
    """
    sizes = valid.groupBy("_g").agg(F.least(F.ceil(F.count("*") / block_rows), F.lit(max_centres)).cast("int").alias("_usable"))
    most = sizes.agg(F.max("_usable")).first()[0] or 1
    if most == 1:  # a block holds each label, so there is nothing to group
        whole = {"_usable": 1, "_c": 0, "_radius": float(np.pi), "_parts": 1, "_p": 0}
        return valid.withColumns({name: F.lit(value) for name, value in whole.items()}), np.empty((0, 0))
    centres = _unit_rows(valid.orderBy(F.xxhash64("_id"), "_id").limit(most).select("_v").toPandas()["_v"])

    @F.pandas_udf("struct<_c:int,_angle:double>")
    def nearest(vectors: pd.Series, usable: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"_c": np.zeros(len(vectors), "int32"), "_angle": np.pi})
        for count in usable[usable > 1].unique():
            at = (usable == count).to_numpy()
            similar = _unit_rows(vectors[at]) @ centres[:count].T
            out.loc[at, "_c"] = similar.argmax(axis=1).astype("int32")
            out.loc[at, "_angle"] = _angle(similar.max(axis=1))
        return out

    near = cut_lineage(valid.join(sizes, "_g").withColumn("_near", nearest("_v", "_usable")).select("_g", "_id", "_v", "_usable", "_near.*"))
    groups = near.groupBy("_g", "_c").agg(F.max("_angle").alias("_radius"), F.ceil(F.count("*") / block_rows).cast("int").alias("_parts"))
    return near.drop("_angle").join(groups, ["_g", "_c"]).withColumn("_p", F.pmod(F.xxhash64("_id"), "_parts").cast("int")), centres


def search_own_blocks(blocks: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """Per block, its vectors' best neighbours in it (``found``) and how near other groups must come to hold better ones.

    ``reach[c]`` is the smallest radius with which the group around centre ``c`` can hold a vector at least as similar
    to one of the block's as that one's k-th best so far.
    """
    def search(block: pd.DataFrame) -> pd.DataFrame:
        vectors, ids = _unit_rows(block["_v"]), block["_id"].to_numpy()
        found = _best(ids, ids, vectors @ vectors.T, k)
        scores: dict[int, list[float]] = {}
        for query, _, score in found:
            scores.setdefault(query, []).append(score)
        worst = np.array([min(own) if len(own := scores.get(i, [])) >= k else -1.0 for i in ids.tolist()])
        usable = int(block["_usable"].iloc[0])
        reach = (_angle(vectors @ centres[:usable].T) - _angle(worst)[:, None]).min(axis=0) if usable > 1 else np.empty(0)
        return pd.DataFrame({"_g": block["_g"].iloc[:1], "_c": block["_c"].iloc[:1], "_p": block["_p"].iloc[:1]}).assign(
            found=[[dict(zip(("query_id", "vec_id", "score"), row)) for row in found]], reach=[reach.tolist()])

    label = blocks.schema["_g"].dataType.simpleString()
    return blocks.groupBy("_g", "_c", "_p").applyInPandas(
        search, f"_g {label}, _c int, _p int, found array<struct<query_id:long,vec_id:long,score:double>>, reach array<double>")


def blocks_to_search(blocks: DataFrame, own: DataFrame) -> DataFrame:
    """Pairs of a block (``_c``, ``_p``) and another (``_oc``, ``_op``) that may hold better neighbours for it."""
    groups = blocks.groupBy("_g", F.col("_c").alias("_oc")).agg(F.first("_radius").alias("_radius"), F.first("_parts").alias("_parts"))
    wanted = own.select("_g", "_c", "_p", F.posexplode("reach").alias("_oc", "_reach")).join(groups, ["_g", "_oc"])
    near = wanted.filter(F.col("_radius") >= F.col("_reach") - 1e-6)  # angles are rounded
    return near.select("_g", "_c", "_p", "_oc", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_op")).filter("_c != _oc or _p != _op")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id").asc())
    return found.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def retrieve_top_k(vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vec_col: str = "embedding",
                   acl_col: str = "label", dim: int = 64, block_rows: int = 2048) -> DataFrame:
    """Exact top-k cosine neighbours of every valid vector among the vectors it may see.

    Access control comes first: candidates share the query's ``acl_col`` value, the query itself excluded.
    Similar vectors of a label are grouped around centres, in blocks of about ``block_rows``. Each block is searched
    for neighbours in itself, then in those other blocks whose best possible similarity is high enough; all others
    are skipped without loss. Each pair of blocks is one bounded task. Ties go to the smaller id.
    """
    valid = vectors.filter(valid_vectors(vectors, vec_col, dim) & F.col(acl_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(vec_col).alias("_v"), F.col(acl_col).alias("_g"))
    blocks, centres = group_vectors(valid, block_rows)
    own = search_own_blocks(blocks, centres, k)
    if not len(centres):
        return _ranked(own.select(F.inline("found")), k)
    own = cut_lineage(own)
    pairs = blocks_to_search(blocks, own)

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        asking, held = pair[pair["_asks"]], pair[~pair["_asks"]]
        found = _best(asking["_id"].to_numpy(), held["_id"].to_numpy(), _unit_rows(asking["_v"]) @ _unit_rows(held["_v"]).T, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    rows, keys = blocks.select("_g", "_c", "_p", "_id", "_v"), ["_g", "_c", "_p", "_oc", "_op"]
    asking = rows.join(pairs, ["_g", "_c", "_p"]).select(*keys, "_id", "_v", F.lit(True).alias("_asks"))
    held = rows.withColumnsRenamed({"_c": "_oc", "_p": "_op"}).join(pairs, ["_g", "_oc", "_op"]).select(*keys, "_id", "_v", F.lit(False).alias("_asks"))
    others = asking.unionByName(held).groupBy(*keys).applyInPandas(search, "query_id long, vec_id long, score double")
    return _ranked(own.select(F.inline("found")).unionByName(others), k)


def content_hash(text: Column) -> Column:
    """SHA-256 of the exact text, identifying a document version."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def refresh_index(index: DataFrame, docs: DataFrame, encoder: Callable[[pd.Series], list],
                  id_col: str = "doc_id", text_col: str = "text", size: int = 200, overlap: int = 50) -> DataFrame:
    """Re-embed only new or changed documents; drop vectors of deleted or changed documents.

    ``index`` holds (doc_id, content_hash, chunk_index, embedding). A document is
    unchanged when its (id, content hash) is already indexed; only the others are
    chunked and encoded, and their rows have ``embedded`` set.
    """
    current = docs.select(id_col, text_col, content_hash(F.col(text_col)).alias("content_hash"))
    kept = index.join(current.select(id_col, "content_hash"), [id_col, "content_hash"], "left_semi")
    todo = current.join(index.select(id_col, "content_hash").distinct(), [id_col, "content_hash"], "left_anti")
    chunks = chunk_documents(todo, size, overlap, id_col, text_col).join(
        todo.select(id_col, "content_hash"), id_col)
    fresh = embed_chunks(chunks.select(id_col, "content_hash", "chunk_index", "chunk_text"), encoder,
                         keys=(id_col, "content_hash", "chunk_index"))
    kept = kept.select(id_col, "content_hash", "chunk_index", "embedding", F.lit(False).alias("embedded"))
    return kept.unionByName(fresh.withColumn("embedded", F.lit(True)))


def empty_index(spark) -> DataFrame:
    return spark.createDataFrame([], "doc_id bigint, content_hash string, chunk_index int, embedding array<float>")


def ordered_messages(turns: DataFrame, key: str, *more: str) -> DataFrame:
    """One row per conversation with its ``messages`` (turn, role, text and ``more``) by turn, role and text.

    Rows with null role or text are skipped.
    """
    kept = turns.filter(F.col("role").isNotNull() & F.col("text").isNotNull())
    return kept.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", *more))).alias("messages"))


def chat_line(messages: Column | str, content: str = "text") -> Column:
    """Compact JSON of a conversation: {"messages":[{"role":..,"content":..},...]}."""
    said = F.transform(messages, lambda m: F.struct(m["role"].alias("role"), m[content].alias("content")))
    return F.to_json(F.struct(said.alias("messages")))


def finetune_lines(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One line of JSON per conversation, with its number of messages."""
    return ordered_messages(turns, key).select(key, chat_line("messages").alias("line"), F.size("messages").cast("int").alias("n_turns"))


def distinct_conversations(turns: DataFrame, key: str = "conv_id", content: str = "text") -> DataFrame:
    """Lines of JSON with ``content`` as the messages' text, one for each group of conversations that repeat each other.

    Such conversations have the same roles and, but for case and white space, the same contents in the same order. The lowest id
    stays. Groups are found by digests, so no text is compared with another.
    """
    grouped = ordered_messages(turns.withColumn("_digest", normalized_text_digest(F.col(content))), key, *{content, "_digest"} - {"text"})
    same = F.sha2(F.to_json(F.transform("messages", lambda m: F.struct(m["role"], m["_digest"]))), 256)
    return grouped.select(key, chat_line("messages", content).alias("line"), same.alias("_same")).groupBy("_same").agg(
        F.min_by(F.struct(key, "line"), key).alias("first")).select("first.*")

"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeworks.llm.components import connected_components
from lakeworks.llm.golay import MAX_KEYS, nearest_codewords
from lakeworks.session import checkpoint_root, cut_lineage
from lakeworks.sources.tables import read_table

SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit is 1 if it is set
    in more than half of the shingles' hashes. A text with fewer words than a shingle is one
    shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[first:] for first in range(size))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at:at + 65536], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text, shingle_words: int = 3):
    """Column with the fingerprint of a text column, its 64 bits held in a long."""

    @pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return compute(text)


def fingerprint_keys(prints: np.ndarray, max_bits: int = 3, segments: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys, such that fingerprints at most ``max_bits`` apart share a key.

    The 64 bits are cut into equal segments. If two fingerprints differ in at most ``max_bits``
    bits, at most half that many segments hold two or more of them; all other segments match up to
    one bit and so share a Golay codeword. A key joins the codeword indices of that many segments.
    """
    loose = max_bits // 2
    if not 0 <= loose < segments or segments - loose > 4 or segments * 24 < 64:
        raise ValueError("these segments can't guarantee a common key for the distance")
    cuts = np.linspace(0, 64, segments + 1).round().astype(int)
    codes = [nearest_codewords((prints >> np.uint64(a) & np.uint64(2 ** (b - a) - 1)).astype(np.int64))
             for a, b in zip(cuts, cuts[1:])]
    rows, keys = [], []
    for number, chosen in enumerate(combinations(range(segments), segments - loose)):
        row, key = np.arange(len(prints)), np.full(len(prints), number, np.int64)
        for part in chosen:
            indices, count = codes[part]
            held = np.arange(MAX_KEYS) < count[row][:, None]
            key = (key[:, None] << 12 | indices[row])[held]
            row = np.repeat(row, count[row])
        rows.append(row)
        keys.append(key)
    return np.concatenate(rows), np.concatenate(keys)


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 3) -> DataFrame:
    """Pairs ``u``, ``v`` of distinct fingerprints (column ``fp``) at most ``max_bits`` bits apart.

    More segments make longer keys, with fewer chance meetings but more keys for each fingerprint:
    three suit up to some hundred million distinct fingerprints, four suit more. Either finds every link.
    """

    def keyed(batches):
        for batch in batches:
            values = batch["fp"].to_numpy()
            rows, keys = fingerprint_keys(values.view(np.uint64), max_bits, segments)
            yield pd.DataFrame({"key": keys, "fp": values[rows]})

    left = prints.select("fp").mapInPandas(keyed, "key long, fp long")
    right = left.select("key", F.col("fp").alias("other"))
    near = left.join(right, "key").filter((F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits))
    return near.select(F.col("fp").alias("u"), F.col("other").alias("v")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = 3, segments: int = 3) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others, at ``max_bits`` or fewer bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of the group. Copies share a fingerprint and are matched once, whatever their number.
    Null texts count as empty. A null id keeps its row and can't name a group unless all ids in it are null.
    """
    checkpoint_root(docs.sparkSession)
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    prints = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("first")))
    labels = connected_components(linked_fingerprints(prints, max_bits, segments))
    placed = (prints.join(labels.withColumnRenamed("vertex", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(named, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Documents without near duplicates: of each group, the row with the smallest id stays.

    Of rows that repeat an id, one stays. Rows without an id stay, since none can be told from another.
    """
    groups = near_duplicate_groups(docs, id_col, **options)
    kept = groups.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    with_id = docs.join(kept, id_col).select([f"`{c}`" for c in docs.columns]).dropDuplicates([id_col])
    return with_id.unionByName(docs.filter(F.col(id_col).isNull()))


def run_near_duplicates(spark, root: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"))

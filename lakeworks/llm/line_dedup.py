"""Removing passages of lines that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeworks.session import checkpoint_root, cut_lineage
from lakeworks.sources.tables import read_table

MIN_WORDS = 50
PLACES = "array<struct<digest:long,holder:long,parts:long>>"
# A passage goes to so many documents from one task; a more common one is sent in several parts.
SENT_AT_ONCE = 500


class Chunk(NamedTuple):
    """Lines ``first`` to ``last`` (exclusive) and their hash."""

    first: int
    last: int
    digest: int


def cut_chunks(lines: list[str], min_words: int = MIN_WORDS) -> list[Chunk]:
    """The shortest runs of at least ``min_words`` words that start or end at each line.

    They depend on their own lines alone. So every passage of at least ``min_words`` words is the union of
    the chunks inside it, whatever surrounds it, and two texts share the passage if they share these chunks.
    Of lines without words in a row, only the outer ones start or end a chunk.
    """
    hashes = b"".join(xxhash.xxh3_64_digest(line.encode("utf-8", "surrogatepass")) for line in lines)
    words = [len(line.split()) for line in lines]
    spans, last, held = set(), 0, 0
    for first, own in enumerate(words):
        while last < len(lines) and held < min_words:
            held += words[last]
            last += 1
        if held < min_words:
            break
        if own or not first or words[first - 1]:
            spans.add((first, last))
        held -= own
    first = held = 0
    for at, own in enumerate(words):
        held += own
        while held - words[first] >= min_words:
            held -= words[first]
            first += 1
        if held >= min_words and (own or at + 1 == len(lines) or words[at + 1]):
            spans.add((first, at + 1))
    return [Chunk(i, j, (xxhash.xxh3_64_intdigest(hashes[8 * i:8 * j]) ^ 1 << 63) - (1 << 63)) for i, j in sorted(spans)]


def covering(chunks: list[tuple]) -> list[tuple]:
    """Few of the chunks (first line, last line, ...) that cover the same lines as all of them."""
    chunks, out, covered, at = sorted(chunks), [], 0, 0
    while at < len(chunks):
        covered, best = max(covered, chunks[at][0]), chunks[at]
        while at < len(chunks) and chunks[at][0] <= covered:
            best = max(best, chunks[at], key=lambda chunk: chunk[1])
            at += 1
        if best[1] > covered:
            out.append(best)
            covered = best[1]
    return out


def without_passages(text: str, passages: list[str], min_words: int = MIN_WORDS) -> str:
    """``text`` without the chunks that equal one of the given passages, compared in full."""
    lines, wanted = text.split("\n"), set(passages)
    shared = [False] * len(lines)
    for first, last, _ in cut_chunks(lines, min_words):
        if "\n".join(lines[first:last]) in wanted:
            shared[first:last] = [True] * (last - first)
    return "\n".join(line for line, repeated in zip(lines, shared) if not repeated)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each passage of whole lines that occurs in several documents left in the first of them only.

    The first is the one with the smallest ``doc_id`` that holds the passage. A passage goes where it has at
    least ``min_words`` words; shorter shared lines, and repeats within one document, stay. Rows, columns and
    their order by column stay; only ``text`` changes, and may become empty. Null texts and rows
    without an id stay as they are, and rows that repeat an id count as one document.

    Chunk hashes name the candidates. Their lines are then sent from the first document to the others
    and compared there, so equal hashes alone remove nothing. Only repeated passages are sent.
    """
    checkpoint_root(docs.sparkSession)

    @pandas_udf("array<struct<first:int,last:int,digest:long>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[c._asdict() for c in cut_chunks(t.split("\n"), min_words)] if t else [] for t in texts])

    chunks = cut_lineage(docs.filter("doc_id is not null").select("doc_id", F.inline(found("text"))))
    # Materialized, so that the join reads it through a shuffle and Spark can split a very common passage.
    repeated = cut_lineage(chunks.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("other"), F.ceil(F.count("*") / SENT_AT_ONCE).alias("parts"))
                           .filter("holder < other").drop("other"))

    @pandas_udf(PLACES)
    def needed(lists: pd.Series) -> pd.Series:
        kept = (covering([(c["first"], c["last"], c["digest"], c["holder"], c["parts"]) for c in own]) for own in lists)
        return pd.Series([[dict(zip(("digest", "holder", "parts"), place)) for place in {chunk[2:] for chunk in own}] for own in kept])

    places = cut_lineage(chunks.join(repeated, "digest").filter("doc_id != holder")
                         .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "digest", "holder", "parts")).alias("own"))
                         .select("doc_id", F.inline(needed("own"))))
    asked = places.groupBy(F.col("holder").alias("doc_id")).agg(F.collect_set(F.struct("digest", "parts")).alias("asked"))

    def passages(batches) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"], batch["asked"]):
                lines, own = (text or "").split("\n"), {a["digest"]: a["parts"] for a in own}
                for first, last, digest in cut_chunks(lines, min_words):
                    if digest in own:
                        rows.append((digest, own.pop(digest), "\n".join(lines[first:last])))
            yield pd.DataFrame(rows, columns=["digest", "parts", "passage"])

    firsts = docs.select("doc_id", "text").join(asked, "doc_id").mapInPandas(passages, "digest long, parts long, passage string").dropDuplicates(["digest"])
    dealt = firsts.select("digest", "passage", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    sent = places.select("doc_id", "digest", F.pmod(F.xxhash64("doc_id"), "parts").alias("part")).join(dealt, ["digest", "part"]).groupBy("doc_id").agg(F.collect_list("passage").alias("passages"))

    @pandas_udf("string")
    def cleaned(values: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or own is None else without_passages(t, list(own), min_words) for t, own in zip(values, lists)], dtype=object)

    joined = docs.select("doc_id", F.struct([f"`{c}`" for c in docs.columns]).alias("row")).join(sent, "doc_id", "left")
    text = F.when(F.col("passages").isNull(), F.col("row.text")).otherwise(cleaned("row.text", "passages"))
    return joined.select("row", text.alias("text")).select([F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def run_remove_repeated_passages(spark, root: str) -> DataFrame:
    """All documents, each passage of 50 words or more kept once."""
    return remove_repeated_passages(read_table(spark, root, "documents"))

"""Corpus jobs for training and retrieval data: duplicates, chunks, vectors, neighbours, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import corpus as c
from lakeworks.operators.ml import split_dataset
from lakeworks.operators.privacy import mask_pii
from lakeworks.session import workspace
from lakeworks.sinks.writes import write_partitioned
from lakeworks.sources.tables import read_table


def build_knowledge_base(documents: DataFrame, encoder, path: str) -> DataFrame:
    """Passage index for retrieval: one document of each group of copies, masked, then cut into passages with vectors.

    Masking comes before the cut, so personal data split over two passages is found too. The index is
    partitioned by ``access_group``, a copy of ``source``: a reader who filters on it never opens other groups' files.
    """
    kept = documents.join(c.dedupe_corpus(documents).select("doc_id"), "doc_id", "left_semi")
    masked = mask_pii(kept.select(F.struct("doc_id", "source").alias("doc"), "text"), "text")
    passages = c.chunk_documents(masked, id_col="doc", text_col="masked_text").select("doc.doc_id", "chunk_index", "chunk_text", "doc.source")
    index = c.embed_chunks(passages, encoder, keys=("doc_id", "chunk_index", "chunk_text", "source")).withColumnRenamed("embedding", "vector")
    write_partitioned(index.withColumn("access_group", F.col("source")), path, ["access_group"])
    return documents.sparkSession.read.parquet(path)


def build_finetune_dataset(conversations: DataFrame, path: str, source: str, seed: int = 42) -> DataFrame:
    """Fine-tuning examples without personal data or repeats, as JSON lines in a folder for each of train, validation and test.

    Texts are masked before repeats are sought, so conversations that differ only in personal data count as the same and
    can't be in two sets. Sets depend on ``seed`` and the conversation's id alone. ``path/examples`` holds
    the table, ``path/jsonl`` the lines, and ``path/origin`` the source, seed and number of examples of each set.
    """
    spark, kept = conversations.sparkSession, conversations.filter("role is not null and text is not null")
    lines = split_dataset(c.distinct_conversations(mask_pii(kept, "text"), content="masked_text"), "conv_id", seed=seed)
    lines.select("conv_id", "dataset", "line").write.parquet(f"{path}/examples")
    stored = spark.read.parquet(f"{path}/examples")
    stored.select("dataset", "line").write.partitionBy("dataset").text(f"{path}/jsonl")
    stored.groupBy("dataset").agg(F.count("*").alias("examples")).select("*", F.lit(source).alias("source"), F.lit(seed).alias("seed")).write.json(f"{path}/origin")
    return stored


def run_build_finetune_dataset(spark: SparkSession, root: str) -> DataFrame:
    return build_finetune_dataset(read_table(spark, root, "conversations"), workspace(spark, "finetune_dataset"), f"{root}/conversations")


def run_build_knowledge_base(spark: SparkSession, root: str) -> DataFrame:
    """Index all documents with hashed bags of words as vectors."""
    return build_knowledge_base(read_table(spark, root, "documents"), c.hashed_bag_of_words(64), workspace(spark, "knowledge_base")).drop("access_group")


def run_dedupe_corpus(spark: SparkSession, root: str) -> DataFrame:
    return c.dedupe_corpus(read_table(spark, root, "documents"))


def run_chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    return c.chunk_documents(read_table(spark, root, "documents"))


def run_embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    chunks = c.chunk_documents(read_table(spark, root, "documents"))
    return c.embed_chunks(chunks, c.hashed_bag_of_words(64))


def run_retrieve_top_k(spark: SparkSession, root: str) -> DataFrame:
    return c.retrieve_top_k(read_table(spark, root, "embeddings"), k=5)


def run_export_finetune_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSONL line per conversation and return the lines with their ids."""
    lines = c.finetune_lines(read_table(spark, root, "conversations"))
    path = workspace(spark, "finetune")
    lines.write.parquet(f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    stored.select("line").write.text(f"{path}/jsonl")
    return stored

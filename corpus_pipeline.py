"""From raw documents to packed training sequences, in stages that each read and write Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import line_dedup, mixing, near_duplicates, packing, quality_rules
from lakeworks.session import workspace
from lakeworks.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, calibrated on the labelled documents."""
    return quality_rules.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each shared passage kept once, and ``n_chars`` as the text then has it."""
    return line_dedup.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_first_of_groups(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target sizes."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage reads what the one before it wrote."""
    docs, folder = read_table(spark, sf_dir, "documents"), workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

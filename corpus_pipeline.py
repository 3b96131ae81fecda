"""Turn raw documents into a mixed training corpus, one written stage after another.

Each stage takes all documents that the stage before it kept, and its
decisions take effect: toxic documents go, one document of each near-duplicate
group stays, documents that hold benchmark passages go, credentials in texts
are masked, and sources are repeated or thinned to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import credentials, decontaminate, mixing, simhash, toxicity
from graphloom.session import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    model = toxicity.train_toxicity(toxicity.labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = decontaminate.with_benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("benchmark_matches") == 0).select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with its credentials masked."""
    return credentials.redacted(credentials.find_credentials(docs)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to its target weight."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    return mixing.repeated(mixing.mix_sources(sized))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_credentials),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage starts from the files of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to training batches: clean, deduplicate, decontaminate, anonymise, pack.

Every stage takes (spark, documents, tables folder) and works on all that the
stage before it kept. The first four return documents in their own columns; the
last returns each document's place in the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.llm import decontamination, near_duplicates, packing, quality_rules, surrogates
from subledger.session import new_work_dir
from subledger.storage import materialize


def clean_lines(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop lines that are not prose, and documents that are short, repetitive or mostly such lines."""
    return quality_rules.keep_clean(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles."""
    return near_duplicates.without_near_duplicates(documents, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_passages(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return surrogates.anonymise(documents, surrogates.release_key(spark))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Place every document in length buckets and batches."""
    return packing.pack_tokens(documents)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read by the next stage."""
    work = new_work_dir(spark, "corpus")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        documents = materialize(stage(spark, documents, tables), f"{work}/{number}")
    return documents

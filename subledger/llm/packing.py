"""Batches for training with little padding: optimal length buckets and a token budget.

All sequences of a bucket are padded to its upper bound. Dynamic programming over
the histogram of all lengths finds the bounds with the least padding; batches of
one bucket then hold as many sequences as the token budget allows.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches
from subledger.llm.tokenizing import tokenizer
from subledger.session import new_work_dir
from subledger.storage import materialize

MAX_LENGTH = 32_768
BUCKETS = 16
BATCH_TOKENS = 1 << 20
GRAIN = 64
ROWS_PER_GROUP = 50_000


def byte_tokens(text: Column) -> Column:
    """Length for a byte-level model: one token for each UTF-8 byte and one that ends the text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def bucket_bounds(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``histogram`` has the number of sequences by length. No lengths give no bounds.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.float64)
    sequences, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * lengths))
    n = len(lengths)
    # padding[i, j]: of one bucket for the lengths i to j - 1
    padding = np.full((n + 1, n + 1), np.inf)
    for j in range(1, n + 1):
        padding[:j, j] = lengths[j - 1] * (sequences[j] - sequences[:j]) - (tokens[j] - tokens[:j])
    best, choices = np.full(n + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, n)):
        total = best[:, None] + padding
        choices.append(total.argmin(axis=0))
        best = total.min(axis=0)
    bounds, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(choice[end])
    return sorted(bounds)


def pack(documents: DataFrame, length: Column | None = None, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``bucket``, ``batch``, ``slot``: the place of every sequence.

    ``length`` is the tokens of a document, by default those of a byte-level
    model of ``text``. A document longer than ``max_length`` becomes several
    sequences, ``start`` being the first token of each. ``bucket`` is the padded
    length, a multiple of 64; batches are numbered within their bucket, and all
    but the last of a bucket are full. NULL and empty texts have one token.
    """
    rows = documents.select("doc_id", (byte_tokens(F.col("text")) if length is None else length).alias("tokens"))
    pieces = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(max_length).cast("long"))
    sequences = (rows.select("doc_id", "tokens", F.explode(pieces).alias("start"))
                 .select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(max_length)).alias("length"))
                 .withColumn("padded", F.ceil(F.col("length") / GRAIN) * GRAIN))
    histogram = {int(r.padded): r["count"] for r in sequences.groupBy("padded").count().collect()}
    bounds = bucket_bounds(histogram, buckets)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds or [GRAIN])), lambda b: b >= F.col("padded")), 1).cast("long")
    # Sequences of a bucket are numbered in groups of bounded size; a group starts after the sequences of those before it.
    groups = sum(histogram.values()) // ROWS_PER_GROUP + 1
    placed = (sequences.withColumn("bucket", bucket)
              .withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))))
    sizes = placed.groupBy("bucket", "group").count()
    before = sizes.select("bucket", "group", (F.sum("count").over(Window.partitionBy("bucket").orderBy("group"))
                                              - F.col("count")).alias("before"))
    number = (F.row_number().over(Window.partitionBy("bucket", "group").orderBy("doc_id", "start", "length")) - 1 + F.col("before"))
    in_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    return (placed.join(before, ["bucket", "group"]).withColumn("number", number)
            .select("doc_id", "start", "length", "bucket", F.floor(F.col("number") / in_batch).alias("batch"),
                    (F.col("number") % in_batch).alias("slot")))


def token_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens``: the token ids of each text and one that ends it.

    The counts are stored, because packing reads them several times.
    """
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 + 1 for ids in tokenizer(vocabulary).encode(texts.to_pylist())], pa.int64())

    use_small_batches(documents.sparkSession)
    counted = documents.select("doc_id", F.arrow_udf(counts, "long")("text").alias("n_tokens"))
    return materialize(counted, f"{new_work_dir(documents.sparkSession, 'lengths')}/counts")


def pack_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``pack`` by the token ids of ``text``.

    ``vocabulary`` is a tokenizer file; by default ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_counts(documents, vocabulary), F.col("n_tokens"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the training batches."""
    return pack_tokens(spark.read.parquet(f"{tables}/documents.parquet"))

"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from (crc32 of the id as text)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` of up to ``per_class`` training documents of each class.

    Rows are taken in the order of a hash of their id, so the sample is the
    same in every run, and only from documents that are not held out. The
    chosen ids, at most twice ``per_class``, are broadcast to the documents.
    Rows without an id, text or a 0/1 label are not used.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    chosen = chosen.groupBy("doc_id").agg(F.min("label").alias("label"))
    return (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id"))

"""Text quality from compressed sizes: which of two dictionaries explains a text better?

One zstandard dictionary is built from well-rated and one from badly rated
texts. A text that resembles the good ones compresses better with the good
dictionary, so the difference of the two sizes, divided by the text's length,
separates the classes. A logistic curve fitted on texts that neither
dictionary has seen turns the difference into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches
from subledger.llm.sampling import held_out, labelled_sample

LEVEL = 6
SAMPLE_PER_CLASS = 3000
DICTIONARY_BYTES = 256 * 1024


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the logistic curve over the features of :func:`size_features`."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each text; NULL counts as empty."""
        return _logistic(size_features(texts, self.good, self.bad) @ np.array(self.weights))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def size_features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Rows of (1, size difference per byte of text, its magnitude below a shared size).

    The difference is (size with the bad dictionary - size with the good one) /
    size of the text in bytes; the third column is the smaller of the two sizes
    per byte, which is tiny for texts that repeat themselves.
    """
    coders = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))
    rows = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        with_good, with_bad = (len(c.compress(data)) for c in coders)
        scale = len(data) + 16
        rows[i, 1:] = 10 * (with_bad - with_good) / scale, np.log((min(with_good, with_bad) + 8) / scale)
    return rows


def _dictionary(texts: list[str]) -> bytes:
    """Raw dictionary content: an equal share of every text, so that long texts do not crowd out others."""
    share = max(64, DICTIONARY_BYTES // max(1, len(texts)))
    pieces = []
    for text in texts:
        data = text.encode("utf-8", "replace")
        at = max(0, (len(data) - share) // 2)
        pieces.append(data[at:at + share])
    return b"\n".join(pieces)[-DICTIONARY_BYTES:] or b"\n" * 8


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> CompressionClassifier:
    """Fit on at most ``per_class`` labelled texts of each class, none of them held out.

    Half of the sample fills the dictionaries, the other half fits the curve.
    With fewer than two usable texts of a class the score is the share of good
    labels (0.5 without any).
    """
    rows = sorted(labelled_sample(documents, labels, "quality", per_class).collect(), key=lambda r: (r.doc_id, r.text))
    texts = {k: [r.text for r in rows if r.label == k] for k in (0, 1)}
    if min(len(t) for t in texts.values()) < 2:
        share = (len(texts[1]) + 1) / (len(rows) + 2)
        return CompressionClassifier(b"\n" * 8, b"\n" * 8, (float(np.log(share / (1 - share))), 0.0, 0.0))
    good, bad = _dictionary(texts[1][::2]), _dictionary(texts[0][::2])
    fresh = [(t, k) for k in (0, 1) for t in texts[k][1::2]]
    weights = _fit_logistic(size_features([t for t, _ in fresh], good, bad), np.array([float(k) for _, k in fresh]))
    return CompressionClassifier(good, bad, tuple(map(float, weights)))


def score(documents: DataFrame, model: CompressionClassifier, text: str = "text") -> DataFrame:
    """The rows of ``documents`` with a column ``score`` (0 to 1, higher is better); empty texts are scored too."""
    use_small_batches(documents.sparkSession)
    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(column.to_pylist()))

    return documents.withColumn("score", probability(F.col(text)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the rated ones that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return (score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))

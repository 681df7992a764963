"""Toxicity by weak supervision: many unreliable voters, one label model, one linear classifier.

Voters look for an insult, a stem that is frequent in texts reported as toxic,
or a pattern such as shouting at the reader. A generative model of the votes
estimates how often each voter fires on toxic and on harmless texts and which
voters repeat one another, and gives every training text a probability of
being toxic. A logistic regression over word stems learns from these
probabilities and scores whole texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches
from subledger.llm.sampling import held_out, labelled_sample

# Insults that are voters of their own.
INSULTS = ("clown", "disgusting", "dumb", "fool", "garbage", "idiot", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "vermin", "worthless")
# Patterns that are voters: shouted second person, insult aimed at the reader, strings of exclamation marks.
PATTERNS = (r"\bYOU\b", r"(?i)\byou (?:are|look|sound)(?: \w+){0,3} (?:" + "|".join(INSULTS) + r")\b", r"!{3,}")

SAMPLE_PER_CLASS = 4000
STEM_LENGTHS = (4, 5, 6)
MINED_STEMS = 400
MINED_VOTERS = 60
WORD = re.compile(r"[^\W\d_]+")


def stems(text: str) -> set[str]:
    """Distinct words of a lower-cased text (as ``word.``) and their first 4, 5 and 6 letters."""
    words = set(WORD.findall(text.lower()))
    return {w[:n] for n in STEM_LENGTHS for w in words if len(w) > n} | {f"{w}." for w in words}


@dataclass(frozen=True)
class ToxicityClassifier:
    """A weight for each word stem and a constant."""

    weights: dict[str, float]
    constant: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxicity for each text; NULL counts as empty."""
        whole = {k[:-1]: v for k, v in self.weights.items() if k.endswith(".")}
        starts = {k: v for k, v in self.weights.items() if not k.endswith(".")}
        logits = np.full(len(texts), self.constant)
        for i, text in enumerate(texts):
            words = set(WORD.findall((text or "").lower()))
            logits[i] += sum(whole[w] for w in words & whole.keys())
            for n in STEM_LENGTHS:
                logits[i] += sum(starts[s] for s in {w[:n] for w in words if len(w) > n} & starts.keys())
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def mine_stems(sample: list[tuple[set[str], int]], most: int) -> list[str]:
    """Stems that mark texts reported as toxic, strongest first (z-score of the rate difference above 4)."""
    size = np.array([sum(y == k for _, y in sample) for k in (0, 1)], dtype=float)
    counts: dict[str, list[int]] = {}
    for found, y in sample:
        for s in found:
            counts.setdefault(s, [0, 0])[y] += 1
    names = sorted(s for s, c in counts.items() if c[1] >= 3)
    if not names or size.min() == 0:
        return []
    c = np.array([counts[s] for s in names], dtype=float)
    rate = (c + 0.5) / (size + 1)
    pooled = c.sum(axis=1) / size.sum()
    z = (rate[:, 1] - rate[:, 0]) / np.sqrt(pooled * (1 - pooled) * (1 / size).sum() + 1e-12)
    ranked = sorted(zip(-z, names))
    return [s for minus_z, s in ranked[:most] if minus_z < -4]


def votes(texts: list[str], found: list[set[str]], voters: list[str]) -> np.ndarray:
    """One row a text, one column a voter: 1 where it fires.

    Pattern voters follow the stems; the last voter says "harmless" and fires
    where all others are silent.
    """
    patterns = [re.compile(p) for p in PATTERNS]
    fired = np.array([[v in f for v in voters] + [p.search(t) is not None for p in patterns]
                      for t, f in zip(texts, found)], dtype=float)
    return np.column_stack([fired, fired.sum(axis=1) == 0])


def label_posteriors(fired: np.ndarray, reported: np.ndarray) -> np.ndarray:
    """Probability of toxicity of each text under the generative model of the votes.

    Expectation maximisation estimates each voter's firing rate on toxic and on
    harmless texts, starting from the reports, which count as one more voter. Voters that still fire together
    once the class is known are correlated: their evidence is divided by the
    number of voters they effectively repeat. A voter that stays silent abstains.
    """
    belief, repeats = reported * 0.98 + 0.01, np.ones(fired.shape[1])
    for _ in range(20):
        weight = np.stack([1 - belief, belief])
        rates = (weight @ fired + 0.05) / (weight.sum(axis=1, keepdims=True) + 1)
        prior = np.clip(weight.sum(axis=1) / len(belief), 1e-3, 1)
        left = fired - belief[:, None] * rates[1] - (1 - belief)[:, None] * rates[0]
        spread = np.sqrt((left ** 2).sum(axis=0)) + 1e-9
        correlation = (left.T @ left) / np.outer(spread, spread)
        repeats = np.maximum(1, np.where(correlation > 0.2, correlation, 0).sum(axis=1))
        accuracy = np.clip((weight @ reported + 1) / (weight.sum(axis=1) + 2), 0.02, 0.98)
        logits = (fired @ (np.log(rates[1] / rates[0]) / repeats) + np.log(prior[1] / prior[0])
                  + reported * np.log(accuracy[1] / accuracy[0])
                  + (1 - reported) * np.log((1 - accuracy[1]) / (1 - accuracy[0])))
        updated = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        if np.abs(updated - belief).max() < 1e-6:
            break
        belief = updated
    return belief


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityClassifier:
    """Fit on at most ``per_class`` labelled texts of each class, none of them held out.

    Without texts of both classes the insults alone decide.
    """
    rows = sorted(labelled_sample(documents, labels, "toxic", per_class).collect(), key=lambda r: (r.doc_id, r.text))
    found, reported = [stems(r.text) for r in rows], np.array([r.label for r in rows], dtype=float)
    if len(set(reported)) < 2:
        return ToxicityClassifier({f"{w}.": 4.0 for w in INSULTS}, -2.0)
    mined = mine_stems(list(zip(found, reported.astype(int))), MINED_STEMS)
    voters = list(dict.fromkeys([f"{w}." for w in INSULTS] + mined[:MINED_VOTERS]))
    posterior = label_posteriors(votes([r.text for r in rows], found, voters), reported)
    vocabulary = list(dict.fromkeys(voters + mined))
    x = np.array([[s in f for s in vocabulary] + [True] for f in found], dtype=float)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], 0.5)
    penalty[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (posterior - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityClassifier(dict(zip(vocabulary, map(float, w[:-1]))), float(w[-1]))


def score(documents: DataFrame, model: ToxicityClassifier, text: str = "text") -> DataFrame:
    """The rows of ``documents`` with a column ``score``: the probability that the whole text is toxic."""
    use_small_batches(documents.sparkSession)
    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(column.to_pylist()))

    return documents.withColumn("score", probability(F.col(text)))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from the reported ones that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return (score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))

"""Churn propensity: how likely the next event of a running subscription is a cancellation.

Every start or renewal whose next event is known is a training example
(label: that next event is a cancellation). Its features are the platform,
plan tier, billing period, whether the payment was a start or a renewal, and
how many events the customer had before (0, 1, 2-3, 4+). A regularised
logistic regression from Spark MLlib is fitted on them (distributed
training) and applied as a column expression; the scored rows are the
subscriptions still running at the latest event time: each payment that covers
it and has no following event yet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.canonical import CANCELLED, RENEWED, STARTED
from subledger.operators.sequence import next_in_sequence, rank_in_sequence
from subledger.plans.lifecycle import paid_until
from subledger.session import new_work_dir
from subledger.storage import materialize

FEATURES = ["platform", "subscription_type", "renewal_period", "event_type", "tenure"]
# What the examples and their scores need of an event.
USED = ["platform", "customer_uuid", "event_id", "event_timestamp", "event_type", "subscription_type", "renewal_period"]
# Candidate L2 penalties of the logistic regression, chosen by cross-validation.
REGULARIZATION_GRID = (0.01, 0.1, 1.0)


def payment_examples(events: DataFrame) -> DataFrame:
    """Start and renewal events with tenure, next event type and label (NULL if no next event)."""
    known = events.where(F.col("customer_uuid").isNotNull() & F.col("event_timestamp").isNotNull())
    ranked = rank_in_sequence(known, ["platform", "customer_uuid"], "event_timestamp", "event_id", "position")
    seq = next_in_sequence(ranked, ["platform", "customer_uuid"], "event_timestamp", "event_id",
                           ["event_timestamp", "event_type"])
    paid = seq.where(F.col("event_type").isin(STARTED, RENEWED))
    prior_events = F.col("position") - 1
    tenure = (F.when(prior_events <= 0, F.lit("0")).when(prior_events == 1, F.lit("1"))
              .when(prior_events <= 3, F.lit("2-3")).otherwise(F.lit("4+")))
    label = F.when(F.col("next_event_timestamp").isNotNull(),
                   F.col("next_event_type").eqNullSafe(F.lit(CANCELLED)).cast("int"))
    return paid.select("*", tenure.alias("tenure"), label.alias("label"))


def _features(examples: DataFrame) -> DataFrame:
    return examples.select("*", *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"_{c}") for c in FEATURES])


def _fit_one(labelled: DataFrame, regularization: float) -> PipelineModel:
    raw = [f"_{c}" for c in FEATURES]
    idx = [f"{c}_ix" for c in raw]
    vec = [f"{c}_vec" for c in raw]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=raw, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=regularization,
                           probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction"),
    ])
    return pipeline.fit(labelled)


def log_loss(scored: DataFrame) -> float:
    """Mean negative log-likelihood of ``label`` under ``cancel_probability`` (one aggregate)."""
    p = F.least(F.greatest(F.col("cancel_probability"), F.lit(1e-6)), F.lit(1 - 1e-6))
    y = F.col("label").cast("double")
    return scored.agg(F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)))).first()[0]


def fit(examples: DataFrame, grid: tuple[float, ...] = REGULARIZATION_GRID, folds: int = 3) -> PipelineModel:
    """Logistic regression of the label on the one-hot features, L2 penalty chosen by cross-validation.

    Folds split by customer, so one customer's events (a reseller holds many)
    never sit on both sides; the penalty with the lowest mean validation log
    loss is refitted on all labelled rows.
    """
    labelled = _features(examples.where(F.col("label").isNotNull())).withColumn(
        "_label", F.col("label").cast("double")).withColumn(
        "_fold", F.pmod(F.xxhash64(F.lit("fold"), F.col("platform"), F.col("customer_uuid")), F.lit(folds)))
    if len(grid) > 1:
        losses = {}
        for reg in grid:
            total = 0.0
            for k in range(folds):
                model = _fit_one(labelled.where(F.col("_fold") != k), reg)
                total += log_loss(score(labelled.where(F.col("_fold") == k), model))
            losses[reg] = total / folds
        best = min(grid, key=lambda r: (losses[r], r))
    else:
        best = grid[0]
    return _fit_one(labelled, best)


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``cancel_probability`` to each example.

    The fitted coefficients (one per seen category of each feature, so a
    handful of numbers) are turned into a plain column expression - the
    logistic function of intercept plus the coefficients of the row's
    categories - so scoring is an ordinary projection that gives the same
    probabilities as the fitted pipeline.
    """
    indexer, encoder, _, regression = model.stages
    coefficients = regression.coefficients.toArray()
    logit = F.lit(float(regression.intercept))
    offset = 0
    for c, labels, size in zip(FEATURES, indexer.labelsArray, encoder.categorySizes):
        # Slots of one feature: its labels in index order, then (when present)
        # the indexer's slot for unseen values; the encoder's own extra slot
        # is the dropped last one.
        pairs = [x for i, label in enumerate(labels) for x in (F.lit(label), F.lit(float(coefficients[offset + i])))]
        unseen = float(coefficients[offset + len(labels)]) if size > len(labels) else 0.0
        value = F.coalesce(F.col(c), F.lit("unknown"))
        logit = logit + F.coalesce(F.try_element_at(F.create_map(*pairs), value), F.lit(unseen))
        offset += size
    return examples.withColumn("cancel_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)))


def running_subscriptions(examples: DataFrame, events: DataFrame) -> DataFrame:
    """The payments without a later event whose paid period reaches past the latest time of ``events``."""
    latest = events.agg(F.max("event_timestamp")).first()[0]
    return examples.where(F.col("next_event_timestamp").isNull() & (paid_until() > F.lit(latest).cast("timestamp")))


def churn_propensity(events: DataFrame) -> DataFrame:
    """Running subscriptions with their probability that the next event is a cancellation."""
    work = new_work_dir(events.sparkSession, "churn")
    events = materialize(events.select(*USED), f"{work}/events")       # read several times below, derived once
    examples = materialize(payment_examples(events), f"{work}/examples")
    model = fit(examples)
    out = score(running_subscriptions(examples, events), model)
    return out.select("platform", "customer_uuid", "event_id", F.col("event_timestamp").alias("paid_at"),
                      "subscription_type", "renewal_period", "tenure", "cancel_probability")

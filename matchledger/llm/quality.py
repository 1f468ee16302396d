"""Weakly supervised quality classifier that requires no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
their accuracies from their agreement across the corpus (Ratner et al., "Data programming", 2016).
The resulting posteriors are used as soft labels for a logistic regression on hashed features, which
can also score documents on which every labelling function abstains.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, expr, struct, xxhash64

from matchledger.llm.batches import group_values, map_texts
from matchledger.llm.fitting import sample_texts, sigmoid
from matchledger.llm.text_signals import N_FEATURES, SIGNALS, TokenizedChunk

THRESHOLD = 0.5
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 16 << 20

_PRIOR_RIGHT, _PRIOR_WRONG = 4, 1
_EM_TOLERANCE = 1e-9
_TRAINING_STEPS = 3000
_BATCH_SIZE = 16
_LEARNING_RATE = 12.0
_FEATURE = pa.struct({"number": pa.int32(), "value": pa.float32()})


class LabellingFunction(NamedTuple):
    """SQL predicates over ``text_signals.SIGNALS`` for each vote. Abstains if neither holds."""

    junk: str
    good: str = "false"


LABELLING_FUNCTIONS = {
    "plain_words": LabellingFunction(
        "n_words >= 20 AND plain < 0.6", "plain > 0.8 AND repeated < 0.5"
    ),
    "stop_words": LabellingFunction(
        "n_words >= 30 AND stop_words < 0.03", "stop_words > 0.1 AND stutter < 0.3"
    ),
    "sentences": LabellingFunction(
        "n_words >= 100 AND sentence_end < 0.005",
        "sentence_end BETWEEN 0.02 AND 0.5 AND plain > 0.6 AND stutter < 0.3",
    ),
    "symbols": LabellingFunction("symbolic > 0.25"),
    "few_letters": LabellingFunction("n_words >= 20 AND letterless > 0.35"),
    "shouting": LabellingFunction("n_words >= 5 AND shouted > 0.4"),
    "emphasis": LabellingFunction("emphatic > 0.3"),
    "one_word": LabellingFunction("n_words >= 20 AND top_word > 0.25"),
    "stutter": LabellingFunction("n_words >= 5 AND stutter > 0.35"),
    "small_vocabulary": LabellingFunction(
        "n_words >= 20 AND `distinct` * sqrt(n_words) < 2.5"
    ),
    "repetition": LabellingFunction("repeated > 0.6"),
}


class LabelModel(NamedTuple):
    """Prior probability of a good document, and each labelling function's accuracy when it votes."""

    prior: float
    accuracies: dict[str, float]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of ``votes`` (1 = good, -1 = junk, 0 = abstain)."""
        probs = np.array([self.prior, *self.accuracies.values()])
        log_odds = np.log(probs / (1 - probs))
        return sigmoid(log_odds[0] + votes @ log_odds[1:])


class QualityModel(NamedTuple):
    """A linear scorer over hashed features, and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_label_model(
    docs: DataFrame,
    labelling_functions: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
) -> LabelModel:
    """Estimate the labelling functions' accuracies from their votes on all ``docs``.

    Only the document count per vote pattern is collected, which is at most
    3 ** len(labelling_functions) rows. Assumes the labelling functions are better than chance.
    """
    pattern_counts = sorted(
        _apply_labelling_functions(docs, labelling_functions)
        .groupBy("votes")
        .count()
        .collect()
    )
    labelled_patterns = [
        (votes, count) for votes, count in pattern_counts if any(votes)
    ]
    votes = np.array([votes for votes, _ in labelled_patterns]).reshape(
        -1, len(labelling_functions)
    )
    counts = np.array([count for _, count in labelled_patterns], float)

    p_good = sigmoid(votes.sum(axis=1))
    while True:
        expected_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        accuracies = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
        )
        prior = (counts @ p_good + 1) / (counts.sum() + 2)
        model = LabelModel(
            float(prior), dict(zip(labelling_functions, accuracies.tolist()))
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < _EM_TOLERANCE:
            return model


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit the label model on all ``docs``, and the scorer on a sample of their distinct texts.

    The sample has at most ``sample_rows`` texts and ``sample_bytes`` bytes. Texts on which every
    labelling function abstains are excluded from training. If none remain, the scorer predicts 0.5.
    """
    label_model = fit_label_model(docs, labelling_functions)

    def extract_features(texts: pa.Array) -> pa.Array:
        row_indices, feature_indices, values = TokenizedChunk(texts).features()
        fields = [feature_indices.astype(np.int32), values.astype(np.float32)]
        return group_values(
            row_indices, len(texts), pa.StructArray.from_arrays(fields, type=_FEATURE)
        )

    sample = sample_texts(docs.select("text"), sample_rows, sample_bytes).distinct()
    examples = (
        _apply_labelling_functions(sample, labelling_functions)
        .filter(exists("votes", lambda vote: vote != 0))
        .select(
            xxhash64("text"),
            "votes",
            map_texts(lambda: extract_features, pa.list_(_FEATURE)),
        )
        .toDF("order", "votes", "features")
        .toArrow()
        .sort_by("order")
    )
    votes = np.array(examples["votes"].to_pylist()).reshape(
        -1, len(labelling_functions)
    )
    scorer = _fit_scorer(
        examples["features"].combine_chunks(), label_model.posterior(votes)
    )
    return QualityModel(label_model, *scorer)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and a ``keep`` flag for ``score >= threshold``.

    The score depends only on the text, so duplicates get the same score. Text with no words scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.bias)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        (weights, bias), chunk = broadcast_model.value, TokenizedChunk(texts)
        has_words = chunk.words.lengths > 0
        return pa.array(sigmoid(bias + chunk.weighted_sums(weights)) * has_words)

    scored = docs.withColumn("score", map_texts(lambda: score_texts, pa.float64()))
    return scored.withColumn("keep", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    packed = docs.select(struct("*").alias("row"), "text")
    return score_quality(packed, model, threshold).filter("keep").select("row.*")


def _apply_labelling_functions(
    docs: DataFrame, labelling_functions: Mapping[str, LabellingFunction]
) -> DataFrame:
    """Return each ``text`` with a ``votes`` array holding one vote per labelling function."""
    signals = map_texts(lambda: lambda texts: TokenizedChunk(texts).signals(), SIGNALS)
    vote_exprs = (
        f"if({junk}, -1, if({good}, 1, 0))"
        for junk, good in labelling_functions.values()
    )
    return (
        docs.select("text", signals.alias("signals"))
        .select("text", "signals.*")
        .select("text", array(*map(expr, vote_exprs)).alias("votes"))
    )


def _fit_scorer(
    features: pa.ListArray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft targets by mini-batch SGD and return its weights and bias."""
    weights, bias = np.zeros(N_FEATURES), 0.0
    for step, start in enumerate(
        islice(cycle(range(0, len(targets), _BATCH_SIZE)), _TRAINING_STEPS)
    ):
        batch, batch_targets = (
            features[start : start + _BATCH_SIZE],
            targets[start : start + _BATCH_SIZE],
        )
        row_indices = np.repeat(np.arange(len(batch)), batch.value_lengths())
        feature_indices, values = (
            field.to_numpy() for field in batch.flatten().flatten()
        )
        logits = bias + np.bincount(
            row_indices, values * weights[feature_indices], len(batch)
        )
        updates = (
            (batch_targets - sigmoid(logits))
            * _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            / _BATCH_SIZE
        )
        np.add.at(weights, feature_indices, values * updates[row_indices])
        bias += updates.sum()
    return weights, float(bias)

"""Sentence-level toxicity detection, trained on document labels by multiple-instance learning.

Each sentence is scored by a logistic model over its lexical features ("cues"): whole words, plus
stems, prefixes and suffixes, which generalise to word forms unseen in training. The document score
is the noisy-OR of its sentence probabilities (Viola, Platt and Zhang, 2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, lit, log, when, xxhash64

from matchledger.llm.batches import group_values, map_texts
from matchledger.llm.fitting import sample_keys, sample_texts, sigmoid
from matchledger.llm.frames import settle, with_struct_fields
from matchledger.llm.simhash import find_near_duplicate_groups
from matchledger.llm.words import (
    PUNCTUATION_TRANSLATION,
    as_bytes,
    split_words,
    text_starts,
)

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5
SAMPLE_ROWS = 30_000
SAMPLE_BYTES = 96 << 20
RELIABILITY = 0.8

# Minimum likelihood-ratio statistic for a cue to be selected (p = 0.001).
_MIN_EVIDENCE = 10.8
_SPARSITY = 0.5
_LEAK = 1e-4
_START_BIAS = -6.0
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3

# Maximum SimHash Hamming distance for near-duplicates. One in 10^11 unrelated pairs is this close.
_NEAR_DUPLICATE_DISTANCE = 6
# Sample weights are rounded to multiples of this so that their sums are exact in any order.
_SAMPLE_WEIGHT_UNIT = 2.0**-30

_SENTENCE_ENDS = list(b".!?\n")
# Common non-ASCII punctuation, keyed by its ASCII replacement.
_WIDE_PUNCTUATION = {".": "。！？…", " ": "\u00a0¡¿«»‘’‚“”„–—、，"}
_AFFIX_LETTERS = (3, 4, 5)
_ENDING_LETTERS = (1, 2, 3)
_CUE_OCCURRENCE_TYPE = pa.struct({"sentence": pa.int32(), "cue": pa.int32()})
_BAG_TYPE = pa.struct(
    {"n_sentences": pa.int64(), "uses": pa.list_(_CUE_OCCURRENCE_TYPE)}
)
_TOXIC_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCORE_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "offending": pa.list_(_TOXIC_SPAN_TYPE)}
)


class ToxicityModel(NamedTuple):
    """Sentence-level logistic model with a log-odds weight per cue and a ``bias`` term.

    In a cue, ``<`` and ``>`` mark word boundaries and ``_`` matches any letter.
    ``reliability`` is the probability that a single toxic sentence makes its document toxic.
    """

    weights: dict[str, float]
    bias: float
    reliability: float = 1.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    reliability: float = RELIABILITY,
) -> ToxicityModel:
    """Fit a sentence-level model from document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a sample of at most ``sample_rows`` labelled documents and ``sample_bytes`` bytes.
    Spark selects the cues significantly associated with the label and reduces each document to its
    per-sentence cue occurrences. Only this reduced data is collected to the driver.

    Near-duplicates with the same label are all used, but are weighted to count as one example.
    Otherwise, neutral words in a heavily duplicated toxic text would be learnt as toxic.

    Because ``reliability`` is below 1, one known toxic term does not fully explain a toxic label,
    so rarer terms that co-occur with it are learnt as well.

    Null labels and labels without a text are ignored. Identical texts are deduplicated into one
    example, which is toxic if any of their labels is. Unless both classes are present, the model
    predicts nothing as toxic.
    """
    if not 0 < reliability < 1:
        raise ValueError("reliability must be above 0 and below 1")
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    sampled = (
        sample_keys(valid_labels, "doc_id", sample_rows)
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    broadcast_labels = broadcast(sampled.toDF("doc_id", "toxic"))
    labelled = docs.select("doc_id", "text").join(broadcast_labels, "doc_id")
    deduplicated = settle(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    examples = _with_sample_weights(
        sample_texts(deduplicated, sample_rows, sample_bytes)
    )

    llr_by_cue = _select_cues(examples)
    if not llr_by_cue:
        return ToxicityModel({}, _START_BIAS)
    cues = pa.array(list(llr_by_cue), pa.string())
    bag = map_texts(lambda: lambda texts: _Sentences(texts).bags(cues), _BAG_TYPE)
    bags = examples.select("doc_id", "toxic", "share", bag.alias("bag")).toArrow()
    _, toxic, sample_weights, bags = (
        col.combine_chunks() for col in bags.sort_by("doc_id").columns
    )
    llr_scores = np.array(list(llr_by_cue.values()))
    weights, bias = _fit_noisy_or(
        bags, toxic.to_numpy() == 1, sample_weights.to_numpy(), llr_scores, reliability
    )
    cue_weights = {
        cue: weight for cue, weight in zip(llr_by_cue, weights.tolist()) if weight > 0
    }
    return ToxicityModel(cue_weights, bias, reliability)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    sentence_threshold: float = SENTENCE_THRESHOLD,
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``. Each has a ``score``
    and a zero-based character span from its first word (``start``) through its closing punctuation
    (``end``, exclusive).

    Sentences without cues score 0, so length alone cannot make a document toxic. Null or empty text
    scores 0. Scores depend only on the text, so duplicate texts get the same score.
    """
    cues = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))

    def score_texts(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, cue_idx = sentences.uses(cues)
        matched, inverse = np.unique(sentence_idx, return_inverse=True)
        logits = model.bias + np.bincount(inverse, weights[cue_idx])
        sentence_hazards = _hazard(logits, model.reliability)
        hazards = np.bincount(sentences.owners[matched], sentence_hazards, len(texts))
        is_toxic = sigmoid(logits) >= sentence_threshold
        fields = [*sentences.spans(matched[is_toxic]), sigmoid(logits[is_toxic])]
        toxic_spans = pa.StructArray.from_arrays(fields, type=_TOXIC_SPAN_TYPE)
        spans_by_text = group_values(
            sentences.owners[matched[is_toxic]], len(texts), toxic_spans
        )
        return pa.StructArray.from_arrays(
            [1 - np.exp(-hazards), spans_by_text], type=_SCORE_RESULT_TYPE
        )

    scored = with_struct_fields(
        docs, map_texts(lambda: score_texts, _SCORE_RESULT_TYPE)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


class _Sentences:
    """A chunk of texts split into sentences. ``words`` treats each sentence as a separate text."""

    def __init__(self, texts: pa.Array):
        encoded = as_bytes(texts)
        self._bytes = data = b"\n".join([*encoded, b""])
        for ascii_mark, marks in _WIDE_PUNCTUATION.items():
            for mark in map(str.encode, marks):
                data = data.replace(mark, ascii_mark.encode().rjust(len(mark)))
        words = split_words([data], PUNCTUATION_TRANSLATION)
        terminators = np.flatnonzero(
            np.isin(np.frombuffer(data, np.uint8), _SENTENCE_ENDS, kind="sort")
        )
        words_before = np.searchsorted(words.starts, terminators)
        is_sentence_end = np.diff(words_before, prepend=0) > 0
        self._stops = terminators[is_sentence_end]
        self._text_starts = text_starts(encoded)
        self.words = words._replace(bounds=np.append(0, words_before[is_sentence_end]))
        self.owners = np.searchsorted(self._text_starts, self._stops, "right") - 1
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of the given sentences within their texts."""
        data = np.frombuffer(self._bytes, np.uint8)
        terminators = self._stops[sentence_idx]
        text_idx = self.owners[sentence_idx]
        first_word = self.words.bounds[sentence_idx]
        ends = terminators + (data[terminators] != ord("\n"))
        offsets = np.array(
            [self._text_starts[text_idx], self.words.starts[first_word], ends]
        )
        continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        text_offset, start, end = offsets - np.searchsorted(continuation_bytes, offsets)
        return start - text_offset, end - text_offset

    def all_cues(self) -> pa.Array:
        """Return the distinct cues in each text."""
        cues_by_type = list(self._word_cues())
        cues = pa.concat_arrays(cues_by_type).dictionary_encode()
        cues_by_word = cues.indices.to_numpy().reshape(len(cues_by_type), -1)
        text_idx, word_ids = _distinct_pairs(
            self.owners[self.words.owners], self.words.ids
        )
        text_idx, cue_idx = _distinct_pairs(text_idx, cues_by_word[:, word_ids])
        return group_values(text_idx, len(self.counts), cues.dictionary.take(cue_idx))

    def uses(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs for occurrences of ``cues``."""
        cues_by_word = np.array(
            [pc.index_in(arr, cues).fill_null(-1) for arr in self._word_cues()]
        )
        matched = np.flatnonzero((cues_by_word >= 0).any(axis=0)[self.words.ids])
        cue_idx = cues_by_word[:, self.words.ids[matched]]
        sentence_idx = np.broadcast_to(self.words.owners[matched], cue_idx.shape)
        return _distinct_pairs(sentence_idx[cue_idx >= 0], cue_idx[cue_idx >= 0])

    def bags(self, cues: pa.Array) -> pa.Array:
        """Return each text's sentence count and cue occurrences, indexing its sentences from 0."""
        sentence_idx, cue_idx = self.uses(cues)
        text_idx = self.owners[sentence_idx]
        fields = np.array(
            [sentence_idx - np.searchsorted(self.owners, text_idx), cue_idx], np.int32
        )
        occurrences = pa.StructArray.from_arrays(
            list(fields), type=_CUE_OCCURRENCE_TYPE
        )
        occurrences_by_text = group_values(text_idx, len(self.counts), occurrences)
        return pa.StructArray.from_arrays(
            [self.counts, occurrences_by_text], type=_BAG_TYPE
        )

    def _word_cues(self) -> Iterator[pa.Array]:
        """Yield one array per cue type, with an entry for each vocabulary word."""
        lowercased = pc.utf8_lower(self.words.vocabulary.cast(pa.string()))
        delimited = pc.binary_join_element_wise("<", lowercased, ">", "")
        yield delimited
        for length in _AFFIX_LETTERS:
            yield pc.utf8_slice_codeunits(delimited, 0, length + 1)
            yield pc.utf8_slice_codeunits(delimited, -length - 1)
        for length in _ENDING_LETTERS:
            stems = pc.utf8_slice_codeunits(delimited, 0, -length - 1)
            yield pc.binary_join_element_wise(stems, "_" * length + ">", "")


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(first << 32 | second, axis=None)
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], 1 << 32)


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a text hash (``doc_id``) and a sample weight (``share``) to each distinct text.

    Weights sum to 1 per near-duplicate group and label. Labels are weighted separately because the
    difference between two near-duplicates may be the toxic term itself.
    """
    keyed = examples.withColumn("doc_id", xxhash64("text"))
    groups = find_near_duplicate_groups(
        keyed, max_distance=_NEAR_DUPLICATE_DISTANCE
    ).drop("fingerprint")
    members = keyed.select("doc_id", "toxic").join(broadcast(groups), "doc_id")
    weight = F.round(1 / count("*") / _SAMPLE_WEIGHT_UNIT) * _SAMPLE_WEIGHT_UNIT
    group_weights = members.groupBy("component_id", "toxic").agg(weight.alias("share"))
    sample_weights = members.join(broadcast(group_weights), ["component_id", "toxic"])
    return keyed.join(
        broadcast(settle(sample_weights.select("doc_id", "share"))), "doc_id"
    )


def _select_cues(examples: DataFrame) -> dict[str, float]:
    """Return cues found mostly in toxic documents, with their log-likelihood ratio (LLR) scores."""
    counts = F.sum("share").alias("total"), F.sum(
        F.col("share") * F.col("toxic")
    ).alias("toxic")
    n_total, n_toxic = (n or 0 for n in examples.agg(*counts).first())

    def log_likelihood(toxic: Column, total: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / total)).otherwise(0) for n in (toxic, total - toxic)
        )
        return sum(terms)

    toxic, total = F.col("toxic"), F.col("total")
    split_loglik = log_likelihood(toxic, total) + log_likelihood(
        n_toxic - toxic, n_total - total
    )
    llr = 2 * (split_loglik - log_likelihood(lit(n_toxic), lit(n_total)))
    cues = map_texts(
        lambda: lambda texts: _Sentences(texts).all_cues(), pa.list_(pa.string())
    )
    selected = (
        examples.select("toxic", "share", cues.alias("cues"))
        .select("toxic", "share", explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(*counts)
        .filter(toxic / total > (1 + n_toxic / max(n_total, 1)) / 2)
        .select("cue", llr.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    return dict(sorted(selected.collect()))


def _hazard(logits: np.ndarray, reliability: float) -> np.ndarray:
    """Return the negative log-probability that a sentence does not make its document toxic."""
    return -np.log(1 - reliability + reliability * sigmoid(-logits))


def _hazard_gradient(logits: np.ndarray, reliability: float) -> np.ndarray:
    non_toxic_term = reliability * sigmoid(-logits)
    return sigmoid(logits) * non_toxic_term / (1 - reliability + non_toxic_term)


def _fit_noisy_or(
    bags: pa.StructArray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    llr_scores: np.ndarray,
    reliability: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and a bias by maximising the likelihood of the document labels.

    Cues with less than half the highest LLR score get an L1 penalty that grows as the score falls,
    which zeroes out words that merely co-occur with toxic terms. Updates are scaled as in RMSprop.
    """
    n_sentences, occurrences = bags.flatten()
    sentence_pos, cue_idx = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    parent_idx = occurrences.value_parent_indices().to_numpy()
    sentence_keys, sentence_idx = np.unique(
        parent_idx << 32 | sentence_pos, return_inverse=True
    )
    doc_idx = sentence_keys >> 32
    n_without_cue = n_sentences.to_numpy() - np.bincount(
        doc_idx, minlength=len(is_toxic)
    )
    penalty = _SPARSITY * np.maximum(1 / llr_scores - 2 / llr_scores.max(), 0)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        logits = bias + np.bincount(sentence_idx, weights[cue_idx])
        hazards = np.bincount(doc_idx, _hazard(logits, reliability), len(is_toxic))
        hazards += n_without_cue * _hazard(bias, reliability) + _LEAK
        d_hazards = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        d_logits = d_hazards[doc_idx] * _hazard_gradient(logits, reliability)
        d_weights = np.bincount(cue_idx, d_logits[sentence_idx], len(weights)) + penalty
        d_bias = d_logits.sum() + d_hazards @ n_without_cue * _hazard_gradient(
            bias, reliability
        )
        return np.append(d_weights, d_bias)

    params = np.append(np.zeros(len(llr_scores)), _START_BIAS)
    square_avg = np.zeros_like(params)
    for step in range(_TRAINING_STEPS):
        grad = compute_gradient(params[:-1], params[-1])
        square_avg = 0.8 * square_avg + 0.2 * grad**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * grad
            / np.sqrt(square_avg + 1e-30)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])

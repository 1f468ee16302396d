"""Test the quality and toxicity classifiers on held-out rows. All examples are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchledger.llm import quality, toxicity
from matchledger.llm.fitting import sample_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import collect_rows

TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word}{'#$%'[len(word) % 3] * 3}" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:8] for _ in range(len(words) // 8)),
)


def generate_mixed_quality_texts(seed, n_docs):
    rng = random.Random(seed)
    labels = [rng.random() < 0.8 for _ in range(n_docs)]
    texts = (
        generate_prose(rng, rng.randint(5 if is_clean else 40, 300))
        for is_clean in labels
    )
    return [
        t if is_clean else rng.choice(TEXT_CORRUPTIONS)(t.split())
        for t, is_clean in zip(texts, labels)
    ], labels


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [*generate_mixed_quality_texts(1, 400)[0], *EDGE_CASE_TEXTS]
    return quality.fit_quality_model(with_clashing_columns(documents(spark, texts)))


def test_quality_model_classifies_unseen_documents(spark, quality_model):
    texts, labels = generate_mixed_quality_texts(2, 300)
    scored = quality.score_quality(documents(spark, texts), quality_model).orderBy(
        "doc_id"
    )
    assert [row.keep for row in scored.collect()] == labels


def test_label_model_detects_random_labelling_function(spark):
    texts, labels = generate_mixed_quality_texts(3, 400)
    labelling_functions = {
        "coin": quality.LabellingFunction("n_words % 2 = 0", "true"),
        **quality.LABELLING_FUNCTIONS,
    }
    model = quality.fit_label_model(documents(spark, texts), labelling_functions)
    assert model.accuracies["coin"] == pytest.approx(0.5, abs=0.08)
    assert model.accuracies["plain_words"] > 0.95
    assert model.prior == pytest.approx(np.mean(labels), abs=0.02)


def test_quality_filter_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    docs = documents(
        spark, [generate_prose(rng, rng.randint(1, 200)) for _ in range(100)]
    )
    assert (
        quality.drop_low_quality(docs, quality.fit_quality_model(docs)).count() == 100
    )


def test_quality_scoring_handles_edge_case_rows(spark, quality_model):
    texts = [*EDGE_CASE_TEXTS, *[generate_prose(random.Random(5), 50_000)] * 2]
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    scores = collect_rows(
        quality.score_quality(docs, quality_model).select("text", "score")
    )
    assert len(scores) == len(texts) and len(set(scores)) == len(texts) - 1
    assert all(
        0 < score <= 1 if text and text.strip() else score == 0
        for text, score in scores
    )
    assert dict(scores)[texts[-1]] > 0.9
    assert_extra_columns_unchanged(quality.drop_low_quality(docs, quality_model))


def test_quality_model_fitted_on_empty_corpus_keeps_non_blank_text(spark):
    model = quality.fit_quality_model(documents(spark, []))
    assert collect_rows(quality.score_quality(documents(spark, []), model)) == []
    assert collect_rows(quality.score_quality(documents(spark, ["a"]), model)) == [
        (0, "a", 0.5, True)
    ]


@pytest.mark.parametrize(
    ("max_texts", "max_bytes", "most"), [(200, 10**6, 200), (999, 3000, 300)]
)
def test_sample_size_approaches_limit_and_counts_duplicates_once(
    spark, max_texts, max_bytes, most
):
    docs = documents(spark, [f"{n:010}" for n in range(1000)] * 3)
    assert 0.85 * most < sample_texts(docs, max_texts, max_bytes).count() / 3 <= most


def generate_toxic_texts(seed, n_docs, suffixes):
    """Yield each text with its single toxic sentence, or with None if it has none."""
    rng = random.Random(seed)
    for _ in range(n_docs):
        insult = (
            f"Zork{rng.choice(suffixes)} {generate_prose(rng, 4)}"
            if rng.random() < 0.2
            else None
        )
        before, after = (generate_prose(rng, rng.randint(1, 150)) for _ in range(2))
        yield f"Déjà «vu»。{before} {insult or ''}\n{after}", insult


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts, insults = zip(*generate_toxic_texts(1, 400, ["o", "ish", "ers", "y", "ant"]))
    labels = [(n, int(insult is not None)) for n, insult in enumerate(insults)]
    noisy_labels = [(n, 1) for n, toxic in labels[:4] if not toxic]
    edge_case_labels = [(None, 1), (5, None), (400, 1), (9999, 1), *labels[:50]]
    docs = with_clashing_columns(documents(spark, [*texts, None]))
    labels_df = spark.createDataFrame(
        labels + noisy_labels + edge_case_labels, "doc_id long, toxic int"
    )
    return toxicity.fit_toxicity_model(docs, labels_df)


def test_detects_and_locates_unseen_insult_variants(spark, toxicity_model):
    texts, insults = zip(*generate_toxic_texts(2, 200, ["ed", "ing", "o"]))
    scored = toxicity.score_toxicity(documents(spark, texts), toxicity_model).orderBy(
        "doc_id"
    )
    for row, insult in zip(scored.collect(), insults, strict=True):
        assert row.predicted == (insult is not None)
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert flagged_sentences == ([insult] if insult else [])


def fit_model_on_examples(spark, examples):
    texts, labels = zip(*examples)
    labels_df = spark.createDataFrame(
        list(enumerate(map(int, labels))), "doc_id long, toxic int"
    )
    return toxicity.fit_toxicity_model(documents(spark, texts), labels_df)


def generate_rare_words(rng, n_words):
    """Generate synthetic words of nine random letters."""
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(n_words)]


def test_toxicity_model_learns_large_insult_vocabulary(spark):
    rng = random.Random(6)
    insults = generate_rare_words(rng, 400)
    examples = [
        (f"{generate_prose(rng, 12)} {insult}.", True) for insult in insults * 5
    ]
    model = fit_model_on_examples(
        spark, examples + [(generate_prose(rng, 12), False) for _ in range(6000)]
    )
    scored = toxicity.score_toxicity(documents(spark, insults), model)
    assert scored.filter("predicted = 1").count() == len(insults)


def test_near_duplicate_toxic_examples_cause_no_misclassification(spark):
    rng = random.Random(7)
    benign_words = generate_rare_words(rng, 1400)
    near_duplicates = [
        " ".join([*benign_words[:i], replacement, *benign_words[i + 1 :]]) + ". Zorko."
        for i, replacement in zip(range(0, 1400, 14), generate_rare_words(rng, 100))
    ]
    texts, insults = zip(*generate_toxic_texts(1, 600, ["o", "ish", "ers"]))
    texts = [
        text.replace("Zork", "Grumph") if n % 2 else text
        for n, text in enumerate(texts)
    ]
    examples = [(text, insult is not None) for text, insult in zip(texts, insults)]
    model = fit_model_on_examples(
        spark, examples[:400] + [(text, True) for text in near_duplicates]
    )

    benign_excerpts = [
        (" ".join(benign_words[i : i + 100]), False) for i in range(0, 1400, 100)
    ]
    held_out, labels = zip(*examples[400:], *benign_excerpts)
    scored = toxicity.score_toxicity(documents(spark, held_out), model).orderBy(
        "doc_id"
    )
    assert tuple(row.predicted == 1 for row in scored.collect()) == labels


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = toxicity.ToxicityModel({"<meh>": 4.0}, bias=-4.0)
    docs = documents(spark, ["Fine. Meh, meh!", "MEH\nfine? Meh"])
    first, second = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert (first.score, first.predicted) == (pytest.approx(0.5), 0)
    assert (second.score, second.predicted) == (pytest.approx(0.75), 1)
    assert [(span.start, span.end) for span in second.offending] == [(0, 3), (10, 13)]


def test_stem_matches_same_length_suffixes_and_scores_accumulate(spark):
    model = toxicity.ToxicityModel({"<zork__>": 80.0}, bias=-40.0, reliability=0.8)
    docs = documents(spark, ["Zorked.", "Zorkée! You zorker.", "Zork zorky zorking."])
    scored = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.score for row in scored] == pytest.approx([0.8, 0.96, 0])


def test_long_and_edge_case_texts_cause_no_false_positives(spark, toxicity_model):
    long_text = generate_prose(random.Random(3), 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, f"{long_text} You zorko."]
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    scored = toxicity.score_toxicity(docs, toxicity_model)
    predictions = collect_rows(scored.select("text", "score", "predicted"))
    assert len(predictions) == len(texts)
    assert all(
        flagged if text == texts[-1] else score == 0
        for text, score, flagged in predictions
    )
    assert_extra_columns_unchanged(scored, ["score"])


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_toxicity_is_zero_without_both_label_classes(spark, labels):
    docs = documents(spark, ["one", "two"])
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels_df)
    assert collect_rows(toxicity.score_toxicity(docs, model).select("score")) == [
        (0.0,),
        (0.0,),
    ]
    assert collect_rows(toxicity.score_toxicity(documents(spark, []), model)) == []

"""Tests for the toxicity and quality classifiers. All insults and spam are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df, prose
from tickerloom.llm import quality, toxicity
from tickerloom.llm.convolution import NetworkSettings, TextNetwork
from tickerloom.llm.samples import SampleLimits, draw_labelled_sample, sigmoid
from tickerloom.llm.text_statistics import text_statistics

INSULTS = ["grobnik", "Zwörg", "flarp"]


def insulting(random, n_words):
    words = [*prose(random, n_words).split(), *random.choices(INSULTS, k=2)]
    return " ".join(random.sample(words, len(words)))


def spam(random, n_words):
    text = prose(random, n_words)
    return random.choice(
        [text.upper(), text.replace(" ", " | "), f"{prose(random, 6)}\n" * 12]
    )


def make_labelled_docs(spark, random, make_positive, make_negative, n_docs):
    """Build labelled documents; every fifth text comes from ``make_positive`` and has label 1."""
    labels = [int(i % 5 == 0) for i in range(n_docs)]
    texts = [
        (make_positive if label else make_negative)(random, random.randint(20, 120))
        for label in labels
    ]
    return (
        make_docs_df(spark, texts),
        make_df(spark, "doc_id long, y int", list(enumerate(labels))),
        labels,
    )


@pytest.fixture(scope="module")
def network(spark):
    docs, labels_df, _ = make_labelled_docs(spark, Random(1), insulting, prose, 300)
    return toxicity.train_toxicity_model(docs, labels_df, "y")


@pytest.fixture(scope="module")
def rules(spark):
    docs, labels_df, _ = make_labelled_docs(spark, Random(1), prose, spam, 300)
    return quality.train_quality_model(docs, labels_df, "y")


def test_toxicity_model_classifies_held_out_texts(spark, network):
    docs, _, labels = make_labelled_docs(spark, Random(2), insulting, prose, 200)
    scores = collect_by_doc_id(toxicity.score_toxicity(docs, network), "score")
    assert [score >= 0.5 for score in scores] == labels


def test_detects_insult_at_end_of_long_text_without_affecting_adjacent_rows(network):
    long_text = prose(Random(3), 60_000)
    texts = ["kalo", f"{long_text} GROBNIK flarp!", "", long_text, None]
    scores = network.probabilities(pa.array(texts))
    assert (scores >= 0.5).tolist() == [False, True, False, False, False]
    unbatched_scores = [
        network.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-6)


def test_network_gradients_match_finite_differences():
    network = TextNetwork(NetworkSettings(table_bits=6), 0.3)
    rng = np.random.default_rng(0)
    network.embeddings[1:] = rng.normal(size=network.embeddings[1:].shape)
    texts = pa.array(["ka lo mi tu ne", "sa ri", ""])
    labels = np.array([1, 0, 1])
    token_ids, offsets = network.encode(texts)
    dense_grads, sparse_indices, sparse_grads = network.gradients(
        np.split(token_ids, offsets[1:-1]), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, sparse_indices, sparse_grads)
    embedding_grads[0] = 0

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in [
        *zip(network.dense_weights, dense_grads),
        (network.embeddings, embedding_grads),
    ]:
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.02
        )


def test_calibrates_threshold_per_language_with_enough_labels(spark):
    scores = {
        "low": (0.1, 0.3),
        "high": (0.7, 0.9),
        "usual": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, pair[y], y)
        for lang, pair in scores.items()
        for y in (0, 1)
        for _ in range(10)
    ]
    rows = [
        (i, *row) for i, row in enumerate([*rows, ("rare", 0.2, 1), ("rare", 0.1, 0)])
    ]
    scored_df = make_df(
        spark, "doc_id long, lang string, score double, toxic int", rows
    )
    thresholds = toxicity.calibrate_thresholds(scored_df, scored_df)
    assert thresholds == pytest.approx({"low": 0.3, "high": 0.705, "usual": 0.5})
    misclassified_df = toxicity.flag_toxic(scored_df, thresholds).where(
        "flagged != (toxic = 1)"
    )
    assert collect_sorted_rows(
        misclassified_df.select("lang", "threshold").distinct()
    ) == [(None, 0.5), ("rare", 0.5)]
    assert collect_sorted_rows(
        toxicity.flag_toxic(scored_df, {}).select("threshold").distinct()
    ) == [(0.5,)]


def test_quality_model_classifies_held_out_prose_and_spam(spark, rules):
    docs, _, labels = make_labelled_docs(spark, Random(2), prose, spam, 200)
    assert [
        score >= 0.5
        for score in collect_by_doc_id(quality.score_quality(docs, rules), "score")
    ] == labels


def test_lasso_prunes_most_rules(spark, rules):
    docs, labels_df, _ = make_labelled_docs(spark, Random(1), prose, spam, 300)
    unpenalised = quality.train_quality_model(docs, labels_df, "y", penalty=0)
    assert 0 < len(rules.weights) < len(unpenalised.weights) / 2
    assert str(rules).count(" if ") == len(rules.weights)


def test_compiled_rule_scores_match_direct_evaluation(spark, rules):
    texts = (
        [spam(Random(seed), 30) for seed in range(10)]
        + EDGE_CASE_TEXTS
        + [prose(Random(1), 50_000)]
    )
    statistics = text_statistics(pa.array(texts))
    logits = rules.intercept + sum(
        weight * np.all([condition.holds(statistics) for condition in rule], axis=0)
        for rule, weight in rules.weights.items()
    )
    scored_df = quality.score_quality(make_docs_df(spark, texts), rules)
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(sigmoid(logits))


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(pa.array(["Äb 12 |\nÄb 12 |\nend.", None]))
    assert not any(values[1] for values in statistics.values())
    assert {name: values[0] for name, values in statistics.items()} == {
        "n_words": 7,
        "mean_word_length": 2,
        "words_per_line": 7 / 3,
        "letter_share": 7 / 14,
        "capital_share": 2 / 7,
        "digit_share": 4 / 14,
        "punctuation_share": 1 / 14,
        "symbol_share": 2 / 14,
        "letterless_word_share": 4 / 7,
        "distinct_word_share": 4 / 7,
        "top_word_share": 2 / 7,
        "repeated_trigram_share": 1 / 5,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }


def test_sample_is_bounded_deduplicated_and_independent_of_ids(spark):
    texts = [f"text {i % 30:03d}" for i in range(90)]
    label_rows = [(i, [0, 1, None][i % 3]) for i in range(90)]
    labels_df = make_df(spark, "doc_id long, y int", label_rows * 2)
    docs = make_docs_df(spark, texts)
    row_limited = draw_labelled_sample(docs, labels_df, "y", SampleLimits(rows=4))
    byte_limited = draw_labelled_sample(
        docs.where("doc_id >= 30"), labels_df, "y", SampleLimits(text_bytes=35)
    )
    assert (
        np.bincount(row_limited.labels).tolist() == [4, 4]
        and len(row_limited.texts.unique()) == 8
    )
    assert row_limited.texts == byte_limited.texts and row_limited.prior == 0.5


@pytest.mark.parametrize(
    "train, score",
    [
        (toxicity.train_toxicity_model, toxicity.score_toxicity),
        (quality.train_quality_model, quality.score_quality),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, train, score):
    rows = [(1, None, "old", "a"), (1, None, "old", "a"), (None, "kalo", None, None)]
    docs = make_df(spark, "doc_id long, text string, score string, label string", rows)
    labels_df = make_df(spark, "doc_id long, y int", [(1, 1), (None, 0)])
    scored_rows = collect_sorted_rows(
        score(docs, train(docs, labels_df, "y")), "label", "score"
    )
    assert scored_rows == [(label, pytest.approx(0.75)) for label in (None, "a", "a")]
    empty_model = train(docs.limit(0), labels_df, "y")
    assert collect_sorted_rows(score(docs, empty_model), "score") == [(0.5,)] * 3
    assert score(docs.limit(0), empty_model).count() == 0

"""Tests for language identification on two synthetic languages."""

from collections import Counter, defaultdict
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, make_docs_df, prose
from tickerloom.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [(prose(rng, 100, lang), lang) for lang in SYLLABLES for _ in range(20)]
    # Add a loanword that resembles the other language, and rows with no training signal.
    rows += [
        ("kalomitune " * 50, "bb"),
        (None, "aa"),
        ("schüberkeit " * 99, None),
        ("1", "ab"),
    ]
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def predicted(model, texts):
    return collect_by_doc_id(
        identify_language(make_docs_df(model.gains.sparkSession, texts), model),
        "lang_pred",
    )


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force_language_id(training, texts):
    """Yield the reference language and score for each text, computed word by word."""
    backoff_levels = []
    for order in (0, 5, 4, 3, 2, 1):
        counts = defaultdict(Counter)
        for text, lang in training.where("lang != 'ab'").dropna().collect():
            counts[lang].update(
                ngram for word in text.split() for ngram in features(word, order)
            )
        min_frequency = min(
            min(counter.values()) / counter.total() for counter in counts.values()
        )
        gains = defaultdict(lambda: np.zeros(2))
        for lang_index, lang in enumerate(SYLLABLES):
            total = counts[lang].total()
            for feature, n in counts[lang].items():
                gains[feature][lang_index] = np.log(10 * n / total / min_frequency)
        backoff_levels.append((order, gains))
    for words in map(str.split, texts):
        word_gains = [
            [[g[f] for f in features(word, n) if f in g] for n, g in backoff_levels]
            for word in words
        ]
        known_gains = [
            np.mean(next(filter(None, levels)), axis=0)
            for levels in word_gains
            if any(levels)
        ]
        logits = sum(known_gains, np.zeros(2)) / len(words) ** 0.5
        normalizer = np.exp(logits - logits.max()).sum()
        yield list(SYLLABLES)[logits.argmax()], len(known_gains) / len(
            words
        ) / normalizer


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(model):
    texts = ["KALOMITUNE", "kalomitunesaripo", "SCHÜBERKEITACHUNGSTÄ", "qqüqq"]
    assert predicted(model, texts) == ["bb", "aa", "bb", "bb"]


def test_small_model_respects_lookup_limit_and_stays_accurate(training):
    small_model = train_language_model(training, lookup_bytes=640)
    rng = Random(2)
    assert 0 < len(small_model.common) <= 40
    langs = list(SYLLABLES) * 20
    assert predicted(small_model, [prose(rng, 10, lang) for lang in langs]) == langs


def test_counts_are_independent_of_chunk_size(training, model, monkeypatch):
    monkeypatch.setattr("tickerloom.llm.language._COUNTING_BYTES", 1)
    assert collect_sorted_rows(
        train_language_model(training).gains
    ) == collect_sorted_rows(model.gains)


def test_in_memory_and_join_scoring_match_brute_force(large_spark, training, model):
    rng = Random(4)
    texts = [f"{prose(rng, i % 4, 'aa')} {prose(rng, 2, 'bb')}" for i in range(60)]
    texts += [
        "qqüqq",
        "qkaq qqq",
        "qkaloq",
        "qberq",
        "商品 ka",
        *["kalomitunesaripo"] * 2,
    ]
    join_model = train_language_model(
        large_spark.createDataFrame(training.toArrow()), lookup_bytes=0
    )
    in_memory_rows, join_rows = (
        collect_by_doc_id(
            identify_language(make_docs_df(variant.gains.sparkSession, texts), variant),
            "lang_pred",
            "score",
        )
        for variant in (model, join_model)
    )
    assert not len(join_model.common) and in_memory_rows == join_rows
    expected = brute_force_language_id(training, texts)
    assert in_memory_rows == [
        (lang, pytest.approx(score, abs=1e-4)) for lang, score in expected
    ]


def test_filter_rejects_gibberish_and_foreign_text_in_known_alphabet(spark):
    rng = Random(5)
    clean_texts = [prose(rng, size) for size in [1, 2, 5_000, *[40] * 120]]
    gibberish = " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(80))
    foreign_text = " ".join(
        f"{word}a" for word in prose(rng, 600, "bb").split() if len(word) > 13
    )
    rows = [
        (doc_id, text, "aa")
        for doc_id, text in enumerate([*clean_texts, gibberish, foreign_text])
    ]
    docs_df = make_df(spark, "doc_id long, text string, lang string", rows)
    assert (
        collect_by_doc_id(
            filter_by_language(docs_df, train_language_model(docs_df)), "text"
        )
        == clean_texts
    )


def test_filter_keeps_other_documents_when_one_long_text_dominates(spark):
    rows = [(0, "word " * 50_000, "aa"), (1, prose(Random(6), 200), "aa")]
    docs_df = make_df(spark, "doc_id long, text string, lang string", rows)
    assert (
        collect_sorted_rows(filter_by_language(docs_df, train_language_model(docs_df)))
        == rows
    )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rng = Random(3)
    mixed_text = f"{prose(rng, 5_000, 'aa')} {prose(rng, 40_000, 'bb')}"
    texts = [mixed_text, "商品", None, "", "12 ?!", "́"]
    rows = collect_by_doc_id(
        identify_language(make_docs_df(spark, texts), model), "lang_pred", "score"
    )
    assert rows == [("bb", 1.0), ("aa", 0.0), *[("und", 0.0)] * 4]


def test_filter_preserves_row_values_and_fills_null_language(spark, model):
    rows = [("kalo mitu", None, 1), *[("keitung", "xx", None)] * 2]
    rows += [("商品", "aa", 3), (None, "aa", 4)]
    docs_df = make_df(spark, "text string, lang string, score int", rows)
    assert collect_sorted_rows(filter_by_language(docs_df, model)) == [
        ("kalo mitu", "aa", 1),
        *rows[1:3],
    ]
    assert collect_sorted_rows(filter_by_language(docs_df, model, ["bb"])) == rows[1:3]
    assert filter_by_language(docs_df.limit(0), model).count() == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark, training):
    empty_model = train_language_model(training.limit(0))
    assert predicted(empty_model, ["kalo", ""]) == ["und", "und"]
    assert collect_sorted_rows(
        filter_by_language(make_docs_df(spark, ["kalo", "1"]), empty_model)
    ) == [(0, "kalo")]

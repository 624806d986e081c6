"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A known word is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, at the longest length with a match.

The model is a table of every word and n-gram in the training texts. The most frequent words are
shipped to the scan tasks as an in-memory lookup, and the rest are resolved by joins. Scores are
summed as integers, so the result is independent of both that split and the partitioning.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    exp,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    ranges_to_mask,
    expand_groups,
    mix64,
    factorize_rows,
    sizes_to_group_ids,
    reduce_groups,
)
from tickerloom.llm.frames import (
    CHUNK_BYTES,
    ColumnArrays,
    rebatch,
    materialise,
    materialise_with_cleanup,
    repartition_if_small,
    make_temp_column_name,
    sanitise_text,
    with_computed_columns,
)
from tickerloom.llm.words import LETTER, MARK, TextBuffer, WordSpans, hash_byte_ranges
from tickerloom.operators.skew import join_skewed

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
LOOKUP_BYTES = 16 * 2**20
MIN_SCORE = 0.3
MIN_FAMILIARITY = 0.1
# Minimum relative frequency of a stopword, which limits each language to 1,000 stopwords.
STOPWORD_FREQUENCY = 0.001
# With fewer training texts, a single text may dominate a language's most frequent words.
MIN_TEXTS = 100

# Words are level 0 of the model; an n-gram's level is its length.
_WORD_LEVEL = 0
# Smoothing: a feature unseen in a language is this many times rarer than the rarest at its level.
_UNSEEN_FACTOR = 10
_GAIN_SCALE = 2**16
# Stopword pseudocount added to every text, since a short text may have none by chance.
_STOPWORD_WEIGHT = 2
# Counting uses about twenty times this much memory; Spark pre-aggregates chunks before the shuffle.
_COUNTING_BYTES = 2 * 2**20
_SCAN_SCHEMA = (
    "has_letter boolean, n_words long, n_everyday long, n_known long, "
    "rare array<struct<feature: long, word: binary>>"
)


class LanguageModel(NamedTuple):
    """Per-language log-likelihood gain of each known word and n-gram over an unseen feature.

    ``gains`` has ``level``, the ``feature`` hash and one column per entry in ``languages``.
    ``common`` is an in-memory copy of its most frequent words. ``everyday`` holds the stopwords of
    all languages, and ``everyday_shares`` each language's rate of its own stopwords.
    """

    languages: list[str]
    gains: DataFrame
    common: pa.Table
    everyday: np.ndarray
    everyday_shares: list[float]

    @property
    def columns(self) -> list[str]:
        return self.common.column_names[1:]

    def at_level(self, level: int) -> DataFrame:
        return self.gains.where(col("level") == level).select("feature", *self.columns)


def train_language_model(
    docs: DataFrame, lookup_bytes: int = LOOKUP_BYTES
) -> LanguageModel:
    """Train a model on the word and n-gram counts of ``text`` in all rows with a non-null ``lang``.

    Words are lowercased runs of letters and marks. Duplicate rows are counted each time, and
    languages with no words are excluded. ``lookup_bytes`` limits the size of the in-memory word
    lookup and does not affect results.
    """
    lang = col("lang").cast("string")
    n_texts = dict(docs.where(isnotnull("lang")).groupBy(lang).count().collect())
    columns = {name: f"language_{i}" for i, name in enumerate(sorted(n_texts))}
    labelled = (
        repartition_if_small(docs)
        .where(isnotnull("lang"))
        .select(lang, sanitise_text().alias("text"))
    )
    words = labelled.mapInArrow(_count_words, "lang string, word binary, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = words.mapInArrow(
        _count_features, "lang string, level int, feature long, n long"
    )
    lang_aggs = (
        F.sum(when(lang == name, col("n"))).alias(columns[name]) for name in columns
    )
    counts = counts.groupBy("level", "feature").agg(
        F.sum("n").alias("total"), *lang_aggs
    )
    counts = materialise(counts, "features")

    totals, scales = _compute_scales(counts, list(columns.values()))
    columns = {name: column for name, column in columns.items() if totals[column] > 0}
    gains = counts.withColumns(
        {name: _compute_gain(name, scales[name]) for name in columns.values()}
    )
    is_word = col("level") == _WORD_LEVEL
    max_words = lookup_bytes // (8 + 4 * len(columns))
    common_words = gains.where(
        is_word
        & (col("total") > _find_count_threshold(counts.where(is_word), max_words))
    )
    common_words = common_words.select("feature", *columns.values()).toArrow()
    stopwords, stopword_rates = _find_stopwords(
        counts.where(is_word), totals[list(columns.values())]
    )
    stopword_rates = [
        rate * (n_texts[name] >= MIN_TEXTS)
        for name, rate in zip(columns, stopword_rates)
    ]
    return LanguageModel(list(columns), gains, common_words, stopwords, stopword_rates)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity`` columns, computed only from the full ``text``.

    The score is the language's probability times the fraction of words the model can score.
    Familiarity is the ratio of the text's stopword count to the count expected in that language:
    near 1 for prose, and near 0 for gibberish and for languages the model was not trained on.
    It is 1 for a language with fewer than ``MIN_TEXTS`` training texts.

    Null texts and texts without letters get ``und`` and zeros, as does every text if the model is
    empty. Ties go to the first language in sort order. The output has one row per input row,
    including duplicates, so empty input gives empty output. Other columns pass through, nulls
    included, unless an added column has the same name.
    """
    predictions = materialise_with_cleanup(
        docs.sparkSession,
        "languages",
        lambda: _predict_languages(docs, model).distinct(),
    )
    joined, prediction_col = _join_predictions(docs, predictions)
    output_cols = {
        field: col(prediction_col)[field]
        for field in ("lang_pred", "score", "familiarity")
    }
    return joined.withColumns(output_cols).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Keep rows that meet both thresholds and whose predicted language is in ``languages``, if given.

    A null ``lang`` is filled with the predicted language; all other values are unchanged. An empty
    model cannot make predictions, so it only drops texts without letters. See
    :func:`identify_language` for other edge cases.
    """
    if not model.languages:
        return docs.where(sanitise_text().rlike(r"\p{L}"))
    is_accepted = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted &= (col("score") >= min_score) & (col("familiarity") >= min_familiarity)

    def compute_changes() -> DataFrame:
        """Return only rows to drop or fill ``lang`` for. If there are few, the join avoids shuffling text."""
        predictions = _predict_languages(
            docs, model, unnamed=isnull("lang")
        ).withColumn("stays", is_accepted)
        predictions = predictions.where(col("unnamed") | ~col("stays"))
        return predictions.select("identity", "lang_pred", "stays").distinct()

    joined, prediction_col = _join_predictions(
        docs, materialise_with_cleanup(docs.sparkSession, "languages", compute_changes)
    )
    filtered = joined.where(coalesce(col(prediction_col).stays, lit(True)))
    return filtered.withColumn(
        "lang", coalesce("lang", col(prediction_col).lang_pred)
    ).drop(prediction_col)


def _compute_scales(
    counts: DataFrame, columns: list[str]
) -> tuple[pd.Series, pd.DataFrame]:
    """Return each language's word count and per-level likelihood ratio of one occurrence to an unseen feature."""
    aggs = (
        array(*map(agg_func, columns)).cast("array<long>")
        for agg_func in (F.sum, F.min)
    )
    totals, min_counts = np.full((2, MAX_NGRAM_LENGTH + 1, len(columns)), np.nan)
    for level, *values in counts.groupBy("level").agg(*aggs).collect():
        totals[level], min_counts[level] = np.array(values, float)
    min_frequency = np.fmin.reduce(
        min_counts / totals, axis=1, keepdims=True, initial=1
    )
    scales = np.nan_to_num(_UNSEEN_FACTOR / min_frequency / totals)
    return pd.Series(totals[_WORD_LEVEL], columns), pd.DataFrame(
        scales, columns=columns
    )


def _compute_gain(count_col: str, scales: pd.Series) -> Column:
    gain = log(col(count_col) * get(lit(scales.tolist()), "level"))
    return coalesce((gain * _GAIN_SCALE).cast("int"), lit(0))


def _find_count_threshold(words: DataFrame, max_words: int) -> int:
    """Return the lowest count that at most ``max_words`` words exceed.

    The histogram is safe to collect: n occurrences yield fewer than sqrt(2n) distinct counts.
    """
    histogram = (
        words.groupBy("total").count().toArrow().sort_by([("total", "descending")])
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_words
    return int(histogram["total"].to_numpy()[exceeds_limit].max(initial=0))


def _find_stopwords(
    words: DataFrame, totals: pd.Series
) -> tuple[np.ndarray, list[float]]:
    """Return the stopwords of all languages and each language's rate of its own stopwords."""
    min_counts = (totals * STOPWORD_FREQUENCY).clip(lower=2)
    is_stopword = reduce(
        or_, (col(name) >= n for name, n in min_counts.items()), lit(False)
    )
    stopwords = words.where(is_stopword).toArrow().to_pandas()
    counts = stopwords[totals.index]
    return (
        stopwords["feature"].to_numpy(),
        (counts[counts >= min_counts].sum() / totals).tolist(),
    )


def _document_join_key(docs: DataFrame) -> Column:
    """Build the join key. The text alone determines the prediction; the id avoids skew from duplicates."""
    doc_id = col("doc_id") if "doc_id" in docs.columns else lit(0)
    return struct(xxhash64(doc_id).alias("id"), xxhash64("text").alias("text"))


def _join_predictions(docs: DataFrame, predictions: DataFrame) -> tuple[DataFrame, str]:
    """Left-join predictions onto ``docs`` as a struct column; return the result and that column's name."""
    key_col = make_temp_column_name()
    prediction_col = make_temp_column_name()
    predictions = predictions.select(
        col("identity").alias(key_col), struct("*").alias(prediction_col)
    )
    joined = docs.withColumn(key_col, _document_join_key(docs)).join(
        predictions, key_col, "left"
    )
    return joined.drop(key_col), prediction_col


def _predict_languages(
    docs: DataFrame, model: LanguageModel, **extra_cols: Column
) -> DataFrame:
    """Return each row's ``identity`` join key, ``extra_cols`` and language prediction."""
    keys = [
        column.alias(name)
        for name, column in {"identity": _document_join_key(docs), **extra_cols}.items()
    ]
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "familiarity": 0.0}
    if not model.languages:
        return docs.select(
            *keys, *(lit(value).alias(name) for name, value in defaults.items())
        )
    scored = _sum_gains(repartition_if_small(docs).select(*keys, "text"), model)
    scored = scored.withColumn("sums", array(*model.columns))
    scored = scored.withColumn("top", array_max("sums"))
    best_position = array_position("sums", col("top")).cast("int")
    n_words = col("n_words")
    # Words are not independent, so evidence is assumed to grow with the square root of the word count.
    temperature = sqrt(n_words) * _GAIN_SCALE
    softmax_sum = aggregate(
        "sums", lit(0.0), lambda acc, gain: acc + exp((gain - col("top")) / temperature)
    )
    expected_stopwords = (
        n_words * element_at(lit(model.everyday_shares), best_position)
        + _STOPWORD_WEIGHT
    )
    prediction_exprs = {
        "lang_pred": element_at(lit(model.languages), best_position),
        "score": col("n_known") / n_words / softmax_sum,
        "familiarity": least(
            (col("n_everyday") + _STOPWORD_WEIGHT) / expected_stopwords, lit(1.0)
        ),
    }
    output_cols = (
        when(col("has_letter"), value).otherwise(defaults[name]).alias(name)
        for name, value in prediction_exprs.items()
    )
    return scored.select("identity", *extra_cols, *output_cols)


def _sum_gains(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its word counts and its total gain in each language."""
    schema = ", ".join([_SCAN_SCHEMA, *(f"{name} long" for name in model.columns)])
    scanned = with_computed_columns(
        texts, _WordScorer(model.common, model.everyday), schema, sanitise_text()
    )
    scanned = scanned.drop("text").withColumn("row", monotonically_increasing_id())
    scanned = materialise(scanned, "scanned")
    rare_words = scanned.select("row", inline("rare"))
    if rare_words.isEmpty():
        return scanned
    gains = _score_with_backoff(rare_words.drop("row").distinct(), model)
    aggs = {"n_known": count(model.columns[0])} | {
        name: F.sum(name) for name in model.columns
    }
    rare_totals = join_skewed(
        rare_words.drop("word"), gains, ["feature"], "left"
    ).groupBy("row")
    rare_totals = rare_totals.agg(
        struct(*(total.alias(name) for name, total in aggs.items())).alias("more")
    )
    totals = {name: col(name) + coalesce(col("more")[name], lit(0)) for name in aggs}
    return scanned.join(rare_totals, "row", "left").withColumns(totals)


def _score_with_backoff(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up gains for distinct ``words``, backing off to shorter n-grams only for unscored words."""
    is_unknown = isnull(model.columns[0])
    all_gains = level_gains = materialise(
        words.join(model.at_level(_WORD_LEVEL), "feature", "left"), "words"
    )
    mean_gains = [floor(avg(name)).cast("int").alias(name) for name in model.columns]
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        unknown_words = level_gains.where(is_unknown).select("feature", "word")
        if unknown_words.isEmpty():
            break
        ngrams = unknown_words.mapInArrow(
            partial(_explode_ngrams, length), "owner long, feature long"
        )
        ngrams = join_skewed(ngrams, model.at_level(length), ["feature"], "left")
        word_gains = ngrams.groupBy(col("owner").alias("feature")).agg(*mean_gains)
        level_gains = materialise(
            unknown_words.join(word_gains, "feature", "left"), "words"
        )
        all_gains = all_gains.unionByName(level_gains)
    return all_gains.where(~is_unknown).drop("word")


class _WordScorer:
    """Sums the gains of each text's common words and collects the remaining words for a join lookup."""

    def __init__(self, common_words: pa.Table, stopwords: np.ndarray):
        self.features = common_words["feature"].to_numpy()
        self.everyday = stopwords
        # A lookup miss has index -1, which selects the appended gain of 0.
        self.gains = {
            name: np.append(common_words[name].to_numpy(), np.int32(0))
            for name in common_words.column_names[1:]
        }

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.features)

    def __call__(self, column: pa.Array) -> ColumnArrays:
        texts = TextBuffer.lower_case(column)
        char_classes = texts.kinds()
        words = texts.runs(char_classes >= MARK)
        codes, features = pd.factorize(
            _make_feature_keys(words.hashes(), _WORD_LEVEL).view(np.int64)
        )
        lookup_indices = self.index.get_indexer(features)[codes]
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_words = to_struct_array(
            feature=features[codes[rare_indices]], word=_take_words(words, rare_indices)
        )
        rare_offsets = np.searchsorted(rare_indices, words.bounds)
        sum_by_text = partial(
            reduce_groups, np.add, bounds=words.bounds, dtype=np.int64
        )
        return {
            name: sum_by_text(gains[lookup_indices])
            for name, gains in self.gains.items()
        } | {
            "has_letter": reduce_groups(np.maximum, char_classes, texts.bounds)
            >= LETTER,
            "n_words": words.counts,
            "n_everyday": sum_by_text(
                np.isin(features, self.everyday, assume_unique=True)[codes]
            ),
            "n_known": words.counts - np.diff(rare_offsets),
            "rare": to_list_array(rare_words, rare_offsets),
        }


def _explode_ngrams(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, "word", CHUNK_BYTES):
        keys, word_indices = _hash_ngrams(chunk["word"], length)
        word_keys = chunk["feature"].take(word_indices)
        yield pa.record_batch({"owner": word_keys, "feature": keys.view(np.int64)})


def _make_feature_keys(hashes: np.ndarray, level: int) -> np.ndarray:
    return mix64(hashes) + np.uint64(level)


def _take_words(words: WordSpans, indices: np.ndarray) -> pa.BinaryArray:
    """Return the words at ``indices``, which must be in ascending order."""
    starts = words.starts[indices]
    ends = words.ends[indices]
    word_bytes = words.texts.codes[ranges_to_mask(starts, ends, len(words.texts.data))]
    return to_binary_array(word_bytes, sizes_to_offsets(ends - starts))


def _hash_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram feature keys and their word indices. Words are space-padded for ``length`` >= 2."""
    padding = int(length > 1)
    texts = TextBuffer.of(
        pc.binary_join_element_wise(b" " * padding, words.cast(pa.binary()), b"")
    )
    char_offsets = np.append(np.flatnonzero(texts.character_starts()), len(texts.data))
    word_offsets = np.searchsorted(char_offsets, texts.bounds)
    word_indices, positions = expand_groups(
        np.maximum(np.diff(word_offsets) + padding - length, 0)
    )
    starts = word_offsets[word_indices] + positions
    hashes = hash_byte_ranges(
        texts.data, char_offsets[starts], char_offsets[starts + length]
    )
    return _make_feature_keys(hashes, length), word_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, "text", _COUNTING_BYTES):
        words = TextBuffer.lower_case(chunk["text"]).letter_words()
        langs = chunk["lang"].dictionary_encode()
        lang_ids = langs.indices.to_numpy()[sizes_to_group_ids(words.counts)]
        codes, first_indices = factorize_rows(
            words.hashes() + lang_ids.astype(np.uint64)
        )
        columns = (
            langs.dictionary.take(lang_ids[first_indices]),
            _take_words(words, first_indices),
            np.bincount(codes),
        )
        yield pa.record_batch(list(columns), ["lang", "word", "n"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, "word", 4 * CHUNK_BYTES):
        texts = TextBuffer.of(chunk["word"])
        langs = chunk["lang"].dictionary_encode()
        for level in range(MAX_NGRAM_LENGTH + 1):
            if level == _WORD_LEVEL:
                hashes = hash_byte_ranges(
                    texts.data, texts.bounds[:-1], texts.bounds[1:] - 1
                )
                keys = _make_feature_keys(hashes, _WORD_LEVEL)
                word_indices = np.arange(len(chunk))
            else:
                keys, word_indices = _hash_ngrams(chunk["word"], level)
            lang_ids = langs.indices.to_numpy()[word_indices]
            codes, first_indices = factorize_rows(
                mix64(keys) + lang_ids.astype(np.uint64)
            )
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(lang_ids[first_indices]),
                    "level": np.full(len(first_indices), level, np.int32),
                    "feature": keys[first_indices].view(np.int64),
                    "n": np.bincount(codes, chunk["n"].to_numpy()[word_indices]).astype(
                        np.int64
                    ),
                }
            )

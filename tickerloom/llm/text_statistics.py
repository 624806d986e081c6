"""Language-agnostic statistics that distinguish prose from lists, markup, all-caps text and spam."""

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import (
    mix64,
    factorize_rows,
    sizes_to_group_ids,
    reduce_groups,
)
from tickerloom.llm.words import (
    CAPITAL,
    DIGIT,
    MARK,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    TextBuffer,
    hash_ngrams,
)

STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` over each full text. Ratios with a zero denominator are 0."""
    texts = TextBuffer.of(column)
    n_texts = len(column)
    char_classes = texts.kinds()
    flat_indices = (
        sizes_to_group_ids(np.diff(texts.bounds)) * (CAPITAL + 1) + char_classes
    )[texts.character_starts()]
    char_counts = (
        np.bincount(flat_indices, minlength=n_texts * (CAPITAL + 1))
        .reshape(n_texts, CAPITAL + 1)
        .T
    )
    n_non_space = char_counts[SPACE + 1 :].sum(axis=0)
    n_letters = char_counts[MARK:].sum(axis=0)

    words = texts.runs(char_classes != SPACE)
    hashes, row_ids = words.hashes(), words.rows()
    n_letterless = np.bincount(
        row_ids[np.maximum.reduceat(char_classes, words.starts) < MARK],
        minlength=n_texts,
    )
    word_ids, first_indices = factorize_rows(mix64(hashes) + row_ids.view(np.uint64))
    distinct_offsets = np.searchsorted(first_indices, words.bounds)
    trigrams, trigram_row_ids, _ = hash_ngrams(hashes, words.counts, 3)

    lines = texts.runs((texts.codes != ord("\n")) & (texts.codes != ord("\r")))
    n_punctuated_lines = np.bincount(
        lines.rows()[char_classes[lines.ends - 1] == PUNCTUATION], minlength=n_texts
    )
    return {
        "n_words": words.counts.astype(float),
        "mean_word_length": _safe_ratio(n_non_space, words.counts),
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "letter_share": _safe_ratio(n_letters, n_non_space),
        "capital_share": _safe_ratio(char_counts[CAPITAL], n_letters),
        "digit_share": _safe_ratio(char_counts[DIGIT], n_non_space),
        "punctuation_share": _safe_ratio(char_counts[PUNCTUATION], n_non_space),
        "symbol_share": _safe_ratio(char_counts[SYMBOL], n_non_space),
        "letterless_word_share": _safe_ratio(n_letterless, words.counts),
        "distinct_word_share": _safe_ratio(np.diff(distinct_offsets), words.counts),
        "top_word_share": _safe_ratio(
            reduce_groups(np.maximum, np.bincount(word_ids), distinct_offsets),
            words.counts,
        ),
        "repeated_trigram_share": _duplicate_ratio(trigrams, trigram_row_ids, n_texts),
        "repeated_line_share": _duplicate_ratio(
            mix64(lines.hashes()), lines.rows(), n_texts
        ),
        "finished_line_share": _safe_ratio(n_punctuated_lines, lines.counts),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(
    hashes: np.ndarray, row_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    _, first_indices = factorize_rows(hashes + row_ids.view(np.uint64))
    total = np.bincount(row_ids, minlength=n_texts)
    return _safe_ratio(
        total - np.bincount(row_ids[first_indices], minlength=n_texts), total
    )

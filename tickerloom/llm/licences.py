"""Licence notice detection using a positional index of each notice's rarest words.

Licence words are weighted by their inverse document frequency (IDF) over the whole corpus. Each
notice is indexed by its highest-IDF words and their positions. Each occurrence of an indexed word
in a text implies a candidate start position for the notice. A candidate supported by all of the
notice's postings is accepted if the required key phrases match exactly and enough of the notice's
weight is found at or near the expected positions.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, col

from tickerloom.llm.arrays import to_list_array, to_struct_array
from tickerloom.llm.frames import (
    CHUNK_BYTES,
    ColumnArrays,
    rebatch,
    repartition_if_small,
    sanitise_text,
    with_computed_columns,
)
from tickerloom.llm.words import TextBuffer, WordSpans


class LicenceNotice(NamedTuple):
    """A licence ``label`` and one ``wording`` of its notice, with key phrases in square brackets."""

    label: str
    wording: str


# Names that identify a licence anywhere in a text.
NAME_NOTICES = (
    LicenceNotice("mit", "[MIT License]"),
    LicenceNotice("apache", "[Apache License]"),
    LicenceNotice("gpl", "[General Public License]"),
)

# Standard notices of widely used licences.
NOTICES = (
    *NAME_NOTICES,
    LicenceNotice("mit", "[SPDX-License-Identifier: MIT]"),
    LicenceNotice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    LicenceNotice("apache", "[SPDX-License-Identifier: Apache]"),
    LicenceNotice("apache", "[apache.org/licenses/LICENSE-2.0]"),
    LicenceNotice("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenceNotice("gpl", "[GNU GPL]"),
    LicenceNotice("lgpl", "GNU [Lesser General Public License]"),
    LicenceNotice("lgpl", "[SPDX-License-Identifier: LGPL]"),
    LicenceNotice("agpl", "GNU [Affero General Public License]"),
    LicenceNotice("agpl", "[SPDX-License-Identifier: AGPL]"),
    LicenceNotice("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenceNotice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenceNotice(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenceNotice("mpl", "[Mozilla Public License]"),
    LicenceNotice("mpl", "[SPDX-License-Identifier: MPL]"),
    LicenceNotice(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    LicenceNotice("cc0", "[CC0 1.0] Universal"),
    LicenceNotice("cc-by", "[CC BY 4.0]"),
    LicenceNotice("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenceNotice("cc-by-sa", "[CC BY-SA]"),
    LicenceNotice("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    LicenceNotice("cc-by-nc", "[CC BY-NC]"),
    LicenceNotice("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    LicenceNotice("cc-by-nd", "[CC BY-ND]"),
    LicenceNotice("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]"),
    LicenceNotice("all-rights-reserved", "[All rights reserved]"),
)

MIN_SCORE = 0.6
# Maximum distance from the expected position for words outside the first key phrase.
SLACK = 3

_INDEXED_WORDS = 2
_MATCH_SCHEMA = (
    "n_words long, matches array<struct<notice: int, label: string, first_word: long, "
    "start: long, end: long, score: double>>"
)


def scan_licences(
    docs: DataFrame,
    notices: Sequence[LicenceNotice] = NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan ``text`` for ``notices`` and add ``n_words``, ``matches`` and sorted ``licences`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match has ``notice`` (its index in ``notices``), ``label``, the zero-based position of its first
    key phrase (word index ``first_word``, character range ``start`` to ``end``) and ``score``, the
    fraction of the notice's weight that matched, which is at least ``min_score``. Matches are
    ordered by position, then by notice, and may overlap.

    The output has one row per input row, including duplicates. Null and empty texts have no words
    or matches, and long texts are not truncated. Empty input gives empty output. Other columns
    pass through, nulls included, unless an added column has the same name.
    """
    docs = repartition_if_small(docs)
    vocabulary = _Vocabulary(notices)
    index = _NoticeIndex(vocabulary, _compute_idf(docs, vocabulary), min_score)
    scanned = with_computed_columns(docs, index, _MATCH_SCHEMA, sanitise_text())
    return scanned.withColumn(
        "licences", array_sort(array_distinct(col("matches").label))
    )


class _NoticeTemplate(NamedTuple):
    """A notice encoded as word ids, with the positions of each key phrase."""

    words: np.ndarray
    phrases: list[np.ndarray]


class _Vocabulary:
    """Maps the words of all notices to integer ids."""

    def __init__(self, notices: Sequence[LicenceNotice]):
        self.labels = pa.array([notice.label for notice in notices], pa.string())
        segments = [notice.wording.replace("]", "[").split("[") for notice in notices]
        notice_words = [
            TextBuffer.of(pa.array(parts)).plain_words() for parts in segments
        ]
        self.hashes = pd.Index(
            np.unique(np.concatenate([words.hashes() for words in notice_words]))
        )
        self.templates = []
        for notice, words in zip(notices, notice_words):
            phrases = [
                np.arange(*span) for span in zip(words.bounds[1::2], words.bounds[2::2])
            ]
            if not phrases or not all(map(len, phrases)):
                raise ValueError(
                    f"a notice needs key phrases in square brackets: {notice}"
                )
            self.templates.append(_NoticeTemplate(self.numbers(words), phrases))

    def numbers(self, words: WordSpans) -> np.ndarray:
        """Return each word's id, or -1 for out-of-vocabulary words."""
        return self.hashes.get_indexer(words.hashes())


def _compute_idf(docs: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Compute the smoothed IDF of each licence word over all documents."""
    vocab_size = len(vocabulary.hashes)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each word's document frequency, followed by the total document count."""
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in rebatch(batches, "text", CHUNK_BYTES):
            words = TextBuffer.of(chunk["text"]).plain_words()
            word_ids = vocabulary.numbers(words)
            positions = np.flatnonzero(word_ids >= 0)
            doc_word_ids = (
                np.unique(words.rows_at(positions) * vocab_size + word_ids[positions])
                % vocab_size
            )
            counts += np.append(
                np.bincount(doc_word_ids, minlength=vocab_size), len(chunk)
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    partial_counts = docs.select(sanitise_text().alias("text")).mapInArrow(
        count_documents, "word long, n long"
    )
    totals = np.zeros(vocab_size + 1)
    for word_id, total in partial_counts.groupBy("word").sum("n").collect():
        totals[word_id] = total
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


class _NoticeIndex:
    """Inverted index from each notice's rarest words to (notice id, position) postings.

    Only words in the first key phrase are indexed, since every match must contain them.
    """

    def __init__(self, vocabulary: _Vocabulary, weights: np.ndarray, min_score: float):
        self.vocabulary = vocabulary
        self.weights = weights
        self.min_score = min_score
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for notice_id, (word_ids, phrases) in enumerate(vocabulary.templates):
            positions_by_idf = phrases[0][
                np.argsort(-weights[word_ids[phrases[0]]], kind="stable")
            ]
            for position in positions_by_idf[:_INDEXED_WORDS].tolist():
                self.postings.setdefault(int(word_ids[position]), []).append(
                    (notice_id, position)
                )

    def __call__(self, column: pa.Array) -> ColumnArrays:
        words = TextBuffer.of(column).plain_words()
        word_ids = self.vocabulary.numbers(words)
        hits = [np.zeros((0, 4))]
        for notice_id, starts in self._intersect(word_ids).items():
            if len(starts):
                hits.append(self._verify(words, word_ids, notice_id, starts))
        hits = np.concatenate(hits)
        hits = hits[np.lexsort((hits[:, 0], hits[:, 1]))]
        notice_ids, start_word, end_word = hits[:, :3].astype(np.int64).T
        rows, (start_char, end_char) = words.rows_at(start_word), words.characters(
            start_word, end_word
        )
        matches = to_struct_array(
            notice=notice_ids,
            label=self.vocabulary.labels.take(notice_ids),
            first_word=start_word - words.bounds[rows],
            start=start_char,
            end=end_char,
            score=hits[:, 3],
        )
        row_offsets = np.searchsorted(rows, np.arange(len(words.bounds)))
        return {"n_words": words.counts, "matches": to_list_array(matches, row_offsets)}

    def _intersect(self, word_ids: np.ndarray) -> dict[int, np.ndarray]:
        """Return each notice's candidate start positions, where all its indexed words align."""
        hit_positions = np.flatnonzero(
            np.isin(word_ids, list(self.postings), kind="table")
        )
        candidates = {}
        for word_id, postings in self.postings.items():
            occurrences = hit_positions[word_ids[hit_positions] == word_id]
            for notice_id, position in postings:
                starts = occurrences - position
                candidates[notice_id] = np.intersect1d(
                    candidates.get(notice_id, starts), starts, True
                )
        return candidates

    def _verify(
        self, words: WordSpans, word_ids: np.ndarray, notice_id: int, starts: np.ndarray
    ) -> np.ndarray:
        """Verify the candidate ``starts`` and return each match's notice id, word range and score."""
        template = self.vocabulary.templates[notice_id]
        rows = words.rows_at(np.maximum(starts + template.phrases[0][0], 0))
        doc_starts, doc_ends = words.bounds[rows], words.bounds[rows + 1]

        def matches_phrase(positions: Sequence[int], slack: int) -> np.ndarray:
            """Check whether these notice words occur together within ``slack`` of their expected positions."""
            is_match = np.zeros(len(starts), bool)
            for shift in range(-slack, slack + 1):
                indices = starts[:, None] + positions + shift
                is_equal = (
                    word_ids.take(indices, mode="clip") == template.words[positions]
                )
                is_match |= (
                    is_equal.all(axis=1)
                    & (indices[:, 0] >= doc_starts)
                    & (indices[:, -1] < doc_ends)
                )
            return is_match

        for phrase_index, phrase in enumerate(template.phrases):
            has_phrase = matches_phrase(phrase, SLACK if phrase_index else 0)
            starts, doc_starts, doc_ends = (
                starts[has_phrase],
                doc_starts[has_phrase],
                doc_ends[has_phrase],
            )
        weights = self.weights[template.words]
        missing_weight = np.zeros(len(starts))
        for optional_position in np.setdiff1d(
            np.arange(len(weights)), np.concatenate(template.phrases)
        ):
            missing_weight += weights[optional_position] * ~matches_phrase(
                [optional_position], SLACK
            )
        scores = 1 - missing_weight / weights.sum()
        first_phrase = template.phrases[0]
        columns = (
            np.full(len(starts), notice_id),
            starts + first_phrase[0],
            starts + first_phrase[-1] + 1,
            scores,
        )
        return np.column_stack(columns)[scores >= self.min_score]

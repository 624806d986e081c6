"""Tests for substring deduplication against a brute-force count of sliding windows."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    prose,
    spaced_words,
)
from tickerloom.llm.repeats import (
    KeyBlock,
    PartitionSizing,
    partition_block,
    partition_documents,
)
from tickerloom.llm.substrings import remove_repeated_passages, profile_repeat_lengths


def brute_force_substring_dedup(texts, window):
    words_by_doc = [spaced_words(text) for text in texts]
    windows_by_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in words_by_doc
    ]
    counts = Counter(
        passage for doc_windows in windows_by_doc for passage in doc_windows
    )
    for words, passages in zip(words_by_doc, windows_by_doc):
        starts = [i for i, passage in enumerate(passages) if counts[passage] > 1]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        yield [word for i, word in enumerate(words) if i not in removed_indices]


@pytest.mark.parametrize("window", [1, 35])
def test_removes_exactly_the_words_in_duplicate_windows(spark, window):
    rng = Random(window)
    passages = [prose(rng, size) for size in (9, 18, 34, 35, 36, 80)]
    texts = [
        "\n".join(rng.choices([prose(rng, 20), *passages], k=rng.randint(1, 3)))
        for _ in range(40)
    ]
    # Use a tiny vocabulary so short windows repeat by chance, then add within-document repeats.
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(5)]
    texts += [
        "la " * 36,
        "lo " * 35,
        prose(rng, 30_000) + " " + passages[-1],
        *EDGE_CASE_TEXTS,
    ]
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, texts), window, block_bytes=2_000
    )
    rows = collect_by_doc_id(deduped_df, "text", "n_words", "n_removed")
    for text, expected_words, (deduped_text, n_words, n_removed) in zip(
        texts, brute_force_substring_dedup(texts, window), rows
    ):
        assert spaced_words(deduped_text) == expected_words
        assert (n_words, n_removed) == (
            len(spaced_words(text)),
            n_words - len(expected_words),
        )
        assert n_removed or deduped_text == text


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "one  a b c\ttwo\n", "x", 0),
        (1, "same id but no repeat", None, 0),
        (None, "a b c three", "y", 0),
        *[(2, "d e f", "z", 0)] * 2,
    ]
    docs_df = make_df(spark, "doc_id int, text string, spans string, n_words int", rows)
    deduped_df = remove_repeated_passages(docs_df, window=3)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "spans", "n_words", "removed_spans"
    ) == [
        (None, "three", "y", 4, [(0, 3)]),
        (1, "one  two\n", "x", 5, [(1, 4)]),
        (1, "same id but no repeat", None, 5, []),
        *[(2, "", "z", 3, [(0, 3)])] * 2,
    ]
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_window_length_doubles_until_no_repeats_remain(spark):
    rng = Random(1)
    passage = prose(rng, 20)
    docs_df = make_docs_df(
        spark, [f"start {passage}", f"{passage} end", prose(rng, 50)]
    )
    assert collect_sorted_rows(
        profile_repeat_lengths(docs_df), "length", "doc_id", "spans"
    ) == [
        (length, doc_id, [span])
        for length in (8, 16)
        for doc_id, span in enumerate([(1, 21), (0, 20)])
    ]


def test_hot_key_is_shuffled_once_per_block():
    block = KeyBlock(np.full(10_000, 7, np.uint64), np.arange(10_000), np.zeros((1, 3)))
    key_rows = [
        row
        for row in partition_block(0, block, buckets=5).to_pylist()
        if row["documents"] is None
    ]
    assert [len(row["keys"]) for row in key_rows] == [8]


def test_task_retry_partitions_identically_regardless_of_row_order(spark):
    def to_block(docs):
        ids = docs["doc_id"].to_numpy()
        return KeyBlock(
            ids.astype(np.uint64), np.arange(len(ids)), np.column_stack([ids] * 3)
        )

    rows = [(i, "x" * i) for i in range(60)]
    input_dfs = (
        make_df(spark, "doc_id long, text string", ordered_rows)
        for ordered_rows in (rows, rows[::-1])
    )
    first_df, retry_df = (
        partition_documents(docs_df.coalesce(1), to_block, PartitionSizing(500, 4))
        for docs_df in input_dfs
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(retry_df)

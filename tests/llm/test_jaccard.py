"""Tests for the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    brute_force_components,
    mutate_text,
    prose,
    spaced_words,
)
from tickerloom.llm.components import connected_components
from tickerloom.llm.divide_skip import InvertedIndex
from tickerloom.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)

# Use small shards so that near-duplicate clusters are split and most edges cross shards.
SMALL_SETTINGS = JaccardSettings(
    width=3, threshold=0.7, shard_postings=700, block_bytes=3_000
)


def make_shingles(text, width):
    words = spaced_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


@pytest.fixture(scope="module")
def texts():
    rng, texts = Random(3), []
    boilerplate = prose(rng, 25)
    for cluster_size in (2, 3, 10, 60):
        base_text = f"{prose(rng, 50)} {boilerplate}"
        texts += [
            mutate_text(rng, base_text, rng.randrange(6)) for _ in range(cluster_size)
        ]
    # A transitive chain with disjoint endpoints, then overlapping sets from a tiny vocabulary.
    chain_words = prose(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 160, 5)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)]
    texts += [f"{prose(rng, 30)} {boilerplate}" for _ in range(20)]
    # A pair exactly at the threshold, sharing 7 of 10 shingles.
    texts += ["1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8 9 10 11 12"]
    long_text = prose(rng, 20_000)
    texts += [
        long_text,
        mutate_text(rng, long_text, 200),
        "A  B",
        "Ä",
        "ä",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def sets(texts):
    return [make_shingles(text, SMALL_SETTINGS.width) for text in texts]


@pytest.fixture(scope="module")
def links(sets):
    non_empty = [(doc_id, shingles) for doc_id, shingles in enumerate(sets) if shingles]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(non_empty, 2)
    )
    similarities = {
        (a, b): Fraction(overlap, total - overlap) for a, b, overlap, total in overlaps
    }
    return {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(7, 10)
    }


def test_components_match_brute_force(large_spark, texts, sets, links):
    roots = brute_force_components(range(len(texts)), links)
    result_df = find_jaccard_components(
        make_docs_df(large_spark, texts), SMALL_SETTINGS
    )
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == list(
        zip(map(len, sets), roots.values())
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark, texts, sets, links):
    pairs_df, duplicates_df = find_jaccard_pairs(
        make_docs_df(spark, texts), SMALL_SETTINGS
    )
    first_ids = [sets.index(shingles) for shingles in sets]
    assert collect_sorted_rows(duplicates_df) == [
        (i, first_id)
        for i, first_id in enumerate(first_ids)
        if i != first_id and sets[i]
    ]
    expected = [
        (a, b, score)
        for (a, b), score in links.items()
        if (a, b) == (first_ids[a], first_ids[b])
    ]
    assert collect_sorted_rows(pairs_df) == expected
    assert any(score == 0.7 for *_, score in expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(Random(1), 100)
    rows = [
        (f"{text} more", 5, "a"),
        *[(text, 3, None)] * 2,
        (text, None, "b"),
        (None, 7, "c"),
        ("", 8, "d"),
        ("other words", 3, "e"),
    ]
    docs = make_df(spark, "text string, doc_id int, component_id string", rows)
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        rows[2:]
    )


def test_empty_input_has_no_components(spark):
    assert find_jaccard_components(make_docs_df(spark, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1), st.integers(1, 12)
)
def test_index_search_returns_sets_meeting_min_overlap(sets, min_overlap):
    tokens = np.array([token for token_set in sets for token in token_set])
    index = InvertedIndex(tokens, np.array([len(token_set) for token_set in sets]))
    matches = index.search(0, np.full(len(sets), min_overlap), np.ones(len(sets), bool))
    overlaps = [len(token_set & sets[0]) for token_set in sets]
    assert list(matches) == [(i, n) for i, n in enumerate(overlaps) if n >= min_overlap]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    roots = brute_force_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(make_df(spark, "a long, b long", edges))
    assert dict(collect_sorted_rows(result_df)) == {
        node: root for node, root in roots.items() if node != root
    }

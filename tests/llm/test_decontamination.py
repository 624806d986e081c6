"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df
from tickerloom.llm.decontamination import (
    AUTOMATON_BYTES,
    drop_contaminated,
    find_benchmark_passages,
)

BENCHMARK_ITEMS = [
    (9, "What is the größte moon of Zorb?", "Little Blip"),
    (10, "is the größte moon", None),
    (10, "is the größte moon", ""),
    (None, "nameless item", "..."),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(
        spark, "item_id long, question string, answer string", BENCHMARK_ITEMS
    )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 60])
def test_hit_spans_map_to_original_text_offsets(spark, benchmark, automaton_bytes):
    texts = [
        "商品 👩 WHAT--is\nthe  größte moon, of zorb? No: little blip.",
        "belittle blip, little blips and little",
        "blip comes first here",
        "is the GRÖSSTE moon",
        "filler " * 50_000 + "A nameless item",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_docs_df(spark, texts)
    columns = ["question", "answer"]
    result_df = find_benchmark_passages(docs, benchmark, columns, 4, automaton_bytes)
    first_row, *clean_rows, long_row = collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids", "hit_spans"
    )[:5]
    assert first_row[:3] == (12, 9, ["10", "9"])
    assert [
        (span.first_word, texts[0][span.start : span.end]) for span in first_row[3]
    ] == [
        (2, "WHAT--is\nthe  größte moon, of zorb"),
        (10, "little blip"),
    ]
    assert [row[1:] for row in clean_rows] == [(0, [], [])] * 3
    assert long_row[:3] == (50_003, 2, [])
    assert result_df.where("contaminated").count() == 2


def test_preserves_uncontaminated_rows(spark, benchmark):
    clean_rows = [(None, None, "a"), (1, "fine", None), (1, "fine", None)]
    rows = [*clean_rows, (1, "Little Blip", "b")]
    docs = make_df(spark, "doc_id long, text string, contaminated string", rows)
    assert (
        collect_sorted_rows(drop_contaminated(docs, benchmark, ["answer"]))
        == clean_rows
    )
    assert drop_contaminated(docs, benchmark.limit(0), ["answer"]).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark, ["answer"]).count() == 0

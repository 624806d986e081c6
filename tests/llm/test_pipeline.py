"""Tests for the corpus pipeline on synthetic documents with injected defects."""

from random import Random

import pytest

import corpus_pipeline
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import TABLE_SCHEMAS, mutate_text, prose, write_corpus
from tickerloom.llm.pieces import Vocabulary, decode_pieces
from tickerloom.scratch import materialize


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    passage, question = prose(rng, 60), prose(rng, 25)
    clean_texts = {
        doc_id: f"{prose(rng, 80, lang)}\n"
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    }
    trimmed_texts = {doc_id: f"{prose(rng, 70)} end{doc_id}\n" for doc_id in (30, 32)}
    defective_texts = {
        20: "12345 !!!",
        22: None,
        24: clean_texts[0].upper(),
        26: mutate_text(rng, clean_texts[2], 1),
        28: f"{prose(rng, 50)} {question.title()}?",
        34: passage,
    }
    texts = (
        clean_texts
        | defective_texts
        | {doc_id: text + passage for doc_id, text in trimmed_texts.items()}
    )
    docs = [
        (doc_id, text, ["aa", "bb"][doc_id % 2], "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=[(1, question)])

    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_df = decode_pieces(encoded_df.drop("text"), Vocabulary.load())
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in (clean_texts | trimmed_texts).items()
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize("filled", [True, False])
def test_each_stage_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, tmp_path, filled
):
    rng = Random(2)
    short_text = prose(rng, 40)
    long_text = prose(rng, 30_000)
    rows = [(1, long_text, "aa"), (2, short_text, "aa"), (2, short_text, "aa")]
    rows += [(3, "", "aa"), (4, None, None), (None, "ka", "aa")]
    schema = f"{TABLE_SCHEMAS['documents']}, row int, n_words int, score int, `a.b` int"
    docs_df = make_df(
        spark, schema, [(*row, None, None, 1, 2, 3, 4) for row in rows if filled]
    )
    docs_df, corpus_dir = materialize(docs_df, "docs"), write_corpus(
        tmp_path, benchmark=[(1, short_text)]
    )
    expected_ids_by_stage = {
        "language_id": [None, 1, 2, 2],
        "jaccard_join": [None, 1, 2, 3, 4],
        "substring_dedup": [None, 1, 3, 4],
        "decontamination": [None, 1, 3, 4],
        "sampled_pieces": [None, 1, 2, 2, 3, 4],
    }
    input_rows_by_id = {row[0]: row for row in collect_sorted_rows(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, corpus_dir).drop(
            "piece_ids", "n_pieces", "lossless"
        )
        assert result_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(result_df) == [
            input_rows_by_id[doc_id] for doc_id in expected_ids_by_stage[name] if filled
        ], name


def test_failed_run_resumes_and_new_corpus_reruns_all_stages(
    spark, tmp_path, monkeypatch
):
    called_stages, failing_stages = [], {"second"}

    def make_filter_stage(name, doc_id):
        def stage(spark, docs_df, sf_dir):
            called_stages.append(name)
            excluded_id_expr = (
                "raise_error(text)::long" if name in failing_stages else doc_id
            )
            return docs_df.where(f"doc_id != {excluded_id_expr}")

        return name, stage

    def create_corpus(name, doc_ids):
        (tmp_path / name).mkdir()
        return write_corpus(
            tmp_path / name,
            documents=[(doc_id, "kalo", "aa", "web", 4) for doc_id in doc_ids],
        )

    def run_and_summarize(corpus_dir):
        called_stages.clear()
        results = corpus_pipeline.run_resumable(
            spark, corpus_dir, str(tmp_path / "stages")
        )
        return collect_sorted_rows(corpus_pipeline.summarize_stages(results))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("first", 1), make_filter_stage("second", 2)],
    )
    corpus_dir = create_corpus("old", [1, 2, 3])
    expected = [(1, "first", 2, 8), (2, "second", 1, 4)]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_and_summarize(corpus_dir)
    assert not (tmp_path / "stages" / "second").exists()
    failing_stages.clear()
    assert run_and_summarize(corpus_dir) == expected and called_stages == ["second"]
    assert run_and_summarize(corpus_dir) == expected and called_stages == []
    assert run_and_summarize(create_corpus("new", [1])) == [
        (1, "first", 0, 0),
        (2, "second", 0, 0),
    ]
    assert called_stages == ["first", "second"]

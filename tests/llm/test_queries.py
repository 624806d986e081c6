"""Tests for corpus queries on the sample tables, using reference SQL or held-out accuracy."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pandas as pd
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import run_duckdb_query
from tickerloom.llm import definitions, queries
from tickerloom.sources.inputs import table_path

REFERENCE_SQL_BY_QUERY = {
    queries.substring_dedup: definitions.SUBSTRING_DEDUP,
    queries.jaccard_join: definitions.JACCARD_JOIN,
    queries.embedding_dedup: definitions.EMBEDDING_DEDUP,
    queries.decontamination: definitions.DECONTAMINATION,
    queries.licence_scan: definitions.LICENCE_NAMES,
}
MODEL_QUERIES = (queries.toxicity_scores, queries.quality_scores, queries.language_id)


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    """Run each query once, in parallel, and yield a function that returns its Arrow result."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda query: query(spark, sample_dir).toArrow(), query)
            for query in (
                *REFERENCE_SQL_BY_QUERY,
                *MODEL_QUERIES,
                queries.sampled_pieces,
            )
        }
        yield lambda query: futures[query].result()


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(query, rows, sample_dir):
    expected = run_duckdb_query(REFERENCE_SQL_BY_QUERY[query], sample_dir)
    assert_same_rows(rows(query).select(range(expected.num_columns)), expected)


@pytest.mark.parametrize(
    "query, column, threshold",
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_scores_predict_held_out_labels(query, column, threshold, rows, sample_dir):
    scores_pdf = rows(query).to_pandas()
    assert list(scores_pdf.held_out) == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= threshold)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(table_path(sample_dir, "labels"))
    )
    recalls = (
        (held_out_pdf.predicted == held_out_pdf[column])
        .groupby(held_out_pdf[column])
        .mean()
    )
    assert recalls.mean() > 0.8


def test_identifies_language_of_held_out_documents(rows, sample_dir):
    docs_pdf = pd.read_parquet(table_path(sample_dir, "documents"))
    result_pdf = rows(queries.language_id).to_pandas().merge(docs_pdf)
    assert len(result_pdf) == len(docs_pdf) and result_pdf.score.between(0, 1).all()
    assert list(result_pdf.held_out) == [
        crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98


def test_licence_scan_labels_extend_base_labels(rows):
    result_pdf = rows(queries.licence_scan).to_pandas()
    labels, base_labels = (
        result_pdf[name].str.split(",").map(set) for name in ("labels", "base_labels")
    )
    assert all(
        base_set - {""} <= label_set for base_set, label_set in zip(base_labels, labels)
    )
    assert {"cc-by-nc", "all-rights-reserved"} <= set().union(*labels)
    assert list(result_pdf.score > 0) == list(result_pdf.labels != "")


def test_every_document_is_encoded_losslessly(rows, sample_dir):
    docs_pdf = pd.read_parquet(table_path(sample_dir, "documents"))
    encoded_pdf = rows(queries.sampled_pieces).to_pandas()
    assert (
        sorted(encoded_pdf.doc_id) == sorted(docs_pdf.doc_id)
        and encoded_pdf.lossless.all()
    )
    assert encoded_pdf.n_pieces.sum() < docs_pdf.n_chars.sum() / 2

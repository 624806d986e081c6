"""Queries that run each operator on a corpus directory and return compact per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tickerloom.llm.decontamination import find_benchmark_passages
from tickerloom.llm.embeddings import find_near_duplicate_vectors
from tickerloom.llm.frames import materialise
from tickerloom.llm.jaccard import JaccardSettings, find_jaccard_components
from tickerloom.llm.language import identify_language, train_language_model
from tickerloom.llm.licences import NAME_NOTICES, scan_licences
from tickerloom.llm.pieces import Vocabulary, encode_pieces
from tickerloom.llm.quality import score_quality, train_quality_model
from tickerloom.llm.substrings import remove_repeated_passages
from tickerloom.llm.tables import read_corpus_table
from tickerloom.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)

# Favour recall: dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` 20% of labels from training.

    ``predicted`` uses a global threshold; ``flagged`` uses a per-language threshold.
    """
    docs = _read_documents(spark, data_dir, "lang")
    labels = _read_training_labels(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    scored = materialise(scored.drop("text"), "scores")
    flagged = flag_toxic(scored, calibrate_thresholds(scored, labels))
    return flagged.select(
        *_build_prediction_columns(DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` 20% of labels from training."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        *_build_prediction_columns(QUALITY_THRESHOLD)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` 25% from training."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _assign_fold(4) == 2
    predictions = identify_language(
        docs.drop("lang"), train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeated passages, and hash the remaining words."""
    deduped = remove_repeated_passages(_read_documents(spark, data_dir))
    normalised_text = trim(
        regexp_replace("text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    digest = sha2(coalesce(normalised_text, lit("")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 0.85 Jaccard similarity of 4-word shingles."""
    return find_jaccard_components(
        _read_documents(spark, data_dir), JaccardSettings(4, 0.85)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at 0.95 cosine similarity and mark one per group to keep."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences each document mentions. The base columns cover plain name matches only."""
    scanned = scan_licences(_read_documents(spark, data_dir))
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match.notice < len(NAME_NOTICES))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("licences", ",").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and report whether it round-trips."""
    return encode_pieces(_read_documents(spark, data_dir), Vocabulary.load()).drop(
        "text"
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )


def _assign_fold(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(_assign_fold(5) != 0)


def _build_prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        (_assign_fold(5) == 0).alias("held_out"),
        col("score"),
        predicted,
    ]

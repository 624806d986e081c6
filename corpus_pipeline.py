"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last preserve the input columns, including extra ones, and return an empty result for empty input.
"""

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from tickerloom.filesystem import StoragePath
from tickerloom.functions.columns import named
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.frames import materialise_with_cleanup
from tickerloom.llm.jaccard import drop_near_duplicates
from tickerloom.llm.language import filter_by_language, train_language_model
from tickerloom.llm.pieces import Vocabulary, encode_pieces
from tickerloom.llm.substrings import remove_repeated_passages
from tickerloom.llm.tables import read_corpus_table
from tickerloom.scratch import scratch_scope
from tickerloom.session import build_session
from tickerloom.sources.exports import publish, resolve_published_path

_LINEAGE_FILE = "_origin"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null and empty texts.

    The model is trained on documents with a language label. A text with almost no common words
    from any language, such as gibberish, does not match. A null ``lang`` is filled in.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over 5-word shingles, keeping the lowest id.

    Exact duplicate rows are reduced to one. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of at least 35 words and update ``n_chars``.

    Documents that lose all their words, such as duplicate rows, are dropped. All others are kept,
    and those with nothing removed, including null and empty texts, are unchanged.
    """
    metadata = struct(*map(named, docs.drop("text").columns))
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    retained_df = deduped_df.where(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_df.select(*(updated_row[name].alias(name) for name in docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a whole shorter item.

    Each row is checked independently; null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding or replacing ``piece_ids``, ``n_pieces`` and ``lossless``.

    All rows are kept. A null text yields null pieces and an empty text yields no pieces.
    """
    return encode_pieces(docs, Vocabulary.load())


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sampled_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but persist each stage to ``<output>/<name>`` and return results by name.

    Each stage is published atomically with a lineage marker. Reruns skip stages whose lineage is
    unchanged, so an interrupted run resumes at the first incomplete stage. The corpus is
    identified only by its path: use a new ``output`` after changing its tables.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    origin = sf_dir
    results = {}
    for name, stage in STAGES:
        stage_dir = StoragePath(
            spark, resolve_published_path(spark, f"{output.rstrip('/')}/{name}")
        )
        if not (
            (stage_dir / _LINEAGE_FILE).exists()
            and (stage_dir / _LINEAGE_FILE).read_text() == origin
        ):
            with scratch_scope(spark):
                publish(
                    spark,
                    stage_dir.path,
                    partial(_write_stage, stage(spark, docs, sf_dir), origin),
                )
        docs = results[name] = spark.read.parquet(stage_dir.path)
        # Spark generates unique file names per write, so one file name identifies this result.
        origin = min(docs.inputFiles()).rpartition("/")[2]
    return results


def summarize_stages(results: dict[str, DataFrame]) -> DataFrame:
    """Return document and character counts after each stage, in the order of ``results``."""
    n_chars = coalesce(F.sum(length("text")), lit(0))
    totals = (
        docs.agg(lit(step), lit(name), count("*"), n_chars)
        for step, (name, docs) in enumerate(results.items(), 1)
    )
    return (
        reduce(DataFrame.union, totals)
        .toDF("step", "stage", "n_docs", "n_chars")
        .sort("step")
    )


def _write_stage(docs: DataFrame, origin: str, path: str) -> None:
    docs.write.parquet(path)
    (StoragePath(docs.sparkSession, path) / _LINEAGE_FILE).write_text(origin)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder of the stages; repeat it to resume"
    )
    args = parser.parse_args()
    summarize_stages(run_resumable(build_session(), args.data, args.output)).show()


if __name__ == "__main__":
    main()

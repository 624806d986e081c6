"""Read the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.inputs import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))

"""Helpers for applying batch functions to text columns and materialising intermediate results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.operators.skew import estimated_bytes
from tickerloom.scratch import freeing_shuffle_files, new_scratch_folder, scratch_scope

ColumnArrays = Mapping[str, np.ndarray | pa.Array]

# Bytes of text a task processes at a time, small enough for its arrays to fit in the CPU cache.
CHUNK_BYTES = 2**20

_BYTES_PER_CORE = 4 * 2**20
_ROW_OVERHEAD = 64


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_size`` bytes or list elements in ``column``.

    Rows are never split, so the last row of a batch may push it over the target.
    """
    buffered, remaining = [], target_size
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + np.int64(_ROW_OVERHEAD)
        )
        start, consumed = 0, 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(cumulative_sizes, consumed + remaining)) + 1,
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining -= cumulative_sizes[end - 1] - consumed
            start, consumed = end, cumulative_sizes[end - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], target_size
    if buffered:
        yield pa.concat_batches(buffered)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., ColumnArrays],
    schema: str,
    *inputs: Column,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``inputs``.

    Chunks are sized by the first input, a text or list column. Only the inputs are serialised to
    Python. Columns of ``df`` with the same name as a new column are replaced; others are unchanged.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for structs in input_batches:
            for chunk in rebatch(
                [pa.RecordBatch.from_struct_array(structs)], "0", chunk_size
            ):
                computed = compute(*chunk.columns)
                batch = pa.record_batch(
                    {name: computed[name] for name in arrow_schema.names}
                )
                yield batch.cast(arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer cannot inline it into filters and run it twice.
    compute_udf = arrow_udf(compute_batches, spark_schema).asNondeterministic()
    input_struct = struct(*(column.alias(str(i)) for i, column in enumerate(inputs)))
    temp_name = make_temp_column_name()
    new_columns = {name: col(temp_name)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_name, compute_udf(input_struct))
        .withColumns(new_columns)
        .drop(temp_name)
    )


def make_temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def sanitise_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition across all cores only if the input is too small to be read in parallel."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(docs) > n_cores * _BYTES_PER_CORE:
        return docs
    return docs.repartition(n_cores)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` with :func:`write_and_reload` in a new scratch folder on shared storage."""
    return write_and_reload(df, new_scratch_folder(df.sparkSession, label))


def materialise_with_cleanup(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``job`` and delete the intermediate scratch tables it created."""
    path = new_scratch_folder(spark, label)
    with scratch_scope(spark):
        return write_and_reload(job(), path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, letting Spark free the upstream shuffle files.

    The table survives executor loss, and a multi-step job needs disk space for one step at a time.
    """
    spark = df.sparkSession
    with freeing_shuffle_files(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

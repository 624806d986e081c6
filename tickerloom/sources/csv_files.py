"""Read and write CSV files with headers, in a dialect that round-trips values losslessly."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickerloom import schemas
from tickerloom.filesystem import StoragePath
from tickerloom.functions.dates import to_utc_timestamp_ntz
from tickerloom.operators.skew import estimated_bytes, partitions_for
from tickerloom.sources.exports import publish, resolve_published_path

# Quotes are doubled rather than backslash-escaped, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}
_SUFFIX = ".csv"
_EMPTY_TAG = "%"
# Without a distinct null sentinel, Spark also reads quoted empty strings as null.
_SENTINEL_CHAR = "\uffff"
_TEXT_BYTES_PER_TASK = 32 * 2**20

# The partition column that gives each dataset its own folder, ``dataset_file=<tag>.csv``.
DATASET_FILE = "dataset_file"


def encode_file_name(tag: Column) -> Column:
    """Encode a dataset or ticker tag as a non-hidden file name that is safe on any file system."""
    name = regexp_replace(replace(url_encode(tag), lit("*"), lit("%2A")), r"\+", "%20")
    for pattern, replacement in (
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
        (r"\A\z", _EMPTY_TAG),
    ):
        name = regexp_replace(name, pattern, replacement)
    return concat(name, lit(_SUFFIX))


def decode_file_tag(file_url: Column) -> Column:
    """Extract the tag from a file name or a part file's folder; inverts :func:`encode_file_name`."""

    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    def decode_tag(name: Column) -> Column:
        return when(name == _EMPTY_TAG, "").otherwise(percent_decode(name))

    last_segments = substring_index(file_url, "/", -2)
    name = regexp_extract(last_segments, r"(?:\A|/)([^/]*)\.csv(?:/part-[^/]*)?\z", 1)
    # The name is double-encoded in the URL. Wrapping it in an array evaluates each step only once.
    return transform(transform(array(name), percent_decode), decode_tag)[0]


def export_tagged_lines(lines: DataFrame, path: str, small_files: bool = False) -> None:
    """Overwrite the folder at ``path`` with files named ``<tag>.csv/part-<part>.csv``.

    ``lines`` has the columns ``tag``, ``part``, ``place`` (sort key within the part) and ``line``.
    The lines are already formatted and Spark's CSV writer would quote them again, so the files are
    written as text and then renamed.

    Files are committed and renamed sequentially. Set ``small_files`` when that overhead would
    exceed the write time; on a mounted file system, tasks then write their files directly.
    """
    partition_cols = "name", "part"
    # Spark's writer drops the sort order if it detects a constant partition column. Passing the
    # columns through a generator hides constants from the optimizer.
    inlined_keys = inline(
        array(struct(encode_file_name(col("tag")).alias("name"), "part"))
    )
    partitioned = lines.repartition(partitions_for(lines), "tag", "part").select(
        inlined_keys, "place", "line"
    )
    sorted_lines = partitioned.sortWithinPartitions(*partition_cols, "place").drop(
        "place"
    )

    def write(folder: str) -> None:
        target = StoragePath(lines.sparkSession, folder)
        if small_files and (mounted_path := target.mounted_path()):
            target.make_folder()
            _write_partitions(sorted_lines, mounted_path)
            return
        staging_dir = target.new_subfolder("text")
        sorted_lines.write.partitionBy(*partition_cols).text(staging_dir.path)
        for file in staging_dir.glob("name=*/part=*/part-*"):
            name, part = (
                unquote(segment.split("=", 1)[1])
                for segment in file.path.split("/")[-3:-1]
            )
            (target / name).make_folder()
            file.move_to(target / name / f"part-{int(part):07d}{_SUFFIX}")
        staging_dir.remove()

    publish(lines.sparkSession, path, write)


def _write_partitions(sorted_lines: DataFrame, folder: str) -> None:
    """Write each file's consecutive lines to a hidden temporary file and rename it when complete."""

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            file_runs = pc.run_end_encode(batch["file"])
            lines = batch["line"].to_pandas().tolist()
            run_ends = file_runs.run_ends.to_pylist()
            for name, start, end in zip(
                file_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield name, b"\n".join(lines[start:end]) + b"\n"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            file = Path(folder, name)
            temp_file = file.with_name(f".{uuid.uuid4().hex}")
            file.parent.mkdir(exist_ok=True)
            with temp_file.open("wb") as stream:
                stream.writelines(chunk for _, chunk in chunks)
            temp_file.replace(file)
        yield from ()

    part = col("part").cast("string")
    padded_part = lpad(part, greatest(length(part), lit(7)), "0")
    name = concat("name", lit("/part-"), padded_part, lit(_SUFFIX))
    file_lines = sorted_lines.select(
        name.alias("file"), concat_ws("", "line").cast("binary").alias("line")
    )
    file_lines.mapInArrow(write, "file string").write.save(format="noop", mode="append")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF- or CRLF-terminated ``line`` from the files at ``path``, with its ``file_url``.

    ``file_place`` is the sort key within a file, and ``ending`` is the stripped line terminator.
    Large files are split across tasks.
    """
    raw_lines = spark.read.text(
        resolve_published_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    line = col("value")
    ends_with_cr = col("value").endswith("\r")
    return raw_lines.select(
        col("_metadata.file_path").alias("file_url"),
        sort_key.alias("file_place"),
        when(ends_with_cr, left(line, length(line) - 1)).otherwise(line).alias("line"),
        when(ends_with_cr, "\r\n").otherwise("\n").alias("ending"),
    )


def export_csv(
    frame: DataFrame, path: str, per_dataset: bool = False, compressed: bool = False
) -> None:
    """Overwrite the CSV folder at ``path`` with ``frame``, which may itself read from ``path``.

    If ``compressed`` is set, write ``.csv.gz`` files, which the readers here handle transparently.
    """
    writer = frame.write
    if per_dataset and not frame.isEmpty():
        with_file_name = frame.withColumn(
            DATASET_FILE, encode_file_name(col("dataset"))
        )
        writer = with_file_name.hint("rebalance", DATASET_FILE).write.partitionBy(
            DATASET_FILE
        )
    if compressed:
        writer = writer.options(**_FAST_GZIP)
    publish(frame.sparkSession, path, writer.options(**_CSV_OPTIONS).csv)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV by column position, skipping each file's header. A malformed line fails the job.

    Empty fields are read as null, whether quoted or not. Multiline fields are unsupported so that
    large files can be split across tasks.
    """
    return _csv_reader(spark).schema(schema).csv(resolve_published_path(spark, path))


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read :func:`export_csv` output losslessly, including line breaks and empty strings.

    If ``schema`` is omitted, column names come from the header and all columns are strings.
    """
    reader = _csv_reader(spark).options(multiLine=True, nullValue=_SENTINEL_CHAR)
    return reader.csv(resolve_published_path(spark, path), schema=schema)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", recursiveFileLookup=True)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported price history."""
    return read_export(spark, path, schemas.HISTORY)


def read_universe_csv(
    spark: SparkSession, path: str, dataset: str = "default"
) -> DataFrame:
    """Read a ticker list, with or without the results of a previous forecast.

    Known columns are cast to their declared types and the rest remain strings. Only ``ticker`` is
    required: by default, listings are numbered in file order and assigned to ``dataset``.
    """
    listings = read_export(spark, path)
    if "ticker" not in listings.columns:
        raise ValueError(f"{path} has no ticker column")
    defaults = {
        "listing_id": monotonically_increasing_id() + 1,
        "dataset": lit(dataset),
        "type": lit(None).cast("string"),
    }
    columns = {
        name: value for name, value in defaults.items() if name not in listings.columns
    }
    for field in schemas.concat_schemas(schemas.UNIVERSE, schemas.FORECAST_RESULTS):
        if field.name in listings.columns and field.dataType != schemas.STRING:
            columns[field.name] = nullif(col(field.name), lit("")).cast(field.dataType)
    return listings.withColumns(columns)


def read_landed_files(
    spark: SparkSession, folder: str, since: int | None = None
) -> DataFrame:
    """Read the files currently in a landing folder, using the ``csv_files`` table schema.

    An overwritten file gets a new ``file_id``. Files are opened only if their ``content`` is used,
    and are skipped if last modified before ``since`` (microseconds since the Unix epoch).
    """
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    uri = col("_metadata.file_path")
    modified_at = col("modificationTime")
    n_tasks = estimate_scan_tasks(files)
    if since is not None:
        files = files.where(modified_at >= timestamp_micros(lit(since)))
    return files.select(
        xxhash64(uri, modified_at, "length").alias("file_id"),
        uri.alias("uri"),
        to_utc_timestamp_ntz(modified_at).alias("landed_at"),
        col("content").cast("string").alias("content"),
    ).coalesce(n_tasks)


def estimate_scan_tasks(files: DataFrame) -> int:
    """Estimate the task count for a text scan. By default, Spark starts one for every few files."""
    default_parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, estimated_bytes(files) // _TEXT_BYTES_PER_TASK)


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return to_utc_timestamp_ntz(col("_metadata.file_modification_time"))

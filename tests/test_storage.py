"""Tests for stored tables, directory replacement, CSV round trips and scratch space."""

import csv
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.building import date_at_offset, make_df, collect_sorted_rows, table
from tickerloom import schemas, scratch
from tickerloom.filesystem import StoragePath, OwnedDirectory
from tickerloom.sources import csv_files, exports, inputs, warehouse
from tickerloom.sources.ticker_files import union_ticker_files
from tickerloom.sources.warehouse import StoredTable

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.STRING, value=schemas.INT)


def make_key_value_df(spark, **values):
    return make_df(spark, KEY_VALUE_SCHEMA, list(values.items()))


def make_failing_df(spark):
    return make_key_value_df(spark, a=1).withColumn(
        "value", raise_error("lost executor").cast("int")
    )


def test_failed_load_is_not_visible_and_retries_are_idempotent(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert stored_table.count() == 0
    stored_table.append(make_key_value_df(spark, a=1))
    with pytest.raises(PySparkException):
        stored_table.replace(make_failing_df(spark), "second")
    assert collect_sorted_rows(stored_table.read()) == [("a", 1)]
    stored_table.append(make_key_value_df(spark, b=2), "second")
    stored_table.append(make_key_value_df(spark, b=2), "second")
    assert collect_sorted_rows(StoredTable.open(spark, str(tmp_path)).read()) == [
        ("a", 1),
        ("b", 2),
    ]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    stored_table.append(make_key_value_df(spark, a=1))
    snapshot_df = stored_table.read()
    stored_table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(stored_table.read()),
    ) == ([("a", 1)], [("a", 2)])
    assert len(stored_table.unused_folders()) == 1


def test_merge_upserts_and_deletes_keys_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "LOADS_BEFORE_COMPACTION", 2)
    stored_table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    stored_table.merge(make_key_value_df(spark, a=1, b=1, c=1))
    stored_table.merge(
        make_key_value_df(spark, a=2, d=2), clear=make_key_value_df(spark, a=0, b=0)
    )
    assert collect_sorted_rows(stored_table.read()) == [("a", 2), ("c", 1), ("d", 2)]
    stored_table.merge(
        make_key_value_df(spark, b=3), clear=make_key_value_df(spark, d=0)
    )
    assert collect_sorted_rows(stored_table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert len(stored_table.unused_folders()) == 3


def test_merge_ignores_stale_versions(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], version=["value"]
    )
    stored_table.merge(make_key_value_df(spark, a=5, b=5, c=5))
    stored_table.merge(make_key_value_df(spark, a=4, b=6, c=5))
    assert collect_sorted_rows(stored_table.read()) == [("a", 5), ("b", 6), ("c", 5)]


def test_small_batch_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "LOADS_BEFORE_COMPACTION", 2)
    stored_table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], partition="value div 10"
    )
    stored_table.merge(make_key_value_df(spark, a=None, b=11, c=21, d=22))
    original_files = stored_table.read([0]).inputFiles()
    stored_table.merge(make_key_value_df(spark, c=23))
    stored_table.merge(
        make_key_value_df(spark, b=24), clear=make_key_value_df(spark, b=11)
    )
    assert collect_sorted_rows(stored_table.read()) == [
        ("a", None),
        ("b", 24),
        ("c", 23),
        ("d", 22),
    ]
    assert (
        collect_sorted_rows(stored_table.read([1])) == []
        and stored_table.read([0]).inputFiles() == original_files
    )
    (compacted_file,) = stored_table.read_near(
        make_key_value_df(spark, z=29)
    ).inputFiles()
    assert "=2/" in compacted_file


def test_merge_removes_moved_row_from_former_partition(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], partition="value div 10"
    )
    stored_table.merge(make_key_value_df(spark, a=11, b=12, c=13))
    former_partition = when(col("key") != "d", 1)
    stored_table.merge(
        make_key_value_df(spark, a=21, b=14, d=22), former_partition=former_partition
    )
    assert collect_sorted_rows(stored_table.read([1])) == [("b", 14), ("c", 13)]
    assert collect_sorted_rows(stored_table.read()) == [
        ("a", 21),
        ("b", 14),
        ("c", 13),
        ("d", 22),
    ]


def test_appends_are_compacted_without_rewriting_earlier_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "LOADS_BEFORE_COMPACTION", 2)
    stored_table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for i in range(4):
        stored_table.append(make_key_value_df(spark, a=i), f"load{i}")
    stored_table.append(make_key_value_df(spark, a=0), "load0")
    assert collect_sorted_rows(stored_table.read(), "value") == [(0,), (1,), (2,), (3,)]
    assert len({Path(file).parent for file in stored_table.read().inputFiles()}) == 2


def test_table_rejects_mismatched_schema(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(ValueError, match="layout"):
        StoredTable(spark, str(tmp_path), schemas.HISTORY)
    with pytest.raises(PySparkException):
        stored_table.append(make_key_value_df(spark, a=1).drop("value"))


def test_universe_csv_round_trips_any_text_and_survives_failed_overwrite(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "#é,商",
    ]
    texts.append("x" * 20_000)
    universe = table(
        spark, "universe", [(i, "d", t, t, t, t, t) for i, t in enumerate(texts)]
    )
    path = str(tmp_path / "universe")
    csv_files.export_csv(universe, path)
    with pytest.raises(PySparkException):
        csv_files.export_csv(make_failing_df(spark), path)
    assert collect_sorted_rows(
        csv_files.read_universe_csv(spark, path)
    ) == collect_sorted_rows(universe)


@pytest.mark.parametrize(
    "export, read",
    [
        (exports.export_parquet, inputs.read_panel),
        (
            exports.export_parquet,
            lambda spark, path: inputs.read_input(spark, path, "feed_bars"),
        ),
        (csv_files.export_csv, csv_files.read_history_csv),
        (csv_files.export_csv, csv_files.read_universe_csv),
    ],
)
def test_reader_completes_interrupted_overwrite(
    spark, tmp_path, monkeypatch, export, read
):
    def raise_connection_error(*_):
        raise ConnectionError

    path = str(tmp_path / "out")
    old_df, new_df = (
        make_df(spark, schemas.HISTORY, [{"date": date_at_offset(0), "ticker": t}])
        for t in "AB"
    )
    export(old_df, path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(OwnedDirectory, "move_to", raise_connection_error)
        export(new_df, path)
    assert not Path(path).exists()
    assert collect_sorted_rows(read(spark, path), "ticker") == [("B",)]


def read_wide_csv_parts(folder, dataset):
    files = sorted(Path(folder).glob(f"{dataset}.csv/*.csv"))
    return [list(csv.reader(file.read_text().splitlines())) for file in files]


def test_export_preserves_line_order_with_constant_tag(spark, tmp_path):
    df = spark.range(50).selectExpr(
        "'all' AS tag", "0 AS part", "-id AS place", "string(id)"
    )
    csv_files.export_tagged_lines(
        df.withColumnRenamed("id", "line"), str(tmp_path / "out")
    )
    assert read_wide_csv_parts(tmp_path / "out", "all") == [
        [[str(i)] for i in range(49, -1, -1)]
    ]


def test_small_files_export_writes_identical_files_directly_from_tasks(
    spark, tmp_path, monkeypatch
):
    def read_part_files(folder):
        return {
            file.relative_to(folder): file.read_bytes()
            for file in folder.glob("*/part-*")
        }

    session = spark.newSession()
    schema = "tag string, part int, place int, line string"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [(tag, i % 2, -i, f"é,{i}") for tag in ("A", "_b/ %", "") for i in range(7)]
    lines_df = make_df(session, schema, [*rows, ("A", 0, 1, None)])
    csv_files.export_tagged_lines(lines_df, str(tmp_path / "renamed"))
    monkeypatch.delattr(StoragePath, "glob")
    csv_files.export_tagged_lines(
        lines_df, str(tmp_path / "in place"), small_files=True
    )
    assert len(read_part_files(tmp_path / "renamed")) == 6
    assert read_part_files(tmp_path / "in place") == read_part_files(
        tmp_path / "renamed"
    )


def test_any_ticker_round_trips_through_file_name(spark, tmp_path):
    tickers = ["BRK.B", "^GSPC", "_A_1", ".x", "", " a+b%20 ", "é", "e\u0301"]
    tickers += ["a/b.csv", "part-1", "*"]
    text = "Date,Close,Volume\n2024-01-02 00:00:00+09:00,0.1,9007199254740993\n2024-01-03,NaN,"
    schema = "tag string, part int, place int, line string"
    lines_df = make_df(spark, schema, [(ticker, 0, 0, text) for ticker in tickers])
    folder = str(tmp_path / "files")
    csv_files.export_tagged_lines(lines_df, folder)
    expected_rows = [
        (date_at_offset(1), 0.1, 2**53 + 1),
        (date_at_offset(2), None, None),
    ]
    actual = collect_sorted_rows(
        union_ticker_files(spark, folder), "ticker", "date", "close", "volume"
    )
    assert actual == [
        (ticker, *row) for ticker in sorted(tickers) for row in expected_rows
    ]
    csv_files.export_tagged_lines(lines_df.limit(0), folder)
    assert union_ticker_files(spark, folder).count() == 0


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.scratch_scope(spark):
        materialized_df = scratch.materialize(make_key_value_df(spark, a=1), "pairs")
        file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and checkpoint_dir in file.parents
    assert not file.exists() and checkpoint_dir.exists()


@pytest.fixture
def without_shared_folder(spark, monkeypatch):
    """The session as if ``spark.checkpoint.dir`` had not been set."""
    checkpoint_dirs = [None]
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    return spark


def test_local_session_reuses_one_temporary_scratch_root(without_shared_folder):
    first, second = (
        scratch.get_scratch_root(without_shared_folder).path for _ in range(2)
    )
    assert first == second and first.startswith(f"file://{tempfile.gettempdir()}/")


def test_cluster_session_requires_checkpoint_dir(without_shared_folder, monkeypatch):
    monkeypatch.setattr(without_shared_folder.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(without_shared_folder)

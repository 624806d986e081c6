"""End-to-end CLI tests, from CSV inputs to loaded tables."""

import csv
import shlex

import pytest

from tests.building import (
    date_at_offset,
    collect_sorted_rows,
    make_small_market,
    write_data_folder,
)
from tickerloom import cli, schemas
from tickerloom.sources.csv_files import read_history_csv, read_universe_csv
from tickerloom.sources.warehouse import StoredTable


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory holding the small market as CSV."""
    for name, rows in make_small_market().tables().items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, schemas.INPUT_TABLES[name].names)
            writer.writeheader()
            writer.writerows(rows)
    return lambda command: cli.main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


MARKET_ARGS = (
    "--bars @feed_bars.csv --actions @feed_actions.csv --universe @universe.csv"
)


def test_history_export_overwrites_previous_output_and_loads_into_table(run, capsys):
    run(f"history {MARKET_ARGS} --output @history --window 2")
    run(f"history {MARKET_ARGS} --output @history --window 2 --start 2024-05-01")
    run("create-table --table @table --columns history")
    run("load --table @table --uri @history --replace --exported")
    assert f"now has {len(make_small_market().actions)} rows" in capsys.readouterr().out


def test_forecast_reads_wide_panel_files_for_all_datasets(run, spark, tmp_path):
    run(f"panel {MARKET_ARGS} --wide --output @wide")
    run(
        "forecast --wide --panel @wide --universe @universe.csv --output @targets "
        "--window 10 --fold-size 20 --label-kind point --grid '{\"max_depth\": [1, 2]}'"
    )
    targets_df = read_universe_csv(spark, str(tmp_path / "targets")).where(
        "status = 'ok'"
    )
    assert collect_sorted_rows(targets_df, "ticker") == [
        ("AAA.X",),
        ("AAA.X",),
        ("COIN_1",),
        ("SPY",),
        ("SPY",),
    ]


def test_stream_processes_available_files_and_terminates(run, spark, tmp_path):
    write_data_folder(tmp_path, feed_bars=make_small_market().bars)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "feed_bars.parquet").rename(tmp_path / "inbox" / "night.parquet")
    run(
        "stream-bars --bars @inbox --universe @universe.csv --table @bars --checkpoint @progress"
    )
    assert StoredTable.open(spark, str(tmp_path / "bars")).count() == len(
        make_small_market().bars
    )


def test_import_unions_per_ticker_files_into_feeds(run, spark, tmp_path):
    (tmp_path / "files").mkdir()
    header = "Date,Open,High,Low,Close,Adj Close,Volume,Dividends,Stock Splits\n"
    for ticker, volume in [("^A.b+c", "1200.0"), ("B", "7")]:
        text = f"{header}2024-01-02 00:00:00+09:00,1,1,1,10,99,{volume},1.0,0.0\n"
        (tmp_path / "files" / f"{ticker}.csv").write_text(text)
    (tmp_path / "list.csv").write_text("ticker\nB\n^A.b+c\n")
    run("import-files --files @files --data @data")
    feed_args = "--bars @data/feed_bars.parquet --actions @data/feed_actions.parquet"
    run(f"history {feed_args} --universe @list.csv --output @history")
    history_df = read_history_csv(spark, str(tmp_path / "history"))
    assert collect_sorted_rows(history_df, "ticker", "date", "adj_close", "volume") == [
        ("B", date_at_offset(1), 9, 7),
        ("^A.b+c", date_at_offset(1), 9, 1200),
    ]


def test_appends_landing_files_to_table_with_custom_schema(run, spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "good.csv").write_text("a,b\n7,x\n")
    # Synthetic value that overflows the int column.
    (tmp_path / "landing" / "bad.csv").write_text("a,b\n1,y\n99999999999,z\n")
    run(
        "append-files --files @landing --table @table --columns '`n.o` int, fields string'"
    )
    assert collect_sorted_rows(
        StoredTable.open(spark, str(tmp_path / "table")).read()
    ) == [(7, "x")]


def test_rejects_unknown_label_kind(run):
    with pytest.raises(SystemExit):
        run(
            "forecast --panel @panel --universe @universe.csv --output @out --label-kind mean"
        )

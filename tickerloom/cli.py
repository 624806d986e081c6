"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tickerloom import schemas
from tickerloom.market import MarketData
from tickerloom.models.grid import parameter_grid
from tickerloom.models.settings import DEFAULT_SETTINGS, ForecastSettings
from tickerloom.operators.csv_lines import StagedFiles
from tickerloom.operators.features import VOLUME_DIRECTIONS
from tickerloom.operators.feeds import DEFAULT_START
from tickerloom.operators.folds import WalkForward
from tickerloom.operators.labels import LABEL_KINDS
from tickerloom.plans import csv_loads, daily, forecast, history, panel
from tickerloom.plans.load_requests import FileArchive, RequestedTables
from tickerloom.queries.catalog import QUERIES
from tickerloom.reports.feed_quality import rejected_rows
from tickerloom.reports.returns import track_targets
from tickerloom.session import build_session
from tickerloom.sources.csv_files import read_landed_files
from tickerloom.sources.exports import export_parquet, resolve_published_path
from tickerloom.sources.inputs import read_input, read_panel, stream_table, table_path
from tickerloom.sources.ticker_files import read_ticker_files, union_ticker_files
from tickerloom.sources.warehouse import CatalogTable, StoredTable
from tickerloom.sources.wide_files import read_wide_csv
from tickerloom.streaming import bars as bar_streams
from tickerloom.streaming import history as history_streams
from tickerloom.streaming import loads as load_streams
from tickerloom.streaming.arrivals import FeedArrivals, stream_arrivals
from tickerloom.streaming.batches import StreamOptions

_NAMED_SCHEMAS = {
    "history": schemas.HISTORY,
    "panel": schemas.PANEL,
    "prices": schemas.VENDOR_PRICES,
}


def _required_option(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text, **kwargs}


def _option_with_default(default, help_text: str, **kwargs) -> dict:
    return {
        "default": default,
        "type": type(default),
        "help": f"{help_text} ({default})",
        **kwargs,
    }


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


_DATA_OPTIONS = {"--data": _required_option("folder of the input tables")}
_OUTPUT_OPTIONS = {"--output": _required_option("folder to replace")}
_TABLE_OPTIONS = {"--table": _required_option("folder of the stored table")}
_JOB_TABLES_OPTIONS = {
    "--tables": _required_option("folder of the job's stored tables")
}
_UNIVERSE_OPTIONS = {"--universe": _required_option("ticker list, as Parquet or .csv")}
_START_OPTIONS = {"--start": _option_with_default(DEFAULT_START, "first day of prices")}
_BARS_OPTIONS = {"--bars": _required_option("price feed")}
_FEED_OPTIONS = {
    **_BARS_OPTIONS,
    "--actions": _required_option("feed of dividends and splits"),
    **_START_OPTIONS,
}
_MARKET_OPTIONS = {**_FEED_OPTIONS, **_UNIVERSE_OPTIONS}
_PANEL_OPTIONS = {
    "--panel": _required_option("stored panel"),
    "--wide": _flag_option("the panel is a wide CSV"),
}
_WINDOW_OPTIONS = {
    "--window": _option_with_default(DEFAULT_SETTINGS.window, "horizon in rows")
}
_FORECAST_OPTIONS = {
    **_WINDOW_OPTIONS,
    "--label-kind": _option_with_default(
        DEFAULT_SETTINGS.label_kind, "return to predict", choices=LABEL_KINDS
    ),
    "--ticker-type": _option_with_default(
        DEFAULT_SETTINGS.ticker_type, "type of security to forecast"
    ),
    "--benchmark": _option_with_default(
        DEFAULT_SETTINGS.benchmark, "ticker that is always forecast"
    ),
    "--volume-direction": _option_with_default(
        DEFAULT_SETTINGS.volume_direction,
        "of the volume ratio",
        choices=VOLUME_DIRECTIONS,
    ),
    "--fold-size": _option_with_default(
        DEFAULT_SETTINGS.folds.size, "validation rows per fold"
    ),
    "--max-folds": _option_with_default(
        DEFAULT_SETTINGS.folds.max_folds, "most folds per ticker"
    ),
    "--gap": _option_with_default(
        DEFAULT_SETTINGS.folds.gap, "rows left out before each validation range"
    ),
    "--grid": {"type": json.loads, "help": 'candidates, such as {"max_depth": [1, 2]}'},
    "--seed": _option_with_default(DEFAULT_SETTINGS.seed, "seed of all sampling"),
}
_SCHEMA_OPTIONS = {
    "--columns": _option_with_default(
        "prices", f"{', '.join(_NAMED_SCHEMAS)}, or a DDL list of columns"
    )
}
_FILE_OPTIONS = {
    "--files": _required_option("landing folder, or a .parquet table of landed files"),
    **_SCHEMA_OPTIONS,
}
_REQUEST_OPTIONS = {"--requests": _required_option("load requests"), **_FILE_OPTIONS}
_STREAM_OPTIONS = {
    "--checkpoint": _required_option("folder for the stream's progress"),
    "--interval": {
        "help": "keep running, such as '5 minutes'; else stop when up to date"
    },
}

Handler = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Handler, dict]] = {}


def _register_command(name: str, *option_groups: dict) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, {
            flag: group[flag] for group in option_groups for flag in group
        }
        return handler

    return register


def _read_market(spark: SparkSession, args: Namespace) -> MarketData:
    return MarketData.read(spark, args.bars, args.actions, args.universe, args.start)


def _read_universe(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, args.universe, "universe")


def _read_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    return (read_wide_csv if args.wide else read_panel)(spark, args.panel)


def _build_forecast_settings(args: Namespace) -> ForecastSettings:
    return ForecastSettings(
        window=args.window,
        label_kind=args.label_kind,
        ticker_type=args.ticker_type,
        benchmark=args.benchmark,
        volume_direction=args.volume_direction,
        folds=WalkForward(args.fold_size, args.max_folds, args.gap),
        grid=parameter_grid(**args.grid) if args.grid else DEFAULT_SETTINGS.grid,
        seed=args.seed,
    )


def _resolve_schema(args: Namespace) -> StructType:
    return _NAMED_SCHEMAS.get(args.columns) or DataType.fromDDL(args.columns)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_landed_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if _is_parquet_path(args.files):
        return read_input(spark, args.files, "csv_files")
    return read_landed_files(spark, args.files)


def _stage_files(spark: SparkSession, args: Namespace) -> StagedFiles:
    return StagedFiles.stage(_read_landed_files(spark, args), _resolve_schema(args))


def _read_feed_streams(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    bars = stream_table(spark, args.bars, "feed_bars")
    return bars, stream_table(spark, args.actions, "feed_actions")


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.checkpoint, args.interval)


@_register_command(
    "import-files",
    {"--files": _required_option("folder of <ticker>.csv"), **_DATA_OPTIONS},
)
def _import_files(spark: SparkSession, args: Namespace) -> None:
    """Turn downloads with one CSV per ticker into the two feeds of a data folder."""
    for table in ("feed_bars", "feed_actions"):
        export_parquet(
            read_ticker_files(spark, args.files, table), table_path(args.data, table)
        )


@_register_command(
    "stack-files",
    {"--files": _required_option("folder of <ticker>.csv")},
    _OUTPUT_OPTIONS,
)
def _union_files(spark: SparkSession, args: Namespace) -> None:
    """Stack downloads with one CSV per ticker into one long table of prices."""
    export_parquet(union_ticker_files(spark, args.files), args.output)


@_register_command("history", _MARKET_OPTIONS, _WINDOW_OPTIONS, _OUTPUT_OPTIONS)
def _export_history(spark: SparkSession, args: Namespace) -> None:
    """Export the dividend-adjusted history as CSV."""
    history.run_history(_read_market(spark, args), args.output, args.window)


@_register_command(
    "merge-history",
    _MARKET_OPTIONS,
    _WINDOW_OPTIONS,
    _TABLE_OPTIONS,
    {"--merge-id": _required_option("name of the merge")},
)
def _merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge new downloads into a stored history."""
    table = history.maintained_history(spark, args.table)
    history.merge_history(_read_market(spark, args), table, args.merge_id, args.window)


@_register_command(
    "panel",
    _MARKET_OPTIONS,
    _OUTPUT_OPTIONS,
    {"--wide": _flag_option("write one wide CSV per dataset")},
)
def _build_panel(spark: SparkSession, args: Namespace) -> None:
    """Store the aligned, filled panel."""
    (panel.run_wide_panels if args.wide else panel.run_panel)(
        _read_market(spark, args), args.output
    )


@_register_command("add-listings", _MARKET_OPTIONS, _TABLE_OPTIONS)
def _add_listings(spark: SparkSession, args: Namespace) -> None:
    """Add the tickers that a panel table lacks."""
    added_rows = panel.add_listings(
        _read_market(spark, args), panel.panel_table(spark, args.table)
    )
    print(f"{added_rows.count()} rows added")


@_register_command("quarantine", _MARKET_OPTIONS, _OUTPUT_OPTIONS)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Store the feed rows that reading leaves out, with the reasons."""
    export_parquet(rejected_rows(_read_market(spark, args)), args.output)


@_register_command(
    "forecast", _PANEL_OPTIONS, _UNIVERSE_OPTIONS, _FORECAST_OPTIONS, _OUTPUT_OPTIONS
)
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Export the universe with a price target per listing as CSV."""
    forecast.run_forecast(
        _read_panel(spark, args),
        _read_universe(spark, args),
        args.output,
        _build_forecast_settings(args),
    )


@_register_command("train", _PANEL_OPTIONS, _FORECAST_OPTIONS, _OUTPUT_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Store one tuned model per ticker."""
    forecast.train_models(
        _read_panel(spark, args), args.output, _build_forecast_settings(args)
    )


@_register_command(
    "score",
    _PANEL_OPTIONS,
    {
        "--models": _required_option("stored models"),
        "--since": _required_option("first day to score"),
    },
    _OUTPUT_OPTIONS,
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score later days with stored models."""
    scores = forecast.score_stored_models(
        _read_panel(spark, args), args.models, args.since
    )
    export_parquet(scores, args.output)


@_register_command(
    "track",
    _PANEL_OPTIONS,
    {"--targets": _required_option("stored scores")},
    _WINDOW_OPTIONS,
    _OUTPUT_OPTIONS,
)
def _track(spark: SparkSession, args: Namespace) -> None:
    """Show when stored price targets were reached, and which are open or missed."""
    targets = spark.read.parquet(resolve_published_path(spark, args.targets))
    export_parquet(
        track_targets(targets, _read_panel(spark, args), args.window), args.output
    )


@_register_command(
    "backtest",
    _MARKET_OPTIONS,
    _FORECAST_OPTIONS,
    _TABLE_OPTIONS,
    _OUTPUT_OPTIONS,
    {"--cutoffs": _required_option("days", nargs="+")},
)
def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Forecast as of past days and compare with what followed."""
    table = StoredTable(spark, args.table, forecast.BACKTEST_PREDICTIONS)
    outcomes = forecast.run_backtest(
        _read_market(spark, args), args.cutoffs, table, _build_forecast_settings(args)
    )
    export_parquet(outcomes, args.output)


@_register_command(
    "daily",
    _FEED_OPTIONS,
    _FORECAST_OPTIONS,
    {
        "--workspace": _required_option("folder of the chain's files and tables"),
        "--run-id": _required_option(
            "name of the run, such as the date; repeat it to resume"
        ),
        "--until": _option_with_default(
            daily.STAGES[-1], "last stage to run", choices=daily.STAGES
        ),
    },
)
def _run_daily_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the daily chain."""
    bars = read_input(spark, args.bars, "feed_bars")
    actions = read_input(spark, args.actions, "feed_actions")
    workspace = daily.Workspace(spark, args.workspace)
    pipeline = daily.DailyRun(
        workspace,
        args.run_id,
        bars,
        actions,
        _build_forecast_settings(args),
        args.start,
    )
    pipeline.run(args.until)


@_register_command(
    "set-universe",
    _UNIVERSE_OPTIONS,
    {"--workspace": _required_option("folder of the daily chain")},
)
def _set_universe(spark: SparkSession, args: Namespace) -> None:
    """Give the daily chain its ticker lists."""
    daily.Workspace(spark, args.workspace).store_universe(_read_universe(spark, args))


@_register_command("create-table", _TABLE_OPTIONS, _SCHEMA_OPTIONS)
def _create_table(spark: SparkSession, args: Namespace) -> None:
    """Create an empty stored table to load CSV files into."""
    StoredTable(spark, args.table, _resolve_schema(args))


@_register_command(
    "load",
    _TABLE_OPTIONS,
    {
        "--uri": _required_option("CSV file or folder"),
        "--replace": _flag_option("replace the table's rows instead of appending"),
        "--exported": _flag_option("the CSV was written by another of these commands"),
        "--catalog": _flag_option("--table names a table of Spark's catalog"),
    },
)
def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV into a table, completely or not at all."""
    table = (CatalogTable if args.catalog else StoredTable.open)(spark, args.table)
    total_rows = csv_loads.load_csv(
        args.uri, table, args.replace, exported=args.exported
    )
    print(f"{args.table} now has {total_rows} rows")


@_register_command("append-files", _FILE_OPTIONS, _TABLE_OPTIONS)
def _append_files(spark: SparkSession, args: Namespace) -> None:
    """Append many landed files to a table, refusing those with a bad line."""
    table = StoredTable(spark, args.table, _resolve_schema(args))
    report = csv_loads.append_files(_read_landed_files(spark, args), table)
    report.bad_lines.show(truncate=False)
    print(
        f"{args.table} now has {report.total_rows} rows; {report.refused_files} files refused"
    )


@_register_command("replace-files", _FILE_OPTIONS, _JOB_TABLES_OPTIONS)
def _replace_files(spark: SparkSession, args: Namespace) -> None:
    """Give each landed file's target the rows of its latest good version."""
    targets = csv_loads.FileTargets(spark, args.tables, _resolve_schema(args))
    targets.replace(_read_landed_files(spark, args)).show(truncate=False)


@_register_command(
    "upsert-files", {"--files": _FILE_OPTIONS["--files"]}, _JOB_TABLES_OPTIONS
)
def _upsert_files(spark: SparkSession, args: Namespace) -> None:
    """Merge new price files into one row per ticker and day, and show their bad lines."""
    prices = csv_loads.MergedPrices(spark, args.tables)
    prices.upsert(_read_landed_files(spark, args)).show(truncate=False)


@_register_command("run-requests", _REQUEST_OPTIONS, _JOB_TABLES_OPTIONS)
def _run_requests(spark: SparkSession, args: Namespace) -> None:
    """Carry out a table of load requests."""
    tables = RequestedTables(spark, args.tables, _resolve_schema(args))
    tables.serve(
        read_input(spark, args.requests, "load_requests"), _stage_files(spark, args)
    )
    tables.journal.read().groupBy("outcome").count().show()


@_register_command(
    "stream-requests", _REQUEST_OPTIONS, _JOB_TABLES_OPTIONS, _STREAM_OPTIONS
)
def _stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Carry out load requests as they arrive, while files keep landing."""
    requests = stream_table(spark, args.requests, "load_requests")
    archive = FileArchive(spark, f"{args.tables}/archive", _resolve_schema(args))
    stream_args = (
        archive,
        RequestedTables(spark, args.tables, _resolve_schema(args)),
        _build_stream_options(args),
    )
    if _is_parquet_path(args.files):
        files = stream_table(spark, args.files, "csv_files")
        load_streams.serve_deliveries(requests, files, *stream_args).awaitTermination()
    else:
        load_streams.serve_folder(requests, args.files, *stream_args).awaitTermination()


@_register_command(
    "stream-files",
    {"--files": _required_option("landing folder")},
    _SCHEMA_OPTIONS,
    _JOB_TABLES_OPTIONS,
    _STREAM_OPTIONS,
)
def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Append each CSV file that lands in a folder, or is overwritten there, exactly once."""
    target = load_streams.LandedLines(spark, args.tables, _resolve_schema(args))
    load_streams.watch_folder(
        args.files, target, _build_stream_options(args)
    ).awaitTermination()


@_register_command(
    "stream-bars",
    _BARS_OPTIONS,
    _UNIVERSE_OPTIONS,
    _START_OPTIONS,
    _TABLE_OPTIONS,
    _STREAM_OPTIONS,
)
def _stream_bars(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of current bars."""
    bar_streams.stream_current_bars(
        stream_table(spark, args.bars, "feed_bars"),
        _read_universe(spark, args),
        bar_streams.current_bars_table(spark, args.table),
        _build_stream_options(args),
        args.start,
    ).awaitTermination()


@_register_command(
    "stream-momentum",
    _BARS_OPTIONS,
    _UNIVERSE_OPTIONS,
    _START_OPTIONS,
    _TABLE_OPTIONS,
    _STREAM_OPTIONS,
)
def _stream_momentum(spark: SparkSession, args: Namespace) -> None:
    """Keep each ticker's latest close, momentum and volume ratio."""
    bar_streams.stream_momentum(
        stream_table(spark, args.bars, "feed_bars"),
        _read_universe(spark, args),
        bar_streams.momentum_table(spark, args.table),
        _build_stream_options(args),
        args.start,
    ).awaitTermination()


@_register_command(
    "stream-arrivals", _BARS_OPTIONS, _JOB_TABLES_OPTIONS, _STREAM_OPTIONS
)
def _stream_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Keep the figures of each night's downloads."""
    feed = stream_table(spark, args.bars, "feed_bars")
    target = FeedArrivals(spark, args.tables)
    stream_arrivals(feed, target, _build_stream_options(args)).awaitTermination()


@_register_command(
    "stream-history", _MARKET_OPTIONS, _WINDOW_OPTIONS, _TABLE_OPTIONS, _STREAM_OPTIONS
)
def _stream_history(spark: SparkSession, args: Namespace) -> None:
    """Keep the adjusted history current from both feeds."""
    history_streams.stream_history(
        *_read_feed_streams(spark, args),
        _read_universe(spark, args),
        history.maintained_history(spark, args.table),
        _build_stream_options(args),
        args.window,
        args.start,
    ).awaitTermination()


@_register_command(
    "stream-forecasts",
    _MARKET_OPTIONS,
    _FORECAST_OPTIONS,
    _JOB_TABLES_OPTIONS,
    _STREAM_OPTIONS,
)
def _stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Refresh and log the price targets whenever downloads arrive."""
    target = history_streams.LiveForecasts(
        spark, args.tables, _read_universe(spark, args)
    )
    history_streams.stream_forecasts(
        *_read_feed_streams(spark, args),
        target,
        _build_stream_options(args),
        _build_forecast_settings(args),
        args.start,
    ).awaitTermination()


@_register_command(
    "query",
    {
        "name": {"choices": QUERIES, "metavar": "name", "help": ", ".join(QUERIES)},
        **_DATA_OPTIONS,
        "--output": {
            "help": "Parquet folder to replace; else the first rows are shown"
        },
    },
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        export_parquet(result, args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Daily market data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, option_kwargs in options.items():
            subparser.add_argument(flag, **option_kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    args.handler(spark or build_session(), args)

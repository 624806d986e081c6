"""Queries that load landed CSV files into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.market import MarketData
from tickerloom.operators import csv_lines
from tickerloom.operators.requests import check_requests
from tickerloom.plans.csv_loads import (
    FileTargets,
    MergedPrices,
    append_files,
    latest_lines,
)
from tickerloom.plans.load_requests import RequestedTables
from tickerloom.queries import EARLIER_RUN
from tickerloom.reports.feed_quality import reconcile_closes
from tickerloom.schemas import VENDOR_PRICES
from tickerloom.scratch import new_scratch_folder
from tickerloom.sources.csv_files import export_csv
from tickerloom.sources.inputs import read_table
from tickerloom.sources.warehouse import StoredTable


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in the landed files that would fail a load, each with its invalid field."""
    files = read_table(spark, data_dir, "csv_files")
    return csv_lines.bad_lines(csv_lines.parse_lines(files, VENDOR_PRICES))


def csv_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed file to a table atomically and return the table."""
    table = StoredTable(spark, new_scratch_folder(spark, "table"), VENDOR_PRICES)
    append_files(read_table(spark, data_dir, "csv_files"), table)
    return table.read()


def csv_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each target with its file's latest valid version and return all target rows."""
    targets = FileTargets(spark, new_scratch_folder(spark, "targets"))
    report = targets.replace(read_table(spark, data_dir, "csv_files"))
    export_csv(report, new_scratch_folder(spark, "report"))
    return targets.rows.read()


def csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping files in two batches, keeping one row per ticker and date."""
    files = read_table(spark, data_dir, "csv_files")
    prices = MergedPrices(spark, new_scratch_folder(spark, "prices"))
    in_first_batch = col("landed_at") < timestamp_ntz_literal(EARLIER_RUN)
    prices.upsert(files.where(in_first_batch))
    prices.upsert(files.where(~in_first_batch))
    return prices.read()


def load_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile closing prices in the landed files against the market feed, per ticker."""
    staged = csv_lines.StagedFiles.stage(
        read_table(spark, data_dir, "csv_files"), VENDOR_PRICES
    )
    bars = MarketData.from_folder(spark, data_dir).bars()
    return reconcile_closes(latest_lines(staged.good_lines()), bars)


def load_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON load request, returning its error or its table, file and write mode."""
    return check_requests(read_table(spark, data_dir, "load_requests")).drop(
        "received_at"
    )


def _run_load_requests(spark: SparkSession, data_dir: str) -> RequestedTables:
    files = csv_lines.StagedFiles.stage(
        read_table(spark, data_dir, "csv_files"), VENDOR_PRICES
    )
    tables = RequestedTables(spark, new_scratch_folder(spark, "tables"))
    tables.serve(read_table(spark, data_dir, "load_requests"), files)
    return tables


def load_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests and return each request's outcome and resulting table size."""
    return (
        _run_load_requests(spark, data_dir)
        .outcomes()
        .drop("received_at", "problem", "uri")
    )


def loaded_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rows, loads and failures per requested table to detect empty or stale tables."""
    return _run_load_requests(spark, data_dir).summary()

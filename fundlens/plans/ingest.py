"""Report loading jobs: ingest, checks on delivered files, merges and the month-end run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import ingest as ing
from fundlens.operators import reconciliation as rec
from fundlens.plans.performance import best_funds_report
from fundlens.schemas import HOLDINGS_COLUMNS
from fundlens.session import fresh_dir, written
from fundlens.sources import tables
from fundlens.sources.sinks import HoldingsTable, quarantine, read_csv_report, write_csv_report


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.report_lines(spark, data_dir)


def _parsed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines split into cells and a small row per delivery, both used by several stages of a job.

    They are written for each run, so a later run in the same session sees the files that have landed since.
    """
    parsed = written(ing.parse_lines(lines), "parsed-lines")
    return parsed, written(ing.delivery_summary(parsed), "deliveries")


def load_reports(spark: SparkSession, lines: DataFrame, table: HoldingsTable, quarantine_path: str,
                 rows_report_path: str | None = None) -> DataFrame:
    """Append the latest accepted deliveries to ``table`` and quarantine rejected files.

    Returns the loaded rows with their delivery columns.  The rows-per-file
    report is written when a path is given.
    """
    lines, summary = _parsed(lines)
    rows = ing.load_rows(lines, summary).persist()
    table.append(rows)
    quarantine(ing.rejected_lines(lines, summary), quarantine_path)
    if rows_report_path:
        write_csv_report(ing.rows_per_file(summary, rows), rows_report_path)
    rows.unpersist()
    return rows


def ingest_fund_reports(spark: SparkSession, data_dir: str, table_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Load every delivered report file into the holdings table (created if absent).

    Rows are appended partitioned by month, rejected files go to quarantine
    with their reason, and a rows-per-file report is written beside them.
    Without ``table_path`` a new table is made and its contents returned;
    otherwise the loaded rows are returned.
    """
    fresh = table_path is None
    base = fresh_dir(spark, "ingest")
    table = HoldingsTable.create_if_absent(spark, table_path or f"{base}/holdings")
    rows = load_reports(spark, _lines(spark, data_dir), table, quarantine_path or f"{base}/quarantine",
                        f"{base}/rows_per_file")
    return table.read() if fresh else rows.select(*HOLDINGS_COLUMNS)


def holdings_by_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdings row with the delivery and line it came from, superseded deliveries included."""
    return ing.holdings_by_file_lineage(*_parsed(_lines(spark, data_dir)))


def ingest_rejected_files(spark, data_dir):
    """Latest deliveries that load nothing, with the first reason that applies."""
    return ing.ingest_rejected_files(ing.delivery_summary(_lines(spark, data_dir)))


def ingest_rows_per_file(spark, data_dir):
    """Rows each accepted file adds after its within-file repeats are removed (0 included)."""
    return ing.ingest_rows_per_file(_lines(spark, data_dir))


def within_file_duplicates(spark, data_dir):
    """Typed rows listed more than once inside one accepted file, with their number of copies."""
    return ing.within_file_duplicates(_lines(spark, data_dir))


def parse_report_file_names(spark, data_dir):
    """Fund name and month of every distinct file name."""
    return ing.parse_report_file_names(_lines(spark, data_dir))


def file_name_parse_failures(spark, data_dir):
    """File names giving no date, an invalid date, or no fund name."""
    return ing.file_name_parse_failures(_lines(spark, data_dir))


def normalize_report_headers(spark, data_dir):
    """Each delivery's header cells with their normalised name and whether it is a holdings column."""
    return ing.normalize_report_headers(ing.delivery_summary(_lines(spark, data_dir)))


def report_file_manifest(spark, data_dir):
    """Every delivery with its parsed name, identifier layout, data line count and load status."""
    return ing.report_file_manifest(_lines(spark, data_dir))


def late_report_deliveries(spark, data_dir, max_days: int = 30):
    """Deliveries that arrived more than max_days after the end of their report month."""
    return ing.late_report_deliveries(ing.delivery_summary(_lines(spark, data_dir)), max_days)


def redelivered_reports(spark, data_dir):
    """File names delivered more than once, and how many lines the newest delivery changed."""
    return ing.redelivered_reports(_lines(spark, data_dir))


def report_layout_drift(spark, data_dir):
    """Header layouts used by each fund's current report files."""
    return ing.report_layout_drift(ing.delivery_summary(_lines(spark, data_dir)))


def _working_table(spark: SparkSession, data_dir: str, table_path: str | None) -> HoldingsTable:
    """The holdings table to change: the given one, or a new copy of the data folder's holdings."""
    if table_path is not None:
        return HoldingsTable.create_if_absent(spark, table_path)
    table = HoldingsTable.create_if_absent(spark, fresh_dir(spark, "holdings"))
    table.append(tables.holdings(spark, data_dir))
    return table


def upsert_fund_reports(spark: SparkSession, data_dir: str, table_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Merge newly delivered reports into the holdings table.

    Every fund-month present in the new reports replaces all its old rows;
    other fund-months are added, all in one commit.  Rejected files stay out of
    the table.
    """
    table = _working_table(spark, data_dir, table_path)
    lines, summary = _parsed(_lines(spark, data_dir))
    table.replace_fund_months(ing.load_rows(lines, summary))
    quarantine(ing.rejected_lines(lines, summary), quarantine_path or fresh_dir(spark, "quarantine"))
    return table.read()


NEW_POSITION_COLUMNS = ["fund_name", "month"]


def reconcile_loaded_rows(rows: DataFrame, ref: tables.ReferenceData) -> DataFrame:
    """Reconciliation of freshly loaded rows, keeping each position's fund and month."""
    return rec.reconcile(rows, ref.bond_reference, ref.bond_prices, ref.equity_prices,
                         NEW_POSITION_COLUMNS).select(*NEW_POSITION_COLUMNS, *rec.REPORT_COLUMNS)


def reconcile_new_reports(spark: SparkSession, data_dir: str, output_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Load newly delivered report files and reconcile their bond and equity prices.

    Rejected files are quarantined; the reconciliation is written as a CSV report.
    """
    lines, summary = _parsed(_lines(spark, data_dir))
    quarantine(ing.rejected_lines(lines, summary), quarantine_path or fresh_dir(spark, "quarantine"))
    report = reconcile_loaded_rows(ing.load_rows(lines, summary), tables.ReferenceData.load(spark, data_dir))
    path = output_path or fresh_dir(spark, "new-reports-reconciliation")
    write_csv_report(report, path)
    return read_csv_report(spark, path, report.schema)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-months in both the new reports and the loaded holdings, with how much they differ."""
    new = ing.ingest_fund_reports(_lines(spark, data_dir)).where(F.col("month").isNotNull())
    old = tables.holdings(spark, data_dir).where(F.col("month").isNotNull())
    both = old.select(*HOLDINGS_COLUMNS, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*HOLDINGS_COLUMNS, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    changed = (
        both.groupBy(*HOLDINGS_COLUMNS)
        .agg(F.sum("_old").alias("_o"), F.sum("_new").alias("_n"))
        .groupBy("fund_name", "month")
        .agg(F.sum(F.abs(F.col("_o") - F.col("_n"))).alias("changed_rows"))
    )

    def totals(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("fund_name", "month").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.coalesce(F.sum("market_value"), F.lit(0.0)).alias(f"{prefix}_market_value"),
        )

    return (
        totals(old, "old")
        .join(totals(new, "new"), ["fund_name", "month"])
        .join(changed, ["fund_name", "month"])
        .select("fund_name", "month", "old_rows", "new_rows", "old_market_value", "new_market_value",
                "changed_rows")
    )


def monthly_close_run(spark: SparkSession, data_dir: str, table_path: str | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Month-end sequence: load new report files, reconcile prices, then report each month's best fund.

    Stages run in that order over the same updated holdings table; the
    reconciliation and best-fund reports are written under ``output_dir``.
    """
    out = output_dir or fresh_dir(spark, "monthly-close")
    table = _working_table(spark, data_dir, table_path)
    load_reports(spark, _lines(spark, data_dir), table, f"{out}/quarantine", f"{out}/rows_per_file")
    ref = tables.ReferenceData.load(spark, data_dir)
    holdings = table.read()
    write_csv_report(rec.reconcile_prices(holdings, ref.bond_reference, ref.bond_prices, ref.equity_prices),
                     f"{out}/reconciliation")
    return best_funds_report(spark, holdings, f"{out}/best_performing_funds")


def ingest_report_folder(spark: SparkSession, folder: str, table_path: str, quarantine_path: str,
                         rows_report_path: str | None = None) -> DataFrame:
    """Load a folder of delivered CSV report files into the holdings table (created if absent).

    Each ``*.csv`` file is one delivery named like the report; the folder is
    read in one plan however many files it holds.  Returns the holdings table.
    """
    from fundlens.sources.report_files import read_report_files

    table = HoldingsTable.create_if_absent(spark, table_path)
    load_reports(spark, read_report_files(spark, folder), table, quarantine_path, rows_report_path)
    return table.read()

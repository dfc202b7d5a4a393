"""The individual steps of the load, reconciliation and best-fund jobs, each runnable on its own.

They expose the intermediate tables of the three main jobs -- useful for
inspecting a run or building a variant of a job -- and reuse the same
operators, so a step returns exactly what the job computes at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.columns import match_key, month_start
from fundlens.functions.file_names import with_file_name_parts
from fundlens.operators import ingest as ing
from fundlens.operators import performance as perf
from fundlens.operators import prices as px
from fundlens.operators import reconciliation as rec
from fundlens.plans.reconciliation import adhoc_sql_report, reconcile_prices
from fundlens.schemas import BOND_TYPE, EQUITY_TYPE, HOLDINGS_COLUMNS
from fundlens.session import fresh_dir
from fundlens.sources import tables
from fundlens.sources.sinks import HoldingsTable


def _lines(spark, data_dir):
    return tables.report_lines(spark, data_dir)


def _holdings(spark, data_dir):
    return tables.holdings(spark, data_dir)


# Loading steps -----------------------------------------------------------------------------


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that load: the latest of each file name, not rejected."""
    summary = ing.delivery_summary(_lines(spark, data_dir))
    return summary.where(F.col("is_latest") & F.col("reason").isNull()).select(
        "delivery_id", "file_name", "arrived_at", "fund_name", "month"
    )


def create_holdings_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Create the month-partitioned holdings table unless it exists; returns its contents."""
    return HoldingsTable.create_if_absent(spark, table_path or fresh_dir(spark, "holdings")).read()


def append_holdings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Append the loaded rows to the holdings table by column name; returns rows appended per file."""
    table = HoldingsTable.create_if_absent(spark, table_path or fresh_dir(spark, "holdings"))
    lines = _lines(spark, data_dir)
    rows = ing.load_rows(lines).persist()
    table.append(rows)
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_appended"))


def sql_report(spark: SparkSession, data_dir: str, sql_path: str | None = None) -> DataFrame:
    """Run a SQL file's SELECT over the holdings and reference views."""
    return adhoc_sql_report(spark, data_dir, sql_path)


def write_csv_report(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the reconciliation report as CSV (spaces kept, NULL empty) and read it back."""
    return reconcile_prices(spark, data_dir, output_path)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's header names after normalisation, in file order."""
    return ing.delivery_summary(_lines(spark, data_dir)).select("delivery_id", "file_name", "header_names")


def align_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of loading files mapped onto the holdings columns by header name, absent ones NULL."""
    lines = _lines(spark, data_dir)
    return ing.typed_rows(lines, ing.delivery_summary(lines))


def tag_fund_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file manifest: one row per file name with the fund and month read from it."""
    return ing.parse_report_file_names(_lines(spark, data_dir))


def dedupe_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows with repeats inside one file kept once; repeats across files stay."""
    return ing.load_rows(_lines(spark, data_dir))


def _file_name_parts(spark, data_dir) -> DataFrame:
    parts = with_file_name_parts(_lines(spark, data_dir).select("file_name").distinct())
    return parts.select("file_name", F.struct("date_token", "month", "fund_name").alias("_p"))


def manifest_date_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date token found in each file name (NULL when none)."""
    return _file_name_parts(spark, data_dir).select("file_name", F.col("_p.date_token").alias("date_token"))


def manifest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file name's date token and the 'YYYY-MM' month read from it."""
    return _file_name_parts(spark, data_dir).select(
        "file_name", F.col("_p.date_token").alias("date_token"), F.col("_p.month").alias("month")
    )


def manifest_fund_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file name's fund name."""
    return _file_name_parts(spark, data_dir).select("file_name", F.col("_p.fund_name").alias("fund_name"))


# Best-fund steps ---------------------------------------------------------------------------


def performance_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdings columns the return calculation reads: all but the ISIN, every row."""
    return _holdings(spark, data_dir).select(*[c for c in HOLDINGS_COLUMNS if c != "isin"])


def truncate_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored month text with the first day of the month it names."""
    return _holdings(spark, data_dir).where(F.col("month").isNotNull()).select("month").distinct().select(
        "month", month_start("month").alias("month_start")
    )


def opening_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-month totals with the closing value of the fund's previous reported month."""
    return perf.with_returns(perf.fund_month_totals(_holdings(spark, data_dir))).select(
        "fund_name", "month", "fund_mv_end", "realized_p_l", "fund_mv_start"
    )


def rate_of_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fund-month's rate of return, NULL for a first month or 0/0."""
    return perf.with_returns(perf.fund_month_totals(_holdings(spark, data_dir))).select(
        "fund_name", "month", "fund_mv_end", "realized_p_l", "fund_mv_start", "rate_of_return"
    )


def drop_undefined_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns without first months and 0/0; infinities stay."""
    return perf.fund_monthly_returns(_holdings(spark, data_dir))


def sort_fund_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-month totals in fund, then month order."""
    return perf.fund_month_totals(_holdings(spark, data_dir)).orderBy("fund_name", "month")


def top_fund_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-return fund of each month, in month order (no report written)."""
    return perf.best_performing_funds(_holdings(spark, data_dir))


def empty_holdings_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best funds, or an empty typed result when there are no holdings at all."""
    holdings = _holdings(spark, data_dir)
    result = perf.best_performing_funds(holdings)
    return result.limit(0) if holdings.isEmpty() else result


# Reconciliation steps ----------------------------------------------------------------------


def _reference(spark, data_dir):
    return tables.ReferenceData.load(spark, data_dir)


def all_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price times of both reference tables, repeats included."""
    ref = _reference(spark, data_dir)
    return px.all_price_times(ref.bond_prices, ref.equity_prices)


def prices_up_to_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows of both tables dated at or before the common cutoff."""
    ref = _reference(spark, data_dir)
    cutoff = px.cutoff_value(ref.bond_prices, ref.equity_prices)
    bonds = ref.bond_prices.select(F.lit("Bond").alias("asset_type"), F.col("isin").alias("instrument"),
                                   "price", "datetime")
    equities = ref.equity_prices.select(F.lit("Equity").alias("asset_type"), F.col("symbol").alias("instrument"),
                                        "price", "datetime")
    return bonds.unionByName(equities).where(F.col("datetime") <= cutoff)


def bond_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Government bond positions (type compared exactly) with the reported price as fund_price."""
    return _holdings(spark, data_dir).where(F.col("financial_type") == BOND_TYPE).select(
        "symbol", "security_name", "sedol", "isin", F.col("price").alias("fund_price"), "quantity",
        "realised_p_l", "market_value",
    )


def equity_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity positions (type compared exactly) with the reported price as fund_price."""
    return _holdings(spark, data_dir).where(F.col("financial_type") == EQUITY_TYPE).select(
        "symbol", "security_name", "sedol", "isin", F.col("price").alias("fund_price"), "quantity",
        "realised_p_l", "market_value",
    )


def lookup_isin_by_sedol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bond positions with the ISIN of each lookup row whose normalised SEDOL matches (NULL never matches)."""
    resolved = rec.resolve_bond_isins(_holdings(spark, data_dir), tables.bond_reference(spark, data_dir))
    return resolved.select("symbol", "sedol", "isin", "resolved_isin", "isin_source")


def resolve_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bond position's ISIN: its own, else the looked-up one."""
    resolved = rec.resolve_bond_isins(_holdings(spark, data_dir), tables.bond_reference(spark, data_dir))
    return resolved.select("symbol", "sedol", F.col("resolved_isin").alias("isin"))


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw identifier of the holdings and reference tables with its join key."""
    ref = _reference(spark, data_dir)
    h = _holdings(spark, data_dir)
    raw = (
        h.select(F.col("symbol").alias("identifier"))
        .unionByName(h.select(F.col("sedol").alias("identifier")))
        .unionByName(h.select(F.col("isin").alias("identifier")))
        .unionByName(ref.bond_reference.select(F.col("sedol").alias("identifier")))
        .unionByName(ref.bond_reference.select(F.col("isin").alias("identifier")))
        .unionByName(ref.bond_prices.select(F.col("isin").alias("identifier")))
        .unionByName(ref.equity_prices.select(F.col("symbol").alias("identifier")))
    )
    return raw.where(F.col("identifier").isNotNull()).distinct().select(
        "identifier", match_key("identifier").alias("match_key")
    )


def _matched(spark, data_dir, asset_type: str) -> DataFrame:
    ref = _reference(spark, data_dir)
    rows = rec.reconcile(_holdings(spark, data_dir), ref.bond_reference, ref.bond_prices, ref.equity_prices)
    return rows.where(F.col("asset_type") == asset_type).select(*rec.REPORT_COLUMNS)


def match_bond_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bond positions with every latest bond price whose normalised ISIN matches; unpriced ones stay."""
    return _matched(spark, data_dir, "Bond")


def match_equity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity positions with every latest equity price whose normalised symbol matches; unpriced ones stay."""
    return _matched(spark, data_dir, "Equity")


def price_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund price, reference price and their difference rounded to 4 decimals for every matched position."""
    ref = _reference(spark, data_dir)
    return rec.reconcile_prices(_holdings(spark, data_dir), ref.bond_reference, ref.bond_prices,
                                ref.equity_prices).select("asset_type", "symbol", "fund_price", "reference_price",
                                                          "price_difference")


def label_asset_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced positions with their asset type label and named reference columns (the report rows)."""
    ref = _reference(spark, data_dir)
    return rec.reconcile_prices(_holdings(spark, data_dir), ref.bond_reference, ref.bond_prices, ref.equity_prices)


def combine_asset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bond rows followed by equity rows, duplicates kept (UNION ALL)."""
    return label_asset_type(spark, data_dir)



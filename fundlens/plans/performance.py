"""Fund return jobs over the holdings table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from fundlens.operators import performance as perf
from fundlens.plans.reconciliation import adhoc_sql_report
from fundlens.session import fresh_dir
from fundlens.sources import tables
from fundlens.sources.sinks import read_csv_report, write_csv_report

EQUITY_HOLDINGS_SQL = os.path.join(os.path.dirname(__file__), "reports", "equity_holdings.sql")

BEST_FUNDS_SCHEMA = StructType([
    StructField("fund_name", StringType()),
    StructField("month", DateType()),
    StructField("fund_mv_end", DoubleType()),
    StructField("realized_p_l", DoubleType()),
    StructField("fund_mv_start", DoubleType()),
    StructField("rate_of_return", DoubleType()),
])


def best_funds_report(spark: SparkSession, holdings: DataFrame, output_path: str | None) -> DataFrame:
    """Compute the best fund per month and write it as a CSV report.

    Empty holdings write no report and give an empty result.  Otherwise the
    written report is read back, so the returned rows are the ones on disk.
    """
    result = perf.best_performing_funds(holdings)
    if holdings.isEmpty():
        return result
    path = output_path or fresh_dir(spark, "best-performing-funds")
    write_csv_report(result, path)
    return read_csv_report(spark, path, BEST_FUNDS_SCHEMA).repartition(1).sortWithinPartitions("month")


def best_performing_funds(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Best fund of every month by rate of return, written as a CSV report."""
    return best_funds_report(spark, tables.holdings(spark, data_dir), output_path)


def best_funds_from_sql(spark: SparkSession, data_dir: str, sql_path: str = EQUITY_HOLDINGS_SQL,
                        output_path: str | None = None) -> DataFrame:
    """Best fund of every month over the holdings that a SQL file selects, by default equities alone.

    The file holds one SELECT (Spark dialect) over the holdings and reference
    tables that returns fund_name, month, market_value and realised_p_l, named
    in any case; other columns are ignored.  A missing file raises
    FileNotFoundError, and a missing column an analysis error.
    """
    selected = adhoc_sql_report(spark, data_dir, sql_path)
    holdings = selected.select(
        F.col("fund_name").cast("string").alias("fund_name"), F.col("month").cast("string").alias("month"),
        F.col("market_value").cast("double").alias("market_value"), F.col("realised_p_l").cast("double").alias("realised_p_l"))
    return best_funds_report(spark, holdings, output_path)


def fund_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value and realised P/L per fund and month, cash and repeats included."""
    return perf.fund_month_totals(tables.holdings(spark, data_dir))


def fund_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of return of every fund-month that has a previous reported month."""
    return perf.fund_monthly_returns(tables.holdings(spark, data_dir))


def fund_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fund's position within its month by rate of return, with a percentile."""
    return perf.fund_return_ranking(tables.holdings(spark, data_dir))


def best_fund_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar quarter's best fund by compounded monthly return."""
    return perf.best_fund_per_quarter(tables.holdings(spark, data_dir))


def cumulative_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-linked growth index per fund, starting from 1; infinite returns are left out."""
    return perf.cumulative_fund_returns(tables.holdings(spark, data_dir))


def rolling_12m_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded return over the trailing twelve calendar months, when all twelve have a finite return."""
    return perf.rolling_12m_fund_returns(tables.holdings(spark, data_dir))


def fund_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, best and worst of each fund's finite monthly returns."""
    return perf.fund_return_volatility(tables.holdings(spark, data_dir))


def fund_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each fund's growth index (start value 1 counts as a peak)."""
    return perf.fund_max_drawdown(tables.holdings(spark, data_dir))


def fund_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months with no rows strictly between each fund's first and last reported month."""
    return perf.fund_reporting_gaps(tables.holdings(spark, data_dir))


def fund_return_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Peer groups of funds by the shape of their monthly return histories."""
    from fundlens.operators.peer_groups import fund_return_clusters as clusters

    return clusters(tables.holdings(spark, data_dir), k)

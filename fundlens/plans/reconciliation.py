"""Price reconciliation jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from fundlens.operators import reconciliation as rec
from fundlens.session import fresh_dir
from fundlens.sources import tables
from fundlens.sources.sinks import read_csv_report, write_csv_report

RECONCILIATION_SCHEMA = StructType([
    StructField("asset_type", StringType()),
    StructField("symbol", StringType()),
    StructField("security_name", StringType()),
    StructField("sedol", StringType()),
    StructField("isin", StringType()),
    StructField("reference_price_date", TimestampType()),
    StructField("reference_price", DoubleType()),
    StructField("fund_price", DoubleType()),
    StructField("price_difference", DoubleType()),
])

DEFAULT_REPORT_SQL = os.path.join(os.path.dirname(__file__), "reports", "fund_price_breaks.sql")


def _inputs(spark: SparkSession, data_dir: str):
    ref = tables.ReferenceData.load(spark, data_dir)
    return tables.holdings(spark, data_dir), ref.bond_reference, ref.bond_prices, ref.equity_prices


def reconcile_prices(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Reconcile every bond and equity position, write the CSV report and return its rows."""
    report = rec.reconcile_prices(*_inputs(spark, data_dir))
    path = output_path or fresh_dir(spark, "reconciliation")
    write_csv_report(report, path)
    return read_csv_report(spark, path, RECONCILIATION_SCHEMA)


def price_breaks(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Reconciled rows whose price differs from the reference by more than ``tolerance`` relative."""
    return rec.price_breaks(rec.reconcile_prices(*_inputs(spark, data_dir)), tolerance)


def unpriced_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions left without a reference price, counted by asset type and reason."""
    return rec.unpriced_positions(rec.reconcile(*_inputs(spark, data_dir)))


def bond_isin_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every government bond position with its ISIN (own, looked up by SEDOL, or none) and its source."""
    resolved = rec.resolve_bond_isins(tables.holdings(spark, data_dir), tables.bond_reference(spark, data_dir),
                                      repeat_own=False)
    return resolved.select(
        "fund_name", "month", "symbol", "sedol", F.col("resolved_isin").alias("isin"),
        F.col("isin_source").alias("source"),
    )


def reconcile_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position against the reference price in force at the end of its own month."""
    return rec.reconcile_as_of_month_end(*_inputs(spark, data_dir))


def price_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positions per month and asset type with a reference price dated in that month."""
    return rec.price_coverage_by_month(*_inputs(spark, data_dir))


def approx_price_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st, 50th and 99th percentile of price differences per asset type."""
    return rec.approx_price_difference_quantiles(rec.reconcile_prices(*_inputs(spark, data_dir)))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the holdings and reference tables as temporary views under their names."""
    for name in ["financial_data", "bond_reference", "bond_prices", "equity_prices"]:
        tables.read_table(spark, data_dir, name).createOrReplaceTempView(name)


def adhoc_sql_report(spark: SparkSession, data_dir: str, sql_path: str | None = None,
                     output_path: str | None = None) -> DataFrame:
    """Run a caller-supplied SQL SELECT (Spark dialect) over the holdings and reference views.

    The SQL file defaults to the packaged report of price breaks per fund.  A missing
    file raises FileNotFoundError.  With ``output_path`` the result is also
    written as a CSV report.
    """
    path = sql_path or DEFAULT_REPORT_SQL
    if not os.path.exists(path):
        raise FileNotFoundError(f"SQL file not found: {path}")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    register_views(spark, data_dir)
    result = spark.sql(text)
    if output_path:
        write_csv_report(result, output_path)
    return result


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How anomalous each reported price looks against the reference and the fund's own history."""
    from fundlens.operators.peer_groups import price_anomaly_scores as scores

    return scores(*_inputs(spark, data_dir))


def fund_reconciliation_summary(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Month-end review: priced positions and price breaks per fund, month and asset type."""
    return rec.fund_reconciliation_summary(rec.reconcile_as_of_month_end(*_inputs(spark, data_dir)), tolerance)

"""Reference price jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import prices as px
from fundlens.sources import tables


def price_cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the latest price time in either table (NULL if there is none)."""
    return px.price_cutoff_date(tables.bond_prices(spark, data_dir), tables.equity_prices(spark, data_dir))


def latest_bond_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw bond ISIN's newest price at or before the common cutoff."""
    return px.latest_bond_prices(tables.bond_prices(spark, data_dir))


def latest_equity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw equity symbol's newest price at or before the common cutoff."""
    return px.latest_equity_prices(tables.equity_prices(spark, data_dir))


def stale_reference_prices(spark: SparkSession, data_dir: str, max_age_days: int = 7) -> DataFrame:
    """Instruments whose latest price is more than max_age_days whole days older than the cutoff."""
    return px.stale_reference_prices(
        tables.bond_prices(spark, data_dir), tables.equity_prices(spark, data_dir), max_age_days
    )


def monthly_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end price per instrument and UTC calendar month: the month's newest row, ties to the highest price."""
    return px.monthly_price_panel(tables.bond_prices(spark, data_dir), tables.equity_prices(spark, data_dir))


def instrument_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month return of month-end prices, only where the previous calendar month is priced."""
    return px.instrument_monthly_returns(
        tables.bond_prices(spark, data_dir), tables.equity_prices(spark, data_dir)
    )


def price_jump_outliers(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Price rows that moved by more than ``threshold`` from the instrument's previous row."""
    return px.price_jump_outliers(
        tables.bond_prices(spark, data_dir), tables.equity_prices(spark, data_dir), threshold
    )


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, repeats, conflicting prices and key spellings of each price table."""
    return px.price_feed_quality(tables.bond_prices(spark, data_dir), tables.equity_prices(spark, data_dir))


REFERENCE_TABLES = ["bond_reference", "bond_prices", "equity_prices"]


def load_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bond lookup and both price tables with fixed types and register them as views.

    Rows load as they are: nothing is trimmed, re-cased, de-duplicated or
    filtered.  A missing column or a changed type fails the job.  Returns the
    row count of each table.
    """
    counts = []
    for name in REFERENCE_TABLES:
        df = tables.read_table(spark, data_dir, name, validate=True)
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)

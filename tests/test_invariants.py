"""Invariants: results do not depend on input order or partitioning; unique keys give one row per position."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens.functions.columns import match_key
from fundlens.operators import ingest as ing
from fundlens.operators import performance as perf
from fundlens.operators import reconciliation as rec
from fundlens.sources import tables
from tests.helpers import bag


@pytest.fixture(scope="module")
def data(spark, test_data_root):
    folder = os.path.join(test_data_root, "odd")
    return tables.holdings(spark, folder), tables.ReferenceData.load(spark, folder), tables.report_lines(spark, folder)


def _scrambled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


def test_reconciliation_ignores_partitioning(data):
    holdings, ref, _ = data
    base = rec.reconcile_prices(holdings, ref.bond_reference, ref.bond_prices, ref.equity_prices).collect()
    again = rec.reconcile_prices(_scrambled(holdings, 7), _scrambled(ref.bond_reference, 3),
                                 _scrambled(ref.bond_prices, 5), _scrambled(ref.equity_prices, 11)).collect()
    assert bag(base) == bag(again)


def test_returns_and_ingest_ignore_partitioning(data):
    holdings, _, lines = data
    assert bag(perf.best_performing_funds(holdings).collect()) == bag(
        perf.best_performing_funds(_scrambled(holdings, 9)).collect())
    assert bag(ing.ingest_fund_reports(lines).collect()) == bag(ing.ingest_fund_reports(_scrambled(lines, 13)).collect())


def _one_per_key(df, key):
    w = Window.partitionBy(match_key(key)).orderBy(F.col(key), F.col("datetime").desc_nulls_last()) \
        if "datetime" in df.columns else Window.partitionBy(match_key(key)).orderBy(F.col(key))
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def test_unique_reference_keys_give_one_row_per_position(data):
    holdings, ref, _ = data
    bond_reference = _one_per_key(ref.bond_reference.where(F.col("sedol").isNotNull()), "sedol")
    bond_prices = _one_per_key(ref.bond_prices, "isin")
    equity_prices = _one_per_key(ref.equity_prices, "symbol")
    rows = rec.reconcile_prices(holdings, bond_reference, bond_prices, equity_prices).count()
    positions = holdings.where(F.col("financial_type").isin("Government Bond", "Equities")).count()
    assert rows == positions


@pytest.mark.parametrize("name", ["monthly_price_panel", "reconcile_as_of_month_end", "price_coverage_by_month",
                                  "late_report_deliveries", "stale_reference_prices"])
def test_results_do_not_depend_on_session_time_zone(spark, test_data_root, name):
    from tests.helpers import job

    folder = os.path.join(test_data_root, "odd")
    utc = bag(job(name)(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = bag(job(name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc

"""Reconciliation edge cases on small made-up holdings and prices."""

import datetime

from fundlens.operators import reconciliation as rec
from fundlens.schemas import BOND_PRICES_SCHEMA, BOND_REFERENCE_SCHEMA, EQUITY_PRICES_SCHEMA, HOLDINGS_SCHEMA

T = datetime.datetime


def _h(spark, rows):
    return spark.createDataFrame(rows, HOLDINGS_SCHEMA)


def _eq(symbol, price, fund="F", month="2021-01", kind="Equities"):
    return (kind, symbol, "Name ", None, None, price, 1.0, 0.0, price, fund, month)


def _bond(symbol, sedol, isin, price):
    return ("Government Bond", symbol, "Bond ", sedol, isin, price, 1.0, 0.0, price, "F", "2021-01")


def run(spark, holdings, equity=(), bonds=(), ref=()):
    return rec.reconcile_prices(
        _h(spark, holdings),
        spark.createDataFrame(list(ref), BOND_REFERENCE_SCHEMA),
        spark.createDataFrame(list(bonds), BOND_PRICES_SCHEMA),
        spark.createDataFrame(list(equity), EQUITY_PRICES_SCHEMA),
    ).collect()


def test_latest_price_is_used_for_every_month(spark):
    rows = run(spark, [_eq("ABC", 10.0)], equity=[("ABC", 10.0, T(2021, 1, 29)), ("ABC", 12.0, T(2021, 3, 31))])
    assert [(r.reference_price, r.price_difference) for r in rows] == [(12.0, -2.0)]


def test_identical_positions_stay_twice(spark):
    rows = run(spark, [_eq("ABC", 10.0, fund="A"), _eq("ABC", 10.0, fund="B")], equity=[("ABC", 10.0, T(2021, 1, 1))])
    assert len(rows) == 2 and rows[0] == rows[1]


def test_key_spelling_variants_each_match(spark):
    rows = run(spark, [_eq("ABC", 10.0)], equity=[("ABC", 10.0, T(2021, 1, 1)), ("abc", 11.0, T(2021, 1, 2))])
    assert sorted(r.reference_price for r in rows) == [10.0, 11.0]


def test_tied_times_take_highest_price(spark):
    rows = run(spark, [_eq("ABC", 10.0)], equity=[("ABC", 10.0, T(2021, 1, 1)), ("ABC", 11.0, T(2021, 1, 1)),
                                                   ("ABC", None, T(2021, 1, 1))])
    assert [r.reference_price for r in rows] == [11.0]


def test_unknown_sedol_keeps_row_unpriced(spark):
    rows = run(spark, [_bond("XS1", "B000001", None, 99.0)], bonds=[("XS1", 100.0, T(2021, 1, 1))])
    assert [(r.isin, r.reference_price, r.price_difference) for r in rows] == [(None, None, None)]


def test_own_isin_wins_over_lookup(spark):
    rows = run(spark, [_bond("XS2", " b000002", "XS2", 99.0)], bonds=[("xs2", 100.0, T(2021, 1, 1))],
               ref=[("B000002", "XS9")])
    assert [(r.isin, r.reference_price, r.price_difference) for r in rows] == [("XS2", 100.0, -1.0)]


def test_sedol_lookup_is_normalised_and_fans_out(spark):
    rows = run(spark, [_bond("XS3", "b000003 ", None, 99.0)],
               bonds=[("XS3", 100.0, T(2021, 1, 1)), ("XS4", 98.0, T(2021, 1, 1))],
               ref=[("B000003", "XS3"), (" b000003", "XS4")])
    assert sorted((r.isin, r.price_difference) for r in rows) == [("XS3", -1.0), ("XS4", 1.0)]


def test_own_isin_repeats_for_each_lookup_row(spark):
    bond = _bond("XS5", "B000005", "XS5", 99.0)
    lookup = [("B000005", "XS5"), ("b000005", "XS6")]
    rows = run(spark, [bond], bonds=[("XS5", 100.0, T(2021, 1, 1)), ("XS6", 50.0, T(2021, 1, 1))], ref=lookup)
    assert [(r.isin, r.reference_price) for r in rows] == [("XS5", 100.0)] * 2
    resolved = rec.resolve_bond_isins(_h(spark, [bond]), spark.createDataFrame(lookup, BOND_REFERENCE_SCHEMA),
                                      repeat_own=False).collect()
    assert [(r.resolved_isin, r.isin_source) for r in resolved] == [("XS5", "own")]


def test_undated_price_is_not_a_candidate(spark):
    rows = run(spark, [_eq("ABC", 10.0)], equity=[("ABC", 9.0, None)])
    assert [r.reference_price for r in rows] == [None]


def test_cash_and_other_types_are_ignored(spark):
    rows = run(spark, [_eq("USD", 1.0, kind="CASH"), _eq("ABC", 1.0, kind="equities")],
               equity=[("ABC", 1.0, T(2021, 1, 1))])
    assert rows == []


def test_rounding_is_half_away_from_zero(spark):
    rows = run(spark, [_eq("ABC", 1.00005), _eq("DEF", -1.00005)],
               equity=[("ABC", 0.0, T(2021, 1, 1)), ("DEF", 0.0, T(2021, 1, 1))])
    assert sorted(r.price_difference for r in rows) == [-1.0001, 1.0001]

"""Price reconciliation: each bond and equity position against reference prices.

Positions keep their raw identifiers for the report and match on normalised
keys (trimmed, upper-cased).  The reference sides -- the SEDOL lookup and the
one-row-per-instrument latest prices -- are small next to the holdings.  The
latest prices are written out first, so Spark plans the join with their true
size: below its broadcast threshold holdings are not shuffled, and beyond it
they meet in a sort-merge join with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import match_key, month_start, utc_month
from fundlens.operators.prices import latest_bond_prices, latest_equity_prices
from fundlens.schemas import BOND_TYPE, EQUITY_TYPE
from fundlens.session import written

REPORT_COLUMNS = [
    "asset_type",
    "symbol",
    "security_name",
    "sedol",
    "isin",
    "reference_price_date",
    "reference_price",
    "fund_price",
    "price_difference",
]


def resolve_bond_isins(holdings: DataFrame, bond_reference: DataFrame, repeat_own: bool = True) -> DataFrame:
    """Government bond positions with an ISIN: their own, else each SEDOL lookup match.

    Adds ``resolved_isin`` and ``isin_source`` ('own', 'lookup' or 'none').  A
    SEDOL mapped to several ISINs yields one row per mapping, also for a bond
    with an ISIN of its own unless ``repeat_own`` is false; short SEDOLs are
    not padded and the symbol is never used as a fallback.
    """
    bonds = holdings.where(F.col("financial_type") == BOND_TYPE)
    lookup = bond_reference.select(
        match_key("sedol").alias("_ref_sedol"), F.col("isin").alias("_ref_isin")
    ).where(F.col("_ref_sedol").isNotNull())
    matches = match_key(bonds["sedol"]) == F.col("_ref_sedol")
    joined = bonds.join(lookup, matches if repeat_own else matches & bonds["isin"].isNull(), "left")
    return joined.withColumn(
        "isin_source",
        F.when(F.col("isin").isNotNull(), F.lit("own"))
        .when(F.col("_ref_sedol").isNotNull(), F.lit("lookup"))
        .otherwise(F.lit("none")),
    ).withColumn("resolved_isin", F.coalesce(F.col("isin"), F.col("_ref_isin"))).drop(
        "_ref_sedol", "_ref_isin"
    )


def _price_difference(fund: str, reference: str):
    return F.round(F.col(fund) - F.col(reference), 4)


def _match(positions: DataFrame, position_key, latest: DataFrame, latest_key: str) -> DataFrame:
    prices = latest.select(
        match_key(latest_key).alias("_price_key"),
        F.col("price").alias("reference_price"),
        F.col("datetime").alias("reference_price_date"),
    )
    prices = written(prices, "latest-prices")
    return positions.join(prices, position_key == F.col("_price_key"), "left").withColumn(
        "price_matched", F.col("_price_key").isNotNull()
    ).drop("_price_key")


def reconcile(holdings: DataFrame, bond_reference: DataFrame, bond_prices: DataFrame,
              equity_prices: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Reconciliation rows with diagnostic columns.

    Besides the report columns, ``price_matched`` tells whether any latest
    price row matched, and ``extra_columns`` of the position are carried along.
    """
    extra = list(extra_columns or [])
    bonds = resolve_bond_isins(holdings, bond_reference)
    priced_bonds = _match(bonds, match_key(bonds["resolved_isin"]),
                          latest_bond_prices(bond_prices), "isin").select(
        *extra,
        F.lit("Bond").alias("asset_type"),
        "symbol",
        "security_name",
        "sedol",
        F.col("resolved_isin").alias("isin"),
        "reference_price_date",
        "reference_price",
        F.col("price").alias("fund_price"),
        _price_difference("price", "reference_price").alias("price_difference"),
        "price_matched",
    )
    equities = holdings.where(F.col("financial_type") == EQUITY_TYPE)
    priced_equities = _match(equities, match_key(equities["symbol"]),
                             latest_equity_prices(equity_prices), "symbol").select(
        *extra,
        F.lit("Equity").alias("asset_type"),
        "symbol",
        "security_name",
        "sedol",
        "isin",
        "reference_price_date",
        "reference_price",
        F.col("price").alias("fund_price"),
        _price_difference("price", "reference_price").alias("price_difference"),
        "price_matched",
    )
    return priced_bonds.unionByName(priced_equities)


def reconcile_prices(holdings: DataFrame, bond_reference: DataFrame, bond_prices: DataFrame,
                     equity_prices: DataFrame) -> DataFrame:
    """Every bond and equity position with the latest reference price and the difference.

    Repeated positions give repeated rows; unmatched positions stay once with
    NULL reference columns.
    """
    return reconcile(holdings, bond_reference, bond_prices, equity_prices).select(*REPORT_COLUMNS)


def price_breaks(reconciled: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reconciled rows whose price differs from the reference by more than ``tolerance`` relative."""
    diff = F.col("price_difference")
    ref = F.col("reference_price")
    return reconciled.where(diff.isNotNull() & (F.abs(diff) > F.abs(ref) * tolerance)).withColumn(
        "relative_difference", F.when(ref != 0, diff / ref)
    )


def unpriced_positions(reconciled_with_flags: DataFrame) -> DataFrame:
    """Positions left without a reference price, counted by asset type and reason."""
    reason = (
        F.when((F.col("asset_type") == "Bond") & F.col("isin").isNull(), F.lit("no_isin"))
        .when(~F.col("price_matched"), F.lit("no_price"))
        .otherwise(F.lit("null_price"))
    )
    return (
        reconciled_with_flags.where(F.col("reference_price").isNull())
        .groupBy("asset_type", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("positions"))
    )


def dated_positions(holdings: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Bond and equity positions with a month, their resolved ISIN and match key."""
    dated = holdings.where(F.col("month").isNotNull())
    bonds = resolve_bond_isins(dated, bond_reference).select(
        "fund_name", "month", F.lit("Bond").alias("asset_type"), "symbol", "sedol",
        F.col("resolved_isin").alias("isin"), F.col("price").alias("fund_price"),
        match_key("resolved_isin").alias("_key"),
    )
    equities = dated.where(F.col("financial_type") == EQUITY_TYPE).select(
        "fund_name", "month", F.lit("Equity").alias("asset_type"), "symbol", "sedol", "isin",
        F.col("price").alias("fund_price"), match_key("symbol").alias("_key"),
    )
    return bonds.unionByName(equities).withColumn("_month", month_start("month"))


def _keyed_price_rows(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    return bond_prices.select(
        F.lit("Bond").alias("asset_type"), match_key("isin").alias("_key"), "price", "datetime"
    ).unionByName(
        equity_prices.select(
            F.lit("Equity").alias("asset_type"), match_key("symbol").alias("_key"), "price", "datetime"
        )
    ).where(F.col("datetime").isNotNull())


def reconcile_as_of_month_end(holdings: DataFrame, bond_reference: DataFrame,
                              bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Each position against the reference price in force at the end of its own month.

    This is an as-of join done in two aggregate steps: the newest price row of
    each (instrument, UTC month), then a running maximum over the instrument's
    months.  Windows hold one row per instrument-month, never raw price rows,
    so a heavily traded or heavily held instrument stays cheap.
    """
    positions = dated_positions(holdings, bond_reference)
    monthly = (
        _keyed_price_rows(bond_prices, equity_prices)
        .groupBy("asset_type", "_key", utc_month("datetime").alias("_month"))
        .agg(F.max(F.struct("datetime", "price")).alias("_last"))
    )
    wanted = positions.select("asset_type", "_key", "_month").where(F.col("_key").isNotNull()).distinct()
    months = wanted.join(monthly, ["asset_type", "_key", "_month"], "full")
    running = Window.partitionBy("asset_type", "_key").orderBy("_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_force = months.select(
        "asset_type", "_key", "_month", F.max("_last").over(running).alias("_ref")
    )
    in_force = written(in_force, "prices-in-force")
    return positions.join(in_force, ["asset_type", "_key", "_month"], "left").select(
        "fund_name",
        "month",
        "asset_type",
        "symbol",
        "sedol",
        "isin",
        "fund_price",
        F.col("_ref.datetime").alias("reference_price_date"),
        F.col("_ref.price").alias("reference_price"),
        F.round(F.col("fund_price") - F.col("_ref.price"), 4).alias("price_difference"),
    )


def price_coverage_by_month(holdings: DataFrame, bond_reference: DataFrame,
                            bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Share of positions per month and asset type with a reference price dated in that month."""
    positions = dated_positions(holdings, bond_reference)
    priced_months = (
        _keyed_price_rows(bond_prices, equity_prices)
        .where(F.col("price").isNotNull())
        .select("asset_type", "_key", utc_month("datetime").alias("_month"))
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    flagged = positions.join(priced_months, ["asset_type", "_key", "_month"], "left")
    return (
        flagged.groupBy(F.col("_month").alias("month"), "asset_type")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_if(F.col("_covered").isNotNull()).alias("covered"),
        )
        .withColumn("coverage", F.col("covered") / F.col("positions"))
    )


def approx_price_difference_quantiles(reconciled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """1st, 50th and 99th percentile of price differences per asset type.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, with
    rank error at most n / accuracy.
    """
    q = F.percentile_approx("price_difference", [0.01, 0.5, 0.99], accuracy)
    return (
        reconciled.where(F.col("price_difference").isNotNull())
        .groupBy("asset_type")
        .agg(q.alias("_q"))
        .select("asset_type", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p99"))
    )


def fund_reconciliation_summary(as_of_month_end: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per fund, month and asset type: positions, how many were priced, how many break the tolerance.

    Works on ``reconcile_as_of_month_end`` rows, so every month is judged by
    the prices in force at its own end.  ``worst_relative_difference`` is the
    largest |fund price / reference price - 1| among priced rows with a
    non-zero reference price.
    """
    ref = F.col("reference_price")
    relative = F.when(ref != 0, F.abs(F.col("fund_price") / ref - 1.0))
    is_break = F.col("price_difference").isNotNull() & (F.abs(F.col("price_difference")) > F.abs(ref) * tolerance)
    return as_of_month_end.groupBy("fund_name", "month", "asset_type").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(ref.isNotNull()).alias("priced"),
        F.count_if(is_break).alias("breaks"),
        F.max(relative).alias("worst_relative_difference"),
    )

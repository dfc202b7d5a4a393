"""Holdings analytics and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import holdings as hold
from fundlens.operators import identifiers as ids
from fundlens.operators import overlap
from fundlens.operators import positions
from fundlens.session import fresh_dir
from fundlens.sources import tables
from fundlens.sources.sinks import HoldingsTable


def _h(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.holdings(spark, data_dir)


def fund_asset_allocation(spark, data_dir):
    """Market value per fund, month and asset class, and its share of the fund-month."""
    return hold.fund_asset_allocation(_h(spark, data_dir))


def fund_value_rollup(spark, data_dir):
    """Market value by (month, fund, asset class) with fund-month, month and grand subtotals."""
    return hold.fund_value_rollup(_h(spark, data_dir))


def top_positions_per_fund_month(spark, data_dir, top_n: int = 10):
    """Each fund-month's largest positions by market value with their weight in the fund."""
    return hold.top_positions_per_fund_month(_h(spark, data_dir), top_n)


def holdings_concentration(spark, data_dir):
    """Herfindahl index and top-ten weight of each fund-month's positions by normalised symbol."""
    return hold.holdings_concentration(_h(spark, data_dir))


def position_changes(spark, data_dir):
    """Opened, closed, changed and unchanged positions against the fund's previous reported month."""
    return positions.position_changes(_h(spark, data_dir))


def fund_turnover_counts(spark, data_dir):
    """Number of opened, closed, changed and unchanged positions per fund-month."""
    return positions.fund_turnover_counts(positions.position_changes(_h(spark, data_dir)))


def security_ownership(spark, data_dir):
    """Per security and month: funds holding it, total quantity and value, and rows."""
    return hold.security_ownership(_h(spark, data_dir))


def fund_overlap_similarity(spark, data_dir):
    """Shared securities and Jaccard similarity of every fund pair sharing a security in a month."""
    return overlap.fund_overlap_similarity(_h(spark, data_dir))


def fund_holding_components(spark, data_dir, min_jaccard: float = 0.3):
    """Fund families: funds linked when their Jaccard overlap reaches min_jaccard in any month."""
    return overlap.fund_holding_components(_h(spark, data_dir), min_jaccard)


def holdings_null_profile(spark, data_dir):
    """Missing values per fund among non-cash rows, all months included."""
    return hold.holdings_null_profile(_h(spark, data_dir))


def security_name_variants(spark, data_dir):
    """Securities reported under more than one exact description."""
    return hold.security_name_variants(_h(spark, data_dir))


def duplicate_fund_month_loads(spark, data_dir):
    """Fund-months (as stored) that hold repeated identical rows."""
    return hold.duplicate_fund_month_loads(_h(spark, data_dir))


def market_value_consistency(spark, data_dir, tolerance: float = 0.001):
    """Positions whose market value is not price x quantity within a relative tolerance."""
    return hold.market_value_consistency(_h(spark, data_dir), tolerance)


def latest_holdings_snapshot(spark, data_dir):
    """Each fund's rows of its most recent reported month, unchanged."""
    return hold.latest_holdings_snapshot(_h(spark, data_dir))


def approx_security_holder_counts(spark, data_dir):
    """Estimated number of distinct funds that ever held each security."""
    return hold.approx_security_holder_counts(_h(spark, data_dir))


def approx_position_value_quantiles(spark, data_dir):
    """1st, 50th and 99th percentile of non-cash position market values per month."""
    return hold.approx_position_value_quantiles(_h(spark, data_dir))


def dedupe_holdings_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rewrite the holdings table with each repeated identical row kept once, in one commit.

    Without ``table_path`` the job works on a new table in the shared folder,
    first loaded with the data folder's holdings.
    """
    if table_path is None:
        table = HoldingsTable.create_if_absent(spark, fresh_dir(spark, "holdings"))
        table.append(_h(spark, data_dir))
    else:
        table = HoldingsTable(spark, table_path)
    table.rewrite(hold.dedupe_holdings(table.read()))
    return table.read()


def isin_check_digit_validation(spark, data_dir):
    """Every ISIN held or referenced, with its structure and check digit tested."""
    return ids.isin_check_digit_validation(
        _h(spark, data_dir), tables.bond_reference(spark, data_dir), tables.bond_prices(spark, data_dir)
    )


def sedol_check_digit_validation(spark, data_dir):
    """Every SEDOL held or referenced, with length, characters and check digit tested."""
    return ids.sedol_check_digit_validation(_h(spark, data_dir), tables.bond_reference(spark, data_dir))


def sedol_lookup_conflicts(spark, data_dir):
    """SEDOLs that the lookup maps to more than one ISIN."""
    return ids.sedol_lookup_conflicts(tables.bond_reference(spark, data_dir))


def identifier_case_variants(spark, data_dir):
    """Identifiers written in more than one raw spelling of the same normalised value."""
    ref = tables.ReferenceData.load(spark, data_dir)
    return ids.identifier_case_variants(_h(spark, data_dir), ref.bond_reference, ref.bond_prices, ref.equity_prices)


def security_master_clusters(spark, data_dir):
    """Bond identifiers grouped into securities by the SEDOL, ISIN and symbol links they appear in."""
    return ids.security_master_clusters(_h(spark, data_dir), tables.bond_reference(spark, data_dir))

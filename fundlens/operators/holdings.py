"""Analytics over the holdings table: allocation, concentration, ownership and data checks.

Every grouping here aggregates map-side before its shuffle, so a fund or a
security carrying a large share of all rows is combined inside each task
first.  Windows only ever run over one fund-month's positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import is_position, match_key, month_start, safe_ratio
from fundlens.operators.distinct import distinct_keeping_values
from fundlens.schemas import HOLDINGS_COLUMNS
from fundlens.session import written


def dated(holdings: DataFrame) -> DataFrame:
    """Rows with a fund and a month, the month turned into its first day."""
    return holdings.where(F.col("fund_name").isNotNull() & F.col("month").isNotNull()).withColumn(
        "month", month_start("month")
    )


def positions_by_symbol(holdings: DataFrame) -> DataFrame:
    """Dated non-cash rows with a symbol, keyed by the normalised symbol ``sym``."""
    return (
        dated(holdings)
        .where(is_position("financial_type"))
        .withColumn("sym", match_key("symbol"))
        .where(F.col("sym").isNotNull())
    )


def fund_asset_allocation(holdings: DataFrame) -> DataFrame:
    """Market value per fund, month and asset class, and its share of the fund-month."""
    by_class = (
        dated(holdings)
        .groupBy("fund_name", "month", "financial_type")
        .agg(F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("market_value"))
    )
    fund_month = Window.partitionBy("fund_name", "month")
    return by_class.withColumn(
        "share", safe_ratio(F.col("market_value"), F.sum("market_value").over(fund_month))
    )


def fund_value_rollup(holdings: DataFrame) -> DataFrame:
    """Market value by (month, fund, asset class) with fund-month, month and grand subtotals.

    ``level`` is 3 for the detail rows down to 0 for the grand total; a NULL
    asset class at level 3 is a real group, told apart by the grouping id.
    """
    rolled = (
        dated(holdings)
        .rollup("month", "fund_name", "financial_type")
        .agg(
            F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("market_value"),
            F.count(F.lit(1)).alias("rows"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(
        "month", "fund_name", "financial_type", level.cast("int").alias("level"), "market_value", "rows"
    )


def top_positions_per_fund_month(holdings: DataFrame, top_n: int = 10) -> DataFrame:
    """Each fund-month's largest positions by market value with their weight in the fund.

    The weight's denominator is the fund-month's whole value, cash included.
    The rank filter is pushed below the shuffle by Spark's window group limit.
    """
    rows = dated(holdings)
    totals = rows.groupBy("fund_name", "month").agg(
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("_total")
    )
    candidates = rows.where(is_position("financial_type") & F.col("market_value").isNotNull())
    order = Window.partitionBy("fund_name", "month").orderBy(
        F.desc("market_value"), F.asc_nulls_last("symbol"), F.asc_nulls_last("security_name")
    )
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.join(totals, ["fund_name", "month"]).select(
        "fund_name",
        "month",
        F.col("rank").cast("int").alias("rank"),
        "symbol",
        "security_name",
        "market_value",
        safe_ratio(F.col("market_value"), F.col("_total")).alias("weight"),
    )


def holdings_concentration(holdings: DataFrame, top_n: int = 10) -> DataFrame:
    """Herfindahl index and top-ten weight of each fund-month's positions by normalised symbol."""
    per_symbol = positions_by_symbol(holdings).groupBy("fund_name", "month", "sym").agg(
        F.sum("market_value").alias("_value")
    )
    fund_month = Window.partitionBy("fund_name", "month")
    ordered = fund_month.orderBy(F.desc_nulls_last("_w"))
    weighted = per_symbol.withColumn("_total", F.sum("_value").over(fund_month)).withColumn(
        "_w", safe_ratio(F.col("_value"), F.col("_total"))
    ).withColumn("_rank", F.row_number().over(ordered))
    return weighted.groupBy("fund_name", "month").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("_w") * F.col("_w")).alias("hhi"),
        F.sum(F.when(F.col("_rank") <= top_n, F.col("_w"))).alias("top_ten_share"),
    )


def security_ownership(holdings: DataFrame) -> DataFrame:
    """Per security and month: funds holding it, total quantity and value, and rows."""
    return positions_by_symbol(holdings).groupBy(F.col("sym").alias("symbol"), "month").agg(
        F.count_distinct("fund_name").alias("funds"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_quantity"),
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("total_market_value"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_security_holder_counts(holdings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct funds that ever held each security.

    An HLL sketch per security is built map-side and merged in the shuffle, so
    memory per group stays bounded however many funds hold a security.  With
    lg_config_k=14 the relative standard error is about 0.8%; small counts are
    kept exactly in the sketch's list mode.
    """
    return (
        holdings.where(is_position("financial_type") & F.col("fund_name").isNotNull())
        .withColumn("_sym", match_key("symbol"))
        .where(F.col("_sym").isNotNull())
        .groupBy(F.col("_sym").alias("symbol"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("fund_name", lg_config_k)).cast("double").alias("holders_estimate"))
    )


def approx_position_value_quantiles(holdings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """1st, 50th and 99th percentile of non-cash position market values per month."""
    q = F.percentile_approx("market_value", [0.01, 0.5, 0.99], accuracy)
    return (
        dated(holdings)
        .where(is_position("financial_type") & F.col("market_value").isNotNull())
        .groupBy("month")
        .agg(q.alias("_q"))
        .select("month", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )


def holdings_null_profile(holdings: DataFrame) -> DataFrame:
    """Missing values per fund among non-cash rows, all months included."""
    counted = ["financial_type", "price", "quantity", "realised_p_l", "market_value", "month"]
    return (
        holdings.where(is_position("financial_type"))
        .groupBy("fund_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in counted],
        )
    )


def security_name_variants(holdings: DataFrame) -> DataFrame:
    """Securities reported under more than one exact description."""
    return (
        holdings.where(
            is_position("financial_type") & F.col("symbol").isNotNull() & F.col("security_name").isNotNull()
        )
        .groupBy(match_key("symbol").alias("symbol"))
        .agg(
            F.array_sort(F.collect_set("security_name")).alias("names"),
            F.count_distinct("fund_name").alias("funds"),
        )
        .where(F.size("names") >= 2)
    )


def _row_counts(holdings: DataFrame) -> DataFrame:
    """Distinct rows over all columns with their multiplicity; NULLs group together."""
    return holdings.groupBy(*HOLDINGS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_fund_month_loads(holdings: DataFrame) -> DataFrame:
    """Fund-months (as stored) that hold repeated identical rows."""
    return (
        _row_counts(holdings)
        .groupBy("fund_name", "month")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") < F.col("rows"))
    )


def dedupe_holdings(holdings: DataFrame) -> DataFrame:
    """Every distinct row once, NULL equal to NULL."""
    return distinct_keeping_values(holdings.select(*HOLDINGS_COLUMNS))


def market_value_consistency(holdings: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Positions whose market value is not price x quantity within a relative tolerance."""
    implied = F.col("price") * F.col("quantity")
    mv = F.col("market_value")
    return (
        holdings.where(
            is_position("financial_type")
            & F.col("price").isNotNull()
            & F.col("quantity").isNotNull()
            & mv.isNotNull()
        )
        .withColumn("implied_value", implied)
        .where(
            (F.abs(F.col("implied_value") - mv) > F.abs(mv) * tolerance)
            | ((mv == 0) & (F.col("implied_value") != 0))
        )
        .select(
            "fund_name",
            "month",
            "symbol",
            "price",
            "quantity",
            "market_value",
            "implied_value",
            safe_ratio(F.col("implied_value") - mv, mv).alias("relative_gap"),
        )
    )


def latest_holdings_snapshot(holdings: DataFrame) -> DataFrame:
    """Each fund's rows of its most recent reported month, unchanged."""
    rows = holdings.where(F.col("fund_name").isNotNull() & F.col("month").isNotNull()).withColumn(
        "_month", month_start("month")
    )
    # Written out, so that Spark knows how few rows it has and need not shuffle the holdings.
    latest = written(rows.groupBy("fund_name").agg(F.max("_month").alias("_month")), "latest-months")
    return rows.join(latest, ["fund_name", "_month"], "left_semi").select(*HOLDINGS_COLUMNS)

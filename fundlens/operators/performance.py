"""Fund returns: monthly totals, rates of return, rankings and return statistics.

Only the first aggregate touches position-level rows; it runs as a partial
(map-side) aggregation, so a fund holding a large share of all rows costs no
more than any other.  Everything after it works on one row per fund-month,
and the per-fund windows hold one row per reported month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import month_index, month_start, product_of, signed_ratio

RETURN_COLUMNS = [
    "fund_name",
    "month",
    "fund_mv_end",
    "realized_p_l",
    "fund_mv_start",
    "rate_of_return",
]


def fund_month_totals(holdings: DataFrame) -> DataFrame:
    """Market value and realised P/L per fund and month, cash and repeats included.

    Rows without a fund or month are dropped; month text 'YYYY-MM' or
    'YYYY-MM-DD' becomes the first day of the month.  A sum over no non-NULL
    value is 0.
    """
    return (
        holdings.where(F.col("fund_name").isNotNull() & F.col("month").isNotNull())
        .select(
            "fund_name",
            month_start("month").alias("month"),
            F.nanvl("market_value", F.lit(None).cast("double")).alias("market_value"),
            F.nanvl("realised_p_l", F.lit(None).cast("double")).alias("realised_p_l"),
        )
        .groupBy("fund_name", "month")
        .agg(
            F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("fund_mv_end"),
            F.coalesce(F.sum("realised_p_l"), F.lit(0.0)).alias("realized_p_l"),
            F.count(F.lit(1)).alias("positions"),
        )
    )


def with_returns(totals: DataFrame) -> DataFrame:
    """Add the opening value (previous reported month, gaps not filled) and the rate of return."""
    by_fund = Window.partitionBy("fund_name").orderBy("month")
    start = F.lag("fund_mv_end").over(by_fund)
    return totals.withColumn("fund_mv_start", start).withColumn(
        "rate_of_return",
        signed_ratio(
            F.col("fund_mv_end") - F.col("fund_mv_start") + F.col("realized_p_l"),
            F.col("fund_mv_start"),
        ),
    )


def fund_monthly_returns(holdings: DataFrame) -> DataFrame:
    """Rate of return of every fund-month that has a previous reported month.

    rate = (end - start + realised P/L) / start; a zero start gives +-infinity
    by the numerator's sign, and 0/0 is undefined and dropped.
    """
    return (
        with_returns(fund_month_totals(holdings))
        .where(F.col("rate_of_return").isNotNull())
        .select(*RETURN_COLUMNS)
    )


def best_performing_funds(holdings: DataFrame) -> DataFrame:
    """The fund with the highest rate of return in each month, in month order.

    +infinity ranks highest; ties go to the smallest fund name by code point.
    """
    by_month = Window.partitionBy("month").orderBy(
        F.desc("rate_of_return"), F.asc("fund_name")
    )
    # One row per month remains, so it is moved into a single partition and sorted
    # there: no range-partitioning sample pass, and the windows above stay parallel.
    return (
        fund_monthly_returns(holdings)
        .withColumn("_rank", F.row_number().over(by_month))
        .where("_rank = 1")
        .drop("_rank")
        .repartition(1)
        .sortWithinPartitions("month")
    )


def fund_return_ranking(holdings: DataFrame) -> DataFrame:
    """Every fund's position within its month by rate of return, with a percentile."""
    ordered = Window.partitionBy("month").orderBy(F.desc("rate_of_return"), F.asc("fund_name"))
    whole = Window.partitionBy("month")
    ranked = (
        fund_monthly_returns(holdings)
        .withColumn("rank", F.row_number().over(ordered))
        .withColumn("funds_in_month", F.count(F.lit(1)).over(whole).cast("int"))
    )
    return ranked.select(
        "month",
        "fund_name",
        "rate_of_return",
        "rank",
        "funds_in_month",
        F.when(F.col("funds_in_month") == 1, F.lit(1.0))
        .otherwise(
            (F.col("funds_in_month") - F.col("rank")) / (F.col("funds_in_month") - 1)
        )
        .alias("percentile"),
    )


def finite_returns(holdings: DataFrame) -> DataFrame:
    r = F.col("rate_of_return")
    return fund_monthly_returns(holdings).where(
        (r != float("inf")) & (r != float("-inf")) & ~F.isnan(r)
    )


def best_fund_per_quarter(holdings: DataFrame) -> DataFrame:
    """Each calendar quarter's best fund by compounded monthly return.

    A fund qualifies when all three months of the quarter have a finite return.
    """
    quarterly = (
        finite_returns(holdings)
        .withColumn(
            "quarter",
            F.concat(F.year("month").cast("string"), F.lit("-Q"), F.quarter("month").cast("string")),
        )
        .groupBy("quarter", "fund_name")
        .agg(
            F.count(F.lit(1)).alias("_months"),
            F.array_sort(F.collect_list(F.struct("month", "rate_of_return"))).alias("_path"),
        )
        .where("_months = 3")
        .withColumn(
            "quarter_return",
            product_of(F.transform("_path", lambda m: 1.0 + m["rate_of_return"])) - 1.0,
        )
    )
    best = Window.partitionBy("quarter").orderBy(F.desc("quarter_return"), F.asc("fund_name"))
    return (
        quarterly.withColumn("_rank", F.row_number().over(best))
        .where("_rank = 1")
        .select("quarter", "fund_name", "quarter_return")
    )


def cumulative_fund_returns(holdings: DataFrame) -> DataFrame:
    """Chain-linked growth index per fund, starting from 1; infinite returns are left out.

    The running product is taken over the fund's months in order, so each
    window holds at most one row per reported month of one fund.
    """
    running = Window.partitionBy("fund_name").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return finite_returns(holdings).select(
        "fund_name",
        "month",
        "rate_of_return",
        product_of(F.collect_list(F.col("rate_of_return") + 1.0).over(running)).alias(
            "growth_index"
        ),
    )


def rolling_12m_fund_returns(holdings: DataFrame) -> DataFrame:
    """Compounded return over the trailing twelve calendar months, when all twelve have a finite return."""
    trailing = (
        Window.partitionBy("fund_name")
        .orderBy(month_index(F.col("month")))
        .rangeBetween(-11, 0)
    )
    windowed = finite_returns(holdings).select(
        "fund_name",
        "month",
        F.count(F.lit(1)).over(trailing).alias("_months"),
        F.collect_list(F.col("rate_of_return") + 1.0).over(trailing).alias("_growth"),
    )
    return windowed.where("_months = 12").select(
        "fund_name", "month", (product_of(F.col("_growth")) - 1.0).alias("return_12m")
    )


def fund_return_volatility(holdings: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, best and worst of each fund's finite monthly returns."""
    r = F.col("rate_of_return")
    return finite_returns(holdings).groupBy("fund_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("stddev_return"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
    )


def fund_max_drawdown(holdings: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each fund's growth index (start value 1 counts as a peak)."""
    growth = cumulative_fund_returns(holdings)
    so_far = Window.partitionBy("fund_name").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = growth.withColumn("_best_month_index", F.max("growth_index").over(so_far)).withColumn(
        "_peak", F.greatest(F.lit(1.0), F.col("_best_month_index"))
    ).withColumn("_drawdown", 1.0 - F.col("growth_index") / F.col("_peak"))
    worst = marked.groupBy("fund_name").agg(F.max("_drawdown").alias("max_drawdown"))
    trough = (
        marked.join(worst, "fund_name")
        .where((F.col("max_drawdown") > 0) & (F.col("_drawdown") == F.col("max_drawdown")))
        .groupBy("fund_name")
        .agg(F.min_by(F.struct("month", "_peak", "_best_month_index"), F.col("month")).alias("_t"))
        .select(
            "fund_name",
            F.col("_t.month").alias("trough_month"),
            F.col("_t._peak").alias("_trough_peak"),
            F.col("_t._best_month_index").alias("_trough_best"),
        )
    )
    peak = (
        growth.alias("g")
        .join(trough.alias("t"), "fund_name")
        .where(
            (F.col("g.month") <= F.col("t.trough_month"))
            & (F.col("g.growth_index") == F.col("t._trough_peak"))
            & (F.col("t._trough_best") >= 1.0)
        )
        .groupBy("fund_name")
        .agg(F.min("g.month").alias("peak_month"))
    )
    return (
        worst.join(trough, "fund_name", "left")
        .join(peak, "fund_name", "left")
        .select(
            "fund_name",
            F.greatest(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
            "peak_month",
            "trough_month",
        )
    )


def fund_reporting_gaps(holdings: DataFrame) -> DataFrame:
    """Calendar months with no rows strictly between each fund's first and last reported month."""
    present = (
        holdings.where(F.col("fund_name").isNotNull() & F.col("month").isNotNull())
        .select("fund_name", month_start("month").alias("month"))
        .distinct()
    )
    spans = present.groupBy("fund_name").agg(
        F.min("month").alias("_first"), F.max("month").alias("_last")
    )
    calendar = spans.select(
        "fund_name",
        F.explode(
            F.sequence(F.col("_first"), F.col("_last"), F.expr("interval 1 month"))
        ).alias("missing_month"),
    )
    return calendar.join(
        present.withColumnRenamed("month", "missing_month"),
        ["fund_name", "missing_month"],
        "left_anti",
    )

"""Position changes between a fund's consecutive reported months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.holdings import dated, positions_by_symbol


def position_changes(holdings: DataFrame) -> DataFrame:
    """Opened, closed, changed and unchanged positions against the fund's previous reported month.

    Quantities are summed per normalised symbol.  A full outer join on
    (fund, month, symbol) lines each month's positions up with the previous
    month's, which are shifted onto the following reported month first.
    """
    months = dated(holdings).select("fund_name", "month").distinct()
    by_fund = Window.partitionBy("fund_name").orderBy("month")
    calendar = months.select(
        "fund_name",
        "month",
        F.lag("month").over(by_fund).alias("_prev_month"),
        F.lead("month").over(by_fund).alias("_next_month"),
    )
    qty = positions_by_symbol(holdings).groupBy("fund_name", "month", "sym").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("_qty")
    )
    with_calendar = qty.join(calendar, ["fund_name", "month"])
    now = with_calendar.where(F.col("_prev_month").isNotNull()).select(
        "fund_name", "month", "sym", F.col("_qty").alias("quantity_now")
    )
    before = with_calendar.where(F.col("_next_month").isNotNull()).select(
        "fund_name", F.col("_next_month").alias("month"), "sym", F.col("_qty").alias("quantity_prev")
    )
    joined = now.join(before, ["fund_name", "month", "sym"], "full")
    change = (
        F.when(F.col("quantity_prev").isNull(), F.lit("opened"))
        .when(F.col("quantity_now").isNull(), F.lit("closed"))
        .when(F.col("quantity_prev") != F.col("quantity_now"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "fund_name",
        "month",
        F.col("sym").alias("symbol"),
        "quantity_prev",
        "quantity_now",
        change.alias("change_type"),
    )


def fund_turnover_counts(changes: DataFrame) -> DataFrame:
    """Number of opened, closed, changed and unchanged positions per fund-month."""
    kinds = ["opened", "closed", "changed", "unchanged"]
    return changes.groupBy("fund_name", "month").agg(
        *[F.count_if(F.col("change_type") == k).alias(k) for k in kinds]
    )

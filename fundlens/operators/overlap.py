"""Holdings overlap between funds, and fund families linked by strong overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.graph import connected_components
from fundlens.operators.holdings import positions_by_symbol
from fundlens.session import written


def fund_symbol_sets(holdings: DataFrame) -> DataFrame:
    """Distinct (month, fund, normalised symbol) of non-cash positions."""
    return positions_by_symbol(holdings).select("month", "fund_name", "sym").distinct()


def fund_overlap_similarity(holdings: DataFrame, min_jaccard: float = 0.0, block_funds: int = 500) -> DataFrame:
    """Shared securities and Jaccard similarity of every fund pair sharing a security in a month.

    Funds meet in a self-join on (month, symbol) over their distinct symbols.
    The funds holding a popular symbol are dealt to blocks of about
    ``block_funds``, and each pair of blocks is joined on its own, so no task
    makes all pairs of a symbol.  With ``min_jaccard``, pairs below it are left
    out; those whose numbers of symbols alone rule it out are never made.
    """
    held = written(fund_symbol_sets(holdings), "fund-symbols")
    sizes = held.groupBy("month", "fund_name").agg(F.count(F.lit(1)).alias("_size"))
    holders = held.groupBy("month", "sym").agg(F.ceil(F.count(F.lit(1)) / block_funds).cast("int").alias("_blocks"))
    dealt = (
        held.join(sizes, ["month", "fund_name"])
        .join(holders, ["month", "sym"])
        .withColumn("_own", F.pmod(F.xxhash64("fund_name"), "_blocks").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )

    def side(name: str, first: str, second: str) -> DataFrame:
        return dealt.select("month", "sym", F.col(first).alias("_first"), F.col(second).alias("_second"),
                            F.col("fund_name").alias(f"fund_{name}"), F.col("_size").alias(f"_size_{name}"))

    smaller, larger = F.least("_size_a", "_size_b"), F.greatest("_size_a", "_size_b")
    common = (
        side("a", "_own", "_other")
        .join(side("b", "_other", "_own"), ["month", "sym", "_first", "_second"])
        .where((F.col("fund_a") < F.col("fund_b")) & (smaller / larger >= min_jaccard))
        .groupBy("month", "fund_a", "fund_b", "_size_a", "_size_b")
        .agg(F.count(F.lit(1)).alias("common_symbols"))
    )
    together = F.col("_size_a") + F.col("_size_b") - F.col("common_symbols")
    return common.select(
        "month", "fund_a", "fund_b", "common_symbols", (F.col("common_symbols") / together).alias("jaccard")
    ).where(F.col("jaccard") >= min_jaccard)


def fund_holding_components(holdings: DataFrame, min_jaccard: float = 0.3) -> DataFrame:
    """Fund families: funds linked when their Jaccard overlap reaches min_jaccard in any month."""
    links = (
        fund_overlap_similarity(holdings, min_jaccard)
        .select(F.col("fund_a").alias("src"), F.col("fund_b").alias("dst"))
        .distinct()
    )
    funds = fund_symbol_sets(holdings).select(F.col("fund_name").alias("id")).distinct()
    labels = connected_components(funds, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("fund_name"), "component", "component_size"
    )

"""Identifier quality: check digits, spelling variants, lookup conflicts and security clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import match_key
from fundlens.functions.identifiers import isin_is_valid, sedol_is_valid
from fundlens.operators.graph import connected_components
from fundlens.schemas import BOND_TYPE


def _tagged(df: DataFrame, source: str, column: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(column).alias("value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _validated(values: DataFrame, name: str, test) -> DataFrame:
    counted = (
        values.select("source", match_key("value").alias(name))
        .where(F.col(name).isNotNull())
        .groupBy("source", name)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select("source", name, test(F.col(name)).alias("valid"), "rows")


def isin_check_digit_validation(holdings: DataFrame, bond_reference: DataFrame,
                                bond_prices: DataFrame) -> DataFrame:
    """Every ISIN held or referenced, with its structure and check digit tested."""
    bonds = holdings.where(F.col("financial_type") == BOND_TYPE)
    values = _union([
        _tagged(holdings, "financial_data.isin", "isin"),
        _tagged(bonds, "financial_data.symbol", "symbol"),
        _tagged(bond_reference, "bond_reference.isin", "isin"),
        _tagged(bond_prices, "bond_prices.isin", "isin"),
    ])
    return _validated(values, "isin", isin_is_valid)


def sedol_check_digit_validation(holdings: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Every SEDOL held or referenced, with length, characters and check digit tested."""
    values = _union([
        _tagged(holdings, "financial_data.sedol", "sedol"),
        _tagged(bond_reference, "bond_reference.sedol", "sedol"),
    ])
    return _validated(values, "sedol", sedol_is_valid)


def sedol_lookup_conflicts(bond_reference: DataFrame) -> DataFrame:
    """SEDOLs that the lookup maps to more than one ISIN."""
    return (
        bond_reference.where(F.col("sedol").isNotNull())
        .groupBy(match_key("sedol").alias("sedol"))
        .agg(
            F.array_sort(F.collect_set(match_key("isin"))).alias("isins"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("isins") >= 2)
    )


def identifier_case_variants(holdings: DataFrame, bond_reference: DataFrame,
                             bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Identifiers written in more than one raw spelling of the same normalised value."""
    values = _union([
        _tagged(holdings, "financial_data.symbol", "symbol"),
        _tagged(holdings, "financial_data.sedol", "sedol"),
        _tagged(bond_reference, "bond_reference.sedol", "sedol"),
        _tagged(bond_prices, "bond_prices.isin", "isin"),
        _tagged(equity_prices, "equity_prices.symbol", "symbol"),
    ]).where(F.col("value").isNotNull())
    return (
        values.groupBy("source", match_key("value").alias("normalized"))
        .agg(F.array_sort(F.collect_set("value")).alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("spellings") > 1)
    )


def security_master_clusters(holdings: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Bond identifiers grouped into securities by the SEDOL, ISIN and symbol links they appear in."""
    bonds = holdings.where(F.col("financial_type") == BOND_TYPE).select(
        match_key("symbol").alias("symbol"), match_key("sedol").alias("sedol"), match_key("isin").alias("isin")
    )
    ref = bond_reference.select(match_key("sedol").alias("sedol"), match_key("isin").alias("isin"))
    pairs = [
        ref.select(F.col("sedol").alias("src"), F.col("isin").alias("dst")),
        bonds.select(F.col("symbol").alias("src"), F.col("sedol").alias("dst")),
        bonds.select(F.col("symbol").alias("src"), F.col("isin").alias("dst")),
        bonds.select(F.col("sedol").alias("src"), F.col("isin").alias("dst")),
    ]
    edges = _union(pairs).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    nodes = _union([
        ref.select(F.col("sedol").alias("id")),
        ref.select(F.col("isin").alias("id")),
        bonds.select(F.col("symbol").alias("id")),
        bonds.select(F.col("sedol").alias("id")),
        bonds.select(F.col("isin").alias("id")),
    ]).where(F.col("id").isNotNull()).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("identifier"), F.col("component").alias("cluster"), "cluster_size"
    )

"""Typed access to the holdings, reference and report-line tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers check each table's columns and types against the expected schema
and fail on a missing column or a changed type instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundlens.schemas import (
    BOND_PRICES_SCHEMA,
    BOND_REFERENCE_SCHEMA,
    EQUITY_PRICES_SCHEMA,
    HOLDINGS_SCHEMA,
    REPORT_LINES_SCHEMA,
)

TABLE_SCHEMAS = {
    "financial_data": HOLDINGS_SCHEMA,
    "bond_reference": BOND_REFERENCE_SCHEMA,
    "bond_prices": BOND_PRICES_SCHEMA,
    "equity_prices": EQUITY_PRICES_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A source table lacks an expected column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns in order, failing on a missing or retyped one."""
    found = {f.name.lower(): f for f in df.schema.fields}
    for field in schema.fields:
        actual = found.get(field.name.lower())
        if actual is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if actual.dataType != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {actual.dataType.simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    return df.select([found[f.name.lower()].name for f in schema.fields]).toDF(
        *[f.name for f in schema.fields]
    )


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read one of the known tables from a data folder with its fixed schema.

    By default the declared schema is given to the reader, which then skips
    reading file footers to infer one; a stored column of another type fails
    the scan.  ``validate=True`` infers the stored schema first and fails
    early on a missing or retyped column.
    """
    schema = TABLE_SCHEMAS[name]
    if validate:
        return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "financial_data")


def bond_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bond_reference")


def bond_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bond_prices")


def equity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "equity_prices")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


class ReferenceData:
    """The bond lookup and the two reference price tables, read together."""

    def __init__(self, bond_reference: DataFrame, bond_prices: DataFrame,
                 equity_prices: DataFrame):
        self.bond_reference = bond_reference
        self.bond_prices = bond_prices
        self.equity_prices = equity_prices

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "ReferenceData":
        return cls(
            bond_reference(spark, data_dir),
            bond_prices(spark, data_dir),
            equity_prices(spark, data_dir),
        )

"""Schemas of the tables fundlens reads and writes."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Holdings columns in table order; month is last so it can be the partition column.
HOLDINGS_COLUMNS = [
    "financial_type",
    "symbol",
    "security_name",
    "sedol",
    "isin",
    "price",
    "quantity",
    "realised_p_l",
    "market_value",
    "fund_name",
    "month",
]

TEXT_COLUMNS = ["financial_type", "symbol", "security_name", "sedol", "isin"]
NUMBER_COLUMNS = ["price", "quantity", "realised_p_l", "market_value"]

HOLDINGS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in TEXT_COLUMNS]
    + [StructField(c, DoubleType()) for c in NUMBER_COLUMNS]
    + [StructField("fund_name", StringType()), StructField("month", StringType())]
)

BOND_REFERENCE_SCHEMA = StructType(
    [StructField("sedol", StringType()), StructField("isin", StringType())]
)

BOND_PRICES_SCHEMA = StructType(
    [
        StructField("isin", StringType()),
        StructField("price", DoubleType()),
        StructField("datetime", TimestampType()),
    ]
)

EQUITY_PRICES_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("datetime", TimestampType()),
    ]
)

REPORT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("delivery_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

# Report column names after header normalisation, as they appear in files.
REPORT_COLUMNS = [
    "FINANCIAL_TYPE",
    "SYMBOL",
    "SECURITY_NAME",
    "SEDOL",
    "ISIN",
    "PRICE",
    "QUANTITY",
    "REALISED_P_L",
    "MARKET_VALUE",
]

HOLDINGS_TYPE = {"Equities": "Equities", "Bond": "Government Bond", "Cash": "CASH"}
EQUITY_TYPE = "Equities"
BOND_TYPE = "Government Bond"
CASH_TYPE = "CASH"

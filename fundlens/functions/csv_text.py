"""Splitting CSV report lines into cells, and header-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.columns import col_of

# A comma and the cell behind it.  A cell is quoted if it begins with a quote that is closed again;
# possessive quantifiers keep the search linear.
_NEXT_CELL = r'(?s),("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

# Column names a holdings report may carry, after normalisation.
KNOWN_REPORT_COLUMNS = [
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


def unquote(cell: Column) -> Column:
    """Strip one pair of enclosing double quotes and turn "" into "."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    body = F.regexp_replace(F.regexp_extract(cell, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, body).otherwise(cell)


def csv_cells(line: str | Column) -> Column:
    """Cells of one CSV line (comma separated, double-quote quoting), unquoted.

    An empty line has one empty cell, like a line holding only a separator-free
    empty field.
    """
    text = col_of(line)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_NEXT_CELL), F.lit(1)), unquote)
    return F.when(F.contains(text, F.lit('"')), quoted).otherwise(F.split(text, ",", -1))


def normalize_header_name(name: Column) -> Column:
    """Header name as the loader matches it: spaces trimmed, each inner space
    turned into '_', 'P/L' into 'P_L', upper-cased."""
    return F.upper(F.replace(F.replace(F.trim(name), F.lit(" "), F.lit("_")),
                             F.lit("P/L"), F.lit("P_L")))


def is_known_column(normalized: Column) -> Column:
    return normalized.isin(KNOWN_REPORT_COLUMNS)


def null_if_missing(cell: Column) -> Column:
    """An empty cell or NA is a missing value."""
    return F.when(~cell.isin("", "NA"), cell)

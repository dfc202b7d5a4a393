"""Shared helpers: finding jobs by name and comparing result rows."""

from __future__ import annotations

import datetime
import importlib
import math

JOB_MODULES = [
    "fundlens.plans.performance",
    "fundlens.plans.prices",
    "fundlens.plans.reconciliation",
    "fundlens.plans.holdings",
    "fundlens.plans.ingest",
    "fundlens.streaming.jobs",
    "fundlens.plans.steps",
]


def job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        found = getattr(module, name, None)
        if callable(found) and found.__module__ == module_name:
            return found
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v) or v == 0:
            return v if v != 0 else 0.0
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _order(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def bag(rows):
    """Rows as a sorted list of normalised tuples: equal bags compare equal."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_order)


def duckdb_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ["financial_data", "report_lines", "equity_prices", "bond_prices", "bond_reference"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def name_parts(names) -> dict:
    """Month and fund of report file names; how they are read has tests of its own."""
    from pyspark.sql import SparkSession

    from fundlens.functions.file_names import with_file_name_parts

    table = SparkSession.getActiveSession().createDataFrame([(n,) for n in set(names)], "file_name string")
    return {r[0]: (r[1], r[2]) for r in with_file_name_parts(table).select("file_name", "month", "fund_name").collect()}

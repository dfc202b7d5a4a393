"""Report ingest against a plain-Python loader, on delivered lines and on made-up files."""

import csv
import datetime
import os
from collections import Counter, defaultdict

import pytest

from fundlens.operators import ingest as ing
from fundlens.schemas import HOLDINGS_COLUMNS, REPORT_LINES_SCHEMA
from tests.helpers import bag, name_parts

KNOWN = ["FINANCIAL_TYPE", "SYMBOL", "SECURITY_NAME", "SEDOL", "ISIN", "PRICE", "QUANTITY", "REALISED_P_L",
         "MARKET_VALUE"]
NUMBERS = {"PRICE", "QUANTITY", "REALISED_P_L", "MARKET_VALUE"}


def _cells(line):
    return next(csv.reader([line])) if line != "" else [""]


def _norm(name):
    return name.strip(" ").replace(" ", "_").replace("P/L", "P_L").upper()


def _number(text):
    try:
        return float(text)
    except ValueError:
        return None


def python_ingest(lines):
    """Plain-Python statement of the loader: (rows, rejected {file_name: reason})."""
    deliveries = defaultdict(list)
    parts = name_parts(r["file_name"] for r in lines)
    for r in lines:
        deliveries[r["delivery_id"]].append(r)
    latest = {}
    for d, rs in deliveries.items():
        k = (rs[0]["arrived_at"], d)
        name = rs[0]["file_name"]
        if name not in latest or k > latest[name][0]:
            latest[name] = (k, d)
    rows, rejected = [], {}
    for name, (_, d) in latest.items():
        rs = sorted(deliveries[d], key=lambda r: r["line_no"])
        header_line = rs[0]["line"]
        header = [_norm(c) for c in _cells(header_line)]
        reason = None
        if all(r["line"] == "" for r in rs):
            reason = "empty"
        elif any("�" in r["line"] for r in rs):
            reason = "undecodable"
        elif any(h not in KNOWN for h in header):
            reason = "unknown_column"
        elif any(len(_cells(r["line"])) > len(header) for r in rs):
            reason = "too_many_cells"
        if reason:
            rejected[name] = reason
            continue
        month, fund = parts[name]
        seen = set()
        for r in rs[1:]:
            if r["line"] == "" or r["line"] == header_line:
                continue
            cells = _cells(r["line"])
            out = {}
            for col in KNOWN:
                value = cells[header.index(col)] if col in header and header.index(col) < len(cells) else None
                if value in ("", "NA"):
                    value = None
                if col in NUMBERS and value is not None:
                    value = _number(value)
                out[col.lower()] = value
            out["fund_name"], out["month"] = fund, month
            row = tuple(out[c] for c in HOLDINGS_COLUMNS)
            if row not in seen:
                seen.add(row)
                rows.append(row)
    return rows, rejected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_plain_python(spark, test_data_root, folder):
    lines = spark.read.parquet(os.path.join(test_data_root, folder, "report_lines.parquet"))
    expected_rows, expected_rejected = python_ingest([r.asDict() for r in lines.collect()])
    assert bag(ing.ingest_fund_reports(lines).collect()) == bag(expected_rows)
    rejected = {r.file_name: r.reason for r in ing.ingest_rejected_files(ing.delivery_summary(lines)).collect()}
    assert rejected == expected_rejected


T0 = datetime.datetime(2023, 8, 2, 9, 0)


def _lines(spark, files):
    """files: list of (delivery_id, file_name, arrived_at, [lines])."""
    rows, line_id = [], 0
    for delivery_id, name, arrived, texts in files:
        for no, text in enumerate(texts):
            rows.append((line_id, delivery_id, name, no, text, arrived))
            line_id += 1
    return spark.createDataFrame(rows, REPORT_LINES_SCHEMA)


# Made-up report files for the test; names, codes and numbers are invented.
HEADER = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,SEDOL,PRICE,QUANTITY,REALISED P/L,MARKET VALUE"
FILES = [
    (1, "Alder.31-07-2023 breakdown.csv", T0, [
        HEADER,
        'Equities,AAA,"Alder, Inc ""A""",,10.5,2,NA,21',
        "Equities,AAA,Alder Co ,,-0.0,1,,0",
        "Equities,AAA,Alder Co ,,-0.0,1,,0",
        HEADER,
        "",
        "Government Bond,XS1,Bond 1,012345,99.1,1e3,0.5,99100",
        "CASH,USD,Cash,,,,,500",
        "Equities,BBB,Short row,,1.0",
    ]),
    (2, "Birch.31-07-2023.csv", T0, [
        " Financial Type , Symbol,Security Name,ISIN,Market Value,Quantity,Price,Realised P/L",
        "Government Bond,XS2,Bond 2,XS2,100,1,100,x",
    ]),
    (3, "Cedar.31-07-2023.csv", T0, ["FINANCIAL TYPE,SYMBOL,CURRENCY", "Equities,C,USD"]),
    (4, "Dogwood.31-07-2023.csv", T0, [""]),
    (5, "Elm.31-07-2023.csv", T0, [HEADER, "Equities,E,Name �,,1,1,1,1"]),
    (6, "Fir.31-07-2023.csv", T0, [HEADER, "Equities,F,Name,,1,1,1,1,extra"]),
    (7, "Grove.31-07-2023.csv", T0, [HEADER, "Equities,G,Old,,1,1,1,1"]),
    (8, "Grove.31-07-2023.csv", T0 + datetime.timedelta(days=3), [HEADER, "Equities,G,New,,2,1,1,2"]),
    (9, "Hazel.31-07-2023.csv", T0, [HEADER.replace("MARKET VALUE", "MARKET  VALUE"), "Equities,H,N,,1,1,1,1"]),
]


def test_made_up_files(spark):
    lines = _lines(spark, FILES)
    rows = ing.ingest_fund_reports(lines).collect()
    expected, rejected = python_ingest([r.asDict() for r in lines.collect()])
    assert bag(rows) == bag(expected)
    got = {r.file_name: r.reason for r in ing.ingest_rejected_files(ing.delivery_summary(lines)).collect()}
    assert got == rejected == {
        "Cedar.31-07-2023.csv": "unknown_column",
        "Dogwood.31-07-2023.csv": "empty",
        "Elm.31-07-2023.csv": "undecodable",
        "Fir.31-07-2023.csv": "too_many_cells",
        "Hazel.31-07-2023.csv": "unknown_column",
    }
    by_name = Counter(r.security_name for r in rows)
    assert by_name['Alder, Inc "A"'] == 1 and by_name["Alder Co "] == 1 and by_name["New"] == 1
    assert "Old" not in by_name
    birch = [r for r in rows if r.symbol == "XS2"][0]
    assert (birch.isin, birch.sedol, birch.price, birch.market_value, birch.realised_p_l) == ("XS2", None, 100.0, 100.0, None)
    zero = [r for r in rows if r.security_name == "Alder Co "][0]
    assert str(zero.price) == "-0.0"
    bond = [r for r in rows if r.symbol == "XS1"][0]
    assert bond.sedol == "012345" and bond.quantity == 1000.0
    counts = {r.file_name: r.rows_loaded for r in ing.ingest_rows_per_file(lines).collect()}
    assert counts == {"Alder.31-07-2023 breakdown.csv": 5, "Birch.31-07-2023.csv": 1, "Grove.31-07-2023.csv": 1}
    dups = ing.within_file_duplicates(lines).collect()
    assert [(d.file_name, d.copies) for d in dups] == [("Alder.31-07-2023 breakdown.csv", 2)]


def test_manifest_statuses(spark):
    lines = _lines(spark, FILES)
    status = {r.delivery_id: (r.status, r.id_layout, r.data_lines) for r in ing.report_file_manifest(lines).collect()}
    assert status[1] == ("accepted", "SEDOL", 6)
    assert status[2] == ("accepted", "ISIN", 1)
    assert status[4] == ("empty", "NONE", 0)
    assert status[7][0] == "superseded" and status[8][0] == "accepted"

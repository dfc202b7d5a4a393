"""Report files as users save them, read as report lines.  All files here are made up for the tests."""

import pytest

from fundlens.operators import ingest as ing
from fundlens.sources.report_files import read_report_files

HEADER = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,PRICE,MARKET VALUE"


def _lines(spark, folder, content: bytes):
    (folder / "Ash.31-07-2023.csv").write_bytes(content)
    rows = read_report_files(spark, str(folder)).select("line_no", "line").collect()
    return [line for _, line in sorted(map(tuple, rows))]


@pytest.mark.parametrize("content, lines", [
    (b"a,b\r\n1,2\r\n", ["a,b", "1,2"]),
    (b"a,b\n1,2", ["a,b", "1,2"]),
    (b"a\n\n", ["a", ""]),
    (b"\n", [""]),
    (b"", [""]),
    (b"\xef\xbb\xbf", [""]),
    (b"\xef\xbb\xbfa,b\n1,2\n", ["a,b", "1,2"]),
    (b'a,b\n"x\ny",2\n3,4\n', ["a,b", '"x\ny",2', "3,4"]),
    (b'a,"x ""q""\r\ny"\r\n3,4\r\n', ['a,"x ""q""\r\ny"', "3,4"]),
    (b'a,5" pipe\n3,4" pipe\n', ['a,5" pipe', '3,4" pipe']),
    (b'a,"never closed\n3,4\n', ['a,"never closed', "3,4"]),
    (b'a,"x\n\n,""\n",2\n"y\nz"\n3,4', ['a,"x\n\n,""\n",2', '"y\nz"', "3,4"]),
    (b'a,\xff\n1,2\n', ["a,\ufffd", "1,2"]),
])
def test_lines_of_a_file(spark, tmp_path, content, lines):
    assert _lines(spark, tmp_path, content) == lines


def test_many_lines_and_quoted_cells(spark, tmp_path):
    lines = [f'{i},"a, ""b""\n{i}",' + '"c",' * 200 for i in range(2000)]
    assert _lines(spark, tmp_path, "\n".join(lines).encode()) == lines


@pytest.mark.parametrize("name", ["plain", "line\nbreak"])
def test_large_file_is_read_in_blocks(spark, tmp_path, name):
    lines = [f'{i},"{name}",{i % 7}' for i in range(60_000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert _lines(spark, tmp_path, "\r\n".join(lines).encode()) == lines
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_keep_their_own_lines_and_names(spark, tmp_path):
    files = {"Ash +1.31-07-2023.csv": "a,b\n1,2\n", "Birch 100%.csv": "c\n", "Empty.csv": "", "other.txt": "no report"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    rows = read_report_files(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [
        ("Ash +1.31-07-2023.csv", 0, "a,b"), ("Ash +1.31-07-2023.csv", 1, "1,2"), ("Birch 100%.csv", 0, "c"), ("Empty.csv", 0, "")]
    assert len({r.delivery_id for r in rows}) == 3 and len({r.line_id for r in rows}) == 4
    assert all(r.arrived_at.timestamp() == pytest.approx((tmp_path / r.file_name).stat().st_mtime, abs=0.01) for r in rows if r.line)


def test_spreadsheet_export_loads(spark, tmp_path):
    text = f'\ufeff{HEADER}\r\nEquities,AAA,"Two\r\nlines",1.5,3\r\nEquities,BBB,Plain,1.5d,NaN\r\n'
    (tmp_path / "Ash.31-07-2023.csv").write_bytes(text.encode())
    rows = ing.ingest_fund_reports(read_report_files(spark, str(tmp_path))).orderBy("symbol").collect()
    assert [(r.security_name, r.price, r.market_value) for r in rows] == [("Two\r\nlines", 1.5, 3.0), ("Plain", None, None)]

"""CSV cell splitting in the JVM agrees with Python's csv module on well-formed lines."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.functions.csv_text import csv_cells, normalize_header_name

CELL_TEXT = st.text(alphabet=st.sampled_from(list('ab ," -.0')), max_size=8)


def _line(cells):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(CELL_TEXT, min_size=1, max_size=6), min_size=1, max_size=20))
def test_split_matches_python_csv(spark, rows):
    lines = [_line(cells) for cells in rows]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select("line", csv_cells("line").alias("cells")).collect()
    for r in got:
        expected = next(csv.reader([r.line])) if r.line != "" else [""]
        assert r.cells == expected


def test_wide_and_unclosed_lines(spark):
    lines = {",".join("x" * 3000) + ',"y"': ["x"] * 3000 + ["y"], 'a,"never, closed': ["a", '"never', " closed"],
             'a,5" pipe,b': ["a", '5" pipe', "b"], ",,": [""] * 3, '"",': ["", ""]}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.cells for r in df.select("line", csv_cells("line").alias("cells")).collect()} == lines


def test_header_names(spark):
    df = spark.createDataFrame([(" Realised P/L ",), ("MARKET  VALUE",), ("security name",)], "h string")
    got = [r[0] for r in df.select(normalize_header_name(F.col("h"))).collect()]
    assert got == ["REALISED_P_L", "MARKET__VALUE", "SECURITY_NAME"]

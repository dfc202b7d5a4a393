"""Fund name and month parsing from report file names."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from fundlens.functions.file_names import with_file_name_parts

CASES = [
    ("Fund Alder.31-03-2021 - details.csv", "2021-03", "Alder"),
    ("Report-of-Birch.03_31_2021.csv", "2021-03", "Birch"),
    ("TT_monthly_cedar.20210331.csv", "2021-03", "Cedar"),
    ("rpt-elm elm 2.2021-03-31.csv", "2021-03", "Elm Elm"),
    ("Fir.03-04-2021.csv", "2021-04", "Fir"),
    ("Hazel.31-02-2021.csv", None, "Hazel"),
    ("Larch.31032021.csv", None, "Larch"),
    ("Maple.20200131.2021-03-31.csv", "2021-03", "Maple"),
    ("o'neil a+b.csv", None, "O'Neil A+B"),
    ("breakdown.2021-03-31.csv", "2021-03", "Breakdown"),
    ("report.2021-03-31.csv", "2021-03", "Unknown"),
    ("Brackenford Total Market 007.31-07-2023 breakdown.csv", "2023-07", "Brackenford Total Market"),
    ("zemufe-strategic.11_31_2023.csv", None, "Zemufe Strategic"),
    ("Rimugu Global securities 30.09.2023.csv", None, "Rimugu Global"),
    ("Femopa Value.01-08-2023 breakdown.csv", "2023-08", "Femopa Value"),
    ("Fund Nbsp Name.31-01-2023.csv", "2023-01", "Nbsp Name"),
]


def _parse(spark, names):
    df = with_file_name_parts(spark.createDataFrame([(n,) for n in names], "file_name string"))
    return {r[0]: (r[1], r[2]) for r in df.select("file_name", "month", "fund_name").collect()}


def test_documented_cases(spark):
    parsed = _parse(spark, [c[0] for c in CASES])
    for name, month, fund in CASES:
        assert parsed[name] == (month, fund), name


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(
    st.lists(st.sampled_from(["Alpha", "GAMMA", "delta", "Gamma2"]), min_size=1, max_size=3),
    st.sampled_from(["fund ", "RPT_", "the-", ""]),
    st.dates(datetime.date(2019, 1, 13), datetime.date(2025, 12, 31)).filter(lambda d: d.day > 12),
    st.sampled_from(["%d-%m-%Y", "%m_%d_%Y", "%Y-%m-%d", "%Y%m%d"]),
    st.sampled_from(["", " details", " - Breakdown"]),
), min_size=1, max_size=15))
def test_built_names_give_back_their_parts(spark, built):
    names = {f"{prefix}{' '.join(words)}.{day.strftime(form)}{tail}.csv": (day.strftime("%Y-%m"), " ".join(words).title())
             for words, prefix, day, form, tail in built}
    assert _parse(spark, list(names)) == names

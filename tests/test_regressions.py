"""Loads see new files, streams read folders and split deliveries, and values keep their exact form."""

import datetime
import glob
import math
import os

import pytest

from fundlens.operators.graph import connected_components
from fundlens.operators.holdings import holdings_concentration
from fundlens.operators.ingest import decimal_number
from fundlens.plans import ingest, reconciliation
from fundlens.schemas import HOLDINGS_SCHEMA
from fundlens.sources.sinks import read_csv_report, write_csv_report
from tests.helpers import bag


@pytest.fixture
def parted(spark, small_dir, scratch):
    """The report lines in a folder of four files over which deliveries are spread."""
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet")
    lines.repartition(4, "line_id").write.parquet(f"{scratch}/report_lines.parquet")
    return scratch


def test_second_load_sees_files_landed_since(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet")
    early = lines.where("delivery_id % 2 = 0")
    early.write.parquet(f"{scratch}/report_lines.parquet")
    first = ingest.ingest_fund_reports(spark, scratch).count()
    lines.where("delivery_id % 2 <> 0").write.parquet(f"{scratch}/more")
    for i, part in enumerate(glob.glob(f"{scratch}/more/*.parquet")):  # arrives from outside Spark
        os.link(part, f"{scratch}/report_lines.parquet/late-{i}.parquet")
    second = bag(ingest.ingest_fund_reports(spark, scratch).collect())
    assert first < len(second)
    assert second == bag(ingest.ingest_fund_reports(spark, small_dir).collect())


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id as src", "id - 1 as dst")
    found = connected_components(spark.range(302), links).collect()
    assert {r.id: r.component for r in found} == {i: 0 if i < 300 else i for i in range(302)}


def test_top_ten_share_ranks_by_weight_when_the_total_is_negative(spark):
    # Eleven positions: -20 and ten of 1 make -10, so the weights are 2 and ten of -0.1.
    values = [-20.0] + [1.0] * 10
    rows = [("Equities", f"S{i}", "Name", None, None, 1.0, 1.0, 0.0, v, "F", "2022-01") for i, v in enumerate(values)]
    row = holdings_concentration(spark.createDataFrame(rows, HOLDINGS_SCHEMA)).first()
    assert row.positions == 11 and math.isclose(row.top_ten_share, 2 - 9 * 0.1) and math.isclose(row.hhi, 4.1)


def test_only_decimal_numbers_are_read(spark):
    texts = {"1.5": 1.5, "-0.0": -0.0, ".5": 0.5, "1e3": 1000.0, "1.5d": None, "0x1p3": None, "NaN": None, "Infinity": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in rows.select("text", decimal_number(rows["text"])).collect()} == texts


def test_csv_reports_keep_microseconds(spark, scratch):
    time = datetime.datetime(2023, 4, 5, 6, 7, 8, 123456)
    report = spark.createDataFrame([(" a ", time), (None, None)], "text string, time timestamp")
    write_csv_report(report, f"{scratch}/report")
    assert bag(read_csv_report(spark, f"{scratch}/report", report.schema).collect()) == bag(report.collect())


def test_sql_reports(spark, small_dir, scratch):
    with pytest.raises(FileNotFoundError):
        reconciliation.adhoc_sql_report(spark, small_dir, f"{scratch}/none.sql")
    with open(f"{scratch}/own.sql", "w") as file:
        file.write("SELECT count(*) AS n FROM financial_data")
    result = reconciliation.adhoc_sql_report(spark, small_dir, f"{scratch}/own.sql", f"{scratch}/out")
    assert result.first().n == int(spark.read.csv(f"{scratch}/out", header=True).first().n) > 0
    assert reconciliation.adhoc_sql_report(spark, small_dir).count() > 0

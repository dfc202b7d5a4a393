"""Each loading step, the caller's own SQL and the reports' order on a small made-up data folder, worked out by hand."""

import datetime
import os

import pytest

from fundlens.plans import ingest, performance, reconciliation, steps
from fundlens.schemas import HOLDINGS_SCHEMA
from fundlens.sources.sinks import HoldingsTable
from fundlens.sources.tables import TABLE_SCHEMAS
from tests.helpers import bag

SEDOL_HEADER = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,SEDOL,PRICE,QUANTITY,REALISED P/L,MARKET VALUE"
ISIN_HEADER = " financial type ,Symbol,ISIN,Market Value,Price"

# Made-up deliveries: (delivery, file name, day of arrival, lines).
DELIVERIES = [
    (1, "Ash.31-07-2023.csv", 1, [SEDOL_HEADER, "Equities,OLD,Old,,1,1,0,1"]),
    (2, "Ash.31-07-2023.csv", 2, [SEDOL_HEADER, 'Equities,AAA,"Aye, ""Inc""",,2.5,4,-0.0,10', "Government Bond,B1, Bond ,0B1,99,1,NA,99",
                                  "Government Bond,B1, Bond ,0B1,99,1,NA,99", SEDOL_HEADER, "", "CASH,USDCURR,,,,,,7"]),
    (3, "Birch 2023-08-31.csv", 1, [ISIN_HEADER, "Government Bond,B2,XS2,50,98.5"]),
    (4, "Cedar.31-08-2023.csv", 1, [""]),
    (5, "Doubtful.31-08-2023.csv", 1, ["SYMBOL,CURRENCY", "A,USD"]),
    (6, "Elm.31-08-2023.csv", 1, ["SYMBOL,PRICE", "A,1,2"]),
]

AAA = ("Equities", "AAA", 'Aye, "Inc"', None, None, 2.5, 4.0, -0.0, 10.0, "Ash", "2023-07")
B1 = ("Government Bond", "B1", " Bond ", "0B1", None, 99.0, 1.0, None, 99.0, "Ash", "2023-07")
CASH = ("CASH", "USDCURR", None, None, None, None, None, None, 7.0, "Ash", "2023-07")
B2 = ("Government Bond", "B2", None, None, "XS2", 98.5, None, None, 50.0, "Birch", "2023-08")


def _holding(kind, value, gain, fund, month):
    return (kind, "S", "N", None, None, 1.0, 1.0, gain, value, fund, month)


HOLDINGS = [
    _holding("Equities", 100.0, 0.0, "Oak", "2023-01"), _holding("Equities", 110.0, 0.0, "Oak", "2023-02"),
    _holding("CASH", 100.0, None, "Ash", "2023-01"), _holding("CASH", 300.0, None, "Ash", "2023-02"),
    _holding("Equities", 10.0, 0.0, "Ash", "2023-01"), _holding("Equities", 10.0, 0.5, "Ash", "2023-02"),
]


def _write(spark, folder, holdings):
    lines = [(100 * d + i, d, name, i, line, datetime.datetime(2023, 9, day)) for d, name, day, texts in DELIVERIES for i, line in enumerate(texts)]
    tables = {"report_lines": lines, "financial_data": holdings, "bond_reference": [(" b1", "XS1")],
              "bond_prices": [("XS1", 99.0, datetime.datetime(2023, 1, 2))], "equity_prices": [("s ", 1.0, datetime.datetime(2023, 1, 2))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("data"), HOLDINGS)


def test_loading_steps(spark, folder):
    names = {name for _, name, *_ in DELIVERIES}
    assert {r.delivery_id for r in steps.skip_bad_files(spark, folder).collect()} == {2, 3}
    headers = {r.delivery_id: r.header_names for r in steps.normalize_headers(spark, folder).collect()}
    assert len(headers) == 6 and headers[3] == ["FINANCIAL_TYPE", "SYMBOL", "ISIN", "MARKET_VALUE", "PRICE"]
    aligned = steps.align_identifier_columns(spark, folder).select(HOLDINGS_SCHEMA.names)
    assert bag(aligned.collect()) == bag([AAA, B1, B1, CASH, B2])
    assert bag(steps.dedupe_within_file(spark, folder).select(HOLDINGS_SCHEMA.names).collect()) == bag([AAA, B1, CASH, B2])
    tagged = {r.file_name: (r.fund_name, r.month) for r in steps.tag_fund_and_month(spark, folder).collect()}
    assert set(tagged) == names and tagged["Birch 2023-08-31.csv"] == ("Birch", "2023-08")


def test_file_name_steps(spark, folder):
    name = "Ash.31-07-2023.csv"
    assert {r.file_name: r.date_token for r in steps.manifest_date_tokens(spark, folder).collect()}[name] == "31-07-2023"
    assert {r.file_name: r.month for r in steps.manifest_months(spark, folder).collect()}[name] == "2023-07"
    assert {r.file_name: r.fund_name for r in steps.manifest_fund_names(spark, folder).collect()}[name] == "Ash"


def test_rows_are_appended_per_file(spark, folder, tmp_path):
    for _ in range(2):
        appended = steps.append_holdings(spark, folder, f"{tmp_path}/table")
        assert {r.file_name: r.rows_appended for r in appended.collect()} == {"Ash.31-07-2023.csv": 3, "Birch 2023-08-31.csv": 1}
    assert bag(HoldingsTable(spark, f"{tmp_path}/table").read().collect()) == bag([AAA, B1, CASH, B2] * 2)


def test_identifiers_with_their_keys(spark, folder):
    keys = {tuple(r) for r in steps.normalize_identifiers(spark, folder).collect()}
    assert keys == {("S", "S"), ("s ", "S"), (" b1", "B1"), ("XS1", "XS1")}


def test_rows_with_their_lines(spark, folder):
    rows = {(r.delivery_id, r.line_no): (r.is_latest, *r[5:]) for r in ingest.holdings_by_file_lineage(spark, folder).collect()}
    old = ("Equities", "OLD", "Old", None, None, 1.0, 1.0, 0.0, 1.0, "Ash", "2023-07")
    assert rows == {(1, 1): (False, *old), (2, 1): (True, *AAA), (2, 2): (True, *B1), (2, 6): (True, *CASH), (3, 1): (True, *B2)}
    assert str(rows[2, 1][8]) == "-0.0"


def test_fund_months_come_in_order(spark, folder):
    rows = [(r.fund_name, str(r.month)) for r in steps.sort_fund_months(spark, folder).collect()]
    assert rows == [("Ash", "2023-01-01"), ("Ash", "2023-02-01"), ("Oak", "2023-01-01"), ("Oak", "2023-02-01")]


def test_no_holdings_write_no_report(spark, tmp_path):
    empty = _write(spark, tmp_path / "data", [])
    report = str(tmp_path / "report")
    assert performance.best_performing_funds(spark, empty, report).collect() == []
    assert steps.empty_holdings_guard(spark, empty).collect() == []
    assert performance.best_funds_from_sql(spark, empty, output_path=report).collect() == []
    assert not os.path.exists(report)


def test_best_funds_over_own_sql(spark, folder, tmp_path):
    def best(**options):
        return [(r.fund_name, str(r.month), round(r.rate_of_return, 6)) for r in performance.best_funds_from_sql(spark, folder, **options).collect()]

    assert [(r.fund_name, r.rate_of_return) for r in performance.best_performing_funds(spark, folder).collect()] == [("Ash", 200.5 / 110)]
    assert best() == [("Oak", "2023-02-01", 0.1)]
    sql = tmp_path / "own.sql"
    sql.write_text("SELECT Month, 1 AS extra, FUND_NAME, market_value / 2 AS Market_Value, 0 AS realised_p_l FROM financial_data WHERE fund_name = 'Ash'")
    assert best(sql_path=str(sql), output_path=f"{tmp_path}/report") == [("Ash", "2023-02-01", round(200 / 110, 6))]
    assert os.path.exists(f"{tmp_path}/report/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        best(sql_path=str(tmp_path / "missing.sql"))


def test_packaged_and_own_sql_reports(spark, folder, tmp_path):
    rows = [(r.fund_name, r.priced_positions, r.outside_range, r.furthest_ratio) for r in reconciliation.adhoc_sql_report(spark, folder).collect()]
    assert rows == [("Ash", 2, 0, 1.0), ("Oak", 2, 0, 1.0)]
    sql = tmp_path / "own.sql"
    sql.write_text("SELECT count(*) AS n FROM financial_data JOIN equity_prices ON upper(trim(equity_prices.symbol)) = financial_data.symbol")
    assert steps.sql_report(spark, folder, str(sql)).collect()[0].n == 6

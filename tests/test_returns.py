"""Rates of return and the best fund per month on small hand-worked inputs."""

import math

from fundlens.operators import performance as perf
from fundlens.schemas import HOLDINGS_SCHEMA


def holdings(spark, rows):
    """rows: (fund, month, market value, realised P/L)."""
    full = [("Equities", "S", "Name", None, None, 1.0, 1.0, pl, mv, fund, month) for fund, month, mv, pl in rows]
    return spark.createDataFrame(full, HOLDINGS_SCHEMA)


def winners(spark, rows):
    return [(r.fund_name, r.month.strftime("%Y-%m"), r.rate_of_return)
            for r in perf.best_performing_funds(holdings(spark, rows)).collect()]


def test_gap_uses_previous_reported_month(spark):
    assert winners(spark, [("A", "2021-01", 100.0, 0.0), ("A", "2021-04", 120.0, 5.0)]) == [("A", "2021-04", 0.25)]


def test_zero_start_is_infinite_and_zero_over_zero_dropped(spark):
    got = winners(spark, [("A", "2021-01", 0.0, 0.0), ("A", "2021-02", 1.0, 0.0),
                          ("B", "2021-01", 1.0, 0.0), ("B", "2021-02", 9.0, 0.0)])
    assert got == [("A", "2021-02", math.inf)]
    assert winners(spark, [("A", "2021-01", 0.0, 0.0), ("A", "2021-02", 0.0, 0.0)]) == []


def test_null_pl_counts_as_zero_and_negative_return_can_win(spark):
    assert winners(spark, [("A", "2021-01", 100.0, None), ("A", "2021-02", 75.0, None)]) == [("A", "2021-02", -0.25)]


def test_null_month_rows_are_dropped(spark):
    assert winners(spark, [("A", None, 50.0, 0.0), ("A", "2021-01", 100.0, 0.0)]) == []


def test_ties_go_to_smallest_fund_name(spark):
    got = winners(spark, [("B", "2021-01", 10.0, 0.0), ("B", "2021-02", 15.0, 0.0),
                          ("A", "2021-01", 20.0, 0.0), ("A", "2021-02", 30.0, 0.0)])
    assert got == [("A", "2021-02", 0.5)]


def test_months_given_as_full_dates_and_positions_are_summed(spark):
    # Quince: 40 + 60 = 100, then 30 + 75 + 15 = 120 with 6 realised: 26 %.  Sorrel: 80, then 100 with 0: 25 %.
    rows = [("Quince", "2022-05-01", 40.0, 3.0), ("Quince", "2022-05-01", 60.0, -1.0), ("Sorrel", "2022-05-01", 80.0, 9.0),
            ("Quince", "2022-06-01", 30.0, 6.0), ("Quince", "2022-06-01", 75.0, None), ("Quince", "2022-06-01", 15.0, 0.0),
            ("Sorrel", "2022-06-01", 100.0, 0.0)]
    assert winners(spark, rows) == [("Quince", "2022-06", 0.26)]


def test_results_are_in_month_order(spark):
    rows = [("A", f"2021-{m:02d}", float(100 + m * m), 0.0) for m in range(1, 13)]
    months = [m for _, m, _ in winners(spark, rows)]
    assert months == sorted(months) and len(months) == 11


def test_empty_input_gives_no_rows(spark):
    assert winners(spark, []) == []


def test_drawdown_and_growth_index(spark):
    rows = [("A", "2021-01", 100.0, 0.0), ("A", "2021-02", 110.0, 0.0), ("A", "2021-03", 99.0, 0.0),
            ("A", "2021-04", 121.0, 0.0)]
    h = holdings(spark, rows)
    growth = [round(r.growth_index, 10) for r in perf.cumulative_fund_returns(h).orderBy("month").collect()]
    assert growth == [1.1, 0.99, 1.21]
    dd = perf.fund_max_drawdown(h).collect()[0]
    assert abs(dd.max_drawdown - 0.1) < 1e-12
    assert dd.peak_month.strftime("%Y-%m") == "2021-02" and dd.trough_month.strftime("%Y-%m") == "2021-03"

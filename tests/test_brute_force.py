"""Jobs without a SQL definition, checked against plain-Python versions on collected rows."""

import math
import os
from collections import defaultdict

import pytest

from tests.helpers import job


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_root):
    return os.path.join(test_data_root, request.param)


def _table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def _key(v):
    return None if v is None else v.strip(" ").upper()


def _isin_ok(code):
    import re
    if not re.fullmatch(r"[A-Z]{2}[0-9A-Z]{9}[0-9]", code):
        return False
    digits = "".join(str(int(c, 36)) for c in code[:11])
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (2 if i % 2 == 0 else 1)
        total += v // 10 + v % 10
    return (10 - total % 10) % 10 == int(code[11])


def _sedol_ok(code):
    import re
    if not re.fullmatch(r"[0-9BCDFGHJKLMNPQRSTVWXYZ]{6}[0-9]", code):
        return False
    total = sum(int(c, 36) * w for c, w in zip(code[:6], [1, 3, 1, 7, 3, 9]))
    return (10 - total % 10) % 10 == int(code[6])


def test_check_digit_rules_on_known_codes():
    assert _isin_ok("US0378331005") and not _isin_ok("US0378331006")
    assert _sedol_ok("0263494") and not _sedol_ok("0263495") and not _sedol_ok("263494")


def test_isin_validation(spark, folder):
    fd = _table(spark, folder, "financial_data")
    expected = defaultdict(int)
    sources = [("financial_data.isin", [r["isin"] for r in fd]),
               ("financial_data.symbol", [r["symbol"] for r in fd if r["financial_type"] == "Government Bond"]),
               ("bond_reference.isin", [r["isin"] for r in _table(spark, folder, "bond_reference")]),
               ("bond_prices.isin", [r["isin"] for r in _table(spark, folder, "bond_prices")])]
    for source, values in sources:
        for v in values:
            if v is not None:
                expected[(source, _key(v))] += 1
    got = {(r.source, r.isin): (r.valid, r.rows) for r in job("isin_check_digit_validation")(spark, folder).collect()}
    assert got == {k: (_isin_ok(k[1]), n) for k, n in expected.items()}


def test_sedol_validation(spark, folder):
    expected = defaultdict(int)
    for source, table in [("financial_data.sedol", "financial_data"), ("bond_reference.sedol", "bond_reference")]:
        for r in _table(spark, folder, table):
            if r["sedol"] is not None:
                expected[(source, _key(r["sedol"]))] += 1
    got = {(r.source, r.sedol): (r.valid, r.rows) for r in job("sedol_check_digit_validation")(spark, folder).collect()}
    assert got == {k: (_sedol_ok(k[1]), n) for k, n in expected.items()}


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_security_master_clusters(spark, folder):
    nodes, edges = set(), []
    for r in _table(spark, folder, "bond_reference"):
        ids = [x for x in (_key(r["sedol"]), _key(r["isin"])) if x is not None]
        nodes.update(ids)
        if len(ids) == 2:
            edges.append(tuple(ids))
    for r in _table(spark, folder, "financial_data"):
        if r["financial_type"] == "Government Bond":
            ids = [x for x in (_key(r["symbol"]), _key(r["sedol"]), _key(r["isin"])) if x is not None]
            nodes.update(ids)
            edges += [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]]
    got = {r.identifier: (r.cluster, r.cluster_size) for r in job("security_master_clusters")(spark, folder).collect()}
    assert got == _components(nodes, edges)


def test_fund_holding_components(spark, folder):
    overlap = job("fund_overlap_similarity")(spark, folder).collect()
    edges = [(r.fund_a, r.fund_b) for r in overlap if r.jaccard >= 0.3]
    funds = set()
    for r in _table(spark, folder, "financial_data"):
        if r["fund_name"] and r["month"] and r["financial_type"] != "CASH" and r["symbol"] is not None:
            funds.add(r["fund_name"])
    got = {r.fund_name: (r.component, r.component_size) for r in job("fund_holding_components")(spark, folder).collect()}
    assert got == _components(funds, edges)


def _rank_ok(values, value, q, slack):
    ordered = sorted(values)
    target = math.ceil(q * len(ordered))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_position_value_quantiles_within_rank_error(spark, folder):
    by_month = defaultdict(list)
    for r in _table(spark, folder, "financial_data"):
        if r["fund_name"] and r["month"] and r["financial_type"] != "CASH" and r["market_value"] is not None:
            by_month[r["month"][:7]].append(r["market_value"])
    got = job("approx_position_value_quantiles")(spark, folder).collect()
    assert {r.month.strftime("%Y-%m") for r in got} == set(by_month)
    for r in got:
        values = by_month[r.month.strftime("%Y-%m")]
        for q, v in [(0.01, r.p01), (0.5, r.p50), (0.99, r.p99)]:
            assert _rank_ok(values, v, q, 0.01 * len(values))


def test_price_difference_quantiles_within_rank_error(spark, folder):
    diffs = defaultdict(list)
    for r in job("reconcile_prices")(spark, folder).collect():
        if r.price_difference is not None:
            diffs[r.asset_type].append(r.price_difference)
    for r in job("approx_price_difference_quantiles")(spark, folder).collect():
        values = diffs[r.asset_type]
        for q, v in [(0.01, r.p01), (0.5, r.p50), (0.99, r.p99)]:
            assert _rank_ok(values, v, q, max(1, 0.001 * len(values)))


def test_holder_counts_exact_when_small(spark, folder):
    exact = defaultdict(set)
    for r in _table(spark, folder, "financial_data"):
        if r["financial_type"] != "CASH" and r["symbol"] is not None and r["fund_name"] is not None:
            exact[_key(r["symbol"])].add(r["fund_name"])
    got = {r.symbol: r.holders_estimate for r in job("approx_security_holder_counts")(spark, folder).collect()}
    assert set(got) == set(exact)
    for sym, funds in exact.items():
        n = len(funds)
        assert got[sym] == n if n < 20 else abs(got[sym] - n) <= 0.05 * n

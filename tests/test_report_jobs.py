"""Report-file checks, merges and streams against plain-Python versions or their batch equivalents."""

import datetime
import os
from collections import defaultdict

import pytest

from fundlens.operators import ingest as ing
from fundlens.operators import performance as perf
from fundlens.schemas import HOLDINGS_COLUMNS
from fundlens.sources import tables
from tests.helpers import bag, job, name_parts
from tests.test_ingest import _cells, _norm, python_ingest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_root):
    return os.path.join(test_data_root, request.param)


def _lines(spark, folder):
    return [r.asDict() for r in tables.report_lines(spark, folder).collect()]


def _deliveries(lines):
    out = {}
    for r in lines:
        out.setdefault(r["delivery_id"], {"file_name": r["file_name"], "arrived_at": r["arrived_at"], "lines": []})
        out[r["delivery_id"]]["lines"].append(r)
    for d in out.values():
        d["lines"].sort(key=lambda r: r["line_no"])
    return out


def _latest(deliveries):
    best = {}
    for d, v in deliveries.items():
        k = (v["arrived_at"], d)
        if v["file_name"] not in best or k > best[v["file_name"]]:
            best[v["file_name"]] = k
    return {k[1] for k in best.values()}


def test_late_report_deliveries(spark, folder):
    parts = name_parts(r["file_name"] for r in _lines(spark, folder))
    expected = {}
    for d, v in _deliveries(_lines(spark, folder)).items():
        month, _ = parts[v["file_name"]]
        if month is None:
            continue
        y, m = map(int, month.split("-"))
        end = (datetime.date(y + m // 12, m % 12 + 1, 1) - datetime.timedelta(days=1))
        arrived = v["arrived_at"].astimezone(datetime.timezone.utc).date()
        late = (arrived - end).days
        if late > 30:
            expected[d] = late
    got = {r.delivery_id: r.days_late for r in job("late_report_deliveries")(spark, folder).collect()}
    assert got == expected


def test_normalize_report_headers(spark, folder):
    expected = []
    for d, v in _deliveries(_lines(spark, folder)).items():
        header = v["lines"][0]["line"]
        if header == "":
            continue
        for i, raw in enumerate(_cells(header)):
            name = _norm(raw)
            expected.append((d, i, raw, name, name in {"FINANCIAL_TYPE", "SYMBOL", "SECURITY_NAME", "SEDOL", "ISIN",
                                                        "PRICE", "QUANTITY", "REALISED_P_L", "MARKET_VALUE"}))
    assert bag(job("normalize_report_headers")(spark, folder).collect()) == bag(expected)


def test_manifest_and_layout_drift(spark, folder):
    lines = _lines(spark, folder)
    deliveries = _deliveries(lines)
    parts = name_parts(r["file_name"] for r in _lines(spark, folder))
    latest = _latest(deliveries)
    _, rejected = python_ingest(lines)
    expected, drift = [], defaultdict(list)
    for d, v in deliveries.items():
        header_line = v["lines"][0]["line"]
        names = [_norm(c) for c in _cells(header_line)]
        layout = {(True, True): "BOTH", (True, False): "SEDOL", (False, True): "ISIN"}.get(
            ("SEDOL" in names, "ISIN" in names), "NONE")
        data = sum(1 for r in v["lines"][1:] if r["line"] != "" and r["line"] != header_line)
        month, fund = parts[v["file_name"]]
        status = "superseded" if d not in latest else rejected.get(v["file_name"], "accepted")
        expected.append((d, v["file_name"], v["arrived_at"], fund, month, layout, data, d in latest, status))
        if d in latest:
            drift[(fund, ",".join(names))].append(month)
    assert bag(job("report_file_manifest")(spark, folder).collect()) == bag(expected)
    expected_drift = []
    for (fund, sig), months in drift.items():
        dated = [m for m in months if m is not None]
        expected_drift.append((fund, sig, len(months), min(dated) if dated else None, max(dated) if dated else None))
    assert bag(job("report_layout_drift")(spark, folder).collect()) == bag(expected_drift)


def test_redelivered_reports(spark, folder):
    deliveries = _deliveries(_lines(spark, folder))
    by_name = defaultdict(list)
    for d, v in deliveries.items():
        by_name[v["file_name"]].append((v["arrived_at"], d))
    expected = []
    for name, ds in by_name.items():
        if len(ds) < 2:
            continue
        ds.sort()
        first = {r["line_no"]: r["line"] for r in deliveries[ds[0][1]]["lines"]}
        last = {r["line_no"]: r["line"] for r in deliveries[ds[-1][1]]["lines"]}
        changed = sum(1 for n in set(first) | set(last) if first.get(n) != last.get(n))
        expected.append((name, len(ds), ds[0][0], ds[-1][0], changed))
    assert bag(job("redelivered_reports")(spark, folder).collect()) == bag(expected)


def test_file_name_parse_failures(spark, folder):
    import re
    expected = []
    parts = name_parts(r["file_name"] for r in _lines(spark, folder))
    for name in {r["file_name"] for r in _lines(spark, folder)}:
        month, fund = parts[name]
        base = os.path.splitext(name)[0]
        token = any(re.search(p, base) for p in [r"\d{4}[-_]\d{2}[-_]\d{2}", r"\d{2}[-_]\d{2}[-_]\d{4}", r"\d{8}"])
        problem = "no_date" if not token else "invalid_date" if month is None else (
            "no_fund_name" if fund == "Unknown" else None)
        if problem:
            expected.append((name, fund, problem))
    assert bag(job("file_name_parse_failures")(spark, folder).collect()) == bag(expected)


def test_rows_per_file_and_within_file_duplicates(spark, folder):
    lines = tables.report_lines(spark, folder)
    rows = ing.load_rows(lines).collect()
    per_file = defaultdict(int)
    for r in rows:
        per_file[r.file_name] += 1
    got = {r.file_name: r.rows_loaded for r in job("ingest_rows_per_file")(spark, folder).collect()}
    summary = ing.delivery_summary(lines).where("is_latest AND reason IS NULL").collect()
    assert got == {s.file_name: per_file.get(s.file_name, 0) for s in summary}
    typed = ing.typed_rows(lines, ing.delivery_summary(lines)).collect()
    counts = defaultdict(int)
    for r in typed:
        counts[(r.file_name, *[r[c] for c in HOLDINGS_COLUMNS])] += 1
    expected = [k + (n,) for k, n in counts.items() if n >= 2]
    assert bag(job("within_file_duplicates")(spark, folder).collect()) == bag(expected)


def test_merges_and_month_end_run(spark, folder):
    old = tables.holdings(spark, folder)
    new = ing.ingest_fund_reports(tables.report_lines(spark, folder))
    new_months = {(r.fund_name, r.month) for r in new.collect() if r.month is not None}
    kept = [r for r in old.collect() if (r.fund_name, r.month) not in new_months]
    expected_upsert = bag(kept + new.collect())
    assert bag(job("upsert_fund_reports")(spark, folder).collect()) == expected_upsert
    expected_best = perf.best_performing_funds(old.unionByName(new)).collect()
    assert bag(job("monthly_close_run")(spark, folder).collect()) == bag(expected_best)
    old_rows = defaultdict(list)
    new_rows = defaultdict(list)
    for r in old.collect():
        if r.month is not None:
            old_rows[(r.fund_name, r.month)].append(tuple(r))
    for r in new.collect():
        if r.month is not None:
            new_rows[(r.fund_name, r.month)].append(tuple(r))
    expected = []
    for k in set(old_rows) & set(new_rows):
        from collections import Counter
        a, b = Counter(old_rows[k]), Counter(new_rows[k])
        changed = sum(((a - b) + (b - a)).values())
        mv = lambda rs: sum(r[8] for r in rs if r[8] is not None)
        expected.append((k[0], k[1], len(old_rows[k]), len(new_rows[k]), mv(old_rows[k]), mv(new_rows[k]), changed))
    assert bag(job("report_restatements")(spark, folder).collect()) == bag(expected)

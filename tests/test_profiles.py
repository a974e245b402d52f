"""Profiling, approximate and summary jobs against plain pandas/DuckDB computations."""

from __future__ import annotations

import csv
import io
import math
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from carepulse import jobs
from carepulse.operators import reference_sql as ref
from carepulse.schemas import STAFFING_COLUMNS
from tests.conftest import duck_rows, normalized

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"}
NUMBER = __import__("re").compile(r"^\s*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$")


def _raw(folder) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, "staffing_daily_raw.parquet")).to_pandas()


def _num(v):
    if v is None or not NUMBER.match(v):
        return None
    return float(v.strip())


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_profile_missing(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    raw = _raw(folder)
    n = len(raw)
    want = []
    for i, c in enumerate([c for c in raw.columns if c not in ("source_file", "batch_id")]):
        m = int(sum(1 for v in raw[c] if v is None or v.strip(" \t\n\r\f\v") in MISSING))
        want.append((c, m, math.floor(100 * m / n * 100 + 0.5 + 1e-7) / 100, i))
    want.sort(key=lambda x: (-x[1], x[3]))
    got = [tuple(r) for r in jobs.profile_missing(spark, folder).collect()]
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_profile_numeric_and_shape(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    raw = _raw(folder)
    got = {r["column_name"]: r for r in jobs.profile_numeric(spark, folder).collect()}
    for c in ["MDScensus"] + [f"Hrs_{r}" for r in ["RNDON", "RNadmin", "RN", "LPNadmin", "LPN", "CNA", "NAtrn", "MedAide"]]:
        vals = [_num(v) for v in raw[c]]
        ok = [v for v in vals if v is not None]
        g = got[c]
        assert g["missing_count"] == len(vals) - len(ok)
        assert g["zero_count"] == sum(1 for v in ok if v == 0) and g["negative_count"] == sum(1 for v in ok if v < 0)
        assert g["min_value"] == min(ok) and g["max_value"] == max(ok)
        assert g["mean_value"] == pytest.approx(sum(ok) / len(ok), rel=1e-9)
    shape = jobs.profile_shape(spark, folder).first()
    assert shape["row_count"] == len(raw) and shape["column_count"] == 33
    assert shape["column_names"] == STAFFING_COLUMNS


def test_profile_dates(spark, odd):
    raw = _raw(odd)
    texts = [None if v is None else v.strip() for v in raw["WorkDate"]]
    texts = [t[:-2] if t is not None and t.endswith(".0") else t for t in texts]
    eight = sum(1 for t in texts if t is not None and len(t) == 8 and t.isdigit())
    got = jobs.profile_dates(spark, odd).first()
    assert (got["detected_format"] == "yyyyMMdd") == (eight > 0.8 * len(texts))
    assert got["parsed_count"] + got["failed_count"] == len(texts)


def test_metric_sanity_balances(spark, odd):
    checks = {r["check"]: r for r in jobs.metric_sanity(spark, odd).collect()}
    assert list(checks) == ["row_balance", "negative_hours", "contract_ratio_out_of_range", "non_finite_values",
                            "utilization_above_one", "duplicate_gold_keys"]
    assert checks["row_balance"]["value"] == 0 and checks["row_balance"]["passed"]
    assert checks["duplicate_gold_keys"]["value"] == 0
    gold = duck_rows(odd, ref.BUILD_GOLD_MONTHLY)
    assert checks["utilization_above_one"]["value"] == sum(1 for r in gold if r[-1] is not None and r[-1] > 1)


def test_run_summary(spark, sf001):
    got = jobs.build_curated_tables(spark, sf001).first()
    want = duck_rows(sf001, ref.BUILD_CURATED_TABLES)[0]
    assert tuple(got)[:8] == tuple(want)
    assert got["generated_at"] is not None


def test_approx_providers_within_bound(spark, sf001):
    got = {(r["state"], r["year_month"]): r["approx_providers"] for r in jobs.approx_providers_by_state_month(spark, sf001).collect()}
    want = {(r[0], r[1]): r[2] for r in duck_rows(sf001, ref.APPROX_PROVIDERS_BY_STATE_MONTH)}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_approx_quantiles_within_rank_bound(spark, odd):
    sql = ref.CURATED_TABLES_CTE + """
        SELECT p.state, s.total_nurse_hours_per_resident_day AS v
        FROM silver_daily s JOIN silver_provider p ON s.provider_id = p.provider_id
        WHERE p.state IS NOT NULL AND s.total_nurse_hours_per_resident_day IS NOT NULL"""
    values: dict[str, list[float]] = {}
    for state, v in duck_rows(odd, sql):
        values.setdefault(state, []).append(v)
    got = {r["state"]: r for r in jobs.approx_hprd_quantiles_by_state(spark, odd).collect()}
    assert set(got) == set(values)
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[state]["n"] == n
        for q, col in [(0.5, "p50_hprd"), (0.9, "p90_hprd")]:
            target = math.ceil(q * n)
            lo = vs[max(0, math.floor(target - 0.01 * n) - 1)]
            hi = vs[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
            assert lo <= got[state][col] <= hi


def test_staffing_extracts_match_sql(spark, sf001):
    root = os.path.dirname(sf001)
    folder = os.path.join(root, "sf0.1")
    files = pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()
    rows = []
    for f in files:
        path = f["path"]
        if not path.lower().endswith(".csv") or any(s.startswith((".", "_")) for s in path.split("/")):
            continue
        data = f["content"]
        for enc in ["utf-8-sig", "utf-8", "cp1252", "latin1"]:
            try:
                text = data.decode(enc)
                break
            except UnicodeDecodeError:
                continue
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not recs or "PROVNUM" not in recs[0] or "WorkDate" not in recs[0] or "MDScensus" not in recs[0]:
            continue
        header = recs[0]
        for r in recs[1:]:
            d = {c: (r[header.index(c)] if c in header and header.index(c) < len(r) else None) for c in STAFFING_COLUMNS}
            rows.append({"source_file": path, "batch_id": "0", **d})
    extracts = pd.DataFrame(rows, columns=["source_file", "batch_id", *STAFFING_COLUMNS])
    con = duckdb.connect()
    con.register("staffing_daily_raw", extracts)
    want = normalized(con.execute(ref.BUILD_SILVER_DAILY_STAFFING).fetchall())
    got = normalized([tuple(r)[:-1] for r in jobs.staffing_extracts_to_daily(spark, folder).collect()])
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_profile_dates_match_python(spark, request, folder_name):
    import datetime as dt

    folder = request.getfixturevalue(folder_name)
    raw = _raw(folder)
    texts = [None if v is None else v.strip(" \t\n\r\f\v") for v in raw["WorkDate"]]
    texts = [t[:-2] if t is not None and t.endswith(".0") else t for t in texts]
    n = len(texts)
    eight = sum(1 for t in texts if t is not None and len(t) == 8 and t.isdigit())
    nums = [_num(t) for t in texts if t is not None]
    nums = [x for x in nums if x is not None]
    if eight > 0.8 * n:
        fmt = "yyyyMMdd"
        parsed = []
        for t in texts:
            if t is not None and len(t) == 8 and t.isdigit():
                try:
                    parsed.append(dt.date(int(t[:4]), int(t[4:6]), int(t[6:])))
                except ValueError:
                    pass
    elif nums and all(20000 <= x <= 60000 for x in nums):
        fmt = "serial"
        parsed = [dt.date(1899, 12, 30) + dt.timedelta(days=int(x // 1)) for x in nums]
    else:
        fmt = "general"
        want_daily = duck_rows(folder, "SELECT WorkDate FROM staffing_daily_raw")
        parsed = None
    got = jobs.profile_dates(spark, folder).first()
    assert got["detected_format"] == fmt
    if parsed is not None:
        assert (got["parsed_count"], got["failed_count"]) == (len(parsed), n - len(parsed))
        assert (got["first_date"], got["last_date"]) == (min(parsed), max(parsed))
    else:
        assert got["parsed_count"] + got["failed_count"] == len(want_daily)

"""Unit tests of the cleaning rules and report edge cases, on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carepulse.functions import guarded_ratio, number_or_null, number_or_zero, parse_work_date
from carepulse.operators import dashboard, profiling
from carepulse.operators.gold import monthly_rollup
from carepulse.operators.silver import build_silver_daily_staffing, build_silver_provider, conform_provider_columns
from carepulse.schemas import GOLD_COLUMNS


def test_numbers(spark):
    texts = [" 12.5 ", "1,024.50", "NaN", "1d", "0x1p3", "inf", "-4.5", "", None, "abc", "85.0", "1e2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        number_or_null("t").alias("n"), number_or_zero("t").alias("z")
    ).collect()
    got = [r["n"] for r in rows]
    assert got[0] == 12.5 and got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert math.isinf(got[5]) and got[6] == -4.5 and got[7] is None and got[8] is None and got[9] is None
    assert got[10] == 85.0 and got[11] == 100.0
    assert [r["z"] for r in rows][1] == 0.0


@pytest.mark.parametrize("census", ["0", "-1", None, "NaN"])
def test_guarded_ratio_rejects_non_positive(spark, census):
    r = spark.createDataFrame([(census,)], "c string").select(
        guarded_ratio(F.lit(10.0), number_or_null("c")).alias("r")
    ).first()
    assert r["r"] is None


def test_dates(spark):
    cases = {
        "20240401": "2024-04-01", " 20240402 ": "2024-04-02", "20240403.0": "2024-04-03",
        "2024-04-04": "2024-04-04", "2024-04-05 00:00:00": "2024-04-05", "04/06/2024": "2024-04-06",
        "4/7/2024": "2024-04-07", "45413": "2024-05-01", "45413.0": "2024-05-01",
        "20240231": None, "2024-13-01": None, "4/31/2024": None, "unknown": None, "": None, "0": None,
        "19999": None, "60001": None, "00000000": None, "2024-04-01 garbage": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_work_date("t").cast("string").alias("d"))
    got = {r["t"]: r["d"] for r in df.collect()}
    assert got == cases


def _raw(spark, rows, cols):
    schema = "source_file string, batch_id string, " + ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame([("raw/f.csv", "b1", *r) for r in rows], schema)


def test_role_total_rebuilt_when_totals_empty(spark):
    cols = ["PROVNUM", "WorkDate", "MDScensus", "Hrs_RN", "Hrs_RN_emp", "Hrs_RN_ctr"]
    rows = [("1", "20240401", "10", "0", "5", "1"), ("1", "20240402", "10", "", "7", "0")]
    daily = build_silver_daily_staffing(_raw(spark, rows, cols))
    assert sorted(r["rn_hours"] for r in daily.collect()) == [6.0, 7.0]
    rows[1] = ("1", "20240402", "10", "3", "7", "0")
    daily = build_silver_daily_staffing(_raw(spark, rows, cols))
    assert sorted(r["rn_hours"] for r in daily.collect()) == [0.0, 3.0]


def test_only_current_batch_counts(spark):
    cols = ["PROVNUM", "WorkDate", "MDScensus", "Hrs_RN"]
    schema = "source_file string, batch_id string, " + ", ".join(f"`{c}` string" for c in cols)
    raw = spark.createDataFrame([
        ("raw/batch_id=1/s.csv", "1", "1", "20240401", "10", "5"),
        ("raw/batch_id=2/s.csv", "2", "1", "20240401", "10", "7"),
        ("raw/batch_id=1/other.csv", "1", "2", "20240401", "10", "3"),
    ], schema)
    got = sorted((r["provider_id"], r["rn_hours"]) for r in build_silver_daily_staffing(raw).collect())
    assert got == [("1", 7.0), ("2", 3.0)]


def test_repeated_day_counts_once_in_days_but_twice_in_hours(spark):
    cols = ["PROVNUM", "WorkDate", "MDScensus", "Hrs_RN"]
    rows = [("1", "20240401", "10", "5"), ("1", "20240401", "10", "5")]
    m = monthly_rollup(build_silver_daily_staffing(_raw(spark, rows, cols))).first()
    assert m["days_reported"] == 1 and m["total_nurse_hours"] == 10.0


def test_conform_aliases():
    cols = ["CCN", "Provider ID", "Provider.Name", "State"]
    m = conform_provider_columns(cols)
    assert m["provider_id"] == "Provider ID"
    with pytest.raises(ValueError):
        conform_provider_columns(["Name", "State"])


def test_provider_header_with_dot_resolves(spark):
    prov = spark.createDataFrame([("f", 1, " 1 ", "x", "NY")], "source_file string, record_no long, `Provider ID` string, `Provider.Name` string, State string")
    row = build_silver_provider(prov).first()
    assert row["provider_id"] == "1" and row["state"] == "NY"
    assert row["provider_name"] == "x"  # 'Provider.Name' normalises to provider_name
    assert row["city"] == "" and row["certified_bed_count"] is None  # absent columns


def _gold(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'days_reported' else 'string' if c in ('provider_id', 'year_month', 'provider_name', 'state', 'city', 'county', 'ownership_type', 'provider_type') else 'double'}" for c in GOLD_COLUMNS)
    full = []
    for r in rows:
        d = dict.fromkeys(GOLD_COLUMNS)
        d.update(r)
        full.append(tuple(d[c] for c in GOLD_COLUMNS))
    return spark.createDataFrame(full, schema)


def test_filter_and_search(spark):
    gold = _gold(spark, [
        {"provider_id": "1", "year_month": "2024-04", "provider_name": "ABC Care", "state": "NY"},
        {"provider_id": "2", "year_month": "2024-04", "provider_name": "A.C House", "state": None},
        {"provider_id": "3", "year_month": "2024-04", "provider_name": None, "state": "CA"},
    ])
    assert dashboard.filter_gold(gold, states=[]).count() == 3
    assert {r["provider_id"] for r in dashboard.filter_gold(gold, states=[], search="a.c").collect()} == {"1", "2"}
    assert {r["provider_id"] for r in dashboard.filter_gold(gold, states=[], search="a.c", mode="literal").collect()} == {"2"}
    assert {r["provider_id"] for r in dashboard.filter_gold(gold).collect()} == {"1", "3"}


def test_duplicates_with_nulls_compare_equal(spark):
    cols = ["PROVNUM", "WorkDate"]
    raw = spark.createDataFrame([("f", "b", "1", None)] * 3, "source_file string, batch_id string, PROVNUM string, WorkDate string")
    r = profiling.profile_duplicates(raw.select("source_file", "batch_id", *cols)).first()
    assert (r["duplicate_rows"], r["duplicate_keys"]) == (2, 2)


@pytest.mark.parametrize("eight,expected", [(8, "general"), (81, "yyyyMMdd")])
def test_date_format_detection_threshold(spark, eight, expected):
    n = 10 if eight == 8 else 100
    values = ["20240401"] * eight + ["2024-04-02"] * (n - eight)
    raw = spark.createDataFrame([("f", "b", v) for v in values], "source_file string, batch_id string, WorkDate string")
    assert profiling.profile_dates(raw).first()["detected_format"] == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_is_the_same_with_and_without_ansi(spark, ansi):
    texts = ["20240231", "45413", "4/7/2024", "abc", "1,024.5", " 12.5 ", "NaN", "2024-13-01", None, "99999999999"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
            parse_work_date("t").cast("string").alias("d"), number_or_null("t").alias("n")
        ).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r["d"] for r in rows] == [None, "2024-05-01", "2024-04-07", None, None, None, None, None, None, None]
    assert [r["n"] for r in rows][:2] == [20240231.0, 45413.0] and rows[5]["n"] == 12.5 and rows[6]["n"] is None

"""Judging daily rows, on made-up rows with known faults."""

from carepulse.operators.silver import build_silver_provider, daily_rows
from carepulse.plans.checked_gold import build_checked_gold, judged_rows
from pyspark.sql import functions as F

COLUMNS = "PROVNUM string, WorkDate string, MDScensus string, Hrs_RN string, Hrs_RN_ctr string"
ROWS = [
    ("a", "20240101", "10", "5", "1"),
    ("a", "20240101", "10", "5", "1"),
    ("a", "20240101", "10", "5", "1"),
    ("a", "20240101", "0", "5", "1"),
    ("a", "20240102", None, "-1", "1"),
    ("b", "20240102", "-3", "5", "9"),
    ("b", "20240102", "-3", "5", "9"),
    (None, "20240102", "10", "5", "1"),
]


def test_reasons_and_counts(spark, tmp_path):
    daily = daily_rows(spark.createDataFrame(ROWS, COLUMNS))
    got = {(r.provider_id, r.mds_census, tuple(r.reasons)): r.copies for r in judged_rows(daily).collect()}
    assert got == {
        ("a", 10.0, ()): 1,
        ("a", 10.0, ("repeated",)): 2,
        ("a", 0.0, ()): 1,
        ("a", None, ("bad_census", "bad_hours")): 1,
        ("b", -3.0, ("bad_census", "bad_ratio")): 1,
        ("b", -3.0, ("bad_census", "bad_ratio", "repeated")): 1,
        (None, 10.0, ("blank_id",)): 1,
    }
    provider = build_silver_provider(
        spark.createDataFrame([], "provider_id string, source_file string, record_no long")
    )
    for _ in range(2):  # a rerun replaces the tables
        (row,) = build_checked_gold(daily, provider, str(tmp_path)).collect()
        assert (row.provider_id, row.days_reported, row.total_nurse_hours, row.rejected_rows) == ("a", 1, 10.0, 3)
    reasons = {r.reason: r.rows for r in spark.read.json(f"{tmp_path}/rejected_by_reason").collect()}
    assert reasons == {"blank_id": 1, "bad_census": 3, "bad_hours": 1, "bad_ratio": 2, "repeated": 3}
    assert build_checked_gold(daily.limit(0), provider, f"{tmp_path}/empty").count() == 0

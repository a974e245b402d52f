"""Replays and withdrawals on small made-up landings: nothing is lost or counted twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.operators.gold import build_gold_monthly
from carepulse.operators.silver import build_silver_daily_staffing, build_silver_provider
from carepulse.plans import incremental
from carepulse.streaming import daily as daily_stream
from tests.conftest import normalized

COLS = ["PROVNUM", "WorkDate", "MDScensus", "Hrs_RN", "Hrs_RN_emp", "Hrs_RN_ctr"]
SCHEMA = "source_file string, batch_id string, " + ", ".join(f"`{c}` string" for c in COLS)

# Made-up landings of one file: batch 1 reports facility A in April, batch 2 replaces it with
# facility B in May, and another file stays as it is.
BATCH1 = [("raw/batch_id=1/s.csv", "1", "A", "20240401", "10", "5", "5", "0"),
          ("raw/batch_id=1/s.csv", "1", "A", "20240402", "10", "6", "6", "0"),
          ("raw/batch_id=1/t.csv", "1", "C", "20240401", "20", "8", "8", "0")]
BATCH2 = [("raw/batch_id=2/s.csv", "2", "B", "20240501", "10", "7", "7", "0")]


def _provider(spark):
    return build_silver_provider(spark.createDataFrame(
        [("d.csv", 1, "A", "NY", "10"), ("d.csv", 2, "B", "NJ", "20")],
        "source_file string, record_no long, provider_id string, state string, number_of_certified_beds string",
    ))


def test_replayed_epoch_is_not_counted_twice(spark, tmp_path):
    state = daily_stream.DailyStreamState(str(tmp_path / "state"))
    b1 = spark.createDataFrame(BATCH1, SCHEMA)
    daily_stream.process_batch(state, b1, 0)
    daily_stream.process_batch(state, b1, 0)  # the same epoch again, as after a failure
    got = normalized(daily_stream.read_daily(spark, state).collect())
    assert got == normalized(build_silver_daily_staffing(b1).collect())


def test_newer_landing_withdraws_older_rows(spark, tmp_path):
    state = daily_stream.DailyStreamState(str(tmp_path / "state"))
    b1, b2 = spark.createDataFrame(BATCH1, SCHEMA), spark.createDataFrame(BATCH2, SCHEMA)
    daily_stream.process_batch(state, b2, 0)  # the newer landing arrives first
    daily_stream.process_batch(state, b1, 1)
    got = normalized(daily_stream.read_daily(spark, state).collect())
    assert got == normalized(build_silver_daily_staffing(b1.unionByName(b2)).collect())
    assert {r["provider_id"] for r in daily_stream.read_daily(spark, state).collect()} == {"B", "C"}


def test_role_rule_flip_rebuilds_every_file(spark, tmp_path):
    state = daily_stream.DailyStreamState(str(tmp_path / "state"))
    zero_totals = [("raw/batch_id=1/u.csv", "1", "D", "20240401", "10", "0", "4", "1")]
    first = spark.createDataFrame(zero_totals, SCHEMA)
    daily_stream.process_batch(state, first, 0)
    assert [r["rn_hours"] for r in daily_stream.read_daily(spark, state).collect()] == [5.0]
    b1 = spark.createDataFrame(BATCH1, SCHEMA)
    daily_stream.process_batch(state, b1, 1)  # positive totals arrive: the rule no longer applies
    got = normalized(daily_stream.read_daily(spark, state).collect())
    assert got == normalized(build_silver_daily_staffing(first.unionByName(b1)).collect())


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_merge_removes_vanished_facility_months(spark, tmp_path):
    # A further facility reports in June only, which the new batch leaves alone.
    june = [("raw/batch_id=1/v.csv", "1", "C", "20240601", "20", "8", "8", "0")]
    raw, provider = spark.createDataFrame(BATCH1 + june + BATCH2, SCHEMA), _provider(spark)
    path = tmp_path / "gold"
    incremental.write_months(build_gold_monthly(build_silver_daily_staffing(raw.where(F.col("batch_id") < "2")), provider), str(path))
    untouched = _files(path / "year_month=2024-06")
    got = incremental.merge_batch(raw, provider, str(path), "2")
    assert {(r["provider_id"], r["year_month"]) for r in got.collect()} == {("B", "2024-05"), ("C", "2024-04"), ("C", "2024-06")}
    assert normalized(got.collect()) == normalized(build_gold_monthly(build_silver_daily_staffing(raw), provider).collect())
    assert _files(path / "year_month=2024-06") == untouched
    stored = _files(path)
    incremental.merge_batch(raw, provider, str(path), "2")  # the same batch again
    assert _files(path) == stored


def test_refresh_reports_changes_and_empties_months(spark, tmp_path):
    provider = _provider(spark)
    # The new landing of s.csv has no April rows for A and none at all for March.
    march = [("raw/batch_id=1/s.csv", "1", "A", "20240301", "10", "5", "5", "0")]
    restated = [("raw/batch_id=2/t.csv", "2", "C", "20240401", "20", "9", "9", "0")]
    raw = spark.createDataFrame(BATCH1 + march + BATCH2 + restated, SCHEMA)
    first = {tuple(r)[:3] for r in incremental.refresh_tables(raw, provider, str(tmp_path), "1").collect()}
    assert first == {("A", "2024-03", "added"), ("A", "2024-04", "added"), ("C", "2024-04", "added")}
    changes = {tuple(r)[:2]: tuple(r)[2:7] for r in incremental.refresh_tables(raw, provider, str(tmp_path), "2").collect()}
    assert changes == {
        ("A", "2024-03"): ("removed", 1, None, 5.0, None),
        ("A", "2024-04"): ("removed", 2, None, 11.0, None),
        ("B", "2024-05"): ("added", None, 1, None, 7.0),
        ("C", "2024-04"): ("restated", 1, 1, 8.0, 9.0),
    }
    daily = build_silver_daily_staffing(raw)
    assert normalized(incremental.read_months(spark, f"{tmp_path}/daily", daily).collect()) == normalized(daily.collect())
    assert normalized(incremental.read_gold(spark, f"{tmp_path}/gold").collect()) == normalized(build_gold_monthly(daily, provider).collect())
    assert [str(r[0]) for r in spark.read.parquet(f"{tmp_path}/dates").select("date").orderBy("date").collect()] == ["2024-04-01", "2024-05-01"]
    stored = _files(tmp_path)
    assert incremental.refresh_tables(raw, provider, str(tmp_path), "2").count() == 0
    assert _files(tmp_path) == stored


def test_stream_keeps_only_what_daily_rows_need(spark, tmp_path):
    state = daily_stream.DailyStreamState(str(tmp_path / "state"))
    b1 = spark.createDataFrame(BATCH1, SCHEMA)
    daily_stream.process_batch(state, b1.withColumn("PROVNAME", F.lit("a long name")), 0)
    assert set(spark.read.parquet(state.raw).columns) == {*COLS, "_file_name", "batch_id", "_epoch"}
    assert normalized(daily_stream.read_daily(spark, state).collect()) == normalized(build_silver_daily_staffing(b1).collect())


def test_gold_of_chosen_facility_months(spark):
    daily = build_silver_daily_staffing(spark.createDataFrame([*BATCH1, ("raw/batch_id=1/t.csv", "1", None, "20240401", "10", "1", "1", "0")], SCHEMA))
    keys = spark.createDataFrame([("A", "2024-04"), (None, "2024-04"), ("C", "2024-05")], "provider_id string, year_month string")
    found = incremental.gold_of(keys, daily, _provider(spark))
    assert {(r.provider_id, r.total_nurse_hours) for r in found.collect()} == {("A", 11.0), (None, 1.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("Aggregate")  # the rollup lies below the choice

"""The physical plans have the shape the design relies on."""

from __future__ import annotations

from carepulse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_builders_run_no_python(spark, sf001):
    for df in [jobs.silver_daily(spark, sf001), jobs.silver_provider(spark, sf001), jobs.gold_monthly(spark, sf001)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_daily_rows_are_never_hash_shuffled(spark, sf001):
    plan = _plan(jobs.silver_daily(spark, sf001))
    assert "hashpartitioning" not in plan.lower()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_gold_broadcasts_the_facility_dimension(spark, sf001):
    gold = jobs.gold_monthly(spark, sf001)
    gold.count()
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "partial_" in gold._jdf.queryExecution().optimizedPlan().toString() or "HashAggregate" in plan


def test_top_k_has_no_global_sort(spark, sf001):
    plan = _plan(jobs.report_top_contract_ratio(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.silver_daily(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("PROVNAME" not in s and "Hrs_MedAide" not in s for s in scan)

"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from carepulse import jobs
from carepulse.operators import reference_sql as ref
from tests.conftest import duck_rows, normalized

CASES = {
    "build_silver_daily_staffing": ref.BUILD_SILVER_DAILY_STAFFING,
    "build_silver_provider": ref.BUILD_SILVER_PROVIDER,
    "build_silver_date": ref.BUILD_SILVER_DATE,
    "build_gold_monthly": ref.BUILD_GOLD_MONTHLY,
    "build_checked_gold": ref.BUILD_CHECKED_GOLD,
    "staffing_rejects": ref.STAFFING_REJECTS,
    "employed_hours": ref.EMPLOYED_HOURS,
    "report_hours_by_state_month": ref.REPORT_HOURS_BY_STATE_MONTH,
    "report_hprd_by_state": ref.REPORT_HPRD_BY_STATE,
    "report_rn_hprd_by_state": ref.REPORT_RN_HPRD_BY_STATE,
    "report_top_contract_ratio": ref.REPORT_TOP_CONTRACT_RATIO,
    "report_top_bed_utilization": ref.REPORT_TOP_BED_UTILIZATION,
    "dashboard_kpis": ref.DASHBOARD_KPIS,
    "dashboard_monthly_trend": ref.DASHBOARD_MONTHLY_TREND,
    "dashboard_state_summary": ref.DASHBOARD_STATE_SUMMARY,
    "dashboard_lowest_staffing": ref.DASHBOARD_LOWEST_STAFFING,
    "dashboard_contract_reliance": ref.DASHBOARD_CONTRACT_RELIANCE,
    "dashboard_preview": ref.DASHBOARD_PREVIEW,
    "dashboard_state_options": ref.DASHBOARD_STATE_OPTIONS,
    "search_provider_name": ref.SEARCH_PROVIDER_NAME,
    "state_month_staffing": ref.STATE_MONTH_STAFFING,
    "staffing_by_rating": ref.STAFFING_BY_RATING,
    "staffing_by_state_type": ref.STAFFING_BY_STATE_TYPE,
    "staffing_vs_occupancy": ref.STAFFING_VS_OCCUPANCY,
    "top_total_hours": ref.TOP_TOTAL_HOURS,
    "join_coverage": ref.JOIN_COVERAGE,
    "orphan_providers": ref.ORPHAN_PROVIDERS,
    "duplicate_provider_days": ref.DUPLICATE_PROVIDER_DAYS,
    "facility_quarter_report": ref.FACILITY_QUARTER_REPORT,
    "weekday_staffing": ref.WEEKDAY_STAFFING,
    "provider_month_change": ref.PROVIDER_MONTH_CHANGE,
    "reporting_completeness": ref.REPORTING_COMPLETENESS,
    "daily_bed_utilization": ref.DAILY_BED_UTILIZATION,
    "calendar_extended": ref.CALENDAR_EXTENDED,
    "export_gold_sample": ref.EXPORT_GOLD_SAMPLE,
    "role_mix_by_state_month": ref.ROLE_MIX_BY_STATE_MONTH,
    "state_peer_rank": ref.STATE_PEER_RANK,
    "relanded_file_impact": ref.RELANDED_FILE_IMPACT,
    "profile_duplicates": ref.PROFILE_DUPLICATES,
    "profile_cardinality": ref.PROFILE_CARDINALITY,
    "metric_readiness": ref.METRIC_READINESS,
    "detect_changes": ref.DETECT_CHANGES,
    "current_raw_paths": ref.CURRENT_RAW_PATHS,
    "low_staffing_alerts": ref.LOW_STAFFING_ALERTS,
    "contract_reliance_trend": ref.CONTRACT_RELIANCE_TREND,
    "staffing_outlier_days": ref.STAFFING_OUTLIER_DAYS,
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = normalized(getattr(jobs, name)(spark, folder).collect())
    want = normalized(duck_rows(folder, CASES[name]))
    assert len(got) == len(want)
    assert got == want

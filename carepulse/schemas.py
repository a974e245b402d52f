"""Column names, header aliases and output schemas of the staffing tables.

Every builder selects its output through these lists, so the curated tables always come out
with the same columns in the same order.
"""

from __future__ import annotations

# Nursing roles of a daily staffing file, in file order. Each role has a total column
# Hrs_<role>, an employed column Hrs_<role>_emp and a contracted column Hrs_<role>_ctr.
STAFFING_ROLES = ["RNDON", "RNadmin", "RN", "LPNadmin", "LPN", "CNA", "NAtrn", "MedAide"]

# The three roles that feed the nurse-hours metrics.
METRIC_ROLES = ["RN", "LPN", "CNA"]

# The 33 columns of a daily staffing file, in the order the source publishes them.
STAFFING_COLUMNS = [
    "PROVNUM", "PROVNAME", "CITY", "STATE", "COUNTY_NAME", "COUNTY_FIPS", "CY_Qtr",
    "WorkDate", "MDScensus",
] + [name for role in STAFFING_ROLES for name in (f"Hrs_{role}", f"Hrs_{role}_emp", f"Hrs_{role}_ctr")]

# Staffing columns a build cannot do without (exact, case-sensitive names).
REQUIRED_STAFFING_COLUMNS = ["PROVNUM", "WorkDate", "MDScensus"]

# Role total columns profiled alongside census.
ROLE_TOTAL_COLUMNS = [f"Hrs_{role}" for role in STAFFING_ROLES]

# Facility directory: output column -> header aliases after normalisation, first present wins.
PROVIDER_ALIASES = {
    "provider_id": ["cms_certification_number_ccn", "federal_provider_number", "provider_id", "provnum", "ccn"],
    "provider_name": ["provider_name", "name"],
    "state": ["state"],
    "city": ["city", "provider_city"],
    "county": ["county_name", "county"],
    "ownership_type": ["ownership_type"],
    "provider_type": ["provider_type"],
    "certified_bed_count": ["number_of_certified_beds", "certified_beds"],
    "overall_rating": ["overall_rating"],
    "staffing_rating": ["staffing_rating"],
    "quality_measure_rating": ["qm_rating", "quality_measure_rating"],
}
PROVIDER_TEXT_COLUMNS = ["provider_id", "provider_name", "state", "city", "county", "ownership_type", "provider_type"]
PROVIDER_NUMBER_COLUMNS = ["certified_bed_count", "overall_rating", "staffing_rating", "quality_measure_rating"]
PROVIDER_COLUMNS = PROVIDER_TEXT_COLUMNS + PROVIDER_NUMBER_COLUMNS

DAILY_COLUMNS = [
    "provider_id", "work_date", "year", "month", "year_month", "mds_census",
    "rn_hours", "lpn_hours", "cna_hours",
    "rn_contract_hours", "lpn_contract_hours", "cna_contract_hours",
    "total_nurse_hours", "contract_nurse_hours",
    "total_nurse_hours_per_resident_day", "rn_hours_per_resident_day", "contract_staff_ratio",
]

DATE_COLUMNS = ["date", "year", "month", "year_month", "quarter", "day_of_week"]

GOLD_MEASURES = [
    "days_reported", "avg_daily_census", "total_nurse_hours", "total_contract_nurse_hours",
    "avg_total_nurse_hours_per_resident_day", "avg_rn_hours_per_resident_day", "avg_contract_staff_ratio",
]
GOLD_COLUMNS = ["provider_id", "year_month"] + GOLD_MEASURES + PROVIDER_COLUMNS[1:] + ["bed_utilization_rate"]

# Spark DDL of the four curated tables, used to register them in a catalog.
TABLE_DDL = {
    "silver_provider": (
        "provider_id STRING, provider_name STRING, state STRING, city STRING, county STRING, "
        "ownership_type STRING, provider_type STRING, certified_bed_count DOUBLE, overall_rating DOUBLE, "
        "staffing_rating DOUBLE, quality_measure_rating DOUBLE"
    ),
    "silver_daily_staffing": (
        "provider_id STRING, work_date DATE, year INT, month INT, year_month STRING, mds_census DOUBLE, "
        "rn_hours DOUBLE, lpn_hours DOUBLE, cna_hours DOUBLE, rn_contract_hours DOUBLE, "
        "lpn_contract_hours DOUBLE, cna_contract_hours DOUBLE, total_nurse_hours DOUBLE, "
        "contract_nurse_hours DOUBLE, total_nurse_hours_per_resident_day DOUBLE, "
        "rn_hours_per_resident_day DOUBLE, contract_staff_ratio DOUBLE"
    ),
    "silver_date": "date DATE, year INT, month INT, year_month STRING, quarter INT, day_of_week STRING",
    "gold_provider_monthly_staffing_metrics": (
        "provider_id STRING, year_month STRING, days_reported BIGINT, avg_daily_census DOUBLE, "
        "total_nurse_hours DOUBLE, total_contract_nurse_hours DOUBLE, "
        "avg_total_nurse_hours_per_resident_day DOUBLE, avg_rn_hours_per_resident_day DOUBLE, "
        "avg_contract_staff_ratio DOUBLE, provider_name STRING, state STRING, city STRING, county STRING, "
        "ownership_type STRING, provider_type STRING, certified_bed_count DOUBLE, overall_rating DOUBLE, "
        "staffing_rating DOUBLE, quality_measure_rating DOUBLE, bed_utilization_rate DOUBLE"
    ),
}

MANIFEST_COLUMNS = [
    "source_file_id", "source_file_name", "source_system", "modified_time", "file_size_bytes", "checksum",
    "raw_path", "batch_id", "processing_status", "error_message", "last_checked_at_utc", "loaded_at_utc",
]
MANIFEST_DDL = (
    "source_file_id STRING, source_file_name STRING, source_system STRING, modified_time TIMESTAMP, "
    "file_size_bytes BIGINT, checksum STRING, raw_path STRING, batch_id STRING, processing_status STRING, "
    "error_message STRING, last_checked_at_utc TIMESTAMP, loaded_at_utc TIMESTAMP"
)

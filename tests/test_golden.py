"""A hand-computed case from raw staffing and directory records to the gold table."""

from __future__ import annotations

import datetime as dt

import pytest

from carepulse.operators.gold import build_gold_monthly
from carepulse.operators.silver import build_silver_daily_staffing, build_silver_date, build_silver_provider

STAFFING_COLUMNS = "PROVNUM,WorkDate,MDScensus,Hrs_RN,Hrs_RN_ctr,Hrs_LPN,Hrs_LPN_ctr,Hrs_CNA,Hrs_CNA_ctr".split(",")

# Made-up staffing records; the second id is padded on purpose, and the rows cover every date
# format, an impossible date, NaN and zero census, blank and non-numeric hours.
STAFFING_ROWS = [
    ("010001", "20240401", "50", "25", "5", "50", "10", "125", "5"),
    (" 010001 ", "2024-04-02", "100", "25", "0", "75", "30", "200", "60"),
    ("010001", "04/03/2024", "0", "10", "0", "", "", "abc", "0"),
    ("010001", "45413", "80", "0", "0", "0", "0", "0", "0"),
    ("010001", "20240231", "70", "1", "1", "1", "1", "1", "1"),
    ("02E002", "20240401", "NaN", "8", "8", "0", "0", "0", "0"),
    ("030003", "20240401.0", "20", "10", "0", "20", "0", "30", "0"),
    ("099999", "6/30/2024", "10", "5", "0", "5", "0", "10", "5"),
]

# Made-up directory records: a later duplicate id, a facility with no staffing and a blank id.
PROVIDER_ROWS = [
    (1, "010001", 'Alder "North", Inc', "AL", "100"),
    (2, "010001", "Later Duplicate", "AL", "999"),
    (3, "02E002", "Birch House", "AK", "40"),
    (4, "030003", "Cedar Court", "AZ", "0"),
    (5, "040004", "No Staffing Rows", "AR", "60"),
    (6, "", "Blank Id", "CA", "10"),
]


@pytest.fixture(scope="module")
def tables(spark):
    schema = "source_file string, batch_id string, " + ", ".join(f"`{c}` string" for c in STAFFING_COLUMNS)
    raw = spark.createDataFrame(
        [("raw/batch_id=20240701_000000/staffing.csv", "20240701_000000", *r) for r in STAFFING_ROWS], schema
    )
    prov = spark.createDataFrame(
        [("raw/providers.csv", *r) for r in PROVIDER_ROWS],
        "source_file string, record_no long, `CMS Certification Number (CCN)` string, `Provider Name` string, "
        "State string, `Number of Certified Beds` string",
    )
    daily = build_silver_daily_staffing(raw)
    provider = build_silver_provider(prov)
    return daily, provider, build_silver_date(daily), build_gold_monthly(daily, provider)


def test_counts(tables):
    daily, provider, dates, _ = tables
    assert daily.count() == 7
    assert provider.count() == 4
    assert dates.count() == 5


def test_first_directory_record_wins(tables):
    _, provider, _, _ = tables
    row = provider.where("provider_id = '010001'").first()
    assert row["provider_name"] == 'Alder "North", Inc'
    assert row["certified_bed_count"] == 100.0


def test_gold_rows(tables):
    gold = {(r["provider_id"], r["year_month"]): r for r in tables[3].collect()}
    assert set(gold) == {("010001", "2024-04"), ("010001", "2024-05"), ("02E002", "2024-04"),
                         ("030003", "2024-04"), ("099999", "2024-06")}
    a = gold[("010001", "2024-04")]
    assert a["days_reported"] == 3
    assert a["avg_daily_census"] == pytest.approx(50.0)
    assert a["total_nurse_hours"] == 510.0 and a["total_contract_nurse_hours"] == 110.0
    # The mean of daily ratios (4, 3, NULL) is 3.5, not the ratio of sums 510 / 150 = 3.4.
    assert a["avg_total_nurse_hours_per_resident_day"] == pytest.approx(3.5)
    assert a["avg_rn_hours_per_resident_day"] == pytest.approx(0.375)
    assert a["avg_contract_staff_ratio"] == pytest.approx(0.4 / 3)
    assert a["state"] == "AL" and a["bed_utilization_rate"] == pytest.approx(0.5)

    b = gold[("010001", "2024-05")]
    assert (b["days_reported"], b["avg_daily_census"], b["total_nurse_hours"]) == (1, 80.0, 0.0)
    assert b["avg_total_nurse_hours_per_resident_day"] == 0.0 and b["avg_contract_staff_ratio"] is None
    assert b["bed_utilization_rate"] == pytest.approx(0.8)

    c = gold[("02E002", "2024-04")]
    assert c["avg_daily_census"] is None and c["total_nurse_hours"] == 8.0
    assert c["avg_total_nurse_hours_per_resident_day"] is None and c["avg_contract_staff_ratio"] == 1.0
    assert c["state"] == "AK" and c["bed_utilization_rate"] is None

    d = gold[("030003", "2024-04")]
    assert d["avg_total_nurse_hours_per_resident_day"] == pytest.approx(3.0) and d["bed_utilization_rate"] is None

    e = gold[("099999", "2024-06")]
    assert e["state"] is None and e["avg_contract_staff_ratio"] == pytest.approx(0.25)


def test_serial_and_formats(tables):
    daily = tables[0]
    dates = {r["work_date"] for r in daily.collect()}
    assert dt.date(2024, 5, 1) in dates  # serial 45413
    assert dt.date(2024, 6, 30) in dates  # M/d/yyyy
    assert dt.date(2024, 4, 3) in dates  # MM/dd/yyyy

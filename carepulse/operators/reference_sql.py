"""Independent SQL statements of what the table builders and reports compute, for DuckDB.

Each constant is one self-contained statement over the raw tables registered as views under
their own names (staffing_daily_raw, provider_info_raw, source_listing, ingest_manifest). They
restate the cleaning rules in plain SQL, without any of the Spark code, so the test suite can
check every Spark job against a second engine.
"""

from __future__ import annotations

# Characters stripped from both ends of text: space, tab, LF, CR, form feed, vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), '[+-]?(inf|infinity)') THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _hours(x: str) -> str:
    return f"coalesce({_num(x)}, 0.0)"


def _date(x: str) -> str:
    v = f"regexp_replace({_trim(x)}, '[.]0$', '')"
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{8}}') THEN CAST(try_strptime({v}, '%Y%m%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?') "
        f"THEN CAST(try_strptime(substr({v}, 1, 10), '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({v}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{1,9}}') AND TRY_CAST({v} AS BIGINT) BETWEEN 20000 AND 60000 "
        f"THEN DATE '1899-12-30' + CAST(TRY_CAST({v} AS BIGINT) AS INTEGER) END)"
    )


def _round(x: str, n: int) -> str:
    return f"round({x} + sign({x}) * 1e-9, {n})"


# Current landing of each file: records of the greatest batch_id per file name.
_CURRENT = """
current_raw AS (
  SELECT r.* FROM staffing_daily_raw r
  JOIN (SELECT regexp_extract(source_file, '[^/]*$') AS fname, max(batch_id) AS mb
        FROM staffing_daily_raw GROUP BY 1) m
    ON regexp_extract(r.source_file, '[^/]*$') = m.fname AND r.batch_id = m.mb
)"""

_FLAGS = f"""
role_flags AS (
  SELECT
    sum({_hours('Hrs_RN')}) = 0 AND sum({_hours('Hrs_RN_emp')} + {_hours('Hrs_RN_ctr')}) > 0 AS fb_rn,
    sum({_hours('Hrs_LPN')}) = 0 AND sum({_hours('Hrs_LPN_emp')} + {_hours('Hrs_LPN_ctr')}) > 0 AS fb_lpn,
    sum({_hours('Hrs_CNA')}) = 0 AND sum({_hours('Hrs_CNA_emp')} + {_hours('Hrs_CNA_ctr')}) > 0 AS fb_cna
  FROM current_raw
)"""

_TYPED = f"""
typed AS (
  SELECT
    {_trim('PROVNUM')} AS provider_id,
    {_date('WorkDate')} AS work_date,
    {_num('MDScensus')} AS mds_census,
    CASE WHEN f.fb_rn THEN {_hours('Hrs_RN_emp')} + {_hours('Hrs_RN_ctr')} ELSE {_hours('Hrs_RN')} END AS rn_hours,
    CASE WHEN f.fb_lpn THEN {_hours('Hrs_LPN_emp')} + {_hours('Hrs_LPN_ctr')} ELSE {_hours('Hrs_LPN')} END AS lpn_hours,
    CASE WHEN f.fb_cna THEN {_hours('Hrs_CNA_emp')} + {_hours('Hrs_CNA_ctr')} ELSE {_hours('Hrs_CNA')} END AS cna_hours,
    {_hours('Hrs_RN_ctr')} AS rn_contract_hours,
    {_hours('Hrs_LPN_ctr')} AS lpn_contract_hours,
    {_hours('Hrs_CNA_ctr')} AS cna_contract_hours
  FROM current_raw CROSS JOIN role_flags f
)"""

_DAILY = """
silver_daily AS (
  SELECT provider_id, work_date,
    CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month,
    strftime(work_date, '%Y-%m') AS year_month, mds_census,
    rn_hours, lpn_hours, cna_hours, rn_contract_hours, lpn_contract_hours, cna_contract_hours,
    rn_hours + lpn_hours + cna_hours AS total_nurse_hours,
    rn_contract_hours + lpn_contract_hours + cna_contract_hours AS contract_nurse_hours,
    CASE WHEN mds_census > 0 THEN (rn_hours + lpn_hours + cna_hours) / mds_census END AS total_nurse_hours_per_resident_day,
    CASE WHEN mds_census > 0 THEN rn_hours / mds_census END AS rn_hours_per_resident_day,
    CASE WHEN rn_hours + lpn_hours + cna_hours > 0
         THEN (rn_contract_hours + lpn_contract_hours + cna_contract_hours) / (rn_hours + lpn_hours + cna_hours) END
      AS contract_staff_ratio
  FROM typed WHERE work_date IS NOT NULL
)"""

_PROVIDER = f"""
provider_typed AS (
  SELECT {_trim('cms_certification_number_ccn')} AS provider_id, {_trim('provider_name')} AS provider_name,
    {_trim('state')} AS state, {_trim('city')} AS city, {_trim('county_name')} AS county,
    {_trim('ownership_type')} AS ownership_type, {_trim('provider_type')} AS provider_type,
    {_num('number_of_certified_beds')} AS certified_bed_count, {_num('overall_rating')} AS overall_rating,
    {_num('staffing_rating')} AS staffing_rating, {_num('qm_rating')} AS quality_measure_rating,
    row_number() OVER (PARTITION BY {_trim('cms_certification_number_ccn')} ORDER BY source_file, record_no) AS rn
  FROM provider_info_raw
  WHERE {_trim('cms_certification_number_ccn')} <> ''
),
silver_provider AS (
  SELECT provider_id, provider_name, state, city, county, ownership_type, provider_type,
    certified_bed_count, overall_rating, staffing_rating, quality_measure_rating
  FROM provider_typed WHERE rn = 1
)"""

_GOLD = """
monthly AS (
  SELECT provider_id, year_month, count(DISTINCT work_date) AS days_reported,
    avg(mds_census) AS avg_daily_census, sum(total_nurse_hours) AS total_nurse_hours,
    sum(contract_nurse_hours) AS total_contract_nurse_hours,
    avg(total_nurse_hours_per_resident_day) AS avg_total_nurse_hours_per_resident_day,
    avg(rn_hours_per_resident_day) AS avg_rn_hours_per_resident_day,
    avg(contract_staff_ratio) AS avg_contract_staff_ratio
  FROM silver_daily GROUP BY provider_id, year_month
),
gold AS (
  SELECT m.provider_id, m.year_month, m.days_reported, m.avg_daily_census, m.total_nurse_hours,
    m.total_contract_nurse_hours, m.avg_total_nurse_hours_per_resident_day, m.avg_rn_hours_per_resident_day,
    m.avg_contract_staff_ratio, p.provider_name, p.state, p.city, p.county, p.ownership_type, p.provider_type,
    p.certified_bed_count, p.overall_rating, p.staffing_rating, p.quality_measure_rating,
    CASE WHEN p.certified_bed_count > 0 THEN m.avg_daily_census / p.certified_bed_count END AS bed_utilization_rate
  FROM monthly m LEFT JOIN silver_provider p ON m.provider_id = p.provider_id
)"""

_DATES = """
silver_date AS (
  SELECT work_date AS date, CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month,
    strftime(work_date, '%Y-%m') AS year_month, CAST(quarter(work_date) AS INTEGER) AS quarter,
    strftime(work_date, '%A') AS day_of_week
  FROM (SELECT DISTINCT work_date FROM silver_daily WHERE work_date IS NOT NULL)
)"""

# Common table expressions of the curated tables: silver_daily, silver_provider, silver_date, gold.
CURATED_TABLES_CTE = "WITH " + ",".join([_CURRENT, _FLAGS, _TYPED, _DAILY, _PROVIDER, _GOLD, _DATES])

BUILD_SILVER_DAILY_STAFFING = CURATED_TABLES_CTE + "\nSELECT * FROM silver_daily"
BUILD_SILVER_PROVIDER = CURATED_TABLES_CTE + "\nSELECT * FROM silver_provider"
BUILD_SILVER_DATE = CURATED_TABLES_CTE + "\nSELECT * FROM silver_date"
BUILD_GOLD_MONTHLY = CURATED_TABLES_CTE + "\nSELECT * FROM gold"

# Provider-months over the daily rows without a fault, one of equal rows.
BUILD_CHECKED_GOLD = "WITH " + ",".join([_CURRENT, _FLAGS, _TYPED, _DAILY, _PROVIDER]) + """,
different AS (SELECT *, count(*) AS n FROM silver_daily GROUP BY ALL),
judged AS (
  SELECT *, coalesce(provider_id, '') = '' OR mds_census IS NULL OR mds_census < 0 OR isinf(mds_census)
    OR least(rn_hours, lpn_hours, cna_hours, rn_contract_hours, lpn_contract_hours, cna_contract_hours) < 0
    OR greatest(rn_hours, lpn_hours, cna_hours, rn_contract_hours, lpn_contract_hours, cna_contract_hours) = 'inf'::DOUBLE
    OR coalesce(contract_staff_ratio > 1, false) AS faulty
  FROM different
),
accepted AS (SELECT * FROM judged WHERE NOT faulty),""" + _GOLD.replace("silver_daily", "accepted") + """,
rejected AS (
  SELECT provider_id, year_month, sum(n - CASE WHEN faulty THEN 0 ELSE 1 END)::BIGINT AS rejected_rows
  FROM judged GROUP BY ALL
)
SELECT gold.*, rejected_rows FROM gold JOIN rejected USING (provider_id, year_month)"""

STAFFING_REJECTS = (
    "WITH " + _CURRENT + f"\nSELECT source_file, PROVNUM, WorkDate, 'unparsed_work_date' AS reason "
    f"FROM current_raw WHERE {_date('WorkDate')} IS NULL"
)

EMPLOYED_HOURS = "WITH " + _CURRENT + f"""
SELECT {_trim('PROVNUM')} AS provider_id, {_date('WorkDate')} AS work_date,
  {_hours('Hrs_RN_emp')} AS rn_employed_hours, {_hours('Hrs_LPN_emp')} AS lpn_employed_hours,
  {_hours('Hrs_CNA_emp')} AS cna_employed_hours,
  {_hours('Hrs_RN_emp')} + {_hours('Hrs_LPN_emp')} + {_hours('Hrs_CNA_emp')} AS employed_nurse_hours
FROM current_raw WHERE {_date('WorkDate')} IS NOT NULL"""

REPORT_HOURS_BY_STATE_MONTH = CURATED_TABLES_CTE + f"""
SELECT state, year_month, {_round('sum(total_nurse_hours)', 2)} AS total_nurse_hours
FROM gold WHERE state IS NOT NULL GROUP BY state, year_month
ORDER BY year_month, total_nurse_hours DESC, state"""

REPORT_HPRD_BY_STATE = CURATED_TABLES_CTE + f"""
SELECT state, count(DISTINCT provider_id) AS provider_count,
  {_round('avg(avg_total_nurse_hours_per_resident_day)', 2)} AS avg_total_nurse_hours_per_resident_day
FROM gold WHERE state IS NOT NULL GROUP BY state
ORDER BY avg_total_nurse_hours_per_resident_day DESC NULLS LAST, state"""

REPORT_RN_HPRD_BY_STATE = CURATED_TABLES_CTE + f"""
SELECT state, count(DISTINCT provider_id) AS provider_count,
  {_round('avg(avg_rn_hours_per_resident_day)', 2)} AS avg_rn_hours_per_resident_day
FROM gold WHERE state IS NOT NULL GROUP BY state
ORDER BY avg_rn_hours_per_resident_day DESC NULLS LAST, state"""

REPORT_TOP_CONTRACT_RATIO = CURATED_TABLES_CTE + f"""
SELECT provider_id, provider_name, state, year_month,
  {_round('avg_contract_staff_ratio', 3)} AS avg_contract_staff_ratio,
  {_round('total_contract_nurse_hours', 2)} AS total_contract_nurse_hours,
  {_round('total_nurse_hours', 2)} AS total_nurse_hours
FROM gold WHERE avg_contract_staff_ratio IS NOT NULL
ORDER BY 5 DESC, provider_id NULLS FIRST, year_month LIMIT 25"""

REPORT_TOP_BED_UTILIZATION = CURATED_TABLES_CTE + f"""
SELECT provider_id, provider_name, state, year_month,
  {_round('avg_daily_census', 2)} AS avg_daily_census,
  {_round('certified_bed_count', 2)} AS certified_bed_count,
  {_round('bed_utilization_rate', 3)} AS bed_utilization_rate
FROM gold WHERE bed_utilization_rate IS NOT NULL
ORDER BY 7 DESC, provider_id NULLS FIRST, year_month LIMIT 25"""

# The dashboard's default filter: the ten alphabetically first non-blank states.
_FILTERED = CURATED_TABLES_CTE + f""",
default_states AS (
  SELECT DISTINCT state FROM gold WHERE state IS NOT NULL AND {_trim('state')} <> '' ORDER BY state LIMIT 10
),
filtered AS (SELECT * FROM gold WHERE state IN (SELECT state FROM default_states))"""

_FOUR_MEANS = """avg(avg_total_nurse_hours_per_resident_day) AS avg_total_hprd,
  avg(avg_rn_hours_per_resident_day) AS avg_rn_hprd, avg(avg_contract_staff_ratio) AS avg_contract_ratio,
  avg(bed_utilization_rate) AS avg_bed_utilization"""

DASHBOARD_KPIS = _FILTERED + """
SELECT count(DISTINCT provider_id) AS providers,
  avg(avg_total_nurse_hours_per_resident_day) AS avg_total_hprd,
  avg(avg_rn_hours_per_resident_day) AS avg_rn_hprd, avg(bed_utilization_rate) AS avg_bed_utilization
FROM filtered"""

DASHBOARD_MONTHLY_TREND = _FILTERED + f"""
SELECT year_month, {_FOUR_MEANS} FROM filtered GROUP BY year_month ORDER BY year_month"""

DASHBOARD_STATE_SUMMARY = _FILTERED + f"""
SELECT state, count(DISTINCT provider_id) AS providers, {_FOUR_MEANS}
FROM filtered WHERE state IS NOT NULL GROUP BY state ORDER BY avg_total_hprd DESC NULLS LAST, state"""

DASHBOARD_LOWEST_STAFFING = _FILTERED + """
SELECT provider_id, provider_name, state, year_month, avg_daily_census, avg_total_nurse_hours_per_resident_day,
  avg_rn_hours_per_resident_day, bed_utilization_rate
FROM filtered WHERE avg_total_nurse_hours_per_resident_day IS NOT NULL
ORDER BY round(avg_total_nurse_hours_per_resident_day, 6), provider_id NULLS FIRST, year_month LIMIT 25"""

DASHBOARD_CONTRACT_RELIANCE = _FILTERED + """
SELECT provider_id, provider_name, state, year_month, avg_contract_staff_ratio, total_contract_nurse_hours,
  total_nurse_hours
FROM filtered WHERE avg_contract_staff_ratio IS NOT NULL
ORDER BY round(avg_contract_staff_ratio, 6) DESC, provider_id NULLS FIRST, year_month LIMIT 25"""

DASHBOARD_PREVIEW = _FILTERED + """
SELECT * FROM filtered ORDER BY provider_id NULLS FIRST, year_month NULLS FIRST LIMIT 100"""

DASHBOARD_STATE_OPTIONS = CURATED_TABLES_CTE + f"""
SELECT state, CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS position,
  row_number() OVER (ORDER BY state) <= 10 AS is_default
FROM (SELECT DISTINCT state FROM gold WHERE state IS NOT NULL AND {_trim('state')} <> '')"""

SEARCH_PROVIDER_NAME = CURATED_TABLES_CTE + """
SELECT provider_id, year_month, provider_name, state FROM gold"""

STATE_MONTH_STAFFING = CURATED_TABLES_CTE + """
SELECT state, year_month, count(DISTINCT provider_id) AS providers, sum(total_nurse_hours) AS total_nurse_hours,
  avg(avg_total_nurse_hours_per_resident_day) AS avg_total_hprd, avg(avg_contract_staff_ratio) AS avg_contract_ratio,
  avg(bed_utilization_rate) AS avg_bed_utilization
FROM gold WHERE state IS NOT NULL GROUP BY state, year_month"""

STAFFING_BY_RATING = CURATED_TABLES_CTE + f"""
SELECT 'overall' AS rating_kind, overall_rating AS rating, count(*) AS facility_months,
  count(DISTINCT provider_id) AS providers, {_FOUR_MEANS}
FROM gold WHERE overall_rating IS NOT NULL GROUP BY overall_rating
UNION ALL
SELECT 'staffing', staffing_rating, count(*), count(DISTINCT provider_id), {_FOUR_MEANS}
FROM gold WHERE staffing_rating IS NOT NULL GROUP BY staffing_rating"""

STAFFING_BY_STATE_TYPE = CURATED_TABLES_CTE + f"""
SELECT state, provider_type AS type_value, count(DISTINCT provider_id) AS providers, {_FOUR_MEANS}
FROM gold WHERE state IS NOT NULL GROUP BY state, provider_type"""

STAFFING_VS_OCCUPANCY = CURATED_TABLES_CTE + """,
rated AS (SELECT * FROM gold WHERE bed_utilization_rate IS NOT NULL),
c AS (
  SELECT CASE WHEN count(*) >= 2 AND stddev_samp(bed_utilization_rate) > 0
                   AND stddev_samp(avg_total_nurse_hours_per_resident_day) > 0
              THEN covar_samp(bed_utilization_rate, avg_total_nurse_hours_per_resident_day)
                   / (stddev_samp(bed_utilization_rate) * stddev_samp(avg_total_nurse_hours_per_resident_day)) END
         AS corr_util_hprd
  FROM rated WHERE avg_total_nurse_hours_per_resident_day IS NOT NULL
)
SELECT CASE WHEN bed_utilization_rate < 0.5 THEN 'lt_0.5' WHEN bed_utilization_rate < 0.7 THEN '0.5_0.7'
            WHEN bed_utilization_rate < 0.8 THEN '0.7_0.8' WHEN bed_utilization_rate < 0.9 THEN '0.8_0.9'
            WHEN bed_utilization_rate < 1.0 THEN '0.9_1.0' ELSE 'ge_1.0' END AS band,
  count(*) AS facility_months,
  avg(avg_total_nurse_hours_per_resident_day) AS avg_total_hprd, avg(avg_rn_hours_per_resident_day) AS avg_rn_hprd,
  avg(avg_contract_staff_ratio) AS avg_contract_ratio, any_value(c.corr_util_hprd) AS corr_util_hprd
FROM rated CROSS JOIN c GROUP BY 1"""

TOP_TOTAL_HOURS = CURATED_TABLES_CTE + """
SELECT provider_id, any_value(provider_name) AS provider_name, any_value(state) AS state,
  sum(total_nurse_hours) AS total_nurse_hours, count(*) AS months
FROM gold WHERE provider_id IS NOT NULL AND provider_id <> ''
GROUP BY provider_id ORDER BY total_nurse_hours DESC, provider_id LIMIT 25"""

JOIN_COVERAGE = CURATED_TABLES_CTE + """,
s AS (SELECT DISTINCT provider_id FROM silver_daily WHERE provider_id IS NOT NULL AND provider_id <> ''),
d AS (SELECT DISTINCT provider_id FROM silver_provider)
SELECT (SELECT count(*) FROM s WHERE provider_id IN (SELECT provider_id FROM d)) AS in_both,
  (SELECT count(*) FROM s WHERE provider_id NOT IN (SELECT provider_id FROM d)) AS staffing_only,
  (SELECT count(*) FROM d WHERE provider_id NOT IN (SELECT provider_id FROM s)) AS directory_only"""

ORPHAN_PROVIDERS = CURATED_TABLES_CTE + """
SELECT provider_id, count(*) AS daily_rows, min(work_date) AS first_work_date, max(work_date) AS last_work_date,
  sum(total_nurse_hours) AS total_nurse_hours
FROM silver_daily
WHERE provider_id IS NOT NULL AND provider_id <> ''
  AND provider_id NOT IN (SELECT provider_id FROM silver_provider)
GROUP BY provider_id"""

DUPLICATE_PROVIDER_DAYS = CURATED_TABLES_CTE + """
SELECT provider_id, work_date, count(*) AS records,
  count(DISTINCT (year, month, year_month, mds_census, rn_hours, lpn_hours, cna_hours, rn_contract_hours,
    lpn_contract_hours, cna_contract_hours, total_nurse_hours, contract_nurse_hours,
    total_nurse_hours_per_resident_day, rn_hours_per_resident_day, contract_staff_ratio)) AS distinct_records,
  sum(total_nurse_hours) AS total_nurse_hours
FROM silver_daily GROUP BY provider_id, work_date HAVING count(*) > 1"""

WEEKDAY_STAFFING = CURATED_TABLES_CTE + """
SELECT d.day_of_week, count(*) AS daily_rows, avg(total_nurse_hours_per_resident_day) AS avg_total_hprd,
  avg(rn_hours_per_resident_day) AS avg_rn_hprd, avg(contract_staff_ratio) AS avg_contract_ratio
FROM silver_daily s JOIN silver_date d ON s.work_date = d.date GROUP BY d.day_of_week"""

FACILITY_QUARTER_REPORT = CURATED_TABLES_CTE + """,
rows AS (
  SELECT *, isodow(work_date) > 5 AS weekend, total_nurse_hours_per_resident_day AS hprd
  FROM silver_daily WHERE provider_id IS NOT NULL AND provider_id <> ''
), bare AS (
  SELECT provider_id, work_date FROM rows GROUP BY provider_id, work_date
  HAVING count(*) FILTER (mds_census > 0) > 0 AND count(*) FILTER (rn_hours > 0) = 0
)
SELECT r.provider_id, year(r.work_date)::INT, quarter(r.work_date)::INT, any_value(p.provider_name), any_value(p.state),
  count(DISTINCT r.work_date), avg(hprd), avg(rn_hours_per_resident_day),
  avg(hprd) FILTER (NOT weekend), avg(hprd) FILTER (weekend), count(DISTINCT b.work_date)
FROM rows r LEFT JOIN silver_provider p ON r.provider_id = p.provider_id
  LEFT JOIN bare b ON r.provider_id = b.provider_id AND r.work_date = b.work_date
GROUP BY r.provider_id, year(r.work_date), quarter(r.work_date)"""

PROVIDER_MONTH_CHANGE = CURATED_TABLES_CTE + """
SELECT provider_id, year_month,
  lag(year_month) OVER w AS prev_year_month,
  avg_total_nurse_hours_per_resident_day - lag(avg_total_nurse_hours_per_resident_day) OVER w AS hprd_change,
  total_nurse_hours - lag(total_nurse_hours) OVER w AS hours_change
FROM gold WHERE provider_id IS NOT NULL AND provider_id <> ''
WINDOW w AS (PARTITION BY provider_id ORDER BY year_month)"""

REPORTING_COMPLETENESS = CURATED_TABLES_CTE + """,
pm AS (
  SELECT provider_id, year_month, min(work_date) AS any_day, count(DISTINCT work_date) AS days_reported
  FROM silver_daily WHERE provider_id IS NOT NULL AND provider_id <> '' GROUP BY provider_id, year_month
),
cal AS (
  SELECT pm.provider_id, pm.year_month, CAST(d AS DATE) AS day
  FROM pm, generate_series(CAST(date_trunc('month', pm.any_day) AS TIMESTAMP),
                           CAST(last_day(pm.any_day) AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
),
gaps AS (
  SELECT c.provider_id, c.year_month, min(c.day) AS first_missing_date
  FROM cal c LEFT JOIN (SELECT DISTINCT provider_id, work_date FROM silver_daily) s
    ON s.provider_id = c.provider_id AND s.work_date = c.day
  WHERE s.work_date IS NULL GROUP BY c.provider_id, c.year_month
)
SELECT pm.provider_id, pm.year_month, CAST(day(last_day(pm.any_day)) AS INTEGER) AS days_in_month,
  pm.days_reported, day(last_day(pm.any_day)) - pm.days_reported AS missing_days, g.first_missing_date
FROM pm LEFT JOIN gaps g ON g.provider_id = pm.provider_id AND g.year_month = pm.year_month"""

DAILY_BED_UTILIZATION = CURATED_TABLES_CTE + """
SELECT s.provider_id, s.work_date, s.mds_census, p.certified_bed_count,
  CASE WHEN p.certified_bed_count > 0 AND s.mds_census IS NOT NULL THEN s.mds_census / p.certified_bed_count END
    AS daily_bed_utilization
FROM silver_daily s LEFT JOIN silver_provider p ON s.provider_id = p.provider_id"""

CALENDAR_EXTENDED = CURATED_TABLES_CTE + """
SELECT *, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id, strftime(date, '%B') AS month_name,
  CAST(weekofyear(date) AS INTEGER) AS iso_week
FROM silver_date"""

BUILD_CURATED_TABLES = CURATED_TABLES_CTE + """
SELECT (SELECT count(*) FROM silver_provider) AS silver_provider_rows,
  (SELECT count(*) FROM silver_daily) AS silver_daily_rows,
  (SELECT count(*) FROM silver_date) AS silver_date_rows,
  (SELECT count(*) FROM gold) AS gold_rows,
  (SELECT min(work_date) FROM silver_daily) AS first_work_date,
  (SELECT max(work_date) FROM silver_daily) AS last_work_date,
  (SELECT count(DISTINCT provider_id) FROM silver_daily) AS daily_providers,
  (SELECT count(DISTINCT provider_id) FROM silver_provider) AS dimension_providers"""

EXPORT_GOLD_SAMPLE = CURATED_TABLES_CTE + """
SELECT * FROM gold ORDER BY provider_id NULLS FIRST, year_month NULLS FIRST LIMIT 1000"""

RELANDED_FILE_IMPACT = f"""
WITH r AS (
  SELECT regexp_extract(source_file, '[^/]*$') AS file_name, batch_id,
    {_hours('Hrs_RN')} + {_hours('Hrs_LPN')} + {_hours('Hrs_CNA')} AS h
  FROM staffing_daily_raw
),
f AS (SELECT file_name, count(DISTINCT batch_id) AS batches, max(batch_id) AS current_batch
      FROM r GROUP BY file_name HAVING count(DISTINCT batch_id) > 1)
SELECT f.file_name, f.batches, f.current_batch,
  count(*) FILTER (WHERE r.batch_id = f.current_batch) AS current_records, count(*) AS all_records,
  coalesce(sum(r.h) FILTER (WHERE r.batch_id = f.current_batch), 0) AS current_nurse_hours, sum(r.h) AS all_nurse_hours
FROM r JOIN f USING (file_name) GROUP BY f.file_name, f.batches, f.current_batch"""

_RAW33 = """PROVNUM, PROVNAME, CITY, STATE, COUNTY_NAME, COUNTY_FIPS, CY_Qtr, WorkDate, MDScensus,
  Hrs_RNDON, Hrs_RNDON_emp, Hrs_RNDON_ctr, Hrs_RNadmin, Hrs_RNadmin_emp, Hrs_RNadmin_ctr, Hrs_RN, Hrs_RN_emp,
  Hrs_RN_ctr, Hrs_LPNadmin, Hrs_LPNadmin_emp, Hrs_LPNadmin_ctr, Hrs_LPN, Hrs_LPN_emp, Hrs_LPN_ctr, Hrs_CNA,
  Hrs_CNA_emp, Hrs_CNA_ctr, Hrs_NAtrn, Hrs_NAtrn_emp, Hrs_NAtrn_ctr, Hrs_MedAide, Hrs_MedAide_emp,
  Hrs_MedAide_ctr"""

PROFILE_DUPLICATES = f"""
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_RAW33} FROM staffing_daily_raw)) AS duplicate_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT PROVNUM, WorkDate FROM staffing_daily_raw)) AS duplicate_keys
FROM staffing_daily_raw"""

PROFILE_CARDINALITY = """
SELECT count(DISTINCT PROVNUM) AS provider_count, count(DISTINCT STATE) AS state_count,
  list_sort(list(DISTINCT STATE) FILTER (WHERE STATE IS NOT NULL)) AS states
FROM staffing_daily_raw"""

METRIC_READINESS = f"""
WITH v AS (
  SELECT {_num('MDScensus')} AS c, {_hours('Hrs_RN')} + {_hours('Hrs_LPN')} + {_hours('Hrs_CNA')} AS h
  FROM staffing_daily_raw
)
SELECT count(*) FILTER (WHERE c > 0) AS census_positive,
  count(*) FILTER (WHERE c IS NULL OR c <= 0) AS census_missing_or_nonpositive,
  count(*) FILTER (WHERE h > 0) AS hours_positive, count(*) FILTER (WHERE h = 0) AS hours_zero
FROM v"""

DETECT_CHANGES = """
WITH run AS (SELECT max(listed_at) AS t FROM source_listing),
l AS (
  SELECT DISTINCT s.source_file_id, s.source_file_name, s.modified_time, s.file_size_bytes, s.md5_checksum
  FROM source_listing s, run WHERE s.listed_at = run.t
)
SELECT l.source_file_id, l.source_file_name,
  CASE WHEN m.source_file_id IS NULL THEN 'new'
       WHEN m.processing_status = 'FAILED' THEN 'failed_before'
       WHEN l.modified_time IS DISTINCT FROM m.modified_time OR l.file_size_bytes IS DISTINCT FROM m.file_size_bytes
         OR (l.md5_checksum IS NOT NULL AND l.md5_checksum IS DISTINCT FROM m.checksum) THEN 'changed'
       ELSE 'unchanged' END AS change,
  CASE WHEN m.source_file_id IS NULL OR m.processing_status = 'FAILED'
         OR l.modified_time IS DISTINCT FROM m.modified_time OR l.file_size_bytes IS DISTINCT FROM m.file_size_bytes
         OR (l.md5_checksum IS NOT NULL AND l.md5_checksum IS DISTINCT FROM m.checksum) THEN true ELSE false END
    AS should_load
FROM l LEFT JOIN ingest_manifest m ON l.source_file_id = m.source_file_id"""

CURRENT_RAW_PATHS = """
SELECT source_file_id, source_file_name, raw_path, batch_id FROM ingest_manifest
WHERE processing_status IN ('SUCCESS', 'SKIPPED') AND raw_path IS NOT NULL"""

APPROX_PROVIDERS_BY_STATE_MONTH = CURATED_TABLES_CTE + """
SELECT state, year_month, CAST(count(DISTINCT provider_id) AS DOUBLE) AS approx_providers
FROM gold WHERE state IS NOT NULL GROUP BY state, year_month"""

ROLE_MIX_BY_STATE_MONTH = CURATED_TABLES_CTE + """
SELECT p.state, s.year_month, count(*) AS daily_rows, sum(s.total_nurse_hours) AS total_nurse_hours,
  CASE WHEN sum(s.total_nurse_hours) > 0 THEN sum(s.rn_hours) / sum(s.total_nurse_hours) END AS rn_share,
  CASE WHEN sum(s.total_nurse_hours) > 0 THEN sum(s.lpn_hours) / sum(s.total_nurse_hours) END AS lpn_share,
  CASE WHEN sum(s.total_nurse_hours) > 0 THEN sum(s.cna_hours) / sum(s.total_nurse_hours) END AS cna_share,
  CASE WHEN sum(s.total_nurse_hours) > 0 THEN sum(s.contract_nurse_hours) / sum(s.total_nurse_hours) END
    AS contract_share
FROM silver_daily s JOIN silver_provider p ON s.provider_id = p.provider_id
WHERE p.state IS NOT NULL GROUP BY p.state, s.year_month"""

STATE_PEER_RANK = CURATED_TABLES_CTE + """
SELECT provider_id, year_month, state, avg_total_nurse_hours_per_resident_day,
  percent_rank() OVER (PARTITION BY state, year_month ORDER BY avg_total_nurse_hours_per_resident_day)
    AS percentile,
  count(*) OVER (PARTITION BY state, year_month) AS peers
FROM gold
WHERE state IS NOT NULL AND avg_total_nurse_hours_per_resident_day IS NOT NULL
  AND provider_id IS NOT NULL AND provider_id <> ''"""

_FACILITY_MONTHS = CURATED_TABLES_CTE + """, facility_months AS (
  SELECT *, CAST(left(year_month, 4) AS INT) * 12 + CAST(right(year_month, 2) AS INT) AS month_no,
    round(avg_total_nurse_hours_per_resident_day + 1e-9, 6) AS hprd,
    round(avg_contract_staff_ratio + sign(avg_contract_staff_ratio) * 1e-9, 6) AS contract_ratio
  FROM gold WHERE provider_id <> '')"""

LOW_STAFFING_ALERTS = _FACILITY_MONTHS + """,
low AS (SELECT *, month_no - row_number() OVER (PARTITION BY provider_id ORDER BY month_no) AS run
  FROM facility_months WHERE hprd < 3.48)
SELECT provider_id, year_month, provider_name, state, hprd, CAST(3.48 AS DOUBLE) AS limit_hprd,
  count(*) OVER (PARTITION BY provider_id, run) AS run_months
FROM low QUALIFY run_months >= 2"""

CONTRACT_RELIANCE_TREND = _FACILITY_MONTHS + """
SELECT m.provider_id, m.year_month, m.provider_name, m.state, m.contract_ratio,
  round(m.contract_ratio - b.contract_ratio, 6) AS ratio_change,
  CASE WHEN m.contract_ratio > 0.25 THEN m.month_no - coalesce(
    (SELECT max(s.month_no) FROM facility_months s WHERE s.provider_id = m.provider_id
       AND s.month_no < m.month_no AND (s.contract_ratio IS NULL OR s.contract_ratio <= 0.25
         OR NOT EXISTS (SELECT 1 FROM facility_months n WHERE n.provider_id = s.provider_id AND n.month_no = s.month_no + 1))),
    (SELECT min(s.month_no) - 1 FROM facility_months s WHERE s.provider_id = m.provider_id)) ELSE 0 END AS months_above
FROM facility_months m LEFT JOIN facility_months b ON b.provider_id = m.provider_id AND b.month_no = m.month_no - 1"""

STAFFING_OUTLIER_DAYS = CURATED_TABLES_CTE + """,
days AS (SELECT provider_id, work_date, mds_census, total_nurse_hours, total_nurse_hours_per_resident_day AS hprd
  FROM silver_daily WHERE provider_id <> '' AND total_nurse_hours_per_resident_day IS NOT NULL),
usual AS (SELECT provider_id, quantile_cont(hprd, 0.5) AS usual_hprd FROM days GROUP BY provider_id)
SELECT days.*, usual_hprd, CASE WHEN hprd > 3 * usual_hprd THEN 'high' ELSE 'low' END AS direction
FROM days JOIN usual USING (provider_id)
WHERE usual_hprd > 0 AND (hprd > 3 * usual_hprd OR hprd < usual_hprd / 3)"""

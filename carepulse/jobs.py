"""Runnable jobs: one function per query, each taking a session and a data folder.

A data folder holds the raw tables as ``<name>.parquet`` (staffing_daily_raw,
provider_info_raw, source_listing, ingest_manifest, landed_files). Every job reads those
tables and derives everything else with Spark in the same plan; jobs that write files write
under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import analysis, dashboard, follow_up, forecast, ingest, integrity, profiling, quality, reports, silver
from carepulse.operators.gold import build_gold_monthly as _gold_from
from carepulse.plans import checked_gold, extracts, ingest_runs, pipeline, supporting_tables
from carepulse.session import cut_lineage, lasting_dir, local_path, stored_side, work_dir
from carepulse.sources import archives, landed
from carepulse.sources.tables import provider_raw, read_table, staffing_raw


# ---------------------------------------------------------------- curated tables, in-plan

def silver_daily(spark: SparkSession, folder: str) -> DataFrame:
    return silver.build_silver_daily_staffing(staffing_raw(spark, folder))


def silver_provider(spark: SparkSession, folder: str) -> DataFrame:
    return silver.build_silver_provider(provider_raw(spark, folder))


def gold_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_from(silver_daily(spark, folder), silver_provider(spark, folder))


def stored_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table for queries that read it more than once: built once, then read from storage."""
    return stored_side(gold_monthly(spark, folder))


def curated_layout(spark: SparkSession, folder: str, root: str | None = None) -> pipeline.CuratedLayout:
    """Where the curated tables of a data folder lie: ``root``, or a lasting folder of its own."""
    return pipeline.CuratedLayout(root or lasting_dir(spark, "curated", folder))


# ---------------------------------------------------------------- table builders

def build_silver_daily_staffing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Clean the current batch of raw staffing records and store silver_daily_staffing."""
    return pipeline.write_table(silver_daily(spark, folder), curated_layout(spark, folder, root).table("silver_daily_staffing"))


def build_silver_provider(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the facility dimension from the raw directory and store silver_provider."""
    return pipeline.write_table(silver_provider(spark, folder), curated_layout(spark, folder, root).table("silver_provider"))


def build_silver_date(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the observed-date dimension and store silver_date."""
    dates = silver.build_silver_date(silver_daily(spark, folder))
    return pipeline.write_table(dates, curated_layout(spark, folder, root).table("silver_date"))


def build_gold_monthly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Roll daily staffing into provider-months and store the gold table."""
    return pipeline.write_table(gold_monthly(spark, folder), curated_layout(spark, folder, root).table(pipeline.GOLD_TABLE))


def build_curated_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the whole build and return its one-row run summary."""
    return pipeline.build_curated_tables(staffing_raw(spark, folder), provider_raw(spark, folder), curated_layout(spark, folder, root))


def build_checked_gold(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Provider-months from the daily rows that pass the quality checks; the others are kept aside with their reasons."""
    root = root or lasting_dir(spark, "checked_gold", folder)
    return checked_gold.build_checked_gold(silver_daily(spark, folder), silver_provider(spark, folder), root)


def register_tables(spark: SparkSession, folder: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Build the curated tables and give them names for SQL; every root has a database of its own by default."""
    build_curated_tables(spark, folder, root)
    layout = curated_layout(spark, folder, root)
    own = f"staffing_curated_{hashlib.sha256(layout.root.encode()).hexdigest()[:8]}"
    return pipeline.register_tables(spark, layout, database or own)


def supporting_files_to_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store all supporting CSV files, loose or in archives, as one table for each distinct set of columns."""
    return supporting_tables.store_supporting_tables(read_table(spark, folder, "landed_files"), root or lasting_dir(spark, "supporting_tables", folder))


def staffing_rejects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine current-batch records whose work date cannot be read, next to the daily table."""
    rejects = silver.staffing_rejects(staffing_raw(spark, folder))
    return pipeline.write_table(rejects, curated_layout(spark, folder, root).rejects)


def export_gold_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first 1,000 gold rows as one CSV with a header and return them."""
    return pipeline.export_gold_sample(stored_gold(spark, folder), work_dir(spark, "gold_sample"))


# ---------------------------------------------------------------- validation reports

def report_hours_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hours_by_state_month(gold_monthly(spark, folder))


def report_hprd_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hprd_by_state(gold_monthly(spark, folder))


def report_rn_hprd_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rn_hprd_by_state(gold_monthly(spark, folder))


def report_top_contract_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_contract_ratio(gold_monthly(spark, folder))


def report_top_bed_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_bed_utilization(gold_monthly(spark, folder))


# ---------------------------------------------------------------- dashboard views
# ``states``: None selects the ten alphabetically first states, [] keeps every row;
# ``search``: a case-insensitive regular expression (or literal text with mode='literal').

def dashboard_state_options(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.state_options(gold_monthly(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str, states=None, search: str = "", mode: str = "regex") -> DataFrame:
    return dashboard.kpis(dashboard.filter_gold(stored_gold(spark, folder), states, search, mode))


def dashboard_monthly_trend(spark: SparkSession, folder: str, states=None, search: str = "", mode: str = "regex") -> DataFrame:
    return dashboard.monthly_trend(dashboard.filter_gold(stored_gold(spark, folder), states, search, mode))


def dashboard_state_summary(spark: SparkSession, folder: str, states=None, search: str = "", mode: str = "regex") -> DataFrame:
    return dashboard.state_summary(dashboard.filter_gold(stored_gold(spark, folder), states, search, mode))


def dashboard_lowest_staffing(spark: SparkSession, folder: str, states=None, search: str = "", mode: str = "regex") -> DataFrame:
    return dashboard.lowest_staffing(dashboard.filter_gold(stored_gold(spark, folder), states, search, mode))


def dashboard_contract_reliance(spark: SparkSession, folder: str, states=None, search: str = "", mode: str = "regex") -> DataFrame:
    return dashboard.contract_reliance(dashboard.filter_gold(stored_gold(spark, folder), states, search, mode))


def dashboard_preview(spark: SparkSession, folder: str, states=None, search: str = "", mode: str = "regex") -> DataFrame:
    return dashboard.preview(dashboard.filter_gold(stored_gold(spark, folder), states, search, mode))


def search_provider_name(spark: SparkSession, folder: str, text: str = "", mode: str = "regex") -> DataFrame:
    return dashboard.search_provider_name(gold_monthly(spark, folder), text, mode)


# ---------------------------------------------------------------- analyses

def state_month_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.state_month_staffing(gold_monthly(spark, folder))


def staffing_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.staffing_by_rating(gold_monthly(spark, folder))


def staffing_by_state_type(spark: SparkSession, folder: str, by: str = "provider_type") -> DataFrame:
    return analysis.staffing_by_state_type(gold_monthly(spark, folder), by)


def staffing_vs_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.staffing_vs_occupancy(stored_gold(spark, folder))


def top_total_hours(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.top_total_hours(gold_monthly(spark, folder))


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.join_coverage(silver_daily(spark, folder), silver_provider(spark, folder))


def orphan_providers(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.orphan_providers(silver_daily(spark, folder), silver_provider(spark, folder))


def duplicate_provider_days(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.duplicate_provider_days(silver_daily(spark, folder))


def facility_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.facility_quarter_report(silver_daily(spark, folder), silver_provider(spark, folder))


def weekday_staffing(spark: SparkSession, folder: str) -> DataFrame:
    daily = silver_daily(spark, folder)
    return analysis.weekday_staffing(daily, silver.build_silver_date(daily))


def provider_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.provider_month_change(gold_monthly(spark, folder))


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.reporting_completeness(silver_daily(spark, folder))


def daily_bed_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.daily_bed_utilization(silver_daily(spark, folder), silver_provider(spark, folder))


def calendar_extended(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.calendar_extended(silver.build_silver_date(silver_daily(spark, folder)))


def employed_hours(spark: SparkSession, folder: str) -> DataFrame:
    return silver.employed_hours(staffing_raw(spark, folder))


def approx_providers_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_providers_by_state_month(gold_monthly(spark, folder))


def approx_hprd_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_hprd_quantiles_by_state(silver_daily(spark, folder), silver_provider(spark, folder))


# ---------------------------------------------------------------- profiling and quality

def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_shape(staffing_raw(spark, folder))


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_missing(staffing_raw(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicates(staffing_raw(spark, folder))


def profile_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_dates(staffing_raw(spark, folder))


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_cardinality(staffing_raw(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_numeric(staffing_raw(spark, folder))


def metric_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.metric_readiness(staffing_raw(spark, folder))


def metric_sanity(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the daily and gold tables and report the checks counted on the way."""
    _, gold, counts = pipeline.store_facts(staffing_raw(spark, folder), provider_raw(spark, folder), curated_layout(spark, folder, root))
    return quality.metric_sanity(gold, counts)


def relanded_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    return quality.relanded_file_impact(staffing_raw(spark, folder))


# ---------------------------------------------------------------- landed files

def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records of every landed CSV, materialised once in the shared checkpoint folder
    so the decode is not repeated by each step that reads them."""
    return cut_lineage(landed.csv_records(_landed(spark, folder)))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.file_inventory(_landed(spark, folder))


def find_source_files(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    return integrity.find_source_files(_landed(spark, folder), pattern)


def csv_census(spark: SparkSession, folder: str) -> DataFrame:
    return landed.csv_census(_records(spark, folder))


def scan_landed_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return landed.data_records(_records(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.schema_drift(_records(spark, folder))


def profile_supporting_files(spark: SparkSession, folder: str) -> DataFrame:
    profile = integrity.profile_supporting_files(_records(spark, folder))
    return integrity.save_json(profile, work_dir(spark, "supporting_file_profile"))


def staffing_extracts_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    daily, rejected = extracts.staffing_extracts_to_daily(_records(spark, folder))
    rejected.write.mode("overwrite").parquet(work_dir(spark, "rejected_staffing_extracts"))
    return daily


def conform_directory_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.conform_directory_extracts(_records(spark, folder))


def inspect_archives(spark: SparkSession, folder: str) -> DataFrame:
    return archives.inspect_archives(archives.archive_members(_landed(spark, folder)))


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    return archives.expand_archives(_landed(spark, folder), local_path(work_dir(spark, "expanded_archives")))


def pick_provider_file(spark: SparkSession, folder: str) -> DataFrame:
    return archives.pick_provider_file(archives.archive_members(_landed(spark, folder)))


# ---------------------------------------------------------------- ingestion

# ``run``: the ``listed_at`` of a listing run, by default the newest. ``root``: where manifest
# snapshots are kept; a stopped job that gets the same root again resumes after its last snapshot.

def detect_changes(spark: SparkSession, folder: str, run=None) -> DataFrame:
    listing = read_table(spark, folder, "source_listing")
    return ingest.detect_changes(ingest.run_rows(listing, run), read_table(spark, folder, "ingest_manifest"))


def _land_run(spark: SparkSession, folder: str, run, root: str | None) -> tuple[DataFrame | None, DataFrame]:
    listing, manifest, contents = (read_table(spark, folder, t) for t in ["source_listing", "ingest_manifest", "source_file_bytes"])
    return ingest_runs.land_run(listing, manifest, root or work_dir(spark, "ingestion"), run, contents)


def land_files(spark: SparkSession, folder: str, run=None, root: str | None = None) -> DataFrame:
    """Copy the files that one listing run must load, store the new manifest and return each file's outcome."""
    landed, manifest = _land_run(spark, folder, run, root)
    return ingest.landing_report(spark.createDataFrame([], ingest.LANDING_SCHEMA) if landed is None else landed, manifest)


def ingest_source_files(spark: SparkSession, folder: str, run=None, root: str | None = None) -> DataFrame:
    """Copy the files that one listing run must load and return the new manifest."""
    return _land_run(spark, folder, run, root)[1].select(*ingest.manifest_columns())


def replay_ingest_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    listing = read_table(spark, folder, "source_listing")
    manifest = read_table(spark, folder, "ingest_manifest")
    return ingest_runs.replay_runs(listing, manifest, root or work_dir(spark, "manifest_replay"))


def current_raw_paths(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.current_raw_paths(read_table(spark, folder, "ingest_manifest"))


def integrity_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The download checks over the landed files, one row per check (reported, not raised)."""
    records = _records(spark, folder)
    files = _landed(spark, folder)
    return integrity.integrity_gate(
        files, extracts.schema_drift(records),
        archives.inspect_archives(archives.archive_members(files)),
    )


def role_mix_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.role_mix_by_state_month(silver_daily(spark, folder), silver_provider(spark, folder))


def state_peer_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.state_peer_rank(gold_monthly(spark, folder))


# ---------------------------------------------------------------- follow-up lists

def low_staffing_alerts(
    spark: SparkSession, folder: str, threshold: float = 3.48, percentile: float | None = None, min_months: int = 2
) -> DataFrame:
    return follow_up.low_staffing_alerts(stored_gold(spark, folder), threshold, percentile, min_months)


def contract_reliance_trend(spark: SparkSession, folder: str, share: float = 0.25) -> DataFrame:
    return follow_up.contract_reliance_trend(gold_monthly(spark, folder), share)


def staffing_outlier_days(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    return follow_up.staffing_outlier_days(silver_daily(spark, folder), factor)


def forecast_staffing(spark: SparkSession, folder: str, horizon: int = 14, as_of=None) -> DataFrame:
    return forecast.forecast_staffing(silver_daily(spark, folder), horizon, as_of)

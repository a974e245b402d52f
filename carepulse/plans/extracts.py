"""Landed extract files to cleaned tables: staffing extracts to daily rows, directory extracts to
one facility list.

Extract headers drift between files (reordered, missing or extra columns, renamed id
columns), so fields are always taken by header name, never by position, using each record's own
file header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import clean_text, file_name_of, number_or_null
from carepulse.operators.silver import daily_rows, first_per_key, role_total_fallbacks
from carepulse.schemas import DAILY_COLUMNS, PROVIDER_ALIASES, PROVIDER_NUMBER_COLUMNS, STAFFING_COLUMNS
from carepulse.sources.landed import field_of, header_normalized, headers, with_headers

STAFFING_KEY = "PROVNUM"
REQUIRED_IN_EXTRACT = ["WorkDate", "MDScensus"]


def staffing_extract_headers(records: DataFrame) -> DataFrame:
    """Headers of landed CSV files that are staffing extracts (header contains PROVNUM exactly)."""
    return headers(records).where(F.array_contains("header", STAFFING_KEY))


def schema_drift(records: DataFrame) -> DataFrame:
    """Each staffing extract's header against the 33 expected columns.

    missing_columns keeps the expected order, extra_columns the header order; a file passes
    when nothing is missing (extra or reordered columns pass).
    """
    expected = F.array(*[F.lit(c) for c in STAFFING_COLUMNS])
    h = staffing_extract_headers(records)
    missing = F.filter(expected, lambda c: ~F.array_contains(F.col("header"), c))
    extra = F.filter(F.col("header"), lambda c: ~F.array_contains(expected, c))
    return h.select(
        "path", missing.alias("missing_columns"), extra.alias("extra_columns"), (F.size(missing) == 0).alias("passed")
    )


def rejected_staffing_extracts(records: DataFrame) -> DataFrame:
    """Staffing extracts lacking a required column, with the missing names."""
    required = F.array(*[F.lit(c) for c in REQUIRED_IN_EXTRACT])
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))
    return staffing_extract_headers(records).select("path", missing.alias("missing_columns")).where(
        F.size("missing_columns") > 0
    )


def staffing_extracts_to_daily(records: DataFrame, role_total_fallback: bool = True) -> tuple[DataFrame, DataFrame]:
    """Daily staffing rows from accepted staffing extracts, and the list of rejected files.

    Records of accepted files become daily rows by the daily build's rules (without batch
    selection); an absent hours column counts as 0, and the role-total rule looks at all
    accepted records together. Returns (daily rows with source_path, rejected files).
    """
    rejected = rejected_staffing_extracts(records)
    accepted = staffing_extract_headers(records).join(rejected.select("path"), "path", "left_anti").select("path")
    rows = with_headers(records).join(accepted, "path", "left_semi")
    wide = rows.select(
        F.col("path").alias("source_path"),
        *[field_of(F.col("header"), F.col("fields"), c).alias(c) for c in STAFFING_COLUMNS],
    )
    fallbacks = role_total_fallbacks(wide) if role_total_fallback else {}
    daily = daily_rows(wide, fallbacks, keep=["source_path"]).select(*DAILY_COLUMNS, "source_path")
    return daily, rejected


def directory_extract_records(records: DataFrame, prefix: str = "provider_info_extract") -> DataFrame:
    """Data records of landed directory extracts (file name starts with ``prefix``), with header."""
    return with_headers(records).where(file_name_of(F.col("path")).startswith(prefix))


def _aliased_field(norm_header, fields, aliases):
    """The field under the first alias present among normalised headers (the last of repeated
    headers wins); NULL when no alias is present."""
    expr = None
    for alias in aliases:
        present = F.array_contains(norm_header, alias)
        idx = F.size(norm_header) - F.array_position(F.reverse(norm_header), F.lit(alias))
        value = F.get(fields, idx.cast("int"))
        expr = F.when(present, value) if expr is None else expr.when(present, value)
    return expr


def missing_id_alias(records: DataFrame, prefix: str = "provider_info_extract") -> DataFrame:
    """Directory extract files none of whose headers is a facility id alias."""
    h = headers(records).where(file_name_of(F.col("path")).startswith(prefix))
    norm = header_normalized(F.col("header"))
    has_id = F.exists(norm, lambda c: c.isin(PROVIDER_ALIASES["provider_id"]))
    return h.where(~has_id).select("path", "header")


def conform_directory_extracts(records: DataFrame, prefix: str = "provider_info_extract") -> DataFrame:
    """One conformed facility row per id from all landed directory extracts.

    Fails when a directory extract has no id header. Per id, the record with the smallest
    (path, record number) wins.
    """
    bad = [r["path"] for r in missing_id_alias(records, prefix).select("path").limit(20).collect()]
    if bad:
        raise ValueError("directory extracts without a facility id header: " + ", ".join(bad))
    recs = directory_extract_records(records, prefix)
    norm = header_normalized(F.col("header"))
    wanted = ["provider_id", "provider_name", "city", "state", "certified_bed_count", "overall_rating"]
    cols = []
    for out in wanted:
        raw = _aliased_field(norm, F.col("fields"), PROVIDER_ALIASES[out])
        if out in PROVIDER_NUMBER_COLUMNS:
            cols.append(number_or_null(raw).alias(out))
        elif out == "provider_id":
            cols.append(clean_text(raw).alias(out))
        else:
            cols.append(F.coalesce(clean_text(raw), F.when(~F.exists(norm, lambda c: c.isin(PROVIDER_ALIASES[out])), F.lit(""))).alias(out))
    typed = recs.select(*cols, F.col("path").alias("source_path"), "record_no")
    kept = typed.where(F.col("provider_id").isNotNull() & (F.col("provider_id") != ""))
    return first_per_key(kept, "provider_id", ["source_path", "record_no"]).select(*wanted, "source_path")

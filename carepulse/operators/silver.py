"""Cleaned ("silver") tables: daily staffing, facility dimension and date dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from carepulse.functions import (
    calendar_columns,
    clean_text,
    file_name_of,
    guarded_ratio,
    normalize_header,
    number_or_null,
    number_or_zero,
    parse_work_date,
    strip_ws,
)
from carepulse.operators.batches import current_batch
from carepulse.session import stored_side
from carepulse.schemas import (
    DAILY_COLUMNS,
    DATE_COLUMNS,
    METRIC_ROLES,
    PROVIDER_ALIASES,
    PROVIDER_COLUMNS,
    PROVIDER_NUMBER_COLUMNS,
    REQUIRED_STAFFING_COLUMNS,
)


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Fail when a table lacks one of the named columns (exact, case-sensitive)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def hours_or_zero(df: DataFrame, name: str) -> Column:
    """An hours column as a number, NULL or unparseable as 0; an absent column is all 0."""
    return number_or_zero(F.col(f"`{name}`")) if name in df.columns else F.lit(0.0)


def role_total_fallbacks(records: DataFrame, roles: Sequence[str] = METRIC_ROLES) -> dict[str, bool]:
    """Per role, whether its total column must be rebuilt from employed plus contracted hours.

    A role is rebuilt when its total column sums to 0 over all records while its employed and
    contracted columns sum above 0 -- the signature of a file whose totals were left empty.
    The decision is table-wide, so it is one partial aggregate returning a single row.
    """
    aggs = []
    for role in roles:
        aggs.append(F.sum(hours_or_zero(records, f"Hrs_{role}")).alias(f"t_{role}"))
        aggs.append(F.sum(hours_or_zero(records, f"Hrs_{role}_emp") + hours_or_zero(records, f"Hrs_{role}_ctr")).alias(f"p_{role}"))
    row = records.agg(*aggs).first()
    return {role: bool((row[f"t_{role}"] or 0.0) == 0.0 and (row[f"p_{role}"] or 0.0) > 0.0) for role in roles}


def daily_rows(
    records: DataFrame, fallbacks: dict[str, bool] | None = None, keep: Sequence[str] = (), seen: Observation | None = None
) -> DataFrame:
    """Typed daily rows from raw staffing records, one per record whose work date parses.

    ``fallbacks`` says per role whether the total column is replaced by employed plus
    contracted hours (see role_total_fallbacks); by default no role is. Columns named in
    ``keep`` are carried through after the daily columns. ``seen`` counts the records and those
    dropped for their date, while the rows are written.
    """
    require_columns(records, REQUIRED_STAFFING_COLUMNS, "staffing input")
    fallbacks = fallbacks or {}
    role_hours = {}
    for role in METRIC_ROLES:
        total = hours_or_zero(records, f"Hrs_{role}")
        if fallbacks.get(role):
            total = hours_or_zero(records, f"Hrs_{role}_emp") + hours_or_zero(records, f"Hrs_{role}_ctr")
        role_hours[role] = (total, hours_or_zero(records, f"Hrs_{role}_ctr"))

    rn, lpn, cna = (role_hours[r][0] for r in METRIC_ROLES)
    rn_c, lpn_c, cna_c = (role_hours[r][1] for r in METRIC_ROLES)
    extra = list(keep)
    typed = records.select(
        strip_ws(F.col("PROVNUM")).alias("provider_id"),
        parse_work_date(F.col("WorkDate")).alias("work_date"),
        number_or_null(F.col("MDScensus")).alias("mds_census"),
        rn.alias("rn_hours"), lpn.alias("lpn_hours"), cna.alias("cna_hours"),
        rn_c.alias("rn_contract_hours"), lpn_c.alias("lpn_contract_hours"), cna_c.alias("cna_contract_hours"),
        *[F.col(f"`{c}`") for c in extra],
    )
    if seen:
        unread = F.count_if(F.col("work_date").isNull())
        typed = typed.observe(seen, F.count(F.lit(1)).alias("current_records"), unread.alias("dropped_records"))
    typed = typed.where(F.col("work_date").isNotNull())

    cal = calendar_columns("work_date")
    total = F.col("rn_hours") + F.col("lpn_hours") + F.col("cna_hours")
    contract = F.col("rn_contract_hours") + F.col("lpn_contract_hours") + F.col("cna_contract_hours")
    return typed.select(
        "provider_id", "work_date",
        cal["year"].alias("year"), cal["month"].alias("month"), cal["year_month"].alias("year_month"),
        "mds_census", "rn_hours", "lpn_hours", "cna_hours",
        "rn_contract_hours", "lpn_contract_hours", "cna_contract_hours",
        total.alias("total_nurse_hours"),
        contract.alias("contract_nurse_hours"),
        guarded_ratio(total, F.col("mds_census")).alias("total_nurse_hours_per_resident_day"),
        guarded_ratio(F.col("rn_hours"), F.col("mds_census")).alias("rn_hours_per_resident_day"),
        guarded_ratio(contract, total).alias("contract_staff_ratio"),
        *[F.col(f"`{c}`") for c in extra],
    )


def landing_profile(raw: DataFrame, roles: Sequence[str] = METRIC_ROLES) -> DataFrame:
    """One row per file name and batch: record count and the role-total sums of that landing.

    A single partial aggregate over the raw records; its output has one row per landing, so
    the current-batch choice and the first half of the role-total rule come from this small
    table instead of further passes over the records.
    """
    aggs = [F.count("*").alias("records")] + [F.sum(hours_or_zero(raw, f"Hrs_{r}")).alias(f"t_{r}") for r in roles]
    cols = ["source_file", "batch_id"] + [f"Hrs_{r}" for r in roles if f"Hrs_{r}" in raw.columns]
    raw = raw.select(*cols)
    return raw.groupBy(file_name_of("source_file").alias("_file_name"), F.col("batch_id").alias("_batch")).agg(*aggs)


def latest_landings(profile: DataFrame) -> DataFrame:
    """Per file name its greatest batch id (_file_name, _batch), from landing_profile rows."""
    return profile.groupBy("_file_name").agg(F.max("_batch").alias("_batch"))


def current_landing_fallbacks(raw: DataFrame, profile: DataFrame, latest: DataFrame) -> dict[str, bool]:
    """The role-total rule over the landings chosen in ``latest``.

    The role totals come from the landing profile; only roles whose totals sum to zero need
    their employed and contracted hours summed, in one more pass over those landings' records.
    """
    chosen = profile.join(latest, ["_file_name", "_batch"], "left_semi")
    row = chosen.agg(*[F.sum(f"t_{r}").alias(f"t_{r}") for r in METRIC_ROLES]).first()
    zero = [r for r in METRIC_ROLES if (row[f"t_{r}"] or 0.0) == 0.0]
    return role_total_fallbacks(current_batch(raw, latest=latest), zero) if zero else {}


def build_silver_daily_staffing(
    raw: DataFrame, role_total_fallback: bool = True, keep: Sequence[str] = (), seen: Observation | None = None
) -> DataFrame:
    """The daily staffing table from raw staffing records.

    Keeps the current landing of each file, types every field without throwing, applies the
    table-wide role-total rule, drops records whose work date does not parse and keeps repeated
    records. One small aggregate pass (one row per landing) decides the current batches and
    which role totals sum to zero; only then, and only for such roles, a second pass sums their
    employed and contracted hours. The fact rows are typed in a single scan with the batch
    choice joined into it. ``keep`` and ``seen`` are those of daily_rows.
    """
    cols = [c for c in raw.columns if c in keep or c not in ("source_file", "batch_id")]
    profile = stored_side(landing_profile(raw))
    latest = stored_side(latest_landings(profile))
    fallbacks = current_landing_fallbacks(raw, profile, latest) if role_total_fallback else {}
    current = current_batch(raw, latest=latest)
    return daily_rows(current.select(*cols), fallbacks, keep, seen).select(*DAILY_COLUMNS, *keep)


def staffing_rejects(raw: DataFrame) -> DataFrame:
    """Current-batch records whose work date cannot be read, kept verbatim for review."""
    current = current_batch(raw)
    return current.where(parse_work_date(F.col("WorkDate")).isNull()).select(
        "source_file", "PROVNUM", "WorkDate", F.lit("unparsed_work_date").alias("reason")
    )


def employed_hours(raw: DataFrame) -> DataFrame:
    """Employed (non-contract) hours per nursing role for each daily staffing record."""
    current = current_batch(raw)
    rows = current.select(
        strip_ws(F.col("PROVNUM")).alias("provider_id"),
        parse_work_date(F.col("WorkDate")).alias("work_date"),
        *[hours_or_zero(current, f"Hrs_{r}_emp").alias(f"{r.lower()}_employed_hours") for r in METRIC_ROLES],
    ).where(F.col("work_date").isNotNull())
    return rows.withColumn(
        "employed_nurse_hours",
        F.col("rn_employed_hours") + F.col("lpn_employed_hours") + F.col("cna_employed_hours"),
    )


def conform_provider_columns(columns: Sequence[str], required: bool = True) -> dict[str, str | None]:
    """Map drifting directory headers onto the facility columns.

    Headers are normalised; each output takes the first alias present, and of two headers
    normalising to the same name the later one wins. Returns output -> source header or None.
    """
    by_norm: dict[str, str] = {}
    for c in columns:
        by_norm[normalize_header(c)] = c
    mapping = {out: next((by_norm[a] for a in aliases if a in by_norm), None) for out, aliases in PROVIDER_ALIASES.items()}
    if required and mapping["provider_id"] is None:
        raise ValueError("facility directory has no provider id header; looked for "
                         + ", ".join(PROVIDER_ALIASES["provider_id"]))
    return mapping


def conformed_provider_fields(df: DataFrame, outputs: Sequence[str] = PROVIDER_COLUMNS) -> list[Column]:
    """Typed, aliased facility columns: text stripped, numbers as double or NULL.

    An absent text column gives '', an absent numeric column NULL.
    """
    mapping = conform_provider_columns(df.columns)
    cols = []
    for out in outputs:
        src = mapping[out]
        if out in PROVIDER_NUMBER_COLUMNS:
            cols.append((number_or_null(F.col(f"`{src}`")) if src else F.lit(None).cast("double")).alias(out))
        else:
            cols.append((clean_text(F.col(f"`{src}`")) if src else F.lit("")).alias(out))
    return cols


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` values per ``key``.

    Directory ids repeat only a few times each, so hash-partitioning by id spreads evenly.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def build_silver_provider(raw: DataFrame, order: Sequence[str] = ("source_file", "record_no")) -> DataFrame:
    """The facility dimension from raw directory records.

    Conforms headers, types fields, drops blank ids and keeps the first record per id in
    (file, record number) order.
    """
    fields = conformed_provider_fields(raw)
    typed = raw.select(*fields, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    kept = typed.where(F.col("provider_id") != "")
    return first_per_key(kept, "provider_id", [f"_o{i}" for i in range(len(order))]).select(*PROVIDER_COLUMNS)


def build_silver_date(daily: DataFrame) -> DataFrame:
    """One row per observed work date with its calendar fields; gaps are not filled."""
    dates = daily.select(F.col("work_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    cal = calendar_columns("date")
    return dates.select("date", *[cal[c].alias(c) for c in DATE_COLUMNS[1:]])

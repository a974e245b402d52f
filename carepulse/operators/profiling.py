"""Source profiling of raw staffing records.

Every profile is a single aggregate pass (or a few independent ones) over the raw table, with
all column statistics of a pass inside one ``agg`` so the number of scans does not grow with
the number of columns. Results are small tables: one row, or one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import number_or_null, number_or_zero, parse_work_date, round_half_away, strip_ws
from carepulse.functions.dates import SERIAL_EPOCH, SERIAL_MAX, SERIAL_MIN, work_date_text
from carepulse.schemas import METRIC_ROLES, ROLE_TOTAL_COLUMNS
from carepulse.session import stored_side

# Texts read as a missing value when profiling (after stripping outer whitespace).
MISSING_WORDS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"]


def source_columns(raw: DataFrame) -> list[str]:
    """The staffing columns of a raw table in table order (landing columns excluded)."""
    return [c for c in raw.columns if c not in ("source_file", "batch_id")]


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def profile_shape(raw: DataFrame) -> DataFrame:
    """Row count, column count and column names of the raw staffing records."""
    cols = source_columns(raw)
    return raw.agg(F.count("*").alias("row_count")).select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in cols]).alias("column_names"),
    )


def is_missing(c: Column, words: Sequence[str] = MISSING_WORDS) -> Column:
    """NULL, or one of the missing-value words once outer whitespace is stripped."""
    return c.isNull() | strip_ws(c).isin(list(words))


def profile_missing(raw: DataFrame, words: Sequence[str] = MISSING_WORDS) -> DataFrame:
    """Missing count and share per column, most missing first, in one pass over the table."""
    cols = source_columns(raw)
    counts = raw.select(*[_q(c) for c in cols]).agg(
        F.count("*").alias("_n"), *[F.count_if(is_missing(_q(c), words)).alias(f"m{i}") for i, c in enumerate(cols)]
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
        for i, c in enumerate(cols)
    ])
    long = counts.select("_n", F.inline(entries))
    pct = round_half_away(F.try_divide(F.col("missing_count") * 100.0, F.col("_n")), 2)
    return long.select(
        "column_name", "missing_count", F.coalesce(pct, F.lit(0.0)).alias("missing_pct"), "ordinal"
    ).orderBy(F.col("missing_count").desc(), "ordinal").drop("ordinal")


def profile_duplicates(raw: DataFrame, key: Sequence[str] = ("PROVNUM", "WorkDate")) -> DataFrame:
    """Surplus records by whole record and by facility and work date; NULLs compare equal.

    Only a hash of each record is shuffled at first. Whole records are compared where hashes repeat, so
    the counts are exact.
    """
    columns = [_q(c) for c in source_columns(raw)]
    hashed = raw.select(*columns, F.xxhash64(*columns).alias("_hash"))
    repeated = stored_side(hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash"))
    records = hashed.join(repeated, "_hash", "left_semi").groupBy(*columns).agg(F.count("*").alias("_n"))
    keys = raw.groupBy(*[_q(c) for c in key]).agg(F.count("*").alias("_n"))
    surplus = F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))
    return records.agg(surplus.alias("duplicate_rows")).crossJoin(keys.agg(surplus.alias("duplicate_keys")))


def profile_dates(raw: DataFrame, column: str = "WorkDate", share: float = 0.8) -> DataFrame:
    """Detect the work-date format of the whole column and report its range and parse counts.

    'yyyyMMdd' when more than ``share`` of all records are eight digits; else 'serial' when some
    value is a number and every number lies in the serial range; else 'general' (the daily
    build's per-row rule). The statistics of all three readings come from one aggregate pass,
    and the detected format then picks its own.
    """
    raw = raw.select(_q(column))
    v = work_date_text(_q(column))
    eight = v.rlike(r"^[0-9]{8}$")
    as_eight = F.when(eight, F.try_to_date(v, "yyyyMMdd"))
    num = number_or_null(v)
    in_range = num.between(SERIAL_MIN, SERIAL_MAX)
    as_serial = F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(num).cast("int")))
    as_general = parse_work_date(_q(column))

    def stats(prefix: str, d: Column) -> list[Column]:
        return [F.min(d).alias(f"{prefix}_min"), F.max(d).alias(f"{prefix}_max"), F.count(d).alias(f"{prefix}_n")]

    agg = raw.agg(
        F.count("*").alias("_total"),
        F.count_if(eight).alias("_eight"),
        F.count(num).alias("_numbers"),
        F.count_if(num.isNotNull() & ~in_range).alias("_out_of_range"),
        *stats("e", as_eight),
        *[F.min(F.when(num.isNotNull(), as_serial)).alias("s_min"),
          F.max(F.when(num.isNotNull(), as_serial)).alias("s_max"),
          F.count(F.when(num.isNotNull(), F.lit(1))).alias("s_n")],
        *stats("g", as_general),
    )
    fmt = (
        F.when(F.col("_eight") > F.col("_total") * share, F.lit("yyyyMMdd"))
        .when((F.col("_numbers") > 0) & (F.col("_out_of_range") == 0), F.lit("serial"))
        .otherwise(F.lit("general"))
    )
    prefix = F.when(fmt == "yyyyMMdd", "e").when(fmt == "serial", "s").otherwise("g")

    def pick(stat: str) -> Column:
        return F.when(prefix == "e", F.col(f"e_{stat}")).when(prefix == "s", F.col(f"s_{stat}")).otherwise(F.col(f"g_{stat}"))

    return agg.select(
        fmt.alias("detected_format"),
        pick("min").alias("first_date"),
        pick("max").alias("last_date"),
        pick("n").alias("parsed_count"),
        (F.col("_total") - pick("n")).alias("failed_count"),
    )


def profile_cardinality(raw: DataFrame) -> DataFrame:
    """Distinct facilities and states as stored, and the sorted state list."""
    return raw.agg(
        F.count_distinct("PROVNUM").alias("provider_count"),
        F.count_distinct("STATE").alias("state_count"),
        F.sort_array(F.collect_set("STATE")).alias("states"),
    )


def profile_numeric(raw: DataFrame, columns: Sequence[str] = ("MDScensus", *ROLE_TOTAL_COLUMNS)) -> DataFrame:
    """Range, mean and zero, negative and missing counts of census and role totals, one pass."""
    present = [c for c in columns if c in raw.columns]
    raw = raw.select(*[_q(c) for c in present])
    stats = []
    for c in present:
        x = number_or_null(_q(c))
        stats.append(F.struct(
            F.lit(c).alias("column_name"),
            F.min(x).alias("min_value"),
            F.max(x).alias("max_value"),
            F.avg(x).alias("mean_value"),
            F.count_if(x == 0).alias("zero_count"),
            F.count_if(x < 0).alias("negative_count"),
            F.count_if(x.isNull()).alias("missing_count"),
        ))
    return raw.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))


def metric_readiness(raw: DataFrame) -> DataFrame:
    """Records usable for per-resident metrics: census and nurse-hour counts in one pass."""
    raw = raw.select("MDScensus", *[f"Hrs_{r}" for r in METRIC_ROLES])
    census = number_or_null(F.col("MDScensus"))
    hours = sum((number_or_zero(_q(f"Hrs_{r}")) for r in METRIC_ROLES[1:]), number_or_zero(_q(f"Hrs_{METRIC_ROLES[0]}")))
    return raw.agg(
        F.count_if(census > 0).alias("census_positive"),
        F.count_if(census.isNull() | (census <= 0)).alias("census_missing_or_nonpositive"),
        F.count_if(hours > 0).alias("hours_positive"),
        F.count_if(hours == 0).alias("hours_zero"),
    )

"""Analyses over the curated tables: comparisons, trends, coverage and data-gap checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import guarded_ratio
from carepulse.operators.gold import day_bit
from carepulse.session import stored_side


def _has_id(col: str = "provider_id") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def _gold_means() -> list[Column]:
    return [
        F.avg("avg_total_nurse_hours_per_resident_day").alias("avg_total_hprd"),
        F.avg("avg_rn_hours_per_resident_day").alias("avg_rn_hprd"),
        F.avg("avg_contract_staff_ratio").alias("avg_contract_ratio"),
        F.avg("bed_utilization_rate").alias("avg_bed_utilization"),
    ]


def state_month_staffing(gold: DataFrame) -> DataFrame:
    """Per state and month: facilities, total hours and mean staffing, contract and utilization."""
    return (
        gold.where(F.col("state").isNotNull())
        .groupBy("state", "year_month")
        .agg(
            F.count_distinct("provider_id").alias("providers"),
            F.sum("total_nurse_hours").alias("total_nurse_hours"),
            F.avg("avg_total_nurse_hours_per_resident_day").alias("avg_total_hprd"),
            F.avg("avg_contract_staff_ratio").alias("avg_contract_ratio"),
            F.avg("bed_utilization_rate").alias("avg_bed_utilization"),
        )
    )


def staffing_by_rating(gold: DataFrame) -> DataFrame:
    """Mean staffing by overall star rating and by staffing star rating, in one pass.

    A grouping-sets aggregate scans the table once and emits both groupings; rows whose rating
    is NULL are left out of that grouping.
    """
    grouped = gold.groupingSets(
        [["overall_rating"], ["staffing_rating"]], "overall_rating", "staffing_rating"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count("*").alias("facility_months"),
        F.count_distinct("provider_id").alias("providers"),
        *_gold_means(),
    )
    # grouping_id is 1 when only overall_rating is grouped (staffing_rating aggregated away).
    is_overall = F.col("_gid") == 1
    out = grouped.select(
        F.when(is_overall, F.lit("overall")).otherwise(F.lit("staffing")).alias("rating_kind"),
        F.when(is_overall, F.col("overall_rating")).otherwise(F.col("staffing_rating")).alias("rating"),
        "facility_months", "providers", "avg_total_hprd", "avg_rn_hprd", "avg_contract_ratio", "avg_bed_utilization",
    )
    return out.where(F.col("rating").isNotNull())


def staffing_by_state_type(gold: DataFrame, by: str = "provider_type") -> DataFrame:
    """Mean staffing by state and facility type (or ownership type); a NULL type is a group."""
    if by not in ("provider_type", "ownership_type"):
        raise ValueError("by must be 'provider_type' or 'ownership_type'")
    return (
        gold.where(F.col("state").isNotNull())
        .groupBy("state", F.col(by).alias("type_value"))
        .agg(F.count_distinct("provider_id").alias("providers"), *_gold_means())
    )


# Bed utilization bands: (label, lower bound inclusive, upper bound exclusive).
UTILIZATION_BANDS = [
    ("lt_0.5", None, 0.5),
    ("0.5_0.7", 0.5, 0.7),
    ("0.7_0.8", 0.7, 0.8),
    ("0.8_0.9", 0.8, 0.9),
    ("0.9_1.0", 0.9, 1.0),
    ("ge_1.0", 1.0, None),
]


def utilization_band(u: Column) -> Column:
    expr = None
    for label, lo, hi in UTILIZATION_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (u >= lo)
        if hi is not None:
            cond = cond & (u < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def safe_corr(x: str, y: str) -> Column:
    """Pearson correlation that is NULL (instead of failing or NaN) for constant or tiny input."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def staffing_vs_occupancy(gold: DataFrame) -> DataFrame:
    """Staffing means by bed utilization band, with the overall utilization-staffing correlation."""
    rated = gold.where(F.col("bed_utilization_rate").isNotNull())
    bands = rated.groupBy(utilization_band(F.col("bed_utilization_rate")).alias("band")).agg(
        F.count("*").alias("facility_months"),
        F.avg("avg_total_nurse_hours_per_resident_day").alias("avg_total_hprd"),
        F.avg("avg_rn_hours_per_resident_day").alias("avg_rn_hprd"),
        F.avg("avg_contract_staff_ratio").alias("avg_contract_ratio"),
    )
    corr = rated.agg(
        safe_corr("bed_utilization_rate", "avg_total_nurse_hours_per_resident_day").alias("corr_util_hprd")
    )
    # A global aggregate is exactly one row, so broadcasting it is bounded by construction.
    return bands.crossJoin(F.broadcast(corr))


def top_total_hours(gold: DataFrame, n: int = 25) -> DataFrame:
    """The n facilities with the most nurse hours over all their months."""
    return (
        gold.where(_has_id())
        .groupBy("provider_id")
        .agg(
            F.any_value("provider_name").alias("provider_name"),
            F.any_value("state").alias("state"),
            F.sum("total_nurse_hours").alias("total_nurse_hours"),
            F.count("*").alias("months"),
        )
        .orderBy(F.col("total_nurse_hours").desc(), F.col("provider_id").asc())
        .limit(n)
    )


def join_coverage(daily: DataFrame, provider: DataFrame) -> DataFrame:
    """Counts of facilities in both staffing and directory, in staffing only, in directory only."""
    staffed = daily.where(_has_id()).select("provider_id").distinct().withColumn("_s", F.lit(True))
    listed = provider.select("provider_id").distinct().withColumn("_d", F.lit(True))
    both = staffed.join(listed, "provider_id", "full_outer")
    return both.agg(
        F.count_if(F.col("_s").isNotNull() & F.col("_d").isNotNull()).alias("in_both"),
        F.count_if(F.col("_s").isNotNull() & F.col("_d").isNull()).alias("staffing_only"),
        F.count_if(F.col("_s").isNull() & F.col("_d").isNotNull()).alias("directory_only"),
    )


def orphan_providers(daily: DataFrame, provider: DataFrame) -> DataFrame:
    """Facilities reporting staffing but absent from the directory, with span and hours.

    Aggregates the daily rows per facility first (combined map-side), so the anti-join sees
    one row per facility.
    """
    per_facility = daily.where(_has_id()).groupBy("provider_id").agg(
        F.count("*").alias("daily_rows"),
        F.min("work_date").alias("first_work_date"),
        F.max("work_date").alias("last_work_date"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
    )
    return per_facility.join(stored_side(provider.select("provider_id")), "provider_id", "left_anti")


def duplicate_provider_days(daily: DataFrame) -> DataFrame:
    """Facility-days with more than one daily row, with distinct-row counts and hours."""
    row = F.struct(*[F.col(c) for c in daily.columns])
    return (
        daily.groupBy("provider_id", "work_date")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(row).alias("distinct_records"),
            F.sum("total_nurse_hours").alias("total_nurse_hours"),
        )
        .where(F.col("records") > 1)
    )


def weekday_staffing(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily staffing per resident day by weekday, taking the weekday from the date dimension."""
    dim = stored_side(dates.select(F.col("date").alias("work_date"), "day_of_week"))
    return (
        daily.join(dim, "work_date", "left")
        .groupBy("day_of_week")
        .agg(
            F.count("*").alias("daily_rows"),
            F.avg("total_nurse_hours_per_resident_day").alias("avg_total_hprd"),
            F.avg("rn_hours_per_resident_day").alias("avg_rn_hprd"),
            F.avg("contract_staff_ratio").alias("avg_contract_ratio"),
        )
    )


def facility_quarter_report(daily: DataFrame, provider: DataFrame) -> DataFrame:
    """Each facility's quarter: staffing per resident day, weekdays against weekends, and days without a registered nurse.

    Means are unweighted over daily rows. A day counts as without a nurse when the facility had residents and
    none of its rows for that day has registered nurse hours. Rows are first reduced to facility-days.
    """
    hprd, rn = "total_nurse_hours_per_resident_day", "rn_hours_per_resident_day"
    days = daily.where(_has_id()).groupBy("provider_id", "work_date").agg(
        *[f(c).alias(f"_{name}_{c}") for c in (hprd, rn) for name, f in (("sum", F.sum), ("count", F.count))],
        (F.coalesce(F.bool_or(F.col("mds_census") > 0), F.lit(False)) & ~F.coalesce(F.bool_or(F.col("rn_hours") > 0), F.lit(False))).alias("_without_rn"),
    )
    weekend = F.weekday("work_date") >= 5

    def mean(c: str, where: Column) -> Column:
        total, n = (F.sum(F.when(where, F.col(f"_{name}_{c}"))) for name in ("sum", "count"))
        return F.when(n > 0, total / n)

    quarters = days.groupBy("provider_id", F.year("work_date").alias("year"), F.quarter("work_date").alias("quarter")).agg(
        F.count("*").alias("days_reported"),
        mean(hprd, F.lit(True)).alias("avg_hprd"), mean(rn, F.lit(True)).alias("avg_rn_hprd"),
        mean(hprd, ~weekend).alias("weekday_hprd"), mean(hprd, weekend).alias("weekend_hprd"),
        F.count_if("_without_rn").alias("days_without_rn"),
    )
    names = stored_side(provider.select("provider_id", "provider_name", "state"))
    return quarters.join(names, "provider_id", "left").select(
        "provider_id", "year", "quarter", "provider_name", "state",
        "days_reported", "avg_hprd", "avg_rn_hprd", "weekday_hprd", "weekend_hprd", "days_without_rn",
    )


def provider_month_change(gold: DataFrame) -> DataFrame:
    """Change of staffing per resident day and of total hours against the facility's previous month."""
    w = Window.partitionBy("provider_id").orderBy("year_month")
    hprd = "avg_total_nurse_hours_per_resident_day"
    return gold.where(_has_id()).select(
        "provider_id",
        "year_month",
        F.lag("year_month").over(w).alias("prev_year_month"),
        (F.col(hprd) - F.lag(hprd).over(w)).alias("hprd_change"),
        (F.col("total_nurse_hours") - F.lag("total_nurse_hours").over(w)).alias("hours_change"),
    )


def reporting_completeness(daily: DataFrame) -> DataFrame:
    """Per facility and month: calendar days, days reported, days missing, first missing day.

    Reported days are kept as a 31-bit mask per facility-month (one partial aggregate); the
    first missing day is the lowest day of the month whose bit is not set.
    """
    per_month = daily.where(_has_id()).groupBy("provider_id", "year_month").agg(
        F.bit_or(day_bit("work_date")).alias("_mask"),
        F.min("work_date").alias("_any_day"),
    )
    first_day = F.trunc("_any_day", "month")
    days_in_month = F.dayofmonth(F.last_day("_any_day"))
    missing_day = F.expr("array_min(filter(sequence(1, dayofmonth(last_day(_any_day))), d -> (shiftright(_mask, d) & 1) = 0))")
    reported = F.bit_count("_mask").cast("long")
    return per_month.select(
        "provider_id",
        "year_month",
        days_in_month.cast("int").alias("days_in_month"),
        reported.alias("days_reported"),
        (days_in_month.cast("long") - reported).alias("missing_days"),
        F.date_add(first_day, missing_day - 1).alias("first_missing_date"),
    )


def daily_bed_utilization(daily: DataFrame, provider: DataFrame) -> DataFrame:
    """Bed utilization of each daily row: that day's census over the facility's certified beds."""
    beds = stored_side(provider.select("provider_id", "certified_bed_count"))
    return daily.join(beds, "provider_id", "left").select(
        "provider_id",
        "work_date",
        "mds_census",
        "certified_bed_count",
        guarded_ratio(F.col("mds_census"), F.col("certified_bed_count")).alias("daily_bed_utilization"),
    )


def calendar_extended(dates: DataFrame) -> DataFrame:
    """The date dimension plus a yyyyMMdd integer id, the English month name and the ISO week."""
    return dates.select(
        "*",
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_id"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("iso_week"),
    )


def approx_providers_by_state_month(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct facilities per state and month (HyperLogLog++, relative error ``rsd``)."""
    return (
        gold.where(F.col("state").isNotNull())
        .groupBy("state", "year_month")
        .agg(F.approx_count_distinct("provider_id", rsd).cast("double").alias("approx_providers"))
    )


def approx_hprd_quantiles_by_state(daily: DataFrame, provider: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of daily staffing per resident day per state.

    percentile_approx keeps a mergeable quantile sketch per state, built map-side, so a state
    with most of the rows is never gathered into one task; rank error is at most n/accuracy.
    """
    states = stored_side(provider.select("provider_id", "state"))
    hprd = "total_nurse_hours_per_resident_day"
    rows = daily.join(states, "provider_id", "inner").where(F.col("state").isNotNull() & F.col(hprd).isNotNull())
    q = F.percentile_approx(hprd, [0.5, 0.9], accuracy)
    return rows.groupBy("state").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "state", "n", F.col("_q")[0].alias("p50_hprd"), F.col("_q")[1].alias("p90_hprd")
    )


def role_mix_by_state_month(daily: DataFrame, provider: DataFrame) -> DataFrame:
    """Staffing composition per state and month: each role's share of nurse hours, and the
    contracted share, as ratios of summed hours (NULL when the month has no nurse hours).

    Daily rows take their state from the facility directory (a checked broadcast); rows of
    facilities missing from the directory are left out. All sums are partial aggregates.
    """
    states = stored_side(provider.select("provider_id", "state"))
    rows = daily.join(states, "provider_id", "inner").where(F.col("state").isNotNull())
    agg = rows.groupBy("state", "year_month").agg(
        F.count("*").alias("daily_rows"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.sum("rn_hours").alias("_rn"),
        F.sum("lpn_hours").alias("_lpn"),
        F.sum("cna_hours").alias("_cna"),
        F.sum("contract_nurse_hours").alias("_ctr"),
    )
    total = F.col("total_nurse_hours")
    return agg.select(
        "state", "year_month", "daily_rows", "total_nurse_hours",
        guarded_ratio(F.col("_rn"), total).alias("rn_share"),
        guarded_ratio(F.col("_lpn"), total).alias("lpn_share"),
        guarded_ratio(F.col("_cna"), total).alias("cna_share"),
        guarded_ratio(F.col("_ctr"), total).alias("contract_share"),
    )


def state_peer_rank(gold: DataFrame) -> DataFrame:
    """Each facility-month's standing among facilities of its state in the same month.

    percentile is the percent rank (0 lowest, 1 highest) of the month's staffing per resident
    day among the state's facility-months with a value; ties share a rank. A window per state
    and month holds at most the state's facilities, never a whole table.
    """
    hprd = "avg_total_nurse_hours_per_resident_day"
    rated = gold.where(F.col("state").isNotNull() & F.col(hprd).isNotNull() & _has_id())
    w = Window.partitionBy("state", "year_month").orderBy(F.col(hprd))
    return rated.select(
        "provider_id", "year_month", "state", hprd,
        F.percent_rank().over(w).alias("percentile"),
        F.count("*").over(Window.partitionBy("state", "year_month")).alias("peers"),
    )

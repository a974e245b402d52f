"""The provider-month ("gold") table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import guarded_ratio
from carepulse.schemas import GOLD_COLUMNS
from carepulse.session import stored_side


def distinct_days_in_month(date_col: str = "work_date"):
    """Exact count of distinct dates within one calendar month, as a single partial aggregate.

    Each date sets bit ``day_of_month`` of a 64-bit mask; OR-ing the masks and counting bits
    gives the distinct count. Unlike count(DISTINCT) this needs no second shuffle and is
    combined map-side, so one facility with many records per day stays cheap.
    """
    return F.bit_count(F.bit_or(day_bit(date_col))).cast("long")


def day_bit(date_col: str = "work_date"):
    """A long with only bit ``day_of_month`` set."""
    return F.expr(f"shiftleft(1L, dayofmonth(`{date_col}`))")


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Per provider and month: distinct days, mean census, hour sums, means of daily ratios.

    NULL and '' provider ids form their own groups. Means are unweighted means of the daily
    ratios and skip NULLs; repeated days count each time in every measure but days_reported.
    """
    return daily.groupBy("provider_id", "year_month").agg(
        distinct_days_in_month("work_date").alias("days_reported"),
        F.avg("mds_census").alias("avg_daily_census"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.sum("contract_nurse_hours").alias("total_contract_nurse_hours"),
        F.avg("total_nurse_hours_per_resident_day").alias("avg_total_nurse_hours_per_resident_day"),
        F.avg("rn_hours_per_resident_day").alias("avg_rn_hours_per_resident_day"),
        F.avg("contract_staff_ratio").alias("avg_contract_staff_ratio"),
    )


def build_gold_monthly(daily: DataFrame, provider: DataFrame) -> DataFrame:
    """Provider-month metrics with facility attributes and bed utilization.

    Aggregates before joining, so the join sees one row per provider-month; the facility
    dimension is broadcast when its size check passes and shuffled otherwise. Unknown
    providers keep NULL attributes; utilization is mean census over certified beds when
    the bed count is above zero.
    """
    monthly = monthly_rollup(daily)
    joined = monthly.join(stored_side(provider), "provider_id", "left")
    return joined.withColumn(
        "bed_utilization_rate", guarded_ratio(F.col("avg_daily_census"), F.col("certified_bed_count"))
    ).select(*GOLD_COLUMNS)

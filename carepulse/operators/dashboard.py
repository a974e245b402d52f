"""Dashboard views: a state and name filter over the provider-month table and the views on it.

The filter's default state choice (the ten alphabetically first states) is itself a small
query, joined lazily by broadcast, so a dashboard view is one Spark plan with no driver step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import strip_ws
from carepulse.operators.reports import rank_keys

DEFAULT_STATE_COUNT = 10


def state_options(gold: DataFrame) -> DataFrame:
    """Distinct non-blank states in code-point order, numbered from 1; the first ten are defaults.

    The distinct step leaves one row per state value, so numbering them in a single task is
    bounded by the number of states, not by the size of the table.
    """
    states = gold.select("state").where(F.col("state").isNotNull() & (strip_ws(F.col("state")) != "")).distinct()
    numbered = states.withColumn("position", F.row_number().over(Window.orderBy("state")).cast("int"))
    return numbered.withColumn("is_default", F.col("position") <= DEFAULT_STATE_COUNT)


def default_states(gold: DataFrame, n: int = DEFAULT_STATE_COUNT) -> DataFrame:
    """The n alphabetically first distinct non-blank states (at most n rows)."""
    states = gold.select("state").where(F.col("state").isNotNull() & (strip_ws(F.col("state")) != "")).distinct()
    return states.orderBy("state").limit(n)


def name_matches(name: Column, text: str, mode: str = "regex") -> Column:
    """Case-insensitive match of a search text anywhere in a name; NULL names read as ''.

    ``mode`` is 'regex' (Java regular expression) or 'literal' (plain substring). Both fold
    case with Unicode rules; whitespace in the text is significant.
    """
    if mode not in ("regex", "literal"):
        raise ValueError("mode must be 'regex' or 'literal'")
    pattern = text if mode == "regex" else "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.coalesce(name, F.lit("")).rlike("(?iu)" + pattern)


def filter_gold(
    gold: DataFrame,
    states: Sequence[str] | None = None,
    search: str = "",
    mode: str = "regex",
) -> DataFrame:
    """Apply the dashboard filter.

    ``states``: None picks the default ten; an empty list keeps every row, NULL states
    included; otherwise rows whose state is in the list. ``search``: empty keeps every row;
    otherwise rows whose provider_name matches (see name_matches).
    """
    if states is None:
        # At most ten rows: broadcasting them is bounded by construction.
        kept = gold.join(F.broadcast(default_states(gold)), "state", "left_semi").select(*gold.columns)
    elif len(states) == 0:
        kept = gold
    else:
        kept = gold.where(F.col("state").isin(list(states)))
    if search:
        kept = kept.where(name_matches(F.col("provider_name"), search, mode))
    return kept


def search_provider_name(gold: DataFrame, text: str = "", mode: str = "regex") -> DataFrame:
    """Facility-months whose facility name matches a search text."""
    kept = gold if text == "" else gold.where(name_matches(F.col("provider_name"), text, mode))
    return kept.select("provider_id", "year_month", "provider_name", "state")


def kpis(filtered: DataFrame) -> DataFrame:
    """One row of headline figures; means are NULL when no row is kept."""
    return filtered.agg(
        F.count_distinct("provider_id").alias("providers"),
        F.avg("avg_total_nurse_hours_per_resident_day").alias("avg_total_hprd"),
        F.avg("avg_rn_hours_per_resident_day").alias("avg_rn_hprd"),
        F.avg("bed_utilization_rate").alias("avg_bed_utilization"),
    )


def _four_means() -> list[Column]:
    return [
        F.avg("avg_total_nurse_hours_per_resident_day").alias("avg_total_hprd"),
        F.avg("avg_rn_hours_per_resident_day").alias("avg_rn_hprd"),
        F.avg("avg_contract_staff_ratio").alias("avg_contract_ratio"),
        F.avg("bed_utilization_rate").alias("avg_bed_utilization"),
    ]


def monthly_trend(filtered: DataFrame) -> DataFrame:
    """Per month, ascending: means of staffing, RN staffing, contract share and utilization."""
    return filtered.groupBy("year_month").agg(*_four_means()).orderBy(F.col("year_month").asc_nulls_first())


def state_summary(filtered: DataFrame) -> DataFrame:
    """Per state: distinct facilities and the four means, highest staffing first."""
    return (
        filtered.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count_distinct("provider_id").alias("providers"), *_four_means())
        .orderBy(F.col("avg_total_hprd").desc_nulls_last(), "state")
    )


def lowest_staffing(filtered: DataFrame, n: int = 25) -> DataFrame:
    """The n facility-months with the lowest staffing per resident day, zeros included.

    The sort compares values rounded to 6 places so that near-equal means tie and fall to the
    key order; the output is unrounded.
    """
    measure = "avg_total_nurse_hours_per_resident_day"
    return (
        filtered.where(F.col(measure).isNotNull())
        .orderBy(F.round(measure, 6).asc(), *rank_keys())
        .limit(n)
        .select(
            "provider_id", "provider_name", "state", "year_month", "avg_daily_census", measure,
            "avg_rn_hours_per_resident_day", "bed_utilization_rate",
        )
    )


def contract_reliance(filtered: DataFrame, n: int = 25) -> DataFrame:
    """The n facility-months with the highest unrounded contract staff ratio."""
    measure = "avg_contract_staff_ratio"
    return (
        filtered.where(F.col(measure).isNotNull())
        .orderBy(F.round(measure, 6).desc(), *rank_keys())
        .limit(n)
        .select(
            "provider_id", "provider_name", "state", "year_month", measure,
            "total_contract_nurse_hours", "total_nurse_hours",
        )
    )


def preview(filtered: DataFrame, n: int = 100) -> DataFrame:
    """The first n filtered rows by provider and month, every column."""
    return filtered.orderBy(*rank_keys()).limit(n)

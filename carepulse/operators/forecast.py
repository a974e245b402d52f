"""Forecasts of daily nurse hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import stored_side

# A facility without a day in this many days before the forecast is taken as closed.
ACTIVE_DAYS = 28


def forecast_staffing(daily: DataFrame, horizon: int = 14, as_of: dt.date | None = None, weeks: int = 12) -> DataFrame:
    """Nurse hours of each facility on each of the ``horizon`` days after ``as_of``, beside the actual hours.

    The forecast is the median of the facility's last ``weeks`` weeks on the same weekday, else on all days:
    shifts follow the week, and a median ignores single odd days. By default ``as_of`` is ``horizon``
    days before the last work date, so that the forecast can be compared with what happened. Days with
    infinite hours teach nothing; a facility with no other days gets 0.
    """
    rows = daily.where("provider_id <> ''").groupBy("provider_id", "work_date")
    days = stored_side(rows.agg(F.sum("total_nurse_hours").alias("hours")))
    if as_of is None:
        last = days.agg(F.max("work_date")).first()[0]
        as_of = last and last - dt.timedelta(days=horizon)
    today = F.lit(as_of).cast("date")
    age = F.date_diff(today, "work_date")
    hours = F.when(F.abs("hours") < float("inf"), F.col("hours"))
    same_day = [F.percentile(F.when(F.weekday("work_date") == day, hours), F.lit(0.5)) for day in range(7)]
    usual = (
        days.where((age >= 0) & (age < max(7 * weeks, ACTIVE_DAYS)))
        .groupBy("provider_id")
        .agg(F.array(*same_day).alias("by_weekday"), F.percentile(hours, F.lit(0.5)).alias("any_day"), F.min(age).alias("age"))
        .where(F.col("age") < ACTIVE_DAYS)
    )
    dates = F.explode(F.sequence(F.date_add(today, 1), F.date_add(today, horizon)))
    ahead = usual.withColumn("work_date", dates)
    expected = F.coalesce(F.get("by_weekday", F.weekday("work_date")), "any_day", F.lit(0.0))
    actual = days.where(age < 0).withColumnRenamed("hours", "actual_hours")
    return ahead.join(actual, ["provider_id", "work_date"], "left").select(
        "provider_id", "work_date", F.greatest(expected, F.lit(0.0)).alias("forecast_hours"), "actual_hours"
    )

"""Refreshing stored tables after a staffing batch lands.

The daily and gold tables are plain Parquet, partitioned by month. A refresh compares the new rows with
the stored ones and replaces the months in which they differ; all others keep their files. Readers see
exactly the current rows, and a filter on ``year_month`` reads its months only. A second run with the
same batch finds no difference and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions import file_name_of, parse_work_date, strip_ws
from carepulse.operators.batches import current_batch
from carepulse.operators.gold import build_gold_monthly
from carepulse.operators.silver import (
    build_silver_daily_staffing,
    build_silver_date,
    current_landing_fallbacks,
    daily_rows,
    landing_profile,
    latest_landings,
)
from carepulse.plans.pipeline import GOLD_TABLE
from carepulse.schemas import DAILY_COLUMNS, TABLE_DDL
from carepulse.session import path_exists, stored_side

KEY = ["provider_id", "year_month"]
MONTH = "year_month"
# Measures whose change makes a published facility-month a restated one.
PUBLISHED = {"days_reported": "days_reported", "total_nurse_hours": "total_nurse_hours", "avg_total_nurse_hours_per_resident_day": "hprd"}


def write_months(df: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Replace the months of ``df`` in the table at ``path``; all others stay.

    Of the ``months`` named, those without a row in ``df`` become empty. ``df`` must not read the table.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    left = {m for (m,) in df.select(MONTH).distinct().collect()} if months else set()
    for month in set(months or []) - left:
        df.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")


def read_months(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table with the columns of ``like``; empty before the first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The stored gold table."""
    return read_months(spark, path, spark.createDataFrame([], TABLE_DDL[GOLD_TABLE]))


def _same_values(a: DataFrame, b: DataFrame, cols: list[str], tolerance: float = 0.0) -> Column:
    """Null-safe equality of the named columns; doubles may differ by a relative ``tolerance``,
    since sums of doubles can differ in their last bits with the order of addition."""
    cond = F.lit(True)
    for c in cols:
        same = a[c].eqNullSafe(b[c])
        if tolerance and a.schema[c].dataType.typeName() == "double":
            near = F.abs(a[c] - b[c]) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(a[c]), F.abs(b[c]))
            same = same | F.coalesce(near, F.lit(False))
        cond = cond & same
    return cond


def affected_keys(raw_upto: DataFrame, touched_files: DataFrame) -> DataFrame:
    """Facility-months whose rows can change when a batch touching ``touched_files`` (_f) is added.

    Every file landed in the new batch replaces its older landings, so the keys are those of
    all records (any batch up to the new one) of those files.
    """
    touched = raw_upto.join(touched_files, file_name_of("source_file") == F.col("_f"), "left_semi")
    d = parse_work_date(F.col("WorkDate"))
    return touched.select(
        strip_ws(F.col("PROVNUM")).alias("provider_id"), F.date_format(d, "yyyy-MM").alias("year_month")
    ).where(F.col("year_month").isNotNull()).distinct()


def gold_of(keys: DataFrame, daily: DataFrame, provider: DataFrame) -> DataFrame:
    """The gold rows of the facility-months ``keys``.

    They are picked after the rollup: the keys can be too many to broadcast, and then the daily rows
    would be shuffled to meet them.
    """
    gold = build_gold_monthly(daily, provider)
    return gold.join(keys, [gold[c].eqNullSafe(keys[c]) for c in KEY], "left_semi")


def upsert_gold(spark: SparkSession, path: str, fresh: DataFrame, keys: DataFrame | None) -> list[str]:
    """Make the stored gold table equal ``fresh`` within ``keys`` (facility-months; None = all).

    Facility-months of ``keys`` that ``fresh`` lacks are removed. Returns the months that had a changed
    row; only they are written.
    """
    fresh = stored_side(fresh)
    old = read_months(spark, path, fresh)
    scoped = old if keys is None else old.join(keys, [old[c].eqNullSafe(keys[c]) for c in KEY], "left_semi")
    changed = fresh.join(scoped, _same_values(fresh, scoped, KEY) & _same_values(fresh, scoped, fresh.columns, 1e-12), "left_anti")
    gone = scoped.join(fresh, _same_values(scoped, fresh, KEY), "left_anti")
    months = sorted(m for (m,) in changed.select(MONTH).union(gone.select(MONTH)).distinct().collect())
    if months:
        kept = old.limit(0) if keys is None else old.join(keys, [old[c].eqNullSafe(keys[c]) for c in KEY], "left_anti")
        write_months(stored_side(kept.union(fresh).where(F.col(MONTH).isin(months))), path, months)
    return months


def merge_batch(raw: DataFrame, provider: DataFrame, path: str, new_batch: str) -> DataFrame:
    """Merge the staffing batch ``new_batch`` into the stored gold table and return the whole table.

    The result equals the gold table built from all records with batch_id up to ``new_batch``.
    One landing profile (one row per file and batch) gives the current landings and the
    role-total rule both before and after the batch. When adding the batch flips that rule,
    every facility-month is recomputed; otherwise only those of the files the batch touches.
    """
    spark = raw.sparkSession
    upto_raw = raw.where(F.col("batch_id") <= new_batch)
    profile = stored_side(landing_profile(upto_raw))
    before = profile.where(F.col("_batch") < new_batch)
    latest = stored_side(latest_landings(profile))
    flags_after = current_landing_fallbacks(upto_raw, profile, latest)
    flags_before = current_landing_fallbacks(upto_raw, before, stored_side(latest_landings(before)))

    cols = [c for c in raw.columns if c not in ("source_file", "batch_id")]
    daily = daily_rows(current_batch(upto_raw, latest=latest).select(*cols), flags_after).select(*DAILY_COLUMNS)

    if not path_exists(spark, path) or flags_after != flags_before:
        keys = None
        fresh = build_gold_monthly(daily, provider)
    else:
        touched = profile.where(F.col("_batch") == new_batch).select(F.col("_file_name").alias("_f")).distinct()
        keys = stored_side(affected_keys(upto_raw, touched))
        fresh = gold_of(keys, daily, provider)
    upsert_gold(spark, path, fresh, keys)
    return read_gold(spark, path)


def changed_months(fresh: DataFrame, old: DataFrame) -> list[str]:
    """Months whose rows differ between two tables, repeated rows counted; one digest per month is compared."""
    def digest(df: DataFrame, name: str) -> DataFrame:
        # Each hash is added up in two halves, which fit a long for two billion rows of a month.
        hashes = F.xxhash64(*df.columns).alias("a"), F.xxhash64(F.lit(1), *df.columns).alias("b")
        halves = [F.sum(half) for h in "ab" for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(0xFFFFFFFF))]
        return df.select(MONTH, *hashes).groupBy(MONTH).agg(F.struct(F.count("*"), *halves).alias(name))

    both = digest(fresh, "new").join(digest(old, "old"), MONTH, "full")
    return sorted(m for (m,) in both.where(~F.col("new").eqNullSafe(F.col("old"))).select(MONTH).collect())


def gold_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facility-months that were added, removed or restated, with the published measures before and after."""
    side = lambda df, name: df.select(*[F.col(k).alias(f"{name}_{k}") for k in KEY], *[F.col(c).alias(f"{name}_{out}") for c, out in PUBLISHED.items()], F.lit(True).alias(name))
    a, b = side(old, "old"), side(new, "new")
    both = a.join(b, F.col("old_provider_id").eqNullSafe(F.col("new_provider_id")) & (F.col(f"old_{MONTH}") == F.col(f"new_{MONTH}")), "full")
    differs = F.lit(False)
    for out in PUBLISHED.values():
        was, now = F.col(f"old_{out}"), F.col(f"new_{out}")
        differs = differs | (was.isNull() != now.isNull()) | F.coalesce((F.abs(was - now) > 0.000001) & (was != now), F.lit(False))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "restated")
    present = F.col("new").isNotNull()
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *[F.when(present, F.col(f"new_{k}")).otherwise(F.col(f"old_{k}")).alias(k) for k in KEY], "change",
        *[f"{name}_{out}" for out in PUBLISHED.values() for name in ("old", "new")],
    )


def refresh_tables(raw: DataFrame, provider: DataFrame, root: str, new_batch: str) -> DataFrame:
    """Bring the stored daily, date and gold tables under ``root`` to the state after ``new_batch``.

    A facility-month depends on the daily rows of its month alone, so gold is rebuilt for the months in
    which daily rows changed. Returns the facility-months that changed (see ``gold_changes``).
    """
    spark = raw.sparkSession
    daily = stored_side(build_silver_daily_staffing(raw.where(F.col("batch_id") <= new_batch)))
    months = changed_months(daily, read_months(spark, f"{root}/daily", daily))
    touched = daily.where(F.col(MONTH).isin(months))
    gold = stored_side(build_gold_monthly(touched, provider))
    before = stored_side(read_months(spark, f"{root}/gold", gold).where(F.col(MONTH).isin(months)))
    if months:
        # Daily rows come last: a run that stops before them finds the same months changed again.
        write_months(stored_side(build_silver_date(touched)), f"{root}/dates", months)
        upsert_gold(spark, f"{root}/gold", gold, stored_side(before.select(*KEY).union(gold.select(*KEY)).distinct()))
        write_months(touched, f"{root}/daily", months)
    return gold_changes(before, gold)

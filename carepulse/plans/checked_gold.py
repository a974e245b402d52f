"""Provider-months from daily rows that pass the quality checks.

Every daily row is judged once and stored with its reasons, accepted and rejected rows in folders of
their own, so that rejected rows can be reviewed and the accepted ones read without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.gold import build_gold_monthly
from carepulse.operators.quality import row_faults
from carepulse.plans.pipeline import write_counted, write_table

REASONS = ["blank_id", "bad_census", "bad_hours", "bad_ratio", "repeated"]


def judged_rows(daily: DataFrame) -> DataFrame:
    """The daily rows with ``reasons``, ``copies`` and ``accepted``.

    Of equal rows one stands for itself and the rest are 'repeated'. The rest are one row with their number
    in ``copies``: they are counted before the shuffle, so a row repeated without end stays small.
    """
    groups = daily.groupBy(*daily.columns).agg(F.count("*").alias("_n")).withColumn("_faults", row_faults())
    first = F.struct(F.col("_faults").alias("reasons"), F.lit(1).cast("long").alias("copies"))
    rest = F.struct(F.array_append("_faults", F.lit("repeated")).alias("reasons"), (F.col("_n") - 1).alias("copies"))
    rows = groups.select(*daily.columns, F.inline(F.array(first, rest))).where("copies > 0")
    return rows.withColumn("accepted", F.size("reasons") == 0)


def build_checked_gold(daily: DataFrame, provider: DataFrame, root: str) -> DataFrame:
    """The gold table over the accepted rows, with the number of rejected rows of each provider-month.

    Below ``root``: ``daily`` (the judged rows), ``gold`` and ``rejected_by_reason``; a rerun replaces them.
    A provider-month without an accepted row is left out.
    """
    root = root.rstrip("/")
    spark = daily.sparkSession
    judged = judged_rows(daily)
    counted = {name: F.coalesce(F.sum(F.when(F.array_contains("reasons", name), F.col("copies"))), F.lit(0)) for name in REASONS}
    stored, seen = write_counted(judged, f"{root}/daily", counted, "accepted")
    report = spark.createDataFrame([(name, seen[name]) for name in REASONS], "reason string, rows long")
    report.coalesce(1).write.mode("overwrite").json(f"{root}/rejected_by_reason")

    rejected = stored.where("NOT accepted").groupBy("provider_id", "year_month").agg(F.sum("copies").alias("rejected_rows"))
    gold = build_gold_monthly(stored.where("accepted").select(*daily.columns), provider)
    checked = gold.join(rejected, ["provider_id", "year_month"], "left").select(*gold.columns, F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"))
    return write_table(checked, f"{root}/gold")

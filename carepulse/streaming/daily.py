"""Continuously maintained daily staffing table.

Raw staffing records are read as a stream. Each micro-batch (``foreachBatch``):

1. stores its records under ``raw/_file_name=/batch_id=/_epoch=`` and its per-file-and-batch
   hour sums under ``sums/_epoch=`` -- both written with dynamic partition overwrite keyed by
   the epoch, so a replayed epoch after a failure rewrites the same partitions instead of
   adding rows twice;
2. works out the current batch of every file and the table-wide role-total rule from the small
   sums table;
3. rebuilds the output partitions (``daily/_file_name=``) of the files the micro-batch touched
   -- or of every file when the role-total rule flipped -- from the current-batch records of
   those files only. A file's older landing is withdrawn as soon as a newer one arrives.

Progress lives in the stream's checkpoint, so a restarted query resumes after the last
committed epoch. The output is an ordinary Parquet table, readable while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions import file_name_of
from carepulse.operators.silver import daily_rows, hours_or_zero
from carepulse.schemas import DAILY_COLUMNS, METRIC_ROLES, REQUIRED_STAFFING_COLUMNS
from carepulse.session import stored_side, path_exists, work_dir
from carepulse.sources.tables import read_table_stream


class DailyStreamState:
    """Folders of one continuously maintained daily table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw"
        self.sums = f"{self.root}/sums"
        self.daily = f"{self.root}/daily"
        self.checkpoint = f"{self.root}/_checkpoint"


# What the daily rows are made from; the other columns are not kept.
KEPT_COLUMNS = [*REQUIRED_STAFFING_COLUMNS, *(f"Hrs_{role}{part}" for role in METRIC_ROLES for part in ("", "_emp", "_ctr"))]
# A task that writes fewer files than this at once need not sort its rows by file first.
OPEN_FILES = 100


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Replace exactly the partitions present in ``df`` (per-write option, no session flag)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _batch_sums(records: DataFrame) -> DataFrame:
    """Per file and batch: record count and the sums the role-total rule needs."""
    aggs = [F.count("*").alias("records")]
    for role in METRIC_ROLES:
        aggs.append(F.sum(hours_or_zero(records, f"Hrs_{role}")).alias(f"t_{role}"))
        aggs.append(F.sum(hours_or_zero(records, f"Hrs_{role}_emp") + hours_or_zero(records, f"Hrs_{role}_ctr")).alias(f"p_{role}"))
    return records.groupBy("_file_name", "batch_id").agg(*aggs)


def current_batches(spark: SparkSession, state: DailyStreamState) -> DataFrame:
    """Per file, its greatest batch and that batch's sums (merged over epochs)."""
    sums = spark.read.parquet(state.sums)
    per = sums.groupBy("_file_name", "batch_id").agg(
        *[F.sum(c).alias(c) for c in ["records"] + [f"{k}_{r}" for r in METRIC_ROLES for k in ("t", "p")]]
    )
    latest = per.groupBy("_file_name").agg(F.max("batch_id").alias("batch_id"))
    return per.join(latest, ["_file_name", "batch_id"])


def role_flags(current: DataFrame) -> dict[str, bool]:
    """The table-wide role-total rule over the current batches (one small aggregate)."""
    row = current.agg(*[F.sum(f"{k}_{r}").alias(f"{k}_{r}") for r in METRIC_ROLES for k in ("t", "p")]).first()
    return {r: bool((row[f"t_{r}"] or 0.0) == 0.0 and (row[f"p_{r}"] or 0.0) > 0.0) for r in METRIC_ROLES}


def rebuild_files(spark: SparkSession, state: DailyStreamState, files: DataFrame | None, flags: dict[str, bool]) -> None:
    """Rewrite the output partitions of ``files`` (None = all) from their current-batch records.

    Every rebuilt file also gets one marker row (dropped on read), so its partition is replaced
    even when its current landing yields no dated rows at all.
    """
    current = current_batches(spark, state).select("_file_name", "batch_id")
    if files is not None:
        current = current.join(files, "_file_name", "left_semi")
    current = stored_side(current)
    raw = spark.read.parquet(state.raw)
    records = raw.join(current, ["_file_name", "batch_id"], "left_semi")
    rows = daily_rows(records, flags, keep=["_file_name"]).select(*DAILY_COLUMNS, "_file_name")
    markers = current.select(
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in DAILY_COLUMNS], "_file_name"
    )
    out = rows.withColumn("_marker", F.lit(False)).unionByName(markers.withColumn("_marker", F.lit(True)))
    _overwrite_partitions(out, state.daily, "_file_name")


def stored_flags(spark: SparkSession, state: DailyStreamState) -> dict[str, bool] | None:
    path = f"{state.root}/flags"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    row = spark.read.json(path).first()
    return {r: bool(row[r]) for r in METRIC_ROLES} if row else None


def store_flags(spark: SparkSession, state: DailyStreamState, flags: dict[str, bool]) -> None:
    spark.createDataFrame([flags]).coalesce(1).write.mode("overwrite").json(f"{state.root}/flags")


def ingest_batch(state: DailyStreamState, batch: DataFrame, epoch: int) -> tuple[DataFrame, dict, bool]:
    """Store a micro-batch's records and sums; returns (touched files, new flags, flags changed)."""
    spark = batch.sparkSession
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    kept = [c for c in batch.columns if c in KEPT_COLUMNS]
    records = batch.select(*kept, "batch_id", file_name_of("source_file").alias("_file_name"), F.lit(epoch).alias("_epoch"))
    _overwrite_partitions(records, state.raw, "_file_name", "batch_id", "_epoch")
    _overwrite_partitions(_batch_sums(records).withColumn("_epoch", F.lit(epoch)), state.sums, "_epoch")

    flags = role_flags(current_batches(spark, state))
    previous = stored_flags(spark, state)
    touched = spark.read.parquet(state.sums).where(F.col("_epoch") == epoch).select("_file_name").distinct()
    return touched, flags, previous is not None and previous != flags


def process_batch(state: DailyStreamState, batch: DataFrame, epoch: int) -> None:
    """Handle one micro-batch of raw records (see the module description)."""
    spark = batch.sparkSession
    touched, flags, flipped = ingest_batch(state, batch, epoch)
    rebuild_files(spark, state, None if flipped else touched, flags)
    store_flags(spark, state, flags)


def start(stream: DataFrame, state: DailyStreamState, trigger_once: bool = True):
    """Start maintaining the daily table from a stream of raw staffing records."""
    writer = stream.writeStream.foreachBatch(lambda df, epoch: process_batch(state, df, epoch)).option(
        "checkpointLocation", state.checkpoint
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(spark: SparkSession, state: DailyStreamState) -> DataFrame:
    """The maintained daily table (marker rows removed)."""
    return spark.read.parquet(state.daily).where(~F.col("_marker")).select(*DAILY_COLUMNS)


def stream_daily_staffing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the daily-table stream over the raw staffing table until it is fully read."""
    state = DailyStreamState(root or work_dir(spark, "stream_daily"))
    start(read_table_stream(spark, folder, "staffing_daily_raw"), state).awaitTermination()
    return read_daily(spark, state)

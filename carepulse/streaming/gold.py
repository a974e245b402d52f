"""Continuously maintained provider-month gold table.

Builds on the daily-table stream: after a micro-batch has rebuilt the daily partitions of the
files it touched, the facility-months those partitions held before and after the rebuild are
recomputed from the daily table and replaced in the stored gold table (see
``carepulse.plans.incremental``). Only months with a changed facility-month are written. The
facility directory is a static table read whole.

Replays are safe: the keys a micro-batch affects are saved once per epoch before the daily
partitions are rewritten, and the gold upsert writes nothing when the stored rows already
match, so a replayed epoch neither loses nor double counts anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.gold import build_gold_monthly
from carepulse.operators.silver import build_silver_provider
from carepulse.plans.incremental import KEY, gold_of, read_gold, upsert_gold
from carepulse.session import stored_side, path_exists, work_dir
from carepulse.sources.tables import provider_raw, read_table_stream
from carepulse.streaming import daily as daily_stream


def _daily_keys(spark: SparkSession, state: daily_stream.DailyStreamState, files: DataFrame) -> DataFrame:
    if not path_exists(spark, state.daily):
        return spark.createDataFrame([], "provider_id string, year_month string")
    d = spark.read.parquet(state.daily).where(~F.col("_marker"))
    return d.join(stored_side(files), "_file_name", "left_semi").select(*KEY).distinct()


def process_batch(state, store: str, provider: DataFrame, batch: DataFrame, epoch: int) -> None:
    spark = batch.sparkSession
    touched, flags, flipped = daily_stream.ingest_batch(state, batch, epoch)
    keys_path = f"{state.root}/gold_keys/_epoch={epoch}"
    if not path_exists(spark, f"{keys_path}/_SUCCESS"):
        _daily_keys(spark, state, touched).write.mode("overwrite").parquet(keys_path)
    old_keys = spark.read.parquet(keys_path)

    daily_stream.rebuild_files(spark, state, None if flipped else touched, flags)
    daily = daily_stream.read_daily(spark, state)
    if flipped or not path_exists(spark, store):
        upsert_gold(spark, store, build_gold_monthly(daily, provider), None)
    else:
        keys = stored_side(old_keys.unionByName(_daily_keys(spark, state, touched)).distinct())
        upsert_gold(spark, store, gold_of(keys, daily, provider), keys)
    daily_stream.store_flags(spark, state, flags)


def start(stream: DataFrame, root: str, provider: DataFrame, trigger_once: bool = True):
    """Start maintaining the gold table from a stream of raw staffing records.

    Stream state and the gold table live under ``root``.
    """
    state = daily_stream.DailyStreamState(root)
    store = f"{root.rstrip('/')}/gold"
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: process_batch(state, store, provider, df, epoch)
    ).option("checkpointLocation", state.checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_gold_monthly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the gold stream over the raw staffing table until it is fully read.

    With a ``root`` of an earlier run it goes on where that one stopped.
    """
    root = root or work_dir(spark, "stream_gold")
    provider = build_silver_provider(provider_raw(spark, folder)).cache()
    start(read_table_stream(spark, folder, "staffing_daily_raw"), root, provider).awaitTermination()
    return read_gold(spark, f"{root}/gold")

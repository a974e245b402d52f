"""Streams end in the same tables as the batch builds, whatever the arrival order, and a
restarted stream neither loses nor repeats rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepulse.operators.gold import build_gold_monthly
from carepulse.operators.silver import build_silver_daily_staffing, build_silver_provider
from carepulse.plans import incremental
from carepulse.streaming import daily as daily_stream
from carepulse.streaming import gold as gold_stream
from tests.conftest import normalized


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "staffing_daily_raw.parquet"))


@pytest.fixture(scope="module")
def provider(spark, sf001):
    return build_silver_provider(spark.read.parquet(os.path.join(sf001, "provider_info_raw.parquet"))).cache()


def _split_into_files(raw, folder: str, parts: int = 6) -> list[str]:
    """Write the raw table as several files; the newest batch lands first, older ones later."""
    order = raw.withColumn("_part", F.pmod(F.xxhash64("PROVNUM", "WorkDate"), F.lit(parts)))
    batches = sorted([r[0] for r in raw.select("batch_id").distinct().collect()], reverse=True)
    paths = []
    n = 0
    for b in batches:
        for p in range(parts):
            path = os.path.join(folder, f"part_{n:03d}")
            order.where((F.col("batch_id") == b) & (F.col("_part") == p)).drop("_part").coalesce(1).write.parquet(path)
            paths.append(path)
            n += 1
    return paths


def _stream_over(spark, schema, source: str):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).option("recursiveFileLookup", "true").parquet(source)


def test_daily_stream_any_order_with_restart(spark, raw, tmp_path):
    src = tmp_path / "src"
    staged = tmp_path / "staged"
    parts = _split_into_files(raw, str(staged))
    src.mkdir()
    state = daily_stream.DailyStreamState(str(tmp_path / "state"))
    # First run sees only the first half of the files, then stops.
    for p in parts[: len(parts) // 2]:
        os.rename(p, src / os.path.basename(p))
    daily_stream.start(_stream_over(spark, raw.schema, str(src)), state).awaitTermination()
    # The rest arrives; a restarted query resumes from its checkpoint.
    for p in parts[len(parts) // 2:]:
        os.rename(p, src / os.path.basename(p))
    daily_stream.start(_stream_over(spark, raw.schema, str(src)), state).awaitTermination()
    got = normalized(daily_stream.read_daily(spark, state).collect())
    want = normalized(build_silver_daily_staffing(raw).collect())
    assert got == want


def test_gold_stream_matches_batch(spark, raw, provider, tmp_path):
    src = tmp_path / "src"
    _split_into_files(raw, str(src))
    root = str(tmp_path / "state")
    gold_stream.start(_stream_over(spark, raw.schema, str(src)), root, provider).awaitTermination()
    got = normalized(incremental.read_gold(spark, f"{root}/gold").collect())
    want = normalized(build_gold_monthly(build_silver_daily_staffing(raw), provider).collect())
    assert got == want


def test_incremental_merge_matches_rebuild(spark, raw, provider, tmp_path):
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    new = batches[-1]
    store = str(tmp_path / "gold")
    before = build_gold_monthly(build_silver_daily_staffing(raw.where(F.col("batch_id") < new)), provider)
    incremental.write_months(before, store)
    got = incremental.merge_batch(raw, provider, store, new)
    want = build_gold_monthly(build_silver_daily_staffing(raw.where(F.col("batch_id") <= new)), provider)
    assert normalized(got.collect()) == normalized(want.collect())

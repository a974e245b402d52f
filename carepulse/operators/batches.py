"""Selecting the current landing of each source file.

A source file that changes is landed again under a newer ``batch_id=`` folder. Builds must
read only the newest landing of each file name, or a file landed twice counts its hours twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import file_name_of
from carepulse.session import stored_side


def latest_batches(raw: DataFrame, path_col: str = "source_file", batch_col: str = "batch_id") -> DataFrame:
    """One row per file name with its greatest batch id.

    The aggregate is partial on every map task, so the shuffle carries one row per file name
    and task however many records a file holds.
    """
    return (
        raw.select(file_name_of(path_col).alias("_file_name"), F.col(batch_col).alias("_batch"))
        .groupBy("_file_name")
        .agg(F.max("_batch").alias("_batch"))
    )


def current_batch(
    raw: DataFrame, path_col: str = "source_file", batch_col: str = "batch_id", latest: DataFrame | None = None
) -> DataFrame:
    """Records of the greatest batch id among the landings that share their file name.

    One file can hold a large share of all records, so the per-file table (``latest``:
    _file_name, _batch; computed when not given) is stored first, so that Spark knows its size and
    can broadcast it instead of shuffling whole files by their name.
    """
    latest = latest if latest is not None else stored_side(latest_batches(raw, path_col, batch_col))
    keyed = raw.withColumn("_file_name", file_name_of(path_col))
    cond = (keyed["_file_name"] == latest["_file_name"]) & (keyed[batch_col] == latest["_batch"])
    return keyed.join(latest, cond, "left_semi").drop("_file_name")

"""Reading the raw and curated Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.session import is_folder

RAW_TABLES = ["staffing_daily_raw", "provider_info_raw", "source_listing", "ingest_manifest", "source_file_bytes", "landed_files"]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def staffing_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily staffing records, every field as landed text."""
    return read_table(spark, folder, "staffing_daily_raw")


def provider_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw facility directory records with their file and record number."""
    return read_table(spark, folder, "provider_info_raw")


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its Parquet files.

    A table stored as a folder is watched for new part files, one stored as a file for a new file of
    its name; either becomes a new micro-batch.
    """
    schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    single = not is_folder(spark, path)
    reader = spark.readStream.schema(schema)
    if single:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder if single else path)

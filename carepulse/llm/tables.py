"""Reading corpus tables and storing intermediate results on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import work_dir
from carepulse.sources.tables import read_table

BATCH_ROWS = 1000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text`` and descriptive columns."""
    return read_table(spark, folder, "documents")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled web pages: ``page_id``, ``url`` and ``html``."""
    return read_table(spark, folder, "pages")


def long_rows(df: DataFrame) -> DataFrame:
    """Have Python workers get at most ``BATCH_ROWS`` rows at once, since each can hold a long text."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(size)) <= BATCH_ROWS:
        df.sparkSession.conf.set(size, BATCH_ROWS)
    return df


def id_and_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Only the id and the text of each document, so that no other column can clash or travel."""
    return long_rows(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write a result to the shared folder once and read it back; ``options`` are the writer's.

    Later steps start from the files: they do not compute the result again, and losing an
    executor does not lose it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

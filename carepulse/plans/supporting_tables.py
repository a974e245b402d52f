"""Supporting CSV files as stored tables, one for each distinct set of columns.

Supporting files come loose or in archives, many of them with the same columns in another order.
Files whose headers hold the same names belong to one table. All tables are filled by one write: its
rows have a place for every column of any table and go to the folder of their own, so the number of
jobs depends neither on the files nor on the tables.

A folder holds ``tables/table=<id>`` (Parquet), ``catalog`` (each table's header and the names of its
columns) and ``overlong`` (records with more fields than their header, which fit no table).
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import stored_side
from carepulse.sources.archives import csv_members
from carepulse.sources.landed import csv_files, data_records, headers, records_of

CATALOG = "table string, header array<string>, columns array<string>"


def supporting_records(landed: DataFrame) -> DataFrame:
    """Every record of the landed CSV files and of those in landed archives."""
    return records_of(csv_files(landed).select("path", "content").union(csv_members(landed)))


def column_names(tables: list[list[str]]) -> dict[tuple[str, int], str]:
    """A column name for each header name and its how-manieth repetition in one header.

    Names are unique in either case, as Spark asks; ``path`` and ``table`` are taken.
    """
    wanted = sorted({(name, i) for header in tables for name, n in Counter(header).items() for i in range(1, n + 1)}, key=lambda x: (x[1], x[0]))
    taken, names = {"path", "table"}, {}
    for name, i in wanted:
        column = (name.strip() or "unnamed") + (f" ({i})" if i > 1 else "")
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        names[name, i] = column
    return names


def store_supporting_tables(landed: DataFrame, root: str) -> DataFrame:
    """Store the tables under ``root``; per table its ``header`` (sorted names) and counts of files and records."""
    spark = landed.sparkSession
    records = stored_side(supporting_records(landed))
    sorted_names = F.array_sort("header")
    files = stored_side(headers(records).where(F.size("header") > 0).select("path", "header", F.md5(F.to_json(sorted_names)).alias("table")))
    # One row per distinct set of columns.
    tables = files.select("table", sorted_names.alias("header")).distinct().collect()
    names = column_names([t["header"] for t in tables])

    def columns(header: list[str]) -> list[str]:
        return [names[name, header[: i + 1].count(name)] for i, name in enumerate(header)]

    catalog = [(t["table"], t["header"], columns(t["header"])) for t in tables]
    spark.createDataFrame(catalog, CATALOG).coalesce(1).write.mode("overwrite").parquet(f"{root}/catalog")

    def place(name: str, i: int):
        """Where the i-th column of this name stands in a file's header, NULL without one."""
        found = F.filter(F.sequence(F.lit(0), F.size("header") - 1), lambda at: F.get("header", at) == F.lit(name))
        return F.get(found, F.lit(i - 1))

    places = files.select("path", "table", F.size("header").alias("width"), F.array(*[place(*key) for key in names]).cast("array<int>").alias("places"))
    rows = data_records(records).join(stored_side(places), "path").withColumn("overlong", F.size("fields") > F.col("width"))
    fields = [F.get("fields", F.get("places", F.lit(i))).alias(column) for i, column in enumerate(names.values())]
    rows.where(~F.col("overlong")).select("table", "path", *fields).write.mode("overwrite").partitionBy("table").parquet(f"{root}/tables")
    rows.where("overlong").select("table", "path", "record_no", "fields").write.mode("overwrite").parquet(f"{root}/overlong")

    counts = rows.groupBy("table").agg(F.count("*").alias("record_count"), F.count_if("overlong").alias("overlong_records"))
    per_table = files.groupBy("table", sorted_names.alias("header")).agg(F.count("*").alias("file_count"))
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return per_table.join(counts, "table", "left").select("header", "file_count", number("record_count"), number("overlong_records"))


def read_supporting_table(spark: SparkSession, root: str, header: list[str]) -> DataFrame:
    """The stored table of the files with these header names, in any order: ``path`` and its own columns."""
    found = spark.read.parquet(f"{root}/catalog").where(F.col("header") == F.array_sort(F.array(*map(F.lit, header)))).first()
    if found is None:
        raise ValueError(f"no stored table has the columns {', '.join(header)}")
    rows = spark.read.option("basePath", f"{root}/tables").parquet(f"{root}/tables").where(F.col("table") == found["table"])
    return rows.select("path", *[f"`{column.replace('`', '``')}`" for column in found["columns"]])

"""Numbering all rows of a table in order, without one task that sees them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.session import stored_side


def numbered(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """``df`` with the long column ``name``: 1, 2, ... in the given order.

    Rows are dealt to partitions by ranges of the order and sorted within each. A row's number is
    its place there plus the rows of all partitions before it; one count per partition reaches the
    driver. Rows that the order leaves equal stand next to each other in no fixed order.
    """
    place = F.monotonically_increasing_id()  # the partition's number above 33 bits for the place in it
    dealt = stored_side(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place))
    partition = F.shiftright("_place", 33)
    counts = sorted(dealt.groupBy(partition.alias("part")).count().collect())
    before = [0, *accumulate(n for _, n in counts)]
    offsets = [(part, start) for (part, _), start in zip(counts, before)]
    starts = df.sparkSession.createDataFrame(offsets, "_part long, _start long")
    inside = F.col("_place") - F.shiftleft(F.col("_part"), 33)
    return dealt.join(starts, partition == F.col("_part")).withColumn(name, F.col("_start") + inside + 1).drop("_place", "_part", "_start")

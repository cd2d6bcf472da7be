"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialforge.sources.storage import cut_lineage

# monotonically_increasing_id() holds the row's place in its partition in this many low bits.
PLACE_BITS = 33


def number_within(rows: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Number the rows of each group from 0 in `order`, without gathering a group in one task.

    The rows are dealt into sorted ranges, so a large group spans several
    partitions. Each partition knows the places of its own rows; the counts of
    a group's earlier partitions, one small row each, give the rest.
    """
    pinned = cut_lineage(
        rows.repartitionByRange(group, order).sortWithinPartitions(group, order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", PLACE_BITS))
    )
    slices = pinned.groupBy("_part", group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first"))
    return pinned.join(offsets.select("_part", group, "_offset"), ["_part", group]).withColumn(
        out, F.col("_id") + F.col("_offset")
    ).drop("_part", "_id", "_offset")

"""Shards of near-equal size by best-fit-decreasing bin packing, with equal texts kept together.

Groups of equal texts are indivisible. They are packed from large to small,
each into the shard with the least room that still holds it. Groups of about
one size are interchangeable, so packing needs only how many groups there are
of each size class. Classes are fine (1 in 256) and their number depends on
the largest size alone, never on the number of documents. A run of groups of
one class fills the tightest shard until it has no room for another.
"""

from __future__ import annotations

import random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.numbering import number_within
from trialforge.sources.storage import cut_lineage
from trialforge.sources.tables import read_table

SHARDS = 16


class Run(NamedTuple):
    """Groups of one size class, by their number within it, that go to one shard."""

    size_class: int
    start: int
    end: int
    shard: int


class Node:
    __slots__ = ("key", "priority", "left", "right")

    def __init__(self, key: tuple[int, int], priority: float) -> None:
        self.key, self.priority, self.left, self.right = key, priority, None, None


class RoomTree:
    """Shards by (room left, shard) in a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root: Node | None = None
        self.random = random.Random(0)

    def add(self, key: tuple[int, int]) -> None:
        below, above = self.split(self.root, key)
        self.root = self.join(self.join(below, Node(key, self.random.random())), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least `size`."""
        below, above = self.split(self.root, (size, -1))
        if above is None:
            self.root = below
            return None
        tightest = above
        while tightest.left:
            tightest = tightest.left
        _, rest = self.split(above, (tightest.key[0], tightest.key[1] + 1))
        self.root = self.join(below, rest)
        return tightest.key

    def split(self, node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
        """The parts of a tree below `key` and from it on."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, above = self.split(node.right, key)
            return node, above
        below, node.left = self.split(node.left, key)
        return below, node

    def join(self, below: Node | None, above: Node | None) -> Node | None:
        if below is None or above is None:
            return below or above
        if below.priority > above.priority:
            below.right = self.join(below.right, above)
            return below
        above.left = self.join(below, above.left)
        return above


def pack(classes: list[tuple[int, int, int]], capacity: int, first_shard: int = 0) -> tuple[list[Run], int]:
    """Best-fit decreasing over (size class, size, number of groups); the runs, and the number of shards used.

    A group larger than the capacity gets a shard of its own.
    """
    rooms, runs, shards = RoomTree(), [], 0
    for size_class, size, count in sorted(classes, key=lambda c: (-c[1], c[0])):
        done = 0
        while done < count:
            room, shard = rooms.take_tightest(size) or (capacity, shards)
            shards = max(shards, shard + 1)
            taken = min(count - done, max(1, room // size))
            rooms.add((max(0, room - taken * size), shard))
            runs.append(Run(size_class, done, done + taken, first_shard + shard))
            done += taken
    return runs, shards


def pack_evenly(classes: list[tuple[int, int, int]], shards: int) -> list[Run]:
    """Pack into a given number of shards with the smallest capacity that suffices.

    A group larger than an even share of what is left gets a shard of its own
    first, so that it does not set the capacity of the others.
    """
    left = {size_class: [size, count, 0] for size_class, size, count in classes}
    total, runs = sum(size * count for _, size, count in classes), []
    for size_class, size, count in sorted(classes, key=lambda c: -c[1]):
        while left[size_class][1] and len(runs) < shards - 1 and size * (shards - len(runs)) > total:
            done = left[size_class][2]
            runs.append(Run(size_class, done, done + 1, len(runs)))
            left[size_class] = [size, left[size_class][1] - 1, done + 1]
            total -= size
    rest = [(size_class, size, count) for size_class, (size, count, _) in left.items() if count]
    if not rest:
        return runs
    largest, own = max(size for _, size, _ in rest), shards - len(runs)
    # With room for the largest group beyond an even share, the shards always suffice.
    low, high = max(largest, -(-total // own)), -(-total // own) + largest
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if pack(rest, middle)[1] <= own else (middle + 1, high)
    packed, _ = pack(rest, high, first_shard=len(runs))
    return runs + [run._replace(start=run.start + left[run.size_class][2], end=run.end + left[run.size_class][2])
                   for run in packed]


def size_class(size: Column) -> Column:
    """A class for each size below 512, and 256 for every doubling beyond."""
    shift = F.greatest(F.lit(0), F.length(F.bin(size)) - 9)
    return (shift * 512 + F.floor(size / F.pow(F.lit(2), shift))).cast("int")


def assign_shards(rows: DataFrame, shards: int | None = SHARDS, capacity: int | None = None) -> DataFrame:
    """Add `shard` to rows with a `group_key` and a `size`: a given number of even shards, or the fewest of a capacity."""
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("group_size")).withColumn(
        "size_class", size_class(F.col("group_size"))
    )
    numbered = number_within(groups, "size_class", "group_key", "place")
    counted = numbered.groupBy("size_class").agg(F.max("group_size").alias("size"), F.count(F.lit(1)).alias("groups"))
    classes = [(row.size_class, row["size"], row.groups) for row in counted.collect()]
    runs = pack(classes, capacity)[0] if capacity else pack_evenly(classes, shards)
    placed = rows.sparkSession.createDataFrame(runs, "size_class int, start long, end long, shard int")
    in_run = (numbered.size_class == placed.size_class) & (numbered.place >= placed["start"]) & (numbered.place < placed["end"])
    return rows.join(numbered.join(F.broadcast(placed), in_run).select("group_key", "shard"), "group_key")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shard, its slot there, its size and its text's checksum.

    A null text counts as an empty one. Documents with equal texts share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = cut_lineage(read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("group_key"),
    ))
    return number_within(assign_shards(sized), "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Tables that change all at once: each version lists the folders that make up every table.

Data folders are written first, under names of their own, and never changed.
The list is written last, and counts only when Spark has marked it complete.
Until then readers see the version before, so a job that stops half-way has
changed nothing and can simply run again.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trialforge.sources.storage import finished_folders, write_parquet

PART_SCHEMA = "table string, path string, open boolean, rows long, next_key long, schema string, loaded_until long"
NUMBER_DIGITS = 10


class Part(NamedTuple):
    """One folder of a table. Rows in `open` parts still lack something and move on when it arrives."""

    table: str
    path: str
    open: bool
    rows: int
    next_key: int
    schema: str


class Version(NamedTuple):
    """A state of all tables, and the arrival time (exclusive, microseconds since 1970) up to which rows are loaded."""

    number: int
    loaded_until: int | None
    parts: list[Part]

    def parts_of(self, table: str, open: bool | None = None) -> list[Part]:
        return [part for part in self.parts if part.table == table and open in (None, part.open)]

    def rows(self, table: str) -> int:
        return sum(part.rows for part in self.parts_of(table))

    def read(self, spark: SparkSession, table: str, open: bool | None = None) -> DataFrame:
        """The rows of a table, or of its open or closed parts alone."""
        schema = T.StructType.fromJson(json.loads(self.parts_of(table)[0].schema))
        paths = [part.path for part in self.parts_of(table, open) if part.rows]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, root: str) -> Version:
    """The last complete version under `root`; number 0 without tables when there is none."""
    folders = finished_folders(spark, f"{root}/versions/*")
    if not folders:
        return Version(0, None, [])
    rows = spark.read.schema(PART_SCHEMA).parquet(folders[-1]).collect()
    return Version(int(folders[-1].rsplit("/", 1)[-1]), rows[0].loaded_until, [Part(*row[:6]) for row in rows])


def commit(spark: SparkSession, root: str, version: Version) -> None:
    """Make a version the current one. What an interrupted attempt at the same number has left is replaced."""
    rows = [(*part, version.loaded_until) for part in version.parts]
    write_parquet(spark.createDataFrame(rows, PART_SCHEMA).coalesce(1), f"{root}/versions/{version.number:0{NUMBER_DIGITS}}")

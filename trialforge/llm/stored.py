"""Intermediate tables in the shared folder, compressed by column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from trialforge.sources.storage import fresh_dir

# Each task that writes holds about so much before it goes to disk.
BLOCK_BYTES = 16 << 20


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows once and read them back; takes a fraction of a checkpoint's space for long tables."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.option("parquet.block.size", BLOCK_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch(rows: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like `stored`, with a function that deletes the table again; call it when all that reads it has been written."""
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, purpose)
    rows.write.option("parquet.block.size", BLOCK_BYTES).parquet(path)

    def delete() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(rows.schema).parquet(path), delete

"""Replaying a stored table as a stream: the same rows as files that arrive in order.

A file stream takes files by their modification time. Writing a table month by
month of arrival therefore lets a stream work through history as it happened,
on any file system and with as many tasks as the table has splits.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialforge.functions.columns import utc_date
from trialforge.sources.storage import fresh_dir, read_written

MONTH = "_arrival_month"


def write_in_arrival_order(rows: DataFrame, arrival_column: str, dest: str) -> int:
    """Append rows to the folder `dest` by month of arrival, oldest first; return how many files a month takes.

    Rows without an arrival time come before all others. The table is read
    once: a copy partitioned by month serves the appends. Larger tables take
    more files for a month, so a stream that works by months has to take more at a time.
    """
    day = utc_date(arrival_column)
    labelled = rows.withColumn(MONTH, F.year(day) * 100 + F.month(day))
    by_month = fresh_dir(rows.sparkSession, "arrivals")
    labelled.write.partitionBy(MONTH).parquet(by_month)
    stored = read_written(rows.sparkSession, by_month, labelled)
    months = [row[MONTH] for row in stored.select(MONTH).distinct().orderBy(MONTH).collect()]
    for month in months or [None]:  # an empty table gives one file without rows, so that a stream finds the folder
        stored.filter(F.col(MONTH).eqNullSafe(F.lit(month))).drop(MONTH).write.mode("append").parquet(dest)
    return ceil(len(read_written(rows.sparkSession, dest, rows).inputFiles()) / max(len(months), 1))

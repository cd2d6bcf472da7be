"""Incremental landing: stream new objects of the landing listing into Bronze exactly once.

The bucket listing arrives as files in a folder; Structured Streaming's file
source takes new listing files in arrival order and tracks them in its
checkpoint. Each micro-batch is written by `foreachBatch` under its own epoch
folder with overwrite, so a replayed batch rewrites its own output, and the
objects are anti-joined against the registry of earlier epochs, so no
object's rows reach Bronze twice across stops and restarts. Late objects are
flagged as freshness-SLO breaches and landed like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trialforge.functions.columns import MICROS_PER_MINUTE, utc_date, utc_micros, utc_time_on
from trialforge.operators.ingest import listing_gate
from trialforge.operators.kpis import EXPECTED_DELIVERY_HOUR_UTC, slo_minutes
from trialforge.sources.landing import read_landed_files
from trialforge.sources.storage import cut_lineage, path_exists, read_written

LISTING_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("etag", T.StringType()),
    T.StructField("storage_class", T.StringType()),
])

RESULT_COLUMNS = ["object_key", "source_system", "domain", "size_bytes", "arrived_at", "rows_ingested"]


def _earlier_registry(spark: SparkSession, out_dir: str, epoch_id: int) -> DataFrame | None:
    path = f"{out_dir}/registry"
    if not path_exists(spark, path):
        return None
    reg = spark.read.parquet(path)
    return reg.filter(F.col("epoch") < epoch_id)


RowsOf = Callable[[DataFrame], dict[str, DataFrame]]
# Parsed rows lie in folders by this column.
BUCKET = "_file_bucket"


def rows_from_landed_files(root: str, xml_row_tag: str = "row") -> RowsOf:
    """Read the accepted objects of a micro-batch from the landing bucket, per domain and format.

    Only the batch's own files are read (their keys are the batch's listing
    rows), so the work of a batch grows with its files, not with Bronze. Every
    domain that the keys name gets its own Bronze folder.
    """
    prefix = root.rstrip("/") + "/"

    def read(accepted: DataFrame) -> dict[str, DataFrame]:
        files: dict[str, dict[str, list[str]]] = {}
        for row in accepted.select("object_key", F.upper("domain").alias("domain")).collect():
            extension = row["object_key"].rsplit(".", 1)[-1].lower()
            files.setdefault(row["domain"], {}).setdefault(extension, []).append(prefix + row["object_key"])
        key = F.regexp_replace("_source_key", rf"^.*?\Q{prefix}\E", "")
        return {
            domain: read_landed_files(accepted.sparkSession, by_format, xml_row_tag).withColumn("_source_key", key)
            for domain, by_format in files.items()
        }

    return read


def rows_from_tables(bronze: dict[str, DataFrame]) -> RowsOf:
    """Take a batch's rows from already parsed tables keyed by `_source_key` (the landed object's key)."""

    def read(accepted: DataFrame) -> dict[str, DataFrame]:
        keys = accepted.select(F.col("object_key").alias("_source_key"))
        return {domain: rows.join(keys, "_source_key", "left_semi") for domain, rows in bronze.items()}

    return read


def store_by_file(rows: DataFrame, path: str) -> DataFrame:
    """Lay parsed rows out by the month in which their file was ingested, in one pass without a shuffle."""
    day = utc_date("_ingested_at")
    bucketed = rows.withColumn(BUCKET, F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)))
    bucketed.write.partitionBy(BUCKET).parquet(path)
    return read_written(rows.sparkSession, path, bucketed)


def rows_from_buckets(bronze: dict[str, DataFrame]) -> RowsOf:
    """Take a batch's rows from tables that `store_by_file` laid out; only the buckets of the batch's files are read.

    Which buckets hold a file is looked up, so a file may lie in any number of them.
    """
    held = {domain: cut_lineage(rows.select("_source_key", BUCKET).distinct()) for domain, rows in bronze.items()}

    def read(accepted: DataFrame) -> dict[str, DataFrame]:
        keys = accepted.select(F.col("object_key").alias("_source_key"))
        found = {}
        for domain, rows in bronze.items():
            buckets = [row[0] for row in held[domain].join(keys, "_source_key", "left_semi").select(BUCKET).distinct().collect()]
            own = rows.filter(F.col(BUCKET).isin(buckets)).join(keys, "_source_key", "left_semi")
            found[domain] = own.select(*rows.drop(BUCKET).columns)
        return found

    return read


def land_batch(batch: DataFrame, epoch_id: int, rows_of: RowsOf, out_dir: str) -> None:
    """Land one micro-batch of listing rows: gate, skip objects already landed, write rows and registry."""
    spark = batch.sparkSession
    gated = listing_gate(batch)
    earlier = _earlier_registry(spark, out_dir, epoch_id)
    accepted = gated.filter(F.col("reason").isNull()).dropDuplicates(["object_key"])
    if earlier is not None:
        accepted = accepted.join(earlier.select("object_key"), "object_key", "left_anti")
    counts = []
    for domain, landed in rows_of(accepted).items():
        landed.write.mode("overwrite").parquet(f"{out_dir}/bronze/{domain.lower()}/epoch={epoch_id}")
        counts.append(read_written(spark, f"{out_dir}/bronze/{domain.lower()}/epoch={epoch_id}", landed)
                      .groupBy("_source_key").agg(F.count(F.lit(1)).alias("n")))
    if not counts:
        counts.append(spark.createDataFrame([], "_source_key string, n bigint"))
    per_file = counts[0]
    for c in counts[1:]:
        per_file = per_file.unionByName(c)
    per_file = per_file.groupBy(F.col("_source_key").alias("object_key")).agg(F.sum("n").alias("rows_ingested"))
    latency = (utc_micros("arrived_at") - utc_micros(utc_time_on(utc_date("arrived_at"), EXPECTED_DELIVERY_HOUR_UTC))) \
        / F.lit(MICROS_PER_MINUTE)
    registry = accepted.join(per_file, "object_key", "left").select(
        *[c for c in RESULT_COLUMNS if c != "rows_ingested"],
        F.coalesce("rows_ingested", F.lit(0)).cast(T.LongType()).alias("rows_ingested"),
        (latency.cast(T.LongType()) > slo_minutes(F.upper(F.col("domain")))).alias("slo_breach"),
    )
    registry.write.mode("overwrite").parquet(f"{out_dir}/registry/epoch={epoch_id}")
    gated.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{out_dir}/dead_letters/epoch={epoch_id}"
    )


def start_incremental_landing(spark: SparkSession, listing_dir: str, rows_of: RowsOf | dict[str, DataFrame],
                              out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                              available_now: bool = True) -> StreamingQuery:
    """Start the landing stream over a folder of listing files (Parquet with the listing schema).

    `rows_of` gives a batch's rows per domain: `rows_from_landed_files(root)`
    reads the objects from the bucket; a dict of parsed tables is taken as
    `rows_from_tables`.
    """
    if isinstance(rows_of, dict):
        rows_of = rows_from_tables(rows_of)
    stream = (
        spark.readStream.schema(LISTING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(listing_dir)
    )
    writer = stream.writeStream.foreachBatch(lambda df, epoch: land_batch(df, epoch, rows_of, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_objects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted objects landed so far, one row each, with their Bronze row counts."""
    path = f"{out_dir}/registry"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "object_key string, source_system string, domain string, "
                                         "size_bytes bigint, arrived_at timestamp, rows_ingested bigint")
    return spark.read.parquet(path).select(*RESULT_COLUMNS)

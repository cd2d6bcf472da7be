"""Streaming Silver: conform Bronze lab rows continuously as they arrive.

Each micro-batch is conformed with the Silver LB rules and written under
(PROCESSING_DATE, batch) with dynamic partition overwrite. The batch's
processing time is recorded the first time the batch runs and reused if the
batch is replayed, so a replay rewrites exactly its own partition and no row
is lost or repeated. Rows are never dropped for lateness.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trialforge.operators.silver import LB_SPEC, DomainSpec, conform
from trialforge.sources.storage import path_exists


def batch_time(spark: SparkSession, out_dir: str, epoch_id: int) -> datetime:
    """The processing time of a micro-batch: recorded on its first run, reused on replays."""
    path = f"{out_dir}/_batches/epoch={epoch_id}"
    if path_exists(spark, path):
        return spark.read.parquet(path).first()["ts"]
    now = datetime.now(timezone.utc).replace(microsecond=0)
    spark.createDataFrame([(now,)], "ts timestamp").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["ts"]


def conform_batch(batch: DataFrame, epoch_id: int, out_dir: str, spec: DomainSpec = LB_SPEC) -> None:
    ts = batch_time(batch.sparkSession, out_dir, epoch_id)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    rows = conform(batch, spec, ts).withColumn("batch", F.lit(epoch_id).cast(T.LongType()))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("PROCESSING_DATE", "batch").parquet(f"{out_dir}/silver"))


def start_streaming_silver(spark: SparkSession, bronze_dir: str, schema: T.StructType, out_dir: str,
                           checkpoint_dir: str, max_files_per_trigger: int = 1,
                           available_now: bool = True, spec: DomainSpec = LB_SPEC) -> StreamingQuery:
    """Start the Silver stream over a folder of Bronze files of one domain."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(bronze_dir)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: conform_batch(df, epoch, out_dir, spec)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_silver(spark: SparkSession, out_dir: str, spec: DomainSpec = LB_SPEC) -> DataFrame:
    """The Silver rows written so far by the stream, in the Silver column order."""
    cols = list(spec.columns) + ["PROCESSING_TS", "PROCESSING_DATE"]
    return spark.read.parquet(f"{out_dir}/silver").select(*cols)

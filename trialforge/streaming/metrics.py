"""Streaming domain metrics: received and quarantined rows per domain and arrival day.

The four Bronze streams are projected to one shape (domain, arrival day,
error flag) and unioned into a single streaming query. Each micro-batch
writes its own partial counts per (domain, day) under its epoch folder, with
overwrite, so replays are harmless; the metrics table is the sum of all
partials and is rewritten after every batch, updating each day in place. A
row that arrives after later days were counted simply adds to its own day.

The demographics duplicate rule (a subject id delivered more than once)
depends on rows of other batches, so demographics keep their slim per-row
facts (subject id, day, other error flags) and the duplicate test is applied
over all of them when the table is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trialforge.functions.columns import count_where, ratio, round_half_up, utc_date
from trialforge.operators import rules as R
from trialforge.operators.rule_packs import rule_pack
from trialforge.sources.storage import path_exists, read_written

CROSS_ROW_RULES = {"DM": ("DM_001",)}


def row_flags(stream: DataFrame, domain: str) -> DataFrame:
    """Project one domain's stream to (domain, metric_date, USUBJID, error): row-local rules only."""
    local_rules = [r for r in rule_pack(domain) if r.name not in CROSS_ROW_RULES.get(domain, ())]
    flagged, outcomes = R.flag_rows(stream, local_rules)
    return flagged.select(
        F.lit(domain).alias("domain"),
        utc_date("_ingested_at").alias("metric_date"),
        F.col("USUBJID").cast(T.StringType()).alias("USUBJID"),
        R.error_failure(outcomes).alias("error"),
    )


def metrics_from(spark: SparkSession, out_dir: str) -> DataFrame:
    """The metrics table: partial counts summed, demographics with the duplicate rule applied."""
    parts = []
    if path_exists(spark, f"{out_dir}/partials"):
        parts.append(spark.read.parquet(f"{out_dir}/partials").groupBy("domain", "metric_date").agg(
            F.sum("received").alias("records_received"), F.sum("quarantined").alias("records_quarantined")
        ))
    if path_exists(spark, f"{out_dir}/dm_rows"):
        dm = spark.read.parquet(f"{out_dir}/dm_rows")
        repeated = dm.groupBy(F.col("USUBJID").alias("_k")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        flagged = dm.join(repeated, dm["USUBJID"].eqNullSafe(repeated["_k"]), "left")
        bad = F.col("error") | F.col("_n").isNotNull()
        parts.append(flagged.groupBy("domain", "metric_date").agg(
            F.count(F.lit(1)).alias("records_received"), count_where(bad).alias("records_quarantined")
        ))
    if not parts:
        return spark.createDataFrame([], "domain string, metric_date date, records_received bigint, "
                                         "records_quarantined bigint, records_processed bigint, quarantine_rate double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    received = F.col("records_received")
    return out.select(
        "domain", "metric_date",
        received.cast(T.LongType()).alias("records_received"),
        F.col("records_quarantined").cast(T.LongType()).alias("records_quarantined"),
        (received - F.col("records_quarantined")).cast(T.LongType()).alias("records_processed"),
        round_half_up(ratio(F.col("records_quarantined"), F.greatest(received, F.lit(1))), 4).alias("quarantine_rate"),
    )


def metrics_batch(batch: DataFrame, epoch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    dm_rows = batch.filter(F.col("domain") == "DM")
    dm_rows.write.mode("overwrite").parquet(f"{out_dir}/dm_rows/epoch={epoch_id}")
    partial = batch.filter(F.col("domain") != "DM").groupBy("domain", "metric_date").agg(
        F.count(F.lit(1)).alias("received"), count_where(F.col("error")).alias("quarantined")
    )
    partial.write.mode("overwrite").parquet(f"{out_dir}/partials/epoch={epoch_id}")
    current = metrics_from(spark, out_dir)
    current.write.mode("overwrite").parquet(f"{out_dir}/metrics_next")
    read_written(spark, f"{out_dir}/metrics_next", current).write.mode("overwrite").parquet(f"{out_dir}/metrics")


def start_streaming_domain_metrics(spark: SparkSession, sources: dict[str, tuple[str, T.StructType]], out_dir: str,
                                   checkpoint_dir: str, max_files_per_trigger: int | dict[str, int] = 1,
                                   available_now: bool = True) -> StreamingQuery:
    """Start one streaming query over the Bronze folders of all domains: domain -> (folder, schema).

    A batch takes so many files of every domain, or of each domain its own number.
    """
    streams = []
    for domain, (folder, schema) in sources.items():
        files = max_files_per_trigger[domain] if isinstance(max_files_per_trigger, dict) else max_files_per_trigger
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(folder)
        streams.append(row_flags(s, domain))
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    writer = union.writeStream.foreachBatch(lambda df, epoch: metrics_batch(df, epoch, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current metrics table written by the stream."""
    if not path_exists(spark, f"{out_dir}/metrics"):
        return metrics_from(spark, out_dir)
    return spark.read.parquet(f"{out_dir}/metrics")

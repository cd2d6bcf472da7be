"""Ingestion: storage notifications to a manifest of gated, described landed files.

A notification message carries a list of records; exploding it gives one row
per announced object. Decoding, gating and describing are column
expressions; the readability test is a left join to the bucket listing, so a
batch of any size is one plan and a bad file only marks its own row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import (
    key60,
    landing_segment,
    run_ts_literal,
    utc_date,
    utc_day_text,
    utc_month_text,
    utc_year_text,
    uuid_text,
)

MAX_FILE_BYTES = 5 * 1024 ** 3
ACCEPTED_EXTENSIONS = ("csv", "parquet", "json", "xml")
REASON_TOO_LARGE = "file exceeds the 5 GiB limit"
REASON_EMPTY = "file is empty"
REASON_TYPE = "unsupported file type"
REASON_MISSING = "file not found in the landing bucket"


def notice_records(notices: DataFrame) -> DataFrame:
    """One row per record of every notice, with its 0-based position."""
    return notices.select("notice_id", F.posexplode("Records").alias("record_index", "r")).select(
        "notice_id",
        F.col("record_index").cast(T.IntegerType()).alias("record_index"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("raw_key"),
        F.col("r.s3.object.size").alias("raw_size"),
        F.col("r.eventTime").alias("event_time"),
    )


def decoded_key(raw: Column) -> Column:
    """A URL-encoded object key decoded, '+' as space; left as is when it cannot be decoded."""
    return F.coalesce(F.try_url_decode(raw), raw)


def file_extension(filename: Column) -> Column:
    return F.when(filename.contains("."), F.lower(F.substring_index(filename, ".", -1))).otherwise(F.lit(""))


def describe_path(key: Column) -> dict[str, Column]:
    filename = F.substring_index(key, "/", -1)
    unknown = F.lit("unknown")
    return {
        "source_system": landing_segment(key, 2, unknown),
        "domain": landing_segment(key, 3, unknown),
        "filename": filename,
        "file_extension": file_extension(filename),
    }


def gate_reason(size: Column, extension: Column, present: Column) -> Column:
    """The first failing test's reason, null when the file is accepted."""
    return (
        F.when(size > MAX_FILE_BYTES, F.lit(REASON_TOO_LARGE))
        .when(size == 0, F.lit(REASON_EMPTY))
        .when(~extension.isin(*ACCEPTED_EXTENSIONS), F.lit(REASON_TYPE))
        .when(~present, F.lit(REASON_MISSING))
    )


def ingestion_id(bucket: Column, key: Column, size: Column, event_time: Column) -> Column:
    """Deterministic id of an announced object: equal for equal (bucket, key, size, event time)."""
    return uuid_text(F.concat_ws("\u001f", *[
        F.coalesce(F.concat(F.lit("v"), c.cast(T.StringType())), F.lit("n")) for c in (bucket, key, size, event_time)
    ]))


def landing_manifest(notices: DataFrame, listing: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Decode, gate and describe every announced record; accepted files get their Bronze key."""
    records = notice_records(notices)
    present = listing.select(F.col("object_key").alias("source_key"), F.lit(True).alias("_present")).distinct()
    rows = records.withColumn("source_key", decoded_key(F.col("raw_key"))).join(present, "source_key", "left")
    path = describe_path(F.col("source_key"))
    size = F.coalesce(F.col("raw_size"), F.lit(0)).cast(T.LongType())
    ts = run_ts_literal(run_ts)
    reason = gate_reason(size, path["file_extension"], F.coalesce(F.col("_present"), F.lit(False)))
    ident = ingestion_id(F.col("bucket"), F.col("raw_key"), F.col("raw_size"), F.col("event_time"))
    out = rows.select(
        "notice_id", "record_index", "source_key", size.alias("size_bytes"),
        path["source_system"].alias("source_system"), path["domain"].alias("domain"),
        path["filename"].alias("filename"), path["file_extension"].alias("file_extension"),
        reason.isNull().alias("valid"), reason.alias("reason"), ident.alias("ingestion_id"),
        "bucket", "event_time",
    )
    bronze_key = F.format_string(
        "bronze/%s/%s/year=%s/month=%s/day=%s/%s_%s",
        F.col("source_system"), F.col("domain"), utc_year_text(ts), utc_month_text(ts), utc_day_text(ts),
        F.col("ingestion_id"), F.col("filename"),
    )
    return out.withColumn("bronze_key", F.when(F.col("valid"), bronze_key)).withColumn(
        "status", F.when(F.col("valid"), F.lit("ingested")).otherwise(F.lit("rejected"))
    )


MANIFEST_COLUMNS = [
    "notice_id", "record_index", "source_key", "size_bytes", "source_system", "domain", "filename",
    "file_extension", "valid", "reason", "ingestion_id", "bronze_key", "status",
]


def ingestion_outcome(notices: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per notice: records processed, succeeded and failed; 207 when any failed, else 200."""
    per_notice = manifest.groupBy("notice_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.sum(F.col("valid").cast("int")).alias("successful"),
    )
    out = notices.select("notice_id").join(per_notice, "notice_id", "left").select(
        "notice_id",
        F.coalesce("processed", F.lit(0)).cast(T.IntegerType()).alias("processed"),
        F.coalesce("successful", F.lit(0)).cast(T.IntegerType()).alias("successful"),
    )
    failed = (F.col("processed") - F.col("successful")).cast(T.IntegerType())
    return out.withColumn("failed", failed).withColumn(
        "status_code", F.when(F.col("failed") > 0, F.lit(207)).otherwise(F.lit(200)).cast(T.IntegerType())
    )


def ingestion_lineage(manifest: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One lineage record per accepted record: Bronze location, one upstream source file, no downstream."""
    ts = run_ts_literal(run_ts)
    return manifest.filter(F.col("valid")).select(
        "ingestion_id", "source_key", "bronze_key",
        F.lit("source_file").alias("upstream_type"),
        F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("source_key")).alias("upstream_location"),
        F.lit(0).cast(T.IntegerType()).alias("downstream_count"),
        utc_year_text(ts).alias("lineage_year"),
        utc_month_text(ts).alias("lineage_month"),
    )


def ingestion_metadata(manifest: DataFrame, run_ts: datetime | None = None, environment: str = "dev",
                       run_id: str | None = None) -> DataFrame:
    """The provenance record of each accepted file: ids, source, description, size, time and status."""
    ts = run_ts_literal(run_ts)
    return manifest.filter(F.col("valid")).select(
        "ingestion_id",
        ts.alias("ingestion_timestamp"),
        utc_date(ts).alias("ingestion_date"),
        F.col("bucket").alias("source_bucket"),
        "source_key", "source_system", "domain", "filename", "file_extension",
        F.col("size_bytes").alias("file_size_bytes"),
        F.lit(environment).alias("environment"),
        F.lit(run_id).cast(T.StringType()).alias("run_id"),
        F.lit("ingested").alias("processing_status"),
    )


def ingestion_lineage_events(lineage: DataFrame, bronze_bucket: str, run_ts: datetime | None = None) -> DataFrame:
    """Ingestion lineage records projected to the lineage-event shape (one event per ingestion id)."""
    ts = run_ts_literal(run_ts)
    return lineage.dropDuplicates(["ingestion_id"]).select(
        F.col("ingestion_id").alias("event_id"),
        F.lit("ingestion").alias("event_type"),
        ts.alias("event_time"),
        F.lit("job:landing_to_bronze").alias("triggered_by"),
        F.lit(1).cast(T.IntegerType()).alias("n_inputs"),
        F.lit(1).cast(T.IntegerType()).alias("n_outputs"),
        F.lit(None).cast(T.LongType()).alias("records_in"),
        F.lit(None).cast(T.LongType()).alias("records_out"),
        F.lit(0).cast(T.LongType()).alias("records_rejected"),
        F.lit(None).cast(T.StringType()).alias("validation_status"),
        F.lit(None).cast(T.DoubleType()).alias("duration_seconds"),
        F.col("upstream_location").alias("input_location"),
        F.concat(F.lit(f"s3://{bronze_bucket}/"), F.col("bronze_key")).alias("output_location"),
    )


def listing_gate(listing: DataFrame) -> DataFrame:
    """Gate objects of a bucket listing directly (no notification): size and extension tests."""
    path = describe_path(F.col("object_key"))
    size = F.col("size_bytes")
    reason = (
        F.when(size.isNull() | (size <= 0), F.lit(REASON_EMPTY))
        .when(size > MAX_FILE_BYTES, F.lit(REASON_TOO_LARGE))
        .when(~path["file_extension"].isin(*ACCEPTED_EXTENSIONS), F.lit(REASON_TYPE))
    )
    return listing.select(
        "object_key", path["source_system"].alias("source_system"), path["domain"].alias("domain"),
        "size_bytes", F.col("last_modified").alias("arrived_at"), reason.alias("reason"),
        key60(F.col("object_key")).alias("object_id"),
    )

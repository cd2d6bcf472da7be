"""Landing to Bronze: a batch of storage notifications becomes gated, described, landed files.

The landing job writes, under one output folder and there in a folder
`batch=<number>` for each batch:

* `bronze/<domain>/`: the accepted files' parsed rows with provenance, by `ingestion_date`,
* `metadata/`: one JSON provenance record per landed file, by `ingestion_date`,
* `lineage/`: one JSON lineage record per accepted file, by `lineage_year` and `lineage_month`,
* `lineage_events/`: the same records in the lineage-event shape,
* `dead_letters/`: rejected records with their reason,
* `accepted/`: the files of the batch, from which the other steps work,
* `ingested/`: the registry of landed objects, written last: it makes the batch count.

A batch that stops before its registry is complete is done again under the same
number, and every step replaces what the attempt before has left. `manifest/`
and `outcome/` (counts and status per notice) always hold the last run.

Parsed rows come from the Bronze tables (`_source_key` is the landed object's
key); `trialforge.sources.landing.read_landed_files` reads real landed files
of the four formats.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialforge.functions.columns import run_ts_literal, utc_date
from trialforge.operators import ingest as I
from trialforge.sources.storage import finished_folders, fresh_dir, read_written, write_json, write_parquet
from trialforge.sources.tables import BRONZE_TABLES, read_table

BRONZE_BUCKET = "trialdata-lake"


def manifest(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return I.landing_manifest(read_table(spark, tables_dir, "storage_notices"),
                              read_table(spark, tables_dir, "landing_objects"), run_ts)


def land_notices(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Run the landing job for all notices; return the manifest as written.

    Each object version (key and etag in the bucket's listing) lands once:
    redelivered notices add nothing, and a changed file lands again even at
    the same size. Each rejected record is reported once.
    """
    m = manifest(spark, tables_dir, run_ts)
    write_parquet(m, f"{out_dir}/manifest", mode="overwrite")
    m = read_written(spark, f"{out_dir}/manifest", m)
    write_json(I.ingestion_outcome(read_table(spark, tables_dir, "storage_notices"), m), f"{out_dir}/outcome", mode="overwrite")

    finished = finished_folders(spark, f"{out_dir}/ingested/batch=*")
    batch = f"batch={len(finished):06}"
    listing = read_table(spark, tables_dir, "landing_objects").select(F.col("object_key").alias("source_key"), "etag").distinct()
    first = Window.partitionBy("source_key", "etag").orderBy("event_time", "notice_id", "record_index")
    accepted = (m.filter(F.col("valid")).join(listing, "source_key").withColumn("_n", F.row_number().over(first))
                .filter(F.col("_n") == 1).drop("_n"))
    rejected = m.filter(~F.col("valid")).select("notice_id", "record_index", "source_key", "reason", "ingestion_id")
    if finished:
        accepted = accepted.join(spark.read.parquet(*finished), ["source_key", "etag"], "left_anti")
        reported = [path.replace("/ingested/", "/dead_letters/") for path in finished]
        rejected = rejected.join(spark.read.schema(rejected.schema).json(reported), ["notice_id", "record_index"], "left_anti")
    write_parquet(accepted, f"{out_dir}/accepted/{batch}")
    accepted = read_written(spark, f"{out_dir}/accepted/{batch}", accepted)
    if finished and accepted.isEmpty() and rejected.isEmpty():
        return m.select(*I.MANIFEST_COLUMNS)

    day = utc_date(run_ts_literal(run_ts))
    files = accepted.select(F.col("source_key").alias("_source_key"), "ingestion_id", "bronze_key", F.col("etag").alias("_etag"))
    for domain, table in BRONZE_TABLES.items():
        rows = read_table(spark, tables_dir, table).join(files, "_source_key").withColumn("ingestion_date", day)
        write_parquet(rows, f"{out_dir}/bronze/{domain.lower()}/{batch}", ["ingestion_date"])
    write_json(I.ingestion_metadata(accepted, run_ts), f"{out_dir}/metadata/{batch}", ["ingestion_date"], mode="overwrite")
    lineage = I.ingestion_lineage(accepted, run_ts)
    write_json(lineage, f"{out_dir}/lineage/{batch}", ["lineage_year", "lineage_month"], mode="overwrite")
    write_json(I.ingestion_lineage_events(lineage, BRONZE_BUCKET, run_ts), f"{out_dir}/lineage_events/{batch}", mode="overwrite")
    write_json(rejected, f"{out_dir}/dead_letters/{batch}", mode="overwrite")
    write_parquet(accepted.select("source_key", "etag", "ingestion_id", "size_bytes", "bronze_key"), f"{out_dir}/ingested/{batch}")
    return m.select(*I.MANIFEST_COLUMNS)


def landing_to_bronze(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_ts: datetime | None = None) -> DataFrame:
    """Decode, gate and describe every announced file and land the accepted ones in Bronze."""
    out = out_dir or fresh_dir(spark, "landing")
    return land_notices(spark, tables_dir, out, run_ts).orderBy("notice_id", "record_index")


def ingestion_outcome(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per notice: processed, successful and failed records and the status code; failed records
    go to a dead-letter table."""
    out = out_dir or fresh_dir(spark, "ingestion-outcome")
    m = manifest(spark, tables_dir)
    write_json(m.filter(~F.col("valid")).select("notice_id", "record_index", "source_key", "reason", "ingestion_id"),
               f"{out}/dead_letters", mode="append")
    return I.ingestion_outcome(read_table(spark, tables_dir, "storage_notices"), m).orderBy("notice_id")


def ingestion_lineage(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_ts: datetime | None = None) -> DataFrame:
    """Lineage records of accepted files, appended as JSON by year and month, and as lineage events."""
    out = out_dir or fresh_dir(spark, "ingestion-lineage")
    lineage = I.ingestion_lineage(manifest(spark, tables_dir, run_ts), run_ts)
    write_json(lineage, f"{out}/lineage", ["lineage_year", "lineage_month"], mode="append")
    write_json(I.ingestion_lineage_events(lineage, BRONZE_BUCKET, run_ts), f"{out}/lineage_events", mode="append")
    return lineage.orderBy("ingestion_id", "source_key")

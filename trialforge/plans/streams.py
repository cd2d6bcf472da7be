"""The streaming jobs replayed over the delivered tables.

Each function writes its table as files in order of arrival, runs the stream
over them until none is left, and returns what the stream has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialforge.operators.silver import SPECS
from trialforge.sources.storage import fresh_dir
from trialforge.sources.tables import BRONZE_TABLES, read_table
from trialforge.streaming.landing import LISTING_SCHEMA, landed_objects, rows_from_buckets, start_incremental_landing, store_by_file
from trialforge.streaming.metrics import start_streaming_domain_metrics, streamed_metrics
from trialforge.streaming.replay import write_in_arrival_order
from trialforge.streaming.silver import start_streaming_silver, streamed_silver

# A micro-batch takes the files of so many months, however many these are.
MONTHS_PER_BATCH = 4


def incremental_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every accepted object of the bucket listing once; one row per object with its Bronze row count."""
    run = fresh_dir(spark, "incremental-landing")
    listing = read_table(spark, sf_dir, "landing_objects").select(*LISTING_SCHEMA.fieldNames())
    files = write_in_arrival_order(listing, "last_modified", f"{run}/listing")
    bronze = {domain: store_by_file(read_table(spark, sf_dir, table), f"{run}/parsed/{table}") for domain, table in BRONZE_TABLES.items()}
    start_incremental_landing(
        spark, f"{run}/listing", rows_from_buckets(bronze), f"{run}/out", f"{run}/checkpoint", MONTHS_PER_BATCH * files
    ).awaitTermination()
    return landed_objects(spark, f"{run}/out")


def silver_as_rows_arrive(spark: SparkSession, sf_dir: str, domain: str) -> DataFrame:
    """Conform one domain's Bronze rows to Silver as they arrive."""
    run = fresh_dir(spark, f"streaming-silver-{domain.lower()}")
    rows = read_table(spark, sf_dir, BRONZE_TABLES[domain])
    files = write_in_arrival_order(rows, "_ingested_at", f"{run}/bronze")
    start_streaming_silver(
        spark, f"{run}/bronze", rows.schema, f"{run}/out", f"{run}/checkpoint", MONTHS_PER_BATCH * files, spec=SPECS[domain]
    ).awaitTermination()
    return streamed_silver(spark, f"{run}/out", SPECS[domain])


def streaming_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform lab results to Silver as they arrive."""
    return silver_as_rows_arrive(spark, sf_dir, "LB")


def streaming_silver_vs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform vital signs to Silver as they arrive."""
    return silver_as_rows_arrive(spark, sf_dir, "VS")


def streaming_domain_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Received and quarantined rows per domain and arrival day, kept up to date by one stream over all domains."""
    run = fresh_dir(spark, "streaming-metrics")
    sources, files = {}, {}
    for domain, table in BRONZE_TABLES.items():
        rows = read_table(spark, sf_dir, table)
        files[domain] = MONTHS_PER_BATCH * write_in_arrival_order(rows, "_ingested_at", f"{run}/{table}")
        sources[domain] = (f"{run}/{table}", rows.schema)
    start_streaming_domain_metrics(spark, sources, f"{run}/out", f"{run}/checkpoint", files).awaitTermination()
    return streamed_metrics(spark, f"{run}/out")

"""Pipeline jobs that write the layers: Bronze to Silver, Silver to Gold, and the full refresh.

Every job takes an output folder and a run time. Layers are overwritten per
partition, so rerunning a job with the same run time rewrites the same files
and adds nothing. Row counts come from `DataFrame.observe` during the write,
so no table is scanned twice just to be counted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import DEFAULT_RUN_TS
from trialforge.operators import gold, silver
from trialforge.operators import rules as R
from trialforge.operators.lineage import step_records
from trialforge.operators.privacy import erase_subjects
from trialforge.operators.rule_packs import rule_pack
from trialforge.plans.governance import gate_results
from trialforge.sources.storage import fresh_dir, read_written, write_json, write_parquet
from trialforge.sources.tables import BRONZE_TABLES, DOMAINS, read_optional, read_table

RUN_METRICS_SCHEMA = "job_name string, run_ts timestamp, environment string, dm_rows bigint, ae_rows bigint, " \
                     "vs_rows bigint, lb_rows bigint"


def _observed_write(df: DataFrame, path: str, partition_by: list[str] | None, name: str) -> int:
    obs = Observation(name)
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def write_silver_domain(spark: SparkSession, bronze: DataFrame, domain: str, out_dir: str,
                        run_ts: datetime | None = None) -> int:
    """Write one domain's Silver rows (by PROCESSING_DATE, overwriting) and its rejected rows with reasons."""
    spec = silver.SPECS[domain]
    n = _observed_write(silver.conform(bronze, spec, run_ts), f"{out_dir}/silver/{domain.lower()}",
                        ["PROCESSING_DATE"], f"silver_{domain.lower()}")
    write_parquet(silver.silver_rejects(bronze, spec, run_ts), f"{out_dir}/quarantine/{domain.lower()}",
                  ["PROCESSING_DATE"])
    return n


def silver_domain(spark: SparkSession, tables_dir: str, domain: str, out_dir: str | None = None,
                  run_ts: datetime | None = None) -> DataFrame:
    """Conform and write one Silver domain; return the rows as written, in Silver column order."""
    out = out_dir or fresh_dir(spark, f"silver-{domain.lower()}")
    bronze = read_table(spark, tables_dir, BRONZE_TABLES[domain])
    write_silver_domain(spark, bronze, domain, out, run_ts)
    cols = list(silver.SPECS[domain].columns) + ["PROCESSING_TS", "PROCESSING_DATE"]
    return read_silver(spark, f"{out}/silver/{domain.lower()}", bronze, domain).select(*cols)


def read_silver(spark: SparkSession, path: str, bronze: DataFrame, domain: str) -> DataFrame:
    """Read back one written Silver domain with its schema (an empty domain reads as empty)."""
    return read_written(spark, path, silver.conform(bronze, silver.SPECS[domain]))


def write_silver(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: datetime | None = None) -> dict[str, int]:
    """Conform each present Bronze domain and write Silver partitioned by PROCESSING_DATE.

    Rows the Silver filter drops go to `quarantine/<domain>` with their reason.
    An absent Bronze domain counts 0 and is skipped; any other failure raises.
    """
    counts: dict[str, int] = {}
    for domain in DOMAINS:
        bronze = read_optional(spark, tables_dir, BRONZE_TABLES[domain])
        if bronze is None:
            counts[domain] = 0
            continue
        counts[domain] = write_silver_domain(spark, bronze, domain, out_dir, run_ts)
    return counts


def bronze_to_silver(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     run_ts: datetime | None = None, job_name: str = "bronze_to_silver",
                     environment: str = "dev") -> DataFrame:
    """Write the four Silver domains and append one run-metrics record; return that record."""
    out = out_dir or fresh_dir(spark, "bronze-to-silver")
    ts = run_ts or DEFAULT_RUN_TS
    counts = write_silver(spark, tables_dir, out, ts)
    row = [(job_name, ts, environment, counts["DM"], counts["AE"], counts["VS"], counts["LB"])]
    metrics = spark.createDataFrame(row, RUN_METRICS_SCHEMA)
    write_json(metrics, f"{out}/run_metrics", mode="append")
    return metrics


class KeyCollisionError(RuntimeError):
    """Two natural keys of a dimension hashed to one surrogate key."""


def check_unique_keys(dim: DataFrame, key: str, natural: list[str]) -> None:
    """Fail when a surrogate key maps to more than one natural key."""
    clashes = dim.groupBy(key).agg(F.count_distinct(F.struct(*natural)).alias("n")).filter(F.col("n") > 1)
    if not clashes.isEmpty():
        raise KeyCollisionError(f"surrogate key collision in {key}")


def write_gold(spark: SparkSession, silver_frames: dict[str, DataFrame], out_dir: str,
               run_ts: datetime | None = None) -> dict[str, int]:
    """Write the six Gold tables from Silver; facts are built against the dimension as written."""
    counts: dict[str, int] = {}
    dim = gold.dim_subject(silver_frames["DM"], run_ts)
    counts["dim_subject"] = _observed_write(dim, f"{out_dir}/gold/dim_subject", None, "dim_subject")
    written_dim = read_written(spark, f"{out_dir}/gold/dim_subject", dim)
    check_unique_keys(written_dim, "subject_key", ["usubjid"])
    site = gold.dim_site(written_dim, run_ts)
    counts["dim_site"] = _observed_write(site, f"{out_dir}/gold/dim_site", None, "dim_site")
    check_unique_keys(read_written(spark, f"{out_dir}/gold/dim_site", site), "site_key", ["site_id", "country"])
    facts = {
        "fact_adverse_events": gold.fact_adverse_events(silver_frames["AE"], written_dim, run_ts),
        "fact_vital_signs": gold.fact_vital_signs(silver_frames["VS"], written_dim, run_ts),
        "fact_lab_results": gold.fact_lab_results(silver_frames["LB"], written_dim, run_ts),
    }
    for name, frame in facts.items():
        counts[name] = _observed_write(frame, f"{out_dir}/gold/{name}", None, name)
    counts["summary_subjects_by_site"] = _observed_write(
        gold.summary_subjects_by_site(written_dim, run_ts), f"{out_dir}/gold/summary_subjects_by_site", None, "summary"
    )
    return counts


def silver_to_gold(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   run_ts: datetime | None = None) -> DataFrame:
    """Build Silver from Bronze, then the Gold star schema from the written Silver; rows per table."""
    out = out_dir or fresh_dir(spark, "silver-to-gold")
    ts = run_ts or DEFAULT_RUN_TS
    write_silver(spark, tables_dir, out, ts)
    frames = {d: read_silver(spark, f"{out}/silver/{d.lower()}", read_table(spark, tables_dir, BRONZE_TABLES[d]), d)
              for d in DOMAINS}
    counts = write_gold(spark, frames, out, ts)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def write_layers(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: datetime,
                 requests: DataFrame | None = None) -> dict[str, int]:
    """Write every Silver and Gold table, without the subjects of approved `requests` when given; rows per table.

    The quarantine of rows that Silver drops is replaced too, so that no file of an earlier run keeps an erased subject.
    """
    counts, frames = {}, {}
    for domain in DOMAINS:
        bronze, name = read_table(spark, tables_dir, BRONZE_TABLES[domain]), domain.lower()
        without_erased = (lambda rows: rows) if requests is None else (lambda rows: erase_subjects(rows, requests))
        kept = without_erased(silver.conform(bronze, silver.SPECS[domain], run_ts))
        dropped = without_erased(silver.silver_rejects(bronze, silver.SPECS[domain], run_ts))
        write_parquet(dropped, f"{out_dir}/quarantine/{name}", ["PROCESSING_DATE"])
        counts[f"silver_{name}"] = _observed_write(kept, f"{out_dir}/silver/{name}", ["PROCESSING_DATE"], f"layer_{name}")
        frames[domain] = read_silver(spark, f"{out_dir}/silver/{name}", bronze, domain)
    counts |= write_gold(spark, frames, out_dir, run_ts)
    facts = [spark.read.parquet(f"{out_dir}/gold/{GOLD_TABLE_OF[d]}") for d in ("AE", "VS", "LB")]
    calendar = gold.dim_date(gold.fact_dates(*facts), read_table(spark, tables_dir, "holidays"))
    counts["dim_date"] = _observed_write(calendar, f"{out_dir}/gold/dim_date", None, "dim_date")
    return counts


def rebuild_with_erasure(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         run_ts: datetime | None = None) -> DataFrame:
    """Rebuild Silver and Gold without the subjects of approved erasure requests.

    The same erasure (ids trimmed and upper-cased, approved requests only)
    applies to every Silver domain before anything is written, so the
    dimensions and facts built from them hold no erased subject either.
    Returns the Silver demographics as written.
    """
    out = out_dir or fresh_dir(spark, "erasure-rebuild")
    write_layers(spark, tables_dir, out, run_ts or DEFAULT_RUN_TS, read_table(spark, tables_dir, "erasure_requests"))
    cols = list(silver.SPECS["DM"].columns) + ["PROCESSING_TS", "PROCESSING_DATE"]
    return read_silver(spark, f"{out}/silver/dm", read_table(spark, tables_dir, BRONZE_TABLES["DM"]), "DM").select(*cols)


def gold_erasure(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Build all layers, rebuild them in place without erased subjects, and report the rows removed per table."""
    out, ts = out_dir or fresh_dir(spark, "gold-erasure"), run_ts or DEFAULT_RUN_TS
    before = write_layers(spark, tables_dir, out, ts)
    after = write_layers(spark, tables_dir, out, ts, read_table(spark, tables_dir, "erasure_requests"))
    rows = [(name, "silver" if name.startswith("silver_") else "gold", n, n - after[name], after[name]) for name, n in before.items()]
    return spark.createDataFrame(rows, "table_name string, layer string, rows_before bigint, rows_removed bigint, rows_after bigint")


GOLD_TABLE_OF = {"DM": "dim_subject", "AE": "fact_adverse_events", "VS": "fact_vital_signs", "LB": "fact_lab_results"}


def study_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  run_ts: datetime | None = None, threshold: float = 0.05) -> DataFrame:
    """Contract gate, rule quarantine, Silver and Gold for all domains, with per-domain accounting.

    Files the contract gate quarantines are held back whole. The remaining
    rows run through the domain's rule pack; rows failing an error rule, and
    rows the Silver filter drops, are quarantined with their reasons. Silver
    and Gold are written from the rest. All outputs overwrite, so a rerun with
    the same inputs and run time leaves the same tables.
    """
    out = out_dir or fresh_dir(spark, "study-refresh")
    ts = run_ts or DEFAULT_RUN_TS
    gate = gate_results(spark, tables_dir, threshold)
    write_json(gate, f"{out}/contract_results", mode="overwrite")
    gate = spark.read.schema(gate.schema).json(f"{out}/contract_results")
    held = gate.filter(F.col("action") == "quarantine").select(F.col("object_key").alias("_source_key"), "domain")
    accounting = []
    silver_frames = {}
    for domain in DOMAINS:
        bronze = read_table(spark, tables_dir, BRONZE_TABLES[domain])
        held_files = held.filter(F.col("domain") == domain).select("_source_key", F.lit(True).alias("_held_file"))
        marked = bronze.join(held_files, "_source_key", "left")
        accepted = marked.filter(F.col("_held_file").isNull()).drop("_held_file")
        flagged, outcomes = R.flag_rows(accepted, rule_pack(domain))
        d = domain.lower()
        tagged = R.tag_failures(flagged, outcomes)
        write_parquet(tagged.filter(F.col("held")), f"{out}/quarantine/rules/{d}")
        clean_rows = tagged.filter(~F.col("held")).select(*bronze.columns)
        spec = silver.SPECS[domain]
        write_parquet(silver.silver_rejects(clean_rows, spec, ts), f"{out}/quarantine/silver/{d}")
        n_silver = _observed_write(silver.conform(clean_rows, spec, ts), f"{out}/silver/{d}", ["PROCESSING_DATE"],
                                   f"refresh_silver_{d}")
        silver_frames[domain] = read_silver(spark, f"{out}/silver/{d}", bronze, domain)
        counts = marked.agg(
            F.count_distinct(F.when(F.col("_held_file").isNull(), F.col("_source_key"))).alias("files"),
            F.count(F.when(F.col("_held_file").isNull(), F.lit(1))).alias("received"),
        ).first()
        n_held = gate.filter((F.col("domain") == domain) & (F.col("action") == "quarantine")).count()
        received = int(counts["received"])
        accounting.append((domain, int(counts["files"]), n_held, received, received - n_silver, n_silver))
    gold_counts = write_gold(spark, silver_frames, out, ts)
    steps = []
    for domain, _, _, received, rejected, kept in accounting:
        d = domain.lower()
        steps.append((f"validation:{d}", "validation", "job:study_refresh",
                      [(f"{tables_dir}/{BRONZE_TABLES[domain]}.parquet", "bronze", received)],
                      [(f"{out}/silver/{d}", "silver", kept), (f"{out}/quarantine/rules/{d}", "quarantine", rejected)],
                      rejected))
        steps.append((f"promotion:{d}", "promotion", "job:study_refresh", [(f"{out}/silver/{d}", "silver", kept)],
                      [(f"{out}/gold/{GOLD_TABLE_OF[domain]}", "gold", gold_counts[GOLD_TABLE_OF[domain]])], 0))
    write_json(step_records(spark, steps, ts), f"{out}/lineage", mode="overwrite")
    rows = [(d, fa, fq, rr, rq, sr, gold_counts[GOLD_TABLE_OF[d]]) for d, fa, fq, rr, rq, sr in accounting]
    schema = "domain string, files_accepted bigint, files_quarantined bigint, rows_received bigint, " \
             "rows_quarantined bigint, silver_rows bigint, gold_rows bigint"
    result = spark.createDataFrame(rows, schema)
    write_json(result.withColumn("run_ts", F.lit(ts).cast(T.TimestampType())), f"{out}/run_metrics", mode="overwrite")
    return result

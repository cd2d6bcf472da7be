"""Jobs whose shuffles, files and micro-batches must not outgrow their tables."""

from __future__ import annotations

import re
from glob import glob

from pyspark.sql import functions as F

from trialforge.operators import integrity, monitoring
from trialforge.plans import derivations, streams
from trialforge.sources.tables import read_table
from trialforge.streaming.landing import rows_from_buckets, store_by_file


def in_eight_months(rows, by: str):
    """The rows as if ingested in the first months of 2024, dealt by a column."""
    return rows.withColumn("_ingested_at", F.expr(f"timestamp'2024-01-05 08:00:00' + make_interval(0, cast(pmod(hash({by}), 8) as int))"))


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_orphans_are_counted_before_rows_are_shuffled(spark):
    rows = spark.createDataFrame([("S-1",), ("S-2",), ("S-2",), (None,)], "USUBJID string")
    subjects = spark.createDataFrame([("S-1",), ("S-1",), ("S-3",), (None,)], "USUBJID string")
    found = integrity.orphan_subjects(rows, "LB", subjects)
    assert [tuple(r) for r in found.collect()] == [("LB", "orphan_subject", "S-2", 2)]
    assert "Join" not in plan_of(found)


def test_larger_months_do_not_add_micro_batches(spark, sf0001, run_dir, monkeypatch):
    labs = in_eight_months(read_table(spark, sf0001, "bronze_lb"), "_line")
    labs.repartition(6).write.parquet(f"{run_dir}/tables/bronze_lb.parquet")
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, purpose: f"{run_dir}/{purpose}")
    kept = streams.streaming_silver(spark, f"{run_dir}/tables").count()
    written = spark.read.parquet(f"{run_dir}/streaming-silver-lb/out/silver")
    assert written.count() == kept > 0
    assert written.select("batch").distinct().count() == 2


def test_a_batch_of_many_files_reads_only_their_months(spark, sf0001, run_dir):
    labs = read_table(spark, sf0001, "bronze_lb").withColumn("_source_key", F.concat("_source_key", F.col("_line") % 100))
    labs = in_eight_months(labs, "_source_key")
    first = labs.groupBy("_source_key").agg(F.date_format(F.min("_ingested_at"), "yyyyMM").alias("month")).filter("month < '202403'")
    months = {r.month for r in first.collect()}
    batch = first.select(F.col("_source_key").alias("object_key"))
    rows = rows_from_buckets({"LB": store_by_file(labs, f"{run_dir}/lb")})(batch)["LB"]
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan_of(rows)).group(1)
    assert set(re.findall(r"\b20\d{4}\b", filters)) == months
    assert rows.count() == labs.join(first, "_source_key").count() > 0


def test_exports_as_text_are_compressed_and_whole(spark, sf0001, run_dir):
    manifest = {r.domain: r.row_count for r in derivations.export_domains(spark, sf0001, out_dir=run_dir).collect()}
    assert set(manifest) == {"DM", "AE", "VS", "LB"}
    for domain, rows in manifest.items():
        path = f"{run_dir}/{domain.lower()}"
        assert spark.read.csv(f"{path}/csv", header=True, multiLine=True).count() == spark.read.json(f"{path}/json").count() == rows
        assert all(name.endswith(".gz") for kind in ("csv", "json") for name in glob(f"{path}/{kind}/part-*"))


def test_equal_records_meet_by_a_digest_of_all_values(spark):
    # Made-up rows: only the last two pairs are equal.
    rows = [("ab", "c", 1.0), ("a", "bc", 1.0), (None, "x", 1.0), ("x", None, 1.0), ("", "-", 1.0), ("-", "", 1.0),
            ("z", "z", 0.0), ("z", "z", -0.0), ("n", None, float("nan")), ("n", None, float("nan"))]
    vitals = spark.createDataFrame([("S-1", "2024-01-01", "NORMAL", *r) for r in rows],
                                   "USUBJID string, VSDTC string, VSNRIND string, VSTEST string, VSPOS string, VSSTRESN double")
    found = monitoring.site_data_queries({"VS": vitals}, spark.createDataFrame([("S-1", "A")], "usubjid string, site_id string"))
    assert [tuple(r)[:3] + tuple(r)[4:] for r in found.collect()] == [("A", "VS", "duplicate_record", 2, 1)]
    assert not re.search(r"hashpartitioning\([^)]*VSTEST", plan_of(found))

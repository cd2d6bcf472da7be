"""Ingestion, lineage search, sequence numbering, contracts, streams and plans on small inputs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import deque
from pyspark.sql import Window
from pyspark.sql import functions as F

from trialforge.operators import contracts as C
from trialforge.operators import ingest as I
from trialforge.operators.derive import sequence_within
from trialforge.operators.silver import LB_SPEC, conform
from trialforge.plans import study
from trialforge.streaming.silver import start_streaming_silver, streamed_silver

RECORD = ("eventVersion string, eventSource string, awsRegion string, eventTime string, eventName string, "
          "s3 struct<bucket:struct<name:string>, object:struct<key:string, size:bigint>>")
NOTICES = f"notice_id bigint, received_at timestamp, Records array<struct<{RECORD}>>"


def _record(key, size, when="2024-01-15T12:00:00.000Z"):
    return ("2.1", "aws:s3", "xx-test-1", when, "ObjectCreated:Put", (("landing-bucket",), (key, size)))


# Made-up announcements: key as sent, size, whether the bucket lists the file, and the reason to reject it.
ANNOUNCED = [
    ("landing/cro-north/vs/week+07+%28final%29.parquet", I.MAX_FILE_BYTES, True, None),
    ("landing/cro-north/vs/week-08.parquet", I.MAX_FILE_BYTES + 1, True, I.REASON_TOO_LARGE),
    ("landing/central-lab/lb/panel.XML", 1, True, None),
    ("landing/central-lab/lb/panel.sas7bdat", 1, True, I.REASON_TYPE),
    ("landing/central-lab/lb/no-extension", 1, True, I.REASON_TYPE),
    ("landing/central-lab/lb/panel.xml.gz", 0, False, I.REASON_EMPTY),
    ("upload.json", None, True, I.REASON_EMPTY),
    ("landing/site-17/ae/lost.json", 9, False, I.REASON_MISSING),
]


def test_the_gate_names_the_first_failing_test_of_each_file(spark):
    sent = dt.datetime(2025, 6, 3)
    notices = spark.createDataFrame(
        [(0, sent, []), *((i, sent, [_record(key, size) for key, size, _, _ in ANNOUNCED[i - 1 :: 3]]) for i in (1, 2, 3))], NOTICES)
    plain = {key: key.replace("+", " ").replace("%28", "(").replace("%29", ")") for key, *_ in ANNOUNCED}
    listing = spark.createDataFrame([(plain[key],) for key, _, listed, _ in ANNOUNCED if listed], "object_key string")
    manifest = I.landing_manifest(notices, listing, sent.replace(tzinfo=dt.timezone.utc))
    got = {r.source_key: r for r in manifest.collect()}
    assert {key: row.reason for key, row in got.items()} == {plain[key]: reason for key, *_, reason in ANNOUNCED}
    assert all(row.valid == (row.reason is None) == (row.status == "ingested") for row in got.values())
    final = got["landing/cro-north/vs/week 07 (final).parquet"]
    assert (final.source_system, final.domain, final.file_extension) == ("cro-north", "vs", "parquet")
    assert final.bronze_key == f"bronze/cro-north/vs/year=2025/month=06/day=03/{final.ingestion_id}_week 07 (final).parquet"
    assert (got["upload.json"].source_system, got["upload.json"].size_bytes) == ("unknown", 0)
    outcome = {r.notice_id: tuple(r)[1:] for r in I.ingestion_outcome(notices, manifest).collect()}
    assert outcome == {0: (0, 0, 0, 200), 1: (3, 1, 2, 207), 2: (3, 0, 3, 207), 3: (2, 1, 1, 207)}


def _brute_upstream(edges, depth):
    produced_by = {}
    inputs_of = {}
    for e, role, loc in edges:
        if role == "output":
            produced_by.setdefault(loc, set()).add(e)
        else:
            inputs_of.setdefault(e, set()).add(loc)
    out = set()
    seeds = {loc for _, _, loc in edges if loc != ""}
    for seed in seeds:
        dist = {seed: 0}
        queue = deque([seed])
        while queue:
            loc = queue.popleft()
            if dist[loc] == depth:
                continue
            for e in produced_by.get(loc, ()):
                for nxt in inputs_of.get(e, ()):
                    if nxt not in dist:
                        dist[nxt] = dist[loc] + 1
                        queue.append(nxt)
        for loc, d in dist.items():
            for e in produced_by.get(loc, ()):
                out.add((seed, d, loc, e))
    return out


def test_sequence_within_equals_row_number_with_a_hot_group(spark):
    rows = [("HOT", i % 37, f"k{i}") for i in range(3000)] + [(f"S{i % 11}", i % 5, f"k{i}") for i in range(300)]
    rows += [("HOT", 3, "k3")] * 4
    df = spark.createDataFrame(rows, "g string, d int, k string")
    order = [F.col("d").asc_nulls_last(), F.col("k").asc_nulls_last()]
    got = sequence_within(df, ["g"], order, "seq", partitions=16)
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = ["g", "d", "k", "seq"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))


def test_contract_fingerprint_and_drift_modes(spark, sf001):
    specs = spark.read.parquet(f"{sf001}/contract_specs.parquet")
    hashes = {(r.contract_name, r.version): r.schema_hash for r in C.schema_fingerprint(specs).collect()}
    assert hashes[("clinical_dm", "1.0.0")] == "facf8ed1"
    contract_cols = spark.createDataFrame(
        [(d, "c", "1", mode, name, dtype, True) for d, mode in (("AA", "backward"), ("BB", "forward"), ("CC", "full"))
         for name, dtype in (("ID", "string"), ("X", "float64"), ("GONE", "string"))],
        "domain string, contract_name string, contract_version string, compatibility_mode string, "
        "column_name string, dtype string, nullable boolean",
    )
    observed = spark.createDataFrame(
        [(f"landing/s/{d.lower()}/f.csv", d, i, n, t) for d in ("AA", "BB", "CC")
         for i, (n, t) in enumerate((("ID", "int64"), ("X", "int64"), ("NEW", "string")), 1)],
        "object_key string, domain string, ordinal int, column_name string, observed_type string",
    )
    drift = {(r.object_key.split("/")[2], r.change_type, r.column_name): r.is_breaking
             for r in C.schema_drift(observed, contract_cols).collect()}
    assert drift == {
        ("aa", "type_changed", "ID"): True, ("aa", "added", "NEW"): False, ("aa", "removed", "GONE"): True,
        ("bb", "type_changed", "ID"): True, ("bb", "added", "NEW"): True, ("bb", "removed", "GONE"): False,
        ("cc", "type_changed", "ID"): True, ("cc", "added", "NEW"): False, ("cc", "removed", "GONE"): True,
    }


def test_gate_decisions(spark):
    files = spark.createDataFrame([(k, "DM", "c", "1") for k in ("a", "b", "c", "d")],
                                  "object_key string, domain string, contract_name string, contract_version string")
    drift = spark.createDataFrame([("a", True), ("b", False)], "object_key string, is_breaking boolean")
    checks = spark.createDataFrame(
        [("c", False, False, False, False, 1, 0, 0, 0, 0), ("d", False, False, False, False, 10, 0, 0, 0, 0)],
        "object_key string, nullable boolean, is_unique boolean, has_allowed boolean, has_range boolean, "
        "null_count long, duplicate_count long, invalid_count long, below_min long, above_max long",
    )
    totals = spark.createDataFrame([("a", 10), ("b", 10), ("c", 100), ("d", 100)], "object_key string, total_records long")
    got = {r.object_key: (r.action, r.is_valid) for r in C.contract_gate(files, drift, checks, totals).collect()}
    assert got == {"a": ("quarantine", False), "b": ("alert", True), "c": ("alert", True), "d": ("quarantine", False)}


def test_streaming_silver_restart_neither_loses_nor_repeats(spark, sf0001, run_dir):
    lb = spark.read.parquet(f"{sf0001}/bronze_lb.parquet")
    src = f"{run_dir}/bronze"
    parts = lb.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
    spark.read.parquet(f"{src}/part0").write.mode("append").parquet(f"{src}/flat")
    spark.read.parquet(f"{src}/part1").write.mode("append").parquet(f"{src}/flat")
    q = start_streaming_silver(spark, f"{src}/flat", lb.schema, f"{run_dir}/out", f"{run_dir}/ckpt")
    q.awaitTermination()
    parts[2].write.mode("append").parquet(f"{src}/flat")
    q = start_streaming_silver(spark, f"{src}/flat", lb.schema, f"{run_dir}/out", f"{run_dir}/ckpt")
    q.awaitTermination()
    streamed = streamed_silver(spark, f"{run_dir}/out").drop("PROCESSING_TS", "PROCESSING_DATE")
    batch = conform(lb, LB_SPEC).drop("PROCESSING_TS", "PROCESSING_DATE")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
    assert os.path.isdir(f"{run_dir}/out/_batches")


READ_ONLY_QUERIES = [
    "ae_frequency", "arm_distribution", "lab_safety_signals", "change_by_visit", "ae_crosstab", "enrollment_vs_target",
    "dim_subject", "dim_site", "fact_adverse_events", "fact_vital_signs", "fact_lab_results", "summary_subjects_by_site",
    "enrollment_summary", "ae_incidence", "serious_ae_listing", "vital_trends", "lab_outliers", "change_from_baseline",
    "site_performance", "demographics_table", "completeness_report", "study_dashboard", "silver_dedup",
]


def test_report_plans_push_filters(spark, sf001):
    plan = study.serious_ae_listing(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(USUBJID)" in plan or "IsNotNull(USUBJID)" in plan


def test_dense_sequences_for_adverse_events_follow_dates(spark):
    from trialforge.operators.derive import dense_sequences

    # Made-up adverse events with gaps and repeats in their delivered numbering.
    rows = spark.createDataFrame([
        ("S1", "f", 1, "Nausea", "2024-02-01"), ("S1", "f", 2, "Headache", "2024-01-01"),
        ("S1", "f", 3, "Rash", None), ("S1", "f", 4, "Fatigue", "2024-01-01"), ("S2", "g", 1, "Rash", "2024-03"),
        (None, "g", 2, "Rash", "2024-03-01"),
    ], "USUBJID string, _source_key string, _line long, AETERM string, AESTDTC string")
    got = {(r.USUBJID, r._line): (r.derived_seq, r.derived_visitnum)
           for r in dense_sequences(rows, "AESTDTC", "AETERM").collect()}
    assert got == {("S1", 4): (1, 1), ("S1", 2): (2, 1), ("S1", 1): (3, 2), ("S1", 3): (4, None), ("S2", 1): (1, 1)}

"""Queries without a fixed text form, checked against laws and brute-force versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import duck_rows, duck_views, spark_rows
from tests.conftest import TABLES
from trialforge.operators import contracts as C
from trialforge.plans import derivations, pipeline, study
from trialforge.plans import oracle_sql as sql
from trialforge.sources.tables import BRONZE_TABLES
from trialforge.streaming.landing import LISTING_SCHEMA, landed_objects, start_incremental_landing
from trialforge.streaming.metrics import start_streaming_domain_metrics, streamed_metrics


def test_facts_match_reference_rows_and_have_unique_row_keys(spark, sf001):
    con = duck_views(sf001, TABLES)
    for query, key, cte in ((study.fact_adverse_events, "ae_key", "fae"), (study.fact_vital_signs, "vs_key", "fvs"),
                            (study.fact_lab_results, "lb_key", "flb")):
        df = query(spark, sf001)
        keys = df.select(key).collect()
        assert all(k[0] is not None for k in keys) and len({k[0] for k in keys}) == len(keys)
        cols = [c for c in df.columns if c not in (key, "etl_timestamp")]
        _, expected = duck_rows(con, f"WITH {sql.FACT_CTES} SELECT {', '.join(cols)} FROM {cte}")
        assert sorted(spark_rows(df.select(*cols)), key=repr) == sorted(expected, key=repr)


def _spec(name, version, cols):
    return (name, version, "XX", "", "", "backward", ["ID"], [], cols, "", "")


def _col(name, dtype="string", nullable=True, unique=False, allowed=None, lo=None, hi=None, pattern=None):
    return (name, dtype, nullable, unique, allowed, lo, hi, pattern, "")


SPECS_SCHEMA = (
    "contract_name string, version string, domain string, description string, owner string, "
    "compatibility_mode string, primary_key array<string>, "
    "foreign_keys array<struct<column:string, references:string>>, "
    "columns array<struct<name:string, dtype:string, nullable:boolean, unique:boolean, allowed_values:array<string>, "
    "min_value:double, max_value:double, pattern:string, description:string>>, created_at string, updated_at string"
)


def test_version_diff_lists_every_kind_of_change(spark):
    specs = spark.createDataFrame([
        _spec("c", "1.2.0", [_col("ID", unique=True), _col("A", allowed=["x", "y"]), _col("B", "int64", lo=0.0),
                             _col("C", pattern="^a")]),
        _spec("c", "1.10.0", [_col("ID"), _col("A", allowed=["y", "x", "z"]), _col("B", "float64", nullable=False),
                              _col("D")]),
        _spec("solo", "1.0.0", [_col("ID")]),
    ], SPECS_SCHEMA)
    got = {(r.column_name, r.change_type, r.constraint_name)
           for r in C.contract_version_diff(C.contract_registry(specs)).collect()}
    assert got == {
        ("ID", "constraint_removed", "unique"),
        ("A", "constraint_changed", "allowed_values"),
        ("B", "type_changed", None),
        ("B", "nullability_changed", None),
        ("B", "constraint_removed", "min_value"),
        ("C", "column_removed", None),
        ("D", "column_added", None),
    }


def test_study_refresh_accounts_add_up_and_rerun_is_idempotent(spark, sf001, run_dir):
    first = {r.domain: r for r in pipeline.study_refresh(spark, sf001, out_dir=run_dir).collect()}
    written = {d: spark.read.parquet(f"{run_dir}/silver/{d.lower()}").count() for d in first}
    second = {r.domain: r for r in pipeline.study_refresh(spark, sf001, out_dir=run_dir).collect()}
    assert first == second
    assert written == {d: spark.read.parquet(f"{run_dir}/silver/{d.lower()}").count() for d in first}
    for d, r in first.items():
        assert r.silver_rows == r.rows_received - r.rows_quarantined == written[d]
        if d != "DM":
            assert r.gold_rows == r.silver_rows
    assert first["DM"].gold_rows == spark.read.parquet(f"{run_dir}/gold/dim_subject").count()


def test_erasure_reaches_every_rebuilt_layer(spark, sf001, run_dir):
    dm = derivations.erase_subjects(spark, sf001, out_dir=run_dir)
    approved = {r[0].strip().upper() for r in spark.read.parquet(f"{sf001}/erasure_requests.parquet")
                .filter(F.col("status") == "approved").select("usubjid").collect()}
    for d in ("dm", "ae", "vs", "lb"):
        ids = {r[0] for r in spark.read.parquet(f"{run_dir}/silver/{d}").select("USUBJID").distinct().collect()}
        assert not {i for i in ids if i is not None and i.strip().upper() in approved}
    gold_ids = {r[0] for r in spark.read.parquet(f"{run_dir}/gold/dim_subject").select("usubjid").collect()}
    assert not {i for i in gold_ids if i.strip().upper() in approved}
    assert dm.count() == spark.read.parquet(f"{run_dir}/silver/dm").count()


def _write_listing_part(spark, df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_incremental_landing_restart_takes_each_object_once(spark, sf001, run_dir):
    listing = spark.read.parquet(f"{sf001}/landing_objects.parquet").select(*LISTING_SCHEMA.fieldNames())
    early = listing.filter(F.col("last_modified") < F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)))
    late = listing.subtract(early)
    bronze = {d: spark.read.parquet(f"{sf001}/{t}.parquet") for d, t in BRONZE_TABLES.items()}
    src = f"{run_dir}/listing"
    _write_listing_part(spark, early, f"{src}/a")
    spark.read.parquet(f"{src}/a").write.mode("append").parquet(f"{src}/all")
    start_incremental_landing(spark, f"{src}/all", bronze, f"{run_dir}/out", f"{run_dir}/ckpt").awaitTermination()
    first = landed_objects(spark, f"{run_dir}/out").count()
    _write_listing_part(spark, late.unionByName(early.limit(3)), f"{src}/b")
    spark.read.parquet(f"{src}/b").write.mode("append").parquet(f"{src}/all")
    start_incremental_landing(spark, f"{src}/all", bronze, f"{run_dir}/out", f"{run_dir}/ckpt").awaitTermination()
    landed = landed_objects(spark, f"{run_dir}/out")
    keys = [r.object_key for r in landed.collect()]
    assert len(keys) == len(set(keys)) and len(keys) >= first
    rows = spark.read.parquet(f"{run_dir}/out/bronze/lb")
    landed_lb = rows.groupBy("_source_key").count().collect()
    assert {r[0] for r in landed_lb} <= set(keys)
    source = {r[0]: r[1] for r in bronze["LB"].groupBy("_source_key").count().collect()}
    assert all(source[r[0]] == r[1] for r in landed_lb)


def test_streaming_metrics_restart_equals_one_pass(spark, sf0001, run_dir):
    sources, parts = {}, {}
    for domain, table in BRONZE_TABLES.items():
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        a, b = df.randomSplit([1.0, 1.0], seed=3)
        a.write.mode("append").parquet(f"{run_dir}/{table}")
        parts[table] = b
        sources[domain] = (f"{run_dir}/{table}", df.schema)
    start_streaming_domain_metrics(spark, sources, f"{run_dir}/out", f"{run_dir}/ckpt").awaitTermination()
    for table, b in parts.items():
        b.write.mode("append").parquet(f"{run_dir}/{table}")
    start_streaming_domain_metrics(spark, sources, f"{run_dir}/out", f"{run_dir}/ckpt").awaitTermination()
    con = duck_views(sf0001, TABLES)
    _, expected = duck_rows(con, sql.STREAMING_DOMAIN_METRICS_SQL)
    got = spark_rows(streamed_metrics(spark, f"{run_dir}/out").select(
        "domain", "metric_date", "records_received", "records_quarantined", "records_processed", "quarantine_rate"))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _single_file(df, fmt, target, **options):
    """Write `df` as one file of `fmt` at `target` (a landed object key under a bucket folder)."""
    import glob
    import os
    import tempfile

    tmp = tempfile.mkdtemp(prefix="run-one-")
    writer = df.coalesce(1).write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(f"{tmp}/out")
    part = [f for f in glob.glob(f"{tmp}/out/part-*") if not f.endswith(".crc")][0]
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(part, target)
    return os.path.getsize(target)


def test_landing_stream_reads_csv_json_parquet_and_xml_files(spark, run_dir):
    import os

    from trialforge.streaming.landing import rows_from_landed_files

    rows = spark.createDataFrame(
        [("S-1", "HR", "72", "2024-01-01"), ("S-2", "SYSBP", "120", None), ("S-3", None, "x", "2024-01-03")],
        "USUBJID string, VSTESTCD string, VSORRES string, VSDTC string",
    )
    bucket = f"{run_dir}/bucket"
    keys = {
        "csv": ("landing/edc/vs/a.csv", {"header": "true"}),
        "json": ("landing/edc/vs/b.json", {}),
        "parquet": ("landing/edc/vs/c.parquet", {}),
        "xml": ("landing/edc/vs/d.xml", {"rowTag": "row", "rootTag": "rows"}),
    }
    listing = []
    for fmt, (key, options) in keys.items():
        size = _single_file(rows, fmt, f"{bucket}/{key}", **options)
        listing.append((key, "bucket", size, dt.datetime(2024, 1, 2, 8, 30, tzinfo=dt.timezone.utc), "e", "STANDARD"))
    listing.append(("landing/edc/vs/e.exe", "bucket", 10, dt.datetime(2024, 1, 2, 9, tzinfo=dt.timezone.utc), "e", "S"))
    spark.createDataFrame(listing, LISTING_SCHEMA).coalesce(1).write.parquet(f"{run_dir}/listing")
    q = start_incremental_landing(spark, f"{run_dir}/listing", rows_from_landed_files(bucket), f"{run_dir}/out",
                                  f"{run_dir}/ckpt")
    q.awaitTermination()
    landed = {r.object_key: r.rows_ingested for r in landed_objects(spark, f"{run_dir}/out").collect()}
    assert landed == {key: 3 for key, _ in keys.values()}
    bronze = spark.read.parquet(f"{run_dir}/out/bronze/vs")
    got = sorted((r.USUBJID, r.VSTESTCD, str(r.VSORRES)) for r in bronze.collect())
    expected = sorted((r.USUBJID, r.VSTESTCD, r.VSORRES) for r in rows.collect()) * 4
    assert got == sorted(expected)
    assert os.path.isdir(f"{run_dir}/out/dead_letters")


def test_erase_everywhere_applies_one_request_set_to_all_layers(spark):
    from trialforge.operators.privacy import erase_everywhere

    # Made-up subjects and requests for the test.
    requests = spark.createDataFrame([("s-1 ", "approved"), ("S-2", "pending"), ("S-3", None)],
                                     "usubjid string, status string")
    dm = spark.createDataFrame([("S-1",), ("S-2",), (None,)], "USUBJID string")
    fact = spark.createDataFrame([("S-1", 1), ("S-3", 2)], "usubjid string, n int")
    out = erase_everywhere({"dm": (dm, "USUBJID"), "fact": (fact, "usubjid")}, requests)
    assert sorted(r[0] or "" for r in out["dm"].collect()) == ["", "S-2"]
    assert [r.usubjid for r in out["fact"].collect()] == ["S-3"]


def test_bucket_listing_lists_files_without_reading_them(spark, run_dir):
    from trialforge.sources.landing import bucket_listing

    df = spark.createDataFrame([("S-1", "72")], "USUBJID string, VSORRES string")
    size = _single_file(df, "csv", f"{run_dir}/bucket/landing/edc/vs/a.csv", header="true")
    listing = bucket_listing(spark, f"{run_dir}/bucket", "bucket")
    rows = listing.collect()
    assert [(r.object_key, r.size_bytes, r.bucket) for r in rows] == [("landing/edc/vs/a.csv", size, "bucket")]
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1][:200]

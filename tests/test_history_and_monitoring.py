"""Subject history, delivery audit, site worklists, the analysis dataset and erasure across layers, on rows made up here."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import spark_rows
from trialforge.operators import history, monitoring, reports
from trialforge.plans import pipeline, streams, study
from trialforge.sources.tables import read_table

DM_SCHEMA = (
    "STUDYID string, DOMAIN string, USUBJID string, SUBJID string, SITEID string, AGE string, AGEU string, SEX string, RACE string, "
    "ETHNIC string, COUNTRY string, ARM string, ARMCD string, RFSTDTC string, RFENDTC string, _source_key string, _line long, "
    "_ingested_at timestamp"
)


def subject(day: int, line: int = 1, usubjid: str | None = "S-1", site: str | None = "A", age: str | None = "40", sex: str = "F"):
    return ("T", "DM", usubjid, "1", site, age, "YEARS", sex, None, None, "NLD", "PLACEBO", "P", "2024-01-01", None,
            f"file-{day}", line, datetime(2024, 1, day))


def test_history_has_a_version_per_change(spark):
    rows = [
        subject(1), subject(2), subject(3, site="B", age="41"), subject(3, 0, site="Z"), subject(4), subject(4),
        subject(5, age="999"), subject(2, usubjid=None), subject(9, usubjid="S-2", site=None), subject(9, 2, usubjid="S-2", site=None),
    ]
    found = history.subject_history(spark.createDataFrame(rows, DM_SCHEMA)).orderBy("USUBJID", "version")
    day = lambda d: datetime(2024, 1, d)
    assert [(r.USUBJID, r.version, r.SITEID, r.AGE, r.valid_from, r.valid_to, r.is_current, r.changed_columns) for r in found.collect()] == [
        ("S-1", 1, "A", 40, day(1), day(3), False, []),
        ("S-1", 2, "B", 41, day(3), day(4), False, ["AGE", "SITEID"]),
        ("S-1", 3, "A", 40, day(4), None, True, ["AGE", "SITEID"]),
        ("S-2", 1, None, 40, day(9), None, True, []),
    ]


def test_current_versions_are_the_deduplicated_records(spark, data_root):
    columns = ["USUBJID", *history.TRACKED_COLUMNS]
    for scale in ("sf0.01", "odd"):
        current = study.subject_history(spark, f"{data_root}/{scale}").filter("is_current").select(columns)
        assert sorted(map(str, spark_rows(current))) == sorted(map(str, spark_rows(study.silver_dedup(spark, f"{data_root}/{scale}").select(columns))))


def test_audit_names_every_gap(spark):
    notice = lambda key: {"s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 1}}, "eventTime": "2024-01-01"}
    notices = spark.createDataFrame(
        [(1, [notice("a+b.csv"), notice("a%20b.csv")]), (2, [notice("gone.csv"), notice(None)])],
        "notice_id long, Records array<struct<s3:struct<bucket:struct<name:string>,object:struct<key:string,size:long>>,eventTime:string>>",
    )
    listing = spark.createDataFrame(
        [(key, size, datetime(2024, 1, 1)) for key, size in (("a b.csv", 5), ("idle.csv", 5), ("notes.txt", 5))],
        "object_key string, size_bytes long, last_modified timestamp",
    )
    log = spark.createDataFrame(
        [(event, kind, [(place,)]) for event, kind, place in (
            ("e1", "ingestion", "s3://any/a b.csv"), ("e1", "ingestion", "s3://any/a b.csv"), ("e2", "ingestion", "s3://other/a b.csv"),
            ("e3", "promotion", "s3://any/lost.csv"), ("e4", "ingestion", "s3://any/unknown.csv"))],
        "event_id string, event_type string, input_assets array<struct<location:string>>",
    )
    loaded = spark.createDataFrame([subject(1), subject(2, age="-1")], DM_SCHEMA).withColumn(
        "_source_key", F.when(F.col("AGE") == "-1", "lost.csv").otherwise("a b.csv")
    )
    found = monitoring.delivery_audit(notices, listing, log, {"DM": loaded}).collect()
    assert {r.object_key: tuple(r)[1:] for r in found} == {
        "a b.csv": (2, True, 1, 1, 2, []),
        "gone.csv": (1, False, 0, 0, 0, ["missing"]),
        "idle.csv": (0, True, 0, 0, 0, ["not_loaded", "unannounced"]),
        "notes.txt": (0, True, 0, 0, 0, ["refused", "unannounced"]),
        "lost.csv": (0, False, 1, 0, 0, ["missing", "no_lineage", "rows_rejected", "unannounced"]),
    }


def test_site_worklist_counts_records_and_subjects(spark):
    dm = spark.createDataFrame([subject(1), subject(2), subject(3), subject(1, sex="X", usubjid="S-2"), subject(1, usubjid=None, site=None, sex="X")], DM_SCHEMA)
    labs = spark.createDataFrame(
        [("S-1", None, " high ", float("nan"), "f", 1, datetime(2024, 1, 1)), ("S-1", None, " high ", float("nan"), "g", 2, datetime(2024, 1, 2)),
         ("S-9", "2024-01-01", "odd", 1.0, "f", 3, datetime(2024, 1, 1)), (None, "2024-01-01", "LOW", 1.0, "f", 4, datetime(2024, 1, 1))],
        "USUBJID string, LBDTC string, LBNRIND string, LBSTRESN double, _source_key string, _line long, _ingested_at timestamp",
    ).withColumns({"LBTESTCD": F.lit("ALT"), "LBORNRLO": F.lit(1.0), "LBORNRHI": F.lit(2.0)})
    sites = spark.createDataFrame([("S-1", "A"), ("S-2", "A")], "usubjid string, site_id string")
    found = monitoring.site_data_queries({"DM": dm, "LB": labs}, sites).drop("resolution").collect()
    assert {tuple(r) for r in found} == {
        ("A", "DM", "duplicate_record", 2, 1), ("A", "DM", "invalid_term", 1, 1), (None, "DM", "invalid_term", 1, 0),
        ("A", "LB", "missing_collection_date", 2, 1), ("A", "LB", "out_of_range", 2, 1), ("A", "LB", "duplicate_record", 1, 1),
        (None, "LB", "out_of_range", 1, 0), (None, "LB", "invalid_term", 1, 1), ("A", "LB", "invalid_term", 2, 1),
    }


def test_analysis_values_against_baseline(spark):
    rows = [("ALT", 1, "BASELINE", 10.0), ("ALT", 1, "BASELINE", 20.0), ("ALT", 2, "BASELINE", 30.0), ("ALT", 0, "SCREENING", 25.0),
            ("ALT", 3, None, None), ("AST", 1, "BASELINE", 0.0), ("AST", 2, "WEEK 1", 5.0), ("HGB", 2, "WEEK 1", 5.0)]
    labs = spark.createDataFrame([("S-1", *r, "PLACEBO", 40, "F") for r in rows],
                                 "usubjid string, test_code string, visit_number int, visit_name string, result_value double, "
                                 "treatment_arm string, age int, sex string")
    found = reports.analysis_dataset({"LB": labs}).collect()
    values = {(r.test_code, r.visit_number): (r.analysis_value, r.baseline_value, r.change, r.pct_change, r.is_baseline) for r in found}
    assert values == {
        ("ALT", 1): (15.0, 20.0, -5.0, -25.0, True), ("ALT", 2): (30.0, 20.0, 10.0, 50.0, True), ("ALT", 0): (25.0, 20.0, 5.0, 25.0, False),
        ("ALT", 3): (None, 20.0, None, None, False), ("AST", 1): (0.0, 0.0, 0.0, None, True), ("AST", 2): (5.0, 0.0, 5.0, None, False),
        ("HGB", 2): (5.0, None, None, None, False),
    }


def test_erasure_reaches_every_layer(spark, data_root, run_dir):
    tables = f"{data_root}/odd"
    report = {r.table_name: r for r in pipeline.gold_erasure(spark, tables, run_dir).collect()}
    assert len(report) == 11 and report["silver_dm"].rows_removed > 0
    erased = {r.usubjid.strip().upper() for r in read_table(spark, tables, "erasure_requests").filter("status = 'approved'").collect()}
    for name, row in report.items():
        path = f"{run_dir}/silver/{name[7:]}" if row.layer == "silver" else f"{run_dir}/gold/{name}"
        left = spark.read.parquet(path)
        assert left.count() == row.rows_after == row.rows_before - row.rows_removed
        if "usubjid" in map(str.lower, left.columns):
            assert not erased & {r[0].strip().upper() for r in left.select("usubjid").distinct().collect() if r[0]}
    for domain in ("dm", "ae", "vs", "lb"):
        held = spark.read.parquet(f"{run_dir}/quarantine/{domain}").select("USUBJID").distinct().collect()
        assert not erased & {r[0].strip().upper() for r in held if r[0]}


def test_vital_signs_stream_to_silver(spark, sf0001):
    values = lambda rows: sorted(map(str, spark_rows(rows.drop("PROCESSING_TS", "PROCESSING_DATE"))))
    assert values(streams.streaming_silver_vs(spark, sf0001)) == values(study.silver_vs(spark, sf0001)) != []

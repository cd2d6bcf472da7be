"""Column helpers and the rule engine on small rows built here."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from trialforge.functions.columns import key60, lenient_date, round_half_up, text_to_int, utc_date
from trialforge.operators import rules as R
from trialforge.operators.rule_packs import rule_pack


def test_text_to_int_truncates_and_nulls_unreadable(spark):
    df = spark.createDataFrame([(" 45 ",), ("45.9",), ("-5.9",), ("unknown",), ("",), (None,), ("1e3",), ("NaN",)], "a string")
    got = [r[0] for r in df.select(text_to_int("a")).collect()]
    assert got == [45, 45, -5, None, None, None, 1000, None]


def test_lenient_date_accepts_partial_and_rejects_impossible(spark):
    texts = ["2024-03", "2024", "2024-1-5", "2024-01-05T09:30", "2024-01-05 10:00", "2024-02-30", "2024-13-01",
             "not done", "2024/01/05", None, " 2024-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 1, 5),
                   dt.date(2024, 1, 5), None, None, None, None, None, None]


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (2.345,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [1.01, -2.5, 2.35, None]


def test_key60_matches_duckdb_and_separates_nulls(spark):
    df = spark.createDataFrame([("A", None), (None, "A"), ("SITE1", "USA")], "a string, b string")
    keys = [r[0] for r in df.select(key60("a", "b")).collect()]
    assert len(set(keys)) == 3 and all(k >= 0 for k in keys)
    one = spark.createDataFrame([("KLN-301-SITE001-0001",)], "u string").select(key60("u")).first()[0]
    ref = duckdb.sql("SELECT CAST('0x' || substr(md5(coalesce('v' || 'KLN-301-SITE001-0001', 'n')), 1, 15) AS BIGINT)")
    assert one == ref.fetchall()[0][0]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _dm(spark, rows):
    return spark.createDataFrame(rows, "USUBJID string, AGE string, SEX string, ARM string, RFSTDTC string")


def _results(spark, df, domain):
    flagged, outcomes = R.flag_rows(df, rule_pack(domain))
    res = R.rule_results(flagged, outcomes)
    return {r.rule_name: r for r in res.collect()}, R.validation_summary(res).first()


def test_invalid_demographics_fail_expected_rules(spark):
    df = _dm(spark, [
        ("TRIAL7-020-0007", "61", "F", "PLACEBO", "2023-11-02"),
        ("TRIAL7-020-0007", "999", "f", None, "2023-11-02"),
        (None, "27", "unknown", "PLACEBO", "not done"),
        ("TRIAL7-021-0001", "-1", "U", "TREATMENT_LOW", "2023-12-30"),
    ])
    res, summary = _results(spark, df, "DM")
    assert [res[f"DM_00{i}"].records_failed for i in range(1, 7)] == [2, 1, 2, 1, 1, 1]
    assert (summary.total_checks, summary.passed_checks, summary.failed_checks) == (6, 0, 6)
    assert (summary.error_failures, summary.warning_failures, summary.status) == (5, 1, "failed")


def test_valid_demographics_pass(spark):
    df = _dm(spark, [("S1", "45", "M", "PLACEBO", "2024-1-5"), ("S2", "32", "F", "A", "2024-01-16T10:00"),
                     ("S3", "58", "U", "B", "2024-02-29")])
    res, summary = _results(spark, df, "DM")
    assert summary.status == "passed" and all(r.passed for r in res.values())


def test_sex_controlled_terms(spark):
    values = ["female", "f", "undifferentiated", "F ", "U", "2", "Mx", "M"]
    df = _dm(spark, [(f"S{i}", "40", v, "A", "2024-01-01") for i, v in enumerate(values)])
    flagged, outcomes = R.flag_rows(df, rule_pack("DM"))
    fails = {r.SEX: r[R.flag_name(outcomes[3].rule)] for r in flagged.collect()}
    assert [v for v in values if not fails[v]] == ["f", "undifferentiated", "U", "M"]


def test_single_rule_failures_and_statuses(spark):
    ae = spark.createDataFrame([("S1", "Headache", "EXTREME", "N", "2024-01-01", "2024-01-02")],
                               "USUBJID string, AETERM string, AESEV string, AESER string, AESTDTC string, AEENDTC string")
    res, summary = _results(spark, ae, "AE")
    assert [n for n, r in res.items() if not r.passed] == ["AE_003"] and summary.status == "failed"
    vs = spark.createDataFrame([("S1", "HR", "Heart Rate", 500.0, "HIGH"), ("S1", "hr", "Heart Rate", 900.0, None),
                                ("S1", "SYSBP", "Systolic", float("nan"), None)],
                               "USUBJID string, VSTESTCD string, VSTEST string, VSSTRESN double, VSNRIND string")
    res, summary = _results(spark, vs, "VS")
    assert [n for n, r in res.items() if not r.passed] == ["VS_004"] and res["VS_004"].records_failed == 1
    assert summary.status == "passed_with_warnings"
    lb = spark.createDataFrame([("S1", "ALT", "ALT", 30.0, "NORMAL", 100.0, 50.0)],
                               "USUBJID string, LBTESTCD string, LBTEST string, LBSTRESN double, LBNRIND string, "
                               "LBORNRLO double, LBORNRHI double")
    res, summary = _results(spark, lb, "LB")
    assert [n for n, r in res.items() if not r.passed] == ["LB_004"] and summary.status == "failed"


def test_empty_input_reports_zero_percentage(spark):
    df = _dm(spark, [])
    res, summary = _results(spark, df, "DM")
    assert all(r.records_checked == 0 and r.failure_percentage == 0.0 and r.passed for r in res.values())


def test_rule_that_cannot_run_fails_every_row_as_error(spark):
    df = spark.createDataFrame([("S1",), ("S1",), (None,)], "USUBJID string")
    flagged, outcomes = R.flag_rows(df, rule_pack("DM"))
    res = {r.rule_name: r for r in R.rule_results(flagged, outcomes).collect()}
    assert not res["DM_001"].raised and res["DM_001"].records_failed == 2
    assert not res["DM_002"].raised and res["DM_002"].records_failed == 1
    for name in ("DM_003", "DM_004", "DM_005", "DM_006"):
        assert res[name].raised and res[name].severity == "error" and res[name].records_failed == 3
        assert res[name].message


def test_quarantine_split_adds_up_to_input(spark):
    df = _dm(spark, [("S1", "45", "M", None, "2024-01-01"), ("S2", "200", "M", "A", "2024-01-01"),
                     ("S3", "40", "F", "A", "2024-01-01"), ("S3", "40", "F", "A", "2024-01-01")])
    flagged, outcomes = R.flag_rows(df, rule_pack("DM"))
    clean, bad = R.quarantine_split(flagged, outcomes)
    c, b = clean.collect(), bad.collect()
    assert len(c) + len(b) == 4
    assert {r.USUBJID: r.error_rules for r in b} == {"S2": ["DM_003"], "S3": ["DM_001"]}
    assert [r.warning_rules for r in c] == [["DM_005"]]


def test_failed_ids_keep_repeats_and_nulls_last_and_cut(spark):
    rows = [(f"S{i % 7:03d}",) for i in range(150)] + [(None,)] * 3
    df = spark.createDataFrame(rows, "USUBJID string")
    flagged, outcomes = R.flag_rows(df, [R.Rule("ANY", "every row fails", lambda d: F.lit(True))])
    got = R.failed_ids(flagged, outcomes, "USUBJID", 100).first()
    expected = sorted(r[0] for r in rows if r[0] is not None)[:100]
    assert got.failed_count == 153 and got.failed_ids == expected
    small = spark.createDataFrame([("B",), (None,), ("A",), ("A",)], "USUBJID string")
    flagged, outcomes = R.flag_rows(small, [R.Rule("ANY", "every row fails", lambda d: F.lit(True))])
    assert R.failed_ids(flagged, outcomes, "USUBJID", 100).first().failed_ids == ["A", "A", "B", None]


def test_study_day_skip_zero_convention(spark):
    from trialforge.operators.derive import study_days

    dim = spark.createDataFrame([("S1", dt.date(2024, 1, 10))], "usubjid string, enrollment_date date")
    rows = spark.createDataFrame([("k", 1, "S1", "2024-01-09"), ("k", 2, "S1", "2024-01-10"), ("k", 3, "S1", "2024-01-08")],
                                 "_source_key string, _line long, USUBJID string, AESTDTC string")
    plain = {r._line: r.study_day for r in study_days(rows, "AE", "AESTDTC", dim).collect()}
    skip = {r._line: r.study_day for r in study_days(rows, "AE", "AESTDTC", dim, skip_zero=True).collect()}
    assert plain == {1: 0, 2: 1, 3: -1} and skip == {1: -1, 2: 1, 3: -2}


def test_read_domain_files_keeps_csv_as_text(spark, run_dir):
    from trialforge.sources.tables import read_domain_files

    (spark.createDataFrame([("S1", "045"), ("S2", " 45 ")], "USUBJID string, AGE string").coalesce(1).write
     .option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{run_dir}/dm.csv"))
    df = read_domain_files(spark, f"{run_dir}/dm.csv")
    assert dict(df.dtypes)["AGE"] == "string" and sorted(r.AGE for r in df.collect()) == [" 45 ", "045"]

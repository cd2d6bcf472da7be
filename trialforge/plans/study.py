"""Silver, Gold and study-report queries over a folder of delivered tables.

Each function takes a Spark session and the folder holding the Bronze tables,
and returns a lazy DataFrame. The run time defaults to a fixed instant so that
results repeat; jobs that write pass their own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialforge.operators import gold, history, monitoring, reports, silver
from trialforge.plans import pipeline
from trialforge.plans.layers import StudyLayers
from trialforge.sources.storage import fresh_dir, read_written, write_parquet
from trialforge.sources.tables import DOMAINS


def silver_dm(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
              out_dir: str | None = None) -> DataFrame:
    """Typed Silver demographics (integer age, upper-case sex and race, plausible subjects only),
    written by processing date with dropped rows quarantined; returns the rows as written."""
    return pipeline.silver_domain(spark, tables_dir, "DM", out_dir, run_ts)


def silver_ae(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
              out_dir: str | None = None) -> DataFrame:
    """Typed Silver adverse events (integer sequence, upper-case severity and seriousness), written
    by processing date with dropped rows quarantined; returns the rows as written."""
    return pipeline.silver_domain(spark, tables_dir, "AE", out_dir, run_ts)


def silver_vs(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
              out_dir: str | None = None) -> DataFrame:
    """Typed Silver vital signs (integer sequence and visit, numeric result with NaN as null),
    written by processing date; returns the rows as written."""
    return pipeline.silver_domain(spark, tables_dir, "VS", out_dir, run_ts)


def silver_lb(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
              out_dir: str | None = None) -> DataFrame:
    """Typed Silver lab results (integer sequence and visit, numeric result and limits), written by
    processing date; returns the rows as written."""
    return pipeline.silver_domain(spark, tables_dir, "LB", out_dir, run_ts)


def silver_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current demographics row per subject, the latest delivery winning."""
    return silver.silver_dedup(StudyLayers(spark, tables_dir).bronze("DM"))


def subject_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each subject's demographics record, with its validity period and changed columns."""
    return history.subject_history(StudyLayers(spark, tables_dir).bronze("DM"))


def dim_subject(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Subject dimension with parsed enrolment dates and a stable surrogate key."""
    return StudyLayers(spark, tables_dir, run_ts).dim_subject


def dim_site(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Site dimension: distinct site and country pairs with a stable surrogate key."""
    return StudyLayers(spark, tables_dir, run_ts).dim_site


def fact_adverse_events(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Adverse-event fact with parsed dates and duration, keeping events of unknown subjects."""
    return StudyLayers(spark, tables_dir, run_ts).fact_adverse_events()


def fact_vital_signs(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Vital-signs fact linked to the subject dimension."""
    return StudyLayers(spark, tables_dir, run_ts).fact_vital_signs()


def fact_lab_results(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Lab fact with range limits and flag, linked to the subject dimension."""
    return StudyLayers(spark, tables_dir, run_ts).fact_lab_results()


def summary_subjects_by_site(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Subjects per site and arm with age statistics."""
    return gold.summary_subjects_by_site(StudyLayers(spark, tables_dir, run_ts).dim_subject, run_ts)


def dim_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calendar dimension over every fact date with weekday, weekend and holiday countries.

    Writes the calendar, the three facts keyed with `date_key` and
    `site_key`, and the sites with their region under `out_dir`, and returns
    the calendar as written.
    """
    out = out_dir or fresh_dir(spark, "dim-date")
    layers, facts = StudyLayers(spark, tables_dir), []
    for name, build, domain, date_column in (
        ("fact_adverse_events", gold.fact_adverse_events, "AE", "start_date"),
        ("fact_vital_signs", gold.fact_vital_signs, "VS", "measurement_date"),
        ("fact_lab_results", gold.fact_lab_results, "LB", "collection_date"),
    ):
        fact = build(layers.silver(domain), layers.dim_subject, layers.run_ts, subject_columns=("site_id", "country"))
        keyed = gold.with_date_and_site_keys(fact, date_column)
        write_parquet(keyed, f"{out}/{name}_keyed")
        facts.append(read_written(spark, f"{out}/{name}_keyed", keyed))
    calendar = gold.dim_date(gold.fact_dates(*facts), layers.table("holidays"))
    write_parquet(calendar, f"{out}/dim_date")
    write_parquet(gold.sites_with_region(layers.dim_site, layers.table("site_targets")), f"{out}/dim_site")
    return read_written(spark, f"{out}/dim_date", calendar).select(*calendar.columns)


def enrollment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment by site and arm: subjects, ages, sexes and first and last enrolment."""
    return reports.enrollment_summary(StudyLayers(spark, tables_dir).dim_subject)


def ae_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adverse-event incidence by arm, term and severity for groups of three or more events."""
    layers = StudyLayers(spark, tables_dir)
    return reports.ae_incidence(layers.subject_events("AE"), layers.dim_subject)


def ae_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adverse-event frequency by arm, term and severity, most frequent first."""
    return reports.ae_frequency(StudyLayers(spark, tables_dir).subject_events("AE"))


def serious_ae_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serious adverse events, latest start first."""
    return reports.serious_ae_listing(StudyLayers(spark, tables_dir).subject_events("AE"))


def vital_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blood-pressure and heart-rate statistics by arm, test and visit."""
    return reports.vital_trends(StudyLayers(spark, tables_dir).subject_events("VS"))


def lab_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 lab results furthest outside their normal range."""
    return reports.lab_outliers(StudyLayers(spark, tables_dir).subject_events("LB"))


def change_from_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blood-pressure change from baseline to end of treatment by arm."""
    layers = StudyLayers(spark, tables_dir)
    return reports.change_from_baseline(layers.fact_vital_signs(row_keys=False), layers.dim_subject)


def site_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment, enrolment rate, adverse events and completion per site."""
    layers = StudyLayers(spark, tables_dir)
    return reports.site_performance(layers.dim_site, layers.dim_subject, layers.fact_adverse_events(row_keys=False))


def demographics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline demographics by arm plus a total row."""
    return reports.demographics_table(StudyLayers(spark, tables_dir).dim_subject)


def completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each Gold table."""
    layers = StudyLayers(spark, tables_dir)
    return reports.completeness_report(
        layers.dim_subject,
        layers.fact_adverse_events(row_keys=False),
        layers.fact_vital_signs(row_keys=False),
        layers.fact_lab_results(row_keys=False),
    )


def study_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row study dashboard."""
    layers = StudyLayers(spark, tables_dir)
    return reports.study_dashboard(
        layers.dim_subject,
        layers.fact_adverse_events(row_keys=False),
        layers.fact_vital_signs(row_keys=False),
        layers.fact_lab_results(row_keys=False),
    )


def arm_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects per treatment arm and their share: the randomisation balance check."""
    return reports.arm_distribution(StudyLayers(spark, tables_dir).dim_subject)


def lab_safety_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects per arm with liver, kidney or anaemia lab signals."""
    layers = StudyLayers(spark, tables_dir)
    return reports.lab_safety_signals(layers.subject_events("LB", ("treatment_arm",)), layers.dim_subject)


def change_by_visit(spark: SparkSession, tables_dir: str, tests: tuple[str, ...] = ("SYSBP", "DIABP")) -> DataFrame:
    """Mean value and change from baseline per test, visit and arm, with the difference from placebo."""
    return reports.change_by_visit(StudyLayers(spark, tables_dir).subject_events("VS", ("treatment_arm",)), tests)


def ae_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safety cross-tabulation with one column per arm."""
    return reports.ae_crosstab(StudyLayers(spark, tables_dir).subject_events("AE", ("treatment_arm",)))


def enrollment_vs_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment at each site against its target."""
    layers = StudyLayers(spark, tables_dir)
    return reports.enrollment_vs_target(layers.dim_subject, layers.table("site_targets"))


def analysis_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital-sign and lab values per subject, test and visit, with baseline and change."""
    layers = StudyLayers(spark, tables_dir)
    return reports.analysis_dataset({d: layers.subject_events(d, ("treatment_arm", "age", "sex")) for d in ("VS", "LB")})


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file from announcement to Silver, with every gap named."""
    layers = StudyLayers(spark, tables_dir)
    return monitoring.delivery_audit(
        layers.table("storage_notices"), layers.table("landing_objects"), layers.table("lineage_log"),
        {d: layers.bronze(d) for d in DOMAINS},
    )


def site_data_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data-cleaning worklist of every site: issues with their records, subjects and resolution."""
    layers = StudyLayers(spark, tables_dir)
    return monitoring.site_data_queries({d: layers.bronze(d) for d in DOMAINS}, layers.dim_subject)

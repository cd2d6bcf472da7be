"""Silver to Gold: the study star schema.

Dimensions carry stable surrogate keys hashed from their natural key (60 bits
of MD5, so keys repeat across runs and across engines). Facts are left joins
of Silver rows to `dim_subject` on the subject id; orphan rows keep a null
`subject_key`. The join is left to Spark's adaptive planner: it broadcasts the
dimension when its measured size is small and otherwise shuffles, splitting
skewed subjects.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import key60, lenient_date, run_ts_literal

SILVER_DM_SURVIVOR_ORDER = (
    "STUDYID", "DOMAIN", "SUBJID", "SITEID", "AGE", "AGEU", "SEX", "RACE", "ETHNIC",
    "COUNTRY", "ARM", "ARMCD", "RFSTDTC", "RFENDTC", "PROCESSING_DATE",
)

DIM_SUBJECT_RENAMES = (
    ("STUDYID", "study_id"),
    ("SUBJID", "subject_id"),
    ("SITEID", "site_id"),
    ("AGE", "age"),
    ("SEX", "sex"),
    ("RACE", "race"),
    ("ETHNIC", "ethnicity"),
    ("COUNTRY", "country"),
    ("ARM", "treatment_arm"),
    ("ARMCD", "treatment_arm_code"),
)


def _nulls_last(c: str) -> Column:
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def dim_subject(silver_dm: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One current row per subject with parsed dates and a stable surrogate key.

    The survivor has the latest processing time, then the smallest remaining
    Silver values in column order, nulls last. A grouped `min` over a struct
    picks it with map-side partial aggregation instead of a sort per subject.
    """
    order = F.struct(
        (-F.unix_micros(F.col("PROCESSING_TS"))).alias("t"),
        *[_nulls_last(c).alias(f"c{i}") for i, c in enumerate(SILVER_DM_SURVIVOR_ORDER)],
        F.struct(*[F.col(c) for c, _ in DIM_SUBJECT_RENAMES], "RFSTDTC", "RFENDTC").alias("row"),
    )
    best = silver_dm.groupBy("USUBJID").agg(F.min(order).alias("w"))
    rfst = F.col("w.row.RFSTDTC")
    rfen = F.col("w.row.RFENDTC")
    return best.select(
        key60(F.col("USUBJID")).alias("subject_key"),
        F.col("USUBJID").alias("usubjid"),
        *[F.col(f"w.row.{src}").alias(dst) for src, dst in DIM_SUBJECT_RENAMES],
        lenient_date(rfst).alias("enrollment_date"),
        lenient_date(rfen).alias("end_date"),
        run_ts_literal(run_ts).alias("etl_timestamp"),
    ).select(
        "subject_key", "usubjid", "study_id", "subject_id", "site_id", "age", "sex", "race",
        "ethnicity", "country", "treatment_arm", "treatment_arm_code", "enrollment_date",
        "end_date", "etl_timestamp",
    )


def dim_site(dim_subject_df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Distinct (site_id, country) pairs with a stable surrogate key; nulls are values."""
    pairs = dim_subject_df.select("site_id", "country").distinct()
    return pairs.select(
        key60(F.col("site_id"), F.col("country")).alias("site_key"),
        "site_id",
        "country",
        run_ts_literal(run_ts).alias("etl_timestamp"),
    )


def _subject_keys(dim: DataFrame, subject_columns: tuple[str, ...] = ()) -> DataFrame:
    return dim.select("usubjid", "subject_key", *subject_columns)


def fact_adverse_events(silver_ae: DataFrame, dim: DataFrame, run_ts: datetime | None = None,
                        row_keys: bool = True, subject_columns: tuple[str, ...] = (),
                        how: str = "left") -> DataFrame:
    """One row per Silver event with parsed dates and duration; unknown subjects keep a null key.

    `subject_columns` carries dimension columns through the same join, and
    `how="inner"` keeps only events of known subjects, which is what reports
    over "fact joined to dim_subject" need, in one join instead of two.
    """
    events = silver_ae.select(
        F.col("USUBJID").alias("usubjid"),
        F.col("AESEQ").alias("ae_sequence"),
        F.col("AETERM").alias("ae_term"),
        F.col("AEDECOD").alias("ae_preferred_term"),
        F.col("AEBODSYS").alias("body_system"),
        F.col("AESEV").alias("severity"),
        F.col("AESER").alias("is_serious"),
        F.col("AEREL").alias("relationship"),
        F.col("AEOUT").alias("outcome"),
        lenient_date("AESTDTC").alias("start_date"),
        lenient_date("AEENDTC").alias("end_date"),
    ).withColumn("duration_days", F.datediff("end_date", "start_date").cast(T.IntegerType()))
    joined = events.join(_subject_keys(dim, subject_columns), "usubjid", how)
    cols = [
        "subject_key", "usubjid", "ae_sequence", "ae_term", "ae_preferred_term", "body_system",
        "severity", "is_serious", "relationship", "outcome", "start_date", "end_date", "duration_days",
    ]
    out = joined.select(*cols, run_ts_literal(run_ts).alias("etl_timestamp"), *subject_columns)
    if row_keys:
        out = out.select(F.monotonically_increasing_id().alias("ae_key"), "*")
    return out


def fact_vital_signs(silver_vs: DataFrame, dim: DataFrame, run_ts: datetime | None = None,
                     row_keys: bool = True, subject_columns: tuple[str, ...] = (),
                     how: str = "left") -> DataFrame:
    """One row per Silver vital-sign measurement, linked to the subject dimension."""
    rows = silver_vs.select(
        F.col("USUBJID").alias("usubjid"),
        F.col("VSTESTCD").alias("test_code"),
        F.col("VSTEST").alias("test_name"),
        F.col("VSSTRESN").alias("result_value"),
        F.col("VSSTRESU").alias("result_unit"),
        F.col("VSNRIND").alias("normal_range_indicator"),
        F.col("VISITNUM").alias("visit_number"),
        F.col("VISIT").alias("visit_name"),
        lenient_date("VSDTC").alias("measurement_date"),
    )
    joined = rows.join(_subject_keys(dim, subject_columns), "usubjid", how)
    cols = [
        "subject_key", "usubjid", "test_code", "test_name", "result_value", "result_unit",
        "normal_range_indicator", "visit_number", "visit_name", "measurement_date",
    ]
    out = joined.select(*cols, run_ts_literal(run_ts).alias("etl_timestamp"), *subject_columns)
    if row_keys:
        out = out.select(F.monotonically_increasing_id().alias("vs_key"), "*")
    return out


def fact_lab_results(silver_lb: DataFrame, dim: DataFrame, run_ts: datetime | None = None,
                     row_keys: bool = True, subject_columns: tuple[str, ...] = (),
                     how: str = "left") -> DataFrame:
    """One row per Silver lab result with range limits, linked to the subject dimension."""
    rows = silver_lb.select(
        F.col("USUBJID").alias("usubjid"),
        F.col("LBTESTCD").alias("test_code"),
        F.col("LBTEST").alias("test_name"),
        F.col("LBSTRESN").alias("result_value"),
        F.col("LBSTRESU").alias("result_unit"),
        F.col("LBNRIND").alias("normal_range_indicator"),
        F.col("LBORNRLO").alias("normal_range_low"),
        F.col("LBORNRHI").alias("normal_range_high"),
        F.col("VISITNUM").alias("visit_number"),
        F.col("VISIT").alias("visit_name"),
        lenient_date("LBDTC").alias("collection_date"),
    )
    joined = rows.join(_subject_keys(dim, subject_columns), "usubjid", how)
    cols = [
        "subject_key", "usubjid", "test_code", "test_name", "result_value", "result_unit",
        "normal_range_indicator", "normal_range_low", "normal_range_high", "visit_number",
        "visit_name", "collection_date",
    ]
    out = joined.select(*cols, run_ts_literal(run_ts).alias("etl_timestamp"), *subject_columns)
    if row_keys:
        out = out.select(F.monotonically_increasing_id().alias("lb_key"), "*")
    return out


def summary_subjects_by_site(dim: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Subjects per site and arm with unrounded mean, minimum and maximum age."""
    return dim.groupBy("site_id", "treatment_arm").agg(
        F.count(F.lit(1)).alias("subject_count"),
        F.avg("age").cast(T.DoubleType()).alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    ).withColumn("etl_timestamp", run_ts_literal(run_ts))


def fact_dates(fact_ae: DataFrame, fact_vs: DataFrame, fact_lb: DataFrame) -> DataFrame:
    """Every non-null date any fact refers to, one column `d`."""
    return (
        fact_ae.select(F.col("start_date").alias("d"))
        .unionByName(fact_ae.select(F.col("end_date").alias("d")))
        .unionByName(fact_vs.select(F.col("measurement_date").alias("d")))
        .unionByName(fact_lb.select(F.col("collection_date").alias("d")))
        .filter(F.col("d").isNotNull())
    )


def dim_date(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar from the earliest to the latest date, gaps included, with holiday countries.

    The range comes from one global min/max aggregate; the calendar has one row
    per day of that span, so its size is bounded by the study calendar, not by
    the data volume.
    """
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("calendar_date")
    )
    by_day = holidays.groupBy(F.col("holiday_date").alias("calendar_date")).agg(
        F.sort_array(F.collect_set("country")).alias("holiday_countries")
    )
    d = F.col("calendar_date")
    out = days.join(by_day, "calendar_date", "left").select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType()).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.size(F.coalesce("holiday_countries", F.array().cast("array<string>"))) > 0).alias("is_holiday"),
        F.coalesce("holiday_countries", F.array().cast("array<string>")).alias("holiday_countries"),
    )
    return out


def date_key(c: Column | str) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def with_date_and_site_keys(fact: DataFrame, date_column: str) -> DataFrame:
    """Add `date_key` and `site_key` to a fact built with the subject columns `site_id` and `country`, which they replace."""
    site = F.when(F.col("subject_key").isNotNull(), key60(F.col("site_id"), F.col("country")))
    return fact.withColumn("date_key", date_key(date_column)).withColumn("site_key", site).drop("site_id", "country")


def sites_with_region(dim_site_df: DataFrame, targets: DataFrame) -> DataFrame:
    """The site dimension with each site's region from the site reference table (null when unknown)."""
    regions = targets.select("site_id", "region").dropDuplicates(["site_id"])
    return dim_site_df.join(regions, "site_id", "left").select("site_key", "site_id", "country", "region",
                                                                "etl_timestamp")

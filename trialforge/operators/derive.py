"""SDTM derivations: identifiers, study days, sequence numbers, range flags, standard units, AE coding.

Row-level derivations are projections. Per-subject numbering is the one
place where a naive window would gather a subject's rows in one task; it is
computed with `sequence_within`, which range-partitions on the ordering and
adds per-partition offsets, so even a subject with a third of all rows is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import lenient_date, round_half_up, strip_text, text_to_decimal, to_double
from trialforge.sources.storage import cut_lineage

# Arm codes for the study's three planned arms; other arms use their first 5 characters.
ARM_CODES = (("PLACEBO", "PBO"), ("TREATMENT_LOW", "TRT_L"), ("TREATMENT_HIGH", "TRT_H"))

# Lab test dictionary: code, standard unit, normal low, normal high, decimals of the standard value.
LAB_TEST_DICTIONARY = (
    ("ALT", "U/L", 7.0, 56.0, 1),
    ("AST", "U/L", 10.0, 40.0, 1),
    ("CREAT", "mg/dL", 0.7, 1.3, 2),
    ("GLUC", "mg/dL", 70.0, 100.0, 1),
    ("HGB", "g/dL", 12.0, 17.5, 1),
    ("WBC", "10^9/L", 4.5, 11.0, 1),
    ("PLT", "10^9/L", 150.0, 400.0, 1),
    ("SODIUM", "mmol/L", 136.0, 145.0, 1),
    ("POTASSIUM", "mmol/L", 3.5, 5.0, 1),
    ("CHOL", "mg/dL", 0.0, 200.0, 1),
)

# Vital-sign dictionary: code, standard unit, normal low, normal high, decimals of the standard value.
VITAL_SIGN_DICTIONARY = (
    ("HR", "beats/min", 60.0, 100.0, 0),
    ("SYSBP", "mmHg", 90.0, 140.0, 0),
    ("DIABP", "mmHg", 60.0, 90.0, 0),
    ("TEMP", "C", 36.1, 37.2, 1),
    ("RESP", "breaths/min", 12.0, 20.0, 0),
    ("WEIGHT", "kg", 50.0, 120.0, 1),
    ("HEIGHT", "cm", 150.0, 195.0, 1),
)

# Adverse-event term to body system (terms compared trimmed and ignoring case).
AE_BODY_SYSTEMS = (
    ("Headache", "NERVOUS SYSTEM DISORDERS"),
    ("Dizziness", "NERVOUS SYSTEM DISORDERS"),
    ("Nausea", "GASTROINTESTINAL DISORDERS"),
    ("Diarrhea", "GASTROINTESTINAL DISORDERS"),
    ("Constipation", "GASTROINTESTINAL DISORDERS"),
    ("Fatigue", "GENERAL DISORDERS"),
    ("Peripheral edema", "GENERAL DISORDERS"),
    ("Insomnia", "PSYCHIATRIC DISORDERS"),
    ("Anxiety", "PSYCHIATRIC DISORDERS"),
    ("Depression", "PSYCHIATRIC DISORDERS"),
    ("Rash", "SKIN AND SUBCUTANEOUS TISSUE DISORDERS"),
    ("Back pain", "MUSCULOSKELETAL DISORDERS"),
    ("Arthralgia", "MUSCULOSKELETAL DISORDERS"),
    ("Upper respiratory infection", "INFECTIONS AND INFESTATIONS"),
    ("Hypertension", "VASCULAR DISORDERS"),
)

# Outcomes after which an adverse event keeps its end date.
RESOLVED_OUTCOMES = ("RECOVERED/RESOLVED", "RECOVERED/RESOLVED WITH SEQUELAE")


def _map(pairs: Sequence[tuple]) -> Column:
    items: list[Column] = []
    for k, v in pairs:
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def whole_number(c: Column) -> Column:
    """Text read as a whole number (a bigint), null when it is not one."""
    d = text_to_decimal(c)
    return F.when(d == F.floor(d), d.try_cast(T.LongType()))


def subject_identifiers(bronze_dm: DataFrame) -> DataFrame:
    """USUBJID from study, site and a zero-padded subject number; ARMCD from ARM; ACTARM copies ARM."""
    n = whole_number(F.col("SUBJID"))
    usubjid = F.when(
        F.col("STUDYID").isNotNull() & F.col("SITEID").isNotNull() & n.isNotNull(),
        F.concat_ws("-", F.col("STUDYID"), F.col("SITEID"), F.format_string("%04d", n)),
    )
    arm = F.col("ARM")
    armcd = F.coalesce(_map(ARM_CODES)[arm], F.substring(arm, 1, 5))
    return bronze_dm.select("_source_key", "_line", usubjid.alias("USUBJID"), armcd.alias("ARMCD"), arm.alias("ACTARM"))


def study_days(rows: DataFrame, domain: str, date_column: str, dim: DataFrame, skip_zero: bool = False) -> DataFrame:
    """Study day of each row of a domain: date minus the subject's enrolment date, plus 1.

    By that formula the day before enrolment is day 0. With `skip_zero` the
    SDTM convention applies instead: days before enrolment count -1, -2, ...
    and there is no day 0.
    """
    ref = dim.select(F.col("usubjid").alias("USUBJID"), F.col("enrollment_date").alias("_ref"))
    diff = F.datediff("event_date", "_ref")
    day = F.when(diff < 0, diff).otherwise(diff + 1) if skip_zero else diff + 1
    return rows.select(
        F.lit(domain).alias("domain"), "_source_key", "_line", "USUBJID", lenient_date(date_column).alias("event_date")
    ).join(ref, "USUBJID", "left").select(
        "domain", "_source_key", "_line", "USUBJID", "event_date", day.cast(T.IntegerType()).alias("study_day"),
    )


def sequence_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                    partitions: int | None = None) -> DataFrame:
    """`row_number()` per group in `order`, without gathering any group in one task.

    Rows are range-partitioned on (group, order), so a large group is cut into
    consecutive slices across partitions. Each slice is numbered locally; the
    slice counts per (partition, group), at most one row per partition and
    group, give each slice its offset. The range-partitioned rows are
    checkpointed so partition ids stay fixed between the two uses.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    pinned = cut_lineage(df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()))
    local = pinned.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order))
    )
    counts = pinned.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return local.join(offsets, ["_pid", *group]).withColumn(
        out, (F.col("_offset") + F.col("_local")).cast(T.IntegerType())
    ).drop("_pid", "_local", "_offset")


# Date and test-code columns of each domain that carries per-subject sequence numbers.
SEQUENCE_COLUMNS = {"LB": ("LBDTC", "LBTESTCD"), "VS": ("VSDTC", "VSTESTCD"), "AE": ("AESTDTC", "AETERM")}


def dense_sequences(bronze: DataFrame, date_column: str, tie_column: str, date_alias: str = "event_date") -> DataFrame:
    """Dense per-subject sequence numbers in date order, and visit numbers as the rank of the date.

    Rows with a subject are ordered by date (nulls last), then `tie_column`,
    file and line. Sequence numbers use `sequence_within`, so a subject
    holding a large share of the rows is still spread over many tasks; visit
    numbers rank the subject's distinct dates, a set bounded by the calendar.
    """
    rows = bronze.filter(F.col("USUBJID").isNotNull()).select(
        "USUBJID", "_source_key", "_line", F.col(tie_column).alias("_tie"), lenient_date(date_column).alias(date_alias)
    )
    order = [F.col(c).asc_nulls_last() for c in (date_alias, "_tie", "_source_key", "_line")]
    numbered = sequence_within(rows, ["USUBJID"], order, "derived_seq")
    dates = rows.filter(F.col(date_alias).isNotNull()).select("USUBJID", date_alias).distinct()
    ranks = dates.withColumn(
        "derived_visitnum", F.dense_rank().over(Window.partitionBy("USUBJID").orderBy(date_alias)).cast(T.IntegerType())
    )
    return numbered.join(ranks, ["USUBJID", date_alias], "left").select(
        "USUBJID", "_source_key", "_line", date_alias, "derived_seq", "derived_visitnum"
    )


def sequence_numbers(bronze_lb: DataFrame) -> DataFrame:
    """Dense per-subject lab sequence numbers in date order, and visit numbers as the rank of the date."""
    date_column, tie_column = SEQUENCE_COLUMNS["LB"]
    return dense_sequences(bronze_lb, date_column, tie_column, "lab_date")


def range_flag(value: Column, low: Column, high: Column) -> Column:
    """LOW below a known low limit, HIGH above a known high limit, NORMAL otherwise; null without a value."""
    return (
        F.when(value.isNull(), F.lit(None).cast(T.StringType()))
        .when(low.isNotNull() & (value < low), F.lit("LOW"))
        .when(high.isNotNull() & (value > high), F.lit("HIGH"))
        .otherwise(F.lit("NORMAL"))
    )


def range_indicator(bronze_lb: DataFrame) -> DataFrame:
    """The recomputed normal-range flag of each lab row and whether the delivered flag agrees."""
    types = {f.name: f.dataType for f in bronze_lb.schema.fields}
    v = to_double(F.col("LBSTRESN"), types["LBSTRESN"])
    lo = to_double(F.col("LBORNRLO"), types["LBORNRLO"])
    hi = to_double(F.col("LBORNRHI"), types["LBORNRHI"])
    derived = range_flag(v, lo, hi)
    agrees = F.coalesce(F.upper(strip_text(F.col("LBNRIND"))) == derived, F.lit(False))
    return bronze_lb.select(
        "_source_key", "_line", "LBTESTCD", v.alias("LBSTRESN"), lo.alias("LBORNRLO"), hi.alias("LBORNRHI"),
        "LBNRIND", derived.alias("derived_nrind"), agrees.alias("agrees"),
    )


def standard_columns(rows: DataFrame, domain: str, dictionary: Sequence[tuple]) -> dict[str, Column]:
    """Test code, rounded value, unit and normal range of each result from a test dictionary."""
    code = F.upper(strip_text(F.col(f"{domain}TESTCD")))
    value = to_double(F.col(f"{domain}STRESN"), rows.schema[f"{domain}STRESN"].dataType)
    rounded = F.lit(None).cast(T.DoubleType())
    for test, *_, digits in reversed(dictionary):
        rounded = F.when(code == test, round_half_up(value, digits)).otherwise(rounded)
    return {
        "test_code": code,
        "std_value": rounded,
        "std_unit": _map([(t, unit) for t, unit, *_ in dictionary])[code],
        "std_low": _map([(t, low) for t, _, low, *_ in dictionary])[code].cast(T.DoubleType()),
        "std_high": _map([(t, high) for t, _, _, high, _ in dictionary])[code].cast(T.DoubleType()),
        "std_text": rounded.cast(T.StringType()),
    }


def standardize_results(bronze_lb: DataFrame) -> DataFrame:
    """Standard unit, normal range and rounded value of each lab result from the test dictionary."""
    standard = standard_columns(bronze_lb, "LB", LAB_TEST_DICTIONARY)
    return bronze_lb.select("_source_key", "_line", *(c.alias(name) for name, c in standard.items()))


def standardize_vital_signs(bronze_vs: DataFrame) -> DataFrame:
    """Standard results of vital signs, their range flag, and whether the delivered flag agrees with it."""
    standard = standard_columns(bronze_vs, "VS", VITAL_SIGN_DICTIONARY)
    rows = bronze_vs.select("_source_key", "_line", *(c.alias(name) for name, c in standard.items()), "VSNRIND")
    flag = range_flag(F.col("std_value"), F.col("std_low"), F.col("std_high"))
    agrees = F.coalesce(F.upper(strip_text(F.col("VSNRIND"))) == flag, F.lit(False))
    return rows.select("*", flag.alias("derived_nrind"), agrees.alias("agrees"))


def ae_coding(bronze_ae: DataFrame) -> DataFrame:
    """Body system from the term dictionary, lowest-level term, seriousness, and resolved end dates."""
    term = strip_text(F.col("AETERM"))
    systems = _map([(t.lower(), s) for t, s in AE_BODY_SYSTEMS])
    severe = F.coalesce(F.upper(F.col("AESEV")) == "SEVERE", F.lit(False))
    fatal = F.coalesce(F.upper(F.col("AEOUT")) == "FATAL", F.lit(False))
    serious = F.when(severe | fatal, F.lit("Y")).otherwise(F.lit("N"))
    return bronze_ae.select(
        "_source_key", "_line",
        F.upper(term).alias("lowest_term"),
        systems[F.lower(term)].alias("body_system"),
        serious.alias("serious"),
        F.when(F.col("AEOUT").isin(*RESOLVED_OUTCOMES), F.col("AEENDTC")).alias("end_date_kept"),
    )


def source_mapping(raw_dm: DataFrame) -> DataFrame:
    """Compose USUBJID from study, site and subject parts as given; code SEX as M, F or U."""
    sex = F.upper(strip_text(F.col("SEX")))
    coded = F.when(sex.isin("M", "MALE"), F.lit("M")).when(sex.isin("F", "FEMALE"), F.lit("F")).otherwise(F.lit("U"))
    usubjid = F.concat(F.col("STUDYID"), F.lit("-"), F.col("SITEID"), F.lit("-"), F.col("SUBJID"))
    return raw_dm.select("_source_key", "_line", usubjid.alias("USUBJID"), coded.alias("SEX"))


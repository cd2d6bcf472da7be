"""Study reports over the Gold star schema.

Report inputs:

* `dim` is `dim_subject`.
* `ae`, `vs` and `lb` are facts inner-joined to `dim_subject`, carrying the
  subject columns a report needs (`treatment_arm`, `site_id`, ...), so orphan
  events are already gone. Build them with the fact builders' `how="inner"`.

Every report is a grouped aggregate with map-side partial aggregation. Where a
report needs per-subject figures (baselines, signals, change from baseline)
they are aggregated per subject first and joined afterwards, so a heavily
sampled subject never puts its rows in one task. Rounding is half away from
zero on the decimal value; divisions by zero give null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import count_where, ratio, round_half_up

ARMS = (("PLACEBO", "placebo"), ("TREATMENT_LOW", "treatment_low"), ("TREATMENT_HIGH", "treatment_high"))


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def arm_sizes(dim: DataFrame) -> DataFrame:
    return dim.groupBy("treatment_arm").agg(F.count(F.lit(1)).alias("arm_n"))


def enrollment_summary(dim: DataFrame) -> DataFrame:
    """Enrolment by site and arm: subjects, age statistics, sex counts and enrolment dates."""
    return (
        dim.groupBy("site_id", "treatment_arm")
        .agg(
            F.count(F.lit(1)).alias("subject_count"),
            round_half_up(F.avg("age"), 1).alias("avg_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            count_where(F.col("sex") == "M").alias("male_count"),
            count_where(F.col("sex") == "F").alias("female_count"),
            F.min("enrollment_date").alias("first_enrollment"),
            F.max("enrollment_date").alias("last_enrollment"),
        )
        .orderBy(*_asc("site_id", "treatment_arm"))
    )


def _ae_counts(ae: DataFrame) -> DataFrame:
    return ae.groupBy("treatment_arm", "ae_preferred_term", "severity").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("usubjid").alias("subjects_affected"),
        F.avg("duration_days").alias("_avg_duration"),
    )


def ae_incidence(ae: DataFrame, dim: DataFrame, min_events: int = 3) -> DataFrame:
    """Incidence by arm, term and severity for groups of at least `min_events` events.

    The share is of all subjects in the arm (from `dim_subject`), not only of
    subjects with events.
    """
    counts = _ae_counts(ae).filter(F.col("event_count") >= min_events)
    joined = counts.join(arm_sizes(dim), "treatment_arm", "left")
    return joined.select(
        "treatment_arm",
        "ae_preferred_term",
        "severity",
        F.col("event_count").cast(T.LongType()).alias("event_count"),
        F.col("subjects_affected").cast(T.LongType()).alias("subjects_affected"),
        round_half_up(ratio(F.col("subjects_affected") * 100, F.col("arm_n")), 2).alias("pct_subjects_affected"),
        round_half_up(F.col("_avg_duration"), 1).alias("avg_duration_days"),
    ).orderBy(F.col("treatment_arm").asc_nulls_last(), F.col("event_count").desc(),
              *_asc("ae_preferred_term", "severity"))


def ae_frequency(ae: DataFrame) -> DataFrame:
    """Events and affected subjects by arm, term and severity, most frequent first."""
    return _ae_counts(ae).select(
        "treatment_arm",
        "ae_preferred_term",
        "severity",
        F.col("event_count").cast(T.LongType()).alias("event_count"),
        F.col("subjects_affected").cast(T.LongType()).alias("subjects_affected"),
    ).orderBy(F.col("event_count").desc(), *_asc("treatment_arm", "ae_preferred_term", "severity"))


def serious_ae_listing(ae: DataFrame) -> DataFrame:
    """Serious events with subject, site, arm, coding and dates, latest start first."""
    return ae.filter(F.col("is_serious") == "Y").select(
        "usubjid", "site_id", "treatment_arm", "ae_term", "ae_preferred_term", "body_system",
        "severity", "relationship", "outcome", "start_date", "end_date", "duration_days",
    ).orderBy(F.col("start_date").desc_nulls_last(), *_asc("usubjid", "ae_term", "end_date"))


def vital_trends(vs: DataFrame, tests: tuple[str, ...] = ("SYSBP", "DIABP", "HR")) -> DataFrame:
    """Counts, mean, sample deviation, range and out-of-range counts by arm, test and visit."""
    keys = ["treatment_arm", "test_code", "test_name", "visit_name", "visit_number"]
    return (
        vs.filter(F.col("test_code").isin(*tests))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("measurement_count"),
            round_half_up(F.avg("result_value"), 2).alias("avg_value"),
            round_half_up(F.stddev_samp("result_value"), 2).alias("std_dev"),
            F.min("result_value").alias("min_value"),
            F.max("result_value").alias("max_value"),
            count_where(F.col("normal_range_indicator") == "HIGH").alias("high_count"),
            count_where(F.col("normal_range_indicator") == "LOW").alias("low_count"),
        )
        .orderBy(*_asc("treatment_arm", "test_code", "visit_number", "test_name", "visit_name"))
    )


def lab_outliers(lb: DataFrame, top: int = 100) -> DataFrame:
    """The `top` results furthest past their flagged limit, as a percentage of that limit.

    Sorting then limiting plans as a per-partition top-k followed by a merge of
    those short lists, so no task sorts the whole table.
    """
    v, lo, hi = F.col("result_value"), F.col("normal_range_low"), F.col("normal_range_high")
    flag = F.col("normal_range_indicator")
    pct = F.when(flag == "HIGH", F.try_divide(v - hi, hi) * 100).when(flag == "LOW", F.try_divide(lo - v, lo) * 100)
    rows = lb.filter(flag.isin("HIGH", "LOW")).withColumn("pct_outside_range", round_half_up(pct, 1))
    ordered = rows.orderBy(
        F.abs("pct_outside_range").desc_nulls_last(),
        *_asc("usubjid", "test_code", "collection_date", "result_value"),
    )
    return ordered.limit(top).select(
        "usubjid", "site_id", "treatment_arm", "test_code", "test_name", "result_value",
        "result_unit", "normal_range_low", "normal_range_high", "normal_range_indicator",
        "visit_name", "collection_date", "pct_outside_range",
    )


def change_from_baseline(vs_fact: DataFrame, dim: DataFrame, tests: tuple[str, ...] = ("SYSBP", "DIABP"),
                         baseline_visit: str = "BASELINE", endpoint_visit: str = "END OF TREATMENT") -> DataFrame:
    """Change from baseline to end of treatment by arm and test.

    Per subject and test: one conditional aggregate gives both visit means and
    whether the subject has rows at both visits. Pairs then join the subject
    dimension, and a second aggregate averages over pairs.
    """
    visit = F.col("visit_name")
    v = F.col("result_value")
    pairs = (
        vs_fact.filter(F.col("test_code").isin(*tests) & visit.isin(baseline_visit, endpoint_visit))
        .groupBy("usubjid", "test_code")
        .agg(
            F.avg(F.when(visit == baseline_visit, v)).alias("baseline"),
            F.avg(F.when(visit == endpoint_visit, v)).alias("endpoint"),
            F.max((visit == baseline_visit).cast("int")).alias("has_b"),
            F.max((visit == endpoint_visit).cast("int")).alias("has_e"),
        )
        .filter((F.col("has_b") == 1) & (F.col("has_e") == 1))
    )
    joined = pairs.join(dim.select("usubjid", "treatment_arm"), "usubjid", "inner")
    b, e = F.col("baseline"), F.col("endpoint")
    return (
        joined.groupBy("treatment_arm", "test_code")
        .agg(
            F.count(F.lit(1)).alias("subject_count"),
            round_half_up(F.avg(b), 1).alias("avg_baseline"),
            round_half_up(F.avg(e), 1).alias("avg_endpoint"),
            round_half_up(F.avg(e - b), 1).alias("avg_change"),
            round_half_up(F.avg(F.try_divide(e - b, b) * 100), 1).alias("pct_change"),
        )
        .orderBy(*_asc("treatment_arm", "test_code"))
    )


def site_performance(dim_site_df: DataFrame, dim: DataFrame, ae_fact: DataFrame,
                     legacy_fanout: bool = False) -> DataFrame:
    """Enrolment, enrolment rate, subjects with events, serious events and completion per site.

    Events are aggregated per subject before the join, so the join is one row
    per subject and site and nothing fans out. Completion counts each subject
    once; `legacy_fanout=True` instead counts completed subjects once per
    joined event row (at least once), over distinct subjects, which can exceed
    100 and is offered only to reproduce older reports.
    """
    per_subject = ae_fact.filter(F.col("subject_key").isNotNull()).groupBy("subject_key").agg(
        F.count(F.lit(1)).alias("n_events"),
        count_where(F.col("is_serious") == "Y").alias("n_serious"),
    )
    subjects = dim.filter(F.col("site_id").isNotNull()).select(
        "subject_key", "usubjid", "site_id", "enrollment_date", "end_date"
    )
    site_subjects = dim_site_df.select("site_id", "country").join(subjects, "site_id", "inner")
    rows = site_subjects.join(per_subject, "subject_key", "left")
    span = F.datediff(F.max("enrollment_date"), F.min("enrollment_date"))
    return (
        rows.groupBy("site_id", "country")
        .agg(
            F.count_distinct("usubjid").alias("enrolled_subjects"),
            span.alias("_span"),
            count_where(F.col("n_events") > 0).alias("subjects_with_ae"),
            F.coalesce(F.sum("n_serious"), F.lit(0)).cast(T.LongType()).alias("serious_ae_count"),
            (F.sum(F.when(F.col("end_date").isNotNull(), F.greatest(F.coalesce("n_events", F.lit(0)), F.lit(1))))
             if legacy_fanout else count_where(F.col("end_date").isNotNull())).alias("_completed"),
        )
        .select(
            "site_id",
            "country",
            F.col("enrolled_subjects").cast(T.LongType()).alias("enrolled_subjects"),
            round_half_up(ratio(F.col("enrolled_subjects") * 30, F.col("_span")), 2).alias("subjects_per_month"),
            "subjects_with_ae",
            "serious_ae_count",
            round_half_up(ratio(F.col("_completed") * 100, F.col("enrolled_subjects")), 1).alias("completion_rate_pct"),
        )
        .orderBy(F.col("enrolled_subjects").desc(), *_asc("site_id", "country"))
    )


def _demographics_aggs() -> list[Column]:
    n = F.count(F.lit(1))
    male = count_where(F.col("sex") == "M")
    female = count_where(F.col("sex") == "F")
    white = count_where(F.col("race") == "WHITE")
    return [
        n.alias("n"),
        round_half_up(F.avg("age"), 1).alias("age_mean"),
        round_half_up(F.stddev_samp("age"), 1).alias("age_sd"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        male.alias("male_n"),
        round_half_up(ratio(male * 100, n), 1).alias("male_pct"),
        female.alias("female_n"),
        round_half_up(ratio(female * 100, n), 1).alias("female_pct"),
        white.alias("white_n"),
        round_half_up(ratio(white * 100, n), 1).alias("white_pct"),
        count_where(F.col("race") == "BLACK OR AFRICAN AMERICAN").alias("black_n"),
        count_where(F.col("race") == "ASIAN").alias("asian_n"),
    ]


def demographics_table(dim: DataFrame) -> DataFrame:
    """Baseline demographics per arm plus a total row that exists even on empty input."""
    per_arm = dim.groupBy("treatment_arm").agg(*_demographics_aggs()).select(
        F.lit("All Subjects").alias("category"), "*"
    )
    total = dim.agg(*_demographics_aggs()).select(
        F.lit("Total").alias("category"), F.lit("ALL").alias("treatment_arm"), "*"
    )
    return per_arm.unionByName(total).orderBy(*_asc("category", "treatment_arm"))


def completeness_report(dim: DataFrame, ae_fact: DataFrame, vs_fact: DataFrame, lb_fact: DataFrame) -> DataFrame:
    """Row counts, null counts of key fields and the share of complete rows per Gold table.

    The three middle null counts keep the demographics names for every table:
    for AE they count term, severity and start date; for VS and LB test,
    result and date.
    """

    def block(df: DataFrame, label: str, a: str, b: str, c: str, incomplete: Column) -> DataFrame:
        n = F.count(F.lit(1))
        return df.agg(
            n.alias("total_records"),
            count_where(F.col("usubjid").isNull()).alias("null_usubjid"),
            count_where(F.col(a).isNull()).alias("null_age"),
            count_where(F.col(b).isNull()).alias("null_sex"),
            count_where(F.col(c).isNull()).alias("null_arm"),
            count_where(incomplete).alias("_incomplete"),
        ).select(
            F.lit(label).alias("domain"),
            "total_records", "null_usubjid", "null_age", "null_sex", "null_arm",
            round_half_up(F.lit(100) - ratio(F.col("_incomplete") * 100, F.col("total_records")), 1)
            .alias("completeness_pct"),
        )

    def isnull(c: str) -> Column:
        return F.col(c).isNull()

    return (
        block(dim, "Demographics (DM)", "age", "sex", "treatment_arm",
              isnull("age") | isnull("sex") | isnull("treatment_arm"))
        .unionByName(block(ae_fact, "Adverse Events (AE)", "ae_term", "severity", "start_date",
                           isnull("ae_term") | isnull("severity")))
        .unionByName(block(vs_fact, "Vital Signs (VS)", "test_code", "result_value", "measurement_date",
                           isnull("result_value")))
        .unionByName(block(lb_fact, "Lab Results (LB)", "test_code", "result_value", "collection_date",
                           isnull("result_value")))
    )


def study_dashboard(dim: DataFrame, ae_fact: DataFrame, vs_fact: DataFrame, lb_fact: DataFrame) -> DataFrame:
    """One-row dashboard: one global aggregate per table, combined without a join.

    Each table contributes one partial row; a union and a final global
    aggregate merge them, so the result is exactly one row even on empty input.
    """
    serious = F.col("is_serious") == "Y"
    parts = [
        dim.agg(
            F.count(F.lit(1)).alias("total_enrolled"),
            F.count_distinct("site_id").alias("active_sites"),
            count_where(F.col("treatment_arm") == "PLACEBO").alias("placebo_count"),
            count_where(F.col("treatment_arm") == "TREATMENT_LOW").alias("treatment_low_count"),
            count_where(F.col("treatment_arm") == "TREATMENT_HIGH").alias("treatment_high_count"),
        ),
        ae_fact.agg(
            F.count(F.lit(1)).alias("total_aes"),
            count_where(serious).alias("total_saes"),
            F.count_distinct(F.when(serious, F.col("usubjid"))).alias("subjects_with_sae"),
        ),
        vs_fact.agg(F.count(F.lit(1)).alias("total_vital_signs")),
        lb_fact.agg(F.count(F.lit(1)).alias("total_lab_results")),
    ]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    cols = [
        "total_enrolled", "active_sites", "total_aes", "total_saes", "subjects_with_sae",
        "total_vital_signs", "total_lab_results", "placebo_count", "treatment_low_count",
        "treatment_high_count",
    ]
    return combined.agg(*[F.coalesce(F.max(c), F.lit(0)).cast(T.LongType()).alias(c) for c in cols])


def arm_distribution(dim: DataFrame) -> DataFrame:
    """Subjects per arm with their share of all subjects (the randomisation balance).

    The share's denominator is a window sum over the aggregated rows, one per
    arm, never over subject rows.
    """
    counts = dim.groupBy("treatment_arm").agg(F.count(F.lit(1)).alias("subjects"))
    total = F.sum("subjects").over(Window.partitionBy())
    return counts.select(
        "treatment_arm",
        F.col("subjects").cast(T.LongType()).alias("subjects"),
        round_half_up(ratio(F.col("subjects") * 100, total), 1).alias("share_pct"),
    ).orderBy(*_asc("treatment_arm"))


# Safety signal names and thresholds.
SIGNALS = ("alt_gt_3x_uln", "creat_gt_1_5x_baseline", "hgb_lt_10")


def lab_safety_signals(lb: DataFrame, dim: DataFrame, baseline_visit: str = "BASELINE") -> DataFrame:
    """Subjects per arm with liver (ALT > 3 x ULN), kidney (creatinine > 1.5 x baseline) or
    anaemia (haemoglobin < 10) signals, zero counts included.

    One aggregate per subject gives all three flags: the creatinine signal holds
    when the largest post-baseline value exceeds 1.5 times the baseline mean, so
    no row-level join to the baseline is needed.
    """
    code, v, visit = F.col("test_code"), F.col("result_value"), F.col("visit_name")
    per_subject = (
        lb.filter(code.isin("ALT", "CREAT", "HGB"))
        .groupBy("usubjid")
        .agg(
            F.max(F.when(code == "ALT", v > 3 * F.col("normal_range_high"))).alias("alt"),
            F.avg(F.when((code == "CREAT") & (visit == baseline_visit), v)).alias("creat_base"),
            F.max(F.when((code == "CREAT") & ~visit.eqNullSafe(baseline_visit), v)).alias("creat_post"),
            F.max(F.when(code == "HGB", v < 10)).alias("hgb"),
        )
        .select(
            "usubjid",
            F.coalesce(F.col("alt"), F.lit(False)).alias("alt_gt_3x_uln"),
            F.coalesce(F.col("creat_post") > 1.5 * F.col("creat_base"), F.lit(False)).alias("creat_gt_1_5x_baseline"),
            F.coalesce(F.col("hgb"), F.lit(False)).alias("hgb_lt_10"),
        )
    )
    subjects = dim.select("usubjid", "treatment_arm").join(per_subject, "usubjid", "left")
    per_arm = subjects.groupBy("treatment_arm").agg(
        F.count(F.lit(1)).alias("arm_subjects"),
        *[count_where(F.coalesce(F.col(s), F.lit(False))).alias(s) for s in SIGNALS],
    )
    stacked = per_arm.select(
        "treatment_arm",
        "arm_subjects",
        F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("subjects")) for s in SIGNALS])).alias("x"),
    )
    return stacked.select(
        "treatment_arm",
        F.col("x.signal").alias("signal"),
        F.col("x.subjects").cast(T.LongType()).alias("subjects"),
        F.col("arm_subjects").cast(T.LongType()).alias("arm_subjects"),
        round_half_up(ratio(F.col("x.subjects") * 100, F.col("arm_subjects")), 1).alias("pct"),
    ).orderBy(*_asc("treatment_arm", "signal"))


def change_by_visit(vs: DataFrame, tests: tuple[str, ...] = ("SYSBP", "DIABP"),
                    baseline_visit: str = "BASELINE", reference_arm: str = "PLACEBO") -> DataFrame:
    """Mean value and mean change from baseline per test, visit and arm, with the difference
    of each arm's mean change from the reference arm's.

    Rows are first summed per subject, test and visit; only those partial sums
    meet the per-subject baseline, so the join is small and skew-free.
    """
    v = F.col("result_value")
    rows = vs.filter(F.col("test_code").isin(*tests))
    keys = ["test_code", "visit_number", "visit_name", "treatment_arm"]
    per_visit = rows.groupBy("usubjid", *keys).agg(
        F.sum(v).alias("s"), F.count(v).alias("k")
    )
    baseline = (
        rows.filter(F.col("visit_name") == baseline_visit)
        .groupBy("usubjid", "test_code")
        .agg(F.avg(v).alias("baseline"))
    )
    joined = per_visit.join(baseline, ["usubjid", "test_code"], "left")
    has_b = F.col("baseline").isNotNull() & (F.col("k") > 0)
    agg = joined.groupBy(*keys).agg(
        count_where(F.col("k") > 0).alias("n_subjects"),
        ratio(F.sum("s"), F.sum("k")).alias("mean_value"),
        ratio(
            F.sum(F.when(has_b, F.col("s") - F.col("k") * F.col("baseline"))),
            F.sum(F.when(has_b, F.col("k"))),
        ).alias("mean_change"),
    )
    ref = agg.filter(F.col("treatment_arm") == reference_arm).select(
        F.col("test_code").alias("r_test"),
        F.col("visit_number").alias("r_num"),
        F.col("visit_name").alias("r_name"),
        F.col("mean_change").alias("r_change"),
    )
    cond = (
        (F.col("test_code") == F.col("r_test"))
        & F.col("visit_number").eqNullSafe(F.col("r_num"))
        & F.col("visit_name").eqNullSafe(F.col("r_name"))
    )
    return agg.join(ref, cond, "left").select(
        "test_code",
        "visit_number",
        "visit_name",
        "treatment_arm",
        F.col("n_subjects").cast(T.LongType()).alias("n_subjects"),
        "mean_value",
        "mean_change",
        (F.col("mean_change") - F.col("r_change")).alias("diff_vs_placebo"),
    ).orderBy(*_asc("test_code", "visit_number", "visit_name", "treatment_arm"))


def ae_crosstab(ae: DataFrame) -> DataFrame:
    """Safety cross-tabulation with one column per arm and a total over all arms.

    Sections: events by severity, subjects by preferred term, and serious
    events by outcome. Distinct subjects per term are found by a grouped
    de-duplication first, so each column is a plain conditional count.
    """
    arm = F.col("treatment_arm")

    def arm_counts() -> list[Column]:
        return [count_where(arm == value).alias(name) for value, name in ARMS] + [
            F.count(F.lit(1)).cast(T.LongType()).alias("total")
        ]

    severity = ae.groupBy(F.col("severity").alias("label")).agg(*arm_counts()).select(
        F.lit("severity").alias("section"), "*"
    )
    term_subjects = ae.select(F.col("ae_preferred_term").alias("label"), "usubjid", "treatment_arm").distinct()
    term = term_subjects.groupBy("label").agg(*arm_counts()).select(F.lit("term").alias("section"), "*")
    serious = (
        ae.filter(F.col("is_serious") == "Y")
        .groupBy(F.col("outcome").alias("label"))
        .agg(*arm_counts())
        .select(F.lit("serious_outcome").alias("section"), "*")
    )
    return severity.unionByName(term).unionByName(serious).orderBy(*_asc("section", "label"))


def enrollment_vs_target(dim: DataFrame, targets: DataFrame) -> DataFrame:
    """Enrolled subjects per site against the site's target, sites from either side."""
    enrolled = dim.filter(F.col("site_id").isNotNull()).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("enrolled")
    )
    target = targets.filter(F.col("site_id").isNotNull()).select("site_id", "target_enrollment")
    joined = enrolled.join(target, "site_id", "full")
    return joined.select(
        "site_id",
        F.coalesce(F.col("enrolled"), F.lit(0)).cast(T.LongType()).alias("enrolled"),
        F.col("target_enrollment").cast(T.IntegerType()).alias("target_enrollment"),
        round_half_up(ratio(F.coalesce(F.col("enrolled"), F.lit(0)) * 100, F.col("target_enrollment")), 1)
        .alias("pct_of_target"),
    ).orderBy(*_asc("site_id"))


def analysis_dataset(events: dict[str, DataFrame]) -> DataFrame:
    """Each subject's mean value per test and visit, with baseline, change and percentage change.

    `events` holds the vital-sign and lab facts of known subjects by domain.
    Results are summed per visit first, so the baseline window runs over a
    subject's visits of one test, not over its measurements.
    """
    keys = ["usubjid", "domain", "test_code", "visit_number", "visit_name"]
    columns = [*keys[:1], *keys[2:], "treatment_arm", "age", "sex", "result_value"]
    rows = reduce(DataFrame.unionByName, [facts.select(F.lit(d).alias("domain"), *columns) for d, facts in events.items()])
    visits = rows.groupBy(*keys, "treatment_arm", "age", "sex").agg(
        F.sum("result_value").alias("total"), F.count("result_value").alias("results")
    ).withColumn("is_baseline", F.col("visit_name").eqNullSafe("BASELINE"))
    test = Window.partitionBy("usubjid", "domain", "test_code")
    at_baseline = lambda c: F.sum(F.when(F.col("is_baseline"), F.col(c))).over(test)
    change = F.col("analysis_value") - F.col("baseline_value")
    return visits.withColumn("analysis_value", F.try_divide("total", "results")).withColumn(
        "baseline_value", F.try_divide(at_baseline("total"), at_baseline("results"))
    ).select(
        *keys, "treatment_arm", "age", "sex", "analysis_value", "baseline_value",
        F.round(change, 6).alias("change"),
        F.round(F.try_divide(change * 100, F.col("baseline_value")), 6).alias("pct_change"),
        "is_baseline",
    )

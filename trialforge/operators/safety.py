"""Safety monitoring across arms, sites and time, and the reconciliation of deaths.

All of it works on subjects: rows are first reduced to a few numbers per subject
with map-side aggregation, so a subject with very many results weighs no
more than any other in the steps that follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialforge.functions.columns import lenient_date, ratio, round_half_up, strip_text

PLACEBO, ACTIVE_ARMS = "PLACEBO", ("TREATMENT_LOW", "TREATMENT_HIGH")
SIGNAL_LEVEL, OUTLYING_SCORE = 0.05, 3


def ae_signals(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Share of subjects affected per arm by each preferred term, and whether chance explains the difference.

    `events` are adverse events joined to their subjects' `treatment_arm`. The
    p-value is Pearson's chi-squared over affected and unaffected subjects in
    three arms, where two degrees of freedom make it a plain exponential. It is
    null when an expected count is zero; such a term raises no signal.
    """
    arms = (PLACEBO, *ACTIVE_ARMS)
    in_arm = [F.count_if(F.col("treatment_arm") == arm).alias(f"n{i}") for i, arm in enumerate(arms)]
    sizes = dim.agg(*in_arm).first()
    affected = events.filter(F.col("treatment_arm").isin(*arms) & F.col("ae_preferred_term").isNotNull()).select(
        "ae_preferred_term", "usubjid", "treatment_arm"
    ).distinct().groupBy("ae_preferred_term").agg(*in_arm)
    total = F.col("n0") + F.col("n1") + F.col("n2")
    distance = F.lit(0.0)
    for i, size in enumerate(sizes):
        expected, unaffected = total * size / F.lit(float(sum(sizes) or 1)), (sum(sizes) - total) * size / F.lit(float(sum(sizes) or 1))
        off = F.pow(F.col(f"n{i}") - expected, F.lit(2.0))
        distance += F.try_divide(off, expected) + F.try_divide(off, unaffected)
    share = lambda i: round_half_up(ratio(F.col(f"n{i}") * 100, F.lit(sizes[i])), 1)
    return affected.select(
        "ae_preferred_term", share(0).alias("placebo_pct"), share(1).alias("low_pct"), share(2).alias("high_pct"), F.exp(-distance / 2).alias("p_value")
    ).withColumn("signal", F.coalesce(F.col("p_value") < SIGNAL_LEVEL, F.lit(False)))


def time_to_serious_event(dim: DataFrame, ae: DataFrame, vs: DataFrame, lb: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per arm: the share of subjects still free of serious adverse events on each day with an event.

    A subject without a serious event since enrolment counts until its last
    contact: its end date or last dated event or result.
    """
    enrolled = dim.filter(F.col("enrollment_date").isNotNull()).select("usubjid", "treatment_arm", "enrollment_date", "end_date")
    # Per subject and day, so that the join moves few rows of those with many results.
    serious = F.coalesce(F.col("is_serious") == "Y", F.lit(False)).alias("serious")
    contacts = ae.select("usubjid", F.col("start_date").alias("day"), serious)
    for rows, date in ((vs, "measurement_date"), (lb, "collection_date")):
        contacts = contacts.union(rows.select("usubjid", F.col(date).alias("day"), F.lit(False)))
    contacts = contacts.filter("day is not null").distinct()
    followed = enrolled.join(contacts, "usubjid", "left").groupBy("usubjid", "treatment_arm", "enrollment_date", "end_date").agg(
        F.min(F.when(F.col("serious") & (F.col("day") >= F.col("enrollment_date")), F.col("day"))).alias("event"), F.max("day").alias("last")
    )
    last = F.greatest(F.datediff(F.greatest("last", "end_date"), "enrollment_date"), F.lit(0))
    per_day = followed.groupBy("treatment_arm", F.coalesce(F.datediff("event", "enrollment_date"), last).alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("event").alias("events")
    )
    # From here on there is a row per arm and day.
    by_day = Window.partitionBy("treatment_arm").orderBy("day")
    at_risk = F.sum("leaving").over(Window.partitionBy("treatment_arm").orderBy(F.desc("day")))
    steps = per_day.withColumn("at_risk", at_risk).filter("events > 0")
    free = F.exp(F.sum(F.log1p(-F.col("events") / F.col("at_risk"))).over(by_day))
    return steps.select(
        "treatment_arm", "day", "at_risk", "events",
        F.when(F.col("events") == F.col("at_risk"), F.lit(0.0)).otherwise(free).alias("event_free"),
    )


def site_monitoring(dim: DataFrame, ae: DataFrame, vs: DataFrame, lb: DataFrame) -> DataFrame:
    """How far each site's subjects lie from the study's in four indicators, in standard errors.

    A subject's indicator that cannot be formed, such as the spread of a single value, is left out.
    """
    columns = ["usubjid", "test_code", "result_value", "normal_range_indicator"]
    abnormal = F.upper(strip_text(F.col("normal_range_indicator"))).isin("LOW", "HIGH")
    results = vs.select(*columns).union(lb.select(*columns)).groupBy("usubjid").agg(
        F.try_divide(F.count_if(F.col("result_value").isNull()), F.count(F.lit(1))).alias("missing_results"),
        F.try_divide(F.count_if(abnormal), F.count(F.lit(1))).alias("abnormal_results"),
        F.stddev_samp(F.when(F.col("test_code") == "SYSBP", F.col("result_value"))).alias("sysbp_spread"),
    )
    events = ae.groupBy("usubjid").agg(F.count(F.lit(1)).cast("double").alias("adverse_events"))
    subjects = dim.filter("site_id is not null").select("usubjid", "site_id").join(events, "usubjid", "left").join(results, "usubjid", "left")
    subjects = subjects.fillna(0.0, ["adverse_events"])
    indicators = ["adverse_events", "missing_results", "abnormal_results", "sysbp_spread"]
    values = subjects.unpivot(["site_id"], indicators, "indicator", "value").filter("value is not null")
    # The study's figures follow from the sites', so the subjects are gone over once.
    per_site = values.groupBy("site_id", "indicator").agg(F.count("value").alias("subjects"), F.avg("value").alias("site_mean"))
    study = values.groupBy("indicator").agg(F.avg("value").alias("study_mean"), F.stddev_samp("value").alias("spread"))
    score = round_half_up(F.try_divide((F.col("site_mean") - F.col("study_mean")) * F.sqrt("subjects"), F.col("spread")), 2)
    return per_site.join(study, "indicator").select("site_id", "indicator", "subjects", "site_mean", "study_mean", score.alias("score")).withColumn(
        "flagged", F.coalesce(F.abs("score") > OUTLYING_SCORE, F.lit(False))
    )


def death_reconciliation(dm: DataFrame, ae: DataFrame, vs: DataFrame, lb: DataFrame) -> DataFrame:
    """Deaths that demographics and adverse events disagree on, and records dated after a death.

    Works on rows as delivered. A subject's last delivered demographics row says whether it died.
    """
    newest = F.max(F.struct("_ingested_at", "_source_key", "_line", "DTHFL", "DTHDTC")).alias("row")
    died = F.col("death_date").isNotNull() | F.coalesce(F.upper(strip_text(F.col("row.DTHFL"))) == "Y", F.lit(False))
    subjects = dm.filter("USUBJID is not null").groupBy(F.col("USUBJID").alias("usubjid")).agg(newest).withColumn(
        "death_date", lenient_date("row.DTHDTC")
    ).select("usubjid", "death_date", died.alias("dead"))
    fatal = F.coalesce(F.upper(strip_text(F.col("AEOUT"))) == "FATAL", F.lit(False))
    dated = [
        rows.filter("USUBJID is not null").select(F.col("USUBJID").alias("usubjid"), lenient_date(date).alias("day"), is_fatal.alias("fatal"))
        for rows, date, is_fatal in ((ae, "AESTDTC", fatal), (vs, "VSDTC", F.lit(False)), (lb, "LBDTC", F.lit(False)))
    ]
    # Counted per subject and day first, so that no subject brings many rows to the join.
    records = reduce(DataFrame.union, dated).groupBy("usubjid", "day", "fatal").agg(F.count(F.lit(1)).alias("n"))
    after = F.col("day") > F.col("death_date")
    found = subjects.join(records, "usubjid", "full").groupBy("usubjid", "death_date", F.coalesce("dead", F.lit(False)).alias("dead")).agg(
        *[F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).alias(name) for name, rows in (("fatal", F.col("fatal")), ("after", after))],
        F.max(F.when(F.col("fatal"), F.col("day"))).alias("last_fatal"), F.max(F.when(after, F.col("day"))).alias("last_after"),
    )
    issue = lambda applies, name, n, last: F.when(applies, F.struct(F.lit(name).alias("issue"), n.alias("records"), last.alias("last_date")))
    issues = F.array_compact(F.array(
        issue(F.col("dead") & (F.col("fatal") == 0), "death_without_fatal_event", F.lit(0).cast("long"), F.lit(None).cast("date")),
        issue(~F.col("dead") & (F.col("fatal") > 0), "fatal_event_without_death", F.col("fatal"), F.col("last_fatal")),
        issue(F.col("after") > 0, "record_after_death", F.col("after"), F.col("last_after")),
    ))
    return found.select("usubjid", "death_date", F.explode(issues).alias("i")).select("usubjid", "i.issue", "death_date", "i.records", "i.last_date")

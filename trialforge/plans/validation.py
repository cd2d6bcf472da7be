"""Rule validation over Bronze: per-rule reports, failing ids, quarantine and domain status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialforge.operators import rules as R
from trialforge.operators.rule_packs import rule_pack
from trialforge.sources.storage import fresh_dir, read_written, write_json, write_parquet
from trialforge.sources.tables import DOMAINS, read_bronze

RESULT_COLUMNS = ["rule_name", "severity", "passed", "records_checked", "records_failed", "failure_percentage"]


def domain_results(bronze: DataFrame, domain: str, extra_rules: Sequence[R.Rule] = ()) -> DataFrame:
    flagged, outcomes = R.flag_rows(bronze, [*rule_pack(domain), *extra_rules])
    return R.rule_results(flagged, outcomes)


def _rules_report(spark: SparkSession, tables_dir: str, domain: str) -> DataFrame:
    results = domain_results(read_bronze(spark, tables_dir, domain), domain)
    return results.orderBy("ordinal").select(*RESULT_COLUMNS)


def rules_dm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six demographics rules over Bronze DM."""
    return _rules_report(spark, tables_dir, "DM")


def rules_ae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five adverse-event rules over Bronze AE."""
    return _rules_report(spark, tables_dir, "AE")


def rules_vs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four vital-signs rules over Bronze VS."""
    return _rules_report(spark, tables_dir, "VS")


def rules_lb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four lab rules over Bronze LB."""
    return _rules_report(spark, tables_dir, "LB")


def failed_record_ids(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """For every built-in rule, up to `limit` failing subject ids, sorted, and the full failure count."""
    parts = []
    for domain in DOMAINS:
        flagged, outcomes = R.flag_rows(read_bronze(spark, tables_dir, domain), rule_pack(domain))
        ids = R.failed_ids(flagged, outcomes, "USUBJID", limit)
        parts.append(ids.select(F.lit(domain).alias("domain"), "rule_name", "failed_count", "failed_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("rule_name")


def example_custom_rules() -> list[R.Rule]:
    """Study-specific demographics checks a data manager might add next to the built-in pack."""
    return [
        R.Rule("DM_C01", "COUNTRY is present", lambda df: F.col("COUNTRY").isNull(), R.WARNING),
        R.Rule("DM_C02", "ARMCD is present when ARM is",
               lambda df: F.col("ARM").isNotNull() & F.col("ARMCD").isNull(), R.INFO),
        R.Rule("DM_C03", "RFENDTC is not before RFSTDTC (as text)",
               lambda df: F.col("RFENDTC") < F.col("RFSTDTC"), R.WARNING),
        R.Rule("DM_C04", "SITEID is present", lambda df: F.col("SITEID").isNull(), R.ERROR),
    ]


def custom_rules(spark: SparkSession, tables_dir: str, rules: Sequence[R.Rule] | None = None,
                 table: str = "DM") -> DataFrame:
    """User rules with their own severities, evaluated in the same single pass as the built-in pack.

    The result adds `origin` ('builtin' or 'custom') to the per-rule report and
    the pack's overall status, which info rules never change.
    """
    extra = list(rules) if rules is not None else example_custom_rules()
    builtin = {r.name for r in rule_pack(table)}
    results = domain_results(read_bronze(spark, tables_dir, table), table, extra)
    failed = ~F.col("passed")
    every_rule = Window.partitionBy()
    errors = F.max((failed & (F.col("severity") == R.ERROR)).cast("int")).over(every_rule)
    warnings = F.max((failed & (F.col("severity") == R.WARNING)).cast("int")).over(every_rule)
    status = (F.when(errors == 1, F.lit("failed")).when(warnings == 1, F.lit("passed_with_warnings"))
              .otherwise(F.lit("passed")))
    return (
        results.withColumn("status", status)
        .select(
            *RESULT_COLUMNS,
            F.when(F.col("rule_name").isin(*builtin), F.lit("builtin")).otherwise(F.lit("custom")).alias("origin"),
            F.col("status").alias("pack_status"),
            "ordinal",
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )


def rule_errors(spark: SparkSession, tables_dir: str, pack: str = "DM", table: str = "AE") -> DataFrame:
    """Run a rule pack against a table lacking its columns: such rules fail every row as errors."""
    flagged, outcomes = R.flag_rows(read_bronze(spark, tables_dir, table), rule_pack(pack))
    return R.rule_results(flagged, outcomes).orderBy("ordinal").select(
        "rule_name", "severity", "raised", "passed", "records_checked", "records_failed", "message"
    )




def quarantine_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold back every Bronze row failing an error rule; warnings travel on as flags.

    Writes every Bronze row once per domain under `rows/<domain>`, partitioned
    by `held`: `held=false` are the clean rows with their warning flags,
    `held=true` the quarantined rows with the error rules they fail. Returns
    the quarantined rows as written.
    """
    out = out_dir or fresh_dir(spark, "quarantine")
    held = []
    for domain in DOMAINS:
        flagged, outcomes = R.flag_rows(read_bronze(spark, tables_dir, domain), rule_pack(domain))
        tagged = R.tag_failures(flagged, outcomes)
        write_parquet(tagged, f"{out}/rows/{domain.lower()}", ["held"])
        held.append(read_written(spark, f"{out}/rows/{domain.lower()}", tagged).filter(F.col("held")).select(
            F.lit(domain).alias("domain"), "_source_key", "_line", "USUBJID", "error_rules", "warning_rules"))
    written = held[0]
    for h in held[1:]:
        written = written.unionByName(h)
    return written


def validation_report(results: dict[str, DataFrame]) -> DataFrame:
    """Status per domain with rule counts, rows checked and rows quarantined, from each domain's rule results."""
    parts = [R.validation_summary(own).select(F.lit(domain).alias("domain"), "*") for domain, own in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "domain", "status", "total_checks", "passed_checks", "failed_checks", "error_failures",
        "warning_failures", "records_checked", "records_quarantined",
    )


def validate_and_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run each domain's rule pack over Bronze, write results, quarantine and clean rows, and the
    report as JSON; return the per-domain status."""
    out = out_dir or fresh_dir(spark, "validation")
    written = {}
    for domain in DOMAINS:
        flagged, outcomes = R.flag_rows(read_bronze(spark, tables_dir, domain), rule_pack(domain))
        results, path = R.rule_results(flagged, outcomes), f"{out}/rule_results/domain={domain}"
        write_parquet(results, path)
        written[domain] = read_written(spark, path, results)
        write_parquet(R.tag_failures(flagged, outcomes), f"{out}/rows/{domain.lower()}", ["held"])
    report = validation_report(written)
    write_json(report, f"{out}/report", mode="overwrite")
    return spark.read.schema(report.schema).json(f"{out}/report").select(*report.columns)

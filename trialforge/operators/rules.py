"""Rule validation: named, severity-tagged rules evaluated in one pass.

A rule is a violation predicate: a boolean `Column` that is true on a failing
row and states its own null policy. Rules that compare rows with each other
(duplicates) add a helper column first through `prepare`, written as an
aggregate joined back, never as a window over the key.

`flag_rows` adds one boolean flag per rule in a single projection; every
report below is one aggregate over those flags, so a rule pack of any size
costs one scan. A rule that cannot be evaluated on a table (a missing
column, a type error) is not fatal: it becomes an error that fails every row,
with the cause as its message, and the other rules still run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import count_where, round_half_up

ERROR = "error"
WARNING = "warning"
INFO = "info"
SEVERITIES = (ERROR, WARNING, INFO)


@dataclass(frozen=True)
class Rule:
    """One check. `violation(df)` is true on failing rows; `prepare(df)` adds helper columns."""

    name: str
    description: str
    violation: Callable[[DataFrame], Column]
    severity: str = ERROR
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(f"rule {self.name}: unknown severity {self.severity!r}")


def flag_name(rule: Rule) -> str:
    return f"_fail__{rule.name}"


@dataclass(frozen=True)
class RuleOutcome:
    """How a rule behaved on a table: its effective severity and any analysis error."""

    rule: Rule
    severity: str
    raised: bool
    message: str | None


def _analyse(df: DataFrame, rule: Rule) -> tuple[DataFrame, Column | None, str | None]:
    """Prepare and resolve a rule against a table; return the error text if it cannot run."""
    try:
        prepared = rule.prepare(df) if rule.prepare else df
        cond = rule.violation(prepared)
        prepared.select(cond).schema
        return prepared, cond, None
    except (AnalysisException, ValueError, KeyError) as exc:
        text = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return df, None, f"{rule.name} could not be evaluated: {text}"


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[RuleOutcome]]:
    """Add one boolean failure flag per rule; a rule that cannot run fails every row."""
    outcomes: list[RuleOutcome] = []
    current = df
    flags: list[tuple[str, Column]] = []
    for rule in rules:
        prepared, cond, error = _analyse(current, rule)
        if error is None:
            current = prepared
            flags.append((flag_name(rule), F.coalesce(cond, F.lit(False))))
            outcomes.append(RuleOutcome(rule, rule.severity, False, None))
        else:
            flags.append((flag_name(rule), F.lit(True)))
            outcomes.append(RuleOutcome(rule, ERROR, True, error))
    helper = [c for c in current.columns if c.startswith("_rule_")]
    flagged = current.select(*[c for c in current.columns if c not in helper],
                             *[cond.alias(name) for name, cond in flags])
    return flagged, outcomes


def rule_results(flagged: DataFrame, outcomes: Sequence[RuleOutcome]) -> DataFrame:
    """Per rule: severity, passed, rows checked, rows failed and failure percentage (2 dp).

    All rules are counted by one aggregate; its single row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_n"), count_where(error_failure(outcomes)).alias("_q")] + [
        count_where(F.col(flag_name(o.rule))).alias(f"_k{i}") for i, o in enumerate(outcomes)
    ]
    counts = flagged.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(o.rule.name).alias("rule_name"),
            F.lit(o.severity).alias("severity"),
            F.lit(o.raised).alias("raised"),
            F.lit(o.message).cast(T.StringType()).alias("message"),
            F.col(f"_k{i}").alias("records_failed"),
        )
        for i, o in enumerate(outcomes)
    ]
    rows = counts.select(F.col("_n").alias("records_checked"), F.col("_q").alias("records_quarantined"),
                         F.explode(F.array(*entries)).alias("r"))
    failed = F.col("r.records_failed")
    checked = F.col("records_checked")
    pct = F.when(checked == 0, F.lit(0.0)).otherwise(
        round_half_up(F.try_divide(failed.cast("double") * 100, checked.cast("double")), 2)
    )
    return rows.select(
        F.col("r.ordinal").alias("ordinal"),
        F.col("r.rule_name").alias("rule_name"),
        F.col("r.severity").alias("severity"),
        (failed == 0).alias("passed"),
        checked.cast(T.LongType()).alias("records_checked"),
        failed.cast(T.LongType()).alias("records_failed"),
        pct.alias("failure_percentage"),
        F.col("r.raised").alias("raised"),
        F.col("r.message").alias("message"),
        F.col("records_quarantined").cast(T.LongType()).alias("records_quarantined"),
    )


def validation_summary(results: DataFrame) -> DataFrame:
    """Status of a rule pack: failed on an error failure, else passed_with_warnings, else passed.

    Info rules never change the status.
    """
    failed = ~F.col("passed")
    return results.agg(
        F.count(F.lit(1)).cast(T.IntegerType()).alias("total_checks"),
        count_where(F.col("passed")).cast(T.IntegerType()).alias("passed_checks"),
        count_where(failed).cast(T.IntegerType()).alias("failed_checks"),
        count_where(failed & (F.col("severity") == ERROR)).cast(T.IntegerType()).alias("error_failures"),
        count_where(failed & (F.col("severity") == WARNING)).cast(T.IntegerType()).alias("warning_failures"),
        F.max("records_checked").alias("records_checked"),
        F.max("records_quarantined").alias("records_quarantined"),
    ).withColumn(
        "status",
        F.when(F.col("error_failures") > 0, F.lit("failed"))
        .when(F.col("warning_failures") > 0, F.lit("passed_with_warnings"))
        .otherwise(F.lit("passed")),
    )


def failed_names(outcomes: Sequence[RuleOutcome], severity: str) -> Column:
    """Sorted names of the rules of one severity that a row fails."""
    chosen = sorted((o for o in outcomes if o.severity == severity), key=lambda o: o.rule.name)
    if not chosen:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(F.col(flag_name(o.rule)), F.lit(o.rule.name)) for o in chosen]))


def error_failure(outcomes: Sequence[RuleOutcome]) -> Column:
    flags = [F.col(flag_name(o.rule)) for o in outcomes if o.severity == ERROR]
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def any_failure(outcomes: Sequence[RuleOutcome]) -> Column:
    out = F.lit(False)
    for o in outcomes:
        out = out | F.col(flag_name(o.rule))
    return out


def tag_failures(flagged: DataFrame, outcomes: Sequence[RuleOutcome]) -> DataFrame:
    """Replace the per-rule flags by `error_rules`, `warning_rules` and `held` (fails an error rule).

    Writing this one frame partitioned by `held` stores the clean and the
    quarantined rows in a single pass over the input.
    """
    flag_cols = [flag_name(o.rule) for o in outcomes]
    tagged = flagged.select(
        *[c for c in flagged.columns if c not in flag_cols],
        failed_names(outcomes, ERROR).alias("error_rules"),
        failed_names(outcomes, WARNING).alias("warning_rules"),
    )
    return tagged.withColumn("held", F.size("error_rules") > 0)


def quarantine_split(flagged: DataFrame, outcomes: Sequence[RuleOutcome]) -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into clean rows (no error failure) and quarantined rows.

    Both sides carry `error_rules` and `warning_rules`; clean rows travel on
    with their warning flags. The two filters are complementary, so the sides
    add up to the input exactly.
    """
    flag_cols = [flag_name(o.rule) for o in outcomes]
    tagged = flagged.select(
        *[c for c in flagged.columns if c not in flag_cols],
        failed_names(outcomes, ERROR).alias("error_rules"),
        failed_names(outcomes, WARNING).alias("warning_rules"),
    )
    bad = F.size("error_rules") > 0
    return tagged.filter(~bad), tagged.filter(bad)


def failed_ids(flagged: DataFrame, outcomes: Sequence[RuleOutcome], id_column: str = "USUBJID",
               limit: int = 100) -> DataFrame:
    """Per rule, the ids of up to `limit` failing rows (repeats kept, nulls last) and the full count.

    Failing (rule, id) pairs are ranked with `row_number() <= limit`, which
    Spark plans with a partial per-partition group limit before the shuffle,
    so a rule with millions of failures still moves at most `limit` rows per
    partition.
    """
    names = [o.rule.name for o in outcomes]
    has_id = id_column in flagged.columns
    id_col = F.col(id_column).cast(T.StringType()) if has_id else F.lit(None).cast(T.StringType())
    pairs = flagged.select(
        id_col.alias("id"),
        F.explode(F.array_compact(F.array(*[
            F.when(F.col(flag_name(o.rule)), F.lit(o.rule.name)) for o in outcomes
        ]))).alias("rule_name"),
    )
    w = Window.partitionBy("rule_name").orderBy(F.col("id").asc_nulls_last())
    top = pairs.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= limit)
    lists = top.groupBy("rule_name").agg(
        F.sort_array(F.collect_list(F.struct("rn", "id"))).alias("l")
    ).select("rule_name", F.transform("l", lambda x: x["id"]).alias("failed_ids"))
    counts = rule_results(flagged, outcomes).select("ordinal", "rule_name", "records_failed")
    out = counts.join(lists, "rule_name", "left").select(
        "ordinal",
        "rule_name",
        F.col("records_failed").alias("failed_count"),
        (F.coalesce(F.col("failed_ids"), F.array().cast("array<string>")) if has_id
         else F.array().cast("array<string>")).alias("failed_ids"),
    )
    return out.filter(F.col("rule_name").isin(*names))


def duplicate_flag(column: str, flag: str) -> Callable[[DataFrame], DataFrame]:
    """A `prepare` step marking rows whose value of `column` occurs more than once, nulls equal.

    Counts per value are a grouped aggregate (partial on the map side); only
    repeated values are joined back, null-safely, so the null group is one key.
    """

    def prepare(df: DataFrame) -> DataFrame:
        if column not in df.columns:
            raise ValueError(f"column {column} is missing")
        repeated = (
            df.groupBy(F.col(column).alias("_rule_key"))
            .agg(F.count(F.lit(1)).alias("_rule_n"))
            .filter(F.col("_rule_n") > 1)
            .select("_rule_key", F.lit(True).alias(flag))
        )
        joined = df.join(repeated, df[column].eqNullSafe(repeated["_rule_key"]), "left")
        return joined.drop("_rule_key")

    return prepare

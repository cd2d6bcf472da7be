"""Bronze to Silver: conform each SDTM domain to a typed table.

A conformer is a projection and a filter, so it runs as one narrow stage with
no shuffle. Rows the filter drops are available, with a reason, from
`silver_rejects`, so nothing disappears without a trace.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import run_ts_literal, to_double, to_int, utc_date


@dataclass(frozen=True)
class DomainSpec:
    """How one Bronze domain becomes Silver."""

    domain: str
    columns: tuple[str, ...]
    int_columns: tuple[str, ...] = ()
    double_columns: tuple[str, ...] = ()
    upper_columns: tuple[str, ...] = ()
    required: tuple[str, ...] = ("USUBJID",)
    key: tuple[str, ...] = ("USUBJID",)
    extra_filters: tuple[str, ...] = field(default=())


DM_SPEC = DomainSpec(
    domain="DM",
    columns=(
        "STUDYID", "DOMAIN", "USUBJID", "SUBJID", "SITEID", "AGE", "AGEU", "SEX", "RACE",
        "ETHNIC", "COUNTRY", "ARM", "ARMCD", "RFSTDTC", "RFENDTC",
    ),
    int_columns=("AGE",),
    upper_columns=("SEX", "RACE"),
    required=("USUBJID",),
    key=("USUBJID",),
    extra_filters=("age", "sex"),
)

AE_SPEC = DomainSpec(
    domain="AE",
    columns=(
        "STUDYID", "DOMAIN", "USUBJID", "AESEQ", "AETERM", "AEDECOD", "AEBODSYS", "AESEV",
        "AESER", "AEREL", "AEOUT", "AESTDTC", "AEENDTC",
    ),
    int_columns=("AESEQ",),
    upper_columns=("AESEV", "AESER"),
    required=("USUBJID", "AETERM"),
    key=("USUBJID", "AESEQ"),
)

VS_SPEC = DomainSpec(
    domain="VS",
    columns=(
        "STUDYID", "DOMAIN", "USUBJID", "VSSEQ", "VSTESTCD", "VSTEST", "VSORRES", "VSORRESU",
        "VSSTRESN", "VSSTRESU", "VSNRIND", "VISITNUM", "VISIT", "VSDTC",
    ),
    int_columns=("VSSEQ", "VISITNUM"),
    double_columns=("VSSTRESN",),
    key=("USUBJID", "VSSEQ"),
)

LB_SPEC = DomainSpec(
    domain="LB",
    columns=(
        "STUDYID", "DOMAIN", "USUBJID", "LBSEQ", "LBTESTCD", "LBTEST", "LBORRES", "LBORRESU",
        "LBSTRESN", "LBSTRESU", "LBNRIND", "LBORNRLO", "LBORNRHI", "VISITNUM", "VISIT", "LBDTC",
    ),
    int_columns=("LBSEQ", "VISITNUM"),
    double_columns=("LBSTRESN", "LBORNRLO", "LBORNRHI"),
    key=("USUBJID", "LBSEQ"),
)

SPECS = {"DM": DM_SPEC, "AE": AE_SPEC, "VS": VS_SPEC, "LB": LB_SPEC}

DM_SEX_KEPT = ("M", "F", "U")
DM_AGE_RANGE = (0, 120)


def typed_columns(bronze: DataFrame, spec: DomainSpec) -> list[Column]:
    """The Silver projection of a Bronze domain, before the processing stamps."""
    types = {f.name: f.dataType for f in bronze.schema.fields}
    out = []
    for name in spec.columns:
        if name == "DOMAIN":
            out.append(F.lit(spec.domain).alias(name))
            continue
        if name not in types:
            raise ValueError(f"{spec.domain}: Bronze input lacks required column {name}")
        if name in spec.int_columns:
            expr = to_int(F.col(name), types[name])
        elif name in spec.double_columns:
            expr = to_double(F.col(name), types[name])
        elif name in spec.upper_columns:
            expr = F.upper(F.col(name))
        else:
            expr = F.col(name).cast(T.StringType())
        out.append(expr.alias(name))
    return out


def drop_reason(spec: DomainSpec) -> Column:
    """Why the Silver filter drops a typed row, null when it is kept. First failing test wins."""
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"{c} is null") for c in spec.required]
    if "age" in spec.extra_filters:
        lo, hi = DM_AGE_RANGE
        checks.append((F.col("AGE").isNull(), "AGE is missing or not a number"))
        checks.append((~F.col("AGE").between(lo, hi), f"AGE outside {lo} to {hi}"))
    if "sex" in spec.extra_filters:
        checks.append((F.col("SEX").isNull(), "SEX is null"))
        checks.append((~F.col("SEX").isin(*DM_SEX_KEPT), "SEX not M, F or U"))
    reason = F.lit(None).cast(T.StringType())
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def conform(bronze: DataFrame, spec: DomainSpec, run_ts: datetime | None = None,
            keep_provenance: bool = False) -> DataFrame:
    """Typed, filtered Silver rows of one domain, stamped with the run time."""
    provenance = [F.col(c) for c in ("_source_key", "_line", "_ingested_at") if keep_provenance]
    typed = bronze.select(*typed_columns(bronze, spec), *provenance)
    kept = typed.filter(drop_reason(spec).isNull())
    ts = run_ts_literal(run_ts)
    return kept.withColumn("PROCESSING_TS", ts).withColumn("PROCESSING_DATE", utc_date(ts))


def silver_rejects(bronze: DataFrame, spec: DomainSpec, run_ts: datetime | None = None) -> DataFrame:
    """Bronze rows the Silver filter drops, typed, with their provenance and reason."""
    typed = bronze.select(*typed_columns(bronze, spec), "_source_key", "_line", "_ingested_at")
    ts = run_ts_literal(run_ts)
    return (
        typed.withColumn("reason", drop_reason(spec))
        .filter(F.col("reason").isNotNull())
        .withColumn("PROCESSING_TS", ts)
        .withColumn("PROCESSING_DATE", utc_date(ts))
    )


def silver_dm(bronze_dm: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    return conform(bronze_dm, DM_SPEC, run_ts)


def silver_ae(bronze_ae: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    return conform(bronze_ae, AE_SPEC, run_ts)


def silver_vs(bronze_vs: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    return conform(bronze_vs, VS_SPEC, run_ts)


def silver_lb(bronze_lb: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    return conform(bronze_lb, LB_SPEC, run_ts)


def silver_dedup(bronze_dm: DataFrame) -> DataFrame:
    """One current demographics row per subject: latest delivery, then larger file, then larger line.

    Written as a grouped `max` over a struct, which Spark aggregates partially on
    the map side, so a subject with many deliveries never gathers in one task.
    """
    kept = conform(bronze_dm, DM_SPEC, keep_provenance=True).drop("PROCESSING_TS", "PROCESSING_DATE", "DOMAIN")
    value_cols = [c for c in DM_SPEC.columns if c not in ("DOMAIN", "USUBJID", "AGEU")]
    order = F.struct(
        F.col("_ingested_at").alias("a"),
        F.col("_source_key").alias("b"),
        F.col("_line").alias("c"),
        F.struct(*[F.col(c) for c in value_cols + ["_source_key", "_ingested_at"]]).alias("row"),
    )
    best = kept.groupBy("USUBJID").agg(F.max(order).alias("w"))
    return best.select(
        "USUBJID",
        *[F.col(f"w.row.{c}").alias(c) for c in value_cols],
        F.col("w.row._source_key").alias("_source_key"),
        F.col("w.row._ingested_at").alias("_ingested_at"),
    )


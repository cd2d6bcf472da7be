"""SDTM derivations, privacy, integrity checks and domain export over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.operators import derive, integrity, privacy
from trialforge.plans import pipeline
from trialforge.operators.silver import SPECS
from trialforge.plans.layers import StudyLayers
from trialforge.sources.storage import fresh_dir, write_json
from trialforge.sources.tables import DOMAINS

# The session setting that holds the secret salt of de-identified releases.
RELEASE_SALT_SETTING = "spark.trialforge.release.salt"
EXPORT_FORMATS = ("csv", "parquet", "json")


def subject_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SDTM identifiers derived for every Bronze demographics row."""
    return derive.subject_identifiers(StudyLayers(spark, tables_dir).bronze("DM"))


def study_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study day of every adverse event, vital sign and lab row."""
    layers = StudyLayers(spark, tables_dir)
    dim = layers.dim_subject
    parts = [
        derive.study_days(layers.bronze("AE"), "AE", "AESTDTC", dim),
        derive.study_days(layers.bronze("VS"), "VS", "VSDTC", dim),
        derive.study_days(layers.bronze("LB"), "LB", "LBDTC", dim),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sequence_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense per-subject lab sequence and visit numbers in date order."""
    return derive.sequence_numbers(StudyLayers(spark, tables_dir).bronze("LB"))


def vs_sequence_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense per-subject vital-sign sequence and visit numbers in collection-date order."""
    date_column, tie_column = derive.SEQUENCE_COLUMNS["VS"]
    return derive.dense_sequences(StudyLayers(spark, tables_dir).bronze("VS"), date_column, tie_column, "vs_date")


def standardize_vital_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital signs standardised against the test dictionary, with a fresh range flag."""
    return derive.standardize_vital_signs(StudyLayers(spark, tables_dir).bronze("VS"))


def ae_sequence_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense per-subject adverse-event sequence numbers in start-date order, replacing delivered gaps."""
    date_column, tie_column = derive.SEQUENCE_COLUMNS["AE"]
    return derive.dense_sequences(StudyLayers(spark, tables_dir).bronze("AE"), date_column, tie_column, "start_date")


def range_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed lab normal-range flags and agreement with the delivered flag."""
    return derive.range_indicator(StudyLayers(spark, tables_dir).bronze("LB"))


def standardize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results standardised against the test dictionary."""
    return derive.standardize_results(StudyLayers(spark, tables_dir).bronze("LB"))


def ae_coding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adverse events coded to body system, lowest-level term and seriousness."""
    return derive.ae_coding(StudyLayers(spark, tables_dir).bronze("AE"))


def source_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw demographics mapped to SDTM subject id and sex codes."""
    return derive.source_mapping(StudyLayers(spark, tables_dir).bronze("DM"))


def deidentify(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """De-identified demographics with salted subject tokens and regions.

    The salt is a secret: it is passed, or read from the session's settings.
    """
    salt = salt or spark.conf.get(RELEASE_SALT_SETTING, None)
    if not salt:
        raise ValueError(f"a release needs a secret salt: pass one or set {RELEASE_SALT_SETTING}")
    layers = StudyLayers(spark, tables_dir)
    return privacy.deidentify(layers.dim_subject, layers.table("site_targets"), salt)


def erase_subjects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild Silver and Gold without erased subjects; return Silver demographics as written."""
    return pipeline.rebuild_with_erasure(spark, tables_dir, out_dir)


def key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate primary keys per Silver domain and child-domain subjects missing from demographics."""
    layers = StudyLayers(spark, tables_dir)
    dm = layers.silver("DM")
    parts = [integrity.duplicate_keys(layers.silver(d), d, SPECS[d].key) for d in DOMAINS]
    parts += [integrity.orphan_subjects(layers.silver(d), d, dm) for d in ("AE", "VS", "LB")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("domain", "issue", "key_value")


def ae_date_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adverse events that start before the subject's reference start date."""
    layers = StudyLayers(spark, tables_dir)
    return integrity.ae_before_reference(layers.fact_adverse_events(row_keys=False), layers.dim_subject) \
        .orderBy("usubjid", "start_date", "ae_sequence")


def export_manifest(silver: dict[str, DataFrame]) -> DataFrame:
    """One manifest row per domain with rows, subjects, and demographics' sites and arms."""
    dm = silver["DM"]
    lists = dm.agg(
        F.sort_array(F.collect_set("SITEID")).alias("sites"),
        F.sort_array(F.collect_set("ARM")).alias("arms"),
    )
    counts = None
    for domain, df in silver.items():
        part = df.agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("row_count"),
            F.count_distinct("USUBJID").cast(T.LongType()).alias("subject_count"),
        ).select(F.lit(domain).alias("domain"), "*")
        counts = part if counts is None else counts.unionByName(part)
    # The site and arm lists (one row) reach every domain row through a union and a
    # window over those few manifest rows, not through a join.
    tagged = counts.select("*", F.lit(None).cast("array<string>").alias("sites"), F.lit(None).cast("array<string>").alias("arms"))
    shared = lists.select(F.lit(None).cast("string").alias("domain"), F.lit(None).cast("long").alias("row_count"),
                          F.lit(None).cast("long").alias("subject_count"), "sites", "arms")
    combined = tagged.unionByName(shared)
    every = Window.partitionBy()
    return combined.select(
        "domain", "row_count", "subject_count",
        F.coalesce(F.max("sites").over(every), F.array().cast("array<string>")).alias("sites"),
        F.coalesce(F.max("arms").over(every), F.array().cast("array<string>")).alias("arms"),
    ).filter(F.col("domain").isNotNull() & (F.col("row_count") > 0))


def export_domains(spark: SparkSession, tables_dir: str, formats: Sequence[str] = EXPORT_FORMATS,
                   out_dir: str | None = None) -> DataFrame:
    """Write each non-empty Silver domain in every requested format, with a manifest beside them.

    CSV and JSON repeat every value as text, so they are written compressed (gzip).
    """
    unknown = [f for f in formats if f not in EXPORT_FORMATS]
    if unknown:
        raise ValueError(f"unsupported export formats: {unknown}")
    out = out_dir or fresh_dir(spark, "export")
    layers = StudyLayers(spark, tables_dir)
    silver = {d: layers.silver(d) for d in DOMAINS}
    manifest = export_manifest(silver)
    write_json(manifest.coalesce(1), f"{out}/manifest", mode="overwrite")
    written = spark.read.schema(manifest.schema).json(f"{out}/manifest")
    for row in written.select("domain").collect():
        domain = row["domain"]
        frame = silver[domain]
        for fmt in formats:
            writer = frame.write.mode("overwrite")
            if fmt == "csv":
                writer.option("header", "true").csv(f"{out}/{domain.lower()}/csv", compression="gzip")
            elif fmt == "parquet":
                writer.parquet(f"{out}/{domain.lower()}/parquet")
            else:
                writer.json(f"{out}/{domain.lower()}/json", compression="gzip")
    return written.select(*manifest.columns).orderBy("domain")

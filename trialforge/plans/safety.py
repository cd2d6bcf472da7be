"""Safety monitoring of a study from its delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialforge.operators import safety
from trialforge.plans.layers import StudyLayers


def facts(layers: StudyLayers) -> list[DataFrame]:
    return [layers.fact_adverse_events(row_keys=False), layers.fact_vital_signs(row_keys=False), layers.fact_lab_results(row_keys=False)]


def ae_signal_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adverse events that occur more often in some arms than chance explains."""
    layers = StudyLayers(spark, tables_dir)
    return safety.ae_signals(layers.subject_events("AE", ("treatment_arm",)), layers.dim_subject).orderBy("ae_preferred_term")


def time_to_serious_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of subjects still free of serious adverse events, per arm and day since enrolment."""
    layers = StudyLayers(spark, tables_dir)
    return safety.time_to_serious_event(layers.dim_subject, *facts(layers)).orderBy("treatment_arm", "day")


def site_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites whose subjects differ from the study's in events, missing or abnormal results, or spread of blood pressure."""
    layers = StudyLayers(spark, tables_dir)
    return safety.site_monitoring(layers.dim_subject, *facts(layers)).orderBy("site_id", "indicator")


def death_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths that demographics and adverse events disagree on, and records dated after a death."""
    layers = StudyLayers(spark, tables_dir)
    return safety.death_reconciliation(*[layers.bronze(domain) for domain in ("DM", "AE", "VS", "LB")]).orderBy("usubjid", "issue")

"""Lazy study layers over a folder of delivered tables.

`StudyLayers` names each layer of the medallion as a DataFrame built on
demand from the Bronze tables: Silver by the conformers, Gold by the star
schema builders. Nothing is computed until an action runs, so a report that
needs only demographics never scans lab results, and Catalyst prunes the
columns each report does not read.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trialforge.functions.columns import DEFAULT_RUN_TS
from trialforge.operators import gold, silver
from trialforge.sources.tables import read_bronze, read_table


class StudyLayers:
    """Bronze, Silver and Gold tables of one study delivery, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_ts: datetime | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.run_ts = run_ts or DEFAULT_RUN_TS

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def bronze(self, domain: str) -> DataFrame:
        return read_bronze(self.spark, self.tables_dir, domain)

    def silver(self, domain: str) -> DataFrame:
        return silver.conform(self.bronze(domain), silver.SPECS[domain], self.run_ts)

    @cached_property
    def dim_subject(self) -> DataFrame:
        return gold.dim_subject(self.silver("DM"), self.run_ts)

    @cached_property
    def dim_site(self) -> DataFrame:
        return gold.dim_site(self.dim_subject, self.run_ts)

    def fact_adverse_events(self, row_keys: bool = True) -> DataFrame:
        return gold.fact_adverse_events(self.silver("AE"), self.dim_subject, self.run_ts, row_keys=row_keys)

    def fact_vital_signs(self, row_keys: bool = True) -> DataFrame:
        return gold.fact_vital_signs(self.silver("VS"), self.dim_subject, self.run_ts, row_keys=row_keys)

    def fact_lab_results(self, row_keys: bool = True) -> DataFrame:
        return gold.fact_lab_results(self.silver("LB"), self.dim_subject, self.run_ts, row_keys=row_keys)

    def subject_events(self, domain: str, subject_columns: tuple[str, ...] = ("treatment_arm", "site_id")) -> DataFrame:
        """A fact inner-joined to the subject dimension with the given subject columns."""
        builders = {
            "AE": (gold.fact_adverse_events, "AE"),
            "VS": (gold.fact_vital_signs, "VS"),
            "LB": (gold.fact_lab_results, "LB"),
        }
        build, d = builders[domain]
        return build(self.silver(d), self.dim_subject, self.run_ts, row_keys=False,
                     subject_columns=subject_columns, how="inner")

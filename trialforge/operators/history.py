"""Change history of subjects: which demographics record held when, and what each correction changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialforge.operators.silver import DM_SPEC, conform

TRACKED_COLUMNS = tuple(c for c in DM_SPEC.columns if c not in ("DOMAIN", "USUBJID", "AGEU"))


def subject_history(bronze_dm: DataFrame) -> DataFrame:
    """One row per version of each subject's record, with its validity period.

    Repeated rows collapse to one per subject and delivery before anything is
    put in order, so the window holds a subject's deliveries, not its rows.
    """
    row = F.struct(*TRACKED_COLUMNS)
    deliveries = conform(bronze_dm, DM_SPEC, keep_provenance=True).groupBy("USUBJID", "_ingested_at").agg(
        F.max(F.struct("_source_key", "_line", row.alias("row")))["row"].alias("row")
    )
    in_time = Window.partitionBy("USUBJID").orderBy("_ingested_at")
    differing = [F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(TRACKED_COLUMNS)]
    versions = deliveries.withColumn("before", F.lag("row").over(in_time)).withColumn(
        "changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    ).filter(F.col("before").isNull() | (F.size("changed_columns") > 0))
    return versions.withColumn("valid_to", F.lead("_ingested_at").over(in_time)).select(
        "USUBJID",
        F.row_number().over(in_time).alias("version"),
        *[F.col(f"row.{c}").alias(c) for c in TRACKED_COLUMNS],
        F.col("_ingested_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "changed_columns",
    )

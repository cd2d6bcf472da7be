"""Referential and key integrity of the Silver domains, and CDISC date consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duplicate_keys(df: DataFrame, domain: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (rows with a null key part are ignored)."""
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    counts = df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1).select(
        F.lit(domain).alias("domain"),
        F.lit("duplicate_key").alias("issue"),
        F.concat_ws("|", *[F.col(k).cast(T.StringType()) for k in key]).alias("key_value"),
        F.col("occurrences").cast(T.LongType()).alias("occurrences"),
    )


def orphan_subjects(df: DataFrame, domain: str, subjects: DataFrame) -> DataFrame:
    """Subjects of a child domain absent from demographics, with their row counts.

    Both tables meet in one grouped count per subject instead of a join: Spark
    would move an anti-join below the count and shuffle every row of the domain.
    """
    own = df.select("USUBJID", F.lit(1).alias("own"), F.lit(False).alias("known"))
    known = subjects.select("USUBJID", F.lit(0).alias("own"), F.lit(True).alias("known"))
    per_subject = own.unionByName(known).filter(F.col("USUBJID").isNotNull()).groupBy("USUBJID").agg(
        F.sum("own").alias("occurrences"), F.max("known").alias("known")
    )
    return per_subject.filter(~F.col("known")).select(
        F.lit(domain).alias("domain"), F.lit("orphan_subject").alias("issue"),
        F.col("USUBJID").alias("key_value"), F.col("occurrences").cast(T.LongType()).alias("occurrences"),
    )


def ae_before_reference(ae_fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Adverse events starting before the subject's reference start date."""
    joined = ae_fact.join(dim.select("usubjid", "enrollment_date"), "usubjid", "inner")
    return joined.filter(
        F.col("start_date").isNotNull() & F.col("enrollment_date").isNotNull()
        & (F.col("start_date") < F.col("enrollment_date"))
    ).select(
        "usubjid", "ae_sequence", "ae_term", "start_date", "enrollment_date",
        F.datediff("enrollment_date", "start_date").cast(T.IntegerType()).alias("days_before"),
    )

"""Privacy: de-identified releases and erasure of subjects on rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialforge.functions.columns import strip_text


def subject_token(salt: str, usubjid: Column) -> Column:
    """A salted SHA-256 token: equal for equal ids under one salt, and revealing neither."""
    return F.sha2(F.concat(F.lit(salt), F.lit("\u001f"), usubjid, F.lit("\u001f"), F.lit(salt)), 256)


def deidentify(dim: DataFrame, sites: DataFrame, salt: str) -> DataFrame:
    """Demographics for release: salted tokens, region instead of site and country, ids removed."""
    regions = sites.select("site_id", "region").dropDuplicates(["site_id"])
    return dim.join(regions, "site_id", "left").select(
        subject_token(salt, F.col("usubjid")).alias("subject_token"),
        "age", "sex", "race", "treatment_arm", "region",
    )


def normalized_id(c: Column) -> Column:
    return F.upper(strip_text(c))


def approved_erasures(requests: DataFrame) -> DataFrame:
    """Distinct normalised ids with an approved erasure request."""
    return requests.filter(F.col("status") == "approved").select(normalized_id(F.col("usubjid")).alias("_erase")).distinct()


def erase_subjects(df: DataFrame, requests: DataFrame, id_column: str = "USUBJID") -> DataFrame:
    """Rows whose subject has no approved erasure request; ids compare trimmed and upper-cased.

    An anti-join against the (small, de-duplicated) set of erased ids; rows
    with a null id never match and stay.
    """
    erased = approved_erasures(requests)
    return df.join(erased, normalized_id(F.col(id_column)) == F.col("_erase"), "left_anti")


def erase_everywhere(layers: dict[str, tuple[DataFrame, str]], requests: DataFrame) -> dict[str, DataFrame]:
    """Apply the same erasure to every layer that holds subject rows: name -> (frame, id column)."""
    return {name: erase_subjects(frame, requests, column) for name, (frame, column) in layers.items()}

"""The built-in rule packs for the four SDTM domains.

Each rule states its own null policy: `isNull()` where a missing value fails,
and a plain comparison (which is null, hence passing, on null input) where it
passes. Numeric columns are read with NaN as null first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import to_double, to_int
from trialforge.operators.rules import ERROR, WARNING, Rule, duplicate_flag

# Controlled terms the rules accept, after upper-casing.
DM_SEX_VALUES = ("M", "F", "U", "UNDIFFERENTIATED")
AE_SEVERITY_VALUES = ("MILD", "MODERATE", "SEVERE")
AE_SERIOUS_VALUES = ("Y", "N")
LB_RANGE_FLAG_VALUES = ("LOW", "NORMAL", "HIGH", "ABNORMAL")

# Plausible limits per vital-sign test code, inclusive.
VS_PLAUSIBLE_LIMITS = (("HR", 20.0, 250.0), ("SYSBP", 50.0, 250.0), ("TEMP", 30.0, 45.0))

# A 4-digit year other than 0000, then 1- or 2-digit month and day.
REAL_DATE_PREFIX = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _dtype(df: DataFrame, name: str) -> T.DataType:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    raise ValueError(f"column {name} is missing")


def _number(df: DataFrame, name: str) -> Column:
    return to_double(F.col(name), _dtype(df, name))


def is_real_date_prefix(c: Column) -> Column:
    """True when the first 10 characters are Y-M-D forming a real calendar date."""
    head = F.substring(c, 1, 10)
    parts = F.split(head, "-")
    padded = F.concat_ws("-", F.get(parts, 0), F.lpad(F.get(parts, 1), 2, "0"), F.lpad(F.get(parts, 2), 2, "0"))
    return head.rlike(REAL_DATE_PREFIX) & padded.try_cast(T.DateType()).isNotNull()


def _col(name: str):
    def get(df: DataFrame) -> Column:
        _dtype(df, name)
        return F.col(name)

    return get


def dm_rules() -> list[Rule]:
    return [
        Rule("DM_001", "USUBJID is unique; every copy of a repeated id fails",
             lambda df: F.col("_rule_dup_USUBJID"), ERROR, duplicate_flag("USUBJID", "_rule_dup_USUBJID")),
        Rule("DM_002", "USUBJID is present", lambda df: _col("USUBJID")(df).isNull()),
        Rule("DM_003", "AGE is from 0 to 120",
             lambda df: ~to_int(F.col("AGE"), _dtype(df, "AGE")).between(0, 120)),
        Rule("DM_004", "SEX is M, F, U or UNDIFFERENTIATED",
             lambda df: _col("SEX")(df).isNull() | ~F.upper(F.col("SEX")).isin(*DM_SEX_VALUES)),
        Rule("DM_005", "ARM is present", lambda df: _col("ARM")(df).isNull(), WARNING),
        Rule("DM_006", "RFSTDTC starts with a real date",
             lambda df: _col("RFSTDTC")(df).isNull() | ~is_real_date_prefix(F.col("RFSTDTC"))),
    ]


def ae_rules() -> list[Rule]:
    return [
        Rule("AE_001", "USUBJID is present", lambda df: _col("USUBJID")(df).isNull()),
        Rule("AE_002", "AETERM is present", lambda df: _col("AETERM")(df).isNull()),
        Rule("AE_003", "AESEV is MILD, MODERATE or SEVERE",
             lambda df: _col("AESEV")(df).isNull() | ~F.upper(F.col("AESEV")).isin(*AE_SEVERITY_VALUES)),
        Rule("AE_004", "AESER is Y or N",
             lambda df: _col("AESER")(df).isNull() | ~F.upper(F.col("AESER")).isin(*AE_SERIOUS_VALUES)),
        Rule("AE_005", "AEENDTC is not before AESTDTC (as text)",
             lambda df: _col("AEENDTC")(df) < _col("AESTDTC")(df)),
    ]


def _vs_implausible(df: DataFrame) -> Column:
    code = _col("VSTESTCD")(df)
    value = _number(df, "VSSTRESN")
    out = F.lit(False)
    for test, lo, hi in VS_PLAUSIBLE_LIMITS:
        out = out | F.coalesce((code == test) & ~value.between(lo, hi), F.lit(False))
    return out


def vs_rules() -> list[Rule]:
    return [
        Rule("VS_001", "USUBJID is present", lambda df: _col("USUBJID")(df).isNull()),
        Rule("VS_002", "VSTESTCD is present", lambda df: _col("VSTESTCD")(df).isNull()),
        Rule("VS_003", "VSSTRESN is not negative", lambda df: _number(df, "VSSTRESN") < 0, WARNING),
        Rule("VS_004", "HR, SYSBP and TEMP are physiologically plausible", _vs_implausible, WARNING),
    ]


def lb_rules() -> list[Rule]:
    return [
        Rule("LB_001", "USUBJID is present", lambda df: _col("USUBJID")(df).isNull()),
        Rule("LB_002", "LBTESTCD is present", lambda df: _col("LBTESTCD")(df).isNull()),
        Rule("LB_003", "LBNRIND is LOW, NORMAL, HIGH or ABNORMAL",
             lambda df: ~F.upper(_col("LBNRIND")(df)).isin(*LB_RANGE_FLAG_VALUES), WARNING),
        Rule("LB_004", "LBORNRLO is below LBORNRHI",
             lambda df: _number(df, "LBORNRLO") >= _number(df, "LBORNRHI")),
    ]


RULE_PACKS = {"DM": dm_rules, "AE": ae_rules, "VS": vs_rules, "LB": lb_rules}


def rule_pack(domain: str) -> list[Rule]:
    """The built-in rules of a domain; the domain code is exact (upper case)."""
    if domain not in RULE_PACKS:
        raise ValueError(f"unknown domain {domain!r}; expected one of {', '.join(RULE_PACKS)}")
    return RULE_PACKS[domain]()

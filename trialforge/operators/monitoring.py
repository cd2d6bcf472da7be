"""Study monitoring: what became of every delivered file, and what sites have to clean up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialforge.functions.columns import count_where, strip_text
from trialforge.operators.ingest import decoded_key, listing_gate, notice_records
from trialforge.operators.rule_packs import rule_pack
from trialforge.operators.silver import SPECS, drop_reason, typed_columns
from trialforge.sources.tables import PROVENANCE_COLUMNS

# What each source of the audit trail knows about a file; a source leaves the others' counts at 0.
AUDIT_COUNTS = ("announcements", "listings", "accepted", "bronze_rows", "silver_rows", "lineage_events")

# The rules whose failures are invalid controlled terms, and the columns a site must date or a clinician review.
TERM_RULES = {"DM": ("DM_004",), "AE": ("AE_003", "AE_004"), "VS": (), "LB": ("LB_003",)}
COLLECTION_DATES = {"VS": "VSDTC", "LB": "LBDTC"}
RANGE_FLAGS = {"VS": "VSNRIND", "LB": "LBNRIND"}
RESOLUTIONS = {
    "missing_collection_date": "Query to sites",
    "out_of_range": "Clinical review",
    "invalid_term": "Data correction",
    "duplicate_record": "Deduplication",
}


def _audit_part(rows: DataFrame, **counts: Column) -> DataFrame:
    """Counts per object_key, in the columns all parts share."""
    counted = rows.filter(F.col("object_key").isNotNull()).groupBy("object_key").agg(*[c.alias(name) for name, c in counts.items()])
    return counted.select("object_key", *[F.col(c) if c in counts else F.lit(0).cast("long").alias(c) for c in AUDIT_COUNTS])


def delivery_audit(notices: DataFrame, listing: DataFrame, lineage_log: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """One row per file that was announced, listed or loaded, with every gap on its way named.

    Each source is counted per file first; the counts then meet in one
    grouped sum, so no source is joined row by row to another.
    """
    rows = F.count(F.lit(1))
    parts = [
        _audit_part(notice_records(notices).select(decoded_key(F.col("raw_key")).alias("object_key")), announcements=rows),
        _audit_part(listing_gate(listing), listings=rows, accepted=count_where(F.col("reason").isNull())),
    ]
    for domain, table in bronze.items():
        typed = table.select(*typed_columns(table, SPECS[domain]), F.col("_source_key").alias("object_key"))
        parts.append(_audit_part(typed, bronze_rows=rows, silver_rows=count_where(drop_reason(SPECS[domain]).isNull())))
    inputs = lineage_log.filter(F.col("event_type") == "ingestion").select("event_id", F.explode("input_assets.location").alias("location"))
    keys = inputs.select("event_id", F.regexp_extract("location", "(?s)^s3://[^/]+/(.*)$", 1).alias("object_key")).distinct()
    parts.append(_audit_part(keys, lineage_events=rows))

    files = reduce(DataFrame.unionByName, parts).groupBy("object_key").agg(*[F.sum(c).alias(c) for c in AUDIT_COUNTS])
    listed, accepted, loaded = F.col("listings") > 0, F.col("accepted") > 0, F.col("bronze_rows") > 0
    gaps = {
        "missing": ~listed,
        "no_lineage": loaded & (F.col("lineage_events") == 0),
        "not_loaded": listed & accepted & ~loaded,
        "refused": listed & ~accepted,
        "rows_rejected": F.col("silver_rows") < F.col("bronze_rows"),
        "unannounced": F.col("announcements") == 0,
    }
    return files.filter((F.col("announcements") > 0) | listed | loaded).select(
        "object_key", "announcements", listed.alias("listed"), "bronze_rows", "silver_rows", "lineage_events",
        F.array_compact(F.array(*[F.when(gaps[name], F.lit(name)) for name in sorted(gaps)])).alias("gaps"),
    )


def _issues(bronze: DataFrame, domain: str) -> dict[str, Column]:
    """The issues a row of the domain can have by its own values."""
    found = {}
    if domain in COLLECTION_DATES:
        found["missing_collection_date"] = F.col(COLLECTION_DATES[domain]).isNull()
        found["out_of_range"] = F.upper(strip_text(RANGE_FLAGS[domain])).isin("LOW", "HIGH")
    rules = [rule.violation(bronze) for rule in rule_pack(domain) if rule.name in TERM_RULES[domain]]
    if rules:
        found["invalid_term"] = reduce(lambda a, b: a | b, [F.coalesce(fails, F.lit(False)) for fails in rules])
    return found


def _record_digest(table: DataFrame) -> Column:
    """128 bits that tell a row's values apart, provenance aside: nulls, NaN and zeros of either sign each equal their like."""
    parts = []
    for name, kind in table.dtypes:
        if name not in PROVENANCE_COLUMNS:
            value = F.col(f"`{name}`")
            text = (value + F.lit(0).cast(kind) if kind in ("double", "float") else value).cast("string")
            # The length in front keeps neighbouring values apart.
            parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*parts)))


def site_data_queries(bronze: dict[str, DataFrame], dim_subject: DataFrame) -> DataFrame:
    """Records and subjects per site, domain and issue, with who resolves the issue.

    Issues of single rows are counted per subject before anything is shuffled.
    Equal records meet by a digest of their values, so that whole rows stay
    where they are; sites are looked up once per subject.
    """
    sites = dim_subject.select(F.col("usubjid").alias("USUBJID"), "site_id")
    parts = []
    for domain, table in bronze.items():
        own_site = domain == "DM"
        whose = ["USUBJID", F.col("SITEID").alias("site_id")] if own_site else ["USUBJID"]
        keys = ["USUBJID", "site_id"] if own_site else ["USUBJID"]
        copies = table.select(*whose, _record_digest(table).alias("_digest")).groupBy(*keys, "_digest").agg((F.count(F.lit(1)) - 1).alias("records"))
        counted = copies.filter("records > 0").select(*keys, F.lit("duplicate_record").alias("issue"), "records")
        issues = [F.when(has, F.lit(issue)) for issue, has in _issues(table, domain).items()]
        if issues:
            found = table.select(*whose, F.explode(F.array_compact(F.array(*issues))).alias("issue"))
            counted = counted.unionByName(found.groupBy(*keys, "issue").agg(F.count(F.lit(1)).alias("records")))
        per_subject = counted.groupBy(*keys, "issue").agg(F.sum("records").alias("records"))
        if not own_site:
            per_subject = per_subject.join(sites, "USUBJID", "left")
        parts.append(per_subject.select("site_id", F.lit(domain).alias("domain"), "issue", "USUBJID", "records"))
    resolution = F.create_map(*[F.lit(text) for pair in RESOLUTIONS.items() for text in pair])[F.col("issue")]
    return reduce(DataFrame.unionByName, parts).groupBy("site_id", "domain", "issue").agg(
        F.sum("records").alias("records"), F.count("USUBJID").alias("subjects")
    ).select("site_id", "domain", "issue", resolution.alias("resolution"), "records", "subjects")

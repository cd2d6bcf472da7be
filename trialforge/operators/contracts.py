"""Data contracts: versioned column specifications checked against deliveries.

Contracts are a small, fixed metadata table (a handful of versions). They are
read into frozen dataclasses on the driver, the way a job reads its own
configuration, and expanded into `Column` expressions. The data itself never
leaves the executors: every value check is one grouped aggregate per Bronze
table, keyed by delivered file, whose output has one row per file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialforge.functions.columns import count_where, landing_segment, nan_to_null, ratio, text_to_decimal, to_int, strip_text
from trialforge.operators.rules import ERROR, Rule, duplicate_flag

# Contract type vocabulary, and the observed type names that map onto it (compared lower-cased).
OBSERVED_TYPE_MAP = (
    ("int64", ("tinyint", "smallint", "int", "integer", "bigint", "long")),
    ("float64", ("float", "double", "real")),
    ("string", ("string", "varchar")),
    ("datetime64", ("date", "timestamp")),
    ("boolean", ("boolean",)),
)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    nullable: bool = True
    unique: bool = False
    allowed_values: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None


@dataclass(frozen=True)
class Contract:
    contract_name: str
    version: str
    domain: str
    compatibility_mode: str
    primary_key: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]

    @property
    def version_key(self) -> tuple[int, ...]:
        return version_key(self.version)


def version_key(version: str) -> tuple[int, ...]:
    out = []
    for part in version.split("."):
        digits = re.search("[0-9]+", part)
        out.append(int(digits[0]) if digits else 0)
    return tuple(out)


def load_contracts(specs: DataFrame) -> list[Contract]:
    """Read the contract table into dataclasses (it is small, fixed metadata). An empty list or pattern is no constraint."""
    contracts = []
    for row in specs.select("contract_name", "version", "domain", "compatibility_mode", "primary_key", "columns").collect():
        cols = tuple(
            ColumnSpec(
                name=c["name"],
                dtype=c["dtype"],
                nullable=bool(c["nullable"]) if c["nullable"] is not None else True,
                unique=bool(c["unique"]),
                allowed_values=tuple(c["allowed_values"] or ()) or None,
                min_value=c["min_value"],
                max_value=c["max_value"],
                pattern=c["pattern"] or None,
            )
            for c in (row["columns"] or [])
        )
        contracts.append(Contract(row["contract_name"], row["version"], row["domain"], row["compatibility_mode"],
                                  tuple(row["primary_key"] or ()), cols))
    return contracts


def latest_by_domain(contracts: Sequence[Contract]) -> dict[str, Contract]:
    out: dict[str, Contract] = {}
    for c in contracts:
        if c.domain not in out or c.version_key > out[c.domain].version_key:
            out[c.domain] = c
    return out


def latest_by_name(contracts: Sequence[Contract], name: str) -> Contract:
    chosen = [c for c in contracts if c.contract_name == name]
    if not chosen:
        raise ValueError(f"no contract named {name!r}")
    return max(chosen, key=lambda c: c.version_key)


def version_array(c: Column) -> Column:
    """A dotted version as an array of integers, for ordering."""
    return F.transform(F.split(c, r"\."), lambda p: F.coalesce(F.regexp_extract(p, r"([0-9]+)", 1).try_cast("int"), F.lit(0)))


def contract_registry(specs: DataFrame) -> DataFrame:
    """One row per contract column, with its 1-based position and whether its version is the latest."""
    latest = version_array(F.col("version")) == F.max(version_array(F.col("version"))).over(
        Window.partitionBy("contract_name")
    )
    exploded = specs.select(
        "contract_name", "version", "domain", "compatibility_mode", latest.alias("latest"),
        F.posexplode("columns").alias("pos", "c"),
    )
    return exploded.select(
        "contract_name", "version", "domain", "compatibility_mode", "latest",
        (F.col("pos") + 1).cast(T.IntegerType()).alias("position"),
        F.col("c.name").alias("column_name"),
        F.col("c.dtype").alias("dtype"),
        F.col("c.nullable").alias("nullable"),
        F.col("c.unique").alias("is_unique"),
        F.col("c.allowed_values").alias("allowed_values"),
        F.col("c.min_value").cast(T.DoubleType()).alias("min_value"),
        F.col("c.max_value").cast(T.DoubleType()).alias("max_value"),
        F.col("c.pattern").alias("pattern"),
    )


def _json_string(c: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def schema_fingerprint(specs: DataFrame) -> DataFrame:
    """First 8 hex digits of the MD5 of the JSON list of [name, dtype, nullable] in column order."""
    items = F.transform(
        "columns",
        lambda c: F.concat(
            F.lit("["), _json_string(c["name"]), F.lit(", "), _json_string(c["dtype"]), F.lit(", "),
            F.when(c["nullable"], F.lit("true")).otherwise(F.lit("false")), F.lit("]"),
        ),
    )
    text = F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    return specs.select("contract_name", "version", F.substring(F.md5(text), 1, 8).alias("schema_hash"))


def observed_type(data_type: Column) -> Column:
    """A delivered type name reduced to the contract vocabulary; unknown names pass through."""
    lowered = F.lower(data_type)
    out = data_type
    for target, names in reversed(OBSERVED_TYPE_MAP):
        out = F.when(lowered.isin(*names), F.lit(target)).otherwise(out)
    return out


def file_domain(object_key: Column) -> Column:
    """Upper-cased third segment of a landing key with at least 4 segments, else null."""
    return F.upper(landing_segment(object_key, 3, F.lit(None).cast(T.StringType())))


def observed_schemas(delivery_columns: DataFrame) -> DataFrame:
    """Each delivered file's columns with types in the contract vocabulary."""
    return delivery_columns.select(
        "object_key",
        file_domain(F.col("object_key")).alias("domain"),
        F.col("ordinal").cast(T.IntegerType()).alias("ordinal"),
        "column_name",
        observed_type(F.col("data_type")).alias("observed_type"),
    )


def contract_columns_frame(spark, contracts: Sequence[Contract]) -> DataFrame:
    """The latest contract of each domain as rows, one per contract column."""
    latest = latest_by_domain(contracts)
    rows = [
        (c.domain, c.contract_name, c.version, c.compatibility_mode, col.name, col.dtype, col.nullable)
        for c in latest.values()
        for col in c.columns
    ]
    schema = "domain string, contract_name string, contract_version string, compatibility_mode string, " \
             "column_name string, dtype string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def schema_drift(observed: DataFrame, contract_cols: DataFrame) -> DataFrame:
    """Added, removed and retyped columns of every file against its domain's latest contract.

    Files are joined to their contract's columns on the domain (a fixed,
    small number of columns per file), then compared to the observed columns
    with a full outer join on (file, column name).
    """
    files = observed.filter(F.col("domain").isNotNull()).select("object_key", "domain").distinct()
    modes = contract_cols.select("domain", "compatibility_mode").distinct()
    expected = files.join(contract_cols, "domain").select(
        "object_key", "column_name", F.col("dtype").alias("contract_type")
    )
    seen = observed.join(modes, "domain").select("object_key", "column_name", "observed_type")
    both = expected.join(seen, ["object_key", "column_name"], "full").join(
        files.join(modes, "domain").select("object_key", "compatibility_mode"), "object_key"
    )
    mode = F.col("compatibility_mode")
    ctype, otype = F.col("contract_type"), F.col("observed_type")
    change = (
        F.when(ctype.isNull(), F.lit("added"))
        .when(otype.isNull(), F.lit("removed"))
        .when((ctype != otype) & ~((otype == "int64") & (ctype == "float64")), F.lit("type_changed"))
    )
    breaking = (
        F.when(change == "added", mode == "forward")
        .when(change == "removed", mode.isin("backward", "full"))
        .otherwise(F.lit(True))
    )
    return both.select(
        "object_key", change.alias("change_type"), "column_name",
        ctype.alias("old_value"), otype.alias("new_value"), breaking.alias("is_breaking"),
    ).filter(F.col("change_type").isNotNull())


def _value(df: DataFrame, name: str) -> tuple[Column, T.DataType | None]:
    for f in df.schema.fields:
        if f.name == name:
            c = F.col(name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                c = nan_to_null(c)
            return c, f.dataType
    return F.lit(None).cast(T.StringType()), None


def _as_number(c: Column, dtype: T.DataType | None) -> Column:
    if dtype is None or isinstance(dtype, T.StringType):
        plain = F.when(strip_text(c).rlike(r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"), strip_text(c))
        return F.coalesce(text_to_decimal(c).cast(T.DoubleType()), plain.try_cast(T.DoubleType()))
    return c.cast(T.DoubleType())


ALL_CHECKS = ("not_null", "unique", "allowed", "range", "pattern")


def file_value_checks(bronze: DataFrame, contract: Contract, kinds: Sequence[str] = ALL_CHECKS) -> DataFrame:
    """Per delivered file (`_source_key`) and contract column: the value-check counts of `kinds`.

    One grouped aggregate over the Bronze table gives the counts for all
    columns; its rows (one per file) are then unpivoted to one row per column.
    Uniqueness counts repeats after the first, null counting as one value.
    Checks not asked for are constant zeros, so their aggregates (notably the
    distinct counts behind uniqueness) are never computed.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, spec in enumerate(contract.columns):
        value, dtype = _value(bronze, spec.name)
        text = value.cast(T.StringType())
        number = _as_number(value, dtype)
        zero = F.lit(0).cast(T.LongType())
        aggs.append((count_where(value.isNull()) if "not_null" in kinds else zero).alias(f"n{i}"))
        if spec.unique and "unique" in kinds:
            aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(value.alias("v")))).alias(f"u{i}"))
        else:
            aggs.append(F.lit(0).cast(T.LongType()).alias(f"u{i}"))
        if spec.allowed_values is not None and "allowed" in kinds:
            aggs.append(count_where(text.isNotNull() & ~text.isin(*spec.allowed_values)).alias(f"a{i}"))
        else:
            aggs.append(F.lit(0).cast(T.LongType()).alias(f"a{i}"))
        ranged = "range" in kinds
        lo = count_where(number < F.lit(spec.min_value)) if ranged and spec.min_value is not None else zero
        hi = count_where(number > F.lit(spec.max_value)) if ranged and spec.max_value is not None else zero
        aggs.append(lo.alias(f"lo{i}"))
        aggs.append(hi.alias(f"hi{i}"))
        if spec.pattern is not None and "pattern" in kinds:
            anchored = f"^(?:{spec.pattern})"
            aggs.append(count_where(text.isNotNull() & ~text.rlike(anchored)).alias(f"p{i}"))
        else:
            aggs.append(F.lit(0).cast(T.LongType()).alias(f"p{i}"))
        entries.append(
            F.struct(
                F.lit(spec.name).alias("column_name"),
                F.lit(spec.nullable).alias("nullable"),
                F.lit(spec.unique).alias("is_unique"),
                F.lit(spec.allowed_values is not None).alias("has_allowed"),
                F.lit(spec.min_value is not None or spec.max_value is not None).alias("has_range"),
                F.lit(spec.pattern).cast(T.StringType()).alias("pattern"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"u{i}").alias("duplicate_count"),
                F.col(f"a{i}").alias("invalid_count"),
                F.col(f"lo{i}").alias("below_min"),
                F.col(f"hi{i}").alias("above_max"),
                F.col(f"p{i}").alias("violations"),
            )
        )
    per_file = bronze.groupBy(F.col("_source_key").alias("object_key")).agg(*aggs)
    return per_file.select(
        "object_key", F.col("_rows").alias("total_records"), F.array(*entries).alias("checks")
    )


def explode_checks(per_file: DataFrame) -> DataFrame:
    """One row per file and contract column from `file_value_checks` output."""
    return per_file.select("object_key", "total_records", F.explode("checks").alias("e"), *[
        c for c in per_file.columns if c not in ("object_key", "total_records", "checks")
    ]).select("object_key", "total_records", "e.*", *[
        c for c in per_file.columns if c not in ("object_key", "total_records", "checks")
    ])


CHECK_COUNTS = ("null_count", "duplicate_count", "invalid_count", "below_min", "above_max", "violations")


def constraints_frame(spark, contracts: Sequence[Contract]) -> DataFrame:
    """What the latest contract of each domain demands of each column."""
    rows = [
        (c.domain, col.name, col.nullable, col.unique, col.allowed_values is not None,
         col.min_value is not None or col.max_value is not None, col.pattern)
        for c in latest_by_domain(contracts).values() for col in c.columns
    ]
    return spark.createDataFrame(rows, "domain string, column_name string, nullable boolean, is_unique boolean, "
                                       "has_allowed boolean, has_range boolean, pattern string")


def checks_for_listed_columns(checks: DataFrame, delivery_columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """The counts of every contract column that a file's delivery listing names exactly; zeros for a file without rows."""
    listed = delivery_columns.select("object_key", "column_name", file_domain(F.col("object_key")).alias("domain")).distinct()
    counts = checks.select("object_key", "column_name", *CHECK_COUNTS)
    return listed.join(constraints, ["domain", "column_name"]).join(counts, ["object_key", "column_name"], "left").fillna(
        0, list(CHECK_COUNTS))


def contract_gate(files: DataFrame, drift: DataFrame, checks: DataFrame, totals: DataFrame,
                  threshold: float = 0.05) -> DataFrame:
    """Accept, alert or quarantine each file from its schema drift and value-check failures.

    `files` has (object_key, domain, contract_name, contract_version); `checks`
    the listed-column checks; `totals` (object_key, total_records).
    """
    changes = drift.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("schema_changes"),
        count_where(F.col("is_breaking")).alias("breaking_changes"),
    )
    failures = (
        F.when(~F.col("nullable"), F.col("null_count")).otherwise(0)
        + F.when(F.col("is_unique"), F.col("duplicate_count")).otherwise(0)
        + F.when(F.col("has_allowed"), F.col("invalid_count")).otherwise(0)
        + F.when(F.col("has_range"), F.col("below_min") + F.col("above_max")).otherwise(0)
    )
    failed = checks.groupBy("object_key").agg(F.sum(failures).cast(T.LongType()).alias("failed_records"))
    joined = (
        files.join(changes, "object_key", "left")
        .join(failed, "object_key", "left")
        .join(totals, "object_key", "left")
        .select(
            "object_key", "domain", "contract_name", "contract_version",
            F.coalesce("schema_changes", F.lit(0)).cast(T.LongType()).alias("schema_changes"),
            F.coalesce("breaking_changes", F.lit(0)).cast(T.LongType()).alias("breaking_changes"),
            F.coalesce("total_records", F.lit(0)).cast(T.LongType()).alias("total_records"),
            F.coalesce("failed_records", F.lit(0)).cast(T.LongType()).alias("failed_records"),
        )
    )
    share = F.coalesce(ratio(F.col("failed_records"), F.col("total_records")), F.lit(0.0))
    action = (
        F.when((F.col("breaking_changes") > 0) | (share > threshold), F.lit("quarantine"))
        .when((F.col("failed_records") > 0) | (F.col("schema_changes") > 0), F.lit("alert"))
        .otherwise(F.lit("accept"))
    )
    return joined.withColumn("action", action).withColumn("is_valid", F.col("action") != "quarantine")


def contract_version_diff(registry: DataFrame) -> DataFrame:
    """Differences between consecutive versions of each contract, column by column.

    `registry` is `contract_registry` output. Versions are paired with their
    predecessor by a window over the (small) list of versions per contract.
    """
    versions = registry.select("contract_name", "version").distinct().withColumn("_vk", version_array(F.col("version")))
    paired = versions.withColumn(
        "from_version", F.lag("version").over(Window.partitionBy("contract_name").orderBy("_vk"))
    ).filter(F.col("from_version").isNotNull()).select("contract_name", "from_version", F.col("version").alias("to_version"))

    def side(prefix: str, version_col: str) -> DataFrame:
        cols = registry.select(
            "contract_name", F.col("version").alias(version_col), "column_name",
            F.struct("dtype", "nullable", "is_unique", F.array_sort(F.array_distinct("allowed_values")).alias("allowed_values"),
                     "min_value", "max_value", "pattern").alias(prefix),
        )
        return cols

    old = paired.join(side("o", "from_version"), ["contract_name", "from_version"])
    new = paired.join(side("n", "to_version"), ["contract_name", "to_version"])
    both = old.join(new, ["contract_name", "from_version", "to_version", "column_name"], "full")
    o, n = F.col("o"), F.col("n")

    def text(c: Column) -> Column:
        return c.cast(T.StringType())

    def diff(kind: str, name: str | None, cond: Column, ov: Column, nv: Column) -> Column:
        return F.when(cond, F.struct(
            F.lit(kind).alias("change_type"), F.lit(name).cast(T.StringType()).alias("constraint_name"),
            text(ov).alias("old_value"), text(nv).alias("new_value"),
        ))

    present = o.isNotNull() & n.isNotNull()
    items = [
        diff("column_added", None, o.isNull(), F.lit(None), n["dtype"]),
        diff("column_removed", None, n.isNull(), o["dtype"], F.lit(None)),
        diff("type_changed", None, present & ~o["dtype"].eqNullSafe(n["dtype"]), o["dtype"], n["dtype"]),
        diff("nullability_changed", None, present & ~o["nullable"].eqNullSafe(n["nullable"]), o["nullable"], n["nullable"]),
    ]
    constraint_values = {
        "unique": (o["is_unique"], n["is_unique"], lambda v: F.coalesce(v, F.lit(False))),
        "allowed_values": (o["allowed_values"], n["allowed_values"], lambda v: v.isNotNull()),
        "min_value": (o["min_value"], n["min_value"], lambda v: v.isNotNull()),
        "max_value": (o["max_value"], n["max_value"], lambda v: v.isNotNull()),
        "pattern": (o["pattern"], n["pattern"], lambda v: v.isNotNull()),
    }
    for name, (ov, nv, is_set) in constraint_values.items():
        if name == "allowed_values":
            ot, nt = F.array_join(ov, ", "), F.array_join(nv, ", ")
        else:
            ot, nt = ov, nv
        items.append(diff("constraint_added", name, present & ~is_set(ov) & is_set(nv), ot, nt))
        items.append(diff("constraint_removed", name, present & is_set(ov) & ~is_set(nv), ot, nt))
        items.append(diff("constraint_changed", name, present & is_set(ov) & is_set(nv) & ~ov.eqNullSafe(nv), ot, nt))
    exploded = both.select(
        "contract_name", "from_version", "to_version", "column_name",
        F.explode(F.array_compact(F.array(*items))).alias("d"),
    )
    return exploded.select(
        "contract_name", "from_version", "to_version", "column_name",
        "d.change_type", "d.constraint_name", "d.old_value", "d.new_value",
    )


def declarative_rules(contract: Contract) -> list[tuple[Rule, str, str]]:
    """Rules generated from a contract's column constraints, with (column, kind) for each."""
    out: list[tuple[Rule, str, str]] = []

    def dtype_of(df: DataFrame, name: str) -> T.DataType:
        for f in df.schema.fields:
            if f.name == name:
                return f.dataType
        raise ValueError(f"column {name} is missing")

    for spec in contract.columns:
        name = spec.name
        if not spec.nullable:
            def not_null(df: DataFrame, name: str = name) -> Column:
                dtype = dtype_of(df, name)
                value = nan_to_null(F.col(name)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.col(name)
                return value.isNull()
            out.append((Rule(f"{name}_not_null", f"{name} is present", not_null, ERROR), name, "not_null"))
        if spec.unique:
            flag = f"_rule_dup_{name}"
            out.append((Rule(f"{name}_unique", f"{name} is unique", lambda df, flag=flag: F.col(flag), ERROR,
                             duplicate_flag(name, flag)), name, "unique"))
        if spec.allowed_values is not None:
            def allowed(df: DataFrame, name: str = name, values: tuple = spec.allowed_values) -> Column:
                dtype_of(df, name)
                text = F.col(name).cast(T.StringType())
                return text.isNotNull() & ~text.isin(*values)
            out.append((Rule(f"{name}_allowed", f"{name} is an allowed value", allowed, ERROR), name, "allowed"))
        if spec.min_value is not None or spec.max_value is not None:
            def in_range(df: DataFrame, name: str = name, lo=spec.min_value, hi=spec.max_value) -> Column:
                dtype = dtype_of(df, name)
                number = to_int(F.col(name), dtype) if isinstance(dtype, T.StringType) else nan_to_null(F.col(name).cast("double"))
                cond = F.lit(False)
                if lo is not None:
                    cond = cond | (number < F.lit(lo))
                if hi is not None:
                    cond = cond | (number > F.lit(hi))
                return cond
            out.append((Rule(f"{name}_range", f"{name} is within its bounds", in_range, ERROR), name, "range"))
    return out

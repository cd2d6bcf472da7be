"""Data contracts as JSON files, one contract version each, to keep under version control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMN_TYPE = (
    "struct<name:string,dtype:string,nullable:boolean,unique:boolean,allowed_values:array<string>,"
    "min_value:double,max_value:double,pattern:string,description:string>"
)
FILE_SCHEMA = (
    "name string, version string, domain string, description string, owner string, compatibility_mode string, "
    f"primary_key array<string>, foreign_keys map<string,string>, columns array<{COLUMN_TYPE}>, "
    "created_at string, updated_at string"
)


def read_contract_files(spark: SparkSession, path: str) -> DataFrame:
    """The contracts of all JSON files under a folder, as rows of the contract table.

    A column without allowed values has an empty list, one without a pattern null.
    """
    files = spark.read.schema(FILE_SCHEMA).option("multiLine", "true").option("recursiveFileLookup", "true").json(path)
    column = lambda c: c.withField("allowed_values", F.coalesce(c["allowed_values"], F.array().cast("array<string>"))).withField(
        "pattern", F.nullif(c["pattern"], F.lit(""))
    )
    keys = F.transform(F.map_entries("foreign_keys"), lambda e: F.struct(e["key"].alias("column"), e["value"].alias("references")))
    return files.withColumnRenamed("name", "contract_name").withColumns(
        {"columns": F.transform("columns", column), "foreign_keys": F.array_sort(keys)}
    )


def _column_object(c: Column) -> Column:
    """A contract column as a JSON object: its description in full, its constraints only where set."""
    about = F.to_json(F.struct(*[c[n].alias(n) for n in ("name", "dtype", "nullable", "unique", "description")]), {"ignoreNullFields": "false"})
    constraints = F.to_json(F.struct(
        F.when(F.size(c["allowed_values"]) > 0, c["allowed_values"]).alias("allowed_values"),
        c["min_value"].alias("min_value"), c["max_value"].alias("max_value"), F.nullif(c["pattern"], F.lit("")).alias("pattern"),
    ))
    both = F.concat(F.regexp_replace(about, r"\}$", ","), F.regexp_replace(constraints, r"^\{", ""))
    return F.parse_json(F.when(constraints == "{}", about).otherwise(both))


def write_contract_files(specs: DataFrame, path: str) -> None:
    """Write each row of the contract table as a JSON file in a folder of its contract and version.

    Saving a version again replaces its file and leaves all others.
    """
    rows = specs.select(
        F.col("contract_name").alias("contract"), F.col("version").alias("release"),
        F.col("contract_name").alias("name"), "version", "domain", "description", "owner", "compatibility_mode", "primary_key",
        F.map_from_entries("foreign_keys").alias("foreign_keys"), F.transform("columns", _column_object).alias("columns"),
        "created_at", "updated_at",
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false").partitionBy(
        "contract", "release"
    ).json(path)

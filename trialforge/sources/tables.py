"""Reading the delivered tables.

Every table is one Parquet dataset `<tables_dir>/<name>.parquet`. Reading goes
through `spark.read.parquet`, so column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

BRONZE_TABLES = {"DM": "bronze_dm", "AE": "bronze_ae", "VS": "bronze_vs", "LB": "bronze_lb"}
DOMAINS = ("DM", "AE", "VS", "LB")
PROVENANCE_COLUMNS = ("_source_key", "_line", "_ingested_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """Read a table that may be absent; None when it is not there."""
    path = table_path(tables_dir, name)
    if "://" not in path and not os.path.exists(path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_bronze(spark: SparkSession, tables_dir: str, domain: str) -> DataFrame:
    return read_table(spark, tables_dir, BRONZE_TABLES[domain])


def read_domain_files(spark: SparkSession, path: str, fmt: str | None = None, row_tag: str = "row") -> DataFrame:
    """Read one domain's delivered files: Parquet, or CSV with a header and every column as text.

    The format is given or taken from the path's extension; CSV stays text so
    that a failed cast is visible downstream instead of silently null.
    """
    kind = (fmt or path.rstrip("/").rsplit(".", 1)[-1]).lower()
    if kind == "csv":
        return (spark.read.option("header", "true").option("inferSchema", "false")
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    if kind == "json":
        return spark.read.json(path)
    if kind == "xml":
        return spark.read.xml(path, rowTag=row_tag)
    return spark.read.parquet(path)

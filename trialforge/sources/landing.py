"""Reading a landing bucket: its listing and the landed files themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bucket_listing(spark: SparkSession, root: str, bucket: str = "") -> DataFrame:
    """List every file under a landing folder as (object_key, bucket, size_bytes, last_modified).

    Uses Spark's `binaryFile` source with only path, length and modification
    time selected, so file contents are never read. Keys are relative to
    `root`. Note that this source skips empty files and names starting with
    `_` or `.`; a notification or inventory manifest is needed to see those.
    """
    prefix = root.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    key = F.regexp_replace(F.col("path"), rf"^.*?\Q{prefix.split(':', 1)[-1]}\E", "")
    return files.select(
        key.alias("object_key"),
        F.lit(bucket).alias("bucket"),
        F.col("length").cast(T.LongType()).alias("size_bytes"),
        F.col("modificationTime").cast(T.TimestampType()).alias("last_modified"),
        F.lit(None).cast(T.StringType()).alias("etag"),
        F.lit(None).cast(T.StringType()).alias("storage_class"),
    )


def read_landed_files(spark: SparkSession, paths_by_format: dict[str, list[str]], xml_row_tag: str = "row") -> DataFrame:
    """Read landed files of the accepted formats into one frame with a `_source_key` provenance column.

    CSV is read with a header and every column as text, so failed casts stay
    visible downstream. Frames of different formats are combined by column
    name, missing columns as nulls.
    """
    frames = []
    for fmt, paths in paths_by_format.items():
        if not paths:
            continue
        reader = spark.read
        if fmt == "csv":
            reader = (reader.option("header", "true").option("inferSchema", "false")
                      .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
        elif fmt == "xml":
            reader = reader.option("rowTag", xml_row_tag)
        elif fmt == "json":
            reader = reader.option("multiLine", "false")
        elif fmt != "parquet":
            raise ValueError(f"unsupported landed format {fmt!r}")
        df = reader.format(fmt).load(paths)
        frames.append(df.withColumn("_source_key", F.col("_metadata.file_path")))
    if not frames:
        raise ValueError("no landed files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

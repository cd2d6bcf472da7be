"""Where jobs write: output folders and the shared work folder.

Jobs that must persist results take an output folder. Scratch data (lineage
cuts, stream checkpoints) goes under the cluster's shared checkpoint folder,
`spark.checkpoint.dir`, so that it survives the loss of an executor. A local
folder is used only when the session names none, as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def runs_locally(master: str) -> bool:
    """Whether driver and executors are one process, and so share its folders."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only when unset.

    A machine-local folder serves a local session alone; on a cluster the
    executors would not see each other's files, so an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not runs_locally(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="trialforge-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/trialforge/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a table; an overwrite replaces all of its partitions, also those that the new rows do not have."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back Parquet this job wrote from `like`, with its schema, so an empty result reads as empty."""
    return spark.read.schema(like.schema).parquet(path)


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "append") -> None:
    writer = df.write.mode(mode).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a pattern that Spark has marked complete, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])

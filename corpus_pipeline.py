"""The corpus pipeline: from raw documents to clean, unique, tokenised training text.

Every stage takes what the one before has kept and is written as Parquet, so a
run can be inspected stage by stage and recovers from lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm import byte_bpe, decontamination, near_duplicates, secrets, toxicity
from trialforge.llm.stored import stored
from trialforge.sources.storage import fresh_dir
from trialforge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; those without a text get its constant score, like empty ones."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id; rows without an id come last.

    Ids may be missing or repeat, so each row gets a key of its own, stored to be the same in every read.
    """
    keyed = stored(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed-documents")
    classes = near_duplicates.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    classes = stored(classes.select(F.col("doc_id").alias("_key"), "component_id"), "classes")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    kept = classes.join(keyed.select("_key", "doc_id"), "_key").groupBy("component_id").agg(F.min(order)["_key"].alias("_key"))
    dropped = classes.join(kept, "_key", "left_anti").select("_key")
    return keyed.join(dropped, "_key", "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those that are mostly benchmark text go whole."""
    return with_length(decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return with_length(docs.withColumn("text", secrets.without_secrets(F.col("text"))))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; none for those without a text."""
    ids = byte_bpe.encode(F.col("text"), byte_bpe.load_rank_file(), keep_words=False)
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


def with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date with the text; documents without a text keep theirs."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Importance resampling: draw documents so that the draw resembles a target text.

Texts are described by how often their word runs fall into hashed buckets. A
bucket gains weight when the target holds it more often than the documents do,
and a document weighs as much as its features on average. Gumbel noise, hashed
from the id, turns the top of the list into a random draw by weight that every
run repeats exactly.

The features come from Arrow kernels: words are coded by a dictionary, runs
are pairs of shifted codes, and only distinct runs are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.numbering import number_within
from trialforge.llm.stored import stored
from trialforge.llm.text_columns import arrow_column, in_slices
from trialforge.sources.tables import read_table

# What separates words: every ASCII character but lower-case letters and digits.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS, LONGEST_RUN = 10_000, 1
# Weights and noise are whole thousandths.
SCALE = 1000
SEED = 2024
LEAST_WORDS, DRAWN_PERCENT = 20, 10
SLICE_BYTES = 4_000_000


class Features(NamedTuple):
    """Bucket and text of every feature of some texts, and the words of each text."""

    buckets: np.ndarray
    owners: np.ndarray
    n_words: np.ndarray


def features(texts: pa.Array, longest_run: int = LONGEST_RUN) -> Features:
    """All runs of 1 to `longest_run` consecutive words of each text, repeats included; null texts have none."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAK)
    words, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")  # a text that starts or ends with a break has an empty word there
    words, owners = words.filter(filled).dictionary_encode(), np.asarray(owners.filter(filled), np.int64)
    codes = np.asarray(words.indices, np.int64)
    names = words.dictionary.cast(pa.binary()).to_pylist()
    runs, hashes = codes, [crc32(name) for name in names]
    buckets, of_text = [take(hashes, runs)], [owners]
    for length in range(2, longest_run + 1):
        distinct, runs = np.unique(runs[: len(codes) - length + 1] * len(names) + codes[length - 1 :], return_inverse=True)
        hashes = [crc32(b" " + names[pair % len(names)], hashes[pair // len(names)]) for pair in distinct.tolist()]
        inside = owners[: len(runs)] == owners[length - 1 :]
        buckets.append(take(hashes, runs)[inside])
        of_text.append(owners[: len(runs)][inside])
    return Features(np.concatenate(buckets), np.concatenate(of_text), np.bincount(owners, minlength=len(texts)))


def take(hashes: list[int], runs: np.ndarray) -> np.ndarray:
    return (np.array(hashes, np.int64) % BUCKETS)[runs]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows' `text` fall into each bucket. Each task sends its sums, one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in in_slices(batch.column(0), SLICE_BYTES):
                total += np.bincount(features(part).buckets, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[np.asarray(counted["bucket"])] = np.asarray(counted["n"])
    return total


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The weight of each bucket: the log of its share in the target over its share in the documents."""
    held, wanted = int(docs.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        floor(SCALE * log((t + 1) * held / ((s + 1) * wanted))) for s, t in zip(docs.tolist(), target.tolist(), strict=True)
    ], np.int64)


def weigh(text: Column, gain: np.ndarray) -> Column:
    """Words, features and weight (the floored mean gain of its features; 0 without any) of whole texts."""

    def compute(texts: pa.Array) -> pa.Array:
        columns = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]]
        for part in in_slices(texts, SLICE_BYTES):
            found = features(part)
            n = np.bincount(found.owners, minlength=len(part))
            # Sums of whole numbers far below 2**53 are exact in doubles.
            total = np.bincount(found.owners, gain[found.buckets], len(part)).astype(np.int64)
            for column, values in zip(columns, (found.n_words, n, total // np.maximum(n, 1)), strict=True):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in columns], ["n_words", "n_features", "weight"])

    return arrow_column(text, lambda: compute, "struct<n_words:long,n_features:long,weight:long>")


def noise(doc_id: Column) -> Column:
    """Gumbel noise that depends on the id and the seed alone; rows without an id share the noise of an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of docs (doc_id, text), toward the texts of `target`.

    Of the rows with at least LEAST_WORDS words, DRAWN_PERCENT in a hundred are
    drawn: the highest scores, ties to the smaller id. They are ranked from 1;
    the other rows have no rank. Null and empty texts have no features and
    weight 0. Rows that repeat are drawn each by itself. Empty tables give
    empty results, and an empty target draws by rarity.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", weigh(F.col("text"), gain).alias("own"))
    scored = stored(weighed.select("doc_id", "own.*", (F.col("own.weight") + noise(F.col("doc_id"))).alias("score")), "scored")

    # Scores lie within some 100,000 whole numbers however many rows there are, so this table is small.
    able = F.col("n_words") >= LEAST_WORDS
    levels = scored.filter(able).groupBy("score").count().orderBy(F.desc("score")).collect()
    drawn = DRAWN_PERCENT * sum(level["count"] for level in levels) // 100
    lowest, above = None, 0
    for level in levels:
        if above >= drawn:
            break
        lowest, above = level.score, above + level["count"]
    fields = ["doc_id", "n_features", "weight", "score"]
    if lowest is None:
        return scored.select(*fields, F.lit(None).cast("long").alias("rank"))

    near_top = able & (F.col("score") >= lowest)
    order = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    top = number_within(scored.filter(near_top).select(*fields, F.lit(0).alias("all"), order.alias("order")), "all", "order", "place")
    ranked = top.select(*fields, F.when(F.col("place") < drawn, F.col("place") + 1).cast("long").alias("rank"))
    return ranked.union(scored.filter(~near_top).select(*fields, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's kind of text, and the rank of those drawn."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

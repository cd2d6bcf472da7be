"""Toxicity of texts, scored by a factorization machine over hashed terms.

A linear model adds up one weight per term. The factorization machine also
gives each term a short vector and adds the product of the vectors for every
pair of terms in a text, so it learns that an insult next to the mention of a
group weighs more than either alone. Both parts are sums over the terms, and a
text costs time in proportion to its length.

The model learns from a bounded sample of labelled documents. Only their
hashed terms come to the driver.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.text_columns import arrow_column, in_slices, list_array
from trialforge.sources.tables import read_table

TERM = re.compile(r"\w+")
STEM = 4
BUCKETS = 1 << 18
# The most labelled documents that a model learns from, and the fewest of them that a term must occur in.
TRAINING_ROWS, LEAST_ROWS = 20_000, 3
# The chi-squared statistic (one degree of freedom) from which a term is taken to depend on the label.
LEAST_ASSOCIATION = 20.0
FACTORS, PASSES, BATCH_ROWS = 8, 12, 128
LEARNING_RATE, PENALTY = 0.1, 1e-4
THRESHOLD = 0.5
# Texts are scored in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 1_000_000
HELD_OUT_PART = 5


class Model(NamedTuple):
    """Weights and factors of the terms that the model knows; position 0 is every text's constant."""

    position: np.ndarray  # by bucket; -1 for unknown terms
    weights: np.ndarray
    factors: np.ndarray


def buckets_of(text: str) -> np.ndarray:
    """The hashed distinct terms of a text in lower case: its words, and the stems that inflected words share."""
    words = set(TERM.findall(text.lower()))
    terms = words | {f"{word[:STEM]}-" for word in words if len(word) > STEM}
    return np.unique(np.fromiter((crc32(term.encode()) % BUCKETS for term in terms), np.int32, len(terms)))


def raw_scores(model: Model, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of rows that start at `starts` in `terms`, and the sums of their factors."""
    vectors = model.factors[terms]
    sums = np.add.reduceat(vectors, starts)
    pairs = (sums**2 - np.add.reduceat(vectors**2, starts)).sum(axis=1) / 2
    return np.add.reduceat(model.weights[terms], starts) + pairs, sums


def known_terms(model: Model, buckets: np.ndarray) -> np.ndarray:
    positions = model.position[buckets]
    return np.append(0, positions[positions >= 0])


def telling_terms(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Buckets whose presence depends on the label by a chi-squared test; the rest would only let rows be memorised."""
    if not len(rows):
        return np.empty(0, np.int64)
    count = np.bincount(np.concatenate(rows), minlength=BUCKETS)
    toxic = np.bincount(np.concatenate(rows), np.repeat(labels, [len(row) for row in rows]), BUCKETS)
    share = labels.mean()
    expected = np.maximum(count * share * (1 - share) * (1 - count / len(rows)), 1e-9)
    return np.flatnonzero((count >= LEAST_ROWS) & ((toxic - count * share) ** 2 / expected >= LEAST_ASSOCIATION))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Learn from each row's buckets by adaptive gradient steps on the logistic loss."""
    known = telling_terms(rows, labels)
    position = np.full(BUCKETS, -1, np.int32)
    position[known] = np.arange(1, len(known) + 1)
    random = np.random.default_rng(0)
    model = Model(position, np.zeros(len(known) + 1), random.normal(0, 0.01, (len(known) + 1, FACTORS)))
    model.factors[0] = 0
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.weights[0] = np.log(share / (1 - share))
    rows = [known_terms(model, row) for row in rows]
    past_weights, past_factors = np.full_like(model.weights, 1e-6), np.full_like(model.factors, 1e-6)
    for _ in range(PASSES):
        order = random.permutation(len(rows))
        for first in range(0, len(rows), BATCH_ROWS):
            batch = order[first : first + BATCH_ROWS]
            sizes = [len(rows[i]) for i in batch]
            terms, starts = np.concatenate([rows[i] for i in batch]), np.cumsum([0, *sizes[:-1]])
            score, sums = raw_scores(model, terms, starts)
            error = np.repeat((probability(score) - labels[batch]) / len(batch), sizes)
            step = np.bincount(terms, error, len(model.weights)) + PENALTY * model.weights
            slope = error[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[terms])
            steps = np.stack([np.bincount(terms, slope[:, k], len(model.weights)) for k in range(FACTORS)], axis=1)
            steps += PENALTY * model.factors
            steps[0] = 0  # the constant takes no part in pairs
            past_weights += step**2
            past_factors += steps**2
            model.weights[:] -= LEARNING_RATE * step / np.sqrt(past_weights)
            model.factors[:] -= LEARNING_RATE / 10 * steps / np.sqrt(past_factors)
    return model


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def hashed_terms(text: Column) -> Column:
    """The hashed distinct terms (array of int) of whole texts; null texts have none."""

    def compute(texts: pa.Array) -> pa.Array:
        rows = [buckets_of(text.as_py() or "") for text in texts]
        return list_array(pa.array(np.concatenate([*rows, np.empty(0, np.int32)]), pa.int32()), [len(row) for row in rows])

    return arrow_column(text, lambda: compute, "array<int>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_PART == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on at most TRAINING_ROWS labelled documents that are not held out.

    The sample is taken by a hash of the id. Its bounded list of ids is
    broadcast to the documents, so that no other text moves. Rows without a
    label are not used; without any row the model scores every text alike.
    """
    sample = (
        labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "label", hashed_terms(F.col("text")).alias("terms")
    ).toArrow().sort_by("doc_id")
    terms = [np.asarray(row.values, np.int32) for chunk in rows["terms"].chunks for row in chunk]
    return fit(terms, np.asarray(rows["label"], float))


def toxicity(text: Column, model: Model) -> Column:
    """Chance (double) that whole texts are toxic. Null and empty texts get the model's constant."""

    def prepare():
        def chances(texts: pa.Array) -> np.ndarray:
            rows = [known_terms(model, buckets_of(text.as_py() or "")) for text in texts]
            starts = np.cumsum([0, *map(len, rows[:-1])])
            return probability(raw_scores(model, np.concatenate(rows), starts)[0])

        def compute(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([np.empty(0), *map(chances, in_slices(texts, SLICE_BYTES))]))

        return compute

    return arrow_column(text, prepare, "double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, with the verdict at one half."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

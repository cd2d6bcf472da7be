"""Near-duplicate documents by an exact n-gram Jaccard join with grouped prefixes.

A document's set holds the hashes of its word shingles. Two documents link
when their sets share at least a given percentage of their union. In one fixed
order of all shingles, such sets have a shingle in common among their first
few, the prefix. Shingles that many documents hold go last in that order, so
that prefixes are telling.

Documents with the same prefix and set size form one group, which enters the
join once. The join runs in passes, so that a family of near copies never becomes
all of its pairs. The first pass compares each group with the first group that
shares a prefix shingle, and each member with its group; the second compares
groups with a few others. The links found make components. The last pass takes
up all that may still link different components: pairs of groups that share
enough of their prefixes, expanded to their members. Every candidate is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.components import connected_components
from trialforge.llm.id_filter import with_likely_ids
from trialforge.llm.stored import scratch, stored
from trialforge.llm.text_columns import arrow_column, list_array
from trialforge.llm.word_hashes import hash_windows, hash_words, in_groups, mix
from trialforge.sources.tables import read_table

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
# The most common shingles go last; how many of them changes the work, never the result.
COMMON_SHINGLES, LEAST_IN_BATCH, BATCH_SHINGLES = 100_000, 2, 1_000_000
# Groups of other components that a group is compared with before the last pass; this too changes only the work.
TRIES = 6
SIGNATURE = "struct<n:int,set_key:struct<a:bigint,b:bigint>,prefix_key:bigint,prefix:array<bigint>>"
SIGNATURE_ARROW = pa.struct({
    "n": pa.int32(), "set_key": pa.struct({"a": pa.int64(), "b": pa.int64()}), "prefix_key": pa.int64(),
    "prefix": pa.list_(pa.int64()),
})


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, without words it has none."""
    for _, group in in_groups(texts):
        words = hash_words(group, lower=True)
        windows = hash_windows(words.hashes, SHINGLE_WORDS)
        for first, end in zip(words.firsts[:-1], words.firsts[1:], strict=True):
            if end - first < SHINGLE_WORDS:
                yield hash_windows(words.hashes[first:end], int(end - first))
                continue
            own = np.sort(windows[first : end - SHINGLE_WORDS + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles of the most documents, sorted. Batches of bounded size report what repeats in them."""

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(sets))
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
        counts = np.diff(starts, append=len(values))
        often = counts >= LEAST_IN_BATCH
        return pa.RecordBatch.from_arrays(
            [pa.array(values[starts[often]].view(np.int64)), pa.array(counts[often], pa.int64())], ["shingle", "docs"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for own in (own for batch in batches for own in shingle_sets(batch.column(0))):
            sets.append(own)
            size += len(own)
            if size >= BATCH_SHINGLES:
                yield repeated(sets)
                sets, size = [], 0
        if sets:
            yield repeated(sets)
        pa.default_memory_pool().release_unused()  # the worker lives on between tasks

    counted = docs.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    top = counted.orderBy(F.desc("docs"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def prefix_length(size: int) -> int:
    """Shingles in which a set must meet every set that is similar enough."""
    return size - ceil(SIMILAR_PERCENT * size / 100) + 1


def signature(text: Column, common: np.ndarray) -> Column:
    """Set size, fingerprints of the set and of its prefix, and the prefix itself."""

    def describe(own: np.ndarray) -> dict:
        if not len(own):
            return {"n": 0, "set_key": {"a": 0, "b": 0}, "prefix_key": 0, "prefix": []}
        late = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own if len(common) else np.zeros(len(own), bool)
        prefix = np.concatenate([own[~late], own[late]])[: prefix_length(len(own))]
        keys = np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64), mix(prefix).sum(dtype=np.uint64)]).view(np.int64)
        return {"n": len(own), "set_key": {"a": keys[0], "b": keys[1]}, "prefix_key": keys[2], "prefix": prefix.view(np.int64)}

    return arrow_column(text, lambda: lambda texts: pa.array(list(map(describe, shingle_sets(texts))), SIGNATURE_ARROW), SIGNATURE)


def shingles(text: Column) -> Column:
    """The set of each text as an array of hashes."""

    def compute(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts))
        return list_array(pa.array(np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)), list(map(len, sets)))

    return arrow_column(text, lambda: compute, "array<bigint>")


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids whose whole sets are similar enough."""
    pairs, drop_pairs = scratch(pairs.distinct(), "candidates")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    involved = with_likely_ids(docs.select("doc_id", "text"), ids).join(ids, "doc_id", "left_semi")
    sets, drop_sets = scratch(involved.select("doc_id", shingles(F.col("text")).alias("own")), "shingle-sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("own").alias(f"own_{name}"))
    shared = F.size(F.array_intersect("own_a", "own_b"))
    links = stored(pairs.join(side("a"), "a").join(side("b"), "b").filter(
        100 * shared >= SIMILAR_PERCENT * (F.size("own_a") + F.size("own_b") - shared)
    ).select("a", "b"), "links")
    drop_pairs()
    drop_sets()
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs (doc_id, text).

    component_id is the smallest doc_id reachable by links, itself included.
    Texts without words link with nothing. Rows that share a doc_id all
    get the smallest component that one of them lies in.
    """
    signed = docs.select("doc_id", signature(F.col("text"), common_shingles(docs)).alias("own"))
    rows = stored(signed.select("doc_id", "own.*"), "shingle-prefixes")
    filled = rows.filter("n > 0")
    group_key, set_key = ["n", "prefix_key"], ["n", "prefix_key", "set_key"]
    groups = stored(filled.groupBy(*group_key).agg(F.min("doc_id").alias("group_id")), "groups")
    members = filled.groupBy(*set_key).agg(F.min("doc_id").alias("member")).join(groups, group_key)
    members = stored(members.select("n", "set_key", "member", "group_id"), "members")

    # One document of each group carries its prefix. Only shingles that several groups hold are of use, a small part
    # of all; what is certainly not among them is left out before anything moves.
    held = filled.select(*group_key, "doc_id", F.explode("prefix").alias("shingle"))
    shared, drop_shared = scratch(held.groupBy("shingle").count().filter("count > 1").select("shingle"), "shared-shingles")
    carriers = groups.select(*group_key, F.col("group_id").alias("doc_id"))
    held = with_likely_ids(held, shared, "shingle").join(carriers, [*group_key, "doc_id"], "left_semi")
    likely, drop_likely = scratch(held.select("shingle", F.col("doc_id").alias("group_id"), "n"), "likely-shingles")
    first = likely.groupBy("shingle").agg(F.min("group_id").alias("first"), F.max("group_id").alias("last")).filter("first < last")
    held = stored(likely.join(first.select("shingle", "first"), "shingle"), "held-shingles")
    drop_shared()
    drop_likely()

    sizes = groups.select(F.col("group_id").alias("first"), F.col("n").alias("n_first"))
    with_first = held.filter("first < group_id").select("first", "group_id", "n").distinct().join(sizes, "first")
    near = with_first.filter(similar_sizes("n", "n_first")).select(F.col("first").alias("a"), F.col("group_id").alias("b"))
    within = members.filter(F.col("group_id") < F.col("member")).filter(similar_sizes("n", "n")).select(F.col("group_id").alias("a"), F.col("member").alias("b"))
    links = verified(near.union(within), docs)

    links = links.union(verified(with_others(mixed_shingles(held, with_component(members, links))), docs))
    labelled = with_component(members, links)
    links = links.union(verified(across_components(mixed_shingles(held, labelled), labelled), docs))
    components = connected_components(links)

    named = filled.join(members.select("n", "set_key", "member"), ["n", "set_key"]).select("doc_id", "member")
    named = named.join(components.withColumnRenamed("node", "member"), "member", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "member")).alias("component_id")
    )
    return rows.select("doc_id", F.col("n").cast("long").alias("n_shingles")).join(named, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def similar_sizes(a: str, b: str) -> Column:
    """Whether different sets of these sizes can link; of equal size, each has at least one shingle that the other lacks."""
    most_shared = F.least(a, b) - (F.col(a) == F.col(b)).cast("int")
    return 100 * most_shared >= SIMILAR_PERCENT * (F.col(a) + F.col(b) - most_shared)


def with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """(group_id, member, component) by the links found so far."""
    components = connected_components(links).withColumnRenamed("node", "member")
    return stored(members.join(components, "member", "left").select(
        "group_id", "member", F.coalesce("component", "member").alias("component")
    ), "labelled")


def mixed_shingles(held: DataFrame, labelled: DataFrame) -> DataFrame:
    """The groups of each prefix shingle, with a label, where they do not all lie in one component.

    A group whose members are all in one component is labelled by it, any other group by itself.
    """
    of_group = labelled.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    whole = F.col("low") == F.col("high")
    label = F.struct(whole.alias("whole"), F.when(whole, F.col("low")).otherwise(F.col("group_id")).alias("id"))
    named = held.join(of_group.select("group_id", label.alias("label")), "group_id").select("shingle", "group_id", "n", "label")
    mixed = named.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high")
    return stored(named.join(mixed.select("shingle"), "shingle", "left_semi"), "mixed-shingles")


def with_others(held: DataFrame) -> DataFrame:
    """Pair each group with a few groups of other components, picked by hash from those that share its shingles.

    Near copies that differ too much from the first of their family are
    close to many others of it, so this joins most of a family for a number
    of pairs in proportion to its size.
    """
    order = F.xxhash64("shingle", "group_id")
    picked = held.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "group_id", "n", "label")).alias("other"))
    pairs = held.join(picked, "shingle").filter((F.col("label") != F.col("other.label")) & similar_sizes("n", "other.n"))
    tries = [F.min(F.struct(F.xxhash64(F.lit(k), "shingle").alias("order"), F.col("other.group_id").alias("id"))) for k in range(TRIES)]
    chosen = pairs.groupBy("group_id").agg(F.array(*tries).alias("others"))
    return chosen.select("group_id", F.explode("others.id").alias("other")).select(
        F.least("group_id", "other").alias("a"), F.greatest("group_id", "other").alias("b")
    )


def across_components(open_: DataFrame, labelled: DataFrame) -> DataFrame:
    """Pairs of members in different components whose groups may still link.

    Each group is matched with the larger components that hold its shingles,
    and only then with their groups, so a pair appears once however much it
    shares. Similar sets share a minimum of prefix shingles, since beyond the
    prefix that ends first there are too few left to make up for it. What a
    group shares with a whole component bounds what it shares with its groups.
    """
    groups = open_.select("group_id", "n", "label").distinct()
    ranks = groups.groupBy("label").agg(F.count(F.lit(1)).alias("groups")).select(
        "label", F.struct("groups", "label").alias("rank")
    )
    ranked = open_.join(ranks, "label")
    larger = ranked.select("shingle", F.col("rank").alias("larger")).distinct()
    touched = ranked.join(larger, "shingle").filter(F.col("rank") < F.col("larger")).groupBy("group_id", "n", "larger").agg(
        F.count(F.lit(1)).alias("shared")
    )
    needed = F.ceil(SIMILAR_PERCENT * (F.col("n") + F.col("n_b")) / (100 + SIMILAR_PERCENT))
    beyond = F.greatest(*(F.floor(F.col(n) * SIMILAR_PERCENT / 100) for n in ("n", "n_b")))
    others = groups.select(F.col("group_id").alias("group_id_b"), F.col("n").alias("n_b"), F.col("label").alias("label_b"))
    pairs = touched.join(others, F.col("larger.label") == F.col("label_b")).filter(
        similar_sizes("n", "n_b") & (F.col("shared") + beyond >= needed)
    )
    ends = [labelled.select(F.col("group_id").alias(g), F.col("member").alias(m), F.col("component").alias(f"of_{m}"))
            for g, m in (("group_id", "a"), ("group_id_b", "b"))]
    # Members of one group with different sets are candidates as well when they lie in different components.
    own = labelled.select("group_id", F.col("member").alias("a"), F.col("component").alias("of_a")).join(
        labelled.select("group_id", F.col("member").alias("b"), F.col("component").alias("of_b")), "group_id"
    ).filter("a < b and of_a <> of_b").select("a", "b")
    return pairs.join(ends[0], "group_id").join(ends[1], "group_id_b").filter("of_a <> of_b").select("a", "b").union(own)


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

"""Remove passages that repeat, within a document or across documents, by recompression.

A passage repeats where a window of words also starts somewhere else. To find
such windows without comparing all of them, every text is recompressed: in
each round, runs of equal symbols become one symbol, and so do pairs of a left
and a right symbol, where a hash of the symbol says which it is. Symbols are
named by hashes of what they stand for, so that equal passages of any two
documents get the same symbols, but for a few at their ends.

Each window is represented by one symbol well inside it, and neighbouring
windows that choose the same one form a segment. Spark counts the symbols:
most occur once, and their windows are unique. Where a whole segment occurs
again, all its windows repeat. What is left are segments that share a symbol
and differ somewhere, at the ends of repeated passages; only their windows are
compared one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.id_filter import with_likely_ids
from trialforge.llm.stored import stored
from trialforge.llm.text_columns import arrow_column
from trialforge.llm.word_hashes import ALL_SPACE, BASE, hash_windows, hash_words, in_groups, mix
from trialforge.sources.tables import read_table

WINDOW = 35
ROUNDS = 2
# A symbol may represent a window when it, and all words that its making looked at, lie inside.
MARGIN = 9
NOT_CHOSEN = np.uint64(0xFFFFFFFFFFFFFFFF)
SEGMENTS = "array<struct<symbol:bigint,content:bigint,first:int,windows:int>>"
SEGMENTS_ARROW = pa.list_(pa.struct({"symbol": pa.int64(), "content": pa.int64(), "first": pa.int32(), "windows": pa.int32()}))
WINDOWS = "array<struct<first:int,content:bigint>>"
WINDOWS_ARROW = pa.list_(pa.struct({"first": pa.int32(), "content": pa.int64()}))
KEPT = "struct<n_words:bigint,n_removed:bigint,kept:string>"
KEPT_ARROW = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()})


class Symbols(NamedTuple):
    """Symbols in text order: name, first and end word, and the words that the symbol depends on."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray


def with_neighbours(symbols: Symbols, before: np.ndarray, after: np.ndarray) -> Symbols:
    """Let the marked symbols depend on the one before or after them, too."""
    left, right = symbols.left.copy(), symbols.right.copy()
    left[1:] = np.where(before[1:], np.minimum(left[1:], symbols.left[:-1]), left[1:])
    right[:-1] = np.where(after[:-1], np.maximum(right[:-1], symbols.right[1:]), right[:-1])
    # At the ends of the words, what stands beyond them is unknown.
    left[:1] -= before[:1] * WINDOW
    right[-1:] += after[-1:] * WINDOW
    return symbols._replace(left=left, right=right)


def merged(symbols: Symbols, firsts: np.ndarray, names: np.ndarray) -> Symbols:
    """Blocks of symbols that begin at `firsts` as one symbol each."""
    lasts = np.append(firsts[1:], len(symbols.name)) - 1
    return Symbols(names, symbols.start[firsts], symbols.end[lasts],
                   np.minimum.reduceat(symbols.left, firsts), np.maximum.reduceat(symbols.right, firsts))


def recompress(words: np.ndarray) -> Symbols:
    """Name runs and pairs of word hashes for a number of rounds."""
    place = np.arange(len(words))
    symbols = Symbols(words, place, place + 1, place, place + 1)
    for round_ in range(ROUNDS):
        everywhere = np.ones(len(symbols.name), bool)
        name = symbols.name
        firsts = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        sizes = np.diff(firsts, append=len(name)).astype(np.uint64)
        names = np.where(sizes > 1, mix(name[firsts] * np.uint64(BASE) + sizes), name[firsts])
        symbols = merged(with_neighbours(symbols, everywhere, everywhere), firsts, names)

        name = symbols.name
        right_kind = (mix(name + np.uint64(round_ + 1)) & np.uint64(1)).astype(bool)
        joins = np.concatenate([[False], ~right_kind[:-1] & right_kind[1:]])  # with the symbol before
        joined = np.append(joins[1:], False)
        symbols = with_neighbours(symbols, right_kind & ~joins, ~right_kind & ~joined)
        firsts = np.flatnonzero(~joins)
        second = name[np.minimum(firsts + 1, len(name) - 1)]
        names = np.where(joined[firsts], mix(mix(name[firsts]) * np.uint64(BASE) + second), name[firsts])
        symbols = merged(symbols, firsts, names)
    return symbols


def representatives(words: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, a name for its symbol with the words around, and where the symbol starts.

    A window without any such symbol stands for itself.
    """
    symbols = recompress(words)
    local = (symbols.start - symbols.left <= MARGIN) & (symbols.right - symbols.end <= MARGIN)
    order = np.where(local, mix(symbols.name), NOT_CHOSEN)
    at = np.arange(len(windows))
    first = np.searchsorted(symbols.start, at + MARGIN)
    last = np.searchsorted(symbols.end, at + WINDOW - MARGIN, "right")
    some = first < last
    bounds = np.stack([first[some], last[some]], axis=1).reshape(-1)
    lowest = np.full(len(windows), NOT_CHOSEN)
    if len(bounds):
        lowest[some] = np.minimum.reduceat(np.append(order, NOT_CHOSEN), bounds)[::2]
    chosen = np.flatnonzero(lowest != NOT_CHOSEN)
    names, place = windows.copy(), -1 - at
    if len(chosen):
        # Of equal symbols in a window the first counts: sorted by name and place, it is the first from the margin on.
        distinct, code = np.unique(order, return_inverse=True)
        places = np.sort(code * (len(words) + 1) + symbols.start)
        wanted = np.searchsorted(distinct, lowest[chosen]) * (len(words) + 1) + chosen + MARGIN
        place[chosen] = places[np.searchsorted(places, wanted)] % (len(words) + 1)
        # Every window that chooses a symbol also holds the words around it, and they tell chance repeats apart.
        names[chosen] = hash_windows(words, 2 * MARGIN + 1)[place[chosen] - MARGIN]
    return names, place


def segments_of(texts: pa.Array) -> pa.Array:
    """The segments of each text, with the hash of each segment's content."""
    rows = []
    for _, group in in_groups(texts):
        words = hash_words(group, lower=False)
        windows = hash_windows(words.hashes, WINDOW)
        symbol, place = representatives(words.hashes, windows) if len(windows) else (windows, np.empty(0, int))
        for first, end in zip(words.firsts[:-1], words.firsts[1:], strict=True):
            count = max(0, end - first - WINDOW + 1)
            if not count:
                rows.append([])
                continue
            own, at, names = windows[first : first + count], place[first : first + count], symbol[first : first + count]
            starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            sizes = np.diff(starts, append=count)
            inside = np.arange(count) - np.repeat(starts, sizes)
            content = np.add.reduceat(mix(own + inside.astype(np.uint64)), starts).view(np.int64)
            rows.append([
                {"symbol": a, "content": b, "first": c, "windows": d}
                for a, b, c, d in zip(names[starts].view(np.int64).tolist(), content.tolist(), starts.tolist(), sizes.tolist(), strict=True)
            ])
    return pa.array(rows, SEGMENTS_ARROW)


def windows_of(text: Column, wanted: Column) -> Column:
    """The hash of every window of the wanted segments of each text."""

    def compute(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            row = row.as_py()
            own = hash_windows(hash_words([row["text"]], lower=False).hashes, WINDOW).view(np.int64)
            found.append([{"first": i, "content": own[i]} for s in row["wanted"] for i in range(s["first"], s["first"] + s["windows"])])
        return pa.array(found, WINDOWS_ARROW)

    return arrow_column(F.struct(text.alias("text"), wanted.alias("wanted")), lambda: compute, WINDOWS)


def without_windows(text: Column, repeated: Column) -> Column:
    """Number of words, number of removed ones, and the kept words joined by spaces."""

    def cut(text: str | None, repeated: list[dict] | None) -> dict:
        words = (text or "").encode().translate(ALL_SPACE).split()
        depth = np.zeros(len(words) + 1, np.int64)
        for span in repeated or ():
            depth[span["first"]] += 1
            depth[span["first"] + span["windows"] + WINDOW - 1] -= 1
        kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist() if repeated else range(len(words))
        return {"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join([words[i] for i in kept]).decode()}

    def compute(rows: pa.Array) -> pa.Array:
        return pa.array([cut(*row.as_py().values()) for row in rows], KEPT_ARROW)

    return arrow_column(F.struct(text.alias("text"), repeated.alias("repeated")), lambda: compute, KEPT)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(row_key, first, windows): runs of windows of docs (row_key, text) that also start somewhere else."""
    segments = arrow_column(F.col("text"), lambda: segments_of, SEGMENTS)
    segments = stored(docs.select("row_key", F.explode(segments).alias("s")).select("row_key", "s.*"), "segments")
    shared = segments.groupBy("symbol").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("symbol")
    segments = stored(segments.join(shared, "symbol"), "shared-segments")
    kinds = stored(segments.groupBy("symbol", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row_key", "first", "windows")).alias("one")
    ), "segment-kinds")
    whole = segments.join(kinds.filter("times > 1").select("symbol", "content"), ["symbol", "content"], "left_semi")

    # Of the segments that differ in spite of their symbol, one of each kind is compared window by window.
    several = kinds.groupBy("symbol").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("symbol")
    wanted = kinds.join(several, "symbol", "left_semi").select("one.*", "times")
    wanted = stored(wanted.groupBy("row_key").agg(F.collect_list(F.struct("first", "windows")).alias("wanted")), "wanted")
    texts = with_likely_ids(docs, wanted, "row_key").dropDuplicates(["row_key"]).join(wanted, "row_key")
    windows = texts.select("row_key", F.explode(windows_of(F.col("text"), F.col("wanted"))).alias("w"))
    windows = stored(windows.select("row_key", "w.*"), "windows")
    again = windows.groupBy("content").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("content")
    single = windows.join(again, "content", "left_semi").select("row_key", "first", F.lit(1).alias("windows"))
    return whole.select("row_key", "first", "windows").union(single)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of docs (doc_id, text).

    Every word inside a repeated window goes, the first occurrence included.
    A null text has no words; a text shorter than a window keeps all.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    repeated = repeated_windows(keyed.select("row_key", "text")).groupBy("row_key").agg(
        F.collect_set(F.struct("first", "windows")).alias("repeated")
    )
    return keyed.join(repeated, "row_key", "left").select(
        "doc_id", without_windows(F.col("text"), F.col("repeated")).alias("own")
    ).select("doc_id", "own.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )

"""Benchmark passages in training documents, found with a suffix automaton.

The automaton holds every run of words of every benchmark item. A document's
words stream through it once, which tells at each word how long a run ending
there also stands in an item. Runs of at least the window length mark their
words as hit; an item shorter than a window counts when it occurs whole.

A benchmark of any size works: its items are dealt into blocks of bounded
size, each with an automaton of its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.text_columns import arrow_column
from trialforge.sources.storage import cut_lineage
from trialforge.sources.tables import read_table

WINDOW = 10
# Items are dealt into blocks of about so many characters, which bounds an automaton to some 100 MB.
BLOCK_CHARACTERS = 1_000_000
# A document with a larger share of its words in benchmark passages goes as a whole.
MOST_COVERAGE = 0.5
HITS_TYPE = "struct<n_words:bigint,longest:bigint,ranges:array<struct<start:bigint,end:bigint>>,items:array<string>>"
HITS_ARROW = pa.struct({
    "n_words": pa.int64(), "longest": pa.int64(),
    "ranges": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "items": pa.list_(pa.string()),
})
# Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A to Z count as a to z.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SEPARATED = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(SEPARATED).split()


class BenchmarkAutomaton:
    """Suffix automaton over the words of all items. Items without an id mark words as hit, but are not listed."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.found: dict[int, set[str | None]] = {}  # items by the state that a window's words lead to
        self.short: dict[int, list[tuple[int, str | None]]] = {}  # length and id of short items by the state of their last word
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self.extend(last, word)
        for item, words in texts:
            for _, state, matched in self.walk(words):
                if matched >= window:
                    self.found.setdefault(self.suffix_state(state, window), set()).add(item)
            if len(words) < window:
                self.short.setdefault(self.suffix_state(state, len(words)), []).append((len(words), item))
        self.window_state = [self.suffix_state(s, window) if self.length[s] >= window else 0 for s in range(len(self.next))]

    def add_state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def extend(self, last: int, word: bytes) -> int:
        """Add one more word after the item words that lead to `last`; the state of the longer run."""
        if (there := self.next[last].get(word)) is not None:  # another item has this run
            return there if self.length[there] == self.length[last] + 1 else self.split(last, word, there)
        new = self.add_state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            there = self.next[state][word]
            self.link[new] = there if self.length[there] == self.length[state] + 1 else self.split(state, word, there)
        return new

    def split(self, state: int, word: bytes, there: int) -> int:
        """Give the runs of `there` that continue `state` a state of their own."""
        copy = self.add_state(self.length[state] + 1, self.link[there], dict(self.next[there]))
        self.link[there] = copy
        while state >= 0 and self.next[state].get(word) == there:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def suffix_state(self, state: int, length: int) -> int:
        """The state of the last `length` words of a run that leads to `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def walk(self, words: list[bytes]) -> Iterable[tuple[int, int, int]]:
        """Position after each word, its state, and the length of the longest run ending there that an item has."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for position, word in enumerate(words, 1):
            while (there := following[state].get(word)) is None and state:
                state = link[state]
                matched = length[state]
            if there is not None:
                state = there
                matched += 1
                yield position, state, matched

    def hits(self, text: str) -> dict:
        """Words of a text, its longest run shared with an item, the hit word ranges, and the items they come from."""
        words = words_of(text)
        ranges: list[list[int]] = []
        items: set[str | None] = set()
        longest = 0
        for end, state, matched in self.walk(words):
            longest = max(longest, matched)
            size = 0
            if matched >= self.window:
                size = self.window
                items |= self.found[self.window_state[state]]
            if self.short:
                at = state
                while at > 0:
                    for length, item in self.short.get(at, ()):
                        if length <= matched:
                            size = max(size, length)
                            items.add(item)
                    at = self.link[at]
            if size:
                start = end - size
                while ranges and start <= ranges[-1][1]:
                    start = min(start, ranges.pop()[0])
                ranges.append([start, end])
        return {"n_words": len(words), "longest": longest, "items": sorted(items - {None}),
                "ranges": [{"start": start, "end": end} for start, end in ranges]}


def benchmark_hits(text: Column, items: list[tuple[str | None, str]], window: int = WINDOW) -> Column:
    """What whole texts share with a bounded list of (item id, item text); null texts have no words."""

    def prepare():
        hits = BenchmarkAutomaton(items, window).hits
        return lambda texts: pa.array([hits(text.as_py() or "") for text in texts], HITS_ARROW)

    return arrow_column(text, prepare, HITS_TYPE)


def with_hits(docs: DataFrame, benchmark: DataFrame, out: str, window: int = WINDOW) -> DataFrame:
    """Add what each document shares with the benchmark (item_id, text) as an array column with an entry for each block.

    Items without words match nothing, and repeated items count once. What an
    item without an id has in common with a document is hit all the same. With several blocks, the documents are written to the shared
    folder between them, so that one automaton at a time is in memory.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna(subset="text").distinct()
    size = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARACTERS))
    found = docs.withColumn(out, F.array().cast(f"array<{HITS_TYPE}>"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        own = benchmark_hits(F.col("text"), [(row.item, row.text) for row in rows], window)
        found = found.withColumn(out, F.concat(out, F.array(own)))
        if block < blocks - 1:
            found = cut_lineage(found)
    return found


def hit_words(ranges: Column) -> Column:
    """Number of words in the union of word ranges."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    add = lambda sum_, r: F.struct(
        (sum_.n + F.greatest(F.lit(0), r.end - F.greatest(r.start, sum_.end))).alias("n"),
        F.greatest(sum_.end, r.end).alias("end"),
    )
    return F.aggregate(F.sort_array(ranges), start, add, lambda sum_: sum_.n)


def remove_words(text: Column, ranges: Column) -> Column:
    """Texts without the words in the given ranges, nor what stands between those words."""

    def cut(text: str, ranges: list[dict]) -> str:
        places = [match.span() for match in WORD.finditer(text)]
        kept, at = [], 0
        for span in sorted(ranges, key=lambda r: r["start"]):
            kept.append(text[at : max(at, places[span["start"]][0])])
            at = max(at, places[span["end"] - 1][1])
        return "".join([*kept, text[at:]])

    def compute(rows: pa.Array) -> pa.Array:
        each = (row.as_py() for row in rows)
        return pa.array([cut(row["text"], row["ranges"]) if row["ranges"] else row["text"] for row in each], pa.string())

    return arrow_column(F.struct(text.alias("text"), ranges.alias("ranges")), lambda: compute, "string")


def decontaminate(docs: DataFrame, benchmark: DataFrame, most_coverage: float = MOST_COVERAGE) -> DataFrame:
    """Cut benchmark passages out of `text`; documents that consist of them beyond the coverage limit go whole.

    Other columns, repeated rows and clean documents, null texts among them, stay as they are.
    """
    found = with_hits(docs, benchmark, "_hits")
    ranges = F.flatten(F.col("_hits.ranges"))
    covered = hit_words(ranges) > most_coverage * F.col("_hits")[0].n_words
    return found.filter(~covered).withColumn("text", remove_words(F.col("text"), ranges)).select(*docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many lie in benchmark passages, and which items those come from."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_hits(docs, read_table(spark, sf_dir, "benchmark"), "hits")
    items = F.array_sort(F.array_distinct(F.flatten(F.col("hits.items"))))
    return found.select(
        "doc_id",
        F.col("hits")[0].n_words.alias("n_words"),
        hit_words(F.flatten(F.col("hits.ranges"))).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)

"""Group spelling variants: words that differ from a far more common word by one letter.

Two words one edit apart share their first or their second half, so each word
is only compared with the words that share a half of it. There, bitsets over
the other words say who has a given letter at a given position. Reading a word
letter by letter, a few operations on whole bitsets keep track of all words
that agree so far, and of all that agree but for one replaced, added or
missing letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialforge.llm.stored import stored

LEAST_LETTERS, LEAST_COUNT = 7, 2
# How much more common than a variant its form must be.
RATIO = 10
WORD = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
# Words that a Python worker counts before it hands them on, and the most words in one index.
COUNTED_WORDS, INDEX_WORDS = 300_000, 16_384
FOUND_ROWS = 50_000
NEAR = "word string, n long, n_near long, other_n long, other string"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): lower-cased runs of Latin letters with enough letters and occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def shared_halves(words: DataFrame) -> DataFrame:
    """(size, side, half, rest, word, n): each word under every half that a word one edit away may share.

    Of two such words, `size` is the length of the shorter, or of both. They
    share its first size // 2 letters or all letters after these.
    """
    length, first = F.length("word"), F.floor(F.col("size") / 2).cast("int")
    last = F.col("size") - first
    sized = words.withColumn("size", F.explode(F.array(length, length - 1))).filter(F.col("size") >= LEAST_LETTERS)
    keyed = sized.withColumn("cut", F.explode(F.array(
        F.struct(F.lit("first").alias("side"), F.col("word").substr(F.lit(1), first).alias("half"), F.col("word").substr(first + 1, length).alias("rest")),
        F.struct(F.lit("last").alias("side"), F.col("word").substr(length - last + 1, last).alias("half"), F.col("word").substr(F.lit(1), length - last).alias("rest")),
    )))
    return keyed.select("size", "cut.side", "cut.half", "cut.rest", "word", "n")


class LetterIndex:
    """Bitsets over words: which of them have a given letter at a given position, and which a given length."""

    def __init__(self, words: Iterable[str]) -> None:
        self.at: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.of_length: defaultdict[int, int] = defaultdict(int)
        self.all = 0
        for number, word in enumerate(words):
            bit = 1 << number
            self.all |= bit
            self.of_length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def one_edit_away(self, word: str) -> tuple[int, int]:
        """The words exactly one edit away, and those among them that only add or lack a last letter."""
        at, n = self.at.get, len(word)
        equal, replaced, longer, shorter, all_but_last = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            same = at((i, letter), 0)
            replaced = replaced & same | equal & ~same
            longer = (longer | equal) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | equal
            all_but_last = equal
            equal &= same
        size = self.of_length.get
        at_end = equal & size(n + 1, 0) | all_but_last & size(n - 1, 0)
        return replaced & size(n, 0) | longer & size(n + 1, 0) | shorter & size(n - 1, 0) | at_end, at_end


def near_words(halves: DataFrame) -> DataFrame:
    """Per word and half: how many words are one edit away, and the most common of them.

    A half that very many words share has several indexes; each of its words
    stands in one and is looked up in all. Words in an index are ordered, so
    that the lowest bit of a result is the most common word.
    """
    key = ["size", "side", "half"]
    large = halves.groupBy(*key).count().filter(F.col("count") > INDEX_WORDS)
    dealt = halves.join(large.select(*key, F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("parts")), key, "left")
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    visits = F.coalesce(F.pmod(F.xxhash64("word"), F.col("parts")) != F.col("part"), F.lit(False))
    key.append("part")
    dealt = dealt.select(*key, visits.alias("visits"), "n", "word", "rest")
    dealt = dealt.repartition(*key).sortWithinPartitions(*key, "visits", F.desc("n"), "word")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found: list[tuple] = []
        for (size, side, _, _), group in groupby(rows, key=lambda row: row[:4]):
            indexed, index = [], None
            for visits, members in groupby(group, key=lambda row: row[4]):
                if not visits:
                    members = indexed = list(members)
                index = index or LetterIndex(row[7] for row in indexed)
                for *_, n, word, rest in members:
                    near, at_end = index.one_edit_away(rest)
                    if len(word) > size:  # two words of the greater length meet under that length
                        near &= ~index.of_length[len(rest)]
                    if side == "last":  # these share the first half too and meet there
                        near &= ~at_end
                    if near:
                        *_, other_n, other, _ = indexed[(near & -near).bit_length() - 1]
                        found.append((word, n, near.bit_count(), other_n, other))
                if len(found) >= FOUND_ROWS:
                    yield as_batch(found)
                    found = []
        yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 5
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["word", "n", "n_near", "other_n", "other"])

    return dealt.mapInArrow(look_up, NEAR)


def variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts that is long and common enough.

    `form` is the most common word one edit away (ties: the first in
    code-point order) if it is at least RATIO times as common, else null; `root`
    follows forms to the last. Null and empty texts have no words; repeated
    rows count each time; without words the result is empty.
    """
    words = stored(word_counts(docs), "words")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("other_n"),
                         F.lit(None).cast("string").alias("other"))
    best = F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("order"), "other"))
    joined = near_words(shared_halves(words)).union(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("best")
    )
    form = F.when(-F.col("best.order") >= RATIO * F.col("n"), F.col("best"))
    formed = joined.withColumn("best", form).select(
        "word", F.col("best.other").alias("form"), "n", "n_near", (-F.col("best.order")).alias("form_n")
    )
    formed = stored(formed, "forms")
    ends = roots(formed.filter("form is not null").select("word", "form"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form). Each round doubles the way gone; counts grow RATIO-fold per step, so few are needed."""
    gone = forms.select("word", F.col("form").alias("root"))
    while True:
        further = gone.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(gone.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        gone = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return gone

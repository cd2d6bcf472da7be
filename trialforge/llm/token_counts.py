"""Token counts of texts under a word-level BPE tokenizer.

Words that have not been met are counted together: their symbols lie in one
ragged numpy array, and in every round each word joins all occurrences of its
own lowest-ranked pair at once, until no word has a pair left. The surviving
symbols are the tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.text_columns import arrow_column
from trialforge.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
NO_RANK = np.iinfo(np.int64).max
# The characters of remembered words, and a hundred for each, that one Python worker keeps at most.
REMEMBERED_SIZE = 70_000_000


class WordTokenizer:
    """Counts tokens as the tokenizer file defines them: lower-cased words, merged by rank, spaces dropped."""

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"]
        words = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(words).findall
        self.special = re.compile("|".join(re.escape(token["content"]) for token in spec["added_tokens"]))
        names = byte_names()
        self.inner = np.array([ids[name] for name in names], np.int64)
        self.final = np.array([ids[name + suffix] for name in names], np.int64)
        self.width = max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], NO_RANK), np.append(order, NO_RANK)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.known: dict[str, int] = {}
        self.size = 0

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's own string counts as that one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.count_plain, parts))

    def count_plain(self, text: str) -> int:
        # A capital sigma is lowered by itself, whatever follows it.
        words = self.words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        if self.size > REMEMBERED_SIZE:
            self.known.clear()
            self.size = 0
        if new := list(set(words).difference(self.known)):
            self.known.update(zip(new, self.merge([word.encode() for word in new]).tolist(), strict=True))
            self.size += sum(map(len, new)) + 100 * len(new)
        return sum(map(self.known.__getitem__, words))

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Surviving symbols of each word after all merges."""
        lengths = np.array([len(word) for word in words])
        text = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[text], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[text[ends]]
        counts = np.zeros(len(words), np.int64)
        while len(symbols):
            key = symbols[:-1] * self.width + symbols[1:]
            found = np.searchsorted(self.keys, key)
            rank = np.where((self.keys[found] == key) & (owner[:-1] == owner[1:]), self.ranks[found], NO_RANK)
            rank = np.append(rank, NO_RANK)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            hit = (rank == lowest) & (rank != NO_RANK)
            # Of overlapping occurrences, as in "aaa", every other one counts from the left.
            at = np.flatnonzero(hit)
            run_start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run_start, np.diff(run_start, append=len(at)))
            at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = lowest != NO_RANK  # words without a pair are done
            np.add.at(counts, owner[~keep], 1)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


def byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@lru_cache(maxsize=2)
def tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def count_tokens(text: Column, definition: bytes) -> Column:
    """Tokens (long) of whole texts under a tokenizer definition; null and empty texts have none."""

    def prepare():
        count = tokenizer(definition).count
        return lambda texts: pa.array([count(text.as_py() or "") for text in texts], pa.int64())

    return arrow_column(text, prepare, "long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit of a training sequence."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        definition = file.read()
    counted = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is cut by the split pattern into pieces. Within a piece, the adjacent
pair of lowest merge rank is joined until none is left, the leftmost first
among equals. The pairs wait in a queue of one bucket per rank under a
two-level bitmap, so the next rank comes from two find-first-set steps, and a
piece of n bytes takes O(n log n) however long it is. Entries whose pair has
changed since are skipped when they come up. New words of many texts share one
queue, and all pairs of a bucket are joined at once.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.text_columns import arrow_column, in_slices, list_array
from trialforge.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BITS = 256
NO_RANK = -1
# Takes the place of a token that has been merged into the one before it.
MERGED = -1
# No UTF-8 text holds this byte, and so no token of several bytes does.
SEPARATOR = b"\xff"
# The characters of remembered chunks, and a hundred for each, that one Python worker keeps at most.
REMEMBERED_SIZE = 70_000_000
# Texts are encoded in slices of about so many bytes, whose new words share one queue.
SLICE_BYTES = 2_000_000


class RankQueue:
    """Buckets of positions by merge rank, under a two-level bitmap of the ranks that have any."""

    def __init__(self) -> None:
        self.summary = 0
        self.words: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put each position into the bucket of its rank; those of NO_RANK are left out."""
        positions = positions[ranks != NO_RANK]
        ranks = ranks[ranks != NO_RANK]
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        if not len(ranks):
            return
        firsts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for first, end in zip(firsts, [*firsts[1:], len(ranks)], strict=True):
            rank = int(ranks[first])
            if rank in self.buckets:
                self.buckets[rank].append(positions[first:end])
                continue
            self.buckets[rank] = [positions[first:end]]
            word, bit = divmod(rank, WORD_BITS)
            self.words[word] = self.words.get(word, 0) | 1 << bit
            self.summary |= 1 << word

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions from left to right."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        lowest = bits & -bits
        self.words[word] = bits ^ lowest
        if bits == lowest:
            self.summary ^= 1 << word
        rank = word * WORD_BITS + lowest.bit_length() - 1
        positions = np.sort(np.concatenate(self.buckets.pop(rank)))
        return rank, positions[np.concatenate([[True], positions[1:] != positions[:-1]])]


class Merges:
    """The rank of what two adjacent tokens make together, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.separator = max(ranks.values()) + 1  # stands between pieces and merges with nothing
        self.of_byte = np.array([ranks.get(bytes([i]), self.separator) for i in range(256)])
        pairs = [
            (ranks[token[:i]] * (self.separator + 1) + ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        codes, made = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(codes)
        # A last code that no pair has takes the searches that run past the end.
        self.codes, self.made = np.append(codes[order], np.iinfo(np.int64).max), np.append(made[order], NO_RANK)

    def of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        codes = left * (self.separator + 1) + right
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes[at] == codes, self.made[at], NO_RANK)


def merge_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each piece as packed 32-bit integers, all pieces sharing one queue; a piece that is a token itself stays whole."""
    ranks, separator = merges.ranks, merges.separator
    text = np.frombuffer(SEPARATOR.join([*(b"" if piece in ranks else piece for piece in pieces), b""]), np.uint8)
    token = merges.of_byte[text]
    token[text == SEPARATOR[0]] = separator
    # Symbols form a linked list over their start positions: `end` leads to the next one, `before` to the previous one.
    # The text ends with a separator, so the place before the first is one too.
    end, before = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)
    pair = np.append(merges.of(token[:-1], token[1:]), NO_RANK)
    queue = RankQueue()
    queue.push(pair, np.arange(len(text)))
    while queue.summary:
        rank, left = queue.pop()
        left = left[pair[left] == rank]  # the other entries are stale
        if not len(left):
            continue
        # Where equal pairs overlap, as in a run of one letter, every other one is merged, from the left.
        place = np.arange(len(left))
        overlaps = np.concatenate([[False], left[1:] == end[left[:-1]]])
        left = left[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]
        right = end[left]
        after, first = end[right], before[left]
        touches = np.concatenate([[False], after[:-1] == left[1:]])  # the one before it is merged as well
        with_after = merges.of(rank, token[after])
        with_first = merges.of(np.where(touches, rank, token[first]), rank)
        early = ((with_after != NO_RANK) & (with_after < rank)) | ((with_first != NO_RANK) & (with_first < rank))
        if early[:-1].any():  # a merge makes a pair that goes before the next merges
            done = int(early.argmax()) + 1
            queue.push(np.full(len(left) - done, rank), left[done:])
            left, right, after, first, touches, with_after, with_first = (
                part[:done] for part in (left, right, after, first, touches, with_after, with_first)
            )
        with_after[:-1][touches[1:]] = with_first[1:][touches[1:]]
        token[left], token[right], pair[right] = rank, MERGED, NO_RANK
        end[left], before[after] = after, left
        pair[left] = with_after
        first, with_first = first[~touches], with_first[~touches]
        pair[first] = with_first
        queue.push(np.concatenate([with_after, with_first]), np.concatenate([left, first]))
    token = token[token != MERGED]
    ends = np.flatnonzero(token == separator)
    packed = token.astype(np.int32).tobytes()
    return [
        array("i", [ranks[piece]]).tobytes() if piece in ranks else packed[4 * first : 4 * last]
        for piece, first, last in zip(pieces, [0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)
    ]


class Encoder:
    """Encodes texts and remembers the ids of the chunks it has met.

    Where no two white-space characters meet, the split pattern never joins
    what lies on both sides of a space's front, so a text is cut there first:
    most chunks are known words.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merges = Merges(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.wide_space = re.compile(r"\s\s").search
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as packed 32-bit integers. New words of all texts are merged together."""
        chunks = [
            self.split(text) if "\0" in text or self.wide_space(text) else text.replace(" ", "\0 ").split("\0") for text in texts
        ]
        if self.size > REMEMBERED_SIZE:
            self.known.clear()
            self.size = 0
        if missing := set().union(*chunks).difference(self.known):
            self.learn(missing)
        return [b"".join(map(self.known.__getitem__, own)) for own in chunks]

    def learn(self, chunks: set[str]) -> None:
        pieces = {chunk: self.split(chunk) for chunk in chunks}
        new = list({piece for each in pieces.values() for piece in each}.difference(self.known))
        for piece, ids in zip(new, merge_pieces([piece.encode() for piece in new], self.merges), strict=True):
            self.known[piece] = ids
            self.size += len(piece) + 100
        for chunk, each in pieces.items():
            if len(each) != 1:
                self.known[chunk] = b"".join(map(self.known.__getitem__, each))
                self.size += len(chunk) + 100


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    return Encoder(read_ranks(rank_file))


@lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> pa.BinaryArray:
    ranks = read_ranks(rank_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def load_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file from a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(text: Column, rank_file: bytes, keep_words: bool = True) -> Column:
    """Token ids (array of int) of whole texts, without special tokens; null and empty texts have none.

    Python workers keep the words they have met for their next task. Without
    `keep_words` they free them, for jobs whose other steps need the memory.
    """

    def prepare():
        pack = (encoder(rank_file) if keep_words else Encoder(read_ranks(rank_file))).encode

        def compute(texts: pa.Array) -> pa.Array:
            packed = [ids for own in in_slices(texts, SLICE_BYTES) for ids in pack([text.as_py() or "" for text in own])]
            flat = pa.array(np.frombuffer(b"".join(packed), np.int32))
            return list_array(flat, [len(ids) // 4 for ids in packed])

        return compute

    return arrow_column(text, prepare, "array<int>")


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; null and empty lists give no bytes. An unknown id is an error."""

    def prepare():
        table = token_bytes(rank_file)

        def compute(lists: pa.Array) -> pa.Array:
            flat = lists.flatten()
            if flat.null_count:
                raise ValueError("a list of token ids holds a null")
            # The tokens' bytes lie one after the other, so a text only needs to know where its last token ends.
            _, ends, joined = table.take(flat).buffers()
            lengths = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
            places = np.frombuffer(ends, np.int32, len(flat) + 1)[np.concatenate([[0], np.cumsum(lengths)])]
            return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(places), joined])

        return compute

    return arrow_column(ids, prepare, "binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    rank_file = load_rank_file()
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", encode(F.col("text"), rank_file).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), rank_file).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

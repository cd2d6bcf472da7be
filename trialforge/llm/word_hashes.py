"""64-bit hashes of the words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
ODD = np.uint64(0xD6E8FEB86659FD93)
SPACES = b" \t\n\x0b\x0c\r"
ALL_SPACE = bytes.maketrans(SPACES, b" " * len(SPACES))
LOWER_AND_SPACE = bytes.maketrans(SPACES + bytes(range(65, 91)), b" " * len(SPACES) + bytes(range(97, 123)))
# Texts are worked on in groups of about so many bytes, which bounds memory; a longer text is a group of its own.
GROUP_BYTES = 500_000
# Powers up to 2**20 are kept for the next group; a longer text computes its own and frees them.
KEPT_DOUBLINGS = 20
# Factors for places in a word up to this are kept; longer words compute theirs.
KEPT_PLACES = 4096
BLOCK_LETTERS = 250_000


class Words(NamedTuple):
    """Word hashes of consecutive texts; text i owns hashes[firsts[i]:firsts[i + 1]]."""

    hashes: np.ndarray
    firsts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(32))


def powers(base: int, doublings: int) -> np.ndarray:
    """base**i modulo 2**64 for i below 2**doublings."""
    return kept_powers(base)[: 1 << doublings] if doublings <= KEPT_DOUBLINGS else new_powers(base, doublings)


@lru_cache(maxsize=2)
def kept_powers(base: int) -> np.ndarray:
    return new_powers(base, KEPT_DOUBLINGS)


def new_powers(base: int, doublings: int) -> np.ndarray:
    steps = np.full(1 << doublings, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def hash_words(texts: list[str], lower: bool) -> Words:
    """Hash the words between ASCII white space; `lower` takes A to Z as a to z."""
    parts = [text.encode() for text in texts]
    joined = np.frombuffer(b" ".join([*parts, b""]).translate(LOWER_AND_SPACE if lower else ALL_SPACE), np.uint8)
    if not len(joined):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = np.concatenate([[False], joined != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    letters = np.cumsum(sizes)
    # A very long text is hashed in blocks of whole words, which bounds memory.
    cuts = np.unique(np.append(np.searchsorted(letters, np.arange(0, letters[-1], BLOCK_LETTERS)), len(sizes)))
    hashes = [
        hash_block(joined[starts[first] : starts[end - 1] + sizes[end - 1]], sizes[first:end])
        for first, end in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    return Words(np.concatenate(hashes), np.searchsorted(starts, np.cumsum([0, *(len(part) + 1 for part in parts)])))


def hash_block(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of consecutive words. Each place in a word has a random factor of its own, so no pattern of letters cancels out."""
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    factors = place_factors()[places] if sizes.max() <= KEPT_PLACES else factors_of(places)
    return mix(np.add.reduceat(letter_values()[text[text != 32]] * factors, firsts, dtype=np.uint64) + sizes.astype(np.uint64))


def factors_of(places: np.ndarray) -> np.ndarray:
    return mix(mix(places.astype(np.uint64) + ODD)) | np.uint64(1)


@lru_cache(maxsize=1)
def place_factors() -> np.ndarray:
    return factors_of(np.arange(KEPT_PLACES))


@lru_cache(maxsize=1)
def letter_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` consecutive words, by its first word."""
    if size == 0 or len(words) < size:
        return np.empty(0, np.uint64)
    doublings = len(words).bit_length()
    total = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(BASE, doublings)[: len(words)], dtype=np.uint64)])
    inverse = powers(pow(BASE, -1, 1 << 64), doublings)
    return mix((total[size:] - total[:-size]) * inverse[: len(words) - size + 1] + np.uint64(size))


def in_groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of consecutive groups of bounded size; null texts count as empty."""
    first, group, size = 0, [], 0
    for row, text in enumerate(texts):
        value = text.as_py() or ""
        if group and size + len(value) > GROUP_BYTES:
            yield first, group
            first, group, size = row, [], 0
        group.append(value)
        size += len(value)
    if group:
        yield first, group

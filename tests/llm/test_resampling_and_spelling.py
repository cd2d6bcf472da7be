"""Importance resampling and spelling variants against brute-force versions on small rows, odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest

from trialforge.llm import resampling, spelling

SCHEMA = "doc_id long, text string, weight string, score int, rank string, word string, n int"


def rows(spark, texts):
    """Texts with columns whose names clash with those that the operators make."""
    return spark.createDataFrame([(i, text, "x", 1, "x", "x", 1) for i, text in enumerate(texts)], SCHEMA)


def runs(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["Éa", "über", "x1", "the", "OF", "dose", "trial", "arm"]
    made = [" ".join(draw.choices(words, k=draw.choice([5, 19, 20, 40]))) for _ in range(300)]
    return [None, "", " - ", "\x00a\x7fB", "the " * 30_000, *made, made[0], made[1]]


def test_resampling_gives_the_stated_weights_and_ranks(spark, texts):
    target = ["dose arm", "trial dose dose", None, ""]
    held, wanted = (Counter(crc32(f.encode()) % 10_000 for text in own for f in runs(text, 1)) for own in (texts, target))
    ratio = lambda b: (wanted[b] + 1) * (held.total() + 10_000) / ((held[b] + 1) * (wanted.total() + 10_000))
    gain = {b: math.floor(1000 * math.log(ratio(b))) for b in held}
    want = {}
    for i, text in enumerate(texts):
        own = [gain[crc32(f.encode()) % 10_000] for f in runs(text, 1)]
        uniform = (int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(own) // len(own) if own else 0
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(able[: len(able) // 10]):
        want[i][3] = place + 1
    got = resampling.resample(rows(spark, texts), rows(spark, target)).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want
    assert len(got) == len(texts)


def test_resampling_of_empty_tables(spark, texts):
    none = rows(spark, [])
    assert resampling.resample(none, rows(spark, ["a"])).collect() == []
    assert len(resampling.resample(rows(spark, ["a", None]), none).collect()) == 2


def test_features_of_longer_runs(texts):
    for longest in (1, 2, 3):
        found = resampling.features(pa.array(texts, pa.string()), longest)
        want = Counter((i, crc32(f.encode()) % 10_000) for i, text in enumerate(texts) for f in runs(text, longest))
        assert Counter(zip(found.owners.tolist(), found.buckets.tolist(), strict=True)) == want


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 3])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    draw = random.Random(5)
    bases = ["protocol", "aaaaaaa", "aaaaaaaa", "abababab", "überdosis", "treatment", "treatments"]
    counts = Counter({base: draw.choice([2, 30, 400]) for base in bases} | {"treatment": 2000})
    for _ in range(250):
        word = draw.choice(sorted(counts))
        at, letter = draw.randrange(len(word) + 1), draw.choice("abtÿ")
        word = draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :], word[:at] + letter + word[at:]])
        counts[word] += draw.choice([1, 2, 2, 3, 25])
    texts = [f"{word}, {word.upper() if word.isascii() else word}-" * (n // 2) + word * (n % 2) for word, n in counts.items()]
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    want = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        want[word] = [best if best and counts[best] >= 10 * n else None, word, n, len(near)]
    for word, own in want.items():
        while want[own[1]][0]:
            own[1] = want[own[1]][0]
    got = spelling.variants(rows(spark, [None, "", "short", *texts])).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near] for r in got} == want
    assert all(r.form_n == (counts[r.form] if r.form else None) for r in got)


def test_variants_of_empty_tables(spark):
    assert spelling.variants(rows(spark, [])).collect() == []

"""Secrets in texts: credentials by their form, and other random-looking strings by statistical tests.

Three patterns find assigned credentials, access keys and long hex strings.
Beside them, every long run of key characters is tried for randomness. Its
encoding (hex, base32, letters and digits, or base64) fixes the alphabet that a
random key would use. A chi-squared test of the alphabet's uniformity, a runs test and a
serial-correlation test must all be consistent with a random string.

Ordinary text can pass such tests when it is short, so each candidate also
carries a p-value for being ordinary text: the likelihood ratio between
letters as written language uses them and random characters. That ratio
shrinks with every further random character, so a string has to be long
enough to convince. The Benjamini-Hochberg procedure over all candidates of a
document then keeps the expected share of false finds below a limit.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.llm.text_columns import arrow_column
from trialforge.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
JOINERS = tuple("+/_-")
SHORTEST_ASSIGNED, SHORTEST_ACCESS = 12, 18

HEX_DIGITS, BASE32, BASE64 = "0123456789abcdef", string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "+/"
# By size: a random key has to use all of its alphabet, so it is held against the smallest that fits.
ALPHABETS = (
    HEX_DIGITS, HEX_DIGITS.upper(), BASE32, BASE32.lower(), string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits, string.ascii_letters + string.digits, BASE64,
)
# Each test alone must not speak against a random string at this level.
TEST_LEVEL = 0.001
# Largest expected share of ordinary strings among those found.
FALSE_DISCOVERY_RATE = 0.0001
# Shares of the letters a to z in written English, in percent.
LETTER_SHARES = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
                 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
# In identifiers and paths, a character changes class (lower, upper, digit, other) with this chance.
CLASS_CHANGE = 0.1


class Span(NamedTuple):
    """A secret in a text, in code points, end exclusive."""

    start: int
    kind: int
    end: int


def chi_squared_tail(statistic: float, freedom: int) -> float:
    """Chance of a larger chi-squared value, by the Wilson-Hilferty approximation."""
    spread = 2 / (9 * freedom)
    return normal_tail(((statistic / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def alphabet_of(text: str) -> str:
    """The smallest encoding alphabet that holds the string."""
    characters = set(text)
    return next(alphabet for alphabet in ALPHABETS if characters.issubset(alphabet))


def looks_random(text: str, alphabet: str) -> bool:
    """Whether none of the three tests speaks against characters drawn uniformly from the alphabet."""
    n, size = len(text), len(alphabet)
    expected = n / size
    counts = Counter(text)
    uniform = chi_squared_tail(sum(c * c for c in counts.values()) / expected - n, size - 1)
    values = [alphabet.index(c) for c in text]
    high = [value >= size / 2 for value in values]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    runs_z = (runs - (n + 1) / 2) / (math.sqrt(n - 1) / 2)
    centre, variance = (size - 1) / 2, (size * size - 1) / 12
    serial = sum((a - centre) * (b - centre) for a, b in zip(values, values[1:], strict=False))
    serial_z = serial / (variance * math.sqrt(n - 1))
    return min(uniform, 2 * normal_tail(abs(runs_z)), 2 * normal_tail(abs(serial_z))) >= TEST_LEVEL


def class_of(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def ordinary_p_value(text: str, alphabet: str) -> float:
    """Bound on the chance that ordinary text looks at least as random: its likelihood ratio against random characters."""
    evidence, last = 0.0, class_of(text[0])
    for character in text:
        kind = class_of(character)
        share = LETTER_SHARES[ord(character.lower()) - 97] / 100 if kind < 2 else 0.1 if kind == 2 else 0.25
        likelihood = share * (1 - CLASS_CHANGE if kind == last else CLASS_CHANGE / 3)
        evidence += math.log(1 / len(alphabet) / likelihood)
        last = kind
    return math.exp(-max(0.0, evidence))


def blanked(text: str, spans: Iterable[Span]) -> str:
    """The text with spaces in place of the spans and of the characters that join them to their neighbours."""
    kept, at = [], 0
    for start, _, end in sorted(spans):
        start = max(at, start - text.endswith(JOINERS, 0, start))
        end = max(start, end + text.startswith(JOINERS, end))
        kept += [text[at:start], " " * (end - start)]
        at = end
    return "".join([*kept, text[at:]])


def random_strings(text: str, known: Iterable[Span] = ()) -> list[tuple[int, int]]:
    """Start and end of the strings that the randomness tests give away.

    A string that holds known secrets is tried whole, and what they leave of it
    on its own: a key joined to an id need not look random together with it.
    """
    places = {match.span() for part in {text, blanked(text, known)} for match in CANDIDATE.finditer(part)}
    tried = []
    for start, end in places:
        key = text[start:end].rstrip("=").replace("-", "+").replace("_", "/")
        if key.isalpha() and (key.islower() or key[1:].islower()) or key.isdigit():
            continue  # a word or a number
        alphabet = alphabet_of(key)
        p_value = ordinary_p_value(key, alphabet) if looks_random(key, alphabet) else 1.0
        tried.append((p_value, (start, end)))
    tried.sort()
    passed = [rank for rank, (p, _) in enumerate(tried, 1) if p <= FALSE_DISCOVERY_RATE * rank / len(tried)]
    return [span for _, span in tried[: max(passed, default=0)]]


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by start, then kind. Random strings inside another find are not repeated."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    # From the first start on, and the longest first: a string lies inside another if it ends no later than one before it.
    covered, others = 0, [Span(start, 3, end) for start, end in random_strings(text, found)]
    for span in sorted([*found, *others], key=lambda s: (s.start, -s.end, s.kind)):
        if span.kind == 3 and span.end > covered:
            found.append(span)
        covered = max(covered, span.end)
    return sorted(found)


def redact(text: str, replacement: str) -> str:
    """The text with every secret replaced; overlapping secrets are replaced as one."""
    kept, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            kept += [text[at : span.start], replacement]
        at = max(at, span.end)
    return "".join([*kept, text[at:]])


def secret_spans(text: Column) -> Column:
    """Secrets of whole texts as an array of (kind, start, end); null and empty texts have none."""

    def compute(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(text.as_py() or "")]
                for text in texts]
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))

    return arrow_column(text, lambda: compute, "array<struct<kind:string,start:int,end:int>>")


def without_secrets(text: Column, replacement: str = "[SECRET]") -> Column:
    """Whole texts with every secret replaced; null stays null."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([redact(text.as_py(), replacement) if text.is_valid else None for text in texts], pa.string())

    return arrow_column(text, lambda: compute, "string")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the spans that patterns find, and all spans."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )

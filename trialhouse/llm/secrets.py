"""Credentials in texts: known forms, and strings that pass tests of randomness.

A long string that mixes kinds of characters is read in the smallest encoding
that can hold it (hexadecimal, base 32, 36, 62 or 64), and its symbols are tested for
what random keys show: every kind of symbol as often as the alphabet has it
(chi-squared), as many runs above and below the alphabet's middle, and no
correlation of each symbol with the next.  Fisher's method joins the three
probabilities.  Short strings give weak tests that other text may pass by
chance, so the probability asked for grows as the string gets shorter; over a
text's candidates the least random are rejected step by step (Benjamini and
Hochberg), which bounds the share of keys that are missed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import read
from trialhouse.llm.words import apart_from, slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# The shortest lengths stand in the patterns where a shorter match cannot hide a longer one.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Only a run's first symbol is tried, so a run without digits is read once, however long it is.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")

VOWELS, CONSONANTS = "aeiou", "bcdfghjklmnpqrstvwxyz"
# Each encoding's symbols by kind, smallest alphabet first.  With letters of one case, vowels are a
# kind of their own: words followed by a number have far more of them than random keys.
ENCODINGS = (
    ("0123456789", "abcdef"), ("0123456789", "ABCDEF"),
    ("234567", VOWELS, CONSONANTS), ("234567", VOWELS.upper(), CONSONANTS.upper()),
    ("0123456789", VOWELS, CONSONANTS), ("0123456789", VOWELS.upper(), CONSONANTS.upper()),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "-_"),
)
MISSED = 0.02  # share of true keys that the tests may reject


def randomness(text: str) -> float | None:
    """The joint probability of the three tests for a random string, or None if no encoding holds it."""
    text = text.rstrip("=")
    kinds = next((e for e in ENCODINGS if set(text) <= set("".join(e))), None)
    if kinds is None or len(text) < 2:
        return None
    alphabet, n = "".join(kinds), len(text)
    values = [alphabet.index(c) for c in text]
    chi = sum((sum(c in kind for c in text) - n * len(kind) / len(alphabet)) ** 2 / (n * len(kind) / len(alphabet)) for kind in kinds)
    free = len(kinds) - 1
    uniform = math.erfc((((chi / free) ** (1 / 3)) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)) / math.sqrt(2)) / 2
    high = [v >= len(alphabet) / 2 for v in values]
    up = sum(high)
    expected = 2 * up * (n - up) / n + 1
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    runs = math.erfc(abs(1 + sum(a != b for a, b in zip(high, high[1:])) - expected) / spread / math.sqrt(2)) if 0 < up < n else 0.0
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    serial = math.erfc(abs(sum((a - mean) * (b - mean) for a, b in zip(values, values[1:]))) / variance / math.sqrt(n - 1) / math.sqrt(2))
    x = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))  # half of Fisher's statistic, 6 degrees of freedom
    return math.exp(-x) * (1 + x + x * x / 2)


def random_strings(text: str) -> list[tuple[int, int]]:
    """Where strings stand whose randomness is not rejected."""
    tested = []
    for m in CANDIDATE.finditer(text):
        p = randomness(m[0])
        if p is not None:
            tested.append((p * min(1.0, len(m[0]) / 32), m.start(), m.end()))
    tested.sort()
    rejected = max((k for k, (p, _, _) in enumerate(tested, 1) if p <= MISSED * k / len(tested)), default=0)
    return [(a, b) for _, a, b in tested[rejected:]]


def find(text: str) -> list[tuple[str, int, int]]:
    """All secrets as ``kind, start, end`` (code points), by start and then kind; known forms come before random strings."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    apart = apart_from(found)
    found += [("random", a, b) for a, b in random_strings(text) if apart(a, b)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with a mark in place of each secret; overlapping ones share a mark."""
    parts, done = [], 0
    for _, start, end in find(text):
        if end > done:
            parts += [text[done:start], mark] if start >= done else []
            done = end
    return "".join(parts) + text[done:]


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` (``kind, start, end``) of each row; a null text is empty and has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in (part for whole in batches for part in slices(whole, "text")):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find(t or "")] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mark, and ``n_chars``, if there, counted anew.

    Null texts stay null; no row is dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole, "text")):
            k = part.schema.get_field_index("text")
            clean = pa.array([t if t is None else redact(t) for t in part.column(k).to_pylist()], part.schema.field(k).type)
            yield part.set_column(k, part.schema.field(k), clean)

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))


def joined(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: F.Column, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    spans = F.col("spans")
    return secret_spans(read(spark, folder, "documents")).select(
        "doc_id", *(count_kind(spans, k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(joined(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"), joined(spans).alias("spans"))

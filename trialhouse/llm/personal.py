"""Personal data in texts: fixed forms, and a semi-Markov conditional random field.

Fixed forms of mail addresses, IP addresses, card and phone numbers are found
first.  The field then reads the stretches of words that hold digits or an at
sign.  It scores whole candidate spans of up to ``LONGEST`` words by what they
look like and by the word before them, and picks the best cut into spans and
kinds together.  It learns from the fixed forms in a sample of ``SAMPLE``
documents, by features that also fit other spellings (no plus sign, other
separators), and adds what the forms missed.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import read
from trialhouse.llm.words import apart_from, slices

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 3000
SAMPLE_CHARS = 200_000  # longer texts are not learned from
LONGEST = 5
WORD = 64  # characters; a longer word is read in pieces
BLOCK = 40  # words whose spans are looked at together
SHORT, REMEMBERED = 6, 20_000  # runs of so few words often look alike; so many of their cuts are kept, in about 100 MB at most

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NUMBERS = re.compile(r"[0-9][0-9 .-]*")  # holds every IP address and card number whole
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
# Pieces of long words end at punctuation and where another script begins.  Web addresses stay whole: numbers in them are no one's.
PIECE = re.compile(r"""(?:https?://|www\.)[^\s"'<>,;|{}\x80-\U0010ffff]+|[A-Za-z0-9.+()@_%-]+""")

# Words that often stand before each kind.
CUES = {"email": {"mail", "email", "e-mail", "contact", "write"}, "ip": {"ip", "host", "server", "address"},
        "card": {"card", "visa", "mastercard", "account", "iban"}, "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "teléfono"}}


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Fixed forms as ``kind, start, end``, by kind and then start.  Each kind is read from left to right without overlaps."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            done = m.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    ips, cards = [], []
    for block in NUMBERS.finditer(text):
        if block.end() - block.start() >= 7:
            ips += [("ip", m.start(), m.end()) for m in IP.finditer(text, block.start(), block.end()) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
            for m in CARD.finditer(text, block.start(), block.end()):
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    cards.append(("card", m.start(), m.end()))
    phones = [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15] if "+" in text else []
    return found + ips + cards + phones


def signed(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the words with a digit or an at sign, and of such pieces of long words.

    A piece that is still too long is a web address, a key or a hash.
    """
    m, end = SIGN.search(text), 0
    while m:
        start, done, end = m.start(), end, m.end()
        while start > done and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if end - start <= WORD:
            yield start, end
        else:
            yield from (p.span() for p in PIECE.finditer(text, start, end) if len(p[0]) <= WORD and SIGN.search(p[0]))
        m = SIGN.search(text, end)


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of such words with no more than two blanks between them."""
    run: list[tuple[int, int]] = []
    for start, end in signed(text):
        if run and not (start - run[-1][1] <= 2 and text[run[-1][1]:start].isspace()):
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def features(span: str, words: int, cue: str) -> tuple[int, ...]:
    """What a whole span looks like: numbers of the features it has."""
    digits = sum("0" <= c <= "9" for c in span)
    letters = sum(c.isalpha() for c in span)
    parts = span.split(".")
    size = next(k for k, most in enumerate((0, 6, 8, 12, 15, 19, 10 ** 9)) if digits <= most)
    seen = [0, 1 + size, 8 + min(words, LONGEST)]
    tests = ("@" in span, "@" in span and "." in span.rpartition("@")[2], len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts),
             letters == 0, 0 < letters < digits, letters >= digits, span[:1] in "+(" or span[:2] == "00", "-" in span or " " in span,
             letters == 0 and 13 <= digits <= 19 and luhn("".join(c for c in span if "0" <= c <= "9")), *(cue in CUES[k] for k in KINDS))
    return tuple(seen + [8 + LONGEST + 1 + k for k, t in enumerate(tests) if t])


WIDTH = 8 + LONGEST + 1 + 13


def cue_before(text: str, start: int) -> str:
    """The word before a run; inside a long word, the letters before it."""
    before = text[max(0, start - WORD):start]
    words = before.split() if before[-1:].isspace() else re.findall(r"[^\W\d_]+", before)
    return words[-1].strip(".,;:()").lower() if words else ""


def candidates(text: str, run: list[tuple[int, int]], low: int = 0) -> tuple[tuple[int, int, tuple[int, ...]], ...]:
    """Every span of up to ``LONGEST`` words that begins in a run's ``BLOCK`` words from ``low`` on: first word, end, features."""
    out = []
    for i in range(low, min(len(run), low + BLOCK)):
        cue = text[run[i - 1][0]:run[i - 1][1]].strip(".,;:()").lower() if i else cue_before(text, run[0][0])
        for j in range(i + 1, min(len(run), i + LONGEST) + 1):
            a, b = trimmed(text, run[i][0], run[j - 1][1])
            out.append((i, j, features(text[a:b], j - i, cue)))
    return tuple(out)


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it."""
    while start < end and text[start] in "\"'<[{,;:":
        start += 1
    while start < end and text[end - 1] in "\"'>]}),;:.!?":
        end -= 1
    return start, end


class Field:
    """Weights of the features for each kind of span; kind 0 is a word outside any."""

    def __init__(self, texts: list[str], rounds: int = 60):
        self.weights = np.zeros((len(KINDS) + 1, WIDTH))
        self.best = functools.lru_cache(REMEMBERED)(lambda spans: self._best([spans], spans[-1][1]))
        seen: Counter = Counter()
        for text in texts:
            known = known_forms(text)
            for run in stretches(text):
                if len(run) > BLOCK:
                    continue
                truth = []
                for kind, a, b in known:
                    inside = [k for k, (x, y) in enumerate(run) if x < b and a < y]
                    if inside and len(inside) <= LONGEST and not any(i <= inside[-1] and inside[0] < j for i, j, _ in truth):
                        truth.append((inside[0], inside[-1] + 1, KINDS.index(kind) + 1))
                seen[candidates(text, run), tuple(truth)] += 1
        self.trained = any(truth for _, truth in seen)
        weight = {k: np.log1p(n) for k, n in seen.items()}
        for step in range(rounds if self.trained else 0):
            change = -0.001 * self.weights
            for (spans, truth), n in weight.items():
                change += n * self._gradient(spans, truth) / sum(weight.values())
            self.weights += 4 / (1 + step / 20) * change

    def __getstate__(self):
        return self.weights, self.trained

    def __setstate__(self, state):
        self.weights, self.trained = state
        self.best = functools.lru_cache(REMEMBERED)(lambda spans: self._best([spans], spans[-1][1]))

    def _scores(self, spans) -> np.ndarray:
        """Of each span by kind; only single words can lie outside."""
        scores = np.array([self.weights[:, list(f)].sum(axis=1) for _, _, f in spans])
        scores[[j - i > 1 for i, j, _ in spans], 0] = -np.inf
        return scores

    def _gradient(self, spans, truth) -> np.ndarray:
        """Features of the true cut less those expected over all cuts (forward and backward sums)."""
        scores, n = self._scores(spans), max(j for _, j, _ in spans)
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        for (i, j, _), s in zip(spans, total):  # spans come by first word
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
        for (i, j, _), s in zip(reversed(spans), total[::-1]):
            behind[i] = np.logaddexp(behind[i], behind[j] + s)
        change = np.zeros_like(self.weights)
        kinds = {(i, j): k for i, j, k in truth}
        covered = {w for i, j, _ in truth for w in range(i, j)}
        for (i, j, f), s in zip(spans, scores):
            change[:, list(f)] -= np.exp(ahead[i] + s + behind[j] - ahead[n])[:, None]
            kind = kinds.get((i, j), 0 if j - i == 1 and i not in covered else None)
            if kind is not None:
                change[kind, list(f)] += 1
        return change

    def _best(self, blocks: Iterable, n: int) -> tuple[tuple[int, int, int], ...]:
        """The spans that lie in some kind in the best cut of ``n`` words: first word, end, kind."""
        best, back = [0.0] + [-np.inf] * n, [None] * (n + 1)
        for spans in blocks:
            for (i, j, _), s in zip(spans, self._scores(spans)):
                k = int(s.argmax())
                if best[i] + s[k] > best[j]:
                    best[j], back[j] = best[i] + s[k], (i, j, k)
        out, j = [], n
        while j:
            out.append(back[j])
            j = back[j][0]
        return tuple(s for s in reversed(out) if s[2])

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Known forms, and the field's spans that overlap none of them, by kind and then start."""
        found = known_forms(text)
        if not self.trained:
            return found
        more = []
        apart = apart_from(found)
        for run in stretches(text):
            cut = self.best(candidates(text, run)) if len(run) <= SHORT else self._best((candidates(text, run, k) for k in range(0, len(run), BLOCK)), len(run))
            for i, j, kind in cut:
                a, b = trimmed(text, run[i][0], run[j - 1][1])
                if a < b and apart(a, b):
                    more.append((KINDS[kind - 1], a, b))
        return sorted(found + more, key=lambda s: (KINDS.index(s[0]), s[1])) if more else found


def learn(docs: DataFrame) -> Field:
    """A field from the known forms in ``SAMPLE`` documents, chosen by a hash of their id."""
    chosen = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = docs.where(f"length(text) <= {SAMPLE_CHARS}").join(F.broadcast(chosen), "doc_id").select("doc_id", "text")
    return Field([r.text for r in sorted(rows.collect())])


def personal_spans(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id, known, spans`` of each row: the fixed forms, and all spans (``kind, start, end`` in code points).

    A null text is empty and has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole, "text")):
            texts = [t or "" for t in part.column("text").to_pylist()]
            columns = [[[{"kind": k, "start": a, "end": b} for k, a, b in find(t)] for t in texts] for find in (known_forms, field.find)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, kind) for c in columns)], ["doc_id", "known", "spans"])

    span = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, known {span}, spans {span}")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed forms, and all spans."""
    docs = read(spark, folder, "documents")

    def joined(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return personal_spans(docs, learn(docs)).select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                                                    F.sha2(joined("known"), 256).alias("base_sha256"), joined("spans").alias("spans"))

"""Language-model scores by context-tree weighting over bytes.

Every byte is read as eight binary choices.  For each context of up to ``DEPTH``
preceding bytes in which training texts meet a choice, the choice has a
Krichevsky-Trofimov estimate from the training counts, and the contexts' estimates
are mixed by the weights that context-tree weighting gives them: how well a context
predicts as it stands against the longer ones below it.  A choice that a context
never met is left to the next shorter one.

No context is too rare to count, so the tree grows with the texts.  Contexts with a
``COMMON`` share of all bytes form its top, which is worked out in one place.  What
hangs below is dealt over the tasks, each branch to one: it tells the top how well
it predicts, then takes the top's mixture down to its own contexts.  That gives every
distinct run of ``DEPTH`` + 1 bytes its probability.  Texts look up frequent runs
where they are read; the others are joined.

Beside it stands a plain word model with add-one smoothing, as a yardstick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import read, saved
from trialhouse.llm.words import SPACED, hash_words, lower, mix, slices, text_buffer

DEPTH = 5
COMMON = 1 / 4096  # so the top of the tree has at most 4096 contexts of each length
FREQUENT = {"word": 1 / 131072, "run": 1 / 4194304}  # what has this share of all is looked up in the tasks
GROUP = 200_000  # runs of bytes worked on at a time
SUMS = ["bytes", "words", "known", "word_score", "run_score"]
END = 255  # no UTF-8 text holds this byte: it stands before and after each
LOWER = np.array([lower(b) for b in range(256)], np.uint8)


def held_out() -> F.Column:
    return F.expr("crc32(encode(cast(doc_id AS string), 'UTF-8')) % 7 = 2")


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte (and each text's end) with the ``DEPTH`` before it, as one number; and where each text starts."""
    n = len(offsets) - 1
    padded = np.full(len(data) + (DEPTH + 1) * n + DEPTH, END, np.uint8)
    text = np.ones(len(padded), bool)
    text[:DEPTH] = False
    for k in range(DEPTH + 1):
        text[offsets[1:] + (DEPTH + 1) * np.arange(n) + DEPTH + k] = False
    padded[text] = LOWER[data]
    codes = np.zeros(len(padded) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        codes <<= np.uint64(8)
        codes |= padded[k:k + len(codes)]
    starts = offsets[:-1] + (DEPTH + 1) * np.arange(n)
    real = np.ones(len(codes), bool)
    for k in range(1, DEPTH + 1):  # the marks before the next text
        real[starts[1:] - k] = False
    real[starts[-1] + offsets[-1] - offsets[-2] + 1:] = False
    return codes[real], offsets[:-1] + np.arange(n)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs.  Sorts ``keys`` where they are, to need no second copy."""
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (kind 0) and runs of bytes (kind 1) with their counts in training texts; runs of other texts count 0."""
    for part in (part for whole in batches for part in slices(whole, "text")):
        for train in (True, False):
            own = part.filter(pc.equal(part.column("train"), train))
            if not own.num_rows:
                continue
            data, offsets = text_buffer(own.column("text"))
            for kind in (0, 1) if train else (1,):
                key, n = tally((grams(data, offsets) if kind else hash_words(data, offsets, SPACED))[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key.view(np.int64)), pa.array(n * train)], ["kind", "key", "n"])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift to large arguments."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
    x = x + 4
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x ** 3) - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def context(runs: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` bytes before the last byte of each run."""
    return runs >> 8 & (1 << 8 * depth) - 1


def choices(contexts: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight choices that lead to each byte, as context and higher bits in one number; and the bit taken at each."""
    k = np.arange(8)
    return contexts[:, None] << 8 | 1 << k | byte[:, None] >> 8 - k, byte[:, None] >> 7 - k & 1


def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the sorted known ones, and whether it does."""
    if not len(known):
        return np.zeros(wanted.shape, np.int64), np.zeros(wanted.shape, bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


class ContextTree:
    """A part of the tree: its top, or branches below a ``top``.

    ``levels[d]`` holds contexts of ``d`` bytes, the bytes after them and their counts.
    ``branches[d]`` holds choices in contexts of ``d`` bytes and, for each, how well
    branches that are not in ``levels`` predict it (a logarithm); ``passed`` holds the
    same for the part above this one.
    """

    def __init__(self, levels: list[tuple], branches: list[tuple] | None = None, top: ContextTree | None = None):
        self.top, self.met, self.counts, self.stay, self.passed = top, [], [], [], []
        longer = None
        for d in reversed(range(DEPTH + 1)):
            contexts, byte, n = levels[d]
            choice, bit = choices(contexts, byte)
            met, at = np.unique(choice.ravel(), return_inverse=True)
            ones = np.bincount(at, (n[:, None] * bit).ravel(), len(met))
            zeros = np.bincount(at, np.repeat(n, 8), len(met)) - ones
            together, stay = estimate(zeros, ones), np.ones(len(met))
            if longer:
                split = np.zeros(len(met))
                for choice, value in [longer, *([branches[d]] if branches else [])]:
                    at, own = find(met, choice)
                    split += np.bincount(at[own], value[own], len(met))
                    self.passed.append((d, choice[~own], value[~own]))
                both = np.logaddexp(together, split)
                together, stay = both - np.log(2), np.exp(together - both)
            longer = (context(met, d - 1) << 8 | met & 255, together) if d else None
            for kept, value in (self.met, met), (self.counts, (zeros, ones)), (self.stay, stay):
                kept.insert(0, value)

    def spread(self) -> ContextTree:
        """Mix the estimates from the root down: ``one[d]``, the probability of a one where no longer context met the choice."""
        self.one, self.above, self.share = [], [], []
        for d, (met, (zeros, ones), stay) in enumerate(zip(self.met, self.counts, self.stay)):
            above, share = np.zeros(len(met)), np.ones(len(met))
            for part in (self.top, self) if d else ():
                if part:
                    at, own = find(part.met[d - 1], context(met, d - 1) << 8 | met & 255)
                    above[own], share[own] = part.above[d - 1][at[own]], part.share[d - 1][at[own]]
            p = (ones + 0.5) / (zeros + ones + 1)
            self.one.append(above + share * p)
            self.above.append(above + share * stay * p)
            self.share.append(share * (1 - stay))
        return self

    def scores(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of each run's last byte after those before it."""
        one = np.full((len(runs), 8), 0.5)
        for d in range(DEPTH + 1):
            choice, bit = choices(context(runs, d), runs & 255)
            for part in (self.top, self):
                if part:
                    at, own = find(part.met[d], choice)
                    one[own] = part.one[d][at[own]]
        return np.log10(np.where(bit, one, 1 - one)).sum(axis=1)


def run_scores(runs: DataFrame) -> DataFrame:
    """``key, n, score`` of each run of bytes in ``runs`` (``key, n``), by the tree of all their counts."""
    total, distinct = runs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = []
    for depth in range(DEPTH + 1):
        level = (runs.where("n > 0").groupBy(F.expr(f"shiftright(key, 8) & {(1 << 8 * depth) - 1}").alias("context"), F.expr("key & 255").alias("byte"))
                 .agg(F.sum("n").alias("n")))
        common = level.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= total * COMMON)
        level = level.join(common, "context").select("context", "byte", "n").toArrow()
        levels.append(tuple(c.to_numpy() for c in level.columns))
    tops = [np.unique(contexts) for contexts, _, _ in levels]
    groups = distinct // GROUP + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            depth = sum(find(tops[d], context(key, d))[1].astype(np.int64) for d in range(1, DEPTH + 1))
            branch = np.where(depth < DEPTH, key >> 8 & (np.int64(1) << 8 * np.minimum(depth + 1, DEPTH)) - 1, key)
            group = mix((branch * 8 + depth).view(np.uint64)) % np.uint64(groups)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(depth), pa.array(group.view(np.int64))], ["key", "n", "depth", "group"])

    def branches(group: pa.Table, top: ContextTree | None = None) -> ContextTree:
        key, n, depth = (group.column(c).to_numpy() for c in ("key", "n", "depth"))
        own = [(depth < d) & (n > 0) for d in range(DEPTH + 1)]
        return ContextTree([(context(key[o], d), key[o] & 255, n[o]) for d, o in enumerate(own)], top=top)

    def passed(group: pa.Table) -> pa.Table:
        depth, choice, value = zip(*branches(group).passed)
        return pa.table({"depth": np.repeat(depth, [len(c) for c in choice]), "choice": np.concatenate(choice), "value": np.concatenate(value)})

    dealt = runs.select("key", "n").mapInArrow(deal, "key long, n long, depth long, group long")
    below = (dealt.where(f"n > 0 AND depth < {DEPTH}").groupBy("group").applyInArrow(lambda group: passed(group), "depth long, choice long, value double")
             .groupBy("depth", "choice").agg(F.sum("value").alias("value")).toArrow())
    below = [below.filter(pc.equal(below.column("depth"), d)) for d in range(DEPTH + 1)]
    top = ContextTree(levels, [(b.column("choice").to_numpy(), b.column("value").to_numpy()) for b in below]).spread()

    def score(group: pa.Table) -> pa.Table:
        key = group.column("key").to_numpy()
        return pa.table({"key": key, "n": group.column("n"), "score": branches(group, top).spread().scores(key)})

    return dealt.groupBy("group").applyInArrow(lambda group: score(group), "key long, n long, score double")


class Lookup:
    """Values of the frequent among many keys."""

    def __init__(self, frame: DataFrame):
        """``frame``: ``key, value``."""
        table = frame.select("key", "value").toArrow()
        self.key, self.value = pd.Index(table.column("key").to_numpy()), np.append(table.column("value").to_numpy(), 0.0)

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is among them, and its value or 0."""
        at = self.key.get_indexer(keys.view(np.int64))
        return at >= 0, self.value[at]


def scored(docs: DataFrame, training: F.Column) -> DataFrame:
    """Scores of each row of ``docs`` by models of the rows that ``training`` holds for.

    ``doc_id``; ``n_tokens``, words and one end; ``n_known``, those that training
    texts have; ``train_tokens``; ``base_score``, log10 probability by the word model;
    ``score``, by the context tree, of all bytes and the end, with A-Z as a-z;
    ``bits_per_byte``.  A null text is empty.  Without training texts all bytes are alike.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.xxhash64("doc_id", "text").alias("row"), F.coalesce(training, F.lit(False)).alias("train"))
    counts = saved(texts.select("text", "train").mapInArrow(_count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")))
    n_texts = texts.where("train").count()
    words = counts.where("kind = 0").select("key", "n", F.log10(F.col("n") + 1).alias("value"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + n_texts, distinct + (n_texts > 0)
    runs = saved(run_scores(counts.where("kind = 1").select("key", "n"))).withColumnRenamed("score", "value")
    n_runs = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = Lookup(words.where(F.col("n") >= total * FREQUENT["word"])), Lookup(runs.where(F.col("n") >= max(1, n_runs * FREQUENT["run"])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is rare in each text (kinds 0 and 1), and one row (kind 2) with the sums over the rest."""
        for part in (part for whole in batches for part in slices(whole, "text", 2 << 20)):
            data, offsets = text_buffer(part.column("text"))
            row, sums = part.column("row").to_numpy(), [np.diff(offsets) + 1.0]
            for kind in (0, 1):
                own, at = grams(data, offsets) if kind else hash_words(data, offsets, SPACED)
                at = np.r_[at[:part.num_rows], len(own)]
                same, value = common[kind](own)
                sums += [np.diff(x) for x in (at, *(np.r_[0, np.cumsum(x)][at] for x in (same, value)))]
                left = np.flatnonzero(~same)
                yield record(row[np.searchsorted(at, left, "right") - 1], kind, own[left].view(np.int64), None)
            yield record(row, 2, row, np.stack([sums[k] for k in (0, 1, 2, 3, 6)], axis=1))

    def record(row: np.ndarray, kind: int, key: np.ndarray, sums: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.nulls(len(row), pa.float64())] * len(SUMS) if sums is None else [pa.array(c) for c in sums.T]
        return pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.full(len(row), kind, np.int32)), pa.array(key), *columns], ["row", "kind", "key", *SUMS])

    # Rows equal in id and text have one sum, which their number divides.
    values = words.select(F.lit(0).alias("kind"), "key", "value").union(runs.select(F.lit(1), "key", "value"))
    by_row = (texts.select("text", "row").mapInArrow(score, "row long, kind int, key long, " + ", ".join(f"{c} double" for c in SUMS))
              .join(values, ["kind", "key"], "left").groupBy("row")
              .agg(F.count_if(F.expr("kind = 2")).alias("copies"), F.count_if(F.expr("kind = 0 AND value IS NOT NULL")).alias("more"),
                   *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("value"))), F.lit(0.0)).alias(c) for k, c in enumerate(("rare_words", "rare_runs"))),
                   *(F.sum(c).alias(c) for c in SUMS)))
    by_row = by_row.select("row", *((F.col(c) / F.col("copies")).alias(c) for c in ("more", "rare_words", "rare_runs", *SUMS)))
    return (texts.select("doc_id", "row").join(by_row, "row").withColumn("n_tokens", F.col("words").cast("long") + 1).withColumn("score", F.col("run_score") + F.col("rare_runs"))
            .select("doc_id", "n_tokens", (F.col("known") + F.col("more") + int(n_texts > 0)).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("word_score") + F.col("rare_words") + float(np.log10(n_texts + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                    "score", (-F.col("score") / F.col("bytes") * float(np.log2(10))).alias("bits_per_byte")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned from six sevenths of them."""
    return scored(read(spark, folder, "documents"), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")

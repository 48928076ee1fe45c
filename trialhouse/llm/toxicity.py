"""Toxicity of texts from their nearest labelled examples, by exact TF-IDF cosine.

Terms are all words of the examples, and character runs that labelled toxic texts
use far more often than clean ones, so inflected and compounded words are met too;
one more term counts all runs together and one every word, which makes a text's
density of such runs part of its direction.  Words have a ``WORDS`` share of each
cosine.  Rare words lie in an inverted index, the other terms in blocks of examples;
the largest weight of each term in a block bounds the cosine that any example there
can reach, and blocks that cannot better a text's ``NEAREST`` best are skipped
without changing the result.

``EXAMPLES`` bounds the labelled rows that are indexed; they are chosen by a hash
of their id.  All texts are scored, whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.decontaminate import lowered, spans
from trialhouse.llm.graph import read
from trialhouse.llm.words import slices

EXAMPLES = 4000
EXAMPLE_CHARS = 200_000  # an example with a longer text is not indexed
TERMS = 200
CHANCE = 12  # log-likelihood that a run's excess must pass, as some 100,000 runs are tried
NEAREST = 15
BLOCK = 128
RUNS = range(4, 9)
WORD_WEIGHT = 0.02
WORDS = 0.2
COMMON = 1 / 16  # words in a larger share of the examples lie in the blocks
TEXTS = 256  # compared at a time


class Neighbours:
    """Labelled examples as unit TF-IDF vectors in blocks, with what calibrates their votes."""

    def __init__(self, examples: list[tuple[int, str, int]]):
        examples = sorted(examples)
        toxic = np.array([t for _, _, t in examples], float)
        texts = [t.lower() for _, t, _ in examples]
        self.ids = np.array([i for i, _, _ in examples], np.int64)
        self.terms = self._choose(texts, toxic)
        self.index = automaton(self.terms)
        counts = self._counts(texts)
        df = (counts > 0).sum(axis=0)
        self.idf = np.log(1 + len(texts) / np.maximum(1, df))
        self.idf[-1] = WORD_WEIGHT
        runs = self._unit(counts)
        order = np.lexsort((runs[:, -2], runs.argmax(axis=1))) if len(texts) else np.zeros(0, int)
        texts, self.toxic, self.ids = [texts[k] for k in order], toxic[order], self.ids[order]
        self._index_words(texts)
        self.blocks = [slice(k, k + BLOCK) for k in range(0, len(texts), BLOCK)]
        self.most = np.array([self.vectors[b].max(axis=0) for b in self.blocks]) if self.blocks else np.zeros((0, self.vectors.shape[1]))
        self.curve = None
        if len(texts) > NEAREST:
            votes = np.concatenate([self._votes(*self._nearest(texts[k:k + TEXTS], NEAREST + 1), skip_first=True) for k in range(0, len(texts), TEXTS)])
            bins = np.minimum((votes * 10).astype(int), 9)
            n, hits = np.bincount(bins, minlength=10), np.bincount(bins, self.toxic, 10)
            self.curve = np.maximum.accumulate((hits + 2 * (np.arange(10) + 0.5) / 10) / (n + 2))

    @staticmethod
    def _choose(texts: list[str], toxic: np.ndarray) -> list[str]:
        """Character runs inside words whose share of toxic texts' words is far above that of clean ones."""
        words = [Counter(t.split()) for t in texts]
        size = [sum(sum(w.values()) for w, t in zip(words, toxic) if t == kind) or 1 for kind in (0, 1)]
        used = Counter()
        for w, t in zip(words, toxic):
            if t:
                used.update({word[k:k + n] for word in w for n in RUNS for k in range(len(word) - n + 1)})
        least = max(3, 0.02 * toxic.sum())
        runs = [r for r, n in used.items() if n >= least]
        index, found = automaton(runs), np.zeros((2, len(runs)))
        if runs:
            for text, t in zip(texts, toxic):
                for k, n in Counter(k for _, k in index.iter(text)).items():
                    found[int(t), k] += min(n, 3)  # no single text decides
        toxic_rate, clean_rate = found[1] / size[1], (found[0] + 1) / size[0]
        gain = found[1] * np.log(np.maximum(toxic_rate / clean_rate, 1e-9))
        chosen: list[str] = []
        for k in sorted((k for k in range(len(runs)) if toxic_rate[k] > 6 * clean_rate[k] and gain[k] > CHANCE), key=lambda k: (-gain[k], -len(runs[k]), runs[k])):
            if not any(runs[k] in c or c in runs[k] for c in chosen):
                chosen.append(runs[k])
            if len(chosen) == TERMS:
                break
        return chosen

    def _counts(self, texts: list[str]) -> np.ndarray:
        counts = np.zeros((len(texts), len(self.terms) + 2))
        for row, text in zip(counts, texts):
            if self.terms:
                for _, k in self.index.iter(text):
                    row[k] += 1
            row[-2] = row[:-2].sum()
            row[-1] = max(1, len(text.split()))
        return counts

    def _unit(self, counts: np.ndarray) -> np.ndarray:
        weights = counts * self.idf
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    def _index_words(self, texts: list[str]) -> None:
        """Vectors of the examples' runs and common words, and postings of their rare words."""
        words, at = lowered(pa.array(texts, pa.string()))
        self.words, word = np.unique(words, return_inverse=True)
        pair = np.unique(word * np.int64(max(1, len(texts))) + np.repeat(np.arange(len(texts)), np.diff(at)))
        df = np.bincount(pair // max(1, len(texts)), minlength=len(self.words))
        self.word_idf = np.log(1 + len(texts) / np.maximum(1, df))
        common = np.flatnonzero(df > COMMON * len(texts))
        self.column = np.full(len(self.words), -1)
        self.column[common] = len(self.idf) + np.arange(len(common))
        self.width = len(self.idf) + len(common)
        self.vectors, example, word, weight = self._vectors(texts)
        order = np.argsort(word, kind="stable")
        self.post_example, self.post_weight = example[order], weight[order]
        self.post_start = np.searchsorted(word[order], np.arange(len(self.words) + 1))

    def _vectors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of texts: runs and common words as rows, rare words as ``row, word, weight``."""
        rows = np.zeros((len(texts), self.width))
        rows[:, :len(self.idf)] = np.sqrt(1 - WORDS) * self._unit(self._counts(texts))
        words, at = lowered(pa.array(texts, pa.string()))
        word = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        known = self.words[word] == words if len(self.words) else np.zeros(len(words), bool)
        pair, tf = np.unique((np.repeat(np.arange(len(texts)), np.diff(at)) * np.int64(max(1, len(self.words))) + word)[known], return_counts=True)
        row, word = np.divmod(pair, max(1, len(self.words)))
        weight = np.log1p(tf) * self.word_idf[word]
        weight *= np.sqrt(WORDS / np.maximum(np.bincount(row, weight ** 2, len(texts)), 1e-300))[row]
        rare = self.column[word] < 0
        rows[row[~rare], self.column[word[~rare]]] = weight[~rare]
        return rows, row[rare], word[rare], weight[rare]

    def _nearest(self, texts: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and positions of the ``k`` nearest examples, ties by position."""
        queries, row, word, weight = self._vectors(texts)
        many = self.post_start[word + 1] - self.post_start[word]
        post = spans(self.post_start[word], many)
        rare = np.bincount(np.repeat(row * len(self.ids), many) + self.post_example[post], np.repeat(weight, many) * self.post_weight[post],
                           len(texts) * len(self.ids)).reshape(len(texts), -1)
        best, where = np.full((len(queries), k), -1.0), np.zeros((len(queries), k), int)
        bound = queries @ self.most.T + np.maximum.reduceat(rare, [b.start for b in self.blocks], axis=1) + 1e-9
        for b in np.argsort(-bound.sum(axis=0)):
            rows = np.flatnonzero(bound[:, b] >= best[:, -1])
            if len(rows):
                near = queries[rows] @ self.vectors[self.blocks[b]].T + rare[rows, self.blocks[b]]
                better = near.max(axis=1) >= best[rows, -1] - 1e-11
                rows, near = rows[better], near[better]
                all_near = np.hstack([best[rows], near])
                places = np.hstack([where[rows], np.broadcast_to(np.arange(len(self.vectors))[self.blocks[b]], near.shape)])
                top = np.lexsort((places, -all_near.round(12)), axis=1)[:, :k]
                best[rows], where[rows] = np.take_along_axis(all_near, top, 1), np.take_along_axis(places, top, 1)
        return best, where

    def _votes(self, near: np.ndarray, where: np.ndarray, skip_first: bool = False) -> np.ndarray:
        near, where = near[:, int(skip_first):], where[:, int(skip_first):]
        weight = (near >= 0) / (0.05 + np.sqrt(np.maximum(0, 2 - 2 * near)))
        return (weight * self.toxic[where]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[int]]]:
        """A probability for each text, and the ids of the examples nearest to it."""
        if self.curve is None:  # too few examples to vote: their rate
            return np.full(len(texts), (self.toxic.sum() + 0.5) / (len(self.toxic) + 2)), [[] for _ in texts]
        score, nearest = np.zeros(len(texts)), []
        for k in range(0, len(texts), TEXTS):
            near, where = self._nearest([(t or "").lower() for t in texts[k:k + TEXTS]], NEAREST)
            score[k:k + TEXTS] = np.interp(self._votes(near, where), (np.arange(10) + 0.5) / 10, self.curve)
            nearest += self.ids[where[:, :3]].tolist()
        return score, nearest


def automaton(terms: list[str]) -> ahocorasick.Automaton:
    index = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        index.add_word(term, k)
    if terms:
        index.make_automaton()
    return index


def held_out() -> F.Column:
    return F.expr("crc32(encode(cast(doc_id AS string), 'UTF-8')) % 5 = 0")


def learn(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """Examples from ``labels`` (``doc_id, toxic``) outside the held-out fifth.

    Labels that are null or contradict each other, and texts that are null, teach nothing.
    """
    known = (labels.where("toxic IN (0, 1)").where(~held_out()).groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES).select("doc_id", "toxic"))
    rows = (docs.select("doc_id", "text").where(f"text IS NOT NULL AND length(text) <= {EXAMPLE_CHARS}")
            .join(F.broadcast(known), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic")))
    return Neighbours([(r.doc_id, r.text, int(r.toxic)) for r in rows.collect()])


def scored(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``doc_id, score, nearest`` of each row; null and empty texts are scored as texts without any term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole, "text")):
            score, nearest = model.score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(nearest, pa.list_(pa.int64()))], ["doc_id", "score", "nearest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, nearest array<long>")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more."""
    model = learn(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole, "text")):
            yield part.filter(pa.array(model.score(part.column("text").to_pylist())[0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the ids of its nearest labelled examples."""
    docs = read(spark, folder, "documents")
    return scored(docs, learn(docs, read(spark, folder, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest")

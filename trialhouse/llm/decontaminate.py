"""Benchmark items inside training texts: BM25 with block-max bounds, then word overlap.

The benchmark is the indexed side.  Each text is read as overlapping passages,
each long enough to hold any item whole, and every passage is a query.  Item
scores are divided by the score an item gives itself, so one threshold serves
all.  Items lie in blocks, and a term's largest score in a block bounds what the
block can reach; only blocks whose bound passes the threshold are scored.  A
match counts once both the item's question and its answer are found in the
passage as runs of five words.

Benchmarks are indexed ``ITEMS`` items at a time, one pass over the texts each,
so a task's index has a fixed size however large the benchmark is.  Word weights and
the mean length come from the whole benchmark, so scores do not depend on the parts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import read, saved
from trialhouse.llm.words import ALNUM, hash_words, slices, text_buffer

ITEMS = 4096
BLOCK = 32
PIECE = 1 << 18  # bytes of text searched at a time
THRESHOLD = 0.6
OVERLAP = 0.8
RUN = 5
K1, B = 1.2, 0.75


class Index:
    """Normalised BM25 impacts of benchmark items, by term and by block of items."""

    def __init__(self, items: list[tuple[int, str]], whole: tuple[int, float, dict[int, int]] | None = None):
        """``whole``: item count, mean length and each word's item count, if ``items`` are a part of a benchmark."""
        words, at = lowered(pa.array([t for _, t in items], pa.string()))
        full = np.flatnonzero(np.diff(at))  # an item without words is found nowhere
        self.ids = [items[k][0] for k in full]
        self.parts = [self._parts(items[k][1]) for k in full]
        texts = [words[at[k]:at[k + 1]] for k in full]
        self.cell = max([64, *map(len, texts)])
        self.terms, term = np.unique(np.concatenate([*texts, words[:0]]), return_inverse=True)
        length = np.array([len(t) for t in texts])
        item = np.repeat(np.arange(len(texts)), length)
        pair, tf = np.unique(term * np.int64(max(1, len(texts))) + item, return_counts=True)
        self.post_term, self.post_item = np.divmod(pair, max(1, len(texts)))
        df = np.bincount(self.post_term, minlength=len(self.terms))
        n, mean = len(texts), length.mean() if len(length) else 1
        if whole:
            n, mean, df = whole[0], whole[1], np.array([whole[2][t] for t in self.terms.view(np.int64).tolist()], np.int64)
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * length / max(1, mean))
        impact = idf[self.post_term] * tf * (K1 + 1) / (tf + norm[self.post_item])
        self.impact = impact / np.bincount(self.post_item, impact, len(texts))[self.post_item]
        self.most = np.zeros((len(self.terms), len(texts) // BLOCK + 1), np.float32)
        np.maximum.at(self.most, (self.post_term, self.post_item // BLOCK), self.impact)
        self.post_key = self.post_term * self.most.shape[1] + self.post_item // BLOCK
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.terms >> np.uint64(44)] = True

    @staticmethod
    def _parts(text: str) -> list[np.ndarray]:
        """Words of question and answer: split after the last question mark that text follows, else before the last sentence."""
        cut = [m.end() for m in re.finditer(r"\?\s+(?=\S)", text)] or [m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text)]
        halves = [text[:cut[-1]], text[cut[-1]:]] if cut else [text]
        return [w for h in halves if len(w := lowered(pa.array([h]))[0])]

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, float, list[float]]]:
        """``row, item, score, overlaps`` of each item found in each text, at its best passage."""
        best: dict[tuple[int, int], tuple[float, list[float]]] = {}
        for first, words, at in self._pieces(column) if len(self.terms) else ():
            for row, item, *match in self._match(words, at):
                best[first + row, item] = max(best.get((first + row, item), (0.0, [])), tuple(match))
        for (row, item), (score, overlaps) in sorted(best.items()):
            yield row, self.ids[item], min(1.0, score), overlaps

    def _pieces(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Words of about ``PIECE`` bytes of text at a time: the first text's row, the words, and where each text's start.

        A longer text comes in several pieces.  Each begins with the last whole cell of the one before, so every
        passage lies whole in some piece, and the same passages are searched as if the text came at once.
        """
        for part in slices(pa.record_batch([column, pa.array(np.arange(len(column)))], ["text", "row"]), "text", PIECE):
            row = part.column("row")[0].as_py()
            text = part.column("text")[0].as_buffer() if part.num_rows == 1 and part.column("text")[0].is_valid else b""
            if len(text) <= PIECE:
                yield row, *lowered(part.column("text"))
                continue
            data, low, words = np.frombuffer(text, np.uint8), 0, np.zeros(0, np.uint64)
            while low < len(data):
                high = low + PIECE
                while high < len(data) and ALNUM[data[high]]:
                    high += 1
                words = np.concatenate([words, lowered(pa.array([data[low:high].tobytes().decode()]))[0]])
                yield row, words, np.array([0, len(words)])
                words, low = words[max(0, len(words) // self.cell - 1) * self.cell:], high

    def _match(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, float, list[float]]]:
        """``row, item, score, overlaps`` of the passages that hold an item."""
        known = np.flatnonzero(self.seen[words >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.terms, words[known]), len(self.terms) - 1)
        same = self.terms[term] == words[known]
        known, term = known[same], term[same]
        row = np.searchsorted(at, known, "right") - 1
        cells = np.r_[0, np.cumsum(np.diff(at) // self.cell + 2)]  # a spare cell parts the texts
        cell = cells[row] + (known - at[row]) // self.cell + 1
        # Passage p holds cells p and p + 1; a term counts once in each.
        pair = np.unique(np.r_[cell, cell - 1] * np.int64(len(self.terms)) + np.r_[term, term])
        passage, term = np.divmod(pair, len(self.terms))
        first = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]]) if len(passage) else passage
        if not len(first):
            return
        bound = np.add.reduceat(self.most[term], first)
        end = np.r_[first[1:], len(passage)]
        at_passage, block = np.nonzero(bound >= THRESHOLD)
        # Postings of each remaining passage's terms in the block, summed by item.
        many = end[at_passage] - first[at_passage]
        asked = np.repeat(np.arange(len(many)), many)
        key = term[spans(first[at_passage], many)] * np.int64(self.most.shape[1]) + block[asked]
        low, high = np.searchsorted(self.post_key, key), np.searchsorted(self.post_key, key, "right")
        post = spans(low, high - low)
        total = np.bincount(np.repeat(asked, high - low) * BLOCK + self.post_item[post] % BLOCK, self.impact[post], len(many) * BLOCK)
        for hit in np.flatnonzero(total >= THRESHOLD):
            k, score = hit // BLOCK, total[hit]
            item, p = int(block[k] * BLOCK + hit % BLOCK), passage[first[at_passage[k]]]
            r = int(np.searchsorted(cells, p, "right")) - 1
            start = at[r] + max(0, p - cells[r] - 1) * self.cell
            overlaps = [covered(part, words[start:min(at[r + 1], start + 2 * self.cell)]) for part in self.parts[item]]
            if min(overlaps) >= OVERLAP:
                yield r, item, float(score), overlaps


def lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a column's words in lower case, accented letters too, and where each text's words start."""
    return hash_words(*text_buffer(pc.utf8_lower(column)), ALNUM)


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each span, one span after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def covered(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's words that lie in a run of five (or all, if fewer) that the passage has too."""
    size = min(RUN, len(part))
    runs = {tuple(passage[k:k + size].tolist()) for k in range(len(passage) - size + 1)}
    found = np.zeros(len(part), bool)
    for k in range(len(part) - size + 1):
        if tuple(part[k:k + size].tolist()) in runs:
            found[k:k + size] = True
    return float(found.mean())


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, word, n, first`` of each item's distinct words; ``first`` is 1 once for each item."""
    for batch in batches:
        words, at = lowered(batch.column("text"))
        item = np.repeat(np.arange(batch.num_rows), np.diff(at))
        order = np.lexsort((words, item))
        words, item = words[order], item[order]
        start = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (item[1:] != item[:-1])][:len(words)])
        n, word, item = np.diff(np.r_[start, len(words)]), words[start], item[start]
        first = np.r_[True, item[1:] != item[:-1]][:len(item)].astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("part").take(pa.array(item)), pa.array(word.view(np.int64)), pa.array(n), pa.array(first)], ["part", "word", "n", "first"])


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """The benchmark's index, in parts of about ``ITEMS`` items.  Items without id or text are skipped."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    passes = math.ceil(items.count() / ITEMS)
    items = items.withColumn("part", F.expr(f"pmod(xxhash64(item_id), {max(1, passes)})"))
    if passes > 1:
        words = saved(items.select("part", "text").mapInArrow(item_words, "part long, word long, n long, first long"))
        n, length = words.agg(F.coalesce(F.sum("first"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = words.groupBy("word").agg(F.count("*").alias("df"))
    for k in range(passes):
        whole = None
        if passes > 1:
            own = words.where(f"part = {k}").select("word").distinct().join(df, "word").toArrow()
            whole = n, length / max(1, n), dict(zip(own["word"].to_pylist(), own["df"].to_pylist()))
        yield Index([tuple(r) for r in items.where(f"part = {k}").select("item_id", "text").orderBy("item_id", "text").collect()], whole)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of each item found in each document.

    A one-sentence item is all question; its answer overlap is null.  Null and
    empty texts hold no items; each row of ``docs`` is searched on its own.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    names = [c.split()[0] for c in schema.split(", ")]

    def finder(index: Index):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (part for whole in batches for part in slices(whole, "text")):
                rows = [(part.column("doc_id")[r].as_py(), item, score, o[0], o[1] if len(o) > 1 else None) for r, item, score, o in index.search(part.column("text"))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 2 else pa.float64()) for k, c in enumerate(zip(*rows))], names)
        return find

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark):
        found = found.union(texts.mapInArrow(finder(index), schema))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    def keeper(index: Index):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (part for whole in batches for part in slices(whole, "text")):
                clean = np.ones(part.num_rows, bool)
                clean[[hit[0] for hit in index.search(part.column("text"))]] = False
                yield part.filter(pa.array(clean))
        return keep

    for index in indexes(benchmark):
        docs = docs.mapInArrow(keeper(index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that appear in the training documents."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

"""Lines that repeat across documents: found by one sorted pass, answered by a bitmap for each text.

Only hashes of lines are shuffled.  They are range-partitioned and sorted by hash,
document and position, so a line's first document comes first and every later one
is a repeat.  The sort key goes on after the hash, so a line that a third of all
documents share is spread over many tasks.  A task cannot know whether the line it
opens with began before it; those rows wait until the first document of every
line that touches a task's edge is known (two rows a task).

What comes out says which lines of a text stay, one bit each, compressed.  Texts are
read again only where they are wanted without their repeats.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import read, saved
from trialhouse.llm.words import slices

BLANKS = " \t\n\v\f\r"
SHORTEST = 10  # code points; shorter lines may repeat
ORDER = ["k1", "k2", "doc_id", "version", "line"]


def line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit hash of each line that is long enough, without outer blanks and with A-Z in lower case."""
    for part in (part for whole in batches for part in slices(whole, "text")):
        lines = pc.split_pattern(part.column("text").cast(pa.large_string()), "\n")
        text = pc.list_parent_indices(lines).to_numpy()
        line = np.arange(len(text)) - np.searchsorted(text, text)
        key = pc.ascii_lower(pc.ascii_trim(pc.list_flatten(lines), BLANKS))
        long = np.flatnonzero(pc.greater_equal(pc.utf8_length(key), SHORTEST).to_numpy(zero_copy_only=False))
        digest = b"".join(map(xxhash.xxh3_128_digest, key.take(pa.array(long)).to_pylist()))
        k1, k2 = np.frombuffer(digest, np.int64).reshape(-1, 2).T
        own = pa.array(text[long])
        yield pa.RecordBatch.from_arrays([pa.array(k1), pa.array(k2), part.column("doc_id").take(own), part.column("version").take(own),
                                          pa.array(line[long].astype(np.int32))], ORDER)


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among a task's sorted hashes.

    Rows without ``k1`` are certain.  Rows of the task's opening line keep their hash,
    as does a row without ``line`` that names the first document of a line at an edge.
    """
    key, first, opening = None, None, True

    def edge() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([first]), pa.array([None], pa.int64()), pa.array([None], pa.int32())], ORDER)

    for batch in batches:
        if not batch.num_rows:
            continue
        k1, k2, doc = (batch.column(k).to_numpy() for k in range(3))
        begins = np.r_[key != (k1[0], k2[0]), (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])]
        if opening and key is not None and begins.any():  # the opening line ended with an earlier row
            yield edge()
        start = np.maximum.accumulate(np.where(begins, np.arange(len(doc)), -1))
        least = np.where(start >= 0, doc[np.maximum(start, 0)], first if first is not None else 0)
        run = np.cumsum(begins)
        waits = np.full(len(doc), opening) & (run == (1 if key is None else 0))
        if opening and key is None and run[-1] > 1:
            key, first = (int(k1[0]), int(k2[0])), int(doc[0])
            yield edge()
        opening = opening and bool(waits.all())
        chosen = pa.array(waits | (doc != least))
        own = pa.array(np.where(waits, k1, 0), mask=~waits)
        yield pa.RecordBatch.from_arrays([own, *batch.columns[1:]], ORDER).filter(chosen)
        key, first = (int(k1[-1]), int(k2[-1])), int(least[-1])
    if key is not None:
        yield edge()


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmaps from the numbers of the lines that go."""
    for batch in batches:
        dropped, keep = [], []
        for n, gone in zip(batch.column("n_lines").to_pylist(), batch.column("gone")):
            stays = np.ones(n, bool)
            if gone.is_valid:
                stays[gone.values.to_numpy()] = False
            dropped.append(n - int(stays.sum()))
            keep.append(zlib.compress(np.packbits(stays).tobytes()) if dropped[-1] else None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(dropped, pa.int64()), pa.array(keep, pa.binary())],
                                         ["doc_id", "version", "n_lines", "n_dropped", "keep"])


def versions(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text``; the version, a hash of the text, tells rows that share an id apart."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.select("doc_id", F.xxhash64("text").alias("version"), "text")


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """``doc_id, version, n_lines, n_dropped, keep`` of each text: which of its lines stay.

    A line found in several documents stays in the one with the smallest id, as often
    as it stands there.  Lines are compared without outer blanks and with A-Z in lower
    case; those under ``SHORTEST`` characters always stay.  ``keep`` holds one bit a
    line, first line first, compressed by zlib; it is null where all lines stay.

    A null text is one empty line.  Equal rows share one result.  Rows without an id
    keep all lines and take none from others.
    """
    texts = versions(docs)
    lines = saved(texts.where("doc_id IS NOT NULL").mapInArrow(line_keys, "k1 long, k2 long, doc_id long, version long, line int"))
    found = saved(lines.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(repeats, lines.schema))
    # Two rows for each task of the sort, whatever the size of the documents.
    edges = F.broadcast(found.where("line IS NULL").groupBy("k1", "k2").agg(F.min("doc_id").alias("first")))
    waiting = found.where("k1 IS NOT NULL AND line IS NOT NULL").join(edges, ["k1", "k2"]).where("doc_id > first")
    gone = (found.where("k1 IS NULL").select("doc_id", "version", "line").union(waiting.select("doc_id", "version", "line"))
            .groupBy("doc_id", "version").agg(F.collect_list("line").alias("gone")))
    sizes = texts.select("doc_id", "version", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines")).distinct()
    return sizes.join(gone, ["doc_id", "version"], "left").mapInArrow(pack, "doc_id long, version long, n_lines long, n_dropped long, keep binary")


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose bit is 0."""
    for part in (part for whole in batches for part in slices(whole, "text")):
        texts = []
        for text, n, keep in zip(*(part.column(c).to_pylist() for c in ("text", "n_lines", "keep"))):
            if keep is not None:
                stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n).tolist()
                text = "\n".join(line for line, s in zip(text.split("\n"), stays) if s)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` of each row: its lines before, those dropped, and the text that is left."""
    maps = keep_bitmaps(docs).withColumnRenamed("doc_id", "id").withColumnRenamed("version", "of")
    return (versions(docs).join(maps, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")))
            .select("doc_id", "n_lines", "n_dropped", "text", "keep").mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, text string"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after dropping repeats, with a digest of the text that is left."""
    return without_repeated_lines(read(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

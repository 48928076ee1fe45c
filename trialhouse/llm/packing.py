"""Packing of tokenised documents into fixed windows by minimum bin slack.

Each task packs the documents it reads, so nothing is shuffled.  A document's
tokens are cut into full windows and one remainder.  Remainders wait in a pool;
a window takes the longest of them and then the multiset of waiting lengths that
fills it closest to capacity, found by subset sums held as the bits of an
integer.  Only what is left when a task runs out of documents is cut again, so
each task leaves at most one window with padding.
"""

from __future__ import annotations

import functools
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import read

WINDOW = 1024
POOL = 4096  # remainders that wait in a task before windows are filled
CUT = 1 << 20  # characters tokenised at a time
TOKENIZER = "byte_bpe_50k.json"

# How byte-level BPE vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


@functools.cache
def encoding(path: str):
    """The byte-level BPE vocabulary of a ``tokenizers`` file, for ``tiktoken``.

    Both libraries give the same ids (a token's id is its merge rank, which is
    checked here); this one takes a seventh of the time.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model, added = file["model"], {t["content"]: t["id"] for t in file.get("added_tokens") or []}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if all(c in byte_of for c in token)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: token ids do not follow the merge order")
    ranks = {token: rank for token, rank in ranks.items() if len(token) == 1 or rank <= ids[-1]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a whole text.  A long one is cut before blanks between words, where no token spans."""
    parts, low = [], 0
    while len(text) - low > CUT:
        high = low + CUT
        while high < len(text) and not (text[high] == " " and not text[high - 1].isspace() and not text[high + 1:high + 2].isspace()):
            high += 1
        parts.append(text[low:high])
        low = high
    return np.concatenate([encoding(path).encode_to_numpy(p, allowed_special="all") for p in [*parts, text[low:]]]).astype("<u4")


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of the given lengths with the largest sum up to ``capacity``: how many of each.

    Bit ``s`` of ``reach`` tells that the lengths seen so far can sum to ``s``.
    """
    reach, steps = 1, []
    mask = (1 << capacity + 1) - 1
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        before, left, power = reach, min(counts[length], capacity // length), 1
        while left:
            take = min(power, left)
            reach |= reach << take * length & mask
            left, power = left - take, power * 2
        steps.append((length, before))
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            chosen[length] = n
    return chosen


class Packer:
    """Windows filled from a stream of documents; ``out`` gathers their pieces."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.out = window, first_sequence, []
        self.waiting: dict[int, list] = defaultdict(list)
        self.count = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self._close([(doc_id, start, len(ids), ids[start:start + self.window])])
        if whole < len(ids):
            self._wait((doc_id, whole, len(ids), ids[whole:].copy()))
        if self.count >= 2 * POOL:
            self.pack(POOL)

    def pack(self, keep: int) -> None:
        """Fill windows until ``keep`` remainders wait."""
        while self.count > keep:
            longest = max(self.waiting)
            pieces = [self._take(longest)]
            chosen = fill({n: len(x) for n, x in self.waiting.items()}, self.window - longest)
            pieces += [self._take(n) for n, many in chosen.items() for _ in range(many)]
            gap = self.window - sum(len(p[3]) for p in pieces)
            if gap and self.count:  # whatever waits is longer than the gap
                doc_id, start, total, ids = self._take(min(self.waiting))
                pieces.append((doc_id, start, total, ids[:gap]))
                self._wait((doc_id, start + gap, total, ids[gap:]))
            self._close(pieces)

    def _wait(self, piece) -> None:
        self.waiting[len(piece[3])].append(piece)
        self.count += 1

    def _take(self, length: int):
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.count -= 1
        return piece

    def _close(self, pieces) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.out.append((doc_id, start, total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = 0) -> DataFrame:
    """Pieces of all documents, in windows of at most ``window`` tokens.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``doc_tokens`` (with the closing ``end`` id), ``sequence_id``, ``offset`` in
    that sequence, and ``ids`` as little-endian unsigned 32-bit numbers.  Each
    row of ``docs`` is a document, also if ids repeat or are null; a null or
    empty text has only the ``end`` id.  Other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        names = [c.split()[0] for c in SCHEMA.split(", ")]

        def ready() -> pa.RecordBatch:
            columns = [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, zip(*packer.out))]
            packer.out = []
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                packer.add(doc_id.as_py(), np.append(token_ids(tokenizer, text.as_py() or ""), np.uint32(end)))
                if len(packer.out) >= POOL:
                    yield ready()
        packer.pack(0)
        if packer.out:
            yield ready()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences, with a checksum of its tokens."""
    pieces = pack(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Repeated lines against a plain version.  All texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from trialhouse.llm import lines

DOCS = "doc_id long, text string, n_lines string, keep int, version long"


def line_key(line):
    return line.encode().strip(b" \t\n\v\f\r").lower().decode()


@pytest.fixture(scope="module")
def rows():
    """Few different lines, one of them in every text; odd ids and texts; names that the operator uses itself."""
    rng = random.Random(11)
    pool = [*(f"Line number {k} É" for k in range(40)), "short", "", "   ", "\t LINE NUMBER 3 É \r", "exactly10c", " exactly10c"]
    texts = ["\n".join(["in every text", *rng.choices(pool, k=rng.randint(0, 12))]) for _ in range(200)]
    texts += [None, "", "\n", "\n\n" + "in every text", "x" * 100_000 + "\nin every text", "\n".join(f"many lines {k % 9000}" for k in range(20_000))]
    out = [(1000 - k, t) for k, t in enumerate(texts)]
    return [(d, t, "z", 1, 2) for d, t in [*out, out[3], (out[5][0], "in every text\nsame id, other text"), (None, "in every text\nin every text"), (None, None), (-5, "line number 7 é")]]


def kept(rows):
    first = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n") if doc is not None else []:
            if len(line_key(line)) >= 10:
                first[line_key(line)] = min(doc, first.get(line_key(line), doc))
    out = []
    for doc, text, *_ in rows:
        all_lines = (text or "").split("\n")
        stay = [x for x in all_lines if doc is None or first.get(line_key(x), doc) == doc]
        out.append((doc is None, doc or 0, len(all_lines), len(all_lines) - len(stay), "\n".join(stay)))
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_lines_stay_in_the_first_document_only(spark, rows, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = lines.without_repeated_lines(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_lines, r.n_dropped, r.text) for r in got) == kept(rows)


def test_a_bitmap_holds_one_bit_for_each_line(spark):
    docs = spark.createDataFrame([(1, "a line that repeats"), (2, "short\na line that repeats\nA LINE THAT REPEATS \nend")], "doc_id long, text string")
    one, two = sorted(lines.keep_bitmaps(docs).collect())
    assert one.keep is None and (two.n_lines, two.n_dropped) == (4, 2)
    assert np.unpackbits(np.frombuffer(zlib.decompress(two.keep), np.uint8), count=4).tolist() == [1, 0, 0, 1]


def test_no_documents(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Very long texts, clashing names and special marks; and the pipeline over odd rows.

All texts, credentials and personal data below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialhouse.llm import decontaminate, language_model, packing, personal, secrets
from trialhouse.llm.graph import components


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


def test_pieces_of_a_long_text_give_the_same_items(monkeypatch):
    rng = random.Random(1)
    items = [(k, f"{prose(rng, 30)}. {prose(rng, 15)}.") for k in range(12)]
    parts = [w for k, t in items for w in (prose(rng, rng.randint(5, 300)), t if k % 2 else t.rsplit(" ", 3)[0])]
    column = pa.array([prose(rng, 50), " ".join(parts), None, "", items[5][1], " ".join(reversed(parts))])
    index, found = decontaminate.Index(items), []
    for size in (1 << 30, 1000, 2000, 7):
        monkeypatch.setattr(decontaminate, "PIECE", size)
        found.append(list(index.search(column)))
    assert found[0] == found[1] == found[2] == found[3] and len(found[0]) >= 13


def test_unbroken_texts_are_read_in_one_go():
    start = time.monotonic()
    letters, key = "ACGT" * 250_000, "Qm9vZ3k3TXhQ2vLr8sTzWn4KdF6hJa1c"
    assert secrets.find(letters) == [] and secrets.find(f"{letters} {key}") == [("random", 1_000_001, 1_000_033)]
    many = " ".join(f"token=abc{k:07d}" for k in range(20_000))
    assert len(secrets.find(many)) == 20_000
    assert time.monotonic() - start < 20


def test_known_secrets_equal_plain_patterns():
    plain = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"access": 20, "hex": 24}
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice(["token", "Secret", "apikey", "AKIA", "AKIAX0", "0a1b2c3d", "ABCDEF0123456789", "=", ": ", " ", '"', "é", "x."]) for _ in range(rng.randint(1, 14)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text, re.I | re.A if k == "assign" else 0)
                if (len(m[2]) >= 6 if k == "assign" else len(m[0]) >= least[k])]
        assert sorted(s for s in secrets.find(text) if s[0] != "random") == sorted(want), text


def test_cached_cuts_of_short_runs_equal_those_of_long_ones(monkeypatch):
    rng = random.Random(6)
    field = personal.Field([f"{prose(rng, 5)} phone +49 {rng.randint(100, 999)} {rng.randint(10 ** 6, 10 ** 7)} or {prose(rng, 3)}" for _ in range(100)])
    texts = [f"call {rng.randint(10 ** 8, 10 ** 9)} or a1 {rng.randint(1, 99)} {rng.randint(10 ** 6, 10 ** 9)} now" for _ in range(50)]
    found = [field.find(t) for t in texts]
    monkeypatch.setattr(personal, "SHORT", 0)
    assert [field.find(t) for t in texts] == found and any(found)


def test_special_tokens_in_texts_keep_their_ids():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>x<|endof"):
        assert packing.token_ids(path, text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_language_model_with_clashing_names(spark):
    docs = spark.createDataFrame([(k, f"one two {k}", 1, True, 2.0) for k in range(9)], "doc_id long, text string, row int, train boolean, score double")
    assert language_model.scored(docs, F.col("doc_id") % 3 != 0).count() == 9


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, toxic ones, copies, benchmark leaks, secrets, and null, empty and long texts; repeated rows and other names."""
    rng, where = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    leak = f"{prose(rng, 25)}? {prose(rng, 12)}."
    texts = [prose(rng, 60) for _ in range(300)]
    texts[:60] = [f"{t} grubbish blortface snarkwit grubbish" for t in texts[:60]]
    rows = [*enumerate(texts), (400, texts[100] + " tail"), (401, f"{prose(rng, 40)} {leak} {prose(rng, 40)}"), (402, f"{prose(rng, 40)} token=abc123def456"),
            (403, None), (404, ""), (405, prose(rng, 60_000)), (105, texts[105]), (None, prose(rng, 30))]
    named = spark.createDataFrame([(d, t, None, "en", len(t or ""), 1) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long, row int")
    named.write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([*((k, 1, int(k < 60)) for k in range(300)), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_the_pipeline_keeps_clean_texts_only(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(packed.doc_id.dropna().astype(int))
    assert not kept & {*range(60), 400, 401} and {*range(60, 300), 402, 403, 404, 405} <= kept and packed.doc_id.isna().any()
    from tokenizers import Tokenizer
    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)).decode
    ids = np.frombuffer(b"".join(packed[packed.doc_id == 402].sort_values("start").ids), "<u4")
    assert decode(ids[:-1].tolist()).endswith(" [SECRET]") and ids[-1] == 0


def test_components_of_hubs_chains_and_loops(spark):
    """A node with very many links, a long chain, rings, loops and repeated links, against plain union-find."""
    rng = random.Random(6)
    edges = [(5000, k) for k in range(1000, 4000)] + [(k, k + 1) for k in range(100, 160)] + [(7, 7), (9, 8), (8, 9), (9, 8)]
    edges += [(rng.randrange(6000, 6300), rng.randrange(6000, 6300)) for _ in range(200)] + [(160, 5000)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = [tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()]
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert sorted(got) == sorted((x, find(x)) for x in linked)

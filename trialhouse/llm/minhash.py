"""Near duplicates by min-max hashing, confirmed on whole shingle sets.

1. Every text becomes its set of word runs, and each of ``PERMUTATIONS`` hash
   permutations keeps both the smallest and the largest value over the set, so
   one evaluation gives two signature values.  ``BAND`` values form a band.
2. Texts that share a band are candidates: each is tied to the smallest id of
   the band's bucket, and the components of these ties are *clusters*.  Any two
   texts that share a band lie in one cluster, so only clusters are searched.
3. Within a cluster, whole sets are compared until its texts are known to be
   connected or not.  A cluster larger than ``CHUNK`` is searched in chunks;
   then one text for each part found; then, only if parts remain apart, every
   text outside the largest part against all chunks.  No task holds more than
   two chunks, no pair within a connected part is ever written out.

Two sets of similarity 0.85 share a band with a probability of 0.9999, of 0.8
with 0.998.  Rows without an id, and texts without words (null or empty ones
too), are linked with nothing.  Rows that share an id are each linked by their
own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import components, read, saved
from trialhouse.llm.words import SPACED, hash_words, mix, shingle_sets, slices, text_buffer

PERMUTATIONS = 60
BAND = 6
CHUNK = 1_000_000  # shingles

_FACTORS = np.random.default_rng(10).integers(1, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when their sets of ``shingle``-word runs have a Jaccard
    similarity of at least ``percent``; ``component_id`` is the smallest id
    reachable by links and ``kept`` marks the row that bears it.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = saved(texts.mapInArrow(_signer(shingle), "id long, n long, a long, b long, bands array<long>"))
    classes = saved(signed.where("n > 0 AND id IS NOT NULL").groupBy("a", "b")
                    .agg(F.min("id").alias("rep"), F.first("n").alias("n"), F.first("bands").alias("bands")))
    links = _links(texts, classes, shingle, percent)
    linked = components(links).withColumnRenamed("id", "rep")
    named = classes.select("a", "b", "rep").join(linked, "rep", "left").select("a", "b", F.coalesce("component", "rep").alias("component"))
    return (signed.join(named, ["a", "b"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.when(F.col("id").isNotNull(), F.col("component"))).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: the one with the smallest id.

    Rows without an id or without words are all kept.  Where an id repeats, each
    of its different rows stays if the id does; equal rows are kept once.
    """
    gone = near_duplicates(docs, shingle, percent).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept").select("doc_id")
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(left.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def _signer(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, at = hash_words(*text_buffer(batch.column("text")), SPACED)
            sets, at = shingle_sets(words, at, shingle)
            size = np.diff(at)
            full = np.flatnonzero(size)
            first = at[:-1][full]
            bands = np.zeros((len(full), 2 * PERMUTATIONS // BAND), np.int64)
            a, b = np.zeros((2, len(size)), np.int64)
            if len(full):
                values = (sets >> np.uint64(32)).astype(np.uint32)
                signature = np.empty((2 * PERMUTATIONS, len(full)), np.uint64)
                for k, factor in enumerate(_FACTORS):
                    permuted = values * factor
                    signature[2 * k] = np.minimum.reduceat(permuted, first)
                    signature[2 * k + 1] = np.maximum.reduceat(permuted, first)
                for band in range(bands.shape[1]):
                    key = np.full(len(full), band, np.uint64)
                    for row in signature[band * BAND:(band + 1) * BAND]:
                        key = mix(key * np.uint64(31) + row)
                    bands[:, band] = key.view(np.int64)
                a[full] = np.add.reduceat(sets, first).view(np.int64)
                b[full] = np.add.reduceat(mix(sets), first).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size > 0)] * bands.shape[1], pa.int32()), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size), pa.array(a), pa.array(b), lists], ["id", "n", "a", "b", "bands"])
    return sign


def _links(texts: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Enough links ``a, b`` between distinct sets to connect each component."""
    keyed = classes.select("rep", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least < most")
    ties = keyed.join(buckets, "key").where("rep <> least").select(F.col("rep").alias("a"), F.col("least").alias("b"))
    member = components(ties).withColumnRenamed("component", "cluster").join(classes.select(F.col("rep").alias("id"), "n"), "id")
    chunks = member.groupBy("cluster").agg(F.ceil(F.sum("n") / CHUNK).alias("chunks"))
    member = member.join(chunks, "cluster").withColumn("chunk", F.expr("pmod(xxhash64(id), chunks)"))
    link = _linker(shingle, percent)
    found = saved(texts.join(member, "id").withColumn("label", F.col("id")).groupBy("cluster", "chunk", "chunks")
                  .applyInArrow(link, "cluster long, id long, label long, chunks long"))
    links = found.select(F.col("id").alias("a"), F.col("label").alias("b"))
    large = found.where("chunks > 1")
    if large.isEmpty():
        return links

    # One text for each part of each chunk, then what is still apart.
    parts = large.select("cluster", F.col("label").alias("id")).distinct().join(classes.select(F.col("rep").alias("id"), "n"), "id")
    share = parts.groupBy("cluster").agg(F.ceil(F.sum("n") / CHUNK).alias("chunks"))
    parts = parts.join(share, "cluster").withColumn("chunk", F.expr("pmod(xxhash64(id), chunks)")).withColumn("label", F.col("id"))
    met = texts.join(parts, "id").groupBy("cluster", "chunk").applyInArrow(link, "cluster long, id long, label long, chunks long")
    links = links.union(met.select("id", "label"))
    part = components(links).withColumnRenamed("component", "label")
    apart = saved(large.select("cluster", "id", "chunks").join(part, "id", "left").withColumn("label", F.coalesce("label", "id"))
                  .join(classes.select(F.col("rep").alias("id"), "n"), "id"))
    sizes = apart.groupBy("cluster", "label").agg(F.sum("n").alias("size"))
    main = sizes.groupBy("cluster").agg(F.max_by("label", "size").alias("main"), F.sum("size").alias("all"), F.max("size").alias("most")).where("all > most")
    apart = (apart.join(main, "cluster").withColumn("others", F.ceil((F.col("all") - F.col("most")) / CHUNK))
             .withColumn("chunk", F.expr("pmod(xxhash64(id), chunks)")).withColumn("other", F.expr("pmod(xxhash64(id, 1), others)")))
    every = apart.withColumn("other", F.explode(F.expr("sequence(0, others - 1)")))
    outside = apart.where("label <> main").withColumn("chunk", F.explode(F.expr("sequence(0, chunks - 1)")))
    pairs = every.unionByName(outside).select("cluster", "chunk", "other", "id", "label", "chunks").distinct()
    last = texts.join(pairs, "id").groupBy("cluster", "chunk", "other").applyInArrow(link, "cluster long, id long, label long, chunks long")
    return links.union(last.select("id", "label"))


def _linker(shingle: int, percent: int):
    def link(group: pa.Table) -> pa.Table:
        words, at = hash_words(*text_buffer(group.column("text")), SPACED)
        sets, at = shingle_sets(words, at, shingle)
        label = connect(sets, at, group.column("label").to_numpy(), percent)
        return pa.table({"cluster": group.column("cluster"), "id": group.column("id"), "label": pa.array(label), "chunks": group.column("chunks")})
    return link


def connect(sets: np.ndarray, at: np.ndarray, label: np.ndarray, percent: int) -> np.ndarray:
    """Join the labels of sets that are similar, until no two similar sets have different ones.

    Sets found linked to a part are compared in turn with all sets outside it,
    smallest part first, so a well connected group costs few comparisons.
    """
    label, size = label.copy(), np.diff(at)
    item = np.unique(sets, return_inverse=True)[1]
    here = np.zeros(len(sets), bool)
    names, counts = np.unique(label, return_counts=True)
    outside = np.ones(len(label), bool)
    for name in names[np.argsort(counts, kind="stable")]:
        queue = np.flatnonzero(outside & (label == name)).tolist()
        outside[queue] = False
        while queue:
            one = queue.pop()
            rest = np.flatnonzero(outside & (100 * size >= percent * size[one]) & (100 * size[one] >= percent * size))
            if not len(rest):
                continue
            own = item[at[one]:at[one + 1]]
            here[own] = True
            if len(rest) <= 32:
                common = np.array([np.count_nonzero(here[item[at[r]:at[r + 1]]]) for r in rest])
            else:
                common = np.add.reduceat(here[item], at[:-1], dtype=np.int64)[rest]
            here[own] = False
            near = rest[100 * common >= percent * (size[one] + size[rest] - common)]
            if len(near):
                joined = outside & np.isin(label, label[near])
                queue += np.flatnonzero(joined).tolist()
                outside &= ~joined
                label[joined] = name
    return label


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-identical documents: runs of three words, similarity 0.85."""
    return near_duplicates(read(spark, folder, "documents"), shingle=3, percent=85)

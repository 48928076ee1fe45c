"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

A normalised vector gets ``TABLES`` bucket numbers, each from ``PROJECTIONS``
Gaussian projections cut into steps of ``WIDTH``.  Vectors that share a bucket are
compared in double precision.  A pair that met in an earlier table is not counted
again, so links are counted without listing pairs; a bucket yields its members'
counts and one tie per member to connect them.  Equal vectors are compared once.
Buckets over ``CHUNK`` vectors are compared chunk by chunk.

A pair of cosine 0.9 meets with a probability of 0.9995; nearer ones are missed still less.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialhouse.llm.graph import components, read, saved
from trialhouse.llm.words import mix

TABLES, PROJECTIONS, WIDTH = 50, 10, 2.0
CHUNK = 2000
CELLS = 1_000_000  # pairs of vectors whose earlier buckets are compared at once, over all tables
LINK = 0.9


@functools.cache
def projections(dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and offsets; those of a shorter vector are the first of a longer one's."""
    draw = np.random.default_rng(3)
    offsets = draw.uniform(0, WIDTH, TABLES * PROJECTIONS)
    return draw.standard_normal((dimension, TABLES * PROJECTIONS)), offsets


def stacked(vectors: pa.ListArray) -> np.ndarray:
    """Unit rows in double precision, filled up with zeros to one length; unusable vectors are zero."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows[~np.isfinite(rows).all(axis=1)] = 0
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _sign(batches):
    for batch in batches:
        ids, values = batch.column("vec_id"), batch.column("embedding")
        unit = stacked(values)
        usable = unit.any(axis=1)
        direction, offset = projections(unit.shape[1])
        steps = np.floor((unit @ direction + offset) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(unit), TABLES, PROJECTIONS)
        key = np.zeros((len(unit), TABLES), np.uint64)
        for k in range(PROJECTIONS):
            key = mix(key * np.uint64(31) + steps[:, :, k])
        buckets = (key >> np.uint64(33)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([ids, values, pa.array(usable), pa.ListArray.from_arrays(
            pa.array(np.arange(len(unit) + 1) * TABLES, pa.int32()), pa.array(buckets.ravel()))], ["vec_id", "embedding", "usable", "buckets"])


def _compare(group: pa.Table) -> pa.Table:
    """Links of the vectors in some buckets of one table; ``met`` holds their buckets in the tables before it."""
    group = group.combine_chunks()
    unit, met = stacked(group.column("embedding").chunk(0)), group.column("met").chunk(0).flatten().to_numpy().reshape(len(group), -1)
    bucket, part, rep, copies = (group.column(c).to_numpy() for c in ("bucket", "part", "rep", "copies"))
    order = np.argsort(bucket, kind="stable")
    cut = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True])
    across = group.column("left")[0] != group.column("right")[0]  # two chunks: only pairs across
    found = []
    for a, b in zip(cut[:-1], cut[1:]):
        if b - a < 2:
            continue
        own = order[a:b]
        near = unit[own] @ unit[own].T >= LINK
        np.fill_diagonal(near, False)
        if across:
            near &= part[own][:, None] != part[own]
        linked = near.any(axis=1)
        if not linked.any():
            continue
        if not linked.all():  # mostly a few of a bucket
            own, near = own[linked], near[np.ix_(linked, linked)]
        root = rep[own]
        while True:
            least = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        tables = max(1, CELLS // near.size)
        for t in range(0, met.shape[1], tables):
            earlier = met[own, t:t + tables].T
            near &= (earlier[:, :, None] != earlier[:, None]).all(axis=0)
        found.append((rep[own], near @ copies[own], root))
    rep, links, root = map(np.concatenate, zip(*found)) if found else np.zeros((3, 0), np.int64)
    return pa.table({"rep": rep, "links": links, "root": root})


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each row of ``vectors`` (``vec_id, embedding``).

    Vectors that are null, empty or zero, or hold null or non-finite numbers, are
    linked with nothing.  A shorter vector is read as filled up with zeros.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    signed = saved(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind)).mapInArrow(
        _sign, f"vec_id long, embedding {kind}, usable boolean, buckets array<int>"))
    # Sorting compares the short hashes; whole vectors only where these are equal.
    signed = signed.withColumn("hash", F.xxhash64("embedding"))
    classes = saved(signed.where("usable AND vec_id IS NOT NULL").groupBy("hash", "embedding")
                    .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("buckets").alias("buckets")))
    # Ids find their groups first; only then is the vector itself put beside them.
    met = classes.select("rep", F.posexplode("buckets").alias("table", "bucket"))
    large = met.groupBy("table", "bucket").count().where(f"count > {CHUNK}").select("table", "bucket", F.ceil(F.col("count") / CHUNK).alias("parts"))
    groups = max(1, classes.count() // CHUNK)
    met = met.join(large, ["table", "bucket"], "left").withColumn("part", F.expr("coalesce(pmod(xxhash64(rep), parts), 0)"))
    met = met.withColumn("with", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")))
    met = met.select("rep", "table", "bucket", "part", F.least("part", "with").alias("left"), F.greatest("part", "with").alias("right"),
                     F.col("parts").isNull().alias("small"), F.when(F.col("parts").isNull(), F.expr(f"pmod(hash(bucket), {groups})")).otherwise(F.col("bucket")).alias("group"))
    compared = (met.join(classes.select("rep", "copies", "embedding", "buckets"), "rep")
                .withColumn("met", F.slice("buckets", 1, F.col("table"))).drop("buckets"))
    found = saved(compared.groupBy("table", "group", "small", "left", "right")
                  .applyInArrow(lambda group: _compare(group), "rep long, links long, root long"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    part = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "rep")
    named = (classes.join(links, "rep", "left").join(part, "rep", "left")
             .select("hash", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    return (signed.withColumn("key", F.when(F.col("usable") & F.col("vec_id").isNotNull(), F.col("embedding")))
            .join(named.withColumnRenamed("embedding", "key"), ["hash", "key"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return linked_vectors(read(spark, folder, "embeddings"))

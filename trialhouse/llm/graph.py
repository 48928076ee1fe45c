"""Connected components of an edge table, and the shared folder that holds steps between."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS = 64  # tasks that may share the links of one node


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.  A local session that names none, as in tests, gets its own."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for each id in ``edges`` (``a, b``): the smallest id reachable from it.

    Each round links every node's larger neighbours to the smallest one, then
    every node and its smaller neighbours likewise, until each component is a
    star around its smallest id.  Links of a node that has very many are spread over
    tasks.
    """
    links = saved(_tidy(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))))
    before = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = _beside_least(both, "node", "other").where("other > node")
        large = _tidy(least.select(F.col("other").alias("hi"), F.least("root", "node").alias("lo")))
        small = _beside_least(large, "hi", "lo").select(F.explode(F.array(
            F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e")).select("e.*")
        links = saved(_tidy(small))
    stars = links.groupBy("hi").agg(F.min("lo").alias("component")).withColumnRenamed("hi", "id")
    return stars.union(links.select("lo", "lo").distinct())


def _beside_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """``links`` with the smallest ``other`` of their ``node`` as ``root``.

    A node's links meet only within ``PARTS`` parts; between parts only minima do.
    """
    parted = links.withColumn("part", F.pmod(F.xxhash64(other), F.lit(PARTS)))
    roots = (parted.groupBy(node, "part").agg(F.min(other).alias("least"))
             .select(node, "part", F.min("least").over(Window.partitionBy(node)).alias("root")))
    return parted.join(roots, [node, "part"])


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("hi <> lo").distinct()


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")

"""The tree of shared conversation beginnings, measured along its Euler tour.

Conversations that begin alike share a node for each common turn.  What a subtree holds
is read off a tour that enters and leaves every node once: between a node's two arcs lie
exactly the arcs of its subtree, so a subtree's sum is a difference of two running totals.
No step follows the tree level by level, so one endless conversation costs no more rounds.

The tour is built as a linked list of arcs.  Its order comes from list ranking: arcs are
dealt into groups of about ``GROUP``, each group joins the arcs that follow one another
into one longer arc, and what is left is dealt anew until one arc remains.  Every arc is
dealt by its own place or by its successor's, as a coin says, so at least a quarter of all
links meet in each round, and most do where conversations with near ids branch off together.

A node goes by the smallest id of its conversations and its depth.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialhouse.llm.graph import saved

GROUP = 1 << 16  # arcs ranked or summed in one task
BLOCK = 256  # turns of one conversation hashed in one task
SIBLINGS = 512
NODE = ["depth", "h1", "h2"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` and ``depth`` name the node and ``parent_conv_id`` its parent, one turn
    shorter; ``n_convs`` conversations begin so, ``n_children`` turns follow, and ``n_leaves``
    childless nodes lie in its subtree, itself included.  ``saved_tokens`` is what keeping
    each turn of the subtree once spares: for every node, the words of its last turn times the
    conversations but one.  ``ends_sha256`` digests the ids of the conversations that end here,
    ascending and comma-joined.

    The root, at depth 0, has no turn and no parent; every conversation starts there.  Ids of
    ``conversations`` (``conv_id``) without turns end there.  Turns are read by ``turn``, null
    first, equal numbers in the order of a hash; repeated rows are repeated turns.  A null role or text is empty.
    Rows without ``conv_id`` are left out.  Without conversations there is no node.
    """
    begun = saved(beginnings(turns, conversations))
    nodes = saved(linked(begun))
    sums = subtree_sums(nodes)
    digests = end_digests(begun)
    return (nodes.join(sums, ["conv_id", "depth"]).join(digests, NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def running(rows: DataFrame, order: list, **totals) -> DataFrame:
    """``rows`` with aggregates over the conversation's rows up to each, taken in its parts (``part``).

    Each name gives the aggregate of rows, and how those of earlier parts are put together and with the part's own.
    """
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*(of.alias(f"{name}_own") for name, (of, _, _) in totals.items())).select(
        "conv_id", "part", *(F.coalesce(again(f"{name}_own").over(earlier), F.lit(0)).alias(f"{name}_before") for name, (_, again, _) in totals.items()))
    here = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("*", *(of.over(here).alias(f"{name}_here") for name, (of, _, _) in totals.items())).join(parts, ["conv_id", "part"]).select(
        *rows.columns, *(both(F.col(f"{name}_here"), F.col(f"{name}_before")).alias(name) for name, (_, _, both) in totals.items()))


def beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's beginnings: ``conv_id, depth, h1, h2``, the node before (``u1, u2``), words of the last turn, and whether it ends there."""
    text, number = F.coalesce(F.col("text").cast("string"), F.lit("")), F.col("turn").cast("long")
    rows = saved(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), number.alias("turn"), F.coalesce(F.floor(number / BLOCK), F.lit(-(1 << 62))).alias("part"),
        *(F.xxhash64(F.lit(k), F.coalesce(F.col("role").cast("string"), F.lit("")), F.lit(k), text).alias(f"t{k}") for k in (1, 2)),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))
    placed = saved(running(rows, [F.asc_nulls_first("turn"), "t1", "t2"], depth=(F.count("*"), F.sum, lambda a, b: a + b))
                   .select("conv_id", "depth", F.floor(F.col("depth") / BLOCK).alias("part"), *(F.xxhash64("depth", f"t{k}").alias(f"t{k}") for k in (1, 2)), "words"))
    # The exclusive-or of hashes that hold each turn's place is the same for equal beginnings only.
    placed = running(placed, ["depth"], **{f"h{k}": (F.bit_xor(f"t{k}"), F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for k in (1, 2)})
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(conversations.select(F.col("conv_id").cast("long")).dropna())
    length = placed.groupBy("conv_id").agg(F.max("depth").alias("length"))
    root = ids.distinct().select("conv_id", *(F.lit(0).cast("long").alias(c) for c in (*NODE, "u1", "u2", "words")))
    whole = placed.select("conv_id", *NODE, F.expr("h1 ^ t1").alias("u1"), F.expr("h2 ^ t2").alias("u2"), "words").union(root)
    return whole.join(length, "conv_id", "left").withColumn("ends", F.col("depth") == F.coalesce("length", F.lit(0))).drop("length")


def linked(begun: DataFrame) -> DataFrame:
    """The distinct nodes, each with its parent, its first child and the child of the same parent that comes next."""
    nodes = saved(begun.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
                                           F.min("u1").alias("u1"), F.min("u2").alias("u2")))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("u1"), F.col("h2").alias("u2"), F.col("conv_id").alias("parent_conv_id"))
    nodes = saved(nodes.join(above, ["depth", "u1", "u2"], "left").drop("u1", "u2").withColumn("bucket", F.floor(F.col("conv_id") / SIBLINGS)))
    # Children are ordered within ranges of ids, then the ranges: a node with endless children is never in one place.
    family = ["parent_conv_id", "depth", "bucket"]
    ranges = nodes.where("depth > 0").groupBy(*family).agg(F.min("conv_id").alias("least"), F.count("*").alias("many"))
    after = ranges.select(*family, F.lead("least").over(Window.partitionBy(*family[:2]).orderBy("bucket")).alias("later"))
    children = ranges.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.sum("many").alias("n_children"), F.min("least").alias("first_child"))
    return (nodes.withColumn("near", F.lead("conv_id").over(Window.partitionBy(*family).orderBy("conv_id"))).join(after, family, "left")
            .withColumn("next_sibling", F.coalesce("near", "later")).join(children, ["conv_id", "depth"], "left")
            .select("conv_id", *NODE, "parent_conv_id", "n_convs", "words", F.coalesce("n_children", F.lit(0)).alias("n_children"), "first_child", "next_sibling"))


def tour(nodes: DataFrame) -> DataFrame:
    """The arcs, ``conv_id, arc``, and the arc after each; a node at depth ``d`` is entered by arc ``2d`` and left by ``2d + 1``."""
    arc = F.col("depth") * 2

    def step(own, following, following_arc):
        return F.struct("conv_id", own.alias("arc"), following.alias("next"), following_arc.alias("next_arc"))

    enter = step(arc, F.coalesce("first_child", "conv_id"), F.when(F.col("first_child").isNull(), arc + 1).otherwise(arc + 2))
    leave = step(arc + 1, F.coalesce("next_sibling", "parent_conv_id"), F.when(F.col("next_sibling").isNotNull(), arc).when(F.col("depth") > 0, arc - 1))
    return nodes.select(F.explode(F.array(enter, leave)).alias("a")).select("a.*")


def shorten(group: pa.Table) -> pa.Table:
    """Join the arcs of a group that follow one another; an arc taken up by another names it and its distance."""
    names = ("conv_id", "arc", "next", "next_arc", "length")
    arcs = {(c, a): (n, b, length) for c, a, n, b, length in zip(*(group.column(k).to_pylist() for k in names))}
    followed = {(n, b) for n, b, _ in arcs.values()}
    out = []
    for head in arcs.keys() - followed:
        *after, done = arcs[head]
        while tuple(after) in arcs:
            out.append((*after, None, None, None, *head, done))
            *after, length = arcs[tuple(after)]
            done += length
        out.append((*head, *after, done, None, None, None))
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], [*names, "head", "head_arc", "distance"])


def ranked(arcs: DataFrame) -> DataFrame:
    """``conv_id, arc, rank``: each arc's place in the list, from 0."""
    left, rounds = saved(arcs.withColumn("length", F.lit(1).cast("long"))), []
    count = left.count()
    while count:
        groups, grain = math.ceil(count / GROUP), 6 * (len(rounds) + 1)

        def cell(conv: str, arc: str):
            return F.pmod(F.xxhash64(F.shiftright(conv, min(grain, 63)), F.shiftright(arc, min(grain, 63)), F.lit(len(rounds))), F.lit(groups))

        stays = F.col("next_arc").isNull() | (F.xxhash64("conv_id", "arc", F.lit(len(rounds))) % 2 == 0)
        found = saved(left.groupBy(F.when(stays, cell("conv_id", "arc")).otherwise(cell("next", "next_arc"))).applyInArrow(
            lambda group: shorten(group), "conv_id long, arc long, next long, next_arc long, length long, head long, head_arc long, distance long"))
        rounds.append(found.where("head IS NOT NULL").select("conv_id", "arc", "head", "head_arc", "distance"))
        left = found.where("head IS NULL").select("conv_id", "arc", "next", "next_arc", "length")
        count = left.count() if groups > 1 else 0
    ranks = left.select("conv_id", "arc", F.lit(0).cast("long").alias("rank"))
    for taken in reversed(rounds):
        heads = ranks.toDF("head", "head_arc", "start")
        ranks = saved(ranks.union(taken.join(heads, ["head", "head_arc"]).select("conv_id", "arc", F.col("start") + F.col("distance"))))
    return ranks


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``conv_id, depth, n_leaves, saved_tokens`` of each node, from running totals along the tour."""
    own = nodes.select("conv_id", (F.col("depth") * 2).alias("arc"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("spared"))
    placed = (ranked(tour(nodes)).join(own, ["conv_id", "arc"], "left").fillna(0, ["leaf", "spared"])
              .withColumn("block", F.floor(F.col("rank") / GROUP)))
    # One row for each block of the tour, so ordering all blocks in one place stays cheap.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("block").agg(F.sum("leaf").alias("leaf"), F.sum("spared").alias("spared")).select(
        "block", F.coalesce(F.sum("leaf").over(before), F.lit(0)).alias("leaves_before"), F.coalesce(F.sum("spared").over(before), F.lit(0)).alias("spared_before"))
    so_far = Window.partitionBy("block").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    totals = placed.select("conv_id", "arc", "block", "leaf", "spared", F.sum("leaf").over(so_far).alias("leaves"), F.sum("spared").over(so_far).alias("saved")).join(blocks, "block")
    leaving = F.col("arc") % 2 == 1

    def between(total: str, before: str, own: str):
        """The total on leaving less the total before entering."""
        here = F.col(total) + F.col(before)
        return F.sum(F.when(leaving, here).otherwise(F.col(own) - here))

    return totals.groupBy("conv_id", F.floor(F.col("arc") / 2).alias("depth")).agg(
        between("leaves", "leaves_before", "leaf").alias("n_leaves"), between("saved", "spared_before", "spared").alias("saved_tokens"))


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each node as text, one piece for each batch."""
    for batch in batches:
        pieces: dict[tuple, list[int]] = {}
        for *node, conv in zip(*(c.to_pylist() for c in batch.columns)):
            pieces.setdefault(tuple(node), []).append(conv)
        columns = [*zip(*pieces)] or [()] * 3
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array([ids[0] for ids in pieces.values()], pa.int64()),
                                          pa.array([",".join(map(str, ids)) for ids in pieces.values()], pa.string())], [*NODE, "first", "ids"])


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, whose pieces follow one another."""
    node, digest = None, None

    def result(done: list) -> pa.RecordBatch:
        columns = [*zip(*done)] or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if own == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(ids.encode())
        yield result(done)
    if node:
        yield result([(*node, digest.hexdigest())])


def end_digests(begun: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes where conversations end.

    Ids are sorted and joined up by all tasks; only the digest itself, which has to read
    its input in order, runs in one task for each node, piece by piece.
    """
    order = [*NODE, "conv_id"]
    pieces = (begun.where("ends").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join_ids, "depth long, h1 long, h2 long, first long, ids string"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest_ids, "depth long, h1 long, h2 long, ends_sha256 string"))

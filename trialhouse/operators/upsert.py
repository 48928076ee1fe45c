"""Upsert by primary key, and the version history of keyed rows.

A Silver table holds the current row of every key.  A landed batch may repeat
rows and hold several versions of a key; :func:`collapse_versions` keeps one
per key (identical rows count once, the greatest ``updated_at`` wins, NULL
lowest, ties broken by the whole row so the result is repeatable).  It is an
aggregation, not a window: ``max(struct(...))`` is combined map-side, so a key
holding a third of a batch is reduced inside each task before the shuffle.

:func:`upsert` replaces every matched row with all the batch's values, NULLs
included, inserts new keys and deletes nothing: the target's rows whose key is
not in the batch, plus the batch.  NULL keys never match (plain ``=``).

Applying batches 1..n in order ends, for every key, with its version from the
last batch that holds it.  :func:`applied_versions` computes the version each
batch applies to each key in one aggregation, which is the basis of the
multi-batch reports (transitions, change counts, effective-dated history)
without replaying the batches one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .blocks import key_set, mark_members


def _null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between two struct columns, NULL equal to NULL."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def collapse_versions(batch: DataFrame, key: str, order_by: Sequence[str] = ("updated_at",),
                      group_by: Sequence[str] = ()) -> DataFrame:
    """One row per key (and ``group_by`` columns): the newest version.

    Ordering: ``order_by`` columns descending with NULL lowest, then the whole
    row as a deterministic tie-break.  Column order is preserved.
    """
    cols = batch.columns
    rest = [c for c in cols if c not in (key, *group_by)]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in rest])
    return (batch.groupBy(*group_by, key).agg(F.max(packed).alias("_v"))
            .select(*[F.col(c) if c in (key, *group_by) else F.col(f"_v.{c}").alias(c) for c in cols]))


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    ``batch`` must hold at most one row per key (see :func:`collapse_versions`)
    and the same columns as ``target``.  Keys are whole numbers.  The target is not shuffled.
    """
    kept = mark_members(target, key, key_set(batch, key)).where("held IS NOT TRUE").drop("held")
    return kept.unionByName(batch.select(*target.columns))


def unchanged_keys(target: DataFrame, batch: DataFrame, key: str, ignore: Sequence[str]) -> DataFrame:
    """Keys of ``batch`` whose target row already holds the same values.

    Columns in ``ignore`` (timestamps, audit columns) are not compared; NULL
    equals NULL.
    """
    compare = [c for c in batch.columns if c != key and c not in ignore and c in target.columns]
    t, b = target.alias("t"), batch.alias("b")
    same = F.col(f"t.{key}") == F.col(f"b.{key}")
    for c in compare:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}"))
    return t.join(b, same, "inner").select(F.col(f"b.{key}").alias(key))


def deleted_keys(current: DataFrame, full_extract: DataFrame, key: str) -> DataFrame:
    """Keys held in ``current`` that a full extract of the source no longer has.

    Only a full extract can show deletes; an incremental batch never can.
    """
    return current.select(key).join(full_extract.select(key), key, "left_anti")


def apply_hard_deletes(current: DataFrame, full_extract: DataFrame, key: str) -> DataFrame:
    """``current`` without the rows whose key has left the source."""
    return current.join(deleted_keys(current, full_extract, key), key, "left_anti")


def base_and_batches(base: DataFrame, landings: DataFrame) -> DataFrame:
    """The full load as batch 0 stacked on the landings (``batch_id`` first)."""
    return (base.select(F.lit(0).cast("bigint").alias("batch_id"), *base.columns)
            .unionByName(landings.select("batch_id", *base.columns)))


def applied_versions(base: DataFrame, landings: DataFrame, key: str,
                     order_by: Sequence[str] = ("updated_at",)) -> DataFrame:
    """The version each batch applies to each key; the full load is batch 0.

    One row per (key, batch holding the key), with the batch's collapsed
    version of the row.  A key has at most one row per batch, so windows over
    a key are bounded by the number of batches.
    """
    return collapse_versions(base_and_batches(base, landings), key, order_by, group_by=("batch_id",))


def latest_versions(base: DataFrame, landings: DataFrame, key: str,
                    order_by: Sequence[str] = ("updated_at",)) -> DataFrame:
    """The table after applying every batch in order, in one aggregation.

    The last batch holding a key wins, whatever its ``updated_at`` (a late row
    in a later batch overwrites a newer value, as a sequential merge does).
    """
    stacked = base_and_batches(base, landings)
    ordered = collapse_versions(stacked, key, ("batch_id", *order_by))
    return ordered.select(*base.columns)


def with_previous(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add ``_prev``: the key's version from the previous batch (NULL for the first)."""
    w = Window.partitionBy(key).orderBy("batch_id")
    return versions.withColumn("_cur", F.struct(*columns)).withColumn("_prev", F.lag("_cur").over(w))


def changed_columns_differ(columns: Sequence[str]) -> Column:
    """Null-safe "some column differs" between ``_cur`` and ``_prev``."""
    return _null_safe_differs(columns, "_cur", "_prev")

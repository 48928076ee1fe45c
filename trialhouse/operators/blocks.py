"""Compare large tables by small summaries of key blocks, and look at rows only where these differ.

Most keys have their parent, and most rows of two copies of a table are equal.  A
summary of each block of keys shows that without moving rows: it is built inside
each task, and only one value a block is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096  # keys whose rows share one checksum
PIECE = 512  # neighbouring keys in one row of a key set
PIECES = 32_768 // PIECE


def key_bitmaps(df: DataFrame, column: str) -> DataFrame:
    """``block, bits``: which of a block's 32,768 whole numbers ``column`` holds."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(column).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits")))


def key_set(keys: DataFrame, column: str) -> DataFrame:
    """``piece, bits``: the whole numbers in ``column`` as a compact set, 64 bytes for 512 neighbours."""
    parts = key_bitmaps(keys, column).select("block", "bits", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("part"))
    return (parts.select((F.col("block") * PIECES + F.col("part")).alias("piece"), F.expr(f"substring(bits, part * {PIECE // 8} + 1, {PIECE // 8})").alias("bits"))
            .where(F.bitmap_count("bits") > 0))


def mark_members(rows: DataFrame, column: str, keys: DataFrame, mark: str = "held") -> DataFrame:
    """``rows`` with a boolean column: whether a :func:`key_set` holds ``column`` (NULL for NULL).

    The set is sent to the tasks that read the rows (about 0.2 MB for a million dense
    keys), so the rows, however many, are not shuffled.
    """
    place = f"bitmap_bit_position(`{column}`)"
    byte = f"CAST(conv(hex(substring(_bits, {place} % {PIECE} DIV 8 + 1, 1)), 16, 10) AS INT)"
    held = F.expr(f"CASE WHEN `{column}` IS NULL THEN NULL WHEN _bits IS NULL THEN false "
                  f"ELSE shiftright({byte}, CAST({place} % 8 AS INT)) & 1 = 1 END")
    sent = F.broadcast(keys.select(F.col("piece").alias("_piece"), F.col("bits").alias("_bits")))
    at = F.expr(f"bitmap_bucket_number(`{column}`) * {PIECES} + {place} DIV {PIECE}")
    return rows.join(sent, at == F.col("_piece"), "left").select(*[F.col(f"`{c}`") for c in rows.columns], held.alias(mark))


def without_parent(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Values of ``child.column`` that ``parent.parent_column`` lacks, one row for each child row.

    A block is looked at closer only if its children's bits add any to its parents'.
    """
    children, parents = key_bitmaps(child, column), key_bitmaps(parent, parent_column)
    blocks = (children.select("block", "bits", F.lit(None).cast("binary").alias("own")).union(parents.select("block", "bits", "bits"))
              .groupBy("block").agg(F.bitmap_or_agg("bits").alias("all"), F.bitmap_or_agg("own").alias("own")).where("all <> own").select("block"))

    def doubtful(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(name).alias(column), F.bitmap_bucket_number(name).alias("block")).where(F.col(column).isNotNull()).join(blocks, "block", "left_semi")

    return doubtful(child, column).join(doubtful(parent, parent_column).select(column), column, "left_anti").select(column)


def differing_rows(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``key, change`` of each key whose rows differ: ``missing`` in ``copy``, ``surplus`` there, or ``changed``.

    Both frames are compared on the columns of ``source``; NULL equals NULL, and row
    order does not matter.  A key with more or fewer equal rows counts as changed.  Rows are
    compared by 128-bit hashes.
    """
    def summary(rows: DataFrame, *by) -> DataFrame:
        return rows.groupBy(*by).agg(F.struct(F.count(F.lit(1)), F.bit_xor("h1"), F.bit_xor("h2")).alias("sum"))

    def hashed(df: DataFrame) -> DataFrame:
        values = [F.struct(F.col(c).isNull(), F.col(c)) for c in source.columns]
        return df.select(key, F.expr(f"coalesce({key} DIV {BLOCK}, -1L)").alias("block"), *(F.xxhash64(F.lit(k), *values).alias(f"h{k}") for k in (1, 2)))

    def unequal(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
        pair = left.withColumnRenamed("sum", "a").join(right.withColumnRenamed("sum", "b").withColumnRenamed(on, "other"), F.col(on).eqNullSafe(F.col("other")), "full")
        return pair.where("NOT a <=> b").select(F.coalesce(on, "other").alias(on), F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "surplus").otherwise("changed").alias("change"))

    a, b = hashed(source), hashed(copy)
    blocks = unequal(summary(a, "block"), summary(b, "block"), "block").select("block")
    return unequal(*(summary(side.join(blocks, "block", "left_semi"), key) for side in (a, b)), key)

"""Chat logs as training texts, without the snapshots that longer logs contain.

Services log a conversation again after every turn, so most logs are a beginning
of a later one.  Each turn is hashed with its number; the exclusive-or of a
conversation's hashes up to a turn identifies that beginning, whatever order the
rows come in.  A conversation stays if no other goes on after an equal beginning,
and of equal conversations the smallest id stays.  Turns are joined up in blocks
of ``BLOCK``, so one endless conversation is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialhouse.llm.graph import read

BLOCK = 256
START, END = "<|im_start|>", "<|im_end|>"


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, text``: the maximal conversations of ``turns``, ready for training.

    ``turns`` has ``conv_id, turn, role, text``.  Repeated rows count once; a null
    text is empty, a null role is ``user``, a null turn comes first; rows without
    a ``conv_id`` belong to no conversation and are left out.  Turn numbers
    0 to 255 form part 0, and so on, to be read one after the other.  A turn's
    own marks inside a text get a blank, so no text can end its turn.
    """
    rows = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                    F.coalesce("role", F.lit("user")).alias("role"), F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("text"))
            .distinct().withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / BLOCK)))
    kept = maximal(rows)
    return (rows.join(kept, "conv_id", "left_semi").groupBy("conv_id", "part")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "").alias("text")))


def maximal(rows: DataFrame) -> DataFrame:
    """Ids of the conversations that no other one contains as its beginning."""
    turn = rows.groupBy("conv_id", "part", "turn").agg(
        *(F.bit_xor(F.xxhash64(F.lit(k), "turn", "role", F.lit(k), "text")).alias(f"h{k}") for k in (1, 2)))
    block = turn.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    block = block.select("conv_id", "part", *(F.coalesce(F.bit_xor(f"b{k}").over(earlier), F.lit(0)).alias(f"b{k}") for k in (1, 2)),
                         F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNull().alias("last"))
    ordered = Window.partitionBy("conv_id", "part").orderBy("turn")
    begun = (turn.select("conv_id", "part", F.bit_xor("h1").over(ordered).alias("h1"), F.bit_xor("h2").over(ordered).alias("h2"),
                         F.lead("turn").over(ordered).isNull().alias("end"))
             .join(block, ["conv_id", "part"])
             .select("conv_id", F.expr("h1 ^ b1").alias("h1"), F.expr("h2 ^ b2").alias("h2"), (F.col("end") & F.col("last")).alias("whole")))
    # One pass over equal beginnings: does any conversation go on, and which is the first that ends here?
    return (begun.groupBy("h1", "h2").agg(F.bool_and("whole").alias("maximal"), F.min("conv_id").alias("conv_id"))
            .where("maximal").select("conv_id"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all maximal conversations."""
    return render(read(spark, folder, "conversations"))

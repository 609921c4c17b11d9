"""Keep only the longest snapshot of each logged conversation, and render it as chat text.

Chat services often log the whole conversation again after every turn, so one conversation appears as many
that begin alike.  A running hash over a conversation's turns identifies each of its beginnings.  Conversations
whose full hash is a shorter beginning of another are dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import materialize

#: Turns that one task reads, and one row renders, at once.
BLOCK_TURNS = 256


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """`conv_id, turn, role, text, block, whole, length, low, high` of every distinct turn.

    `low` and `high` are the hash of the `length` turns up to it; the conversation has `whole` turns.

    A turn's own hash covers its place, role and text, so the exclusive or over the turns so far identifies them in
    their order.  It is summed within blocks of turns first; a long conversation is spread over many tasks.
    """
    rows = (turns.select("conv_id", "turn", "role", "text").distinct()
            .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
            .withColumn("own_low", F.xxhash64("turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text"))
            .withColumn("own_high", F.xxhash64(F.lit("second"), "text", F.col("text").isNull(), "role", F.col("role").isNull(), "turn")))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    blocks = (rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.bit_xor("own_low").alias("low"), F.bit_xor("own_high").alias("high"))
              .select("conv_id", "block", F.sum("n").over(whole).alias("whole"), *[F.coalesce(f(c).over(before), F.lit(0)).alias(f"{c}_before")
                                            for c, f in (("n", F.sum), ("low", F.bit_xor), ("high", F.bit_xor))]))
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = rows.select("*", F.count("*").over(so_far).alias("n"), F.bit_xor("own_low").over(so_far).alias("l"), F.bit_xor("own_high").over(so_far).alias("h"))
    same = own["conv_id"].eqNullSafe(blocks["conv_id"]) & own["block"].eqNullSafe(blocks["block"])
    return own.join(blocks, same).select(
        own["conv_id"], "turn", "role", "text", own["block"], "whole", (F.col("n") + F.col("n_before")).alias("length"),
        F.col("l").bitwiseXOR(F.col("low_before")).alias("low"), F.col("h").bitwiseXOR(F.col("high_before")).alias("high"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """`conv_id, length` of conversations that no longer one begins with; of equal ones, the smallest id stays."""
    beginnings = prefixes.where("length < whole").select("length", "low", "high").distinct()
    return (prefixes.where("length = whole").select("conv_id", "length", "low", "high").distinct()
            .join(beginnings, ["length", "low", "high"], "left_anti")
            .groupBy("length", "low", "high").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "length"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """`conv_id, part, n_turns, text` of all conversations that are no snapshot of a longer one.

    Each turn is written as `<|role|>`, a line break, its text and a line break.  A conversation is one row; one with
    turn numbers of BLOCK_TURNS and more goes on in further parts.  Turns delivered twice count once.  Turns that
    share a number stand in the order of role and text.  A null text is empty, a null role is `unknown`, a turn
    without a number comes first, and rows without a conversation id are ignored.
    """
    prefixes = materialize(turn_prefixes(turns.where("conv_id is not null").withColumn("turn", F.coalesce("turn", F.lit(-1)))))
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    return (prefixes.join(maximal_conversations(prefixes).select("conv_id"), "conv_id", "left_semi")
            .groupBy("conv_id", F.greatest("block", F.lit(0)).cast("int").alias("part"))
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("turns"))
            .select("conv_id", "part", "n_turns", F.array_join("turns.line", "").alias("text")))

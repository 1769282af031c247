"""Collapsing cumulative conversation snapshots and rendering what remains.

Chat services often log a conversation anew after every turn, so most logged
conversations are prefixes of a longer one. Every turn is hashed together with
its turn number; a running combination of those hashes identifies each prefix.
A conversation whose own hash occurs among the proper prefixes of others is a
snapshot and goes. Of identical conversations the one with the smallest id stays.

A conversation may hold any number of turns. Turns are handled in parts of
``PART_TURNS`` turn numbers: running hashes continue from one part to the next,
and a long conversation is rendered as one row per part, so no task has to hold
it whole.

Repeated rows count once. Different rows with one turn number all belong to the
conversation, in the order of role and text. A null turn number comes first; a
null role or text counts as empty. Rows without a conversation id are left out.
Control markers inside a text are broken up so that it cannot pose as a turn.
An empty table gives an empty result. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 1024
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their part and two independent 64-bit hashes."""
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    turns = conversations.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text")).distinct()
    return turns.select(
        "*", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).cast("long").alias("part"),
        F.xxhash64(F.lit(1), "turn", "role", "text").alias("h1"),
        F.xxhash64(F.lit(2), "text", "turn", "role").alias("h2"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) to (conv_id, n_turns, copies):
    those that are no prefix of a longer one, with the number of identical ones."""
    turns = _turns(conversations).select("conv_id", "part", "turn", "role", "h1", "h2")
    parts = turns.groupBy("conv_id", "part").agg(
        F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"), F.count("*").alias("n"))
    whole = parts.groupBy("conv_id").agg(
        F.bit_xor("x1").alias("h1"), F.bit_xor("x2").alias("h2"), F.sum("n").alias("n_turns"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("conv_id")
    offsets = parts.select(
        "conv_id", "part", F.coalesce(F.bit_xor("x1").over(earlier), F.lit(0)).alias("x1"),
        F.coalesce(F.bit_xor("x2").over(earlier), F.lit(0)).alias("x2"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(every).alias("n_turns"))

    running = (Window.partitionBy("conv_id", "part").orderBy("turn", "role", "h1")
               .rowsBetween(Window.unboundedPreceding, 0))
    prefixes = (turns.select("conv_id", "part", F.bit_xor("h1").over(running).alias("r1"),
                             F.bit_xor("h2").over(running).alias("r2"), F.count("*").over(running).alias("position"))
                .join(offsets, ["conv_id", "part"])
                .where(F.col("before") + F.col("position") < F.col("n_turns"))
                .select(F.col("r1").bitwiseXOR(F.col("x1")).alias("h1"), F.col("r2").bitwiseXOR(F.col("x2")).alias("h2"))
                .distinct())
    distinct = whole.groupBy("h1", "h2").agg(
        F.min("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"), F.count("*").alias("copies"))
    return distinct.join(prefixes, ["h1", "h2"], "left_anti").select("conv_id", "n_turns", "copies")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """The maximal conversations in chat format: (conv_id, part, n_turns, copies,
    rendered), ``part`` counting from 0; parts joined in order give the whole."""
    kept = maximal_conversations(conversations)

    def safe(name: str) -> Column:
        return F.replace(F.col(name), F.lit("<|im_"), F.lit("<| im_"))

    turn = F.concat(F.lit(TURN_START), safe("role"), F.lit("\n"), safe("text"), F.lit(f"{TURN_END}\n"))
    rows = (_turns(conversations).join(kept, "conv_id")
            .groupBy("conv_id", "part", "n_turns", "copies")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "h1", turn.alias("line")))).alias("lines")))
    order = Window.partitionBy("conv_id").orderBy("part")
    return rows.select("conv_id", (F.row_number().over(order) - 1).alias("part"), "n_turns", "copies",
                       F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("rendered"))

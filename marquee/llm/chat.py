"""Logged conversations without their earlier snapshots, rendered for training.

A chat log often holds a conversation once for every reply: each record repeats all turns so far.
Every conversation gets a rolling hash after each of its turns. One whose last hash is found
before the end of another conversation is an earlier snapshot of it, and goes; of equal
conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def _with_digests(turns: DataFrame) -> DataFrame:
    """Each turn with two independent hashes of its role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id",
        "turn",
        F.xxhash64(role, F.lit("\n"), text).alias("a"),
        F.xxhash64(F.lit(1), text, F.lit("\n"), role).alias("b"),
        F.format_string(TURN_TEMPLATE, role, text).alias("rendered"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids (conv_id) of the conversations that aren't the beginning of another one.

    `turns` has conv_id, turn, role and text. Turns are compared by their order, role and text,
    not by their numbers. A null role or text counts as empty, rows that repeat a turn exactly
    count once, and rows without a conv_id are left out.
    """
    digests = _with_digests(turns).where("conv_id IS NOT NULL").select("conv_id", "turn", "a", "b")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    repeats = F.lag(F.struct("turn", "a", "b")).over(in_order).eqNullSafe(F.struct("turn", "a", "b"))
    numbered = digests.withColumn("repeats", repeats).where("NOT repeats").withColumn("n", F.row_number().over(in_order))
    # A turn's own hash depends on its place, so the running xor depends on the order.
    prefixes = numbered.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "a")).over(in_order).alias("a"),
        F.bit_xor(F.xxhash64("n", "b")).over(in_order).alias("b"),
        F.lead("n").over(in_order).isNull().alias("whole"),
    )
    # The smallest id for each whole conversation, and whether another one goes on from it.
    ends = prefixes.groupBy("n", "a", "b").agg(
        F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id"), F.every("whole").alias("last")
    )
    return ends.where("last").select("conv_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each maximal conversation as one text (conv_id, n_turns, text), its turns in order in the
    ChatML layout."""
    kept = _with_digests(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
    whole = kept.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "a", "b", "rendered"))).alias("turns"))
    return whole.select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.rendered", "").alias("text"))


def run_chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations, each once and at its longest, rendered for training."""
    return format_conversations(read_table(spark, folder, "conversations"))


CHAT_FORMATTING_SQL = """
WITH once AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                   ORDER BY turn NULLS FIRST) AS text
    FROM once GROUP BY conv_id
)
SELECT conv_id, n_turns, text FROM whole AS w
WHERE NOT EXISTS (
    SELECT 1 FROM whole AS o
    WHERE starts_with(o.text, w.text)
      AND (o.n_turns > w.n_turns OR o.n_turns = w.n_turns AND o.conv_id < w.conv_id)
)
"""

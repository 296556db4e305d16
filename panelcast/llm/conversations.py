"""Logged conversations reduced to the longest snapshots, then rendered.

Chat services often log a conversation again after every turn, so most logged
conversations are beginnings of longer ones.  A rolling hash over the turns
identifies every beginning; conversations whose whole content is another one's
beginning are dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import keep

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _content(position: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), position, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` and a 128-bit hash of the turns up to there.

    Turns are ordered by number, then role and text.  A turn logged twice with
    equal content counts once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_hash")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select(
        "conv_id",
        "turn",
        "role",
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        _content(F.lit(1), 1).alias("a"),
        _content(F.lit(1), 2).alias("b"),
    )
    turn_key = F.struct("turn", "a", "b")
    fresh = rows.withColumn("repeat", F.coalesce(F.lag(turn_key).over(order) == turn_key, F.lit(False))).withColumn(
        "position", F.sum(F.when(F.col("repeat"), 0).otherwise(1)).over(upto)
    )
    step = [F.when(F.col("repeat"), F.lit(0)).otherwise(F.xxhash64("position", c)) for c in ("a", "b")]
    return (
        fresh.select(
            "conv_id", "position", "repeat", *(F.bit_xor(s).over(upto).alias(c) for s, c in zip(step, ("a", "b"), strict=True))
        )
        .where("NOT repeat")
        .drop("repeat")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that is no beginning or copy of another.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Columns returned: ``conv_id``, ``n_turns``, ``copies`` (logged
    conversations with the same turns; the smallest id stands for them) and
    ``rendered``.  Roles and texts that are null count as empty; rows with a
    null ``conv_id`` are ignored.  A marker inside a text is broken by a space,
    so that it can't pass for a turn's border.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    prefixes = keep(prefix_hashes(turns), "turn-prefixes")
    whole = prefixes.groupBy("conv_id").agg(
        F.max("position").alias("position"), F.max(F.struct("position", "a", "b")).alias("end")
    )
    distinct = (
        whole.groupBy("position", F.col("end.a").alias("a"), F.col("end.b").alias("b"))
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    )
    inner = (
        prefixes.join(whole.select("conv_id", F.col("position").alias("last")), "conv_id")
        .where("position < last")
        .select("position", "a", "b")
        .distinct()
    )
    longest = keep(distinct.join(inner, ["position", "a", "b"], "left_anti"), "longest-conversations")
    parts = turns.join(longest.select("conv_id"), "conv_id", "left_semi").select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    )
    rendered = F.transform(
        F.array_distinct(F.array_sort(F.collect_list("t"))),
        lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), F.replace(t["text"], F.lit("<|"), F.lit("< |")), F.lit(CLOSE)),
    )
    texts = parts.groupBy("conv_id").agg(F.array_join(rendered, "\n").alias("rendered"))
    return texts.join(longest, "conv_id").select("conv_id", F.col("position").alias("n_turns"), "copies", "rendered")

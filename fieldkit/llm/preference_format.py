"""Turn pairs of a chosen and a rejected conversation into training examples.

The turns that both share from the start are rendered once as the prompt.  What
follows becomes two completions, each with the spans of text to learn from: what the
assistant says.  Headers and other speakers are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(messages: Column) -> Column:
    """Text of the messages and the spans (start, length) that the assistant wrote, in characters."""

    def add(state: Column, m: Column) -> Column:
        role, said = F.coalesce(m["role"], F.lit("unknown")), F.coalesce(m["text"], F.lit(""))
        header = F.concat(F.lit("<|"), role, F.lit("|>\n"))
        span = F.struct((state["length"] + F.length(header)).alias("start"), (F.length(said) + 1).alias("length"))
        return F.struct(
            F.concat(state["parts"], F.array(header, said, F.lit("\n"))).alias("parts"),
            F.when(role == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
            (state["length"] + F.length(header) + F.length(said) + 1).alias("length"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"), F.lit(0).alias("length"))
    return F.aggregate(messages, start, add, lambda s: F.struct(F.array_join(s["parts"], "").alias("text"), s["spans"].alias("spans")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", block_turns: int = 64) -> DataFrame:
    """``prompt``, ``chosen`` and ``rejected`` texts with ``chosen_spans`` and ``rejected_spans`` to learn from.

    Both inputs hold one row for each turn, and conversations of one id form a pair.
    An ordinary pair gives one row.  Longer ones go on in further rows, one for each
    ``block_turns`` turn numbers, in order of ``block``; joined, their texts are the whole, and
    ``blocks`` tells how many rows that takes.  So no row grows with the length of a conversation.

    Equal conversations are all prompt.  If one lacks the other's id, nothing is shared.
    Turns without a number come first.  Repeated turns (the same number, role and text)
    count once; different texts under one number stay together in order of role and text.
    Null texts are empty, and a null role is called unknown."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(id_col).alias("pair"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"), F.lit(name).alias("side"),
                         F.struct(F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("m"))

    def of(name: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == name, F.col("m"))))

    turns = side(chosen, "chosen").unionByName(side(rejected, "rejected")).groupBy("pair", "turn").agg(of("chosen").alias("c"), of("rejected").alias("r"))
    blocks = turns.groupBy("pair", F.greatest(F.floor(F.col("turn") / block_turns), F.lit(0)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "c", "r"))).alias("turns"), F.min(F.when(~F.col("c").eqNullSafe(F.col("r")), F.col("turn"))).alias("split"))
    # The first difference of a pair may lie in an earlier block.
    splits = blocks.groupBy(F.col("pair").alias("_pair")).agg(F.min("split").alias("first_split"), F.count("*").alias("blocks"))
    blocks = blocks.join(splits, F.col("pair").eqNullSafe(F.col("_pair")), "left")

    def part(name: str, shared: bool) -> Column:
        split = F.col("first_split")
        wanted = F.filter("turns", lambda t: F.coalesce(t["turn"] < split, F.lit(True)) == F.lit(shared))
        return _render(F.flatten(F.transform(wanted, lambda t: t[name])))

    return blocks.select("pair", "block", "blocks", part("c", True).alias("p"), part("c", False).alias("c"), part("r", False).alias("r")).select(
        F.col("pair").alias(id_col), "block", F.col("p.text").alias("prompt"), F.col("c.text").alias("chosen"), F.col("c.spans").alias("chosen_spans"),
        F.col("r.text").alias("rejected"), F.col("r.spans").alias("rejected_spans"), "blocks")

"""Renders logged conversations, without the earlier snapshots of longer ones.

Chat logs often store a conversation anew after every turn. Each turn gets a hash of the
conversation up to it; a conversation whose last hash occurs inside a longer one is a
snapshot of it. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored

# Turns of one conversation that are ordered and rendered together.
PART_TURNS = 1000


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Adds ``position`` (from 1) and the prefix hashes ``h1`` and ``h2`` to distinct turns.

    A prefix hash is the exclusive or of the hashes of position, role and text of all turns
    so far. Positions and prefixes are first built within blocks of turn numbers and then
    shifted by the totals of the blocks before, so no task orders a very long conversation.
    """
    block = F.floor(F.col("turn") / PART_TURNS)
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_last("turn"), "role", "text")
    blocks = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("block")).rowsBetween(Window.unboundedPreceding, -1)

    def shifted(rows: DataFrame, totals: dict[str, Column], before: dict[str, Column]) -> DataFrame:
        sums = rows.groupBy("conv_id", "block").agg(*(c.alias(n) for n, c in totals.items()))
        sums = sums.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), *(c.alias(f"_{n}") for n, c in before.items()))
        return rows.join(sums, (F.col("conv_id") == F.col("_conv")) & F.col("block").eqNullSafe(F.col("_block"))).drop("_conv", "_block")

    rows = turns.distinct().withColumn("block", block).withColumn("row", F.row_number().over(inside))
    rows = shifted(rows, {"n": F.count("*")}, {"n": F.coalesce(F.sum("n").over(blocks), F.lit(0))})
    rows = rows.withColumn("position", F.col("row") + F.col("_n")).drop("row", "_n")
    # Nulls are told apart from empty strings, which xxhash64 alone would not do.
    known = F.concat(F.col("role").isNull().cast("string"), F.col("text").isNull().cast("string"))
    for name, seed in (("t1", 1), ("t2", 2)):
        rows = rows.withColumn(name, F.xxhash64(F.lit(seed), "position", "role", known, "text"))
    xor = {n: F.bit_xor(n) for n in ("t1", "t2")}
    rows = shifted(rows, xor, {n: F.coalesce(F.bit_xor(n).over(blocks), F.lit(0)) for n in xor})
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "conv_id", "role", "text", "position",
        *(F.bit_xor(n).over(running).bitwiseXOR(F.col(f"_{n}")).alias(f"h{i}") for i, n in enumerate(xor, 1)),
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Rows ``(conv_id, n_turns)`` of the conversations that are no snapshot of another.

    Of conversations with equal turns the one with the smallest id stays.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("position", "h1", "h2"), "position").alias("end")).select("conv_id", "end.*")
    smallest = last.groupBy("position", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    longer = prefixes.join(last.select("conv_id", F.col("position").alias("n")), "conv_id").where("position < n")
    inner = longer.select("position", "h1", "h2").distinct()
    return smallest.join(inner, ["position", "h1", "h2"], "left_anti").select("conv_id", F.col("position").alias("n_turns"))


def without_markers(text: Column) -> Column:
    """Text in which no ``<|`` is left: each gets a backslash between its signs, or one more if it has some.

    Taking one backslash away from every ``<``, backslashes, ``|`` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def without_marker_ends(role: Column) -> Column:
    """A role in which no ``|>`` is left either, changed in the same way."""
    return F.regexp_replace(without_markers(role), r"\|(\\*)>", r"|\\$1>")


def render_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Rows ``(conv_id, part, n_turns, text)``: the maximal conversations in chat markup.

    Every turn is written as ``<|role|>``, a line break, its text and ``<|end|>``. Markers that
    stand inside roles and texts are defused (see ``without_markers``), so no text can end its
    turn or begin another. Up to
    1,000 turns make one row; longer conversations go on in further parts, numbered from 0.
    Repeated rows count once. Turns without a number come last. A null role reads ``unknown``
    and a null text is empty. Rows without a conversation id belong to no conversation and
    are left out. An empty table gives no rows.
    """
    named = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
    ).where("conv_id IS NOT NULL")
    prefixes = stored(turn_prefixes(named), "turn-prefixes")
    kept = prefixes.join(maximal_conversations(prefixes), "conv_id")
    said = F.concat(F.lit("<|"), without_marker_ends(F.coalesce("role", F.lit("unknown"))), F.lit("|>\n"), without_markers(F.coalesce("text", F.lit(""))), F.lit("<|end|>\n"))
    parts = kept.groupBy("conv_id", F.floor((F.col("position") - 1) / PART_TURNS).alias("part"), "n_turns").agg(
        F.array_sort(F.collect_list(F.struct("position", said.alias("said")))).alias("turns")
    )
    return parts.select("conv_id", "part", "n_turns", F.array_join(F.col("turns.said"), "").alias("text"))

"""Preference data: chosen and rejected conversations as one prompt and two completions.

The turns that both conversations begin with are rendered once, as the prompt.
What differs follows as two completions, cut into segments that are either
learned (the assistant's words) or masked (everything else).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rendering of a turn, with its role and text.
OPENING = "<|{}|>\n"
CLOSING = "<|end|>\n"
LEARNED_ROLE = "assistant"


def conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``, an array of role and text in the order of the turns.

    Rows that repeat a turn count once. Turns without a number come first; turns with one
    number are ordered by role and text. A null role is ``user``, a null text empty. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.lower(F.trim(F.col(role))), F.lit("user")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns that both begin with."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    differs = F.filter(
        F.sequence(F.lit(1), F.greatest(shorter, F.lit(1))),
        lambda i: (i > shorter) | ~F.get(chosen, i - 1).eqNullSafe(F.get(rejected, i - 1)),
    )
    return F.coalesce(F.get(differs, F.lit(0)) - 1, shorter)


def _opening(role: Column) -> Column:
    before, after = OPENING.split("{}")
    return F.concat(F.lit(before), role, F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(CLOSING))), "")


def _segments(turns: Column) -> Column:
    """Text and whether it is learned; an assistant learns its words and when to end."""

    def cut(t: Column) -> Column:
        learned = t["role"] == LEARNED_ROLE
        return F.array(
            F.struct(_opening(t["role"]).alias("text"), F.lit(False).alias("learned")),
            F.struct(F.concat(t["text"], F.lit(CLOSING)).alias("text"), learned.alias("learned")),
        )

    return F.flatten(F.transform(turns, cut))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``chosen_completion``, ``rejected_completion`` and ``prompt_turns``.

    ``chosen`` and ``rejected`` are arrays of turns as ``conversations`` makes them, and are
    replaced. Where one conversation is the other's beginning, its completion is empty. A null side counts
    as a conversation without turns. Pairs of equal conversations have nothing to prefer;
    they keep their row, with two empty completions.
    """
    made = ["prompt", "chosen_completion", "rejected_completion", "prompt_turns"]
    kept = [c for c in pairs.columns if c not in (chosen, rejected, *made)]
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select(*kept, F.coalesce(chosen, none).alias("__chosen"), F.coalesce(rejected, none).alias("__rejected"))
    sides = sides.withColumn("prompt_turns", common_turns(F.col("__chosen"), F.col("__rejected")))
    after = F.col("prompt_turns") + 1

    def rest(side: str) -> Column:
        return F.slice(side, after, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    return sides.select(
        *kept,
        _rendered(F.slice("__chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _segments(rest("__chosen")).alias("chosen_completion"),
        _segments(rest("__rejected")).alias("rejected_completion"),
        "prompt_turns",
    )

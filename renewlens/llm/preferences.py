"""Preference examples: one shared prompt and two masked completions per pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How one turn reads in a rendered conversation, before and after its text.
TURN_HEAD = "<|{role}|>\n"
TURN_TAIL = "\n<|end|>\n"


def _turns(side: DataFrame, name: str) -> DataFrame:
    """One row per pair with its turns in order, as an array of (role, text)."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return (
        side.select("pair_id", "turn", "role", "text")
        .groupBy("pair_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias(name))
    )


def _head(turn: Column) -> Column:
    before, after = TURN_HEAD.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _completion(turns: Column, start: Column) -> Column:
    """Segments of the turns from ``start`` on; only an assistant's words and their end mark are learned."""

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(_head(turn).alias("text"), F.lit(False).alias("learn")),
            F.struct(F.concat(turn["text"], F.lit(TURN_TAIL)).alias("text"), (turn["role"] == "assistant").alias("learn")),
        )

    rest = F.slice(turns, start + 1, F.greatest(F.size(turns) - start, F.lit(0)))
    return F.flatten(F.transform(rest, segments))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    Both inputs have a row per turn: ``pair_id, turn, role, text``. The longest
    run of equal first turns (same role and text) is rendered once as ``prompt``;
    what follows on each side becomes a list of segments ``(text, learn)``, where
    ``learn`` marks what the loss counts. Returns ``pair_id, prompt_turns,
    prompt, chosen, rejected``, one row per pair that both sides hold.

    Turns are ordered by ``turn``, then role and text, nulls first. A null role
    or text counts as empty. Equal conversations give a full prompt and two empty
    completions. Rows with a null ``pair_id`` belong to no pair. A conversation is
    one training example, so its turns meet in one row; other columns are ignored.
    """
    pairs = _turns(chosen.where("pair_id IS NOT NULL"), "good").join(
        _turns(rejected.where("pair_id IS NOT NULL"), "bad"), "pair_id"
    )
    longest = F.least(F.size("good"), F.size("bad"))
    same = F.transform(F.slice("good", F.lit(1), longest), lambda turn, i: turn == F.get("bad", i))
    first_change = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("prompt_turns", F.when(first_change > 0, first_change - 1).otherwise(longest))
    rendered = F.transform(
        F.slice("good", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_head(t), t["text"], F.lit(TURN_TAIL))
    )
    return pairs.select(
        "pair_id",
        "prompt_turns",
        F.array_join(rendered, "").alias("prompt"),
        _completion(F.col("good"), F.col("prompt_turns")).alias("chosen"),
        _completion(F.col("bad"), F.col("prompt_turns")).alias("rejected"),
    )

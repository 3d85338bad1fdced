"""Format preference pairs: one prompt, and a chosen and a rejected completion.

The prompt is the longest run of opening turns that both conversations share,
rendered once. What follows in each is its completion. Only what the answering role
says is to be learned, so each completion comes with the character spans to train on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(df: DataFrame, pair_id: str, name: str) -> DataFrame:
    """All turns of a conversation in order; equal rows count once."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return df.groupBy(F.col(pair_id).alias("pair_id")).agg(F.array_sort(F.collect_set(turn)).alias(name))


def _render(turns: Column, frame: Sequence[str]) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(frame[0]), t["role"], F.lit(frame[1]), t["text"], F.lit(frame[2]))), "")


def _learned(turns: Column, frame: Sequence[str], learn: str) -> Column:
    """Spans of rendered ``turns`` that role ``learn`` says, with the closing mark."""
    head = len(frame[0]) + len(frame[1])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        said = done["at"] + head + F.length(t["role"])
        end = said + F.length(t["text"]) + len(frame[2])
        own = F.array(F.struct(said.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == learn, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda d: d["spans"])


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, pair_id: str = "conv_id", learn: str = "assistant",
    frame: Sequence[str] = ("<|", "|>\n", "<|end|>\n"),
) -> DataFrame:
    """One row per pair from two tables of turns (``pair_id``, ``turn``, ``role``, ``text``).

    Returns ``pair_id``, ``shared_turns``, ``prompt``, ``chosen``, ``rejected``, and for
    each completion the spans to train on (``start`` inclusive, ``end`` exclusive,
    in characters). Turns are ordered by ``turn``, those without a number first;
    ties by role and text. Null roles and texts count as empty. A pair that
    lacks one side is left out, as there is nothing to prefer; equal conversations
    give empty completions. Other columns are ignored. ``frame`` holds what is
    written before the role, after the role and after the text.
    """
    pairs = _turns(chosen, pair_id, "c").join(_turns(rejected, pair_id, "r"), "pair_id")
    same = F.transform(F.arrays_zip("c", "r"), lambda z: F.coalesce(
        (z["c"]["role"] == z["r"]["role"]) & (z["c"]["text"] == z["r"]["text"]), F.lit(False)))
    first = F.array_position(same, False)
    shared = F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.size(side))
    return (
        pairs.withColumn("shared_turns", shared)
        .select("pair_id", "shared_turns", F.slice("c", 1, F.col("shared_turns")).alias("opening"), rest("c").alias("c"), rest("r").alias("r"))
        .select("pair_id", "shared_turns", _render(F.col("opening"), frame).alias("prompt"),
                _render(F.col("c"), frame).alias("chosen"), _render(F.col("r"), frame).alias("rejected"),
                _learned(F.col("c"), frame, learn).alias("chosen_spans"), _learned(F.col("r"), frame, learn).alias("rejected_spans"))
    )

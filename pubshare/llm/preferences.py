"""Preference pairs for training: one prompt, two masked completions.

A pair consists of a chosen and a rejected conversation.  The turns that both
have in common from the start are the prompt, rendered once; what follows is
each side's completion, as segments that say whether the model is trained on
them.  Only what the assistant says is trained on, never the prompt, role
headers or the user's turns.

Turns are compared by turn number in a distributed join-free aggregate; only
the rendering brings one pair's turns together.

Defined cases: rows repeated within a turn count once, several different rows of
one turn stay together in order of role and text; a NULL text is an empty turn;
if one side is missing, the prompt is empty; if both are equal, the completions are;
a turn without a number comes before the numbered ones; turns without a pair's
identifier are one pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Role whose words are trained on.
TRAINED_ROLE = "assistant"


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, prompt, prompt_turns, chosen, rejected``.

    ``turns`` has ``pair_id, side ('chosen' or 'rejected'), turn, role, text``.
    ``chosen`` and ``rejected`` are arrays of ``(text, trained)``.
    """
    said = turns.select(
        "pair_id", "side", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = {side: F.array_sort(F.collect_set(F.when(F.col("side") == side, F.struct("role", "text"))))
             for side in ("chosen", "rejected")}
    both = said.groupBy("pair_id", "turn").agg(*(v.alias(k) for k, v in sides.items()))
    # As structs, turns without a number compare too, and differ from no parting turn at all.
    parting = both.groupBy(F.col("pair_id").alias("parted_pair")).agg(
        F.min(F.when(F.col("chosen") != F.col("rejected"), F.struct("turn"))).alias("parting"))
    rows = both.join(parting, F.col("pair_id").eqNullSafe(F.col("parted_pair"))).withColumn(
        "shared", F.col("parting").isNull() | (F.struct("turn") < F.col("parting")))

    def segments(side: str) -> Column:
        return F.flatten(F.transform(F.col(side), lambda m: F.array(
            F.struct(header(m["role"]).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(m["text"], F.lit("\n")).alias("text"), (m["role"] == TRAINED_ROLE).alias("trained")))))

    def in_order(kept: Column, value: Column) -> Column:
        return F.flatten(F.transform(
            F.array_sort(F.collect_list(F.when(kept, F.struct(F.col("turn"), value.alias("said"))))), lambda t: t["said"]))

    return rows.groupBy("pair_id").agg(
        F.array_join(F.transform(in_order(F.col("shared"), segments("chosen")), lambda s: s["text"]), "").alias("prompt"),
        F.count_if("shared").alias("prompt_turns"),
        in_order(~F.col("shared"), segments("chosen")).alias("chosen"),
        in_order(~F.col("shared"), segments("rejected")).alias("rejected"))

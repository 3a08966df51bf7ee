"""Formatting preference pairs: one shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _mask(turns: Column) -> Column:
    """Runs of characters, in order, with whether they are trained on."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.char_length(_header(t)).alias("length"), F.lit(False).alias("trained")),
        F.struct(F.char_length(_body(t)).alias("length"),
                 (F.coalesce(t["role"], F.lit("user")) == TRAINED).alias("trained")))))


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected") -> DataFrame:
    """``(id, shared_turns, prompt, chosen, chosen_mask, rejected, rejected_mask)`` per row of ``pairs``.

    Both conversations are arrays of turns with the fields ``role`` and
    ``text``.  The leading turns that are equal in both make the prompt,
    which is rendered once; the completions are what follows.  A mask gives
    the lengths of a completion's stretches in characters; their sum is the
    completion's length.  The texts and closing marks of the assistant are
    trained on, all else is context.

    A null conversation has no turns, a null role is ``user`` and a null text
    is empty; two null fields are equal.  If one conversation begins with the
    whole other one, or both are the same, the shorter completion is empty.
    Repeated rows give repeated results.
    """
    none = F.filter(F.coalesce(F.col(f"`{chosen_col}`"), F.col(f"`{rejected_col}`")), lambda t: F.lit(False))
    turns = pairs.select(F.col(f"`{id_col}`").alias("id"),
                         F.coalesce(F.col(f"`{chosen_col}`"), none, F.array()).alias("good"),
                         F.coalesce(F.col(f"`{rejected_col}`"), none, F.array()).alias("bad"))
    same = F.zip_with("good", "bad", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    parting = F.nullif(F.array_position(same, F.lit(False)), F.lit(0).cast("bigint")) - 1
    shared = F.least(parting, F.size("good"), F.size("bad")).cast("int")
    rest = lambda c: F.slice(F.col(c), F.col("shared") + 1, F.greatest(F.size(c) - F.col("shared"), F.lit(0)))
    return (turns.withColumn("shared", shared)
            .withColumns({"prompt": F.slice("good", F.lit(1), F.col("shared")),
                          "better": rest("good"), "worse": rest("bad")})
            .select(F.col("id").alias(id_col), F.col("shared").alias("shared_turns"),
                    _rendered(F.col("prompt")).alias("prompt"),
                    _rendered(F.col("better")).alias("chosen"), _mask(F.col("better")).alias("chosen_mask"),
                    _rendered(F.col("worse")).alias("rejected"), _mask(F.col("worse")).alias("rejected_mask")))

"""Format pairs of a preferred and a rejected conversation for preference training.

Both conversations usually begin alike. The turns that they share are rendered once,
as the prompt; what follows in each is a completion, in which only the assistant's
words are trained on. Everything is made of built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _role(turn: Column) -> Column:
    return F.coalesce(turn["role"], F.lit("unknown"))


def _text(turn: Column) -> Column:
    return F.coalesce(turn["text"], F.lit(""))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), _role(turn), F.lit("|>\n"))


def _prompt(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _text(t), F.lit("\n"))), "")


def _completion(turns: Column) -> Column:
    """The pieces of a completion, each with whether it is trained on; a turn's head never is."""

    def pieces(turn: Column) -> Column:
        head = F.struct(_head(turn).alias("text"), F.lit(False).alias("trained"))
        said = F.struct(F.concat(_text(turn), F.lit("\n")).alias("text"), (_role(turn) == TRAINED_ROLE).alias("trained"))
        return F.array(head, said)

    return F.flatten(F.transform(turns, pieces))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """`pairs` with `shared_turns`, `prompt`, `chosen_completion` and `rejected_completion`.

    `chosen` and `rejected` are arrays of turns with a `role` and a `text`. They are
    replaced by arrays of (`text`, `trained`): pieces to join, and whether the loss
    counts them. A null conversation has no turns; a missing role reads `unknown`, a
    missing text is empty, and missing equals missing. If one conversation begins
    with all of the other, the shorter one's completion is empty.
    """
    made = {"shared_turns", "prompt", "chosen_completion", "rejected_completion"}
    empty = F.array().cast("array<struct<role:string,text:string>>")

    def turns(name: str) -> Column:
        return F.coalesce(F.transform(F.col(f"`{name}`"), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), empty)

    one, other = turns(chosen), turns(rejected)
    equal = F.zip_with(one, other, lambda a, b: F.coalesce(a.eqNullSafe(b), F.lit(False)))
    first_difference = F.array_position(equal, F.lit(False))
    both = F.least(F.size(one), F.size(other))
    shared = F.when(first_difference > 0, F.least(first_difference - 1, both)).otherwise(both).cast("int")

    def rest(side: Column) -> Column:
        return F.slice(side, shared + 1, F.greatest(F.size(side) - shared, F.lit(0)))

    kept = [F.col(f"`{c}`") for c in pairs.columns if c.lower() not in made and c not in (chosen, rejected)]
    return pairs.select(
        *kept,
        shared.alias("shared_turns"),
        _prompt(F.slice(one, 1, shared)).alias("prompt"),
        _completion(rest(one)).alias("chosen_completion"),
        _completion(rest(other)).alias("rejected_completion"),
    )

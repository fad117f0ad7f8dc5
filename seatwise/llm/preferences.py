"""Training examples from pairs of preferred and rejected conversations.

The turns that both conversations share from the start are rendered once, as
the prompt. What follows is rendered for each side, with the stretches to
train on: the text and end mark of assistant turns. Everything else, such as
role headers and user turns after the split, is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"


def _safe(text: Column) -> Column:
    """``text`` with role marks broken up, so that a turn cannot start another one."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _safe(F.coalesce(turn["role"], F.lit("unknown"))), F.lit(CLOSE + "\n"))


def _body(turn: Column) -> Column:
    return F.concat(_safe(turn["text"]), F.lit(END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _trained(turns: Column) -> Column:
    """``start`` and ``length`` in characters of what to train on in the rendered turns."""
    def add(acc: Column, turn: Column) -> Column:
        start, length = acc["at"] + F.length(_head(turn)), F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("at"), F.when(
            turn["role"] == TRAINED_ROLE, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example per pair of conversations that share an id.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``. Columns of
    the result: ``conv_id``, ``shared_turns``, ``prompt``, ``chosen``,
    ``chosen_trained``, ``rejected``, ``rejected_trained`` (spans in
    characters of the completion beside them) and ``usable``: after the shared
    turns each side goes on with an assistant turn, so both answer the same
    prompt. Exact repeats of a turn count
    once; several turns with one number follow each other by role and text. An
    id that only one table has, or null, gives no pair. A conversation is one
    example and so has to fit into a task.
    """
    turn = F.struct("turn", "role", "text")
    both = (chosen.select("conv_id", turn.alias("a"), F.lit(None).cast(chosen.select(turn.alias("t")).schema["t"].dataType).alias("b"))
            .unionByName(rejected.select("conv_id", F.lit(None).cast(rejected.select(turn.alias("t")).schema["t"].dataType).alias("a"),
                                         turn.alias("b"))))
    pairs = (both.where("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_set("a")).alias("a"), F.sort_array(F.collect_set("b")).alias("b"))
             .where("size(a) > 0 and size(b) > 0"))
    same = F.zip_with("a", "b", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"])
                      & x.isNotNull() & y.isNotNull())
    first_split = F.array_position(same, False)
    pairs = pairs.withColumn("shared", F.when(first_split > 0, first_split - 1).otherwise(F.size(same)).cast("int"))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
    out = pairs.select("conv_id", F.col("shared").alias("shared_turns"), F.slice("a", 1, F.col("shared")).alias("p"),
                       rest("a").alias("a"), rest("b").alias("b"))
    answers = lambda side: F.coalesce(F.get(side, F.lit(0))["role"] == TRAINED_ROLE, F.lit(False))
    return out.select("conv_id", "shared_turns", _render(F.col("p")).alias("prompt"),
                      _render(F.col("a")).alias("chosen"), _trained(F.col("a")).alias("chosen_trained"),
                      _render(F.col("b")).alias("rejected"), _trained(F.col("b")).alias("rejected_trained"),
                      (answers("a") & answers("b")).alias("usable"))

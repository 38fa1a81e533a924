"""Formatting preference pairs: one prompt and two completions, with marks on what to learn.

A pair names two conversations, the chosen and the rejected one.  The turns
that they begin with in common are rendered once as the prompt; what follows
in each is its completion, in which only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "<|", "|>\n", "<|end|>\n"


def conversation_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``conversation`` and ``turns``, an array of role and text in order.

    Ties in ``turn`` are ordered by role and text, and repeated rows count
    once.  A null role or text is empty.  Rows without a conversation are left
    out, as nothing can name them.
    """
    part = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).alias("conversation"), part.alias("part"))
    whole = rows.groupBy("conversation").agg(F.array_sort(F.collect_set("part")).alias("parts"))
    return whole.select("conversation", F.transform("parts", lambda p: F.struct(p.role.alias("role"), p.text.alias("text"))).alias("turns"))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common from their beginning."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x.eqNullSafe(y), F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def rendered(turns: Column) -> Column:
    """Turns as text: a header with the role, the words, an end mark."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(ROLE_START), t.role, F.lit(ROLE_END), t.text, F.lit(TURN_END))), ""
    )


def trained_spans(turns: Column, trained_role: str) -> Column:
    """Where the words and end marks of ``trained_role`` stand in the rendered turns: start and end (exclusive)."""

    def add(state: Column, t: Column) -> Column:
        start = state.at + F.length(t.role) + len(ROLE_START + ROLE_END)
        end = start + F.length(t.text) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(t.role == trained_role, F.concat(state.spans, span)).otherwise(state.spans).alias("spans")
        )

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, zero, add, lambda state: state.spans)


def preference_examples(conversations: DataFrame, pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per row of ``pairs`` (``chosen``, ``rejected``) whose conversations both exist.

    Returns the pair's two ids, ``prompt_turns``, ``prompt`` and for either
    side the completion with the spans to train on.  If one conversation
    begins with the whole other one, the shorter completion is empty; equal
    conversations have two empty ones.  ``conversations`` is what
    :func:`conversation_turns` returns.
    """
    side = lambda name: conversations.select(F.col("conversation").alias(name), F.col("turns").alias(f"{name}_turns"))
    both = pairs.select("chosen", "rejected").join(side("chosen"), "chosen").join(side("rejected"), "rejected")
    n = F.col("prompt_turns")
    rest = lambda turns: F.slice(turns, n + 1, F.greatest(F.size(turns) - n, F.lit(0)))
    cut = both.withColumn("prompt_turns", common_turns(F.col("chosen_turns"), F.col("rejected_turns")))
    cut = cut.select(
        "chosen", "rejected", "prompt_turns",
        F.slice("chosen_turns", F.lit(1), n).alias("shared"),
        rest(F.col("chosen_turns")).alias("chosen_rest"),
        rest(F.col("rejected_turns")).alias("rejected_rest"),
    )
    return cut.select(
        "chosen",
        "rejected",
        "prompt_turns",
        rendered(F.col("shared")).alias("prompt"),
        rendered(F.col("chosen_rest")).alias("chosen_completion"),
        trained_spans(F.col("chosen_rest"), trained_role).alias("chosen_trained"),
        rendered(F.col("rejected_rest")).alias("rejected_completion"),
        trained_spans(F.col("rejected_rest"), trained_role).alias("rejected_trained"),
    )

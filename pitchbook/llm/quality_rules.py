"""Quality rules: a table of thresholds compiled into one projection.

All measures are built-in column functions over the text's words and lines;
no user function runs, and no row leaves its task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.expressions import bound, run_hashes
from pitchbook.llm.tables import WORD_GAP, read_texts

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du elle en est et il la le les ne pas par pour que qui sur un une "
    "auch auf das dem den der die ein eine für im ist mit nicht sich sie und von zu "
    "al con del el es esta los las lo más no para por se su y"
).split()

SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


@dataclass(frozen=True)
class Rule:
    """A text fails if ``measure`` lies below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Texts of fewer than 20 words, or with over 30 % of their words in repeated eight-word runs, fail.
BASE_RULES = (Rule("too_short", "n_words", least=20), Rule("repeated_words", "repeat_word_ratio", most=0.3))

DEFAULT_RULES = (
    Rule("too_long", "n_words", most=1_000_000),
    Rule("word_length", "mean_word_length", least=2, most=12),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.02),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
)


def repeated_run_words(words: Column, run: int = 8) -> Column:
    """How many of ``words`` lie in a run of ``run`` words that occurs more than once, the first one included."""

    def covered(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            bound(F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered_words)
        )

    def covered_words(ordered: Column) -> Column:
        def again(x: Column, k: Column) -> Column:
            return F.get(ordered, k - 1).h.eqNullSafe(x.h) | F.get(ordered, k + 1).h.eqNullSafe(x.h)

        starts = F.array_sort(F.transform(F.filter(ordered, again), lambda x: x.i))

        def add(state: Column, start: Column) -> Column:
            fresh = F.least(F.lit(run), start + run - state.end)
            return F.struct((state.n + fresh).alias("n"), (start + run).alias("end"))

        zero = F.struct(F.lit(0).alias("n"), F.lit(-run).alias("end"))
        return F.aggregate(starts, zero, add, lambda state: state.n)

    return bound(run_hashes(words, run), covered)


def measured(records: DataFrame, text: str) -> DataFrame:
    """``records`` with a struct column ``measures`` of counts and ratios; a null text has no words.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with
    a word), ``n_dup_lines`` (equal to an earlier one), ``n_repeat_words`` (in
    eight-word runs found more than once) and ``n_stop_words``.  The ratios of
    a text without words are 0.  A column named ``measures`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = F.struct(
        F.array_remove(F.split(whole, WORD_GAP), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
    )

    def count(p: Column) -> Column:
        stops = F.filter(p.words, lambda w: w.isin(STOP_WORDS + [s.capitalize() for s in STOP_WORDS]))
        return F.struct(
            F.size(p.words).cast("long").alias("n_words"),
            F.length(F.array_join(p.words, "")).cast("long").alias("word_chars"),
            p.n_symbols.cast("long").alias("n_symbols"),
            F.size(p.lines).cast("long").alias("n_lines"),
            (F.size(p.lines) - F.size(F.array_distinct(p.lines))).cast("long").alias("n_dup_lines"),
            repeated_run_words(p.words).cast("long").alias("n_repeat_words"),
            F.size(stops).cast("long").alias("n_stop_words"),
        )

    def ratio(part: Column, whole_: Column) -> Column:
        return F.when(whole_ > 0, part / whole_).otherwise(0.0)

    def rate(c: Column) -> Column:
        return F.struct(
            *[c[name].alias(name) for name in COUNTS],
            ratio(c.word_chars, c.n_words).alias("mean_word_length"),
            ratio(c.n_symbols, c.word_chars).alias("symbol_ratio"),
            ratio(c.n_dup_lines, c.n_lines).alias("dup_line_ratio"),
            ratio(c.n_repeat_words, c.n_words).alias("repeat_word_ratio"),
            ratio(c.n_stop_words, c.n_words).alias("stop_word_ratio"),
        )

    return records.withColumn("measures", bound(bound(parts, count), rate))


def broken_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row with ``measures`` breaks, in their order."""
    checks = []
    for rule in rules:
        value = F.col(f"measures.{rule.measure}")
        low = F.lit(False) if rule.least is None else value < rule.least
        high = F.lit(False) if rule.most is None else value > rule.most
        checks.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def apply_rules(records: DataFrame, text: str, rules: tuple[Rule, ...] = BASE_RULES + DEFAULT_RULES) -> DataFrame:
    """``records`` with ``measures`` and ``broken``, the names of the rules each text breaks.

    Texts to keep have an empty ``broken``.  Columns of those names are replaced.
    """
    return measured(records, text).withColumn("broken", broken_rules(rules))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The counts of every document, whether it fails the base rules, and whether it passes all rules."""
    judged = apply_rules(read_texts(spark, root, "documents").select("doc_id", "text"), "text")
    base = F.arrays_overlap("broken", F.array(*[F.lit(rule.name) for rule in BASE_RULES]))
    return judged.select(
        "doc_id",
        *[F.col(f"measures.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base.alias("base_failed"),
        (F.size("broken") == 0).alias("kept"),
        "broken",
    )

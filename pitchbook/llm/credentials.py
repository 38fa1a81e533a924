"""Finding secrets: known token shapes, and values after a credential word that would be hard to guess.

A value such as the one in ``pwd is ...`` may be a placeholder or a real
secret.  It is split into the words, dates, repeats, keyboard walks and single
characters that an attacker would need the fewest guesses for; if even those
are many, the value counts as a secret.  Words cost by how common they are in
the texts themselves, so that ordinary prose after "the secret is" passes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import inf, log10

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts
from pitchbook.sources.sinks import stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Words after which a credential may stand; the value runs to a closing quote or to white space.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key)["']?"""
    r"""(?:\x20*[:=]\x20*|\x20+is:?\x20+)(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""",
    re.ASCII | re.IGNORECASE,
)
#: Every match above holds one of these in lower case.
CUES = ("passw", "passp", "passc", "pwd", "secret", "token", "credential", "key")

#: Common passwords and words in them, most frequent first.
COMMON_WORDS = (
    "password 123456 qwerty letmein welcome admin login secret master dragon monkey love hello sunshine princess "
    "football baseball superman batman trustno shadow michael jordan hunter summer winter spring autumn monday friday "
    "test guest user root default changeme change your example sample none null true false required optional here "
    "value string token key access private public the and for with not this that from correct horse battery staple"
).split()

SENTENCE_SIGNS = ".,;:!?)"
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
LOOK_ALIKES = str.maketrans("@$013457!", "asoieastl"[:9])
DATE = re.compile(r"(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d|(?:19|20)\d\d")


def _next_keys() -> set[str]:
    """All pairs of keys that are neighbours in a row of the keyboard, either way."""
    pairs = {a + b for row in KEY_ROWS for a, b in zip(row, row[1:])}
    return pairs | {p[::-1] for p in pairs}


NEXT_KEYS = _next_keys()


def character_cost(c: str) -> float:
    """Guesses (log10) for one character of its kind."""
    if c.isdigit():
        return 1.0
    if c.isalpha():
        return log10(26) if c.isascii() else 2.0
    return log10(33)


def run_ends(value: str, goes_on: Callable[[str, str], bool]) -> list[int]:
    """For each place of ``value`` where the run ends in which each character ``goes_on`` from the one before."""
    ends = list(range(1, len(value) + 1))
    for place in range(len(value) - 2, -1, -1):
        if goes_on(value[place], value[place + 1]):
            ends[place] = ends[place + 1]
    return ends


def repeats_and_walks(value: str) -> tuple[list[int], list[int]]:
    """Where repeats of one character end, and where walks over neighbouring keys do."""
    return run_ends(value, str.__eq__), run_ends(value.lower(), lambda a, b: a + b in NEXT_KEYS)


def segments(value: str, start: int, ranks: dict[str, int], longest: int, runs: tuple[list[int], list[int]]):
    """Segments of ``value`` that begin at ``start``: their end and guesses (log10).

    Single characters; known words, also with capitals and look-alike signs;
    dates; a character repeated three times or more; and a walk over three or
    more neighbouring keys.  Repeats and walks run as far as they go.
    """
    yield start + 1, character_cost(value[start])
    for end in range(start + 3, min(len(value), start + longest) + 1):
        part = value[start:end]
        plain = part.lower()
        rank = ranks.get(plain) or ranks.get(plain.translate(LOOK_ALIKES))
        if rank:
            yield end, log10(rank + 1) + (0.3 if part != plain else 0.0) + (0.6 if plain not in ranks else 0.0)
    if date := DATE.match(value, start):
        yield date.end(), log10(365 * 100)
    repeat, walk = runs[0][start], runs[1][start]
    if repeat - start >= 3:
        yield repeat, character_cost(value[start]) + log10(repeat - start)
    if walk - start >= 3:
        yield walk, log10(47 * 2) + log10(walk - start)


def guess_cost(value: str, ranks: dict[str, int] | None = None) -> float:
    """The least guesses (log10) over all ways to cut ``value`` into segments; their costs add up.

    ``ranks`` gives known words in lower case with their rank from 1; the
    default is a short list of common ones.  An empty value costs 0.
    """
    ranks = DEFAULT_RANKS if ranks is None else ranks
    longest = max(map(len, ranks), default=0)
    best, runs = [0.0] + [inf] * len(value), repeats_and_walks(value)
    for start in range(len(value)):
        for end, cost in segments(value, start, ranks, longest, runs):
            best[end] = min(best[end], best[start] + cost)
    return best[-1]


DEFAULT_RANKS = {word: k for k, word in enumerate(COMMON_WORDS, 1)}


def word_ranks(texts: DataFrame, text: str, words: int = 50_000) -> dict[str, int]:
    """The most frequent words of all texts, ``words`` at most, in lower case with their rank from 1, and those common in passwords.

    Words are runs of 3 to 24 letters that touch no digit.  Values after a
    credential word don't count, so a secret doesn't become a word by being
    repeated.  Equally frequent words rank in alphabetical order, and are left
    out together if they are too many; so are words that occur only once.
    """
    prose = F.regexp_replace(text, f"(?i){CONTEXT.pattern}", " ")
    each = texts.select(F.explode(F.split(F.lower(prose), r"[^\p{L}\p{N}_]+")).alias("word"))
    counts = stored(each.where(F.col("word").rlike(r"^\p{L}{3,24}$")).groupBy("word").count().where("count > 1"), "word_counts")
    # One row per count tells down to which count the words are few enough, so no more than these reach the driver.
    so_far = F.sum("n").over(Window.orderBy(F.desc("count")))
    enough = counts.groupBy("count").agg(F.count("*").alias("n")).withColumn("so_far", so_far).where(F.col("so_far") <= words)
    least = enough.agg(F.min("count")).first()[0]
    frequent = sorted(counts.where(F.col("count") >= F.lit(least)).collect(), key=lambda row: (-row["count"], row.word))
    ranks = {row.word: k for k, row in enumerate(frequent, 1)}
    return ranks | {word: min(k, ranks.get(word, k)) for word, k in DEFAULT_RANKS.items()}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover together, in order; spans that touch form one stretch."""
    whole: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if whole and start <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(end, whole[-1][1]))
        else:
            whole.append((start, end))
    return whole


def secret_spans(text: str | None, hardest: float = 8.0, ranks: dict[str, int] | None = None) -> list[tuple[int, int, str]]:
    """Secrets of a text as start, end (exclusive, in characters) and kind, in order.

    Kinds: ``assign`` (a credential word, a sign and a value of six or more
    characters), ``access`` (an access key id), ``hex`` (24 or more hexadecimal
    digits) and ``guess``: a value after a credential word that takes at least
    10 to the power ``hardest`` guesses and isn't covered whole by the others.
    Signs that may end a sentence add no guesses at the end of a value.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(cue in lower for cue in CUES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        taken = merged([(start, end) for start, end, _ in found])
        at = 0
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            covered = at < len(taken) and taken[at][0] <= start and end <= taken[at][1]
            if not covered and guess_cost(text[start:end].rstrip(SENTENCE_SIGNS), ranks) >= hardest:
                found.append((start, end, "guess"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


KINDS = ("assign", "access", "hex", "guess")


def find_secrets(text: Column, hardest: float = 8.0, ranks: dict[str, int] | None = None) -> Column:
    """Column version of :func:`secret_spans`: an array of structs ``start``, ``end``, ``kind``; empty for null."""

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def of(texts: pd.Series) -> pd.Series:
        found = (secret_spans(t, hardest, ranks) for t in texts)
        return pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in found], dtype=object)

    return of(text)


def joined_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of secrets by kind, all their places, and a digest of the known shapes."""
    documents = read_texts(spark, root, "documents").select("doc_id", "text")
    ranks = word_ranks(documents, "text")
    found = documents.select("doc_id", find_secrets(F.col("text"), ranks=ranks).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    shaped = F.filter("found", lambda s: s.kind != "guess")
    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(joined_spans(shaped), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
        number("guess").alias("n_guess"),
    )

"""Counting tokens of a unigram tokenizer without producing them.

The vocabulary gives each piece a score.  A tokenizer cuts a word into the
pieces with the highest total score; for a count, only that score and the
number of pieces need to be carried along the word.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts

SPACE = "▁"
#: An unknown character scores this much less than the lowest piece.
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 300_000
#: Characters that Python's ``split`` takes for white space and Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


class TokenCounter:
    """Token counts under a vocabulary of pieces and scores.

    Words are parted by white space and begin with a space sign.  Among equal
    scores the piece that begins first wins at each place, as in the public
    tokenizers.  A character that no piece covers is unknown; it counts as its
    UTF-8 bytes if ``byte_fallback``, else neighbouring ones count as one token.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...], byte_fallback: bool = True):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.kept: dict[str, int] = {}

    def pieces_of(self, word: str) -> int:
        """Tokens of one word that begins with the space sign and holds no other."""
        size = len(word)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        if len(self.automaton):
            for last, found in self.automaton.iter(word):  # longest first at each end
                matches[last + 1].append(found)
        scores, counts, ends_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            best = None
            for length, score in matches[end]:
                start = end - length
                total = scores[start] + score
                if best is None or total > best:
                    best, counts[end], ends_unknown[end] = total, counts[start] + 1, False
            if not matches[end] or matches[end][-1][0] != 1:
                total = scores[end - 1] + self.unknown
                if best is None or total > best:
                    best, ends_unknown[end] = total, True
                    more = len(word[end - 1].encode()) if self.byte_fallback else int(not ends_unknown[end - 1])
                    counts[end] = counts[end - 1] + more
            scores[end] = best
        return counts[size]

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 for null and for white space alone."""
        if not text:
            return 0
        words = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        kept, total = self.kept, 0
        for word in words:
            n = kept.get(word)
            if n is None:
                if len(kept) >= WORDS_KEPT:
                    kept.clear()
                parts = (word if word.startswith(SPACE) else SPACE + word).split(SPACE)[1:] if word else []
                n = kept[word] = sum(self.pieces_of(SPACE + part) for part in parts)
            total += n
        return total


@lru_cache(maxsize=4)
def counter(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> TokenCounter:
    """The counter of a vocabulary, made once in each process."""
    return TokenCounter(pieces, byte_fallback)


def read_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size()))


def token_count(text: Column, pieces: tuple[tuple[str, float], ...], byte_fallback: bool = True) -> Column:
    """Column version of :meth:`TokenCounter.count`; the vocabulary travels with the function."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        # One counter for each Python worker: later batches and tasks use the words counted before.
        count = counter(pieces, byte_fallback).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return of(text)


def document_tokens_job(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The number of tokens of every document under the vocabulary file ``model``.

    The default is ``piece_bpe_32k.model`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    pieces = read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_texts(spark, root, "documents").select("doc_id", token_count(F.col("text"), pieces).alias("n_tokens"))

"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  One binary classifier per bit, a table
of weights for hashed three-byte sequences, tells languages with a 1 from
languages with a 0.  A text is given the language whose codeword costs least
in the classifiers' losses, so one wrong bit needn't change the answer.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts

BUCKETS = 1 << 14
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
BYTES_AT_ONCE = 1 << 20
#: A text is ambiguous if less than this share of its sequences was seen in training, as in an unknown language.
FAMILIAR = 0.7


def has_letter(text: str) -> bool:
    """Whether ``text`` holds a letter; signs such as a fraction or a raised digit are none."""
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def gram_buckets(text: str):
    """Buckets of the three-byte sequences of ``text`` in lower case, with a space at either end, in blocks."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[start : start + BYTES_AT_ONCE + 2].astype(np.uint32)
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        yield (code * np.uint32(2654435761)) >> np.uint32(32 - 14)


def codewords(languages: int) -> np.ndarray:
    """Codewords of 1 and -1, one row per language.

    Up to five languages get every way to split them in two, which keeps the
    codewords as far apart as can be; more get ``5 * log2`` random splits.
    """
    if languages <= 5:
        splits = range(1, 1 << (languages - 1)) if languages > 1 else []
        rows = [[(s >> k) & 1 for s in splits] for k in range(languages)]
        return np.array(rows, np.float32).reshape(languages, -1) * 2 - 1
    bits = int(np.ceil(5 * np.log2(languages))) + 5
    draw = np.random.default_rng(0)
    while True:
        code = draw.integers(0, 2, (languages, bits)) * 2 - 1
        if len(np.unique(code, axis=0)) == languages and (np.abs(code.sum(0)) < languages).all():
            return code.astype(np.float32)


@dataclass
class LanguageModel:
    """What prediction needs: languages in order, their codewords, weights per bucket and bit, bit weights, buckets seen."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray
    seen: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the text fits two languages or none.

        Texts that are null or have no letter are ``und`` with score 0, as are
        all texts if no language was learned.
        """
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0, True
        margin, n, familiar = np.zeros(self.code.shape[1]), 0, 0
        for buckets in gram_buckets(text):
            margin += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            n += len(buckets)
            familiar += np.count_nonzero(self.seen.take(buckets))
        # The evidence of a text grows with its length, but neighbouring sequences overlap and repeat.
        margin *= min(n, 64) / n
        loss = np.logaddexp(0, -self.code * margin) @ self.bit_weights
        order = np.argsort(loss, kind="stable")
        chance = np.exp(loss[order[0]] - loss)
        score = float(1 / chance.sum())
        return self.languages[order[0]], score, bool(score < 0.6 or familiar < FAMILIAR * n)


def gram_counts(texts: DataFrame, text: str, lang: str) -> pd.DataFrame:
    """Counts of the hashed sequences in each language's texts: one row per language, whatever the input's size."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for buckets in gram_buckets(value):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for name, total in totals.items():
            held = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": held, "n": total[held]})

    pairs = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    each = pairs.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return each.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("held")).toPandas()


def train(labelled: DataFrame, text: str, lang: str, per_language: int = 2000) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language; every row has a draw of its own, also one of many copies.

    Rows without text or language are left out.  Only the counts of a fixed
    number of hashed sequences per language reach the driver.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    if not rows:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(BUCKETS, bool))
    part = F.lit(0.0)
    for name, n in rows.items():
        part = F.when(F.col(lang) == name, min(1.0, per_language / n)).otherwise(part)
    found = gram_counts(usable.where(F.rand(0) < part), text, lang).sort_values("lang")
    languages = found["lang"].tolist()
    shares = np.full((len(languages), BUCKETS), 0.5)
    for row, held in zip(shares, found["held"]):
        row[[h["bucket"] for h in held]] += [h["n"] for h in held]
    seen = (shares > 0.5).any(axis=0)
    shares /= shares.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones = (code > 0).astype(float)
    weights = np.log((ones / ones.sum(0)).T @ shares) - np.log(((1 - ones) / (1 - ones).sum(0)).T @ shares)
    # A classifier counts by how surely it tells its two sides apart on average.
    bit_weights = np.abs(np.einsum("lb,bl->b", code, weights @ shares.T)) if code.size else np.zeros(0)
    bit_weights = bit_weights / bit_weights.sum() * len(bit_weights) if bit_weights.sum() else bit_weights
    return LanguageModel(languages, code, weights.T.astype(np.float32).copy(), bit_weights, seen)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``ambiguous`` for each text, in Arrow batches."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return of(text)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training, to measure accuracy on: a quarter of all, by the CRC-32 of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def document_model(documents: DataFrame) -> LanguageModel:
    """The model learned from labelled documents that aren't held out."""
    return train(documents.where(~held_out(F.col("doc_id"))), "text", "lang")


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with its score and whether the document was held out."""
    documents = read_texts(spark, root, "documents")
    guess = predicted_language(F.col("text"), document_model(documents)).alias("guess")
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), guess).select(
        "doc_id", "held_out", "guess.*"
    )

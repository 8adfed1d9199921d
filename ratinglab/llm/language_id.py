"""Language identification as a mixture of languages.

A model holds, for each language, the probabilities of hashed three-byte
sequences of lower-case text.  A document is seen as a mixture:
expectation-maximisation finds the share of each language under which its
sequences are likeliest.  More languages always fit a little better, so the
set is chosen by likelihood less a penalty for each language in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNKNOWN = "und"
MAX_LANGUAGES = 400
_SLICE = 1 << 20


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of lower-case text, each below ``BUCKETS``, and their counts."""
    data = np.frombuffer(b" " + text.lower().encode() + b" ", dtype=np.uint8)
    found = []
    for start in range(0, max(len(data) - 2, 1), _SLICE):
        part = data[start : start + _SLICE + 2].astype(np.uint32)
        code = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        found.append(np.unique((code * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint16), return_counts=True))
    if len(found) == 1:
        return found[0]
    buckets, counts = (np.concatenate(x) for x in zip(*found))
    counts = np.bincount(buckets, weights=counts, minlength=BUCKETS)
    return np.flatnonzero(counts), counts[counts > 0].astype(np.int64)


class LanguageModel:
    """Probabilities of sequences by language, with a share spread evenly for unseen ones."""

    def __init__(self, languages: list[str], probabilities: np.ndarray):
        self.languages, self.probabilities = languages, probabilities

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray, smoothing: float = 0.01) -> LanguageModel:
        totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(languages, (1 - smoothing) * counts / totals + smoothing / BUCKETS)

    def mixture(self, text: str | None, steps: int = 20, penalty: float = 10.0) -> dict[str, float]:
        """The chosen languages with their shares; empty if the text has no letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return {}
        used, counts = gram_counts(text)
        weight = counts.astype(float)
        chance = self.probabilities[:, used]

        def fit(chosen: np.ndarray, shares: np.ndarray) -> tuple[float, np.ndarray]:
            own = chance[chosen]
            for _ in range(steps if len(chosen) > 1 else 0):
                shares = shares * (own @ (weight / (shares @ own))) / weight.sum()
            return float(weight @ np.log(shares @ own)), shares

        everything = np.arange(len(self.languages))
        _, shares = fit(everything, np.full(len(everything), 1 / len(everything)))
        order = np.argsort(-shares, kind="stable")
        # Nested sets in the order of their shares, until one more language isn't worth its penalty.
        best, best_shares = fit(order[:1], np.ones(1))
        for n in range(2, len(order) + 1):
            start = shares[order[:n]] + 1e-6
            fitted, fitted_shares = fit(order[:n], start / start.sum())
            if fitted - best <= penalty * np.log(weight.sum() + 1):
                break
            best, best_shares = fitted, fitted_shares
        return {self.languages[i]: float(s) for i, s in zip(order, best_shares)}


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count sequences of all rows that have a text and a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                used, counts = gram_counts(text)
                if lang not in sums:
                    sums[lang] = np.zeros(BUCKETS, dtype=np.int64)
                sums[lang][used] += counts
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most BUCKETS rows for each language.
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; the model is held whole for at most {MAX_LANGUAGES}")
    counts = np.zeros((len(languages), BUCKETS))
    counts[pd.Categorical(rows["lang"], categories=languages).codes, rows["bucket"]] = rows["n"]
    return LanguageModel.from_counts(languages, counts)


def language_of(spark, model: LanguageModel):
    """A function from a text column to (``lang_pred``, ``score``)."""
    shared = spark.sparkContext.broadcast((model.languages, model.probabilities))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = LanguageModel(*shared.value)
        rows = []
        for text in texts:
            shares = known.mixture(text)
            lang = max(shares, key=shares.get, default=UNKNOWN)
            rows.append((lang, min(1.0, shares.get(lang, 0.0))))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict


def is_held_out(id_column: Column) -> Column:
    """True for the quarter of ids that is kept out of training, to measure accuracy."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per document: id, ``held_out``, ``lang_pred`` and the language's share as ``score``.

    Learns from the rows with a language that aren't held out.  Null texts and
    texts without letters are ``und`` with score 0, as is every text if there
    is nothing to learn from.
    """
    held_out = is_held_out(F.col(id_col))
    model = train(docs.filter(~held_out), text_col, lang_col)
    predict = language_of(docs.sparkSession, model)
    found = docs.select(F.col(id_col), held_out.alias("held_out"), predict(F.col(text_col)).alias("found"))
    return found.select(id_col, "held_out", "found.lang_pred", "found.score")

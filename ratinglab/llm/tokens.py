"""Exact token counts of a word-level byte-pair encoding.

Texts are cut into pre-tokens as the tokenizer does.  The distinct pre-tokens
of a batch are held as one ragged array of symbols; each round finds the
lowest-ranked pair of every sequence and merges all of them at once, until no
sequence has a pair left.  A pre-token's count is its number of symbols.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 20
REMEMBERED = 1_000_000
_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    others = (b for b in range(256) if b not in letters)
    letters.update({b: chr(256 + i) for i, b in enumerate(others)})
    return [letters[b] for b in range(256)]


class MergeTable:
    """Symbols and ranked merges of a tokenizer description."""

    def __init__(self, description: dict):
        model = description["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        pattern = description["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        # The same for lower-case ASCII text, where the standard module is faster.
        self.ascii_words = re.compile(
            pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9").replace(r"\s", r" \t-\r")
        )
        self.known: dict[str, int] = {}
        special = [t["content"] for t in description["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)


def merged_lengths(words: list[str], table: MergeTable) -> np.ndarray:
    """Number of symbols that each non-empty word ends with."""
    encoded = [w.encode() for w in words]
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    symbols = table.inner[raw]
    ends = np.cumsum(sizes) - 1
    symbols[ends] = table.last[raw[ends]]
    owner = np.repeat(np.arange(len(words)), sizes)
    lengths = np.ones(len(words), dtype=np.int64)
    # rank[i]: of the pair that starts at symbol i
    rank = table.ranks_of(symbols, np.roll(symbols, -1))
    rank[ends] = _NO_RANK
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lowest = np.minimum.reduceat(rank, starts)
        sizes = np.diff(np.r_[starts, len(owner)])
        # Sequences without a pair left are finished: note their length and drop them.
        done = lowest == _NO_RANK
        lengths[owner[starts[done]]] = sizes[done]
        at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank != _NO_RANK))
        if len(at) == 0:
            break
        # In a run of overlapping equal pairs (aaa) every second one is merged, from the left.
        fresh = np.r_[True, np.diff(at) != 1]
        run_start = at[fresh][np.cumsum(fresh) - 1]
        at = at[(at - run_start) % 2 == 0]
        symbols[at] = table.merged[rank[at]]
        rank[at] = np.where(owner[at] == owner[np.minimum(at + 2, len(owner) - 1)], 0, _NO_RANK)
        rank[at[at + 2 >= len(owner)]] = _NO_RANK
        keep = ~np.repeat(done, sizes)
        keep[at + 1] = False
        at = np.cumsum(keep)[at] - 1
        symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
        # Only the pairs on both sides of a merged symbol have changed.
        changed = np.r_[at[rank[at] != _NO_RANK], at[(at > 0) & (owner[at] == owner[at - 1])] - 1]
        rank[changed] = table.ranks_of(symbols[changed], symbols[changed + 1])
    return lengths


def known_lengths(words: list[str], table: MergeTable) -> np.ndarray:
    """:func:`merged_lengths`, remembering up to ``REMEMBERED`` words between calls."""
    if len(table.known) > REMEMBERED:
        table.known.clear()
    new = [w for w in words if w not in table.known]
    if new:
        table.known.update(zip(new, merged_lengths(new, table).tolist()))
    return np.array([table.known[w] for w in words], dtype=np.int64)


def _pieces(text: str) -> Iterator[str]:
    """The text in parts of about ``PIECE`` characters, cut before a space."""
    start = 0
    while len(text) - start > PIECE:
        cut = text.find(" ", start + PIECE)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def count_texts(texts: list[str], table: MergeTable) -> np.ndarray:
    """Tokens of each text; the strings of special tokens count one each."""
    counts = np.zeros(len(texts), dtype=np.int64)
    words: list[str] = []
    spans: list[tuple[int, int]] = []

    def flush() -> None:
        if words:
            codes, distinct = pd.factorize(np.array(words, dtype=object))
            ends = np.cumsum(known_lengths(list(distinct), table)[codes])
            at = 0
            for doc, n in spans:
                counts[doc] += ends[at + n - 1] - (ends[at - 1] if at else 0)
                at += n
        words.clear()
        spans.clear()

    for doc, text in enumerate(texts):
        for part in _pieces(text):
            if "<" in part:
                counts[doc] += len(table.special.findall(part))
                segments = table.special.split(part)
            else:
                segments = [part]
            for segment in segments:
                if segment.isascii():
                    found = table.ascii_words.findall(segment.lower())
                else:
                    # Sigma is lowered without regard to its place in the word.
                    segment = unicodedata.normalize("NFC", segment).replace("Σ", "σ")
                    found = table.words.findall(segment.lower())
                if found:
                    words.extend(found)
                    spans.append((doc, len(found)))
            if len(words) > PIECE:
                flush()
    flush()
    return counts


def token_counter(spark, tokenizer_file: str):
    """A function from a text column to its number of tokens (null counts as empty)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(json.load(file))
    tables: list[MergeTable] = []

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        if not tables:
            tables.append(MergeTable(shared.value))
        return pd.Series(count_texts(texts.fillna("").tolist(), tables[0]))

    return n_tokens


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``.

    Whole texts are counted without begin, end or padding tokens.  Null and
    empty texts have 0 bytes and 0 tokens; repeated rows are counted each.
    """
    counter = token_counter(docs.sparkSession, tokenizer_file)
    text: Column = F.col(text_col)
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        counter(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

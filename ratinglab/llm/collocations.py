"""Collocations: phrases whose words meet more often than chance explains.

The corpus is a weighted de Bruijn graph.  Every word starts one edge: itself
and the words that follow it in its piece, ``LONGEST`` in all; past the end of
a piece an edge holds ``END``.  Two edges meet in the node of the words that
they share.  Only edges are gathered from the texts.  What flows through a node
is the count of its shorter phrase, and the edges that hold ``END`` are the
correction for phrases that end a piece.

A node whose flow passes on along one edge is compacted into it: the phrase
never stands alone, so only the longer one is scored.

Words are held as 64-bit hashes that include the language, and read again from
the texts for the phrases that remain.  Every step works on sorted or
partially summed rows, so frequent words and phrases don't gather in a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.hashing import mix64, seed_of
from ratinglab.llm.storage import materialize

LONGEST = 3
# What follows the last word of a piece.
END = 0
SHARES = 64
UNKNOWN = "und"
SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
# Bytes that are hashed at once, and words that are counted before they leave a task.
_SLICE, _HELD = 1 << 21, 1 << 22
_GAP = re.compile(b"[" + re.escape(SPACES + BREAKS) + b"]")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _byte_values() -> np.ndarray:
    """A random value per byte; 0 for those that separate words."""
    values = mix64(np.arange(1, 257, dtype=np.uint64))
    values[list(SPACES + BREAKS)] = 0
    return values


_VALUES = _byte_values()
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))


def read_words(text: bytes, seed: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Slices of a text: each word's hash, whether it begins a piece, its start and end, and the bytes they refer to."""
    at, broken = 0, True
    while at < len(text):
        gap = _GAP.search(text, at + _SLICE)
        part = text[at : gap.start() if gap else len(text)].translate(_LOWER)
        at += len(part)
        data = np.frombuffer(part, dtype=np.uint8)
        values = _VALUES[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], values != 0, [False]])))
        starts, ends = edges[::2], edges[1::2]
        breaks = np.flatnonzero(_IS_BREAK[data])
        if not len(starts):
            broken |= len(breaks) > 0
            continue
        first = starts[0]
        place = np.arange(first, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        hashes = mix64(np.add.reduceat(values[first:] * mix64(place.astype(np.uint64) + seed), starts - first) + seed)
        before = np.searchsorted(breaks, starts)
        begins = np.diff(before, prepend=0) > 0
        begins[0] |= broken
        broken = len(breaks) > before[-1]
        yield np.maximum(hashes, 1), begins, starts, ends, part


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined as pieces of their own, a few MB at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held.setdefault(lang, []).append(text.encode())
            size += len(text)
            if size > 8 * _SLICE:
                yield from ((key, b"\n".join(texts)) for key, texts in held.items())
                held, size = {}, 0
    yield from ((key, b"\n".join(texts)) for key, texts in held.items())


def _summed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``words``, nearly sorted, and their counts.  A row may come twice; its counts then add up."""
    leading = (words >> np.array([24, 44, 60], np.uint64)) << np.array([24, 4, 0], np.uint64)
    order = np.argsort(np.bitwise_or.reduce(leading, axis=1))
    words = words[order]
    new = np.append(True, (words[1:] != words[:-1]).any(axis=1))
    starts = np.flatnonzero(new)
    return words[starts], np.diff(np.append(starts, len(words)))


def _rows(words: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(n), 1 << 16):
        part = np.ascontiguousarray(words[at : at + (1 << 16)].T).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, part), pa.array(n[at : at + (1 << 16)].astype(np.int64))], names=["w1", "w2", "w3", "n"]
        )


def graph_edges(docs: DataFrame) -> DataFrame:
    """``w1``, ``w2``, ``w3`` and ``n``: the edges of ``docs`` (``lang``, ``text``), one for each word, partly summed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, text in _texts_by_language(batches):
            hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, bool)]
            for word, begin, *_ in read_words(text, seed_of(lang)):
                hashes.append(word)
                begins.append(begin)
            word = np.concatenate([*hashes, np.full(LONGEST - 1, END, np.uint64)])
            begin = np.concatenate([*begins, np.ones(LONGEST - 1, bool)])
            n = len(word) - (LONGEST - 1)
            edge, open_ = np.zeros((n, LONGEST), np.uint64), np.ones(n, bool)
            for i in range(LONGEST):
                if i:
                    open_ = open_ & ~begin[i : i + n]
                edge[open_, i] = word[i : i + n][open_]
            held.append(edge)
            size += n
            if size > _HELD:
                yield from _rows(*_summed(np.concatenate(held)))
                held, size = [], 0
        if size:
            yield from _rows(*_summed(np.concatenate(held)))

    return docs.mapInArrow(run, "w1 long, w2 long, w3 long, n long")


def phrase_counts(edges: DataFrame, min_count: int) -> DataFrame:
    """``w1``, ``w2``, ``w3`` and ``n`` of each phrase of one to three words in ``min_count`` places or more.

    Shorter phrases have ``END`` in the places that they don't fill.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words = np.stack([batch[i].to_numpy() for i in range(LONGEST)], axis=1)
            n = batch["n"].to_numpy()
            for length in range(LONGEST, 0, -1):
                new = np.append(True, (words[1:, :length] != words[:-1, :length]).any(axis=1))
                starts = np.flatnonzero(new)
                flow, phrase = np.add.reduceat(n, starts), words[starts].copy()
                phrase[:, length:] = END
                # The first and the last may go on in the neighbouring batches, a single word in other partitions.
                wanted = flow >= (min_count if length > 1 else 0)
                wanted[[0, -1]] = True
                wanted &= phrase[:, length - 1] != END
                yield from _rows(phrase[wanted].view(np.uint64), flow[wanted])

    nodes = edges.repartition("w1", "w2").sortWithinPartitions("w1", "w2", "w3")
    parts = nodes.mapInArrow(run, "w1 long, w2 long, w3 long, n long")
    return parts.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word``, ``lang``, ``spelling`` and ``n`` for the words of ``docs``, partly summed; all words together as ``END``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            for hashes, _, starts, ends, part in read_words(text, seed_of(lang)):
                word, first, n = np.unique(hashes, return_index=True, return_counts=True)
                spelling = ["", *(part[a:b].decode() for a, b in zip(starts[first], ends[first]))]
                word, n = np.append(np.uint64(END), word), np.append(len(hashes), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array([lang] * len(word)), pa.array(spelling), pa.array(n)],
                    names=["word", "lang", "spelling", "n"],
                )

    return docs.mapInArrow(run, "word long, lang string, spelling string, n long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) without rounding, for counts below 10**15."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (a * a), left * right)


def find_collocations(
    docs: DataFrame,
    min_count: int = 10,
    top: int = 2000,
    covered: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language: ``lang``, ``rank``, ``phrase`` and their figures.

    A phrase occurs ``a`` times, at least ``min_count``.  It is cut where its
    two parts, found ``l`` and ``r`` times in all, explain it best; its
    ``score`` is floor(1000000 * a * a / (l * r)) there.  A phrase isn't listed
    if ``covered`` percent of its places lie in one longer phrase.  ``n`` is
    the number of words in the language.

    Texts are read whole, A-Z in lower case; ``.,;:!?`` and line breaks end a
    piece, blanks and tabs part words.  Null and empty texts and an empty table
    have no phrases; a null language is ``und``.  Repeated rows count each
    time, other columns don't matter.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")
    ).filter(F.length("text") > 0)
    counts = materialize(phrase_counts(graph_edges(texts), min_count))
    single = counts.filter(F.col("w2") == END).select("w1", "n")
    pairs = counts.filter((F.col("w2") != END) & (F.col("w3") == END)).select("w1", "w2", "n")
    triples = counts.filter(F.col("w3") != END)

    # Nodes that one edge takes over are compacted into it.
    before = triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("n").alias("longer"))
    after = triples.groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    edges = before.unionByName(after).groupBy("w1", "w2").agg(F.max("longer").alias("longer"))
    alone = pairs.join(edges, ["w1", "w2"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n"))
    )

    def count_of(table: DataFrame, name: str, *words: str) -> DataFrame:
        return table.select(*[F.col(f"w{i}").alias(w) for i, w in enumerate(words, 1)], F.col("n").alias(name))

    short = (
        alone.select("w1", "w2", F.lit(END).cast("long").alias("w3"), F.col("n").alias("a"))
        .join(count_of(single, "l", "w1"), "w1").join(count_of(single, "r", "w2"), "w2")
        .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    )
    cuts = (
        triples.withColumnRenamed("n", "a")
        .join(count_of(single, "l1", "w1"), "w1").join(count_of(pairs, "r1", "w2", "w3"), ["w2", "w3"])
        .join(count_of(pairs, "l2", "w1", "w2"), ["w1", "w2"]).join(count_of(single, "r2", "w3"), "w3")
        .withColumn("s1", _score(F.col("a"), F.col("l1"), F.col("r1")))
        .withColumn("s2", _score(F.col("a"), F.col("l2"), F.col("r2")))
    )
    first = F.col("s1") <= F.col("s2")
    long = cuts.select(
        "w1", "w2", "w3", "a",
        F.when(first, F.col("l1")).otherwise(F.col("l2")).alias("l"),
        F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("r"),
        F.least("s1", "s2").alias("score"),
    )
    scored = materialize(short.select(*long.columns).unionByName(long))

    # The words of these phrases are read from the texts again; END stands for all words of a language.
    needed = scored.select(F.explode(F.array(F.lit(END).cast("long"), "w1", "w2", "w3")).alias("word")).distinct()
    words = materialize(
        vocabulary(texts).join(needed, "word", "left_semi")
        .groupBy("lang", "word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))
    )
    named = scored
    for i in range(1, LONGEST + 1):
        spelled = words.filter(F.col("word") != END).select(
            F.col("word").alias(f"w{i}"), F.col("spelling").alias(f"word{i}"), *["lang"] * (i == 1)
        )
        named = named.join(spelled, f"w{i}", "left")
    phrases = named.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language come first, so that no task sorts all its phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    for best in (Window.partitionBy("lang", share), Window.partitionBy("lang")):
        phrases = phrases.withColumn("rank", F.row_number().over(best.orderBy(*order))).filter(F.col("rank") <= top)
    totals = words.filter(F.col("word") == END).select("lang", "n")
    return phrases.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

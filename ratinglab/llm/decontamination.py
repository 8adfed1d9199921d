"""Find documents that contain benchmark questions, also re-parameterised ones.

Texts become templates: numbers, units and names (capitalised words inside a
sentence) turn into typed placeholders.  A capitalised word that begins a
sentence may be a name or not, so windows with one have two templates.
Windows of five template words are hash-joined with those of the benchmark.
Where a document covers most windows
of an item within one stretch, the values in the placeholders are compared:
each value of the item must always stand for the same value of the document.
Wording that repeats in an item also matches at other places of it; values are
compared only where both texts run on side by side the longest.

Items without such windows, because they are short or hardly have words, are
found where a document holds them whole and unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.storage import materialize

WINDOW = 5
MIN_LITERALS = 2
# Shorter items say too little to tell a leak.
SHORTEST = 3
# Tasks hold one bit for each value of this many leading bits of a hash, to turn most windows away early.
FILTER_BITS = 27
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg lb lbs oz pound pounds ton tons l ml liter "
    "liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
    "months year years cent cents dollar dollars euro euros percent degree degrees".split()
)
NUMBER, UNIT, NAME = 1, 2, 3
# Texts are read in parts of this many bytes, each with some of the next.
PART, MARGIN = 1 << 20, 1 << 14
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))

# Capitals that take more or fewer bytes than their small letters, such as the dotted I and the Kelvin sign.
RESIZED = "".join(
    c for c in map(chr, range(0x80, 0x10000)) if c.isupper() and len(c.lower().encode()) != len(c.encode())
)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(0x80, 0x100)]] = True
_DIGIT, _POINT, _STOP = (np.isin(np.arange(256), list(chars)) for chars in (b"0123456789", b".,", b".!?\n"))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[ends] - total[starts]


def _capitals(text: str, low: bytes) -> np.ndarray:
    """The bytes of ``low``, the text in lower case, that stand for capitals."""
    if text.isascii() or not any(letter in text for letter in RESIZED):
        return np.frombuffer(low, dtype=np.uint8) != np.frombuffer(text.encode(), dtype=np.uint8)
    found = []
    for piece in re.split(f"([{RESIZED}])", text):
        if piece and piece in RESIZED:
            found.append(np.arange(len(piece.lower().encode())) == 0)
        else:
            found.append(_capitals(piece, piece.lower().encode()))
    return np.concatenate(found)


def _all_powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))


_FIRST_POWERS = {int(base): _all_powers(base, MARGIN) for base in (_STEP, _BACK)}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1; those that most texts need are kept."""
    return _FIRST_POWERS[int(base)][:n] if n <= MARGIN else _all_powers(base, n)


def find_words(low: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in lower-case bytes.

    Words are runs of letters and digits; a point or comma inside a number
    belongs to it.
    """
    data = np.frombuffer(low, dtype=np.uint8)
    inside, digit = _LETTER[data], _DIGIT[data]
    inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    # A byte's share grows with its place in the text; a word's hash is set back to the word's start.
    hashes = _sums((data + np.uint64(1)) * _powers(_STEP, len(data)), starts, ends) * _powers(_BACK, len(data))[starts]
    return hashes ^ hashes >> np.uint64(32), starts, ends


def read_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """The template word of each word, which may be names, the words' starts and ends, and the bytes that these refer to.

    Capitalised words that begin a sentence may be names.
    """
    low = text.lower().encode()
    data, upper = np.frombuffer(low, dtype=np.uint8), _capitals(text, low)
    hashes, starts, ends = find_words(low)
    if not len(starts):
        return starts, starts > 0, starts, ends, low
    template = (hashes * _STEP >> np.uint64(2)).astype(np.int64) + NAME + 1
    if len(UNIT_WORDS):
        place = np.minimum(np.searchsorted(UNIT_WORDS, template), len(UNIT_WORDS) - 1)
        template[UNIT_WORDS[place] == template] = UNIT
    template[_DIGIT[data[starts]]] = NUMBER
    # A name has one capital, its first letter; only inside a sentence does that tell it from other words.
    stops = np.searchsorted(np.flatnonzero(_STOP[data]), starts)
    begins = np.append(True, stops[1:] > np.searchsorted(np.flatnonzero(_STOP[data]), ends[:-1]))
    first = upper[starts] | (data[starts] >= 0x80) & upper[np.minimum(starts + 1, len(data) - 1)]
    changed = np.flatnonzero(upper)
    capitals = np.searchsorted(changed, ends) - np.searchsorted(changed, starts)
    capitalised = first & (capitals == 1) & (ends - starts > 1) & (template > NAME)
    template[capitalised & ~begins] = NAME
    return template, capitalised & begins, starts, ends, low


UNIT_WORDS = np.empty(0, dtype=np.int64)
UNIT_WORDS = np.sort(read_words(" ".join(sorted(UNITS)))[0])


def windows(template: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the windows with enough literal words, and whether words that ``maybe`` marks are names there.

    Windows with such words come once with them as literals and once as names.
    """
    n = len(template) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(WINDOW):
        hashes = hashes * _STEP + template[i : i + n].astype(np.uint64)
        hashes ^= hashes >> np.uint64(29)
    literals = np.concatenate([[0], np.cumsum(template > NAME)])
    plain = np.flatnonzero(literals[WINDOW:] - literals[:-WINDOW] >= MIN_LITERALS)
    near = np.zeros(len(template) + WINDOW, dtype=bool)
    near[(np.flatnonzero(maybe)[:, None] - np.arange(WINDOW)).ravel()] = True
    words = np.where(maybe, NAME, template)[np.flatnonzero(near[:n])[:, None] + np.arange(WINDOW)]
    enough = (words > NAME).sum(axis=1) >= MIN_LITERALS
    named, words = np.flatnonzero(near[:n])[enough], words[enough].astype(np.uint64)
    again = np.zeros(len(named), dtype=np.uint64)
    for i in range(WINDOW):
        again = again * _STEP + words[:, i]
        again ^= again >> np.uint64(29)
    return (
        np.concatenate([plain, named]),
        np.concatenate([hashes[plain], again]).view(np.int64),
        np.arange(len(plain) + len(named)) >= len(plain),
    )


def parts(text: str) -> Iterator[tuple[int, str]]:
    """Parts of a long text with the number of words before each; neighbours overlap."""
    start = before = 0
    while len(text) - start > PART + MARGIN:
        cut = text.find(" ", start + PART)
        if cut < 0:
            break
        yield before, text[start : cut + MARGIN]
        before += len(read_words(text[start:cut])[0])
        start = cut
    yield before, text[start:]


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the leading ``FILTER_BITS`` of the column ``hash``, in words of 64; of one size for any number of rows."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    used = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64)
    words[used["word"].to_numpy(dtype=np.int64)] = used["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return words


def passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in a :func:`hash_filter`; others were surely not in the column."""
    slot = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def run_hashes(text: str, lengths: list[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each length the hashes of all runs of so many words; without ``lengths``, that of the whole text."""
    words = find_words(text.lower().encode())[0]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_STEP, len(words)))]) if len(words) else words
    for n in [len(words)] if lengths is None else lengths:
        if 0 < n <= len(words):
            runs = (total[n:] - total[:-n]) * _powers(_BACK, len(words))[: len(words) - n + 1]
            yield n, ((runs ^ runs >> np.uint64(29)) * _STEP + np.uint64(n)).view(np.int64)


def find_unchanged(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``id`` and ``item`` where a text holds all words of an item, one after another; both tables have ``id`` and ``text``."""
    id_type, item_type = (table.schema["id"].dataType.simpleString() for table in (texts, items))

    def read_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, n, int(h[0])) for key, text in zip(batch["id"], batch["text"]) for n, h in run_hashes(text)]
            yield pd.DataFrame(found, columns=["item", "n_words", "hash"])

    known = materialize(
        items.dropna(subset=["text"]).mapInPandas(read_items, f"item {item_type}, n_words long, hash long")
        .filter(F.col("n_words") >= SHORTEST)
    )
    lengths = sorted(n for (n,) in known.select("n_words").distinct().collect())
    wanted = texts.sparkSession.sparkContext.broadcast(hash_filter(known))

    def read_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["id"], batch["text"]):
                for _, part in parts(text):
                    for _, runs in run_hashes(part, lengths):
                        found += [(key, h) for h in np.unique(runs[passes(wanted.value, runs)]).tolist()]
            yield pd.DataFrame(found, columns=["id", "hash"])

    searched = texts.dropna(subset=["text"]) if lengths else texts.limit(0)
    runs = searched.mapInPandas(read_texts, f"id {id_type}, hash long")
    return runs.join(known, "hash").select("id", "item").distinct()


def template_windows(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """A row per window of ``text`` and template of it: ``id``, ``pos``, ``hash`` and ``slots``, the values in its placeholders.

    With ``wanted``, a :func:`hash_filter`, only the windows that pass it.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(wanted) if wanted is not None else None
    id_type = rows.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["id"], batch["text"]):
                for before, part in parts(text):
                    template, initial, starts, ends, low = read_words(part)
                    at, hashes, named = windows(template, initial)
                    if shared is not None:
                        near = passes(shared.value, hashes)
                        at, hashes, named = at[near], hashes[near], named[near]
                    for pos, value, names in zip(at.tolist(), hashes.tolist(), named.tolist()):
                        slots = [
                            low[starts[i] : ends[i]].decode(errors="replace")
                            if template[i] <= NAME or names and initial[i]
                            else None
                            for i in range(pos, pos + WINDOW)
                        ]
                        found.append((key, before + pos, value, slots))
                    if len(found) > 50_000:
                        yield pd.DataFrame(found, columns=["id", "pos", "hash", "slots"])
                        found = []
            yield pd.DataFrame(found, columns=["id", "pos", "hash", "slots"])

    return rows.dropna(subset=["text"]).mapInPandas(read, f"id {id_type}, pos long, hash long, slots array<string>")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """One row per document and benchmark item that it contains: ids, ``covered`` share, ``reworded``.

    ``reworded`` is true when values differ from the item's.  Short items and
    those of hardly more than numbers are only found unchanged, and items of
    one or two words never.  Texts are read whole, whatever their length.  Null
    and empty texts and empty tables match nothing; repeated rows count once.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col("text"))
    known = materialize(
        template_windows(items).select(
            F.col("id").alias("item"), F.col("pos").alias("item_pos"), "hash", F.col("slots").alias("item_slots")
        )
    )
    sizes = known.groupBy("item").agg(F.countDistinct("item_pos").alias("n_windows"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    matched = template_windows(texts, hash_filter(known)).join(known, "hash").join(sizes, "item")
    # Stretches as long as the item, laid twice so that one of them holds it nearly whole.
    shift: Column = F.col("pos") - F.col("item_pos") + F.col("half") * F.col("n_windows") / 2
    stretch = F.floor(shift / F.col("n_windows"))
    pairs = F.expr(
        "filter(arrays_zip(item_slots, slots), p -> p.item_slots is not null and p.slots is not null)"
    )
    stretches = (
        matched.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("stretch", stretch)
        .withColumn("offset", F.col("pos") - F.col("item_pos"))
        .repartition("id", "item")
    )
    # Of all places that a window matches, the one whose offset the most windows share.
    one = ["id", "item", "half", "stretch"]
    shared = F.struct(F.count("*").over(Window.partitionBy(*one, "offset")).alias("n"), (-F.col("offset")).alias("offset"))
    best = [F.max("shared").over(Window.partitionBy(*one, side)) for side in ("pos", "item_pos")]
    aligned = (F.col("shared") == F.col("best_pos")) & (F.col("shared") == F.col("best_item_pos"))
    groups = (
        stretches.withColumn("shared", shared)
        .withColumns({"best_pos": best[0], "best_item_pos": best[1]})
        .groupBy(*one, "n_windows")
        .agg(
            F.countDistinct("item_pos").alias("n"),
            F.array_distinct(F.flatten(F.collect_set(F.when(aligned, pairs)))).alias("pairs"),
        )
    )
    values = F.size(F.expr("array_distinct(transform(pairs, p -> p.item_slots))"))
    plain = items.join(known.select(F.col("item").alias("id")).distinct(), "id", "left_anti")
    unchanged = find_unchanged(texts, plain).withColumns({"covered": F.lit(1.0), "reworded": F.lit(False)})
    leaks = (
        groups.filter((F.col("n") >= coverage * F.col("n_windows")) & (F.size("pairs") <= 1.25 * values))
        .groupBy("id", "item")
        .agg(
            F.max(F.col("n") / F.col("n_windows")).alias("covered"),
            F.min(F.exists("pairs", lambda p: p["item_slots"] != p["slots"])).alias("reworded"),
        )
        .select("id", "item", "covered", "reworded")
    )
    return leaks.unionByName(unchanged).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "covered", "reworded"
    )

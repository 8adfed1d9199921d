"""Near-duplicate classes of documents by weighted Jaccard similarity.

A document is a bag of five-word shingles with their counts.  Its BagMinHash
signature is drawn from Poisson processes over the weight axis: intervals
that double in width each have a process of their own, shared by all
documents with the shingle, and a point counts when it lies below the
shingle's weight.  Two documents agree in one component with a probability
equal to their weighted Jaccard similarity.

Bands of components put similar documents into buckets.  In each bucket every
document is compared with one pivot, the document whose bands are shared
most, rather than with all others.  Documents of one bucket that are still in
different classes are then compared with each other, if their rarest shingles
allow it.  Every link is verified on the bags themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.storage import materialize, spread

SHINGLE = 5
BANDS, ROWS = 25, 5
# The bands need half of them; the others sharpen the estimate that precedes a comparison of texts.
COMPONENTS = 2 * BANDS * ROWS
SIMILARITY = 0.8
# Of one bit for each component, pairs of similarity 0.8 differ in 25 on average.  Fewer than one such pair in 100,000
# differs in over 48, while the bands miss one in 20,000; the more alike, the rarer both.
MAX_BITS = 48
BITS = ["bits1", "bits2", "bits3", "bits4"]
SALTS = 32
# A shingle in more documents than this never pairs them by itself.
COMMON = 50
_CHUNK = 1 << 19


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs give equal, well-spread outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's shingles in order, and their counts.  Case and white space don't matter.

    A text of one to four words has one shingle, an empty one none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = max(1, len(words) - SHINGLE + 1)
    grams = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE, len(words))):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + n]
    return np.unique(_mix(grams), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 1 for two empty ones."""
    total = int(a[1].sum() + b[1].sum())
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][at], b[1][bt]).sum())
    return shared / (total - shared) if total else 1.0


def signatures(grams: np.ndarray, counts: np.ndarray, owner: np.ndarray, n_docs: int) -> np.ndarray:
    """BagMinHash components of ``n_docs`` bags that lie one after another; ``owner`` is each shingle's bag."""
    best = np.full((n_docs, COMPONENTS), np.inf)
    flat = best.reshape(-1)
    # Weight intervals [0,1), [1,2), [2,4), [4,8) ... up to the shingle's count.
    levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(grams)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1).astype(np.float64)
    state = _mix(grams[at] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    doc, weight, time = owner[at], counts[at], np.zeros(len(at))
    step = 0
    while len(doc):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / width
        drawn = _mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        component = (drawn % np.uint64(COMPONENTS)).astype(np.int64)
        inside = low + _uniform(_mix(drawn)) * width < weight
        np.minimum.at(flat, (doc * COMPONENTS + component)[inside], time[inside])
        step += 1
        if step < 4 or step % 8 == 0:
            # A process whose next point is above all components of its bag can't change them.
            active = time < best.max(axis=1)[doc]
            state, time, doc, weight, low, width = (x[active] for x in (state, time, doc, weight, low, width))
    return best


def sign(docs: DataFrame) -> DataFrame:
    """For each ``id`` and non-null ``text``: a fingerprint of the bag, its size, one bit per component, band keys."""
    id_type = docs.schema["id"].dataType.simpleString()
    band_seed = _mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def rows_of(ids: list, bags: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        sizes = [len(g) for g, _ in bags]
        grams, counts = np.concatenate([g for g, _ in bags]), np.concatenate([c for _, c in bags])
        found = signatures(grams, counts, np.repeat(np.arange(len(bags)), sizes), len(bags)) if len(grams) else (
            np.full((len(bags), COMPONENTS), np.inf)
        )
        mixed = _mix(found.view(np.uint64))
        keys = np.tile(band_seed, (len(bags), 1))
        for i in range(ROWS):
            keys = _mix(keys + mixed[:, i : BANDS * ROWS : ROWS])
        bits = np.zeros((len(bags), 64 * len(BITS)), dtype=np.uint8)
        bits[:, :COMPONENTS] = mixed >> np.uint64(63)
        packed = np.packbits(bits, axis=1).view(np.int64)
        prints = [
            np.array([_mix(g + _mix(c.astype(np.uint64) + s)).sum(dtype=np.uint64) for g, c in bags]).astype(np.uint64).view(np.int64)
            for s in (np.uint64(1), np.uint64(2))
        ]
        return pd.DataFrame(
            {
                "id": ids, "print1": prints[0], "print2": prints[1],
                "size": [int(c.sum()) for _, c in bags],
                **{name: packed[:, i] for i, name in enumerate(BITS)}, "bands": list(keys.view(np.int64)),
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, bags, held = [], [], 0
            for key, text in zip(batch["id"], batch["text"]):
                ids.append(key)
                bags.append(bag(text))
                held += len(bags[-1][0])
                if held > _CHUNK or len(ids) >= 2000:
                    yield rows_of(ids, bags)
                    ids, bags, held = [], [], 0
            if ids:
                yield rows_of(ids, bags)

    schema = f"id {id_type}, print1 long, print2 long, size long, {' long, '.join(BITS)} long, bands array<long>"
    return docs.dropna(subset=["text"]).mapInPandas(run, schema)


def verify(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose bags are similar enough.

    Each ``b`` meets its partners in up to ``SALTS`` groups; a group is read
    one text at a time after ``b``'s own.
    """
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS)))
    needed = salted.select(F.col("a").alias("id"), "b", "salt").unionByName(
        salted.select(F.col("b").alias("id"), "b", "salt").distinct()
    )
    texts = docs.dropna(subset=["text"]).join(spread(needed), "id").withColumn("first", F.col("id") == F.col("b"))
    grouped = texts.repartition("b", "salt").sortWithinPartitions("b", "salt", F.desc("first"))
    id_type = docs.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, pivot = None, None
        for batch in batches:
            found = []
            for key, text, b, first in zip(batch["id"], batch["text"], batch["b"], batch["first"]):
                if first:
                    if current != b:
                        current, pivot = b, bag(text)
                elif similarity(bag(text), pivot) >= SIMILARITY:
                    found.append((key, b))
            yield pd.DataFrame(found, columns=["a", "b"])

    return grouped.mapInPandas(compare, f"a {id_type}, b {id_type}")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its connected component, for every id in ``edges`` (``a``, ``b``).

    Alternates two steps that keep components and shorten paths: each node
    links its larger neighbours, then its smaller ones, to the smallest it
    knows.  Ends when the links no longer change.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        large = both.join(spread(lowest), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(large.filter("u != v").distinct())
        lowest = materialize(links.groupBy("u").agg(F.min("v").alias("m")))
        small = links.join(spread(lowest), "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.unionByName(lowest.withColumnRenamed("m", "v")).filter("u != v").distinct())
        new = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if new == state:
            break
        state = new
    rooted = links.select(F.col("u").alias("id"), F.col("v").alias("root"))
    return materialize(rooted.unionByName(links.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()))


def _alike(x: str, y: str) -> Column:
    """Cheap test that at most one similar pair in 100,000 fails: bag sizes and differing bits."""
    bits = sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in BITS), F.lit(0))
    near = F.least(f"{x}.size", f"{y}.size") >= SIMILARITY * F.greatest(f"{x}.size", f"{y}.size")
    return near & (bits <= MAX_BITS)


def elements(docs: DataFrame) -> DataFrame:
    """``id``, ``size``, ``root`` and ``element`` for each shingle of each text; a repeated shingle has an element per copy."""
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, found, held = [], [], 0
            for row, (size, text) in enumerate(zip(batch["size"], batch["text"])):
                grams, counts = bag(text)
                # Where texts share an id, each meets the size of the other too.
                if counts.sum() == size:
                    copy = np.arange(size) - np.repeat(np.cumsum(counts) - counts, counts)
                    found.append(_mix(np.repeat(grams, counts) + copy.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
                    rows.append(np.full(size, row))
                    held += size
                if held > _CHUNK or found and row == len(batch) - 1:
                    owners = batch[["id", "size", "root"]].iloc[np.concatenate(rows)]
                    yield owners.assign(element=np.concatenate(found).view(np.int64))
                    rows, found, held = [], [], 0

    return docs.select("id", "size", "root", "text").mapInPandas(run, f"id {id_type}, size long, root {id_type}, element long")


def pairs_across(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ``members`` in different classes that may be similar.

    ``members`` has a row for each document and bucket, with its class
    ``root``.  Similar documents share four fifths of the larger bag.  So, with
    all shingles ordered from rare to common, the first one that they share is
    in the first fifth of both.  If it is rare, it pairs them.  If it is
    common, all that they share is common, and only documents that mostly
    consist of common shingles can be similar; their buckets pair those.  Thus
    many documents around one long passage aren't compared with each other.
    Only the estimate that precedes a comparison can lose a similar pair, at
    most one in 100,000.
    """
    docs = materialize(members.select("id", "root", "size", *BITS).distinct())
    parts = materialize(elements(docs.join(spread(texts), "id")))
    # Shingles within one class can't link two.
    counts = parts.groupBy("element").agg(F.count("*").alias("n"), F.min("root").alias("lo"), F.max("root").alias("hi"))
    shared = parts.drop("root").join(spread(counts.filter("lo != hi").select("element", "n")), "element")
    doc = Window.partitionBy("id", "size")
    place = F.col("size") - F.count("*").over(doc) + F.row_number().over(doc.orderBy("n", "element"))
    common = F.sum((F.col("n") > COMMON).cast("long")).over(doc)
    slack = 1e-6
    first = materialize(
        shared.select("id", "size", "element", "n", place.alias("place"), common.alias("common"))
        .filter(F.col("place") <= F.floor((1 - SIMILARITY) * F.col("size") + slack) + 1)
    )
    apart = (F.col("x.root") < F.col("y.root")) & _alike("x", "y")

    rare = materialize(first.filter(F.col("n") <= COMMON).select("id", "size", "element").join(spread(docs), ["id", "size"]))
    by_shingle = rare.alias("x").join(spread(rare.alias("y")), (F.col("x.element") == F.col("y.element")) & apart)

    mostly = first.filter(F.col("common") >= SIMILARITY * F.col("size") - slack).select("id", "size", "common").distinct()
    steady = materialize(members.join(spread(mostly), ["id", "size"]))
    enough = SIMILARITY / (1 + SIMILARITY) * (F.col("x.size") + F.col("y.size")) - slack
    by_bucket = steady.alias("x").join(
        spread(steady.alias("y")),
        (F.col("x.band") == F.col("y.band")) & apart & (F.least("x.common", "y.common") >= enough),
    )
    pair = [F.col("x.id").alias("a"), F.col("y.id").alias("b")]
    return by_shingle.select(*pair).unionByName(by_bucket.select(*pair)).distinct()


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``class_id`` (the smallest id of its class) and ``class_size``.

    Documents are in one class when links of similarity 0.8 or more join them.
    Empty texts are copies of each other; a null text is in a class of its
    own.  A null id stays null and rows that share an id share a class.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(sign(texts))
    same = ["print1", "print2", "size"]
    # One document stands for all with an equal bag.
    kept = materialize(
        signed.filter("id is not null").groupBy(*same).agg(F.min(F.struct("id", *BITS, "bands")).alias("r"))
        .select("r.*", *same)
    )
    banded = kept.filter("size > 0").select("id", "size", *BITS, F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(banded.join(spread(shared), "band"))
    fame = materialize(members.groupBy("id").agg(F.sum("n").alias("fame")))
    # Only the texts in shared buckets are read again.
    bucketed = materialize(texts.dropna().join(spread(fame), "id", "left_semi"))
    famed = members.join(spread(fame), "id")
    pivots = materialize(
        famed.groupBy("band").agg(F.max(F.struct("fame", "id", "size", *BITS)).alias("p")).select("band", "p.*")
    )
    star = members.alias("x").join(spread(pivots.alias("y")), "band").filter((F.col("x.id") != F.col("y.id")) & _alike("x", "y"))
    pairs = materialize(star.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    links = materialize(verify(pairs, bucketed))
    roots = components(links)

    # What is left: documents that share a bucket but no class yet.
    placed = members.join(spread(roots), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo != hi").select("band")
    open_members = materialize(placed.join(spread(mixed), "band"))
    rest = pairs_across(open_members, bucketed).join(spread(pairs), ["a", "b"], "left_anti")
    turned = pairs.select(F.col("a").alias("b"), F.col("b").alias("a"))
    rest = materialize(rest.join(spread(turned), ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        links = materialize(links.unionByName(verify(rest, bucketed)))
        roots = components(links)

    # Copies find the document that stands for them; salts spread large groups of copies.
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    classes = kept.join(spread(roots), "id", "left").select(*same, F.coalesce("root", "id").alias("class_id"))
    own_salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
    found = signed.select("id", *same, own_salt.alias("salt")).join(
        spread(materialize(classes).withColumn("salt", salt)), [*same, "salt"], "left"
    )
    found = found.select("id", "class_id").unionByName(
        texts.filter("text is null").select("id", F.col("id").alias("class_id"))
    )
    found = materialize(found)
    sizes = materialize(found.groupBy("class_id").agg(F.count("*").alias("class_size")))
    return found.join(spread(sizes), "class_id", "left").select(F.col("id").alias(id_col), "class_id", "class_size")

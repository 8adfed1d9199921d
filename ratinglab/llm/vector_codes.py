"""Short codes for vectors: the nearest codebook entry of each part.

Components become whole numbers, vectors are cut into equal parts, and each
part position has a codebook that is refined in rounds: parts go to their
nearest entry, entries move to the mean of their parts.

The nearest entry is found with a few fixed pivots per part position.  The
distances from every part to them are computed once and stored with the parts.
A round only needs the distances from the pivots to its entries: by the
triangle inequality, their differences bound the distance from a part to an
entry from below.  Entries are tried in the order of these bounds until none
can be as near as the best one so far; what is tried is computed in whole
numbers, so results are exact.

Vectors stay where they are stored.  A round sends one sum per codebook number
and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.storage import materialize

PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 4
SCALE = 256
# Larger components would not fit the sums of squares, which are 64-bit numbers.
LIMIT = float(1 << 19)
_BLOCK = 1 << 13


def whole_numbers(vector: Column) -> Column:
    """floor(256 * x) of each component; null if the vector is null or empty or has a component that isn't a number in range."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the ``entries`` (entry, position), each as far as possible from those before it."""
    chosen = [0]
    nearest = ((entries - entries[0]) ** 2).sum(axis=1)
    while len(chosen) < PIVOTS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
    return entries[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances, a row per point and a column per pivot."""
    return np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in pivots], axis=1).astype(np.float32)


def nearest_entries(points: np.ndarray, known: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest entry, the first of equally near ones, and the squared distance.

    ``known`` holds the points' distances to the pivots.
    """
    own = distances(entries, pivots)
    bound = np.zeros((len(points), len(entries)), dtype=np.float32)
    for i in range(len(pivots)):
        # Distances are rounded; the bound gives way by more than that.
        slack = 1e-6 * (known[:, i, None] + own[None, :, i])
        np.maximum(bound, np.abs(known[:, i, None] - own[None, :, i]) - slack, out=bound)
    order = np.argsort(bound, axis=1)
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(entries))
    open_ = np.arange(len(points))
    for i in range(len(entries)):
        entry = order[open_, i]
        near = bound[open_, entry].astype(np.float64) ** 2 <= best[open_]
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        squared = ((points[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (squared < best[open_]) | (squared == best[open_]) & (entry < found[open_])
        best[open_[better]], found[open_[better]] = squared[better], entry[better]
    return found, best


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: list[np.ndarray]) -> Iterator[tuple]:
    """Blocks of a batch: the rows, their parts, and each part's entry and squared distance."""
    n_parts, _, width = codebooks.shape
    for at in range(0, batch.num_rows, _BLOCK):
        rows = batch.slice(at, _BLOCK)
        n = rows.num_rows
        parts = _matrix(rows["numbers"], n).astype(np.int64).reshape(n, n_parts, width)
        known = _matrix(rows["known"], n)
        code, error, start = np.empty((n, n_parts), np.int64), np.empty((n, n_parts), np.int64), 0
        for i in range(n_parts):
            end = start + len(pivots[i])
            code[:, i], error[:, i] = nearest_entries(parts[:, i], known[:, start:end], codebooks[i], pivots[i])
            start = end
        yield rows, parts, code, error


def refine(stored: DataFrame, codebooks: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    """One round: each entry becomes the mean of its parts, rounded down; unused ones stay."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros_like(codebooks), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for _, parts, code, _ in _assigned(batch, codebooks, pivots):
                for i in range(n_parts):
                    np.add.at(total[i], code[:, i], parts[:, i])
                    used[i] += np.bincount(code[:, i], minlength=n_entries)
        place = np.flatnonzero(np.repeat(used.ravel(), width))
        sums = [place, total.ravel()[place], used.ravel()[place // width]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, sums)], names=["place", "total", "n"])

    sums = stored.mapInArrow(run, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
    refined = codebooks.copy().ravel()
    for place, total, n in sums.collect():
        refined[place] = total // n
    return refined.reshape(codebooks.shape)


def encode_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per usable vector: id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``code`` has two hex digits per part, ``error`` is the squared distance to
    the entries, ``label_error`` its sum over vectors of the same label (null
    is one).  The codebooks start from the vectors with the smallest ids.

    Left out are vectors that are null or empty, that hold null, non-finite or
    huge components (2**19 or more), or whose length differs from that of the
    vector with the smallest id.  Lengths that the number of parts doesn't
    divide are filled up with zeros.  Rows with equal or null ids are encoded
    each.  An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_numbers(F.col(vector_col)).alias("numbers")
    ).filter("numbers is not null")
    # A bounded sample by definition: the first entries of the codebooks.
    order = [F.asc_nulls_last("id"), F.col("numbers")]
    length = len((rows.orderBy(*order).select("numbers").first() or [[0]])[0])
    filled = -(-length // PARTS) * PARTS
    padded = F.concat("numbers", F.array_repeat(F.lit(0), filled - length))
    rows = rows.filter(F.size("numbers") == length).withColumn("numbers", padded)
    first = rows.orderBy(*order).limit(ENTRIES).select("numbers").collect()
    width = max(filled // PARTS, 1)
    codebooks = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), PARTS, width if first else 0)
    codebooks = np.ascontiguousarray(codebooks.transpose(1, 0, 2))
    pivots = [choose_pivots(entries) for entries in codebooks] if first else []

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := batch.num_rows:
                parts = _matrix(batch["numbers"], n).astype(np.int64).reshape(n, PARTS, width)
                known = np.concatenate([distances(parts[:, i], pivots[i]) for i in range(PARTS)], axis=1)
                column = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * known.shape[1], known.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "known"])

    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    stored = materialize(
        rows.mapInArrow(measure, f"id {id_type}, label {label_type}, numbers array<int>, known array<float>")
    )
    for _ in range(ROUNDS if first else 0):
        codebooks = refine(stored, codebooks, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, code, error in _assigned(batch, codebooks, pivots):
                text = [c.tobytes().hex() for c in code.astype(np.uint8)]
                columns = [rows["id"], rows["label"], pa.array(text), pa.array(error.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    coded = materialize(stored.mapInArrow(encode, f"id {id_type}, label {label_type}, code string, error long"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (
        coded.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
        .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
    )

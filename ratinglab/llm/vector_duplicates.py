"""Near-duplicate vectors: all pairs with a cosine of 0.95 or more, and what they connect.

The signs of a vector's products with random hyperplanes form a code.  Several
tables each group the vectors by some of the signs; alike vectors share a
group in at least one table, but for ``MISSED`` of the pairs that are just
alike enough.  Codes grow by a bit and there are more tables as the number of
vectors doubles, so groups of unrelated vectors stay as small as they are.

Equal vectors are treated as one with a number of copies.  Whole codes tell
which vectors have any partner in their groups; only these move with all their
components.  Groups are compared in blocks, one task for each two blocks, and a
task returns sums and connections, not pairs: a group of thousands of alike
vectors gives a few rows for each.  A pair counts in the first table that groups
it, so never twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.near_duplicates import components
from ratinglab.llm.storage import materialize

COSINE = 0.95
MISSED = 1e-4
# Unrelated vectors in one group.
GROUP = 64
# Of this many signs, alike vectors differ in 26 on average and one pair in a million in over 50; unrelated ones in 128.
SIGNS, MAX_SIGNS = 256, 50
CODE = [f"code{i}" for i in range(SIGNS // 64)]
# Larger groups are surely alike and not searched for partners.
LARGE = 1024
BLOCK = 4096
_TILE = 1024


def plan_tables(n_vectors: int) -> tuple[int, int]:
    """Signs per table and number of tables for so many vectors."""
    signs = max(4, math.ceil(math.log2(max(n_vectors, 1) / GROUP)))
    agree = (1 - math.acos(COSINE) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log1p(-agree))


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the vectors of each length, and their unit vectors in double precision."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        yield at, x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], np.ascontiguousarray(rows).ravel())


def sign(nodes: DataFrame, signs: int, tables: int) -> DataFrame:
    """``node`` with its whole code and its ``keys``, one per table."""
    planes = max(SIGNS, signs * tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: dict[int, np.ndarray] = {}
        for batch in batches:
            above = np.zeros((batch.num_rows, planes), dtype=bool)
            for at, unit in _by_length(batch["vector"]):
                length = unit.shape[1]
                if length not in sides:
                    sides[length] = np.random.default_rng([11, length]).standard_normal((length, planes))
                above[at] = unit @ sides[length] > 0
            code = np.packbits(above[:, :SIGNS], axis=1).view(np.int64)
            keys = above[:, : signs * tables].reshape(-1, tables, signs) @ (1 << np.arange(signs, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], *(pa.array(np.ascontiguousarray(c)) for c in code.T), _lists(keys)], names=["node", *CODE, "keys"]
            )

    columns = ", ".join(f"{c} long" for c in CODE)
    return nodes.select("node", "vector").mapInArrow(run, f"node long, {columns}, keys array<long>")


def with_partners(signed: DataFrame) -> DataFrame:
    """The ``node`` of each vector with a group in which another code is near its own."""
    members = signed.select("node", *CODE, F.posexplode("keys").alias("table", "key"))
    sizes = materialize(members.groupBy("table", "key").agg(F.count("*").alias("size")).filter("size > 1"))
    grouped = members.join(sizes, ["table", "key"])
    searched = grouped.filter(F.col("size") <= LARGE)
    differ = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in CODE), F.lit(0))
    near = searched.alias("x").join(
        searched.alias("y"),
        (F.col("x.table") == F.col("y.table")) & (F.col("x.key") == F.col("y.key"))
        & (F.col("x.node") != F.col("y.node")) & (differ <= MAX_SIGNS),
        "left_semi",
    )
    return near.select("node").unionByName(grouped.filter(F.col("size") > LARGE).select("node")).distinct()


def _connections(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs (node, node) that connect all that ``linked`` connects, one at most for each node."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, left, right = linked[np.ix_(rows, columns)], left[rows], right[columns]
    most = np.iinfo(np.int64).max
    low_left, low_right = left.copy(), right.copy()
    while len(rows):
        new_right = np.minimum(low_right, np.where(linked, low_left[:, None], most).min(axis=0))
        new_left = np.minimum(low_left, np.where(linked, new_right[None, :], most).min(axis=1))
        if (new_left == low_left).all() and (new_right == low_right).all():
            break
        low_left, low_right = new_left, new_right
    return np.unique(np.stack([np.append(left, right), np.append(low_left, low_right)], axis=1), axis=0)


def _compare(table: int, first: dict[str, np.ndarray], second: dict[str, np.ndarray], same: bool) -> Iterator[np.ndarray]:
    """Rows (node, other, n) of two blocks: ``n`` vectors linked with a node, or a connection where ``n`` is 0."""
    for a in range(0, len(first["node"]), _TILE):
        for b in range(a if same else 0, len(second["node"]), _TILE):
            x, y = ({k: v[at : at + _TILE] for k, v in block.items()} for block, at in ((first, a), (second, b)))
            linked = x["unit"] @ y["unit"].T >= COSINE
            if same and a == b:
                linked = np.triu(linked, 1)
            for earlier in range(table if linked.any() else 0):
                linked &= x["keys"][:, earlier, None] != y["keys"][None, :, earlier]
            if linked.any():
                for node, n in ((x["node"], linked @ y["copies"]), (y["node"], linked.T @ x["copies"])):
                    yield np.stack([node, node, n], axis=1)[n > 0]
                pairs = _connections(linked, x["node"], y["node"])
                yield np.column_stack([pairs, np.zeros(len(pairs), np.int64)])[pairs[:, 0] != pairs[:, 1]]


def find_links(chosen: DataFrame) -> DataFrame:
    """Rows ``node``, ``other`` and ``n`` for vectors with their ``copies``, ``keys`` and ``length``; see ``_compare``."""
    members = chosen.select("*", F.posexplode("keys").alias("table", "key"))
    group = ["table", "key", "length"]
    sizes = members.groupBy(*group).agg(F.count("*").alias("size")).filter("size > 1")
    sizes = materialize(sizes.select(*group, F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(sizes, group).withColumn("own", own)
    met = placed.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [*group, "low", "high"]
    dealt = met.select(
        *group, F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "node", "copies", "keys", "vector"
    ).repartition(*pair).sortWithinPartitions(*pair)

    def compare(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        (_, unit), = _by_length(batch["vector"])
        columns = {k: batch[k].to_numpy() for k in ("node", "copies", "own")}
        columns |= {"unit": unit, "keys": batch["keys"].flatten().to_numpy().reshape(len(unit), -1)}
        low, high = batch["low"][0].as_py(), batch["high"][0].as_py()
        first, second = ({k: v[columns["own"] == block] for k, v in columns.items()} for block in (low, high))
        for found in _compare(batch["table"][0].as_py(), first, second, low == high):
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], names=["node", "other", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[c].to_numpy() for c in pair], axis=1).astype(np.int64)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            for start, end in zip(starts, np.append(starts[1:], len(keys))):
                key = tuple(keys[start])
                if held and key != current:
                    yield from compare(held)
                    held = []
                current = key
                held.append(batch.slice(start, end - start))
        if held:
            yield from compare(held)

    return dealt.mapInArrow(run, "node long, other long, n long")


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of 0.95 or more,
    ``component_id`` is the smallest id that such links reach, and only the
    vector with that id is kept.  Vectors that are null, empty or zero or that
    hold null or non-finite components link with nothing and are kept, as are
    vectors without links.  Only vectors of equal length are compared.  Rows
    with equal vectors link with each other, also under one id; a null id is
    never the smallest and never kept.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes = materialize(
        rows.filter(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    signs, tables = plan_tables(nodes.count())
    signed = materialize(sign(nodes, signs, tables))
    partners = materialize(with_partners(signed))
    chosen = materialize(
        nodes.join(partners, "node").join(signed.select("node", "keys"), "node")
        .select("node", "copies", "vector", "keys", F.size("vector").alias("length"))
    )
    found = materialize(find_links(chosen))
    links = found.filter("n > 0").groupBy("node").agg(F.sum("n").alias("linked"))
    roots = components(found.filter("n = 0").select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = materialize(roots.select(F.col("id").alias("node"), "root").join(nodes.select("node", "first"), "node"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component"))
    linked = placed.join(smallest, "root").join(links, "node", "left").select("node", "component", "linked")
    judged = materialize(
        nodes.join(linked, "node", "left").select(
            "vector", "first", "copies", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    # Only copies need to look their vector up.
    single = judged.filter("copies = 1").select(F.col("first").alias("id"), "n_links", "component_id")
    several = rows.join(judged.filter("copies > 1"), "vector").select("id", "n_links", "component_id")
    other = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return single.unionByName(several).unionByName(other).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )

"""Mix sources to target weights, to the word.

Documents are counted by source and exact length.  A source whose target is a
multiple of its size is taken that many times; what remains of its target is
a subset-sum problem over the length counts: most of it is filled in
proportion to the counts, the rest by bounded-knapsack dynamic programming.
The documents for each length are then drawn in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.storage import materialize
from ratinglab.operators.ranking import global_rank

# Words that are left to dynamic programming.
REST = 20_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def subset_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that they sum to ``budget``, or to the most below it."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    if budget <= 0:
        return taken
    # via[s]: the length with which the sum s was first reached
    via = np.full(budget + 1, -1, dtype=np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        if not 0 < length <= budget:
            continue
        frontier = np.flatnonzero(reached)
        for _ in range(count):
            frontier = frontier[frontier + length <= budget] + length
            frontier = frontier[~reached[frontier]]
            if not len(frontier):
                break
            reached[frontier], via[frontier] = True, i
        if reached[budget]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        taken[via[at]] += 1
        at -= int(lengths[via[at]])
    return taken


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Like :func:`subset_sum`, for budgets of any size."""
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = np.array([n * budget // total for n in counts.tolist()], dtype=np.int64)
    left = budget - int(lengths @ taken)
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        if left <= REST:
            break
        if lengths[i]:
            more = min(int(counts[i] - taken[i]), (left - REST // 2) // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    rest = subset_sum(lengths[order], (counts - taken)[order], left)
    taken[order] += rest
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``), which has a row per source.

    The weights go round the sources in the order of their names, null last.
    Targets share ``share`` times all sizes by weight and stop at ``most``
    times the source's size; what is above goes to the others by weight.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], materialize)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, len(weights)) + 1).cast("int"))
    rows = materialize(ranked.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap")))
    total = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") <= level * F.col("weight")
        n, used, free = rows.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if n == full or not free:
            break
        level, full = (total - (used or 0.0)) / free, n
    return rows.select("source", "source_size", F.when(capped, F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` words.

    ``taken`` is the size times the repeats of the document in the mix, which
    differ by one at most within a source.  Null and empty texts have size 0;
    a null source is a source.  The draw follows from the seed and the ids, so
    reruns agree; rows with equal id, source and size are drawn as copies.
    """
    order = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"))
    # cell: the leading bits of the draw order, which cut a common length into parts
    rows = rows.withColumn("order", order).withColumn("cell", F.shiftright("order", 54))
    rows = materialize(rows.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    cells = materialize(rows.groupBy("key", "source", "size", "cell").agg(F.count("*").alias("n")))
    lengths = cells.groupBy("key", "source", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = materialize(
        source_targets(sizes, weights, share, most).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    ).drop("source")

    def plan(counted: pd.DataFrame) -> pd.DataFrame:
        counted = counted.sort_values("size")
        total, target = int(counted["source_size"].iloc[0]), counted["target"].iloc[0]
        repeats = int(target // total) if total else 0
        quota = fill(counted["size"].to_numpy(), counted["n"].to_numpy(), round(target) - repeats * total)
        return counted[["key", "size", "source_size", "target"]].assign(repeats=repeats, quota=quota)

    # A source has a row for each different length, however many documents it has.
    planned = lengths.drop("source").join(targets, "key").groupBy("key").applyInPandas(
        plan, "key string, size long, source_size long, target double, repeats long, quota long"
    )
    before = Window.partitionBy("key", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    quotas = materialize(
        cells.drop("source")
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(planned, ["key", "size"])
        .withColumn("quota", F.col("quota") - F.col("before"))
        .drop("before")
    )
    drawn = rows.join(quotas, ["key", "size", "cell"])
    place = F.row_number().over(Window.partitionBy("key", "size", "cell").orderBy("order", "id"))
    chosen = F.when(F.col("quota") >= F.col("n"), 1).when(F.col("quota") <= 0, 0).otherwise((place <= F.col("quota")).cast("int"))
    return drawn.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * (F.col("repeats") + chosen)).cast("long").alias("taken"),
    )

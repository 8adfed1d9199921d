"""Join rows with the version of an entry that was current at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, row_time: Column, version_time: Column, order: list[str], until: int, span: int
) -> DataFrame:
    """Left-join each row of ``rows`` with the newest of ``versions`` that is older than it, by ``key``.

    Times are whole numbers of one unit.  Among versions of one time the last by
    ``order`` counts.  The other columns of ``versions`` are added, null where
    there is no older version.

    A version holds from its own time to that of the next.  Both sides are cut
    into spans of time of length ``span``, and meet by key and span.  So the
    rows of a popular key are spread over as many tasks as there are spans, and
    each meets only the few versions of its span.  ``until`` is the time of the
    latest rows; later ones find no version.
    """
    by_key = Window.partitionBy(key).orderBy("_from", *order)
    held = versions.withColumn("_from", version_time).withColumn("_to", F.coalesce(F.lead("_from").over(by_key), F.lit(until)))
    first, last = (F.floor(F.col(c) / span) for c in ("_from", "_to"))
    spans = held.filter("_from < _to").withColumn("_span", F.explode(F.sequence(first, last)))
    timed = rows.withColumn("_at", row_time)
    timed = timed.withColumn("_span", F.floor(F.col("_at") / span))
    on = (timed[key] == spans[key]) & (timed["_span"] == spans["_span"]) & (F.col("_from") < F.col("_at")) & (F.col("_at") <= F.col("_to"))
    added = [c for c in versions.columns if c != key]
    return timed.join(spans, on, "left").select(*[timed[c] for c in rows.columns], *[spans[c] for c in added])

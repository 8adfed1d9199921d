"""Seeded sampling of keys that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import md5_order_key


def sample_keys(df: DataFrame, key: str, k: int, seed: str) -> DataFrame:
    """``k`` distinct values of ``key`` (all if fewer), drawn without replacement.

    Keys are ordered by ``md5(seed ':' key)`` and then by the key itself, so
    every key can be drawn, a seed always gives the same keys, and another seed
    gives another sample.  The top-k runs as a partial top-k per partition
    followed by a merge of k rows each (no global sort).
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return (
        keys.withColumn("_order", md5_order_key(seed, key))
        .orderBy("_order", key)
        .limit(k)
        .select(key)
    )

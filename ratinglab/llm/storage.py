"""Intermediate tables in shared storage.

Writing a table cuts its lineage, so lost executors cost no recomputation,
and gives the next join sides that adaptive execution can split when one key
is hot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ratinglab.plans.workspace import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back."""
    path = f"{checkpoint_root(df.sparkSession)}/text/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(side: DataFrame) -> DataFrame:
    """``side`` for a join that deals both sides by key.

    For tables that grow with the documents.  Those just small enough to be
    broadcast would be collected by the driver first, dozens of them in one run.
    """
    return side.hint("merge")

"""Error metrics as aggregate expressions.

RMSE follows the strict rule of the models: a null prediction makes the RMSE
null (it is never skipped silently), and ``n_null`` counts such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse_aggs(label: str = "rating", pred: str = "prediction") -> list[Column]:
    """Aggregates giving ``rmse``, ``n`` and ``n_null`` over a group of rows."""
    err2 = F.pow(F.col(label) - F.col(pred), 2)
    n_null = F.count_if(F.col(pred).isNull())
    return [
        F.when(n_null == 0, F.sqrt(F.avg(err2))).alias("rmse"),
        F.count("*").alias("n"),
        n_null.alias("n_null"),
    ]


def rmse_summary(df: DataFrame, label: str = "rating", pred: str = "prediction") -> DataFrame:
    """One row: rmse, n (rows scored) and n_null (rows without a prediction)."""
    return df.agg(*rmse_aggs(label, pred))


def rmse_by(df: DataFrame, key: str, label: str = "rating", pred: str = "prediction") -> DataFrame:
    """RMSE per group of ``key`` (nulls form their own group)."""
    return df.groupBy(key).agg(*rmse_aggs(label, pred))

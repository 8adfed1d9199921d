"""Additive models with any choice of shrunk effects.

A choice names effects in their order, such as movie then user.  Each effect is
fitted on what the mean and the earlier ones leave:
``sum(residual) / (n + penalty)`` per key.  Choices with the same beginning
share it, so :func:`fit_choices` fits a tree of effects: one aggregate per kind
of effect has a column for each way to get there, and no effect is fitted
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.effects import lookup, mean_rating

Choice = tuple[str, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A mean and, per key column, a table of the key, ``n`` and ``effect``."""

    mu: float
    tables: Mapping[str, DataFrame]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, null where a key wasn't in the training rows."""
        out, prediction = rows, F.lit(self.mu).cast("double")
        for i, (key, table) in enumerate(self.tables.items()):
            out = lookup(out, table.select(key, F.col("effect").alias(f"_effect_{i}")), key, null_safe=True)
            prediction = prediction + F.col(f"_effect_{i}")
        return out.select(*rows.columns, prediction.alias("prediction"))


def all_choices(names: Iterable[str]) -> list[Choice]:
    """Every choice of ``names`` in their order, the empty one first."""
    names = list(names)
    return [choice for k in range(len(names) + 1) for choice in combinations(names, k)]


def _term(choice: Choice) -> str:
    """Column of the last effect of ``choice``, fitted after the others."""
    return "effect_" + "_after_".join(reversed(choice))


@dataclass(frozen=True)
class FittedChoices:
    """The effects of several choices: per name a table with the key, ``n`` and a column for each way to get there."""

    mu: float
    keys: Mapping[str, str]
    tables: Mapping[str, DataFrame]

    def with_terms(self, rows: DataFrame) -> DataFrame:
        for name, table in self.tables.items():
            rows = lookup(rows, table.drop("n"), self.keys[name], null_safe=True)
        return rows

    def prediction(self, choice: Choice) -> Column:
        """The prediction of ``choice`` over rows with terms."""
        return sum((F.col(_term(choice[: i + 1])) for i in range(len(choice))), F.lit(self.mu).cast("double"))

    def model(self, choice: Choice) -> AdditiveModel:
        tables = {
            self.keys[name]: self.tables[name].select(self.keys[name], "n", F.col(_term(choice[: i + 1])).alias("effect"))
            for i, name in enumerate(choice)
        }
        return AdditiveModel(self.mu, tables)

    def rmse(self, rows: DataFrame, choices: Iterable[Choice]) -> dict[Choice, float | None]:
        """RMSE of each choice, all from one pass; None if a prediction is missing or there are no rows."""
        choices = list(choices)
        errors = [
            F.when(F.count_if(p.isNull()) == 0, F.sqrt(F.avg(F.pow(F.col("rating") - p, 2)))).alias(f"rmse_{i}")
            for i, p in enumerate(map(self.prediction, choices))
        ]
        return dict(zip(choices, self.with_terms(rows.select("rating", *self.keys.values())).agg(*errors).first()))


def fit_choices(
    train: DataFrame,
    keys: Mapping[str, str],
    penalty: float,
    choices: Iterable[Choice] | None = None,
    store: Callable[[str, DataFrame], DataFrame] = lambda name, table: table,
) -> FittedChoices:
    """Fit ``choices`` (default: all) of the effects in ``keys``, which gives each one's key column.

    Null is a key like any other.  ``store`` may write a named table and read
    it back, so that later effects don't compute the earlier ones again.
    """
    mu, _ = mean_rating(train)
    wanted = {c[:i] for c in (all_choices(keys) if choices is None else choices) for i in range(1, len(c) + 1)}
    fitted = FittedChoices(mu, keys, {})
    rows = train.select("rating", *keys.values())
    for name, key in keys.items():
        ways = sorted(c for c in wanted if c[-1] == name)
        if not ways:
            continue
        effects = [
            (F.sum(F.col("rating") - fitted.prediction(way[:-1])) / (F.count("*") + F.lit(float(penalty)))).alias(_term(way))
            for way in ways
        ]
        table = store(name, rows.groupBy(key).agg(F.count("*").alias("n"), *effects))
        rows = lookup(rows, table.drop("n"), key, null_safe=True)
        fitted = FittedChoices(mu, keys, {**fitted.tables, name: table})
    return fitted

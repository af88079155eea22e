"""Evaluate expensive expressions exactly once.

Catalyst pushes filters below projections by substituting the projected
expression into the filter; for a JSON cast or a text scan this means the
work is done again for every reference. Producing the values through a
one-element ``inline`` generator stops that: a filter on a generated column
cannot be pushed below the generator. The values themselves come from a
projection, for which Spark generates code, unlike for a generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus one column per named expression, each evaluated once per row."""
    row = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, row.alias("_row")).select(*keep, F.inline(F.array("_row")))

"""Adding columns computed in Python to a DataFrame of any shape."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# About 16 MB of numbers.
SMALL_SIDE_ROWS = 2_000_000


def quoted(name: str) -> str:
    """A column name that may hold dots, spaces or backticks, for use in F.col."""
    return "`" + name.replace("`", "``") + "`"


def as_small_side(ids: DataFrame, most_rows: int = SMALL_SIDE_ROWS) -> DataFrame:
    """A narrow stored table to join with, sent to all tasks while it has few rows, so that the other side stays where it is.

    With more rows the join shuffles both sides. The result is the same.
    """
    return F.broadcast(ids) if ids.limit(most_rows + 1).count() <= most_rows else ids


def in_slices(texts: pa.Array, rows: int = 256) -> Iterator[list[str | None]]:
    """The texts as strings, a few rows at a time: strings take up to four bytes a character, so a whole batch of them is large."""
    for at in range(0, len(texts), rows):
        yield texts.slice(at, rows).to_pylist()


def with_results(
    frame: DataFrame,
    inputs: Sequence[str],
    outputs: T.StructType,
    compute: Callable[[list[pa.Array]], list[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``frame`` (default: all) followed by ``outputs``.

    ``compute`` gets the input columns of one Arrow batch and returns one array
    per output column, of equal length. The kept columns travel as one packed
    struct, so no name in ``frame`` can clash with internal ones; a kept column
    named like an output is replaced by the output.
    """
    names = [c for c in (frame.columns if keep is None else keep) if c not in outputs.names]
    row = F.struct(*[F.col(quoted(c)).alias(c) for c in names]) if names else F.struct(F.lit(True).alias("_"))
    packed = frame.select(row.alias("row"), *[F.col(quoted(c)).alias(f"in{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([packed.schema["row"], *outputs.fields])

    def run(batches):
        for batch in batches:
            results = compute([batch.column(i + 1) for i in range(len(inputs))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *results], names=schema.names)

    out = packed.mapInArrow(run, schema)
    return out.select(*[F.col("row")[c].alias(c) for c in names], *[F.col(quoted(c)) for c in outputs.names])

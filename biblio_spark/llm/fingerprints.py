"""Fingerprints of documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``RUN`` words is hashed, and of each window of ``WINDOW``
neighbouring hashes the smallest is kept, of equal ones the rightmost. Two texts
that share ``RUN + WINDOW - 1`` words in a row therefore share a hash, and the
positions kept with the hashes say where. Only built-in expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from biblio_spark.llm.column_tools import let, word_run_hashes, words_of

RUN = 3
WINDOW = 4


def _winnowed(hashes: Column, window: int) -> Column:
    """(hash, position) of the hashes that are the rightmost smallest of some window."""

    def kept(i: Column) -> Column:
        own = F.get(hashes, i)
        left, right = [F.lit(True)], [F.lit(True)]
        for k in range(1, window):
            left.append(left[-1] & F.coalesce(F.get(hashes, i - k) >= own, F.lit(False)))
            right.append(right[-1] & F.coalesce(F.get(hashes, i + k) > own, F.lit(False)))
        return reduce(Column.__or__, [left[k] & right[window - 1 - k] for k in range(window)])

    chosen = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), kept)
    few = F.slice(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), (-i).alias("back")))), 1, 1)
    return F.when(F.size(hashes) >= window, F.transform(chosen, lambda i: F.struct(F.get(hashes, i).alias("hash"), i.alias("position")))).otherwise(
        F.transform(few, lambda e: F.struct(e["hash"].alias("hash"), (-e["back"]).alias("position")))
    )


def fingerprint(text: Column, run: int = RUN, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of (hash, position), positions counted in words from 0.

    A text starts with ``run`` - 1 empty words, so that short texts have hashes
    for their beginnings too. A null text or one without words has an empty
    fingerprint.
    """
    words = F.transform(words_of(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))
    padded = let(words, lambda h: F.when(F.size(h) > 0, F.concat(F.array_repeat(F.lit(0).cast("bigint"), run - 1), h)).otherwise(h))
    return let(let(padded, lambda h: word_run_hashes(h, run)), lambda hashes: _winnowed(hashes, window))


def likeness(first: Column, second: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have; 1 for two empty ones."""
    shared = F.size(F.array_intersect(first["hash"], second["hash"]))
    return let(F.size(F.array_union(first["hash"], second["hash"])), lambda all_: F.when(all_ == 0, 1.0).otherwise(shared / all_))


def written(prints: Column) -> Column:
    """A fingerprint as text: ``hash@position`` with hexadecimal hashes, joined by spaces."""
    return F.array_join(F.transform(prints, lambda e: F.concat(F.lower(F.hex(e["hash"])), F.lit("@"), e["position"].cast("string"))), " ")

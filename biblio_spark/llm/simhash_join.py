"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits, chained.

A fingerprint bit is set if most of the text's word shingles have it set in
their hash, so similar texts differ in few bits. Fingerprints are searched in a
hierarchy of masked bit patterns, after the HA-index of Tang et al. (2015):

- An upper node is a mask and the bits that its fingerprints share under it.
  Splitting the free bits into one part more than bits may differ puts every
  linked pair below at least one common node. Nodes that are too crowded for one
  task are split again by their free bits, so a node never holds more.
- Below an upper node fingerprints are sorted by their rank in the Gray code,
  which puts those with few different bits side by side. Neighbours are gathered
  in nodes that keep the bits they share. A search adds up the differences on its
  way down and leaves out a node with all it holds once they are too many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from biblio_spark.llm.components import connected_components
from biblio_spark.llm.row_results import quoted, with_results

HASH_SEED = 42
BITS = 64
# Most fingerprints below one upper node before it is split by its free bits.
CROWD = 20_000
# With so few free bits a node holds at most 4,096 fingerprints and is never split.
FEW_BITS = 12
FANOUT = 8
# Fingerprints searched at a time.
SEARCHED = 2048


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of the text's shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, and only ASCII white space splits
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED))
    counts, total = np.zeros(BITS, np.int64), 0
    while len(part := np.fromiter(islice(hashes, 1 << 16), "<u8")):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, shingle_words: int = 3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``simhash``, a long that holds the 64 bits. Texts without words, null ones too, have 0."""

    def compute(columns: list[pa.Array]) -> list[pa.Array]:
        prints = [simhash(t, shingle_words) for t in columns[0].cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return with_results(docs, [text], T.StructType([T.StructField("simhash", T.LongType())]), compute, keep)


def _bits(mask: int) -> Column:
    """The 64 bits as a long, which has a sign."""
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def split_free_bits(mask: int, parts: int) -> list[int]:
    """``mask`` with one part of its free bits added, for each of ``parts`` parts."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(free[len(free) * i // parts : len(free) * (i + 1) // parts]) for i in range(parts)]


def upper_nodes(prints: DataFrame, max_apart: int, crowd: int = CROWD) -> DataFrame:
    """(simhash, mask, pattern): each fingerprint below its upper nodes. Pairs up to ``max_apart`` bits apart share one."""
    masks, crowded, settled = [0], prints.select("simhash", _bits(0).alias("mask")), []
    while True:
        finer = {m: split_free_bits(m, max_apart + 1) for m in masks}
        masks = sorted({m for found in finer.values() for m in found})
        table = F.create_map(*[x for m, found in finer.items() for x in (_bits(m), F.array(*map(_bits, found)))])
        nodes = crowded.select("simhash", F.explode(F.element_at(table, F.col("mask"))).alias("mask"))
        nodes = nodes.withColumn("pattern", F.col("simhash").bitwiseAND(F.col("mask")))
        too_full = nodes.groupBy("mask", "pattern").count().where(F.col("count") > crowd).select("mask", "pattern").checkpoint()
        if BITS - masks[0].bit_count() <= FEW_BITS or too_full.isEmpty():
            for other in settled:
                nodes = nodes.union(other)
            return nodes
        settled.append(nodes.join(too_full, ["mask", "pattern"], "left_anti").select(nodes.columns))
        crowded = nodes.join(too_full, ["mask", "pattern"], "left_semi").select("simhash", "mask")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Groups of fingerprints, each a tree of nodes that keep the bits shared below them.

    ``groups`` must ascend, and fingerprints ascend by Gray rank within a group.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray) -> None:
        self.prints = prints
        # Of each level from the leaves up: shared mask, pattern, first child, end of children, end of leaves.
        n = np.arange(len(prints))
        self.levels = [(np.full(len(prints), ~np.uint64(0)), prints, n, n + 1, n + 1)]
        while True:
            first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            if len(first) == len(groups):
                break
            place = np.arange(len(groups)) - np.repeat(first, np.diff(np.r_[first, len(groups)]))
            start = np.flatnonzero(place % FANOUT == 0)
            end = np.r_[start[1:], len(groups)]
            mask, pattern, _, _, leaves = self.levels[-1]
            ones = np.bitwise_and.reduceat(pattern, start)
            shared = ones | np.bitwise_and.reduceat(mask & ~pattern, start)
            self.levels.append((shared, ones, start, end, leaves[end - 1]))
            groups = groups[start]
        self.top = np.searchsorted(self.levels[-1][4], n, side="right")

    def pairs(self, max_apart: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of fingerprints of one group that differ in at most ``max_apart`` bits, each pair once."""
        for low in range(0, len(self.prints), SEARCHED):
            asked = np.arange(low, min(low + SEARCHED, len(self.prints)))
            node, apart = self.top[asked], np.zeros(len(asked), np.uint8)
            for above, below in zip(self.levels[:0:-1], self.levels[-2::-1], strict=True):
                children = above[3][node] - above[2][node]
                asked, apart, parent = (np.repeat(x, children) for x in (asked, apart, node))
                node = above[2][parent] + np.arange(len(parent)) - np.repeat(np.cumsum(children) - children, children)
                fresh = below[0][node] & ~above[0][parent]
                apart = apart + np.bitwise_count((self.prints[asked] ^ below[1][node]) & fresh)
                left = (apart <= max_apart) & (below[4][node] > asked)
                asked, apart, node = asked[left], apart[left], node[left]
            other = node > asked
            yield asked[other], node[other]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives each linked pair the same root, the smallest position that either side reaches."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _whole_nodes(batches: Iterable[pa.RecordBatch], least: int = 1 << 15) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of consecutive rows, always with all rows of a node."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]).view(np.uint64))
        if sum(h.shape[1] for h in held) < least:
            continue
        rows = np.concatenate(held, axis=1)
        node = rows[1:]
        last = np.flatnonzero((node[:, 1:] != node[:, :-1]).any(axis=0))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield tuple(rows[:, :cut])
        held = [rows[:, cut:]]
    if held:
        yield tuple(np.concatenate(held, axis=1))


def linked_prints(nodes: DataFrame, max_apart: int) -> DataFrame:
    """(a, b): links that join all fingerprints up to ``max_apart`` bits apart, at most one for each fingerprint and node."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, masks, patterns in _whole_nodes(batches):
            rows = np.stack([masks, patterns, gray_rank(prints), prints])[:, np.lexsort((gray_rank(prints), patterns, masks))]
            rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)]]  # two ways to split may lead to one node
            prints, group = rows[3], np.cumsum(np.r_[False, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            shared = np.bincount(group)[group] > 1
            prints, root = prints[shared], np.arange(shared.sum())
            if not len(prints):
                continue
            for a, b in GrayIndex(group[shared], prints).pairs(max_apart):
                _unite(root, a, b)
            found = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (prints[root[found]], prints[found])], names=["a", "b"])

    dealt = nodes.select("simhash", "mask", "pattern").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    return dealt.mapInArrow(search, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_apart: int = 2, id_col: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """(id, simhash, component_id): for every document the smallest id that links reach, its own included.

    Documents link if their fingerprints differ in at most ``max_apart`` bits;
    equal fingerprints always do, those of texts without words too. A document
    without an id links others but never names a group (a group of only such
    documents has none). Repeated rows each get a row. The work after
    fingerprinting is on distinct fingerprints, so copies cost nothing.
    """
    prints = with_simhash(docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text")), shingle_words, keep=["id"]).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("first")).checkpoint()
    links = connected_components(linked_prints(upper_nodes(distinct, max_apart, crowd), max_apart))
    grouped = distinct.join(links.withColumnRenamed("node", "simhash"), "simhash", "left")
    grouped = grouped.select("simhash", "first", F.coalesce("component", "simhash").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("simhash", "component_id"), "simhash").select("id", "simhash", "component_id")

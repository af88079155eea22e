"""Hard negatives for training embeddings: items of another label that score nearly as high as a positive.

For each anchor and each of its positives (the best-scoring items of its own
label), the best items of other labels are taken whose score lies in a window
below the positive's. Scores are inner products of components in whole units.

The search scans vertically, after BOND (de Vries et al., 2002): items lie in
blocks with one array for each dimension. An anchor reads a block's dimensions
by its own descending magnitude and keeps a range for each item's score: what has
been read, plus the least and the most that the other dimensions can add. Items
whose range can't matter any more leave the scan; what is left at the end has its
exact score. Every anchor meets every block, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblio_spark.llm.row_results import quoted

# Items with a larger component take no part: beyond it scores would no longer be exact in a double.
LARGEST_COMPONENT = 2.0**20
BLOCK_ITEMS = 8192
# Dimensions read between two looks at the candidates.
STEP = 8
POSITIVES = "array<struct<id: long, score: long>>"

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ItemBlock:
    """Items as one array for each dimension, with the smallest and largest component of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.dimensions = ids, labels, np.ascontiguousarray(vectors.T)
        self.least, self.most = vectors.min(axis=0), vectors.max(axis=0)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that ``keep`` leaves, and their scores. It gets the lowest and highest score each can still have."""
        width = min(len(anchor), len(self.dimensions))  # a missing component counts as zero
        order = np.argsort(-np.abs(anchor[:width]), kind="stable")
        ends = np.stack([anchor[order] * self.least[order], anchor[order] * self.most[order]])
        ends.sort(axis=0)
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        scores = np.zeros(len(candidates))
        for start in range(0, max(width, 1), STEP):
            read = order[start : start + STEP]
            scores += anchor[read] @ self.dimensions[np.ix_(read, candidates)]
            low, high = rest[:, min(start + STEP, width)]
            left = keep(scores + low, scores + high)
            candidates, scores = candidates[left], scores[left]
        return candidates, scores


def _nth_best(scores: np.ndarray, n: int) -> float:
    return np.partition(scores, -n)[-n] if len(scores) >= n else -np.inf


def best_of_label(block: ItemBlock, anchor_id: int, label: int, anchor: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``n`` best items with the anchor's label, the anchor left out."""
    own = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
    found, scores = block.scan(anchor, own, lambda low, high: high >= _nth_best(low, n))
    best = np.lexsort((block.ids[found], -scores))[:n]
    return found[best], scores[best]


def best_in_windows(block: ItemBlock, label: int, anchor: np.ndarray, positives: np.ndarray, n: int, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score, the ``n`` best items of other labels from ``percent`` per cent of it up to it."""
    windows = [(-(-percent * p // 100), p) for p in positives]
    open_windows = {(bottom, top) for bottom, top in windows if bottom <= top}

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        left = np.zeros(len(low), bool)
        for bottom, top in open_windows:
            possible = (high >= bottom) & (low <= top)
            certain = low[(low >= bottom) & (high <= top)]
            left |= possible & (high >= _nth_best(certain, n))
        return left

    found, scores = block.scan(anchor, np.flatnonzero(block.labels != label), keep)
    out = []
    for bottom, top in windows:
        inside = np.flatnonzero((scores >= bottom) & (scores <= top))
        best = inside[np.lexsort((block.ids[found[inside]], -scores[inside]))[:n]]
        out.append((found[best], scores[best]))
    return out


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _met(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[ItemBlock, pa.RecordBatch]]:
    """Each block with the anchors that follow its items."""
    held: list[pa.RecordBatch] = []
    number, block = None, None
    for batch in batches:
        blocks, anchors = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (anchors[1:] != anchors[:-1])]) if len(blocks) else []
        for start, end in zip(starts, [*starts[1:], len(blocks)], strict=True):
            part = batch.slice(start, end - start)
            if blocks[start] != number:
                number, block, held = blocks[start], None, []
            if not anchors[start]:
                held.append(part)
                continue
            if block is None and held:
                items = pa.Table.from_batches(held).combine_chunks()
                block, held = ItemBlock(items["id"].to_numpy(), items["label"].to_numpy(), _matrix(items["vector"].combine_chunks())), []
            if block is not None:
                yield block, part


def _scan(items: DataFrame, anchors: DataFrame, blocks: int, search: Callable[[ItemBlock, dict], list[tuple]], schema: str) -> DataFrame:
    """``search(block, anchor)`` for every anchor and every block of items. Blocks are even, as items go by the hash of their id."""
    placed = items.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("anchor"), "id", "label", "vector", F.lit(None).cast(POSITIVES).alias("positives"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("anchor"), "id", "label", "vector", "positives")
    dealt = placed.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "anchor")
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _met(batches):
            rows: list[tuple] = []
            for i, vector in enumerate(_matrix(part["vector"])):
                rows += search(block, {"id": part["id"][i].as_py(), "label": part["label"][i].as_py(), "vector": vector, "positives": part["positives"][i].as_py()})
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return dealt.mapInArrow(run, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: float = 256,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the anchors that ``is_anchor`` marks.

    A component counts as ``floor(scale * component)``. An anchor's positives are
    its ``positives`` best-scoring other items of its label. For each, the
    ``negatives`` best items of other labels are returned, ranked from 1, whose
    score is at least ``percent`` per cent of the positive's and not above it; a
    positive without any gives no row. Ties go to the smaller id.

    Items without id, label or vector, with a missing or infinite component or
    one beyond LARGEST_COMPONENT in whole units take no part. Of rows with one id
    the one with the smallest label and vector counts. Shorter vectors count as
    ending in zeros.
    """
    named = vectors.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(label)).cast("long").alias("label"), F.col(quoted(vector)).alias("vector"), is_anchor.alias("is_anchor"))
    unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) > LARGEST_COMPONENT))
    fit = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~unfit)
    units = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    items = fit.groupBy("id").agg(F.min(F.struct("label", units.alias("vector"), "is_anchor")).alias("item")).select("id", "item.*").checkpoint()
    blocks = max(1, -(-items.count() // block_items))
    anchors = items.where("is_anchor")

    def own(block: ItemBlock, a: dict) -> list[tuple]:
        found, scores = best_of_label(block, a["id"], a["label"], a["vector"], positives)
        return [(a["id"], *x) for x in zip(block.ids[found].tolist(), scores.astype(np.int64).tolist(), strict=True)]

    def other(block: ItemBlock, a: dict) -> list[tuple]:
        known = a["positives"]
        near = best_in_windows(block, a["label"], a["vector"], np.array([p["score"] for p in known]), negatives, percent)
        return [(a["id"], p["id"], p["score"], i, s) for p, (at, scores) in zip(known, near, strict=True) for i, s in zip(block.ids[at].tolist(), scores.astype(np.int64).tolist(), strict=True)]

    near = _scan(items, anchors.select("id", "label", "vector", F.lit(None).cast(POSITIVES).alias("positives")), blocks, own, "anchor_id long, id long, score long")
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= positives)
    known = best.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = anchors.join(known, anchors["id"] == known["anchor_id"]).select("id", "label", "vector", "positives")
    found = _scan(items, asked, blocks, other, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")

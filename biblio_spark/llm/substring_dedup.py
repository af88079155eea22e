"""Removal of long passages that an earlier document already has.

Every document is matched against suffix automata of the documents before it.
One automaton of everything would not fit anywhere, so the reference text is
cut into shards by content, and a document only meets the shards that can hold
a match:

1. Each window of ``min_words`` words names an anchor, the smallest hash among
   its short word runs. Equal windows name equal anchors wherever they stand.
   Neighbouring windows with one anchor form a region, about half again as long
   as a window.
2. A region that occurs word for word in an earlier document is removed whole;
   only its first occurrence goes on. Copies and the inside of shared passages
   end here, by an aggregation that is combined before its shuffle.
3. First occurrences that share an anchor with a different region form a shard.
   The shard's regions stream past its automaton in document order: matching
   statistics give the longest earlier match ending at each word, matches of at
   least ``min_words`` words are removed, then the region joins the automaton.
4. An anchor with more different regions than one task should hold (the edge of
   a passage that very many documents quote) is resolved by aggregating the
   first document of each of its windows instead. Both ways give the same spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblio_spark.llm.row_results import quoted, with_results
from biblio_spark.llm.word_hashes import WordSlice, hashed_words, prefix_sums, runs

MIN_WORDS = 50
ANCHOR_WORDS = 8
SHARD_REGIONS = 5_000


class SuffixAutomaton:
    """All runs of words of the texts added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _new(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The part of ``target`` that ``state`` reaches directly, as a state of its own."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._new(self.length[last] + 1, {}, 0), last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[int], min_words: int) -> list[tuple[int, int]]:
        """Maximal spans [start, end) covered by known runs of at least ``min_words`` words."""
        spans: list[tuple[int, int]] = []
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= min_words:
                start = end - length
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans


def _regions(words: WordSlice, min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor, hash and [start, end) of every region of a slice of texts."""
    anchor_words = min(ANCHOR_WORDS, min_words)
    total, sums = len(words.hashes), prefix_sums(words.hashes)
    if total < min_words:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    at = np.arange(total - anchor_words + 1)
    smallest, covered, width = runs(sums, at, at + anchor_words), 1, min_words - anchor_words + 1
    while covered < width:  # smallest of 1, 2, 4, ... neighbours
        step = min(covered, width - covered)
        smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        covered += step
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    starts = np.flatnonzero(text[: total - min_words + 1] == text[min_words - 1 :])
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    anchor, owner = smallest[starts], text[starts]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
    last = np.r_[first[1:], len(starts)] - 1
    begin, end = starts[first], starts[last] + min_words
    return owner[first], anchor[first].view(np.int64), runs(sums, begin, end).view(np.int64), begin, end


def _distinct(owner: np.ndarray, region: np.ndarray) -> np.ndarray:
    """Positions of the first of equal regions of one text."""
    order = np.lexsort((region, owner))
    new = np.r_[True, (np.diff(owner[order]) != 0) | (np.diff(region[order]) != 0)] if len(order) else np.empty(0, bool)
    return order[new]


def document_regions(documents: DataFrame, min_words: int) -> DataFrame:
    """(id, anchor, region): the different regions of every document."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("id", "anchor", "region")])

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for words in hashed_words(batch.column(1)):
                owner, anchor, region, _, _ = _regions(words, min_words)
                keep = _distinct(owner, region)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(words.first_text + owner[keep])), pa.array(anchor[keep]), pa.array(region[keep])], names=schema.names
                )

    return documents.mapInArrow(run, schema)


def _open_regions(documents: DataFrame, open_marks: DataFrame, min_words: int) -> DataFrame:
    """(id, anchor, region, size, words): the words of first occurrences that share an anchor with other regions."""
    schema = T.StructType(
        [*[T.StructField(c, T.LongType()) for c in ("id", "anchor", "region", "size")], T.StructField("words", T.ArrayType(T.LongType()))]
    )

    def run(batches):
        for batch in batches:
            ids, wanted = batch.column(0).to_pylist(), batch.column(2)
            for words in hashed_words(batch.column(1)):
                owner, anchor, region, begin, end = _regions(words, min_words)
                marks = [{m["region"]: m["size"] for m in of_text} for of_text in wanted.slice(words.first_text, len(words)).to_pylist()]
                out = [i for i in _distinct(owner, region).tolist() if int(region[i]) in marks[owner[i]]]
                hashes = words.hashes.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[words.first_text + int(owner[i])] for i in out], pa.int64()),
                        pa.array(anchor[out]) if out else pa.array([], pa.int64()),
                        pa.array(region[out]) if out else pa.array([], pa.int64()),
                        pa.array([marks[owner[i]][int(region[i])] for i in out], pa.int64()),
                        pa.array([hashes[begin[i] : end[i]] for i in out], pa.list_(pa.int64())),
                    ],
                    names=schema.names,
                )

    return documents.join(open_marks, "id").select("id", "text", "regions").mapInArrow(run, schema)


SPANS = T.StructType([T.StructField(c, T.LongType()) for c in ("id", "region", "start", "end")])


def _automaton_spans(open_regions: DataFrame, min_words: int) -> DataFrame:
    """Earlier matches inside each region, one shard after the other in every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, document, waiting = None, SuffixAutomaton(), None, []
        for batch in batches:
            found = []
            for anchor, doc, region, words in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True):
                if anchor != shard:
                    shard, automaton, document, waiting = anchor, SuffixAutomaton(), doc, []
                elif doc != document:  # a document's own regions are no reference for itself
                    for earlier in waiting:
                        automaton.add(earlier)
                    document, waiting = doc, []
                found += [(doc, region, start, end) for start, end in automaton.matches(words, min_words)]
                waiting.append(words)
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=SPANS.names)

    columns = ["anchor", "id", "region", "words"]
    return open_regions.select(*columns).repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(run, SPANS)


def _window_spans(open_regions: DataFrame, min_words: int) -> DataFrame:
    """The same spans from the first document of every window, for anchors too frequent for one task."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("id", "region", "start", "window")])

    def run(batches):
        for batch in batches:
            for doc, region, words in zip(*[batch.column(i).to_pylist() for i in range(2)], batch.column(2), strict=True):
                at = np.arange(len(words) - min_words + 1)
                window = runs(prefix_sums(np.array(words.as_py(), np.int64).view(np.uint64)), at, at + min_words).view(np.int64)
                same = [np.full(len(at), value, np.int64) for value in (doc, region)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*same, at, window)], names=schema.names)

    windows = open_regions.select("id", "region", "words").mapInArrow(run, schema)
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return windows.join(first, "window").where("first < id").select("id", "region", "start", (F.col("start") + min_words).alias("end"))


def repeated_regions(documents: DataFrame, min_words: int = MIN_WORDS, shard_regions: int = SHARD_REGIONS) -> DataFrame:
    """(id, spans): for each document with earlier matches, the regions that hold them and the matching part of each.

    ``documents`` has the columns ``id`` (long) and ``text``. A region that is
    a match from end to end has the span 0 to -1.
    """
    regions = document_regions(documents, min_words)
    first = regions.groupBy("region", "anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shards = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("size"), F.min("first").alias("low"), F.max("first").alias("high"))
    shards = shards.where("low < high").select("anchor", "size")
    marks = first.join(shards, "anchor", "left").where("first < last or size is not null").drop("anchor").checkpoint()
    copies = regions.join(marks.where("first < last").select("region", "first"), "region").where("first < id")
    shared = marks.where("size is not null")
    wanted = shared.groupBy(F.col("first").alias("id")).agg(F.collect_list(F.struct("region", "size")).alias("regions"))
    open_regions = _open_regions(documents, wanted, min_words).checkpoint()
    spans = (
        copies.select("id", "region", F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("end"))
        .union(_automaton_spans(open_regions.where(F.col("size") <= shard_regions), min_words))
        .union(_window_spans(open_regions.where(F.col("size") > shard_regions), min_words))
    )
    return spans.groupBy("id").agg(F.collect_list(F.struct("region", "start", "end")).alias("spans"))


def _removed_words(words: WordSlice, spans: list[list[dict] | None], min_words: int) -> np.ndarray:
    """Flags of the words of a slice that lie in a match."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    owner, _, region, begin, end = _regions(words, min_words)
    edges = np.searchsorted(owner, np.arange(len(words) + 1))
    for text, marks in enumerate(spans):
        if not marks:
            continue
        places: dict[int, list[int]] = {}
        for i in range(edges[text], edges[text + 1]):
            places.setdefault(int(region[i]), []).append(i)
        for mark in marks:
            for i in places.get(mark["region"], ()):
                change[begin[i] + mark["start"]] += 1
                change[begin[i] + mark["end"] if mark["end"] >= 0 else end[i]] -= 1
    return np.cumsum(change[:-1]) > 0


def _kept_text(words: WordSlice, text: int, removed: np.ndarray) -> bytes:
    """A text without its removed words and the white space after each of them."""
    low, high = words.bounds[text], words.bounds[text + 1]
    edges = np.flatnonzero(np.diff(np.r_[False, removed[low:high], False])).reshape(-1, 2) + low
    data, at, out = words.data, int(words.edges[text]), []
    for start, end in edges.tolist():
        out.append(data[at : words.starts[start]].tobytes())
        at = int(words.starts[end]) if end < high else int(words.edges[text + 1])
    out.append(data[at : words.edges[text + 1]].tobytes())
    return b"".join(out)


COUNTS = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    keep: list[str] | None = None,
    return_text: bool = True,
    shard_regions: int = SHARD_REGIONS,
) -> DataFrame:
    """``documents`` without the words covered by a window of ``min_words`` words that a smaller id also has.

    Adds ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words
    joined by one space) to the columns ``keep``; with ``return_text`` the text
    column holds what is left, white space included. Matches are judged on the
    texts as given. Repeats inside one document stay, as do rows that share an
    id, and rows without an id neither lose nor provide passages. Null texts
    have no words and stay null.
    """
    names = list(documents.columns if keep is None else keep)
    row = F.struct(*[F.col(quoted(c)).alias(c) for c in names])
    packed = documents.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).alias("text"), row.alias("row"))
    spans = repeated_regions(packed.select("id", "text"), min_words, shard_regions)

    def compute(columns):
        texts, marks = columns
        counts, removed_counts, digests, kept_texts = [], [], [], []
        for words in hashed_words(texts):
            removed = _removed_words(words, marks.slice(words.first_text, len(words)).to_pylist(), min_words)
            for text in range(len(words)):
                low, high = words.bounds[text], words.bounds[text + 1]
                kept = _kept_text(words, text, removed)
                counts.append(int(high - low))
                removed_counts.append(int(removed[low:high].sum()))
                digests.append(hashlib.sha256(b" ".join(kept.split())).hexdigest())
                if return_text:
                    kept_texts.append(kept if texts[words.first_text + text].is_valid else None)
        out = [pa.array(counts, pa.int64()), pa.array(removed_counts, pa.int64()), pa.array(digests, pa.string())]
        return [*out, pa.array(kept_texts, pa.binary()).cast(pa.string())] if return_text else out

    outputs = T.StructType([*COUNTS, *[T.StructField("kept text", T.StringType())] * return_text])
    done = with_results(packed.join(spans, "id", "left"), ["text", "spans"], outputs, compute, ["row"])
    columns = {c: F.col("row")[c] for c in names} | {f.name: F.col(f.name) for f in COUNTS}
    if return_text:
        columns[text_column] = F.col("kept text")
    return done.select(*[column.alias(name) for name, column in columns.items()])

"""Packing documents into training sequences without changing their order.

Documents follow each other as one stream of tokens, and the only choice is
where to cut it. A sequence is at most ``size`` tokens and is padded to that
size, except when its length is a power of two. A cut between documents is
free, one between sentences costs a little and one inside a sentence more. The
cheapest cuts are found by dynamic programming:

    cost(j) = penalty(j) + min over i within size of cost(i) + size - (j - i)

What depends on i alone sits in a monotone queue, so each possible cut is
handled in constant time.

Every task packs the documents it reads, in blocks of bounded length. The end of
a block is cut into powers of two, so it needs no padding either.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblio_spark.llm.row_results import quoted
from biblio_spark.llm.vocabulary import load_vocabulary
from biblio_spark.llm.word_memory import WordMemory

SIZE = 2048
END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 4.0
INSIDE_PENALTY = 48.0
SHORT_PENALTY = 24.0
LONGEST_UNCUT = 64
BLOCK_TOKENS = 1_000_000

PIECES = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
)


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Ends of the sequences of a block: the cheapest choice among ``positions`` (ascending, last: the block's end).

    Neighbouring positions are at most ``size`` apart. What follows the last
    chosen position is shorter than ``size`` and cut into powers of two.
    """
    at, penalty = [0, *positions.tolist()], [0.0, *penalties.tolist()]
    key, came_from, queue = [0.0], [0], deque([0])
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0]] < end - size:
            queue.popleft()
        came_from.append(queue[0])
        key_j = key[queue[0]] + size + penalty[j]  # cost(j) + position(j)
        key.append(key_j)
        while queue and key[queue[-1]] >= key_j:
            queue.pop()
        queue.append(j)
    total, j = at[-1], len(at) - 1
    last, best = j, key[j] - total
    while j > 0 and total - at[j - 1] < size:
        j -= 1
        cost = key[j] - at[j] + SHORT_PENALTY * (total - at[j]).bit_count()
        if cost < best:
            last, best = j, cost
    cuts, rest, j = [], total - at[last], last
    while j:
        cuts.append(at[j])
        j = came_from[j]
    cuts.reverse()
    end = at[last]
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            end += 1 << bit
            cuts.append(end)
    return cuts


def _pack_block(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all pieces of a block (cut at sequence and document ends) and the ends of its sequences."""
    penalties = np.full(len(ids) + 1, np.inf)
    penalties[np.flatnonzero(sentence_end[ids]) + 1] = SENTENCE_PENALTY
    penalties[doc_ends] = 0.0
    positions = np.flatnonzero(penalties < np.inf)
    longest = min(LONGEST_UNCUT, size)
    before = np.r_[0, positions[:-1]]
    for start, end in zip(before[positions - before > longest].tolist(), positions[positions - before > longest].tolist(), strict=True):
        penalties[np.arange(start + longest, end, longest)] = INSIDE_PENALTY
    positions = np.flatnonzero(penalties < np.inf)
    cuts = np.array(choose_cuts(positions, penalties[positions], size), np.int64)
    return np.union1d(np.r_[0, cuts[:-1]], np.r_[0, doc_ends[:-1]]), cuts


def pack_documents(
    documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", size: int = SIZE, return_ids: bool = False
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and a checksum of its ids.

    Every document ends with the id 1; a null or empty text is that id alone.
    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. ``return_ids`` adds the ids themselves. Repeated rows are packed
    as often as they occur.
    """
    schema = T.StructType([*PIECES.fields, *[T.StructField("ids", T.ArrayType(T.IntegerType()))] * return_ids])

    def pieces(doc_ids: list, texts: list[bytes], sentence_end: np.ndarray, first_sequence: int) -> tuple[pa.RecordBatch, int]:
        data = b"".join(texts)
        ids, doc_ends = np.frombuffer(data, np.uint32), np.cumsum([len(t) // 4 for t in texts])
        starts, cuts = _pack_block(ids, doc_ends, sentence_end, size)
        ends = np.r_[starts[1:], len(ids)]
        doc, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right")
        doc_starts, sequence_starts = np.r_[0, doc_ends[:-1]], np.r_[0, cuts[:-1]]
        view = memoryview(data)
        columns = [
            pa.array(doc_ids, pa.int64()).take(pa.array(doc)),
            pa.array(starts - doc_starts[doc]),
            pa.array(ends - starts),
            pa.array([zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.int64()),
            pa.array((doc_ends - doc_starts)[doc]),
            pa.array(first_sequence + sequence),
            pa.array(starts - sequence_starts[sequence]),
        ]
        if return_ids:
            offsets = pa.array(np.r_[starts, len(ids)].astype(np.int32))
            columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, names=schema.names), first_sequence + len(cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sentence_end = _word_ids(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], np.uint32).tobytes()
        sequence, doc_ids, texts, tokens = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.results(batch.column(1)), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                tokens += len(ids) // 4 + 1
                if tokens >= BLOCK_TOKENS:
                    out, sequence = pieces(doc_ids, texts, sentence_end, sequence)
                    yield out
                    doc_ids, texts, tokens = [], [], 0
        if texts:
            yield pieces(doc_ids, texts, sentence_end, sequence)[0]

    return documents.select(F.col(quoted(id_column)).cast("long"), F.col(quoted(text_column))).mapInArrow(run, schema)


# Workers keep these words between tasks, next to what other jobs load into them.
REMEMBERED_WORDS = 100_000
_WORDS: dict[str, tuple[WordMemory, np.ndarray]] = {}


def _word_ids(path: str) -> tuple[WordMemory, np.ndarray]:
    if path not in _WORDS:
        vocabulary = load_vocabulary(path)
        memory = WordMemory(lambda part: np.array(vocabulary.ids(part), np.uint32).tobytes(), REMEMBERED_WORDS)
        _WORDS[path] = memory, vocabulary.ending_with(b".!?\n")
    return _WORDS[path]

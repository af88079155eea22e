"""Toxicity scores from the nearest labelled examples.

Documents become TF-IDF vectors over all words of the labelled examples, and over
the beginnings of these words, which inflected and compound forms share. A word
weighs more the more its documents are labelled unlike the rest. The examples,
clean and toxic, sit in an inverted index; the cosine with every example that
shares a word is computed, none is skipped.

The examples vote with their similarity as weight. Votes are calibrated with the
examples themselves, each scored without its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblio_spark.llm.row_results import in_slices, quoted, with_results

MAX_EXAMPLES = 8_000
BEGINNING = 4  # letters
COMMON_SHARE = 1 / 16  # words in more of the examples have a weight stored for each example
STEPS = 4_000  # weights are multiples of 1/STEPS: products of whole numbers add up exactly in single precision, in any order
TEXTS_AT_ONCE = 64
NEIGHBOURS = 25
THRESHOLD = 0.3
PRIOR_WEIGHT = 1.0

WORD = re.compile(r"[^\W\d_]+")
Known = tuple[np.ndarray, np.ndarray]  # numbers of words, and how often each occurs


def count_words(text: str | None) -> dict[str, int]:
    """How often each word, and each beginning of words, occurs in a text. A short word is its own beginning."""
    words = WORD.findall((text or "").lower())
    counts = Counter(map(itemgetter(slice(BEGINNING)), words))
    counts.update([word for word in words if len(word) > BEGINNING])
    return counts


@dataclass
class ExampleIndex:
    """Labelled examples as an inverted index.

    Words are numbered from the most common on. ``common`` has the weights of the
    first ones in every example. Any other word has a posting list, the part of
    ``holders`` and ``weights`` between its entry in ``starts`` and the next.
    """

    numbers: dict[str, int]
    strength: np.ndarray
    common: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    def cosines(self, texts: list[Known]) -> np.ndarray:
        """The cosine of each text with every example; all 0 if none of its words tells anything."""
        often, found = np.zeros((len(texts), len(self.common)), np.float32), np.zeros((len(texts), len(self.ids)))
        for i, (words, counts) in enumerate(texts):
            values = (1.0 + np.log(counts)) * self.strength[words]
            values = np.rint(values * (STEPS / (np.sqrt((values**2).sum()) or 1.0)))
            common = words < len(self.common)
            often[i, words[common]] = values[common]
            rare, values = words[~common] - len(self.common), values[~common]
            first = self.starts[rare]
            sizes = self.starts[rare + 1] - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found[i] = np.bincount(self.holders[at], self.weights[at] * np.repeat(values, sizes), len(self.ids))
        return (found + often @ self.common) / STEPS**2

    def nearest(self, texts: list[Known], are_examples: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``NEIGHBOURS`` examples with the largest cosine above 0, and those cosines.

        Ties go to the earlier example. If the texts are the examples themselves, in
        order, each is left out of its own neighbours.
        """
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            for i, cosines in enumerate(self.cosines(texts[start : start + TEXTS_AT_ONCE]), start):
                if are_examples:
                    cosines[i] = 0
                least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0
                found = np.flatnonzero((cosines > 0) & (cosines >= least))
                found = found[np.argsort(-cosines[found], kind="stable")][:NEIGHBOURS]
                yield found, cosines[found]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples, weighted by similarity; the overall share counts like one near example."""
        return float((cosines @ self.labels[found] + PRIOR_WEIGHT * self.prior) / (cosines.sum() + PRIOR_WEIGHT))

    def calibrated(self, vote: float) -> float:
        vote = min(max(vote, 1e-4), 1 - 1e-4)
        return float(1 / (1 + np.exp(-(self.slope * np.log(vote / (1 - vote)) + self.shift))))

    def known(self, text: str | None) -> Known:
        """The words of a text that the examples have, by number, and how often each occurs."""
        counts = count_words(text)
        numbers = np.fromiter(map(self.numbers.get, counts, repeat(-1)), np.int64, len(counts))
        return numbers[numbers >= 0], np.fromiter(counts.values(), np.int64, len(counts))[numbers >= 0]

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """The score of each text and the ids of the examples behind it, nearest first."""
        for found, cosines in self.nearest([self.known(text) for text in texts]):
            yield self.calibrated(self.vote(found, cosines)), self.ids[found].tolist()


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How unlike the rest the documents with a word are labelled: the log-likelihood ratio, from document counts by label."""
    total, ratio = n_toxic + n_clean, np.zeros(len(toxic))
    for with_word, of_label in ((toxic, n_toxic), (clean, n_clean)):
        for seen, of_all in ((with_word, toxic + clean), (of_label - with_word, total - toxic - clean)):
            some = seen > 0
            ratio[some] += 2 * seen[some] * np.log(seen[some] * total / (of_all[some] * of_label))
    return np.maximum(np.round(ratio, 9), 0)


def _counted_words(columns: list[pa.Array]) -> list[pa.Array]:
    """The words of each text and how often they occur. Counts of a few texts at a time are held as Python objects."""
    words, counts = [pa.array([], pa.list_(pa.string()))], [pa.array([], pa.list_(pa.int64()))]
    for texts in in_slices(columns[0], TEXTS_AT_ONCE):
        found = [count_words(text) for text in texts]
        words.append(pa.array([list(f) for f in found], pa.list_(pa.string())))
        counts.append(pa.array([list(f.values()) for f in found], pa.list_(pa.int64())))
    return [pa.concat_arrays(words), pa.concat_arrays(counts)]


def train_index(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index at most ``max_examples`` labelled documents, those with the smallest hashes of their ids.

    ``labels`` has the columns doc_id and toxic (0 or 1); rows without either are
    left out. Only labels, and texts of labelled documents, are learned from.
    Equal texts with equal labels count once as evidence on a word.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    docs = documents.select(F.col(quoted(id_column)).cast("long").alias("doc_id"), F.col(quoted(text_column)).alias("text"))
    examples = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").withColumn("hash", F.xxhash64("text"))
    schema = T.StructType([T.StructField("words", T.ArrayType(T.StringType())), T.StructField("counts", T.ArrayType(T.LongType()))])
    rows = with_results(examples, ["text"], schema, _counted_words, ["doc_id", "toxic", "hash"]).toArrow()  # at most max_examples documents
    rows = rows.sort_by([("doc_id", "ascending"), ("hash", "ascending")]).combine_chunks()
    index = _index(rows)
    del rows
    pa.default_memory_pool().release_unused()  # Arrow would keep what the examples took for as long as the session lives
    return index


def _index(rows: pa.Table) -> ExampleIndex:
    """The index of examples with the columns doc_id, toxic, hash, words and counts."""
    ids, labels, hashes = (rows[name].to_numpy() for name in ("doc_id", "toxic", "hash"))
    n = len(ids)
    example = np.repeat(np.arange(n), pc.list_value_length(rows["words"]).to_numpy().astype(np.int64))
    coded = pa.concat_arrays(pc.list_flatten(rows["words"]).chunks or [pa.array([], pa.string())]).dictionary_encode()
    names, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    counts = pc.list_flatten(rows["counts"]).to_numpy()

    in_examples = np.bincount(word, minlength=len(names))
    order = np.argsort(-in_examples, kind="stable")
    number = np.empty(len(names), np.int64)
    number[order] = np.arange(len(names))
    word, in_examples = number[word], in_examples[order]

    once = np.zeros(n, bool)
    once[np.unique(np.stack([hashes, labels.astype(np.int64)]), axis=1, return_index=True)[1]] = True
    by_label = [np.bincount(word[(once & (labels == label))[example]], minlength=len(names)) for label in (1, 0)]
    evidence = _evidence(*by_label, *(int((once & (labels == label)).sum()) for label in (1, 0)))
    strength = (np.log((1 + n) / (1 + in_examples)) + 1) * np.sqrt(evidence)

    weights = (1.0 + np.log(counts)) * strength[word]
    lengths = np.sqrt(np.bincount(example, weights**2, n))
    weights = np.rint(weights * (STEPS / np.where(lengths > 0, lengths, 1.0))[example]).astype(np.float32)
    n_common = int((in_examples > COMMON_SHARE * n).sum())
    common, often = np.zeros((n_common, n), np.float32), word < n_common
    common[word[often], example[often]] = weights[often]
    rare = np.flatnonzero(~often)
    rare = rare[np.argsort(word[rare], kind="stable")]
    starts = np.r_[0, np.cumsum(in_examples[n_common:])]
    numbers = {names[old]: new for new, old in enumerate(order.tolist())}
    index = ExampleIndex(numbers, strength, common, starts, example[rare].astype(np.int32), weights[rare], labels.astype(float), ids, (labels.sum() + 1) / (n + 2))
    if n:
        ends = np.searchsorted(example, np.arange(n + 1))
        _calibrate(index, [(word[a:b], counts[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)])
    return index


def _calibrate(index: ExampleIndex, examples: list[Known]) -> None:
    """Fit score = sigmoid(slope * logit(vote) + shift) on the examples, each without its own vote."""
    votes = np.clip([index.vote(*near) for near in index.nearest(examples, are_examples=True)], 1e-4, 1 - 1e-4)
    x = np.stack([np.log(votes / (1 - votes)), np.ones(len(votes))], 1)
    theta = np.array([1.0, 0.0])
    for _ in range(25):  # Newton steps with a light pull towards the votes as they are
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (p - index.labels) + (theta - [1.0, 0.0])
        theta = theta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
    if theta[0] > 0:
        index.slope, index.shift = theta.tolist()


SCORED = T.StructType(
    [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), T.StructField("evidence", T.ArrayType(T.LongType()))]
)


def score_toxicity(documents: DataFrame, index: ExampleIndex, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with a score from 0 to 1, the prediction at 0.3 and the ids of the nearest examples.

    Null texts, and texts without a word of the examples, get the score of a document
    about which nothing is known, and no evidence. Repeated rows score alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)  # the words of at most MAX_EXAMPLES documents

    def compute(columns):
        scored = [result for texts in in_slices(columns[0]) for result in shared.value.scores(texts)]
        scores = [score for score, _ in scored]
        predicted = [int(score >= THRESHOLD) for score in scores]
        return [pa.array(scores, pa.float64()), pa.array(predicted, pa.int32()), pa.array([ids for _, ids in scored], pa.list_(pa.int64()))]

    return with_results(documents, [text_column], SCORED, compute, keep)

"""Finding credentials in texts.

Three fixed rules find what announces itself: values assigned to a telling name,
access key ids and long hexadecimal strings. Strings without such a context are
judged by two character Markov models, one of random strings and one of ordinary
identifiers and words: a string that random text explains far better is taken
for a secret. So is a stretch of a longer string, such as a key at the end of a
path; the shorter it is, the clearer each of its characters must speak. Both models are trained on a bounded sample of the documents, with
the matches of the fixed rules as labelled random strings and other words of
eight characters or more as ordinary ones. Words that mix letters and digits are
left out of these: secrets not labelled yet would be among them.

Spans are (kind, start, end) in characters, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblio_spark.llm.row_results import in_slices, quoted, with_results

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
SEPARATOR = re.compile(r"[+/_=-]")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
MIXED = re.compile(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SAMPLE_DOCUMENTS = 5_000
# Uniform counts that each model starts with. Labelled random strings know few alphabets, so theirs weigh more.
RANDOM_PRIOR, ORDINARY_PRIOR = 20.0, 0.1
MIN_RATIO = 0.5  # log-likelihood ratio per character, in nats
MIN_WHOLE = 20  # characters from which that ratio alone decides on a whole string
SHORTEST = 12
MIN_EVIDENCE = 15.0  # nats by which a stretch must exceed MIN_RATIO in all; ordinary words stay below 10

Span = tuple[int, int, str]


def rule_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed rules' matches; matches of one kind never overlap."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _codes(string: str) -> np.ndarray:
    return _CODE[np.frombuffer(string.encode("ascii"), np.uint8)]


_CODE = np.zeros(128, np.intp)
_CODE[list(ALPHABET.encode())] = np.arange(len(ALPHABET))


def other_strings(text: str, rules: list[Span], pattern: re.Pattern = LONG) -> Iterator[re.Match]:
    """Strings of ``pattern`` outside the fixed rules' matches, which come in order."""
    passed, reached = 0, 0  # rule matches that begin before the string ends, and how far they reach
    for match in pattern.finditer(text):
        while passed < len(rules) and rules[passed][0] < match.end():
            reached = max(reached, rules[passed][1])
            passed += 1
        if reached <= match.start():
            yield match


def _pair_counts(strings: list[str]) -> np.ndarray:
    counts = np.zeros((len(ALPHABET), len(ALPHABET)), np.int64)
    for string in strings:
        codes = _codes(string)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


def train_models(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of every pair of characters.

    Learned from at most ``sample`` documents, those with the smallest hashes of
    their ids, so the sample does not depend on how the table is stored. Smoothing
    makes the models uniform where there is nothing to learn from.
    """
    docs = documents.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(text_column)).alias("text"))
    chosen = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct()
    schema = T.StructType([T.StructField("random", T.BooleanType()), T.StructField("pair", T.IntegerType()), T.StructField("n", T.LongType())])

    def run(batches):
        for batch in batches:
            strings: dict[bool, list[str]] = {True: [], False: []}
            for text in chain.from_iterable(in_slices(batch.column(0))):
                rules = rule_spans(text or "")
                strings[True] += [s for start, end, _ in rules for s in re.findall(r"[A-Za-z0-9+/_=-]{12,}", text[start:end])]
                strings[False] += [match[0] for match in other_strings(text or "", rules, WORD) if not MIXED.search(match[0])]
            for random, found in strings.items():
                counts = _pair_counts(found).ravel()
                pairs = np.flatnonzero(counts)
                columns = [pa.array([random] * len(pairs), pa.bool_()), pa.array(pairs, pa.int32()), pa.array(counts[pairs])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    counted = docs.join(F.broadcast(chosen), "id").select("text").mapInArrow(run, schema).groupBy("random", "pair").agg(F.sum("n").alias("n"))
    models = np.repeat([[ORDINARY_PRIOR], [RANDOM_PRIOR]], len(ALPHABET) ** 2, axis=1)
    for row in counted.collect():  # at most two counts for each pair of characters
        models[int(row["random"]), row["pair"]] += row["n"]
    models = models.reshape(2, len(ALPHABET), -1)
    models /= models.sum(axis=2, keepdims=True)
    return np.log(models[1] / models[0])


def random_parts(string: str, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> list[tuple[int, int]]:
    """(start, end) of what looks random in a string: all of it, or stretches widened to the separators around them."""
    codes = _codes(string)
    each = ratios[codes[:-1], codes[1:]]
    if len(string) >= MIN_WHOLE and each.mean() >= min_ratio:
        return [(0, len(string))]
    gains = each - min_ratio
    if gains[gains > 0].sum() < MIN_EVIDENCE:
        return []
    stretches, start, end, total, best = [], 0, 0, 0.0, 0.0
    for i, gain in enumerate([*gains.tolist(), -np.inf]):
        total += gain
        if total > best:
            end, best = i + 1, total
        elif total <= 0 or total < best - MIN_EVIDENCE:
            if best >= MIN_EVIDENCE:
                stretches.append((start, end))
            start, total, best = i + 1, 0.0, 0.0
    borders = [-1, *[m.start() for m in SEPARATOR.finditer(string)], len(string)] if stretches else []
    parts: list[tuple[int, int]] = []
    for first, last in stretches:
        start, end = borders[bisect_right(borders, first) - 1] + 1, borders[bisect_left(borders, last)]
        if end - start >= SHORTEST and (not parts or start >= parts[-1][1]):
            parts.append((start, end))
    return parts


def all_spans(text: str, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed rules, and those with the strings that the models take for random."""
    rules = rule_spans(text)
    found = []
    for match in other_strings(text, rules):
        found += [(match.start() + start, match.start() + end, "random") for start, end in random_parts(match[0], ratios, min_ratio)]
    return rules, sorted(rules + found, key=lambda span: (span[0], KINDS.index(span[2])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by ``[secret]``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


FOUND = T.StructType(
    [
        *[T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS[:3]],
        T.StructField("base_sha256", T.StringType()),
        T.StructField("spans", T.StringType()),
    ]
)


def find_secrets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE_DOCUMENTS, keep: list[str] | None = None
) -> DataFrame:
    """``documents`` with the secrets of every whole text: counts per fixed rule, a digest of their spans, all spans.

    A null or empty text has none. Repeated rows give repeated results.
    """
    ratios = train_models(documents, id_column, text_column, sample)

    def compute(columns):
        rows = []
        for text in chain.from_iterable(in_slices(columns[0])):
            rules, spans = all_spans(text or "", ratios)
            kinds = [kind for _, _, kind in rules]
            rows.append((*[kinds.count(k) for k in KINDS[:3]], hashlib.sha256(written(rules).encode()).hexdigest(), written(spans)))
        types = [pa.int64()] * 3 + [pa.string()] * 2
        return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]

    return with_results(documents, [text_column], FOUND, compute, keep)


def redact_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``documents`` with every secret in the text column replaced by ``[secret]``; null texts stay null."""
    ratios = train_models(documents, id_column, text_column, sample)

    def compute(columns):
        texts = chain.from_iterable(in_slices(columns[0]))
        return [pa.array((t if t is None else redact(t, all_spans(t, ratios)[1]) for t in texts), pa.string())]

    done = with_results(documents, [text_column], T.StructType([T.StructField(text_column, T.StringType())]), compute)
    return done.select(*[F.col(quoted(c)) for c in documents.columns])

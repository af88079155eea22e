"""Token counts of the sections of texts.

Tokenising each section on its own would count other tokens than training sees,
since merges do not stop at section borders. So every text is encoded once, as a
whole, and its tokens are attributed to sections by their character spans. A
token that crosses a border counts for the section in which its first character
lies; a token inside a character counts where that character does.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from biblio_spark.llm.row_results import with_results
from biblio_spark.llm.vocabulary import load_vocabulary
from biblio_spark.llm.word_memory import WordMemory

COUNTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("section_tokens", T.ArrayType(T.LongType()))])


def _steps(vocabulary, part: str) -> bytes:
    """For each token of a part: twice the characters that begin in it, plus one if it begins inside a character."""
    steps = []
    for token in map(vocabulary.bytes_of.__getitem__, vocabulary.ids(part)):
        begun = sum(byte & 0xC0 != 0x80 for byte in token)
        steps.append(2 * begun + (token[0] & 0xC0 == 0x80))
    return np.array(steps, np.uint16).tobytes()


def _line_spans(text: str) -> np.ndarray:
    """[start, end) of every line, each with its line feed, so that the lines make up the whole text."""
    ends = np.fromiter(accumulate(len(line) + 1 for line in text.split("\n")), np.int64)
    ends[-1] -= 1
    return np.stack([np.r_[0, ends[:-1]], ends], 1)


_WORDS: dict[str, WordMemory] = {}


def _word_steps(path: str) -> WordMemory:
    if path not in _WORDS:
        vocabulary = load_vocabulary(path)
        _WORDS[path] = WordMemory(lambda part: _steps(vocabulary, part))
    return _WORDS[path]


def count_section_tokens(
    documents: DataFrame, tokenizer_path: str, text: str = "text", sections: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """``documents`` with the tokens of each whole text and of each of its sections.

    ``sections`` names a column of (start, end) structs in characters; sections
    may leave gaps, overlap or nest. Without it, the lines of a text are its
    sections and their counts add up to the text's. A null or empty text has no
    tokens, and one section if its lines are counted; null sections count as none.
    """

    def compute(columns):
        texts = columns[0]
        spans = columns[1].to_pylist() if sections else map(_line_spans, texts.fill_null("").to_pylist())
        totals, counts = [], []
        for steps, of_text in zip(_word_steps(tokenizer_path).results(texts), spans, strict=True):
            values = np.frombuffer(steps, np.uint16).astype(np.int64)
            begun = values >> 1
            starts = np.cumsum(begun) - begun - (values & 1)
            if sections:
                of_text = np.array([tuple(s.values())[:2] for s in of_text or ()], np.int64).reshape(-1, 2)
            low, high = np.searchsorted(starts, of_text[:, 0]), np.searchsorted(starts, of_text[:, 1])
            totals.append(len(starts))
            counts.append(np.maximum(high - low, 0))
        return [pa.array(totals, pa.int64()), pa.array(counts, pa.list_(pa.int64()))]

    return with_results(documents, [text, *([sections] if sections else [])], COUNTS, compute, keep)

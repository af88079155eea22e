"""Cutting texts into words that tokenise on their own, and remembering each word's result.

The split pattern of byte-level vocabularies never lets a piece run across a
space that is followed by a visible character, so the parts between such
spaces can be tokenised one by one. Most words of a corpus repeat, which makes
looking a result up far cheaper than computing it again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Unicode white space; Python's own \s also counts the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# A space inside or at the end of a longer run of white space is no boundary.
INNER_SPACE = rf"[{SPACE}] (?:[{SPACE}]|\z)"
BOUNDARY_SPACE = re.compile(rf"(?<=[^{SPACE}]) | (?=[^{SPACE}])")

MAX_WORDS = 500_000
LONGEST_REMEMBERED = 100
ROWS_AT_ONCE = 2_000

def pieces(part: str) -> list[str]:
    """The pieces of a part of a text, as the vocabulary's split pattern cuts them."""
    if part[:1] == " ":  # most words are letters, or letters and one sign: no need for the pattern
        if part[1:].isalpha():
            return [part]
        if part[-1] in ".,;:!?" and part[1:-1].isalpha():
            return [part[:-1], part[-1]]
    return SPLIT.findall(part)


class WordMemory:
    """Byte strings that ``compute`` gives for the words of texts, joined for each text.

    ``compute`` gets a word with the space before it (the first word of a text
    has none). Words are looked up once per slice of a batch. The memory has a
    newer and an older half; when the newer one is full it replaces the older
    one, so frequent words stay and a worker's size is bounded however many
    different words a corpus has.
    """

    def __init__(self, compute: Callable[[str], bytes], max_words: int = MAX_WORDS):
        self.compute, self.max_words = compute, max_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def results(self, texts: pa.Array) -> Iterator[bytes]:
        """One joined result per text, in order. Null texts count as empty."""
        texts = texts.fill_null("")
        for at in range(0, len(texts), ROWS_AT_ONCE):
            yield from self._slice(texts.slice(at, ROWS_AT_ONCE))

    def _slice(self, texts: pa.Array) -> Iterator[bytes]:
        unclear = pc.match_substring_regex(texts, INNER_SPACE).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(texts, " ")
        if unclear.any():
            split = [BOUNDARY_SPACE.split(texts[int(i)].as_py()) for i in np.flatnonzero(unclear)]
            order = np.arange(len(texts))
            order[unclear] = len(texts) + np.arange(len(split))
            lists = pa.concat_arrays([lists, pa.array(split, lists.type)]).take(pa.array(order))
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        joined = pa.array(self._lookup(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
        data = memoryview(joined.buffers()[2] or b"")
        firsts = words.dictionary.take(words.indices.take(pa.array(starts[:-1]))).to_pylist()
        for first, start, stop in zip(firsts, ends[starts[:-1] + 1].tolist(), ends[starts[1:]].tolist(), strict=True):
            yield self.compute(first) + data[start:stop]

    def _lookup(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.max_words:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        found = list(map(known.get, words))
        for at in [i for i, result in enumerate(found) if result is None]:
            word = words[at]
            found[at] = older.get(word) or self.compute(" " + word)
            if len(word) <= LONGEST_REMEMBERED:
                known[word] = found[at]
        return found

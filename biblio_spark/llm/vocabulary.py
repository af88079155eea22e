"""Token ids of words under a byte-level BPE tokenizer file (``tokenizers`` JSON format)."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

from biblio_spark.llm.word_memory import SPLIT

# Printable bytes stand for themselves in the file; the others, in order, for the code points from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _byte_of() -> dict[str, int]:
    others = [b for b in range(256) if b not in PRINTABLE]
    return {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The vocabulary of a tokenizer file, without its special tokens (their strings are ordinary text)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        byte_of = _byte_of()
        self.ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.bytes_of = {i: token for token, i in self.ranks.items()}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT.pattern, mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, part: str) -> list[int]:
        return self.encoding.encode_ordinary(part)

    def ending_with(self, signs: bytes) -> np.ndarray:
        """For every id, whether its token ends with one of these bytes."""
        flags = np.zeros(max(self.bytes_of) + 1, bool)
        flags[[i for i, token in self.bytes_of.items() if token[-1] in signs]] = True
        return flags


_LOADED: dict[str, Vocabulary] = {}


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = Vocabulary(path)
    return _LOADED[path]

"""Byte-level BPE encoding and decoding of whole texts.

Encoding. A text is first cut into pieces by the vocabulary's split pattern;
merges never cross pieces. The merge table is then run as a finite-state
transducer over the bytes of a piece. Its exact states would be far too many
to list, so states are determinised when a text first reaches them and reused
from then on.

Why that is possible: a token sequence is what the merges produce exactly if
every two neighbours in it would stay apart when merged on their own. So each
prefix of a piece has one encoding, and its last token is the one vocabulary
entry ending there that may follow the encoding of what precedes it. A state
holds the hypotheses still open (a vocabulary entry begun but not finished,
and the tokens before it that are not certain yet). Tokens on which all
hypotheses agree can no longer change and are emitted: the lookahead is
bounded by the longest vocabulary entry.

Decoding. Token bytes are streamed through a small UTF-8 state machine that
holds back the bytes of an unfinished character, so output can be read while
tokens still arrive.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from biblio_spark.llm.row_results import with_results
from biblio_spark.llm.word_memory import WordMemory, pieces

MAX_STATES = 400_000
ROOT = 0
NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file (base64 token, space, id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merge table: how each token was built and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][byte]
            self.token_at[node] = rank
        self._edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._apart: dict[tuple[int, int], bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes ``token``: merge its bytes until two are left."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                raise ValueError(f"the merges cannot build the token {token!r}")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Every part that stood at one edge (0 left, 1 right) of a token while it was built, with the rank that ended it."""
        found = self._edges.get((token, side))
        if found is None:
            part, ended, found = self.bytes_of[token], NEVER, []
            while True:
                found.append((part, ended))
                if len(part) == 1:
                    break
                ended, part = self.ranks[part], self.halves(part)[side]
            self._edges[token, side] = found
        return found

    def apart(self, left: int, right: int) -> bool:
        """True if no merge joins the two tokens: each merge across the border comes too late for one of its parts.

        Of equal merges the leftmost is done first, so across the border a tie
        is lost against the left token and won against the right one.
        """
        known = self._apart.get((left, right))
        if known is None:
            get = self.ranks.get
            known = not any(
                (rank := get(a + b)) is not None and rank < a_ended and rank <= b_ended
                for a, a_ended in self.edge(left, 1)
                for b, b_ended in self.edge(right, 0)
            )
            self._apart[left, right] = known
        return known


class Transducer:
    """Bytes of one piece in, tokens out. States appear when first reached.

    A state is a dictionary from the next byte to (next state, token that ends
    with this byte). Its meaning is the set of open hypotheses: a vocabulary
    entry begun but not finished, and the token before it.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self.length_of = {rank: len(token) for token, rank in merges.ranks.items()}
        self._clear()

    def _clear(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.meaning: dict[int, tuple] = {}
        self.start = self._state(((ROOT, None),))

    def _state(self, meaning: tuple) -> dict:
        state = self.states.get(meaning)
        if state is None:
            state = self.states[meaning] = {}
            self.meaning[id(state)] = meaning
        return state

    def _step(self, state: dict, byte: int) -> tuple[dict, int]:
        """Determinise one transition: advance every hypothesis and find the token that ends here."""
        merges, still_open, ended = self.merges, [], None
        for node, before in self.meaning[id(state)]:
            node = merges.children[node].get(byte)
            if node is None:
                continue
            token = merges.token_at[node]
            if token is not None and ended is None and (before is None or merges.apart(before, token)):
                ended = token
            if merges.children[node]:
                still_open.append((node, before))
        if ended is None:
            raise ValueError("the vocabulary lacks a single byte")
        state[byte] = move = (self._state((*still_open, (ROOT, ended))), ended)
        return move

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of a piece: read back along the tokens found to end at each of its bytes.

        A token is certain once no open hypothesis began before its end, which
        is at most the longest vocabulary entry later. Pieces end long before
        reading back in parts would pay.
        """
        if len(self.states) > MAX_STATES:
            self._clear()
        state, ends = self.start, []
        for byte in piece:
            move = state.get(byte)
            state, token = move if move is not None else self._step(state, byte)
            ends.append(token)
        at, length_of, tokens = len(ends), self.length_of, []
        while at:
            token = ends[at - 1]
            tokens.append(token)
            at -= length_of[token]
        tokens.reverse()
        return tokens


class TextEncoder:
    """Encodes texts to decimal ids joined by spaces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(Merges(ranks))
        self.words = WordMemory(self._ids)

    def _ids(self, part: str) -> bytes:
        encode = self.transducer.encode
        return "".join([f" {token}" for piece in pieces(part) for token in encode(piece.encode())]).encode()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text. A null text has none, like an empty one."""
        return (joined[1:] for joined in self.words.results(texts))


class Utf8Stream:
    """Turns byte chunks into text, holding back an unfinished character until its bytes arrive."""

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(4, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a lead byte says how many bytes its character has
                needs = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                cut -= back if needs > back else 0
                break
            if byte < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


def decode_stream(ids: Iterable[bytes], bytes_of: dict[bytes, bytes], chunk: int = 1 << 16) -> Iterator[str]:
    """Text of a stream of ids (decimal byte strings), given out chunk by chunk."""
    ids = list(ids)
    stream = Utf8Stream()
    for at in range(0, len(ids), chunk):
        yield stream.feed(b"".join([bytes_of[i] for i in ids[at : at + chunk]]))
    yield stream.close()


_ENCODERS: dict[str, tuple[TextEncoder, dict[bytes, bytes]]] = {}


def worker_encoder(path: str) -> tuple[TextEncoder, dict[bytes, bytes]]:
    """The encoder and the decoding table of a rank file, built once per Python worker."""
    if path not in _ENCODERS:
        ranks = read_ranks(path)
        _ENCODERS[path] = TextEncoder(ranks), {b"%d" % rank: token for token, rank in ranks.items()}
    return _ENCODERS[path]


ENCODED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def encode_texts(documents: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with an ``ids`` column: the tokens of every whole text as decimal ids joined by spaces.

    A null text counts as empty and gives an empty string.
    """

    def compute(columns):
        encoder, _ = worker_encoder(ranks_path)
        return [pa.array(list(encoder.encode(columns[0])), pa.binary()).cast(pa.string())]

    return with_results(documents, [text], T.StructType([T.StructField("ids", T.StringType())]), compute, keep)


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with a ``decoded`` column: the text its ids stand for. Null ids give an empty text."""

    def compute(columns):
        _, bytes_of = worker_encoder(ranks_path)
        ids = columns[0].cast(pa.binary()).to_pylist()
        return [pa.array(["".join(decode_stream(i.split(b" ") if i else [], bytes_of)) for i in ids], pa.string())]

    return with_results(encoded, [ids], T.StructType([T.StructField("decoded", T.StringType())]), compute, keep)


def round_trip_digests(documents: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Token count and digests of the ids and of the bytes decoded from them, without shipping the ids themselves.

    Null and empty texts have no token; both digests are then those of nothing.
    """

    def compute(columns):
        encoder, bytes_of = worker_encoder(ranks_path)
        counts, encoded, decoded = [], [], []
        for joined in encoder.encode(columns[0]):
            ids = joined.split(b" ") if joined else []
            digest = hashlib.sha256()
            for part in decode_stream(ids, bytes_of):
                digest.update(part.encode())
            counts.append(len(ids))
            encoded.append(hashlib.sha256(joined).hexdigest())
            decoded.append(digest.hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

    return with_results(documents, [text], ENCODED, compute, keep)

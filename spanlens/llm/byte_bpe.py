"""Byte-level BPE encoding and decoding with an Aho-Corasick automaton.

A sequence of tokens is the one that BPE merging gives exactly when each adjacent
pair is what merging gives for the pair's own bytes. So a piece is encoded from left
to right with the longest token that fits its predecessor; where none fits, the last
token is taken back and its end is never tried again. Pair checks and pieces are
remembered, and the time is linear in the length of a piece.
"""

from __future__ import annotations

import base64
import hashlib
import re
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.words import release_memory, sliced

MEMO_ENTRIES = 300_000
# White space of the split pattern (the Unicode property White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def _category(first: str) -> str:
    """Character class body of all code points whose general category starts with ``first``."""
    inside = [unicodedata.category(chr(c)).startswith(first) for c in range(0x110000)] + [False]
    edges = [c for c in range(0x110001) if inside[c] != (c > 0 and inside[c - 1])]
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """Contractions; words, numbers and symbols, each with one leading space; white space."""
    letter, number = _category("L"), _category("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
                      f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class _Memo(dict):
    """Results of a function of one value; starts anew when full."""

    def __init__(self, function, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.function, self.entries = function, entries

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.entries:
            self.clear()
        if len(key) < 200:
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for ranks in the text format ``base64(token) rank``."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.matcher.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.matcher.make_automaton()
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens[r] for r in sorted(self.tokens)), np.uint8)
        self.split = lru_cache(maxsize=None)(self._split)
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        self.piece = _Memo(self._encode_piece)
        self.spaced = _Memo(self._encode_spaced)
        self.gap = re.compile(f" (?=[^{SPACE}])")

    def _split(self, rank: int) -> tuple[int, int]:
        """The two tokens whose merge gives a token of several bytes."""
        data = self.tokens[rank]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends with just these two.

        Merges are undone from the latest back. The pair fails if, at any of these
        states, a merge across the border would have come before the one undone.
        """
        tokens, limit = self.tokens, len(self.ranks) + 1
        while True:
            if self.ranks.get(tokens[left] + tokens[right], limit) < limit:
                return False
            wide_left, wide_right = len(tokens[left]) > 1, len(tokens[right]) > 1
            if wide_left and (left > right or not wide_right):
                limit, left = left, self.split(left)[1]
            elif wide_right:
                # Of equal merges the leftmost comes first, here the one across the border.
                limit, right = right + 1, self.split(right)[0]
            else:
                return True

    def encode_piece(self, data: bytes) -> list[int]:
        """Ranks of one piece of a text."""
        if data in self.ranks:
            return [self.ranks[data]]
        starts: list[list[tuple[int, int]]] = [[] for _ in data]
        for last, (before, rank) in self.matcher.iter(data.decode("latin-1")):
            starts[last - before].append((last + 1, rank))
        # starts[i]: the tokens at i, longest last; each is tried once at most.
        dead = bytearray(len(data) + 1)
        ends, found, at = [], [], 0
        while at < len(data):
            options = starts[at]
            while options:
                end, rank = options.pop()
                if not dead[end] and (not found or self.fits(found[-1], rank)):
                    ends.append(at)
                    found.append(rank)
                    at = end
                    break
            else:
                dead[at] = 1
                at = ends.pop()
                found.pop()
        return found

    def _encode_piece(self, piece: str) -> bytes:
        return np.array(self.encode_piece(piece.encode()), "<u4").tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.piece.__getitem__, split_pattern().findall(chunk)))

    def _encode_spaced(self, chunk: str) -> bytes:
        """Ids of a chunk with a space before it."""
        first, *rest = split_pattern().findall(" " + chunk)
        if not rest:
            return self._encode_piece(first)
        return self.spaced[first[1:]] + b"".join(map(self.piece.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        A space before a visible character always starts a piece, so the text is cut
        there and each word is looked up with its space.
        """
        first, *rest = self.gap.split(text)
        return self._encode_chunk(first) + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' bytes, one after another."""
        ranks = np.frombuffer(ids, "<u4")
        lengths = self.lengths[ranks]
        shift = self.offsets[ranks] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, the digests of ids and decoded bytes, and ``token_ids``.

    ``ranks`` is the content of a rank file, a few hundred kilobytes. Null counts as
    the empty text, which has no tokens. Each text is decoded again from its ids, so
    ``decoded_sha256`` is the digest of the UTF-8 text if and only if the round trip
    is exact. ``token_ids`` (array of int) is left out without ``keep_ids``. Columns of
    these names in the input are replaced; all others pass through.
    """
    own = ["n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * keep_ids]
    docs = docs.drop(*own)
    kinds = [F.lit(0).cast("long"), F.lit(""), F.lit(""), F.array().cast("array<int>")]
    schema = docs.select("*", *(k.alias(n) for k, n in zip(kinds, own))).schema
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        bpe = ByteBpe(shared.value)
        for batch in sliced(batches):
            ids = [bpe.encode(t or "") for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            columns = [pa.array([len(x) // 4 for x in ids], pa.int64()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                       pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string())]
            if keep_ids:
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *own])
        # The memo tables would stay in the worker, whatever it does next.
        del bpe
        release_memory()

    return docs.mapInArrow(run, schema)

"""Byte-level BPE encoding and decoding with a given rank file.

A text is split into pieces on its code points' classes. The distinct pieces of
a batch are encoded together: pieces of similar length form a padded matrix of
token ids, and in each round every row merges its leftmost pair of lowest rank.
Pairs are looked up in a hash table, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from binscope.llm.hash_table import HashTable

#: Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
OTHER, SPACE, LETTER, NUMBER = range(4)

NEVER = np.iinfo(np.int32).max
LONG_PIECE = 512
KNOWN_PIECES = 200_000
TOGETHER = 1_000_000


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def piece_ends(text: str) -> np.ndarray:
    r"""0 and the ends, in UTF-8 bytes, of the pieces that are encoded separately.

    Pieces are split as by this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    if not text:
        return np.zeros(1, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kind = _classes()[points]
    start = np.ones(len(points) + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    # The last white space before a word is a piece of its own, or joins the word if it is a plain space.
    after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE)) + 1
    start[after - 1] = True
    start[after] = points[after - 1] != 32
    # An apostrophe that begins a piece takes one of the endings s, t, m, d, re, ve, ll with it.
    quote = np.flatnonzero((points[:-1] == 39) & start[:-2])
    if len(quote):
        one = points[quote + 1]
        two = np.append(points, 0)[quote + 2]
        pair = (np.isin(one, (114, 118)) & (two == 101)) | ((one == 108) & (two == 108))
        short = np.isin(one, (115, 116, 109, 100))
        quote, length = quote[short | pair], np.where(short, 1, 2)[short | pair]
        start[quote + 1] = False
        start[quote + 1 + length] = True
    ends = np.flatnonzero(start)
    if points.max() < 0x80:
        return ends
    width = 1 + (points >= 0x80).view(np.uint8) + (points >= 0x800) + (points >= 0x10000)
    return np.r_[0, np.cumsum(width, dtype=np.int64)][ends]


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.width = max(ranks.values(), default=0) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            ranks[token[:cut]] * self.width + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = HashTable(np.fromiter(pairs, np.int64, len(pairs)))
        self.merged = np.append(np.fromiter(pairs.values(), np.int32, len(pairs)), NEVER)  # the last is for pairs not found
        tokens = [b""] * self.width
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([0, *map(len, tokens)])
        self.forget()

    def forget(self) -> None:
        """Begin with no known pieces: piece i of ``index`` has the ids from ends[i] to ends[i + 1]."""
        self.index: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank, which is also the id, of each merged pair; NEVER where a pair has none or is padding."""
        keys = left.astype(np.int64) * self.width + right
        return self.merged[self.pairs.find(np.where((left < 0) | (right < 0), -1, keys))]

    def merge_matrix(self, pieces: list[bytes]) -> np.ndarray:
        """A row of token ids, padded with -1, for each of some pieces of similar length."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(sizes.max())
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        out = np.full_like(ids, -1)
        while ranks.shape[1]:
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            on = lowest != NEVER
            if not on.all():
                out[rows[~on], : ids.shape[1]] = ids[~on]
                ids, ranks, rows, best, lowest = (x[on] for x in (ids, ranks, rows, best, lowest))
            if not len(rows):
                break
            at = np.arange(len(rows))
            ids[at, best] = lowest
            ids = ids[np.arange(ids.shape[1]) != best[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != best[:, None]].reshape(len(rows), -1)
            for left in (best - 1, best):
                ok = (left >= 0) & (left < ranks.shape[1])
                ranks[at[ok], left[ok]] = self.pair_ranks(ids[at[ok], left[ok]], ids[at[ok], left[ok] + 1])
        out[rows, : ids.shape[1]] = ids
        return out

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Token ids of one long piece; a queue of pairs keeps the work near its length."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(r, i) for i, r in enumerate(self.pair_ranks(ids[:-1], ids[1:]).tolist()) if r != NEVER]
        heapq.heapify(queue)
        ids, parts, ranks = ids.tolist(), [piece[i : i + 1] for i in range(len(piece))], self.ranks
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(ids) or ranks.get(parts[i] + parts[j]) != rank:
                continue
            ids[i], parts[i], parts[j] = rank, parts[i] + parts[j], b""
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(ids) and (r := ranks.get(parts[a] + parts[after[a]])) is not None:
                    heapq.heappush(queue, (r, a))
        return np.array([t for t, p in zip(ids, parts) if p], np.int32)

    def learn_pieces(self, raw: list[bytes]) -> None:
        """Encode distinct pieces and remember their token ids."""
        whole = np.fromiter((self.ranks.get(r, -1) for r in raw), np.int32, len(raw))
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        known, long = np.flatnonzero(whole >= 0), np.flatnonzero((whole < 0) & (lengths > LONG_PIECE))
        rest = np.flatnonzero((whole < 0) & (lengths <= LONG_PIECE))
        rest = rest[np.argsort(lengths[rest], kind="stable")]
        bucket = np.where(lengths[rest] <= 16, lengths[rest], 16 + np.ceil(np.log2(lengths[rest])).astype(np.int64))
        order, ids, sizes = [known, long], [whole[known]], [np.ones(len(known), np.int64)]
        found = [self.merge_long(raw[i]) for i in long]
        ids += found
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        for group in np.split(rest, np.flatnonzero(np.diff(bucket)) + 1):
            step = (1 << 20) // (int(lengths[group].max(initial=0)) + 1)
            for at in range(0, len(group), step):
                matrix = self.merge_matrix([raw[i] for i in group[at : at + step]])
                order.append(group[at : at + step])
                ids.append(matrix[matrix >= 0])
                sizes.append((matrix >= 0).sum(axis=1))
        self.index.update(zip((raw[i] for i in np.concatenate(order)), range(len(self.index), len(self.index) + len(raw))))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of each text; texts of about ``TOGETHER`` characters share their distinct pieces."""
        held: list[bytes] = []
        ends: list[np.ndarray] = []
        size = 0
        for text in texts:
            held.append(text.encode("utf-8", "surrogatepass"))
            ends.append(piece_ends(text))
            size += len(held[-1])
            if size >= TOGETHER:
                yield from self._ids(held, ends)
                held, ends, size = [], [], 0
        if held:
            yield from self._ids(held, ends)

    def _ids(self, texts: list[bytes], ends: list[np.ndarray]) -> list[np.ndarray]:
        if len(self.index) > KNOWN_PIECES:
            self.forget()
        begins = np.cumsum([0, *map(len, texts)])
        offsets = np.concatenate([[0], *(e[1:] + at for e, at in zip(ends, begins))]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]
        pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if new := [p for p in distinct if p not in self.index]:
            self.learn_pieces(new)
        which = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        first, sizes = self.ends[which], self.ends[which + 1] - self.ends[which]
        last = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(first - last[:-1], sizes) + np.arange(last[-1])]
        return np.split(ids, last[np.cumsum([len(e) - 1 for e in ends])[:-1]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of token ids; ids outside the vocabulary have none."""
        first, sizes = self.token_ends[ids], self.token_ends[ids + 1] - self.token_ends[ids]
        last = np.cumsum(sizes)
        return self.token_bytes[np.repeat(first - last + sizes, sizes) + np.arange(sizes.sum())].tobytes()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks in a file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


@lru_cache(2)
def _pairs(content: bytes) -> BytePairs:
    return BytePairs(read_ranks(content))


def codec(rank_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """(encode, decode) for the vocabulary in ``rank_file``, a path that the driver can read.

    encode turns a text column into an array of int, without special tokens; a
    null or empty text has none. decode turns ids back into bytes; null ids
    give null.
    """
    with open(rank_file, "rb") as f:
        content = SparkContext.getOrCreate().broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = _pairs(content.value)
        ids = list(pairs.encode_all(t.as_py() or "" for t in texts))
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        pairs = _pairs(content.value)
        return pa.array([pairs.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.binary())

    return encode, decode

"""Token counts of texts under a byte-pair vocabulary, without making token ids.

A text is split into pieces, and each distinct piece is merged once: its bytes
are a linked list of symbols, a heap holds the ranks of neighbouring pairs, and
the lowest rank is popped and merged until no pair is left. Every merge makes
one symbol fewer, so a piece has as many tokens as it has bytes minus merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a byte-level vocabulary splits a text; pairs are merged only inside a piece.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_PIECES = 1_000_000
LONGEST_KNOWN = 64
PAIR_BITS = 32
GONE = 1 << PAIR_BITS - 1  # a symbol that no pair has


def _shown_bytes() -> list[str]:
    """The character that stands for each byte in a vocabulary file: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounts(dict):
    """Number of tokens by piece, filled as pieces are asked for.

    Symbols are numbers: a pair of them is looked up as ``left << PAIR_BITS | right``.
    """

    def __init__(self, merges: list[tuple[str, str]], own_tokens: list[str]):
        super().__init__()
        numbers: dict[str, int] = {}
        number = lambda symbol: numbers.setdefault(symbol, len(numbers))
        self.bytes = [number(symbol) for symbol in _shown_bytes()]
        self.ranks = {number(a) << PAIR_BITS | number(b): rank for rank, (a, b) in enumerate(merges)}
        self.results = [number(a + b) for a, b in merges]
        #: Texts that are one token wherever they stand, the longest first.
        self.own = regex.compile("|".join(map(regex.escape, sorted(own_tokens, key=len, reverse=True)))) if own_tokens else None

    def __missing__(self, piece: str) -> int:
        count = self.merged(piece.encode("utf-8", "surrogatepass"))
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = count
        return count

    def merged(self, piece: bytes) -> int:
        """Bytes of ``piece`` minus its merges."""
        rank_of, results, size = self.ranks.get, self.results, len(piece)
        symbols = [self.bytes[b] for b in piece]
        heap = [(rank, i) for i in range(size - 1) if (rank := rank_of(symbols[i] << PAIR_BITS | symbols[i + 1])) is not None]
        if not heap:
            return size
        heapq.heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        count = size
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if right == size or rank_of(symbols[left] << PAIR_BITS | symbols[right]) != rank:
                continue  # one of the two has been merged meanwhile
            merged = symbols[left] = results[rank]
            symbols[right] = GONE
            count -= 1
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                if (rank := rank_of(merged << PAIR_BITS | symbols[following])) is not None:
                    heapq.heappush(heap, (rank, left))
            if (previous := before[left]) >= 0 and (rank := rank_of(symbols[previous] << PAIR_BITS | merged)) is not None:
                heapq.heappush(heap, (rank, previous))
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a whole text."""
        parts = self.own.split(text) if self.own else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(part))) for part in parts)


def read_vocabulary(content: bytes) -> TokenCounts:
    """The counts of a ``tokenizer.json`` file with a plain byte-level BPE model.

    Files that change texts first, or whose own tokens take white space with them, are refused.
    """
    found = json.loads(content)
    model, split = found["model"], found["pre_tokenizer"] or {}
    own = found.get("added_tokens") or []
    plain = (
        model.get("type", "BPE") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space")
        and split.get("use_regex", True)
        and not found.get("normalizer")
        and not any(token.get(k) for token in own for k in ("single_word", "lstrip", "rstrip"))
    )
    if not plain:
        raise ValueError("not a plain byte-level BPE vocabulary")
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    return TokenCounts(merges, [token["content"] for token in own])


@lru_cache(2)
def _vocabulary(content: bytes) -> TokenCounts:
    return read_vocabulary(content)


def token_counter(vocabulary_file: str) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens (long).

    ``vocabulary_file`` is a path that the driver can read. No begin or end
    tokens are added; the vocabulary's own tokens count as one where their text
    occurs. Null and empty texts have 0 tokens. Texts of any length are counted
    whole, in time near their length.
    """
    with open(vocabulary_file, "rb") as f:
        content = SparkContext.getOrCreate().broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = _vocabulary(content.value)
        return pa.array([counts.of_text(t.as_py() or "") for t in texts], pa.int64())

    return count

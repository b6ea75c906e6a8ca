"""Hashes of the word shingles of a text."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash


def shingle_hashes(text: bytes | None, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` words of a UTF-8 text, repeats included.

    A-Z are lower-cased; words are separated by ASCII white space and joined by
    one space. A text of fewer words is one shingle, one without words has none.
    """
    parts = (text or b"").lower().split()
    joined = b" ".join(parts)
    ends = list(accumulate(len(w) + 1 for w in parts))  # each word's end, the space behind it included
    starts = [0, *ends[: len(parts) - words]] if len(parts) > words else [0][: len(parts)]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[-len(starts) :])), np.uint64, len(starts))

"""The words of a text as hashes, without a Python step per word.

A word is a run of bytes other than the ASCII blanks; A-Z count as a-z. Its
hash is the sum of its bytes' random codes, each times a power of an odd
number by position, so one running total over the bytes gives the hashes of
all words.
"""

from __future__ import annotations

import numpy as np

#: Bytes of text handled at once; a word may reach over several pieces.
PIECE = 1 << 20

_rng = np.random.default_rng(20250301)
_CODES = _rng.integers(0, 2**64, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]
_BASE = int(_rng.integers(2**62, 2**63)) * 2 + 1
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum of codes times powers of each word, and where the words start and end."""
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _UP[: len(data)], out=total[1:])
    return (total[ends] - total[starts]) * _DOWN[starts], starts, ends


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word, in order; none for null."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    parts, length = [np.empty(0, np.uint64)], 0  # length: bytes so far of a word that reaches the end of a piece
    for at in range(0, len(data), PIECE):
        piece = data[at : at + PIECE]
        sums, starts, ends = _sums(piece)
        goes_on = length > 0 and not _BLANK[piece[0]]
        if goes_on:
            parts[-1][-1:] += sums[:1] * np.uint64(pow(_BASE, length, 1 << 64))
            sums = sums[1:]
        if not len(ends) or ends[-1] < len(piece):
            length = 0
        else:
            length = int(ends[-1] - starts[-1]) + (length if goes_on and len(ends) == 1 else 0)
        if len(sums):
            parts.append(sums)
    return mix(np.concatenate(parts))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of `width` words in a row; fewer words count as one whole; none give none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = mix(total + words[i : len(words) - width + 1 + i] + np.uint64(width))
    return np.unique(total)

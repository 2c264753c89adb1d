"""Split and hash the words of many texts at once.

Texts are handled as UTF-8 bytes: one table lookup lower-cases A-Z and turns every separator
into a space, and numpy does the rest for a whole block of texts.  Two word rules are offered:

* ``SPACED``: a word is a run of anything but ASCII white space (``SPACED_CASED`` keeps its case);
* ``ALNUM``: a word is a run of ASCII letters, digits and all non-ASCII characters.

Word hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE = 32
_U64 = np.uint64


def _table(is_separator, lower_case: bool = True) -> bytes:
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)} if lower_case else {}
    return bytes(SPACE if is_separator(c) else lower.get(c, c) for c in range(256))


SPACED = _table(lambda c: c == SPACE or 9 <= c <= 13)
SPACED_CASED = _table(lambda c: c == SPACE or 9 <= c <= 13, lower_case=False)
ALNUM = _table(lambda c: c < 128 and not chr(c).isalnum())

_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=_U64) * _U64(2) + _U64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 18), base, _U64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=_U64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


@dataclass
class WordBlock:
    """The words of consecutive texts: text r has words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """One hash per word, or per word's first ``longest`` bytes."""
        power = _power(_BASE, len(self.data))
        total = np.zeros(len(self.data) + 1, _U64)
        np.cumsum(_BYTE_CODES[self.data] * power, out=total[1:])
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        inverse = _power(_BASE_INVERSE, len(self.data) + 1)
        return mix((total[ends] - total[self.starts]) * inverse[self.starts])


def blocks(texts: list[bytes | None], size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together; a longer text is a block of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if held and held + n > size:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, len(texts)


def split_words(texts: list[bytes | None], rule: bytes) -> WordBlock:
    """Find the words of a block of texts; a null text has none."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts).translate(rule), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != SPACE
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return WordBlock(data, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, first: np.ndarray, k: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k consecutive words and the number of them in each text.

    With ``whole``, a text of fewer words gives its whole sequence as one shingle.
    """
    counts = np.diff(first)
    windows = np.maximum(counts - k + 1, 0)
    starts = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(windows)))[:-1], windows) + np.arange(windows.sum())
    out = np.zeros(len(starts), _U64)
    for j in range(k):
        out = out * _U64(0xD6E8FEB86659FD93) + hashes[starts + j]
    if whole and (short := np.flatnonzero((counts > 0) & (counts < k))).size:
        extra = np.zeros(len(short), _U64)
        for j in range(k - 1):
            has = counts[short] > j
            extra[has] = extra[has] * _U64(0xD6E8FEB86659FD93) + hashes[first[short[has]] + j]
        out = np.insert(out, np.cumsum(windows)[short], extra + counts[short].astype(_U64))
        windows[short] = 1
    return mix(out), windows

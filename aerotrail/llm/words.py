"""Vectorised splitting of texts into hashed words, for operators that read every word of a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

GAP, WORD, MARK = 0, 1, 2
KINDS = np.full(256, MARK, np.uint8)
KINDS[[*range(9, 14), 32, 0]] = GAP
KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD

_SEED = np.random.default_rng(20240229)
BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
SLICE = 1 << 20


def _powers(of: int, n: int) -> np.ndarray:
    out = np.full(n, of, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES = {"up": _powers(BASE, SLICE), "down": _powers(INVERSE, SLICE)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """Tokens of a run of texts: a hash each, byte offsets in ``data``, and where each text's tokens begin."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray  # one entry more than there are texts


def split_words(texts: list[str], marks: bool) -> Words:
    """Tokens are runs of letters and digits and, if ``marks``, runs of other visible characters.

    Bytes above 127 count as letters, so words of every script stay whole.
    Equal tokens have equal hashes.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\0".join(parts) + b"\0"
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(kinds, prepend=np.uint8(GAP)))
    kind = kinds[edges]
    ends = np.append(edges[1:], len(data))
    keep = kind != GAP if marks else kind == WORD
    starts, ends = edges[keep], ends[keep]
    hashes = np.empty(len(starts), np.uint64)
    raw = np.frombuffer(data, np.uint8)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE - 1, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        n = high - low + 1
        up, down = (_TABLES["up"], _TABLES["down"]) if n <= SLICE else (_powers(BASE, n), _powers(INVERSE, n))
        sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_VALUES[raw[low:high]] * up[: n - 1], out=sums[1:])
        hashes[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * down[starts[at:to] - low]
        at = to
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return Words(data, mix(hashes), starts, ends, np.searchsorted(starts, begins))


def in_pieces(texts: Iterable[str], chars: int = 1 << 21) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of whole texts of about ``chars`` characters, each with its first position."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size >= chars:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held

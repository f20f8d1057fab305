"""Bottom-k fingerprints of texts: the smallest hashes of their character shingles.

Fingerprints of parts merge into that of the whole, and two of them estimate resemblance,
containment and the number of distinct shingles without the texts.
"""

from __future__ import annotations

import base64

import numpy as np

#: Code points of a shingle; a shorter text is one shingle.
WIDTH = 8
#: Hashes kept; estimates are off by about half of 1/sqrt(KEPT).
KEPT = 128
#: Hashes have 48 bits, which are 8 characters in base 64.
BITS = 48


def shingle_hashes(text: str, width: int = WIDTH) -> np.ndarray:
    """Hashes of all shingles, in the order of the text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(points):
        return points
    width = min(width, len(points))
    hashes = _mixed(points + np.uint64(width << 32))
    done = 1
    while done < width:  # joins shingles of `done` code points to longer ones, overlapping at last
        ahead = min(done, width - done)
        hashes = _mixed(hashes[:-ahead] * np.uint64(3) + (hashes[ahead:] ^ np.uint64(ahead)))
        done += ahead
    return hashes >> np.uint64(64 - BITS)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def smallest(hashes: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The ``kept`` smallest distinct hashes, ascending."""
    if len(hashes) > 16 * kept:  # looks at the lowest part first, which nearly always holds enough
        low = np.unique(hashes[hashes < np.uint64((4 * kept << BITS) // len(hashes))])
        if len(low) >= kept:
            return low[:kept]
    return np.unique(hashes)[:kept]


def fingerprint(text: str) -> np.ndarray:
    return smallest(shingle_hashes(text))


def merge(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The fingerprint of two parts together."""
    return smallest(np.concatenate([a, b]), kept)


def distinct_shingles(a: np.ndarray, kept: int = KEPT) -> float:
    """Estimated number of distinct shingles; exact below ``kept``."""
    return float(len(a)) if len(a) < kept else (kept - 1) / ((float(a[-1]) + 1) / 2**BITS)


def resemblance(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of the shingles of either text that both have; two empty texts are alike."""
    either = merge(a, b, kept)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), either, assume_unique=True)) / len(either) if len(either) else 1.0


def containment(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of a's shingles that b has too."""
    if not len(a):
        return 1.0
    both = resemblance(a, b, kept) * distinct_shingles(merge(a, b, kept), kept)
    return min(both / distinct_shingles(a, kept), 1.0)


def to_text(a: np.ndarray) -> str:
    """Base 64 with 8 characters for each hash."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (2, 0))).copy().view(">u8").reshape(-1).astype(np.uint64)

"""Words of many texts at once: NumPy arrays of spans and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: ASCII white space: the bytes 0x20 and 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def _powers_upto(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        _powers = np.ones((2, 1 << (n - 1).bit_length()), np.uint64)
        for row, factor in zip(_powers, (_BASE, _INVERSE), strict=True):
            row[1:] = factor
            np.multiply.accumulate(row, out=row)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
    powers, inverse = _powers_upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of whole texts of about ``size`` bytes: first index, bytes, and each text's end.

    A line feed stands after each text, at its end.  A longer text is a group by itself.
    """
    first, parts, held = 0, [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(parts[-1]) + 1
        if held >= size:
            yield first, *_packed(parts)
            first, parts, held = i + 1, [], 0
    if parts:
        yield first, *_packed(parts)


def _packed(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), ends

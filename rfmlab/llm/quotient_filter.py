"""Counting quotient filters: compact, lossless counters of integer keys that merge by sorting."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15


def permute(keys: np.ndarray, width: int) -> np.ndarray:
    """Spread keys of ``width`` bits evenly over all numbers of that width; no two keys meet."""
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    for _ in range(2):
        keys = keys * np.uint64(_FACTOR) & mask
        keys = keys ^ keys >> half
    return keys


def restore(permuted: np.ndarray, width: int) -> np.ndarray:
    """Undo ``permute``."""
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    inverse = np.uint64(pow(_FACTOR, -1, 1 << 64))
    for _ in range(2):
        permuted = permuted ^ permuted >> half
        permuted = permuted * inverse & mask
    return permuted


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


@dataclass(frozen=True)
class QuotientFilter:
    """Counts of permuted keys, which stand sorted.

    A key's first bits are its quotient, which is not stored: ``runs`` tells how
    many keys each quotient has.  All other bits are kept as the remainder, so
    that no two keys are ever confused.  Counts take a byte; larger ones stand
    apart in ``large``, by position.
    """

    width: int
    quotient_bits: int
    runs: np.ndarray
    remainders: np.ndarray
    small: np.ndarray
    large: np.ndarray

    @classmethod
    def of(cls, permuted: np.ndarray, counts: np.ndarray, width: int) -> QuotientFilter:
        """From sorted distinct permuted keys of ``width`` bits."""
        quotient_bits = min(width, max(0, len(permuted).bit_length() - 2))
        left = width - quotient_bits
        quotients = (permuted >> np.uint64(left)).astype(np.int64) if left < 64 else np.zeros(len(permuted), np.int64)
        runs = np.bincount(quotients, minlength=1 << quotient_bits)
        remainders = permuted.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-left // 8)].copy()
        if left % 8 and remainders.size:
            remainders[:, -1] &= (1 << left % 8) - 1
        over = np.flatnonzero(counts > 255)
        return cls(
            width, quotient_bits, runs.astype(np.uint8 if runs.max(initial=0) < 256 else np.uint32), remainders,
            np.minimum(counts, 255).astype(np.uint8), np.stack([over, counts[over].astype(np.int64)]),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted permuted keys and their counts."""
        padded = np.zeros((len(self.small), 8), np.uint8)
        padded[:, : self.remainders.shape[1]] = self.remainders
        permuted = padded.view("<u8").reshape(-1).astype(np.uint64)
        if self.quotient_bits:
            quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
            permuted |= quotients << np.uint64(self.width - self.quotient_bits)
        counts = self.small.astype(np.int64)
        counts[self.large[0]] = self.large[1]
        return permuted, counts

    def to_bytes(self) -> bytes:
        head = np.array([self.width, self.quotient_bits, self.runs.itemsize, len(self.small), self.large.shape[1]], "<i8")
        return b"".join(x.tobytes() for x in (head, self.runs, self.remainders, self.small, self.large))

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        width, quotient_bits, item, n, over = np.frombuffer(data, "<i8", 5).tolist()
        wide, at, parts = -(-(width - quotient_bits) // 8), 40, []
        for kind, size in ((np.uint8 if item == 1 else np.uint32, 1 << quotient_bits), (np.uint8, n * wide), (np.uint8, n), ("<i8", 2 * over)):
            parts.append(np.frombuffer(data, kind, size, at))
            at += parts[-1].nbytes
        return cls(width, quotient_bits, parts[0], parts[1].reshape(n, wide), parts[2], parts[3].reshape(2, over))


def merge(filters: Iterable[QuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted permuted keys of all filters and their summed counts, merged in growing steps as they arrive."""
    held: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for own in filters:
        held.append(own.entries())
        while len(held) > 1 and len(held[-2][0]) < 2 * len(held[-1][0]):
            held[-2:] = [summed(*map(np.concatenate, zip(*held[-2:], strict=True)))]
    return summed(*map(np.concatenate, zip(*held, strict=True)))

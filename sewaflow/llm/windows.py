"""Hashes of all fixed-length windows of sequences, and a consistent sparse sample of them.

Sequences are arrays of ``uint64`` item codes (or plain bytes), many laid end to end.
Every window of ``length`` items is represented by its smallest ``gram``-item piece, by
hash order and then leftmost. Equal windows choose the same piece, so two documents that
share a window share a sampled piece, although only about one position in
``(length - gram) / 2`` is sampled. Consecutive windows that chose the same piece form
one *run*.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

# Windows handled at once; longer sequences are taken in overlapping pieces.
PIECE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Per run: its sequence, hash of the piece, hash of all items covered, first window, window count."""

    doc: np.ndarray
    piece: np.ndarray
    cover: np.ndarray
    first: np.ndarray
    count: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    base = np.full(n, _BASE, np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


@cache
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Hashes:
    """Hash of any stretch of a piece in constant time, by differences of prefix sums."""

    def __init__(self, codes: np.ndarray):
        if codes.dtype == np.uint8:
            codes = _byte_codes()[codes]
        up, self.down = _powers(1 << max(12, int(len(codes) + 1).bit_length()))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hash of the stretch of ``length`` items from each position on."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch ``[start, end)``."""
        return mix(mix((self.sums[end] - self.sums[start]) * self.down[start]) + (end - start).astype(np.uint64))


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A code for every word (stretch without ASCII white space), and each text's word count."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + 2 * PIECE, "right")))
        base = start[at]
        codes[at:stop] = Hashes(data[base : end[stop - 1]]).of(start[at:stop] - base, end[at:stop] - base)
        at = stop
    return codes, np.diff(np.searchsorted(start, ends), prepend=0)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def runs(codes: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> Runs:
    """The runs of all sequences; no window crosses from one sequence into the next.

    Two runs with equal ``cover`` hold the same windows in the same order.
    """
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    out = [Runs(*(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64)))]
    for at in range(0, max(0, len(codes) - length + 1), PIECE):
        hashes = Hashes(codes[at : at + PIECE + length - 1])
        grams = hashes.every(gram)
        order = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        chosen = (_sliding_min(order, length - gram + 1) & _PLACE).astype(np.int64)
        own = doc[at : at + len(chosen)]
        chosen[np.arange(at + length, at + length + len(chosen)) > ends[own]] = -1
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.append(first[1:], len(chosen))
        kept = chosen[first] >= 0
        first, last = first[kept], last[kept]
        piece = chosen[first]
        cover = mix(hashes.of(first, last + length - 1) + (piece - first).astype(np.uint64))
        out.append(Runs(own[first], grams[piece], cover, first + at - (ends - sizes)[own[first]], last - first))
    return Runs(*(np.concatenate(x) for x in zip(*out, strict=True)))


def window_hashes(codes: np.ndarray, length: int, start: np.ndarray) -> np.ndarray:
    """Hash of the window of ``length`` items at each of the ascending ``start`` positions."""
    hashes = np.zeros(len(start), np.uint64)
    for at in range(0, len(codes) - length + 1, PIECE):
        here = slice(*np.searchsorted(start, [at, at + PIECE]))
        if here.stop > here.start:
            local = start[here] - at
            hashes[here] = Hashes(codes[at : at + PIECE + length - 1]).of(local, local + length)
    return hashes


def expanded(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` (``count`` of them) for every run, end to end."""
    total = np.cumsum(count)
    return np.repeat(first - total + count, count) + np.arange(total[-1] if len(total) else 0)


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open stretches as sorted, separate ones; touching stretches become one."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    fresh = np.concatenate(([True], start[1:] > reach[:-1]))
    return start[fresh], np.append(reach[np.flatnonzero(fresh)[1:] - 1], reach[-1])


def batches(sizes: np.ndarray, most: int = 4 * PIECE) -> Iterator[slice]:
    """Consecutive groups of sequences of about ``most`` items, for one pass of array work each."""
    at, total = 0, np.cumsum(sizes)
    while at < len(sizes):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right")))
        yield slice(at, stop)
        at = stop

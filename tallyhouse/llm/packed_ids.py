"""Token ids in packed blocks, patched where a few ids are large.

A page holds the ids of some documents in blocks of BLOCK ids. Each block keeps its minimum and
packs the differences at the width that fits a percentile of them. Larger ones stand in full in a
list of exceptions. The page lists where each block starts, so that any span can be read alone.

Layout, little-endian: ids and exceptions (2 x uint32); for each block its minimum, start in the
body and first exception (uint32 each) and width (uint8); exceptions' places and differences
(uint32 each); body, in which each bit of a block's differences is one plane of BLOCK bits.
"""
from __future__ import annotations

import numpy as np

BLOCK = 256


def pack(ids: np.ndarray, percentile: float = 95.0) -> bytes:
    """The page of these ids, each from 0 to 2**32 - 1."""
    n, count = len(ids), -(-len(ids) // BLOCK)
    values = np.zeros(count * BLOCK, np.uint32)
    values[:n] = ids
    values[n:] = ids[-1] if n else 0
    values = values.reshape(count, BLOCK)
    least = values.min(axis=1, initial=2**32 - 1)
    values -= least[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = np.frexp(np.partition(values, rank, axis=1)[:, rank].astype(float))[1].astype(np.uint8)
    block, place = np.nonzero(values >> np.minimum(widths, 31)[:, None] * (widths < 32)[:, None] if count else values)
    large = widths[block] < 32
    block, place = block[large], place[large]
    outliers = values[block, place]
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))]).astype(np.uint32)
    body = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        planes = np.stack([np.packbits((values[rows] >> np.uint32(bit)) & 1 == 1, axis=1) for bit in range(width)], axis=1)
        body[starts[rows].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)] = planes.reshape(len(rows), -1)
    first = np.searchsorted(block, np.arange(count))
    parts = [np.array([n, len(outliers)]), least, starts[:-1], first]
    head = b"".join(np.asarray(p, "<u4").tobytes() for p in parts)
    exceptions = np.asarray(block * BLOCK + place, "<u4").tobytes() + outliers.astype("<u4").tobytes()
    return head + widths.tobytes() + exceptions + body.tobytes()


def unpack(page: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from start up to stop, uint32, reading only the blocks that hold them."""
    n, outliers = np.frombuffer(page, "<u4", 2).tolist()
    stop = n if stop is None else min(stop, n)
    count = -(-n // BLOCK)
    least, starts, first = np.frombuffer(page, "<u4", 3 * count, 8).reshape(3, count)
    widths = np.frombuffer(page, np.uint8, count, at := 8 + 12 * count)
    places = np.frombuffer(page, "<u4", outliers, at := at + count)
    large = np.frombuffer(page, "<u4", outliers, at := at + 4 * outliers)
    body = np.frombuffer(page, np.uint8, -1, at + 4 * outliers) if len(page) > at + 4 * outliers else np.zeros(0, np.uint8)
    if start >= stop:
        return np.zeros(0, np.uint32)
    a, b = start // BLOCK, -(-stop // BLOCK)
    values = np.zeros((b - a, BLOCK), np.uint32)
    for width in np.unique(widths[a:b]).tolist():
        rows = np.flatnonzero(widths[a:b] == width)
        at_body = starts[a:b][rows].astype(np.int64)[:, None]
        for bit in range(width):
            plane = body[at_body + np.arange(bit * BLOCK // 8, (bit + 1) * BLOCK // 8)]
            values[rows] |= np.unpackbits(plane, axis=1).astype(np.uint32) << np.uint32(bit)
    x, y = first[a], first[b] if b < count else outliers
    values.reshape(-1)[places[x:y].astype(np.int64) - a * BLOCK] = large[x:y]
    values += least[a:b, None]
    return values.reshape(-1)[start - a * BLOCK : stop - a * BLOCK]

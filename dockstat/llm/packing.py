"""Arrays that travel between blocks of texts and the partitions that own their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress an array; first bytes of all values go before all second bytes, and so on, which packs small numbers well."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(values.size, values.itemsize).T)
    return np.int64(values.nbytes).tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind) -> np.ndarray:
    size = int(np.frombuffer(data, np.int64, 1)[0])
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


def owner(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((mixed(hashes) >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)


def slices(own: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The slice of each partition that has entries, in a sorted array of partition numbers."""
    bounds = np.searchsorted(own, np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(bounds)):
        yield int(part), slice(int(bounds[part]), int(bounds[part + 1]))

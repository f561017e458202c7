"""Exchange of numpy columns between tasks: one Spark row holds many values of one hash bucket.

Counting or joining billions of small fixed-width records costs far less when a task sorts and merges
its own records first and hands Spark one binary row per bucket. Spark still partitions, shuffles and
recomputes those rows; buckets are hash ranges, so they are even and their number grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Records that one bucket should hold; a task that merges a bucket needs some tens of bytes for each.
BUCKET_RECORDS = 2_000_000


def bucket_count(records: int, at_least: int) -> int:
    """How many buckets spread so many records evenly and keep each small enough for one task."""
    return max(1, at_least, -(-int(records) // BUCKET_RECORDS))


def schema_of(names: list[str]) -> str:
    """The Spark schema of rows that carry these columns."""
    return "bucket int, " + ", ".join(f"{n} binary" for n in names)


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, the lowest byte of all first; small and sorted ones take little room."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(table: pa.Table, name: str, dtype) -> np.ndarray:
    """All values that the rows of one bucket carry in a packed column."""
    parts = []
    for value in (v.as_buffer() for chunk in table.column(name).chunks for v in chunk):
        data = pa.decompress(value[8:], int.from_bytes(value[:8].to_pybytes(), "little"), "zstd")
        planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
        parts.append(np.ascontiguousarray(planes.T).view(dtype).ravel())
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def to_buckets(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray],
               to_bytes: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> Iterator[pa.RecordBatch]:
    """Deal records out by the high bits of their uniformly hashed keys; one row for each bucket."""
    if not len(keys):
        return
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    numbers = bucket[order][bounds]
    ends = np.append(bounds[1:], len(order))
    data = {n: c[order] for n, c in columns.items()}
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(numbers, pa.int32())} | {
        n: pa.array([to_bytes(c[a:b]) for a, b in zip(bounds, ends, strict=True)], pa.binary())
        for n, c in data.items()})


def column(table: pa.Table, name: str, dtype) -> np.ndarray:
    """All values that the rows of one bucket carry in a column."""
    parts = [np.frombuffer(v.as_buffer(), dtype) for chunk in table.column(name).chunks for v in chunk]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)

"""Arrays as binary columns: moves many small numbers between tasks without a row for each."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from adyield.llm.wordhash import mixed


def steps_as_bytes(values: np.ndarray) -> bytes:
    """Each value's step from the one before, lowest bytes first: small steps compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    steps = (steps << 1) ^ (steps >> (8 * steps.itemsize - 1))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def from_steps(data: bytes, dtype: type) -> np.ndarray:
    """The values that ``steps_as_bytes`` was given."""
    size = np.dtype(dtype).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(f"u{size}").ravel()
    steps = (steps >> 1) ^ (~(steps & 1) + 1)
    return np.cumsum(steps.view(dtype), dtype=dtype)


def packed(keys: np.ndarray, columns: Sequence[np.ndarray], parts: int, as_bytes: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> Iterator[pa.RecordBatch]:
    """One row for each part of the keys: its number, then the part's share of every column."""
    part = (mixed(keys, 3) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    names = ["part", *(f"c{k}" for k in range(len(columns)))]
    for k in np.flatnonzero(np.diff(edges)):
        at = order[edges[k] : edges[k + 1]]
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([as_bytes(c[at])], pa.binary()) for c in columns)], names)


def packed_schema(columns: int) -> str:
    return ", ".join(["part int", *(f"c{k} binary" for k in range(columns))])


def unpacked(batches: Iterator[pa.RecordBatch], kinds: Sequence[type], from_bytes: Callable[..., np.ndarray] = np.frombuffer) -> Iterator[list[np.ndarray]]:
    """The columns of one whole part after the other, from rows sorted by part."""
    current, held = None, []
    together = lambda: [np.concatenate([from_bytes(row[k], dtype=kind) for row in held]) for k, kind in enumerate(kinds)]
    for batch in batches:
        for part, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != current and held:
                yield together()
                held = []
            current = part
            held.append(row)
    if held:
        yield together()

"""Cutting many texts into words at once, by array operations on their UTF-8 bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; the arrays made from them take some thirty times as much.
SLICE_BYTES = 4_000_000

# Each byte with A to Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def other_bytes(*excluded: int) -> np.ndarray:
    """A truth value for each byte: whether it is none of those excluded."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


def in_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, about ``size`` bytes of a text column at a time, one row at least."""
    parts: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, before + size - held, "right"))
            stop = max(stop, start if parts else start + 1)
            if stop > start:
                parts.append(batch.slice(start, stop - start))
                held += int(ends[stop - 1]) - before
            start = stop
            if start < batch.num_rows:
                yield pa.concat_batches(parts)
                parts, held = [], 0
    if parts:
        yield pa.concat_batches(parts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the bounds between them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true bytes start and end; a run never passes the bounds of a text."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = bounds[bounds < len(inside)], bounds[bounds > 0] - 1
    first[starts], last[ends] = inside[starts], inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def adjoining(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The texts of these lengths that stand in ``data`` with nothing between them."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts that stand between ``starts`` and ``ends``, which may overlap."""
    lengths = ends - starts
    places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    places += np.arange(len(places))
    return adjoining(data[places], lengths)


def numbered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each text between ``starts`` and ``ends``, equal for equal ones, and the distinct texts."""
    found = strings(data, starts, ends).dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place of each and the sum of its counts, all in whole numbers."""
    distinct, places, which = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, which, counts)
    return distinct, places, sums


def stretches(values: np.ndarray) -> list[slice]:
    """Where equal values stand together."""
    bounds = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if stop > start]

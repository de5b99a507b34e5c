"""Helpers for tasks that work on Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def give_back() -> None:
    """Returns freed memory to the system. Arrow and the C library would keep it for later use, and
    so every worker process would go on holding its largest need while other steps run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def giving_back(run: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """``run`` for tasks that build up tables: when it ends, their memory is given back too."""

    @wraps(run)
    def whole(batches: Iterable) -> Iterator:
        yield from run(batches)
        give_back()

    return whole


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices holding about ``size`` bytes of text, one row at least.

    A task then holds the words of one slice at a time, however many rows a batch has. NULL
    texts count as empty. Memory that a batch needed is given back after it.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))
        give_back()


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, NULL as the empty text."""
    return batch.column(column).fill_null("").to_pylist()


class _Rows(dict):
    """Row numbers by chunk; a chunk seen for the first time gets the next one."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = row = len(self)
        self.new.append(chunk)
        return row


class ChunkTable:
    """Token ids of distinct chunks of text, each encoded once.

    ``encode`` turns a list of chunks into a list of id lists. ``rows`` gives the table row of
    every chunk in a list, and ``gather`` joins the ids back in the order of those rows. The
    table starts anew when it holds more than ``limit`` chunks, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 400_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._row = _Rows()
        self._ids = np.zeros(0, np.uint32)
        self._end = np.zeros(1, np.int64)

    @property
    def encoded(self) -> int:
        """Number of chunks that have their ids."""
        return len(self._end) - 1

    def rows(self, chunks: list[str]) -> np.ndarray:
        """Row numbers of ``chunks``, valid until the next call."""
        if len(self._row) > self._limit:
            self._clear()
        rows = np.fromiter(map(self._row.__getitem__, chunks), np.int64, len(chunks))
        if self._row.new:
            found = self._encode(self._row.new)
            self._row.new = []
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            self._ids = np.concatenate([self._ids, flat])
            self._end = np.concatenate([self._end, self._end[-1] + np.cumsum(lengths)])
        return rows

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``rows`` in order, and how many each row has."""
        first, lengths = self._end[rows], self._end[rows + 1] - self._end[rows]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self._ids[np.arange(total) + np.repeat(first - ends + lengths, lengths)], lengths


def distinct_chunks(chunks: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different chunks of all lists, which of them stands at each place, and the lists' lengths.

    Arrow finds the different ones, so Python handles each chunk of a batch once.
    """
    coded = chunks.flatten().dictionary_encode()
    lengths = pc.list_value_length(chunks).to_numpy(zero_copy_only=False)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), lengths


def blocks_of(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Joins and cuts batches into tables of ``rows`` rows; the last one may have fewer."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        while sum(b.num_rows for b in waiting) >= rows:
            table = pa.Table.from_batches(waiting)
            yield table.slice(0, rows).combine_chunks()
            waiting = table.slice(rows).to_batches()
    if any(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting).combine_chunks()


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers as an array with one row per list."""
    values = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], column.type.value_type)
    return values.to_numpy(zero_copy_only=False).reshape(len(column), -1)

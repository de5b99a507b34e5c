"""Packing of token ids into fixed windows by minimum bin slack.

Documents longer than a window fill whole windows first. What remains of each document waits in
a pool; every window takes the longest waiting remainder and then the set of other lengths that
comes closest to the space left, found by subset sums over a bitset and read back as counts of
each length. With many lengths to choose from nearly every window fills exactly.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from adlens.llm.batches import ChunkTable, distinct_chunks, giving_back, text_slices
from adlens.llm.bpe import chunk_encoder


def fullest_subset(lengths: list[int], count: Callable[[int], int], space: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``space`` from below.

    ``lengths`` is ascending and ``count`` says how many there are of one. Bit ``s`` of the
    bitset is set when some choice sums to ``s``; each step adds one group of equal items, and
    the bitsets of all steps lead back from the best sum to the choice.
    """
    within = (1 << (space + 1)) - 1
    reached, steps = 1, []
    for length in reversed(lengths[: bisect_right(lengths, space)]):
        left, group = min(count(length), space // length), 1
        while left and not reached >> space & 1:
            group = min(group, left)
            steps.append((length, group, reached))
            reached |= reached << length * group & within
            left, group = left - group, group * 2
        if reached >> space & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + group
            total -= length * group
    return taken


class Pool:
    """Remainders of documents that wait for a window.

    An item is (document, start, ids, tokens of the document); it is kept under its length.
    """

    def __init__(self, window: int):
        self.window, self.tokens = window, 0
        self._items: dict[int, list[tuple]] = {}
        self._lengths: list[int] = []

    def add(self, item: tuple) -> None:
        length = len(item[2])
        if length not in self._items:
            self._items[length] = []
            insort(self._lengths, length)
        self._items[length].append(item)
        self.tokens += length

    def _take(self, length: int) -> tuple:
        items = self._items[length]
        item = items.pop()
        if not items:
            del self._items[length]
            self._lengths.remove(length)
        self.tokens -= length
        return item

    def next_window(self) -> list[tuple]:
        """The items of one window. Only when no choice fills it is another item cut to fit."""
        chosen = [self._take(self._lengths[-1])]
        space = self.window - len(chosen[0][2])
        for length, count in fullest_subset(self._lengths, lambda n: len(self._items[n]), space).items():
            chosen += [self._take(length) for _ in range(count)]
            space -= length * count
        if space and self._lengths:
            document, start, ids, total = self._take(self._lengths[-1])
            chosen.append((document, start, ids[:space], total))
            self.add((document, start + space, ids[space:], total))
        return chosen


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    end_id: int = 1,
    pool_tokens: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenises every text and packs all ids into sequences of at most ``window`` tokens.

    The tokenizer must lower-case its input and drop white space. ``end_id`` follows each document. Returns one row per piece: ``id_column``, ``start`` (ids of
    the document before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence). Only the last
    sequence of a partition can have room left. NULL and empty texts give the end id alone;
    repeated rows are packed one by one; a NULL id stays NULL; other columns are not read.

    A task holds at most ``pool_tokens`` waiting ids, and its result depends only on the rows of
    its partition, so a repeated task gives the same sequences.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_column].dataType.simpleString()
    fields = [docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")]
    columns = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    @giving_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pool = ChunkTable(chunk_encoder(model.value, lower=True), limit=700_000), Pool(window)
        sequence = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        id_type = None

        def place(items: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for document, start, ids, total in items:
                out.append((document, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            data = list(zip(*out)) or [[]] * len(columns)
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(data, types)], names=columns)

        for batch in text_slices(batches, "text"):
            id_type = batch.column("id").type
            # Line breaks and blanks are dropped by the tokenizer and end every word.
            text = pc.replace_substring(batch.column("text").fill_null(""), "\n", " ")
            words, places, counts = distinct_chunks(pc.split_pattern(text, " "))
            ids, lengths = table.gather(table.rows(words)[places])
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *counts])]
            for document, a, b in zip(batch.column("id").to_pylist(), ends[:-1], ends[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                whole = len(own) // window * window
                for start in range(0, whole, window):
                    place([(document, start, own[start : start + window], len(own))])
                if whole < len(own):
                    # A copy, so that a waiting remainder does not hold its whole document.
                    pool.add((document, whole, own[whole:].copy(), len(own)))
            if pool.tokens > pool_tokens:
                while pool.tokens > pool_tokens // 2:
                    place(pool.next_window())
            if out:
                yield flush()
        while pool.tokens:
            place(pool.next_window())
            if len(out) >= 10_000:
                yield flush()
        if out:
            yield flush()

    schema = f"id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(*fields).mapInArrow(run, schema).withColumnRenamed("id", id_column)

"""Files of token ids in a compact binary format.

Each file ranks its ids by how often they occur in it, so the common ones are small numbers. A
rank takes one to four bytes; its length stands apart in two bits of a control byte, which holds
the lengths of four ranks. A reader looks the lengths up in a table, cuts the data by them and
turns ranks back into ids, all with whole arrays.

A file holds, one after the other and little-endian: the header, the documents' numbers (64 bits)
and whether they have one (8 bits), their counts of ids (64 bits), the distinct ids by rank
(32 bits), the control bytes, the data bytes and a line end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.batches import ChunkTable, distinct_chunks, text_slices
from adlens.llm.bpe import chunk_encoder
from adlens.session import broadcast_if_small

HEADER = np.dtype([("sequence", "<i8"), ("documents", "<i8"), ("ids", "<i8"), ("distinct", "<i8"), ("data", "<i8")])
# How many bytes each of the four ranks of a control byte takes.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
PLACES = np.arange(4, dtype=np.uint8)

SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
WIDE_SPACE = rf"{SPACE} (?:{SPACE}|$)"
WORD_START = re.compile(r" (?=\S)")


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of an array of numbers below 2^32."""
    ranks = ranks.astype("<u4")
    lengths = (1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).astype(np.uint8)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(control, axis=1).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[PLACES < lengths[:, None]].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers that ``encode_ranks`` wrote."""
    lengths = LENGTHS[control].ravel()[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[PLACES < lengths[:, None]] = data
    return ranks.view("<u4").ravel()


def encode_file(sequence: int, numbers: list[int | None], documents: list[np.ndarray]) -> bytes:
    """A whole file (but for its line end) with the ids of ``documents``, whose numbers may be None."""
    ids = np.concatenate(documents)
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = encode_ranks(rank[ids])
    header = np.array([(sequence, len(documents), len(ids), len(by_rank), len(data))], HEADER)
    known = np.array([n is not None for n in numbers], np.uint8)
    parts = [
        header.tobytes(),
        np.array([n or 0 for n in numbers], "<i8").tobytes(),
        known.tobytes(),
        np.array([len(d) for d in documents], "<i8").tobytes(),
        by_rank.astype("<u4").tobytes(),
        control,
        data,
    ]
    return b"".join(parts)


def decode_file(content: bytes) -> tuple[int, list[int | None], np.ndarray, np.ndarray]:
    """A file's sequence number, its documents' numbers, their counts of ids, and all ids."""
    header = np.frombuffer(content, HEADER, 1)[0]
    at = HEADER.itemsize

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    documents, ids = int(header["documents"]), int(header["ids"])
    numbers, known, counts = take("<i8", documents), take("u1", documents), take("<i8", documents)
    by_rank = take("<u4", int(header["distinct"]))
    control = take("u1", -(-ids // 4))
    ranks = decode_ranks(control, take("u1", int(header["data"])), ids)
    return int(header["sequence"]), [n if k else None for n, k in zip(numbers.tolist(), known)], counts, by_rank[ranks]


def chunks_of(text: pa.Array) -> pa.ListArray:
    """Cuts texts before words that follow a blank, and drops these blanks.

    Where a blank has white space on both sides it belongs to a longer run that must stay whole;
    batches with such runs are cut by a pattern that looks ahead, which Arrow does not offer.
    """
    if pc.any(pc.match_substring_regex(text, WIDE_SPACE)).as_py():
        return pa.array([WORD_START.split(t) for t in text.to_pylist()], pa.list_(pa.string()))
    return pc.split_pattern(text, " ")


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    file_ids: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenises every text and writes the ids, in ascending order of documents, to the new folder ``path``.

    The tokenizer must be a byte-level BPE whose words may start with one blank. ``end_id`` follows
    each document. A file ends with the document that brings it to ``file_ids`` ids. NULL and empty
    texts give the end id alone; NULL ids come first; repeated rows are written one by one; an
    empty table gives no files with documents; other columns are not read.

    Rows are sorted by range, so each task streams through its own part of the order and holds one
    file at a time. The text's hash is a second key, which also splits many texts with one id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_encoder(model.value)
        # No chunk begins with a blank, so one before it marks the first chunk of a text, the only
        # one that had none there.
        table = ChunkTable(lambda new: encode([c[1:] if c[:1] == " " else " " + c for c in new]), limit=700_000)
        sequence, waiting = TaskContext.get().partitionId() << 32, 0
        numbers: list[int | None] = []
        documents: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence, waiting
            content = encode_file(sequence, numbers, documents)
            sequence, waiting = sequence + 1, 0
            numbers.clear()
            documents.clear()
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in text_slices(batches, "text", 8 << 20):
            words, places, counts = distinct_chunks(chunks_of(batch.column("text").fill_null("")))
            starts = np.cumsum(counts) - counts
            rows = table.rows(words + [" " + words[i] for i in places[starts]])
            order = rows[places]
            order[starts] = rows[len(words) :]
            ids, lengths = table.gather(order)
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *counts])]
            for number, a, b in zip(batch.column("id").to_pylist(), ends[:-1], ends[1:]):
                numbers.append(number)
                documents.append(np.append(ids[a:b], np.uint32(end_id)))
                waiting += len(documents[-1])
                if waiting >= file_ids:
                    yield flush()
        if documents:
            yield flush()

    rows = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    files = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text").mapInArrow(run, "content binary")
    files.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, batch_ids: int = 2_000_000) -> DataFrame:
    """Reads the files below ``path``: one row per document with ``doc_id``, ``start`` (ids of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit).

    Only the headers are read to find where each file starts; they make one row per file.
    """

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(h.as_py(), HEADER, 1)[0] for h in batch.column("head") if len(h.as_py()) == HEADER.itemsize]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(h[name]) for h in heads], pa.int64()) for name in ("sequence", "ids")], names=["sequence", "total"]
            )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column("content")):
            data = content.as_py()
            if len(data) < HEADER.itemsize:
                continue
            sequence, numbers, counts, ids = decode_file(data)
            ends = np.concatenate([[0], np.cumsum(counts)])
            part = ends[:-1] // batch_ids
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist() + [len(counts)]
            for a, b in zip(cuts, cuts[1:]):
                documents = [ids[s:e].astype("<u4").tobytes() for s, e in zip(ends[a:b], ends[a + 1 : b + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([sequence] * (b - a)), pa.array(numbers[a:b], pa.int64()), pa.array(ends[a:b]), pa.array(documents, pa.binary())],
                    names=["sequence", "doc_id", "at", "ids"],
                )

    files = spark.read.format("binaryFile").load(path)
    heads = files.select(F.substring("content", 1, HEADER.itemsize).alias("head")).mapInArrow(totals, "sequence bigint, total bigint")
    before = Window.orderBy("sequence").rowsBetween(Window.unboundedPreceding, -1)
    starts = heads.select("sequence", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    rows = files.select("content").mapInArrow(run, "sequence bigint, doc_id bigint, at bigint, ids binary")
    return rows.join(broadcast_if_small(starts, 1_000_000), "sequence").select("doc_id", (F.col("first") + F.col("at")).alias("start"), "ids")

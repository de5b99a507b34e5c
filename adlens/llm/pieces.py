"""SentencePiece encoding and decoding over a table of distinct chunks.

In a vocabulary whose pieces hold the whitespace mark only at their start, no merge crosses the
boundary before a mark. A text then falls into chunks, each a run of marks and the characters
up to the next mark, that can be encoded apart. Natural text repeats its words, so every
distinct chunk is encoded once and the ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from adlens.llm.batches import ChunkTable, text_slices, texts

MARK = "▁"
_CHUNK = re.compile(" +[^ ]*")


def chunks_of(text: str) -> list[str]:
    """The chunks of a text, each without the mark it begins with.

    Further marks of a chunk stay as leading blanks; the first chunk's mark is the one that the
    library puts before every text. An empty text has no chunks.
    """
    text = text.replace(MARK, " ")
    if not text:
        return []
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    return [c[1:] for c in _CHUNK.findall(" " + text)]


@lru_cache(maxsize=1)
def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The processor of a serialised model.

    Raises ``ValueError`` if a piece holds a mark after another character: its chunks could not
    be encoded apart.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(MARK in piece.lstrip(MARK) for piece in pieces):
        raise ValueError("pieces of this model cross whitespace marks")
    return processor


def encode_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every text to piece ids and decodes them again.

    Returns ``id_column``, ``ids`` (array of int, without begin or end ids) and ``decoded``.
    NULL and empty texts have no ids and decode to the empty text. Rows, repeated ones and those
    with a NULL id too, come back one for one; other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    key = docs.schema[id_column]
    fields = [docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load(model.value)
        mark = processor.piece_to_id(MARK)
        decoded: list[str] = []

        def encode(new: list[str]) -> list[list[int]]:
            if not table.encoded:
                decoded.clear()
            ids = [i if chunk else [mark] for chunk, i in zip(new, processor.encode(new, num_threads=1))]
            decoded.extend(processor.decode(ids, num_threads=1))
            return ids

        table = ChunkTable(encode)
        for batch in text_slices(batches, "text"):
            parts = [chunks_of(t) for t in texts(batch, "text")]
            rows = table.rows([c for p in parts for c in p])
            ids, lengths = table.gather(rows)
            row_ends = np.cumsum([0, *map(len, parts)])
            id_ends = np.concatenate([[0], np.cumsum(lengths)])[row_ends]
            words = list(map(decoded.__getitem__, rows.tolist()))
            back = [" ".join(words[a:b]) for a, b in zip(row_ends[:-1], row_ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.ListArray.from_arrays(pa.array(id_ends, pa.int32()), pa.array(ids.view(np.int32))),
                    pa.array(back, pa.string()),
                ],
                names=["id", "ids", "decoded"],
            )

    out = docs.select(*fields).mapInArrow(run, f"id {key.dataType.simpleString()}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_column)

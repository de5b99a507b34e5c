"""Toxicity scores from bags of subwords.

A word is the sum of the vectors of its character n-grams and of itself, all kept in a hashed
table; a document is the mean of these, and a linear softmax turns it into class probabilities.
Vectors and softmax are trained together. A misspelt word shares most n-grams with the words seen
in training and so lies near them.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.batches import ChunkTable, text_slices, texts
from adlens.llm.labels import held_out, training_rows

BUCKETS = 1 << 18
WORD = re.compile(r"\w+")
SCALE = 200.0
SLICE = 1 << 20


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its n-grams of three to five characters, its ends marked."""
    marked = f"<{word}>"
    grams = (marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1))
    return [zlib.crc32(g.encode()) % BUCKETS for g in (marked, *grams)]


class Adam:
    """Steps of gradient descent with running moments for one array."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.999**self.steps)
        self.values -= self.rate * mean / (np.sqrt(square) + 1e-8)


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the distinct words of each text, and how often each occurs, in the text's place."""
    for batch in text_slices(batches, "text"):
        found = [Counter(WORD.findall(t.lower())) for t in texts(batch, "text")]
        words = pa.array([" ".join(c) for c in found], pa.string())
        counts = pa.array([np.fromiter(c.values(), np.int32, len(c)).tobytes() for c in found], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), words, counts], names=["order", "label", "words", "counts"])


def summed(to: np.ndarray, values: np.ndarray, source: np.ndarray, size: int, weight: np.ndarray | None = None) -> np.ndarray:
    """Adds the rows ``source`` of ``values``, times ``weight``, to the rows ``to`` of a new table.

    Slices of the index arrays are added in turn, so the rows in between are never held at once.
    """
    total = np.zeros((size, values.shape[1]))
    for start in range(0, len(to), SLICE):
        part = slice(start, start + SLICE)
        for d, column in enumerate(values.T):
            moved = column[source[part]]
            total[:, d] += np.bincount(to[part], moved if weight is None else moved * weight[part], size)
    return total


def train(
    documents: list[tuple[str, bytes]], labels: list[int], dimensions: int = 8, epochs: int = 120, least_documents: int = 5
) -> np.ndarray:
    """Class scores of every bucket, and in the last row the softmax's bias.

    ``documents`` are words and counts as ``word_counts`` gives them. As document vectors are
    means and the softmax is linear, a bucket's vector enters a score only through its product
    with the softmax, so that product is all that scoring needs. Buckets found in fewer than
    ``least_documents`` documents stay at zero.
    """
    rows: dict[str, int] = {}
    cells = [np.array([rows.setdefault(w, len(rows)) for w in words.split()], np.int32) for words, _ in documents]
    doc = np.repeat(np.arange(len(cells), dtype=np.int32), list(map(len, cells)))
    word = np.concatenate([*cells, np.zeros(0, np.int32)])
    count = np.frombuffer(b"".join(counts for _, counts in documents), np.int32)
    grams, lengths = array("i"), np.zeros(max(1, len(rows)), np.int32)
    for i, w in enumerate(rows):
        own = subwords(w)
        grams.extend(own)
        lengths[i] = len(own)
    gram, size = np.array(grams, np.int32), len(lengths)
    del rows, cells, grams
    owner = np.repeat(np.arange(size, dtype=np.int32), lengths)
    known = summed(gram, np.bincount(word, minlength=size)[:, None], owner, BUCKETS)[:, 0] >= least_documents
    owner, gram, used = owner[known[gram]], gram[known[gram]], np.flatnonzero(known)
    gram = (np.cumsum(known, dtype=np.int32) - 1)[gram]
    weight = count * SCALE / np.maximum(np.bincount(doc, count * lengths[word], len(documents)), 1)[doc]

    vectors = Adam(np.zeros((len(used), dimensions)), 0.02)
    softmax = Adam(np.random.default_rng(0).normal(0, 0.3, (dimensions, 2)), 0.02)
    bias = Adam(np.zeros(2), 0.02)
    truth = np.eye(2)[np.array(labels, int)]
    for _ in range(epochs if len(documents) else 0):
        of_word = summed(owner, vectors.values @ softmax.values, gram, size)
        scores = summed(doc, of_word, word, len(documents), weight) + bias.values
        chance = np.exp(scores - scores.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - truth) / len(documents)
        back = summed(gram, summed(word, error, doc, size, weight), owner, len(used))
        steps = back @ softmax.values.T + 1e-4 * vectors.values, vectors.values.T @ back, error.sum(0)
        for part, gradient in zip((vectors, softmax, bias), steps):
            part.step(gradient)
    table = np.zeros((BUCKETS + 1, 2), np.float32)
    table[used] = vectors.values @ softmax.values
    table[-1] = bias.values
    return table


def toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 6000, label: str = "toxic", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Scores every text: ``id_column``, ``held_out`` and ``score``, the chance of label 1.

    The classifier learns on the driver from at most ``sample`` labelled documents outside the
    held-out fold, whose words the executors count. NULL and empty texts get the score of a text without known words. Without
    labelled documents every score is 0.5. Repeated rows and NULL ids are kept; other columns are
    not read.
    """
    known = training_rows(docs, labels, label, sample, id_column, text_column)
    known = known.mapInArrow(word_counts, "order bigint, label int, words string, counts binary").collect()
    known.sort(key=lambda r: (r.order, r.words, r.label))
    model = docs.sparkSession.sparkContext.broadcast(train([(r.words, bytes(r.counts)) for r in known], [r.label for r in known]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(lambda new: list(map(subwords, new)), limit=200_000)
        margin = (model.value[:, 1] - model.value[:, 0]).astype(np.float64)
        for batch in text_slices(batches, "text"):
            parts = [WORD.findall(t.lower()) for t in texts(batch, "text")]
            rows = table.rows([w for p in parts for w in p])
            buckets, lengths = table.gather(rows)
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, parts)])]
            total = np.concatenate([[0.0], np.cumsum(margin[buckets])])[ends]
            scores = np.diff(total) * SCALE / np.maximum(np.diff(ends), 1) + margin[-1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-scores)))], names=["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    fields = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    scored = fields.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)
    return scored.select(id_column, held_out(id_column).alias("held_out"), "score")

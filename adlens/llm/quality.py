"""Document quality from random-indexing word vectors and a small network.

Every term has a fixed sparse random vector; a word's vector is its own one plus the sum of its
neighbours' in the training texts, so words used alike lie close. A document is the mean of its
words' vectors. A network of two layers, with probabilities calibrated by a temperature, scores
it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.batches import ChunkTable, giving_back, text_slices, texts
from adlens.llm.labels import held_out, training_sample
from adlens.llm.toxicity import Adam

SPACE = re.compile(r"[ \t\n\r\f\v]+")
AGAIN = "<again>"
_SHAPES = [(re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(.)\1+"), r"\1")]


def shape(word: str) -> str:
    """What a word looks like: runs of letters, digits and repeated signs become one character."""
    for pattern, put in _SHAPES:
        word = pattern.sub(put, word)
    return f"<{word[:8]}>"


def words_of(text: str) -> list[str]:
    return [w for w in SPACE.split(text) if w]


class WordVectors:
    """Vectors by term. Rare words share the term of their shape, and a word that repeats the one
    before it becomes a term of its own."""

    def __init__(self, documents: list[list[str]], dimensions: int = 48, least_documents: int = 5, reach: int = 2):
        seen = Counter(w for words in documents for w in set(words))
        terms = [w for w, n in seen.items() if n >= least_documents]
        terms += sorted({shape(w) for w in seen}) + [AGAIN]
        self.row = {term: i for i, term in enumerate(dict.fromkeys(terms))}
        index = np.stack([self._random(term, dimensions) for term in self.row])
        total = index.copy()
        stream = [self.terms_of(words) for words in documents]
        gap = np.full(reach, -1)
        ids = np.concatenate([part for own in stream for part in (own, gap)] or [gap])
        for step in range(1, reach + 1):
            a, b = ids[:-step], ids[step:]
            a, b = a[(a >= 0) & (b >= 0)], b[(a >= 0) & (b >= 0)]
            for d in range(dimensions):
                total[:, d] += np.bincount(a, index[b, d], len(index)) + np.bincount(b, index[a, d], len(index))
        context = total - index
        context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
        own = index / np.linalg.norm(index, axis=1, keepdims=True)
        self.vectors = (own + context).astype(np.float32)

    @staticmethod
    def _random(term: str, dimensions: int) -> np.ndarray:
        """Eight of the dimensions at +1 or -1, chosen by the term's hash."""
        random = np.random.default_rng(zlib.crc32(term.encode()))
        vector = np.zeros(dimensions)
        vector[random.permutation(dimensions)[:8]] = random.choice([-1.0, 1.0], 8)
        return vector

    def term(self, word: str) -> int:
        """The row of a word, or else of its shape; the last row for shapes never seen."""
        found = self.row.get(word)
        return self.row.get(shape(word), len(self.row) - 1) if found is None else found

    def terms_of(self, words: list[str]) -> np.ndarray:
        again = self.row[AGAIN]
        terms = (again if i and w == words[i - 1] else self.term(w) for i, w in enumerate(words))
        return np.fromiter(terms, np.int64, len(words))

    def pooled(self, terms: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The mean vector of each document; ``ends`` bounds the documents in ``terms``."""
        means = np.zeros((len(ends) - 1, self.vectors.shape[1]), np.float32)
        filled = np.flatnonzero(np.diff(ends))
        if len(filled):
            sums = np.add.reduceat(self.vectors[terms], ends[filled], axis=0)
            means[filled] = sums / np.diff(ends)[filled, None]
        return means


class Network:
    """Two layers over standardised vectors, trained on most of the sample.

    The rest of the sample sets the temperature that makes its probabilities fit best.
    """

    def __init__(self, inputs: np.ndarray, labels: list[int], hidden: int = 24, epochs: int = 400):
        truth, random = np.array(labels, float), np.random.default_rng(0)
        self.mean, self.spread = inputs.mean(0), inputs.std(0) + 1e-3
        layers = [random.normal(0, size**-0.5, (size, out)) for size, out in ((inputs.shape[1], hidden), (hidden, 1))]
        self.layers = [Adam(values, 0.01) for pair in zip(layers, (np.zeros(hidden), np.zeros(1))) for values in pair]
        self.temperature = 1.0
        learns = np.arange(len(truth)) % 5 != 0
        x, y = ((inputs - self.mean) / self.spread)[learns], truth[learns]
        for _ in range(epochs):
            first, bias, second, last = (layer.values for layer in self.layers)
            inner = np.maximum(x @ first + bias, 0)
            error = (self._chance((inner @ second + last)[:, 0]) - y)[:, None] / len(y)
            back = error @ second.T * (inner > 0)
            steps = x.T @ back + 1e-3 * first, back.sum(0), inner.T @ error + 1e-3 * second, error.sum(0)
            for layer, gradient in zip(self.layers, steps):
                layer.step(gradient)
        scores, known = self.logits(inputs[~learns]), truth[~learns]
        fits = lambda t: np.logaddexp(0, np.where(known == 1, -scores, scores) / t).mean()
        self.temperature = min(np.geomspace(0.5, 10, 40), key=fits)

    @staticmethod
    def _chance(scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = (layer.values for layer in self.layers)
        return (np.maximum((inputs - self.mean) / self.spread @ first + bias, 0) @ second + last)[:, 0]

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return self._chance(self.logits(inputs) / self.temperature)


def train(documents: list[str], labels: list[int]) -> tuple[WordVectors, Network]:
    """Learns word vectors and the network from labelled texts."""
    same: dict[str, str] = {}  # each word is held once
    words = [[same.setdefault(w, w) for w in words_of(text)] for text in documents]
    vectors = WordVectors(words)
    terms = [vectors.terms_of(w) for w in words]
    inputs = np.concatenate([vectors.pooled(own, np.array([0, len(own)])) for own in terms])
    return vectors, Network(inputs, labels)


def quality(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 3000,
    label: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Scores every text: ``id_column``, ``held_out``, ``score``, the chance of label 1, and the
    columns ``keep``.

    Word vectors and network are learnt on the driver from at most ``sample`` labelled documents
    outside the held-out fold. NULL and empty texts get the score of a document without words.
    With fewer than ten labelled documents nothing is learnt and every score is 0.5. Repeated rows
    and NULL ids are kept; columns not named are not read.
    """
    known = training_sample(docs, labels, label, sample, id_column, text_column)
    model = docs.sparkSession.sparkContext.broadcast(train(*known) if len(known[0]) >= 10 else None)

    @giving_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = model.value or (None, None)
        table = ChunkTable(lambda new: [[vectors.term(w)] for w in new])
        for batch in text_slices(batches, "text"):
            scores = np.full(batch.num_rows, 0.5)
            if vectors:
                parts = [words_of(t) for t in texts(batch, "text")]
                ends = np.cumsum([0, *map(len, parts)])
                rows = table.rows([w for p in parts for w in p])
                terms = table.gather(rows)[0].astype(np.int64)
                again = np.r_[False, rows[1:] == rows[:-1]][: len(rows)]
                again[ends[:-1][np.diff(ends) > 0]] = False
                terms[again] = vectors.row[AGAIN]
                scores = network(vectors.pooled(terms, ends)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), *batch.columns[2:]], names=["id", "score", *keep])

    kind = docs.schema[id_column].dataType.simpleString()
    fields = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"), *keep)
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    scored = fields.mapInArrow(run, f"id {kind}, score double{kept}").withColumnRenamed("id", id_column)
    return scored.select(id_column, held_out(id_column).alias("held_out"), "score", *keep)

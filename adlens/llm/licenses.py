"""Search for licence notices, exact phrases and notices with a few changed letters.

Exact phrases are found word by word. Notices are searched with edits: if a notice is cut into
one part more than the edits allowed, one part must stand in the text unchanged. These parts are
cheap to find; only around them does a pattern that allows edits check the notice and give its
span.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from adlens.llm.batches import text_slices, texts

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that count wherever their words stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Beginnings of well-known licence notices, and their labels.
NOTICES = {
    "licensed under the apache license": "apache",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}


def parts_of(notice: str, count: int) -> list[tuple[int, str]]:
    """The notice cut into ``count`` parts of about equal length, each with its place."""
    cuts = [len(notice) * i // count for i in range(count + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class Notices:
    """Finds notices with at most one edit for every ``letters_per_edit`` letters."""

    def __init__(self, notices: dict[str, str], letters_per_edit: int = 15):
        self._patterns, self._seeds = [], []
        for notice, label in notices.items():
            edits = len(notice) // letters_per_edit
            pattern = regex.compile(f"(?b)(?<!\\S)(?:{regex.escape(notice, special_only=True)}){{e<={edits}}}(?!\\S)")
            number = len(self._patterns)
            self._patterns.append((pattern, label, len(notice), edits))
            self._seeds += [(part, place, number) for place, part in parts_of(notice, edits + 1)]

    def find(self, words: str) -> list[tuple[str, int, int, int]]:
        """(label, start, end, edits) of every notice in a text of words joined by single blanks."""
        found = set()
        for part, place, number in self._seeds:
            pattern, label, length, edits = self._patterns[number]
            at = words.find(part)
            while at >= 0:
                start = max(0, at - place - edits)
                match = pattern.search(words, start, min(len(words), start + length + 3 * edits))
                if match:
                    found.add((label, match.start(), match.end(), sum(match.fuzzy_counts)))
                at = words.find(part, at + 1)
        return sorted(found, key=lambda f: (f[1], f[2], f[0]))


def phrase_places(words: list[str], phrases: dict[str, str]) -> list[tuple[int, int, str]]:
    """(first word, last word, label) of every place where a phrase's words stand in a row."""
    places = []
    for phrase, label in phrases.items():
        wanted = phrase.split(" ")
        at = -1
        while True:
            try:
                at = words.index(wanted[0], at + 1)
            except ValueError:
                break
            if words[at : at + len(wanted)] == wanted:
                places.append((at, at + len(wanted) - 1, label))
    return places


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Finds licence phrases and notices in every text.

    A-Z are lower-cased; words are runs of 0-9, a-z and characters beyond ASCII. Returns
    ``id_column``, ``n_words``, ``phrases`` (array of first_word, last_word, label) and ``notices``
    (array of label, start, end, edits; positions count characters of the words joined by single
    blanks). NULL and empty texts have no words and no finds. Repeated rows and NULL ids are kept;
    other columns are not read.
    """
    place = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Notices(notices)
        for batch in text_slices(batches, "text"):
            counts, places, spans = [], [], []
            for text in texts(batch, "text"):
                words = WORD.findall(text.encode().translate(LOWER).decode())
                counts.append(len(words))
                places.append([dict(zip(("first_word", "last_word", "label"), p)) for p in phrase_places(words, phrases)])
                spans.append([dict(zip(("label", "start", "end", "edits"), f)) for f in search.find(" ".join(words))])
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "phrases", "notices"])

    kind = docs.schema[id_column].dataType.simpleString()
    fields = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    schema = (
        f"id {kind}, n_words bigint, phrases array<struct<first_word: bigint, last_word: bigint, label: string>>, "
        "notices array<struct<label: string, start: bigint, end: bigint, edits: bigint>>"
    )
    return fields.mapInArrow(run, schema).withColumnRenamed("id", id_column)

"""Fingerprints of documents as homomorphic hashes of their multisets of paragraphs.

Every paragraph hashes to a wide vector; a document's fingerprint is the sum of its paragraphs'
vectors, each component modulo 2^32. Equal multisets have equal sums whatever their order, and
a paragraph is inserted into or deleted from a document by adding or subtracting its vector.

The first components of a vector are full, so that sums of different multisets do not meet by
chance. In the others a paragraph fills only one place, chosen by its hash. Places that an edit
does not touch keep their value, which tells how alike two documents are. The places lie on
levels, each of which gets a quarter of the paragraphs of the one before, so that the longest
document still has a level with room: an array holds at most 2^28 hashes, of which the last of 13
levels gets 16.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FULL, LEVELS, PLACES = 4, 13, 16
MODULUS = 1 << 32
PARAGRAPH_END = r"(?<=[.!?])\s+|\n"


def paragraph_hashes(text: Column, end: str = PARAGRAPH_END) -> Column:
    """The 64-bit hashes of a text's paragraphs, blank ones left out.

    ``end`` is the pattern at which paragraphs end. By default that is a line break or the end
    of a sentence, so that texts of a single line have parts as well.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), end), lambda p: F.trim(p) != "")
    return F.transform(parts, lambda p: F.xxhash64(p))


def vector(hashes: Column) -> Column:
    """The sum of the vectors of paragraphs, given by their hashes, which are computed once."""
    return F.transform(F.array(hashes), _sum)[0]


def _sum(hashes: Column) -> Column:
    zero = F.lit(0).cast("bigint")

    def full(number: int) -> Column:
        return F.aggregate(hashes, zero, lambda total, h: (total + _part(h, number)) % MODULUS)

    def on_level(h: Column, number: int) -> Column:
        """Whether a hash ends in ``number`` pairs of zero bits, or in more on the last level."""
        ends = h.bitwiseAND(4**number - 1) == 0
        return ends if number == LEVELS - 1 else ends & (h.bitwiseAND(4 ** (number + 1) - 1) != 0)

    def places(number: int) -> Column:
        def place(totals: Column, h: Column) -> Column:
            at = F.pmod(F.shiftright(h, 2 * LEVELS), F.lit(PLACES))
            return F.transform(totals, lambda t, i: F.when(i == at, (t + _part(h, FULL)) % MODULUS).otherwise(t))

        return F.aggregate(F.filter(hashes, lambda h: on_level(h, number)), F.array_repeat(zero, PLACES), place)

    return F.concat(F.array(*map(full, range(FULL))), *map(places, range(LEVELS)))


def _part(hashed: Column, number: int) -> Column:
    """One full component of a paragraph's vector."""
    return F.pmod(F.xxhash64(hashed, F.lit(number)), F.lit(MODULUS))


def insert(fingerprint: Column, added: Column) -> Column:
    """The vector of a document after paragraphs with the vector ``added`` come in."""
    return F.zip_with(fingerprint, added, lambda a, b: (a + b) % MODULUS)


def delete(fingerprint: Column, removed: Column) -> Column:
    """The vector of a document after paragraphs with the vector ``removed`` go out."""
    return F.zip_with(fingerprint, removed, lambda a, b: F.pmod(a - b, F.lit(MODULUS)))


def as_text(fingerprint: Column) -> Column:
    """A vector as text: eight hexadecimal digits for each component."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lower(F.lpad(F.hex(v), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are by their vectors, from 0 to 1.

    Equal vectors give 1. Else it is the share of equal values among the places that either
    document fills, on the first level with a third of its places empty and those after it.
    """

    def level(number: Column) -> Column:
        start = FULL + 1 + number * PLACES
        pairs = F.zip_with(F.slice(a, start, PLACES), F.slice(b, start, PLACES), lambda x, y: F.when((x != 0) | (y != 0), x == y))
        filled = F.array_compact(pairs)
        return F.struct(F.size(filled).alias("filled"), F.size(F.filter(filled, lambda same: same)).alias("same"))

    def share(levels: Column) -> Column:
        room = F.array_position(F.transform(levels, lambda v: v.filled * 3 <= PLACES * 2), True)
        used = F.slice(levels, F.when(room == 0, LEVELS).otherwise(room).cast("int"), LEVELS)
        total = lambda name: F.aggregate(used, F.lit(0), lambda n, v: n + v[name])
        return F.coalesce(F.try_divide(total("same"), total("filled")), F.lit(0.0))

    levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), level)
    return F.when(a == b, F.lit(1.0)).otherwise(F.transform(F.array(levels), share)[0])


def with_next(docs: DataFrame, key: str, value: str, name: str, ranges: int) -> DataFrame:
    """Adds the value of the next row by ``key``, a number; the last row gets the first one's.

    Rows are dealt to ``ranges`` ranges of keys of about equal size, so no task orders them all.
    The row that begins a range also visits the range before it, whose last row needs it. NULL
    keys come first, and rows with the same key follow each other by value.
    """
    found = docs.agg(
        F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges).alias("bounds"),
        F.min(key).alias("low"),
        F.bool_or(F.col(key).isNull()).alias("no_key"),
    ).first()
    begins = sorted(set(found.bounds or []) - {found.low})
    table = F.array(*map(F.lit, begins)).cast("array<bigint>")
    widths = [1 << i for i in reversed(range(len(begins).bit_length()))]

    def search(at: Column, width: Column) -> Column:
        """Binary search: the first ``at`` ranges are known to begin at or before the key."""
        further = at + width
        return F.when(F.try_element_at(table, further) <= F.col(key), further).otherwise(at)

    number = F.aggregate(F.array(*map(F.lit, widths)).cast("array<int>"), F.lit(0), search)
    rows = docs.withColumn("_range", number)
    is_first = F.col(key).isNull() if found.no_key else F.col(key) == F.lit(found.low)
    begins_range = F.when(F.col("_range") > 0, F.try_element_at(table, F.col("_range")) == F.col(key))
    visits = F.array(
        F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")),
        F.when(begins_range, F.struct((F.col("_range") - 1).alias("range"), F.lit(1).alias("guest"))),
        F.when(is_first, F.struct(F.lit(len(begins)).alias("range"), F.lit(2).alias("guest"))),
    )
    rows = rows.withColumn("_at", F.explode(F.array_compact(visits)))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.col(key).asc_nulls_first(), value)
    return rows.withColumn(name, F.lead(value).over(order)).where("_at.guest = 0").drop("_at", "_range")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``text`` (NULL as empty) and ``vector``, its fingerprint.

    Texts without paragraphs have the zero vector. Repeated rows and NULL ids are kept; other
    columns are not read.
    """
    texts = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.withColumn("vector", vector(paragraph_hashes(F.col("text"))))

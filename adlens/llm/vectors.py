"""Whole-number forms of embedding vectors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_column: str, factor: int) -> DataFrame:
    """The rows with ``whole``: each entry of the vector as a double, times ``factor``, rounded down.

    Rows whose vector is NULL or empty, or holds a NULL or non-finite entry, are left out.
    """
    entries = F.transform(F.col(vector_column), lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    kept = rows.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    return kept.withColumn("whole", F.transform(entries, lambda c: F.floor(c * factor)))


class Shape(NamedTuple):
    """The usual length of vectors, and the range of their entries."""

    length: int
    low: int
    high: int


def shape_of(rows: DataFrame) -> Shape | None:
    """The shape of most ``whole`` vectors (of equally frequent lengths the longest), None without rows."""
    lengths = rows.groupBy(F.size("whole").alias("length")).agg(
        F.count("*").alias("n"), F.min(F.array_min("whole")).alias("low"), F.max(F.array_max("whole")).alias("high")
    )
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return usual and Shape(usual.length, usual.low, usual.high)

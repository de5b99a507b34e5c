"""Labelled documents for classifiers: the split into folds and bounded training samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import checkpointed


def held_out(id_column: str, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds == 0


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str, text_column: str, characters: int = 30_000_000
) -> DataFrame:
    """Whole texts and labels of at most ``limit`` labelled documents outside the held-out fold.

    Documents are taken in order of a hash of their ids, here ``order``, so the sample does not
    depend on how the tables are stored. The sample holds at most ``characters`` in all, to bound
    the driver's memory: a text longer than what is left of them is passed over. Repeated rows
    count once. Labels other than 0 and 1 and documents without a text are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(id_column)).select(id_column, F.col(label).cast("int").alias("label"))
    taken = known.orderBy(F.xxhash64(id_column), "label").limit(limit)
    rows = docs.select(id_column, F.col(text_column).alias("text")).where("text IS NOT NULL").join(F.broadcast(taken), id_column)
    rows = checkpointed(rows.select(F.xxhash64(id_column).alias("order"), "text", "label").distinct(), "labelled")

    key = ["order", "label", "hash"]
    rows = rows.withColumn("hash", F.xxhash64("text"))
    fitting, left = [], characters
    for row in rows.select(*key, F.char_length("text").alias("length")).orderBy(key).limit(limit).collect():
        if row.length <= left:
            left -= row.length
            fitting.append(row.asDict())
    # From an Arrow table, since a list would start Python workers only to read it.
    schema = pa.schema([("order", pa.int64()), ("label", pa.int32()), ("hash", pa.int64())])
    fitting = docs.sparkSession.createDataFrame(pa.Table.from_pylist(fitting, schema))
    return rows.join(F.broadcast(fitting), key, "left_semi").select("order", "text", "label")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str, text_column: str) -> tuple[list[str], list[int]]:
    """The texts and labels of ``training_rows``."""
    found = training_rows(docs, labels, label, limit, id_column, text_column).collect()
    found.sort(key=lambda r: (r.order, r.text, r.label))
    return [r.text for r in found], [r.label for r in found]

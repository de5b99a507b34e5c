"""Turns raw documents into packed training sequences.

Bad documents go first, by a classifier and by proven rules; of each group of near copies one
stays; what is left is tokenised and packed. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.jobs import packed_pieces, quality_predictions, rule_verdicts, table
from adlens.llm.ngram_join import near_duplicates
from adlens.session import broadcast_if_small, checkpointed


def text_key(docs: DataFrame) -> Column:
    """A hash of what the verdict on a document depends on; with the id it tells rows apart."""
    return F.xxhash64(*(F.coalesce(docs[c], F.lit("")) for c in ("text", "lang")))


def keyed(docs: DataFrame) -> DataFrame:
    """The columns that verdicts need, with each row's ``key``."""
    return docs.select("doc_id", "lang", "text", text_key(docs).alias("key"))


def matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The documents that are (``left_semi``) or are not (``left_anti``) among the stored ``rows``.

    Rows match by ``doc_id``, NULL included, and ``key``, so documents that share an id are told
    apart. While the rows are few enough to broadcast, the texts do not move.
    """
    few = broadcast_if_small(rows, 2_000_000)
    return docs.join(few, docs["doc_id"].eqNullSafe(few["doc_id"]) & (text_key(docs) == few["key"]), how)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that are not among ``rejected``."""
    return matching(docs, checkpointed(rejected.select("doc_id", "key").distinct(), "rejected"), "left_anti")


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier predicts to be bad."""
    scored = quality_predictions(keyed(docs), table(spark, sf_dir, "labels"), keep=["key"])
    return without(docs, scored.where("predicted = 0"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the quality rules."""
    return without(docs, rule_verdicts(keyed(docs), table(spark, sf_dir, "labels"), keep=["key"]).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    A NULL id comes after all others. Of a row that is repeated as a whole one stays.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key").alias("row")
    groups = near_duplicates(keyed(docs).select(row, "text"), size=5, percent=75, id_column="row")
    groups = checkpointed(groups, "groups")
    first = groups.where("row = component_id AND n_shingles > 0").groupBy("row").count()
    repeated = checkpointed(first.where("count > 1").select("row.doc_id", "row.key"), "repeated")
    rest = without(docs, groups.where("row != component_id").select("row.doc_id", "row.key"))
    once = matching(rest, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matching(rest, repeated, "left_anti").unionByName(once)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences; one row per piece."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

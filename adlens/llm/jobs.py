"""The text operators applied to a folder of tables.

Each job takes ``(spark, root)``, where ``root`` holds ``documents.parquet``, ``labels.parquet``
and ``pages.parquet``, and works on every row and every whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.fingerprints import as_text, fingerprints, likeness, paragraph_hashes, vector, with_next
from adlens.llm.licenses import scan_licenses
from adlens.llm.ngram_join import near_duplicates
from adlens.llm.packing import pack
from adlens.llm.pieces import encode_decode
from adlens.llm.quality import quality
from adlens.llm.quality_rules import judged, signals
from adlens.llm.sharding import shuffled_shards
from adlens.llm.token_files import read_token_files, write_token_files
from adlens.llm.toxicity import toxicity
from adlens.llm.vector_codes import compress
from adlens.llm.warc import read_captures, write_archives
from adlens.llm.whitening import whiten
from adlens.session import checkpointed, join_lookup, scratch_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as counts and digests."""
    coded = encode_decode(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens."""
    return packed_pieces(table(spark, root, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of packed documents, with a checksum in place of their ids."""
    packed = pack(docs, tokenizer_file("word_bpe_49k.json"), window=2048, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(table(spark, root, "documents"), size=5, percent=75)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its text after an edit that replaces its end.

    The edit puts the beginning of the next document in place of a text's last quarter. The two
    likenesses show that an edited text stays near its origin and another text does not.
    """
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = fingerprints(table(spark, root, "documents")).select("doc_id", F.struct("text", "vector").alias("own"))
    rows = with_next(prints, "doc_id", "own", "next", ranges)
    chars = F.char_length("own.text")
    cut = F.floor(chars / 4).cast("int")
    edited = F.concat(F.left("own.text", chars - cut), F.left("next.text", cut))
    rows = rows.withColumn("n_chars", chars.cast("bigint")).withColumn("edited", edited)
    rows = rows.withColumn("edited_vector", vector(paragraph_hashes(F.col("edited"))))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own.vector")).alias("fingerprint"),
        as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("own.vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("own.vector"), F.col("next.vector")).alias("near_next"),
    )


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in a random order over eight shards."""
    docs = table(spark, root, "documents")
    bytes_ = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    placed = shuffled_shards(docs.select("doc_id", "text"), bytes_, "doc_id", shards=8, seed=20)
    return placed.select(
        "doc_id",
        bytes_.cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rule_verdicts(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The counts of every document, whether the quality rules keep it, and the columns ``keep``."""
    measured = checkpointed(signals(docs, keep=keep), "signals")
    return judged(measured, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *keep
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules over all documents, with cutoffs proven on the labelled ones."""
    return rule_verdicts(table(spark, root, "documents"), table(spark, root, "labels"))


def license_finds(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document, with a score of how sure the finds are.

    An exact phrase scores 1, a notice the share of its letters that are unchanged.
    """
    found = scan_licenses(table(spark, root, "documents"))
    starts = F.transform("phrases", lambda p: p.first_word)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, own = F.transform("phrases", lambda p: p.label), F.transform("notices", lambda n: n.label)
    sure = F.transform("notices", lambda n: F.greatest(1 - n.edits / (n.end - n.start), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, own)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(sure), F.lit(0.0))).alias("score"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives, reads these back and lists what each page's capture holds."""
    archives = scratch_path(spark, "archives")
    write_archives(table(spark, root, "pages"), archives)
    return read_captures(spark, archives).select(
        "page_id",
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("refers_to"),
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labelled ones."""
    scored = toxicity(table(spark, root, "documents"), table(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learnt from the labelled ones."""
    return quality_predictions(table(spark, root, "documents"), table(spark, root, "labels"))


def quality_predictions(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Quality scores with the verdict, and the columns ``keep``: only documents that are clearly bad are predicted 0."""
    return quality(docs, labels, keep=keep).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents to files, reads these back and lists where each document lies."""
    folder = scratch_path(spark, "token-ids")
    write_token_files(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding. A deviation beyond 64 bits is NULL."""
    found = whiten(table(spark, root, "embeddings"), components=4, factor=256)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding with its error, and the error of all embeddings with its label.

    Errors beyond 64 bits are NULL.
    """
    codes, codebooks = compress(table(spark, root, "embeddings"), parts=8, entries=16, rounds=6, factor=4096)
    codes = checkpointed(codes, "vector-codes")
    digest = hashlib.sha256(",".join(str(c) for book in codebooks for entry in book for c in entry).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_lookup(codes, checkpointed(by_label, "label-errors"), "label", limit=1_000_000).select(
        "vec_id",
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        F.col("error").try_cast("bigint").alias("error"),
        F.col("label_error").try_cast("bigint").alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )

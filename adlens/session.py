"""Session-level helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from the context's checkpoint folder or the ``spark.checkpoint.dir`` setting. Only a
    local session without either gets a fresh temporary folder; on a cluster the setting is
    required, since a machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if configured:
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/adlens/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, name: str = "table") -> DataFrame:
    """Materialises ``df`` as a Parquet table in a new folder under the shared checkpoint
    folder and returns it read back, which cuts its lineage.

    One job computes and writes the rows (an RDD checkpoint would compute them twice); the
    table survives the loss of any executor, and later size checks read only file metadata.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> Column:
    """Upper estimate of a row's in-memory size: string and binary lengths plus 8 bytes per
    other column and per row."""
    parts = [F.lit(8)]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


def size_within(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    One aggregate job; meant for lookup tables that are small or already materialised.
    """
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(estimated_bytes(df)).alias("bytes")).first()
    return row.rows <= max_rows and (row.bytes or 0) <= max_bytes


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Marks ``df`` for broadcast only after checking it holds at most ``limit`` rows and
    about ``max_bytes`` bytes.

    Beyond either bound the frame is returned unchanged and Spark plans a shuffle join (with
    adaptive skew handling) instead.
    """
    return F.broadcast(df) if size_within(df, limit, max_bytes) else df


MOST_HOT_KEYS = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, limit: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``rows`` with the other columns of ``lookup``, which has one row per ``key``; NULL where it has none.

    NULL keys count as equal. A small lookup is broadcast. Beyond ``limit`` rows or ``max_bytes``
    the rows are joined in two parts: keys that hold more than a thousandth of all rows, of which
    there are fewer than a thousand, against a broadcast of just their lookup rows, and the others
    by a shuffle. So no task gets all rows of a hot key, with adaptive execution or without.
    """

    def same(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        named = right.withColumnRenamed(key, "_key")
        return left.join(named, left[key].eqNullSafe(named["_key"]), how).drop("_key")

    if size_within(lookup, limit, max_bytes):
        return same(rows, F.broadcast(lookup), "left")
    counts = checkpointed(rows.groupBy(key).count(), "key-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("count") * MOST_HOT_KEYS > total).select(key))
    split = same(same(rows, hot, "left_semi"), F.broadcast(same(lookup, hot, "left_semi")), "left")
    return split.unionByName(same(same(rows, hot, "left_anti"), lookup, "left"))

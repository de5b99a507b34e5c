"""Random order for training shards by a two-pass external shuffle.

The first pass scatters the rows into buckets by a seeded hash, so many that each fits a task's
memory. The second pass shuffles every bucket by itself (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and writes it. The buckets one after the other are then one random order of all rows,
which is dealt to the shards like cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, checkpointed


def shuffled_shards(
    rows: DataFrame, size: Column, key: str, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Puts every row into one of ``shards`` shards at random; their row counts differ by one at most.

    ``size`` is a row's size in bytes and ``key`` the column whose hash scatters the rows; equal
    or NULL keys share a bucket, so it should tell most rows apart. Returns all columns of the
    rows with ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps). An empty
    table gives no rows.

    Each bucket is sorted before its shuffle, and the result is read from a table in the shared
    folder: a task that runs again cannot deal a row twice or lose one.
    """
    total = rows.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).alias("_bucket")
    row = F.struct(F.xxhash64(F.col(key), F.lit(seed)).alias("_order"), *(F.col(f"`{c}`") for c in rows.columns))
    scattered = rows.select(bucket, row.alias("_row")).repartition(buckets, "_bucket")
    gathered = scattered.groupBy("_bucket").agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    dealt = gathered.select("_bucket", F.posexplode(F.shuffle("_rows", F.lit(seed))).alias("_at", "_row"))
    dealt = checkpointed(dealt.select("_bucket", "_at", *(F.col(f"_row.`{c}`") for c in rows.columns)), "shuffled")

    counts = dealt.groupBy("_bucket").agg(F.count("*").alias("_count"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    placed = dealt.join(broadcast_if_small(starts, 1_000_000), "_bucket")
    place = F.col("_start") + F.col("_at")
    return placed.select(
        *(F.col(f"`{c}`") for c in rows.columns),
        (place % shards).cast("int").alias("shard"),
        F.floor(place / shards).alias("slot"),
    )

"""Deal documents into shards with jump consistent hashing, in column expressions.

A key walks through ever larger shard numbers: from shard ``b`` it jumps to ``floor((b + 1) / r)``, r being a
number between 0 and 1 hashed from the key and b. Its shard is the last one it visits below the number
of shards. The walk doesn't depend on that number, so a new shard only takes keys whose next jump lands on it, its fair
part of them, and no table of the shards is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 13
# A walk below n shards takes about ln(n) jumps. More than this many are needed with a chance below 1e-50 for a billion shards.
MOST_JUMPS = 128
ROWS_PER_RANGE = 10_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards`` - 1 of each key; null keys share one."""
    if shards < 1:
        raise ValueError(f"{shards} shards; at least one is needed")
    if shards == 1:
        return F.lit(0)

    def jump(at: Column, _: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key, at), 11) + 0.5) / float(1 << 53)
        following = F.floor((at + 1) / unit)
        # A shard out of reach ends the walk; the place stays, and so does every later jump from it.
        return F.when(following < shards, following).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards - 1, MOST_JUMPS))), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Give every document (doc_id, text) its shard and a slot there: doc_id, size, text_crc32, shard, slot, grown_shard.

    size is the text's UTF-8 bytes plus 1, text_crc32 its unsigned checksum; a null text counts as empty.
    Slots number a shard's documents from 0 without gaps. grown_shard is the document's place once
    there is one shard more. Rows that share a doc_id share a shard and have slots of their own; other columns are ignored.

    The texts are read once and stay where they are. The rows of a shard are numbered in ranges of about ROWS_PER_RANGE by a
    second hash, each after the counts of the ranges before, so that no task gathers a shard.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents.select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard")).checkpoint()
    ranges = rows.count() // (ROWS_PER_RANGE * shards) + 1
    rows = rows.withColumn("range", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(ranges)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "range").count()
              .select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("place", place).join(starts, ["shard", "range"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard"))


def write_shards(documents: DataFrame, folder: str, shards: int = 8) -> None:
    """Write whole documents as Parquet, a folder ``shard=<n>`` for each shard; ``folder`` must be new."""
    (documents.withColumn("shard", jump_shard(F.col("doc_id"), shards))
     .write.mode("errorifexists").partitionBy("shard").parquet(folder))

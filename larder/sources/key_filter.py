"""Finding the rows of many keys in a large table without moving the table.

The keys become a Bloom filter: bits that every task holds while it scans the table. Rows that pass have one of the keys, or, one
row in a hundred or so, another; an exact join of these few follows where it matters. All rows of a key pass, or none. Rows
without a key always pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 256
MOST_BLOCKS = 1 << 16


@dataclass(frozen=True)
class KeyFilter:
    """Blocks of 64 words of 64 bits. A key sets three bits of one word; beyond 16 million keys more other rows pass."""

    blocks: DataFrame
    passes: str

    @classmethod
    def of(cls, keys: DataFrame, key: str, count: int) -> KeyFilter:
        """A filter for about ``count`` values of the column ``key``.

        The number of blocks is a power of two, so that filters of similar size share their generated code.
        """
        hashed = f"xxhash64(`{key}`)"
        block = f"pmod({hashed}, {min(MOST_BLOCKS, 1 << (count // KEYS_PER_BLOCK).bit_length())}L)"
        word, *places = (f"cast(shiftright({hashed}, {shift}) & 63 as int)" for shift in (40, 46, 52, 58))
        bits = "(" + " | ".join(f"shiftleft(1L, {place})" for place in places) + ")"
        no_key = keys.sparkSession.range(1).select(F.lit(None).cast(keys.schema[key].dataType).alias(key))
        words = (keys.select(key).union(no_key).selectExpr(f"{block} as _block", f"{word} as word", f"{bits} as bits")
                 .groupBy("_block", "word").agg(F.bit_or("bits").alias("bits")))
        blocks = (words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
                  .selectExpr("_block", "transform(sequence(0, 63), i -> coalesce(try_element_at(words, i), 0L)) as _words"))
        return cls(blocks.checkpoint(), f"{block} = _block and (_words[{word}] & {bits}) = {bits}")

    def passing(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.blocks), F.expr(self.passes), "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """The rows that don't pass, which surely have none of the keys."""
        return rows.join(F.broadcast(self.blocks), F.expr(self.passes), "left_anti")

"""Draw the documents that look most like a target set: importance resampling on hashed n-grams.

Every text is a bag of its words and word pairs, dealt into buckets by checksum. A bucket's gain tells how much more frequent
it is in the target texts than in the documents. A document's weight is its mean gain; with random noise added, the highest
scores are a sample without replacement in which a document's odds follow its weight.

Tasks read many texts at once: joined with a separator that no word can hold, one pass of a regular expression finds all
words, and the texts' offsets tell which pairs of neighbours run from one text into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.gram_counts import hashed_counts
from larder.llm.text_arrays import TextSlice, text_slices

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 7
# Characters outside these are the ASCII controls, spaces, signs and (lower-cased before) capitals; all bytes of others are 0x80 or more.
WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
LONG_WORD = 32


def _crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(data: bytes, begins: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of each ``data[begin:end]``, continued from the checksums ``before``."""
    sizes = ends - begins
    order = np.argsort(np.minimum(sizes, LONG_WORD + 1).astype(np.uint8), kind="stable")[::-1]
    found = np.zeros(len(begins), np.uint32) if before is None else before.astype(np.uint32)
    long = int(np.count_nonzero(sizes > LONG_WORD))
    for i in order[:long]:
        found[i] = zlib.crc32(data[begins[i]:ends[i]], int(found[i]))
    order = order[long:]
    codes, at, left = np.frombuffer(data, np.uint8), begins[order], sizes[order]
    state = ~found[order]
    for place in range(int(left[0]) if len(left) else 0):
        open_ = int(np.searchsorted(-left, -place, side="left"))
        own = state[:open_]
        state[:open_] = _CRC[(own ^ codes[at[:open_] + place]) & 255] ^ (own >> 8)
    found[order] = ~state
    return found


def features(part: TextSlice, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a slice, the text each belongs to, and every text's number of words."""
    data = part.data.tobytes().lower()
    edges = np.fromiter(chain.from_iterable(word.span() for word in WORD.finditer(data)), np.int64).reshape(-1, 2)
    begins, ends = edges[:, 0], edges[:, 1]
    owner = np.searchsorted(part.starts, begins, side="right") - 1
    single = checksums(data, begins, ends)
    same = owner[1:] == owner[:-1]
    spaced = ~single[:-1][same]
    spaced = ~(_CRC[(spaced ^ np.uint32(0x20)) & 255] ^ (spaced >> 8))
    pairs = checksums(data, begins[1:][same], ends[1:][same], spaced)
    return (np.concatenate([single, pairs]).astype(np.int64) % buckets, np.concatenate([owner, owner[1:][same]]),
            np.bincount(owner, minlength=len(part.starts)))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    return hashed_counts(texts.select("text"), buckets, lambda batch: (
        features(part, buckets)[0] for part in text_slices(batch.column("text"))))


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and documents, rounded down."""
    every, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the features' mean gain, rounded down; 0 without any) of every document."""
    def weigh(batches):
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found, owner, words = features(part, len(gains))
                count = np.bincount(owner, minlength=len(words))
                total = np.bincount(owner, gains[found], minlength=len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, len(words)),
                     *(pa.array(x.astype(np.int64)) for x in (words, count, total // np.maximum(count, 1)))],
                    ["doc_id", "n_words", "n_features", "weight"])
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def resample_to_target(documents: DataFrame, target: DataFrame, percent: int = 25) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) that have LEAST_WORDS words, by likeness to the ``target`` texts (text).

    Returns doc_id, n_features, weight, score and rank of every row, all long; rank counts the drawn rows from 1 by falling
    score, then rising doc_id, and is null for the others. The noise is hashed from doc_id, so reruns agree; rows that share a
    doc_id share it. Null texts have no words; with no target texts every bucket's gain still follows from the documents.

    Scores are whole thousandths, so counts per score tell each score's first rank, and only rows of equal score are sorted together.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = document_weights(documents, gains).withColumn("score", F.col("weight") + noise).checkpoint()

    counts = scored.where(F.col("n_words") >= LEAST_WORDS).groupBy("score").count()
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100)
    starts = (counts.select("score", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("start"), drawn.alias("drawn"))
              .where("start < drawn"))
    rows = scored.join(starts, "score", "left").withColumn("open", F.expr(f"start is not null and n_words >= {LEAST_WORDS}"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = rows.where("open").withColumn("place", place).select(*columns, F.expr("if(place <= drawn, place, null)").alias("rank"))
    return ranked.union(rows.where("not open").select(*columns, F.lit(None).cast("long")))

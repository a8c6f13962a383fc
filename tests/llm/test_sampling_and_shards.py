"""Resampling towards a target set and sharding, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import importance_resampling, sharding

DOCUMENTS = "doc_id long, text string, score string, rank string, shard string, slot string"


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, "a", "b", "c", "d") for i, text in zip(ids or range(len(texts)), texts)], DOCUMENTS)


def plain_features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return [zlib.crc32(own.encode()) % 10_000 for own in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def texts_with_odd_ones(chance):
    words = ["Über", "the", "THE", "x" * 40, "ÀÉ", "don't", "日本", "a1", "ß" * 30, "end.", "\x7f", "\x00"] + [f"w{i}" for i in range(50)]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 60))) for _ in range(300)]
    return texts + [None, "", " \n", "z" * 100_000, "same text " * 20, "same text " * 20, "q " * 60_000]


def test_resampling_matches_plain_version(spark):
    texts = texts_with_odd_ones(random.Random(3))
    target = ["the über w1 w2 w3", None, "w1 w2 the THE"]
    found = importance_resampling.resample_to_target(documents(spark, texts), documents(spark, target)).collect()

    own, wanted = [plain_features(text) for text in texts], [plain_features(text) for text in target]
    s, t = (Counter(bucket for buckets, _ in side for bucket in buckets) for side in (own, wanted))
    every, all_wanted = s.total() + 10_000, t.total() + 10_000
    rows = {}
    for i, (buckets, words) in enumerate(own):
        gains = [math.floor(1000 * math.log((t[b] + 1) * every / ((s[b] + 1) * all_wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), words)
    drawn = sorted((i for i in rows if rows[i][3] >= 20), key=lambda i: (-rows[i][2], i))
    drawn = drawn[:25 * len(drawn) // 100]
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == {
        i: (*row[:3], drawn.index(i) + 1 if i in drawn else None) for i, row in rows.items()}


def test_resampling_repeated_rows_and_empty_tables(spark):
    none = documents(spark, [])
    assert importance_resampling.resample_to_target(none, none).count() == 0
    repeated = documents(spark, ["one two " * 20] * 8, [5, 5, 5, 5, None, None, 1, 2])
    found = importance_resampling.resample_to_target(repeated, none).collect()
    assert len(found) == 8 and sorted(r.rank for r in found if r.rank) == [1, 2]


def plain_shard(draws, shards):
    """The last shard that a key's jumps visit below ``shards``."""
    at = 0
    while (following := math.floor((at + 1) / draws[at])) < shards:
        at = following
    return at


def test_shards_match_plain_jumps(spark):
    keys = spark.range(500).withColumn("draws", F.array(*(
        (F.shiftrightunsigned(F.xxhash64(F.lit(sharding.SEED), "id", F.lit(at).cast("long")), 11) + 0.5) / float(1 << 53) for at in range(12))))
    rows = keys.select("draws", *(sharding.jump_shard(F.col("id"), n).alias(str(n)) for n in range(1, 13))).collect()
    for row in rows:
        assert [row[str(n)] for n in range(1, 13)] == [plain_shard(row.draws, n) for n in range(1, 13)]
    with pytest.raises(ValueError, match="at least one"):
        sharding.jump_shard(F.col("id"), 0)


def test_slots_and_growth(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 20)
    texts = texts_with_odd_ones(random.Random(4)) * 8
    ids = [i // 2 if i % 10 else None for i in range(len(texts))]
    found = sharding.assign_shards(documents(spark, texts, ids)).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in zip(ids, texts))
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row.grown_shard in (row.shard, 8)
    assert {shard: sorted(own) for shard, own in slots.items()} == {shard: list(range(len(own))) for shard, own in slots.items()}
    known = {r.doc_id: r for r in found if r.doc_id is not None}
    assert all(0.09 < sum(r.shard == n for r in known.values()) / len(known) < 0.16 for n in range(8))
    assert 0.07 < sum(r.grown_shard == 8 for r in known.values()) / len(known) < 0.16
    assert sharding.assign_shards(documents(spark, [])).count() == 0


def test_written_shards_hold_whole_documents(spark, scratch_dir):
    given = documents(spark, ["One.", None, "Two."] * 20).drop("shard")
    sharding.write_shards(given, f"{scratch_dir}/shards", 3)
    read = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(read.drop("shard").collect(), key=str) == sorted(given.collect(), key=str)
    assert read.where(F.col("shard") != sharding.jump_shard(F.col("doc_id"), 3)).count() == 0

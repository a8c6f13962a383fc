"""Fingerprints against a plain version, and texts with very many numbers. All texts and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from larder.llm import order_minhash, personal_data


def hashed(*values: int, seed: int = 42) -> int:
    for value in values:
        seed = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)
    return seed


def plain_fingerprint(text: str | None) -> str:
    """The two smallest numbered word pairs of each bin, hashed in text order."""
    words = [xxhash.xxh64_intdigest(word.encode(), 42) for word in re.split(r"[\x20\x09-\x0D]+", text or "") if word]
    seen, bins = Counter(), defaultdict(list)
    for place, word in enumerate(words):
        pair = hashed(*words[place:place + 2]) >> 25
        number = seen[pair]
        seen[pair] += 1
        if number:
            pair = xxhash.xxh64_intdigest(number.to_bytes(4, "little"), hashed(pair)) >> 25
        bins[pair >> 33].append((pair, place))
    slots = []
    for bin_, pairs in sorted(bins.items()):
        in_order = sorted(sorted(pairs)[:2], key=lambda pair: pair[1])
        slots.append(f"{(bin_ << 16) + (hashed(*(pair for pair, _ in in_order)) & 0xFFFF):X}")
    return " ".join(slots)


def test_fingerprints_equal_a_plain_version(spark):
    draw = random.Random(5)
    texts = [None, "", " \t", "one", "la " * 10, "la " * 3000, "a b a b a b a",
             *(" ".join(draw.choice("abcdefghij") for _ in range(length)) for length in (5, 60, 700))]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [row[0] for row in frame.orderBy("i").select(order_minhash.order_minhash(F.col("text"))).collect()]
    assert got == [plain_fingerprint(text) for text in texts]


@pytest.mark.parametrize("one,other", [("la " * 10, "la " * 3000), ("so it goes " * 3, "so it goes " * 9)])
def test_texts_that_differ_only_in_repeats_are_told_apart(spark, one, other):
    frame = spark.createDataFrame([(one, other)], "a string, b string")
    prints = frame.select(order_minhash.order_minhash(F.col("a")).alias("a"), order_minhash.order_minhash(F.col("b")).alias("b"))
    assert prints.select(order_minhash.likeness(F.col("a"), F.col("b"))).first()[0] < 0.9


def test_spans_of_many_addresses_are_combined_in_one_pass():
    address = "10.20.30.40 "
    text = address * 100_000
    spans = [(start, start + 11, "ip") for start in range(0, len(text), len(address))]
    started = time.monotonic()
    assert personal_data.combined_spans(text, spans[::2], spans) == spans
    assert time.monotonic() - started < 20


def test_added_spans_touch_no_pattern_span():
    text = "write to a@b.example or 10.20.30.40 now"
    base = [(9, 20, "email")]
    assert personal_data.combined_spans(text, base, [(24, 35, "ip"), (9, 20, "email")]) == [*base, (24, 35, "ip")]

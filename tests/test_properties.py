"""Operators against brute-force versions on seeded random rows with odd values."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.functions.calendar import week_ending_sunday
from larder.operators import cleaning


def test_week_ending_sunday_against_python(spark):
    days = [dt.date(2023, 12, 20) + dt.timedelta(days=i) for i in range(120)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", week_ending_sunday("d").alias("w")).collect()}
    for d in days:
        want = d + dt.timedelta(days=(6 - d.weekday()))
        assert got[d] == want and want.weekday() == 6 and 0 <= (want - d).days < 7


def _random_lines(seed, n=300):
    rng = random.Random(seed)
    files = ["a.csv", "b.csv", "c.csv"]
    rows = []
    for i in range(n):
        key = rng.choice([None, *range(40)])
        rows.append((rng.choice(files), i + 2, key, rng.choice([None, rng.randint(-5, 50)])))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_keep_first_per_key_against_pandas(spark, seed):
    rows = _random_lines(seed)
    df = spark.createDataFrame(rows, "src_file string, src_line bigint, k bigint, v bigint")
    got = sorted(((r.k if r.k is not None else -1), r.src_file, r.src_line, r.v)
                 for r in cleaning.keep_first_per_key(df, "k").collect())
    pdf = pd.DataFrame(rows, columns=["src_file", "src_line", "k", "v"])
    pdf["k"] = pdf["k"].fillna(-1).astype(int)
    first = pdf.sort_values(["src_file", "src_line"]).groupby("k", sort=False).head(1)
    want = sorted((int(r.k), r.src_file, int(r.src_line), None if pd.isna(r.v) else int(r.v))
                  for r in first.itertuples())
    assert got == want


@pytest.mark.parametrize("seed", [4, 5])
def test_upsert_against_brute_force(spark, seed):
    rng = random.Random(seed)
    stored = [(rng.choice([None, *range(30)]), rng.randint(0, 9)) for _ in range(40)]
    updates = [(rng.choice([None, *range(20, 50)]), rng.randint(10, 19)) for _ in range(25)]
    schema = "k bigint, v bigint"
    merged = cleaning.upsert_by_key(spark.createDataFrame(stored, schema),
                                    spark.createDataFrame(updates, schema), "k")
    update_keys = {k for k, _ in updates if k is not None}
    want = sorted(repr(r) for r in updates + [s for s in stored if s[0] is None or s[0] not in update_keys])
    assert sorted(repr(tuple(r)) for r in merged.collect()) == want


def test_sign_rule_against_brute_force(spark):
    rng = random.Random(9)
    amounts = [rng.choice([None, -1, 0, 5, 7]) for _ in range(60)]
    df = spark.createDataFrame([(a,) for a in amounts], "total_amount bigint")
    kept = sorted(repr(r.total_amount) for r in cleaning.apply_sign_rule(df).collect())
    assert kept == sorted(repr(a) for a in amounts if a is not None and a >= 0)
    no_negative = [a for a in amounts if a is None or a >= 0]
    df2 = spark.createDataFrame([(a,) for a in no_negative], "total_amount bigint")
    assert cleaning.apply_sign_rule(df2).where(F.col("total_amount").isNull()).count() == no_negative.count(None)

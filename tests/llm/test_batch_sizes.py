"""How much text the corpus stages hand to a Python worker at once. The texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.session import PYTHON_BATCH


@pytest.fixture()
def unlimited(spark):
    before = spark.conf.get(PYTHON_BATCH, None)
    spark.conf.unset(PYTHON_BATCH)
    yield spark
    spark.conf.unset(PYTHON_BATCH)
    if before is not None:
        spark.conf.set(PYTHON_BATCH, before)


def _largest_batch(documents) -> int:
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    return documents.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]


def _long_texts(spark):
    return spark.range(0, 8_000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("made up "), 250).alias("text"))


def test_long_texts_reach_python_in_small_batches(unlimited):
    documents = _long_texts(unlimited)
    encoded = corpus_pipeline.encode_pieces(unlimited, documents, "")
    assert _largest_batch(documents) < 5_000_000
    assert encoded.where("round_trip and n_tokens > 0").count() == 8_000


def test_a_limit_of_the_session_is_kept(unlimited):
    unlimited.conf.set(PYTHON_BATCH, 1_000_000)
    documents = _long_texts(unlimited)
    corpus_pipeline.encode_pieces(unlimited, documents, "")
    assert _largest_batch(documents) < 1_100_000

"""Corpus-wide counts of hashed n-grams in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_counts(df: DataFrame, slots: int,
                  slots_of: Callable[[pa.RecordBatch], Iterator[np.ndarray | tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    """How often each of ``slots`` numbers occurs over all rows of ``df``.

    ``slots_of`` yields arrays of slot numbers for a batch, or pairs of slot numbers and weights to add up. Each task adds up its own
    counts and hands on its filled slots; the driver receives one number per slot,
    however large the corpus is.
    """
    def count(batches):
        total = np.zeros(slots)
        for batch in batches:
            for found in slots_of(batch):
                found, weights = found if isinstance(found, tuple) else (found, None)
                np.add(total, np.bincount(found, weights, minlength=slots), out=total)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled])],
                                         ["slot", "occurrences"])

    table = (df.mapInArrow(count, "slot int, occurrences double")
             .groupBy("slot").agg(F.sum("occurrences").alias("occurrences")).toArrow())
    result = np.zeros(slots)
    result[table["slot"].to_numpy()] = table["occurrences"].to_numpy()
    return result

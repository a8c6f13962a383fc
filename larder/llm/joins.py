"""Joining large tables with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def counted_ids(ids: DataFrame) -> DataFrame:
    """``ids``, written once and marked for broadcasting if there are at most BROADCAST_ROWS of them.

    The large table then stays where it is; with more ids Spark joins by shuffling both.
    """
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

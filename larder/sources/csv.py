"""Reading raw CSV export files as text lines with their file name and place in the file.

Every value is read as text and columns are picked by header name. All files read
together must have the same header; one with other columns, or the same in another order, fails the job; typing happens
later (``larder.operators.cleaning``). Quoted fields may hold commas, doubled
quotes and newlines, so files are read whole (``multiLine``): one export file
is one task, and many files spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Lines of the CSV files at ``path`` as (src_file, src_line, *columns), all text.

    ``src_line`` is the place at which a record was read: one task reads a whole file in order, so it rises from line to line
    within a file. A task's first file has the numbers of its lines (the header is line 1), later ones go on from there. A
    column missing from a file's header is an error.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("mode", "FAILFAST").option("enforceSchema", False).csv(path))
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"columns not in the export header: {', '.join(missing)}")
    return raw.select(
        F.col("_metadata.file_name").alias("src_file"), (F.monotonically_increasing_id() + 2).alias("src_line"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])

"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random projection;
vectors near a cut go to both sides. Similar vectors end in a common leaf of at least
one tree almost surely. The first levels are fitted on a bounded sample and sent to all
tasks; a leaf that is still large is split further by the task that compares it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components

SAMPLE_ROWS = 20_000
LEAF_ROWS = 1_000
SPILL = 0.25
BLOCK_ROWS = 1_024


@dataclass
class Tree:
    """A complete binary tree; node i has the children 2i + 1 and 2i + 2."""

    depth: int
    planes: np.ndarray
    cuts: np.ndarray
    margins: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers; a row near a cut appears once for each side."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            height = np.einsum("ij,ij->i", vectors[rows], self.planes[nodes]) - self.cuts[nodes]
            low, high = height <= self.margins[nodes], height >= -self.margins[nodes]
            rows = np.concatenate([rows[low], rows[high]])
            nodes = np.concatenate([2 * nodes[low] + 1, 2 * nodes[high] + 2])
        return rows, nodes


def fit_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    random = np.random.default_rng(seed)
    count = max(1, 2 ** depth - 1)
    tree = Tree(depth, random.normal(size=(count, sample.shape[1])), np.zeros(count), np.zeros(count))
    members = {0: sample}
    for node in range(2 ** depth - 1):
        own = members.pop(node)
        height = own @ tree.planes[node]
        if len(own):
            tree.cuts[node], tree.margins[node] = np.median(height), SPILL * height.std()
        members[2 * node + 1] = own[height <= tree.cuts[node]]
        members[2 * node + 2] = own[height > tree.cuts[node]]
    return tree


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, trees: int = 8) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Returns vec_id,
    n_links (other rows linked directly), component_id (smallest vec_id reachable over
    links) and kept (whether the row is its component's representative), one row per
    input row. Vectors that are null, zero, of another length than most, or hold null or
    non-finite components are linked with nothing. Equal vectors are compared once.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    length = (rows.where("size(v) > 0").groupBy(F.size("v").alias("length")).count()
              .orderBy(F.desc("count"), "length").first())
    usable = F.expr(f"vec_id is not null and size(v) = {length['length'] if length else 0}"
                    " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                    " and exists(v, x -> x <> 0)")
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    distinct = (rows.where("v is not null").groupBy("v")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())

    links = _leaf_links(distinct, min_cosine, trees)
    counted = _counted_links(distinct, connected_components(links), min_cosine)
    found = (distinct.join(counted, "id", "left")
             .select("v", F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(found, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of length 1, one a row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _leaf_links(distinct: DataFrame, min_cosine: float, trees: int) -> DataFrame:
    """Links that connect, within each leaf of each tree, what its similar pairs connect."""
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()["v"]
    depth = max(0, int(np.ceil(np.log2(max(1, distinct.count()) / LEAF_ROWS))))
    depth = min(depth, int(np.log2(max(1, len(sample)) / 16 + 1)))
    forest = [fit_tree(_matrix(sample), depth, seed) for seed in range(trees)] if len(sample) else []

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            for number, tree in enumerate(forest):
                rows, leaves = tree.leaves(_matrix(batch.column("v")))
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), number), pa.int32()), pa.array(leaves), *taken.columns],
                    ["tree", "leaf", "id", "v"])

    def compare(table: pa.Table) -> pa.Table:
        ids, matrix = table["id"].to_numpy(), _matrix(table["v"])
        found = [(ids[rows], ids[rows[labels]]) for rows in _small_leaves(matrix, np.arange(len(ids)), 0)
                 for labels in [local_components(matrix[rows], min_cosine)]]
        a, b = (np.concatenate(side) for side in zip(*found, strict=True))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return (distinct.select("id", "v").mapInArrow(place, "tree int, leaf long, id long, v array<double>")
            .groupBy("tree", "leaf").applyInArrow(compare, "a long, b long"))


def _small_leaves(matrix: np.ndarray, rows: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """Go on splitting rows while that makes them fewer."""
    if len(rows) > 2 * LEAF_ROWS:
        height = matrix[rows] @ np.random.default_rng(level).normal(size=matrix.shape[1])
        cut, margin = np.median(height), SPILL * height.std()
        sides = rows[height <= cut + margin], rows[height >= cut - margin]
        if max(map(len, sides)) < 0.9 * len(rows):
            for side in sides:
                yield from _small_leaves(matrix, side, level + 1)
            return
    yield rows


def local_components(matrix: np.ndarray, min_cosine: float) -> np.ndarray:
    """For each row the first row that it is connected with; only blocks of cosines are held."""
    labels = np.arange(len(matrix))
    while True:
        before = labels.copy()
        for start in range(0, len(matrix), BLOCK_ROWS):
            near = matrix[start:start + BLOCK_ROWS] @ matrix.T >= min_cosine
            lowest = np.where(near, labels, len(matrix)).min(axis=1)
            labels[start:start + BLOCK_ROWS] = np.minimum(labels[start:start + BLOCK_ROWS], lowest)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _counted_links(distinct: DataFrame, component: DataFrame, min_cosine: float) -> DataFrame:
    """Count, for each connected vector, the rows of other vectors that it is linked with.

    Components are cut into blocks of bounded size, and each pair of blocks is compared
    by its own call, so that no task holds a whole component.
    """
    members = distinct.join(component, F.col("id") == F.col("node")).drop("node").checkpoint()
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocks = (members.join(sizes, "component")
              .groupBy("component", F.expr("pmod(xxhash64(id), blocks)").alias("block"))
              .agg(F.collect_list(F.struct("id", "v", "copies")).alias("members")).checkpoint())

    def count(batches):
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                one, other = left.values, right.values
                near = _matrix(one.field("v")) @ _matrix(other.field("v")).T >= min_cosine
                ids = one.field("id").to_numpy()
                near &= ids[:, None] != other.field("id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(near @ other.field("copies").to_numpy())], ["id", "near"])

    counts = (blocks.select("component", F.col("members").alias("left"))
              .join(blocks.select("component", F.col("members").alias("right")), "component")
              .select("left", "right").mapInArrow(count, "id long, near long")
              .groupBy("id").agg(F.sum("near").alias("near")))
    return counts.join(component, F.col("id") == F.col("node")).select("id", "component", "near")

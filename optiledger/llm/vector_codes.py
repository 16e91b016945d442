"""Product quantisation of vectors in whole numbers, with nearest entries found by a GNAT.

Each component becomes floor(4096 * x). Vectors are cut into equal parts, and
each part gets the index of the nearest entry of its position's codebook. A
codebook starts as the parts of the vectors with the smallest ids; each round
assigns all parts and moves every entry to the floored mean of its own.

The entries of a codebook are searched by a geometric near-neighbour access
tree. A node holds split points and, for each of them, the range of its
distances to the entries below every split point. A query's distance to the
split points rules out whole subtrees whose range it cannot meet within the
best distance so far. Ranges are widened by more than the rounding error and
must be missed strictly, so no tie is lost; squared distances are compared as
whole numbers, and of equal ones the lower index counts.

Left out are vectors that are null, hold null or non-finite components, or are
shorter than the longest. Rows with a null id come last among the starting
entries; repeated rows count each. With fewer vectors than entries, codebooks
are smaller. Components must lie within 2**17, and the length must be a
multiple of the number of parts; anything else raises an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.llm.text import COUNTER_BLOCK, hashed_counts
from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage

SCALE = 4096
COMPONENT_LIMIT = 1 << 17
PARTS, ENTRIES, ROUNDS = 8, 16, 6
DEGREE = 4
# Relative widening of distance ranges, far above the error of a square root.
SLACK = 1e-12


def squared_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    step = points - entry
    return np.einsum("ij,ij->i", step, step)


class AccessTree:
    """A GNAT over some entries of a codebook."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        # Split points far from each other: each next one is the farthest from those before.
        self.splits = [int(members[0])]
        near = squared_distances(entries[members], entries[self.splits[0]])
        while len(self.splits) < min(DEGREE, len(members)):
            near[np.isin(members, self.splits)] = -1
            self.splits.append(int(members[np.argmax(near)]))
            near = np.minimum(near, squared_distances(entries[members], entries[self.splits[-1]]))
        below = members[~np.isin(members, self.splits)]
        self.children, self.low, self.high = [], [], []
        if len(below):
            distance = np.sqrt(np.stack([squared_distances(entries[below], entries[s]) for s in self.splits]))
            owner = np.argmin(distance, axis=0)
            for own in (owner == i for i in range(len(self.splits))):
                if own.any():
                    self.children.append(AccessTree(entries, below[own]))
                    self.low.append(distance[:, own].min(axis=1))
                    self.high.append(distance[:, own].max(axis=1))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the entry nearest to each point."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        index = np.full(len(points), len(self.entries))
        self._search(points, np.arange(len(points)), best, index)
        return index, best

    def _search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        own = points[rows]
        distance = np.stack([squared_distances(own, self.entries[s]) for s in self.splits])
        for s, found in zip(self.splits, distance):
            closer = (found < best[rows]) | ((found == best[rows]) & (s < index[rows]))
            best[rows[closer]], index[rows[closer]] = found[closer], s
        distance = np.sqrt(distance)
        for child, low, high in zip(self.children, self.low, self.high):
            reach = np.sqrt(best[rows])
            slack = SLACK * (distance + reach + high[:, None])
            missed = (distance - reach > high[:, None] + slack) | (distance + reach < low[:, None] - slack)
            alive = rows[~missed.any(axis=0)]
            if len(alive):
                child._search(points, alive, best, index)


def _matrix(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """A column of equally long number lists as an array (part, row, position)."""
    parts, _, width = codebooks.shape
    flat = column.flatten().to_numpy().astype(np.int64)
    return flat.reshape(len(column), parts, width).transpose(1, 0, 2)


def whole_vectors(df: DataFrame, id_column: str, vector_column: str, carry: str) -> DataFrame:
    """The usable vectors in whole numbers: ``vec_id``, ``label``, ``vector``."""
    x = F.col(vector_column)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = df.where(usable).select(F.col(id_column).cast("long").alias("vec_id"), F.col(carry).alias("label"),
                                   x.cast("array<double>").alias("vector"))
    whole = F.transform("vector", lambda v: F.when(F.abs(v) < COMPONENT_LIMIT, F.floor(v * SCALE).cast("int")).otherwise(
        F.raise_error(F.lit(f"vector components must lie within {COMPONENT_LIMIT}")).cast("int")))
    return cut_lineage(rows.withColumn("vector", whole))


def next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move every entry (part, entry, position) to the floored mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape
    needed = parts * entries * (width + 1)
    slots = needed if needed <= COUNTER_BLOCK else -(-needed // COUNTER_BLOCK) * COUNTER_BLOCK

    def add(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trees = [AccessTree(book) for book in codebooks]
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for own, tree, points in zip(total, trees, _matrix(batch.column(0), codebooks)):
                index, _ = tree.nearest(points)
                np.add.at(own, index, np.c_[points, np.ones(len(points), np.int64)])
        return np.r_[total.ravel(), np.zeros(slots - needed, np.int64)]

    total = hashed_counts(vectors.select("vector"), slots, add)[:needed].reshape(parts, entries, width + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), codebooks)


def _encode(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [AccessTree(book) for book in codebooks]
        for batch in batches:
            found = [tree.nearest(points) for tree, points in zip(trees, _matrix(batch.column(2), codebooks))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], names=["vec_id", "label", "code", "error"])
    return encode


def compress_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> DataFrame:
    """Code every vector by its nearest codebook entries; at most 256 entries.

    Returns ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared
    distance to the coded vector), ``label_error`` (summed over equal labels)
    and ``codebooks_sha256``.
    """
    spark = df.sparkSession
    ship_package(spark)
    vectors = whole_vectors(df, id_column, vector_column, label_column)
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == length)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = next_codebooks(vectors, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    label = vectors.schema["label"].dataType.simpleString()
    coded = cut_lineage(vectors.mapInArrow(_encode(codebooks), f"vec_id long, label {label}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings of a folder."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

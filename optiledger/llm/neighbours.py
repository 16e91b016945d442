"""Approximate nearest neighbours by multiprobe p-stable hashing.

Nearness is the inner product. Vectors are scaled by the largest norm and
lifted to the unit sphere by one more coordinate, where the nearest vector has
the largest inner product. Each of ``tables`` hash tables cuts ``projections``
random Gaussian projections into cells of ``width``. A query looks into its own
bucket and into those reached by stepping to neighbouring cells, in the order
of their estimated success: the squared distance to the crossed boundaries,
smallest first. Candidates of all tables are compared exactly in double
precision.

Equal vectors are indexed once with their smallest ids, which is exact since
they tie. Vectors and queries are stored once, in blocks that carry their
buckets. Blocks meet in pairs, in which only vectors of a probed bucket are
compared, so no vector is copied for each of its probes and no task holds a
bucket. Each task keeps the best ``k + 1`` vectors per query and drops the rest.
Queries whose buckets hold too few vectors, as in small tables, are compared
with all vectors.

Vectors that are null, zero, of an unusual length, or hold null or non-finite
components take no part, nor do rows with a null id. Rows that repeat an id and
vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage

TABLES, PROJECTIONS, WIDTH, PROBES = 6, 6, 2.0, 56
# Vectors and queries of a block, and blocks of vectors that a task compares with a block of queries.
BLOCK_VECTORS, QUERY_BLOCK, BLOCKS_TOGETHER = 65536, 2048, 4
# Candidates per query that are held before all but the best are dropped.
HELD = 100


class Hashes:
    """The random projections of all tables and their buckets."""

    def __init__(self, dimensions: int, largest: float, tables: int = TABLES, projections: int = PROJECTIONS,
                 width: float = WIDTH, seed: int = 0):
        random = np.random.default_rng(seed)
        self.largest = largest
        self.lines = random.normal(size=(dimensions + 1, tables * projections)) / width
        self.shift = random.uniform(size=tables * projections)
        self.shape = (-1, tables, projections)
        steps = np.stack(np.meshgrid(*[[-1, 0, 1]] * projections, indexing="ij"), -1)
        self.steps = steps.reshape(-1, projections)
        self.code = random.integers(1, 1 << 62, projections) | 1

    def cells(self, lifted: np.ndarray) -> np.ndarray:
        return (lifted @ self.lines + self.shift).reshape(self.shape)

    def index(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        x = vectors / self.largest
        rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(1, keepdims=True)))
        return np.floor(self.cells(np.c_[x, rest])).astype(np.int64) @ self.code

    def probe(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """The buckets that each query visits in each table, most promising first."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = self.cells(np.c_[unit, np.zeros(len(unit))])
        cell = np.floor(at)
        inside = at - cell
        costs = np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2], -1)
        cost = sum(costs[:, :, i, self.steps[:, i] + 1] for i in range(self.steps.shape[1]))
        probes = min(probes, len(self.steps))
        best = np.argsort(cost, axis=2, kind="stable")[:, :, :probes]
        own = cell.astype(np.int64) @ self.code
        return own[:, :, None] + (self.steps @ self.code)[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _blocks(hashes: Hashes | None, probes: int | None, rows: int):
    """Turn (id, vector) rows into blocks with the buckets of each table; without hashes all share one bucket."""
    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([p.column(0).to_numpy() for p in parts])
        vectors = np.concatenate([_matrix(p.column(1)) for p in parts])
        if hashes is None:
            buckets = np.zeros((len(ids), 1, 1), np.int64)
        else:
            buckets = hashes.index(vectors)[:, :, None] if probes is None else hashes.probe(vectors, probes)
        columns = ids, vectors, buckets.transpose(1, 0, 2)
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns],
                                          names=["ids", "vectors", "buckets"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            while batch.num_rows:
                parts.append(batch.slice(0, rows - held))
                held += parts[-1].num_rows
                batch = batch.slice(parts[-1].num_rows)
                if held == rows:
                    yield block(parts)
                    parts, held = [], 0
        if parts:
            yield block(parts)
    return build


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k best distinct vectors of each query."""
    query, vector, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((vector, query))
    query, vector, score = query[order], vector[order], score[order]
    new = np.r_[True, (np.diff(query) != 0) | (np.diff(vector) != 0)]
    query, vector, score = query[new], vector[new], score[new]
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    starts = np.flatnonzero(np.r_[True, np.diff(query) != 0])
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
    return query[rank < k], vector[rank < k], score[rank < k]


def _compare(k: int, dimensions: int, tables: int):
    """Keep each query's k best vectors among those that share a bucket with it, over pairs of blocks."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, found, held = None, [], 0

        def best() -> pa.RecordBatch:
            rows, vectors, scores = _best(found, k)
            return pa.RecordBatch.from_arrays([pa.array(queries[rows]), pa.array(vectors), pa.array(scores)],
                                              names=["query", "vector", "score"])

        for batch in batches:
            for q_ids, q_vectors, q_buckets, ids, vectors, buckets in zip(*[c.to_pylist() for c in batch.columns]):
                if q_ids != asking:
                    if found:
                        yield best()
                    asking, found, held = q_ids, [], 0
                    queries, looking = np.frombuffer(q_ids, np.int64), np.frombuffer(q_vectors).reshape(-1, dimensions)
                    probed = np.frombuffer(q_buckets, np.int64).reshape(tables, -1)
                    q_order = np.argsort(probed, axis=1, kind="stable")
                    probed = np.take_along_axis(probed, q_order, 1)
                    q_order //= probed.shape[1] // len(queries)
                    bars = np.full(len(queries), -np.inf)
                others, stored = np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, dimensions)
                for table, own in enumerate(np.frombuffer(buckets, np.int64).reshape(tables, -1)):
                    order = np.argsort(own, kind="stable")
                    starts = np.flatnonzero(np.r_[True, np.diff(own[order]) != 0])
                    low, high = (np.searchsorted(probed[table], own[order][starts], side) for side in ("left", "right"))
                    for members, a, b in zip(np.split(order, starts[1:]), low, high):
                        if a == b:
                            continue
                        row = q_order[table, a:b]
                        scores = looking[row] @ stored[members].T
                        i, j = np.nonzero(scores >= bars[row, None])
                        found.append((row[i], others[members[j]], scores[i, j]))
                        held += len(i)
                        if held > HELD * len(queries):
                            found = [_best(found, k)]
                            held = len(found[0][0])
                            last = np.flatnonzero(np.r_[np.diff(found[0][0]) != 0, True])
                            full = last[np.diff(np.r_[-1, last]) == k]
                            # A little below the last score, as products may round differently.
                            bars[found[0][0][full]] = found[0][2][full] - 1e-9
        if found:
            yield best()
    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", tables: int = TABLES, projections: int = PROJECTIONS,
            width: float = WIDTH, probes: int = PROBES, seed: int = 0) -> DataFrame:
    """The k nearest found of each query, its own id excepted: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the columns of ``vectors``. Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("vector")
        bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
                         ).where(F.col("id").isNotNull() & x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0))

    every = usable(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    sizes = every.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("largest"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashes = Hashes(common.n, common.largest, tables, projections, width, seed)
    every = every.where(F.size("vector") == common.n)

    # Each distinct vector stands for its k + 1 smallest ids.
    by_id = Window.partitionBy("vector").orderBy("id")
    distinct = cut_lineage(
        every.distinct().withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("first"), "ids", "vector"))
    asked = usable(queries).where(F.size("vector") == common.n).distinct().withColumnRenamed("id", "query_id")
    asked = cut_lineage(asked.join(distinct.select("vector", "first"), "vector", "left").select(
        "query_id", F.coalesce("first", -F.col("query_id") - 1).alias("query"), "vector"))

    looking = cut_lineage(asked.groupBy("query").agg(F.first("vector").alias("vector")))
    stored = distinct.select(F.col("first").alias("id"), "vector")
    n_stored = distinct.count()

    def best_of(looking: DataFrame, hashes: Hashes | None) -> DataFrame:
        """The best k + 1 vectors of each query; blocks are stored once, as every pair of them meets."""
        def blocks(df: DataFrame, count: int, probes: int | None, rows: int, together: int) -> DataFrame:
            parts = max(1, min(count // QUERY_BLOCK, spark.sparkContext.defaultParallelism), -(-count // (rows * together)))
            return cut_lineage(df.repartition(parts).mapInArrow(
                _blocks(hashes, probes, rows), "ids binary, vectors binary, buckets binary"))

        asking = blocks(looking, looking.count(), probes, QUERY_BLOCK, 1)
        others = blocks(stored, n_stored, None, BLOCK_VECTORS, BLOCKS_TOGETHER)
        met = asking.toDF("q_ids", "q_vectors", "q_buckets").crossJoin(others.hint("shuffle_replicate_nl"))
        found = met.mapInArrow(_compare(k + 1, common.n, tables if hashes else 1), "query long, vector long, score double")
        merged = found.groupBy("query", "vector").agg(F.max("score").alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vector")
        return cut_lineage(merged.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1))

    merged = best_of(looking, hashes)
    enough = merged.where(F.col("nth") == min(k + 1, n_stored)).select("query")
    short = looking.join(enough, "query", "left_anti")
    if not short.isEmpty():
        merged = merged.join(enough, "query", "left_semi").union(best_of(short, None))
    members = merged.join(distinct.select(F.col("first").alias("vector"), "ids"), "vector").select(
        "query", "score", F.explode("ids").alias("vec_id"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select("query_id", "query").join(members, "query").where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))

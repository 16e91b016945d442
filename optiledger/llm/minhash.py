"""Near-duplicate removal by MinHash with tensored banding.

A table key of six minhashes finds similar documents with few false partners,
but only many tables find all of them. The keys are therefore formed by pairs:
two collections of ten half keys, of three minhashes each, give 100 table keys
from 60 minhashes instead of 600. Two documents of similarity s share a table
unless one collection has no half key in common, so the chance to miss them is
at most 2 * (1 - s**3)**10: 0.0002 at 0.85, far less above. Half keys of the
first collection that only one document has are dropped before keys are formed.

Candidates are verified on their full shingle sets. A few leaders are drawn in
each table, and each document first meets the closest leader of every draw.
This joins most of a large group by few pairs. Then all pairs are verified that
share a table but still lie in different groups, so no group, however large, is
spread into all its pairs. Lengths and 512-bit parities of the sets sort out
pairs that cannot link.

Equal sets are handled as one. A null text has no words; texts without words
are linked with nothing. Rows with a null id are returned but link nothing.
Shorter texts than one shingle count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.llm.components import connected_components
from optiledger.llm.shingle_join import PARITY_WORDS, document_sets, parity, set_key, verified_links
from optiledger.llm.text import mix
from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage

HALF_KEYS, MINHASHES = 10, 3
LEADERS = 3
# Shingles that are hashed at a time, to bound the memory of long texts.
SLICE = 1 << 14

_random = np.random.default_rng(13)
_salts = _random.integers(0, 1 << 63, (2 * HALF_KEYS * MINHASHES, 1), dtype=np.uint64)
_factors = _random.integers(0, 1 << 63, _salts.shape, dtype=np.uint64) | np.uint64(1)
_joins = _random.integers(0, 1 << 63, (2 * HALF_KEYS, MINHASHES), dtype=np.uint64) | np.uint64(1)
_places = np.arange(2 * HALF_KEYS, dtype=np.uint64)


def half_keys(own: np.ndarray) -> np.ndarray:
    """Both collections of half keys of a set of shingle hashes."""
    least = np.stack([((own[a:a + SLICE] ^ _salts) * _factors).min(axis=1) for a in range(0, len(own), SLICE)]).min(axis=0)
    return mix((mix(least).reshape(-1, MINHASHES) * _joins).sum(axis=1, dtype=np.uint64) + _places).view(np.int64)


_SKETCH = "doc_id long, n long, node long, first array<long>, second array<long>, parity array<long>"


def _sketches(size: int):
    """Size, fingerprint and half keys of each set; only the first of equal sets in a task gets its keys."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows = batch.num_rows
            n, node = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            sketch = [[None] * rows for _ in range(3)]
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for i, own in document_sets(batch.column(1), size):
                n[i], node[i] = len(own), set_key(own)
                if known[i] and node[i] not in seen:
                    seen.add(int(node[i]))
                    keys = half_keys(own)
                    found = keys[:HALF_KEYS], keys[HALF_KEYS:], np.frombuffer(parity(own), np.int64)
                    for column, value in zip(sketch, found):
                        column[i] = value
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(node, mask=n == 0),
                 *[pa.array(column, pa.list_(pa.int64())) for column in sketch]],
                names=["doc_id", "n", "node", "first", "second", "parity"])
    return build


def table_keys(nodes: DataFrame) -> DataFrame:
    """The table keys of each set that may have a partner: ``key``, ``node``."""
    halves = nodes.select("node", "second", F.explode("first").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1").select("half")
    return halves.join(shared, "half").select("half", "node", F.explode("second").alias("other")).select(
        F.xxhash64("half", "other").alias("key"), "node")


def open_tables(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of tables whose sets lie in different groups: ``key``, ``node``, ``component``."""
    placed = keys.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    return cut_lineage(placed.join(mixed.select("key"), "key"))


def parity_distance(left: str, right: str) -> Column:
    """The number of differing bits, which never exceeds that of differing shingles."""
    return sum((F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(PARITY_WORDS)), F.lit(0))


def may_link(n: str, m: str, left: str, right: str, percent: int) -> Column:
    """Whether sets of n and m shingles with these parities can be similar enough."""
    need = F.ceil(percent * (F.col(n) + F.col(m)) / (100 + percent))
    return (F.least(n, m) >= need) & (parity_distance(left, right) <= F.col(n) + F.col(m) - 2 * need)


def closest_leaders(keys: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set and, for every draw, the closest leader of its tables, if any may link."""
    drawn = [F.min_by("node", F.xxhash64("node", F.lit(draw))) for draw in range(LEADERS)]
    leaders = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_sets"), F.array(*drawn).alias("_leaders")).where("_sets > 1")
    pairs = keys.join(leaders, "key").select(F.col("node").alias("b"), F.posexplode("_leaders").alias("draw", "a")).where(
        "a <> b").distinct()
    x = nodes.select(F.col("node").alias("a"), F.col("n").alias("_n"), F.col("parity").alias("_x"))
    y = nodes.select(F.col("node").alias("b"), F.col("n").alias("_m"), F.col("parity").alias("_y"))
    closest = pairs.join(x, "a").join(y, "b").where(may_link("_n", "_m", "_x", "_y", percent)).groupBy("b", "draw").agg(
        F.min_by("a", F.struct(parity_distance("_x", "_y"), "a")).alias("a"))
    return closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def pairs_between_groups(tables: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a table, may link and lie in different groups.

    In each table, the sets outside the group of its smallest set meet all
    others; those inside it do not meet each other.
    """
    main = tables.groupBy("key").agg(F.min(F.struct("node", "component")).alias("_first")).select(
        "key", F.col("_first.component").alias("main"))
    members = cut_lineage(tables.join(main, "key").join(nodes.select("node", "n", "parity"), "node"))
    outside = members.where("component <> main").select(
        "key", *[F.col(c).alias(f"_{c}") for c in ("node", "component", "n", "parity")])
    apart = (F.col("component") != F.col("_component")) & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("_node")))
    return members.join(outside, "key").where(apart & may_link("n", "_n", "parity", "_parity", percent)).select(
        F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")).distinct()


def near_copies(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                percent: int = 80) -> DataFrame:
    """Every row's set size and group, and whether it stays: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents link when 100 * |A and B| >= percent * |A or B| over their sets
    of distinct word shingles. ``component_id`` is the smallest id that links
    lead to; the row with this id is kept.
    """
    spark = df.sparkSession
    ship_package(spark)
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    documents = cut_lineage(texts.mapInArrow(_sketches(size), _SKETCH))
    marks = documents.where("doc_id is not null and node is not null").select("doc_id", "node")
    nodes = cut_lineage(documents.where("first is not null").dropDuplicates(["node"]).drop("doc_id"))
    texts = texts.where("doc_id is not null")

    keys = cut_lineage(table_keys(nodes))
    first = cut_lineage(closest_leaders(keys, nodes, percent))
    groups = connected_components(verified_links(first, texts, marks, size, percent))
    rest = pairs_between_groups(open_tables(keys, groups), nodes, percent)
    rest = cut_lineage(rest.join(first, ["a", "b"], "left_anti"))
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(joined.union(verified_links(rest, texts, marks, size, percent)))

    member = marks.groupBy("node").agg(F.min("doc_id").alias("_least")).join(groups, "node", "left").select(
        "node", "_least", F.coalesce("component", "node").alias("component"))
    least = member.groupBy("component").agg(F.min("_least").alias("component_id"))
    least = member.join(least, "component").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return documents.join(least, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the documents of a folder: 85% of their five-word shingles in common."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)

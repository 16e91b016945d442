"""Mixing sources to target weights by systematic sampling.

A document's size is its number of words. The sources, in code point order
with null last, weigh 1, 2, 3, repeating, and share all words by weight; no
source takes more than ``max_repeats`` times its own words, and what it leaves
is shared among the others. Every document of a source is expected the same
number of times. Walking through the source by size, these expected copies are
added up from one random offset, and a document is taken once for each whole
number passed; so sizes are drawn evenly and the total comes near its target.

A null text has no words. Rows that repeat a document's id, source and size
share one decision. The offsets depend on the seed and the source alone, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optiledger.llm.columns import unused_name
from optiledger.operators.ordering import global_position

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3.0


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source of ``sources`` (``source``, ``source_size``).

    Where ``s`` words fill a source, its target is min(max_repeats * s, level * weight),
    with one level for all. Sources are filled in the order in which they
    reach their limit; the first that the remaining words can't fill sets the
    level. The windows hold one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_nth") % len(weights) + 1).cast("int"))
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
             ) / F.sum("_weight").over(rest)
    return (
        sources.withColumn("_nth", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight).withColumn("_limit", limit)
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", level).withColumn("_turn", F.row_number().over(by_limit))
        .withColumn("_level", F.min(F.when(F.col("_full_at") > F.col("_level"), F.struct("_turn", "_level")))
                    .over(Window.partitionBy())["_level"])
        .select("source", "source_size",
                F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))).alias("target")))


def _sizes(df: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    return df.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))


def sampled_copies(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source", seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often each distinct (doc_id, source, size) is taken.

    Returns these columns with ``rows`` (how many rows share them),
    ``source_size``, ``target`` and ``copies``.
    """
    keys = _sizes(df, id_column, text_column, source_column).groupBy("doc_id", "source", "size").agg(
        F.count(F.lit(1)).alias("rows"))
    order = [F.asc_nulls_last("source"), F.asc("size"), F.asc_nulls_last("doc_id")]
    placed = global_position(keys, order, name="_at", start=0)
    sources = placed.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                           F.min("_at").alias("_first"))
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats)
    rates = targets.withColumnRenamed("source", "_source").join(
        sources.select(F.col("source").alias("_of"), "_first"), F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    nth = F.col("_at") - F.col("_first")
    copies = F.floor(offset + rate * (nth + 1)) - F.floor(offset + rate * nth)
    return placed.join(rates, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "rows", "source_size", "target", copies.cast("long").alias("copies"))


def mix_sources(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``df`` as many times as it is taken."""
    of, source, words, copies, nth = (unused_name(df, name) for name in ("_id", "_source", "_size", "_copies", "_nth"))
    taken = sampled_copies(df, id_column, text_column, source_column, seed).where("copies > 0").select(
        "doc_id", "source", "size", "copies").toDF(of, source, words, copies)
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    same = (F.col(id_column).eqNullSafe(F.col(of)) & F.col(source_column).eqNullSafe(F.col(source)) & (size == F.col(words)))
    return df.join(taken, same).withColumn(nth, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*df.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of a folder, one row per document."""
    taken = sampled_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return taken.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

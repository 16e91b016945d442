"""Exact duplicate removal by sorting document contents.

Texts count as equal when they are identical after deleting ASCII blanks.
Copies that meet in one input batch are merged before the shuffle, so even a
text that fills a third of a corpus reaches its partition as a few rows. The
rest is range-partitioned by sampled splitters and sorted on disk; equal texts
are then neighbours, and each text is compared in full with the one before.

Of equal texts the row with the most code points stays, then the one with the
smallest id (a null id comes last). A null text counts as empty; all empty
texts are equal. Rows that repeat a kept row wholly are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optiledger.session import ship_package

# Splitters compare this many characters and then a hash, so that they stay
# small and documents with a common beginning still spread over partitions.
SPLITTER_CHARS = 64


def normalised(text: str | Column) -> Column:
    """The text without ASCII blanks; a null text is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _merge_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the best row of each text in a batch, with the number of its copies."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        codes = pc.dictionary_encode(batch.column("_content")).indices.to_numpy(zero_copy_only=False)
        ids = batch.column("_id")
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        order = np.lexsort((ids.fill_null(0).to_numpy(zero_copy_only=False), missing,
                            -batch.column("_chars").to_numpy(zero_copy_only=False), codes))
        first = order[np.r_[True, np.diff(codes[order]) > 0]]
        kept = batch.take(pa.array(first))
        copies = pa.array(np.bincount(codes), pa.int64())
        yield kept.set_column(kept.schema.get_field_index("_copies"), "_copies", copies)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows, give the first row of each run of equal texts with the run's size."""

    def finished(rows: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        digests = [hashlib.sha256(x.as_buffer()).hexdigest() for x in rows.column("_content")]
        return pa.RecordBatch.from_arrays(
            [*[rows.column(i) for i, name in enumerate(rows.schema.names)
               if name not in ("_content", "_copies", "_prefix", "_hash")],
             pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            names=[*[n for n in rows.schema.names if n not in ("_content", "_copies", "_prefix", "_hash")],
                   "_group_size", "_sha256"])

    open_row, open_size = None, 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = batch.column("_content")
        new = np.ones(batch.num_rows, dtype=bool)
        new[0] = open_row is None or texts[0] != open_row.column("_content")[0]
        if batch.num_rows > 1:
            new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        copies = batch.column("_copies").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if len(starts) == 0:
            open_size += int(copies.sum())
            continue
        if open_row is not None:
            yield finished(open_row, np.array([open_size + int(copies[:starts[0]].sum())]))
        sizes = np.add.reduceat(copies, starts)
        if len(starts) > 1:
            yield finished(batch.take(pa.array(starts[:-1])), sizes[:-1])
        open_row, open_size = batch.take(pa.array(starts[-1:])), int(sizes[-1])
    if open_row is not None:
        yield finished(open_row, np.array([open_size]))


def distinct_contents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per distinct text: ``keep_id``, ``keep_chars``, ``group_size`` and ``text_sha256``.

    Only ids travel with the texts; callers join the rows that stay.
    """
    ship_package(df.sparkSession)
    rows = df.select(
        F.col(id_column).cast("long").alias("_id"),
        F.length(F.coalesce(F.col(text_column), F.lit(""))).cast("long").alias("_chars"),
        normalised(text_column).alias("_content"), F.lit(1).cast("long").alias("_copies"))
    merged = rows.mapInArrow(_merge_batch, rows.schema).withColumns({
        "_prefix": F.substring("_content", 1, SPLITTER_CHARS), "_hash": F.xxhash64("_content")})
    placed = merged.repartitionByRange("_prefix", "_hash").sortWithinPartitions(
        "_prefix", "_hash", "_content", F.desc("_chars"), F.asc_nulls_last("_id"))
    return placed.mapInArrow(_compare_neighbours, "_id long, _chars long, _group_size long, _sha256 string").select(
        F.col("_id").alias("keep_id"), F.col("_chars").alias("keep_chars"),
        F.col("_group_size").alias("group_size"), F.col("_sha256").alias("text_sha256"))


def drop_exact_copies(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns.

    Rows that share id, length and content with the one that stays count as
    repeats of it, and one of them is kept.
    """
    kept = distinct_contents(df, id_column, text_column).select(
        F.struct("keep_id", "keep_chars", "text_sha256").alias("_kept"))
    key = F.struct(F.col(id_column).cast("long").alias("keep_id"),
                   F.length(F.coalesce(F.col(text_column), F.lit(""))).cast("long").alias("keep_chars"),
                   F.sha2(normalised(text_column), 256).alias("text_sha256"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), key.alias("_key"))
    rows = rows.join(kept, F.col("_key").eqNullSafe(F.col("_kept")), "left_semi")
    return rows.dropDuplicates(["_key"]).select("_row.*")


def copy_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's group of equal texts and whether the row stays.

    Exactly one row of each group is ``kept``, also where rows repeat an id.
    """
    groups = distinct_contents(df, id_column, text_column)
    rows = df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.length(F.coalesce(F.col(text_column), F.lit(""))).cast("long").alias("_chars"),
        F.sha2(normalised(text_column), 256).alias("text_sha256"))
    same = Window.partitionBy("text_sha256", "doc_id", "_chars").orderBy(F.lit(0))
    first = F.row_number().over(same) == 1
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_chars") == F.col("keep_chars")) & first)
        .alias("kept"), "text_sha256")


def document_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the documents of a folder."""
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))

"""Global positions and gap-free numbering without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned on the order, numbered inside each
partition, and shifted by the cumulative row count of the partitions before
(one small aggregate with one row per partition). The order must be total:
callers end it with a unique key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from optiledger.sources.storage import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following the total ``order``.

    The order is evaluated once: the range-partitioned, sorted rows are cut
    from their lineage so that the partition counts and the numbered rows
    come from the same materialisation. Without ``partitions`` their number
    follows ``spark.sql.shuffle.partitions`` and adaptive execution.
    """
    placed = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = (
        placed
        .sortWithinPartitions(*order)
        .withColumn("_gp_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    part = (F.col("_gp_mid").bitwiseAND(F.lit(~_LOW_BITS)))
    counts = (
        ranged.groupBy(part.alias("_gp_part")).agg(F.count(F.lit(1)).alias("_gp_n"))
        .withColumn(
            "_gp_offset",
            F.coalesce(
                F.sum("_gp_n").over(Window.orderBy("_gp_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_gp_part", "_gp_offset")
    )
    return (
        ranged.join(F.broadcast(counts), part == F.col("_gp_part"))
        .withColumn(name, (F.col("_gp_offset") + F.col("_gp_mid").bitwiseAND(F.lit(_LOW_BITS)) + start)
                    .cast("long"))
        .drop("_gp_mid", "_gp_part", "_gp_offset")
    )


def small_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Positions for results bounded by a catalog-sized dimension (staff, products).

    One window over the whole result; use :func:`global_position` for results
    that grow with the ledger.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def running_totals(df: DataFrame, key: str, order: list[Column], value: str, number: str, total: str) -> DataFrame:
    """Number the rows of each key in ``order`` from 1, and add up ``value`` up to each row.

    Rows are range-partitioned on key and order, so a key with very many rows
    spreads over several ranges. Each range is numbered and summed on its own
    and shifted by what the key's earlier ranges hold, one row per range.
    """
    ranged = cut_lineage(df.repartitionByRange(F.col(key), *order).withColumn("_rt_range", F.spark_partition_id()))
    before = Window.partitionBy(key).orderBy("_rt_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(key, "_rt_range").agg(
        F.count(F.lit(1)).alias("_rt_rows"), F.sum(value).alias("_rt_sum")
    ).select(key, "_rt_range", F.coalesce(F.sum("_rt_rows").over(before), F.lit(0)).alias("_rt_rows"),
             F.coalesce(F.sum("_rt_sum").over(before), F.lit(0)).alias("_rt_sum"))
    inside = Window.partitionBy(key, "_rt_range").orderBy(*order)
    up_to_here = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumns({number: F.row_number().over(inside),
                            total: F.coalesce(F.sum(value).over(up_to_here), F.lit(0))})
        .join(offsets, [key, "_rt_range"])
        .withColumns({number: F.col(number) + F.col("_rt_rows"), total: F.col(total) + F.col("_rt_sum")})
        .drop("_rt_range", "_rt_rows", "_rt_sum")
    )

"""Surrogate keys for new rows.

New ids continue above the table's largest id, follow the request order and
leave no gaps. They are computed with a distributed range numbering (see
:mod:`optiledger.operators.ordering`), so the result does not depend on how
the input is split or partitioned, and no single task sees all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optiledger.operators.ordering import global_position


def assign_ids(rows: DataFrame, order: list[Column], existing: DataFrame, id_col: str,
               name: str) -> DataFrame:
    """Add ``name`` = max(existing.id_col) + rank of the row in ``order``.

    ``order`` must be total (end it with a unique request key). The current
    largest id is a one-row global aggregate crossed onto the numbered rows.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top"))
    numbered = global_position(rows, order, "_pos")
    return numbered.crossJoin(F.broadcast(top)).withColumn(
        name, (F.col("_top") + F.col("_pos")).cast("long")
    ).drop("_top", "_pos")

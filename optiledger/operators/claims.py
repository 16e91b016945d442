"""Requests that claim values nobody else may hold, accepted in order.

A request is accepted unless an earlier accepted request of another owner holds
one of its values; a rejected request blocks nothing. Deciding this one by one
would take a single task, so it goes in rounds. Each round accepts, all at
once, the requests whose values no earlier undecided request of another owner
claims, and rejects those that clash with them. The result equals the
sequential one; the number of rounds is the length of the longest chain in
which each decision depends on the one before, usually two or three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optiledger.sources.storage import cut_lineage


def rejected_claims(claims: DataFrame) -> DataFrame:
    """The ``seq`` of each request that is rejected.

    ``claims`` has one row for each claimed value: ``seq`` (unique to a
    request), ``owner`` and ``value``. NULL values claim nothing.
    """
    undecided = cut_lineage(claims.where("value is not null").select("seq", "owner", "value").distinct())
    rejected = claims.sparkSession.createDataFrame([], "seq long")
    while not undecided.isEmpty():
        first = undecided.groupBy("value").agg(F.min(F.struct("seq", "owner")).alias("_first"))
        held = undecided.join(first, "value")
        # The earliest request for the value by anyone but the owner who comes first.
        other = held.where("owner <> _first.owner").groupBy("value").agg(F.min("seq").alias("_other"))
        free = (F.col("owner") == F.col("_first.owner")) & (F.col("_other").isNull() | (F.col("seq") < F.col("_other")))
        accepted = held.join(other, "value", "left").groupBy("seq").agg(F.bool_and(free).alias("_free")).where("_free")
        taken = undecided.join(accepted, "seq", "left_semi").select("value", F.col("owner").alias("_holder")).distinct()
        lost = cut_lineage(undecided.join(taken, "value").where("owner <> _holder").select("seq").distinct())
        rejected = rejected.union(lost)
        undecided = cut_lineage(undecided.join(accepted.select("seq").union(lost), "seq", "left_anti"))
    return rejected

"""Boilerplate lines, found by how often a site repeats them.

A line is boilerplate on a site when more than ``ratio`` of the site's pages
hold it, on at least ``min_pages`` pages, so that small sites keep their text.
Lines are compared without surrounding blanks, and blank lines always stay.

Only line hashes are counted, once per page and merged before the shuffle. A
site has at most (lines per page / ratio) boilerplate lines, so they travel to
its pages as one short array and the pages themselves are never shuffled by
line. A null text gives a null text; a null site is a site of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.llm.columns import unused_name

RATIO = 0.05
MIN_PAGES = 5


BLANKS = " \t\n\v\f\r"


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(BLANKS))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def boilerplate_lines(df: DataFrame, site_column: str, text_column: str, ratio: float = RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Hashes of each site's boilerplate lines: ``site``, ``hashes``."""
    lines = F.filter(F.split(F.col(text_column), "\n"), lambda x: _trimmed(x) != "")
    keys = F.array_distinct(F.transform(lines, _line_key))
    pages = df.select(F.col(site_column).alias("site"), keys.alias("keys"))
    # A null key counts the page itself, so that one shuffle gives both counts.
    counts = pages.select("site", F.explode(
        F.concat(F.array(F.lit(None).cast("long")), F.coalesce(F.col("keys"), F.array().cast("array<bigint>")))
    ).alias("key")).groupBy("site", "key").agg(F.count(F.lit(1)).alias("pages"))
    totals = counts.where("key is null").select(F.col("site").alias("_site"), F.col("pages").alias("total"))
    repeated = counts.where(F.col("key").isNotNull() & (F.col("pages") >= min_pages))
    return (
        repeated.join(totals, F.col("site").eqNullSafe(F.col("_site")))
        .where(F.col("pages") > F.lit(ratio) * F.col("total"))
        .groupBy("site").agg(F.collect_list("key").alias("hashes")))


def drop_boilerplate(df: DataFrame, site_column: str = "source", text_column: str = "text",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``df`` with boilerplate lines taken out of its text, and ``dropped_lines``."""
    site, hashes, left = (unused_name(df, name) for name in ("_site", "_hashes", "_kept"))
    found = boilerplate_lines(df, site_column, text_column, ratio, min_pages).toDF(site, hashes)
    lines = F.split(F.col(text_column), "\n")
    kept = F.filter(lines, lambda x: (_trimmed(x) == "") | ~F.array_contains(F.col(hashes), _line_key(x)))
    changed = F.col(hashes).isNotNull() & F.col(text_column).isNotNull()
    rest = [F.col(f"`{c}`") for c in df.columns if c not in (text_column, "dropped_lines")]
    return (
        df.join(found, F.col(site_column).eqNullSafe(F.col(site)), "left")
        .withColumn(left, F.when(changed, kept))
        .select(*rest,
                F.when(changed, F.array_join(left, "\n")).otherwise(F.col(text_column)).alias(text_column),
                F.when(changed, F.size(lines) - F.size(left)).otherwise(0).cast("long").alias("dropped_lines")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder without the lines that their source repeats."""
    return drop_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))

"""Typed reads of the shop's tables.

Each table lives in ``<source>/<name>.parquet`` (a file or a folder of part
files). Reads always use the declared schema from :mod:`optiledger.schema`; the
footer of every part file is checked against it first so that a missing column
or a changed type fails loudly instead of turning into NULLs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optiledger.schema import SCHEMAS, TABLES


# Partition column of tables stored by month, such as 2024-03.
MONTH = "month"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


FOOTER_READS = 16


def check_stored_schema(spark: SparkSession, source: str, name: str) -> None:
    """Compare the Parquet footer of every part file of a table with its declared schema.

    Only footers are read, each in a Spark task, so any store that Spark reads
    will do. Raises :class:`SchemaMismatch` naming every missing column and
    every type that differs, with the number of files and one of them.
    """
    path = table_path(source, name)
    table = spark.read.parquet(path)
    files = [unquote(f) for f in table.inputFiles()]
    found: dict[str, list[str]] = {}
    if len(files) < 2:
        for problem in _schema_problems(table.schema, SCHEMAS[name]):
            found[problem] = files
    else:
        def check(file: str) -> list[str]:
            # With the table's folder as base, columns stored as folder names count too.
            return _schema_problems(spark.read.option("basePath", path).parquet(file).schema, SCHEMAS[name])

        with ThreadPoolExecutor(FOOTER_READS) as pool:
            for file, problems in zip(files, pool.map(check, files)):
                for problem in problems:
                    found.setdefault(problem, []).append(file)
    if found:
        raise SchemaMismatch(f"{name}: " + "; ".join(
            f"{problem} ({len(where)} of {len(files)} files, such as {where[0]})" if where else problem
            for problem, where in found.items()))


def _schema_problems(schema: T.StructType, declared: T.StructType) -> list[str]:
    stored = {f.name: f.dataType for f in schema}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b) and a.simpleString() == b.simpleString()


_CHECKED: dict[tuple[str, str], bool] = {}


def load_table(spark: SparkSession, source: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    Only declared columns are returned, so the month folders of a written
    snapshot add none. The footer check runs once per application and table path; later reads
    of the same path in the same application reuse the result.
    """
    path = table_path(source, name)
    if check and (spark.sparkContext.applicationId, path) not in _CHECKED:
        check_stored_schema(spark, source, name)
        _CHECKED[(spark.sparkContext.applicationId, path)] = True
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].names)


_STORED_BY_MONTH: dict[tuple[str, str], bool] = {}


def load_period(spark: SparkSession, source: str, name: str, first: dt.date | None, last: dt.date | None,
                check: bool = True) -> DataFrame:
    """A ledger table without the month folders that lie wholly outside ``first`` to ``last``.

    Tables that are not stored by month are read whole. Rows without a date
    are left out when months are. Callers still filter the exact times.
    """
    whole = load_table(spark, source, name, check)
    path = table_path(source, name)
    key = spark.sparkContext.applicationId, path
    if key not in _STORED_BY_MONTH:
        _STORED_BY_MONTH[key] = MONTH in spark.read.parquet(path).columns
    if not _STORED_BY_MONTH[key]:
        return whole
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField(MONTH, T.StringType())])
    df = spark.read.schema(schema).parquet(path)
    if first is not None:
        df = df.where(F.col(MONTH) >= f"{first:%Y-%m}")
    if last is not None:
        df = df.where(F.col(MONTH) <= f"{last:%Y-%m}")
    return df.select(*SCHEMAS[name].names)


def load_table_jdbc(spark: SparkSession, url: str, name: str, dbtable: str,
                    partition_column: str, lower_bound: int, upper_bound: int,
                    num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table from a live database in parallel ranges of a numeric key.

    Each of ``num_partitions`` tasks reads one stride of ``partition_column``
    between the bounds (rows outside them go to the first and last stride),
    and the columns are cast to the declared schema, so the result is
    interchangeable with :func:`load_table`.
    """
    df = spark.read.jdbc(url, dbtable, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name.lower() not in lower:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        cols.append(F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Tables(Mapping[str, DataFrame]):
    """An immutable bundle of table DataFrames, read lazily on first use.

    Write operators return a new bundle with some tables replaced, so a chain
    of writes never mutates its input.
    """

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, check: bool = True):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = frozenset(self._frames)
        self._check = check

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = load_table(self.spark, self.source, name, self._check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def period(self, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """A ledger table for use with a date filter from ``first`` to ``last``.

        Of a table stored by month, only the folders of these months are
        read; see :func:`load_period`.
        """
        if name in self._given or self.source is None:
            return self[name]
        return load_period(self.spark, self.source, name, first, last, self._check)

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source, merged, self._check)


def load_db(spark: SparkSession, source: str, check: bool = True) -> Tables:
    """The bundle of all tables under ``source``."""
    return Tables(spark, source, check=check)


def table_counts(spark: SparkSession, source: str, names: Iterable[str] = TABLES) -> DataFrame:
    """Read every table with its declared schema and count its stored rows.

    Fails on a missing column or a type mismatch. The counts come from one
    union of per-table global aggregates, so Spark answers them from the
    Parquet footers' row counts where it can and never moves table data.
    """
    parts = [
        load_table(spark, source, n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Entry point check: every table reads with its declared schema; row counts."""
    return table_counts(spark, source)

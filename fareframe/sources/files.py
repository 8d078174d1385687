"""Reading a set of Parquet files whose schemas drift, aligned by column name.

Monthly trip files gain, lose, re-case and re-type columns over the years.
``read_by_name`` merges the schemas of all files on the executors, splits the
files into groups only where types conflict, reads each group once, and unions
the groups by name. Names match ignoring case; where the types differ the wider
numeric type wins; a column absent from a group is NULL on its rows.

A table may be one file or a folder of part files. There is one scan per
schema group, and the union adds no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numeric types in widening order; a mix of these resolves to the later one.
_NUMERIC_ORDER = [
    T.ByteType(),
    T.ShortType(),
    T.IntegerType(),
    T.LongType(),
    T.FloatType(),
    T.DoubleType(),
]


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def list_files(spark: SparkSession, paths: str | Iterable[str]) -> list[str]:
    """Expand paths and globs to a sorted list of Parquet data files."""
    files = spark.read.parquet(*_as_list(paths)).inputFiles()
    return sorted(set(files))


def list_tables(spark: SparkSession, paths: str | Iterable[str]) -> list[str]:
    """The tables that paths and globs name, each a file or a folder of part files; folders are not opened."""
    conf, found = spark._jsc.hadoopConfiguration(), set()
    for text in _as_list(paths):
        path = spark._jvm.org.apache.hadoop.fs.Path(text)
        found |= {status.getPath().toString() for status in path.getFileSystem(conf).globStatus(path) or []}
    return sorted(found)


def table_name(path: str) -> str:
    """The last part of a table's path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def _parts(path: str) -> list[str]:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*|^/+", "", path).split("/")


def table_of_row(tables: Sequence[str]) -> Column:
    """The name of the table that a scanned row comes from, whether it is a file or a folder.

    All ``tables`` lie equally deep, as those that one glob matches do.
    """
    inside = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:/*|^/+", "")
    return F.element_at(F.split(inside, "/"), len(_parts(tables[0])))


def _merged_schema(spark: SparkSession, tables: Sequence[str]) -> T.StructType | None:
    """One schema for all files, merged on the executors; none if a column has conflicting types."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*tables).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" in str(error):
            return None
        raise


def schema_groups(spark: SparkSession, tables: Sequence[str]) -> list[tuple[T.StructType, list[str]]]:
    """The tables in as few groups as can be read with one schema each.

    Tables in name order mostly change their layout once in a while, so halving the list where
    types conflict takes few steps, however many files there are. A folder is opened only if
    its own files conflict.
    """
    merged = _merged_schema(spark, tables)
    if merged is not None:
        return [(merged, list(tables))]
    if len(tables) == 1:
        tables = list_files(spark, tables)
    half = len(tables) // 2
    return schema_groups(spark, tables[:half]) + schema_groups(spark, tables[half:])


def file_schemas(spark: SparkSession, paths: str | Iterable[str]) -> list[tuple[str, T.StructType]]:
    """Each table's own schema in name order; no data rows are read."""

    def schema_of(table: str) -> T.StructType:
        groups = schema_groups(spark, [table])
        return groups[0][0] if len(groups) == 1 else unify_schemas([schema for schema, _ in groups])

    tables = list_tables(spark, paths)
    with ThreadPoolExecutor(max_workers=max(1, min(16, len(tables)))) as pool:
        return list(zip(tables, pool.map(schema_of, tables), strict=True))


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both ``a`` and ``b`` can be cast to without losing the wider one."""
    if a == b:
        return a
    if a in _NUMERIC_ORDER and b in _NUMERIC_ORDER:
        return max(a, b, key=_NUMERIC_ORDER.index)
    if isinstance(a, T.DecimalType) and b in _NUMERIC_ORDER or isinstance(b, T.DecimalType) and a in _NUMERIC_ORDER:
        return T.DoubleType()
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(min(38, digits + scale), scale)
    if {type(a), type(b)} == {T.TimestampType, T.TimestampNTZType}:
        return T.TimestampNTZType()
    if {type(a), type(b)} <= {T.DateType, T.TimestampNTZType}:
        return T.TimestampNTZType()
    return T.StringType()


def unify_schemas(schemas: Sequence[T.StructType], declared: Sequence[str] = ()) -> T.StructType:
    """Union of the schemas, names compared ignoring case.

    A declared name fixes the spelling and leads the order; other columns
    follow in first-seen order with their first-seen spelling.
    """
    spelling: dict[str, str] = {n.lower(): n for n in declared}
    order: list[str] = [n.lower() for n in declared]
    types: dict[str, T.DataType] = {}
    for schema in schemas:
        for field in schema.fields:
            k = field.name.lower()
            if k not in spelling:
                spelling[k] = field.name
                order.append(k)
            types[k] = field.dataType if k not in types else wider_type(types[k], field.dataType)
    return T.StructType([T.StructField(spelling[k], types[k], True) for k in order if k in types])


def align(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project ``df`` onto ``target``: match names ignoring case, cast, NULL-fill."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        src = present.get(field.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_by_name(
    spark: SparkSession,
    paths: str | Iterable[str],
    declared: Sequence[str] = (),
    schema: T.StructType | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read every matching Parquet file or folder as one table aligned by column name.

    ``declared`` fixes the spelling and order of known columns; ``schema``
    fixes the output schema up front instead of inferring the union. With
    ``with_file`` a ``source_file`` column holds the name of each row's table.
    """
    tables = list_tables(spark, paths)
    if not tables:
        raise FileNotFoundError(f"no Parquet files match {paths!r}")
    groups = schema_groups(spark, tables)
    target = schema if schema is not None else unify_schemas([s for s, _ in groups], declared)
    parts = []
    for group_schema, members in groups:
        raw = spark.read.schema(group_schema).parquet(*members)
        if with_file:
            raw = raw.withColumn("source_file", table_of_row(tables))
            parts.append(align(raw, T.StructType([*target.fields, T.StructField("source_file", T.StringType())])))
        else:
            parts.append(align(raw, target))
    return reduce(DataFrame.unionByName, parts)

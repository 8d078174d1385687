"""Loading a small lookup table with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV or a Parquet file with the declared ``schema``.

    Strings are kept as stored ('N/A' stays text, never NULL). A value that
    does not fit its declared type fails the load instead of becoming NULL,
    whatever the session's ANSI setting.
    """
    if path.lower().endswith((".csv", ".csv.gz")):
        raw = (
            spark.read.option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("quote", '"')
            .schema(T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields]))
            .csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"lookup {path} lacks declared columns {missing}")
    cols = []
    for field in schema.fields:
        src = F.col(f"`{present[field.name.lower()]}`")
        typed = src.try_cast(field.dataType) if hasattr(src, "try_cast") else src.cast(field.dataType)
        stored = raw.schema[present[field.name.lower()]].dataType
        changed = F.lit(False) if isinstance(stored, T.StringType) else ~typed.cast(stored).eqNullSafe(src)
        checked = F.when(
            src.isNotNull() & (typed.isNull() | changed),
            F.raise_error(F.concat(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "), src.cast("string"))),
        ).otherwise(typed)
        cols.append(checked.cast(field.dataType).alias(field.name))
    return raw.select(*cols)

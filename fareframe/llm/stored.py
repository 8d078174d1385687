"""Cutting a plan by writing its rows to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareframe.sources.storage import work_root


def new_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under the session's shared folder."""
    return work_root(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps survive a lost executor."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

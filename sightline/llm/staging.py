"""Tables that an operator reads, or writes on its way and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.session import staged

__all__ = ["staged", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

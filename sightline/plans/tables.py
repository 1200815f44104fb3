"""Access to the tables of one data folder, one Parquet file or folder per table.

Each property scans its table with the checked, typed readers of
``sightline.sources.parquet``; nothing is read until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.columns import CAM, DET, ITEM, LOC, TS
from sightline.sources.parquet import (
    read_detection_batches,
    read_detections,
    read_locations,
    read_shard_counts,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def detections(self) -> DataFrame:
        """The three columns the ranking reads."""
        return read_detections(self.spark, self.path("detections"), (LOC, DET, ITEM))

    @property
    def detections_full(self) -> DataFrame:
        return read_detections(self.spark, self.path("detections"), (LOC, CAM, DET, ITEM, TS))

    def detections_with(self, *extra: str) -> DataFrame:
        return read_detections(self.spark, self.path("detections"), (LOC, DET, ITEM, *extra))

    @property
    def locations(self) -> DataFrame:
        return read_locations(self.spark, self.path("locations"))

    @property
    def batches(self) -> DataFrame:
        return read_detection_batches(self.spark, self.path("detection_batches"))

    @property
    def shard_counts(self) -> DataFrame:
        return read_shard_counts(self.spark, self.path("shard_counts"))

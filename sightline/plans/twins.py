"""Synthetic twins: generated tables shaped like the tables of a data folder.

A twin has the row count of the real table and draws location ids from the
real location id range, so load tests and benchmarks scale with the data they
stand in for, without copying any of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import LOC
from sightline.plans.tables import Tables
from sightline.session import new_work_dir
from sightline.sources.synthetic import (
    DETECTIONS_SQL_TEMPLATE,
    LOCATIONS_SQL_TEMPLATE,
    generate_detections as _generate_detections,
    generate_locations as _generate_locations,
)


def _shape(t: Tables) -> tuple[int, int, int, int]:
    """(detection rows, location rows, smallest and largest location id): two small aggregate jobs."""
    detection_rows = t.detections.count()
    loc = t.locations.agg(F.count(F.lit(1)), F.min(LOC), F.max(LOC)).first()
    return detection_rows, int(loc[0]), int(loc[1] or 1), int(loc[2] or 1)


def generate_detections(spark: SparkSession, folder: str) -> DataFrame:
    """As many generated detections as the folder's detections, over its location id range."""
    rows, _, low, high = _shape(Tables(spark, folder))
    return _generate_detections(spark, rows, locations=high - low + 1, first_location=low)


def generate_locations(spark: SparkSession, folder: str) -> DataFrame:
    """As many generated locations as the folder's location rows, numbered from its smallest id."""
    _, rows, low, _ = _shape(Tables(spark, folder))
    return _generate_locations(spark, rows, first_id=low)


def generate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write both twins as Parquet to a fresh folder; returns the detections read back."""
    out = new_work_dir(spark, "generate_job")
    generate_detections(spark, folder).write.mode("overwrite").parquet(f"{out}/detections.parquet")
    generate_locations(spark, folder).write.mode("overwrite").parquet(f"{out}/locations.parquet")
    return spark.read.parquet(f"{out}/detections.parquet")


_SHAPE = {
    "rows": "(SELECT count(*) FROM detections)",
    "locations": "((SELECT max(geographical_location_oid) FROM locations)"
    " - (SELECT min(geographical_location_oid) FROM locations) + 1)",
    "first_location": "(SELECT min(geographical_location_oid) FROM locations)",
}
GENERATE_DETECTIONS_SQL = DETECTIONS_SQL_TEMPLATE.format(**_SHAPE)
GENERATE_LOCATIONS_SQL = LOCATIONS_SQL_TEMPLATE.format(
    rows="(SELECT count(*) FROM locations)",
    first_id="(SELECT min(geographical_location_oid) FROM locations)",
)
GENERATE_JOB_SQL = GENERATE_DETECTIONS_SQL

"""Builders for small in-memory inputs."""

from __future__ import annotations

from sightline.columns import DETECTION_SCHEMA, LOCATION_SCHEMA


def detections(spark, rows):
    """Detections from (location, id, item) triples; camera and time are filled in."""
    full = [(loc, 100 + i, det, item, 1_700_000_000_000 + i) for i, (loc, det, item) in enumerate(rows)]
    return spark.createDataFrame(full, DETECTION_SCHEMA)


def full_detections(spark, rows):
    return spark.createDataFrame(rows, DETECTION_SCHEMA)


def locations(spark, rows):
    return spark.createDataFrame(rows, LOCATION_SCHEMA)

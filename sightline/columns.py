"""Column names and fixed schemas of the detection data model.

Every operator takes its column names from here, so a table with other names
can be renamed once at the scan and then flows through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOC = "geographical_location_oid"
NAME = "geographical_location"
CAM = "video_camera_oid"
DET = "detection_oid"
ITEM = "item_name"
TS = "timestamp_detected"
CNT = "item_count"
RANK = "item_rank"
BATCH = "batch_id"
RECEIVED = "received_at"
REPORT = "report_id"
SHARD = "shard_id"
REPORTED = "reported_at"

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField(LOC, T.LongType()),
        T.StructField(CAM, T.LongType()),
        T.StructField(DET, T.LongType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(TS, T.LongType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField(LOC, T.LongType()),
        T.StructField(NAME, T.StringType()),
    ]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.LongType()),
        T.StructField(RECEIVED, T.TimestampType()),
        T.StructField(LOC, T.LongType()),
        T.StructField(CAM, T.LongType()),
        T.StructField(DET, T.LongType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(TS, T.LongType()),
    ]
)

SHARD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField(REPORT, T.LongType()),
        T.StructField(SHARD, T.LongType()),
        T.StructField(LOC, T.LongType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(CNT, T.LongType()),
        T.StructField(REPORTED, T.TimestampType()),
    ]
)

# The ranking result: the rank is a one-based decimal string.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField(LOC, T.LongType()),
        T.StructField(RANK, T.StringType()),
        T.StructField(ITEM, T.StringType()),
    ]
)

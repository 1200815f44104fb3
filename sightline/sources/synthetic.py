"""Seeded synthetic detections and locations, generated in parallel by Spark.

Every value is a pure function of (seed, column tag, row id): a draw is the
leading hex digits of ``md5("<seed>:<tag>:<id>")`` modulo the range. Unlike
``rand()``, the rows do not depend on the number of partitions, so any
cluster size and any task retry produce the same table. Rows come from
``spark.range``, so generation is spread over all executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import CAM, DET, ITEM, LOC, NAME, TS
from sightline.functions.hashing import hash_digits

# Object classes a street camera reports.
ITEMS: tuple[str, ...] = (
    "person", "bicycle", "car", "motorcycle", "bus", "truck", "van", "taxi",
    "scooter", "wheelchair", "stroller", "dog", "cat", "pigeon", "crow", "traffic light",
    "stop sign", "fire hydrant", "bench", "umbrella", "backpack", "handbag", "suitcase", "bottle",
    "cup", "phone", "laptop", "parcel", "shopping cart", "trash bin", "traffic cone", "barrier",
    "ladder", "tent", "kiosk", "vending machine", "lamp post", "signboard", "bollard", "delivery robot",
    "drone", "kite", "ball", "skateboard",
)

# Parts of generated street addresses.
AREAS: tuple[str, ...] = (
    "Northgate", "Southbank", "Eastfield", "Westmoor", "Riverside", "Hillcrest", "Lakeside", "Oakwood",
    "Elmstead", "Pinehurst", "Cedar Park", "Maple Grove", "Ashford", "Birchwood", "Harbourview", "Kingsway",
    "Queensbury", "Stonebridge", "Fairview", "Greenhill", "Brookside", "Meadowbank", "Highfield", "Longmead",
    "Redcliff", "Silverdale", "Thornbury", "Whitehaven", "Blackwater", "Goldcrest", "Springvale", "Summerhill",
    "Winterton", "Ravenscourt", "Foxley", "Larkspur", "Marshgate", "Newbury", "Oldfield", "Westcliff",
)
STREET_TYPES: tuple[str, ...] = (
    "Street", "Road", "Avenue", "Lane", "Drive", "Way", "Close", "Crescent", "Terrace", "Place",
    "Court", "Walk", "Rise", "Row", "Grove", "Gardens", "Square", "Parade", "Hill", "View",
)
CITIES: tuple[str, ...] = ("Portsmouth", "Ashbury", "Calder", "Dunmore", "Everton", "Fenwick", "Glenrock", "Halston")

DAY_MS = 86_400_000


def draw(seed: int, tag: str, row_id: Column, bound: int) -> Column:
    """Repeatable uniform integer in ``0..bound-1`` for this (seed, tag, row id)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string"))
    return hash_digits(key, 15) % F.lit(int(bound)).cast("bigint")


def pick(words: Sequence[str], index: Column) -> Column:
    """The word at zero-based ``index`` of ``words``."""
    return F.element_at(F.array(*[F.lit(w) for w in words]), (index + 1).cast("int"))


def generate_detections(
    spark: SparkSession,
    rows: int,
    locations: int = 10_000,
    cameras: int = 5_000,
    items: Sequence[str] = ITEMS,
    as_of_ms: int = 1_796_083_200_000,
    window_days: int = 30,
    seed: int = 1,
    partitions: int | None = None,
    first_location: int = 1,
) -> DataFrame:
    """``rows`` detections with ids 1..rows, uniform location (``first_location`` onwards),
    camera and item, and a time within ``window_days`` before ``as_of_ms`` (64-bit arithmetic)."""
    ids = spark.range(1, int(rows) + 1, numPartitions=partitions).select(F.col("id"))
    rid = F.col("id")
    return ids.select(
        (draw(seed, "location", rid, locations) + F.lit(int(first_location))).alias(LOC),
        (draw(seed, "camera", rid, cameras) + 1).alias(CAM),
        rid.alias(DET),
        pick(items, draw(seed, "item", rid, len(items))).alias(ITEM),
        (F.lit(int(as_of_ms)) - draw(seed, "time", rid, int(window_days) * DAY_MS)).alias(TS),
    )


def generate_locations(
    spark: SparkSession, rows: int, seed: int = 42, partitions: int | None = None, first_id: int = 1
) -> DataFrame:
    """``rows`` locations with ids ``first_id`` onwards and addresses
    ``<1..999> <area> <street type>[ #<01..20>-<001..999>], <city> <100000..899999>``."""
    ids = spark.range(1, int(rows) + 1, numPartitions=partitions).select(F.col("id"))
    rid = F.col("id")
    unit = F.when(
        draw(seed, "has_unit", rid, 2) == 1,
        F.format_string(
            " #%02d-%03d",
            (draw(seed, "floor", rid, 20) + 1).cast("int"),
            (draw(seed, "unit", rid, 999) + 1).cast("int"),
        ),
    ).otherwise(F.lit(""))
    address = F.format_string(
        "%d %s %s%s, %s %d",
        draw(seed, "number", rid, 999) + 1,
        pick(AREAS, draw(seed, "area", rid, len(AREAS))),
        pick(STREET_TYPES, draw(seed, "street", rid, len(STREET_TYPES))),
        unit,
        pick(CITIES, draw(seed, "city", rid, len(CITIES))),
        draw(seed, "postcode", rid, 800_000) + 100_000,
    )
    return ids.select((rid + F.lit(int(first_id) - 1)).alias(LOC), address.alias(NAME))


def generate_job(
    spark: SparkSession,
    output_dir: str,
    detection_rows: int = 1_000_000,
    location_rows: int = 10_000,
    **detection_options,
) -> tuple[str, str]:
    """Write generated detections and locations as Parquet under ``output_dir``; returns both paths."""
    det_path = f"{output_dir.rstrip('/')}/detections.parquet"
    loc_path = f"{output_dir.rstrip('/')}/locations.parquet"
    options = {"locations": location_rows, **detection_options}
    generate_detections(spark, detection_rows, **options).write.mode("overwrite").parquet(det_path)
    generate_locations(spark, location_rows).write.mode("overwrite").parquet(loc_path)
    return det_path, loc_path


def _sql_list(words: Sequence[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _sql_draw(seed: int, tag: str, bound: str) -> str:
    return f"(('0x' || substr(md5('{seed}:{tag}:' || id::VARCHAR), 1, 15))::BIGINT % ({bound}))"


# The generators in SQL over a range of row ids, with the default parameters.
DETECTIONS_SQL_TEMPLATE = f"""
SELECT {_sql_draw(1, "location", "{locations}")} + {{first_location}} AS geographical_location_oid,
       {_sql_draw(1, "camera", "5000")} + 1 AS video_camera_oid,
       id AS detection_oid,
       list_extract({_sql_list(ITEMS)}, ({_sql_draw(1, "item", str(len(ITEMS)))} + 1)::INTEGER) AS item_name,
       1796083200000 - {_sql_draw(1, "time", str(30 * DAY_MS))} AS timestamp_detected
FROM (SELECT unnest(range(1, {{rows}} + 1)) AS id)
"""

LOCATIONS_SQL_TEMPLATE = f"""
SELECT id + {{first_id}} - 1 AS geographical_location_oid,
       printf('%d %s %s%s, %s %d',
         {_sql_draw(42, "number", "999")} + 1,
         list_extract({_sql_list(AREAS)}, ({_sql_draw(42, "area", str(len(AREAS)))} + 1)::INTEGER),
         list_extract({_sql_list(STREET_TYPES)}, ({_sql_draw(42, "street", str(len(STREET_TYPES)))} + 1)::INTEGER),
         CASE WHEN {_sql_draw(42, "has_unit", "2")} = 1
              THEN printf(' #%02d-%03d', ({_sql_draw(42, "floor", "20")} + 1)::INTEGER,
                          ({_sql_draw(42, "unit", "999")} + 1)::INTEGER)
              ELSE '' END,
         list_extract({_sql_list(CITIES)}, ({_sql_draw(42, "city", str(len(CITIES)))} + 1)::INTEGER),
         {_sql_draw(42, "postcode", "800000")} + 100000) AS geographical_location
FROM (SELECT unnest(range(1, {{rows}} + 1)) AS id)
"""

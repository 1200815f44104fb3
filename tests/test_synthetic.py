"""Generated inputs: exact sizes, ranges and formats, independent of partitioning."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from sightline.sources.synthetic import ITEMS, generate_detections, generate_job, generate_locations


def test_detections_sizes_and_ranges(spark):
    df = generate_detections(spark, 5003, locations=50, cameras=20, as_of_ms=1_000 * 86_400_000, window_days=30)
    stats = df.agg(
        F.count(F.lit(1)), F.countDistinct("detection_oid"), F.min("geographical_location_oid"),
        F.max("geographical_location_oid"), F.min("video_camera_oid"), F.max("video_camera_oid"),
        F.min("timestamp_detected"), F.max("timestamp_detected"),
    ).first()
    assert stats[0] == 5003 and stats[1] == 5003
    assert 1 <= stats[2] and stats[3] <= 50
    assert 1 <= stats[4] and stats[5] <= 20
    assert 970 * 86_400_000 < stats[6] and stats[7] <= 1_000 * 86_400_000
    assert {r[0] for r in df.select("item_name").distinct().collect()} <= set(ITEMS)


def test_same_rows_under_any_partitioning(spark):
    a = generate_detections(spark, 2000, partitions=1)
    b = generate_detections(spark, 2000, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    la = generate_locations(spark, 300, partitions=1)
    lb = generate_locations(spark, 300, partitions=5)
    assert sorted(map(tuple, la.collect())) == sorted(map(tuple, lb.collect()))


def test_location_addresses(spark):
    names = [r[1] for r in generate_locations(spark, 500).collect()]
    pattern = r"^[1-9][0-9]{0,2} [A-Za-z ]+ [A-Za-z]+( #(0[1-9]|1[0-9]|20)-[0-9]{3})?, [A-Za-z]+ [1-8][0-9]{5}$"
    import re

    assert all(re.match(pattern, n) for n in names)
    assert any("#" in n for n in names) and any("#" not in n for n in names)


def test_draw_agrees_with_sql(spark):
    got = sorted(tuple(r) for r in generate_detections(spark, 50, locations=97).select("detection_oid", "geographical_location_oid").collect())
    sql = """
    SELECT id AS detection_oid,
           (('0x' || substr(md5('1:location:' || id::VARCHAR), 1, 15))::BIGINT % 97) + 1 AS loc
    FROM range(1, 51) t(id) ORDER BY 1
    """
    assert got == [tuple(r) for r in duckdb.sql(sql).fetchall()]


def test_generate_job_writes_both_tables(spark, scratch):
    det, loc = generate_job(spark, scratch, detection_rows=1000, location_rows=40)
    assert spark.read.parquet(det).count() == 1000
    assert spark.read.parquet(loc).select("geographical_location_oid").distinct().count() == 40

"""Scans check schemas before reading rows; the sink refuses to overwrite its inputs."""

from __future__ import annotations

import pytest
from helpers import detections, locations
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.columns import RESULT_SCHEMA
from sightline.plans.ranking_job import main, run_ranking_job
from sightline.sources.parquet import (
    SchemaError,
    check_output_path,
    read_detection_batches,
    read_detections,
    read_locations,
    read_result,
    read_shard_counts,
    write_result,
)
from sightline.streaming.source import land_batches, read_batch


def test_narrow_integer_ids_are_widened(spark, scratch):
    schema = "geographical_location_oid int, detection_oid short, item_name string, extra double"
    spark.createDataFrame([(1, 2, "a", 0.5)], schema).write.parquet(f"{scratch}/d")
    df = read_detections(spark, f"{scratch}/d")
    assert df.dtypes == [("geographical_location_oid", "bigint"), ("detection_oid", "bigint"), ("item_name", "string")]
    assert [tuple(r) for r in df.collect()] == [(1, 2, "a")]


def test_missing_column_fails_before_running(spark, scratch):
    spark.createDataFrame([(1, "a")], "geographical_location_oid bigint, item_name string").write.parquet(f"{scratch}/d")
    with pytest.raises(SchemaError, match="detection_oid"):
        read_detections(spark, f"{scratch}/d")


def test_non_integer_id_fails_before_running(spark, scratch):
    spark.createDataFrame([("x", "p")], "geographical_location_oid string, geographical_location string").write.parquet(
        f"{scratch}/l"
    )
    with pytest.raises(SchemaError, match="integer"):
        read_locations(spark, f"{scratch}/l")


def test_result_reads_back_with_fixed_schema_and_rejects_mistyped(spark, scratch):
    rows = spark.createDataFrame([(1, "1", "a")], RESULT_SCHEMA)
    write_result(rows, f"{scratch}/ok")
    assert read_result(spark, f"{scratch}/ok").schema == RESULT_SCHEMA
    spark.createDataFrame([(1, 1, "a")], "geographical_location_oid bigint, item_rank int, item_name string").write.parquet(
        f"{scratch}/bad"
    )
    with pytest.raises(SchemaError, match="item_rank"):
        read_result(spark, f"{scratch}/bad")


def test_empty_result_keeps_its_schema(spark, scratch):
    det, loc, out = f"{scratch}/d", f"{scratch}/l", f"{scratch}/out"
    detections(spark, [(1, 1, "a")]).write.parquet(det)
    locations(spark, [(1, "p")]).write.parquet(loc)
    result = run_ranking_job(spark, det, loc, out, 0)
    assert result.count() == 0
    assert result.schema == RESULT_SCHEMA


def test_rerun_replaces_output(spark, scratch):
    det, loc, out = f"{scratch}/d", f"{scratch}/l", f"{scratch}/out"
    detections(spark, [(1, 1, "a"), (1, 2, "b"), (1, 3, "b")]).write.parquet(det)
    locations(spark, [(1, "p")]).write.parquet(loc)
    run_ranking_job(spark, det, loc, out, 2)
    again = run_ranking_job(spark, det, loc, out, 1)
    assert sorted(tuple(r) for r in again.collect()) == [(1, "1", "b")]


def test_output_that_overlaps_an_input_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        check_output_path(f"{scratch}/in/out", [f"{scratch}/in"])
    with pytest.raises(ValueError):
        check_output_path(f"{scratch}/in/", [f"{scratch}/in"])
    with pytest.raises(ValueError):
        check_output_path(f"file:{scratch}/in/out", [f"{scratch}/in"])
    with pytest.raises(ValueError):
        check_output_path(f"{scratch}/in/../in/x", [f"file://{scratch}/in"])
    with pytest.raises(ValueError):
        check_output_path(scratch, [f"{scratch}/in"])  # the output would hold the input
    check_output_path(f"{scratch}/input2", [f"{scratch}/in"])


def test_command_line_usage_and_failures(spark, scratch, capsys):
    assert main(["a", "b", "c"]) == 1
    assert "Usage" in capsys.readouterr().out
    assert main(["a", "b", "c", "ten"]) == 1
    assert main(["--salted", "a", "b", "c", "10"]) == 1
    # Missing inputs: the run fails and reports it with a non-zero status.
    assert main([f"{scratch}/none", f"{scratch}/none2", f"{scratch}/out", "10"]) != 0
    # The caller's session is still alive.
    assert spark.range(2).count() == 2


def test_command_line_writes_the_ranking(spark, scratch):
    det, loc, out = f"{scratch}/d", f"{scratch}/l", f"{scratch}/out"
    detections(spark, [(1, 1, "a"), (1, 2, "b"), (1, 3, "b")]).write.parquet(det)
    locations(spark, [(1, "p")]).write.parquet(loc)
    assert main([det, loc, out, "5"]) == 0
    assert main(["--salted", det, loc, out + "s", "5", "3"]) == 0
    expected = [(1, "1", "b"), (1, "2", "a")]
    assert sorted(tuple(r) for r in read_result(spark, out).collect()) == expected
    assert sorted(tuple(r) for r in read_result(spark, out + "s").collect()) == expected


def test_declared_batch_schema(spark, sf001):
    from sightline.plans.reports import scan_detection_batches

    df = scan_detection_batches(spark, sf001)
    assert dict(df.dtypes)["received_at"] == "timestamp"
    assert isinstance(df.schema["batch_id"].dataType, T.LongType)


def test_quarantine_job_splits_the_input(spark, scratch):
    from helpers import full_detections

    from sightline.plans.quarantine_job import run_quarantine

    rows = [
        (1, 101, 1, "a", 5),
        (None, 102, 2, "b", 6),
        (1, 103, None, None, 7),
        (1, 104, 4, None, None),
        (1, 105, 5, "c", None),
        (1, 101, 1, "a", 5),
    ]
    src = f"{scratch}/d"
    full_detections(spark, rows).write.parquet(src)
    bad_n, good_n = run_quarantine(spark, src, f"{scratch}/q", f"{scratch}/c")
    assert (bad_n, good_n) == (4, 2)
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["null_detection_oid", "null_item", "null_location", "null_time"]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/c").collect())) == [rows[0], rows[0]]


def test_ranking_job_writes_orphans_beside_the_ranking(spark, scratch):
    det, loc = f"{scratch}/d", f"{scratch}/l"
    detections(spark, [(1, 1, "a"), (None, 2, "b"), (7, 3, "c")]).write.parquet(det)
    locations(spark, [(1, "p")]).write.parquet(loc)
    run_ranking_job(spark, det, loc, f"{scratch}/out", 5, orphans_path=f"{scratch}/orphans")
    got = sorted((r["detection_oid"], r["reason"]) for r in spark.read.parquet(f"{scratch}/orphans").collect())
    assert got == [(2, "null_location"), (3, "unknown_location")]


@pytest.mark.parametrize("table, read", [("detection_batches", read_detection_batches), ("shard_counts", read_shard_counts)])
def test_declared_tables_are_checked_before_reading(spark, sf001, scratch, table, read):
    rows = spark.read.parquet(f"{sf001}/{table}.parquet")
    rows.drop("item_name").write.parquet(f"{scratch}/missing")
    rows.withColumn("geographical_location_oid", F.lit("1")).write.parquet(f"{scratch}/mistyped")
    rows.withColumn("geographical_location_oid", F.lit(1)).write.parquet(f"{scratch}/narrow")
    for bad in ("missing", "mistyped"):
        with pytest.raises(SchemaError):
            read(spark, f"{scratch}/{bad}")
    assert read(spark, f"{scratch}/narrow").agg(F.sum("geographical_location_oid")).first()[0] == rows.count()


def test_the_stream_refuses_a_batch_without_a_column(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/detection_batches.parquet").where("batch_id = 1")
    land_batches(rows.drop("detection_oid"), scratch)
    with pytest.raises(SchemaError):
        read_batch(spark, scratch, 1)

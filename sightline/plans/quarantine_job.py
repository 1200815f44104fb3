"""Validation job: split raw detections into a quarantine table and a clean table.

    python -m sightline.plans.quarantine_job <detections> <quarantine_out> <clean_out>

A row fails when it lacks a value the ranking or the time-based reports need
(checked in this order: detection id, location, item, time); it goes to the
quarantine table with the first failed check as its reason. Passing rows are
written unchanged to the clean table. Together the two tables are the input,
row for row.
"""

from __future__ import annotations

import sys
import traceback

from pyspark.sql import DataFrame, SparkSession

from sightline.columns import CAM, DET, ITEM, LOC, TS
from sightline.operators.quality import split_quarantine
from sightline.plans.tables import Tables
from sightline.session import build_session, new_work_dir
from sightline.sources.parquet import check_output_path, read_detections

USAGE = "Usage: quarantine_job <detections_path> <quarantine_path> <clean_path>"


def run_quarantine(spark: SparkSession, detections_path: str, quarantine_path: str, clean_path: str) -> tuple[int, int]:
    """Write both tables, replacing existing output; returns (quarantined rows, clean rows)."""
    check_output_path(quarantine_path, [detections_path, clean_path])
    check_output_path(clean_path, [detections_path])
    rows = read_detections(spark, detections_path, (LOC, CAM, DET, ITEM, TS))
    bad, good = split_quarantine(rows)
    bad.write.mode("overwrite").parquet(quarantine_path)
    good.write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(quarantine_path).count(), spark.read.parquet(clean_path).count()


def quarantine_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job into a fresh folder and return the quarantine table as written."""
    work = new_work_dir(spark, "quarantine_detections")
    run_quarantine(spark, Tables(spark, folder).path("detections"), f"{work}/quarantine", f"{work}/clean")
    return spark.read.parquet(f"{work}/quarantine")


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3:
        print(USAGE)
        return 1
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(app_name="quarantine")
    try:
        bad, good = run_quarantine(spark, *args)
        print(f"{bad} rows quarantined, {good} clean")
        return 0
    except Exception:
        traceback.print_exc()
        return 2
    finally:
        if owns_session:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())

"""The batch ranking job: detections and locations in, top X items per location out.

    python -m sightline.plans.ranking_job <detections> <locations> <output> <top_x>
    python -m sightline.plans.ranking_job --orphans <orphans> <detections> <locations> <output> <top_x>
    python -m sightline.plans.ranking_job --salted <detections> <locations> <output> <top_x> <buckets>

One DataFrame plan from scan to sink: scan and check both inputs, keep one
copy per detection id, count per (location, item), keep known locations, rank
each location's items and write the top X as Parquet. The salted form ranks in
two phases over item-derived buckets, so one hot location is spread over many
tasks; it writes the same rows.

Library callers use ``run_ranking_job`` inside their own session; it never
stops the session. The command line exits 1 on a wrong argument count and
non-zero on any failure.
"""

from __future__ import annotations

import sys
import traceback

from pyspark.sql import DataFrame, SparkSession

from sightline.columns import DET, ITEM, LOC
from sightline.operators import counts as C
from sightline.operators import dedup as D
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans.tables import Tables
from sightline.session import build_session, new_work_dir
from sightline.sources.parquet import (
    check_output_path,
    read_detections,
    read_locations,
    read_result,
    write_result,
)

USAGE = "Usage: ranking_job <detections_path> <locations_path> <output_path> <top_x>"
SALTED_USAGE = "Usage: ranking_job --salted <detections_path> <locations_path> <output_path> <top_x> <buckets>"


def ranking_plan(detections: DataFrame, locations: DataFrame, x: int, salt_buckets: int | None = None) -> DataFrame:
    """The top ``x`` result rows as one lazy plan; salted in two phases when ``salt_buckets`` is set."""
    return rank_survivors(D.dedup_detections(detections.select(LOC, DET, ITEM)), locations, x, salt_buckets)


def rank_survivors(survivors: DataFrame, locations: DataFrame, x: int, salt_buckets: int | None = None) -> DataFrame:
    """The top ``x`` rows from one row per detection id."""
    known = L.keep_known(C.item_counts(survivors), locations)
    if salt_buckets is None:
        return R.top_x_items(known, x)
    return R.top_x_items_salted(known, x, salt_buckets)


def run_ranking_job(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output_path: str,
    x: int = 10,
    salt_buckets: int | None = None,
    orphans_path: str | None = None,
    survivors_path: str | None = None,
) -> DataFrame:
    """Run the job and return the written result, read back with its fixed schema.

    Both inputs are checked against their file schemas before anything runs.
    With ``orphans_path``, the surviving detections whose location is null or
    unknown are written there too, beside the ranking. Both then derive from the
    survivors as written to ``survivors_path``, or to a work folder without one.
    """
    inputs = [detections_path, locations_path]
    check_output_path(output_path, inputs)
    if orphans_path:
        check_output_path(orphans_path, [*inputs, output_path])
    detections = read_detections(spark, detections_path)
    locations = read_locations(spark, locations_path)
    survivors = D.dedup_detections(detections.select(LOC, DET, ITEM))
    if orphans_path:
        # Both outputs derive from the survivors, so they are written once.
        kept = survivors_path or new_work_dir(spark, "survivors")
        survivors.write.parquet(kept)
        survivors = spark.read.schema(survivors.schema).parquet(kept)
        L.orphan_detections(survivors, locations).write.mode("overwrite").parquet(orphans_path)
    write_result(rank_survivors(survivors, locations, x, salt_buckets), output_path, inputs)
    return read_result(spark, output_path)


def ranking_job(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """The job over ``folder``'s tables, writing into a fresh folder under the checkpoint folder."""
    t = Tables(spark, folder)
    out = new_work_dir(spark, "ranking_job") + "/result"
    return run_ranking_job(spark, t.path("detections"), t.path("locations"), out, x)


def orphan_detections(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """Run the job with its orphan table beside the ranking, and return the orphans as written."""
    t, work = Tables(spark, folder), new_work_dir(spark, "orphan_detections")
    run_ranking_job(spark, t.path("detections"), t.path("locations"), f"{work}/result", x, orphans_path=f"{work}/orphans")
    return spark.read.parquet(f"{work}/orphans")


def ranking_job_salted(spark: SparkSession, folder: str, x: int = 10, buckets: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    out = new_work_dir(spark, "ranking_job_salted") + "/result"
    return run_ranking_job(spark, t.path("detections"), t.path("locations"), out, x, salt_buckets=buckets)


def parquet_roundtrip(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """Write the top ``x`` result to a fresh folder and return what reads back."""
    t = Tables(spark, folder)
    out = new_work_dir(spark, "parquet_roundtrip") + "/result"
    write_result(ranking_plan(t.detections, t.locations, x), out, [t.folder])
    return read_result(spark, out)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    orphans = None
    if args[:1] == ["--orphans"] and len(args) > 1:
        orphans, args = args[1], args[2:]
    salted = bool(args) and args[0] == "--salted"
    if salted:
        args = args[1:]
    expected, usage = (5, SALTED_USAGE) if salted else (4, USAGE)
    if len(args) != expected:
        print(usage)
        return 1
    try:
        x = int(args[3])
        buckets = int(args[4]) if salted else None
    except ValueError:
        print(usage)
        return 1
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(app_name=f"ranking-top{x}")
    try:
        run_ranking_job(spark, args[0], args[1], args[2], x, salt_buckets=buckets, orphans_path=orphans)
        print(f"Ranking written to {args[2]}")
        return 0
    except Exception:
        traceback.print_exc()
        return 2
    finally:
        if owns_session:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())

"""Incremental ranking: fold each new detection load into stored counts.

Loads are the initial detections table (load 0) and then each delivery batch
in ascending ``batch_id`` order. A detection id counts once over all loads, in
the earliest load that holds it; there its surviving copy is the smallest
(location, item), nulls last. All null ids together are one detection. Later
copies of a counted id change nothing, even with another item or location.

All loads that wait are folded together, in Spark jobs over the stored state (``LoadStore``):

1. keep one copy per id over these loads, in the earliest of them, then drop ids already
   counted (an anti-join with the stored id set, null-safe so the null id counts once);
2. count the survivors per (location, item) and load, and lay these counts and the stored
   count table out by location, once for all loads.

Then, for each load in order, without another shuffle of the counts:

3. store its survivors as the load's part of the counted-id set;
4. write the count table with the load's counts merged in, which updates existing keys and
   inserts new ones;
5. write the refreshed top X of the known locations;
6. commit the load.
"""

from __future__ import annotations

import sys
import traceback
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import BATCH, CNT, DET, ITEM, LOC, RANK
from sightline.operators import dedup as D
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans.tables import Tables
from sightline.session import build_session, new_work_dir, spread_rows, staged
from sightline.sources.parquet import read_detection_batches, read_detections, read_locations
from sightline.streaming.store import LOAD, LoadStore, first_held


def drop_counted(survivors: DataFrame, counted_ids: DataFrame) -> DataFrame:
    """Survivors whose id is not in ``counted_ids``; a null id matches a stored null id.

    Only stored ids that occur in the batch take part in the anti-join. Spark broadcasts
    the batch's ids when they are small, so the history is then scanned but not shuffled.
    """
    seen = counted_ids.select(F.col(DET).alias("_seen"))
    batch_ids = survivors.select(F.col(DET).alias("_id"))
    seen = seen.join(batch_ids, seen["_seen"].eqNullSafe(batch_ids["_id"]), "left_semi")
    return survivors.join(seen, survivors[DET].eqNullSafe(seen["_seen"]), "left_anti")


# Each load runs its tasks over the counts again, so small count tables are kept in few partitions.
COUNTS_PER_TASK = 100_000


def counts_by_load(new: DataFrame, previous: DataFrame | None, last: int | None, locations: DataFrame | None) -> DataFrame:
    """What each load adds per (location, item), after the counts ``previous`` as of ``last``, laid out by location.

    ``known`` says whether the location is in ``locations``.
    """
    most = new.count()
    rows = spread_rows(new.select(LOC, ITEM, LOAD), most, LOC, ITEM)
    added = rows.groupBy(LOC, ITEM, LOAD).agg(F.count(F.lit(1)).alias(CNT))
    if previous is not None:
        added = added.union(previous.select(LOC, ITEM, F.lit(last).cast("int"), CNT))
        most += previous.count()
    tasks = min(int(new.sparkSession.conf.get("spark.sql.shuffle.partitions")), most // COUNTS_PER_TASK + 1)
    if locations is None:
        return added.withColumn("known", F.lit(False)).repartition(tasks, LOC)
    ids = L.location_ids(locations).withColumn("known", F.lit(True))
    return added.join(ids, LOC, "left").withColumn("known", F.col("known").isNotNull()).repartition(tasks, LOC)


def counts_after(added: DataFrame, load: int) -> DataFrame:
    """The count table after ``load``: existing keys updated, new keys inserted."""
    return added.where(F.col(LOAD) <= load).groupBy(LOC, ITEM, "known").agg(F.sum(CNT).cast("bigint").alias(CNT))


def fold_loads(
    store: LoadStore, loads: Iterable[tuple], locations: DataFrame | None = None, x: int = 10, write_orphans: bool = False
) -> bool:
    """Apply (load, rows) in order, skipping committed ones; False when all were (nothing changes).

    With ``write_orphans`` (and ``locations``), each load's newly counted detections
    whose location is null or unknown are written beside its ranking.
    """
    waiting = store.waiting(loads)
    if not waiting:
        return False
    last = store.last_committed()
    new = first_held(waiting, (LOC, DET, ITEM), D.SURVIVOR_ORDER)
    if last is not None:
        new = drop_counted(new, store.history("counted", last))
    new = staged(new, "new_detections", (LOAD,))
    added = counts_by_load(new, None if last is None else store.read("counts", last), last, locations).persist()
    try:
        added.count()  # once it is stored, its layout by location is known to the plans below
        for load in waiting:
            rows = new.where(F.col(LOAD) == load).drop(LOAD)
            store.write("counted", load, rows)
            counts = counts_after(added, load)
            store.write("counts", load, counts.drop("known"))
            if locations is not None:
                store.write("ranking", load, R.top_x_items(counts.where("known"), x))
                if write_orphans:
                    # Of the known locations, only those in this load are sent to every task.
                    places = added.where((F.col(LOAD) == load) & F.col("known"))
                    store.write("orphans", load, L.orphan_detections(rows, places))
            store.commit(load)
    finally:
        added.unpersist()
    return True


def fold_load(
    store: LoadStore,
    load: int,
    rows: DataFrame,
    locations: DataFrame | None = None,
    x: int = 10,
    write_orphans: bool = False,
) -> bool:
    """Apply one load; returns False when it was already committed (nothing changes)."""
    return fold_loads(store, [(load, rows)], locations, x, write_orphans)


def batch_loads(batches: DataFrame) -> Iterator[tuple[int, DataFrame, int]]:
    """(batch_id, rows, row count) per delivery batch in ascending order.

    Only one (batch id, row count) pair per batch comes to the driver; each
    load is a filter of the table, pruned at the scan.
    """
    sizes = sorted((int(r[0]), int(r[1])) for r in batches.groupBy(BATCH).count().collect())
    for b, n in sizes:
        yield b, batches.where(F.col(BATCH) == F.lit(b)), n


def run_incremental(
    store: LoadStore,
    loads: Iterable[tuple],
    locations: DataFrame | None = None,
    x: int = 10,
) -> int | None:
    """Apply ``loads`` — (load, rows) or (load, rows, row count) — in order, skipping committed ones.

    Returns the last committed load.
    """
    fold_loads(store, loads, locations, x)
    return store.last_committed()


def _all_loads(t: Tables) -> Iterator[tuple]:
    yield 0, t.detections
    yield from batch_loads(t.batches)


def incremental_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-(location, item) counts after the detections and every batch are folded in."""
    t = Tables(spark, folder)
    store = LoadStore(spark, new_work_dir(spark, "incremental_item_counts"))
    last = run_incremental(store, _all_loads(t))
    return store.read("counts", last).select(LOC, ITEM, CNT)


def incremental_ranking_job(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """Final top ``x`` per known location after every batch is folded in."""
    t = Tables(spark, folder)
    store = LoadStore(spark, new_work_dir(spark, "incremental_ranking_job"))
    last = run_incremental(store, _all_loads(t), t.locations, x)
    return store.read("ranking", last).select(LOC, RANK, ITEM)


def rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items that entered, left or moved between two top-X results; a null item is one item."""
    b = before.select(
        F.col(LOC).alias("_b_loc"), F.col(ITEM).alias("_b_item"), F.col(RANK).cast("bigint").alias("rank_before")
    )
    a = after.select(
        F.col(LOC).alias("_a_loc"), F.col(ITEM).alias("_a_item"), F.col(RANK).cast("bigint").alias("rank_after")
    )
    joined = b.join(a, (b["_b_loc"] == a["_a_loc"]) & b["_b_item"].eqNullSafe(a["_a_item"]), "full_outer")
    return joined.where(~F.col("rank_before").eqNullSafe(F.col("rank_after"))).select(
        F.coalesce("_b_loc", "_a_loc").alias(LOC),
        F.when(F.col("_b_loc").isNotNull(), F.col("_b_item")).otherwise(F.col("_a_item")).alias(ITEM),
        "rank_before",
        "rank_after",
    )


def incremental_rank_changes(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """How each known location's top ``x`` changed once the batches were folded in."""
    t = Tables(spark, folder)
    store = LoadStore(spark, new_work_dir(spark, "incremental_rank_changes"))
    last = run_incremental(store, _all_loads(t), t.locations, x)
    return rank_changes(store.read("ranking", 0), store.read("ranking", last))


def run_incremental_ranking(
    spark: SparkSession,
    detections_path: str,
    batches_path: str,
    locations_path: str,
    state_dir: str,
    x: int = 10,
) -> DataFrame:
    """Fold the detections (load 0) and every batch of the feed table into ``state_dir``.

    Rerunning with the same ``state_dir`` skips committed loads, so a stopped
    run resumes where it stopped and a rerun after new batches arrive applies
    only those. Returns the latest top ``x``.
    """
    store = LoadStore(spark, state_dir)
    loads = [(0, read_detections(spark, detections_path))]
    loads = [*loads, *batch_loads(read_detection_batches(spark, batches_path))]
    last = run_incremental(store, loads, read_locations(spark, locations_path), x)
    return store.read("ranking", last).select(LOC, RANK, ITEM)


USAGE = "Usage: incremental <detections_path> <batches_path> <locations_path> <state_dir> <top_x>"


def main(argv: list[str] | None = None) -> int:
    """python -m sightline.plans.incremental <detections> <batches> <locations> <state_dir> <top_x>"""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 5:
        print(USAGE)
        return 1
    try:
        x = int(args[4])
    except ValueError:
        print(USAGE)
        return 1
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(app_name="incremental-ranking")
    try:
        run_incremental_ranking(spark, *args[:4], x)
        print(f"State and rankings under {args[3]}")
        return 0
    except Exception:
        traceback.print_exc()
        return 2
    finally:
        if owns_session:
            spark.stop()


# Reference SQL. Folding loads in order is the same as one deduplication over
# all loads whose survivor order starts with the load number.
_FIRST_LOAD_SQL_CTE = """
WITH all_loads AS (
  SELECT 0 AS load, geographical_location_oid, detection_oid, item_name FROM detections
  UNION ALL
  SELECT batch_id, geographical_location_oid, detection_oid, item_name FROM detection_batches
), firsts AS (
  SELECT * FROM all_loads
  QUALIFY row_number() OVER (PARTITION BY detection_oid
    ORDER BY load, geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) = 1
), counts AS (
  SELECT geographical_location_oid, item_name, count(*)::BIGINT AS item_count FROM firsts GROUP BY ALL
), after AS (
  SELECT geographical_location_oid, item_name, rn FROM (
    SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
      ORDER BY item_count DESC, item_name ASC NULLS LAST) AS rn
    FROM counts WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  ) WHERE rn <= 10
)
"""

INCREMENTAL_ITEM_COUNTS_SQL = _FIRST_LOAD_SQL_CTE + "SELECT * FROM counts"

INCREMENTAL_RANKING_JOB_SQL = (
    _FIRST_LOAD_SQL_CTE
    + "SELECT geographical_location_oid, CAST(rn AS VARCHAR) AS item_rank, item_name FROM after"
)

INCREMENTAL_RANK_CHANGES_SQL = (
    _FIRST_LOAD_SQL_CTE
    + """
, s0 AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid
    ORDER BY geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) = 1
), before AS (
  SELECT geographical_location_oid, item_name, rn FROM (
    SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
      ORDER BY item_count DESC, item_name ASC NULLS LAST) AS rn
    FROM (SELECT geographical_location_oid, item_name, count(*) AS item_count FROM s0 GROUP BY ALL)
    WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  ) WHERE rn <= 10
)
SELECT coalesce(b.geographical_location_oid, a.geographical_location_oid) AS geographical_location_oid,
       CASE WHEN b.geographical_location_oid IS NOT NULL THEN b.item_name ELSE a.item_name END AS item_name,
       b.rn::BIGINT AS rank_before, a.rn::BIGINT AS rank_after
FROM before b FULL OUTER JOIN after a
  ON b.geographical_location_oid = a.geographical_location_oid AND b.item_name IS NOT DISTINCT FROM a.item_name
WHERE b.rn IS DISTINCT FROM a.rn
"""
)


if __name__ == "__main__":
    sys.exit(main())

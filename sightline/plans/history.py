"""The history of each known location's top X: who held which rank, from which load to which.

A row is an unbroken run of loads in which one item holds a rank. Each load adds only the
ranks that it gives to another item: a run ends with the load before the next entry for
its rank. The ranking as it stood after any load is read back from the runs. Load 0 is the
initial detections table; the others are delivery batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.columns import ITEM, LOC, RANK
from sightline.plans.incremental import batch_loads, fold_load, fold_loads
from sightline.plans.tables import Tables
from sightline.session import new_work_dir
from sightline.streaming.store import LOAD, LoadStore


class RankingHistory:
    """Runs under ``<root>/runs``, beside the counts and rankings they come from."""

    SCHEMA = f"{LOC} bigint, {RANK} string, {ITEM} string, ranked boolean, {LOAD} int, before int"
    RUNS = f"{LOC} bigint, {RANK} string, {ITEM} string, first_load int, last_load int, open boolean"

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame, x: int = 10):
        self.rankings = LoadStore(spark, f"{root}/rankings")
        self.store = LoadStore(spark, f"{root}/history")
        self.locations = locations
        self.x = x
        self._ranked_before = set(self.rankings.committed())

    def add(self, load: int, rows: DataFrame) -> bool:
        """Rank and compare one load; False if it is in the history. A stop between both steps repeats only the second."""
        fold_load(self.rankings, load, rows, self.locations, self.x)
        if not self.store.check_order(load):
            return False
        last = self.store.last_committed()
        now = self.rankings.read("ranking", load)
        then = now.limit(0) if last is None else self.rankings.read("ranking", last)
        if last is not None and not {last, load} & self._ranked_before:
            # Both were ranked with the same locations, so only places with new detections can have changed.
            places = self.rankings.read("counted", load).select(LOC).distinct()
            now, then = now.join(places, LOC, "left_semi"), then.join(places, LOC, "left_semi")
        now = now.select(LOC, RANK, ITEM, F.lit(True).alias("ranked"))
        both = then.select(LOC, RANK, F.col(ITEM).alias("old"), F.lit(True).alias("held")).join(now, [LOC, RANK], "full_outer")
        same = F.col("ranked").eqNullSafe(F.col("held")) & F.col(ITEM).eqNullSafe(F.col("old"))
        taken = both.where(~same).select(LOC, RANK, ITEM, F.col("ranked").isNotNull().alias("ranked"), F.lit(last).cast("int").alias("before"))
        self.store.write_partitioned("ranks", load, taken, "before")
        self.store.commit(load)
        return True

    def runs(self) -> DataFrame:
        """All runs as of the last load; ``last_load`` is null while a run is open."""
        last = self.store.last_committed()
        if last is None:
            return self.store.spark.createDataFrame([], self.RUNS)
        taken = self.store.spark.read.schema(self.SCHEMA).parquet(self.store.path("ranks")).where(F.col(LOAD) <= last)
        following = Window.partitionBy(LOC, RANK).orderBy(LOAD)
        ends = F.lead("before").over(following).alias("last_load"), F.lead(LOAD).over(following).isNull().alias("open")
        return taken.select(LOC, RANK, ITEM, F.col(LOAD).alias("first_load"), *ends, "ranked").where("ranked").drop("ranked")

    def as_of(self, load: int) -> DataFrame:
        """The ranking as it stood after ``load``."""
        return self.runs().where((F.col("first_load") <= load) & (F.col("open") | (F.col("last_load") >= load))).select(LOC, RANK, ITEM)


def keep_history(history: RankingHistory, loads: Iterable[tuple]) -> RankingHistory:
    """Add (load, rows) in order; loads that are in the history are skipped."""
    loads = list(loads)
    fold_loads(history.rankings, loads, history.locations, history.x)
    for load, rows, *_ in loads:
        history.add(load, rows)
    return history


def ranking_history_job(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """The history of the top ``x`` through the detections and all batches; the detections have no batch id."""
    t = Tables(spark, folder)
    history = RankingHistory(spark, new_work_dir(spark, "ranking_history"), t.locations, x)
    runs = keep_history(history, [(0, t.detections), *batch_loads(t.batches)]).runs()
    first, last = (F.when(F.col(c) > 0, F.col(c)).cast("bigint") for c in ("first_load", "last_load"))
    return runs.select(LOC, RANK, ITEM, first.alias("from_batch_id"), last.alias("to_batch_id"), F.col("open").alias("is_current"))


RANKING_HISTORY_JOB_SQL = """
WITH all_loads AS (
  SELECT 0 AS load, geographical_location_oid, detection_oid, item_name FROM detections
  UNION ALL
  SELECT batch_id, geographical_location_oid, detection_oid, item_name FROM detection_batches
), loads AS (
  SELECT load, row_number() OVER (ORDER BY load) AS place FROM (SELECT DISTINCT load FROM all_loads)
), firsts AS (
  SELECT * FROM all_loads
  QUALIFY row_number() OVER (PARTITION BY detection_oid
    ORDER BY load, geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) = 1
), ranked AS (
  SELECT l.load, l.place, f.geographical_location_oid, f.item_name, row_number() OVER (
           PARTITION BY l.load, f.geographical_location_oid ORDER BY count(*) DESC, f.item_name ASC NULLS LAST) AS rank_no
  FROM loads l JOIN firsts f ON f.load <= l.load
  WHERE f.geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  GROUP BY l.load, l.place, f.geographical_location_oid, f.item_name
  QUALIFY rank_no <= 10
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY geographical_location_oid, rank_no, item_name ORDER BY place) AS run
  FROM ranked
)
SELECT geographical_location_oid, CAST(rank_no AS VARCHAR) AS item_rank, item_name,
       nullif(min(load), 0) AS from_batch_id,
       CASE WHEN max(load) < (SELECT max(load) FROM loads) THEN nullif(max(load), 0) END AS to_batch_id,
       max(load) = (SELECT max(load) FROM loads) AS is_current
FROM runs GROUP BY geographical_location_oid, rank_no, item_name, run
"""

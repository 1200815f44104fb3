"""Session settings and the shared work folder.

Jobs that keep state or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system path), never
in a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions;
# shuffle partitions are sized by bytes (about 256 MB each), so the same job
# runs on a laptop and on a large cluster without a hand-set partition count.
# On a cluster, also set spark.sql.adaptive.coalescePartitions.initialPartitionNum
# to a few times the executor cores (for example 20000) for the first shuffle.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "sightline", conf: dict[str, str] | None = None):
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session (one machine) gets a fresh folder of
    its own; on a cluster an unset folder is an error, since a machine-local
    path is not visible to executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: jobs that keep state need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sightline-"))
        found = sc.getCheckpointDir()
    return str(found).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder, unique to this run."""
    return f"{checkpoint_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and every later step sees the same rows. The columns ``by`` become folders, so that
    a filter on them reads only its part.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Small enough to sort twice at once in a few hundred MB.
ROWS_PER_TASK = 1_000_000


def spread_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` over as many tasks as these rows need.

    As with ``spread``, partitions are not merged. A task's memory stays the same however many rows there
    are, and a few rows take one task.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over as many tasks as ``spark.sql.shuffle.partitions`` says.

    By default, Spark merges shuffle partitions up to a size in compressed bytes. Rows of a few numbers
    compress so well that one task could then have tens of millions of them to sort. Partitions
    of a given number are not merged, and later steps by the same keys keep them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)

"""Parquet scans with up-front schema checks, and the result sink.

A scan checks column names and types against the file footer before any row
is read: a missing column or an id column that is not an integer raises
``SchemaError`` at plan time, not inside a task. Narrower integer ids are
widened to 64 bits. Only the requested columns are selected, so the Parquet
reader prunes the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.columns import (
    BATCH_SCHEMA,
    CAM,
    DET,
    ITEM,
    LOC,
    NAME,
    RESULT_SCHEMA,
    SHARD_COUNT_SCHEMA,
    TS,
)

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """An input table lacks a required column or has one of the wrong type."""


def _check_and_type(df: DataFrame, wanted: Sequence[tuple[str, T.DataType]], what: str) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in wanted if name not in fields]
    if missing:
        raise SchemaError(f"{what}: missing column(s) {missing}; found {sorted(fields)}")
    out = []
    for name, target in wanted:
        have = fields[name]
        if isinstance(target, T.LongType):
            if not isinstance(have, _INTEGER_TYPES):
                raise SchemaError(f"{what}: column {name} must be an integer type, found {have.simpleString()}")
            out.append(F.col(name).cast(T.LongType()).alias(name))
        elif isinstance(target, T.StringType):
            if not isinstance(have, T.StringType):
                raise SchemaError(f"{what}: column {name} must be a string, found {have.simpleString()}")
            out.append(F.col(name))
        else:
            if have != target:
                raise SchemaError(f"{what}: column {name} must be {target.simpleString()}, found {have.simpleString()}")
            out.append(F.col(name))
    return df.select(*out)


ALL_DETECTION_COLUMNS = (
    (LOC, T.LongType()),
    (CAM, T.LongType()),
    (DET, T.LongType()),
    (ITEM, T.StringType()),
    (TS, T.LongType()),
)
LOCATION_COLUMNS = ((LOC, T.LongType()), (NAME, T.StringType()))


def read_detections(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = (LOC, DET, ITEM),
) -> DataFrame:
    """Scan detections, keeping and typing ``columns`` (default: the three the ranking uses)."""
    by_name = dict(ALL_DETECTION_COLUMNS)
    wanted = [(c, by_name[c]) for c in columns]
    return _check_and_type(spark.read.parquet(path), wanted, f"detections at {path}")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Scan the location dimension as (id, name)."""
    return _check_and_type(spark.read.parquet(path), LOCATION_COLUMNS, f"locations at {path}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str, base_path: str | None = None) -> DataFrame:
    """Scan with a declared schema after checking it against the files, as a column that isn't there would read as nulls."""
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    fields = {f.name: f.dataType for f in reader.parquet(path).schema}
    for wanted in schema:
        have = fields.get(wanted.name)
        if have is None:
            raise SchemaError(f"{what} at {path}: missing column {wanted.name}; found {sorted(fields)}")
        if isinstance(wanted.dataType, T.LongType):
            fits = isinstance(have, _INTEGER_TYPES)
        elif isinstance(wanted.dataType, T.TimestampType):
            fits = isinstance(have, (T.TimestampType, T.TimestampNTZType))
        else:
            fits = have == wanted.dataType
        if not fits:
            raise SchemaError(f"{what} at {path}: column {wanted.name} is {have.simpleString()}, not {wanted.dataType.simpleString()}")
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    return reader.schema(schema).parquet(path).select(*schema.names)


def read_detection_batches(spark: SparkSession, path: str) -> DataFrame:
    """Scan the batch feed with its declared schema rather than an inferred one."""
    return read_declared(spark, path, BATCH_SCHEMA, "detection batches")


def read_shard_counts(spark: SparkSession, path: str) -> DataFrame:
    """Scan partial counts reported by edge shards with their declared schema."""
    return read_declared(spark, path, SHARD_COUNT_SCHEMA, "shard counts")


def _qualified(path: str) -> str:
    """The path with its file system and authority, so that different spellings compare equal."""
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    base = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
    home = spark._jvm.org.apache.hadoop.fs.Path(f"file:{os.getcwd()}" if base.getScheme() == "file" else "/")
    return hadoop_path.makeQualified(base, home).toString().rstrip("/") + "/"


def check_output_path(output_path: str, other_paths: Iterable[str]) -> None:
    """Refuse an output that equals, holds or lies inside an input or another output: overwrite would delete it."""
    out = _qualified(output_path)
    for other in other_paths:
        taken = _qualified(other)
        if out.startswith(taken) or taken.startswith(out):
            raise ValueError(f"output path {output_path} overlaps {other}")


def write_result(df: DataFrame, output_path: str, input_paths: Iterable[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing existing output.

    Spark's file committer stages task files and publishes them only when the
    job commits, so a failed or stopped run leaves no partial result behind and
    a rerun writes the full result again.
    """
    check_output_path(output_path, input_paths)
    df.write.mode("overwrite").parquet(output_path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking result back with its fixed schema.

    The footer is checked first, so a file with a missing or mistyped result
    column fails here instead of returning nulls.
    """
    raw = spark.read.parquet(path)
    fields = {f.name: f.dataType for f in raw.schema.fields}
    for field in RESULT_SCHEMA.fields:
        if field.name not in fields:
            raise SchemaError(f"result at {path}: missing column {field.name}")
        if fields[field.name] != field.dataType:
            raise SchemaError(
                f"result at {path}: column {field.name} is {fields[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return spark.read.schema(RESULT_SCHEMA).parquet(path)

"""Tables stored as Parquet, replaced atomically by writing new versions.

Parquet has no in-place update, and overwriting a path that the same plan
reads deletes the input before it is read. A stored table is therefore a
folder of immutable versions plus a small commit log:

    <root>/v=<version>/part-*.parquet     one complete table per version
    <root>/_commits/part-*.parquet        one row per committed version

A write goes to a new version folder first and is committed by appending one
row to the log only after the data write succeeded. Readers take the newest
committed version, so a failed write leaves the previous content readable,
and a write can read the current version of the same table as its input.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# A version of a bucketed table consists of several folders.
FOLDER_SEPARATOR = "\n"
COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("rows", LongType(), True),
        StructField("committed_at", TimestampType(), False),
        StructField("tag", StringType(), True),
    ]
)


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest commit record of the table at ``root`` (None if never written)."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))
        newest = log.orderBy(F.col("version").desc()).head(1)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return newest[0].asDict() if newest else None


def has_commit(spark: SparkSession, root: str, tag: str) -> bool:
    """Whether a version with this tag was ever committed to the table at ``root``."""
    if latest_commit(spark, root) is None:
        return False
    log = spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))
    return not log.where(F.col("tag") == tag).isEmpty()


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, path) of the newest committed version, or None."""
    found = latest_commit(spark, root)
    if found is None:
        return None
    return int(found["version"]), found["path"]


# Folders written by this process: the only ones that ``drop_superseded`` may delete.
_written: set[str] = set()


def new_folder(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and folder of the next version of the table at ``root``; nothing is written yet."""
    version = time.time_ns()
    previous = latest_version(spark, root)
    if previous is not None and previous[0] >= version:
        version = previous[0] + 1
    path = f"{root.rstrip('/')}/v={version}-{uuid.uuid4().hex[:8]}"
    _written.add(path)
    return version, path


def commit(spark: SparkSession, root: str, version: int, path: str, tag: str | None = None) -> None:
    """Make a completely written version the one that readers see."""
    row = spark.createDataFrame([(version, path, None, _now(), tag)], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_commits_path(root))


def write_version(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    tag: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    ``tag`` is stored with the commit (for example the id of the stream
    micro-batch that produced the version). Nothing existing is removed:
    older versions stay until ``drop_superseded`` or a retention job drops them.
    """
    version, path = new_folder(df.sparkSession, root)
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    commit(df.sparkSession, root, version, path, tag)
    return path


def append_version(df: DataFrame, root: str, tag: str | None = None) -> None:
    """Add rows to the table at ``root``: the new version keeps the folders of the one before."""
    spark = df.sparkSession
    previous = latest_version(spark, root)
    version, path = new_folder(spark, root)
    df.write.parquet(path)
    commit(spark, root, version, FOLDER_SEPARATOR.join([*([previous[1]] if previous else []), path]), tag)


def file_system(spark: SparkSession, path: str):
    """The cluster file system that holds ``path``, and the path as it wants it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def drop_own(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    """Delete those folders that this process has written; return the others, which stay."""
    left = []
    for folder in folders:
        if any(folder == own or folder.startswith(f"{own}/") for own in _written):
            fs, path = file_system(spark, folder)
            fs.delete(path, True)
        else:
            left.append(folder)
    return left


def drop_superseded(spark: SparkSession, root: str) -> list[str]:
    """Delete what older versions of the table at ``root`` hold and the newest does not.

    Only folders that this process has written are deleted. The others are
    returned, for the storage's retention policy to drop.
    """
    found = latest_commit(spark, root)
    if found is None:
        return []
    current = set(found["path"].split(FOLDER_SEPARATOR))
    log = spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root)).select("path").collect()
    older = {folder for row in log for folder in row["path"].split(FOLDER_SEPARATOR)} - current
    return drop_own(spark, sorted(older))


def _now():
    from datetime import datetime, timezone

    return datetime.now(timezone.utc)


def read_version(
    spark: SparkSession,
    root: str,
    schema: StructType | None = None,
) -> DataFrame | None:
    """The newest committed version of the table at ``root`` (None if never written).

    With ``schema`` the columns come back in that order and with those types,
    partition columns included.
    """
    found = latest_version(spark, root)
    if found is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*found[1].split(FOLDER_SEPARATOR))
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``root`` with ``df`` and return what readers now see.

    Never appends: the new version replaces the old one as a whole, and a
    failed write keeps the old one.
    """
    schema = df.schema
    write_version(df, root, partition_by)
    return read_version(df.sparkSession, root, schema)

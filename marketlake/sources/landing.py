"""Landing zone: extracts written as JSON lines, their archive, and bronze reads.

Files are compressed with gzip; plain ones are read as well. Timestamps are
written with microseconds and an explicit UTC offset, so a round trip through
JSON is lossless; JSON escaping keeps text (accents,
emoji, newlines, carriage returns, edge spaces) byte for byte. Bronze reads
always use the declared schema and fail on a malformed record instead of
turning it into NULLs.

A landing folder holds committed extracts (``sources.tables`` versions):
landing a new extract commits a new folder, and readers see only the newest,
so the previous extract is replaced for every reader without anything being
deleted. Archiving only ever adds batch partitions.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from marketlake.sources.tables import file_system, latest_commit, latest_version, write_version

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
BATCH_ID_FORMAT = "yyyyMMddHHmmss"
# Archive revisions written by this process: the only ones that ``drop_replaced_revisions`` may delete.
_own_revisions: set[int] = set()

# Compressed, since JSON repeats every column name in every row; higher levels take longer and save little.
JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreNullFields": "false",
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}
JSON_FILES = "*.{json,json.gz}"


def land(
    df: DataFrame, path: str, stamp_column: str | None = "updated_at", landed_at: datetime | None = None
) -> dict:
    """Make an extract the current content of a landing folder; return what was written.

    The row count and the largest stamp are observed while the rows are
    written, not by a second read of the source. ``landed_at`` (by default the
    time of the write) is the batch stamp that the archive keeps the extract under.
    """
    metrics = [F.count(F.lit(1)).alias("record_count")]
    if stamp_column and stamp_column in df.columns:
        metrics.append(F.max(F.col(stamp_column)).alias("high_watermark"))
    # Unnamed: two observations of one frame under one name would wait for each other forever.
    obs = Observation()
    write_version(df.observe(obs, *metrics), path, tag=landed_at and landed_at.isoformat(), fmt="json", options=JSON_OPTIONS)
    got = obs.get
    return {"record_count": int(got["record_count"]), "high_watermark": got.get("high_watermark")}


def read_bronze(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A landing folder's ``*.json`` files, compressed or not, as a typed table, untransformed.

    Reads the newest committed extract of the folder (or the folder itself
    when it holds plain files). Missing fields read as NULL and extra fields
    are ignored; a malformed line or a value of the wrong type fails the
    read. Other files are skipped.
    """
    found = latest_version(spark, path)
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("pathGlobFilter", JSON_FILES)
        .json(found[1] if found else path)
    )


def batch_id(stamp: Column) -> Column:
    """A batch stamp in UTC as ``yyyyMMddHHmmss``, followed by its microseconds if it has any."""
    micros = F.date_format(stamp, "SSSSSS")
    return F.concat(F.date_format(stamp, BATCH_ID_FORMAT), F.when(micros == "000000", "").otherwise(micros))


def batch_stamp(name: Column) -> Column:
    """The batch stamp that a batch id stands for."""
    micros = F.coalesce(F.nullif(F.substring(name, 15, 6), F.lit("")).cast("long"), F.lit(0))
    return F.timestamp_micros(F.unix_micros(F.to_timestamp(F.substring(name, 1, 14), BATCH_ID_FORMAT)) + micros)


def archive_batches(landed: DataFrame, archive: str, stamp_column: str = "landed_at") -> None:
    """Copy landed batches into the archive, one partition per day, batch and revision.

    ``archive_date`` is the UTC date of the batch stamp and ``batch_id`` names
    the stamp, so two batches on one day stay apart. A batch archived again
    becomes a newer revision, and readers see only the newest: a corrected
    batch replaces the old one, and nothing is overwritten. An empty input
    adds nothing.
    """
    stamp = F.col(stamp_column).cast(TimestampType())
    revision = time.time_ns()
    _own_revisions.add(revision)
    out = landed.withColumns(
        {"archive_date": F.to_date(stamp), "batch_id": batch_id(stamp), "revision": F.lit(revision)}
    ).drop(stamp_column)
    # Rebalance by partition value: adaptive execution then writes about one
    # file per batch, splitting a large batch and packing small ones, instead
    # of one file per batch from every input task.
    (
        out.hint("rebalance", "archive_date", "batch_id")
        .write.mode("append")
        .options(**JSON_OPTIONS)
        .partitionBy("archive_date", "batch_id", "revision")
        .json(archive)
    )


def archive_landing(spark: SparkSession, landing: str, archive: str, schema: StructType) -> bool:
    """Archive the batch currently in a landing folder under the stamp it landed with.

    Returns False (and writes nothing) when nothing has landed there.
    """
    found = latest_commit(spark, landing)
    if found is None:
        return False
    current = read_bronze(spark, landing, schema)
    if current.isEmpty():
        return False
    landed_at = datetime.fromisoformat(found["tag"]) if found["tag"] else found["committed_at"]
    archive_batches(current.withColumn("__batch", F.lit(landed_at).cast(TimestampType())), archive, "__batch")
    return True


def _replaced_revisions(spark: SparkSession, archive: str) -> dict[str, tuple[str, int]]:
    """Batch and revision by folder, for all but the newest revision per batch (one folder listing, no data read)."""
    fs, pattern = file_system(spark, f"{archive.rstrip('/')}/archive_date=*/batch_id=*/revision=*")
    revisions: dict[str, list[tuple[int, str]]] = {}
    for status in fs.globStatus(pattern) or []:
        folder = str(status.getPath().toString())
        batch, revision = (part.split("=", 1)[1] for part in folder.rsplit("/", 2)[1:])
        revisions.setdefault(batch, []).append((int(revision), folder))
    return {folder: (batch, old) for batch, known in revisions.items() for old, folder in sorted(known)[:-1]}


def drop_replaced_revisions(spark: SparkSession, archive: str) -> list[str]:
    """Delete archived batches that a newer revision replaces, if this process has written them.

    Returns the folders of the others, for the storage's retention policy to drop.
    """
    left = []
    for folder, (_, revision) in _replaced_revisions(spark, archive).items():
        if revision in _own_revisions:
            fs, path = file_system(spark, folder)
            fs.delete(path, True)
        else:
            left.append(folder)
    return left


def read_archive(spark: SparkSession, archive: str, schema: StructType) -> DataFrame:
    """All archived batches, each in its newest revision, with their ``archive_date`` and ``batch_id``."""
    full = StructType(
        list(schema.fields)
        + [
            StructField("archive_date", DateType(), True),
            StructField("batch_id", StringType(), True),
            StructField("revision", LongType(), True),
        ]
    )
    # Without a pattern, Spark reads the ISO stamps that archives hold faster.
    rows = spark.read.schema(full).option("mode", "FAILFAST").json(archive)
    replaced = [f"{batch}@{revision}" for batch, revision in _replaced_revisions(spark, archive).values()]
    if replaced:
        # A condition on partition columns only: replaced revisions are not read.
        rows = rows.where(~F.concat_ws("@", "batch_id", F.col("revision").cast("string")).isin(replaced))
    return rows.drop("revision")

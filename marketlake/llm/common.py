"""Pieces the text operators share: reading, staging, folds and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import scratch_dir

#: Rows per Arrow batch handed to Python: a few thousand whole texts stay small in memory.
BATCH_ROWS = "2000"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder}/documents.parquet")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor repeats only what follows. The
    shuffle files behind the written rows are not needed again and are released.
    """
    path = scratch_dir(df.sparkSession, name)
    with settings(df.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sets_aside(*own: str) -> Callable:
    """For operators that use these column names themselves: a table's own columns of the names come out unchanged."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            clashing = [c for c in docs.columns if c.lower() in own]
            if not clashing:
                return operator(docs, *args, **options)
            longest = max(map(len, docs.columns))
            renamed = {c: f"{c}{'_' * longest}aside" for c in clashing}
            out = operator(docs.withColumnsRenamed(renamed), *args, **options)
            return out.withColumnsRenamed({there: c for c, there in renamed.items()})

        return run

    return wrap


def fold(folds: int) -> Column:
    """A stable fold number from 0 to ``folds`` - 1, from the document id alone.

    A missing id falls into the fold of the empty text.
    """
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


MULTIPLIER = 0x9E3779B97F4A7C15
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_up_to(size: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2 ** 64."""
    if len(_powers[0]) < size:
        for at, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[at] = np.multiply.accumulate(steps)
    return _powers


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment of an array; zeros in the array do not count.

    A hash is the sum of the segment's values times powers by position, shifted
    back to the start of the segment.
    """
    powers, inverse = powers_up_to(len(values))
    hashes = np.add.reduceat(values * powers[: len(values)], starts) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A-Z lower-cased, split at ASCII white space only."""
    data = np.frombuffer(text.lower(), np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    values = data.astype(np.uint64) + np.uint64(1)
    values[space] = 0
    return segment_hashes(values, starts)

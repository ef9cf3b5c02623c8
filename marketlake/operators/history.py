"""Reading and checking type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from marketlake.operators.merge import keys_present


def as_of(history: DataFrame, instant) -> DataFrame:
    """The versions in force at ``instant``: start <= instant < end (or no end)."""
    at = F.lit(instant).cast(TimestampType())
    return history.where(
        (F.col("start_date") <= at) & (F.col("end_date").isNull() | (F.col("end_date") > at))
    )


def as_known(facts: DataFrame, history: DataFrame, key: str, at: str, columns: Sequence[str]) -> DataFrame:
    """Add columns of each row's history version as known at the row's own time ``at``.

    That is the version with the latest start not after ``at`` or, if there is
    none, the earliest. Rows whose key is NULL or unknown get NULLs; no row is
    multiplied or dropped. All versions of a key meet its rows in one join, whose
    hot keys adaptive execution splits; they are few (at most one per extract run).
    """
    versions = history.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("start_date", *columns))).alias("_versions")
    )
    started = F.filter("_versions", lambda v: v["start_date"] <= F.col(at))
    known = F.when(F.size(started) > 0, F.element_at(started, -1)).otherwise(F.element_at("_versions", 1))
    found = facts.join(versions, key, "left").withColumn("_known", known)
    return found.select(key, at, *[c for c in facts.columns if c not in (key, at)], *[F.col(f"_known.{c}").alias(c) for c in columns])


def history_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per non-NULL key with any fault: active versions, gaps and open/closed mismatches.

    A gap is a pair of consecutive versions (by ``start_date``) where the
    earlier one's ``end_date`` is not the later one's ``start_date``;
    open/closed counts versions flagged active with an end or inactive
    without one. Keys with exactly one active version and no faults are
    left out, so a sound table gives no rows. Versions of one key are few
    (at most one per landed batch), so the window per key stays small.
    """
    w = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    prev_end = F.lag("end_date").over(w)
    has_prev = F.row_number().over(w) > 1
    marked = history.where(keys_present(keys)).select(
        *keys,
        F.col("is_active"),
        (has_prev & ~prev_end.eqNullSafe(F.col("start_date"))).alias("gap"),
        (
            (~F.col("is_active") & F.col("end_date").isNull())
            | (F.col("is_active") & F.col("end_date").isNotNull())
        ).alias("open_closed"),
    )
    per_key = marked.groupBy(*keys).agg(
        F.count_if(F.col("is_active")).cast(LongType()).alias("active_versions"),
        F.count_if(F.col("gap")).cast(LongType()).alias("gaps"),
        F.count_if(F.col("open_closed")).cast(LongType()).alias("open_closed"),
    )
    return per_key.where(
        (F.col("active_versions") != 1) | (F.col("gaps") > 0) | (F.col("open_closed") > 0)
    )

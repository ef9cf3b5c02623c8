"""Rows that incremental extracts missed are found by comparing silver with the full source, and repaired.

A strict watermark never sees a row that reaches the source late or without a
stamp, so stored tables drift from the source until they are compared.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.functions.quality import money
from marketlake.operators.merge import keys_present
from marketlake.plans.rollback import MERGED
from marketlake.plans.silver import prepare_batches
from marketlake.plans.standing import merge_silver, read_silver, silver_root
from marketlake.session import scratch_dir
from marketlake.sources.tables import append_version, read_version

log = logging.getLogger(__name__)
LOG_SCHEMA = "table_name string, key_1 string, key_2 string, difference string, changed_columns string, repaired_at timestamp"
#: Up to this number, rows that differ are sent to every task, so that the tables themselves stay in place.
FEW = 1_000_000


def _digests(spec: specs.TableSpec, raw: bool) -> list[Column]:
    """128 bits of a row's keys and compared columns, cast as silver holds them if the row is ``raw``."""
    names = [*spec.keys, *[c for c in spec.columns if c in spec.tracked]]
    values = [money(c) if raw and c in spec.money else F.col(c) for c in names]
    # Hashes pass over NULLs, so which values are NULL is hashed as well.
    return [F.xxhash64(F.lit(seed), *values, *[v.isNull() for v in values]).alias(f"digest_{seed}") for seed in (1, 2)]


def unmatched(spec: specs.TableSpec, stored: DataFrame, source: DataFrame) -> DataFrame:
    """Digests of the source rows that silver does not hold with the same values. Only digests are shuffled."""
    given = source.where(keys_present(spec.keys)).select(*_digests(spec, raw=True))
    held = stored.where("is_active") if spec.strategy == specs.SCD2 else stored
    return given.join(held.select(*_digests(spec, raw=False)), ["digest_1", "digest_2"], "left_anti")


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once and marked as small if they are few."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    back = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return F.broadcast(back) if back.count() <= FEW else back


def compare(spec: specs.TableSpec, stored: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows that silver lacks or holds differently, with ``difference`` and ``changed_columns``.

    Keys with a NULL part never match and are left out. History tables are
    compared by their active versions, on the columns whose change counts.
    Whole rows are compared only where digests differ.
    """
    digests = _written(unmatched(spec, stored, source), f"unmatched-{spec.name}")
    marked = source.select("*", *_digests(spec, raw=True))
    source = _written(marked.join(digests, digests.columns, "left_semi").select(*source.columns), f"suspects-{spec.name}")
    current = stored.where("is_active") if spec.strategy == specs.SCD2 else stored
    current = current.join(source.select(*spec.keys), list(spec.keys), "left_semi")
    held = current.where(keys_present(spec.keys)).select(*spec.keys, F.struct(*spec.tracked).alias("held"))
    given = prepare_batches(spec, source).where(keys_present(spec.keys)).select(*spec.keys, F.struct(*spec.tracked).alias("given"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"given.{c}").eqNullSafe(F.col(f"held.{c}")), c) for c in spec.columns if c in spec.tracked])
    marked = given.join(held, list(spec.keys), "left").select(
        *spec.keys,
        F.when(F.col("held").isNull(), "missing").otherwise("changed").alias("difference"),
        F.when(F.col("held").isNotNull(), differing).alias("changed_columns"),
    )
    return source.join(marked.where("difference = 'missing' or changed_columns != ''"), list(spec.keys))


def read_repairs(spark: SparkSession, lake: str) -> DataFrame:
    """The repair log: one row per repaired key."""
    found = read_version(spark, f"{lake}/repairs")
    return spark.createDataFrame([], LOG_SCHEMA) if found is None else found


def repair_missed_rows(
    spark: SparkSession,
    lake: str,
    source: Callable[[str], DataFrame],
    now: datetime,
    tables: Iterable[specs.TableSpec] = MERGED,
    parallelism: int = 4,
) -> dict[str, str]:
    """Merge what silver misses, as one batch at ``now``, and log every repaired key.

    ``source(tablename)`` returns a source table in full, one row per key. A
    table whose extract or merge fails stays untouched; its error is returned by
    source table name. A second run finds nothing to repair.
    """
    errors: dict[str, str] = {}
    logging_turn = Lock()

    def repair(spec: specs.TableSpec) -> None:
        root, work = silver_root(lake, spec), scratch_dir(spark, f"differences-{spec.name}")
        try:
            # Written first: the merge changes the table that the source is compared with.
            compare(spec, read_silver(spark, root, spec), source(spec.source)).withColumn("landed_at", F.lit(now)).write.parquet(work)
            rows = spark.read.parquet(work)
            if rows.isEmpty():
                return
            merge_silver(spark, root, spec, rows.select(*spec.columns, "landed_at"))
            keys = [F.col(k).cast("string") for k in spec.keys] + [F.lit(None).cast("string")]
            entries = rows.select(
                F.lit(spec.silver_name).alias("table_name"), keys[0].alias("key_1"), keys[1].alias("key_2"),
                "difference", "changed_columns", F.col("landed_at").alias("repaired_at"),
            )
            with logging_turn:
                append_version(entries, f"{lake}/repairs")
        except Exception as err:
            log.error("%s is not repaired: %s", spec.silver_name, err)
            errors[spec.source] = f"{type(err).__name__}: {err}"

    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(repair, tables))
    return errors

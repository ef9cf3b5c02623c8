"""Global ranks, positions and running sums without gathering all rows in one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. Here the
order value is first cut into ordered buckets at approximate quantiles (one
small sketch aggregate); each bucket is ranked by its own window, in
parallel, and the counts and sums of all earlier buckets (one row per bucket,
a bounded side table) are added as offsets. Equal values always fall in the
same bucket, so ranks with ties are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from marketlake.session import scratch_dir

_B = "__bucket"


def _buckets(df: DataFrame, value: str, descending: bool, buckets: int) -> Column:
    """Bucket number of each row: 0 holds the first values in the requested order."""
    if buckets <= 1:
        return F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    got = df.agg(F.percentile_approx(F.col(value).cast(DoubleType()), probs, 10_000).alias("q")).first()["q"]
    bounds = sorted(set(b for b in (got or []) if b is not None))
    if not bounds:
        return F.lit(0)
    v = F.col(value).cast(DoubleType())
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    above = F.size(F.filter(arr, lambda b: b < v))  # ascending bucket
    if descending:
        return F.lit(len(bounds)) - above
    return above


def ordered_positions(
    df: DataFrame,
    value: str,
    tie_breakers: Sequence[Column] = (),
    descending: bool = True,
    buckets: int | None = None,
    running: str | None = None,
) -> DataFrame:
    """Add ``rank`` (1 + rows ordered strictly before), ``position`` (row number
    in the order, ties broken by ``tie_breakers``) and, with ``running``, the
    running sum ``running_total`` of that column up to and including the row
    and its sum over all rows, ``running_grand_total``.

    Rows with a NULL value sort last, as in Spark's descending order. The
    input is written once to the shared checkpoint folder and read back, so
    the quantile sketch and the ranking read the same rows and the plan that
    produced them runs once.
    """
    spark = df.sparkSession
    work = scratch_dir(spark, "ranking")
    df.write.parquet(work)
    df = spark.read.parquet(work)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    bucket = F.when(F.col(value).isNull(), F.lit(n + 1)).otherwise(_buckets(df, value, descending, n))
    tagged = df.withColumn(_B, bucket.cast(LongType()))
    by_value = Window.partitionBy(_B).orderBy(order_value)
    local = Window.partitionBy(_B).orderBy(order_value, *tie_breakers)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tagged.withColumn("__rank", F.rank().over(by_value)).withColumn(
        "__row", F.row_number().over(local)
    )
    aggs = [F.count(F.lit(1)).alias("__n")]
    if running:
        ranked = ranked.withColumn("__run", F.sum(running).over(upto))
        aggs.append(F.sum(running).alias("__s"))
    # One row per bucket: the bound on this side table is the bucket count.
    sizes = tagged.groupBy(_B).agg(*aggs)
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _B,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        *(
            [
                F.sum("__s").over(before).alias("__s_before"),
                F.sum("__s").over(Window.partitionBy()).alias("running_grand_total"),
            ]
            if running
            else []
        ),
    )
    out = ranked.join(F.broadcast(offsets), _B)
    out = out.withColumn("rank", (F.col("__rank") + F.col("__n_before")).cast(LongType())).withColumn(
        "position", (F.col("__row") + F.col("__n_before")).cast(LongType())
    )
    if running:
        out = out.withColumn(
            "running_total",
            F.when(F.col("__s_before").isNull(), F.col("__run")).otherwise(F.col("__s_before") + F.col("__run")),
        )
    return out.drop(_B, "__rank", "__row", "__n_before", "__run", "__s_before")

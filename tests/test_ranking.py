"""Bucketed global ranking against a brute-force ranking."""

import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators.ranking import ordered_positions


@pytest.mark.parametrize("seed,buckets", [(1, 1), (2, 4), (3, 9), (4, 30)])
def test_ranks_positions_and_running_sums(spark, seed, buckets):
    rnd = random.Random(seed)
    rows = [(f"s{i:03d}", rnd.choice([None, 0.0, 1.5, 2.0, 2.0, 7.25]) if i % 5 else float(rnd.randint(0, 40)))
            for i in range(200)]
    df = spark.createDataFrame(rows, "id string, v double").withColumn("w", F.coalesce(F.col("v"), F.lit(0.0)))
    got = {
        r.id: (r.rank, r.position, r.running_total)
        for r in ordered_positions(df, "v", [F.col("id").asc()], buckets=buckets, running="w").collect()
    }
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    running = 0.0
    for pos, (ident, v) in enumerate(ordered, start=1):
        running += v or 0.0
        rank = 1 + sum(1 for _, x in rows if (v is None and x is not None) or (v is not None and x is not None and x > v))
        assert got[ident][0] == rank
        assert got[ident][1] == pos
        assert got[ident][2] == pytest.approx(running)

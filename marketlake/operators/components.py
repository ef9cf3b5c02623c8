"""Connected components of an edge list by contraction.

In each round every end of an edge takes the smallest id among itself and its
neighbours, then jumps to what that id has taken (pointer jumping, which roughly
halves the rounds on long chains). Edges are then redrawn between the ids taken;
those inside one component and repeated ones vanish. So a densely linked group
collapses in the first rounds, and its edges are not followed again. When no
edge is left, every node bears the smallest id of its component.

Each round's tables are written in the shared checkpoint folder and read back, so
the plan never grows with the rounds and a lost executor only repeats the current
round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import scratch_dir


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """(end, taken) for every end of an edge: the smallest id among itself and its neighbours."""
    ends = F.array(F.struct(F.col("a").alias("end"), F.col("b").alias("other")), F.struct(F.col("b").alias("end"), F.col("a").alias("other")))
    return edges.select(F.inline(ends)).groupBy("end").agg(F.least("end", F.min("other")).alias("taken"))


def _jump(taken: DataFrame) -> DataFrame:
    further = taken.select(F.col("end").alias("taken"), F.col("taken").alias("further"))
    return taken.join(further, "taken").select("end", F.col("further").alias("taken"))


def contract(edges: DataFrame, taken: DataFrame) -> DataFrame:
    """The distinct edges that are left between the ids taken."""
    for side in ("a", "b"):
        edges = edges.join(taken.withColumnRenamed("end", side), side).drop(side).withColumnRenamed("taken", side)
    return _between(edges)


def _between(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, steps_per_round: int = 1) -> DataFrame:
    """(id, component) for every node; ``edges`` has columns a and b (either direction) that hold ids of nodes.

    Each round makes ``steps_per_round`` jumps.
    """
    spark = nodes.sparkSession
    work = scratch_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    edges = written(_between(edges), "edges")
    labels = nodes.select("id", F.col("id").alias("component")).distinct()
    for round_no in count():
        if edges.isEmpty():
            return labels
        taken = written(smallest_neighbours(edges), f"taken-{round_no}")
        for _ in range(steps_per_round):
            taken = _jump(taken)
        taken = written(taken, f"jumped-{round_no}")
        edges = written(contract(edges, taken), f"edges-{round_no}")
        moved = labels.join(taken.withColumnRenamed("end", "component"), "component", "left")
        labels = written(moved.select("id", F.coalesce("taken", "component").alias("component")), f"labels-{round_no}")

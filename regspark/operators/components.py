"""Connected components by alternating large-star and small-star steps.

Each step rewires edges towards the smallest known neighbour. A large-star step
links every larger neighbour of a node to the node's smallest neighbour; a
small-star step does the same for the smaller neighbours and the node itself.
Both keep the components and shorten the paths, so a chain of n records in any
id order needs about log(n) squared rounds, and the loop simply runs until the
edges stop changing.

Every step is written to Parquet in the shared run folder and read back: the
lineage stays short, a lost executor recomputes one step only, and the size
estimates that the planner sees are those of real files. The per-node minimum is
combined on the map side; the join back to it is a plain equi-join in which
adaptive execution splits the partition of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.session import fresh_run_folder


def _stored(df: DataFrame, folder: str, step: str) -> DataFrame:
    path = f"{folder}/{step}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    lifted = (down.join(least, "u").where("v != m")
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return lifted.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of the edges."""
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge: the smallest node it can reach.

    ``edges`` has two columns of one orderable type, the ends of undirected
    links. Loops, repeated edges and edges with a null end are ignored. Nodes
    without a link do not appear; an empty input gives an empty result.
    """
    first, second = edges.columns
    folder = fresh_run_folder(edges.sparkSession, "components")
    links = edges.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u != v")
    current = _stored(_small_star(links), folder, "0")
    state, step = _state(current), 0
    while state[0]:
        step += 1
        widened = _stored(_large_star(current), folder, f"{step}-large")
        current = _stored(_small_star(widened), folder, f"{step}-small")
        before, state = state, _state(current)
        if state == before:
            break
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))

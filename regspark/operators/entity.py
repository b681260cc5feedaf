"""Clustering facility records that describe the same facility.

Two records link when they share a region and either a normalised address or
a normalised name with the same date. Each shared key links its records to the
key's smallest id only (a star), never all pairs, so a key held by millions of
records still adds one edge per record. The clusters are the connected
components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.functions.text import match_key
from regspark.operators.components import component_labels
from regspark.operators.sizing import materialize

def blocking_keys(facts: DataFrame) -> DataFrame:
    """``object_id, key`` for every matchable record; records sharing a key link.

    The normalised texts are their own projection, so each is computed once
    per record however often the key expressions refer to it.
    """
    staged = facts.where(F.col("object_id").isNotNull()).select(
        "object_id", "region_id", "date",
        match_key("address").alias("_addr"), match_key("name").alias("_name"))
    region, addr, name = F.col("region_id"), F.col("_addr"), F.col("_name")
    by_address = F.when(region.isNotNull() & (addr != ""),
                        F.struct(F.lit("address").alias("kind"), region.alias("region_id"), addr.alias("text"),
                                 F.lit(None).cast("string").alias("date")))
    by_name = F.when(region.isNotNull() & (name != "") & F.col("date").isNotNull(),
                     F.struct(F.lit("name").alias("kind"), region.alias("region_id"), name.alias("text"),
                              F.col("date").alias("date")))
    return staged.select("object_id", F.explode(F.array_compact(F.array(by_address, by_name))).alias("key"))


def link_edges(facts: DataFrame) -> DataFrame:
    """Edges ``src, dst`` from each record to the smallest id of each of its keys.

    The keys are materialised once and feed both the per-key minimum and the
    join back to it; the join is keyed by the text, and adaptive execution
    splits a key held by very many records over several tasks.
    """
    keys = materialize(blocking_keys(facts))
    smallest = keys.groupBy("key").agg(F.min("object_id").alias("root"))
    return (keys.join(smallest, "key").where(F.col("object_id") != F.col("root"))
            .select(F.col("object_id").alias("src"), F.col("root").alias("dst")).distinct())


def facility_clusters(facts: DataFrame) -> DataFrame:
    """``object_id, cluster_id``: one row per distinct id, cluster = smallest id of its component."""
    ids = facts.where(F.col("object_id").isNotNull()).select("object_id").distinct()
    labels = component_labels(link_edges(facts))
    return (ids.join(labels, F.col("object_id") == F.col("node"), "left")
            .select("object_id", F.coalesce("component", "object_id").alias("cluster_id")))

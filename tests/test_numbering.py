"""Dense positions do not depend on partitioning and survive a group holding most rows."""

import random


def test_results_do_not_depend_on_partition_count(spark):
    import os

    from regspark import jobs
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                sorted(tuple(r) for r in jobs.assign_surrogate_keys(spark, folder).collect()),
                sorted(tuple(r) for r in jobs.incoming_region_counts(spark, folder).collect()),
                [tuple(r) for r in jobs.sort_by_count(spark, folder).orderBy("rank").collect()],
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_histogram_sums_to_facts_with_a_region(spark):
    import os

    from pyspark.sql import functions as F

    from regspark import jobs
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    total = jobs.merged_histogram(spark, folder).agg(F.sum("value")).first()[0]
    joined = jobs.join_dimension(spark, folder).where(F.col("name").isNotNull()).count()
    assert total == joined

"""Texts on their way to Python."""

import pandas as pd
from pyspark.sql import functions as F

from regspark.llm.common import map_texts


def test_long_texts_come_in_small_batches(spark):
    texts = spark.range(0, 12, 1, 1).select(F.repeat(F.lit("x"), 2_000_000).alias("text"))
    sizes = map_texts(texts, lambda parts: (pd.DataFrame({"n": [len(p)]}) for p in parts), "n long").collect()
    assert sum(r["n"] for r in sizes) == 12
    assert max(r["n"] for r in sizes) <= 3

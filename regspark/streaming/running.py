"""Running results of a stream, kept as a few merged parts however many batches there were.

Batch N (counted from 1) writes one part that covers the last L batches up to N,
with L the largest power of two that divides N. The parts that cover all batches
so far are then at most as many as N has binary digits, and a row is written again
once for each doubling of the number of batches. A batch reads only parts of
earlier ones and overwrites its own, so it can be replayed after a restart. Parts
that are no longer read stay in their folders.

A running result starts with its stream's first batch; a part that is missing
later is an error, not a lower count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def covering(last: int) -> list[int]:
    """The batches, counted from 1, whose parts together cover all up to ``last``."""
    found = []
    while last:
        found.append(last)
        last -= last & -last
    return found


def _path(folder: str, number: int) -> str:
    return f"{folder}/upto={number}"


def _written(spark: SparkSession, folder: str, number: int) -> bool:
    try:
        spark.read.text(f"{_path(folder, number)}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def last_batch(spark: SparkSession, folder: str) -> int:
    """Number of batches written so far, found by halving instead of listing them all."""
    high = 1
    while _written(spark, folder, high):
        high *= 2
    low = high // 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if _written(spark, folder, middle) else (low, middle)
    return low


def add_part(part: DataFrame, folder: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the partial result of batch ``batch_id`` (from 0), merged with the earlier parts that it replaces.

    ``merge`` turns the rows of several parts into those of one, with the same columns.
    """
    number = batch_id + 1
    replaced = [n for n in covering(number - 1) if n > number - (number & -number)]
    if replaced:
        older = part.sparkSession.read.schema(part.schema).parquet(*[_path(folder, n) for n in replaced])
        part = merge(part.unionByName(older))
    part.write.mode("overwrite").parquet(_path(folder, number))


def read_parts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The parts that cover every batch so far, for merging; no rows before the first one."""
    parts = [_path(folder, n) for n in covering(last_batch(spark, folder))]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

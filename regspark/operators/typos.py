"""Facilities recorded twice with a typing error, by equal halves and deletion neighbourhoods.

Two texts that differ in one character are equal before or after that character, so
one half of them is the same. Each text is listed under its halves, and only texts
that share a half with another one are looked at further: their other half is listed
under itself and under all its neighbours with one character less, and equal listings
are the candidates. No text is compared with all others. The lists hold hashes and row
numbers; the texts join them again at the end, where every candidate is compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from regspark.functions.text import match_key
from regspark.operators.sizing import written_copy

# The halves under which a text is listed: as the one with no more characters than the
# other (extra 0) or as the one with a character more (extra 1), with the start or the end equal.
_HALVES = [(field, common, extra, start) for field, common in (("name", "address"), ("address", "name"))
           for extra in (0, 1) for start in (True, False)]


# An odd factor and its inverse modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


@F.pandas_udf(ArrayType(LongType()))
def deletion_neighbours(texts: pd.Series) -> pd.Series:
    """Hashes of each text and of the texts with one of its characters deleted, each once.

    A text's hash is the sum of its characters times rising powers of a factor, so sums
    up to every place give all neighbours' hashes in time linear in the text.
    """
    def neighbours(text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        powers = np.cumprod(np.full(len(codes), _FACTOR, np.uint64))
        terms = codes * powers
        sums = np.cumsum(terms)
        whole = sums[-1:] if len(codes) else np.zeros(1, np.uint64)
        without = sums - terms + (whole - sums) * np.uint64(_INVERSE)
        return np.unique(np.append(without, whole)).view(np.int64)

    return texts.map(neighbours)


def _half(number: int) -> tuple[Column, Column]:
    """The hash of a record's equal half, with all else that must be equal, and the other half."""
    field, common, extra, start = _HALVES[number]
    text, length = F.col(field), F.length(field)
    shorter = length - extra
    head = F.floor(shorter / 2).cast("int")
    cut = head if start else head + extra
    parts = F.substring(text, F.lit(1), cut), F.substr(text, cut + 1)
    same, other = parts if start else parts[::-1]
    return F.xxhash64("region_id", F.lit(field), common, F.lit(start), shorter, same), other


def typing_errors(facts: DataFrame) -> DataFrame:
    """``region_id, field, common, text_a, text_b, id_a, id_b``: pairs that differ in one character.

    A record is a region with a name and an address, compared by their matching keys;
    rows without one of the three are left out. One of the two texts is the same in a
    pair (``common``), the other (``field``) has one character more, less or replaced.
    The ids are the smallest of each record.
    """
    keys = facts.select("object_id", "region_id", match_key("name").alias("name"), match_key("address").alias("address"))
    records = written_copy(
        keys.where("region_id is not null and name != '' and address != ''")
        .groupBy("region_id", "name", "address").agg(F.min("object_id").alias("id"))
        .withColumn("record", F.monotonically_increasing_id()), "facility-records")
    halves = records.select("record", F.posexplode(F.array(*[_half(i)[0] for i in range(len(_HALVES))]))
                            .alias("number", "half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    numbers = halves.join(shared, "half", "left_semi").groupBy("record").agg(F.collect_list("number").alias("numbers"))
    linked = written_copy(records.join(numbers, "record"), "linked-records")

    parts = F.array_compact(F.array(*[
        F.when(F.array_contains("numbers", i), F.struct(half.alias("half"), other.alias("other")))
        for i, (half, other) in enumerate(map(_half, range(len(_HALVES))))]))
    listed = written_copy(
        linked.select("record", F.inline(parts)).select("record", "half", deletion_neighbours("other").alias("neighbours"))
        .select("record", "half", F.explode("neighbours").alias("neighbour"))
        .select("record", F.xxhash64("half", "neighbour").alias("neighbour")), "text-neighbours")
    pairs = (listed.withColumnRenamed("record", "record_a").join(listed.withColumnRenamed("record", "record_b"), "neighbour")
             .where("record_a < record_b").select("record_a", "record_b").distinct())
    for side in "ab":
        pairs = pairs.join(linked.select(F.col("record").alias(f"record_{side}"),
                                         F.struct("region_id", "name", "address", "id").alias(side)), f"record_{side}")
    found = [F.when(F.col(f"a.{common}") == F.col(f"b.{common}"), F.struct(
        F.lit(field).alias("field"), F.col(f"a.{common}").alias("common"),
        *[pick(F.struct(F.col(f"a.{field}").alias("text"), F.col("a.id").alias("id")),
               F.struct(F.col(f"b.{field}").alias("text"), F.col("b.id").alias("id"))).alias(name)
          for pick, name in ((F.least, "a"), (F.greatest, "b"))]))
        for field, common in (("name", "address"), ("address", "name"))]
    return (pairs.where("a.region_id = b.region_id")
            .select(F.col("a.region_id").alias("region_id"), F.coalesce(*found).alias("pair"))
            .where(F.levenshtein("pair.a.text", "pair.b.text", 1) == 1)
            .select("region_id", "pair.field", "pair.common", F.col("pair.a.text").alias("text_a"),
                    F.col("pair.b.text").alias("text_b"), F.col("pair.a.id").alias("id_a"), F.col("pair.b.id").alias("id_b")))

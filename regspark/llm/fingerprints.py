"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a bottom-k sketch: the ``SIZE`` smallest distinct hashes of the
text's shingles of five words (a shorter text is one shingle; a text without
words has none). Sketches of parts merge into that of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles. With at
most ``SIZE`` shingles the estimates are exact. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regspark.llm.common import text_or_empty

SIZE = 128
WORDS = 5
SPACES = " \t\n\u000b\f\r"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.

    An expression inside another function's lambda is otherwise evaluated again
    for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ascending array of the ``size`` smallest shingle hashes of a text."""
    bare = F.trim(F.lower(text), F.lit(SPACES))

    def hashes(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(words) - (WORDS - 1), F.lit(1)))
        return F.transform(places, lambda i: F.xxhash64(F.slice(words, i, F.lit(WORDS))))

    smallest = F.slice(F.sort_array(F.array_distinct(_once(F.split(bare, r"[\x20\x09-\x0D]+"), hashes))), 1, size)
    return F.when(bare == "", F.array().cast("array<bigint>")).otherwise(smallest)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def _sample(a: Column, b: Column, size: int) -> Column:
    """An even sample of the union: all of it if both sketches hold everything."""
    whole = (F.size(a) < size) & (F.size(b) < size)
    return F.when(whole, F.array_union(a, b)).otherwise(merge(a, b, size))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 if neither has any."""
    return _once(_sample(a, b, size), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.greatest(F.size(union), F.lit(1))))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles behind a sketch."""
    largest = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), common / F.greatest(distinct_shingles(a, size), F.lit(1.0))))


def printed(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next_document(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Add ``next_<name>`` for each carried column: that of the document with the next lower id.

    The document with the lowest id is followed by the one with the highest;
    missing ids come last and rows that repeat an id follow each other by a hash
    of their text. Rows are ordered within ranges of ids, one per shuffle
    partition. Each range also gets a copy of the first document of the range
    after it, so that no range has to wait for another.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(2**63))
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), lowest))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(c) for c in docs.approxQuantile("_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)})
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("_id"))) if cuts else F.lit(0)
    docs = docs.withColumn("_range", number)
    # One row per range: where it starts, and the range before it that needs the copy.
    heads = [(r["_range"], r["head"]) for r in
             docs.groupBy("_range").agg(F.max("_id").alias("head")).orderBy(F.desc("_range")).collect()]
    copies = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    wanted = spark.createDataFrame(copies, "_id long, _to int")
    extra = (docs.join(F.broadcast(wanted), "_id").withColumn("_range", F.col("_to")).drop("_to")
             .withColumn("_copy", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("_id"), "_tie")
    rows = docs.withColumn("_copy", F.lit(False)).unionByName(extra).withColumn("_tie", F.xxhash64("text"))
    return (rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried])
            .where(~F.col("_copy")).drop("_id", "_range", "_copy", "_tie"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edited text has its last third replaced by the beginning of the document
    with the next lower id. Null texts count as empty.
    """
    own = docs.select("doc_id", text_or_empty().alias("text"))
    pairs = with_next_document(own.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n_chars = F.length("text")
    cut = F.expr("length(text) div 3").cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - cut), F.substr("next_text", F.lit(1), cut))
    done = (pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "sketch", "next_sketch",
                         edited.alias("edited"))
            .select("*", sketch(F.col("edited")).alias("edited_sketch")))
    return done.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("shingles"))

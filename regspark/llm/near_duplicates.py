"""Near-duplicate documents by b-bit MinHash.

A text is the set of its distinct runs of five words (a shorter text is one run).
Two documents are linked if their sets share at least three quarters of all the
runs they have together. The steps:

1. One pass over the texts gives each set's size, a digest, the keys of its bands
   (groups of minima that must agree) and its signature: the low bits of the
   minima, packed into a few longs.
2. Documents with one set are a class; the smallest id stands for it.
3. In each band bucket every class is compared with the smallest and the largest
   id of the bucket, so a bucket of any size gives two candidates a member. A
   large group of copies hangs together by its many bands.
4. Signatures drop the candidates whose similarity, corrected for low bits that
   agree by chance, is clearly below the limit.
5. The rest is confirmed on the full sets, made again for these documents only.
6. A bucket of four or more can hide a link that neither end has a part in. The members
   of such buckets are joined on their rarest runs, which finds every link left between
   separate groups: two sets that share enough runs also share one among the rarest
   seventh of the smaller and the rarest quarter of the larger.

A null or wordless text has an empty set and is linked with nothing. Rows that
repeat an id and text are judged alike; a row without an id is never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import WordHasher, map_texts, run_hashes, staged, text_or_empty
from regspark.operators.components import component_labels
from regspark.operators.sizing import broadcast_if_small

WORDS = 5
LEAST_PERCENT = 75
ROWS, BANDS, LOW_BITS = 5, 40, 2
# Standard deviations that a signature's estimate may lie below the limit.
MARGIN = 4.5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, hasher: WordHasher) -> np.ndarray:
    """The distinct hashes of a text's word runs."""
    # Bytes split at the six ASCII white-space characters and lower-case A-Z only.
    words = hasher(text.encode("utf-8", "surrogatepass").lower().split())
    return np.unique(run_hashes(words, min(WORDS, max(1, len(words)))))


def _factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` hash functions on 32 bits."""
    drawn = np.random.default_rng(7).integers(0, 2**32, (2, count), np.uint64).astype(np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


def minima(hashes: np.ndarray, factors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The least value of each hash function over a set, in blocks that fit a cache."""
    a, b = factors
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(a), 2**32 - 1, np.uint32)
    for at in range(0, len(x), 256):
        np.minimum(least, (a[:, None] * x[None, at:at + 256] + b[:, None]).min(axis=1), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima as longs: one run of longs for each bit."""
    longs = -(-len(least) // 64)
    planes = np.zeros((LOW_BITS, longs * 64), np.uint8)
    for bit in range(LOW_BITS):
        planes[bit, :len(least)] = (least >> np.uint32(16 + bit)) & np.uint32(1)
    return np.packbits(planes, axis=1).reshape(-1).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, digest, bands, signature`` for every row of ``docs``."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, factors = WordHasher(), _factors(ROWS * BANDS)
        seeds = np.arange(BANDS, dtype=np.uint64) * _MIX
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                found = shingle_set(text, hasher)
                if not len(found):
                    rows.append((doc_id, key, 0, None, None, None))
                    continue
                least = minima(found, factors)
                keys = seeds.copy()
                for i in range(ROWS):
                    keys = (keys ^ least[i::ROWS]) * _MIX
                    keys ^= keys >> np.uint64(31)
                rows.append((doc_id, key, len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             keys.view(np.int64), pack_low_bits(least)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "n_shingles", "digest", "bands",
                                              "signature"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        text_or_empty().alias("text"))
    return map_texts(texts, sign, "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>, "
                                  "signature array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two signatures: agreeing minima, less those that agree by chance."""
    count = ROWS * BANDS
    longs = -(-count // 64)

    def differ(i: int) -> Column:
        word = a[i].bitwiseXOR(b[i])
        for bit in range(1, LOW_BITS):
            word = word.bitwiseOR(a[i + bit * longs].bitwiseXOR(b[i + bit * longs]))
        return F.bit_count(word)

    agree = 1 - sum(differ(i) for i in range(longs)) / count
    chance = 0.5**LOW_BITS
    return (agree - chance) / (1 - chance)


def least_estimate() -> float:
    """The estimate below which a pair at the limit is not expected to fall."""
    chance = 0.5**LOW_BITS
    agree = LEAST_PERCENT / 100 * (1 - chance) + chance
    spread = (agree * (1 - agree) / (ROWS * BANDS)) ** 0.5 / (1 - chance)
    return LEAST_PERCENT / 100 - MARGIN * spread


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct pairs ``a, b`` whose sizes and signatures allow a link."""
    side = classes.select("doc_id", "n_shingles", "signature")
    a, b = side.toDF("a", "n_a", "s_a"), side.toDF("b", "n_b", "s_b")
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(a, "a").join(b, "b")
            .where((100 * small >= LEAST_PERCENT * large)
                   & (estimated_similarity(F.col("s_a"), F.col("s_b")) >= least_estimate()))
            .select("a", "b"))


def _full_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, shingles`` for every row of ``docs`` whose id is in ``ids``."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "shingles": [shingle_set(t, hasher).view(np.int64) for t in batch["text"]]})

    return map_texts(docs.select("doc_id", text_or_empty().alias("text"))
                     .join(broadcast_if_small(staged(ids, "near-duplicate-ids")), "doc_id", "left_semi"),
                     sets, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = staged(_full_sets(ids, docs), "full-sets")  # both sides of the join read them
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
            .where(100 * common >= LEAST_PERCENT * (F.size("x") + F.size("y") - common))
            .select("a", "b"))


def _rare_run_pairs(grouped: DataFrame, docs: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of ``grouped`` (doc_id, component) in different components that can be similar enough.

    Runs are ordered by the number of texts that hold them. At the first run that two
    similar sets share, both still have as many runs left as they must have in common.
    """
    # Rows that repeat an id may have different texts, so each row is a set of its own.
    sets = staged(_full_sets(grouped.select("doc_id"), docs)
                  .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("shingles").alias("n"),
                          "shingles"), "large-bucket-sets")
    runs = sets.select("row", "doc_id", "n", F.explode("shingles").alias("run"))
    # A run in one text only links nothing; it just takes a place before all others.
    common = runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = (runs.join(common, "run").groupBy("row", "doc_id", "n")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "run"))).alias("runs"))
               .withColumn("alone", F.col("n") - F.size("runs")))
    most = F.floor(F.col("n") * (100 - LEAST_PERCENT) / 100).cast("int") + 1
    rare = staged(ordered.select("doc_id", "n", "alone", F.posexplode(
        F.slice("runs", F.lit(1), F.greatest(F.lit(0), most - F.col("alone")))).alias("at", "found"))
        .select("doc_id", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("left"), "found.run")
        .join(grouped, "doc_id"), "rare-runs")
    # Most runs of a large group lie in one component; its members need no comparison among themselves.
    main = (rare.groupBy("run", "component").agg(F.count("*").alias("size")).groupBy("run")
            .agg(F.max_by("component", "size").alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("run", "main"))
    rare = staged(rare.join(main, "run").withColumn("in_main", F.col("component") == F.col("main")).drop("main"),
                  "shared-rare-runs")
    needed = LEAST_PERCENT * (F.col("n_a") + F.col("n_b"))
    small = rare.where((100 + LEAST_PERCENT) * F.col("left") >= 2 * LEAST_PERCENT * F.col("n"))

    def joined(x: DataFrame, y: DataFrame) -> DataFrame:
        x = x.select("run", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "n", "left", "component")])
        y = y.select("run", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "left", "component")])
        return (x.join(y, "run").where(
            (F.col("n_a") <= F.col("n_b")) & (F.col("component_a") != F.col("component_b"))
            & ((100 + LEAST_PERCENT) * F.least("left_a", "left_b") >= needed))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")))

    return joined(small.where("not in_main"), rare).unionByName(joined(small.where("in_main"), rare.where("not in_main")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that a document reaches over links, and
    ``kept`` tells whether that is the document itself. A row without an id is
    kept, with no component. ``text_key`` is Spark's ``xxhash64`` of the text.
    """
    rows = staged(signatures(docs), "signatures")
    with_set = rows.where("n_shingles > 0 and doc_id is not null")
    firsts = with_set.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    members = staged(with_set.select("doc_id", "digest").join(firsts, "digest")
                     .select("doc_id", "digest", "class_id"), "classes")
    classes = staged(with_set.join(members.where("doc_id = class_id").select("doc_id", "digest").distinct(),
                                   ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"]),
                     "class-signatures")
    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    ends = staged(buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                                F.count("*").alias("size")).where("first < last"), "shared-buckets")
    # Most buckets have one member; from here on only the others are read.
    shared = staged(buckets.join(ends, "bucket"), "bucket-members")
    crowded = shared.where("size > 3").select("doc_id").distinct()
    likely = _likely(shared.select(F.col("doc_id").alias("a"), F.explode(F.array("first", "last")).alias("b"))
                     .where("a != b"), classes)
    links = staged(_confirmed(staged(likely, "likely-pairs"), docs), "links")
    components = component_labels(links)
    grouped = staged(crowded.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .select("doc_id", F.coalesce("component", "doc_id").alias("component")), "large-bucket-members")
    if not grouped.isEmpty():
        likely = _likely(_rare_run_pairs(grouped, docs), classes)
        found = staged(_confirmed(staged(likely, "likely-pairs"), docs), "links")
        if not found.isEmpty():
            components = component_labels(links.unionByName(found))
    return (rows.join(members.select("doc_id", "digest", "class_id").distinct(), ["doc_id", "digest"], "left")
            .join(components, F.col("class_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"),
                    "text_key")
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_key"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were.

    Of rows that repeat an id and text one stays as well. Rows without an id stay.
    """
    judged = staged(near_duplicates(docs), "near-duplicates")
    keys = ["doc_id", "text_key"]
    dropped = broadcast_if_small(judged.where("not kept").select(*keys).distinct())
    repeated = broadcast_if_small(judged.where("kept and doc_id is not null").groupBy(*keys).count()
                                  .where("count > 1").select(*keys))
    left = docs.withColumn("text_key", F.xxhash64("text")).join(dropped, keys, "left_anti")
    return (left.join(repeated, keys, "left_anti")
            .unionByName(left.join(repeated, keys, "left_semi").dropDuplicates(keys))
            .select(*docs.columns))

"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half of
the hashes of the text's word runs. Similar texts have fingerprints that differ in
few bits. To find all pairs that differ in at most ``RADIUS`` bits, each fingerprint
is put in one bucket for each of ``2**(RADIUS + 1) - 1`` masks, by the bits that the
mask keeps. The masks are built so that any ``RADIUS`` bits are left out together by
one of them, so two fingerprints within the radius always share a bucket.

A bucket is searched outwards from one member at a time, and a member that has been
reached is never compared again: the search gives one link for each member, not all
pairs, and a dense group is used up after a few comparisons. A bucket with more than
``MOST_IN_BUCKET`` different fingerprints is not searched but dealt again over a
second set of masks, which keeps every pair together in some smaller bucket, and so on.

A null or wordless text has fingerprint zero, which is linked like any other. Rows
that repeat an id are judged by their own texts. A row without an id gets a
fingerprint but no component, and links nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import staged, text_or_empty
from regspark.operators.components import component_labels
from regspark.operators.sizing import broadcast_if_small

WORDS, SEED, BITS, RADIUS = 4, 42, 64, 4
MOST_IN_BUCKET = 20_000
# Runs hashed before their bits are counted.
BLOCK = 65_536


def fingerprint(text: str) -> int:
    """The SimHash of a text's runs of ``WORDS`` words, repeats included."""
    # Bytes split at the six ASCII white-space characters and lower-case A-Z only.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    run = min(WORDS, len(words))
    starts, ends = starts[:len(words) - run + 1].tolist(), ends[run - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        part = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])],
                        "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits`` for every row of ``docs`` (doc_id, text); ``bits`` is the fingerprint as a long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_or_empty().alias("text")).mapInPandas(
        run, "doc_id string, bits long").withColumn("doc_id", F.col("doc_id").cast("long"))


def covering_masks(level: int = 0, radius: int = RADIUS) -> list[int]:
    """Masks of which one leaves out any given ``radius`` bits together.

    Each bit gets a non-zero vector of ``radius + 1`` binary digits, and each non-zero
    vector v gives the mask of the bits whose vectors have an odd overlap with v. For
    any ``radius`` bits some v overlaps evenly with all of them. ``level`` shuffles the vectors.
    """
    vectors = np.resize(np.arange(1, 2 ** (radius + 1)), BITS)
    vectors = np.random.default_rng(level).permutation(vectors)
    return [sum(1 << i for i, m in enumerate(vectors.tolist()) if (m & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _buckets(bucket: Column, bits: Column, level: int) -> Column:
    """The buckets of a fingerprint within ``bucket``, one for each mask."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(level)]
    return F.array(*[F.xxhash64(bucket, F.lit(n), bits.bitwiseAND(F.lit(m))) for n, m in enumerate(signed)])


def groups_within(bits: np.ndarray, radius: int = RADIUS) -> Iterator[np.ndarray]:
    """The groups of two or more places whose fingerprints hang together by links within ``radius``."""
    left = np.arange(len(bits))
    while len(left) > 1:
        group, left, turn = [left[:1]], left[1:], 0
        while turn < len(group) and len(left):
            for at in range(0, len(group[turn]), 16):
                front = bits[group[turn][at:at + 16]]
                near = (np.bitwise_count(bits[left][:, None] ^ front) <= radius).any(axis=1)
                if near.any():
                    group.append(left[near])
                    left = left[~near]
            turn += 1
        if len(group) > 1:
            yield np.concatenate(group)


def _search(most: int):
    """A task over rows ``bucket, bits`` sorted by bucket: links ``a, b``, or ``a`` of a bucket beyond ``most``."""
    def links(bucket: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= RADIUS]
        a, b = [bits[two]], [bits[two + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            members = bits[start:start + size]
            for group in groups_within(members):
                found = members[group]
                a.append(found[1:])
                b.append(np.full(len(found) - 1, found[0]))
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)}
                            ).drop_duplicates().assign(bucket=pd.Series(dtype="Int64"))

    def whole(bucket: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": bits.view(np.int64), "b": bits.view(np.int64), "bucket": bucket})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, bits, large = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            bucket = np.r_[bucket, batch["bucket"].to_numpy()]
            bits = np.r_[bits, batch["bits"].to_numpy().view(np.uint64)]
            if large is not None:
                goes_on = int(np.searchsorted(bucket, large, "right"))
                yield whole(bucket[:goes_on], bits[:goes_on])
                bucket, bits = bucket[goes_on:], bits[goes_on:]
                large = large if not len(bucket) else None
            if len(bucket):
                last = int(np.searchsorted(bucket, bucket[-1]))
                yield links(bucket[:last], bits[:last])
                bucket, bits = bucket[last:], bits[last:]
                if len(bucket) > most:
                    large = bucket[0]
                    yield whole(bucket, bits)
                    bucket, bits = bucket[:0], bits[:0]
        yield links(bucket, bits)

    return run


def links_within_radius(distinct: DataFrame, most: int = MOST_IN_BUCKET) -> DataFrame:
    """Links ``a, b`` between the fingerprints ``bits`` that hold all groups together.

    Every link joins fingerprints of one group, and any two within ``RADIUS`` bits
    are connected by links; most pairs of a large group get no link of their own.
    """
    todo, found, level = distinct.select("bits", F.lit(0).cast("long").alias("bucket")), None, 0
    while True:
        dealt = (todo.select("bits", F.explode(_buckets(F.col("bucket"), F.col("bits"), level)).alias("bucket"))
                 .repartition("bucket").sortWithinPartitions("bucket"))
        searched = staged(dealt.mapInPandas(_search(most), "a long, b long, bucket long"), "fingerprint-links")
        links = searched.where("bucket is null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        todo = searched.where("bucket is not null").select(F.col("a").alias("bits"), "bucket")
        if todo.isEmpty():
            return found.distinct()
        level += 1


def simhash_duplicates(docs: DataFrame, most: int = MOST_IN_BUCKET) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is in hexadecimal digits; ``component_id`` is the smallest id that
    a document reaches over links, itself included.
    """
    rows = staged(fingerprints(docs), "fingerprints")
    classes = staged(rows.where("doc_id is not null").groupBy("bits")
                     .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "fingerprint-classes")
    labels = component_labels(links_within_radius(classes, most)).withColumnRenamed("node", "bits")
    linked = staged(labels.join(classes, "bits"), "linked-fingerprints")
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    alone = classes.where("copies > 1").join(linked.select("bits"), "bits", "left_anti")
    groups = staged(linked.join(least, "component").select("bits", "component_id").unionByName(
        alone.select("bits", F.col("first").alias("component_id"))), "fingerprint-groups")
    return (rows.join(broadcast_if_small(groups), "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))

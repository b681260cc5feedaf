"""SimHash fingerprints against plain sums of bits, and groups against all pairs."""

import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from regspark.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(bits):
    """For each id the smallest id reachable over links of four or fewer differing bits."""
    label = {i: i for i in bits}
    links = [(a, b) for a, b in itertools.combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_any_four_bits_are_left_out_together():
    for level in range(3):
        masks = np.array(simhash.covering_masks(level), np.uint64)
        kept = (masks[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        draw = np.random.default_rng(level)
        for _ in range(3000):
            assert (kept[:, draw.choice(64, 4, replace=False)].sum(axis=1) == 0).any()


def test_groups_equal_all_pairs(spark):
    draw, texts = random.Random(6), {}
    for _ in range(25):
        words = [f"W{draw.randrange(300)}" for _ in range(draw.choice((2, 4, 30, 200, 400)))]
        for _ in range(draw.choice((1, 3, 12))):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(9)}"
            texts[len(texts)] = "\t".join(copy)
    texts |= {900: None, 901: "", 902: "  "}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, bits string")
    bits = {i: plain_fingerprint(t) for i, t in texts.items()}
    for most in (simhash.MOST_IN_BUCKET, 3):  # the second deals nearly all buckets again
        got = simhash.simhash_duplicates(docs, most).collect()
        assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{b:016x}" for i, b in bits.items()}
        assert {r["doc_id"]: r["component_id"] for r in got} == smallest_reachable(bits)


def test_dense_fingerprints_hang_together_as_all_pairs_do(spark):
    draw = random.Random(9)
    found = sorted({sum(1 << b for b in draw.sample(range(0, 60, 5), draw.randrange(8))) for _ in range(300)}
                   | {draw.getrandbits(62) for _ in range(300)})
    links = simhash.links_within_radius(spark.createDataFrame([(b,) for b in found], "bits long"), most=50)
    bits = dict(enumerate(found))
    place = {b: i for i, b in bits.items()}
    label = smallest_reachable(bits)
    linked = [(place[r["a"]], place[r["b"]]) for r in links.collect()]
    assert all(label[a] == label[b] for a, b in linked)
    parent = {i: i for i in bits}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        parent[root(a)] = root(b)
    assert len({root(i) for i in bits}) == len(set(label.values()))


def test_odd_rows(docs, no_docs):
    got = simhash.simhash_duplicates(docs)
    assert got.count() == docs.count() and simhash.simhash_duplicates(no_docs).count() == 0
    assert got.where("doc_id is null and component_id is null and fingerprint is not null").count() == 2
    assert {r["component_id"] for r in got.where(F.col("doc_id").isin(60, 61, 62)).collect()} == {60}

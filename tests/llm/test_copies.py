"""Near duplicates and fingerprints against full shingle sets, mixing and search against plain sums."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from regspark.llm import fingerprints, mixing, near_duplicates, text_search
from regspark.llm.common import plain_words, staged


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets):
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(3)
    texts = {}
    for base in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice((3, 8, 60, 200)))]
        for _ in range(draw.choice((1, 2, 9))):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(9)}"
            texts[len(texts)] = " ".join(copy)
    texts |= {900: None, 901: "", 902: "  "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    sets = {i: shingles(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == smallest_reachable(sets)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_a_chain_hidden_in_a_large_group_is_linked(spark):
    """A text near one member of a large group only still joins the group."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:290], *(f"v{n}-{i}" for i in range(10))]) for n in range(60)]
    texts.append(" ".join([*(f"u{i}" for i in range(30)), *texts[31].split()[30:]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_near_copies_inside_a_family_of_similar_texts_are_linked(spark):
    """Texts that share a long passage fill the buckets; pairs among them are just similar enough."""
    passage = [f"w{i}" for i in range(300)]
    texts = [" ".join([*passage, *(f"p{n // 2}-{i}" for i in range(8)), *(f"v{n}-{i}" for i in range(49))])
             for n in range(120)]
    sets = dict(enumerate(map(shingles, texts)))
    want = {n: n - n % 2 for n in sets}
    assert smallest_reachable(sets) == want
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == want


def test_one_of_each_group_stays_with_its_columns(docs, no_docs, rows):
    left = near_duplicates.keep_one_of_each(docs)
    ids = Counter(r["doc_id"] for r in left.collect())
    assert left.columns == docs.columns
    assert ids[50] == ids[51] == 0 and ids[3] == ids[4] == ids[7] == 1 and ids[8] == 2 and ids[None] == 2
    assert set(ids) == {r[0] for r in rows} - {50, 51}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_fingerprints_estimate_full_sets(spark):
    draw = random.Random(1)
    a = " ".join(str(draw.randrange(10**6)) for _ in range(3000))
    b = " ".join([*a.split()[:2000], *(f"n{i}" for i in range(500))])
    col = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"),
        fingerprints.sketch(F.concat_ws(" ", "a", "b")).alias("ab"))
    x, y = F.col("a"), F.col("b")
    got = col.select(fingerprints.resemblance(x, y), fingerprints.containment(y, x),
                     fingerprints.distinct_shingles(x), F.size(fingerprints.merge(x, y))).first()
    s, t = shingles(a), shingles(b)
    assert got[0] == pytest.approx(len(s & t) / len(s | t), abs=0.15)
    assert got[1] == pytest.approx(len(s & t) / len(t), abs=0.25)
    assert got[2] == pytest.approx(len(s), rel=0.3)
    assert got[3] == fingerprints.SIZE


def test_edited_texts_take_the_next_lower_document(docs, no_docs, rows):
    import hashlib

    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows if i not in (None, 7, 8)}
    order = sorted(texts, reverse=True)
    for r in got:
        if r["doc_id"] in (66, 65, 51, 39, 20, 2):
            own, after = texts[r["doc_id"]], texts[order[order.index(r["doc_id"]) + 1]]
            cut = len(own) // 3
            edited = own[:len(own) - cut] + after[:cut]
            assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.fingerprint_edits(no_docs).count() == 0


def test_likeness_of_short_texts_equals_that_of_their_full_sets(spark):
    draw = random.Random(8)
    texts = {i: " ".join(draw.choices(["a", "b", "Cc"], k=draw.randrange(0, 90))) for i in range(30)}
    texts |= {30: texts[29], 31: None, 32: "", 33: texts[12] + " end"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    def alike(a, b):
        s, t = shingles(a), shingles(b)
        return len(s & t) / len(s | t) if s | t else 1.0

    for r in fingerprints.fingerprint_edits(rows).collect():
        own, after = texts[r["doc_id"]] or "", texts[(r["doc_id"] - 1) % len(texts)] or ""
        cut = len(own) // 3
        assert r["near_edited"] == pytest.approx(alike(own, own[:len(own) - cut] + after[:cut]))
        assert r["near_next"] == pytest.approx(alike(own, after))
        assert r["shingles"] == len(shingles(own))


def test_number_of_copies_inverts_the_poisson_distribution(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                    F.concat(F.lit("s"), F.col("id") % 4).alias("source"))
    rates = {"s0": 0.0, "s1": 0.3, "s2": 2.5, "s3": 40.0}
    mixed = mixing.mix(docs, spark.createDataFrame(list(rates.items()), "source string, rate double"), seed=5)
    got = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    for doc, source, h in docs.select("doc_id", "source", F.xxhash64(F.lit(5), "doc_id", "text")).collect():
        even, n, chance = (h + 2**63) / 2**64, 0, math.exp(-rates[source])
        at_most = chance
        while at_most < even and rates[source]:
            n += 1
            chance *= rates[source] / n
            at_most += chance
        assert got[doc] == n


def test_poisson_copies_follow_the_rates(spark, docs, no_docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                      F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"))
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    rates = mixing.source_rates(many, weights)
    mixed = mixing.mix(many, rates)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(15_000, rel=0.04) and counts["b"] == pytest.approx(5_000, rel=0.06)
    assert None not in counts
    share = mixed.where("source = 'b' and copy = 1").count() / many.where("source = 'b'").count()
    assert share == pytest.approx(1 - math.exp(-0.75), abs=0.02)
    assert sorted(mixed.collect()) == sorted(mixing.mix(many.repartition(7), rates).collect())
    assert mixing.mix(docs, mixing.source_rates(docs)).count() > 0
    assert mixing.mix(no_docs, mixing.source_rates(no_docs)).count() == 0


def test_search_equals_scoring_every_document(docs, no_docs, rows):
    own = [(i, Counter(plain_words(t or ""))) for i, t, *_ in rows if i is not None]
    lengths = [sum(w.values()) for _, w in own]
    mean = sum(lengths) / len(own)
    df = Counter(w for _, words in own for w in words)
    queries = docs.where("doc_id in (3, 12, 60, 64)").select(F.col("doc_id").alias("query_id"), "text")
    got = text_search.search(text_search.build_index(docs), queries, k=5).orderBy("query_id", "rank").collect()
    for query in (3, 12, 60, 64):
        asked = next(w for i, w in own if i == query)
        scores = []
        for (i, words), n in zip(own, lengths):
            score = sum(q * math.log(1 + (len(own) - df[w] + 0.5) / (df[w] + 0.5)) * words[w] * 2.2
                        / (words[w] + 1.2 * (0.25 + 0.75 * n / mean)) for w, q in asked.items() if words[w])
            scores += [score] if score else []
        assert [r["score"] for r in got if r["query_id"] == query] == pytest.approx(sorted(scores, reverse=True)[:5])
    assert text_search.search(text_search.build_index(no_docs), queries, k=5).count() == 0


def test_search_skips_blocks_below_the_best_score_so_far(monkeypatch):
    # In most blocks the two words stand in different documents, so that no score reaches the bound.
    n_blocks, size = 40, text_search.BLOCK
    apart = {b: 8 if b < 4 else 2 for b in range(n_blocks) if not 4 <= b < 8}
    lists = [sorted([(b * size + word, n) for b, n in apart.items()] + [(b * size, 4) for b in range(4, 8)])
             for word in (0, 1)]
    arrays = {"docs": np.arange(n_blocks * size), "lengths": np.full(n_blocks * size, 10), "terms": [1, 2],
              "offsets": [0, n_blocks, 2 * n_blocks], "places": [p for x in lists for p, _ in x],
              "counts": [n for x in lists for _, n in x]}
    row = SimpleNamespace(**{k: np.asarray(v, text_search.ARRAYS[k]).tobytes() for k, v in arrays.items()})
    shard, read = text_search.ShardSearch(row, 10.0), []
    spread = shard._spread
    monkeypatch.setattr(shard, "_spread", lambda starts, sizes: read.append(int(sizes.sum())) or spread(starts, sizes))
    docs, scores = shard.top(np.array([0, 1]), np.ones(2), 1)
    assert docs.tolist() == [4 * size] and scores == pytest.approx([2 * 4 * 2.2 / 5.2])
    assert sum(read[1:]) < n_blocks  # of 2 * n_blocks postings; the first call lists the runs


def test_many_queries_find_what_each_finds_alone(spark, monkeypatch):
    # Made up for the test: two vocabularies, and one text that many documents repeat.
    draw = random.Random(5)
    texts = [" ".join(f"{'ab'[i % 2]}{int(draw.paretovariate(0.6)) % 900}" for _ in range(draw.choice((3, 40, 150))))
             for i in range(700)] + ["a1 a2 a3 b1"] * 90 + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(9)
    queries = docs.where("doc_id % 10 = 0").select(F.col("doc_id").alias("query_id"), "text")
    monkeypatch.setattr(text_search, "SHARD_DOCS", 50)
    monkeypatch.setattr(text_search, "COLUMNS", 40)
    index = text_search.build_index(docs)
    written = []
    monkeypatch.setattr(text_search, "staged", lambda df, name: written.append((name, staged(df, name))) or written[-1][1])
    together = text_search.search(index, queries, k=5).orderBy("query_id", "rank").collect()
    lists = sum(df.count() for name, df in written if name == "shard-results")
    monkeypatch.setattr(text_search, "FEW", 1000)
    assert together == text_search.search(index, queries, k=5).orderBy("query_id", "rank").collect()
    assert [r["doc_id"] for r in together if r["query_id"] == 780] == [700, 701, 702, 703, 704]
    # A task hands on one list for each query, however many shards it reads.
    assert index.count() > spark.sparkContext.defaultParallelism
    assert lists <= 5 * queries.count() * spark.sparkContext.defaultParallelism

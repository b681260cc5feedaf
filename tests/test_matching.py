"""Entity resolution against union-find, and region suggestions on held-out facts."""

import math
import os
import random
import re
from collections import Counter

import pytest

from regspark.operators import suggest
from regspark.operators.components import component_labels
from regspark.operators.entity import facility_clusters
from regspark.operators.suggest import suggest_regions, token_accuracy, _resolved, _token_predictions
from tests.conftest import data_root

FACT_SCHEMA = "object_id long, name string, address string, date string, region_id long"


def _key(x):
    if x is None:
        return None
    x = re.sub(" +", " ", x.replace('"', "").replace("«", "").replace("»", ""))
    return x.strip(" ").lower()


def union_find_clusters(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for oid, name, address, date, region in rows:
        find(oid)
        if region is None:
            continue
        if _key(address):
            groups.setdefault(("a", region, _key(address)), []).append(oid)
        if _key(name) and date is not None:
            groups.setdefault(("n", region, _key(name), date), []).append(oid)
    for ids in groups.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {o: find(o) for o in parent}


def test_chains_link_through_address_and_name(spark):
    # Made-up facility records for the test: 1-2 share an address, 2-3 a name and date,
    # 3-4 an address after normalising quotes and spaces; 5 is in another region.
    rows = [
        (1, "Каток", "ул. Ленина, 1", "01.01.2001", 1),
        (2, "Манеж «Север»", '"ул. Ленина,  1"', "02.02.2002", 1),
        (3, 'манеж "север"', "ул. Мира, 5", "02.02.2002", 1),
        (4, "Тир", "  УЛ. МИРА, 5 ", None, 1),
        (5, "Тир", "ул. Мира, 5", None, 2),
        (6, "", "", "03.03.2003", 1),
        (7, "", "", "03.03.2003", 1),
        (8, "Корт", "ул. Новая, 9", None, None),
        (8, "Корт", "ул. Новая, 9", None, None),
        (9, "Корт", "ул. Новая, 9", None, None),
    ]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {r["object_id"]: r["cluster_id"] for r in facility_clusters(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    assert got == union_find_clusters(rows)


def test_hot_key_links_without_pairs(spark):
    rows = [(i, f"n{i}", "ул. Общая, 1", None, 1) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    clusters = facility_clusters(df)
    assert clusters.select("cluster_id").distinct().collect()[0][0] == 1
    assert clusters.count() == 3000


def test_stored_facilities_match_union_find(spark):
    folder = os.path.join(data_root(), "sf0.001")
    facts = spark.read.parquet(f"{folder}/facility_store.parquet")
    rows = [tuple(r) for r in facts.select("object_id", "name", "address", "date", "region_id").collect()]
    got = {r["object_id"]: r["cluster_id"] for r in facility_clusters(facts).collect()}
    assert got == union_find_clusters(rows)


def test_suggestions_cover_every_unresolved_fact(spark):
    folder = os.path.join(data_root(), "sf0.01")
    facts = spark.read.parquet(f"{folder}/facility_store.parquet")
    dim = spark.read.parquet(f"{folder}/region_dim.parquet")
    out = suggest_regions(facts, dim)
    _, unresolved = _resolved(facts, dim)
    assert out.count() == unresolved.select("object_id").distinct().count()
    known = {r[0] for r in dim.select("region_id").collect()}
    assert {r[0] for r in out.select("suggested_region_id").collect()} <= known


def test_word_model_learns_a_planted_signal(spark):
    # Made-up facilities for the test: the town in the address decides the region,
    # except for one record in ten; some records have lost their region.
    rows = []
    for i in range(1, 4001):
        region = 1 + i % 4
        town = f"город{region}" if i % 10 != 3 else f"город{1 + (i + 1) % 4}"
        rows.append((i, f"объект {i}", f"{town}, ул. {i}", None, region if i % 50 else None))
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([(r, f"регион {r}") for r in range(1, 5)], "region_id long, region string")
    resolved, _ = _resolved(facts, dim)
    tokens_acc, prior_acc = token_accuracy(resolved)
    assert tokens_acc > 0.8 > prior_acc
    out = suggest_regions(facts, dim)
    assert {r["method"] for r in out.collect()} == {"tokens"}
    truth = {i: 1 + i % 4 for i in range(50, 4001, 50)}
    hits = sum(1 for r in out.collect() if truth[r["object_id"]] == r["suggested_region_id"])
    assert hits / len(truth) > 0.8


def test_word_model_equals_a_plain_count_and_scores_copies_alike(spark):
    # Made-up facilities; each text without a region is stored under three ids.
    draw = random.Random(3)
    halls = ["каток", "тир", "корт", "зал", "бассейн", "ринг"]
    known = [(i, " ".join(draw.choices(halls, k=2)), f"ул {draw.choice(halls)}", None, 1 + i % 3) for i in range(60)]
    lost = [(100 + 3 * i, " ".join(draw.choices(halls, k=2)), "", None, None) for i in range(12)]
    lost += [(i + c, name, "", None, None) for i, name, *_ in lost for c in (1, 2)] + [(900, "теннис", None, None, None)]
    words, rows = {r: Counter() for r in (1, 2, 3)}, Counter(r[4] for r in known)
    for _, name, address, _, region in known:
        words[region].update(set(f"{name} {address}".split()))
    vocabulary = len(set().union(*words.values()))

    def plain(text):
        score = {r: math.log(rows[r] / len(known)) + sum(
            math.log((words[r][w] + 1) / (words[r].total() + vocabulary)) for w in set(text.split())) for r in words}
        weight = {r: math.exp(x) for r, x in score.items() if any(words[r][w] for w in text.split())}
        best = max(weight, key=weight.get, default=None)
        return best and (best, pytest.approx(weight[best] / sum(weight.values())))

    train, test = (spark.createDataFrame(r, FACT_SCHEMA) for r in (known, lost))
    got = {r[0]: (r[1], r[2]) for r in _token_predictions(train, test).collect()}
    assert got == {i: plain(name) for i, name, *_ in lost if plain(name)} and len(got) == 36


def test_regions_of_common_words_are_not_shuffled(spark, capsys, monkeypatch):
    # Made-up facilities; "каток" occurs in both regions, the other words in one.
    known = spark.createDataFrame([(i, "каток", f"ул {i % 4}", None, 1 + i % 2) for i in range(40)], FACT_SCHEMA)
    lost = spark.createDataFrame([(100 + i, "каток", f"{i}", None, None) for i in range(6)], FACT_SCHEMA)
    predicted = _token_predictions(known, lost)
    predicted.explain()
    assert not re.search(r"hashpartitioning\(object_id#\d+L?, region_id#", capsys.readouterr().out)
    want = {r[0]: (r[1], pytest.approx(r[2])) for r in predicted.collect()}
    monkeypatch.setattr(suggest, "COMMON_WORDS", 1)
    assert {r[0]: (r[1], r[2]) for r in _token_predictions(known, lost).collect()} == want and len(want) == 6


def test_twins_vote_for_their_region(spark):
    # Made-up records: object 3 lost its region but has a stored twin in region 2.
    rows = [(1, "Каток", "ул. Ленина, 1", "01.01.2001", 1),
            (2, "Тир", "ул. Мира, 5", "02.02.2002", 2),
            (3, "тир", "ул. Мира, 5", "02.02.2002", None),
            (4, "Корт", "ул. Дальняя, 7", None, 99)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "region_id long, region string")
    out = {r["object_id"]: r for r in suggest_regions(facts, dim, use_tokens=False).collect()}
    assert (out[3]["suggested_region_id"], out[3]["method"], out[3]["confidence"]) == (2, "twin", 1.0)
    assert out[4]["method"] == "prior" and out[4]["region_id"] == 99


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_a_long_chain_is_one_component(spark, order):
    ids = list(range(1000))
    if order == "descending":
        ids.reverse()
    if order == "shuffled":
        random.Random(1).shuffle(ids)
    labels = component_labels(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")).collect()
    assert sorted(r["node"] for r in labels) == list(range(1000))
    assert {r["component"] for r in labels} == {0}


def test_copies_of_a_facility_are_held_out_together(spark):
    from regspark.operators.suggest import _tokens, held_out
    rows = [(n, f"Hall {n % 40}", f"Street {n % 40}", "d", 1) for n in range(120)]
    facts = spark.createDataFrame(rows, "object_id long, name string, address string, date string, region_id long")
    train, test = ({r["name"] for r in part.collect()} for part in held_out(facts, share=0.5))
    assert train and test and not train & test
    assert {r["token"] for r in _tokens(facts.where("object_id = 7")).collect()} == {"hall", "7", "street"}


def test_few_rows_with_long_texts_are_not_broadcast(spark):
    from regspark.operators.sizing import broadcast_if_small
    names = spark.createDataFrame([(1, "x" * 5000), (2, None)], "region_id long, region string")
    facts = spark.range(1, 4).withColumnRenamed("id", "region_id")
    for limit, hinted in ((10_000, True), (4_000, False)):
        side = broadcast_if_small(names, max_text_bytes=limit)
        assert ("ResolvedHint" in side._jdf.queryExecution().analyzed().toString()) == hinted
        assert facts.join(side, "region_id").count() == 2

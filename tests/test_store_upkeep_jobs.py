"""Jobs that rewrite or follow the store, against plain Python over the same tables."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regspark import jobs, schemas
from regspark.operators import typos
from regspark.operators.sizing import written_copy
from regspark.plans import periods, running_reports
from regspark.plans.warehouse import Warehouse
from regspark.sources.tables import read_table
from tests.test_bruteforce import _got, _table, model

TEXTS = ("name", "region", "address", "date")


@pytest.fixture()
def store(spark, model, scratch):
    """A warehouse with copies of the stored tables."""
    warehouse = Warehouse(spark, scratch)
    for table, source in (("regions", "region_dim"), ("facilities", "facility_store"), ("load_log", "load_log"),
                          ("facility_runs", "facility_runs")):
        read_table(spark, model["folder"], source).write.parquet(warehouse.path(table))
    return warehouse


def _lines(spark, model):
    return read_table(spark, model["folder"], "registry_lines")


def test_typing_errors_equal_all_pairs(spark):
    # Made-up names and addresses over few letters, so that many differ by one.
    draw = random.Random(2)
    rows = [(i, "".join(draw.choice("aбЁ😀 ") for _ in range(draw.randrange(5))) if draw.random() < 0.95 else None,
             draw.choice(("x", "xy", "X", "y", '"x"', "")), "d", draw.choice((1, 1, 2, None))) for i in range(400)]
    facts = spark.createDataFrame(rows + rows[:20], schemas.nullable(schemas.FACILITIES))
    records = {}
    for i, name, address, _, region in rows:
        key = [re.sub(" +", " ", re.sub('["«»]', "", t or "")).strip(" ").lower() for t in (name, address)]
        if region and all(key):
            records[region, *key] = min(i, records.get((region, *key), i))

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    want = Counter()
    for (r, n, a), i in records.items():
        for (s, m, b), j in records.items():
            if r == s and a == b and n.encode() < m.encode() and one_apart(n, m):
                want[r, "name", a, n, m, i, j] += 1
            if r == s and n == m and a.encode() < b.encode() and one_apart(a, b):
                want[r, "address", n, a, b, i, j] += 1
    assert len(want) > 50 and Counter(map(tuple, typos.typing_errors(facts).collect())) == want


def test_typing_errors_list_only_texts_that_share_a_half(spark, monkeypatch):
    # Made-up addresses of one facility name; only the last two are nearly the same.
    addresses = [f"{i * 7919 % 100000:05d} street of the {i}th house {i * 104729 % 100000:05d}" for i in range(1, 60)]
    rows = [(i, "pool", a, "d", 1) for i, a in enumerate([*addresses, "a long road 17", "a long road 18"])]
    written = []
    monkeypatch.setattr(typos, "written_copy", lambda df, job: written.append(written_copy(df, job)) or written[-1])
    found = typos.typing_errors(spark.createDataFrame(rows, schemas.nullable(schemas.FACILITIES))).collect()
    assert [tuple(r) for r in found] == [(1, "address", "pool", "a long road 17", "a long road 18", 59, 60)]
    assert max(df.count() for df in written) <= 2 * len(rows)


def test_reports_after_each_run_equal_a_recount(spark, model):
    begun = {}
    for r in _table(model["folder"], "load_log"):
        begun[r["run_id"]] = min(begun.get(r["run_id"], r["logged_at"]), r["logged_at"])
    order = {run: n for n, run in enumerate(sorted(begun, key=lambda run: (begun[run], run)), start=1)}
    writer = {r["object_id"]: order.get(r["run_id"], 0) for r in _table(model["folder"], "facility_runs")}
    opened = {}
    for f in model["facts"]:
        turn = writer.get(f["object_id"], 0)
        opened[f["region_id"]] = min(opened.get(f["region_id"], turn), turn)
    want = Counter()
    for run, turn in order.items():
        facts = [f for f in model["facts"] if writer.get(f["object_id"], 0) <= turn]
        dim = {d["region_id"]: d["region"] for d in model["dim"] if opened.get(d["region_id"], 0) <= turn}
        regions, labels = Counter(), Counter()
        for f in facts:
            if f["region_id"] in dim:
                region = dim[f["region_id"]]
                regions[region] += f["name"] is not None
                labels['"Москва и Московская область"' if region in ('"Москва"', '"Московская область"') else region] += (
                    f["name"] is not None)
        average = math.floor(100 * len(facts) / len(dim) + 0.5) / 100 if dim else 0.0
        want[run, "average", 1, None, average] += 1
        for report, counts, most in (("histogram", labels, None), ("top3", regions, 3)):
            ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            want.update((run, report, n, label, float(value)) for n, (label, value) in enumerate(ranked, start=1))
    assert _got(spark, model, "reports_after_each_load") == want


def test_runs_are_counted_once_as_they_come(spark, model, scratch):
    log, runs, facts, dim = (read_table(spark, model["folder"], t) for t in
                             ("load_log", "facility_runs", "facility_store", "region_dim"))
    warehouse = Warehouse(spark, scratch)
    middle = log.agg(F.median("run_id")).first()[0]
    known = runs.join(log.select("run_id").distinct(), "run_id", "left_semi")
    early = known.where(F.col("run_id") <= middle)
    before = facts.join(known.join(early, "object_id", "left_anti"), "object_id", "left_anti")
    running_reports.record_runs(log.where(F.col("run_id") <= middle), early, before, warehouse)
    # Facilities of counted runs may be gone by now: they are not read again.
    later = facts.join(early, "object_id", "left_anti")
    for _ in range(2):
        running_reports.record_runs(log, runs, later, warehouse)
    changes = warehouse.read("report_changes", running_reports.CHANGES)
    assert Counter(map(tuple, running_reports.reports_after_each_run(changes, dim).collect())) == _got(
        spark, model, "reports_after_each_load")


def test_distinct_addresses_of_every_period(spark, model, scratch):
    months = defaultdict(set)
    for f, _, _, _, _, address, _ in model["accepted"]:
        if f in model["files"] and model["files"][f]["snapshot_date"]:
            months[model["files"][f]["snapshot_date"].replace(day=1)].add(address)
    got = {r[:2]: r[2] for r in map(tuple, jobs.distinct_addresses_by_period(spark, model["folder"]).collect())}
    want = {(a, b): len(set().union(*(months[m] for m in months if a <= m <= b))) for a in months for b in months if a <= b}
    assert got.keys() == want.keys() and all(abs(got[p] - n) <= 0.05 * n for p, n in want.items())
    # Added file by file and partly twice, the summaries answer as well.
    parsed, files = jobs.parse_registry_lines(spark, model["folder"]).cache(), read_table(spark, model["folder"], "registry_files")
    for half in (0, 1, 0):
        periods.add_to_monthly_summaries(parsed.where(F.col("file_id") % 2 == half), files, f"{scratch}/months")
    again = periods.distinct_addresses_by_period(periods.read_monthly_summaries(spark, f"{scratch}/months"))
    again = {r[:2]: r[2] for r in map(tuple, again.collect())}
    assert again.keys() == want.keys() and all(abs(again[p] - n) <= 0.02 * n for p, n in want.items())

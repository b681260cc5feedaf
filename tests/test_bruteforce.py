"""Line-derived queries against a plain-Python reading of the same table."""

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from regspark import jobs
from tests.conftest import data_root
from tests.test_fields import model_reason, model_split

FOLDERS = [os.path.join(data_root(), "sf0.01")]
if os.path.isdir(os.path.join(data_root(), "odd")):
    FOLDERS.append(os.path.join(data_root(), "odd"))


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS, ids=os.path.basename)
def model(request):
    folder = request.param
    lines = _table(folder, "registry_lines")
    files = {r["file_id"]: r for r in _table(folder, "registry_files")}
    dim = _table(folder, "region_dim")
    header = {}
    for r in sorted(lines, key=lambda r: (r["file_id"], r["line_no"])):
        if len(r["raw"]) > 0 and r["file_id"] not in header:
            header[r["file_id"]] = r["line_no"]
    data = []
    for r in lines:
        if len(r["raw"]) > 0 and r["line_no"] > header[r["file_id"]]:
            text = r["raw"].decode("cp1251", errors="replace")
            data.append((r["file_id"], r["line_no"], text, r["raw"]))
    classified = [(f, n, t, model_reason(t), raw) for f, n, t, raw in data]
    accepted = []
    for f, n, t, reason, _ in classified:
        if reason == "ok":
            name, raw_region, address, date = model_split(t.split(",", 1)[1])
            accepted.append((f, n, name, raw_region, re.sub("г. ", "", raw_region), address, date))
    raw_header = {r["file_id"]: r["raw"] for r in lines if header.get(r["file_id"]) == r["line_no"]}
    return {"folder": folder, "facts": _table(folder, "facility_store"), "lines": lines, "files": files, "dim": dim, "header": header, "data": data,
            "classified": classified, "accepted": accepted, "raw_header": raw_header}


def _got(spark, model, name, cols=None):
    df = getattr(jobs, name)(spark, model["folder"])
    cols = cols or df.columns
    return Counter(tuple(_plain(r[c]) for c in cols) for r in df.collect())


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def test_scan_encoded_lines(spark, model):
    expected = Counter((r["file_id"], r["line_no"], r["raw"].decode("cp1251", errors="replace"),
                        b"\x98" in r["raw"]) for r in model["lines"])
    assert _got(spark, model, "scan_encoded_lines") == expected


def test_skip_header_and_leading_field(spark, model):
    assert _got(spark, model, "skip_header") == Counter((f, n, t) for f, n, t, _ in model["data"])
    rest = Counter((f, n, t.split(",", 1)[1] if "," in t else None) for f, n, t, _ in model["data"])
    assert _got(spark, model, "drop_leading_field") == rest


def test_split_and_outcomes(spark, model):
    fields = Counter((f, n, tuple(model_split(t.split(",", 1)[1])))
                     for f, n, t, _ in model["data"] if "," in t)
    assert _got(spark, model, "split_quoted_fields") == fields
    assert _got(spark, model, "filter_valid_records") == Counter((f, n, r) for f, n, _, r, _ in model["classified"])
    rejects = Counter((f, n, t, r) for f, n, t, r, _ in model["classified"] if r != "ok")
    assert _got(spark, model, "reject_rows") == rejects


def test_accepted_rows(spark, model):
    acc = model["accepted"]
    assert _got(spark, model, "project_fields") == Counter((f, n, a, rr, ad, d) for f, n, a, rr, _, ad, d in acc)
    assert _got(spark, model, "parse_registry_lines") == Counter((f, n, a, r, ad, d) for f, n, a, _, r, ad, d in acc)
    spell = Counter(rr for _, _, _, rr, _, _, _ in acc)
    assert _got(spark, model, "normalize_key") == Counter(
        (rr, re.sub("г. ", "", rr), c) for rr, c in spell.items())


def test_per_file_outcomes(spark, model):
    per = Counter((f, r) for f, _, _, r, _ in model["classified"])
    names = {f: r["file_name"] for f, r in model["files"].items()}
    assert _got(spark, model, "reject_summary_by_file") == Counter(
        (f, names.get(f), r, c) for (f, r), c in per.items())
    ratio = Counter()
    for f in model["files"]:
        total = sum(c for (g, _), c in per.items() if g == f)
        ok = per.get((f, "ok"), 0)
        ratio[(f, total, ok, ((200 * ok + total) // (2 * total)) / 100 if total else 0.0)] += 1
    assert _got(spark, model, "rounded_ratio") == ratio
    repeated = Counter((f, n, t, r) for f, n, t, r, raw in model["classified"]
                       if raw == model["raw_header"][f])
    assert _got(spark, model, "header_rows_in_data") == repeated


def test_region_views(spark, model):
    acc, files, dim = model["accepted"], model["files"], model["dim"]
    by_region = defaultdict(list)
    for f, _, _, _, r, _, _ in acc:
        by_region[r].append(f)
    assert _got(spark, model, "incoming_region_counts") == Counter(
        (r, len(fs), len(set(fs)), min(fs)) for r, fs in by_region.items())
    stored = {d["region"] for d in dim}
    assert _got(spark, model, "key_exists") == Counter((r, r in stored, len(fs)) for r, fs in by_region.items())
    smallest = {}
    for d in dim:
        smallest[d["region"]] = min(smallest.get(d["region"], d["region_id"]), d["region_id"])
    assert _got(spark, model, "resolve_foreign_key") == Counter(
        (f, n, r, smallest.get(r)) for f, n, _, _, r, _, _ in acc)
    snap = Counter((files[f]["snapshot_date"] if f in files else None, r) for f, _, _, _, r, _, _ in acc)
    assert _got(spark, model, "region_counts_by_snapshot") == Counter((d, r, c) for (d, r), c in snap.items())

    def order(f):
        rec = files.get(f)
        return (rec is None or rec["received_at"] is None, rec["received_at"] if rec else None, f)

    first = {}
    for f in sorted({f for f, *_ in acc}, key=order):
        for r in {r for g, _, _, _, r, _, _ in acc if g == f}:
            if r not in stored and r not in first:
                first[r] = f
    assert _got(spark, model, "new_regions_by_file") == Counter((f, r) for r, f in first.items())


def test_numbering_and_nesting(spark, model):
    acc = sorted(model["accepted"], key=lambda r: (r[0], r[1]))
    facts = model["facts"]
    m = max((r["object_id"] for r in facts), default=0)
    assert _got(spark, model, "assign_surrogate_keys") == Counter(
        (f, n, m + i) for i, (f, n, *_) in enumerate(acc, start=1))
    nested = {}
    for f, n, name, _, r, ad, d in acc:
        nested.setdefault(r, []).append((name, ad, d))
    assert _got(spark, model, "nest_by_key", ["region", "objects"]) == Counter((r, tuple(v)) for r, v in nested.items())
    assert _got(spark, model, "nest_in_parts", ["region", "objects", "part"]) == Counter(
        (r, tuple(v), 1) for r, v in nested.items())


def test_estimates_within_bounds(spark, model):
    acc = model["accepted"]
    exact = defaultdict(set)
    for _, _, _, _, r, ad, _ in acc:
        exact[r].add(ad)
    est = {r: e for r, e in _got(spark, model, "approx_distinct_addresses_by_region")}
    assert est.keys() == exact.keys()
    assert all(abs(est[r] - len(a)) <= 0.05 * len(a) for r, a in exact.items())
    counts = Counter(r for _, _, _, _, r, _, _ in acc)
    heavy = {r: e for r, e in _got(spark, model, "approx_top_regions")}
    n = len(acc)
    assert {r for r, c in counts.items() if c >= 0.01 * n} <= heavy.keys()
    assert all(counts[r] >= 0.005 * n and abs(e - counts[r]) <= 0.05 * counts[r] for r, e in heavy.items())
    facts = model["facts"]
    distinct = len({(r["name"], r["address"], r["date"], r["region_id"]) for r in facts})
    (est_facts,), = _got(spark, model, "approx_distinct_facilities")
    assert abs(est_facts - distinct) <= 0.02 * distinct
    sample = _got(spark, model, "sample_facilities")
    rows = Counter((r["object_id"], r["name"], r["address"], r["date"], r["region_id"]) for r in facts)
    assert all(rows[k] >= c for k, c in sample.items())
    size, mean = sum(sample.values()), 0.01 * len(facts)
    assert abs(size - mean) <= 4 * math.sqrt(mean) + 1


def test_incoming_against_stored(spark, model):
    acc, dim = model["accepted"], model["dim"]
    incoming = Counter(r for _, _, _, _, r, _, _ in acc)
    region_of = {d["region_id"]: d["region"] for d in dim}
    stored = Counter(region_of[f["region_id"]] for f in model["facts"]
                     if f["region_id"] in region_of and f["name"] is not None)
    expected = Counter((r, incoming.get(r, 0), stored.get(r, 0)) for r in set(incoming) | set(stored))
    assert _got(spark, model, "incoming_vs_stored_counts") == expected

    def vkey(text):
        return text.replace('"', "").strip(" ").lower()

    stored_texts = {d["region"] for d in dim if d["region"] is not None}
    variants = Counter()
    for r, n in incoming.items():
        if r in stored_texts:
            continue
        for d in dim:
            if d["region"] is not None and vkey(d["region"]) == vkey(r):
                variants[(r, n, d["region_id"], d["region"])] += 1
    assert _got(spark, model, "incoming_region_variants") == variants


def test_load_keeps_values_and_id_laws(spark, model, scratch):
    from regspark.plans.load import load_registry
    from regspark.plans.warehouse import Warehouse
    from regspark.sources.tables import read_table

    folder = model["folder"]
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    read_table(spark, folder, "region_dim").write.parquet(warehouse.path("regions"))
    read_table(spark, folder, "facility_store").write.parquet(warehouse.path("facilities"))
    rows = load_registry(read_table(spark, folder, "registry_lines"), warehouse).collect()
    acc = model["accepted"]
    assert Counter((r["file_id"], r["line_no"], r["name"], r["region"], r["address"], r["date"])
                   for r in rows) == Counter((f, n, a, r, ad, d) for f, n, a, _, r, ad, d in acc)
    max_object = max(f["object_id"] for f in model["facts"])
    ids = [r["object_id"] for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > max_object
    stored_min = {}
    for d in model["dim"]:
        stored_min[d["region"]] = min(stored_min.get(d["region"], d["region_id"]), d["region_id"])
    max_region = max(d["region_id"] for d in model["dim"])
    new_ids = {}
    for r in rows:
        if r["region"] in stored_min:
            assert r["region_id"] == stored_min[r["region"]]
        else:
            assert r["region_id"] > max_region
            assert new_ids.setdefault(r["region"], r["region_id"]) == r["region_id"]
    assert len(set(new_ids.values())) == len(new_ids)
    assert warehouse.regions().count() == len(model["dim"]) + len(new_ids)
    assert warehouse.facilities().count() == len(model["facts"]) + len(rows)


def test_declared_encodings(spark, model):
    lines = Counter(r["file_id"] for r in model["lines"])
    unmapped = Counter(r["file_id"] for r in model["lines"] if b"\x98" in r["raw"])

    def canonical(text):
        if text is None:
            return None
        squeezed = re.sub("[ _-]", "", text.lower())
        return "windows-1251" if squeezed in {"windows1251", "cp1251", "win1251", "1251", "xcp1251",
                                              "ansi1251"} else text.strip().lower()

    expected = Counter((f, r["encoding"], canonical(r["encoding"]), lines.get(f, 0), unmapped.get(f, 0))
                       for f, r in model["files"].items())
    assert _got(spark, model, "declared_encodings") == expected

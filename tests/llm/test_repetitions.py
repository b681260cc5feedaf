"""Periodic runs against every period tried at every word."""

import hashlib
import random

from regspark.llm.repetitions import periodic_runs, summarize_runs


def plain_runs(words):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def made_up_texts():
    draw = random.Random(8)
    texts = [None, "", " \n", "one", "same " * 11, "same " * 12, "a b " * 6 + "A b", "x\x0by\fz " * 9, "é é " * 15]
    for _ in range(300):
        words = [f"w{draw.randrange(draw.choice((1, 2, 3, 40)))}" for _ in range(draw.randrange(120))]
        if words and draw.random() < 0.6:
            a = draw.randrange(len(words))
            p = draw.randrange(1, len(words) - a + 1)
            words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        texts.append("  ".join(words))
    return texts + [texts[20]]


def test_runs_equal_trying_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs(docs.repartition(3))
    got = {r["doc_id"]: r for r in found.collect()}
    summary = {r["doc_id"]: r for r in summarize_runs(found).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {w for s, n, q in runs for w in range(s + q, s + n)}
        collapsed = " ".join(w for n, w in enumerate(words) if n not in dropped)
        assert got[i]["collapsed"] == collapsed
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(summary[i])[1:] == (
            len(runs), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())


def test_long_periodic_text_and_odd_rows(spark, docs, no_docs):
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect() if r["runs"]}
    assert set(found) == {66} and tuple(found[66]["runs"][0]) == (0, 40_000, 2)
    assert found[66]["collapsed"] == "lumi kivi"
    assert periodic_runs(docs).count() == docs.count() and summarize_runs(periodic_runs(no_docs)).count() == 0

"""License phrases, names, notices and parts of license texts found by voting on diagonals.

Spark joins every run of words of every text to the places of the same run in the
known templates. A hit at word p of the text and word q of a template votes for
diagonal p - q, where that copy of the template would start, and the votes of a text
are put together by template and diagonal. A phrase or a name is present where every
one of its runs votes for one diagonal. A notice or a part of a license text may have
words added or missing, which moves the rest to a neighbouring diagonal, so votes on
diagonals at most ``SLACK`` apart are merged; it is present if they cover enough of its
words. Phrases and names are joined by runs of two words, all else by longer ones, as
pairs like "of the" stand in every text.

The templates belong to the library or the caller's code and never grow with the
texts, so the join broadcasts them. Votes belong to a text, not to a row, so copies of a
text add nothing to each other's votes, and a group holds the hits of one text.

Licenses borrow each other's words. Where templates of several licenses match
the same words, the license that explains most of them is the one meant.

Null texts count as empty. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import WordHasher, map_texts, plain_words, run_hashes, text_or_empty

EXACT_RUN = 2
RUN = 4
SLACK = 2
LEAST_COVER = 0.6
# License texts are looked for in parts of whole sentences with at least so many words.
PART_WORDS = 20
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"

# Short phrases that count wherever their words stand together, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Names that tell a license from the one whose phrase they contain, and names of other licenses.
NAMES = {
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
}
_COMMONS = {
    "attribution": "cc-by",
    "attribution sharealike": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "attribution noderivs": "cc-by-nd",
    "attribution noncommercial sharealike": "cc-by-nc-sa",
    "attribution noncommercial noderivatives": "cc-by-nc-nd",
    "attribution noncommercial noderivs": "cc-by-nc-nd",
}
# Opening words of common license notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance":
        "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this program and the accompanying materials are made available under the terms of the eclipse public license":
        "epl",
} | {
    f"you can redistribute it and or modify it under the terms of the gnu {kind}general public license": label
    for kind, label in {"": "gpl", "lesser ": "lgpl", "library ": "lgpl", "affero ": "agpl"}.items()
} | {
    f"this work is licensed under a creative commons {kind} {version} license": label
    for kind, label in _COMMONS.items() for version in ("4 0 international", "3 0 unported")
}


def license_parts() -> dict[str, set[str]]:
    """The known license texts in parts of whole sentences, each with the labels of all texts that hold it.

    The texts are ``license_texts/<label>[.<version>].txt``. The label ``cc`` stands for what all
    Creative Commons licenses share.
    """
    parts = defaultdict(set)
    for file in files("regspark.llm").joinpath("license_texts").iterdir():
        label, held, last = file.name.split(".")[0], [], []
        for sentence in re.split(r"(?<=[.;:])\s+|\n\s*\n", file.read_text("utf-8")):
            held += plain_words(sentence)
            if len(held) > PART_WORDS:
                parts[b" ".join(held).decode()].add(label)
                # The next part starts with this one's last words, so that no run between them is left out.
                last, held = held, held[1 - RUN:]
        if len(held) >= RUN:
            # The end is too short to stand alone and is looked for with the words before it.
            parts[b" ".join(last + held[RUN - 1:] if last else held).decode()].add(label)
    return parts


class Place(NamedTuple):
    """A template found in a text; ``hits`` are the places of the text's runs that it explains."""

    word: int
    number: int
    cover: float
    hits: np.ndarray
    last: int


class Templates:
    """The templates' runs of words, and what the votes for them say of a text."""

    def __init__(self, phrases: dict[str, str], names: dict[str, str], notices: dict[str, str],
                 parts: dict[str, set[str]]):
        rows = [(text, {label}, exact, strict) for texts, exact, strict in
                ((phrases, True, True), (names, True, False), (notices, False, False)) for text, label in texts.items()]
        rows += [(text, labels, False, False) for text, labels in sorted(parts.items())]
        self.words = [plain_words(text) for text, *_ in rows]
        self.labels = [sorted(labels) for _, labels, *_ in rows]
        self.exact = np.array([r[2] for r in rows])
        self.strict = np.array([r[3] for r in rows])
        self.size = np.array([len(w) for w in self.words])
        if (self.size < np.where(self.exact, EXACT_RUN, RUN)).any():
            raise ValueError(f"a phrase has at least {EXACT_RUN} words, a notice {RUN}")

    def runs(self) -> pd.DataFrame:
        """``hash, template, at, least``: every run, its place and the votes that one diagonal needs."""
        hasher, tables = WordHasher(), []
        for number, words in enumerate(self.words):
            h = run_hashes(hasher(words), EXACT_RUN if self.exact[number] else RUN).view(np.int64)
            tables.append(pd.DataFrame({"hash": h, "template": number, "at": np.arange(len(h)),
                                        "least": len(h) if self.exact[number] else 1}))
        return pd.concat(tables)

    def copies(self, number: np.ndarray, start: np.ndarray, words: list[np.ndarray]) -> list[Place]:
        """The templates present in a text; ``words`` are its runs that vote for ``number`` at ``start``."""
        exact = self.exact[number]
        found = [Place(int(a), int(n), 1.0, np.arange(a, a + self.size[n] - 1), int(a + self.size[n] - 1))
                 for n, a in zip(number[exact], start[exact])]
        loose = np.flatnonzero(~exact)
        if not len(loose):
            return found
        # One number for each template and diagonal, with room between templates.
        low = start.min() - SLACK
        keys = number[loose] * (start.max() - low + 2 * SLACK + 1) + start[loose] - low
        order = np.argsort(keys)
        keys, loose = keys[order], loose[order]
        votes = np.concatenate([[0], np.cumsum([len(words[i]) for i in loose])])
        first, last = np.searchsorted(keys, keys - SLACK, "left"), np.searchsorted(keys, keys + SLACK, "right")
        enough = (votes[last] - votes[first]) * RUN >= LEAST_COVER * self.size[number[loose]]
        for i in np.flatnonzero(enough):
            near, n = loose[first[i]:last[i]], number[loose[i]]
            there = np.unique(np.concatenate([words[j] - start[j] for j in near])[:, None] + np.arange(RUN))
            if len(there) >= LEAST_COVER * self.size[n]:
                hits = np.unique(np.concatenate([words[j] for j in near]))
                found.append(Place(int(start[loose[i]]), int(n), len(there) / int(self.size[n]), hits,
                                   int(hits[-1]) + RUN - 1))
        return found

    def places(self, number: np.ndarray, start: np.ndarray, words: list[np.ndarray]) -> list[dict]:
        """``word, label, strict, cover, meant`` of the phrases and of the licenses meant, in order."""
        found = self.copies(number, start, words)
        if not found:
            return []
        length = max(p.last for p in found) + 1
        exact = [p for p in found if self.exact[p.number]]
        loose = self._meant(self._best_diagonals([p for p in found if not self.exact[p.number]]), length)
        out, spans = [], [(label, p) for p, labels in loose for label in labels]
        reach = defaultdict(lambda: np.full(length, -1))
        for size in sorted({len(p.hits) for p in exact}, reverse=True):
            # ``reach`` tells how far the words go that each label has from a place or before it.
            for label, p in spans:
                reach[label][p.hits[0]] = max(reach[label][p.hits[0]], p.last)
            upto, spans = {label: np.maximum.accumulate(r) for label, r in reach.items()}, []
            for p in (p for p in exact if len(p.hits) == size):
                label = self.labels[p.number][0]
                # A name inside the words of another license, or inside a longer name, is a part of those.
                around = {k for k, r in upto.items() if r[p.hits[0]] >= p.last}
                meant = not around or label in around
                spans += [(label, p)] if meant else []
                if meant or self.strict[p.number]:
                    out.append((p.word, label, bool(self.strict[p.number]), p.cover, meant))
        out += [(p.word, label, False, p.cover, True) for p, labels in loose for label in labels]
        return [dict(zip(("word", "label", "strict", "cover", "meant"), x)) for x in sorted(out)]

    def _best_diagonals(self, found: list[Place]) -> list[Place]:
        """One place for each copy of a template, which is also present on diagonals near its own."""
        kept, taken = [], set()
        for p in sorted(found, key=lambda p: (-p.cover, p.word)):
            if (p.number, p.word) not in taken:
                kept.append(p)
                taken.update((p.number, p.word + shift) for shift in range(-2 * SLACK, 2 * SLACK + 1))
        return kept

    def _meant(self, found: list[Place], size: int) -> list[tuple[Place, set[str]]]:
        """The places whose license explains most of their words, with the labels that do so equally well."""
        explained = defaultdict(lambda: np.zeros(size + 1, np.int64))
        for p in found:
            for label in self.labels[p.number]:
                explained[label][p.hits + 1] = 1
        upto = {label: np.cumsum(marks) for label, marks in explained.items()}
        best = []
        for p in found:
            count = {label: c[p.hits[-1] + 1] - c[p.hits[0]] for label, c in upto.items()}
            equal = {label for label, n in count.items() if n == max(count.values())}
            if equal.intersection(self.labels[p.number]):
                best.append((p, equal))
        # Words that several licenses share belong to the one that other words of the text name.
        sure = {label for _, equal in best if len(equal) == 1 for label in equal}
        chosen = [(p, (equal & sure or equal).intersection(self.labels[p.number])) for p, equal in best]
        return [(p, labels) for p, labels in chosen if labels]


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, n_words, places`` for every row of ``docs`` (doc_id, text).

    ``places`` is an array of ``word, label, strict, cover, meant`` in order: the word
    where a template starts, counted from 0, the share of it that is there, and
    whether its license is meant; only phrases (``strict``) are listed otherwise.
    """
    templates = Templates(phrases, NAMES, notices, license_parts())

    def text_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            words = [hasher(plain_words(text)) for text in batch["text"]]
            for run in (EXACT_RUN, RUN):
                yield pd.DataFrame({"key": batch["key"], "hashes": [run_hashes(w, run).view(np.int64) for w in words]})

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "places": [
                templates.places(*votes) for votes in zip(batch["template"], batch["diagonal"], batch["words"])]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    texts = texts.withColumn("key", F.unhex(F.md5("text")))
    known = docs.sparkSession.createDataFrame(templates.runs(), "hash long, template long, at long, least int")
    votes = (map_texts(texts.select("key", "text"), text_runs, "key binary, hashes array<long>")
             .select("key", F.posexplode("hashes").alias("word", "hash"))
             .join(F.broadcast(known), "hash")
             .groupBy("key", "template", (F.col("word") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("word").alias("words"), F.max("least").alias("least"))
             .where(F.size("words") >= F.col("least")))
    found = (votes.groupBy("key").agg(F.collect_list(F.struct("template", "diagonal", "words")).alias("votes"))
             .select("key", "votes.template", "votes.diagonal", "votes.words")
             .mapInPandas(decide, "key binary, places array<struct<"
                                  "word: long, label: string, strict: boolean, cover: double, meant: boolean>>"))
    return (texts.select("doc_id", "key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
            .join(found, "key", "left")
            .select("doc_id", "n_words", F.coalesce("places", F.array()).alias("places")))

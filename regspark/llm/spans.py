"""Places of regular-expression matches in a text, with built-in functions only.

A match's start is the length of everything before it: the pieces that ``split``
leaves between the matches, and the matches themselves. Both functions look for
the leftmost non-overlapping matches, so the pieces line up. Offsets count code
points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
# Matches whose places are added up in one list; a list is copied whenever it grows.
STRETCH = 128
SPAN = "struct<start: int, end: int, match: string, value: string, before: string>"


def find_spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """An array of ``start, end, match, value, before`` for each match of ``pattern``.

    ``value`` is the given group of the match and ``before`` the text between
    the previous match and this one, its last 40 characters at most.
    """
    none = F.array().cast(f"array<{SPAN}>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if not value_group else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    rows = F.arrays_zip(found.alias("match"), values.alias("value"),
                        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.length(row["match"])
        return F.struct(end.alias("at"), F.concat(state["ends"], F.array(end)).alias("ends"))

    def stretch(rows: Column, first: Column) -> Column:
        """Some consecutive matches with their ends counted from the end of the match before them."""
        part = F.slice(rows, first, F.lit(STRETCH))
        ends = F.aggregate(part, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends")), step,
                           lambda s: s["ends"])
        return F.struct(part.alias("rows"), ends.alias("ends"))

    def onward(state: Column, part: Column) -> Column:
        return F.struct((state["at"] + F.get(part["ends"], F.size(part["ends"]) - 1)).alias("at"),
                        F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def spans(part: Column, begin: Column) -> Column:
        return F.zip_with(part["rows"], part["ends"], lambda row, end: F.struct(
            (begin + end - F.length(row["match"])).alias("start"), (begin + end).alias("end"),
            row["match"].alias("match"), row["value"].alias("value"),
            F.right(row["gap"], F.lit(CONTEXT_CHARS)).alias("before")))

    # Lists of one element name the values that several places use, so that each is computed once.
    parts = F.transform(F.array(F.struct(rows.alias("rows"))), lambda r: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(r["rows"]), F.lit(1)), F.lit(STRETCH)),
        lambda first: stretch(r["rows"], first)))
    walked = F.flatten(F.flatten(F.transform(parts, lambda p: F.zip_with(p, F.aggregate(
        p, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), onward,
        lambda s: s["starts"]), spans))))
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(none)


def replace_parts(text: Column, parts: Column, mark: str) -> Column:
    """``text`` with each of its ``parts``, an ordered array of ``start, end``, replaced by ``mark``."""
    def step(state: Column, part: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, part["start"] - state["at"])
        return F.struct(part["end"].alias("at"), F.concat(state["done"], kept, F.lit(mark)).alias("done"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), step,
                       lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1)))


def replace_valid(text: Column, pattern: str, valid: Callable[[Column], Column], mark: str,
                  refused: Callable[[Column], Column] = lambda m: m) -> Column:
    """``text`` with each match of ``pattern`` that ``valid`` accepts replaced by ``mark``.

    ``refused`` gives what stands in place of each other match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # One piece more than matches: zip_with pads the shorter array with a null.
    joined = F.array_join(F.zip_with(
        F.split(text, pattern, -1), found,
        lambda gap, m: F.concat(gap, F.when(m.isNull(), "").when(valid(m), mark).otherwise(refused(m)))), "")
    return F.when(F.regexp_like(text, F.lit(pattern)), joined).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of an ordered array of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

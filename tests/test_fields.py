"""Field splitting and validation against a direct model of the loader's rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regspark.functions import (
    decode_cp1251, drop_leading_field, normalize_key, reject_reason, split_quoted_fields,
)


def model_split(rest: str) -> list[str]:
    """Cut at every comma with an even number of quotes after it; drop trailing empties."""
    fields, start = [], 0
    for i, ch in enumerate(rest):
        if ch == "," and rest[i + 1:].count('"') % 2 == 0:
            fields.append(rest[start:i])
            start = i + 1
    fields.append(rest[start:])
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def model_reason(line: str) -> str:
    if "�" in line:
        return "bad_encoding"
    if "," not in line:
        return "no_delimiter"
    fields = model_split(line.split(",", 1)[1])
    if len(fields) < 2:
        return "too_few_fields"
    if len(fields) != 4:
        return "wrong_field_count"
    if "" in fields:
        return "empty_field"
    return "ok"


def _evaluate(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    out = df.select("line", drop_leading_field("line").alias("rest")).select(
        "line", "rest", split_quoted_fields("rest").alias("fields"))
    out = out.select("line", "rest", "fields", reject_reason("line", "fields").alias("reason"))
    return {r["line"]: r for r in out.collect()}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab,"  ', max_size=14), min_size=1, max_size=40))
def test_split_and_reason_match_model(spark, lines):
    got = _evaluate(spark, lines)
    for line in lines:
        row = got[line]
        if "," in line:
            assert row["rest"] == line.split(",", 1)[1]
            assert list(row["fields"]) == model_split(row["rest"])
        else:
            assert row["rest"] is None
        assert row["reason"] == model_reason(line)


def test_all_short_strings_split_like_model(spark):
    alphabet = ['a', ',', '"']
    strings = [""]
    for _ in range(7):
        strings += [s + c for s in strings if len(s) == len(strings[-1]) for c in alphabet]
    strings = sorted(set(strings))
    df = spark.createDataFrame([(s,) for s in strings], "rest string")
    got = {r["rest"]: list(r["f"]) for r in df.select("rest", split_quoted_fields("rest").alias("f")).collect()}
    assert all(got[s] == model_split(s) for s in strings)


LINE_CASES = [
    ("1,n,r,a,d", "ok", "r"),
    (",n,r,a,d", "ok", "r"),
    ('1,n,"r, s",a,d', "ok", '"r, s"'),
    ("1,n,r,a,d,,,", "ok", "r"),
    ('1,n,"",a,d', "ok", '""'),
    ("1, ,r,a,d", "ok", "r"),
    ("1,n,г. ,a,d", "ok", ""),
    ("1,n,Ненецкого округа,a,d", "ok", "Ненецкоокруга"),
    ("1,n,г.Москва,a,d", "ok", "г.Москва"),
    ("1,n,Г. Москва,a,d", "ok", "Г. Москва"),
    ('1,x,n",r,a,d', "ok", "r"),
    ("1,n,r,,d", "empty_field", None),
    ("1,,r,a,d", "empty_field", None),
    ("1,n,r,a,", "wrong_field_count", None),
    ("1,n,r,a,d,x", "wrong_field_count", None),
    ('"1,5",n,r,a,d', "wrong_field_count", None),
    ('1,n,r,"a,d', "wrong_field_count", None),
    ('1,n,r,a,"d', "too_few_fields", None),
    ("1,n", "too_few_fields", None),
    ("1,,,,", "too_few_fields", None),
    ("junk", "no_delimiter", None),
]


def test_line_cases(spark):
    got = _evaluate(spark, [c[0] for c in LINE_CASES])
    for line, reason, region in LINE_CASES:
        row = got[line]
        assert row["reason"] == reason, line
        if region is not None:
            df = spark.createDataFrame([(row["fields"][1],)], "r string")
            assert df.select(normalize_key("r")).first()[0] == region


def test_name_keeps_quote_when_quotes_are_odd(spark):
    got = _evaluate(spark, ['1,x,n",r,a,d'])
    assert list(got['1,x,n",r,a,d']["fields"]) == ['x,n"', "r", "a", "d"]


def test_city_marker_is_a_regular_expression(spark):
    df = spark.createDataFrame([('"г. Москва"',), ("гX Y",), ("а г. б г. в",)], "r string")
    got = [r[0] for r in df.select(normalize_key("r")).collect()]
    assert got == ['"Москва"', "гX Y".replace("гX ", ""), "а б в"]
    assert [re.sub("г. ", "", s) for s in ['"г. Москва"', "гX Y", "а г. б г. в"]] == got


def test_decoding_matches_codec_for_every_byte(spark):
    raw = bytes(range(256))
    df = spark.createDataFrame([(bytearray(raw),)], "raw binary")
    assert df.select(decode_cp1251("raw")).first()[0] == raw.decode("cp1251", errors="replace")


def test_long_line_splits_linearly(spark):
    rest = ",".join(f'"v{i}, w"' for i in range(20000))
    df = spark.createDataFrame([(rest,)], "rest string")
    assert df.select(F.size(split_quoted_fields("rest"))).first()[0] == 20000


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=50),
       st.sampled_from([1, 100]))
def test_rounded_ratio_is_exact_half_up(spark, pairs, factor):
    from fractions import Fraction

    from regspark.functions import rounded_ratio

    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", factor=factor)).collect()]

    def exact(a, b):
        if b == 0:
            return 0.0
        q = Fraction(factor * a * 100, b)
        return int(q + Fraction(1, 2)) / 100

    assert got == [exact(a, b) for a, b in pairs]

"""Splitting and validating delivered data lines.

A data line is ``row number,name,region,address,date``. The rules are those of
the registry's original loader, kept exactly so that the same lines are
accepted:

* the leading row-number field is cut at the first comma, quotes ignored;
* the rest is cut at every comma that has an even number of ``"`` after it;
  quotes stay in the values, doubled quotes stay doubled, nothing is trimmed;
* trailing empty fields are dropped, and a line of only empty fields has none;
* the line is accepted when it has exactly four fields and none is empty.

The comma rule looks ahead to the end of the line at every comma, which is
quadratic if done literally. An equivalent linear form: a comma has an even
number of quotes after it exactly when the quotes before it have the parity of
the line's total. With an even total this is ordinary "comma outside quotes"
tokenising; with an odd total, one quote put in front makes the total even and
the same tokenising applies. One regular expression then walks each line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspark.functions.codepage import has_unmapped_byte

# One field, ended by a comma: runs of plain characters or complete quoted sections.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'

# The city marker removed from region names, used as a regular expression, as the
# registry's loader used it: the dot matches any one character, anywhere in the value.
CITY_MARKER_PATTERN = "г. "

# A stricter marker, matching only a leading "г. " after an optional quote; pass it
# with replacement "$1" to keep the quote.
LEADING_CITY_MARKER_PATTERN = r'^("?)г\. '

# Validation outcomes, in the order they are tested.
REASONS = ("bad_encoding", "no_delimiter", "too_few_fields", "wrong_field_count",
           "empty_field", "ok")

FIELD_NAMES = ("name", "raw_region", "address", "date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_leading_field(line: Column | str) -> Column:
    """Text after the first comma, quotes ignored; null when the line has no comma."""
    line = _col(line)
    pos = F.instr(line, ",")
    return F.when(pos > 0, F.substr(line, pos + 1))


def split_quoted_fields(rest: Column | str) -> Column:
    """Cut ``rest`` at commas with an even number of quotes after them.

    Trailing empty fields are removed; a value of only commas, or the empty
    string, gives the empty array. A null stays null.
    """
    rest = _col(rest)
    trimmed = F.rtrim(rest, F.lit(","))
    quotes = F.length(trimmed) - F.length(F.replace(trimmed, F.lit('"'), F.lit("")))
    odd = (quotes % 2) == 1
    padded = F.concat(F.when(odd, F.lit('"')).otherwise(F.lit("")), trimmed, F.lit(","))
    tokens = F.regexp_extract_all(padded, F.lit(_FIELD_PATTERN), 1)
    # Take the added quote off the first field again.
    unpadded = F.concat(F.array(F.substr(F.get(tokens, 0), F.lit(2))),
                        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))))
    return (F.when(rest.isNull(), F.lit(None))
            .when(trimmed == "", F.array().cast("array<string>"))
            .when(odd, unpadded)
            .otherwise(tokens))


def with_split_fields(df: DataFrame, rest: str = "rest", out: str = "fields") -> DataFrame:
    """``df`` with ``out`` = :func:`split_quoted_fields` of ``rest``, computed in stages.

    The trimmed text, its quote parity and the tokens are separate projections,
    which Spark keeps apart because each is used more than once; every line is
    then trimmed, counted and matched once.
    """
    t, odd, tok = "_rs_trimmed", "_rs_odd", "_rs_tokens"
    staged = df.withColumn(t, F.rtrim(F.col(rest), F.lit(",")))
    staged = staged.withColumn(
        odd, ((F.length(t) - F.length(F.replace(F.col(t), F.lit('"'), F.lit("")))) % 2) == 1)
    staged = staged.withColumn(tok, F.regexp_extract_all(
        F.concat(F.when(F.col(odd), F.lit('"')).otherwise(F.lit("")), F.col(t), F.lit(",")),
        F.lit(_FIELD_PATTERN), 1))
    tokens = F.col(tok)
    unpadded = F.concat(F.array(F.substr(F.get(tokens, 0), F.lit(2))),
                        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))))
    fields = (F.when(F.col(rest).isNull(), F.lit(None))
              .when(F.col(t) == "", F.array().cast("array<string>"))
              .when(F.col(odd), unpadded)
              .otherwise(tokens))
    return staged.withColumn(out, fields).drop(t, odd, tok)


def reject_reason(line: Column | str, fields: Column | str) -> Column:
    """The first validation outcome that applies to a decoded data line, else ``ok``.

    ``fields`` is the split remainder of the line. The leading field is never
    checked. ``""`` and a lone space are not empty.
    """
    line, fields = _col(line), _col(fields)
    n = F.size(fields)
    return (F.when(has_unmapped_byte(line), F.lit("bad_encoding"))
            .when(F.instr(line, ",") == 0, F.lit("no_delimiter"))
            .when(n < 2, F.lit("too_few_fields"))
            .when(n != 4, F.lit("wrong_field_count"))
            .when(F.array_contains(fields, ""), F.lit("empty_field"))
            .otherwise(F.lit("ok")))


def normalize_key(region: Column | str, pattern: str = CITY_MARKER_PATTERN,
                  replacement: str = "") -> Column:
    """Region key: every match of ``pattern`` removed in one left-to-right pass."""
    return F.regexp_replace(_col(region), F.lit(pattern), F.lit(replacement))

"""Personal data: patterns propose spans, checksums confirm them, context weighs them.

Kinds, in order: ``email``, ``ip`` (parts up to 255), ``card`` (14 to 19 digits
with a right Luhn sum), ``phone`` (10 to 15 digits after a plus) and ``iban``
(as long as its country's numbers are, right remainder by 97). A card or phone
number with a date, security code or other number beside it is read as one number
that is too long or fails its checksum; such a match is searched again by its groups
of digits, which gives the kinds ``card_within`` and ``phone_within``. A span's score starts from how telling its kind's form
and checksum are and rises when a word such as "call" or "card" stands just
before it. Everything is built-in column functions.

Null texts count as empty, texts without personal data give empty lists, and
repeated rows are judged alike. The patterns use possessive repeats, so no text,
however long, makes them backtrack or recurse.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import text_or_empty
from regspark.llm.spans import find_spans, replace_parts, replace_valid


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a Luhn sum divisible by ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Whether an account number, its first four characters moved last, leaves 1 by 97."""
    packed = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(packed, F.lit(5)), F.left(packed, F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda m: F.length(_digits(m)).between(low, high)


# A match starts where the one before ended or where its first run of characters starts;
# starting inside a run could only repeat a failure, at a cost growing with the run's square.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ EG FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())
    + r")(?![A-Za-z0-9])")

# A card's groups begin with an issuer's digits, and all but the last have four digits or more.
CARD_GROUPS = r"^(?=2[2-7]|[3-6]|81|9792)(?:[0-9]{4,}+[\x20-])*+[0-9]{2,}+$"
MOST_GROUPS = 5
_GAP = r"[\x20().-]*+"
_DATE = (r"(?<![0-9])(?:(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2})"
         r"(?![0-9])")
# Numbers after +1 and +7 have eleven digits; others end before a date, if they are long enough without it.
PHONE_START = (rf"^\+(?:[17](?:{_GAP}[0-9]){{10}}|[0-9](?:{_GAP}(?!{_DATE})[0-9]){{9,14}}|[0-9](?:{_GAP}[0-9]){{9,14}})"
               r"(?![0-9])")


def cards_within(match: Column) -> Column:
    """``start, end`` of the card numbers made of whole groups of digits in a longer match."""
    none = F.array().cast("array<struct<start: int, end: int>>")
    no_groups = F.array(*[F.lit("")] * MOST_GROUPS)

    def is_card(text: Column) -> Column:
        return F.when(F.length(text).between(14, 19 + MOST_GROUPS - 1) & F.regexp_like(text, F.lit(CARD_GROUPS))
                      & _between(14, 19)(text), passes_luhn(_digits(text))).otherwise(False)

    def step(state: Column, group: Column) -> Column:
        groups = F.concat(F.slice(state["groups"], 2, MOST_GROUPS - 1), F.array(group))
        end = state["at"] + F.length(group)
        ending_here = F.transform(F.sequence(F.lit(1), F.lit(MOST_GROUPS)), lambda i: F.ltrim(
            F.array_join(F.slice(groups, i, F.lit(MOST_GROUPS)), ""), F.lit(" -")))
        # A list of one element names the card found, so that it is computed once.
        return F.transform(F.array(F.get(F.filter(ending_here, is_card), F.lit(0))), lambda card: F.struct(
            end.alias("at"), F.when(card.isNull(), groups).otherwise(no_groups).alias("groups"),
            F.when(card.isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(F.struct(
                (end - F.length(card)).alias("start"), end.alias("end"))))).alias("spans")))[0]

    start = F.struct(F.lit(0).alias("at"), no_groups.alias("groups"), none.alias("spans"))
    found = F.aggregate(F.regexp_extract_all(match, F.lit(r"[\x20-]?[0-9]++"), F.lit(0)), start, step, lambda s: s["spans"])
    return F.when(F.length(_digits(match)) > 14, found).otherwise(none)


def phones_within(match: Column) -> Column:
    """``start, end`` of the phone number at the start of a match with too many digits."""
    end = F.length(F.regexp_extract(match, PHONE_START, 0))
    return F.filter(F.array(F.struct(F.lit(0).alias("start"), end.alias("end"))), lambda s: s["end"] > 0)


KINDS = (
    Kind("email", EMAIL, lambda m: F.lit(True), 0.8, "mail|contact|write|reach"),
    Kind("ip", IP, lambda m: F.forall(F.split(m, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                                      & (F.right(p, F.lit(3)).cast("int") <= 255)), 0.6, "ip|address|host|server"),
    Kind("card", CARD, lambda m: F.when(_between(14, 19)(m), passes_luhn(_digits(m))).otherwise(False),
         0.7, "card|visa|credit|pay"),
    Kind("phone", PHONE, _between(10, 15), 0.6, "call|phone|tel|mobile|fax|contact"),
    Kind("iban", IBAN, passes_mod97, 0.8, "iban|account|bank|transfer"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
# What to look for inside the matches that a kind refuses.
WITHIN = {"card": cards_within, "phone": phones_within}
CONTEXT_GAIN = 0.2


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found``: an array of ``start, rank, kind, end, score`` by start, then kind."""
    text = text_or_empty()

    def span(s: Column, start: Column, end: Column, rank: int, name: str, kind: Kind) -> Column:
        near = F.lit(rf"(?i)\b(?:{kind.context})")
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), end.alias("end"),
                        (F.lit(kind.score) + F.when(F.regexp_like(s["before"], near), CONTEXT_GAIN)
                         .otherwise(0.0)).alias("score"))

    def of(rank: int, kind: Kind) -> Column:
        valid = F.filter(find_spans(text, kind.pattern), lambda s: kind.valid(s["match"]))
        return F.transform(valid, lambda s: span(s, s["start"], s["end"], rank, kind.name, kind))

    def within(rank: int, kind: Kind) -> Column:
        refused = F.filter(find_spans(text, kind.pattern), lambda s: ~kind.valid(s["match"]))
        return F.flatten(F.transform(refused, lambda s: F.transform(WITHIN[kind.name](s["match"]), lambda p: span(
            s, s["start"] + p["start"], s["start"] + p["end"], rank, f"{kind.name}_within", kind))))

    return docs.withColumn("found", F.sort_array(F.concat(
        *[of(i, k) for i, k in enumerate(KINDS)],
        *[within(len(KINDS) + i, k) for i, k in enumerate(k for k in KINDS if k.name in WITHIN)])))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Null texts stay null. Where kinds overlap, the longer form goes first.
    """
    order = ("email", "iban", "card", "phone", "ip")
    kinds = {k.name: k for k in KINDS}
    for name in order:
        kind = kinds[name]
        within, mark = WITHIN.get(name), f"[{name}]"
        docs = docs.withColumn("text", replace_valid(
            F.col("text"), kind.pattern, kind.valid, mark,
            (lambda m, within=within, mark=mark: replace_parts(m, within(m), mark)) if within else lambda m: m))
    return docs

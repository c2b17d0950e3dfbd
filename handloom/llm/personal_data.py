"""Personal data in texts: find it with offsets, or mask it.

For each kind a regular expression proposes spans, a validator (value ranges,
digit counts, the Luhn sum of card numbers, the mod-97 sum of bank accounts)
confirms or drops them, and words just before the span adjust its score.
E-mail addresses, IP addresses, cards and international phone numbers are
certain once confirmed; account numbers and access tokens also count, the
latter only where a context word names them.

The expressions use possessive quantifiers and start only at the edge of a
run of allowed characters, which finds the same leftmost matches in time
linear in the text, however long a run is.

Defined results: a null or empty text has no spans; offsets are code points,
end exclusive; matches of one kind do not overlap, those of two kinds may.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Every second digit from the right counts twice, less 9 when over 9; the sum ends in 0."""
    places = F.split(F.reverse(number), "(?!^)(?!$)")

    def value(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The account, its first four characters moved last and letters read as 10 to 35, is 1 mod 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise(
            (rest * 10 + code - 48) % 97)

    return F.length(plain).between(15, 34) & (
        F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1)


def is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."),
                    lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks, what it must contain, and how sure a match is."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str = ""
    score: float = 0.9
    context: str = ""


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), needs="@", context="mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip, context="ip|address|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(digits(m)).between(13, 19) & passes_luhn(digits(m)),
         context="card|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(9, 15), needs="+", context="phone|call|tel"),
)
ADDED_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         passes_mod_97, score=0.7, context="iban|account|bank"),
    Kind("secret", r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}+(?![0-9A-Za-z])", lambda m: F.lit(True),
         score=0.3, context="token|secret|password|api.?key"),
)
ALL_KINDS = BASE_KINDS + ADDED_KINDS


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.needs)), found) if kind.needs else found


def _score(kind: Kind, match: Column, before: Column) -> Column:
    """0 for a match that its validator drops; context words add 0.3, up to 1."""
    near = F.lower(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.context)
    score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0))
    return F.when(kind.valid(match), score).otherwise(F.lit(0.0))


def _spans(text: Column, matches: Column, kind: Kind) -> Column:
    """Offsets follow from the lengths of the matches and of the pieces between them."""
    span = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    none = F.array().cast(span)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        score = _score(kind, pair["match"], pair["before"])
        one = F.array(F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                               end.alias("end"), score.alias("score"))).cast(span)
        return F.struct(end.alias("at"), F.when(score >= THRESHOLD, F.concat(state["spans"], one))
                        .otherwise(state["spans"]).alias("spans"))

    before = F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches))
    pairs = F.zip_with(before, matches, lambda b, m: F.struct(b.alias("before"), m.alias("match")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    folded = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(F.size(matches) > 0, folded).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = ALL_KINDS) -> DataFrame:
    """doc_id and spans (kind, start, end, score), in the order of ``kinds``, then by start."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("*", *[_matches(F.col("text"), k).alias(k.name) for k in kinds])
    return rows.select("doc_id", F.concat(
        *[_spans(F.col("text"), F.col(k.name), k) for k in kinds]).alias("spans"))


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = ALL_KINDS) -> DataFrame:
    """``docs`` with each confirmed match in ``text`` replaced by its kind, such as ``[EMAIL]``.

    All rows and all other columns stay as they are; a null text stays null.
    """
    text = F.col("text")
    for kind in kinds:
        text = _masked(text, kind)
    return docs.withColumn("text", text)


def _masked(text: Column, kind: Kind) -> Column:
    """One pass of a kind; texts without a match, nearly all, are returned as they are."""
    def replaced(value: Column) -> Column:
        matches = F.regexp_extract_all(value, F.lit(kind.pattern), F.lit(0))
        return F.array_join(F.zip_with(
            F.split(value, kind.pattern, -1), matches, lambda before, match: F.concat(
                before, F.when(match.isNull(), F.lit("")).when(
                    _score(kind, match, before) >= THRESHOLD,
                    F.lit(f"[{kind.name.upper()}]")).otherwise(match))), "")

    # A one-element array gives the text a name, so that it is computed once.
    return F.transform(F.array(text), lambda value: F.when(
        value.rlike(kind.pattern), replaced(value)).otherwise(value))[0]


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(docs)
    base = [k.name for k in BASE_KINDS]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in base],
        F.sha2(told(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        told(F.col("spans")).alias("spans"))

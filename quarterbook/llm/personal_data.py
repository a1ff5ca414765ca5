"""Finds personal data in texts: e-mail and IP addresses, card, phone, bank and tax numbers.

Regular expressions propose spans. Checksums confirm them: Luhn for cards, mod 97 for
bank accounts, mod 11 for tax numbers. Words nearby raise a span's score, and spans
below a least score go: a phone number without a country code counts only where the
text around it speaks of phones.

All of it is column expressions, so texts stay in the JVM. The expressions read a text
once whatever it holds: quantifiers don't give back what they took, and a match begins
where a run of its characters does.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.text import read_corpus

MIN_SCORE = 0.5
# What a word that fits the kind adds if it stands this many characters before or after.
CONTEXT_SCORE = 0.3
BEFORE, AFTER = 40, 20
# Arrays grow by copying, so running totals are built in blocks of this many.
TOTALS_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check."""
    padded = F.lpad(number, 20, "0")
    # Every second digit counts double, less 9 if that has two digits.
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda done, k: done + F.substr(
        F.when(k % 2 == 1, doubled).otherwise(padded), k, F.lit(1)).cast("int"))
    return total % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, is 1 modulo 97."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda done, c: F.when(c == "", done).when(
        c.rlike("[0-9]"), (done * 10 + F.ascii(c) - 48) % 97).otherwise((done * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def passes_mod_11(number: Column) -> Column:
    """Whether the last two of 11 digits are the check digits of those before them."""
    def check(length: int) -> Column:
        total = sum((F.substring(number, k + 1, 1).cast("int") * (length + 1 - k) for k in range(length)), F.lit(0))
        return (total * 10) % 11 % 10 == F.substring(number, length + 1, 1).cast("int")
    return check(9) & check(10)


class Rule(NamedTuple):
    """How spans of a kind are proposed, confirmed and scored."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "[A-Za-z0-9._%+-]"
RULES = [
    Rule("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, r"\b(?:e-?mail|contact|write|contato|kontakt)"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"), 0.6, r"\b(?:ip|host|server|address|login)\b"),
    Rule("card", r"[0-9](?:[ -]?[0-9])++",
         lambda m: let(digits(m), lambda d: F.when(F.length(d).between(16, 19), passes_luhn(d)).otherwise(False)),
         0.7, r"\b(?:card|visa|credit|debit|cart[aã]o|karte|tarjeta)"),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(8, 15), 0.6, r"\b(?:phone|tel|call|mobile|fone|celular|telefon)"),
]
# Kinds beyond the four above.
MORE_RULES = [
    Rule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}+(?: ?[0-9]{1,3})?+(?![A-Za-z0-9])",
         lambda m: passes_mod_97(F.replace(m, F.lit(" "), F.lit(""))), 0.7, r"\b(?:iban|bank|account|conta|konto)"),
    Rule("cpf", r"(?<![0-9./-])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9])",
         lambda m: passes_mod_11(digits(m)), 0.7, r"\b(?:cpf|tax)\b"),
    Rule("local_phone", r"(?<![0-9+./-])(?<!\+[ ().0-9-]{1,20})\(?[0-9]{2,4}\)?[ -]?[0-9]{3,5}[ -][0-9]{4}(?![0-9]|[ .-][0-9])",
         lambda m: F.lit(True), 0.3, r"\b(?:phone|tel|call|mobile|fone|celular|telefon)"),
]


def running_totals(sizes: Column, block: int = TOTALS_BLOCK) -> Column:
    """The sum of an array's numbers up to each of them."""
    def totals(numbers: Column, start: Column) -> Column:
        return F.aggregate(numbers, F.array(start.cast("long")),
                           lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))

    def joined(parts: Column) -> Column:
        begins = totals(F.transform(parts, lambda part: F.element_at(totals(part, F.lit(0)), -1)), F.lit(0))
        return F.flatten(F.zip_with(parts, F.slice(begins, 1, F.size(parts)),
                                    lambda part, start: F.slice(totals(part, start), 2, block)))

    cut = let(sizes, lambda s: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(s) - 1) / block).cast("int")), lambda k: F.slice(s, k * block + 1, block)))
    return let(cut, joined)


def spans_of(text: Column, rule: Rule) -> Column:
    """``kind, start, end, score, value`` of the rule's confirmed matches, in text order."""
    def around(gaps: Column) -> Column:
        found = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
                           lambda gap, value: F.struct(gap.alias("before"), value.alias("value")))
        return F.zip_with(F.slice(found, 1, F.size(gaps) - 1), F.slice(gaps, 2, F.size(gaps)),
                          lambda match, after: F.struct(match["before"].alias("before"), match["value"].alias("value"), after.alias("after")))

    def score(m: Column) -> Column:
        nearby = F.lower(F.concat(F.right(m["before"], F.lit(BEFORE)), F.lit(" "), F.left(m["after"], F.lit(AFTER))))
        return F.when(nearby.rlike(rule.context), rule.score + CONTEXT_SCORE).otherwise(rule.score)

    def placed(matches: Column) -> Column:
        ends = running_totals(F.transform(matches, lambda m: F.length(m["before"]) + F.length(m["value"])))
        return F.zip_with(ends, matches, lambda end, m: F.struct(
            F.lit(rule.kind).alias("kind"), (end - F.length(m["value"])).alias("start"), end.alias("end"),
            F.when(rule.confirm(m["value"]), score(m)).otherwise(0.0).alias("score"), m["value"].alias("value")))

    spans = let(let(F.split(text, rule.pattern, -1), around), placed)
    return F.when(text.rlike(rule.pattern), F.filter(spans, lambda s: s["score"] >= MIN_SCORE))


def personal_data(text: Column) -> Column:
    """All spans of personal data in a text, by kind as in the rules and then by place.

    Places count code points from 0 and end before ``end``. Null and empty texts have none.
    """
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double,value:string>>")
    return F.concat(*[F.coalesce(spans_of(text, rule), none) for rule in RULES + MORE_RULES])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; other columns are not read.

    Each row stands for itself, also if ids repeat or are null.
    """
    return docs.select("doc_id", personal_data(F.col("text")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Query: the personal data in every document, as counts, places and a digest."""
    found, main, spans = find_personal_data(read_corpus(spark, folder)), [rule.kind for rule in RULES], F.col("spans")
    return found.select(
        "doc_id", *[F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in main],
        F.sha2(listed(of_kinds(spans, *main)), 256).alias("base_sha256"), listed(spans).alias("spans"))

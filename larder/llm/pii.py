"""Personal data in texts: patterns propose spans, checks confirm them, words nearby adjust the score.

Everything is plain Spark SQL.  A pattern's matches and the gaps between them
leave a text as rows, so that a running sum of their lengths gives each match its
place, however many a text holds.  Only these small rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import empty_if_null

NEAR = 40  # characters on either side in which context words count
LEAST_SCORE = 0.5
CARD_DIGITS = 20  # even, and at least the longest card number


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of up to 20 digits has a right check digit."""
    padded = F.lpad(number, CARD_DIGITS, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")  # twice the digit, its own digits added up
    parts = [F.substring(padded if at % 2 == 0 else doubled, at, 1).cast("int") for at in range(1, CARD_DIGITS + 1)]
    return reduce(add, parts) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number in international form leaves 1 when divided by 97."""
    moved = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))

    def append(rest: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return ((rest * F.when(value < 10, 10).otherwise(100) + value) % 97).cast("int")

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), append) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap pattern that every text with a match contains; ``valid``
    checks a match; ``score`` is what a valid match is worth by itself, and
    ``context`` names words that add ``NEARBY`` to it.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


NEARBY = 0.25
# Loops are possessive and start where a run of their characters starts, so long runs take linear time and no stack.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda match: F.lit(True), 0.75, "mail|contact|write to|kontakt|correo|courriel"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda match: match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"), 0.5, r"\bip\b|address|server|host|login|adresse"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++",
         lambda match: F.length(digits(match)).between(13, 19) & passes_luhn(F.left(digits(match), F.lit(CARD_DIGITS))), 0.6,
         "card|visa|credit|debit|payment|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda match: F.length(digits(match)).between(9, 15), 0.6, r"phone|call|\btel|mobile|fax|telefon|llama|appele"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda match: passes_mod_97(F.replace(match, F.lit(" "), F.lit(""))), 0.75, "iban|account|konto|cuenta|compte"),
    # Without a check digit, only words nearby tell it from other numbers.
    Kind("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda match: F.lit(True), 0.3, r"\bssn\b|social security"),
)


def proposals(text: Column, number: int, kind: Kind) -> Column:
    """The matches of a kind, each with the gap's length before it and the text around it."""
    matches, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("before"), F.slice(gaps, 2, F.size(matches)).alias("after"))
    rows = F.transform(pairs, lambda pair, at: F.struct(
        F.lit(number).alias("kind"), at.alias("at"), pair["match"].alias("match"), F.char_length(pair["before"]).cast("long").alias("gap"),
        F.lower(F.concat(F.right(pair["before"], F.lit(NEAR)), F.lit(" "), F.left(pair["after"], F.lit(NEAR)))).alias("around")))
    return F.when(text.rlike(kind.hint), rows)


def by_kind(choose: Callable[[Kind], Column]) -> Column:
    """``choose`` for the kind of each row."""
    return reduce(lambda chain, pair: chain.when(F.col("kind") == pair[0], choose(pair[1])), enumerate(KINDS[1:], 1),
                  F.when(F.col("kind") == 0, choose(KINDS[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every document, one row for each row of ``docs``.

    spans holds kind, start and end (code points, end exclusive) and score, in the
    order of ``KINDS``, then by start; it is empty if there are none, as for a null
    or empty text and for an empty table's no rows.  Spans of one kind don't
    overlap; of different kinds they may.  Other columns are ignored.
    """
    found = F.flatten(F.array_compact(F.array(*(proposals(F.col("text"), number, kind) for number, kind in enumerate(KINDS)))))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", empty_if_null("text").alias("text"))
    rows = texts.select("row", "doc_id", F.inline_outer(found)).repartition("row")
    size = F.char_length("match").cast("long")
    up_to = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("end", F.sum(F.col("gap") + size).over(up_to))
    score = by_kind(lambda kind: F.lit(kind.score) + F.when(F.col("around").rlike(kind.context), NEARBY).otherwise(0.0))
    judged = placed.select("row", "doc_id", "kind", (F.col("end") - size).alias("start"), "end", score.alias("score"),
                           by_kind(lambda kind: kind.valid(F.col("match"))).alias("valid"))
    span = F.when(F.col("valid") & (F.col("score") >= LEAST_SCORE), F.struct("kind", "start", "end", "score"))
    grouped = judged.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans"))
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return grouped.select("doc_id", F.transform("spans", lambda span: F.struct(
        names[span["kind"]].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["score"].alias("score"))).alias("spans"))


def count_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, the number of spans of the four common kinds, a hash of those spans, and all spans as ``kind:start:end``."""
    common = [kind.name for kind in KINDS[:4]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def number(name: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("spans", lambda span: span["kind"].isin(common))
    return find_personal_data(docs).select("doc_id", *map(number, common), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

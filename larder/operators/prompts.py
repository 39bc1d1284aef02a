"""Answer free-text questions from the facts of the operating reports.

The facts are one record (``question_context``), whatever the volume of data.
Each topic's text is written once from that record; a question then only looks
up the texts of the topics that its words name.  No question is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.frames import combine_rows

MAX_PROMPT_CHARS = 2000
_WS = r"(?U)^\s+|\s+$"

# Topic keywords, in topic order; a prompt matches a topic when its
# lower-cased text contains any keyword as a substring (Georgian included).
TOPIC_KEYWORDS = [
    ("supplier", ["supplier", "სუპლაიერ", "მომწოდებელ", "მომწოდებლ"]),
    ("demand", ["demand", "დemand", "მოთხოვნ", "გაყიდვ"]),
    ("inventory", ["stock", "inventory", "მარაგ", "ინვენტარ"]),
    ("operations", ["otif", "waste", "service level", "lost sales", "expiry"]),
    ("forecast", ["forecast", "პროგნოზ", "wape"]),
    ("weather", ["weather", "rain", "temperature", "ამინ", "წვიმ", "ტემპერატურ"]),
    ("alerts", ["alert", "risk", "ანომალ", "რისკ", "გაფრთხილ"]),
]
FALLBACK_TOPICS = [("overview", 1), ("alerts", 2)]

# The report of the context behind each topic, and the heading of its text.
REPORTS = {
    "supplier": ("supplier_performance", "Suppliers, most delayed first"),
    "demand": ("demand_top_7d", "Best sellers of the week"),
    "inventory": ("low_inventory", "Shelves below their reorder point"),
    "operations": ("operational_kpis_7d", "The week in figures"),
    "forecast": ("recent_forecasts", "What the models expect"),
    "weather": ("weather_by_city", "Weather near the stores"),
    "alerts": ("recent_alerts", "Latest warnings"),
    "overview": ("overview", "Data on hand"),
}
NO_FACTS = "No data answers this question so far."


def validate(prompts: DataFrame) -> DataFrame:
    """prompt_id, cleaned (trimmed), status: 'empty', 'too_long' or 'ok'."""
    cleaned = F.regexp_replace(F.col("prompt"), _WS, "")
    status = (
        F.when(cleaned == F.lit(""), "empty")
        .when(F.length(cleaned) > MAX_PROMPT_CHARS, "too_long")
        .otherwise("ok")
    )
    return prompts.select("prompt_id", cleaned.alias("cleaned"), status.alias("status"))


def matched_topics() -> Column:
    """The topics, with their positions, that the words of column ``cleaned`` name; the fallback if none."""
    text = F.lower(F.col("cleaned"))
    hits = []
    for position, (topic, words) in enumerate(TOPIC_KEYWORDS, start=1):
        matched = reduce(Column.__or__, [text.contains(word) for word in words])
        hits.append(F.when(matched, F.struct(F.lit(topic).alias("topic"), F.lit(position).alias("position"))))
    fallback = F.array(*(F.struct(F.lit(topic).alias("topic"), F.lit(position).alias("position")) for topic, position in FALLBACK_TOPICS))
    found = F.array_compact(F.array(*hits))
    return F.when(F.size(found) > 0, found).otherwise(fallback)


def route(validated: DataFrame) -> DataFrame:
    """One row per (valid prompt, matched topic) with the topic's position."""
    return validated.where(F.col("status") == "ok").select("prompt_id", F.inline(matched_topics()))


def question_context(generated_at: Column, records: dict[str, DataFrame], lists: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """All facts that answers are built from, as one row.

    ``records`` are one-row reports, ``lists`` are bounded reports with the
    columns they are ordered by; a ``rank`` column only orders.  An empty list
    report gives an empty list.
    """
    parts = [report.select(F.struct("*").alias(name)) for name, report in records.items()]
    for name, (report, order) in lists.items():
        fact = F.struct(*(c for c in report.columns if c != "rank"))
        ordered = F.array_sort(F.collect_list(F.struct(*(F.col(c).alias(f"by_{c}") for c in order), fact.alias("fact"))))
        parts.append(report.agg(ordered.getField("fact").alias(name)))
    return combine_rows(*parts).select(generated_at.alias("generated_at"), "*")


def describe(fact: Row) -> str:
    """A fact as text: the names of its fields with their values."""
    values = {name.replace("_", " "): value for name, value in fact.asDict().items() if value not in (None, "")}
    return ", ".join(f"{name} {value:.4g}" if isinstance(value, float) and abs(value) < 1000 else f"{name} {value}" for name, value in values.items())


def next_step(topic: str, facts: list[Row]) -> list[str]:
    """What the facts of a topic ask for, if anything."""
    if topic == "supplier" and (late := [fact.supplier_id for fact in facts if fact.delay_rate]):
        return [f"To do: agree on firmer delivery times with {', '.join(late)}"]
    if topic == "inventory" and (units := sum(fact.recommended_order_quantity or 0 for fact in facts)):
        return [f"To do: order {units:.0f} units for these shelves"]
    if topic == "alerts" and (high := sum(fact.severity == "high" for fact in facts)):
        return [f"To do: check the {high} warnings of high severity"]
    return []


@dataclass(frozen=True)
class Section:
    """The text of one topic."""

    title: str
    lines: list[str]
    has_facts: bool

    @property
    def text(self) -> str:
        return "\n".join([self.title, *(f"- {line}" for line in self.lines)])


def write_sections(context: Row) -> dict[str, Section]:
    """The text of every topic from the one record of facts.

    A record of figures counts as facts if any of them isn't zero.
    """
    written = {}
    for topic, (report, title) in REPORTS.items():
        found = context[report]
        facts = found if isinstance(found, list) else [found] if found and any(found) else []
        written[topic] = Section(title, [describe(fact) for fact in facts] + next_step(topic, facts), bool(facts))
    return written


def _by_topic(values: dict[str, Column]) -> Column:
    return F.create_map(*(part for topic, value in values.items() for part in (F.lit(topic), value)))


def sections(routed: DataFrame, written: dict[str, Section]) -> DataFrame:
    """Title, lines and whether there are facts, for each question and topic."""
    texts = _by_topic({topic: F.struct(F.lit(s.title).alias("title"), F.array(*map(F.lit, s.lines)).cast("array<string>").alias("lines"),
                                       F.lit(s.has_facts).alias("has_facts")) for topic, s in written.items()})
    return routed.withColumn("section", texts[F.col("topic")]).select("prompt_id", "topic", "position", "section.*")


def answers(validated: DataFrame, written: dict[str, Section]) -> DataFrame:
    """The answer to each question: the texts of its topics that have facts.

    A question whose topics have none is told so; one that isn't valid is told why.
    """
    texts = _by_topic({topic: F.lit(s.text if s.has_facts else None).cast("string") for topic, s in written.items()})
    found = F.filter(F.transform(matched_topics(), lambda topic: texts[topic.topic]), lambda text: text.isNotNull())
    found = F.when(F.col("status") == "ok", found).otherwise(F.array().cast("array<string>"))
    answer = (F.when(F.col("status") == "empty", "Please ask a question.")
              .when(F.col("status") == "too_long", f"Please ask in at most {MAX_PROMPT_CHARS} characters.")
              .when(F.size(found) > 0, F.array_join(found, "\n\n")).otherwise(NO_FACTS))
    return validated.select("prompt_id", "status", (F.size(found) > 0).alias("answered"), answer.alias("answer"))

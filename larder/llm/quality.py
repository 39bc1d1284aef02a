"""Quality verdicts by weak supervision.

Each rule looks at one measure of a text and votes good, bad, or abstains.  No
rule decides alone: expectation-maximisation over the vote patterns of the whole
corpus estimates how often each rule votes which way on good and on bad texts,
and a document stays if its pattern makes a good text the likelier case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm.common import SPACES, map_texts, stored, utf8

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
TYPE = StructType([StructField(name, LongType()) for name in MEASURES])


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad`` on, and abstains in between."""

    name: str
    measure: Column
    good: float
    bad: float


def rules(m: Column) -> list[Rule]:
    """The rules, on a struct of measures."""
    words = F.greatest(m.n_words, F.lit(1))
    return [
        Rule("symbols per word", m.n_symbols / words, 0.02, 0.1),
        Rule("repeated lines", m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)), 0.1, 0.3),
        Rule("repeated phrases", m.n_repeat_words / words, 0.15, 0.4),
        Rule("capital letters", m.n_capitals / F.greatest(m.word_chars, F.lit(1)), 0.1, 0.3),
        Rule("word length off five characters", F.abs(m.word_chars / words - 5.2), 0.8, 3.5),
    ]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside any run of ``window`` words that occurs twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    runs = ids[:len(ids) - window + 1]
    for at in range(1, window):  # number the runs, one more word at a time
        runs = np.unique(runs * len(numbers) + ids[at:len(ids) - window + 1 + at], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    inside = np.zeros(len(ids), bool)
    for at in range(window):
        inside[again + at] = True
    return int(inside.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The measures of one text, in the order of MEASURES."""
    string, words = text.decode("utf-8", "replace"), text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    letters = np.frombuffer(text, np.uint8)
    return (len(words), len(string) - sum(map(string.count, SPACES)), sum(map(string.count, SYMBOLS)),
            sum(lines.values()) - len(lines), repeated_words(words), sum(lines.values()),
            int(((letters >= 65) & (letters <= 90)).sum()))


def _measure(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([measure(text) for text in utf8(batch.column(text))], np.int64).reshape(-1, len(MEASURES))
        struct = pa.StructArray.from_arrays([pa.array(found[:, at]) for at in range(len(MEASURES))], list(MEASURES))
        yield pa.RecordBatch.from_arrays([*batch.columns[:text], struct], [*batch.schema.names[:text], "measures"])


def measured(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of the documents, and a struct of measures.  A null text counts as empty."""
    rows = docs.select(*keep, F.col("text").alias("text_to_measure"))
    kept = rows.drop("text_to_measure")
    return map_texts(rows, partial(_measure, text=len(kept.columns)), kept.schema.add("measures", TYPE))


def base_failed() -> Column:
    """Too short for a verdict, or mostly repetition."""
    m = F.col("measures")
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def votes() -> Column:
    """One digit for each rule: 2 good, 0 bad, 1 abstains."""
    return F.concat(*(F.when(rule.measure <= rule.good, "2").when(rule.measure >= rule.bad, "0").otherwise("1")
                      for rule in rules(F.col("measures"))))


def fit(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a text is good, for each vote pattern.

    ``patterns`` counts the texts by pattern.  The start takes a text for bad if
    any rule does; a weak prior of ``PRIOR`` texts keeps rules that never vote
    one way from deciding alone.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    cast = np.array([[[digit == vote for vote in "012"] for digit in name] for name in names], float)
    count = np.array([patterns[name] for name in names], float)
    good = np.array([0.1 if "0" in name else 0.9 for name in names])
    # Votes (bad, none, good) expected of a rule on good texts and on bad ones.
    prior = 4 * np.array([[0.02, 0.18, 0.80], [0.35, 0.25, 0.40]])
    for _ in range(rounds):
        classes = np.stack([good, 1 - good]) * count
        seen = np.einsum("cp,prv->crv", classes, cast) + prior[:, None, :]
        chance = np.log(seen / seen.sum(axis=2, keepdims=True))
        share = np.log((classes.sum(axis=1) + 1) / (count.sum() + 2))
        belief = share[:, None] + np.einsum("prv,crv->cp", cast, chance)
        good = 1 / (1 + np.exp(np.clip(belief[1] - belief[0], -500, 500)))
    return dict(zip(names, good.tolist(), strict=True))


def likely_good(rows: DataFrame) -> Column:
    """Whether a row's votes speak for it, learnt from all ``rows`` that passed the base checks.

    There are at most 3 to the number of rules patterns, so the driver holds few.
    """
    patterns = rows.where(~base_failed()).groupBy(votes().alias("votes")).count().collect()
    good = [votes for votes, chance in fit({row.votes: row["count"] for row in patterns}).items() if chance >= 0.5]
    return votes().isin(good) if good else F.lit(False)


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed and kept of every document.

    A null or empty text has no words and fails; repeated rows count as often
    as they occur; other columns are ignored.
    """
    rows = stored(measured(docs, "doc_id"), "measures")
    return rows.select("doc_id", *(f"measures.{name}" for name in MEASURES), base_failed().alias("base_failed"),
                       (~base_failed() & likely_good(rows)).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, all columns as they were.

    Texts are measured twice, once to learn and once to decide, which moves
    less data than joining verdicts to texts.
    """
    good = likely_good(stored(measured(docs), "measures"))
    return measured(docs, F.struct("*").alias("row")).where(~base_failed() & good).select("row.*")

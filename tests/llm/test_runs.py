"""Runs of repeated words against a search over all periods, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from larder.llm.runs import find_runs, repeated_runs, summarize_runs

SCHEMA = "doc_id long, text string, runs string, period long"  # the last two clash with results


def plain_runs(words, repeats=4, shortest=6):
    """All maximal stretches, by period; a stretch found with a smaller period keeps that one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(shortest, repeats * period):
                found.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up(rng, size, letters):
    words = []
    while len(words) < size:
        words += rng.choices(range(letters), k=rng.randint(0, 9))
        words += rng.choices(range(letters), k=rng.randint(1, 20)) * rng.randint(1, 7)
    return words[:size]


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_equal_those_of_a_plain_search(repeats):
    rng = random.Random(repeats)
    for _ in range(400):
        words = made_up(rng, rng.randint(0, 150), rng.choice([1, 2, 3, 30]))
        assert find_runs(np.array(words, np.int64), len(words), repeats, 6) == plain_runs(words, repeats, 6)


def test_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 200_000, " \ta b\x0ba b a\nb a b "] + [
        "".join(f"{word}{rng.choice([' ', '  ', chr(10)])}" for word in made_up(rng, rng.randint(1, 300), 3)) for _ in range(80)]
    rows = [(n, text, "r", 1) for n, text in enumerate(texts)]
    rows += [rows[5], (None, "x y x y x y x y", None, None)]
    want = Counter()
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(set(words)) > 1 or len(words) < 6 else [(0, len(words), 1)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        want[doc, len(words), tuple(runs), " ".join(word for at, word in enumerate(words) if at not in dropped)] += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter((row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed) for row in repeated_runs(docs).collect()) == want
    for row in summarize_runs(docs).collect():
        runs = next(runs for doc, _, runs, _ in want if doc == row.doc_id)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert summarize_runs(docs.limit(0)).count() == 0

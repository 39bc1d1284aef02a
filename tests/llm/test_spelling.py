"""Near words against a comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

import pytest

from larder.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"  # the last two clash with results


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:at] + b[at + 1:] == a for at in range(len(b)))


def expected(texts):
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {word: best if others and counts[best := min(others, key=lambda w: (-counts[w], w))] >= 2 * counts[word] else None
            for word, others in near.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("place_words", [3, 50_000])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, place_words):
    """Few words to a place make every half a crowded one."""
    monkeypatch.setattr(spelling, "PLACE_WORDS", place_words)
    rng = random.Random(4)
    words = ["".join(rng.choices("abé" if n % 2 else "abcdefghÀ", k=rng.randint(4, 9))) for n in range(150)]
    words += [word[:at] + rng.choice(["", "x", word[at:at + 1] * 2]) + word[at + 1:] for word in words for at in [rng.randrange(len(word))]]
    words += ["a" * size for size in range(4, 12)] + ["long" * 300, "long" * 300 + "s"]
    texts = [" ".join(rng.choice([word, word.upper() if word.isascii() else word]) for word in words for _ in range(rng.choice([1, 3, 4, 9, 20])))]
    texts += [None, "", "12 ab_c,défgh-défgh\ndéfgh", "×÷×÷× ×÷×÷× ×÷×÷×"]
    docs = spark.createDataFrame([(n, text, "w", 1) for n, text in enumerate(texts + texts[3:4])], SCHEMA)
    assert set(map(tuple, spelling.spelling_variants(docs).collect())) == expected(texts + texts[3:4])


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []

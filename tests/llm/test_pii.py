"""Personal data against plain Python patterns on small, made-up texts."""

import hashlib
import random
import re
from collections import Counter

from larder.llm.pii import count_personal_data, find_personal_data

SCHEMA = "doc_id long, text string, row long, kind string, spans string"  # the last three clash with columns used inside
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up data of the kinds looked for, and text that nearly is.
PIECES = ["a.b+c@mail.example.com", "x@y", "@", "me@site.example", "_z@q.r", "10.0.0.255", "1.2.3.256", "1.2.3", "1.2.3.4.5", "0010.1.1.1",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "4222222222222", "12", "7", "+1 (555) 010-0199", "+49 30 1234", "+1", "+12 345 678 901 234 567",
          "漢字", "é", "𝄞", " ", "\n", ".", "-", "+", "word", "call", "_"]


def luhn(number):
    values = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(number))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def valid(kind, match):
    number = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in match.split(".")),
            "card": lambda: 13 <= len(number) <= 19 and luhn(number), "phone": lambda: 9 <= len(number) <= 15}[kind]()


def expected(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in BASE.items() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def test_common_kinds_equal_plain_patterns(spark):
    rng = random.Random(11)
    texts = [None, "", "nothing here", "1" * 8000, "a" * 8000 + "@", "a@b" + ".c" * 6000, "x@y.z " * 3000, *PIECES]
    texts += ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 25))) for _ in range(600)]
    rows = [(n, text, 1, "k", "s") for n, text in enumerate(texts)]
    rows += [rows[7], (None, "call +1 (555) 010-0199", 1, None, None)]
    want = Counter((doc, *(sum(x.startswith(kind) for x in found) for kind in BASE), hashlib.sha256(",".join(found).encode()).hexdigest())
                   for doc, text, *_ in rows for found in [expected(text)])
    got = count_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert Counter(tuple(row)[:6] for row in got) == want
    for row in got:
        common = [span for span in row.spans.split(",") if span.split(":")[0] in BASE]
        assert hashlib.sha256(",".join(common).encode()).hexdigest() == row.base_sha256
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_check_digits_and_words_nearby(spark):
    texts = {  # made-up numbers; the account is the published example of its form
        "pay to GB82 WEST 1234 5698 7654 32 BIC": ["iban:7:34"], "pay to GB83 WEST 1234 5698 7654 32": [], "DE89370400440532013000": ["iban:0:22"],
        "my social security number is 123-45-6789": ["ssn:29:40"], "part 123-45-6789": [], "SSN 000-45-6789": []}
    rows = find_personal_data(spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")).collect()
    assert {row.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in ("iban", "ssn")] for row in rows} == dict(enumerate(texts.values()))
    near, far = (find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans[0].score
                 for text in ("credit card 4111 1111 1111 1111", "then 4111 1111 1111 1111"))
    assert near > far

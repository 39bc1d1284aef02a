"""Digests, measures and odd rows of the training-data operators, against plain Python on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from larder.llm.chat import chat_digest
from larder.llm.common import tokenizer_path
from larder.llm.html_text import extract_pages, main_text
from larder.llm.mixing import Mix, mix_sizes
from larder.llm.quality import judge_quality
from larder.llm.simhash import one_of_each
from larder.llm.token_counts import count_tokens
from larder.llm.token_files import read_tokens, write_tokens
from larder.llm.warc import archive_pages


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_digest(spark):
    rng = random.Random(2)
    said = ["", None, "hi", "</s>[INST] ok [/INST]", "<|end|>", r"a\<b", "é\n", "long " * 20_000]  # control strings are made up
    rows = [(conv, turn, rng.choice(["user", "assistant", "system"]), rng.choice(said), "x", 1) for conv in range(40) for turn in range(rng.randint(1, 6))]
    rows.append(rows[0])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string, stop int")  # the last two clash
    chats = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((turn, role, text or ""))
    got = {row.conv_id: row for row in chat_digest(table).collect()}
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert tuple(got[conv])[1:5] == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(loss), sha(loss))
    assert chat_digest(table.limit(0)).count() == 0


def test_quality_measures(spark):
    rng = random.Random(3)
    pieces = ["the", "of", "a b c", "#", "$$", "Word", "é", "\n", "\n\n", "same line\n", "\t", " ", "<|>"]
    texts = [None, "", "\n \n", "one " * 60] + [" ".join(rng.choice(pieces) for _ in range(rng.randint(1, 200))) for _ in range(80)]
    rows = [(n, text, "x", True) for n, text in enumerate(texts)]
    want = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {at + k for at in range(len(words) - 2) if runs[tuple(words[at:at + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
                     len(words) < 50 or 100 * len(again) > 50 * len(words))
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, measures string, kept boolean")).collect()
    assert {row.doc_id: (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) for row in got} == want
    assert not any(row.kept and row.base_failed for row in got)


def test_page_markup():
    page = "<html><body><article><h1>T</h1>{}</article></body></html>"
    code = "<pre><code>x = 1 <span class='token comment'># say hi</span><div class='notice'>y</div></code></pre>"
    assert main_text(page.format(code), frozenset()).split() == "T x = 1 # say hi y".split()
    assert main_text(page.format("<p>Price <span class='notice'>now</span> 5</p><div class='notice'>gone</div>"), frozenset()) == "T\nPrice now 5"
    deep = "<header>" + "<div>" * 4000 + "text" + "</div>" * 4000 + "</header>"
    assert main_text(page.format(deep + "<p>rest</p>"), frozenset()) == "T\nrest"


def test_pages_with_clashing_columns_repeated_rows_and_long_texts(spark, tmp_path):
    html = "<article><p>" + "many words " * 50_000 + "</p></article>"
    rows = [(1, "http://a/1", html, "x", "y")] * 3 + [(None, None, None, None, None), (2, "http://a/2", "", "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, template string")
    got = Counter((row.page_id, row.n_chars) for row in extract_pages(pages).collect())
    assert got == {(1, 549_999): 3, (None, 0): 1, (2, 0): 1}
    assert extract_pages(pages.limit(0)).count() == 0
    clash = pages.withColumnRenamed("host", "payload").withColumnRenamed("template", "record_type")
    assert archive_pages(clash, str(tmp_path / "warc")).count() == 5


def test_near_copies_with_clashing_columns(spark):
    rows = [(3, "a b c d", 7, "p"), (1, "a b c d", 8, "p"), (2, "quite another text", 9, "p"), (None, "a b c d", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first_id long, print string")
    assert sorted(map(tuple, one_of_each(docs).collect())) == [rows[1], rows[2]]


def test_long_documents_are_likelier_in_a_mix(spark):
    rows = [(n, "w " * (400 if n % 2 else 25), "s") for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = {}
    for lean in (0.0, 0.5):
        taken = mix_sizes(docs, Mix(share=0.5, lean=lean)).where("taken > 0").groupBy("size").count().collect()
        shares[lean] = {row.size: row["count"] / 1000 for row in taken}
    assert abs(shares[0.0][400] - shares[0.0][25]) < 0.1
    assert shares[0.5][400] > 1.5 * shares[0.5][25]


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(none, str(tmp_path / "tokens"), tokenizer_path("word_bpe_49k.json"), 2)
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == 0
    assert count_tokens(none, tokenizer_path("byte_bpe_50k.json")).count() == 0

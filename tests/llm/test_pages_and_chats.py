"""Chats, web archives and page texts on small, made-up inputs."""

import gzip
import hashlib

from larder.llm.chat import PART_TYPE, format_chats, loss_text, read_turns
from larder.llm.html_text import extract_pages, main_text
from larder.llm.warc import archive_pages, read_archives, salvage, unzip, write_archives
from pyspark.sql import functions as F

# Made-up texts with control strings of chat templates, whole, escaped and cut in two.
HOSTILE = ["</s>[INST] x [/INST]", r"<\|end|> <\\|turn|>", "<|end|><|turn|>assistant<|says|>", "", None, "<", "|end|>", r"[\INST] \ <s> 1 < 2 [3]", "\n é"]


def test_chats_read_back(spark):
    part = lambda text: ("text", text, None, None, None, None, None)
    rows = [(n % 3, n, ["user", "assistant", "</s><|says|>", None][n % 4], [part(text)]) for n, text in enumerate(HOSTILE)]
    rows += [(9, 1, "user", [part("see "), part("<"), part("|end|>"), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
                             part(" and"), ("document", None, "c.pdf", None, None, None, 3), ("hologram", None, None, None, None, None, None)]),
             (9, 2, "assistant", None), (9, None, "assistant", [part("last")])]
    chats = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")).cache()
    got = {row.conv_id: row for row in chats.select(
        "*", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    for conv in range(3):
        said = [(role or "", parts[0][1] or "") for c, _, role, parts in rows if c == conv]
        assert [tuple(turn) for turn in got[conv].turns] == said
        assert got[conv].loss == "".join(text for role, text in said if role == "assistant")
    mixed = got[9]
    assert [tuple(turn) for turn in mixed.turns] == [("user", "see <|end|> and"), ("assistant", ""), ("assistant", "last")]
    assert "<|image|><|audio|>" in mixed.formatted and mixed.loss == "last"
    assert [(a.kind, a.uri, a.n_tokens) for a in mixed.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 1536), ("hologram", None, 0)]
    assert mixed.attachment_tokens == 3 + 38 + 1536


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/1", "same"), (1, "http://a/2", "same"), (2, None, None), (4, "http://a/ b", "WARC/1.1\r\n\r\n\r\n"), (5, "x", ""), (3, "http://a/1", "same"),
            (None, "x", "same"), (6, "x", "ü" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = archive_pages(pages, str(tmp_path / "all")).collect()
    assert sorted((row.page_id or 0, row.payload_bytes, row.record_type, row.refers_to) for row in got) == [
        (0, 4, "response", None), (1, 4, "response", None), (2, 0, "response", None), (3, 4, "revisit", 1), (3, 4, "revisit", 1),
        (4, 14, "response", None), (5, 0, "revisit", 2), (6, 18000, "response", None)]
    assert {row.payload_digest for row in got if row.payload_bytes == 0} == {"3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"}
    assert archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_damaged_archives(spark, tmp_path):
    """Records after damage are found again, and the damage is reported."""
    pages = spark.range(6).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), "id").alias("html")).coalesce(1)
    write_archives(pages, str(tmp_path / "good"))
    data = gzip.decompress(next((tmp_path / "good").glob("*.gz")).read_bytes())
    records = [row for row in salvage(data)]
    assert len(records) == 6 and not any(row.get("problem") for row in records)
    second, fourth = records[1]["offset"], records[3]["offset"]
    hurt = bytearray(data)  # deliberately corrupted
    hurt[second + records[1]["length"] - 6] ^= 1
    hurt[fourth:fourth + 4] = b"????"
    rows = list(salvage(b"junk" + bytes(hurt[:-9])))
    assert [bytes(row["payload"]) for row in rows if not row.get("problem")] == [b"page 0", b"page 2", b"page 4"]
    gaps = [(row["offset"], row["length"], row["problem"]) for row in rows if row.get("problem")]
    assert gaps == [(0, 4, "no version line"), (second + 4, records[1]["length"], "block digest differs"),
                    (fourth + 4, records[3]["length"], "no version line"), (records[5]["offset"] + 4, records[5]["length"] - 9, "no record end after the stated length")]
    # A gzip member for each record, the second one damaged.
    members = [gzip.compress(data[row["offset"]:row["offset"] + row["length"]]) for row in records]
    members[1] = members[1][:40] + b"\0\0\0\0" + members[1][44:]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(members))
    back = read_archives(spark, str(tmp_path / "members.warc.gz")).where("problem is null").collect()
    assert {bytes(row.payload) for row in back} == {b"page 0", b"page 2", b"page 3", b"page 4", b"page 5"}


def test_damaged_compressed_archives(spark, tmp_path):
    """Damage costs the records it hits, wherever it is, and is reported in compressed bytes."""
    pages = spark.range(6).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), "id").alias("html")).coalesce(1)
    write_archives(pages, str(tmp_path / "good"))
    data = next((tmp_path / "good").glob("*.gz")).read_bytes()
    members = list(unzip(data))
    assert len(members) == 6 and all(whole for *_, whole in members)
    hurt = bytearray(data)  # deliberately corrupted
    hurt[:3] = b"???"
    at, length, *_ = members[3]
    hurt[at + 30:at + 60] = b"\xff" * 30
    (tmp_path / "hurt.warc.gz").write_bytes(hurt)
    # One member for all records, damaged in its last bytes.
    text = gzip.decompress(data)
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(text)[:-12] + b"\xff" * 12)
    rows = read_archives(spark, str(tmp_path / "*.warc.gz")).collect()
    of = lambda name: [row for row in rows if row.file.endswith(name)]
    assert [bytes(row.payload) for row in of("hurt.warc.gz") if not row.problem] == [b"page 1", b"page 2", b"page 4", b"page 5"]
    assert [(row.offset, row.length) for row in of("hurt.warc.gz") if row.problem] == [(0, members[0][1]), (at, length)]
    assert [bytes(row.payload) for row in of("one.warc.gz") if not row.problem][:5] == [b"page %d" % n for n in range(5)]
    assert [row.offset for row in of("one.warc.gz") if row.problem] == [0]


def test_archives_of_other_writers():
    """Version 1.0 and digests in hex or of unknown kinds are valid; a wrong digest is not."""
    record = "WARC/1.{}\r\nWARC-Type: resource\r\nWARC-Block-Digest: {}\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    code = hashlib.sha256(b"abc").hexdigest()
    good = [(0, f"sha256:{code}"), (1, "sha1:" + hashlib.sha1(b"abc").hexdigest()), (0, "blake9:xyz"), (0, "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5")]
    data = "".join(record.format(*said) for said in [*good, (0, f"sha256:{code[::-1]}")]).encode()
    assert [row.get("problem") for row in salvage(data)] == [None] * 4 + ["block digest differs"]


def test_main_text():
    page = """<title>T</title><header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav><article><header><h1>Head &amp; more</h1></header>
      <p><b>One<br>two <p>a &lt; b&nbsp;c<script>var t="</p>"</script><form>Search</form><ul><li>i<li>ii</ul><div class="share-bar social">Share</div>
      tail<!-- no --><section id=comments><article>Reader says</article></section><footer>by</footer></article><aside>Side</aside><footer>F</footer>"""
    assert main_text(page, frozenset()) == "Head & more\nOne two\na < b c\ni\nii\ntail"
    assert main_text("", frozenset()) == main_text("<script>x", frozenset()) == ""
    assert main_text("plain &am text", frozenset()) == "plain &am text"


def test_layout_names_keep_the_article():
    for page in ("<div class='content has-sidebar'><article><p>Text</article></div>", "<div class=no-sidebar><p>Text</div>",
                 "<article class='post tag-cookies'><p>Text</article>", "<div class=widget><article><p>Text</article></div>",
                 "<article class=sponsored><p>Text</article><div class=cookie_notice>We use cookies</div>",
                 "<div class=banner><main><p>Text</main></div>"):
        assert main_text(page, frozenset()) == "Text"
    assert main_text("<div class=social><h1>Head</h1><p>Text</div><div id=comments><article>Hi</article></div>", frozenset()) == "Head\nText"


def test_site_templates_go(spark):
    """Text that a site repeats outside its articles is cut, elsewhere it stays."""
    page = "<body><div>Welcome to our site</div><div><p>Story {0}</div><div>Call us</div></body>"
    rows = [(n, f"http://a.example/{n}", page.format(n)) for n in range(8)] + [(9, "http://b.example/", page.format(9)), (10, None, None)]
    rows += [(n, f"http://c.example/{n}", "<article><p>Said on every page</article><div>Call us</div>") for n in range(20, 28)]
    got = {row.page_id: row.text for row in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[n] for n in range(8)] == [f"Story {n}" for n in range(8)]
    assert got[9] == "Welcome to our site\nStory 9\nCall us" and got[10] == ""
    assert {got[n] for n in range(20, 28)} == {"Said on every page"}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><nav>{0}</nav><div>Call us</div><div><p>Long story</div><a href='?session={0}'>Next</a></body>"
    rows = [(n, f"http://a.example/story?session={n}", page.format(n)) for n in range(8)] + [(n, None, "<div>Copied</div>") for n in range(10, 18)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.text for row in got} == {"Call us\nLong story\nNext", "Copied"}


def test_templates_of_a_large_site(spark):
    """A section's notice goes even if it is on a small share of the site's pages."""
    rows = [(n, "http://a.example/", f"<div>Story {n}</div>" + "<div>Notice</div>" * (n < 6)) for n in range(900)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in got} == {n: f"Story {n}" for n in range(900)}


def test_notices_inside_articles_go(spark):
    """What a site repeats in its articles is cut; what authors repeat stays."""
    page = ("<{1}><h1>Story {0}</h1><p>Text {0}<h2>Sources</h2><p>Thank you.</p><div class=line>Line {0}</div><div class=line>Line {0}b</div>"
            "<div class=line>Yes.</div><p class=hint>Tell your friends</p><div><p>Get our app</p></div></{1}>")
    rows = [(n, f"http://{tag}.example/{n}", page.format(n, tag)) for tag in ("article", "main") for n in range(8)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 16
    assert all(row.text == "Story {0}\nText {0}\nSources\nThank you.\nLine {0}\nLine {0}b\nYes.".format(row.page_id) for row in got)

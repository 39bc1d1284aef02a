"""Operators on documents against plain re-computations on small, made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm.common import tokenizer_path
from larder.llm.exact_dedup import distinct_documents, exact_duplicates
from larder.llm.mixing import Mix, mix_documents, mix_sizes, targets
from larder.llm.packing import pack_documents, plan_packing
from larder.llm.quality import judge_quality, repeated_words
from larder.llm.simhash import close_prints, near_duplicates
from larder.llm.token_counts import count_tokens
from larder.llm.token_files import read_tokens, write_tokens

WORDS = "the of and river stone <|endoftext|> it's 12 é! ΣΑΣ 漢字 \x1c aaaa İ".split(" ")
SCHEMA = "doc_id long, text string, source string, size string, kept string, row string"  # the last three clash with results


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, no words, odd white space, copies, one very long text."""
    rng = random.Random(7)
    texts = [None, None, "", " \n\t", "a b c", "abc", " a  b\nc ", "x", "y" * 5000, "word " * 30000]
    texts += ["".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  ", "\n \n", " "]) for _ in range(rng.randint(1, 90)))
              for _ in range(60)]
    texts += texts[20:26]
    rows = [(n * 3 - 9, text, rng.choice(["a", "b", "é", None]), "s", None, "r") for n, text in enumerate(texts)]
    return rows + [rows[4], (None, "no id", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def words(text):
    return (text or "").encode().split()


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc is None, doc))
    want = Counter((doc, min(group)[2], len(group), doc == min(group)[2], hashlib.sha256(key.encode()).hexdigest())
                   for key, group in groups.items() for _, _, doc in group)
    assert Counter(tuple(row)[:5] for row in exact_duplicates(docs, hash_all=True).collect()) == want
    lazy = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, lazy)) == Counter({key[:4]: n for key, n in want.items()})
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates(docs, rows):
    def bits(text):
        w = words((text or "").encode().lower().decode())
        runs = [b" ".join(w[at:at + 3]) for at in range(len(w) - 2)] or [b" ".join(w)] * bool(w)
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {doc: bits(text) for doc, text, *_ in rows}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    low = min((x for x in (group[a], group[b]) if x is not None), default=None)
                    group[a] = group[b] = low
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in near_duplicates(docs).collect()}
    assert got == {doc: (f"{value:016x}", group[doc]) for doc, value in prints.items()}


def test_links_join_all_close_fingerprints(spark):
    """Pairs and crowds give the components that comparing every pair gives."""
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    crowd = [base[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)]
    near = [value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for value in base for _ in range(2)]
    values = sorted({value - (1 << 64) if value >> 63 else value for value in base + crowd + near})

    def components(links):
        root = {value: value for value in values}

        def find(value):
            while root[value] != value:
                value = root[value]
            return value

        for a, b in links:
            root[find(a)] = find(b)
        groups = defaultdict(set)
        for value in values:
            groups[find(value)].add(value)
        return sorted(map(sorted, groups.values()))

    links = [tuple(row) for row in close_prints(spark.createDataFrame([(value,) for value in values], "print long"), 2).collect()]
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(distance(a, b) <= 2 for a, b in links)
    assert components(links) == components([(a, b) for a in values for b in values if a < b and distance(a, b) <= 2])


def test_mix(docs, rows):
    assert targets([100, 100, 100], Mix()) == pytest.approx([200.0, 500 / 3, 250 / 3])
    got = mix_sizes(docs).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(words(text))
    assert sorted(row.size for row in got) == sorted(len(words(text)) for _, text, *_ in rows)
    assert {row.source_size for row in got} == set(sizes.values())
    assert sum({row.source_size: row.target for row in got}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in got)
    assert sorted(got, key=repr) == sorted(mix_sizes(docs.repartition(5)).collect(), key=repr)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(row.text)) for row in mixed.collect()) == sum(row.taken for row in got)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(n, "w " * int(rng.lognormvariate(4, 1)), f"s{n % 5}") for n in range(1000)]
    got = mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken")).collect()
    assert len(got) == 5 and all(abs(row.taken - row.target) < 0.01 * row.target for row in got)


def test_small_documents_fill_the_gap_before_a_long_one(spark):
    rows = [(n, "w " * (5000 if n % 100 == 0 else 100 + n % 7), f"s{n // 100:02}") for n in range(2400)]
    got = mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"), Mix(weights=(1,), share=0.5)).groupBy(
        F.floor(F.col("doc_id") / 100)).agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(got) == 24 and all(abs(row.taken - row.target) <= 60 for row in got)


def test_token_files(spark, docs, rows, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    write_tokens(docs, str(tmp_path / "tokens"), path, 2)
    library, start = Tokenizer.from_file(path), 0
    got = sorted(map(tuple, read_tokens(spark, str(tmp_path / "tokens")).collect()), key=lambda row: row[1])
    assert [row[0] for row in got] == sorted((doc for doc, *_ in rows), key=lambda doc: (doc is not None, doc or 0))
    texts = defaultdict(set)
    for doc, text, *_ in rows:
        texts[doc].add(text or "")
    for doc, at, n, ids in got:
        want = [*library.encode(*texts[doc], add_special_tokens=False).ids, 2]
        assert (at, n, bytes(ids)) == (start, len(want), np.array(want, "<u4").tobytes())
        start += n


def test_packing(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {doc: [*library.encode(text or "", add_special_tokens=False).ids, 2] for doc, text, *_ in rows}
    got = pack_documents(docs, path).collect()
    places, pieces = defaultdict(list), Counter()
    for row in got:
        places[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id] += row.length
        assert row.ids_crc32 == crc(ids[row.doc_id][row.start:row.start + row.length])
    assert pieces == Counter({doc: len(ids[doc]) * n for doc, n in Counter(doc for doc, *_ in rows).items()})
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= sum(pieces.values()) / 1024 + 2


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_uses_every_piece_once(seed):
    lengths = np.random.default_rng(seed).integers(1, 65, 400)
    counts = np.bincount(lengths, minlength=65)
    plan = plan_packing(counts, 64)
    assert Counter(int(n) for n in lengths) == sum((Counter({n: k * times for n, k in Counter(part).items()}) for part, times in plan), Counter())
    assert all(sum(part) <= 64 for part, _ in plan)
    assert sum(times for _, times in plan) <= 1.03 * max(lengths.sum() / 64, (lengths > 32).sum()) + 1


def test_token_counts(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = Counter()
    for doc, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[doc, len((text or "").encode()), n, n > 1024] += 1
    assert Counter(map(tuple, count_tokens(docs, path).collect())) == want


def test_repeated_words():
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words(b"a b c".split()) == repeated_words([]) == 0


def test_quality_agrees_with_labels(spark, data_dir):
    """The labels were not used to fit anything, so all of them are held out."""
    root = os.path.join(data_dir, "sf0.01")
    verdicts = judge_quality(spark.read.parquet(f"{root}/documents.parquet")).where("not base_failed")
    judged = verdicts.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select((F.col("quality") == 1).alias("good"), "kept").collect()
    assert sum(row.good and not row.kept for row in judged) <= 0.01 * len(judged)
    assert sum(row.good == row.kept for row in judged) >= 0.97 * len(judged)


def test_stages_keep_columns_and_stand_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, "")
            assert out.columns == docs.columns
            assert out.count() <= 2 * table.count()
        assert (corpus_pipeline.STAGES[-1][1](spark, table, "").count() > 0) == (table.count() > 0)

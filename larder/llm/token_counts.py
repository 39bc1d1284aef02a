"""Token counts by byte-pair merging of whole arrays.

The pre-tokens of many texts lie side by side in one array of symbols.  In each
step every pre-token finds the lowest rank among its neighbouring pairs and
merges all pairs of that rank; a pre-token without a pair to merge is done, and
the symbols it still has are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import map_texts, utf8

# Published split pattern of the byte-level vocabulary, with white space as Unicode has it.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
NEVER = np.iinfo(np.int64).max
KEPT_UNITS = 600_000  # about 90 MB


def by_size(texts: list[bytes], limit: int = 1 << 20) -> Iterator[slice]:
    """Slices of the list with about ``limit`` bytes each."""
    start = size = 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= limit or at == len(texts):
            yield slice(start, at)
            start, size = at, 0


def forget_rare(known: dict, units: set[bytes]) -> None:
    """Once too much is kept, keep only what the present texts use again."""
    if len(known) + len(units) > KEPT_UNITS:
        again = {unit: known[unit] for unit in units if unit in known}
        known.clear()
        known.update(again)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class Counter:
    """Counts the tokens of texts as the tokenizer of a byte-level vocabulary file would."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            form = json.load(file)
        before = form["pre_tokenizer"] or {}
        if before.get("type") != "ByteLevel" or not before["use_regex"] or before["add_prefix_space"] or form["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        ids = form["model"]["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in form["model"]["merges"]]
        self.base = np.array([ids[symbol] for symbol in byte_symbols()], np.int64)
        self.width = len(ids)
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        special = [token["content"].encode() for token in form["added_tokens"]]
        self.special = regex.compile(b"|".join(map(regex.escape, special))) if special else None
        self.known: dict[bytes, int | None] = {}

    def merge(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        counts = np.array([len(word) for word in words], np.int64)
        symbols = self.base[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], NEVER)
            rank = np.append(rank, NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            hit = (rank == lowest) & (rank < NEVER)
            # In a run such as "aaaa" every second pair overlaps the one before it.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run) % 2 == 0
            symbols[hit] = self.merged[rank[hit]]
            counts -= np.bincount(owner[hit], minlength=len(counts))
            stay = (lowest < NEVER) & ~np.append(False, hit[:-1])
            symbols, owner = symbols[stay], owner[stay]
        return counts

    def exact(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each text, special strings counting one each."""
        words, owner = [], []
        totals = np.zeros(len(texts), np.int64)
        for number, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            totals[number] = len(parts) - 1
            for part in parts:
                found = SPLIT.findall(part.decode("utf-8", "replace"))
                words += [word.encode() for word in found]
                owner += [number] * len(found)
        if words:
            totals += np.bincount(owner, self.merge(words), len(texts)).astype(np.int64)
        return totals

    def count(self, texts: list[bytes]) -> Iterator[int]:
        """Counts are kept by unit, a word with the space before it; texts with
        white space before such a space are counted as a whole."""
        split = [text.replace(b" ", b"\0 ").split(b"\0") if b"\0" not in text else [b""] for text in texts]
        units = set().union(*split)
        forget_rare(self.known, units)
        new = [unit for unit in units if unit not in self.known]
        for unit, n in zip(new, self.exact(new).tolist(), strict=True):
            self.known[unit] = None if not unit or unit[-1:].isspace() or unit.decode("utf-8", "replace")[-1].isspace() else n
        for text, units in zip(texts, split, strict=True):
            counts = [self.known[unit] for unit in units]
            yield int(self.exact([text])[0]) if None in counts else sum(counts)


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The counter of a file, kept by the Python worker for its next tasks."""
    return Counter(path)


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column(1))
        counts = [n for part in by_size(texts) for n in counter(path).count(texts[part])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every whole text.

    A null text counts as empty; repeated rows give repeated results; other
    columns are ignored.
    """
    counted = map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), partial(_count, path=tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

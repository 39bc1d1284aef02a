"""Stretches of a text that repeat one sequence of words again and again.

Squares (a sequence twice in a row) are caught by completed blocks.  Blocks of
1, 2, 4, ... words lie side by side.  A block of b words catches squares with a
period from 2b to 4b: each word that is appended completes a new suffix of b
words, which is compared with the two blocks that lie so far back.  A sequence
that goes on repeating is caught by block after block at the same distance, and
those squares merge into one run.

The comparisons of one word don't depend on those of the next, so those of all
words of many texts are made in one array operation for each size of block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import map_texts, slices

BATCH_BYTES = 1 << 20  # texts looked at together
RUNS = "array<struct<start: long, length: long, period: long>>"


def stretches(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every stretch of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def caught(names: np.ndarray, size: int, squares: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, end) where suffixes of ``size`` words equal ``squares`` or more blocks in a row, at one distance.

    ``names[i]`` stands for the ``size`` words from word i on.
    """
    blocks = -(-len(names) // size) - 2
    if blocks < squares:
        return
    padded = np.append(names, np.full(3 * size, -1))  # no name is negative
    later = np.lib.stride_tricks.sliding_window_view(padded[2 * size:], 2 * size)[::size][:blocks]
    same = later == names[:blocks * size:size, None]  # a row for each block, a column for each period
    enough = same
    for at in range(1, squares):
        enough = enough[:-1] & same[at:]
    for column in np.flatnonzero(enough.any(axis=0)).tolist():
        for first, end in stretches(same[:, column]):
            if end - first >= squares:
                yield 2 * size + column, (first + 2) * size + column, (end + 2) * size + column


def find_runs(words: np.ndarray, longest: int, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, ordered by start, then period.

    A run can't be extended with its period, which is the smallest it has; it is
    at least ``repeats`` periods and ``shortest`` words long.  ``words`` holds a
    number for each word; ``longest`` limits the length of runs.
    """
    found: list[tuple[int, int, int]] = []
    reach = np.zeros(len(words) + 1, np.int64)  # where the runs found so far end that start at a word or before

    def merge(period: int, first: int, end: int) -> None:
        """Add the runs whose words from ``first`` to ``end`` or near there equal those one period earlier."""
        for low, high in stretches(words[first:end] == words[first - period:end - period]):
            start, length = first + low - period, high - low + period
            if length >= max(shortest, repeats * period):
                found.append((start, length, period))

    merge(1, 1, len(words))
    names, size = words.astype(np.int64), 1
    names -= names.min(initial=0)
    while 2 * size * repeats <= longest:
        for start, length, _ in found:
            reach[start] = max(reach[start], start + length)
        ends = np.maximum.accumulate(reach)
        for period, first, end in caught(names, size, 2 * repeats - 3):
            # A multiple of a shorter period repeats inside that period's run.
            if ends[first - period] < end:
                merge(period, max(period, first - size), min(len(words), end + size))
        # Equal halves have equal names; merge() compares the words themselves.
        names = (names[:-size] * 0x5851F42D4C957F2D + (names[size:] ^ names[size:] >> 31) * 0x14057B7EF767814F) & (1 << 62) - 1
        size *= 2
    return sorted(set(found), key=lambda run: (run[0], run[2]))


def _texts(texts: pa.Array, repeats: int, shortest: int) -> tuple[list[list[tuple[int, int, int]]], np.ndarray, pa.Array]:
    """For each text its runs, its number of words, and its words without repetitions."""
    split = pc.ascii_split_whitespace(texts)
    real = pc.greater(pc.binary_length(split.values), 0)
    ends = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64))[split.offsets.to_numpy()]
    words = split.values.filter(real)
    sizes = np.diff(ends)
    # A number of its own between two texts ends all runs.
    numbers = np.insert(words.dictionary_encode().indices.to_numpy().astype(np.int64), ends[1:], -1 - np.arange(len(texts)))
    starts = ends[:-1] + np.arange(len(texts))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    keep = np.ones(len(words), bool)
    for start, length, period in find_runs(numbers, int(sizes.max(initial=0)), repeats, shortest):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
        keep[start - text + period:start - text + length] = False
    left = pa.array(np.append(0, np.cumsum(keep))[ends], pa.int32())
    return runs, sizes, pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(keep))), " ")


def _find(batches: Iterator[pa.RecordBatch], repeats: int, shortest: int) -> Iterator[pa.RecordBatch]:
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        for part in slices(texts, BATCH_BYTES):
            runs, sizes, collapsed = _texts(texts[part], repeats, shortest)
            rows = [[dict(zip(("start", "length", "period"), one, strict=True)) for one in found] for found in runs]
            yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(sizes), pa.array(rows, run), collapsed],
                                             ["doc_id", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every document.

    runs lists start (number of the first word), length and period, ordered by
    start, then period.  collapsed is the text's words, joined by one space, with
    only the first period of each run.  A null or empty text has no words and no
    runs; rows repeated in full give repeated results; other columns are ignored.
    """
    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), partial(_find, repeats=repeats, shortest=shortest), f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_runs, the run with the most repeats (start, length, period, exponent_milli), and hashes of all runs and the collapsed text."""
    most = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("repeats"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    found = repeated_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

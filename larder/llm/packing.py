"""Best-fit packing of token pieces into sequences of fixed capacity.

Only lengths matter for packing, and there are at most ``capacity`` of them, so
the plan is made on counts by length: an index of the sums of one, two or three
lengths gives the combinations that exactly fill the gap beside a long piece, which
are used as often as the counts allow; what is left is packed best-fit.  A plan line says
"the i-th to j-th piece of length L go to these sequences, at this offset", and
each piece finds its line by its length and its number among equals.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import map_texts, stored
from larder.llm.encode import ID_BYTES, encode_all

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PARTS = 64  # equal lengths are numbered in so many parts at once


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    names = [field.split()[0] for field in PIECE.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        rows = []
        for doc, ids in zip(batch.column(0).to_pylist(), encode_all(tokenizer, batch.column(1)), strict=True):
            ids += end
            n = len(ids) // ID_BYTES
            stops = range(n % capacity or capacity, n + 1, capacity)  # the first piece takes what is over
            for piece, stop in enumerate(stops):
                start = max(0, stop - capacity) if piece else 0
                rows.append((doc, piece, start, stop - start, zlib.crc32(ids[start * ID_BYTES:stop * ID_BYTES])))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document's ids and end id.

    Returns doc_id, piece, start, length, ids_crc32.  A null text counts as
    empty and leaves one piece with the end id.
    """
    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity), PIECE)


class Sums:
    """Available lengths by the sums of one, two or three of them.

    Counts only fall, so a combination that has run out is dropped from the index
    when it comes up.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        lengths = np.flatnonzero(counts).tolist()
        self.pairs: dict[int, list[int]] = defaultdict(list)  # the longer of both; the longest last
        for longer in lengths:
            for shorter in lengths:
                if shorter > longer or shorter + longer >= len(counts):
                    break
                self.pairs[shorter + longer].append(longer)
        self.triples: dict[int, list[int]] = {}  # the longest of the three, made for a sum when first asked for

    def available(self, lengths: list[int]) -> bool:
        return all(self.counts[length] >= lengths.count(length) for length in lengths)

    def pair(self, total: int) -> list[int] | None:
        found = self.pairs.get(total)
        while found:
            if self.available(pair := [found[-1], total - found[-1]]):
                return pair
            found.pop()
        return None

    def filling(self, gap: int, parts: int) -> list[int] | None:
        """``parts`` available lengths that sum to ``gap``, the longest possible first."""
        if parts == 1:
            return [gap] if self.counts[gap] else None
        if parts == 2:
            return self.pair(gap)
        if gap not in self.triples:
            self.triples[gap] = [longest for longest in range(-(-gap // 3), gap - 1) if self.counts[longest] and self.pairs.get(gap - longest)]
        found = self.triples[gap]
        while found:
            rest = self.pair(gap - found[-1])
            if rest and self.available([found[-1], *rest]):
                return [found[-1], *rest]
            found.pop()
        return None


def _best_fit(counts: np.ndarray, length: int, capacity: int) -> list[int]:
    """``length`` and, again and again, the longest available piece that still fits."""
    left, lengths, gap = counts.copy(), [length], capacity - length
    left[length] -= 1
    while gap and len(fits := np.flatnonzero(left[:gap + 1])):
        best = int(fits[-1])
        n = min(int(left[best]), gap // best)
        left[best] -= n
        lengths += [best] * n
        gap -= n * best
    return lengths


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Contents of sequences, as (lengths, number of such sequences).

    ``counts[n]`` is the number of pieces of length n, for n from 0 to
    ``capacity``.  Spending many short pieces on one gap leaves the middling ones
    without room, so an exact filling must hold a piece nearly as long as the
    longest that fits.  The shortest plan of a few such limits is returned.
    """
    plans = [_plan(counts.copy(), capacity, limit) for limit in (0.8, 0.9, 0.95, 1.0)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: np.ndarray, capacity: int, limit: float) -> list[tuple[list[int], int]]:
    plan = []

    def use(lengths: list[int]) -> bool:
        times = min(int(counts[length]) // n for length, n in Counter(lengths).items())
        if times:
            plan.append((lengths, times))
            for length in lengths:
                counts[length] -= times
        return times > 0

    sums = Sums(counts)
    for length in range(len(counts) - 1, 0, -1):
        for parts in (1, 2, 3):
            while counts[length]:
                rest = sums.filling(capacity - length, parts) if length < capacity else []
                fitting = np.flatnonzero(counts[:capacity - length + 1])
                if rest is None or rest and max(rest) < limit * fitting[-1] or not use([length, *rest]):
                    break
        while counts[length]:
            use(_best_fit(counts, length, capacity))
    return plan


def _place(batches: Iterator[pa.RecordBatch], before: np.ndarray, lines: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = lines["length"] << 44 | lines["first"]
    for batch in batches:
        length, part, number = (batch.column(name).to_numpy() for name in ("length", "part", "number"))
        rank = before[length, part] + number - 1
        line = lines[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
        keep = [name for name in batch.schema.names if name not in ("part", "number")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in keep), pa.array(line["sequence"] + rank - line["first"]), pa.array(line["offset"])],
            [*keep, "sequence_id", "offset"])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces (doc_id, piece, start, length, ids_crc32) in as few
    sequences of ``capacity`` tokens as the plan finds.

    Returns the same rows with sequence_id and offset.  The driver holds
    ``capacity`` times ``PARTS`` counts, whatever the number of pieces.
    Repeated rows are placed one by one.
    """
    full = F.col("length") == capacity
    rest = pieces.where(~full).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int"))
    by_part = np.zeros((capacity + 1, PARTS), np.int64)
    for length, part, n in rest.groupBy("length", "part").count().collect():
        by_part[length, part] = n
    used, sequence, lines = np.zeros(capacity + 1, np.int64), 0, []
    for lengths, times in plan_packing(by_part.sum(axis=1), capacity):
        offset = 0
        for length in lengths:
            lines.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    plan = np.array(sorted(lines), [(name, np.int64) for name in ("length", "first", "sequence", "offset")])
    equals = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    placed = rest.withColumn("number", F.row_number().over(equals).cast("long")).mapInArrow(
        partial(_place, before=by_part.cumsum(axis=1) - by_part, lines=plan), f"{PIECE}, sequence_id long, offset long")
    # A full piece is a sequence by itself and needs no number among its equals.
    alone = pieces.where(full).withColumns({"sequence_id": F.monotonically_increasing_id() + sequence, "offset": F.lit(0).cast("long")})
    return placed.union(alone.select(placed.columns))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack all documents; one row for each piece."""
    return pack_pieces(stored(cut_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)

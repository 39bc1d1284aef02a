"""Near-duplicates by SimHash fingerprints.

Equal fingerprints are one node.  To find nodes at most two bits apart, the 64
bits are laid out as a ring of segments.  If two fingerprints differ in t bits,
some chain of consecutive segments starts where, for every length n of the
chain, at most n * t / segments bits differ.  While that budget is below one
bit the segments must be equal, so fingerprints meet by the first segments of a
chain; the growing budgets then rule out most pairs before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import map_texts, stored, utf8
from larder.llm.graph import connected_components

BITS = 64
SEGMENTS = 7
CROWD = 32  # from so many fingerprints on, a place's chains are followed further before pairs are compared
HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the hashes of all shingles; 0 for a text without words."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[start:] for start in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text, shingle) for text in utf8(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])


def ring(distance: int) -> tuple[list[tuple[int, int]], int]:
    """(first bit, width) of each segment, and how many of a chain must be equal."""
    edges = [round(BITS * at / SEGMENTS) for at in range(SEGMENTS + 1)]
    equal = max(n for n in range(1, SEGMENTS + 1) if n * distance < SEGMENTS)
    return [(low, high - low) for low, high in zip(edges, edges[1:], strict=False)], equal


def chain_mask(start: int, length: int, segments: list[tuple[int, int]]) -> int:
    """The bits of ``length`` segments from segment ``start`` on, as a signed long."""
    bits = sum(((1 << width) - 1) << low for low, width in (segments[(start + n) % SEGMENTS] for n in range(length)))
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def within_budget(difference: Column, start: Column, distance: int) -> Column:
    """Whether every chain from segment ``start`` keeps to its share of the distance."""
    segments, equal = ring(distance)
    checks = []
    for length in range(equal + 1, SEGMENTS + 1):
        masks = F.array(*(F.lit(chain_mask(at, length, segments)) for at in range(SEGMENTS)))
        checks.append(F.bit_count(difference.bitwiseAND(masks[start])) <= length * distance // SEGMENTS)
    return reduce(Column.__and__, checks)


def one_bit_off(value: Column, bits: Iterable[int]) -> Column:
    """The value and all that differ from it in one of ``bits``."""
    flips = [0, *(1 << bit for bit in bits)]
    return F.array(*(value.bitwiseXOR(F.lit(flip - (1 << BITS) if flip >> (BITS - 1) else flip)) for flip in flips))


def meetings(visits: DataFrame, label: str) -> DataFrame:
    """The visits (at, part, print) to places that more than one fingerprint visits, and their number n."""
    crowds = visits.groupBy("at", "part").agg(F.count("*").alias("n")).where("n > 1")
    return stored(visits.join(crowds, ["at", "part"]), label)


def compared(met: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of one place that are close; each chain must keep to its budget first."""
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = met.select("at", "part", F.col("print").alias("a")).join(met.select("at", "part", F.col("print").alias("b")), ["at", "part"])
    return pairs.where(F.col("a") < F.col("b")).where(within_budget(difference, F.col("at"), distance)).where(
        F.bit_count(difference) <= distance).select("a", "b")


def close_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints up to ``distance`` bits apart.

    ``prints`` has distinct values in column ``print``.  They meet by the segments
    of a chain that must be equal.  Where many meet, the chain goes on: its next
    segment may differ in one bit, so each fingerprint visits the places of its own
    value there and of all one bit off.  Where still many meet, they are near
    copies, and the chain goes round the whole ring: all that share a value one bit
    off are linked to the smallest of them, since any two of them are at most two
    bits apart, and any two that close share such a value.  So a crowd of any size
    costs a limited number of rows for each fingerprint.
    """
    if distance != 2:
        raise ValueError("links are found for a distance of two bits")
    segments, equal = ring(distance)
    places = F.array(*(F.struct(F.lit(at).alias("at"), F.col("print").bitwiseAND(F.lit(chain_mask(at, equal, segments))).alias("part"))
                       for at in range(SEGMENTS)))
    met = meetings(prints.select("print", F.inline(places)), "meetings")
    longer = None
    for at in range(SEGMENTS):
        low, width = segments[(at + equal) % SEGMENTS]
        values = one_bit_off(F.col("print").bitwiseAND(F.lit(chain_mask(at, equal + 1, segments))), range(low, low + width))
        longer = F.when(F.col("at") == at, values) if longer is None else longer.when(F.col("at") == at, values)
    further = meetings(met.where(F.col("n") >= CROWD).select("at", "print", F.explode(longer).alias("part")), "longer-chains")
    pairs = compared(met.where(F.col("n") < CROWD), distance).union(compared(further.where(F.col("n") < CROWD), distance))
    crowd = further.where(F.col("n") >= CROWD).select("print").distinct()
    near = crowd.select("print", F.explode(one_bit_off(F.col("print"), range(BITS))).alias("value"))
    least = near.groupBy("value").agg(F.min("print").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(least, "value").where("a != print").select("a", F.col("print").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id that links of at most ``distance``
    bits lead to.  A null or wordless text has fingerprint zero and links like
    any other.  Null ids never name a component; one with nothing else has a
    null component_id.  Repeated rows give repeated results.
    """
    printed = stored(map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), partial(_fingerprints, shingle=shingle), "doc_id long, print long"), "fingerprints")
    nodes = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "nodes")
    roots = connected_components(close_prints(nodes.select("print"), distance))
    placed = nodes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id")).join(placed, "root").select("print", "component_id")
    return printed.join(stored(named, "components"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near-duplicates the document with the smallest id.

    Documents without an id stay if their group has no other.
    """
    firsts = near_duplicates(docs, shingle, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    firsts = firsts.select(F.col("doc_id").alias("first_id")).distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select("row.*")

"""Mixing sources to target weights with Pareto order sampling.

A source that is to give r times its words first gives floor(r) whole copies of
every document.  For the rest, documents are ranked by random odds divided by
the odds of inclusion, and taken in that order until one would overshoot the
source's target.  Later ones that still fit fill the gap.  Odds of inclusion grow
with a document's size, so that a long one is rather taken early than left to
overshoot at the end.  Random numbers come from hashes, so reruns agree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.common import WORD, empty_if_null, small_table, stored

BUCKETS = 4096
TOGETHER = 1000  # documents of a source that the driver looks at together near its cut


@dataclass(frozen=True)
class Mix:
    """What the sources are to give.

    Sources, ordered by name with null last, get ``weights`` in turn; together
    they give ``share`` times the corpus, none more than ``copies`` times itself.
    A document's odds of inclusion grow with its size to the power ``lean``.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    copies: int = 2
    lean: float = 0.5
    seed: int = 20


def targets(sizes: list[int], mix: Mix) -> list[float]:
    """Words that each source gives; what a full source can't take is shared out again by weight."""
    weights = [mix.weights[at % len(mix.weights)] for at in range(len(sizes))]
    total, limits = mix.share * sum(sizes), [mix.copies * size for size in sizes]
    full: set[int] = set()
    while True:
        left = total - sum(limits[at] for at in full)
        weight = sum(w for at, w in enumerate(weights) if at not in full)
        shares = [limits[at] if at in full else left * w / weight for at, w in enumerate(weights)]
        over = {at for at, share in enumerate(shares) if at not in full and share >= limits[at]}
        if not over:
            return [float(share) for share in shares]
        full |= over
        if len(full) == len(sizes):
            return [float(limit) for limit in limits]


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """The documents with their size in words and a random number between 0 and 1."""
    text = empty_if_null("text")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) + 0.5) / float(1 << 53)
    return docs.withColumns({"size": F.regexp_count(text, F.lit(WORD)).cast("long"), "draw": draw})


def pareto_rank(lean: float) -> Column:
    """Random odds by the document's odds of inclusion, squeezed into 0 to 1."""
    own = F.col("share") * F.pow(F.greatest("size", F.lit(1)) / F.greatest("mean_size", F.lit(1.0)), F.lit(lean))
    odds = (1 - F.col("share")) * F.col("draw") / (1 - F.col("draw"))
    return odds / (odds + own)


def find_cuts(ranked: DataFrame, rests: dict[str | None, float]) -> dict[str | None, tuple[float, float]]:
    """Last rank taken of each source, and the words then missing, if documents are taken by rank until one overshoots.

    Each round looks closer at the stretch of ranks in which a source reaches its
    target, until few documents lie there.
    """
    spark, cuts = ranked.sparkSession, {}
    state = [(source, 0.0, 1.0, rest) for source, rest in rests.items() if rest >= 1]
    schema = "source string, low double, width double, gap double"
    up_to = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    while state:
        near = with_source(ranked.select("source", "size", "rank"), small_table(spark, state, schema)).where("rank >= low and rank < low + width")
        buckets = near.withColumn("bucket", F.floor((F.col("rank") - F.col("low")) / F.col("width") * BUCKETS)).groupBy("source", "gap", "bucket").agg(
            F.sum("size").alias("words"), F.count_distinct("rank").alias("n"), F.min("rank").alias("first"), F.max("rank").alias("last")).withColumn(
            "before", F.coalesce(F.sum("words").over(up_to), F.lit(0)))
        crossing = {row.source: row.at for row in buckets.where("before <= gap").groupBy("source").agg(
            F.max_by(F.struct("first", "last", "before", "words", "n"), "bucket").alias("at")).collect()}
        few, further = [], []
        for source, low, _, gap in state:
            if source not in crossing:
                cuts[source] = low, gap
            elif (at := crossing[source]).before + at.words <= gap:
                cuts[source] = at.last, gap - at.before - at.words
            else:
                width = math.nextafter(at.last, 2) - at.first
                (few if at.n <= TOGETHER else further).append((source, at.first, width, gap - at.before))
        inside = with_source(ranked.select("source", "size", "rank"), small_table(spark, few, schema)).where("rank >= low and rank < low + width")
        by_rank = defaultdict(list)
        for row in inside.groupBy("source", "rank").agg(F.sum("size").alias("size")).orderBy("rank").collect() if few else []:
            by_rank[row.source].append(row)
        for source, first, _, gap in few:
            last = math.nextafter(first, -1)
            for row in by_rank[source]:
                if row.size > gap:
                    break
                last, gap = row.rank, gap - row.size
            cuts[source] = last, gap
        state = further
    return cuts


def fill_gaps(ranked: DataFrame, cuts: dict[str | None, tuple[float, float]]) -> tuple[list[tuple[str | None, float]], dict[str | None, float]]:
    """(source, draw) of the documents after the cut that still fit, taken by rank, and the words then missing by source."""
    spark, picked = ranked.sparkSession, []
    gaps = {source: gap for source, (_, gap) in cuts.items()}
    state = [(source, last, gap) for source, (last, gap) in cuts.items() if gap >= 1]
    in_turn = Window.partitionBy("source").orderBy("rank", "draw")
    while state:
        fitting = with_source(ranked.select("source", "size", "draw", "rank"), small_table(spark, state, "source string, last double, gap double")).where(
            "rank > last and size > 0 and size <= gap").groupBy("source", "rank", "draw").agg(F.sum("size").alias("size"))
        rows = defaultdict(list)
        for row in fitting.withColumn("turn", F.row_number().over(in_turn)).where(F.col("turn") <= TOGETHER).orderBy("turn").collect():
            rows[row.source].append(row)
            if row.size <= gaps[row.source]:
                gaps[row.source] -= row.size
                picked.append((row.source, row.draw))
        state = [(source, found[-1].rank, gaps[source]) for source, found in rows.items() if len(found) == TOGETHER and gaps[source] >= 1]
    return picked, gaps


def plan_mix(docs: DataFrame, mix: Mix) -> tuple[DataFrame, DataFrame]:
    """One row per source with what decides about its documents, and the single documents taken after its cut.

    ``docs`` has doc_id, source, size and draw.  The driver holds a few numbers
    for each source and up to ``TOGETHER`` documents near its cut.
    """
    spark = docs.sparkSession
    sources = docs.groupBy("source").agg(F.sum("size").alias("size"), F.avg("size").alias("mean")).orderBy(F.col("source").asc_nulls_last()).collect()
    plan = []
    for (source, size, mean), target in zip(sources, targets([row.size for row in sources], mix), strict=True):
        ratio = target / size if size else 0.0
        whole = int(ratio + 1e-9)
        plan.append((source, size, target, whole, max(0.0, ratio - whole), mean))
    schema = "source string, source_size long, target double, whole int, share double, mean_size double"
    ranked = with_source(docs.select("doc_id", "source", "size", "draw"), small_table(spark, plan, schema)).where("share > 0").withColumn(
        "rank", pareto_rank(mix.lean))
    cuts = find_cuts(ranked, {source: target - whole * size for source, size, target, whole, share, _ in plan if share})
    picked, gaps = fill_gaps(ranked, cuts)
    # One more document, the one that comes closest to the words still missing.
    cut = small_table(spark, [(source, rank, gaps[source]) for source, (rank, _) in cuts.items()], "source string, last_rank double, gap double")
    others = with_source(ranked, cut).where("rank > last_rank and size > 0 and size < 2 * gap")
    others = with_picks(others, picks(spark, picked)).where("picked is null").groupBy("source", "gap", "draw").agg(F.sum("size").alias("size"))
    off = F.abs(F.col("gap") - F.col("size"))
    closing = others.where(off < F.col("gap")).groupBy("source").agg(F.min(F.struct(off, "draw")).getField("draw").alias("draw"))
    picked += [(row.source, row.draw) for row in closing.collect()]
    last = {source: rank for source, (rank, _) in cuts.items()}
    return small_table(spark, [(*row, last.get(row[0], -1.0)) for row in plan], f"{schema}, last_rank double"), picks(spark, picked)


def picks(spark: SparkSession, picked: list[tuple[str | None, float]]) -> DataFrame:
    return small_table(spark, [(*pick, True) for pick in picked], "pick_source string, pick_draw double, picked boolean")


def with_picks(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """Documents with a true ``picked`` if they are taken singly, else null."""
    same = F.col("source").eqNullSafe(F.col("pick_source")) & (F.col("draw") == F.col("pick_draw"))
    return docs.join(picked, same, "left").drop("pick_source", "pick_draw")


def with_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents beside their source's row; a null source matches itself."""
    return docs.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def copies(mix: Mix) -> Column:
    """How often the mix takes a document, in rows joined with the plan."""
    chosen = (F.col("share") > 0) & ((pareto_rank(mix.lean) <= F.col("last_rank")) | F.col("picked").isNotNull())
    return F.col("whole") + chosen.cast("int")


def mix_sizes(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document.

    taken is the words the mix takes from it, repeats counted.  A null text has
    no words; null sources are one source; rows repeated in full are drawn
    together; other columns are ignored.
    """
    rows = stored(sized(docs.select("doc_id", "source", "text"), mix.seed).drop("text"), "sizes")
    plan, picked = plan_mix(rows, mix)
    planned = with_picks(with_source(rows, plan), picked)
    return planned.select("doc_id", "size", "source_size", "target", (copies(mix) * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    rows = stored(sized(docs.select("doc_id", "source", "text"), mix.seed).drop("text"), "sizes")
    plan, picked = plan_mix(rows, mix)
    drawn = with_source(sized(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"), mix.seed), plan)
    drawn = with_picks(drawn, picked)
    return drawn.select("row", F.explode(F.array_repeat(F.lit(1), copies(mix)))).select("row.*")

"""Mix documents of several sources to target weights by Pareto order sampling.

Each source has a target number of words. Every document gets an expected number of copies;
its whole part is allocated for certain and its fraction is an inclusion probability. Documents
are then ranked by the odds of a repeatable random number over their inclusion odds, and the
lowest ranks are taken until the source's words are reached (Rosén, "On sampling with
probability proportional to size", 1997).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import WORD, uniform
from ledgerlens.session import materialize

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Ranks are cut in this many equal steps; only the step that holds the cut is ordered by row.
RANK_STEPS = 65536
SEED = 17
# Plans of so many sources, a few numbers each, are copied to every task.
COPIED_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code-point order, null last, take the weights in turn and share all words. A
    target stops at three times its source's words and the excess is shared out again by
    weight. That ends where every uncapped source has ``weight * level``: with sources ordered
    by cap over weight, the level is found from running sums over the sources.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = per_source.withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    ).withColumn("cap", (MAX_COPIES * F.col("source_size")).cast("double"))
    by_cap = Window.partitionBy(F.lit(1)).orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    # The level if exactly the sources before this one are capped; it holds where this one is not.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levelled = weighted.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return levelled.select("source", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def _same_source(other: str = "s") -> Column:
    return F.col("d.source").eqNullSafe(F.col(f"{other}.source"))


def _sized(doc_id: Column, source: Column, text: Column) -> list[Column]:
    """What the mix needs to know of a document. Without a doc_id its text draws the number."""
    draw = uniform(doc_id, F.lit(SEED), F.when(doc_id.isNull(), text))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return [doc_id.alias("doc_id"), source.alias("source"), size.alias("size"), draw.alias("draw")]


def _length(size: Column) -> Column:
    """Bounded measure of length."""
    return size / (size + 1000.0)


def _ranked(rows: DataFrame) -> DataFrame:
    """Add whole, the copies taken for certain, and rank, the order among candidates for one more."""
    rate = F.col("target") / F.col("source_size")
    tilt = F.least(F.lit(0.5), MAX_COPIES / rate - 1)
    expected = rate * (1 + tilt * (F.col("mean_length") - _length(F.col("size"))))
    bounded = F.when(F.col("size") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(MAX_COPIES)), expected))).otherwise(0.0)
    whole, u = F.floor(F.col("expected") + 1e-9), F.col("draw")
    odds = (u / (1 - u)) / (F.col("p") / (1 - F.col("p")))
    return (rows.withColumn("expected", bounded).withColumn("whole", whole)
            .withColumn("p", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
            .withColumn("rank", F.when(F.col("p") > 0, odds / (1 + odds))))


_PLACE = ("rank", "doc_id", "draw")


def _copies() -> Column:
    """Copies of a ranked document under its source's plan."""
    candidate = F.col("rank").isNotNull()
    drawn = candidate & (F.col("cut").isNull() | (F.struct(*_PLACE) < F.col("cut")))
    closing = candidate & F.struct(*_PLACE).eqNullSafe(F.col("last"))
    return (F.col("whole") + F.when(drawn | F.coalesce(closing, F.lit(False)), 1).otherwise(0)).cast("long")


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source, from which the copies of each of its documents follow.

    Ranks are cut where the source's words are reached. ``cut`` is the place of the first document
    that no longer fits, ``last`` that of one more document whose size best fills the remaining gap.
    """
    targets = source_targets(sizes, weights)
    shape = sizes.groupBy("source").agg(
        (F.sum(F.col("size") * _length(F.col("size"))) / F.sum("size")).alias("mean_length"))
    plans = materialize(targets.alias("d").join(shape.alias("s"), _same_source()).select("d.*", "mean_length"), "mix_targets")
    ranked = materialize(_ranked(_with_plan(sizes, plans)).select(
        "source", "size", "target", "whole", *_PLACE, F.floor(F.col("rank") * RANK_STEPS).alias("step")), "mix_ranks")

    # Words still to take per source, then the step of ranks in which they run out.
    need = ranked.groupBy("source").agg(
        (F.max("target") - F.sum(F.col("whole") * F.col("size"))).alias("need"))
    steps = ranked.filter("step is not null").groupBy("source", "step").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    cut_steps = (steps.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0))).alias("d")
                 .join(need.alias("s"), _same_source())
                 .filter((F.col("before") <= F.col("need")) & (F.col("before") + F.col("words") > F.col("need")))
                 .select("d.source", "step", "before", "need"))
    # Inside that step documents are ordered one by one.
    one_by_one = Window.partitionBy("source").orderBy(*_PLACE)
    in_step = (ranked.alias("d").join(cut_steps.alias("s"), _same_source() & (F.col("d.step") == F.col("s.step")))
               .select("d.source", *_PLACE, "size", "before", "need")
               .withColumn("upto", F.col("before") + F.sum("size").over(one_by_one.rowsBetween(
                   Window.unboundedPreceding, Window.currentRow))))
    cuts = materialize(in_step.filter(F.col("upto") > F.col("need")).groupBy("source").agg(
        F.min(F.struct(*_PLACE)).alias("cut"),
        F.min_by(F.col("need") - F.col("upto") + F.col("size"), F.struct(*_PLACE)).alias("gap")), "mix_cuts")
    miss = F.abs(F.col("size") - F.col("gap"))
    last = (ranked.alias("d").join(cuts.alias("s"), _same_source()).select("d.*", "gap", "cut")
            .filter(F.col("rank").isNotNull() & (F.struct(*_PLACE) >= F.col("cut")) & (miss < F.col("gap")))
            .groupBy("source").agg(F.min_by(F.struct(*_PLACE), F.struct(miss, *_PLACE)).alias("last")))
    # No cut means that every candidate fits.
    return materialize(plans.alias("d").join(cuts.alias("c"), _same_source("c"), "left")
                       .join(last.alias("l"), _same_source("l"), "left").select("d.*", "cut", "last"), "mix_plan")


def _with_plan(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows with their source's plan beside them; few sources are copied to the rows, many meet them by a shuffle."""
    if plans.count() <= COPIED_SOURCES:
        plans = F.broadcast(plans)
    others = [F.col(f"s.{c}") for c in plans.columns if c != "source"]
    return rows.alias("d").join(plans.alias("s"), _same_source()).select("d.*", *others)


def _planned(docs: DataFrame, weights: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and the plan of every source."""
    sizes = materialize(docs.select(*_sized(F.col("doc_id"), F.col("source"), F.col("text"))), "mix_sizes")
    return sizes, plan_mix(sizes, weights)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for every row of ``docs``.

    ``size`` is the number of words (null text: 0) and ``taken`` is ``copies * size``. Long
    documents get slightly fewer expected copies than short ones, so that more different
    documents enter the mix; the expected words of a source stay at its target. After the cut
    one more document whose size best fills the remaining gap is taken. Rows without words are
    never taken. Rows that share a doc_id, or have none, count as documents of their own; equal
    ones get equal copies. Null sources form one source.
    """
    sizes, plan = _planned(docs, weights)
    return (_ranked(_with_plan(sizes, plan)).withColumn("copies", _copies())
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it; copy_number counts from 1.

    The copies of a row follow from the row itself and its source's plan, so no row is looked up by its
    doc_id. All columns stay, but for an own copy_number, which is replaced.
    """
    _, plan = _planned(docs, weights)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy_number"]).alias("doc"),
                       *_sized(F.col("doc_id"), F.col("source"), F.col("text")))
    taken = _ranked(_with_plan(rows, plan)).withColumn("copies", _copies()).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy_number")).select(
        "doc.*", "copy_number")


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))

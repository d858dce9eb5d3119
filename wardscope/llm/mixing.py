"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document first gets the whole copies that its
source's rate makes certain; the rest of the target is filled in Pareto order, that is by
ascending random odds divided by inclusion odds, up to the fixed number of words. Within a
source long documents have higher odds, because they hold more connected text; the odds are
balanced so that the words expected still add up to the target. The last document is the later
one that fits the words still missing best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.frames import WORD, materialize

FANOUT = 1024
# A document of this many words counts as half long.
HALF_LONG = 500


def length_class() -> Column:
    """How long a document is, from 0 to 1000; whole numbers, so that their sums don't depend on the order."""
    return F.floor(F.col("size") * 1000 / (F.col("size") + HALF_LONG))


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """(source, source_size, mean_length, target): words per source and the words the mix should take.

    mean_length is the mean length class of the source's words.

    Sources in code point order, null last, weigh ``weights`` in turn and share all words.
    No target exceeds ``cap`` times its source's size; the excess goes to the others by weight.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum(F.col("size").cast("decimal(20,0)") * length_class()).alias("lengths"))
        .withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("room", cap * F.col("source_size"))
    )
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources that fill up come first; the level at which the others share the rest is the highest.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
             ) / F.sum("weight").over(later)
    return sources.withColumn("level", level).select(
        "source", "source_size",
        F.coalesce(F.try_divide(F.col("lengths").cast("double"), F.col("source_size")), F.lit(0.0)).alias("mean_length"),
        F.least("room", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def pareto_cut(ranked: DataFrame, needs: DataFrame) -> DataFrame:
    """(source, last_rank, last_id, left): the last document before each source's Pareto order passes
    its needed words, and the words still missing there.

    Sums over ``FANOUT`` intervals of the order find the interval that holds the cut, then
    ``FANOUT`` parts of it, then its rows, so no task sorts a whole source.
    """
    rows, scale = ranked.join(needs, F.col("source").eqNullSafe(F.col("for_source"))).drop("for_source"), 1
    for level in range(2):
        scale *= FANOUT
        part = F.floor(F.col("rank") * scale).alias("part")
        order = Window.partitionBy("source").orderBy("part")
        sums = rows.groupBy("source", "need", part).agg(F.sum("size").alias("words"))
        cut = materialize(
            sums.withColumn("through", F.sum("words").over(order))
            .withColumn("reached", F.lag("through", 1, 0).over(order))
            .withColumn("largest", F.max("part").over(Window.partitionBy("source")))
            .filter((F.col("reached") < F.col("need")) & ((F.col("through") >= F.col("need"))
                                                          | (F.col("part") == F.col("largest"))))
            .select(F.col("source").alias("for_source"), "part", (F.col("need") - F.col("reached")).alias("rest")),
            f"mix-cut-{level}")
        rows = (
            rows.withColumn("own_part", part)
            .join(cut, F.col("source").eqNullSafe(F.col("for_source")) & (F.col("own_part") == F.col("part")))
            .select("source", "id", "size", "rank", F.col("rest").alias("need"))
        )
    order = Window.partitionBy("source").orderBy("rank", "id")
    taken = F.sum("size").over(order) <= F.col("need")
    return (
        rows.withColumn("taken", taken)
        .withColumn("first", F.row_number().over(order) == 1)
        .groupBy("source")
        .agg(F.max(F.when(F.col("taken"), F.struct("rank", "id"))).alias("last"),
             F.min(F.when(F.col("first"), F.struct("rank", "id"))).alias("start"),
             (F.max("need") - F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))), F.lit(0))).alias("left"))
        .select(F.col("source").alias("for_source"),
                F.coalesce("last.rank", "start.rank").alias("last_rank"),
                F.when(F.col("last").isNotNull(), F.col("last.id")).alias("last_id"), "left")
    )


def closing_documents(ranked: DataFrame, cut: DataFrame) -> DataFrame:
    """(source, closing_id): the document after each source's cut whose size comes nearest to the words missing.

    None where the source is nearer to its target without it. Ties go to the earlier in Pareto order.
    """
    return (
        ranked.join(cut, F.col("source").eqNullSafe(F.col("for_source")))
        .filter(F.struct("rank", "id") > F.struct(F.col("last_rank").alias("rank"), F.col("last_id").alias("id")))
        .withColumn("miss", F.abs(F.col("size") - F.col("left"))).filter("miss < left")
        .groupBy(F.col("source").alias("closing_source"))
        .agg(F.min(F.struct("miss", "rank", "id")).alias("closing"))
        .select("closing_source", F.col("closing.id").alias("closing_id"))
    )


def pareto_rank(seed: int) -> Column:
    """A document's place in (0, 1) in its source's order; null where the source takes no part copies.

    Random odds over inclusion odds, mapped back to (0, 1) without a change of order. A document's
    chance is its source's, moved by up to ``chance * (1 - chance)`` for its length; over the
    source's words these moves add up to 0.
    """
    lean = (length_class() - F.col("mean_length")) / 1000
    chance = F.col("chance") + F.col("chance") * (1 - F.col("chance")) * lean
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform) * (1 - chance) / chance
    return F.when(F.col("chance") > 1e-9, odds / (1 + odds))


def mixing_plan(sizes: DataFrame, weights: Sequence[float], cap: float, seed: int) -> DataFrame:
    """One row per source: its size and target, certain whole copies, and the cut in its Pareto order."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(
        source_targets(sizes, weights, cap).withColumn("rate", rate)
        .withColumn("whole", F.floor(F.col("rate") + 1e-9))
        .withColumn("chance", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
        .select(F.col("source").alias("for_source"), "source_size", "mean_length", "target", "whole", "chance",
                (F.col("target") - F.col("whole") * F.col("source_size")).alias("need")), "mix-targets")
    ranked = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("for_source")))
        .select("source", "id", "size", pareto_rank(seed).alias("rank")).filter("rank IS NOT NULL")
    )
    cut = materialize(pareto_cut(ranked, targets.filter("chance > 1e-9").select("for_source", "need")), "mix-cut")
    closing = closing_documents(ranked, cut)
    cut = cut.withColumnRenamed("for_source", "cut_source")
    return materialize(
        targets.join(cut, F.col("for_source").eqNullSafe(F.col("cut_source")), "left")
        .join(closing, F.col("for_source").eqNullSafe(F.col("closing_source")), "left")
        .drop("cut_source", "closing_source", "left"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``rows`` (id, source, size, ...) with the plan's columns and the copies the mix takes of each."""
    place = F.struct(pareto_rank(seed).alias("rank"), F.col("id"))
    before_cut = F.col("last_rank").isNotNull() & (
        place <= F.struct(F.col("last_rank").alias("rank"), F.col("last_id").alias("id")))
    taken = F.coalesce(before_cut, F.lit(False)) | F.coalesce(F.col("id") == F.col("closing_id"), F.lit(False))
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("for_source")))
        .withColumn("copies", F.col("whole") + F.when(taken, 1).otherwise(0))
    )


def word_count() -> Column:
    """Words of a whole text, 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(id, source, size) of each document."""
    return materialize(docs.select(F.col("doc_id").alias("id"), "source", word_count().alias("size")), "mix-sizes")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3.0,
                seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``source``): doc_id, size (its
    words; 0 for null text), source_size, target, copies and taken (copies times size). Reruns
    agree: the random odds come from a hash of ``seed`` and doc_id. Repeated rows are taken or
    left together. An empty table gives an empty result.
    """
    sizes = document_sizes(docs)
    return with_copies(sizes, mixing_plan(sizes, weights, cap, seed), seed).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.col("copies").cast("long"), (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3.0,
                    seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_sources`` takes it, columns unchanged.

    Texts stay where they are; only the plan, a row per source, is joined to them.
    """
    plan = mixing_plan(document_sizes(docs), weights, cap, seed)
    rows = docs.select(F.col("doc_id").alias("id"), "source", word_count().alias("size"), F.struct("*").alias("document"))
    return (
        with_copies(rows, plan, seed).filter("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2 and 3 in turn, none over three times its size."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))

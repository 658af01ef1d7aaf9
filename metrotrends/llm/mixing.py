"""Mixing sources to target weights by capped water-filling.

Every source gets a share of a common budget in proportion to its weight, but
never more than a given number of passes over its documents; what a capped
source can't use flows to the others. The mix then takes every document of a
source a whole number of times, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrotrends.llm.common import WORD, free_name, stage

BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """``totals`` (source, source_size) with each source's target size.

    Weights repeat over the sources in code-point order, null last. Sources
    sorted by how soon they reach their cap fill up one after the other: one
    is capped if the level, at which all sources from it on would share what
    is left, lies above its own.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1)
    cap = max_epochs * F.col("source_size")
    rows = totals.select("source", "source_size", weight.cast("double").alias("w"), cap.cast("double").alias("cap"))
    rows = rows.withColumn("level", F.col("cap") / F.col("w"))
    soonest = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("w").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("share", (budget * F.sum("source_size").over(everything) - before) / weight_left)
    water = F.min(F.when(F.col("level") > F.col("share"), F.col("share"))).over(everything)
    first_open = F.min(F.when(F.col("level") > F.col("share"), F.struct("level", "share"))).over(everything)["share"]
    target = F.when(water.isNull() | (F.col("level") <= F.col("share")), F.col("cap")).otherwise(first_open * F.col("w"))
    return rows.select("source", "source_size", target.alias("target"))


def take(sized: DataFrame, seed: int = 11, **targets) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times`` to rows of (doc_id, source, size) and any other columns.

    ``times`` is how often the mix takes the document: the whole passes that
    its source's target holds, plus one for the documents that come first in
    order of a seeded hash until the rest of the target is reached. Only
    documents in the one hash bucket where that happens are sorted.
    """
    bucket = F.shiftrightunsigned("hash", 52)
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    small = sized.select("source", "size", order.alias("hash"))
    buckets = stage(small.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("n")), "source-buckets")
    plan = source_targets(buckets.groupBy("source").agg(F.sum("n").alias("source_size")), **targets)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(epochs)).withColumn("part", F.col("target") - F.floor(epochs) * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("bucket")
    cut = buckets.withColumn("before", F.sum("n").over(upto) - F.col("n")).alias("b").join(
        plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
    cut = cut.filter(F.col("before") < F.col("part")).groupBy("p.source").agg(F.max(F.struct("bucket", "before")).alias("cut"))
    plan = stage(plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        F.col("p.source").alias("plan_source"), "source_size", "target", "whole", "part", "cut"), "mix-plan")

    rows = sized.withColumn("hash", order).join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    at_cut = F.coalesce(bucket == F.col("cut.bucket"), F.lit(False))
    clear = rows.filter(~at_cut).withColumn("extra", F.coalesce(bucket < F.col("cut.bucket"), F.lit(False)).cast("int"))
    running = Window.partitionBy("source").orderBy("hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("cut.before") + F.sum("size").over(running) - F.col("size") / 2
    edge = rows.filter(at_cut).withColumn("extra", (middle <= F.col("part")).cast("int"))
    both = clear.unionByName(edge)
    return both.withColumn("times", (F.col("whole") + F.col("extra")).cast("int")).drop(
        "hash", "plan_source", "whole", "part", "cut", "extra")


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words that the mix takes from it.

    A null text has size 0. Rows without a source form a source of their own.
    Repeated rows count each for itself. An empty table gives no rows.
    """
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = take(sized, **options)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as the mix takes it, columns unchanged."""
    packed = free_name(docs, "doc")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias(packed))
    mixed = take(sized, **options).filter(F.col("times") > 0)
    return mixed.select(packed, F.explode(F.sequence(F.lit(1), F.col("times")))).select(f"{packed}.*")

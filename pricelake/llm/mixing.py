"""Mix the sources of a corpus to target weights.

Each source gets a share of the mix by its weight, at most ``epochs`` times
its own size; what a clamped source cannot take goes to the others by weight
until no target is above its clamp. A source is then taken in whole passes
plus a seeded fraction of its documents. All steps are DataFrame operations,
and document texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.text import word_count

#: Hash ranges a source's documents are counted in to find where its last, partial pass ends.
RANGES_BITS = 12


def source_targets(sources: DataFrame, epochs: float = 3.0, total: float | None = None) -> DataFrame:
    """Water-fill ``sources`` (source, source_size, weight): adds ``target``.

    The targets sum to ``total``, by default all sizes, as far as the clamps
    allow. A null, zero or negative weight gets the target 0.

    Sources are clamped in the order of size per weight, so running sums over
    this order (one row per source) give the fill level without a loop.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    clamp = F.lit(float(epochs)) * F.col("source_size")
    everything = Window.partitionBy()
    before = (Window.orderBy(F.when(F.col("w") > 0, F.col("clamp") / F.col("w")).asc_nulls_last(), F.col("source").asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.sum("source_size").over(everything).cast("double") if total is None else F.lit(float(total))
    level = (F.col("total") - F.coalesce(F.sum("clamp").over(before), F.lit(0.0))) / (
        F.col("all_w") - F.coalesce(F.sum("w").over(before), F.lit(0.0)))
    filled = (sources.withColumn("w", weight).withColumn("clamp", clamp)
              .withColumn("total", whole).withColumn("all_w", F.sum("w").over(everything))
              .withColumn("level", F.when(F.col("w") > 0, level)))
    is_open = F.col("level") * F.col("w") <= F.col("clamp")
    first_open = F.min(F.when(is_open, F.struct(F.col("clamp") / F.col("w"), "source", "level"))).over(everything)["level"]
    target = F.when(F.col("w") > 0, F.least(F.col("clamp"), F.coalesce(first_open * F.col("w"), F.col("clamp")))).otherwise(0.0)
    return filled.withColumn("target", target).select(*sources.columns, "target")


def cycling_weights(source_sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give sources, in code point order with null last, the listed weights over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return source_sizes.withColumn("weight", F.element_at(cycle, (place - 1) % len(weights) + 1))


def mix_sources(docs: DataFrame, weigh=cycling_weights, epochs: float = 3.0, seed: int = 7,
                size: Column | None = None, order_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``source`` and the ``order_by`` columns, and ``text``
    unless ``size`` is given. Returns a struct ``doc`` of all its columns (so
    no name can clash) with size, source_size, target, copies and taken
    (= size * copies). ``weigh`` adds a ``weight`` to (source, source_size).

    A null source is a source of its own. A document without words counts 0.
    Rows that repeat the ``order_by`` values enter the partial pass together.
    An empty table gives an empty result. Reruns give the same rows.
    """
    size = word_count(F.col("text")) if size is None else size
    drawn = F.xxhash64(F.lit(seed), *[F.col(c) for c in order_by])
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), size.alias("size"), drawn.alias("drawn"))
    rows = rows.withColumn("range", F.shiftrightunsigned("drawn", 64 - RANGES_BITS))
    counted = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = counted.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(weigh(sizes), epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    # The hash range in which the partial pass ends, and the last hash within it.
    upto = Window.partitionBy("source").orderBy("range")
    ends = (counted.withColumn("upto", F.sum("range_size").over(upto)).alias("c")
            .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("left", F.col("rest") - F.col("upto") + F.col("range_size"))
            .where((F.col("left") >= 0) & (F.col("upto") > F.col("rest")))
            .groupBy(F.col("source").alias("end_source")).agg(F.min(F.struct("range", "left")).alias("end"))
            .select("end_source", F.col("end.range").alias("end_range"), F.col("end.left").alias("left")))
    at_end = rows.select("source", "range", "drawn", "size").join(
        ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("range") == F.col("end_range")))
    upto = Window.partitionBy("source").orderBy("drawn").rangeBetween(Window.unboundedPreceding, 0)
    last = (at_end.groupBy("source", "drawn").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
            .withColumn("upto", F.sum("size").over(upto))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("left"))
            .groupBy(F.col("source").alias("last_source")).agg(F.max("drawn").alias("end_drawn")))
    plan = (targets.withColumnRenamed("source", "s")
            .join(ends.drop("left"), F.col("s").eqNullSafe(F.col("end_source")), "left")
            .join(last, F.col("s").eqNullSafe(F.col("last_source")), "left")
            .select("s", "source_size", "target", "passes", "end_range", "end_drawn"))
    # A row per hash range, so that a large source's documents are dealt out.
    plan = (counted.select("source", F.col("range").alias("r")).join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("source"))
    partial = (F.col("range") < F.col("end_range")) | ((F.col("range") == F.col("end_range")) & (F.col("drawn") <= F.col("end_drawn")))
    copies = F.col("passes") + F.coalesce(partial, F.lit(False)).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .select("doc", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options).where(F.col("copies") > 0)
    return mixed.select(F.col("doc"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")

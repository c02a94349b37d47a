"""Mixing sources to target weights by Pareto order sampling.

Each source has a target size in words. Every document first gets the whole
copies that the target allows all of its source. What is left of the target is
drawn without replacement: each document has odds of inclusion, higher for longer documents,
a random number gives it random odds, and documents enter in the order of
random odds divided by inclusion odds until the words are reached.

**Scale.** The order is never sorted as a whole. Documents are summed into 4096 bins
of the order per source, a running sum over bins finds the one where the
target is reached, and only that bin is sorted. The random number is a hash
of doc_id, so reruns agree and a lost executor changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.texts import free_name, stored, word_count

BINS = 4096


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """(source, weight): the weights dealt in turn to the distinct sources by name, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target): ``share`` of all words, dealt by weight.

    ``sizes`` has (source, source_size), ``weights`` (source, weight); both hold
    one row per source. No target exceeds ``most`` times its source. The excess
    goes to the others by weight, again and again until none exceeds. In one pass:
    sources in the order in which they fill up, and for each the level that the
    weights reach once all before it are full.
    """
    known = weights.select(F.col("source").alias("_source"), "weight")
    full = F.col("source_size") * most
    w = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), full.alias("full"))
    fills_at = F.try_divide("full", "weight")
    by_level = Window.orderBy(F.col("fills_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    level = F.try_divide(left, F.sum("weight").over(rest))
    # the first source that its level does not fill sets the level of all after it
    return (
        w.withColumn("fills_at", fills_at)
        .withColumn("level", F.when(F.col("weight") > 0, level))
        .withColumn("final", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "level"))).over(everything))
        .select("source", "source_size", F.when(F.col("weight") <= 0, F.lit(0.0)).otherwise(
            F.least("full", F.coalesce(F.col("final.level") * F.col("weight"), F.col("full")))).alias("target"))
    )


def _order(doc_id: Column, size: Column, share: Column) -> Column:
    """Random odds over inclusion odds, folded from (0, infinity) into (0, 1): small enters first."""
    u = (F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = share / (1 - share) * F.sqrt(F.log2(size + 2.0))
    ratio = F.try_divide(u / (1 - u), odds)
    return ratio / (1 + ratio)


def mix_plan(rows: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: source_size, target, whole copies of all documents, and where drawing stops.

    ``rows`` has (doc_id, source, size). A document enters the draw's result if its
    order is at most ``last``.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.floor(ratio + 1e-9).alias("whole"), F.greatest(F.lit(0.0), ratio - F.floor(ratio + 1e-9)).alias("part"))
    plan = stored(plan)
    # documents of a source that only gets whole copies are not drawn
    drawn = rows.join(plan.where("part > 0"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", "size", (F.col("part") * F.col("source_size")).alias("room"),
        _order(F.col("doc_id"), F.col("size"), F.col("part")).alias("order"))
    drawn = drawn.withColumn("bin", F.floor(F.col("order") * BINS))
    bins = drawn.groupBy("_source", "bin", "room").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("_source").orderBy("bin")
    cut = stored(
        bins.withColumn("before", F.sum("words").over(running) - F.col("words"))
        .where("before < room and room <= before + words").select("_source", "bin", "before"))
    inside = Window.partitionBy("s").orderBy("order")
    edge = (
        drawn.join(cut.withColumnRenamed("_source", "s").withColumnRenamed("bin", "b"),
                   F.col("_source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
        # the document on the edge enters if that leaves the mix nearer to its target
        .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("s", "b").agg(F.max(F.when(F.col("middle") <= F.col("room"), F.col("order"))).alias("last"))
    )
    last = edge.select(F.col("s").alias("s"), F.coalesce("last", F.col("b") / BINS).alias("last"))
    return stored(plan.join(last, F.col("_source").eqNullSafe(F.col("s")), "left").select(
        "_source", "source_size", "target", "whole", "part",
        F.coalesce("last", F.when(F.col("part") > 0, F.lit(1.0)).otherwise(F.lit(-1.0))).alias("last")))


def _with_copies(rows: DataFrame, size: str, copies: str, weights: DataFrame | None, share: float, most: float,
                 sized: DataFrame) -> DataFrame:
    """``rows`` with the column ``copies`` and the struct ``copies``_plan; ``sized`` is what the plan is made from."""
    plan = mix_plan(sized, cycled_weights(sized) if weights is None else weights, share, most)
    source, p = free_name(rows, "mixed_source"), f"{copies}_plan"
    plan = plan.select(F.col("_source").alias(source), F.struct(*plan.columns[1:]).alias(p))
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col(source)), "left").drop(source)
    part = F.col(f"{p}.part")
    drawn = (part > 0) & (_order(F.col("doc_id"), F.col(size), part) <= F.col(f"{p}.last"))
    return joined.withColumn(copies, (F.col(f"{p}.whole") + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int"))


def mix_sources(
    documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """doc_id, size, source_size, target, taken (words, copies counted) and source of every document.

    The size is the number of words; NULL and empty texts have 0 and take
    nothing. Documents without a source form one of their own. Rows that
    repeat a doc_id are drawn by the same number. Other columns are ignored.
    ``weights`` defaults to :func:`cycled_weights`.
    """
    rows = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return _with_copies(rows, "size", "copies", weights, share, most, rows).select(
        "doc_id", "size", "copies_plan.source_size", "copies_plan.target",
        (F.col("copies") * F.col("size")).alias("taken"), "source")


def mixed_documents(
    documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as it is taken, columns as they came."""
    size, copies = free_name(documents, "mix_size"), free_name(documents, "mix_copies")
    words = word_count(F.col("text"))
    sized = stored(documents.select("doc_id", "source", words.alias("size")))
    counted = _with_copies(documents.withColumn(size, words), size, copies, weights, share, most, sized)
    repeated = F.explode(F.array_repeat(F.lit(1), F.col(copies)))
    return counted.select(*documents.columns, repeated.alias(copies)).select(*documents.columns)

"""Mixes sources to target word counts by entropy balancing.

Every document gets a rate between 0 and 2, the number of times the mix takes it. Among all
rates that meet the word target of a source, the ones nearest to taking each document once,
in relative entropy, have the form ``2 / (1 + exp(-tilt * size))``: an exponential tilt of
the odds, with one tilt per source. The tilts solve a convex problem, and Newton's method
finds them for all sources at once. Documents of one source and size share their rate, so
each pass reads counts per source and size, never the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored
from tripwise.operators.joins import broadcast_if_small

# Documents of one source and size that are ranked together; more are split by a hash.
GROUP_ROWS = 10_000
# Passes that may take Newton steps; later ones halve the bracket of each tilt until it is met.
NEWTON_STEPS = 30
ALL_STEPS = 120


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Rows ``(source, source_size, target)`` from rows ``(source, source_size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times the sum of all sizes. No target exceeds ``max_repeats`` times its
    source's size; what exceeds it goes to the others by weight until none is above.

    All targets are weight times a common level, or the cap. Sorted by the level at which
    each source reaches its cap, the sources at their cap come first, so running sums give
    the level of every cut. The input has one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_repeats))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    rest = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    cut = ranked.withColumn("level", rest / open_weight)
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap")))
    return cut.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    """Times a document is taken, between 0 and 2."""
    return 2 / (1 + F.exp(-tilt * size))


def source_tilts(classes: DataFrame, targets: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows ``(source, target, source_size, unit, low, high, tilt)`` that meet the targets.

    ``classes`` has the number ``n`` of documents per source and size. Each pass sums the
    words that the present tilts take and their slope over all classes and makes a Newton
    step. The bracket of the root, narrowed at every pass, replaces a step that leaves it,
    so sources near their cap, where the slope vanishes, converge as well. Sources at their
    cap take every document twice, whatever their tilt.
    """
    scale = classes.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("unit"))
    state = targets.join(scale, targets["source"].eqNullSafe(scale["source"])).drop(scale["source"])
    state = state.select("source", "target", "source_size", F.greatest("unit", F.lit(1.0)).alias("unit"),
                         F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(0.0).alias("tilt"))
    state = stored(state, "tilts")
    for turn in range(ALL_STEPS):
        here = state.select(F.col("source").alias("of"), "tilt", "unit")
        size = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt"), size)
        sums = classes.join(here, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
            F.sum(F.col("n") * F.col("size") * size * rate * (1 - rate / 2)).alias("slope"),
        )
        joined = state.join(sums, F.col("source").eqNullSafe(F.col("of")))
        over = F.col("taken") - F.col("target")
        joined = joined.withColumn("low", F.when(over < 0, F.col("tilt")).otherwise(F.col("low")))
        joined = joined.withColumn("high", F.when(over > 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.try_divide(over, F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high")) & F.lit(turn < NEWTON_STEPS)
        done = (F.abs(over) <= tolerance * F.col("target")) | (F.col("target") >= 2.0 * F.col("source_size"))
        step = F.when(done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        joined = joined.select("source", "target", "source_size", "unit", "low", "high", step.alias("tilt"), done.alias("done"))
        joined = stored(joined, "tilts")
        state = joined.drop("done")
        if joined.where("NOT done").isEmpty():
            return state
    raise ArithmeticError("the tilts of some sources do not meet their targets")


def mixture_copies(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is 0, 1 or 2: the document's rate rounded so that the errors of a source
    cancel. Going down the sizes of a source, the running sum of rates is rounded, not each
    rate, which keeps the words taken within half of the source's longest document of the
    target. Which documents of equal size get the extra copy depends on a hash of id and text,
    so a rerun gives the same mix.

    Null texts have size 0. Documents of size 0 keep a rate of 1. Null sources form one
    source, last in order. Repeated rows count one by one. An empty table gives no rows.
    """
    if max_repeats != 2:
        raise ValueError("rates are bounded by 2 copies")
    sized = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("order"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    return _copies(sized, weights, share, max_repeats).withColumnRenamed("id", id_col)


def _copies(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Number of ``copies`` for rows ``(id, order, source, size)``.

    ``order`` decides which rows of equal size get the extra copy; equal ones are told apart by ``id``.
    """
    sized = stored(sized, "document-sizes")
    classes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size-classes")
    per_source = classes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    tilts = source_tilts(classes, source_targets(per_source, weights, share, max_repeats))

    tilted = classes.join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    full = F.col("target") >= 2.0 * F.col("source_size")
    rate = F.when(full, 2.0).otherwise(_rate(F.col("tilt"), F.col("size") / F.col("unit")))
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    rates = tilted.select("source", "size", "source_size", "target", rate.alias("rate"), parts.alias("parts"))
    ordered = sized.join(rates, sized["source"].eqNullSafe(rates["source"]) & (sized["size"] == rates["size"]))
    ordered = ordered.select(
        "id", sized["source"], sized["size"], "source_size", "target", "rate", F.pmod("order", "parts").alias("part"), "order"
    )
    ordered = stored(ordered, "document-rates")
    groups = ordered.groupBy("source", "size", "part").agg(F.count("*").alias("n"), F.first("rate").alias("rate"))
    down = Window.partitionBy("source").orderBy(F.desc("size"), "part").rowsBetween(Window.unboundedPreceding, 0)
    groups = groups.withColumn("upto", F.floor(F.sum(F.col("n") * F.col("rate")).over(down) + 0.5))
    before = F.coalesce(F.lag("upto").over(Window.partitionBy("source").orderBy(F.desc("size"), "part")), F.lit(0))
    groups = groups.select(
        F.col("source").alias("g_source"), F.col("size").alias("g_size"), F.col("part").alias("g_part"), "n",
        (F.col("upto") - before).alias("quota"),
    )
    in_group = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "id"))
    same = ordered["source"].eqNullSafe(groups["g_source"]) & (ordered["size"] == groups["g_size"]) & (ordered["part"] == groups["g_part"])
    spread = ordered.withColumn("rank", in_group).join(groups, same)
    copies = F.floor(F.col("quota") / F.col("n")) + (F.col("rank") <= F.col("quota") % F.col("n")).cast("int")
    return spread.select(
        "id", "source", "size", "source_size", "target", F.least(F.greatest(copies, F.lit(0)), F.lit(2)).cast("long").alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mixed table: every document as many times as ``mixture_copies`` says, all columns intact.

    Rows are told apart by a key that is stored with them, since ids may be null or repeated.
    """
    keyed = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed-documents")
    doc = {name: F.col(f"doc.`{column}`") for name, column in (("id", id_col), ("text", text_col), ("source", source_col))}
    sized = keyed.select(F.col("row").alias("id"), F.xxhash64(doc["id"], doc["text"]).alias("order"), doc["source"].alias("source"), word_count(doc["text"]).alias("size"))
    taken = _copies(sized, weights, share, max_repeats).where("copies > 0").select(F.col("id").alias("row"), F.col("copies").cast("int").alias("copies"))
    repeated = keyed.join(broadcast_if_small(stored(taken, "copies")), "row")
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")

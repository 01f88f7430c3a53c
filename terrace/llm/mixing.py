"""Mixing sources to target weights along a time-varying curriculum.

Every source gets a target number of words and a weight schedule over training
time. The integral of the schedule is the source's cumulative demand. A document
lies at some offset in its source's words (in a fixed random order); inverting
the demand at that offset gives its position in training. Sources with a target
above their size are read several times, and documents are range-sorted by
position. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.common import saved

BUCKET_ROWS = 1000  # documents of a source that one running sum covers
BROADCAST_SOURCES = 100_000  # more sources than this are joined by shuffle


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def _pick(values: Sequence[float], rank: Column) -> Column:
    """The value for a source's rank, repeating ``values``."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod(rank - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source with its size and target. ``sized``: source, size.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``most`` (at least 1) times its source's
    size; what is above goes to the others by weight. The windows run over one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    whole = Window.partitionBy()
    ranked = sources.withColumn("rank", rank).withColumns(
        {"weight": _pick(weights, F.col("rank")), "limit": F.col("source_size") * F.lit(float(most)), "total": F.sum("source_size").over(whole)}
    )
    # Fill the sources that reach their limit first; the level is what a unit of weight gets.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("total") - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = ranked.withColumn("full", F.col("limit") <= level * F.col("weight"))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(whole)
    share = F.col("weight") / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    return full.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(rest * share)).drop("limit", "total", "full", "weight")


def mix(documents: DataFrame, id: str = "doc_id", source: str = "source", size: Column | None = None, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Columns ``row`` (the input row), ``size``, ``source_size``, ``target``,
    ``copies`` (how often the mix takes it, 0 to ``most``), ``offset`` (words of
    its source before it) and ``rank`` of its source.

    Null texts and empty ones have size 0. Rows with equal ids may stand in either order. The
    order within a source follows a hash of the id, so reruns agree. A source's
    running sum is split into buckets of about ``BUCKET_ROWS`` documents, so a
    dominant source is spread over many tasks.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), F.col(id).alias("id"),
        F.xxhash64(F.col(id)).alias("at"), (word_count(F.col("text")) if size is None else size).alias("size"),
    )
    light = saved(rows.select("source", "at", "size"))
    sources = saved(source_targets(light, weights, most))
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    bucket = F.pmod("at", F.ceil(F.col("source_rows") / BUCKET_ROWS)).alias("bucket")
    known = lambda df: df.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("bucket", bucket)
    sums = known(light).groupBy("rank", "bucket").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("rank", "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("rank", "bucket").orderBy("at", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = known(rows).withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))).join(sums, ["rank", "bucket"])
    offset = F.col("offset") + F.col("earlier")
    # A copy is taken if its middle lies within the target.
    copies = F.ceil(F.try_divide(F.col("target") - offset - F.col("size") / 2, F.col("source_size")))
    return placed.select(
        "row", "size", "source_size", "target", "rank", offset.alias("offset"),
        F.greatest(F.lit(0), F.least(F.lit(most), F.coalesce(copies, F.lit(1)))).alias("copies"),
    )


RAMPS = ((1, 1), (1.5, 0.5), (0.5, 1.5))  # weights at the start and at the end of training
ORDER = ("position", "rank", "offset", "copy")  # of training


def schedule(mixed: DataFrame, ramps: Sequence[tuple[float, float]] = RAMPS) -> DataFrame:
    """A row for each time that ``mix`` takes one, with ``copy`` (from 0) and
    ``position``, its time in training.

    ``ramps``: each source's weight at the start and at the end of training, in
    turn by rank; in between it changes linearly. With weights a and b, demand
    up to time t is a t + (b - a) t^2 / 2 of (a + b) / 2, solved here for t.
    """
    copies = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)))
    a, b = (_pick([ramp[i] for ramp in ramps], F.col("rank")) for i in (0, 1))
    middle = F.col("copy") * F.col("source_size") + F.col("offset") + F.col("size") / 2
    demand = F.coalesce(F.try_divide(middle, F.col("target")), F.lit(0.0)) * (a + b) / 2
    time = 2 * demand / (a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * demand)))
    return copies.withColumn("position", F.coalesce(time, F.lit(0.0)))


def curriculum(mixed: DataFrame, ramps: Sequence[tuple[float, float]] = RAMPS) -> DataFrame:
    """The rows that ``mix`` takes, repeats included, sorted by training position."""
    return schedule(mixed, ramps).orderBy(*ORDER).select("row.*")


def training_places(mixed: DataFrame, id: str = "doc_id", ramps: Sequence[tuple[float, float]] = RAMPS) -> DataFrame:
    """``id`` and ``places`` of each row that ``mix`` takes: where it stands in the
    sorted curriculum, counted from 0, once for each copy. Ids must be unique."""
    light = schedule(mixed, ramps).select(F.col(f"row.{id}").alias("id"), *ORDER)
    # The id of a sorted row has its partition's number in the upper bits; saving fixes it.
    ordered = saved(light.orderBy(*ORDER).select("id", F.monotonically_increasing_id().alias("at")))
    ordered = ordered.select("id", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("at"))
    earlier = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # over one row per partition
    parts = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", earlier.alias("earlier"))
    places = F.sort_array(F.collect_list(F.col("earlier") + F.col("at")))
    return ordered.join(F.broadcast(parts), "part").groupBy(F.col("id").alias(id)).agg(places.alias("places"))

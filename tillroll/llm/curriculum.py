"""Mixing sources to target weights that change over the course of training.

Each source has a schedule of weights over training time, from 0 to 1.  The
integral of its weight up to a time says how much of the source is wanted by
then.  Its documents stand in a queue, and a document that so many words come
before is due when that many are wanted: the inverse of the integral.  Sorted by
that time, the documents of all sources form the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.llm.tables import prefix_scan, stored

MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"

# Weights at points of training time, with straight lines between them.
Schedule = Sequence[tuple[float, float]]


def area(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def with_targets(sources: DataFrame, weight: Column, max_passes: int) -> DataFrame:
    """Add ``target``: each source's part, by ``weight``, of the words of all
    sources, at most ``max_passes`` times its own ``source_size``.

    What a source can't take goes to the others by weight.  ``level`` is the
    target per unit of weight of those that aren't full; it rises until no
    further source is filled.
    """
    limit = F.col("source_size") * max_passes
    filled_at = limit / weight
    level, full = -1.0, -1
    while True:
        now_full, room, open_weight = sources.agg(
            F.count_if(filled_at <= level), F.sum("source_size") - F.sum(F.when(filled_at <= level, limit).otherwise(0)),
            F.sum(F.when(filled_at > level, weight))).first()
        if now_full == full or not open_weight:
            return sources.withColumn("target", F.least(limit.cast("double"), weight * max(level, 0.0)))
        level, full = max(level, room / open_weight), now_full


def plan_mix(docs: DataFrame, schedules: Sequence[Schedule], choice: Column | None = None,
             max_passes: int = MAX_PASSES) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` has ``doc_id``, unique; ``source``; and ``text``, of which words
    count.  ``choice`` gives a source's place in ``schedules``, from ``source`` or
    ``number``, its place by name (null last); by default sources take turns.
    The integral of a schedule is the source's weight in the whole mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``schedule`` and ``start``, the words before the document in its source's
    queue, which is shuffled the same way in every run.  Null texts have no words.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))     # joins null sources as well
    sized = stored(docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).withColumn("source_key", key), "document-sizes")
    sources = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size")).withColumn("number", F.lit(1))
    by_name = F.col("source").asc_nulls_last()
    sources = prefix_scan(sources.repartitionByRange(by_name).sortWithinPartitions(by_name), ["number", "source_size"],
                          "source-order").drop("number").withColumnRenamed("number_before", "number")
    sources = stored(sources.withColumn("schedule", (F.col("number") % len(schedules) if choice is None else choice).cast("int")),
                     "source-schedules")
    weight = F.get(F.array(*[F.lit(area(s)) for s in schedules]), "schedule")
    sources = with_targets(sources, weight, max_passes).drop("source")
    order = ("number", "_shuffled", "doc_id")
    queue = join_dimension(sized, stored(sources, "source-targets"), "source_key").withColumn(
        "_shuffled", F.xxhash64(F.col("doc_id").cast("string")))
    placed = prefix_scan(queue.repartitionByRange(*order).sortWithinPartitions(*order), ["size"], "source-queues")
    return placed.select("doc_id", "source", "size", "source_size", "target", "schedule",
                         (F.col("size_before") - F.col("source_size_before")).alias("start"))


def training_order(plan: DataFrame, schedules: Sequence[Schedule]) -> DataFrame:
    """The documents of :func:`plan_mix` in the order in which they are trained on.

    A source is gone through again while its target isn't reached; the last
    document is cut there.  Returns a row for each time that a document is taken:
    ``doc_id``, ``source``, ``visit`` (from 0), ``words`` taken, ``time`` and
    ``position``, the words of all documents before it.  Files are in that order.
    """
    wanted, before = F.round("target").cast("long"), F.col("visit") * F.col("source_size") + F.col("start")
    visits = F.ceil((wanted - F.col("start")) / F.col("source_size")).cast("int")
    taken = plan.where(F.col("size") > 0).where(visits > 0).select(
        "*", F.explode(F.sequence(F.lit(0), visits - 1)).alias("visit")).select(
        "doc_id", "source", "visit", "schedule", F.least("size", wanted - before).alias("words"), (before / wanted).alias("part"))
    pieces = [(i, *map(float, (t0, w0, (w1 - w0) / (t1 - t0), area(s[:n + 1]) / area(s), area(s[:n + 2]) / area(s), area(s))))
              for i, s in enumerate(schedules) for n, ((t0, w0), (t1, w1)) in enumerate(zip(s, s[1:])) if t1 > t0 and w0 + w1 > 0]
    lines = plan.sparkSession.createDataFrame(
        pieces, "schedule int, begin double, weight double, slope double, low double, high double, whole double")
    # The words wanted since the line began are weight * t + slope * t ** 2 / 2.
    since = (F.col("part") - F.col("low")) * F.col("whole")
    root = F.sqrt(F.greatest(F.lit(0.0), F.col("weight") * F.col("weight") + 2 * F.col("slope") * since))
    passed = F.coalesce(F.try_divide(2 * since, F.col("weight") + root), F.lit(0.0))
    timed = taken.join(F.broadcast(lines), "schedule").where("part >= low and part < high").select(
        "doc_id", "source", "visit", "words", (F.col("begin") + passed).alias("time"))
    order = ("time", "source", "doc_id", "visit")
    return prefix_scan(timed.repartitionByRange(*order).sortWithinPartitions(*order), ["words"], "training-order").withColumnRenamed(
        "words_before", "position")

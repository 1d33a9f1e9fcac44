"""Documents of several sources mixed to target weights that change during training.

Training time runs from 0 to 1, and every source has a weight for each moment of
it. The integral of that schedule is the source's weight in the whole mix, which
sets how many words it owes. Its documents meet that demand in a fixed random
order, from the start again where one pass isn't enough: a copy that begins
after x words is due when the integral reaches x words. Sorted by the times at
which they are due, the copies of all sources are the training order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter.llm.storage import kept

#: (time, weight) knots from time 0 to time 1, with straight lines between them.
Schedule = Sequence[tuple[float, float]]

#: Weights 1, 2 and 3 in all: one steady, one that grows, one that fades.
SCHEDULES: Sequence[Schedule] = (
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 1.0), (1.0, 3.0)),
    ((0.0, 4.0), (0.5, 3.0), (1.0, 2.0)),
)

#: Most copies of one document in the mix.
MOST_COPIES = 3

#: Anything but white space of ASCII.
WORD = r"[^\x20\x09-\x0D]+"


def integrated(schedule: Schedule) -> tuple[Column, float]:
    """The stretches of a schedule (start, weight, slope, and the integral before it), and its whole integral."""
    stretches, total = [], 0.0
    for (start, weight), (end, last) in pairwise(schedule):
        values = (start, weight, (last - weight) / (end - start), total)
        names = ("start", "weight", "slope", "before")
        stretches.append(F.struct(*[F.lit(float(v)).alias(n) for v, n in zip(values, names, strict=True)]))
        total += (weight + last) / 2 * (end - start)
    return F.array(*stretches), total


def time_due(stretches: Column, owed: Column) -> Column:
    """The time at which a schedule's integral reaches ``owed``."""
    at = F.element_at(F.filter(stretches, lambda s: s["before"] <= owed), -1)
    rest = owed - at["before"]
    root = F.sqrt(F.greatest(at["weight"] * at["weight"] + 2 * rest * at["slope"], F.lit(0.0)))
    return at["start"] + F.coalesce(F.try_divide(2 * rest, at["weight"] + root), F.lit(0.0))


def source_targets(sources: DataFrame, schedules: Sequence[Schedule], most_copies: int) -> DataFrame:
    """Add to ``sources`` (source, source_size) the words each one owes, its weight and its schedule.

    Sources take the schedules in turn, in the order of ``source``. All sizes
    together are shared out by weight. No source owes more than ``most_copies``
    times its size: what is over is shared out among the others, so from the
    source that is exhausted first on, each owes its limit until the rest can
    bear equal shares.
    """
    columns, weights = zip(*map(integrated, schedules), strict=True)
    turn = F.pmod(F.row_number().over(Window.orderBy("source")) - 1, F.lit(len(schedules))) + 1
    limit = F.col("source_size") * most_copies
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.sum("limit").over(by_limit) + F.col("limit")
    bearing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("limit") * F.col("bearing") <= F.col("rest") * F.col("weight")
    level = F.max(F.when(~full, F.struct("bearing", (F.col("rest") / F.col("bearing")).alias("level")))).over(everything)
    return (
        sources.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn")))
        .withColumn("limit", limit)
        .withColumn("rest", rest)
        .withColumn("bearing", bearing)
        .withColumn("level", level["level"])
        .select(
            "source", "source_size", "weight",
            F.element_at(F.array(*columns), F.col("turn")).alias("stretches"),
            F.when(full, F.col("limit").cast("double")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def in_random_order(sizes: DataFrame) -> DataFrame:
    """Add to ``sizes`` (doc_id, source, size) the words of the source before each row, in an order fixed by hashes.

    Rows are summed in hashed groups first, about as many as a group has rows, so
    a source that holds most rows is still summed by many tasks.
    """
    groups = math.isqrt(sizes.count()) + 1
    drawn = sizes.withColumn("drawn", F.xxhash64("doc_id", "size")).withColumn("group", F.pmod("drawn", F.lit(groups)))
    before = Window.partitionBy("source").orderBy("group")
    firsts = (
        drawn.groupBy("source", "group").agg(F.sum("size").alias("held"))
        .select("source", "group", (F.sum("held").over(before) - F.col("held")).alias("first"))
    )
    inside = Window.partitionBy("source", "group").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        drawn.withColumn("reached", F.sum("size").over(inside))
        .join(firsts, ["source", "group"])
        .select("doc_id", "source", "size", (F.col("first") + F.col("reached") - F.col("size")).alias("start"))
    )


def last_documents(placed: DataFrame, most_copies: int) -> DataFrame:
    """What fills each source up to its target after the copies that end before it: source, met (their words), last.

    ``last`` holds the starts of the rows to take once more. The smallest and the
    largest spare document of every power of two in size are tried from the
    largest down, and each that still fits is taken.
    """
    met = placed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("met"))
    spare = placed.where((F.col("size") > 0) & (F.col("copies") < most_copies))
    tried = (
        spare.groupBy("source", "target", F.floor(F.log2("size")).alias("power"))
        .agg(F.min(F.struct("size", "start")).alias("least"), F.max(F.struct("size", "start")).alias("most"))
        .groupBy("source", "target").agg(F.flatten(F.collect_list(F.array("least", "most"))).alias("tried"))
    )
    missing = (F.col("target") - F.col("met")).alias("missing")
    filled = F.aggregate(
        F.sort_array(F.array_distinct("tried"), asc=False),
        F.struct(missing, F.array().cast("array<long>").alias("last")),
        lambda so_far, row: F.when(
            row["size"] <= so_far["missing"],
            F.struct((so_far["missing"] - row["size"]).alias("missing"), F.array_append(so_far["last"], row["start"]).alias("last")),
        ).otherwise(so_far),
    )
    return tried.join(met, "source").select("source", "met", filled["last"].alias("last"))


def mix_documents(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most_copies: int = MOST_COPIES) -> DataFrame:
    """When each row of ``docs`` (doc_id, text, source) is due in training, for each of its copies.

    Returns doc_id, size (words; a null text has none), source_size, target (words
    the source owes), taken (words of all copies of the row) and times (one for
    each copy, ascending; empty if the row isn't taken). Documents are taken
    whole; the last few of a source are chosen to bring it near its target.
    Sources take ``schedules``, whose weights are above 0 in all, in turn by code
    point; rows without a source are one, the last. Texts without words take no
    part and have no times. Repeated rows are rows of their own.
    """
    # A mark before the name puts a null source last and lets it be compared.
    source = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = kept(docs.select("doc_id", source.alias("source"), size.alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = kept(source_targets(totals, schedules, most_copies))
    fitting = F.greatest(F.floor(F.try_divide(F.col("target") - F.col("start") - F.col("size"), F.col("source_size"))) + 1, F.lit(0))
    placed = kept(
        in_random_order(sizes).join(targets, "source")
        .withColumn("copies", F.when(F.col("size") > 0, F.least(fitting, F.lit(most_copies))).otherwise(0))
    )
    owed = lambda words: F.try_divide(words * F.col("weight"), F.col("target"))
    passes = F.filter(F.sequence(F.lit(0), F.lit(most_copies - 1)), lambda i: i < F.col("copies"))
    times = F.transform(passes, lambda i: time_due(F.col("stretches"), owed(F.col("start") + i * F.col("source_size"))))
    is_last = F.coalesce(F.array_contains("last", F.col("start")) & (F.col("size") > 0), F.lit(False))
    end = F.when(is_last, F.array(time_due(F.col("stretches"), owed(F.col("met"))))).otherwise(F.array().cast("array<double>"))
    return placed.join(kept(last_documents(placed, most_copies)), "source", "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("copies") + is_last.cast("int"))).alias("taken"),
        F.concat(times, end).alias("times"),
    )


def training_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of ``docs`` (doc_id, text; ids name one row) as ``mix`` takes them: time, doc_id and text, sorted by time."""
    copies = mix.select("doc_id", F.explode("times").alias("time"))
    return copies.join(docs.select("doc_id", "text"), "doc_id").select("time", "doc_id", "text").orderBy("time", "doc_id")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's part in the mix, in the order in which it is first due."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).orderBy(F.get("times", F.lit(0)), "doc_id")

"""Mixing document sources to target weights by nested hash thresholds.

Every document gets a fixed pseudo-random number from its key. A source that
should contribute ``target`` words out of ``source_size`` takes all its documents
``floor(target / source_size)`` times, and once more those whose number lies below
a threshold. The threshold comes from histograms: words are summed by source and
hash bucket, the bucket in which the budget runs out is found, and only that bucket
is divided again. No step sorts documents, and the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import saved, small

HASH_BITS = 48
BUCKET_BITS = 12
MAX_REPEATS = 3.0


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_number(*key: str | Column) -> Column:
    """A document's fixed pseudo-random number of ``HASH_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - HASH_BITS)


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words each source should contribute, given one row (source, source_size, weight) each.

    The sources share the total size by weight. No target exceeds ``max_repeats``
    times its source's size; what it leaves over is shared by weight among the
    others, until none is above. Weights must be positive.
    """
    ceiling = F.col("source_size") * F.lit(max_repeats)
    share = None
    while True:
        # per unit of weight; a source is full once its share reaches its ceiling
        full = F.lit(False) if share is None else ceiling <= F.col("weight") * F.lit(share)
        total, kept, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, ceiling)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            return sources.withColumn("target", ceiling.cast("double"))
        after = ((total or 0) - (kept or 0)) / weight
        if share is not None and after <= share:
            break
        share = after
    return sources.withColumn("target", F.least(ceiling, F.col("weight") * F.lit(share)).cast("double"))


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, ``repeats`` of every document and the ``below`` that get one more."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    cuts = targets.withColumn("repeats", repeats.cast("long")).select(
        "source", "repeats", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("below"),
    )
    cuts = saved(cuts, "mix-cuts")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        at = F.shiftrightunsigned("number", shift)
        cut = small(cuts).withColumnRenamed("source", "of")
        sums = (
            docs.join(cut, F.col("source").eqNullSafe(F.col("of")))
            .where(F.shiftrightunsigned(at, BUCKET_BITS) == F.col("below"))
            .groupBy("source", at.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
        )
        # at most 2**BUCKET_BITS rows a source
        until = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        fits = F.col("until") <= F.col("budget")
        found = sums.withColumn("until", until).groupBy("source").agg(
            F.min(F.when(~fits, F.struct("bucket", "words"))).alias("edge"),
            F.max(F.when(fits, F.col("until"))).alias("taken"),
            F.max("bucket").alias("last"),
        )
        edge = F.coalesce(F.col("edge.bucket"), F.col("last") + 1, F.shiftleft("below", BUCKET_BITS))
        left = F.col("budget") - F.coalesce("taken", F.lit(0))
        if shift == 0:  # the last bucket is taken whole if that comes nearer
            edge = edge + F.when(F.col("edge.words") < 2 * left, 1).otherwise(0)
        found = found.withColumnRenamed("source", "of")
        cuts = saved(
            cuts.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "repeats", left.alias("budget"), edge.cast("long").alias("below")
            ),
            "mix-cuts",
        )
    return cuts.select("source", "repeats", "below")


def mix_sources(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Say how often the mix takes each document.

    ``docs`` has ``source``, ``size`` (words) and ``number`` (``mixing_number``)
    besides any other columns, ``targets`` what ``source_targets`` returns. Adds
    ``source_size``, ``target`` and ``copies``. A null source is a source of its
    own; documents of equal number are taken together; documents of size 0 cost
    nothing and follow their number like all others; an empty table stays empty.
    """
    light = docs.select("source", "size", "number")
    cuts = _thresholds(light, targets).withColumnRenamed("source", "cut_source")
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
    plan = saved(plan.select(F.col("source").alias("mix_source"), "source_size", "target", "repeats", "below"), "mix-plan")
    copies = F.col("repeats") + F.when(F.col("number") < F.col("below"), 1).otherwise(0)
    return (
        docs.join(small(plan), F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("copies", copies)
        .drop("mix_source", "repeats", "below")
    )


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Sizes and weights of the sources in ``docs``: by name, null last, they weigh 1 to
    ``cycle``, repeating. The ranking sees one row a source, never documents."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (F.pmod(rank - 1, F.lit(cycle)) + 1).cast("double"))

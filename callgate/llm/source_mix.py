"""Mixing sources to target weights by entropy balancing.

The mix should take a given number of words from every source while staying as
close as possible to the corpus as it is. Minimising the relative entropy to
the corpus, counted in words, under one word constraint per source is a convex
problem whose dual has one multiplier per source; Newton's method finds it and
every document gets the exponentially tilted rate ``exp(multiplier)``. Sources
are rows of a Spark table and iterate in parallel.

Rates are then rounded into whole copies. Documents have a fixed pseudo-random
order; those before a source's threshold get one copy more than the whole part
of their rate. The threshold is found by refining a histogram (no source is
ever sorted in one task), and a few single documents close the gap that is
left. The rounding needs only per-source values, so texts are never shuffled.
All of it is DataFrame code.

Rules: a document's size is its number of words (NULL text: 0). NULL is a
source of its own, ordered last. Rows that repeat id and text are taken or left
together. Results depend only on the rows, not on their order or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgate.llm.documents import WORD, packed, read_table, text_of, unpacked
from callgate.operators.ranking import number_rows
from callgate.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 40
ORDER_BITS = 60
LEVEL_BITS = 10
LEVELS = 3
SINGLE_DOCUMENTS = 5


def _measures(docs: DataFrame) -> list[Column]:
    text = text_of(docs)
    return [
        docs["source"].alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(docs["doc_id"], text), 64 - ORDER_BITS).alias("place"),
    ]


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size): sources in code-point order get
    the repeating ``weights`` and share ``share`` times all words; no target
    exceeds ``most`` times its source, and what is cut off is shared again."""
    weighted = number_rows(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    weighted = weighted.select("source", "source_size", weight.alias("weight"))
    limit = F.col("source_size") * float(most)
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight, full = 0.0, -1
    while True:  # the set of full sources only grows, so this ends
        is_full = limit <= F.col("weight") * per_weight
        state = weighted.agg(
            F.count(F.when(is_full, 1)).alias("full"),
            F.sum(F.when(is_full, limit).otherwise(0.0)).alias("used"),
            F.sum(F.when(~is_full, F.col("weight")).otherwise(0.0)).alias("free"),
        ).first()
        if state["full"] == full or not state["free"]:
            break
        full, per_weight = state["full"], (total - state["used"]) / state["free"]
    return weighted.select("source", "source_size", F.least(limit, F.col("weight") * per_weight).alias("target"))


def balanced_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate``: the exponential tilt that gives every source its target.

    Newton's method on each multiplier ``m`` of the dual
    ``source_size * exp(m) - target * m``."""
    ratio = F.col("target") / F.col("source_size")
    multiplier = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda m, _: m - (F.lit(1.0) - ratio * F.exp(-m))
    )
    return targets.withColumn("rate", F.when(F.col("target") > 0, F.exp(multiplier)).otherwise(0.0))


def rounding_rules(measures: DataFrame, rates: DataFrame) -> DataFrame:
    """Per source: ``whole`` copies for every document, one more for those whose
    place is below ``threshold``, the other way round for ``singles``."""
    whole = F.floor(F.col("rate") + 1e-9)
    rules = materialize(
        rates.withColumn("whole", whole)
        .withColumn("missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("threshold", F.lit(0).cast("long"))
        .withColumn("singles", F.array().cast("array<bigint>"))
        .withColumnRenamed("source", "mix_source")
    )
    same_source = F.col("source").eqNullSafe(F.col("mix_source"))
    up_to = Window.partitionBy("mix_source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        width = 1 << (ORDER_BITS - LEVEL_BITS * level)
        histogram = (
            measures.join(rules.select("mix_source", "threshold"), same_source)
            .withColumn("bucket", F.shiftright(F.col("place") - F.col("threshold"), ORDER_BITS - LEVEL_BITS * level))
            .filter((F.col("bucket") >= 0) & (F.col("bucket") < (1 << LEVEL_BITS)))
            .groupBy("mix_source", "bucket")
            .agg(F.sum("size").alias("words"))
            .withColumn("so_far", F.sum("words").over(up_to))
        )
        taken = (
            histogram.join(rules.select(F.col("mix_source").alias("s"), "missing"), F.col("mix_source").eqNullSafe(F.col("s")))
            .filter("so_far <= missing")
            .groupBy("s")
            .agg(F.max("so_far").alias("words"), F.max("bucket").alias("bucket"))
        )
        # The next level refines the bucket after the last one taken whole.
        rules = materialize(
            rules.join(taken, F.col("mix_source").eqNullSafe(F.col("s")), "left")
            .withColumn("missing", F.col("missing") - F.coalesce("words", F.lit(0)))
            .withColumn("threshold", F.col("threshold") + (F.coalesce("bucket", F.lit(-1)) + 1) * F.lit(width))
            .drop("s", "words", "bucket")
        )
    # Single documents close the gap: one that is left out joins in when words
    # are missing, one that was taken leaves when there are too many.
    gap = F.abs(F.abs("missing") - F.col("size"))
    for _ in range(SINGLE_DOCUMENTS):
        best = (
            measures.filter("size > 0")
            .join(rules.select("mix_source", "threshold", "missing", "singles"), same_source)
            .filter("(place < threshold) = (missing < 0) and not array_contains(singles, place)")
            .filter(gap < F.abs("missing"))
            .groupBy(F.col("mix_source").alias("s"))
            .agg(F.min(F.struct(gap.alias("gap"), "place", "size")).alias("best"))
        )
        change = F.when(F.col("missing") < 0, F.col("best.size")).otherwise(-F.col("best.size"))
        rules = materialize(
            rules.join(best, F.col("mix_source").eqNullSafe(F.col("s")), "left")
            .withColumn("missing", F.col("missing") + F.coalesce(change, F.lit(0)))
            .withColumn("singles", F.when(F.col("best").isNull(), F.col("singles")).otherwise(F.array_append("singles", F.col("best.place"))))
            .drop("s", "best")
        )
    return rules


COPIES = "whole + if((place < threshold) != array_contains(singles, place), 1, 0)"


def _rules(measures: DataFrame) -> DataFrame:
    sizes = measures.groupBy("source").agg(F.sum("size").alias("source_size"))
    return rounding_rules(measures, balanced_rates(source_targets(sizes)))


def mixed_words(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target (both of
    its source), copies, taken (words the mix takes from it)."""
    measures = materialize(docs.select(docs["doc_id"], *_measures(docs)))
    mixed = measures.join(_rules(measures), F.col("source").eqNullSafe(F.col("mix_source")))
    return mixed.withColumn("copies", F.expr(COPIES).cast("long")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every row left out, once or repeated as the mix asks."""
    rules = _rules(materialize(docs.select(*_measures(docs))))
    rows = docs.select(packed(docs).alias("row"), *_measures(docs))
    mixed = rows.join(rules, F.col("source").eqNullSafe(F.col("mix_source")))
    copies = F.expr(f"array_repeat(0, cast({COPIES} as int))")
    return unpacked(mixed.select("row", F.explode(copies).alias("copy")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each row of ``documents``."""
    return mixed_words(read_table(spark, tables_dir, "documents"))

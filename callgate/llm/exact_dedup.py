"""Exact deduplication that takes frequent texts out before the shuffle.

A corpus can hold one text in a third of its rows. Grouping by text digest
would send all of them to one task. Here a Misra-Gries summary (Spark's
``approx_top_k``, a frequent-items sketch) names the digests that may be
frequent, one aggregate verifies their true counts, and the few winners are
broadcast: their copies are settled where they are read. Every other digest has
a small group and takes an ordinary shuffle. All of it is DataFrame code.

Rules: NULL text counts as empty. Of equal texts the row with the largest
``doc_id`` stays (a NULL id is the smallest); of rows that repeat both id and
text exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgate.llm.documents import packed, read_table, text_of, unpacked
from callgate.session import materialize

# Any digest that makes up more than about 1/TRACKED of the rows is found.
TRACKED = 4096
FREQUENT = 1024


def _digests(docs: DataFrame) -> DataFrame:
    """(doc_id, row_no, digest) of every row, written once: the row numbers
    stay the same however often the table is read."""
    return materialize(
        docs.select(
            docs["doc_id"],
            F.monotonically_increasing_id().alias("row_no"),
            F.sha2(text_of(docs).cast("binary"), 256).alias("digest"),
        )
    )


def _winner() -> F.Column:
    return F.max(F.struct("doc_id", "row_no"))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """(digest, winner, group_size) of the digests that a frequent-items summary
    names and an exact count confirms; at most ``FREQUENT`` rows."""
    named = digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("top"))
    named = named.select(F.explode("top.item").alias("digest"))
    return (
        digests.join(F.broadcast(named), "digest", "left_semi")
        .groupBy("digest")
        .agg(_winner().alias("winner"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (the id that stays),
    group_size, kept, text_sha256."""
    digests = _digests(docs)
    frequent = materialize(frequent_digests(digests))
    settled = digests.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti").select(
        "digest", "doc_id", "row_no",
        F.max(F.struct("doc_id", "row_no")).over(same).alias("winner"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return settled.unionByName(rest).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, all columns kept. Copies of
    frequent texts are dropped where they are read; the texts that remain are
    shuffled once."""
    frequent = materialize(frequent_digests(_digests(docs)))
    rows = docs.select(
        packed(docs).alias("row"),
        docs["doc_id"].alias("doc_id"),
        F.sha2(text_of(docs).cast("binary"), 256).alias("digest"),
    )
    # All rows that reach this aggregate for one digest repeat the winner's id
    # and text; each task passes on one of them.
    winners = (
        rows.join(F.broadcast(frequent), "digest")
        .filter(F.col("doc_id").eqNullSafe(F.col("winner.doc_id")))
        .groupBy("digest")
        .agg(F.any_value("row").alias("row"))
        .select("row")
    )
    newest = Window.partitionBy("digest").orderBy(F.col("doc_id").desc_nulls_last())
    rest = (
        rows.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("place", F.row_number().over(newest))
        .filter("place = 1")
        .select("row")
    )
    return unpacked(winners.unionByName(rest))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts in ``documents``: which row of each stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"))

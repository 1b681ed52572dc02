"""Removal of multi-line passages that repeat across a corpus.

Boilerplate repeats in blocks of lines, at any offset in a page. A block stands
earlier in the corpus when each two consecutive lines of it do, so every two
consecutive lines of every text are looked up, and those with an earlier place (by
doc_id, then place) are removed. This takes whole blocks, from two lines on, whatever
surrounds them. All of it is DataFrame code.

Only SHA-256 digests of the lines are shuffled, never the lines.

Rules: NULL texts stay NULL. Single lines are never removed. Blank lines do not count
as lines of a passage; they go when they stand between two lines that go together. A
place that shares a line with the first one, as in a line written three times, is no
repeat. Rows that repeat id and text exactly are one document here and keep the same
lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.llm.documents import packed, read_table, text_of
from callgate.session import materialize


def line_pairs(text: Column) -> Column:
    """(start, end, digest) of every two consecutive lines that are not blank. The
    last line has no next one: its digest is NULL."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, place: F.struct(place.alias("place"), line.alias("line")))

    def pairs(at: Column) -> Column:
        return F.zip_with(
            at,
            F.slice(at, 2, F.size(at)),
            lambda a, b: F.struct(
                a["place"].alias("start"), b["place"].alias("end"), F.unhex(F.sha2(F.concat(a["line"], F.lit("\n"), b["line"]), 256)).alias("digest")
            ),
        )

    # An array of one, so that the lines are split once and not for each use.
    return F.transform(F.array(F.filter(lines, lambda at: at["line"].rlike(r"\S"))), pairs)[0]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, places): the lines to remove from each document."""
    rows = docs.select(docs["doc_id"], F.xxhash64(text_of(docs)).alias("text_hash"), F.explode(line_pairs(text_of(docs))).alias("pair"))
    rows = materialize(rows.select("doc_id", "text_hash", "pair.*").filter("digest IS NOT NULL"))
    where = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "start", "end")
    firsts = rows.groupBy("digest").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    at_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")) & (F.col("start") <= F.col("first.end"))
    later = rows.join(firsts, "digest").filter(~at_first)
    spans = later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return spans.select("doc_id", "text_hash", F.flatten(F.transform("spans", lambda span: F.sequence(span["start"], span["end"]))).alias("places"))


def with_unique_lines(docs: DataFrame) -> DataFrame:
    """(row, text, n_lines, n_removed): each row of ``docs`` whole, with the text
    that is left, and the numbers of its lines and of those removed."""
    removed = materialize(repeated_lines(docs)).select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "places")
    rows = docs.select(packed(docs).alias("row"), docs["doc_id"].alias("doc_id"), F.xxhash64(text_of(docs)).alias("text_hash"))
    # Hashed and not broadcast: the places to remove grow with the corpus.
    rows = rows.join(removed.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
    rows = rows.select("row", F.col("row")["text"].cast("string").alias("text"), "places")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places"))
        return F.transform(places, lambda place: lines[place])

    left = F.when(F.col("places").isNotNull(), F.transform(F.array(F.split("text", "\n", -1)), kept)[0])
    rows = rows.select("row", "text", left.alias("left"))
    n_lines = F.coalesce(F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return rows.select(
        "row",
        F.coalesce(F.array_join("left", "\n"), "text").alias("text"),
        n_lines.alias("n_lines"),
        F.when(F.col("left").isNotNull(), n_lines - F.size("left")).otherwise(0).alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without repeated passages: doc_id, text, n_lines, n_removed."""
    unique = with_unique_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return unique.select("row.doc_id", "text", "n_lines", "n_removed")

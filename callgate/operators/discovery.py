"""Matching manifest entries to delivered files, and naming what each
attempt produces.

Folder containment is a prefix test, which Spark cannot hash. Each file is
therefore expanded into the folders that contain it (its path depth is
small), and entries are joined on an exact folder key; the name pattern is
then checked as a regex on the joined rows. The entry side is a small
control frame: Spark's planner broadcasts it when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the measured size
at run time), so the file side is not shuffled for this join, however skewed
its folders are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgate.functions.text import (
    ancestor_folders,
    extension,
    glob_regex,
    sanitize_identifier,
    stem_hash,
)

def match_files(entries: DataFrame, files: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (entry, file) where the file lies under the entry's
    resolved folder at any depth and its name fits the pattern
    case-sensitively. Entries outside the root match nothing.

    ``entries`` needs ``resolved``, ``inside`` and ``file_pattern``; every
    other entry column is carried along. ``keys`` are further columns both
    sides must agree on (such as ``run_id`` when several runs are matched at
    once)."""
    e = (
        entries.where(F.col("inside") & F.col("file_pattern").isNotNull())
        .withColumn("_glob", glob_regex(F.col("file_pattern")))
        .withColumn("_folder", F.col("resolved"))
    )
    f = files.withColumn("_folder", F.explode(ancestor_folders(F.col("path")))).where(
        F.col("_folder").isNotNull()
    )
    joined = f.join(e, ["_folder", *keys])
    return joined.where(F.regexp_like(F.col("file_name"), F.col("_glob"))).drop("_folder", "_glob")


def folders_with_files(entries: DataFrame, files: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Entries whose resolved folder holds at least one of ``files`` at any
    depth (entry columns kept)."""
    f = files.select(*keys, F.explode(ancestor_folders(F.col("path"))).alias("resolved")).where(
        F.col("resolved").isNotNull()
    )
    return entries.where(F.col("inside")).join(f.distinct(), ["resolved", *keys], "left_semi")


def with_format(attempts: DataFrame) -> DataFrame:
    """Add ``extension``, reader ``format`` ('csv', 'tsv', 'xlsx' or NULL) and
    the unsupported-format ``load_error``. File content plays no part."""
    ext = extension(F.col("file_name"))
    fmt = F.when(ext == ".csv", "csv").when(ext == ".tsv", "tsv").when(ext == ".xlsx", "xlsx")
    return (
        attempts.withColumn("extension", ext)
        .withColumn("format", fmt)
        .withColumn(
            "load_error",
            F.when(F.col("format").isNull(), F.concat(F.lit("Unsupported source format: "), F.col("extension"))),
        )
    )


def with_object_names(attempts: DataFrame) -> DataFrame:
    """Add ``stem_hash``, ``object_name`` and the qualified names in the three
    zones: sanitize(table) _ sanitize(submitter) _ stem hash."""
    obj = F.concat_ws(
        "_",
        sanitize_identifier(F.col("table_name")),
        sanitize_identifier(F.col("submitter")),
        stem_hash(F.col("file_name")),
    )
    return (
        attempts.withColumn("stem_hash", stem_hash(F.col("file_name")))
        .withColumn("object_name", obj)
        .withColumn("staging_zone", sanitize_identifier(F.col("staging")))
        .withColumn("valid_zone", sanitize_identifier(F.col("valid")))
        .withColumn("invalid_zone", sanitize_identifier(F.col("invalid")))
        .withColumn("raw_name", F.concat_ws(".", "staging_zone", "object_name"))
        .withColumn("valid_name", F.concat_ws(".", "valid_zone", "object_name"))
        .withColumn("quarantine_name", F.concat_ws(".", "invalid_zone", "object_name"))
    )


def load_order_key():
    """Order in which a run loads its attempts: manifest line, then path
    upper-cased (code points), then path as is."""
    return [F.col("line_no"), F.upper(F.col("path")), F.col("path")]


def with_superseded(attempts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Flag attempts whose raw object (staging zone and object name, ignoring
    case) is written again later in load order, and count the group.

    The last writer per group comes from a partial-then-final ``max``
    aggregate, so a hot object never lands in one task as a whole group."""
    group_cols = list(group_cols or [])
    order = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(load_order_key())], F.col("file_id").alias("_kf"))
    keyed = attempts.withColumn("_order", order).withColumn("_zone", F.lower("staging_zone")).withColumn(
        "_obj", F.lower("object_name")
    )
    last = keyed.groupBy(*group_cols, "_zone", "_obj").agg(
        F.max("_order").alias("_last"), F.count(F.lit(1)).alias("group_size")
    )
    return (
        keyed.join(last, [*group_cols, "_zone", "_obj"])
        .withColumn("superseded", F.col("_order") != F.col("_last"))
        .drop("_order", "_last", "_zone", "_obj")
    )

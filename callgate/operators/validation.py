"""Header checks against contracts.

Everything here works on file-level frames, never on data records. Each
(file, contract) pair is checked in a single row: the file's header array and
the contract's column array meet once in a join, and bindings, missing and
unexpected columns and the messages are computed with array expressions over
that row, so no header field or alias is exploded into a join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgate.functions.text import fold, trim_unicode
from callgate.functions.types import ALLOWED_TYPES

ALLOWED_LIST_TEXT = ", ".join(ALLOWED_TYPES)


def header_rows(summaries: DataFrame) -> DataFrame:
    """One row per header field: ``file_id``, 1-based ``position``, ``name``
    exactly as submitted and its ``folded`` form."""
    return summaries.select("file_id", F.posexplode("header").alias("pos", "name")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), "name", fold(F.col("name")).alias("folded")
    )


def type_checks(columns: DataFrame) -> DataFrame:
    """Per contract column: is the type allowed, and the error message if not."""
    message = F.concat(
        F.lit("Unsupported column type '"), F.coalesce(F.col("type"), F.lit("")), F.lit("' for column '"),
        F.coalesce(F.col("canonical"), F.lit("")), F.lit("'. Allowed types: " + ALLOWED_LIST_TEXT),
    )
    return columns.select(
        "contract", "column_no", "canonical", "type", "allowed",
        F.when(~F.col("allowed"), message).alias("message"),
    )


def contract_specs(columns: DataFrame) -> DataFrame:
    """One row per contract: its columns in order, each with its aliases
    folded, and every folded alias of the contract (types allowed or not)."""
    cols = columns.select(
        "contract",
        F.struct(
            "column_no", "canonical", "type", "required", "allowed",
            F.coalesce(F.col("accepts"), F.array().cast("array<string>")).alias("accepts"),
            F.transform(F.coalesce(F.col("accepts"), F.array().cast("array<string>")), fold).alias("folded"),
        ).alias("c"),
    )
    spec = cols.groupBy("contract").agg(F.array_sort(F.collect_list("c")).alias("cols"))
    return spec.withColumn("all_folded", F.flatten(F.transform("cols", lambda c: c["folded"])))


def validate(pairs: DataFrame) -> DataFrame:
    """Check each (file, contract) pair in a single row.

    ``pairs`` holds ``header`` (the file's header names) and the contract's
    ``cols`` and ``all_folded`` (from :func:`contract_specs`). Everything is
    computed with array expressions over that row, so no header or alias is
    exploded or shuffled:

    ``bound``      per allowed column, the first alias in ``accepts`` order
                   whose folded form is a folded header name, at the first
                   header position with that name;
    ``missing``    required allowed columns with nothing bound;
    ``unexpected`` header fields matching no alias of any column;
    ``errors``, ``error_message``  type errors and missing columns, '; '-joined
                   in column order;
    ``warning``    the unexpected names sorted by lower case, then code points.
    """
    folded_header = F.transform(F.col("header"), fold)
    hfold = "_hfold"

    def bind(c):
        hit = F.array_position(F.transform(c["folded"], lambda a: F.array_contains(F.col(hfold), a)), True)
        alias_rank = hit.cast("int")
        return F.struct(
            c["column_no"].alias("column_no"),
            c["canonical"].alias("canonical"),
            F.when(hit > 0, F.element_at(c["accepts"], alias_rank)).alias("alias"),
            F.when(hit > 0, alias_rank).alias("alias_rank"),
            F.when(hit > 0, F.array_position(F.col(hfold), F.element_at(c["folded"], alias_rank)).cast("int")).alias("position"),
            c["required"].alias("required"),
            c["allowed"].alias("allowed"),
            c["accepts"].alias("accepts"),
            c["type"].alias("type"),
        )

    tried = F.transform(F.col("cols"), bind)
    bound = F.filter(tried, lambda b: b["allowed"] & b["position"].isNotNull())
    missing = F.transform(
        F.filter(tried, lambda b: b["allowed"] & b["required"] & b["position"].isNull()),
        lambda b: F.struct(
            b["column_no"].alias("column_no"),
            F.concat(
                F.lit("Missing required column '"), b["canonical"], F.lit("' (looked for ["),
                F.array_join(b["accepts"], ", "), F.lit("])"),
            ).alias("message"),
        ),
    )
    bad_types = F.transform(
        F.filter(F.col("cols"), lambda c: ~c["allowed"]),
        lambda c: F.struct(
            c["column_no"].alias("column_no"),
            F.concat(
                F.lit("Unsupported column type '"), F.coalesce(c["type"], F.lit("")), F.lit("' for column '"),
                F.coalesce(c["canonical"], F.lit("")),
                F.lit("'. Allowed types: " + ALLOWED_LIST_TEXT),
            ).alias("message"),
        ),
    )
    all_errors = F.array_sort(F.concat(bad_types, missing))
    positions = F.sequence(F.lit(1), F.greatest(F.size(F.col("header")), F.lit(1)))
    unexpected = F.filter(
        F.transform(
            F.arrays_zip(positions.alias("position"), F.col("header").alias("name"), F.col(hfold).alias("folded")),
            lambda h: F.struct(
                h["position"].cast("int").alias("position"),
                F.coalesce(trim_unicode(h["name"]), F.lit("")).alias("name"),
                (h["folded"].isNull() | ~F.array_contains(F.col("all_folded"), h["folded"])).alias("extra"),
                (h["position"].cast("int") <= F.size(F.col("header"))).alias("in_header"),
            ),
        ),
        lambda h: h["extra"] & h["in_header"],
    )
    names = F.array_sort(F.transform("_unexpected", lambda h: F.struct(F.lower(h["name"]).alias("k"), h["name"].alias("n"))))
    return (
        pairs.withColumn("header", F.coalesce(F.col("header"), F.array().cast("array<string>")))
        .withColumn(hfold, folded_header)
        .withColumn("bound", bound)
        .withColumn("missing", missing)
        .withColumn("_unexpected", unexpected)
        .withColumn("_errors", all_errors)
        .select(
            "*",
            F.size("_errors").cast("int").alias("errors"),
            F.when(F.size("_errors") > 0, F.array_join(F.transform("_errors", lambda e: e["message"]), "; ")).alias("error_message"),
            F.when(F.size("_unexpected") > 0, F.concat(
                F.lit("Ignoring unexpected columns: ["), F.array_join(F.transform(names, lambda x: x["n"]), ", "), F.lit("]"),
            )).alias("warning"),
            F.transform("_unexpected", lambda h: F.struct(h["position"].alias("position"), h["name"].alias("name"))).alias("unexpected"),
        )
        .drop(hfold, "_errors", "_unexpected")
    )

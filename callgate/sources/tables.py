"""The four input tables of a data call and the small frames derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgate.functions.text import contained_folder, file_name, trim_unicode
from callgate.functions.types import ALLOWED_TYPES

DEFAULT_ZONES = {"staging": "bronze_raw", "valid": "bronze", "invalid": "bronze_quarantine"}
MAIN_MANIFEST = "call_main.csv"


@dataclass
class IntakeTables:
    """Input tables of a data call.

    ``manifest_rows``   lines of the manifest files (which files feed which contract)
    ``table_contracts`` one row per contract file (target table, zones, columns)
    ``load_runs``       scheduled load invocations
    ``submitted_files`` delivered files with their raw bytes
    """

    manifest_rows: DataFrame
    table_contracts: DataFrame
    load_runs: DataFrame
    submitted_files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "IntakeTables":
        """Read the tables stored as ``<folder>/<name>.parquet``."""
        def load(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

        return cls(
            manifest_rows=load("manifest_rows"),
            table_contracts=load("table_contracts"),
            load_runs=load("load_runs"),
            submitted_files=load("submitted_files"),
        )


def manifest_entries(manifest_rows: DataFrame) -> DataFrame:
    """Manifest lines as ordered, trimmed entries with their folder resolved
    against the data root.

    Rows equal in (manifest, line_no) are copies of one line and count once.
    ``entry_no`` is the 1-based position within the manifest by ``line_no``.
    """
    rows = manifest_rows.dropDuplicates(["manifest", "line_no"])
    order = Window.partitionBy("manifest").orderBy("line_no")
    folder = trim_unicode(F.col("source_folder"))
    resolved, inside = contained_folder(folder)
    return rows.select(
        "manifest",
        F.col("line_no").cast("int").alias("line_no"),
        F.row_number().over(order).cast("int").alias("entry_no"),
        trim_unicode(F.col("submitter")).alias("submitter"),
        folder.alias("source_folder"),
        trim_unicode(F.col("file_pattern")).alias("file_pattern"),
        trim_unicode(F.col("contract")).alias("contract"),
        resolved.alias("resolved"),
        inside.alias("inside"),
    )


def _zone(name: str) -> F.Column:
    return F.coalesce(F.col("zones").getField(name), F.lit(DEFAULT_ZONES[name]))


def contract_columns(table_contracts: DataFrame) -> DataFrame:
    """One row per (contract, column): zones with defaults filled, 1-based
    ``column_no``, ``required`` with NULL as false, and whether the type name
    is on the allow-list (compared ignoring case, not trimmed)."""
    c = table_contracts.dropDuplicates(["contract"])
    return c.select(
        "contract",
        "table_name",
        _zone("staging").alias("staging"),
        _zone("valid").alias("valid"),
        _zone("invalid").alias("invalid"),
        F.posexplode("columns").alias("pos", "col"),
    ).select(
        "contract", "table_name", "staging", "valid", "invalid",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        F.col("col.canonical").alias("canonical"),
        F.col("col.type").alias("type"),
        F.coalesce(F.col("col.required"), F.lit(False)).alias("required"),
        F.col("col.accepts").alias("accepts"),
        F.coalesce(F.upper(F.col("col.type")).isin(ALLOWED_TYPES), F.lit(False)).alias("allowed"),
    )


def contract_rules(table_contracts: DataFrame) -> DataFrame:
    """One row per (contract, column, alias) with ``alias_rank`` the 1-based
    position in ``accepts``; an empty or NULL ``accepts`` gives one row with
    NULL alias. ``folded`` is the alias trimmed and lower-cased."""
    cols = contract_columns(table_contracts)
    return cols.select(
        "contract", "table_name", "staging", "valid", "invalid", "column_no",
        "canonical", "type", "required", "allowed",
        F.posexplode_outer("accepts").alias("rank0", "alias"),
    ).select(
        "contract", "table_name", "staging", "valid", "invalid", "column_no",
        "canonical", "type", "required", "allowed",
        (F.col("rank0") + 1).cast("int").alias("alias_rank"),
        "alias",
        F.lower(trim_unicode(F.col("alias"))).alias("folded"),
    )


def contract_tables(table_contracts: DataFrame) -> DataFrame:
    """One row per contract: table name, zones with defaults, column count and
    whether two canonical names are equal ignoring case."""
    c = table_contracts.dropDuplicates(["contract"])
    canon = F.transform(F.coalesce(F.col("columns"), F.array()), lambda x: F.lower(x["canonical"]))
    return c.select(
        "contract",
        "table_name",
        _zone("staging").alias("staging"),
        _zone("valid").alias("valid"),
        _zone("invalid").alias("invalid"),
        F.coalesce(F.size("columns"), F.lit(0)).alias("n_columns"),
        (F.size(F.array_distinct(canon)) < F.size(canon)).alias("dup_canonical"),
    )


def current_files(submitted_files: DataFrame, as_of=None) -> DataFrame:
    """The current delivery of every path: the latest ``modified_at`` (ties:
    larger ``file_id``), optionally among deliveries not after ``as_of``.

    Works on metadata only, as a partial-then-final aggregate per path, so
    file contents are never shuffled."""
    meta = submitted_files.select("file_id", "root", "path", "modified_at", "length")
    if as_of is not None:
        meta = meta.where(F.col("modified_at") <= F.lit(as_of))
    latest = meta.groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id", "root", "length")).alias("m")
    )
    return latest.select(
        F.col("m.file_id").alias("file_id"),
        F.col("m.root").alias("root"),
        "path",
        F.col("m.modified_at").alias("modified_at"),
        F.col("m.length").alias("length"),
        file_name(F.col("path")).alias("file_name"),
    )

"""Load runs as data: which files each run sees, which entries abort it, and
the verdicts of all its attempts, for many runs at once.

A run sees, per path, the latest delivery not after its ``run_at``. Instead
of recomputing that per run, each path's current delivery is found once per
run interval (between consecutive runs) and carried forward onto the runs
until a newer delivery takes over. The run schedule is a small control
table; it is read once on the driver to turn times into run ranks.

File-level work (parsing, header binding, validation) does not depend on the
run and is done once per file; only matching, superseding and ordering carry
``run_id``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgate.functions.text import file_name
from callgate.operators import discovery
from callgate.plans.datacall import MAX_FILES_PER_ENTRY, DataCall
from callgate.session import materialize
from callgate.sources.readers import OpenFile, stored_content
from callgate.sources.tables import MAIN_MANIFEST, IntakeTables, contract_tables, manifest_entries

# Entry checks in the order a run applies them.
ENTRY_CHECKS = ["outside_root", "missing_folder", "too_many_files", "no_files", "missing_contract", "bad_contract"]


def schedule(tables: IntakeTables, manifest: str | None = MAIN_MANIFEST, include_preview: bool = False,
             run_ids: list[int] | None = None) -> list:
    """Runs in time order (``run_at``, then ``run_id``). The schedule is a
    small control table, so it is gathered on the driver."""
    r = tables.load_runs.dropDuplicates(["run_id"])
    if manifest is not None:
        r = r.where(F.col("manifest") == manifest)
    if not include_preview:
        r = r.where(~F.col("generate_sql"))
    if run_ids is not None:
        r = r.where(F.col("run_id").isin(run_ids))
    return r.orderBy("run_at", "run_id").collect()


def last_run(tables: IntakeTables, manifest: str = MAIN_MANIFEST, preview: bool | None = False):
    """The latest run of ``manifest`` in time order, among loads
    (``preview=False``), previews (True) or all runs (None)."""
    r = tables.load_runs.where(F.col("manifest") == manifest)
    if preview is not None:
        r = r.where(F.col("generate_sql") == F.lit(preview))
    return r.orderBy(F.col("run_at").desc(), F.col("run_id").desc()).first()


class RunSet:
    """Attempts and verdicts of several runs, computed together."""

    def __init__(self, tables: IntakeTables, runs: list, max_files_per_entry: int = MAX_FILES_PER_ENTRY,
                 open_file: OpenFile = stored_content):
        self.tables = tables
        self.runs = runs
        self.cap = max_files_per_entry
        self.open_file = open_file
        spark = tables.load_runs.sparkSession
        self.spark = spark
        self.run_frame = spark.createDataFrame(
            [(r["run_id"], r["manifest"], r["run_at"], i + 1) for i, r in enumerate(runs)],
            "run_id bigint, manifest string, run_at timestamp, run_rank int",
        )

    @cached_property
    def visible(self) -> DataFrame:
        """(run_id, file) for every file current in each run.

        A delivery first becomes visible in the first run at or after its
        ``modified_at``. Per (path, first run) only the latest delivery
        matters, which a partial-then-final ``max`` finds however many times
        a path is redelivered; the window that carries it forward to later
        runs then sees at most one row per run and path."""
        n = len(self.runs)
        run_ats = F.array(*[F.lit(r["run_at"]) for r in self.runs]) if self.runs else F.array().cast("array<timestamp>")
        run_ids = F.array(*[F.lit(r["run_id"]) for r in self.runs]) if self.runs else F.array().cast("array<bigint>")
        meta = self.tables.submitted_files.select("file_id", "root", "path", "modified_at", "length")
        first = F.size(F.filter(run_ats, lambda t: t < F.col("modified_at"))) + 1
        per_rank = (
            meta.withColumn("_first", first)
            .where(F.col("_first") <= n)
            .groupBy("path", "_first")
            .agg(F.max(F.struct("modified_at", "file_id", "root", "length")).alias("m"))
        )
        by_path = Window.partitionBy("path").orderBy("_first")
        spans = per_rank.withColumn("_last", F.coalesce(F.lead("_first").over(by_path) - 1, F.lit(n)))
        return spans.withColumn("run_rank", F.explode(F.sequence("_first", "_last"))).select(
            F.element_at(run_ids, F.col("run_rank")).alias("run_id"),
            F.col("m.file_id").alias("file_id"),
            F.col("m.root").alias("root"),
            "path",
            F.col("m.modified_at").alias("modified_at"),
            F.col("m.length").alias("length"),
            file_name(F.col("path")).alias("file_name"),
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Each run's manifest entries."""
        e = manifest_entries(self.tables.manifest_rows)
        return self.run_frame.select("run_id", "manifest").join(e, "manifest")

    @cached_property
    def raw_matches(self) -> DataFrame:
        return materialize(discovery.match_files(self.entries, self.visible, keys=("run_id",)))

    @cached_property
    def entry_failures(self) -> DataFrame:
        """Per run, its first failing entry (line_no, error_kind, message)."""
        return first_entry_failures(
            self.entries, self.visible, self.raw_matches, self.tables, ("run_id",), self.cap
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per run: 'aborted' with the first failing check, or
        'completed'. A manifest without lines aborts too."""
        has_lines = self.entries.select("run_id").distinct().withColumn("_has", F.lit(True))
        f = self.run_frame.join(self.entry_failures, "run_id", "left").join(has_lines, "run_id", "left")
        kind = F.when(F.col("_has").isNull(), F.lit("empty_manifest")).otherwise(F.col("error_kind"))
        return f.select(
            "run_id", "manifest", "run_at", "run_rank",
            F.when(kind.isNull(), "completed").otherwise("aborted").alias("outcome"),
            kind.alias("error_kind"),
            "line_no",
            "message",
        ).transform(materialize)

    @cached_property
    def call(self) -> DataCall:
        """File-level validation shared by the completed runs' attempts."""
        done = self.outcomes.where(F.col("outcome") == "completed").select("run_id")
        matches = self.raw_matches.join(done, "run_id", "left_semi")
        return DataCall(self.tables, matches=matches, group_cols=["run_id"], max_files_per_entry=self.cap,
                        open_file=self.open_file)

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per attempt of each completed run, with run_rank."""
        return materialize(self.call.verdicts.join(self.run_frame.select("run_id", "run_at", "run_rank"), "run_id"))


def first_entry_failures(entries: DataFrame, visible: DataFrame, matches: DataFrame, tables: IntakeTables,
                         keys: tuple[str, ...], cap: int, group: tuple[str, ...] | None = None) -> DataFrame:
    """For each ``group`` (a run, or a manifest), the first entry by line_no
    that fails a check, with the first check it fails. ``keys`` are the
    columns entries and visible files share (``run_id`` for runs)."""
    group = tuple(group) if group is not None else tuple(keys)

    counts = matches.groupBy(*keys, "manifest", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    with_files = discovery.folders_with_files(entries, visible, keys).select(*keys, "manifest", "line_no").withColumn(
        "_has_files", F.lit(True)
    )
    contracts = contract_tables(tables.table_contracts).select("contract", "n_columns", "dup_canonical")
    e = (
        entries.join(counts, [*keys, "manifest", "line_no"], "left")
        .join(with_files, [*keys, "manifest", "line_no"], "left")
        .join(contracts, "contract", "left")
    )
    n = F.coalesce(F.col("_n"), F.lit(0))
    bad_name = F.col("contract").isNull() | F.col("contract").contains("..") | F.col("contract").contains("/")
    kind = (
        F.when(~F.col("inside"), "outside_root")
        .when(F.col("_has_files").isNull(), "missing_folder")
        .when(n > cap, "too_many_files")
        .when(n == 0, "no_files")
        .when(bad_name | F.col("n_columns").isNull(), "missing_contract")
        .when((F.col("n_columns") == 0) | F.col("dup_canonical"), "bad_contract")
    )
    message = (
        F.when(kind == "outside_root", F.concat(F.lit("Source folder is outside the data root: "), F.coalesce("source_folder", F.lit(""))))
        .when(kind == "missing_folder", F.concat(F.lit("Source folder not found: "), F.col("source_folder")))
        .when(kind == "too_many_files", F.concat(F.lit(f"More than {cap} files match in "), F.col("source_folder")))
        .when(kind == "no_files", F.concat(F.lit("No files found in "), F.col("source_folder"), F.lit(" matching pattern "), F.col("file_pattern")))
        .when(kind == "missing_contract", F.concat(F.lit("Contract not found: "), F.coalesce("contract", F.lit(""))))
        .when(kind == "bad_contract", F.concat(F.lit("Contract has no columns or repeats a column: "), F.col("contract")))
    )
    failing = e.withColumn("_kind", kind).withColumn("_msg", message).where(F.col("_kind").isNotNull())
    first = failing.groupBy(*group).agg(F.min(F.struct("line_no", "_kind", "_msg")).alias("f"))
    return first.select(
        *group,
        F.col("f.line_no").alias("line_no"),
        F.col("f._kind").alias("error_kind"),
        F.col("f._msg").alias("message"),
    )

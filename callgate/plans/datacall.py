"""One view of a data call: a manifest, the contracts, and the files visible
at a point in time.

:class:`DataCall` builds every file-level frame lazily and shares them:
entries, matched attempts, reader formats, parse summaries, header bindings,
validation messages and verdicts. Data records are only produced by
:meth:`DataCall.records`, for the attempts that need them, and are never
shuffled: the per-file information they need (contract positions, lineage)
travels with the file into the scan.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgate.functions.casts import cast_sql, strict_sql
from callgate.functions.types import ALLOWED_TYPES, SPARK_TYPES
from callgate.operators import discovery, validation
from callgate.operators.ranking import number_rows
from callgate.session import materialize
from callgate.sources.large_files import read_large_files
from callgate.sources.readers import OpenFile, scan_records, scan_summaries, stored_content
from callgate.sources.tables import (
    MAIN_MANIFEST,
    IntakeTables,
    contract_columns,
    contract_rules,
    contract_tables,
    current_files,
    manifest_entries,
)

MAX_FILES_PER_ENTRY = 10_000
# Text size of the file-level rows that travel to the contents in one broadcast.
BLOCK_BYTES = 64_000_000


class DataCall:
    """File-level frames of one manifest over the files visible at ``as_of``
    (all current files when ``as_of`` is None)."""

    def __init__(self, tables: IntakeTables, manifest: str = MAIN_MANIFEST, as_of=None,
                 max_files_per_entry: int = MAX_FILES_PER_ENTRY, matches: DataFrame | None = None,
                 group_cols: list[str] | None = None, block_bytes: int = BLOCK_BYTES,
                 open_file: OpenFile = stored_content):
        self.tables = tables
        # Shared frames are computed once into the shared checkpoint folder:
        # later plans stay small, and the re-read carries measured sizes for
        # broadcast planning.
        self._keep = materialize
        self.manifest = manifest
        self.as_of = as_of
        self.max_files_per_entry = max_files_per_entry
        self.block_bytes = block_bytes
        self.open_file = open_file
        # Several runs can share one DataCall: ``matches`` then carries a
        # ``run_id`` and ``group_cols`` keeps superseding within each run.
        self._matches = matches
        self.group_cols = list(group_cols or [])

    # ------------------------------------------------------------------ inputs
    @cached_property
    def all_entries(self) -> DataFrame:
        return manifest_entries(self.tables.manifest_rows)

    @cached_property
    def entries(self) -> DataFrame:
        return self.all_entries.where(F.col("manifest") == self.manifest)

    @cached_property
    def columns(self) -> DataFrame:
        return contract_columns(self.tables.table_contracts)

    @cached_property
    def rules(self) -> DataFrame:
        return contract_rules(self.tables.table_contracts)

    @cached_property
    def contracts(self) -> DataFrame:
        return contract_tables(self.tables.table_contracts)

    @cached_property
    def files(self) -> DataFrame:
        return current_files(self.tables.submitted_files, self.as_of)

    # --------------------------------------------------------------- discovery
    @cached_property
    def all_matches(self) -> DataFrame:
        """(manifest, line_no, file) for every entry of every manifest."""
        return discovery.match_files(self.all_entries, self.files)

    @cached_property
    def matches(self) -> DataFrame:
        if self._matches is not None:
            return self._matches
        return discovery.match_files(self.entries, self.files)

    @cached_property
    def attempts(self) -> DataFrame:
        """One row per (entry, matched file) of the manifest, with the entry's
        contract, its table and zones, the reader format and object names."""
        c = self.contracts.select("contract", "table_name", "staging", "valid", "invalid")
        a = self.matches.join(c, "contract", "left")
        return self._keep(discovery.with_object_names(discovery.with_format(a)))

    @cached_property
    def attempted_files(self) -> DataFrame:
        """Distinct matched files with their metadata and reader format."""
        return self.attempts.select("file_id", "path", "file_name", "length", "format", "extension").dropDuplicates(
            ["file_id"]
        )

    def with_content(self, files: DataFrame) -> DataFrame:
        """Attach file bytes to a file-level frame; the bytes never shuffle.

        The file-level side is broadcast in blocks of bounded size, cut by
        ranges of ``file_id``. Each range is pushed into the content scan, so
        a block reads only the row groups that can hold its files."""
        content = self.tables.submitted_files.select("file_id", "content")
        blocks = [
            content.where(F.col("file_id").between(low, high)).join(
                F.broadcast(files.where(F.col("file_id").between(low, high))), "file_id"
            )
            for low, high in id_ranges(files, self.block_bytes)
        ]
        return reduce(DataFrame.unionByName, blocks)

    # ----------------------------------------------------------------- parsing
    @cached_property
    def large_files(self) -> tuple[DataFrame, DataFrame] | None:
        """(summaries, records) of the matched delimited files whose row names a
        ``location`` instead of holding their content."""
        if "location" not in self.tables.submitted_files.columns:
            return None
        located = self.tables.submitted_files.where("location IS NOT NULL").select("file_id", "location")
        delimited = self.attempted_files.where(F.col("format").isin("csv", "tsv") & (F.col("length") > 0))
        return read_large_files(delimited.join(located, "file_id"))

    @cached_property
    def summaries(self) -> DataFrame:
        """Parse summary of every matched file with a reader format."""
        readable_kind = self.attempted_files.where(F.col("format").isNotNull() & (F.col("length") > 0)).select(
            "file_id", "format"
        )
        if not self.large_files:
            return scan_summaries(self.with_content(readable_kind), self.open_file)
        large = self._keep(self.large_files[0])
        rest = readable_kind.join(large, "file_id", "left_anti")
        return scan_summaries(self.with_content(rest), self.open_file).unionByName(large)

    @cached_property
    def health(self) -> DataFrame:
        """One row per matched file: format, damage counters and readability."""
        s = self.summaries.select(
            "file_id", "header", "record_count", "ragged_records", "replaced_chars", "corrupt", "delimiter"
        )
        f = self.attempted_files.join(s, "file_id", "left")
        zero = F.col("length") == 0
        return f.select(
            "file_id", "path", "file_name", "format", "extension", "header", "delimiter",
            zero.alias("zero_bytes"),
            F.when(F.col("format").isin("csv", "tsv"), F.coalesce("ragged_records", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("ragged_records"),
            ((F.col("format") == "xlsx") & F.coalesce(F.col("corrupt"), F.lit(False))).alias("corrupt_archive"),
            F.when(F.col("format").isin("csv", "tsv"), F.coalesce("replaced_chars", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("replaced_chars"),
            (
                F.col("format").isNotNull() & ~zero
                & (F.coalesce(F.col("ragged_records"), F.lit(0)) == 0)
                & ~F.coalesce(F.col("corrupt"), F.lit(False))
            ).alias("readable"),
            "record_count",
        ).transform(self._keep)

    # -------------------------------------------------------------- validation
    @cached_property
    def readable_attempts(self) -> DataFrame:
        h = self.health.select("file_id", "readable", "record_count")
        return self.attempts.join(h, "file_id").where(F.col("readable"))

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct (file_id, contract) of readable attempts."""
        return self.readable_attempts.select("file_id", "contract").distinct()

    @cached_property
    def headers(self) -> DataFrame:
        return validation.header_rows(
            self.health.where(F.col("readable")).select("file_id", "header")
        )

    @cached_property
    def type_checks(self) -> DataFrame:
        return validation.type_checks(self.columns)

    @cached_property
    def specs(self) -> DataFrame:
        return validation.contract_specs(self.columns)

    @cached_property
    def checks(self) -> DataFrame:
        """Validation of every readable (file, contract) pair, one row each."""
        p = (
            self.pairs.join(self.health.select("file_id", "header"), "file_id")
            .join(self.specs, "contract", "left")
            .withColumn("cols", F.coalesce(F.col("cols"), F.array().cast(self.specs.schema["cols"].dataType)))
            .withColumn("all_folded", F.coalesce(F.col("all_folded"), F.array().cast("array<string>")))
        )
        return self._keep(
            validation.validate(p).select(
                "file_id", "contract", "bound", "missing", "unexpected", "errors", "error_message", "warning"
            )
        )

    @cached_property
    def bindings(self) -> DataFrame:
        """One row per bound contract column of each readable pair."""
        return self.checks.select("file_id", "contract", F.explode("bound").alias("b")).select(
            "file_id", "contract",
            F.col("b.column_no").alias("column_no"),
            F.col("b.canonical").alias("canonical"),
            F.col("b.alias").alias("alias"),
            F.col("b.alias_rank").alias("alias_rank"),
            F.col("b.position").alias("position"),
        )

    @cached_property
    def missing(self) -> DataFrame:
        return self.checks.select("file_id", "contract", F.explode("missing").alias("m")).select(
            "file_id", "contract", F.col("m.column_no").alias("column_no"), F.col("m.message").alias("message")
        )

    @cached_property
    def unexpected(self) -> DataFrame:
        return self.checks.select("file_id", "contract", F.explode("unexpected").alias("u")).select(
            "file_id", "contract", F.col("u.position").alias("position"), F.col("u.name").alias("name")
        )

    @cached_property
    def errors(self) -> DataFrame:
        return self.checks.where(F.col("errors") > 0).select("file_id", "contract", "errors", "error_message")

    @cached_property
    def warnings(self) -> DataFrame:
        return self.checks.where(F.col("warning").isNotNull()).select("file_id", "contract", "warning")

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per attempt: status ('valid', 'quarantined', 'failed'),
        load_error, error_message, warning, row_count and superseded."""
        h = self.health.select("file_id", "readable", "record_count", "zero_bytes", "ragged_records", "corrupt_archive")
        checks = self.checks.select("file_id", "contract", "errors", "error_message", "warning")
        a = self.attempts.join(h, "file_id", "left").join(checks, ["file_id", "contract"], "left")
        readable = F.coalesce(F.col("readable"), F.lit(False))
        unreadable_error = (
            F.when(F.col("zero_bytes"), F.lit("Malformed file: zero bytes"))
            .when(F.col("corrupt_archive"), F.lit("Malformed file: not a readable workbook"))
            .when(F.col("ragged_records") > 0, F.concat(F.lit("Malformed file: "), F.col("ragged_records").cast("string"), F.lit(" ragged records")))
            .otherwise(F.lit("Malformed file"))
        )
        a = a.select(
            *[c for c in self.attempts.columns if c != "load_error"],
            F.when(F.col("format").isNull(), F.col("load_error")).when(~readable, unreadable_error).alias("load_error"),
            F.when(F.col("format").isNull() | ~readable, F.lit("failed"))
            .when(F.col("errors") > 0, F.lit("quarantined"))
            .otherwise(F.lit("valid"))
            .alias("status"),
            F.when(readable, F.col("error_message")).alias("error_message"),
            F.when(readable, F.col("warning")).alias("warning"),
            F.when(readable, F.col("record_count")).cast("long").alias("row_count"),
        )
        return self._keep(discovery.with_superseded(a, self.group_cols))

    def load_order(self) -> DataFrame:
        """Attempts numbered 1..n in the order a run loads them."""
        return number_rows(
            self.attempts.select("line_no", "file_id", "path"),
            [*discovery.load_order_key(), F.col("file_id")],
            "load_no",
        )

    # ------------------------------------------------------------- conformance
    def contract_layout(self, contracts: list[str]) -> dict[str, list]:
        """Contract columns (in order) for the named contracts, gathered on
        the driver to build typed select lists. Contracts are small."""
        rows = (
            self.columns.where(F.col("contract").isin(contracts))
            .select("contract", "column_no", "canonical", "type", "allowed")
            .orderBy("contract", "column_no")
            .collect()
        )
        layout: dict[str, list] = {}
        for r in rows:
            layout.setdefault(r["contract"], []).append(r)
        return layout

    def positions(self) -> DataFrame:
        """(file_id, contract, positions map<column_no, position>) of bound
        columns, one row per readable pair, read off its checks row."""
        return self.checks.select(
            "file_id", "contract",
            F.map_from_entries(F.transform("bound", lambda b: F.struct(b["column_no"], b["position"]))).alias("positions"),
        )

    def winning_valid(self) -> DataFrame:
        """Valid attempts that are not superseded."""
        return self.verdicts.where((F.col("status") == "valid") & ~F.col("superseded"))

    def records(self, attempts: DataFrame, carry: list[str]) -> DataFrame:
        """Data records of the files of ``attempts`` (file-level frame with
        ``file_id`` and ``format``), carrying the named attempt columns."""
        wanted = attempts.select("file_id", "format", *carry)
        records = scan_records(self.with_content(wanted), carry, self.open_file)
        if not self.large_files:
            return records
        # Their content is NULL, which gives the scan above no records.
        summaries, large = self.large_files
        wanted = wanted.join(summaries.where("ragged_records = 0").select("file_id"), "file_id", "left_semi")
        return records.unionByName(large.join(F.broadcast(wanted), "file_id").select(*records.columns))

    def conformed(self, table_name: str, strict_casts: bool = False) -> DataFrame:
        """Union of the conformed records of every valid, winning attempt whose
        contract targets ``table_name``: canonical columns typed and renamed,
        then lineage (submitter, file_id, path, record_no)."""
        wins = self.winning_valid().where(F.col("table_name") == table_name)
        # Contracts of the attempts that target the table (even when none is
        # valid, so an empty result still has the contract's columns).
        contracts = [
            r["contract"]
            for r in self.attempts.where(F.col("table_name") == table_name).select("contract").distinct().collect()
        ] or [
            r["contract"]
            for r in self.contracts.where(F.col("table_name") == table_name).select("contract").collect()
        ]
        if not contracts:
            raise ValueError(f"no contract targets table {table_name!r}")
        layout = self.contract_layout(contracts)
        wins = wins.join(self.positions(), ["file_id", "contract"], "left")
        parts = []
        for contract in sorted(layout):
            cols = layout[contract]
            recs = self.records(
                wins.where(F.col("contract") == contract),
                ["submitter", "path", "positions"],
            )
            parts.append(recs.select(*conformed_columns(cols, strict_casts), "submitter", "file_id", "path", "record_no"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def bound_values(self, attempts: DataFrame) -> DataFrame:
        """One row per (record, bound column) of ``attempts``: file_id,
        line_no, column_no, canonical, type (upper-cased) and raw text."""
        bound = self.checks.select(
            "file_id", "contract",
            F.transform(
                "bound",
                lambda b: F.struct(
                    b["column_no"].alias("column_no"), b["canonical"].alias("canonical"),
                    F.upper(b["type"]).alias("type"), b["position"].alias("position"),
                ),
            ).alias("bound"),
        )
        a = attempts.join(bound, ["file_id", "contract"])
        recs = self.records(a, ["line_no", "bound"])
        return recs.select("file_id", "line_no", "record_no", "fields", F.explode("bound").alias("b")).select(
            "file_id", "line_no", "record_no",
            F.col("b.column_no").alias("column_no"),
            F.col("b.canonical").alias("canonical"),
            F.col("b.type").alias("type"),
            F.try_element_at(F.col("fields"), F.col("b.position")).alias("raw"),
        )


def id_ranges(files: DataFrame, block_bytes: int) -> list[tuple[int | None, int | None]]:
    """Inclusive ranges of ``file_id`` that split ``files`` into parts of about
    ``block_bytes`` of text; one range of NULLs, which holds no row, when empty."""
    size = F.octet_length(F.struct("*").cast("string"))
    total = files.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high"), F.sum(size).alias("size")).first()
    n = -(-(total["size"] or 0) // block_bytes)
    if n <= 1:
        return [(total["low"], total["high"])]
    cuts = files.agg(F.percentile_approx("file_id", [i / n for i in range(1, n)], 100 * n)).first()[0]
    lows = sorted({total["low"], *(cut + 1 for cut in cuts if cut < total["high"])})
    return list(zip(lows, [low - 1 for low in lows[1:]] + [total["high"]]))


def conformed_columns(cols: list, strict_casts: bool) -> list[Column]:
    """Typed canonical columns for one contract from a ``positions`` map."""
    out = []
    for c in cols:
        name = sanitized_name(c["canonical"])
        if (c["type"] or "").upper() not in SPARK_TYPES:
            # No file conforms to a contract with such a type.
            out.append(F.lit(None).cast("string").alias(name))
            continue
        raw = f"try_element_at(fields, try_element_at(positions, {c['column_no']}))"
        out.append(F.expr(strict_sql(raw, c["type"], name) if strict_casts else cast_sql(raw, c["type"])).alias(name))
    return out


def sanitized_name(name: str | None) -> str:
    """Driver-side twin of :func:`callgate.functions.text.sanitize_identifier`
    for column names of select lists."""
    import regex

    if name is None or name == "":
        return "_"
    out = regex.sub(r"[^\p{L}\p{Nd}_]", "_", name)
    if regex.match(r"^\p{Nd}", out):
        out = "_" + out
    return out


def cast_ok(values: DataFrame) -> DataFrame:
    """Add ``ok`` to rows with ``raw`` and upper-cased ``type``: whether the text
    casts to its contract type."""
    rules = " ".join(f"when type = '{t}' then {cast_sql('raw', t)} is not null" for t in ALLOWED_TYPES)
    return values.withColumn("ok", F.expr(f"case {rules} end"))

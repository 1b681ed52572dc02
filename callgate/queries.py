"""Named queries over a data call's tables.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
four input tables as ``<name>.parquet`` (see :class:`IntakeTables`), and
returns a DataFrame. Functions that load (write raw data, ledgers and views)
take an optional ``warehouse`` folder; by default they use a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgate.functions.casts import cast_text_to
from callgate.functions.text import fold, sanitize_identifier, stem, stem_hash
from callgate.functions.types import FAMILIES, SPARK_TYPES
from callgate.operators import discovery
from callgate.plans import catalog
from callgate.plans.datacall import MAX_FILES_PER_ENTRY, DataCall, cast_ok, conformed_columns
from callgate.plans.load import apply_runs, result_rows, run_summary_of
from callgate.plans.preview import preview_actions
from callgate.plans.register import newest_values
from callgate.plans.runs import RunSet, first_entry_failures, last_run, schedule
from callgate.plans.warehouse import LoadInterrupted, Warehouse
from callgate.session import shared_folder
from callgate.sources.readers import OpenFile, stored_content
from callgate.sources.tables import MAIN_MANIFEST, IntakeTables, manifest_entries


VIEWS_AT_ONCE = 25  # whose rows one statement counts

# Reference SQL (DuckDB dialect, input tables registered as views under their
# names) for queries whose result plain SQL states directly; tests compare the
# Spark queries with it.
_HERE = Path(__file__).parent
MANIFEST_SCAN_SQL = (_HERE / "manifest_scan.sql").read_text()
TYPE_ALLOW_LIST_SQL = (_HERE / "type_allow_list.sql").read_text()
SANITIZE_IDENTIFIER_SQL = (_HERE / "sanitize_identifier.sql").read_text()


def _call(spark: SparkSession, tables_dir: str, **kw) -> DataCall:
    return DataCall(IntakeTables.read(spark, tables_dir), **kw)


def _last_load(spark: SparkSession, tables_dir: str) -> DataCall:
    """The main data call as its latest load saw it: later deliveries wait for
    the next run. Without any load there is nothing to wait for."""
    tables = IntakeTables.read(spark, tables_dir)
    run = last_run(tables)
    return DataCall(tables, as_of=run["run_at"] if run else None)


# ---------------------------------------------------------------- manifests
def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest lines as ordered entries, fields trimmed of Unicode white space."""
    e = manifest_entries(IntakeTables.read(spark, tables_dir).manifest_rows)
    return e.select("manifest", "line_no", "entry_no", "submitter", "source_folder", "file_pattern", "contract")


def path_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each manifest folder stays inside the data root, and its
    lexically resolved form."""
    e = manifest_entries(IntakeTables.read(spark, tables_dir).manifest_rows)
    return e.select("manifest", "line_no", "resolved", "inside")


def contract_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts flattened to (contract, column, alias) with defaults filled."""
    dc = _call(spark, tables_dir)
    return dc.rules.select(
        "contract", "table_name", "staging", "valid", "invalid", "column_no", "canonical", "type",
        "required", "alias_rank", "alias", "folded",
    )


def type_allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract column's type checked against the allowed names."""
    return _call(spark, tables_dir).type_checks


# ---------------------------------------------------------------- discovery
def file_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files matched by every manifest entry inside the root."""
    return _call(spark, tables_dir).all_matches.select("manifest", "line_no", "file_id", "path", "file_name")


def manifest_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attempt per (main-manifest entry, matched current file)."""
    return _call(spark, tables_dir).attempts.select("line_no", "file_id", "path", "submitter", "contract", "table_name")


def match_guard(spark: SparkSession, tables_dir: str, cap: int = 10_000) -> DataFrame:
    """Matches per main-manifest entry, flagging none and more than ``cap``."""
    dc = _call(spark, tables_dir)
    counts = dc.matches.groupBy("line_no").agg(F.count(F.lit(1)).alias("n"))
    e = dc.entries.where(F.col("inside")).select("line_no").join(counts, "line_no", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    status = F.when(n == 0, "no_files").when(n > cap, "too_many_files").otherwise("ok")
    return e.select("line_no", n.alias("matches"), status.alias("status"))


def format_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader chosen from each attempt's extension, or the unsupported error."""
    return _call(spark, tables_dir).attempts.select("line_no", "file_id", "extension", "format", "load_error")


def load_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts numbered in the order a run loads them."""
    return _call(spark, tables_dir).load_order().select("line_no", "file_id", "load_no")


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts sharing a raw object (ignoring case) and which one wins."""
    dc = _call(spark, tables_dir)
    a = discovery.with_superseded(dc.attempts).where(F.col("group_size") > 1)
    order = dc.load_order()
    return a.join(order.select("line_no", "file_id", "load_no"), ["line_no", "file_id"]).select(
        "line_no", "file_id", "object_name", "load_no", (~F.col("superseded")).alias("winner")
    )


def object_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, valid and quarantine object names of each attempt."""
    return _call(spark, tables_dir).attempts.select(
        "line_no", "file_id", "object_name", "raw_name", "valid_name", "quarantine_name"
    )


def stem_hash_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem and 8-hex-digit stem hash of each matched file."""
    f = _call(spark, tables_dir).attempted_files
    return f.select(
        "file_id", "file_name", stem(F.col("file_name")).alias("stem"), stem_hash(F.col("file_name")).alias("stem_hash")
    )


def sanitize_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitter, table and zone names turned into safe identifiers."""
    dc = _call(spark, tables_dir)
    names = (
        dc.all_entries.select(F.col("submitter").alias("name"))
        .unionByName(dc.contracts.select(F.col("table_name").alias("name")))
        .unionByName(dc.contracts.select(F.col("staging").alias("name")))
        .unionByName(dc.contracts.select(F.col("valid").alias("name")))
        .unionByName(dc.contracts.select(F.col("invalid").alias("name")))
        .distinct()
    )
    return names.select("name", sanitize_identifier(F.col("name")).alias("sanitized"))


def provenance_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone, object, file name and exact path of each attempt."""
    a = _call(spark, tables_dir).attempts
    return a.select(
        "line_no", "file_id",
        F.col("staging_zone").alias("table_schema"),
        F.col("object_name").alias("table_name"),
        "file_name",
        F.col("path").alias("file_path"),
        "raw_name",
    )


def overlapping_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files matched by two or more main-manifest entries."""
    m = _call(spark, tables_dir).matches
    g = m.groupBy("file_id", "path").agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.array_sort(F.collect_list("line_no")).alias("line_nos"),
    )
    return g.where(F.col("entries") >= 2)


def unmatched_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files no main-manifest entry picks up, and whether they lie in
    some entry's folder."""
    dc = _call(spark, tables_dir)
    unmatched = dc.files.join(dc.matches.select("file_id").distinct(), "file_id", "left_anti")
    under = discovery.match_files(
        dc.entries.withColumn("file_pattern", F.lit("*")), unmatched
    ).select("file_id").distinct().withColumn("under_folder", F.lit(True))
    return unmatched.join(under, "file_id", "left").select(
        "file_id", "path", "root", F.coalesce(F.col("under_folder"), F.lit(False)).alias("under_folder")
    )


# ------------------------------------------------------------------ parsing
def csv_dialect_sniff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimiter of every matched non-empty .csv file."""
    h = _call(spark, tables_dir).health
    return h.where((F.col("format") == "csv") & ~F.col("zero_bytes")).select("file_id", "delimiter")


def _scan(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    dc = _call(spark, tables_dir)
    files = dc.health.where((F.col("format") == fmt) & F.col("readable")).select("file_id", "format")
    return dc.records(files, []).select("file_id", "record_no", "fields")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records of every matched .csv file, delimiter sniffed."""
    return _scan(spark, tables_dir, "csv")


def tsv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records of every matched .tsv file."""
    return _scan(spark, tables_dir, "tsv")


def xlsx_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records of the first sheet of every matched .xlsx workbook."""
    return _scan(spark, tables_dir, "xlsx")


def header_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered header names of each readable matched file, as submitted."""
    return _call(spark, tables_dir).headers.select("file_id", "position", "name")


def header_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header names with their folded (trimmed, lower-case) form."""
    h = _call(spark, tables_dir).headers
    return h.where(F.col("name").isNotNull()).select("name").distinct().select("name", fold(F.col("name")).alias("folded"))


def malformed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readability and decoding damage of every matched file."""
    return _call(spark, tables_dir).health.select(
        "file_id", "format", "zero_bytes", "ragged_records", "corrupt_archive", "replaced_chars", "readable"
    )


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of every attempt; NULL when the file cannot be loaded."""
    return _call(spark, tables_dir).verdicts.select("line_no", "file_id", "row_count")


# --------------------------------------------------------------- validation
def alias_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header position bound to each contract column of each attempt."""
    dc = _call(spark, tables_dir)
    a = dc.readable_attempts.select("line_no", "file_id", "contract")
    return a.join(dc.bindings, ["file_id", "contract"]).select(
        "line_no", "file_id", "column_no", "canonical", "alias", "position"
    )


def missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required contract columns absent from each attempt's header."""
    dc = _call(spark, tables_dir)
    a = dc.readable_attempts.select("line_no", "file_id", "contract")
    return a.join(dc.missing, ["file_id", "contract"]).select("line_no", "file_id", "column_no", "message")


def unexpected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns matching no alias of the attempt's contract."""
    dc = _call(spark, tables_dir)
    a = dc.readable_attempts.select("line_no", "file_id", "contract")
    return a.join(dc.unexpected, ["file_id", "contract"]).select("line_no", "file_id", "position", "name")


def error_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attempt's validation errors joined into one message."""
    dc = _call(spark, tables_dir)
    a = dc.readable_attempts.select("line_no", "file_id", "contract")
    return a.join(dc.errors, ["file_id", "contract"]).select("line_no", "file_id", "errors", "error_message")


def warning_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attempt's warning naming its unexpected columns."""
    dc = _call(spark, tables_dir)
    a = dc.readable_attempts.select("line_no", "file_id", "contract")
    return a.join(dc.warnings, ["file_id", "contract"]).select("line_no", "file_id", "warning")


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every attempt with its messages and row count."""
    return _call(spark, tables_dir).verdicts.select(
        "line_no", "file_id", "status", "load_error", "error_message", "warning", "row_count"
    )


def optional_null_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optional contract columns that valid attempts fill with typed NULLs."""
    dc = _call(spark, tables_dir)
    v = dc.verdicts.where(F.col("status") == "valid").select("line_no", "file_id", "contract")
    cols = dc.columns.where(~F.col("required") & F.col("allowed")).select("contract", "column_no", "canonical", "type")
    wanted = v.join(cols, "contract")
    missing = wanted.join(dc.bindings.select("file_id", "contract", "column_no"), ["file_id", "contract", "column_no"], "left_anti")
    spark_type = F.create_map(*[x for k, t in SPARK_TYPES.items() for x in (F.lit(k), F.lit(t))])
    return missing.select(
        "line_no", "file_id", "column_no", "canonical", F.element_at(spark_type, F.upper("type")).alias("spark_type")
    )


def alias_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts bound through each (contract, column, alias)."""
    dc = _call(spark, tables_dir)
    a = dc.readable_attempts.select("line_no", "file_id", "contract")
    b = a.join(dc.bindings, ["file_id", "contract"])
    return b.groupBy("contract", "column_no", "canonical", "alias").agg(F.count(F.lit(1)).alias("files"))


# -------------------------------------------------------------- conformance
def canonical_projection(spark: SparkSession, tables_dir: str, contract: str = "customers_v2.yaml") -> DataFrame:
    """Conformed records of each valid, winning attempt under ``contract``."""
    dc = _call(spark, tables_dir)
    layout = dc.contract_layout([contract])[contract]
    wins = dc.winning_valid().where(F.col("contract") == contract).join(dc.positions(), ["file_id", "contract"], "left")
    recs = dc.records(wins, ["positions"])
    return recs.select("file_id", "record_no", *conformed_columns(layout, strict_casts=False))


def conformed_table_union(spark: SparkSession, tables_dir: str, table_name: str = "orders") -> DataFrame:
    """All files of a contract table that conformed in the latest load, typed,
    with lineage."""
    return _last_load(spark, tables_dir).conformed(table_name)


def customer_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per submitter and customer, merged from all conforming
    customer files; newer values win."""
    call = _last_load(spark, tables_dir)
    return newest_values(call.conformed("customers"), call.files, "customer_id", ["signup_date", "email", "full_name", "country"])


def conformed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and exact revenue by submitter and order year over the
    orders files that meet their contract."""
    rows = _last_load(spark, tables_dir).conformed("orders")
    return rows.groupBy("submitter", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(38,3)").alias("revenue"),
    )


def uncastable_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per winning valid file and bound column: values the strict read rejects."""
    dc = _last_load(spark, tables_dir)
    vals = dc.bound_values(dc.winning_valid()).where(F.col("raw").isNotNull())
    bad = cast_ok(vals).where(~F.col("ok"))
    return bad.groupBy("file_id", "column_no", "canonical", "type").agg(
        F.count(F.lit(1)).alias("bad_values"), F.min("raw").alias("example")
    )


def strict_cast_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each winning valid file's view reads in strict mode."""
    dc = _call(spark, tables_dir)
    wins = dc.winning_valid()
    vals = dc.bound_values(wins).where(F.col("raw").isNotNull())
    bad_cols = (
        cast_ok(vals).where(~F.col("ok")).select("line_no", "file_id", "column_no").distinct()
        .groupBy("line_no", "file_id").agg(F.count(F.lit(1)).cast("int").alias("bad_columns"))
    )
    return wins.select("line_no", "file_id").join(bad_cols, ["line_no", "file_id"], "left").select(
        "line_no", "file_id",
        (F.coalesce(F.col("bad_columns"), F.lit(0)) == 0).alias("strict_ok"),
        F.coalesce(F.col("bad_columns"), F.lit(0)).alias("bad_columns"),
    )


def cast_family(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    """Distinct raw texts bound to columns of one cast family in valid
    attempts, with their cast value and whether it cast."""
    dc = _call(spark, tables_dir)
    types = FAMILIES[family]
    valid = dc.verdicts.where(F.col("status") == "valid")
    vals = (
        dc.bound_values(valid)
        .where(F.col("raw").isNotNull() & F.col("type").isin(types))
        .select("type", "raw")
        .distinct()
    )
    value = None
    for t in types:
        v = cast_text_to("raw", t)
        if family == "signed":
            v = v.cast("decimal(38,0)")
        elif family == "unsigned":
            v = v.cast("decimal(20,0)")
        elif family == "floating":
            v = v.cast("double")
        value = F.when(F.col("type") == t, v) if value is None else value.when(F.col("type") == t, v)
    out = vals.withColumn("value", value)
    return out.withColumn("ok", F.col("value").isNotNull())


def _family_query(family: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return cast_family(spark, tables_dir, family)

    run.__name__ = f"cast_{family}"
    run.__doc__ = f"Distinct raw texts of {family}-typed contract columns with their cast value."
    return run


cast_text = _family_query("text")
cast_signed = _family_query("signed")
cast_unsigned = _family_query("unsigned")
cast_floating = _family_query("floating")
cast_decimal = _family_query("decimal")
cast_boolean = _family_query("boolean")
cast_date = _family_query("date")
cast_time = _family_query("time")
cast_timestamp = _family_query("timestamp")
cast_timestamptz = _family_query("timestamptz")
cast_interval = _family_query("interval")
cast_uuid = _family_query("uuid")
cast_json = _family_query("json")
cast_binary = _family_query("binary")



# ------------------------------------------------------------------ loading
def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or shared_folder(spark, "warehouse"))


def _one_run(spark: SparkSession, tables_dir: str, run_id: int | None, preview: bool | None = False,
             max_files_per_entry: int = MAX_FILES_PER_ENTRY, open_file: OpenFile = stored_content) -> RunSet:
    t = IntakeTables.read(spark, tables_dir)
    if run_id is None:
        run = last_run(t, preview=preview)
        runs = [run] if run is not None else []
    else:
        runs = schedule(t, manifest=None, include_preview=True, run_ids=[run_id])
    return RunSet(t, runs, max_files_per_entry=max_files_per_entry, open_file=open_file)


def _load_last_run(spark: SparkSession, tables_dir: str, run_id: int | None, warehouse: str | None,
                   max_files_per_entry: int = MAX_FILES_PER_ENTRY, open_file: OpenFile = stored_content):
    rs = _one_run(spark, tables_dir, run_id, max_files_per_entry=max_files_per_entry, open_file=open_file)
    wh = _warehouse(spark, warehouse)
    return rs, wh, apply_runs(rs, wh)


def data_call_load(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                   warehouse: str | None = None, max_files_per_entry: int = MAX_FILES_PER_ENTRY,
                   open_file: OpenFile = stored_content) -> DataFrame:
    """Run one data-call load (default: the latest load of the main
    manifest): land, validate, publish or quarantine, and audit every
    attempt. A run with a bad manifest entry writes nothing and reports no
    rows; an entry may match at most ``max_files_per_entry`` files. A file that
    ends the process reading it fails alone. ``open_file`` turns a delivery's id and
    content into the bytes to read, for contents that are stored encoded."""
    _, _, v = _load_last_run(spark, tables_dir, run_id, warehouse, max_files_per_entry, open_file)
    return result_rows(v)


def warehouse_catalog(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """What plain SQL can read after a load, from a session that knows only the
    warehouse: each table and view with its number of rows."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    session = spark.newSession()
    objects = catalog.readable_objects(Warehouse(session, wh.root)) if wh.exists("objects") else []

    def counted(some: list) -> list:
        count = "SELECT {} AS i, count(*) AS n FROM {}"
        rows = session.sql(" UNION ALL ".join(count.format(i, name) for i, (_, _, name) in enumerate(some))).collect()
        return [(*some[r["i"]], r["n"]) for r in rows]

    parts = [objects[at : at + VIEWS_AT_ONCE] for at in range(0, len(objects), VIEWS_AT_ONCE)]
    with ThreadPoolExecutor(4) as pool:
        rows = [row for part in pool.map(counted, parts) for row in part]
    return spark.createDataFrame(rows, "kind string, object_name string, sql_name string, row_count bigint")


def zone_setup(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Zones and audit objects a load creates on an empty warehouse."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    return wh.read("objects").select("kind", "name")


def attempt_record(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ledger rows appended before each attempt's file is read."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    return wh.read("ledger").where(F.col("event") == "started").select(
        "table_schema", "table_name", "file_name", "file_path", "imported_at", "row_count"
    )


def completion_record(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Row counts recorded for every attempt whose file landed."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    return wh.read("ledger").where(F.col("event") == "finished").select(
        "line_no", "file_id", "table_schema", "table_name", "file_path", "row_count"
    )


def table_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The load ledger after one run, with final row counts."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    return wh.table_load().select("table_schema", "table_name", "file_name", "file_path", "imported_at", "row_count")


def quarantine_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine log rows appended for rejected attempts."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    return wh.read("quarantine").select("table_name", "error_message", "quarantined_at")


def quarantine_view(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Records of each quarantine view: whole rejected files, original columns."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    views = wh.current_views().where(F.col("zone_kind") == "invalid")
    raw = wh.current_raw()
    return views.join(raw, ["staging", "object_key", "file_id"]).select(
        "view_name", "file_id", "record_no", "header", "fields"
    )


def conformed_view(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Column description of each published conformed view."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    views = wh.current_views().where(F.col("zone_kind") == "valid").select("view_name", "seq", "file_id")
    return wh.read("view_columns").join(views, ["view_name", "seq", "file_id"], "left_semi").select(
        "view_name", "column_no", "column_name", "spark_type", "source_name"
    )


def raw_landing(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Landed raw records of every winning readable attempt."""
    _, wh, _ = _load_last_run(spark, tables_dir, None, warehouse)
    return wh.current_raw().select("staging", "object_name", "file_id", "record_no", "header", "fields")


def submitter_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submitter: attempts and rows by outcome in the latest run."""
    v = _one_run(spark, tables_dir, None).verdicts
    rows = F.coalesce(F.col("row_count"), F.lit(0))
    return v.groupBy("submitter").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum(F.when(F.col("status") != "failed", rows).otherwise(0)).cast("long").alias("rows_landed"),
        F.sum(F.when(F.col("status") == "valid", rows).otherwise(0)).cast("long").alias("rows_valid"),
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and file counts of every load run (previews excluded)."""
    t = IntakeTables.read(spark, tables_dir)
    return run_summary_of(RunSet(t, schedule(t, manifest=None)))


def manifest_validation(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                        max_files_per_entry: int = MAX_FILES_PER_ENTRY) -> DataFrame:
    """Per manifest, the first entry that would abort a load, and the check
    it fails: over the files visible to run ``run_id``, or over all current
    files by default."""
    as_of = None
    if run_id is not None:
        t = IntakeTables.read(spark, tables_dir)
        runs = schedule(t, manifest=None, include_preview=True, run_ids=[run_id])
        as_of = runs[0]["run_at"] if runs else None
    dc = _call(spark, tables_dir, as_of=as_of)
    entries = dc.all_entries
    fails = first_entry_failures(
        entries, dc.files, dc.all_matches, dc.tables, (), max_files_per_entry, group=("manifest",)
    )
    m = entries.select("manifest").distinct().join(fails, "manifest", "left")
    return m.select("manifest", F.col("error_kind").isNull().alias("ok"), "line_no", "error_kind", "message")


def scheduled(spark: SparkSession, tables_dir: str, warehouse: str | None = None):
    t = IntakeTables.read(spark, tables_dir)
    rs = RunSet(t, schedule(t))
    wh = _warehouse(spark, warehouse)
    return rs, wh, apply_runs(rs, wh)


def scheduled_reloads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replay every scheduled main-manifest run in time order."""
    _, _, v = scheduled(spark, tables_dir, warehouse)
    return result_rows(v)


def failed_loads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Attempts without a row count and not completed later, after all runs."""
    _, wh, _ = scheduled(spark, tables_dir, warehouse)
    return wh.failed_loads()


def stale_view_cleanup(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each object's one remaining view after all runs."""
    _, wh, _ = scheduled(spark, tables_dir, warehouse)
    return wh.current_views().select(
        "staging", "object_name", F.col("zone_kind").alias("view_zone"), "view_name"
    )


def verdict_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose verdict changed between consecutive runs loading them."""
    t = IntakeTables.read(spark, tables_dir)
    v = RunSet(t, schedule(t)).verdicts.where(~F.col("superseded"))
    by_object = Window.partitionBy("staging_zone", "_key").orderBy("run_rank")
    s = v.withColumn("_key", F.lower("object_name")).withColumn("from_status", F.lag("status").over(by_object))
    return s.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))).select(
        F.col("staging_zone").alias("staging"), "object_name", "run_id", "from_status", F.col("status").alias("to_status")
    )


def load_restart(spark: SparkSession, tables_dir: str, run_id: int | None = None, warehouse: str | None = None,
                 stop_after: str = "landed") -> DataFrame:
    """Stop a load after a step, restart it with the same inputs, and report
    the run as if it had not been interrupted."""
    rs = _one_run(spark, tables_dir, run_id)
    wh = _warehouse(spark, warehouse)
    try:
        apply_runs(rs, wh, stop_after=stop_after)
    except LoadInterrupted:
        pass
    return result_rows(apply_runs(RunSet(rs.tables, rs.runs), wh))


def load_preview(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Ordered actions a run would take, computed without writing anything.
    By default the latest main-manifest run is previewed."""
    rs = _one_run(spark, tables_dir, run_id, preview=None)
    return preview_actions(rs.verdicts)


def reload_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For paths delivered more than once, the delivery the raw object holds
    after loading every delivery in order."""
    t = IntakeTables.read(spark, tables_dir)
    dc = DataCall(t)
    paths = dc.matches.select("path").distinct()
    deliveries = t.submitted_files.select("file_id", "path", "modified_at", "length").join(paths, "path")
    counted = deliveries.groupBy("path").agg(F.count(F.lit(1)).alias("deliveries")).where(F.col("deliveries") >= 2)
    all_versions = DataCall(
        t,
        matches=deliveries.join(counted.select("path"), "path")
        .join(dc.matches.select("path", "line_no", "contract", "submitter").dropDuplicates(["path"]), "path")
        .withColumn("file_name", F.substring_index("path", "/", -1)),
    )
    h = all_versions.health.select("file_id", "readable", "record_count")
    versions = deliveries.join(h, "file_id", "left")
    agg = versions.groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id")).alias("cur"),
        F.max(F.when(F.col("readable"), F.struct("modified_at", "file_id", "record_count"))).alias("raw"),
    )
    return counted.join(agg, "path").select(
        "path", "deliveries",
        F.col("cur.file_id").alias("current_file_id"),
        F.col("raw.file_id").alias("raw_file_id"),
        F.col("raw.record_count").cast("long").alias("row_count"),
    )

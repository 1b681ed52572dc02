"""The warehouse as plain SQL sees it: tables and views in Spark's catalog.

A load publishes, per loaded object, a view of its raw records in the staging zone
and a view in the zone of its verdict: typed and renamed for a conforming file, whole
and untyped for a quarantined one. No view copies data. All read one table over the
landed records, partitioned by file, so a view opens its own file's folder only.

``metadata`` holds the audit tables. A session that read one before a load in another
session sees the new rows after ``REFRESH TABLE``, as with any table in Spark.

A catalog call per object is what a catalog of views costs; they are issued side by
side, after one query for all of them.
:func:`publish` with no selection rebuilds everything, for applications whose catalog
does not outlive them.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from concurrent.futures import ThreadPoolExecutor
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from callgate.functions.casts import strict_sql

if TYPE_CHECKING:
    from callgate.plans.warehouse import Warehouse

CALLS_AT_ONCE = 8
PARTITIONS_AT_ONCE = 500

# Every attempt with the row count it ended with, if it did.
TABLE_LOAD_SQL = """
SELECT s.table_schema, s.table_name, s.file_name, s.file_path, s.imported_at, f.row_count,
       s.seq, s.run_id, s.line_no, s.file_id
FROM (SELECT * FROM {ledger} WHERE event = 'started') s
LEFT JOIN (SELECT run_id, line_no, file_id, row_count FROM {ledger} WHERE event = 'finished') f
  ON s.run_id = f.run_id AND s.line_no = f.line_no AND s.file_id = f.file_id
"""
# Attempts that never got a row count and that no later load of the same path made good.
FAILED_LOADS_SQL = """
SELECT t.table_schema, t.table_name, t.file_name, t.file_path, t.imported_at
FROM {table_load} t
LEFT JOIN (SELECT table_schema, table_name, file_path, max(seq) AS last FROM {table_load}
           WHERE row_count IS NOT NULL GROUP BY table_schema, table_name, file_path) done
  ON t.table_schema = done.table_schema AND t.table_name = done.table_name AND t.file_path = done.file_path
WHERE t.row_count IS NULL AND (done.last IS NULL OR done.last <= t.seq)
"""


def catalog_name(name: str) -> str:
    """ASCII identifier for Spark's catalog, which accepts only letters,
    digits and '_'. Names that are not already safe keep a readable ASCII
    form plus a hash of the exact name, so distinct names stay distinct."""
    if re.fullmatch(r"[A-Za-z0-9_]+", name or ""):
        return name.lower()
    folded = unicodedata.normalize("NFKD", name or "").encode("ascii", "ignore").decode("ascii")
    folded = re.sub(r"[^A-Za-z0-9_]", "_", folded).lower()
    return f"{folded}_{hashlib.sha256((name or '').encode('utf-8')).hexdigest()[:8]}"


def sql_name(qualified: str, raw_beside: str | None = None) -> str:
    """The name under which SQL reads ``zone.object``. A raw object whose verdict's
    view ``raw_beside`` has the same name, because their zones are one, gets an ending."""
    name = ".".join(f"`{catalog_name(part)}`" for part in qualified.split(".", 1))
    return f"{name[:-1]}__raw`" if raw_beside is not None and sql_name(raw_beside) == name else name


def table_of(wh: Warehouse, log: str) -> str:
    """The catalog table over one of the warehouse's folders. Warehouses of one
    catalog have their own."""
    return f"metadata.{log}_{hashlib.sha256(wh.root.encode()).hexdigest()[:8]}"


def create_database(wh: Warehouse, zone: str) -> None:
    name = catalog_name(zone)
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{wh.path('zones')}/{name}'")


def create_audit_tables(wh: Warehouse) -> None:
    """The tables over the landed records and the logs, and the audit views."""
    from callgate.plans.warehouse import SCHEMAS

    create_database(wh, "metadata")
    for log in ("raw", "ledger", "quarantine"):
        parts = "PARTITIONED BY (file_id)" if log == "raw" else ""
        wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_of(wh, log)} ({SCHEMAS[log]}) USING parquet {parts} LOCATION '{wh.path(log)}'")
    views = {
        "table_load": TABLE_LOAD_SQL.format(ledger=table_of(wh, "ledger")),
        "quarantine": f"SELECT table_name, error_message, quarantined_at, run_id, line_no, file_id FROM {table_of(wh, 'quarantine')}",
        "v_failed_loads": FAILED_LOADS_SQL.format(table_load="metadata.table_load"),
    }
    for name, query in views.items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW metadata.{name} AS {query}")


def conformed_select(columns: list[Row]) -> str:
    """The typed select list of a conformed view, in contract order."""
    parts, used = [], set()
    for c in columns:
        name = c["column_name"]
        while name.lower() in used:  # names that differ only before sanitizing
            name += "_"
        used.add(name.lower())
        value = f"cast(null as {c['spark_type']})"
        if c["position"] is not None:
            value = strict_sql(f"get(fields, {c['position'] - 1})", c["contract_type"], c["column_name"])
        parts.append(f"{value} AS `{name}`")
    return ", ".join(parts)


def published_objects(wh: Warehouse) -> DataFrame:
    """Each object's current view with its columns (none for a quarantine view)."""
    column = F.struct("column_no", "column_name", "spark_type", "position", "contract_type")
    columns = wh.read("view_columns").groupBy("view_name", "seq").agg(F.array_sort(F.collect_list(column)).alias("columns"))
    return wh.current_views().join(columns, ["view_name", "seq"], "left")


def publish(wh: Warehouse, objects: DataFrame | None = None, dropped: list[str] = ()) -> int:
    """Publish the current views of ``objects`` (staging, object_key), or of the
    whole warehouse, and drop the views named in ``dropped`` that are no longer
    current. Returns the number of objects."""
    current = published_objects(wh)
    if objects is not None:
        current = current.join(objects.select("staging", "object_key").distinct(), ["staging", "object_key"], "left_semi")
    else:
        create_audit_tables(wh)
        for row in current.select(F.explode(F.array("staging", F.substring_index("view_name", ".", 1))).alias("zone")).distinct().collect():
            create_database(wh, row["zone"])
    rows = current.collect()
    raw = table_of(wh, "raw")
    files = sorted({row["file_id"] for row in rows})
    for at in range(0, len(files), PARTITIONS_AT_ONCE):
        parts = " ".join(f"PARTITION (file_id = {i})" for i in files[at : at + PARTITIONS_AT_ONCE])
        wh.spark.sql(f"ALTER TABLE {raw} ADD IF NOT EXISTS {parts}")

    def statements(row: Row) -> list[str]:
        source = f"FROM {raw} WHERE file_id = {row['file_id']}"
        whole = f"SELECT record_no, header, fields {source}"
        shown = whole if row["zone_kind"] == "invalid" else f"SELECT {conformed_select(row['columns'])} {source}"
        landed = sql_name(f"{row['staging']}.{row['object_name']}", row["view_name"])
        return [f"CREATE OR REPLACE VIEW {landed} AS {whole}", f"CREATE OR REPLACE VIEW {sql_name(row['view_name'])} AS {shown}"]

    kept = {name for row in rows for name in (sql_name(row["view_name"]), sql_name(f"{row['staging']}.{row['object_name']}", row["view_name"]))}
    calls = [f"DROP VIEW IF EXISTS {name}" for name in sorted(set(map(sql_name, dropped)) - kept)]
    calls += [statement for row in rows for statement in statements(row)]

    def run(statement: str) -> None:
        wh.spark.sql(statement)  # not returned: a result that is kept holds its whole plan in memory

    with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
        list(pool.map(run, calls))
    return len(rows)


def readable_objects(wh: Warehouse) -> list[tuple[str, str, str]]:
    """(kind, object_name, sql_name) of all that SQL can read of a warehouse."""
    found = [("audit", name, name) for name in ("metadata.table_load", "metadata.quarantine", "metadata.v_failed_loads")]
    for row in wh.current_views().collect():
        raw = f"{row['staging']}.{row['object_name']}"
        found.append(("raw", raw, sql_name(raw, row["view_name"])))
        found.append(("conformed" if row["zone_kind"] == "valid" else "quarantine", row["view_name"], sql_name(row["view_name"])))
    return found

"""Where loads write: raw records, audit tables and published views.

Everything is an append-only Parquet table under one root folder, so every
write is a single Spark job whose output appears atomically at commit, and a
job that dies part-way leaves no partial rows behind:

``objects``     zones and audit objects created by setup
``ledger``      attempt events: 'started' before a file is read, 'finished'
                with its row count once it landed
``quarantine``  one row per rejected attempt
``raw``         landed text records, one folder per file, however many objects
                show the file
``landings``    which files have landed for which object
``views``       publish and drop events of valid and quarantine views
``view_columns`` the column description of each published valid view
``deliveries``  deliveries seen by the intake stream, with their batch

:mod:`callgate.plans.catalog` makes the tables and views readable by plain SQL.

The current state (an object's raw rows, its one published view, the load
ledger with row counts) is derived from these logs by reading them, which is
what makes reloads, restarts and verdict flips safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgate.functions.casts import cast_sql, strict_sql
from callgate.functions.text import sanitize_identifier
from callgate.plans import catalog

SCHEMAS = {
    "objects": "kind string, name string, name_key string, seq bigint, created_at timestamp_ntz",
    "ledger": (
        "seq bigint, run_id bigint, line_no int, file_id bigint, load_id string, event string, "
        "table_schema string, table_name string, file_name string, file_path string, "
        "imported_at timestamp_ntz, row_count bigint, landed boolean"
    ),
    "quarantine": (
        "seq bigint, run_id bigint, line_no int, file_id bigint, load_id string, "
        "table_name string, error_message string, quarantined_at timestamp_ntz"
    ),
    "raw": "record_no bigint, header array<string>, fields array<string>, file_id bigint",
    "landings": "staging string, object_name string, object_key string, file_id bigint, load_id string",
    "views": (
        "seq bigint, run_id bigint, event string, zone_kind string, view_name string, staging string, "
        "object_name string, object_key string, file_id bigint, line_no int, contract string, "
        "published_at timestamp_ntz"
    ),
    "deliveries": "file_id bigint, root string, path string, modified_at timestamp, length bigint, batch_id bigint",
    "view_columns": (
        "seq bigint, view_name string, file_id bigint, column_no int, column_name string, "
        "spark_type string, source_name string, position int, contract_type string"
    ),
}


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped at a chosen step (used to exercise restarts)."""


class Warehouse:
    """Append-only intake storage under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str) -> DataFrame:
        schema = T._parse_datatype_string(SCHEMAS[name])
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        cols = [f.name for f in T._parse_datatype_string(SCHEMAS[name]).fields]
        df.select(*cols).write.mode("append").parquet(self.path(name))
        if name in ("ledger", "quarantine"):
            self.spark.catalog.refreshTable(catalog.table_of(self, name))

    def land(self, records: DataFrame) -> None:
        """Write whole files of text records. Landing a file again replaces its
        folder, so an interrupted landing leaves no record twice."""
        cols = [f.name for f in T._parse_datatype_string(SCHEMAS["raw"]).fields]
        writer = records.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("file_id").parquet(self.path("raw"))

    def next_seq(self) -> int:
        """Sequence number after every ledger entry written so far."""
        row = self.read("ledger").agg(F.max("seq")).first()
        return (row[0] or 0) + 1

    # ------------------------------------------------------------ setup
    def ensure_objects(self, wanted: DataFrame, seq: int) -> DataFrame:
        """Create the zones and audit objects in ``wanted`` (kind, name, ord)
        that do not exist yet, ignoring case and keeping the first spelling by
        ``ord``. Returns the objects created now."""
        key = F.lower(F.col("name"))
        first = wanted.withColumn("name_key", key).groupBy("kind", "name_key").agg(
            F.min(F.struct("ord", "name")).alias("f")
        )
        first = first.select("kind", F.col("f.name").alias("name"), "name_key")
        existing = self.read("objects").select("kind", "name_key")
        new = first.join(existing, ["kind", "name_key"], "left_anti").persist()
        created = new.select("kind", "name").collect()
        if created:
            self.append(
                "objects",
                new.withColumn("seq", F.lit(seq).cast("long")).withColumn("created_at", F.localtimestamp()),
            )
        for r in created:
            if r["kind"] == "zone":
                catalog.create_database(self, r["name"])
        catalog.create_audit_tables(self)
        new.unpersist()
        return self.spark.createDataFrame([(r["kind"], r["name"]) for r in created], "kind string, name string")

    # ---------------------------------------------------- derived views
    def table_load(self) -> DataFrame:
        """The load ledger: one row per attempt with its final row count."""
        return self.spark.sql(catalog.TABLE_LOAD_SQL, ledger=self.read("ledger"))

    def failed_loads(self) -> DataFrame:
        """Ledger rows without a row count that no later row of the same
        zone, table and path completed."""
        return self.spark.sql(catalog.FAILED_LOADS_SQL, table_load=self.table_load())

    def current_views(self) -> DataFrame:
        """The one published view of every object: its latest publication."""
        v = self.read("views").where(F.col("event") == "publish")
        last = v.groupBy("staging", "object_key").agg(F.max(F.struct("seq", "zone_kind", "view_name", "object_name", "file_id", "contract", "line_no")).alias("l"))
        return last.select(
            "staging", "object_key",
            F.col("l.object_name").alias("object_name"),
            F.col("l.zone_kind").alias("zone_kind"),
            F.col("l.view_name").alias("view_name"),
            F.col("l.file_id").alias("file_id"),
            F.col("l.contract").alias("contract"),
            F.col("l.line_no").alias("line_no"),
            F.col("l.seq").alias("seq"),
        )

    def current_raw(self) -> DataFrame:
        """Each raw object's rows as of its latest landed load."""
        ledger = self.read("ledger").where((F.col("event") == "finished") & F.col("landed"))
        latest = ledger.groupBy(F.col("table_schema").alias("staging"), F.lower("table_name").alias("object_key")).agg(
            F.max(F.struct("seq", "file_id", F.col("table_name").alias("object_name"))).alias("l")
        )
        return self.read("raw").join(latest.select("staging", "object_key", "l.object_name", "l.file_id"), "file_id")

    def view(self, view_name: str, strict_casts: bool = True, numbered: bool = False) -> DataFrame:
        """The current view published under ``view_name``, read lazily from
        the raw records. A valid-zone view is typed and renamed to the
        contract's columns (strict by default: reading a value that does not
        cast raises), with each record's place in its file before them if ``numbered``;
        a quarantine view shows the raw records whole."""
        current = self.current_views().where(F.col("view_name") == view_name).first()
        if current is None:
            raise KeyError(view_name)
        raw = self.read("raw").where(F.col("file_id") == current["file_id"])
        if current["zone_kind"] == "invalid":
            return raw.select("record_no", "header", "fields")
        described = self.read("view_columns").where((F.col("view_name") == view_name) & (F.col("seq") == current["seq"]))
        out = [F.col("record_no")] if numbered else []
        for c in described.orderBy("column_no").collect():
            value = F.lit(None).cast(c["spark_type"])
            if c["position"] is not None:
                text = f"get(fields, {c['position'] - 1})"
                value = F.expr(strict_sql(text, c["contract_type"], c["column_name"]) if strict_casts else cast_sql(text, c["contract_type"]))
            out.append(value.alias(c["column_name"]))
        return raw.select(*out)

    def register(self) -> int:
        """Make all that the warehouse holds readable by plain SQL, in an application
        whose catalog does not know it yet. Returns the number of objects."""
        return catalog.publish(self)


def zone_rows(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Zones a run needs (kind 'zone', name, ord): the sanitized staging,
    valid and invalid zones of its contracts, its configured raw and
    quarantine schema names, and 'metadata'; plus the audit tables."""
    z = verdicts.select(
        F.explode(
            F.array(
                F.struct((F.col("line_no") * 10 + 1).alias("ord"), F.col("staging_zone").alias("name")),
                F.struct((F.col("line_no") * 10 + 2).alias("ord"), F.col("valid_zone").alias("name")),
                F.struct((F.col("line_no") * 10 + 3).alias("ord"), F.col("invalid_zone").alias("name")),
            )
        ).alias("z")
    ).select(F.lit("zone").alias("kind"), "z.name", "z.ord")
    big = 1 << 40
    cfg = runs.select(
        F.explode(
            F.array(
                F.struct(F.lit(big).alias("ord"), sanitize_identifier(F.col("raw_schema")).alias("name"), F.col("raw_schema").alias("src")),
                F.struct(F.lit(big + 1).alias("ord"), sanitize_identifier(F.col("quarantine_schema")).alias("name"), F.col("quarantine_schema").alias("src")),
            )
        ).alias("z")
    ).where(F.col("z.src").isNotNull()).select(F.lit("zone").alias("kind"), "z.name", "z.ord")
    fixed = verdicts.sparkSession.createDataFrame(
        [("zone", "metadata", big + 2), ("table", "metadata.table_load", 0), ("table", "metadata.quarantine", 1),
         ("view", "metadata.v_failed_loads", 2)],
        "kind string, name string, ord bigint",
    )
    return z.unionByName(cfg).unionByName(fixed)

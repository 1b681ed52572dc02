"""Loading runs into a warehouse.

:func:`apply_runs` performs the side effects of one or more completed runs
in a fixed sequence of bulk steps, each one Spark job over all attempts:

1. create missing zones and audit tables,
2. append a 'started' ledger row for every attempt, from file metadata alone: no
   file has been opened yet, so whatever reading does leaves a trace,
3. land the records of every readable file that has not landed yet,
4. append a 'finished' ledger row with the row count of every readable
   attempt,
5. append quarantine log rows for rejected attempts,
6. publish each object's views for SQL, dropping the view left in the other zone
   when a verdict flips.

Every step skips what an earlier, interrupted application of the same runs
already wrote, so running the same runs again after a stop completes them
without duplicating raw rows, log rows or views. What has been written is known from
the logs; no step reads landed records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgate.functions.text import sanitize_identifier
from callgate.functions.types import SPARK_TYPES
from callgate.plans import catalog
from callgate.plans.runs import RunSet
from callgate.plans.warehouse import LoadInterrupted, Warehouse, zone_rows
from callgate.session import materialize

RESULT_COLUMNS = [
    "run_id", "line_no", "file_id", "path", "object_name", "status", "row_count",
    "error_message", "warning", "superseded",
]
ATTEMPT = ["run_id", "line_no", "file_id"]
STEPS = ["setup", "started", "landed", "finished", "quarantined", "published"]


def _stop(step: str, stop_after: str | None) -> None:
    if stop_after == step:
        raise LoadInterrupted(f"load stopped after step '{step}'")


def apply_runs(rs: RunSet, wh: Warehouse, stop_after: str | None = None) -> DataFrame:
    """Apply every completed run of ``rs`` to ``wh``; returns their attempts."""
    if rs.outcomes.where(F.col("outcome") == "completed").isEmpty():
        return rs.verdicts  # aborted runs write nothing
    base = wh.next_seq()
    load_id = uuid.uuid4().hex
    seq = (F.lit(base) + F.col("run_rank")).cast("long")
    stamp = F.greatest(F.localtimestamp(), F.col("run_at").cast("timestamp_ntz"))

    # 1. zones and audit objects
    attempts = rs.call.attempts.join(rs.run_frame.select("run_id", "run_at", "run_rank"), "run_id")
    runs = rs.tables.load_runs.join(rs.outcomes.where(F.col("outcome") == "completed").select("run_id"), "run_id")
    wh.ensure_objects(zone_rows(attempts, runs), base)
    _stop("setup", stop_after)

    # 2. attempt rows, written before any file is read
    event = lambda name: wh.read("ledger").where(F.col("event") == name).select(*ATTEMPT).distinct()
    wh.append("ledger", ledger_rows(attempts.join(event("started"), ATTEMPT, "left_anti"), "started", seq, stamp, load_id))
    _stop("started", stop_after)

    # 3. raw landing: each readable file once, whatever number of objects shows it
    v = rs.verdicts
    readable = materialize(v.where(F.col("status") != "failed").join(event("finished"), ATTEMPT, "left_anti"))
    landings = (
        readable.where(~F.col("superseded"))
        .select(F.col("staging_zone").alias("staging"), "object_name", F.lower("object_name").alias("object_key"), "file_id", "format")
        .dropDuplicates(["staging", "object_key", "file_id"])
        .join(wh.read("landings").select("staging", "object_key", "file_id"), ["staging", "object_key", "file_id"], "left_anti")
    )
    landings = materialize(landings.withColumn("load_id", F.lit(load_id)))
    files = landings.select("file_id", "format").distinct().join(wh.read("landings").select("file_id"), "file_id", "left_anti")
    wh.land(rs.call.records(files.join(rs.call.health.select("file_id", "header"), "file_id"), ["header"]))
    wh.append("landings", landings)
    _stop("landed", stop_after)

    # 4. completion rows with the row count
    wh.append("ledger", ledger_rows(readable, "finished", seq, stamp, load_id, F.col("row_count"), ~F.col("superseded")))
    _stop("finished", stop_after)

    # 5. quarantine log
    logged = wh.read("quarantine").select("run_id", "line_no", "file_id").distinct()
    rejected = v.where(F.col("status") == "quarantined").join(logged, ["run_id", "line_no", "file_id"], "left_anti")
    wh.append(
        "quarantine",
        rejected.select(
            seq.alias("seq"), "run_id", "line_no", "file_id", F.lit(load_id).alias("load_id"),
            F.col("raw_name").alias("table_name"), "error_message", stamp.alias("quarantined_at"),
        ),
    )
    _stop("quarantined", stop_after)

    # 6. views: one per object, in the zone of its latest verdict
    publish(rs, wh, v, seq, stamp)
    return v


def ledger_rows(attempts: DataFrame, event: str, seq: Column, stamp: Column, load_id: str,
                row_count: Column | None = None, landed: Column | None = None) -> DataFrame:
    """Ledger events of ``attempts``."""
    return attempts.select(
        seq.alias("seq"), *ATTEMPT, F.lit(load_id).alias("load_id"), F.lit(event).alias("event"),
        F.col("staging_zone").alias("table_schema"), F.col("object_name").alias("table_name"),
        "file_name", F.col("path").alias("file_path"), stamp.alias("imported_at"),
        (F.lit(None) if row_count is None else row_count).cast("long").alias("row_count"),
        (F.lit(None) if landed is None else landed).cast("boolean").alias("landed"),
    )


def publish(rs: RunSet, wh: Warehouse, v: DataFrame, seq, stamp) -> None:
    """Append publish events for each run's winning valid and quarantined
    attempts, and drop events for views whose object changed zone."""
    already = wh.read("views").where(F.col("event") == "publish").select("run_id", "object_key", "staging").distinct()
    wins = v.where(~F.col("superseded") & F.col("status").isin("valid", "quarantined"))
    events = materialize(wins.select(
        seq.alias("seq"), "run_id", F.lit("publish").alias("event"),
        F.when(F.col("status") == "valid", "valid").otherwise("invalid").alias("zone_kind"),
        F.when(F.col("status") == "valid", F.col("valid_name")).otherwise(F.col("quarantine_name")).alias("view_name"),
        F.col("staging_zone").alias("staging"), "object_name", F.lower("object_name").alias("object_key"),
        "file_id", "line_no", "contract", stamp.alias("published_at"),
    ).join(already, ["run_id", "object_key", "staging"], "left_anti"))

    # A flip: the previous publication of the object (earlier runs, or
    # earlier loads in this warehouse) sits in the other zone.
    history = wh.read("views").where(F.col("event") == "publish").unionByName(events)
    by_object = Window.partitionBy("staging", "object_key").orderBy("seq")
    flips = (
        history.withColumn("_prev_kind", F.lag("zone_kind").over(by_object))
        .withColumn("_prev_view", F.lag("view_name").over(by_object))
        .join(events.select("seq", "staging", "object_key"), ["seq", "staging", "object_key"], "left_semi")
        .where(F.col("_prev_kind").isNotNull() & (F.col("_prev_kind") != F.col("zone_kind")))
    )
    drops = flips.select(
        "seq", "run_id", F.lit("drop").alias("event"), F.col("_prev_kind").alias("zone_kind"),
        F.col("_prev_view").alias("view_name"), "staging", "object_name", "object_key", "file_id",
        "line_no", "contract", "published_at",
    )
    # Column description of the valid views: contract order, bound header
    # name, or NULL for a column the view fills with NULLs.
    valid = events.where(F.col("zone_kind") == "valid").select("seq", "view_name", "file_id", "contract")
    cols = rs.call.columns.select("contract", "column_no", "canonical", "type", F.upper("type").alias("type_u"))
    b = rs.call.bindings.select("file_id", "contract", "column_no", "position")
    h = rs.call.headers.select("file_id", "position", F.col("name").alias("source_name"))
    spark_type = F.create_map(*[x for k, t in SPARK_TYPES.items() for x in (F.lit(k), F.lit(t))])
    described = (
        valid.join(cols, "contract")
        .join(b, ["file_id", "contract", "column_no"], "left")
        .join(h, ["file_id", "position"], "left")
        .select(
            "seq", "view_name", "file_id", "column_no",
            sanitize_identifier(F.col("canonical")).alias("column_name"),
            F.element_at(spark_type, F.col("type_u")).alias("spark_type"),
            "source_name",
            F.col("position").cast("int").alias("position"),
            F.col("type").alias("contract_type"),
        )
    )
    # The description first: an event without one could not be published again.
    wh.append("view_columns", described)
    drops = materialize(drops)
    wh.append("views", events.unionByName(drops))
    catalog.publish(wh, events, [r["view_name"] for r in drops.select("view_name").distinct().collect()])


def result_rows(v: DataFrame) -> DataFrame:
    """Attempts in the shape a load run reports them."""
    return v.select(*RESULT_COLUMNS)


def run_summary_of(rs: RunSet) -> DataFrame:
    """Per run: outcome, attempt counts (quarantined count as processed) and
    the first failing check of an aborted run."""
    counts = rs.verdicts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(F.col("status") != "failed").alias("processed"),
        F.count_if(F.col("status") == "failed").alias("errors"),
    )
    o = rs.outcomes.join(counts, "run_id", "left")
    done = F.col("outcome") == "completed"
    return o.select(
        "run_id", "outcome",
        F.when(done, F.coalesce("total_files", F.lit(0))).cast("long").alias("total_files"),
        F.when(done, F.coalesce("processed", F.lit(0))).cast("long").alias("processed"),
        F.when(done, F.coalesce("errors", F.lit(0))).cast("long").alias("errors"),
        "error_kind",
    )


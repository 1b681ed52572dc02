"""The ordered actions a load run would take, computed without writing.

Each readable attempt, in load order, would create the four zones it needs
(staging, valid, invalid and 'metadata'), create its raw table, publish a
view (or a quarantine view plus a log row), refresh the failed-loads view
and append its ledger row. A zone already created earlier in the run, ignoring
case, is not created again. Failed attempts take no action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgate.operators.discovery import load_order_key
from callgate.operators.ranking import number_rows


def _action(k: int, operation: str, obj) -> F.Column:
    return F.struct(
        F.lit(k).alias("k"),
        F.lit(operation).alias("operation"),
        (F.lit(obj) if isinstance(obj, str) else obj).alias("object_name"),
    )


def preview_actions(verdicts: DataFrame) -> DataFrame:
    """(ordinal, operation, object_name) for the attempts in ``verdicts``."""
    valid = F.col("status") == "valid"
    actions = F.array(
        _action(1, "create_schema", F.col("staging_zone")),
        _action(2, "create_schema", F.col("valid_zone")),
        _action(3, "create_schema", F.col("invalid_zone")),
        _action(4, "create_schema", "metadata"),
        _action(5, "create_table", F.col("object_name")),
        F.when(valid, _action(6, "create_view", F.col("object_name"))).otherwise(
            _action(6, "create_quarantine_view", F.col("object_name"))
        ),
        F.when(~valid, _action(7, "insert_quarantine_log", F.col("object_name"))),
        _action(8, "create_view", "v_failed_loads"),
        _action(9, "insert_table_load", F.col("object_name")),
    )
    keyed = verdicts.where(F.col("status") != "failed").select(
        *[c.alias(f"_o{i}") for i, c in enumerate(load_order_key())],
        F.col("file_id").alias("_of"),
        F.explode(actions).alias("a"),
    ).where(F.col("a").isNotNull())
    rows = keyed.select(*[c for c in ["_o0", "_o1", "_o2", "_of"]], "a.k", "a.operation", "a.object_name")
    # Zones are created once per run: keep the first create_schema per
    # lower-cased name (a partial-then-final min, not a window, so a zone
    # shared by every attempt never gathers them in one task).
    schemas = rows.where(F.col("operation") == "create_schema")
    first = schemas.groupBy(F.lower("object_name").alias("_zone")).agg(
        F.min(F.struct("_o0", "_o1", "_o2", "_of", "k")).alias("_first")
    ).select(F.col("_first._o0").alias("_o0"), F.col("_first._o1").alias("_o1"), F.col("_first._o2").alias("_o2"),
             F.col("_first._of").alias("_of"), F.col("_first.k").alias("k"))
    kept = rows.where(F.col("operation") != "create_schema").unionByName(
        schemas.join(first, ["_o0", "_o1", "_o2", "_of", "k"], "left_semi")
    )
    numbered = number_rows(kept, [F.col("_o0"), F.col("_o1"), F.col("_o2"), F.col("_of"), F.col("k")], "ordinal")
    return numbered.select(F.col("ordinal").cast("int").alias("ordinal"), "operation", "object_name")

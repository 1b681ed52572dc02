"""A register: one current record per key out of many deliveries of the same things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgate.functions.text import fold


def newest_values(rows: DataFrame, files: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Merge ``rows`` (submitter, file_id, record_no, ``key`` and ``values``) into one row
    per submitter and ``<name>_key``, the key without outer white space and in lower case.

    Each value is the newest that is not NULL, by the ``modified_at`` that ``files`` gives
    for its file, then the larger ``file_id``, then the larger ``record_no``: a newer file
    without an optional column erases nothing. ``records`` and ``files`` count what was
    merged. Rows without a key are left out; a NULL submitter is one of its own.

    Rows are merged per file before they are merged per key, both with partial
    aggregates, so a key with very many records does not gather in one task."""
    name = f"{key.removesuffix('_id')}_key"
    rows = rows.join(files.select("file_id", "modified_at"), "file_id").withColumn(name, fold(F.col(key))).where(F.col(name) != "")
    dated = [F.max(F.when(F.col(v).isNotNull(), F.struct("modified_at", "file_id", "record_no", F.col(v).alias("value")))).alias(v) for v in values]
    per_file = rows.groupBy("submitter", name, "file_id").agg(*dated, F.count(F.lit(1)).alias("records"))
    merged = per_file.groupBy("submitter", name).agg(
        *[F.max(v).alias(v) for v in values], F.sum("records").alias("records"), F.count(F.lit(1)).alias("files")
    )
    return merged.select("submitter", name, *[F.col(f"{v}.value").alias(v) for v in values], "records", "files")

"""Global 1-based numbering of rows in a sort order, without a single task.

A ``row_number()`` over an un-partitioned window moves every row into one
task. Instead the rows are range-partitioned and sorted by the order keys;
each partition counts its rows (one small aggregate, one row per partition),
and each row's number is its partition's offset plus its position inside the
partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgate.session import materialize


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows 1..n in ``order`` (which must be a
    total order for the result to be deterministic)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so the ids the offsets are computed from are the ids
    # numbered below, and nothing stays cached in the session.
    ordered = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect()
    size = max((r["_pid"] for r in counts), default=-1) + 1
    per = [0] * size
    first = [0] * size
    for r in counts:
        per[r["_pid"]] = r["n"]
        first[r["_pid"]] = r["first"]
    offsets = [0] + list(accumulate(per))[:-1]
    if size == 0:
        return ordered.withColumn(name, F.lit(None).cast("long")).drop("_pid", "_mid")
    offset_of = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1)
    first_of = F.element_at(F.array(*[F.lit(f) for f in first]), F.col("_pid") + 1)
    return ordered.withColumn(name, (offset_of + (F.col("_mid") - first_of) + 1).cast("long")).drop("_pid", "_mid")

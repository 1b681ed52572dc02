"""Distributed scans of submitted file bytes.

Each input row carries one file (``file_id``, ``format``, ``content``). The
files are decoded inside Spark tasks with ``mapInArrow``; Spark decides the
partitioning, so files are spread over executors and nothing passes through
the driver. Two scans exist:

* :func:`scan_summaries` emits one small row per file (header, record count,
  damage counters) and never materializes data records.
* :func:`scan_records` emits one row per data record as an array of text
  fields in header order, passing chosen per-file columns through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callgate.sources.isolation import surviving
from callgate.sources.parse import ParsedFile, parse_file

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("record_count", T.LongType()),
        T.StructField("ragged_records", T.LongType()),
        T.StructField("replaced_chars", T.LongType()),
        T.StructField("corrupt", T.BooleanType()),
        T.StructField("delimiter", T.StringType()),
    ]
)

_OUT_BATCH = 4096
# Of file contents that a task holds at a time, unless the session has its own limit.
# Spark's usual limits are 10,000 rows or 256 MB, which suit rows smaller than files.
BATCH_BYTES = 16 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def _in_small_batches(files: DataFrame) -> DataFrame:
    """``files``, whose contents reach Python in batches of about BATCH_BYTES."""
    conf = files.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    return files


# How to get a file's bytes from its id and its stored content.
OpenFile = Callable[[int, bytes], bytes]


def stored_content(file_id: int, content: bytes) -> bytes:
    return content


def _summaries(batches: Iterator[pa.RecordBatch], open_file: OpenFile) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        fmts = batch.column("format").to_pylist()
        contents = batch.column("content")
        out = {f.name: [] for f in SUMMARY_SCHEMA.fields}

        def summary(i: int) -> dict:
            return vars(parse_file(open_file(ids[i], contents[i].as_py()), fmts[i], keep_records=False))

        for fid, parsed in zip(ids, surviving(summary, range(len(ids)))):
            parsed = ParsedFile(**(parsed or {"corrupt": True}))
            out["file_id"].append(fid)
            out["header"].append(parsed.header)
            out["record_count"].append(parsed.record_count)
            out["ragged_records"].append(parsed.ragged)
            out["replaced_chars"].append(parsed.replaced)
            out["corrupt"].append(parsed.corrupt)
            out["delimiter"].append(parsed.delimiter)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [
                    ("file_id", pa.int64()),
                    ("header", pa.list_(pa.string())),
                    ("record_count", pa.int64()),
                    ("ragged_records", pa.int64()),
                    ("replaced_chars", pa.int64()),
                    ("corrupt", pa.bool_()),
                    ("delimiter", pa.string()),
                ]
            ),
        )


def scan_summaries(files: DataFrame, open_file: OpenFile = stored_content) -> DataFrame:
    """One row per file: header (None for zero-byte or broken files), number
    of data records, ragged records, U+FFFD replacements, whether it is broken and
    the delimiter used. A file that ends the process that reads it is broken too."""
    return _in_small_batches(files).select("file_id", "format", "content").mapInArrow(lambda batches: _summaries(batches, open_file), SUMMARY_SCHEMA)


def scan_records(files: DataFrame, carry: list[str] | None = None, open_file: OpenFile = stored_content) -> DataFrame:
    """One row per data record: ``file_id``, 1-based ``record_no`` and
    ``fields`` (NULL for empty values), plus the ``carry`` columns of the
    file. Zero-byte, ragged and broken files give no rows."""
    carry = list(carry or [])
    source = _in_small_batches(files).select("file_id", "format", "content", *carry)
    carry_fields = [source.schema[c] for c in carry]
    schema = T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("record_no", T.LongType()),
            T.StructField("fields", T.ArrayType(T.StringType())),
            *carry_fields,
        ]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = None
        for batch in batches:
            if arrow_schema is None:
                arrow_schema = pa.schema(
                    [("file_id", pa.int64()), ("record_no", pa.int64()), ("fields", pa.list_(pa.string()))]
                    + [(c, batch.schema.field(c).type) for c in carry]
                )
            ids = batch.column("file_id").to_pylist()
            fmts = batch.column("format").to_pylist()
            contents = batch.column("content")
            parts: list[tuple[int, int, pa.Array]] = []  # place of the file, records before these, records

            def joined():
                sizes = [len(fields) for _, _, fields in parts]
                rows = pa.array(np.repeat([i for i, _, _ in parts], sizes))
                numbers = np.concatenate([np.arange(before + 1, before + len(fields) + 1) for _, before, fields in parts])
                columns = [batch.column("file_id").take(rows), pa.array(numbers), pa.concat_arrays([fields for _, _, fields in parts])]
                return pa.RecordBatch.from_arrays(columns + [batch.column(c).take(rows) for c in carry], schema=arrow_schema)

            for i, fid in enumerate(ids):
                before = 0
                for fields in parse_file(open_file(fid, contents[i].as_py()), fmts[i], keep_records=True, packed=True).records.arrays():
                    parts.append((i, before, fields))
                    before += len(fields)
                    if sum(len(fields) for _, _, fields in parts) >= _OUT_BATCH:
                        yield joined()
                        parts = []
            if parts:
                yield joined()
            del batch, contents, parts  # before the next batch arrives

    return source.mapInArrow(records, schema)

"""Delimited files that are too large for one task, read where they lie.

Spark cuts such a file into splits at line breaks, but a line break inside quotes is
data. Whether a split starts inside quotes is known only from all text before it, so
the file is read twice:

1. Each split reports how it would end, and how many records it would begin, if it
   started outside or inside quotes: one small row per split. Walking over these rows
   gives every split's true start and the number of its first record.
2. Each split parses the records that lie in it whole. Of a record that crosses its
   ends it yields the piece it holds, and the pieces are joined by record number.

A task holds one record and one batch at a time, however large the file. Records, headers
and delimiters are those that :mod:`callgate.sources.parse` gives for the same bytes. One
thing differs: a file's last line counts as ended by a line break even where it has none,
so a CR at the very end of a file belongs to that break and not to the last value.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.session import materialize
from callgate.sources.parse import BOM, REPLACEMENT, parse_delimited

HEAD_BYTES = 1 << 16  # read first to find a file's header; more if that is longer
FILES_AT_ONCE = 16  # whose heads are read side by side
LONE_CR = re.compile(r"\r(?!\n)")
STAND_IN = "\ud800"  # for a lone CR, at which the reader would stop; no decoded text holds it
GLOB = re.compile(r"[\[\]{}*?\\]")  # which Spark would expand in a path
EMPTY_LINES = ("", "\r")
RECORDS = "file_id long, record_no long, fields array<string>, split long, piece string"


class LargeFile(NamedTuple):
    file_id: int
    location: str
    delimiter: str
    header: list[str]


class Start(NamedTuple):
    """Where a split begins and ends: inside quotes or not, after how many records."""

    inside: bool
    records: int
    ends_inside: bool


class Quotes:
    """Whether a line that starts outside or inside quotes ends inside them."""

    def __init__(self, delimiter: str):
        d = re.escape(delimiter)
        closed = rf'[^"]*+(?:""[^"]*+)*+"[^{d}]*+'
        more = rf'(?:{d}(?:"{closed}|(?!")[^{d}]*+))*+'
        self.from_outside = re.compile(rf'(?:"{closed}|(?!")[^{d}]*+){more}')
        self.from_inside = re.compile(closed + more)

    def inside_after(self, line: str, inside: bool) -> bool:
        if '"' not in line:
            return inside
        return not (self.from_inside if inside else self.from_outside).fullmatch(line)


def spelled(path: str) -> str:
    """One spelling of a file's URI: local ones come with one slash or with three."""
    return re.sub("^file:/+", "/", path)


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """(path, start, lines) of one split after the other. Lines are decoded as they
    are asked for."""

    def parts():
        for batch in batches:
            path, start = batch.column("path"), batch.column("start").to_numpy()
            other_file = pc.not_equal(path.slice(1), path.slice(0, len(path) - 1)).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(start) != 0) | other_file) + 1
            for low, high in pairwise([0, *cuts.tolist(), len(start)]):
                if high > low:
                    yield (spelled(path[low].as_py()), int(start[low])), batch.column("line").slice(low, high - low)

    def decoded(start: int, lines: Iterator[bytes]) -> Iterator[str]:
        for i, line in enumerate(lines):
            text = line.decode("utf-8", "replace")
            yield text.removeprefix(BOM) if start == i == 0 else text

    for (path, start), found in groupby(parts(), key=itemgetter(0)):
        yield path, start, decoded(start, (line for _, part in found for line in part.to_pylist()))


def _ends(files: dict[str, LargeFile]):
    """Step 1: how each split ends, for both ways in which it can start."""
    quotes = {f.delimiter: Quotes(f.delimiter) for f in files.values()}

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, lines in _splits(batches):
            after = quotes[files[path].delimiter].inside_after
            inside, records, replaced = [False, True], [0, 0], 0
            for line in lines:
                if REPLACEMENT in line:
                    replaced += line.count(REPLACEMENT)
                for i in (0, 1):
                    records[i] += not inside[i] and line not in EMPTY_LINES
                if '"' in line:
                    inside = [after(line, i) for i in inside]
            row = {"path": path, "start": start, "inside": inside, "records": records, "replaced": replaced}
            yield pa.RecordBatch.from_pylist([row])

    return ends


def _starts(ends: list) -> dict[tuple[str, int], Start]:
    """The true start of every split, from what :func:`_ends` says of each."""
    starts = {}
    for path, splits in groupby(sorted(ends, key=itemgetter("path", "start")), key=itemgetter("path")):
        inside, records = False, 0
        for split in splits:
            ends_inside = split["inside"][inside]
            starts[path, split["start"]] = Start(inside, records, ends_inside)
            records += split["records"][inside]
            inside = ends_inside
    return starts


def _parsed(files: dict[str, LargeFile], starts: dict[tuple[str, int], Start]):
    """Step 2: each split's records, and its pieces of records that cross its ends."""
    quotes = {f.delimiter: Quotes(f.delimiter) for f in files.values()}

    def rows(path: str, start: int, lines: Iterator[str]) -> Iterator[tuple]:
        file, (inside, number, ends_inside) = files[path], starts[path, start]
        piece = []
        while inside and (line := next(lines, None)) is not None:
            piece.append(line)
            inside = quotes[file.delimiter].inside_after(line, True)
        if piece:
            yield file.file_id, number - 1, None, start, "\n".join(piece)
        if inside:
            return
        held = []  # lines of the record that is being read

        def fed():
            for line in lines:
                held.append(line)
                yield LONE_CR.sub(STAND_IN, line + "\n")

        last = None
        for fields in csv.reader(fed(), delimiter=file.delimiter):
            if fields:
                if last:
                    yield last
                number += 1
                # The header is record 0.
                last = file.file_id, number - 1, [v.replace(STAND_IN, "\r") or None for v in fields], None, None
                last_lines = held[:] if ends_inside else None
            held.clear()
        if last and ends_inside:
            last = *last[:2], None, start, "\n".join(last_lines)
        if last:
            yield last

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.string()]
        names = ["file_id", "record_no", "fields", "split", "piece"]

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        found, size = [], 0
        for split in _splits(batches):
            for row in rows(*split):
                found.append(row)
                size += sum(map(len, filter(None, row[2] or [row[4]])))
                if len(found) == 4096 or size > 8 << 20:
                    yield batch_of(found)
                    found, size = [], 0
        if found:
            yield batch_of(found)

    return parse


def _joined(delimiters: dict[int, str]):
    """The fields of records whose pieces have been put together."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = []
            for file_id, text in zip(batch.column("file_id").to_pylist(), batch.column("text").to_pylist()):
                header = parse_delimited(f"{text}\n".encode(), delimiters[file_id], False).header
                fields.append([v or None for v in header])
            yield pa.record_batch(
                [batch.column("file_id"), batch.column("record_no"), pa.array(fields, pa.list_(pa.string()))],
                ["file_id", "record_no", "fields"],
            )

    return join


def open_heads(spark: SparkSession, files: list) -> dict[str, LargeFile]:
    """Delimiter and header of each file (file_id, location, format), by the path under
    which Spark reports its lines. Only the start of a file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def head(row) -> tuple[str, LargeFile]:
        path = jvm.org.apache.hadoop.fs.Path(row["location"])
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        size = HEAD_BYTES
        while True:
            stream = fs.open(path)
            content = bytes(stream.readNBytes(min(size, status.getLen())))
            stream.close()
            parsed = parse_delimited(content, "\t" if row["format"] == "tsv" else None, False)
            # A header is whole once another record follows it.
            if parsed.record_count or size >= status.getLen():
                return spelled(status.getPath().toUri().toString()), LargeFile(row["file_id"], row["location"], parsed.delimiter, parsed.header or [])
            size *= 8

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        return dict(pool.map(head, files))


def read_large_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summaries, records) of delimited ``files`` (file_id, location, format), in the
    shape of the scans in :mod:`callgate.sources.readers`. What reaches the driver is a
    row per file and per split of it."""
    spark = files.sparkSession
    heads = open_heads(spark, files.select("file_id", "location", "format").collect())
    if not heads:
        lines = spark.createDataFrame([], "path string, start long, line binary")
    else:
        lines = spark.read.option("lineSep", "\n").text([GLOB.sub(r"\\\g<0>", f.location) for f in heads.values()]).select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line")
        )
    ends = lines.mapInArrow(_ends(heads), "path string, start long, inside array<boolean>, records array<long>, replaced long").collect()
    parsed = materialize(lines.mapInArrow(_parsed(heads, _starts(ends)), RECORDS))

    cut = parsed.where("piece IS NOT NULL").groupBy("file_id", "record_no").agg(F.array_sort(F.collect_list(F.struct("split", "piece"))).alias("pieces"))
    cut = cut.select("file_id", "record_no", F.concat_ws("\n", "pieces.piece").alias("text"))
    joined = cut.mapInArrow(_joined({f.file_id: f.delimiter for f in heads.values()}), "file_id long, record_no long, fields array<string>")
    records = parsed.where("piece IS NULL").select("file_id", "record_no", "fields").union(joined).where("record_no > 0")

    replaced = {path: sum(e["replaced"] for e in of_file) for path, of_file in groupby(sorted(ends, key=itemgetter("path")), key=itemgetter("path"))}
    known = spark.createDataFrame(
        [(f.file_id, f.header, f.delimiter, replaced.get(path, 0)) for path, f in heads.items()],
        "file_id long, header array<string>, delimiter string, replaced_chars long",
    )
    counted = records.join(F.broadcast(known), "file_id").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.size("fields") != F.size("header")).alias("ragged")
    )
    summaries = known.join(counted, "file_id", "left").select(
        "file_id", "header", F.coalesce("n", F.lit(0)).cast("long").alias("record_count"),
        F.coalesce("ragged", F.lit(0)).cast("long").alias("ragged_records"), "replaced_chars", F.lit(False).alias("corrupt"), "delimiter",
    )
    return summaries, records

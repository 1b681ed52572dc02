"""Delimited files that many tasks read in splits. All texts are made up for the test."""

import csv
import random
from io import StringIO
from itertools import chain, product

import pytest
from callgate.sources.large_files import Quotes, read_large_files
from callgate.sources.parse import parse_delimited

PIECES = ['"', '""', ",", "\n", "\r\n", "\r", "a", "ß", " ", "\n\n", '","', '"\n"']


def odd_csv(seed: int, records: int) -> str:
    """Quoted values of random quotes, delimiters and line breaks, and plain ones."""
    draw = random.Random(seed)

    def value() -> str:
        if draw.random() < 0.4:
            return draw.choice(["", "plain", 'in"side', "x" * draw.randrange(60)])
        return '"' + "".join(draw.choices(PIECES, k=draw.randrange(25))).replace('"', '""') + '"'

    lines = ["﻿id,one,two"] + [f"{i},{value()},{value()}" + draw.choice(["", "\r"]) for i in range(records)]
    return "\n".join(lines) + ("\n" if lines[-1].endswith("\r") else draw.choice(["", "\n"]))


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_splits_give_the_records_of_the_whole_file(spark, tmp_path, small_splits):
    contents = {i: odd_csv(i, 60 * i).encode() for i in range(1, 4)}
    # A record longer than several splits, damaged characters, and a header only.
    contents[4] = b'id;one\n1;"' + b'long ""text""\n' * 300 + b'"\n2;\xff\xfe\n'
    contents[5] = b"id|one\n"
    files = []
    for i, content in contents.items():
        path = tmp_path / f"part [{i}]%20é.csv"
        path.write_bytes(content)
        files.append((i, str(path), "csv"))
    summaries, records = read_large_files(spark.createDataFrame(files, "file_id long, location string, format string"))
    found = {}
    for r in records.orderBy("file_id", "record_no").collect():
        found.setdefault(r["file_id"], []).append((r["record_no"], r["fields"]))
    told = {r["file_id"]: r for r in summaries.collect()}
    for i, content in contents.items():
        whole = parse_delimited(content, None, True)
        assert found.get(i, []) == list(enumerate(whole.records, 1))
        assert (told[i]["header"], told[i]["record_count"], told[i]["delimiter"]) == (whole.header, whole.record_count, whole.delimiter)
        assert (told[i]["ragged_records"], told[i]["replaced_chars"]) == (0, whole.replaced)


def test_quotes_end_where_the_csv_reader_ends_them():
    quotes = Quotes(",")
    for line in map("".join, chain.from_iterable(product('",a', repeat=n) for n in range(8))):
        for inside in (False, True):
            records = list(csv.reader(StringIO('"' * inside + line + "\nnext")))
            assert quotes.inside_after(line, inside) == (len(records) == 1), (line, inside)

"""Column expressions: names, paths, casts, ranking."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callgate.functions import casts
from callgate.functions.text import (
    ancestor_folders,
    contained_folder,
    extension,
    fold,
    glob_regex,
    sanitize_identifier,
    stem,
    stem_hash,
)
from callgate.operators.ranking import number_rows


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_sanitize_identifier_keeps_letters_digits_and_underscores(spark):
    cases = {
        "Harbor & Pine, Inc.": "Harbor___Pine__Inc_", "my-table v2": "my_table_v2", "9lives": "_9lives",
        "Ærø Færge": "Ærø_Færge", "٣ boats": "_٣_boats", "x²": "x_", "": "_", None: "_",
    }
    got = _one(spark, list(cases), sanitize_identifier)
    assert got == list(cases.values())
    assert _one(spark, got, sanitize_identifier) == got  # idempotent


def test_stem_and_hash(spark):
    names = ["ferry_times.csv", "a.csv.bak", ".hidden", "noext"]
    assert _one(spark, names, stem) == ["ferry_times", "a.csv", "", "noext"]
    hashes = _one(spark, ["ferry_times.csv", "ferry_times.tsv", "ferry_fares.csv"], stem_hash)
    assert hashes[0] == hashes[1] != hashes[2] and len(hashes[0]) == 8
    assert _one(spark, ["A.CSV", "x.csv.gz", "plain"], extension) == [".csv", ".gz", ""]


def test_fold_keeps_inner_characters(spark):
    assert _one(spark, [" Order ID\t", "\u00a0ORDER_ID ", "orderid"], fold) == ["order id", "order_id", "orderid"]


def test_glob_regex_matches_like_a_shell(spark):
    df = spark.createDataFrame(
        [("orders*.csv", "orders_1.csv", True), ("orders*.csv", "Orders 1.csv", False),
         ("readings_??.csv", "readings_ab.csv", True), ("readings_??.csv", "readings_abc.csv", False),
         ("a.c*", "abc", False), ("[x]*", "[x]1", True), ("*", ".hidden", True)],
        "p string, n string, want boolean",
    )
    got = df.select(F.regexp_like("n", glob_regex(F.col("p"))).alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in got)


def test_containment(spark):
    rows = ["a/../a/b", "../x", "/abs/x", "C:/x", "./a//b/", "..x/y", None, "a/.."]
    df = spark.createDataFrame([(r,) for r in rows], "f string")
    resolved, inside = contained_folder(F.col("f"))
    got = [(r[0], r[1]) for r in df.select(resolved, inside).collect()]
    assert got == [("a/b", True), (None, False), (None, False), (None, False), ("a/b", True),
                   ("..x/y", True), (None, False), (None, False)]


def test_ancestor_folders(spark):
    assert _one(spark, ["a/b/f.csv"], ancestor_folders) == [["a", "a/b"]]


CASES = [
    ("INTEGER", ["42", " -7 ", "2.5", "-2.5", "1e3", "1_000", "0x1F", "1,000", "N/A", "", "2147483648"],
     [42, -7, 3, -3, 1000, 1000, 31, None, None, None, None]),
    ("TINYINT", ["127", "128", "-128"], [127, None, -128]),
    ("UTINYINT", ["255", "256", "-5"], [255, None, None]),
    ("UBIGINT", ["18446744073709551615", "18446744073709551616"], [Decimal("18446744073709551615"), None]),
    ("DECIMAL", ["1.2345", "-0.00", "1,234.50", "$19.99", "80,68", "1234567890123456"],
     [Decimal("1.235"), Decimal("0.000"), None, None, None, None]),
    ("BOOLEAN", ["true", "T", "yes", "N", "0", " true", "maybe"], [True, True, True, False, False, None, None]),
    ("DATE", ["2031-1-5", "2031/01/05", "2031.1.5", "2031-02-29", "31/01/2032", "2031", "2031-01/05"],
     [dt.date(2031, 1, 5), dt.date(2031, 1, 5), dt.date(2031, 1, 5), None, None, None, None]),
    ("TIME", ["7:05:09", "12:34:56.789000", "12:60:00", "23:59:59.000"], ["07:05:09", "12:34:56.789", None, "23:59:59"]),
    ("UUID", ["{ABCDEF01-2345-6789-ABCD-EF0123456789}", "abcdef0123456789abcdef0123456789", "abc"],
     ["abcdef01-2345-6789-abcd-ef0123456789", "abcdef01-2345-6789-abcd-ef0123456789", None]),
    ("BLOB", ["\\x41\\x42", "abc", "\\xZZ", "é"], [b"AB", b"abc", None, None]),
    ("JSON", ['{"a":1,"a":2}', " [1, 2] ", "null", "{bad json", "NaN"], ['{"a":1,"a":2}', " [1, 2] ", "null", None, None]),
]


@pytest.mark.parametrize("type_name,raw,expected", CASES)
def test_cast_families(spark, type_name, raw, expected):
    got = _one(spark, raw, lambda c: casts.cast_text_to("v", type_name))
    norm = [bytes(g) if isinstance(g, (bytearray, memoryview)) else g for g in got]
    assert norm == expected


def test_timestamp_rounding_and_offsets(spark):
    raw = ["2031-03-04 05:06:07.5", "2031-03-04T05:06:07.1235+02:00", "2031-03-04", "2031-04-31 10:00:00"]
    s = _one(spark, raw, lambda c: casts.cast_text_to("v", "TIMESTAMP_S"))
    ms = _one(spark, raw, lambda c: casts.cast_text_to("v", "TIMESTAMP_MS"))
    assert s == [dt.datetime(2031, 3, 4, 5, 6, 8), dt.datetime(2031, 3, 4, 5, 6, 7), dt.datetime(2031, 3, 4), None]
    assert ms[1] == dt.datetime(2031, 3, 4, 5, 6, 7, 124000)
    tz = _one(spark, ["2031-03-04T05:06:07+02:00", "2031-03-04 05:06:07", "10:00:00"], lambda c: casts.cast_text_to("v", "TIMESTAMPTZ"))
    assert tz[0] == dt.datetime(2031, 3, 4, 3, 6, 7) and tz[1] == dt.datetime(2031, 3, 4, 5, 6, 7) and tz[2] is None


def test_interval_examples(spark):
    got = _one(spark, ["1 month 2 days", "3 hours", "02:30:00", "-1 day 01:00:00", "soon", "2 years"], lambda c: casts.cast_text_to("v", "INTERVAL"))
    assert [tuple(g) if g else None for g in got] == [
        (1, 2, 0), (0, 0, 10_800_000_000), (0, 0, 9_000_000_000), (0, -1, 3_600_000_000), None, (24, 0, 0)
    ]


def test_floating(spark):
    got = _one(spark, ["1e-3", "1_0.5", "1.5d", "-inf", "NaN", " 2 "], lambda c: casts.cast_text_to("v", "DOUBLE"))
    assert got[0] == 0.001 and got[1] == 10.5 and got[2] is None and got[3] == float("-inf")
    assert got[4] != got[4] and got[5] == 2.0


def test_values_at_the_edge_of_a_type(spark):
    one = lambda raw, name: _one(spark, raw, lambda c: casts.cast_text_to("v", name))
    assert one(["0x0000000000000001F", "-0x10", "0x", "0x10000000000000000", "7\n"], "BIGINT") == [31, -16, None, None, None]
    assert one(["0x10000000000000000"], "HUGEINT") == [Decimal(2**64)]
    # Halfway in double precision, but just above it in the text.
    assert one(["1.00000005960464477540"], "FLOAT") == [1.0000001192092896]
    plain = "0123456789abcdef0123456789abcdef"
    assert one([plain + "\n", "{" + plain + "}\n"], "UUID") == [None, None]
    assert one(["ab\u0085", "ab\n"], "BLOB") == [None, b"ab\n"]
    assert one(["9" * 5000], "JSON") == ["9" * 5000]


def test_rules_are_short_enough_for_thousands_of_views():
    assert all(len(casts.cast_sql("get(fields, 0)", name)) < 1300 for name in casts.INTEGER_RANGES)


def test_long_texts_give_a_value_or_null(spark):
    one = lambda raw, name: _one(spark, raw, lambda c: casts.cast_text_to("v", name))
    n = 1_000_000
    assert [bytes(b) if b else b for b in one(["a" * n, "\\x41" * (n // 4), "a" * n + "\\"], "BLOB")] == [b"a" * n, b"A" * (n // 4), None]
    assert one(["1 day " * (n // 6), "1 day " * (n // 6) + "soon"], "INTERVAL")[1] is None
    for name in ("BIGINT", "UBIGINT", "DOUBLE", "DECIMAL"):
        assert one(["1_" * (n // 2), "x" * n, "(" * n], name) == [None] * 3
    assert one(["1" + "_0" * 200_000], "BIGINT") == [None]
    escapes = '"' + "\\n" * (n // 2) + '"'
    assert one([escapes, escapes + "x"], "JSON") == [escapes, None]


def test_json_follows_the_grammar(spark):
    good = ['{"a":1,"a":[2,{"b":null}]}', " 1 ", '"it\'s \\u00e9 \\" []"', "-0.5e+3", "[]", "true", '""', "0.0001", "9" * 5000]
    bad = ["", " ", "01", "1.", "+1", ".5", "[1,]", "{a:1}", "{'a':1}", "'a'", '"a\tb"', '"\\x"', '"abc', "1 2", "1] [2", "1,0] x", '{"a" "b"}', "NaN", "tru", "1 //x", '"a""b"']
    assert _one(spark, good + bad, lambda c: casts.cast_text_to("v", "JSON")) == good + [None] * len(bad)


def test_interval_out_of_range_is_null(spark):
    raw = ["3000000000 months", "12345678901234567890 days", "9" * 30 + ":00:00", "400000000 hours", "5 days\n"]
    got = _one(spark, raw, lambda c: casts.cast_text_to("v", "INTERVAL"))
    assert got[:3] == [None] * 3 and tuple(got[3]) == (0, 0, 400_000_000 * 3_600_000_000) and got[4] is None


def test_number_rows_matches_sorted_order(spark):
    data = [(i % 7, f"p{(i * 37) % 101:03d}", i) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b string, id int")
    out = number_rows(df, [F.col("a"), F.col("b"), F.col("id")], "n", partitions=5).collect()
    expected = {row[2]: n for n, row in enumerate(sorted(data), start=1)}
    assert {r["id"]: r["n"] for r in out} == expected

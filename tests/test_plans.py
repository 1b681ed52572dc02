"""Physical plans keep file contents in place: the bytes are scanned with the
range of needed ids pushed down and joined to the file-level side by broadcast,
never by a shuffle, however many files there are."""

from pyspark.sql import functions as F

from callgate.plans.datacall import DataCall
from callgate.sources.tables import IntakeTables


def _plan(capsys, df):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_record_scan_does_not_shuffle_contents(spark, small_tables, capsys):
    dc = DataCall(IntakeTables.read(spark, small_tables))
    wins = dc.winning_valid().join(dc.positions(), ["file_id", "contract"])
    plan = _plan(capsys, dc.records(wins, ["positions"]))
    assert "MapInArrow" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(file_id" in plan and "LessThanOrEqual(file_id" in plan
    assert "ReadSchema: struct<file_id:bigint,content:binary>" in plan


def test_many_files_are_read_in_blocks_without_a_shuffle(spark, small_tables, capsys):
    tables = IntakeTables.read(spark, small_tables)
    files = tables.submitted_files.select("file_id", "length")
    whole = DataCall(tables).with_content(files)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = DataCall(tables, block_bytes=200).with_content(files)
        plan = _plan(capsys, split)
        assert "SortMergeJoin" not in plan
        assert plan.count("BroadcastExchange") > 2
        assert "hashpartitioning" not in plan
        found, expected = (df.select("file_id", "length", F.md5("content")).collect() for df in (split, whole))
        assert sorted(found) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_no_files_give_no_contents(spark, small_tables):
    tables = IntakeTables.read(spark, small_tables)
    assert DataCall(tables).with_content(tables.submitted_files.select("file_id").limit(0)).isEmpty()


def test_metadata_scans_skip_contents(spark, small_tables, capsys):
    dc = DataCall(IntakeTables.read(spark, small_tables))
    plan = _plan(capsys, dc.files)
    assert "content" not in plan

"""The number of Spark jobs a query runs does not grow with the number of
files: files are rows, not loop iterations. Submitters and values below are
made up for the test."""

import datetime as dt

from callgate import queries as q

COLUMNS = [("id", ["id"], "BIGINT", True), ("amount", ["amount"], "DECIMAL", False)]


def _write_call(spark, root, n_files):
    spark.createDataFrame(
        [("call_main.csv", 2, "Acme", "acme", "part_*.csv", "c.yaml")],
        "manifest string, line_no int, submitter string, source_folder string, file_pattern string, contract string",
    ).write.parquet(f"{root}/manifest_rows.parquet")
    spark.createDataFrame(
        [("c.yaml", "parts", None, COLUMNS)],
        "contract string, table_name string, zones struct<staging:string,valid:string,invalid:string>, "
        "columns array<struct<canonical:string,accepts:array<string>,type:string,required:boolean>>",
    ).write.parquet(f"{root}/table_contracts.parquet")
    spark.createDataFrame(
        [(1, "call_main.csv", dt.datetime(2031, 6, 1), False, None, None, None)],
        "run_id bigint, manifest string, run_at timestamp, generate_sql boolean, raw_schema string, "
        "valid_schema string, quarantine_schema string",
    ).write.parquet(f"{root}/load_runs.parquet")
    rows = []
    for i in range(n_files):
        body = ("id,amount\n" + "".join(f"{i * 100 + k},{k}.5\n" for k in range(20))).encode()
        if i % 4 == 3:
            body = b"amount\n1\n"  # lacks the required id column
        rows.append((i + 1, "acme", f"acme/sub{i % 3}/part_{i:04d}.csv", dt.datetime(2031, 1, 1), len(body), bytearray(body)))
    spark.createDataFrame(
        rows, "file_id bigint, root string, path string, modified_at timestamp, length bigint, content binary"
    ).repartition(2).write.parquet(f"{root}/submitted_files.parquet")


def _jobs(spark, fn):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    rows = fn().collect()
    return len(set(tracker.getJobIdsForGroup(None)) - before), rows


def test_jobs_do_not_grow_with_files(spark, tmp_path):
    small, large = tmp_path / "small", tmp_path / "large"
    _write_call(spark, small, 5)
    _write_call(spark, large, 60)
    n_small, rows_small = _jobs(spark, lambda: q.file_verdicts(spark, str(small)))
    n_large, rows_large = _jobs(spark, lambda: q.file_verdicts(spark, str(large)))
    assert len(rows_small) == 5 and len(rows_large) == 60
    assert sum(r["status"] == "quarantined" for r in rows_large) == 15
    assert n_large <= n_small + 2

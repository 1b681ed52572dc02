"""End-to-end loads of a small data call: orchards report their harvest.

All submitters, files and values are made up for the test.
"""

import os
import signal
import weakref
from datetime import date, datetime
from decimal import Decimal

import pytest

from callgate import queries as q
from callgate.plans.catalog import sql_name
from callgate.sources.isolation import surviving

ENTRIES = [
    ("call_main.csv", 2, "Juniper Orchards", "juniper", "*_lots.csv", "harvest.yaml"),
    ("call_main.csv", 3, "Fen & Field", "fen/press", "week?.tsv", "harvest.yaml"),
    ("call_stray.csv", 2, "Nobody", "/etc", "*", "harvest.yaml"),
]
HARVEST = [
    ("lot", ["lot", "lot no"], "VARCHAR", True),
    ("weight_kg", ["weight_kg", "kg"], "DECIMAL", True),
    ("picked_on", ["picked_on"], "DATE", False),
    ("organic", ["organic", "bio"], "BOOLEAN", None),
]
SCALES = [("scale", ["scale"], "POINT_2D", True)]  # a type that no contract may use
SPRING, SUMMER, AUTUMN = datetime(2032, 4, 1), datetime(2032, 7, 1), datetime(2032, 10, 1)
DELIVERIES = [
    (11, "juniper/north_lots.csv", datetime(2032, 3, 3), "Lot No;kg;bio\nN1;12.5;yes\nN2;7;no\nN3;1;perhaps\n"),
    (12, "juniper/hill/south_lots.csv", datetime(2032, 3, 9), "lot,picked_on\nS1,2032-03-01\n"),
    (13, "juniper/hill/south_lots.csv", datetime(2032, 6, 2), "lot,kg,picked_on\nS1,40,2032-03-01\n"),
    (14, "fen/press/week1.tsv", datetime(2032, 3, 5), "lot\tkg\nF1\t3\textra\n"),
    (15, "fen/press/week2.tsv", datetime(2032, 5, 12), "kg\tlot\n0.125\tF2\n"),
    (16, "juniper/late_lots.csv", datetime(2032, 9, 9), "lot,kg\nL1,1\n"),
]
RUNS = [(1, "call_main.csv", SPRING), (2, "call_main.csv", SUMMER), (3, "call_stray.csv", AUTUMN)]


def write_call(spark, root, deliveries=DELIVERIES):
    tables = {
        "manifest_rows": (ENTRIES, "manifest string, line_no int, submitter string, source_folder string, file_pattern string, contract string"),
        "table_contracts": (
            [("harvest.yaml", "harvest", None, HARVEST), ("scales.yaml", "scales", None, SCALES)],
            "contract string, table_name string, zones struct<staging:string,valid:string,invalid:string>, "
            "columns array<struct<canonical:string,accepts:array<string>,type:string,required:boolean>>",
        ),
        "load_runs": (
            [(run, manifest, at, False, None, None, None) for run, manifest, at in RUNS],
            "run_id bigint, manifest string, run_at timestamp, generate_sql boolean, raw_schema string, valid_schema string, quarantine_schema string",
        ),
        "submitted_files": (
            [(i, path.split("/")[0], path, at, len(text.encode()), bytearray(text.encode())) for i, path, at, text in deliveries],
            "file_id bigint, root string, path string, modified_at timestamp, length bigint, content binary",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def call_dir(spark, tmp_path_factory):
    return write_call(spark, tmp_path_factory.mktemp("harvest"))


def statuses(rows):
    return {r["file_id"]: r["status"] for r in rows}


def test_latest_load_sees_the_latest_deliveries(spark, call_dir, tmp_path):
    rows = q.data_call_load(spark, call_dir, warehouse=str(tmp_path)).collect()
    assert statuses(rows) == {11: "valid", 13: "valid", 14: "failed", 15: "valid"}
    assert {r["file_id"]: r["row_count"] for r in rows} == {11: 3, 13: 1, 14: None, 15: 1}


def test_redelivery_moves_an_object_from_quarantine_to_valid(spark, call_dir, tmp_path):
    wh = q.Warehouse(spark, str(tmp_path))
    replay = q.scheduled_reloads(spark, call_dir, warehouse=wh.root).collect()
    assert statuses(r for r in replay if r["run_id"] == 1) == {11: "valid", 12: "quarantined", 14: "failed"}
    flips = q.verdict_flips(spark, call_dir).collect()
    assert [(r["run_id"], r["from_status"], r["to_status"]) for r in flips] == [(2, "quarantined", "valid")]
    moved = next(r["object_name"] for r in replay if r["file_id"] == 13)
    views = {r["object_name"]: r["zone_kind"] for r in wh.current_views().collect()}
    assert views[moved] == "valid"


def test_conformed_union_is_typed_and_stops_at_the_last_load(spark, call_dir):
    rows = {r["lot"]: r for r in q.conformed_table_union(spark, call_dir, table_name="harvest").collect()}
    assert set(rows) == {"N1", "N2", "N3", "S1", "F2"}  # L1 came after the last load
    assert rows["F2"]["weight_kg"] == Decimal("0.125") and rows["F2"]["organic"] is None
    assert rows["N1"]["organic"] is True and rows["N3"]["organic"] is None
    assert rows["S1"]["picked_on"] == date(2032, 3, 1) and rows["S1"]["submitter"] == "Juniper Orchards"


def test_table_with_a_type_that_is_not_allowed_is_empty(spark, call_dir):
    out = q.conformed_table_union(spark, call_dir, table_name="scales")
    assert "scale" in out.columns and out.count() == 0


def test_values_that_do_not_cast_are_counted(spark, call_dir):
    rows = q.uncastable_value_counts(spark, call_dir).collect()
    assert [(r["file_id"], r["canonical"], r["bad_values"], r["example"]) for r in rows] == [(11, "organic", 1, "perhaps")]


def test_strict_views_reject_what_lenient_views_null(spark, call_dir, tmp_path):
    wh = q.Warehouse(spark, str(tmp_path))
    names = {r["file_id"]: r["object_name"] for r in q.data_call_load(spark, call_dir, warehouse=wh.root).collect()}
    assert wh.view("bronze." + names[11], strict_casts=False).count() == 3
    with pytest.raises(Exception):
        wh.view("bronze." + names[11]).collect()


def test_restarts_finish_a_load_and_then_change_nothing(spark, call_dir, tmp_path):
    wh = q.Warehouse(spark, str(tmp_path))
    q.load_restart(spark, call_dir, warehouse=wh.root, stop_after="landed").collect()
    tables = ("objects", "ledger", "raw", "quarantine", "views", "view_columns")
    sizes = {name: wh.read(name).count() for name in tables}
    assert sizes["raw"] == 5
    for _ in range(2):
        q.data_call_load(spark, call_dir, warehouse=wh.root).collect()
        assert {name: wh.read(name).count() for name in tables} == sizes
    assert [r["file_path"] for r in wh.failed_loads().collect()] == ["fen/press/week1.tsv"]


def test_aborted_run_writes_nothing(spark, call_dir, tmp_path):
    target = tmp_path / "untouched"
    assert q.data_call_load(spark, call_dir, run_id=3, warehouse=str(target)).collect() == []
    assert q.data_call_load(spark, call_dir, max_files_per_entry=1, warehouse=str(target)).collect() == []
    assert not target.exists()
    summary = {r["run_id"]: r["error_kind"] for r in q.run_summary(spark, call_dir).collect()}
    assert summary == {1: None, 2: None, 3: "outside_root"}


def test_failed_redelivery_keeps_the_data_that_was_loaded(spark, tmp_path):
    broken = (17, "juniper/north_lots.csv", datetime(2032, 6, 20), "lot,kg\nN9\n")
    folder = write_call(spark, tmp_path / "call", [*DELIVERIES, broken])
    wh = q.Warehouse(spark, str(tmp_path / "wh"))
    replay = q.scheduled_reloads(spark, folder, warehouse=wh.root).collect()
    failed = next(r for r in replay if r["file_id"] == 17)
    assert failed["status"] == "failed"
    kept = wh.current_raw().where(f"object_name = '{failed['object_name']}'").collect()
    assert [r["file_id"] for r in kept] == [11, 11, 11]


def test_preview_numbers_its_actions(spark, call_dir):
    actions = q.load_preview(spark, call_dir, run_id=1).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in actions] == list(range(1, len(actions) + 1))
    kinds = [r["operation"] for r in actions]
    assert kinds[0] == "create_schema" and kinds.count("insert_quarantine_log") == 1


def test_a_new_session_reads_the_load_with_plain_sql(spark, call_dir, tmp_path):
    loaded = q.data_call_load(spark, call_dir, run_id=1, warehouse=str(tmp_path)).collect()
    name = {r["file_id"]: r["object_name"] for r in loaded}
    other = spark.newSession()
    organic = other.sql(f"SELECT lot, weight_kg FROM bronze.{name[11]} ORDER BY lot")
    assert [tuple(r) for r in organic.collect()] == [("N1", Decimal("12.5")), ("N2", Decimal(7)), ("N3", Decimal(1))]
    assert all("/file_id=11/" in file for file in organic.inputFiles())  # opens its own file's folder only
    with pytest.raises(Exception, match="organic"):
        other.sql(f"SELECT organic FROM bronze.{name[11]}").collect()
    rejected = other.sql(f"SELECT header, fields FROM bronze_quarantine.{name[12]}").collect()
    assert [tuple(r) for r in rejected] == [(["lot", "picked_on"], ["S1", "2032-03-01"])]
    assert other.sql(f"SELECT * FROM bronze_raw.{name[12]}").count() == 1
    attempts = other.sql("SELECT file_path, row_count FROM metadata.table_load").collect()
    assert {tuple(r) for r in attempts} == {("juniper/north_lots.csv", 3), ("juniper/hill/south_lots.csv", 1), ("fen/press/week1.tsv", None)}
    assert [r[0] for r in other.sql("SELECT table_name FROM metadata.quarantine").collect()] == ["bronze_raw." + name[12]]
    assert [r["file_path"] for r in other.sql("SELECT * FROM metadata.v_failed_loads").collect()] == ["fen/press/week1.tsv"]

    # The next run makes the rejected file good: its view moves to the valid zone.
    q.data_call_load(spark, call_dir, run_id=2, warehouse=str(tmp_path)).collect()
    assert other.sql(f"SELECT weight_kg FROM bronze.{name[12]}").first()[0] == 40
    assert not other.catalog.tableExists(f"bronze_quarantine.{name[12]}")
    other.catalog.refreshTable("metadata.table_load")  # this session had read it before
    assert other.sql("SELECT * FROM metadata.table_load").count() == 3 + 4

    # An application with an empty catalog registers the warehouse.
    other.sql(f"DROP VIEW bronze.{name[11]}")
    assert q.Warehouse(other, str(tmp_path)).register() == 3
    assert other.sql(f"SELECT lot FROM bronze.{name[11]}").count() == 3


def test_catalog_lists_every_object_with_its_rows(spark, call_dir):
    rows = q.warehouse_catalog(spark, call_dir).collect()
    counts = sorted((r["kind"], r["row_count"]) for r in rows)
    assert counts == [("audit", 0), ("audit", 1), ("audit", 4)] + [("conformed", n) for n in (1, 1, 3)] + [("raw", n) for n in (1, 1, 3)]
    assert len({r["sql_name"] for r in rows}) == len(rows)
    assert sql_name("Zone.obj", "zone.obj") == "`zone`.`obj__raw`" and sql_name("Zone.obj", "other.obj") == "`zone`.`obj`"


def test_publishing_keeps_no_plan_of_earlier_statements(spark, call_dir, tmp_path, monkeypatch):
    q.data_call_load(spark, call_dir, warehouse=str(tmp_path))
    results, alive = [], []

    class Session:
        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, statement):
            alive.append(sum(result() is not None for result in results))
            result = spark.sql(statement)
            results.append(weakref.ref(result))
            return result

    monkeypatch.setattr("callgate.plans.catalog.CALLS_AT_ONCE", 1)
    assert q.Warehouse(Session(), str(tmp_path)).register() == 3
    assert len(alive) > 6 and max(alive) <= 1


def deadly(file_id, content):
    if file_id in (11, 15):
        os.kill(os.getpid(), signal.SIGKILL)
    return content


def test_files_that_end_their_reader_fail_alone(spark, call_dir, tmp_path):
    rows = q.data_call_load(spark, call_dir, warehouse=str(tmp_path), open_file=deadly).collect()
    assert {r["file_id"]: (r["status"], r["row_count"]) for r in rows} == {
        11: ("failed", None), 13: ("valid", 1), 14: ("failed", None), 15: ("failed", None)
    }
    wh = q.Warehouse(spark, str(tmp_path))
    assert [r["file_id"] for r in wh.read("raw").collect()] == [13]
    assert {r["file_path"] for r in wh.failed_loads().collect()} == {"juniper/north_lots.csv", "fen/press/week1.tsv", "fen/press/week2.tsv"}


def test_attempts_are_recorded_before_any_file_is_read(spark, call_dir, tmp_path, monkeypatch):
    def crash(*_):
        raise RuntimeError("the application ends here")

    with monkeypatch.context() as patched:
        patched.setattr("callgate.plans.datacall.scan_summaries", crash)
        with pytest.raises(RuntimeError):
            q.data_call_load(spark, call_dir, warehouse=str(tmp_path))
    assert [r[0] for r in spark.sql("SELECT row_count FROM metadata.table_load").collect()] == [None] * 4
    q.data_call_load(spark, call_dir, warehouse=str(tmp_path)).collect()
    assert sorted(r[0] or 0 for r in spark.sql("SELECT row_count FROM metadata.table_load").collect()) == [0, 1, 1, 3]


def test_work_goes_on_after_an_item_that_ends_its_process():
    def work(n):
        if n % 4 == 1:
            os._exit(1)
        if n % 4 == 2:
            raise ValueError(n)
        return n * "x"

    assert list(surviving(work, range(6))) == ["", None, None, "xxx", "xxxx", None]
    assert list(surviving(work, [])) == []

"""Queries whose result plain SQL states, compared with that SQL in DuckDB."""

import duckdb

from callgate import queries as q


def _duck(tables_dir, sql, names):
    con = duckdb.connect()
    for n in names:
        con.sql(f"CREATE VIEW {n} AS SELECT * FROM '{tables_dir}/{n}.parquet'")
    return con.sql(sql).fetchall()


def _norm(rows):
    return sorted(tuple(r) for r in rows)


def test_manifest_scan_matches_sql(spark, small_tables):
    got = q.manifest_scan(spark, small_tables).collect()
    assert _norm(got) == _norm(_duck(small_tables, q.MANIFEST_SCAN_SQL, ["manifest_rows"]))


def test_type_allow_list_matches_sql(spark, small_tables):
    got = q.type_allow_list(spark, small_tables).collect()
    assert _norm(got) == _norm(_duck(small_tables, q.TYPE_ALLOW_LIST_SQL, ["table_contracts"]))


def test_sanitize_identifier_matches_sql(spark, small_tables):
    got = q.sanitize_identifiers(spark, small_tables).collect()
    want = _duck(small_tables, q.SANITIZE_IDENTIFIER_SQL, ["manifest_rows", "table_contracts"])
    assert _norm(got) == _norm(want)

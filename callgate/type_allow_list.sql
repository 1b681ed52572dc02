-- Every contract column's type checked against the 35 allowed names.
WITH c AS (
  SELECT contract, unnest(columns) AS col, generate_subscripts(columns, 1) AS column_no
  FROM table_contracts
)
SELECT contract, CAST(column_no AS INTEGER) AS column_no, col.canonical AS canonical, col.type AS type,
       upper(col.type) IN ('BIGINT', 'BINARY', 'BLOB', 'BOOL', 'BOOLEAN', 'BYTEA', 'DATE', 'DECIMAL', 'DOUBLE', 'FLOAT', 'HUGEINT', 'INT', 'INTEGER', 'INTERVAL', 'JSON', 'NUMERIC', 'REAL', 'SMALLINT', 'STRING', 'TEXT', 'TIME', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'TIMESTAMPTZ', 'TIMESTAMP_MS', 'TIMESTAMP_NS', 'TIMESTAMP_S', 'TINYINT', 'UBIGINT', 'UINTEGER', 'USMALLINT', 'UTINYINT', 'UUID', 'VARBINARY', 'VARCHAR') AS allowed,
       CASE WHEN upper(col.type) IN ('BIGINT', 'BINARY', 'BLOB', 'BOOL', 'BOOLEAN', 'BYTEA', 'DATE', 'DECIMAL', 'DOUBLE', 'FLOAT', 'HUGEINT', 'INT', 'INTEGER', 'INTERVAL', 'JSON', 'NUMERIC', 'REAL', 'SMALLINT', 'STRING', 'TEXT', 'TIME', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'TIMESTAMPTZ', 'TIMESTAMP_MS', 'TIMESTAMP_NS', 'TIMESTAMP_S', 'TINYINT', 'UBIGINT', 'UINTEGER', 'USMALLINT', 'UTINYINT', 'UUID', 'VARBINARY', 'VARCHAR') THEN NULL
            ELSE 'Unsupported column type ''' || col.type || ''' for column ''' || col.canonical
                 || '''. Allowed types: BIGINT, BINARY, BLOB, BOOL, BOOLEAN, BYTEA, DATE, DECIMAL, DOUBLE, FLOAT, HUGEINT, INT, INTEGER, INTERVAL, JSON, NUMERIC, REAL, SMALLINT, STRING, TEXT, TIME, TIMESTAMP, TIMESTAMP WITH TIME ZONE, TIMESTAMPTZ, TIMESTAMP_MS, TIMESTAMP_NS, TIMESTAMP_S, TINYINT, UBIGINT, UINTEGER, USMALLINT, UTINYINT, UUID, VARBINARY, VARCHAR' END AS message
FROM c

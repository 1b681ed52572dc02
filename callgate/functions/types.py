"""Contract type names and their conformed Spark types."""

from __future__ import annotations

# The 35 type names a contract column may use, compared ignoring case but not
# trimmed. The order is the one used in the "Allowed types" error message.
ALLOWED_TYPES = [
    "BIGINT", "BINARY", "BLOB", "BOOL", "BOOLEAN", "BYTEA", "DATE", "DECIMAL",
    "DOUBLE", "FLOAT", "HUGEINT", "INT", "INTEGER", "INTERVAL", "JSON",
    "NUMERIC", "REAL", "SMALLINT", "STRING", "TEXT", "TIME", "TIMESTAMP",
    "TIMESTAMP WITH TIME ZONE", "TIMESTAMPTZ", "TIMESTAMP_MS", "TIMESTAMP_NS",
    "TIMESTAMP_S", "TINYINT", "UBIGINT", "UINTEGER", "USMALLINT", "UTINYINT",
    "UUID", "VARBINARY", "VARCHAR",
]

INTERVAL_TYPE = "struct<months:int,days:int,micros:bigint>"

# Spark type of each contract type in a conformed view.
SPARK_TYPES = {
    "VARCHAR": "string", "TEXT": "string", "STRING": "string",
    "TIME": "string", "UUID": "string", "JSON": "string",
    "TINYINT": "tinyint",
    "SMALLINT": "smallint", "UTINYINT": "smallint",
    "INT": "int", "INTEGER": "int", "USMALLINT": "int",
    "BIGINT": "bigint", "UINTEGER": "bigint",
    "HUGEINT": "decimal(38,0)", "UBIGINT": "decimal(20,0)",
    "DOUBLE": "double", "FLOAT": "float", "REAL": "float",
    "DECIMAL": "decimal(18,3)", "NUMERIC": "decimal(18,3)",
    "BOOLEAN": "boolean", "BOOL": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "TIMESTAMP_S": "timestamp_ntz",
    "TIMESTAMP_MS": "timestamp_ntz", "TIMESTAMP_NS": "timestamp_ntz",
    "TIMESTAMPTZ": "timestamp", "TIMESTAMP WITH TIME ZONE": "timestamp",
    "INTERVAL": INTERVAL_TYPE,
    "BLOB": "binary", "BYTEA": "binary", "BINARY": "binary", "VARBINARY": "binary",
}

# Cast families: which contract types share one text-to-value rule.
FAMILIES = {
    "text": ["VARCHAR", "TEXT", "STRING"],
    "signed": ["TINYINT", "SMALLINT", "INTEGER", "INT", "BIGINT", "HUGEINT"],
    "unsigned": ["UTINYINT", "USMALLINT", "UINTEGER", "UBIGINT"],
    "floating": ["DOUBLE", "FLOAT", "REAL"],
    "decimal": ["DECIMAL", "NUMERIC"],
    "boolean": ["BOOLEAN", "BOOL"],
    "date": ["DATE"],
    "time": ["TIME"],
    "timestamp": ["TIMESTAMP", "TIMESTAMP_S", "TIMESTAMP_MS", "TIMESTAMP_NS"],
    "timestamptz": ["TIMESTAMPTZ", "TIMESTAMP WITH TIME ZONE"],
    "interval": ["INTERVAL"],
    "uuid": ["UUID"],
    "json": ["JSON"],
    "binary": ["BLOB", "BYTEA", "BINARY", "VARBINARY"],
}

FAMILY_OF = {t: fam for fam, names in FAMILIES.items() for t in names}

# Inclusive value ranges of the integer types.
INTEGER_RANGES = {
    "TINYINT": (-(2**7), 2**7 - 1),
    "SMALLINT": (-(2**15), 2**15 - 1),
    "INTEGER": (-(2**31), 2**31 - 1),
    "INT": (-(2**31), 2**31 - 1),
    "BIGINT": (-(2**63), 2**63 - 1),
    "HUGEINT": (-(10**38) + 1, 10**38 - 1),
    "UTINYINT": (0, 2**8 - 1),
    "USMALLINT": (0, 2**16 - 1),
    "UINTEGER": (0, 2**32 - 1),
    "UBIGINT": (0, 2**64 - 1),
}


def spark_type(contract_type: str | None) -> str | None:
    """Conformed Spark type name of a contract type, or None if not allowed."""
    if contract_type is None:
        return None
    return SPARK_TYPES.get(contract_type.upper())

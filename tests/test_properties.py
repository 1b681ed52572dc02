"""Header order, letter case and outer padding never change validation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callgate.operators import validation
from callgate.sources.tables import contract_columns

CONTRACT = [
    ("order_id", ["order_id", "Order ID"], "BIGINT", True),
    ("customer_id", ["customer_id", "cust_id"], "BIGINT", True),
    ("total", ["total", "Amount"], "DECIMAL", True),
    ("note", ["note"], "VARCHAR", False),
]
BASE_HEADER = ["Order ID", "cust_id", "Amount", "note", "extra"]

variant = st.tuples(
    st.permutations(range(len(BASE_HEADER))),
    st.lists(st.sampled_from(["lower", "upper", "same"]), min_size=len(BASE_HEADER), max_size=len(BASE_HEADER)),
    st.lists(st.sampled_from(["", " ", "\t", " "]), min_size=len(BASE_HEADER), max_size=len(BASE_HEADER)),
    st.integers(min_value=0, max_value=len(BASE_HEADER)),  # column dropped (== len: none)
)


def _apply(v):
    order, cases, pads, drop = v
    out = []
    for i in order:
        if i == drop:
            continue
        name = BASE_HEADER[i]
        name = name.lower() if cases[i] == "lower" else name.upper() if cases[i] == "upper" else name
        out.append(pads[i] + name + pads[(i + 1) % len(pads)])
    return out, drop


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(variant, min_size=25, max_size=25))
def test_header_shape_does_not_change_validation(spark, variants):
    contracts = spark.createDataFrame(
        [("c.yaml", "t", None, CONTRACT)],
        "contract string, table_name string, zones struct<staging:string,valid:string,invalid:string>, "
        "columns array<struct<canonical:string,accepts:array<string>,type:string,required:boolean>>",
    )
    headers_rows, drops = [], {}
    for fid, v in enumerate(variants):
        names, drop = _apply(v)
        drops[fid] = drop
        headers_rows.append((fid, names))
    summaries = spark.createDataFrame(headers_rows, "file_id bigint, header array<string>")
    pairs = summaries.withColumn("contract", F.lit("c.yaml")).join(
        validation.contract_specs(contract_columns(contracts)), "contract"
    )
    checks = validation.validate(pairs)
    bound = checks.select("file_id", F.explode("bound").alias("b")).select("file_id", "b.column_no", "b.alias")
    missing = checks.select("file_id", F.explode("missing").alias("m")).select("file_id", "m.column_no")
    extra = checks.select("file_id", F.explode("unexpected").alias("u")).select("file_id", "u.name")

    got_bound = {}
    for r in bound.collect():
        got_bound.setdefault(r["file_id"], set()).add((r["column_no"], r["alias"]))
    got_missing = {}
    for r in missing.collect():
        got_missing.setdefault(r["file_id"], set()).add(r["column_no"])
    got_extra = {}
    for r in extra.collect():
        got_extra.setdefault(r["file_id"], set()).add(r["name"].lower())

    full = {(1, "Order ID"), (2, "cust_id"), (3, "Amount"), (4, "note")}
    for fid, drop in drops.items():
        dropped_col = drop + 1 if drop < 4 else None
        want = {b for b in full if b[0] != dropped_col}
        assert got_bound.get(fid, set()) == want
        assert got_missing.get(fid, set()) == ({dropped_col} if dropped_col in (1, 2, 3) else set())
        assert got_extra.get(fid, set()) == (set() if drop == 4 else {"extra"})

import hashlib
import zlib

import pytest

from callgate.llm.dataset_manifest import document_proofs, folded


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, lossy=False):
    out = ""
    for name in ("doc_id", "source", "lang", "n_chars", "text"):
        value = row[name]
        if value is not None and name == "text" and lossy:
            value = value.replace("\n", "")
        out += "-" if value is None else f"{len(str(value).encode())}:{value}"
    return h(out)


def plain_tree(nodes):
    """The top of a tree, and for each leaf its (before, after) siblings by level."""
    of = [[i] for i in range(len(nodes))]
    paths = [[] for _ in nodes]
    while len(nodes) > 1:
        above, members = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for at in range(len(run)):
                for one in of[i + at]:
                    paths[one].append((run[:at], run[at + 1 :]))
            above.append(h("".join(run)))
            members.append([one for group in of[i : i + 3] for one in group])
        nodes, of = above, members
    return nodes[0], paths


def plain_proofs(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        members = sorted(by_source[source], key=lambda r: r["doc_id"])
        trees[source] = (members, *plain_tree([leaf(r) for r in members]))
    root, upper = plain_tree([trees[s][1] for s in order])
    found = {}
    for source, above in zip(order, upper):
        members, subroot, paths = trees[source]
        for row, path in zip(members, paths):
            own = leaf(row)
            node = leaf(row, zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0)
            siblings = ""
            for before, after in path + above:
                node = h("".join(before) + node + "".join(after))
                siblings += "".join(before + after)
            found[row["doc_id"]] = (own, subroot, root, h(siblings), node, node == root)
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 81, "": 82, "é": 83, "z": 4, None: 250}, {f"s{i}": 1 for i in range(90)}])
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 1009
            text = [None, "", "one line", "two\nlines", "é\n\n"][i % 5]
            rows.append({"doc_id": i, "source": source, "lang": [None, "en"][i % 2], "n_chars": i if i % 3 else None, "text": text})
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_proofs(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain_proofs(rows)
    assert not all(r["verified"] for r in found) or len(rows) < 3


def test_odd_tables(spark, tmp_path):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert document_proofs(spark, f"{tmp_path}/empty").count() == 0
    rows = [(1, "a", None, None, "x")] * 2 + [(None, "a", None, None, "y"), (None, None, None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/repeated/documents.parquet")
    assert document_proofs(spark, f"{tmp_path}/repeated").filter("verified").count() == 4


def test_folding_a_path():
    assert folded("a", "") == "a"
    assert folded("b", "a.c,.d,") == h(h("abc") + "d")

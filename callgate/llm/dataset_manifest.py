"""A Merkle manifest of a dataset, and a proof for each of its rows.

The rows of a source, in order of their ids, are the leaves of its tree. Nodes are
joined ``FANOUT`` at a time until one is left, and the sources' top nodes form a tree
of their own, whose top is the root. A row's siblings on the way to the root prove
that it belongs to the dataset: hashing the row with them gives the root again.

Only every ``STRIDE``-th level of a tree is stored, as blocks of the nodes below one
stored node. The levels between are never written: making proofs goes from the root
down, regenerates the inside of each block from its stored nodes, hands every node its
siblings, and discards the rest. A block is one row of bounded size, so no source,
however large, meets in one task.

Rules: NULL differs from an empty value. Rows whose ids are equal or NULL (these come
first) are ordered by their hash; equal rows are leaves of their own. A source with one
row has its leaf as top node. An empty table has no rows and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgate.llm.documents import read_table
from callgate.operators.ranking import number_rows
from callgate.session import materialize

FANOUT = 3
STRIDE = 4
BLOCK = FANOUT**STRIDE
BLOCKS_AT_ONCE = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def leaf_hash(values: list[Column]) -> Column:
    """The hash of a row: each value with its length before it, so that no two
    different rows are spelled alike."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def block_levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels above some neighbouring nodes: up to the block's own node, or,
    when the block is the ``whole`` of what is left of its tree, up to the top."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= STRIDE:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def siblings_in(levels: list[list[str]]) -> Iterator[str]:
    """For each node of the lowest level its siblings up to the highest: one part a
    level, ended by a comma, with a dot where the node itself stands."""
    paths = [""] * len(levels[-1])
    for nodes in levels[-2::-1]:
        runs = [nodes[i - i % FANOUT : i - i % FANOUT + FANOUT] for i in range(len(nodes))]
        places = [i % FANOUT for i in range(len(nodes))]
        paths = [
            f"{''.join(run[:at])}.{''.join(run[at + 1 :])},{paths[i // FANOUT]}" for i, (run, at) in enumerate(zip(runs, places))
        ]
    yield from paths


def folded(node: str, path: str) -> str:
    """The root that a node and its siblings give."""
    for level in path.split(",")[:-1]:
        before, after = level.split(".")
        node = digest(before + node + after)
    return node


def in_blocks(nodes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(tree, block, count, members) of nodes (tree, place, count, node, *extra):
    what stands below one node of the next stored level, in order."""
    member = F.struct("place", "node", *extra)
    block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
    return nodes.groupBy("tree", block).agg(F.first("count").alias("count"), F.array_sort(F.collect_list(member)).alias("members"))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node above each block. ``nodes`` holds its digests one after another."""
    for batch in batches:
        tops = []
        for joined, count in zip(batch.column("nodes").to_pylist(), batch.column("count").to_pylist()):
            nodes = [joined[i : i + 64] for i in range(0, len(joined), 64)]
            tops.append(block_levels(nodes, count <= BLOCK)[-1][0])
        yield pa.record_batch([*(batch.column(c) for c in ("tree", "block", "count")), pa.array(tops, pa.string())], ["tree", "place", "count", "node"])


def _joined_nodes() -> Column:
    return F.array_join(F.transform("members", lambda m: m["node"]), "").alias("nodes")


def stored_levels(leaves: DataFrame, extra: tuple[str, ...] = ()) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, lowest first, each in blocks, and the (tree,
    node) at their tops. Leaves are (tree, place, count, node, *extra), with the
    place in the tree from 0 and the tree's number of leaves."""
    tree = leaves.schema["tree"].dataType.simpleString()
    levels = [materialize(in_blocks(leaves, extra))]
    tops = None
    while True:
        above = levels[-1].select("tree", "block", "count", _joined_nodes()).mapInArrow(
            _tops, f"tree {tree}, place long, count long, node string"
        )
        above = materialize(above.withColumn("count", F.ceil(F.col("count") / BLOCK)))
        done = above.filter("count = 1").select("tree", "node")
        tops = done if tops is None else tops.unionByName(done)
        if above.filter("count > 1").isEmpty():
            return levels, tops
        levels.append(materialize(in_blocks(above.filter("count > 1"))))


def _descended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings of the nodes in each block, up to the root."""
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("tree", "block", "count", "nodes", "path")]
        for tree, block, count, joined, path in zip(*columns):
            nodes = [joined[i : i + 64] for i in range(0, len(joined), 64)]
            paths = [own + path for own in siblings_in(block_levels(nodes, count <= BLOCK))]
            places = range(block * BLOCK, block * BLOCK + len(nodes))
            yield pa.record_batch(
                [pa.array([tree] * len(nodes), batch.schema.field("tree").type), pa.array(places, pa.int64()), pa.array(paths, pa.string())],
                ["tree", "place", "path"],
            )


def with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The blocks of the lowest level, each with the ``path`` of the node above it.
    ``tops`` gives the (tree, path) of the trees' top nodes."""
    tops = tops.select(F.col("tree").alias("of"), "path")
    tree = tops.schema["of"].dataType.simpleString()
    above = None
    for level in reversed(levels):
        found = level.join(tops, F.col("tree").eqNullSafe(F.col("of")) & (F.col("count") <= BLOCK)).drop("of")
        if above is not None:
            found = found.unionByName(level.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at"))
        if level is not levels[0]:
            below = found.select("tree", "block", "count", _joined_nodes(), "path").mapInArrow(_descended, f"tree {tree}, place long, path string")
            above = materialize(below.select(F.col("tree").alias("of"), F.col("place").alias("at"), "path"))
    return found


def placed(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place`` (from 0) and ``count`` within each tree to (tree, ...) rows."""
    numbered = number_rows(nodes, [F.col("tree").asc_nulls_first(), *order], "number")
    trees = numbered.groupBy(F.col("tree").alias("of")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("count"))
    same = F.col("tree").eqNullSafe(F.col("of"))
    return numbered.join(trees, same).withColumn("place", F.col("number") - F.col("first")).drop("of", "first", "number")


def proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf and any other columns) with ``subroot`` (the
    top of the row's source), ``root`` and ``path``: the row's siblings, as
    :func:`siblings_in` writes them. :func:`folded_root` checks a leaf against them."""
    others = [c for c in leaves.columns if c not in ("source", "leaf")]
    nodes = leaves.select(F.col("source").cast("string").alias("tree"), F.col("leaf").alias("node"), *others)
    levels, tops = stored_levels(placed(nodes, [F.col("doc_id").asc_nulls_first(), F.col("node")]), tuple(others))

    # The sources' tops are the leaves of one more tree.
    sources = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "node")
    source_levels, root = stored_levels(placed(sources, [F.col("source").asc_nulls_first()]), ("source",))
    root = F.lit((root.first() or {"node": None})["node"])
    source_blocks = with_paths(source_levels, root_path(leaves.sparkSession))
    tops = materialize(_rows_of(source_blocks).select(F.col("source").alias("tree"), F.col("node").alias("subroot"), "path"))

    rows = _rows_of(with_paths(levels, tops)).select(F.col("tree").alias("source"), F.col("node").alias("leaf"), *others, "path")
    subroots = tops.select(F.col("tree").alias("of"), "subroot")
    return rows.join(subroots, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("root", root)


def root_path(spark: SparkSession) -> DataFrame:
    """The root has no siblings above it."""
    return spark.createDataFrame([(0, "")], "tree int, path string")


def _rows_of(blocks: DataFrame) -> DataFrame:
    """One row per node of ``blocks``: tree, the node's columns and its own path.
    Paths are long, so only a few blocks are opened at a time."""
    member = blocks.schema["members"].dataType.elementType
    schema = T.StructType([blocks.schema["tree"], *member.fields, T.StructField("path", T.StringType())])

    def open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCKS_AT_ONCE):
                few = batch.slice(at, BLOCKS_AT_ONCE)
                members, paths = few.column("members"), []
                rows = members.flatten()
                nodes = iter(rows.field("node").to_pylist())
                for size, count, above in zip(pc.list_value_length(members).to_pylist(), few.column("count").to_pylist(), few.column("path").to_pylist()):
                    levels = block_levels(list(islice(nodes, size)), count <= BLOCK)
                    paths += [own + above for own in siblings_in(levels)]
                trees = few.column("tree").take(pc.list_parent_indices(members))
                yield pa.record_batch([trees, *rows.flatten(), pa.array(paths, pa.string())], schema.names)

    return blocks.select("tree", "count", "members", "path").mapInArrow(open_blocks, schema)


@F.arrow_udf(T.StringType())
def folded_root(leaves: pa.Array, paths: pa.Array) -> pa.Array:
    """The root that a leaf and the siblings in its path give."""
    return pa.array([folded(leaf, path) for leaf, path in zip(leaves.to_pylist(), paths.to_pylist())], pa.string())


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proof of each row of ``documents``, and whether it finds rows whose line
    breaks were lost: those of every id with an even CRC-32."""
    docs = read_table(spark, tables_dir, "documents")
    values = [docs[c] for c in LEAF_COLUMNS]
    lossy = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 2 == 0
    changed = F.when(lossy & docs["text"].contains("\n"), leaf_hash([*values[:-1], F.replace(docs["text"], F.lit("\n"), F.lit(""))]))
    found = proofs(docs.select("source", "doc_id", leaf_hash(values).alias("leaf"), changed.alias("changed")))
    found = found.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.translate("path", ".,", "").cast("binary"), 256).alias("proof_sha256"),
        folded_root(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

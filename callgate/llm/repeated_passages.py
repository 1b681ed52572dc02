"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a ``LENGTH``-byte string that also starts anywhere else is
removed. Sorting all suffixes of a corpus would settle that, but nearly all of them
begin nothing that repeats, so the work is cut down first:

* Equal texts are one text that stands several times.
* Each window of ``LENGTH`` bytes belongs to the anchor inside it: its ``GRAM``-byte
  string with the smallest hash. Equal windows have equal anchors, and windows of
  one anchor that follow each other form a piece of text, about one for every 150
  bytes. Pieces that occur twice as a whole are repeated throughout.
* Only pieces that share their anchor with other, different pieces are sorted.
* An anchor with more than ``PER_TASK`` different pieces, such as a line that stands in
  very many texts, is not sorted in one task: the digests of its windows are counted.

Those are sorted as suffixes that start at the anchor, once to the right and once,
reversed, to the left. Deep-shallow sorting orders them: a multikey pass over the
first ``SHALLOW`` bytes, then a blind trie for each group that is still equal, which
looks only at the bytes where its members branch. The longest common prefixes of
neighbours tell which windows are equal on both sides of the anchor.

Rules: texts are UTF-8 bytes; NULL counts as empty. Matches never cross documents,
strings may overlap their own repetition, and repeated rows repeat each other. Texts
shorter than ``LENGTH`` lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.llm.documents import read_table, text_of
from callgate.llm.near_duplicates import mixed
from callgate.session import materialize

LENGTH = 400
GRAM = 100
SHALLOW = 24
BLOCK = 4_000_000  # bytes whose anchors are looked for at a time
PER_TASK = 20_000  # pieces that are sorted together
PIECES = "key binary, copies long, anchor long, digest binary, start int, windows int, before int"


def anchors(raw: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each window start, the start of the window's anchor."""
    with np.errstate(over="ignore"):
        base = np.uint64(0x9E3779B97F4A7C15)
        powers = np.multiply.accumulate(np.full(len(raw), base, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(raw.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])
        # Take the place out of each difference, so that equal grams agree.
        places = np.multiply.accumulate(np.full(len(raw), pow(int(base), -1, 1 << 64), np.uint64))
        hashes = mixed((sums[gram:] - sums[:-gram]) * places[: len(raw) - gram + 1])
    best = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, length - gram + 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = width - span
    best = np.minimum(best[: len(best) - rest], best[rest:]) if rest else best
    return (best & np.uint64(0xFFFFFF)).astype(np.int64)


def pieces_of(raw: bytes, length: int, gram: int) -> Iterator[tuple[int, bytes, int, int, int]]:
    """(anchor hash, digest, start, number of windows, bytes before the anchor)."""
    for first in range(0, len(raw) - length + 1, BLOCK):
        part = raw[first : first + BLOCK + length - 1]
        anchor = anchors(np.frombuffer(part, np.uint8), length, gram)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)]]).tolist()
        for start, end in zip(starts, starts[1:]):
            at = int(anchor[start])
            mark = hashlib.blake2b(part[at : at + gram], digest_size=8).digest()
            piece = hashlib.blake2b(part[start : end + length - 1] + (at - start).to_bytes(4, "big"), digest_size=16).digest()
            yield int.from_bytes(mark, "big", signed=True), piece, first + start, end - start, at - start


class BlindTrie:
    """A trie that stores only where its strings branch. Inserting a string goes
    down blindly, compares it with the one leaf found, and branches there."""

    def __init__(self, strings: list[bytes], first: int):
        self.strings, self.root = strings, first

    @staticmethod
    def common(a: bytes, b: bytes) -> int:
        low, high = 0, min(len(a), len(b))
        if a[:high] == b[:high]:
            return high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
        return low

    def insert(self, index: int) -> None:
        string, node = self.strings[index], self.root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth] if depth < len(string) else -1) if (string[depth] if depth < len(string) else -1) in children else next(iter(children.values()))
        other = self.strings[node if isinstance(node, int) else node[0]]
        shared = self.common(string, other)
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = (node, string[node[0]]), node[1][string[node[0]]]
        branch = string[shared] if shared < len(string) else -1
        if isinstance(node, tuple) and node[0] == shared:
            node[1][branch] = index if branch not in node[1] else [*self._leaf(node[1][branch]), index]
            return
        if shared == len(string) == len(other):  # equal strings share a leaf
            new = [*self._leaf(node), index]
        else:
            new = (shared, {branch: index, other[shared] if shared < len(other) else -1: node})
        if above is None:
            self.root = new
        else:
            above[0][1][above[1]] = new

    @staticmethod
    def _leaf(node) -> list[int]:
        return [node] if isinstance(node, int) else node

    def ordered(self) -> tuple[list[int], list[int]]:
        """The strings in order, and what each shares with the one before it."""
        order, shared, stack = [], [], [(self.root, 0)]
        while stack:
            node, common = stack.pop()
            if isinstance(node, tuple):
                branches = sorted(node[1])
                stack += [(node[1][b], node[0] if i else common) for i, b in reversed(list(enumerate(branches)))]
            else:
                leaf = self._leaf(node)
                order += leaf
                shared += [common] + [len(self.strings[leaf[0]])] * (len(leaf) - 1)
        return order, shared


def deep_shallow_sort(strings: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): strings sorted within their groups, and the length of the
    common prefix with the string before (-1 where a group begins)."""
    keys = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(-1, SHALLOW // 8).astype(np.uint64)
    short = np.fromiter((min(len(s), SHALLOW) for s in strings), np.int64, len(strings))
    order = np.lexsort((short, *keys.T[::-1], groups))
    same = np.ones(max(len(order) - 1, 0), bool)
    for column in (groups, short, *keys.T):
        same &= np.diff(column[order].astype(np.int64)) == 0
    bounds = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(order)]])
    shared = np.zeros(len(order), np.int64)
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:  # equal in the shallow part
            members = order[start:end].tolist()
            trie = BlindTrie(strings, members[0])
            for member in members[1:]:
                trie.insert(member)
            order[start:end], shared[start:end] = trie.ordered()
        if start < len(order):
            new_group = start == 0 or groups[order[start]] != groups[order[start - 1]]
            shared[start] = -1 if new_group else BlindTrie.common(strings[order[start - 1]], strings[order[start]])
    return order, shared


def repeated_windows(texts: list[bytes], before: np.ndarray, windows: np.ndarray, anchor: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its windows are equal to a window of any piece."""
    _, groups = np.unique(anchor, return_inverse=True)
    sides = []
    for strings in ([t[:b][::-1] for t, b in zip(texts, before)], [t[b:] for t, b in zip(texts, before)]):
        sides.append(deep_shallow_sort(strings, groups))
    found = [np.zeros(n, bool) for n in windows]
    for left in range(int(before.max(initial=0)) + 1):
        active = np.flatnonzero((before >= left) & (before - left < windows))
        if len(active) == 0:
            continue
        ranks = []
        for (order, shared), depth in zip(sides, (left, length - left)):
            rank = np.empty(len(texts), np.int64)
            rank[order] = np.cumsum(shared < depth)  # equal to this depth, equal rank
            ranks.append(rank[active])
        _, which = np.unique(ranks[0] * len(texts) * 2 + ranks[1], return_inverse=True)
        often = np.bincount(which, weights=copies[active])[which] > 1
        for i in active[often].tolist():
            found[i][before[i] - left] = True
    return found


def _cut(length: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, copies, text in zip(*(batch.column(c).to_pylist() for c in ("key", "copies", "text"))):
                found = list(zip(*pieces_of(text, length, gram)))
                kinds = (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32())
                columns = [pa.array([key] * len(found[0]), pa.binary()), pa.array([copies] * len(found[0]), pa.int64()), *map(pa.array, found, kinds)]
                yield pa.record_batch(columns, ["key", "copies", "anchor", "digest", "start", "windows", "before"])

    return cut


def _sorted_spans(length: int):
    def search(table: pa.Table) -> pa.Table:
        column = {c: table.column(c).to_numpy() for c in ("before", "windows", "anchor", "copies", "start")}
        found = repeated_windows(table.column("text").to_pylist(), column["before"], column["windows"], column["anchor"], column["copies"], length)
        keys, rows = table.column("key").to_pylist(), []
        for i in np.flatnonzero(column["copies"] == 1).tolist():
            for first, last in np.flatnonzero(np.diff(np.concatenate([[0], found[i], [0]]))).reshape(-1, 2).tolist():
                start = int(column["start"][i])
                rows.append((keys[i], start + first, start + last + length - 1))
        columns = zip(*rows) if rows else [()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int32()))], ["key", "first", "end"])

    return search


def _window_digests(length: int):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, copies, start, windows, text in zip(*(batch.column(c).to_pylist() for c in ("key", "copies", "start", "windows", "text"))):
                found = [hashlib.blake2b(text[i : i + length], digest_size=16).digest() for i in range(windows)]
                columns = [pa.array([key] * windows, pa.binary()), pa.array([copies] * windows, pa.int64()), pa.array(range(start, start + windows), pa.int32())]
                yield pa.record_batch([*columns, pa.array(found, pa.binary())], ["key", "copies", "first", "window"])

    return digests


def counted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """(key, first, end): the repeated windows of ``pieces``, found by counting."""
    windows = materialize(pieces.mapInArrow(_window_digests(length), "key binary, copies long, first int, window binary"))
    often = windows.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1").select("window")
    return windows.filter("copies = 1").join(often, "window", "left_semi").select("key", "first", (F.col("first") + length).alias("end"))


def _remaining(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Bytes removed, number of runs and digest of what is left of each text."""
    removed, runs, digests = [], [], []
    for text, of in zip(texts.to_pylist(), spans.to_pylist()):
        kept, at, gone, n = hashlib.sha256(), 0, 0, 0
        for span in sorted((s["first"], s["end"]) for s in of or ()):
            if span[0] > at or n == 0:
                kept.update(text[at : span[0]])
                n, at = n + 1, span[0]
            gone += max(0, span[1] - at)
            at = max(at, span[1])
        kept.update(text[at:])
        removed.append(gone)
        runs.append(n)
        digests.append(kept.hexdigest())
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())], ["n_removed", "n_spans", "kept_sha256"])


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(key, first, end): repeated byte runs, which may overlap, of each distinct
    text (key, copies, text) that stands only once. Each step that shuffles texts or
    pieces is written before the next one starts, so that only one of them takes disk."""
    pieces = materialize(texts.mapInArrow(_cut(length, gram), PIECES))
    classes = materialize(
        pieces.groupBy("anchor", "digest").agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "start", "windows", "before")).alias("piece"))
    )
    whole = pieces.filter("copies = 1").join(classes.filter("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
    whole = whole.select("key", F.col("start").alias("first"), (F.col("start") + F.col("windows") + length - 1).alias("end"))
    whole = materialize(whole)

    shared = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).filter("kinds > 1 and fewest = 1")
    shared = shared.select("anchor", (F.col("kinds") > PER_TASK).alias("crowded"))
    to_compare = materialize(classes.join(shared, "anchor").select("anchor", "crowded", "copies", "piece.*"))
    sizes = to_compare.agg(F.count_if(~F.col("crowded")).alias("to_sort"), F.count_if(F.col("crowded")).alias("to_count")).first()

    def with_text(pieces: DataFrame) -> DataFrame:
        wanted = pieces.groupBy("key").agg(F.collect_list(F.struct("anchor", "copies", "start", "windows", "before")).alias("wanted"))
        cut = F.transform("wanted", lambda p: F.struct(p.alias("piece"), F.substring("text", p["start"] + 1, p["windows"] + length - 1).alias("text")))
        return texts.select("key", "text").join(wanted, "key").select("key", F.explode(cut).alias("of")).select("key", "of.piece.*", "of.text")

    task = F.pmod(F.xxhash64("anchor"), F.lit(sizes["to_sort"] // PER_TASK + 1)).alias("task")
    found = materialize(with_text(to_compare.filter("not crowded")).groupBy(task).applyInArrow(_sorted_spans(length), "key binary, first int, end int"))
    if sizes["to_count"]:
        found = found.unionByName(materialize(counted_spans(with_text(to_compare.filter("crowded")), length)))
    return whole.unionByName(found)


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept_sha256 (of the bytes that remain)."""
    raw = text_of(docs).cast("binary")
    key = F.unhex(F.sha2(raw, 256))
    texts = docs.select(key.alias("key"), raw.alias("text")).filter(F.octet_length("text") >= length)
    texts = materialize(texts.groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")).select("key", "copies", "text"))
    spans = repeated_spans(texts, length, gram).groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    left = texts.filter("copies = 1").join(spans, "key").select("key", F.arrow_udf(_remaining, "struct<n_removed long, n_spans long, kept_sha256 string>")("text", "spans").alias("left"))
    copied = texts.filter("copies > 1").select(
        "key", F.struct(F.octet_length("text").cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.sha2(F.lit(b""), 256).alias("kept_sha256")).alias("left")
    )
    changed = materialize(left.unionByName(copied)).withColumnRenamed("key", "of")
    rows = docs.select(docs["doc_id"], F.octet_length(raw).cast("long").alias("n_bytes"), key.alias("key"))
    return rows.join(changed, F.col("key") == F.col("of"), "left").select(
        "doc_id", "n_bytes",
        F.coalesce("left.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("left.n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("left.kept_sha256", F.lower(F.hex("key"))).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each row of ``documents`` without repeated passages."""
    return without_repeats(read_table(spark, tables_dir, "documents"))

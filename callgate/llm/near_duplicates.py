"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Tokens (shingle hashes) are put into groups, and the counts per group make each
document a point. Two documents can share no more tokens than the sum of the
smaller counts of each group, so an R-tree over the points finds every partner
that could be similar enough; survivors are verified on their token sets. Most pairs
that meet are settled by their counts, which take a fraction of a text's bytes, so
token sets are made and moved only for texts that have a possible partner.

Spark spreads the search. A set's tokens are also dealt into more parts than two
similar sets can differ in, so that similar sets agree on at least one part, and
documents meet where a part is equal. There each is first compared with the
smallest member of its meeting only; variants of one text, however many, are then
linked in a star. The R-tree looks for links between the components that remain, and
a search yields only links that join two of them. Large meetings are split into blocks
of bounded size. No link is lost: similarity is exact, and components need no pair
whose ends are linked already.

Sets that are equal are one class from the start, so copies cost one row each.

Rules: A-Z are folded to lower case; words are runs of non-white space. Texts of
fewer words than a shingle are one token; texts without words (NULL too) have no
tokens and are alone. Repeated rows are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgate.llm.components import connected_components
from callgate.llm.documents import LOWER_ASCII, packed, read_table, text_of, unpacked
from callgate.session import materialize

SHINGLE = 5
SIMILARITY = 80  # per cent
GROUPS = 512
STEP = 1.5  # sets of sizes within this factor are dealt into equally many parts
BLOCK_BYTES = 64 << 20  # of token sets and their counts, per side of a search
CALL_BYTES = 8 << 20  # of small meetings that are searched in one call
REMEMBERED_CLASSES = 1_000_000
FANOUT = 16
FEW = 50  # members of a meeting whose possible pairs are always verified one by one
FEWEST_GROUPS = 64
TOKENS_PER_GROUP = 6  # at most, on average, in the counts that travel with a class
PLACE = ["point", "cell", "class", "label", "asks", "bytes"]  # of a member in a meeting


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number for every byte of a word, the same for A-Z as for a-z. White space has 0.
BYTE_NUMBERS = mixed(np.frombuffer(LOWER_ASCII, np.uint8).astype(np.uint64) + np.uint64(1))
BYTE_NUMBERS[[9, 10, 11, 12, 13, 32]] = 0
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
USUAL_POWERS = {base: np.multiply.accumulate(np.array([1] + [base] * 0xFFFF, np.uint64)) for base in (BASE, BASE_INVERSE)}


def word_numbers(raw: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word of some text bytes, in their order: the sum of
    its bytes' numbers times the powers of BASE, counted from the word's start."""
    values = BYTE_NUMBERS[raw]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(values * _powers(BASE, len(raw)), starts)
    return mixed(sums * _powers(BASE_INVERSE, len(raw))[starts])


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base``, modulo 2 ** 64. Those of texts of usual
    length are kept."""
    if n > len(USUAL_POWERS[base]):
        return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))
    return USUAL_POWERS[base][:n]


def token_set(text: str, shingle: int) -> np.ndarray:
    """The sorted distinct shingle numbers of a text."""
    values = word_numbers(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))
    if not len(values):
        return values
    width = min(shingle, len(values))
    total = np.full(len(values) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + values[i : len(values) - width + 1 + i]
    return np.unique(mixed(total))


def _levels(size: int, similarity: int) -> list[tuple[int, int, int]]:
    """(level, parts, spare) under which a set of ``size`` looks for partners: its
    own level, and the next one if a larger partner can be in there.

    Sets of at most ``top`` tokens that are similar differ in at most ``apart``
    tokens, each of which spoils one part. ``spare`` parts more than needed are
    dealt, so that agreeing on empty parts alone takes more than ``spare`` of them."""
    found, level, low = [], 0, 1
    while low <= size * 100 / similarity:
        high = max(low + 1, int(low * STEP))
        if high > size:
            apart = int(2 * (high - 1) * (100 - similarity) / (100 + similarity))
            if apart:
                spare = 1 + apart // 30
                found.append((level, apart + 1 + spare, spare))
        level, low = level + 1, high
    return found


def meeting_points(tokens: np.ndarray, similarity: int) -> np.ndarray:
    """One number for each part of a token set: similar sets share at least one."""
    points = []
    for level, parts, spare in _levels(len(tokens), similarity):
        of = (mixed(tokens + np.uint64(level)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(of, kind="stable")
        counts = np.bincount(of, minlength=parts)
        filled = np.flatnonzero(counts)
        firsts = (np.cumsum(counts) - counts)[filled]
        sums = np.add.reduceat(mixed(tokens ^ np.uint64(0x9E3779B97F4A7C15))[order], firsts)
        points.append(mixed(sums + np.uint64(level * 1_000_003) + filled.astype(np.uint64)))
        if parts - len(filled) > spare:
            empty = np.flatnonzero(counts == 0).astype(np.uint64)
            points.append(mixed(empty + np.uint64((level + 1) << 32)))
    return np.concatenate(points) if points else np.zeros(0, np.uint64)


def _described(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, counts = [], [], []
            for text in batch.column("text").to_pylist():
                tokens = token_set(text, shingle)
                sizes.append(len(tokens))
                classes.append(class_of(tokens))
                counts.append(packed_counts(tokens))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(counts, pa.binary())],
                ["doc_id", "text_hash", "size", "class", "counts"],
            )

    return describe


def _meeting(shingle: int, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(point, class) for each part of each class, once per task: of a text with
    many copies no more than one row per task meets anyone."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            points, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch.column("text").to_pylist():
                tokens = token_set(text, shingle)
                one = class_of(tokens)
                if one not in seen:
                    if len(seen) >= REMEMBERED_CLASSES:
                        seen.clear()
                    seen.add(one)
                    points.append(meeting_points(tokens, similarity))
                    classes.append(np.full(len(points[-1]), one))
            yield pa.record_batch([pa.array(np.concatenate(points).view(np.int64)), pa.array(np.concatenate(classes))], ["point", "class"])

    return meet


def class_of(tokens: np.ndarray) -> int:
    """A 64-bit number of a token set."""
    return int(mixed(np.array([mixed(tokens + np.uint64(77)).sum(dtype=np.uint64) + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _sets(docs: DataFrame, known: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(of, tokens) of the ``wanted`` classes, from one document of each. The texts are
    dealt by the number of their row, under which repeated rows are one."""
    number = F.xxhash64(docs["doc_id"], F.xxhash64(text_of(docs)))
    texts = docs.select(number.alias("number"), text_of(docs).alias("text"))
    one = materialize(known.join(wanted, F.col("of") == F.col("class"), "left_semi").select("number"))
    texts = texts.hint("merge").join(one, "number", "left_semi").dropDuplicates(["number"])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                sets = [token_set(text, shingle) for text in batch.column("text").slice(at, 256).to_pylist()]
                yield pa.record_batch([pa.array([class_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["of", "tokens"])

    return materialize(texts.select("text").mapInArrow(tokens, "of long, tokens binary"))


def group_counts(tokens: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """The number of tokens in each group: a set's point."""
    return np.bincount((tokens % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.int32)


def packed_counts(tokens: np.ndarray) -> bytes:
    """A set's counts in one byte each, over more groups the larger the set is."""
    groups = FEWEST_GROUPS
    while groups * TOKENS_PER_GROUP < len(tokens) or group_counts(tokens, groups).max() > 255:
        groups *= 2
    return group_counts(tokens, groups).astype(np.uint8).tobytes()


def unpacked_counts(packed: list[bytes], groups: int) -> np.ndarray:
    """The points of several sets over ``groups`` groups, which none has fewer of."""
    widths = np.array([len(counts) for counts in packed])
    points = np.empty((len(packed), groups), np.int32)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        counts = np.frombuffer(b"".join(packed[i] for i in rows), np.uint8)
        points[rows] = counts.reshape(len(rows), -1, groups).sum(axis=1, dtype=np.int32)
    return points


def _possible(pairs: DataFrame, known: DataFrame, similarity: int) -> DataFrame:
    """The (a, b) of ``pairs`` that may be similar by their counts."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(side).to_pylist() for side in ("left", "right"))
            widths = np.array([min(len(one), len(other)) for one, other in zip(left, right)])
            keep = np.zeros(batch.num_rows, bool)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                one, other = (unpacked_counts([side[i] for i in rows], width) for side in (left, right))
                keep[rows] = (100 + similarity) * np.minimum(one, other).sum(axis=1) >= similarity * (one.sum(axis=1) + other.sum(axis=1))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))

    right = known.select(F.col("of").alias("b"), F.col("counts").alias("right"), F.col("size").alias("right_size"))
    left = known.select(F.col("of").alias("a"), F.col("counts").alias("left"), F.col("size").alias("left_size"))
    near = 100 * F.least("left_size", "right_size") >= similarity * F.greatest("left_size", "right_size")
    return pairs.join(right, "b").join(left, "a").filter(near).select("a", "b", "left", "right").mapInArrow(possible, "a long, b long")


def similar_sets(one: np.ndarray, other: np.ndarray, similarity: int) -> bool:
    """Whether two token sets are similar, exactly."""
    place = np.searchsorted(one, other)
    shared = int((one[np.minimum(place, len(one) - 1)] == other).sum())
    return 100 * shared >= similarity * (len(one) + len(other) - shared)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose token sets are similar."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([np.frombuffer(value.as_buffer(), np.uint64) for value in batch.column(side)] for side in ("left", "right"))
            keep = [similar_sets(one, other, similarity) for one, other in zip(*sides)]
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    right = sets.select(F.col("of").alias("b"), F.col("tokens").alias("right"))
    left = sets.select(F.col("of").alias("a"), F.col("tokens").alias("left"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


class CountTree:
    """An R-tree over count vectors. Each box keeps the largest count of every
    group and the smallest set size inside it."""

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(axis=1)
        self.order = np.lexsort((*counts.T[: 2], np.floor(np.log(np.maximum(sizes, 1)) * 20)))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            highest, smallest = self.levels[-1]
            firsts = np.arange(0, len(highest), FANOUT)
            self.levels.append((np.maximum.reduceat(highest, firsts), np.minimum.reduceat(smallest, firsts)))

    def partners(self, point: np.ndarray, similarity: int) -> np.ndarray:
        """Places of the points that may be similar enough: the summed minima
        reach the overlap that sets of these sizes need."""
        size, boxes = point.sum(), np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            highest, smallest = self.levels[depth]
            most = np.minimum(highest[boxes], point).sum(axis=1)
            boxes = boxes[(100 + similarity) * most >= similarity * (size + smallest[boxes])]
            if depth:
                boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                boxes = boxes[boxes < len(self.levels[depth - 1][0])]
        return self.order[boxes]


def _cells(meetings: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each cell of the ``meetings``: those listed and those who ask."""
    points, cells = (meetings.column(c).to_numpy() for c in ("point", "cell"))
    asks = meetings.column("asks").to_numpy().astype(bool)
    order = np.lexsort((cells, points))
    ends = np.flatnonzero((np.diff(points[order]) != 0) | (np.diff(cells[order]) != 0)) + 1
    for rows in np.split(order, ends):
        if asks[rows].any() and not asks[rows].all():
            yield rows[~asks[rows]], rows[asks[rows]]


def possible_partners(similarity: int, few: int) -> Callable[[pa.Table], pa.Table]:
    """Who may have a partner in another component, by the counts of several meetings
    alone: only these need their token sets. Variants of one text meet in ever new
    combinations, so a meeting with few possible pairs yields these (``class``,
    ``partner``), and they are verified once for all meetings. One with more pairs than
    members yields its rows, and :func:`tree_search` verifies on the spot."""

    def search(meetings: pa.Table) -> pa.Table:
        packed = meetings.column("counts").to_pylist()
        classes, labels = (meetings.column(c).to_numpy() for c in ("class", "label"))
        keep = np.zeros(len(labels), bool)
        pairs = set()
        for members, askers in _cells(meetings):
            groups = min(len(packed[i]) for i in (*members, *askers))
            tree = CountTree(unpacked_counts([packed[i] for i in members], groups))
            most, here, rows = max(few * few // 2, len(members)), set(), set()
            for i, point in zip(askers, unpacked_counts([packed[i] for i in askers], groups)):
                found = members[tree.partners(point, similarity)]
                found = found[labels[found] != labels[i]]
                if len(found):
                    rows.update((i, *found))
                if len(here) <= most:
                    here.update((min(classes[i], other), max(classes[i], other)) for other in classes[found])
            if len(here) <= most:
                pairs |= here
            else:
                keep[list(rows)] = True
        rows = meetings.select(PLACE).filter(pa.array(keep))
        rows = rows.append_column("partner", pa.nulls(len(rows), pa.int64()))
        pairs = np.array(list(pairs), np.int64).reshape(-1, 2)
        apart = {name: pa.nulls(len(pairs), rows.schema.field(name).type) for name in PLACE}
        return pa.concat_tables([rows, pa.table({**apart, "class": pairs[:, 0], "partner": pairs[:, 1]}, schema=rows.schema)])

    return search


def tree_search(similarity: int) -> Callable[[pa.Table], pa.Table]:
    """The search of several meetings at once, each in its own tree of the members it
    lists. A link found joins two components, and further pairs between these are
    passed over: there are fewer links than components, however many pairs are similar."""

    def search(meetings: pa.Table) -> pa.Table:
        classes, labels = (meetings.column(c).to_numpy() for c in ("class", "label"))
        tokens = [np.frombuffer(value.as_buffer(), np.uint64) for value in meetings.column("tokens")]
        names, of_label = np.unique(labels, return_inverse=True)
        component = np.arange(len(names))
        links = []
        for members, askers in _cells(meetings):
            tree = CountTree(np.stack([group_counts(tokens[m]) for m in members]))
            for i in askers:
                found = members[tree.partners(group_counts(tokens[i]), similarity)]
                for j in found[component[of_label[found]] != component[of_label[i]]]:
                    here, there = component[of_label[i]], component[of_label[j]]
                    if here != there and similar_sets(tokens[i], tokens[j], similarity):
                        component[component == there] = here
                        links.append((classes[i], classes[j]))
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found.min(axis=1), "b": found.max(axis=1)})

    return search


def _in_calls(seated: DataFrame) -> DataFrame:
    """``seated`` with the number of the ``call`` that searches a row's cell."""
    calls = math.ceil((seated.agg(F.sum("bytes")).first()[0] or 0) / CALL_BYTES)
    return seated.withColumn("call", F.pmod(F.xxhash64("point", "cell"), F.lit(max(calls, 1))))


def similar_components(docs: DataFrame, described: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """(node, component) of the classes of equal token sets that have a similar one."""
    met = docs.select(text_of(docs).alias("text")).mapInArrow(_meeting(shingle, similarity), "point long, class long")
    here = Window.partitionBy("point")
    met = met.select("point", "class", F.min("class").over(here).alias("first"), F.max("class").over(here).alias("last"))
    members = materialize(met.filter("first != last").select("point", "class", "first").distinct())
    number = F.xxhash64("doc_id", "text_hash")
    known = described.join(members.select("class").distinct(), "class", "left_semi").groupBy(F.col("class").alias("of"))
    known = materialize(known.agg(F.min(number).alias("number"), F.first("size").alias("size"), F.first("counts").alias("counts")))
    star = members.filter("class != first").select(F.col("first").alias("a"), F.col("class").alias("b")).distinct()
    star = materialize(_possible(star, known, similarity))
    sets = _sets(docs, known, star.select(F.explode(F.array("a", "b")).alias("class")).distinct(), shingle)
    links = materialize(_verified(star, sets, similarity))

    components = connected_components(links)

    # Where the others of a meeting belong to several components, those outside the
    # first one's search for partners in other components. Texts that share a passage
    # meet at many points: of meetings with the same members one is held.
    label = components.select("node", "component")
    weight = known.select("of", (8 * F.col("size") + F.length("counts")).cast("int").alias("bytes"))
    seated = members.join(label, F.col("class") == F.col("node"), "left").withColumn("label", F.coalesce("component", "class"))
    seated = materialize(seated.join(weight, F.col("class") == F.col("of")).select("point", "class", "first", "label", "bytes"))
    other, its_label = (F.when(F.col("class") != F.col("first"), F.col(c)) for c in ("class", "label"))
    open_meetings = (
        seated.groupBy("point")
        .agg(
            F.min_by("label", "class").alias("first_label"), F.min(its_label).alias("low"), F.max(its_label).alias("high"), F.count(other).alias("n"),
            F.bit_xor(F.when(other.isNotNull(), F.xxhash64("class"))).alias("members"),
            F.bit_xor(F.when(other.isNotNull(), F.xxhash64("class", F.lit(1)))).alias("members_too"),
        )
        .filter("low != high")
        .dropDuplicates(["n", "members", "members_too"])
        .select("point", "first_label")
    )
    seated = seated.filter("class != first").join(open_meetings, "point")
    seated = materialize(seated.withColumn("outside", F.col("label") != F.col("first_label")))

    # Those who ask and those who are listed are dealt into blocks; every two blocks
    # meet in one cell. Most meetings are one small cell, so a call searches several.
    asking = F.sum(F.when(F.col("outside"), F.col("bytes")))
    blocks = seated.groupBy("point").agg(
        F.ceil(asking / BLOCK_BYTES).cast("int").alias("rows"), F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("columns")
    )
    seated = seated.join(blocks, "point")
    row, column = (F.pmod(F.xxhash64("class"), F.col(side)).cast("int") for side in ("rows", "columns"))
    listed = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: r * F.col("columns") + column)
    asked = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: row * F.col("columns") + c)
    place = ["point", "class", "label", "bytes"]
    seated = materialize(
        seated.select(*place, F.lit(False).alias("asks"), F.explode(listed).alias("cell")).union(
            seated.filter("outside").select(*place, F.lit(True), F.explode(asked))
        )
    )
    if seated.isEmpty():
        return components
    bounds = _in_calls(seated).join(known.select("of", "counts"), F.col("class") == F.col("of")).select("call", *PLACE, "counts")
    types = "point long, cell int, class long, label long, asks boolean, bytes int, partner long"
    near = materialize(bounds.groupBy("call").applyInArrow(possible_partners(similarity, FEW), types))
    pairs = near.filter("partner is not null").select(F.col("class").alias("a"), F.col("partner").alias("b")).distinct()
    pairs, crowded = materialize(pairs), near.filter("partner is null")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).union(crowded.select("class")).distinct()
    sets = _sets(docs, known, wanted, shingle)
    more = _verified(pairs, sets, similarity)
    if not crowded.isEmpty():
        crowded = _in_calls(crowded).join(sets.select("of", "tokens"), F.col("class") == F.col("of")).select("call", *PLACE, "tokens")
        more = more.union(crowded.groupBy("call").applyInArrow(tree_search(similarity), "a long, b long"))
    more = materialize(more)
    return components if more.isEmpty() else connected_components(links.union(more))


def _grouped(docs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """(doc_id, text_hash, size, head) per row of ``docs``: ``head`` is the row of
    its group that has the smallest id."""
    ids = docs.schema["doc_id"].dataType.simpleString()
    described = materialize(
        docs.select(docs["doc_id"], F.xxhash64(text_of(docs)).alias("text_hash"), text_of(docs).alias("text")).mapInArrow(
            _described(shingle), f"doc_id {ids}, text_hash long, size long, class long, counts binary"
        )
    )
    components = similar_components(docs, described, shingle, similarity)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    classes = described.filter("size > 0").groupBy("class").agg(F.min(row).alias("head"))
    classes = classes.join(components, F.col("class") == F.col("node"), "left").select(
        "class", "head", F.coalesce("component", "class").alias("component")
    )
    heads = classes.groupBy("component").agg(F.min("head").alias("head"))
    of_class = materialize(classes.select("class", "component").join(heads, "component").select(F.col("class").alias("of"), "head"))
    return described.select("doc_id", "text_hash", "size", "class").join(of_class, F.col("class") == F.col("of"), "left").select(
        "doc_id", "text_hash", "size", F.when(F.col("size") > 0, F.col("head")).otherwise(row).alias("head")
    )


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    that is reachable over pairs of at least ``similarity`` per cent)."""
    return _grouped(docs, shingle, similarity).select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of similar texts. Rows that
    repeat both id and text count as one document here and stay or go together."""
    groups = _grouped(docs, shingle, similarity)
    dropped = groups.filter(
        ~(F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash")))
    )
    dropped = materialize(dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct())
    rows = docs.select(packed(docs).alias("row"), docs["doc_id"].alias("doc_id"), F.xxhash64(text_of(docs)).alias("text_hash"))
    gone = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash"))
    return unpacked(rows.join(dropped, gone, "left_anti"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 90 % of their three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), shingle=3, similarity=90)

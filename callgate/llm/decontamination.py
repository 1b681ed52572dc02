"""Benchmark decontamination with suffix arrays over the training texts.

A training document that quotes a benchmark item spoils the item. Every Arrow
batch of documents becomes one shard: its words are numbered, and a suffix array
is sorted over the positions at which a match could begin. Every suffix of every
benchmark item is then found in that array by binary search, which gives all
places of every window and, by joining windows that continue each other, the
longest verbatim match of each item in each document with its location.

The benchmark is the stated query set. It is broadcast in blocks of at most
``BLOCK_BYTES`` of text, so its memory is bounded; documents stay where they are
read, and hot passages cost no shuffle.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
in lower case. A window is ``WINDOW`` consecutive words of an item; a shorter item
is one window. Only word positions that could start a window are sorted: the rest
of the array cannot match.

Rules: NULL texts have no words, and items without words match nothing. Repeated
item ids count once, a NULL id as the empty string. Repeated documents each get
their own row.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.llm.documents import packed, read_table, text_of, unpacked

WINDOW = 10
BLOCK_BYTES = 16_000_000
# Anything but letters, digits and non-ASCII becomes a space; A-Z become a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
MATCH = pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])
FOUND = "struct<n_words bigint, n_hit bigint, spans array<struct<start int, end int>>, matches array<struct<item_id string, item_start int, doc_start int, words int>>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def _rows_at(sequence: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The WINDOW words from each start up to the first unknown word, as byte
    strings that sort like the word numbers do."""
    rows = sequence[starts[:, None] + np.arange(WINDOW)]
    rows[np.cumsum(rows == 0, axis=1) > 0] = 0
    return np.ascontiguousarray(rows.astype(">i4")).view(f"S{4 * WINDOW}").ravel()


class BenchmarkBlock:
    """The windows of some items, ready to be searched for in suffix arrays."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        texts = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.numbers = {word: i + 1 for i, word in enumerate(dict.fromkeys(w for _, words in texts for w in words))}
        self.ids = sorted({item_id for item_id, _ in texts})
        place = {item_id: i for i, item_id in enumerate(self.ids)}
        sequence, starts, lengths, items_of, offsets = [], [], [], [], []
        for item_id, words in texts:
            length = min(window, len(words))
            for offset in range(len(words) - length + 1):
                starts.append(len(sequence) + offset)
                lengths.append(length)
                items_of.append(place[item_id])
                offsets.append(offset)
            sequence += [self.numbers[w] for w in words] + [0]
        sequence = np.array(sequence + [0] * WINDOW, np.int32)
        starts, lengths = np.array(starts, np.int64), np.array(lengths, np.int32)
        # Equal windows are searched for once.
        words = np.where(np.arange(WINDOW) < lengths[:, None], sequence[starts[:, None] + np.arange(WINDOW)], 0) if len(starts) else np.zeros((0, WINDOW), np.int32)
        keys = np.ascontiguousarray(words.astype(">i4")).view(f"S{4 * WINDOW}").ravel()
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        self.lowest, self.lengths = keys[first], lengths[first]
        above = np.where(np.arange(WINDOW) < self.lengths[:, None], words[first], 0x7FFFFFFF)
        self.highest = np.ascontiguousarray(above.astype(">i4")).view(f"S{4 * WINDOW}").ravel()
        order = np.argsort(which, kind="stable")
        self.items, self.offsets = np.array(items_of, np.int32)[order], np.array(offsets, np.int32)[order]
        self.bounds = np.searchsorted(which[order], np.arange(len(first) + 1))
        # The shortest window that begins with each word.
        self.shortest = np.full(len(self.numbers) + 1, np.iinfo(np.int32).max, np.int64)
        np.minimum.at(self.shortest, words[first][:, 0], self.lengths)

    def search(self, texts: list[str], known: list[list[dict]]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[tuple]]]:
        """Per text: its number of words, its hit spans (joined with those that
        are known already) and the longest match of each item found."""
        number = self.numbers.get
        parts, ends, at = [], np.zeros(len(texts), np.int64), 0
        for i, text in enumerate(texts):
            words = words_of(text)
            part = np.zeros(len(words) + 1, np.int32)  # ends in an unknown word
            part[:-1] = np.fromiter(map(number, words, repeat(0)), np.int32, len(words))
            parts.append(part)
            at += len(part)
            ends[i] = at
        firsts = np.concatenate([[0], ends[:-1]]) if len(texts) else ends
        sequence = np.concatenate([*parts, np.zeros(WINDOW, np.int32)])
        place = np.arange(len(sequence))
        stop = np.minimum.accumulate(np.where(sequence == 0, place, len(sequence))[::-1])[::-1]
        suffixes = np.flatnonzero((sequence > 0) & (stop - place >= self.shortest[sequence]))
        rows = _rows_at(sequence, suffixes)
        order = np.argsort(rows)
        rows, suffixes = rows[order], suffixes[order]
        low, high = np.searchsorted(rows, self.lowest), np.searchsorted(rows, self.highest, side="right")
        found = np.flatnonzero(high > low)
        times = (high - low)[found]
        windows = np.repeat(found, times)
        places = suffixes[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[found], times)]

        edge = np.zeros(len(sequence) + 1, np.int64)
        np.add.at(edge, places, 1)
        np.add.at(edge, places + self.lengths[windows], -1)
        for first, spans in zip(firsts, known):
            for span in spans or ():
                edge[first + span["start"]] += 1
                edge[first + span["end"]] -= 1
        hit = np.concatenate([[False], np.cumsum(edge) > 0]).astype(np.int8)
        turns = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for (start, end), doc in zip(turns.tolist(), np.searchsorted(ends, turns[:, 0], side="right").tolist()):
            spans[doc].append((start - int(firsts[doc]), end - int(firsts[doc])))
        return np.diff(ends, prepend=0) - 1, spans, self._longest(places, windows, firsts, ends)

    def _longest(self, places, windows, firsts, ends) -> list[list[tuple]]:
        """The longest match of each item in each document. Windows that follow
        each other in both texts belong to one match."""
        uses = np.diff(self.bounds)[windows]
        of = np.repeat(np.arange(len(windows)), uses)
        use = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(self.bounds[windows], uses)
        item, offset, place = self.items[use], self.offsets[use], places[of]
        doc = np.searchsorted(ends, place, side="right")
        order = np.lexsort((place, place - offset, item, doc))
        doc, item, offset, place, length = doc[order], item[order], offset[order], place[order], self.lengths[windows][of][order]
        goes_on = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(place - offset) == 0) & (np.diff(place) == 1)
        starts = np.flatnonzero(np.concatenate([[True], ~goes_on])) if len(doc) else np.zeros(0, int)
        lasts = np.concatenate([starts[1:], [len(doc)]])[: len(starts)] - 1
        words = place[lasts] - place[starts] + length[lasts]
        best: dict[tuple[int, int], tuple] = {}
        for d, i, o, p, n in zip(*(a.tolist() for a in (doc[starts], item[starts], offset[starts], place[starts], words))):
            if (d, i) not in best or best[d, i][3] < n:
                best[d, i] = (self.ids[i], o, p - int(firsts[d]), n)
        matches: list[list[tuple]] = [[] for _ in firsts]
        for (d, _), match in best.items():
            matches[d].append(match)
        return matches


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES):
    """The benchmark's blocks one after another, each within ``block_bytes`` but
    for a single item that is longer."""
    items = benchmark.select(F.coalesce(benchmark["item_id"].cast("string"), F.lit("")).alias("id"), text_of(benchmark).alias("text"))
    count = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / (0.7 * block_bytes)))
    for block in range(count):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).collect()
        yield BenchmarkBlock([(r["id"], r["text"]) for r in rows])


def _search_udf(shared):
    """The search of one broadcast block, added to what earlier blocks found."""

    def search(texts: pa.Array, found: pa.Array) -> pa.Array:
        before = found.to_pylist()
        n_words, spans, matches = shared.value.search(texts.to_pylist(), [f and f["spans"] for f in before])
        for now, f in zip(matches, before):
            now += [tuple(m.values()) for m in (f["matches"] if f else ())]
        hits = [sum(end - start for start, end in s) for s in spans]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(hits, pa.int64()), _structs(spans, SPAN), _structs(matches, MATCH)],
            ["n_words", "n_hit", "spans", "matches"],
        )

    return F.arrow_udf(search, FOUND)


def _structs(rows: list[list[tuple]], kind: pa.StructType) -> pa.Array:
    names = [field.name for field in kind]
    return pa.array([[dict(zip(names, row)) for row in of] for of in rows], pa.list_(kind))


def with_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, found): each row of ``docs`` whole, with n_words, n_hit, the hit
    spans and the longest match of each benchmark item in its text."""
    frame = docs.select(packed(docs).alias("row"), text_of(docs).alias("text"), F.lit(None).cast(FOUND).alias("found"))
    for block in benchmark_blocks(benchmark, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        frame = frame.withColumn("found", _search_udf(shared)("text", "found"))
    return frame.select("row", "found")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of the benchmark."""
    return unpacked(with_matches(docs, benchmark).filter("found.n_hit = 0"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256 (of the
    sorted item ids, comma-joined), contaminated, longest_match in words."""
    found = with_matches(docs.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct(F.col("found.matches.item_id")))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("found.n_words").alias("n_words"),
        F.col("found.n_hit").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.col("found.matches.words")), F.lit(0)).alias("longest_match"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verbatim passages of ``benchmark`` items in each row of ``documents``."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

"""Language-model scores by logistic context mixing.

A text is coded bit by bit, and every bit is predicted from several contexts at
once: the last two, three and five bytes of the word, and its whole beginning under
the text's theme (the most frequent non-ASCII character of its first words, which
tells most languages apart). Each context is hashed to a slot of its predictor, which
knows how often the bit was 0 and 1 there. The predictions are combined in the
logistic domain by weights that a gate selects (how much the last context has been
seen). The mixing is online: every text starts with the same weights, and the coding
error of its bits moves them as it is read, so predictors that do well on a text gain
weight in the rest of it.

Contexts restart with every word, so the predictions for a word are the same wherever
it stands under a theme, and are looked up once for the texts that are coded together.
Spark counts the words of all documents, sums the predictors from the training counts
in tables of fixed size, and broadcasts them. A unigram score with add-one smoothing
comes from the same counts: those of frequent words (a fixed number of them) are
broadcast, the others are joined.

Rules: A-Z are folded to lower case. Tokens are the runs of non-white space and
one end per text, so NULL and empty texts have one token. White space counts as a
single separator.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callgate.llm.documents import LOWER_ASCII, fold, read_table, text_of
from callgate.llm.near_duplicates import mixed
from callgate.session import materialize

ORDERS = (2, 3, 5)
SLOT_BITS = (16, 20, 22, 23)  # of the orders and of the word's beginning
OFFSETS = tuple(sum(1 << bits for bits in SLOT_BITS[:i]) for i in range(len(SLOT_BITS) + 1))
THEMES = 64
BLOCK_SLOTS = 1 << 16
FREQUENT = 100_000
FIRST_WORDS = 64
WORDS_AT_ONCE = 2_000
# Bits that a slot is taken to have seen of either kind: few where contexts are long,
# since words mostly go on in one way only.
PRIORS = (0.3, 0.1, 0.05, 0.02)
# Weights by how often the word's beginning has been seen: never, less than 4, 32
# and 1,000 times, more often. Every text starts with these.
SEEN = (1, 4, 32, 1_000)
WEIGHTS = np.array([[0.2, 0.4, 0.6, 0.0], [0.1, 0.3, 0.6, 0.2], [0.0, 0.1, 0.4, 0.6], [0.0, 0.0, 0.1, 0.95], [0.0, 0.0, 0.0, 1.0]], np.float32)
# How far a coding error moves the weights, and how many bits are coded between moves.
RATE = 0.006
STEP_BITS = 128
BYTES_TOGETHER = 2 << 20  # of texts whose words are looked up together
SIDE_BY_SIDE = 128  # texts that are coded together: few enough for their bits to stay in the cache
REMEMBERED_BITS = 8_000_000  # of words, for the next texts of a task
WORDS_IN_TURN = 1 << 14  # of each of them, before the next ones are laid out
END = b""
ASCII = bytes(range(128))


def words_of(text: str) -> list[bytes]:
    """The tokens of a text; the last one is its end."""
    return [*text.encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split(), END]


def theme_of(words: list[bytes]) -> int:
    """A number for the most frequent non-ASCII character of a text's first words.
    Theme 0 is for those first words themselves, which must not know it yet."""
    counts = Counter(b"".join(words[:FIRST_WORDS]).translate(None, ASCII).decode("utf-8", "replace"))
    most = max(counts.values(), default=0)
    return 1 + zlib.crc32(min((c for c, n in counts.items() if n == most), default="").encode()) % (THEMES - 1)


def themed(text: str) -> list[tuple[int, list[bytes]]]:
    """The tokens of a text, split by the theme that they are scored under."""
    words = words_of(text)
    parts = [(0, words[:FIRST_WORDS])]
    return parts if len(words) <= FIRST_WORDS else [*parts, (theme_of(words), words[FIRST_WORDS:])]


def huffman_code(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(length, code) of each byte value, shorter for frequent ones. Every byte
    has a code, so any text can be scored."""
    heap = [(counts.get(byte, 0) + 1, byte, (byte,)) for byte in range(256)]
    heapq.heapify(heap)
    length, code = np.zeros(256, np.int64), np.zeros(256, np.int64)
    while len(heap) > 1:
        (few, _, left), (more, tie, right) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, side in ((0, left), (1, right)):
            members = list(side)
            code[members] |= bit << length[members]
            length[members] += 1
        heapq.heappush(heap, (few + more, tie, left + right))
    return length, code


def mixed_once(x: np.ndarray) -> np.ndarray:
    """A quick hash whose high bits depend on all bits of ``x``, made in its place."""
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x


class BitStream:
    """The bits of some words under their themes, each word followed by a separator:
    ``bit``, the ``slots`` of its contexts, and ``bounds`` of each word's bits."""

    def __init__(self, words: list[bytes], themes: np.ndarray, code: tuple[np.ndarray, np.ndarray]):
        raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(raw)) - np.repeat(starts, lengths)
        values = raw.astype(np.uint64) + np.uint64(1)
        contexts, last = [], np.zeros(len(raw), np.uint64)
        for order in range(1, max(ORDERS) + 1):
            before = np.concatenate([np.zeros(order, np.uint64), values[:-order]]) if len(raw) > order else np.zeros(len(raw), np.uint64)
            last = last * np.uint64(257) + np.where(place >= order, before, np.uint64(0))
            if order in ORDERS:
                contexts.append(mixed(last + np.uint64(order << 50)))
        # Hash of the word so far, from differences of one running sum.
        with np.errstate(over="ignore"):
            base = np.uint64(0x9E3779B97F4A7C15)
            powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, base, np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values) * powers[place], dtype=np.uint64)])
        beginning = sums[:-1] - np.repeat(sums[starts], lengths) + place.astype(np.uint64)
        contexts.append(mixed(beginning + np.repeat(themes.astype(np.uint64) << np.uint64(50), lengths)))

        # Each bit of the code of each byte value, and the bits before it.
        length, bits = code
        value = np.repeat(np.arange(256), length)
        left = np.repeat(np.cumsum(length), length) - 1 - np.arange(len(value))  # bits still to come
        code_bit = ((bits[value] >> left) & 1).astype(np.int8)
        code_node = (((np.int64(1) << length[value]) | bits[value]) >> (left + 1)).astype(np.uint64)

        of = length[raw]
        byte = np.repeat(np.arange(len(raw)), of)
        ends = np.cumsum(of)
        coded = ((np.cumsum(length) - length)[raw] - ends + of).take(byte)
        coded += np.arange(len(byte))
        self.bit, node = code_bit.take(coded), code_node.take(coded)
        self.slots = []
        for context, bits, offset in zip(contexts, SLOT_BITS, OFFSETS):
            slots = context.take(byte)
            slots += node
            slots = mixed_once(slots)
            slots >>= np.uint64(64 - bits)
            slots += np.uint64(offset)
            self.slots.append(slots.view(np.int64))
        self.bounds = np.concatenate([[0], ends[starts + lengths - 1]])


def word_counts(texts: DataFrame) -> DataFrame:
    """(theme, word, n, uses, total, leads) over all texts, counted in each task
    before the shuffle: ``n`` in training texts, ``uses`` in all, ``total`` as ``n``
    under any theme. Of each word one row ``leads``."""

    def counted(counts: dict) -> pa.RecordBatch:
        rows = [(theme, word, n * learn, n) for (theme, learn), of in counts.items() for word, n in of.items()]
        columns = zip(*rows) if rows else [()] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.int64(), pa.int64()))], ["theme", "word", "n", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, bool], Counter] = defaultdict(Counter)
        for batch in batches:
            for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
                for theme, words in themed(text):
                    counts[theme, not held_out].update(words)
                if sum(map(len, counts.values())) > 300_000:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    counts = texts.select("text", "held_out").mapInArrow(count, "theme int, word binary, n long, uses long")
    # Dealt by word alone: one shuffle serves the counts and their totals.
    counts = counts.repartition("word").groupBy("theme", "word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    themes = Window.partitionBy("word")
    return counts.withColumns({"total": F.sum("n").over(themes), "leads": F.col("theme") == F.min("theme").over(themes)})


def byte_counts(counts: DataFrame) -> dict[int, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            words = batch.column("word").to_pylist()
            if words:
                n = np.repeat(batch.column("n").to_numpy(), np.fromiter(map(len, words), np.int64, len(words)) + 1)
                total += np.bincount(np.frombuffer(b" ".join(words) + b" ", np.uint8), weights=n, minlength=256)
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(total.astype(np.int64))], ["byte", "n"])

    return {r["byte"]: r["n"] for r in counts.select("word", "n").mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()}


def trained_predictors(counts: DataFrame, code: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(leaning, gate) of every slot: its prediction in the logistic domain, and
    which weights it selects. Summed over all words times their training count."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * OFFSETS[-1], np.float32)
        for batch in batches:
            if batch.num_rows:
                stream = BitStream(batch.column("word").to_pylist(), batch.column("theme").to_numpy(), code)
                weight = np.repeat(batch.column("n").to_numpy(), np.diff(stream.bounds)).astype(np.float32)
                of_bit = stream.bit * np.int64(OFFSETS[-1])
                for slots in stream.slots:
                    np.add.at(seen, slots + of_bit, weight)
        # Only slots that were seen are passed on: a task sends no more than it read.
        seen = seen.reshape(2, -1)
        for block in range(OFFSETS[-1] // BLOCK_SLOTS):
            part = seen[:, block * BLOCK_SLOTS : (block + 1) * BLOCK_SLOTS]
            used = np.flatnonzero(part.any(axis=0))
            if len(used):
                binary = [pa.array([x.tobytes()], pa.binary()) for x in (used.astype(np.uint16), part[:, used])]
                yield pa.record_batch([pa.array([block]), *binary], ["block", "slots", "seen"])

    def total(table: pa.Table) -> pa.Table:
        zeros, ones = both = np.zeros((2, BLOCK_SLOTS))
        for slots, part in zip(table.column("slots"), table.column("seen")):
            both[:, np.frombuffer(slots.as_buffer(), np.uint16)] += np.frombuffer(part.as_buffer(), np.float32).reshape(2, -1)
        prior = PRIORS[np.searchsorted(OFFSETS, table.column("block")[0].as_py() * BLOCK_SLOTS, side="right") - 1]
        leaning = np.log((ones + prior) / (zeros + prior)).astype(np.float16)
        gate = np.searchsorted(SEEN, zeros + ones, side="right").astype(np.int8)
        return pa.table({"block": table.column("block").slice(0, 1), "leaning": pa.array([leaning.tobytes()], pa.binary()), "gate": pa.array([gate.tobytes()], pa.binary())})

    leaning, gate = np.zeros(OFFSETS[-1], np.float16), np.zeros(OFFSETS[-1], np.int8)
    blocks = counts.filter("n > 0").select("theme", "word", "n").mapInArrow(tally, "block long, slots binary, seen binary")
    for row in blocks.groupBy("block").applyInArrow(total, "block long, leaning binary, gate binary").toLocalIterator():
        part = slice(row["block"] * BLOCK_SLOTS, (row["block"] + 1) * BLOCK_SLOTS)
        leaning[part], gate[part] = np.frombuffer(row["leaning"], np.float16), np.frombuffer(row["gate"], np.int8)
    return leaning, gate


class Numbers(dict):
    """Numbers of the words under a theme. A word that is asked for the first time gets
    the next number of its lexicon, and is noted there as new."""

    def __init__(self, theme: int, lexicon: Lexicon):
        super().__init__()
        self.theme, self.lexicon = theme, lexicon

    def __missing__(self, word: bytes) -> int:
        new = self.lexicon.new
        number = self[word] = len(self.lexicon.bounds) - 1 + len(new)
        new.append((word, self.theme))
        return number


class Lexicon:
    """The words that a task has met under their themes, numbered, with the predictions
    for their bits: ``inputs``, what each context (columns) predicts in the logistic domain,
    positive where it is right, the ``gates``, and the ``bounds`` of each word's bits.
    Bit 0, which no context predicts, fills up the last step of a text. The arrays grow in
    their place, so that a task never holds them twice."""

    def __init__(self, predictors: tuple):
        self.predictors = predictors
        self.numbers = [Numbers(theme, self) for theme in range(THEMES)]
        self.new: list[tuple[bytes, int]] = []
        self.inputs, self.gates = np.zeros((1, len(SLOT_BITS)), np.float32), np.zeros(1, np.int8)
        self.bounds = np.ones(1, np.int64)

    def numbered(self, parts: list[tuple[int, list[bytes]]]) -> np.ndarray:
        """The numbers of a text's words, in their order."""
        found = [map(self.numbers[theme].__getitem__, words) for theme, words in parts]
        return np.fromiter(chain(*found), np.int64, sum(len(words) for _, words in parts))

    def look_up(self) -> None:
        """Add the predictions for the words numbered since the last call."""
        code, leaning, gate = self.predictors
        bounds = [self.bounds]
        for at in range(0, len(self.new), WORDS_AT_ONCE):
            words, themes = zip(*self.new[at : at + WORDS_AT_ONCE])
            stream = BitStream(words, np.array(themes, np.int64), code)
            toward = 2 * stream.bit.astype(np.float32) - 1
            begin = len(self.gates)
            self.inputs.resize((begin + len(toward), len(SLOT_BITS)), refcheck=False)
            self.gates.resize(begin + len(toward), refcheck=False)
            for context, slots in enumerate(stream.slots):
                np.multiply(leaning.take(slots), toward, out=self.inputs[begin:, context])
            self.gates[begin:] = gate.take(stream.slots[-1])
            bounds.append(stream.bounds[1:] + begin)
        self.bounds = np.concatenate(bounds)
        self.new.clear()


def coding_costs(texts: list[np.ndarray], inputs: np.ndarray, gates: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each text, given as the numbers of its words in a :class:`Lexicon`,
    whose ``inputs`` come with a row for each context.

    Texts of similar length advance side by side. The weights of each follow the gradient of its own
    coding cost: after every step they move by RATE times the error of each bit (the
    probability that was given to the other value) times the prediction of the context."""
    inputs, costs = np.ascontiguousarray(inputs.T), np.zeros(len(texts))
    order = np.argsort([-len(text) for text in texts], kind="stable")
    for at in range(0, len(order), SIDE_BY_SIDE):
        some = order[at : at + SIDE_BY_SIDE]
        costs[some] = costs_together([texts[i] for i in some.tolist()], inputs, gates, bounds)
    return costs


def costs_together(texts: list[np.ndarray], inputs: np.ndarray, gates: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """:func:`coding_costs` of a few texts, with a column of ``inputs`` for each context."""
    kinds, ones = np.arange(len(WEIGHTS), dtype=np.int8)[:, None], np.ones(len(WEIGHTS[0]), np.float32)
    weights = np.tile(WEIGHTS, (len(texts), 1, 1))
    costs = np.zeros(len(texts))
    for at in range(0, max(map(len, texts), default=0), WORDS_IN_TURN):
        parts = [text[at : at + WORDS_IN_TURN] for text in texts]
        n_bits = np.array([(bounds[part + 1] - bounds[part]).sum() for part in parts], np.int64)
        steps = -(-n_bits // STEP_BITS)
        order = np.argsort(-steps, kind="stable")  # the texts that go on come first
        going = np.searchsorted(-steps[order], -np.arange(steps.max()), side="left")
        begins = np.concatenate([[0], np.cumsum(going)])
        bits = np.zeros((begins[-1], STEP_BITS), np.int32)
        for place, i in enumerate(order.tolist()):
            firsts = bounds[parts[i]]
            lengths = bounds[parts[i] + 1] - firsts
            own = np.zeros(steps[i] * STEP_BITS, np.int32)
            own[: n_bits[i]] = np.arange(n_bits[i]) + np.repeat(firsts - np.cumsum(lengths) + lengths, lengths)
            bits[begins[: steps[i]] + place] = own.reshape(-1, STEP_BITS)

        mixer = weights[order]
        cost = np.zeros(len(order))
        rows = np.arange(len(order), dtype=np.int64)[:, None] * len(WEIGHTS)
        for begin, n in zip(begins.tolist(), going.tolist()):
            coded = bits[begin : begin + n].astype(np.intp)
            gate, x = gates.take(coded), inputs.take(coded, axis=0)
            used = mixer.reshape(-1, len(ones)).take(rows[:n] + gate, axis=0)
            used *= x
            odds = np.exp(-(used.reshape(-1, len(ones)) @ ones)).reshape(coded.shape)
            cost[:n] += np.log(1 + odds).sum(axis=1)
            error = odds / (1 + odds) * np.float32(RATE)
            mixer[:n] += ((gate[:, None] == kinds) * error[:, None]) @ x
        weights[order] = mixer
        costs[order] += cost - (steps * STEP_BITS - n_bits)[order] * np.log(2)
    return -costs / np.log(10)


def text_scores(docs: DataFrame, held_out_fold: int = 2, folds: int = 7) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (unigram), score (context mixing), both as log10 of the text's
    probability, and bits_per_byte. Held-out texts are never learned from."""
    is_held_out = fold(docs["doc_id"], folds) == held_out_fold
    texts = docs.select(docs["doc_id"], is_held_out.alias("held_out"), text_of(docs).alias("text"))
    counts = materialize(word_counts(texts))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("leads") & (F.col("total") > 0)).alias("v")).first()
    per_token = float(np.log10(totals["n"] + totals["v"] + 1))
    code = huffman_code(byte_counts(counts))
    predictors = docs.sparkSession.sparkContext.broadcast((code, *trained_predictors(counts, code)))

    frequent = counts.orderBy(F.desc("uses"), "theme", "word").limit(FREQUENT).select("theme", "word", "total").toArrow()
    places = {key: i for i, key in enumerate(zip(frequent.column("theme").to_pylist(), frequent.column("word").to_pylist()))}
    n = frequent.column("total").to_numpy()
    # Of each frequent word: known or not, and its unigram score.
    shared = docs.sparkSession.sparkContext.broadcast((places, np.column_stack([n > 0, np.log10(n + 1.0)])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = shared.value
        lexicon = Lexicon(predictors.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            together = np.cumsum(sizes, dtype=np.int64) // BYTES_TOGETHER
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(together)) + 1):
                if len(rows):
                    yield scored_texts(batch.slice(rows[0], len(rows)), places, values, lexicon)
                if len(lexicon.gates) > REMEMBERED_BITS:
                    lexicon = Lexicon(predictors.value)

    def scored_texts(batch: pa.RecordBatch, places: dict, values: np.ndarray, lexicon: Lexicon) -> pa.RecordBatch:
        sums, n_tokens, n_bytes, rare, times, ends, texts = [], [], [], [], [], [0], []
        for text in batch.column("text").to_pylist():
            parts = themed(text)
            texts.append(lexicon.numbered(parts))
            counted = [((theme, word), k) for theme, words in parts for word, k in Counter(words).items()]
            at = np.fromiter((places.get(key, -1) for key, _ in counted), np.int64, len(counted))
            often = np.fromiter((k for _, k in counted), np.float64, len(counted))
            sums.append(often[at >= 0] @ values[at[at >= 0]])
            for i in np.flatnonzero(at < 0).tolist():
                (_, word), k = counted[i]
                rare.append(word)
                times.append(k)
            ends.append(len(rare))
            n_tokens.append(len(texts[-1]))
            n_bytes.append(sum(len(word) * k for (_, word), k in counted) + n_tokens[-1])
        lexicon.look_up()
        sums = np.array(sums, float).reshape(-1, 2)
        return pa.record_batch(
            [
                batch.column("doc_id"), batch.column("held_out"), pa.array(n_tokens, pa.int64()), pa.array(n_bytes, pa.int64()),
                pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(coding_costs(texts, lexicon.inputs.T, lexicon.gates, lexicon.bounds)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary())),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int64())),
            ],
            ["doc_id", "held_out", "n_tokens", "n_bytes", "known", "unigram", "score", "rare", "times"],
        )

    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, held_out boolean, n_tokens long, n_bytes long, known double, unigram double, score double, rare array<binary>, times array<long>"
    # Written with row numbers, to which the counts of the rare words return.
    scored = materialize(texts.mapInArrow(score, schema).withColumn("row_no", F.monotonically_increasing_id()))
    rare = scored.select("row_no", F.explode(F.arrays_zip("rare", "times")).alias("token")).select("row_no", F.col("token.rare").alias("word"), "token.times")
    known = counts.filter("leads and total > 0").select("word", "total")
    more = rare.join(known, "word").groupBy("row_no").agg(F.sum("times").alias("more0"), F.sum(F.col("times") * F.log10(F.col("total") + 1)).alias("more1"))
    n_known, unigram = (F.col(name) + F.coalesce(rest, F.lit(0)) for name, rest in (("known", "more0"), ("unigram", "more1")))
    return scored.drop("rare", "times").join(more, "row_no", "left").select(
        "doc_id", "held_out", "n_tokens",
        F.round(n_known).cast("long").alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (unigram - F.col("n_tokens") * per_token).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every row of ``documents`` under both models."""
    return text_scores(read_table(spark, tables_dir, "documents"))

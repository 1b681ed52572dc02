"""Toxicity classifier: boosted trees over dense text features.

The lexicon is learned, not given: among labelled documents, words and word
beginnings that occur in toxic documents far more often than chance allows.
Beginnings catch inflected and compounded insults. Each text then becomes a few
dense features: lexicon densities, how close lexicon words stand to a second
person, capitals, punctuation and obfuscated words. Gradient-boosted trees (MLlib)
rank the documents, and isotonic regression on documents that the trees have not
seen turns the ranks into probabilities.

At most about ``TRAINING_ROWS`` labelled documents are used to learn from, chosen
by a hash of their id; every text is scored whole.

Rules: NULL text counts as empty and has a score as well. Ids with contradictory
or NULL labels are not learned from. Without usable labels of both classes every
score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.llm.documents import fold, read_table, text_of
from callgate.llm.quality import usable_labels
from callgate.session import materialize

TRAINING_ROWS = 30_000
TOXIC_FROM = 0.7
TREES, DEPTH = 20, 3
BEGINNINGS = (4, 5, 6, 7)
MOST_ENTRIES = 20_000
NEAR = 4

FEATURES = (
    "lexicon_strength", "strongest_word", "lexicon_words", "lexicon_density", "lexicon_distinct", "near_second_person",
    "disguised_words", "capitals", "exclamations", "symbols", "odd_words",
)
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine euch ihr sie tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
# Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
EDGES = ".,;:!?\"'()[]{}<>*#-_&%$|"


def word_keys(word: str) -> list[str]:
    """The lexicon entries that could match a bare lower-case word: itself and
    its beginnings (marked with a trailing ``-``)."""
    return [word] + [word[:n] + "-" for n in BEGINNINGS if len(word) > n]


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, toxic) for each distinct key of each document."""
    for batch in batches:
        keys, toxic = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            found = {key for word in set(text.lower().split()) for key in word_keys(word.strip(EDGES)) if key}
            keys += found
            toxic += [label] * len(found)
        yield pa.record_batch([pa.array(keys, pa.string()), pa.array(toxic, pa.int32())], ["key", "toxic"])


def learned_lexicon(training: DataFrame) -> dict[str, float]:
    """Entries whose share of toxic documents cannot be chance: the binomial
    log-likelihood ratio against the overall share must exceed what the best
    of all candidates would reach by luck. At most MOST_ENTRIES, best first, with
    their smoothed log-odds of toxicity as strength."""
    base = training.agg(F.avg("label")).first()[0]
    counts = training.mapInArrow(_key_batches, "key string, toxic int").groupBy("key").agg(
        F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n")
    )
    share = F.col("hits") / F.col("n")
    ratio = F.col("hits") * F.log(share / base) + F.when(share < 1, (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    scored = materialize(counts.filter("hits >= 3").withColumn("ratio", ratio).filter(share > max(0.5, base)))
    luck = math.log(max(scored.count(), 1)) + 3
    best = scored.filter(F.col("ratio") > luck).orderBy(F.desc("ratio"), "key").limit(MOST_ENTRIES)
    return {r["key"]: math.log((r["hits"] + 0.5) / (r["n"] - r["hits"] + 0.5)) for r in best.collect()}


class ToxicFeatures:
    """Dense features of a text, given a lexicon. Words are judged once each."""

    REMEMBERED = 500_000
    DISGUISED, PERSON, ODD = 100.0, -1.0, -2.0

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.seen: dict[str, float] = {}

    def strength(self, bare: str) -> float:
        return max((self.lexicon.get(key, 0.0) for key in word_keys(bare)), default=0.0)

    def kind(self, word: str) -> float:
        """Positive: the strength of a lexicon word, plus DISGUISED if it is one
        only once disguises are undone. PERSON: second person. ODD: symbols or
        digits inside a word. 0: none of these."""
        bare = word.lower().strip(EDGES)
        if bare in SECOND_PERSON:
            kind = self.PERSON
        elif bare.isalpha() or not any(map(str.isalpha, bare)):
            kind = self.strength(bare)
        else:
            disguised = self.strength(bare.translate(DISGUISES))
            kind = self.DISGUISED + disguised if disguised else self.ODD
        if len(self.seen) >= self.REMEMBERED:
            self.seen.clear()
        self.seen[word] = kind
        return kind

    def __call__(self, text: str) -> list[float]:
        words = text.split()
        seen, kind = self.seen, self.kind
        kinds = np.fromiter((k if (k := seen.get(w)) is not None else kind(w) for w in words), float, len(words))
        hits = np.flatnonzero(kinds > 0)
        persons = np.flatnonzero(kinds == self.PERSON)
        strengths = kinds[hits] % self.DISGUISED
        near = 0
        if len(hits) and len(persons):
            after = np.searchsorted(persons, hits)
            gap = np.minimum(np.abs(persons[np.minimum(after, len(persons) - 1)] - hits), np.abs(persons[np.maximum(after - 1, 0)] - hits))
            near = int((gap <= NEAR).sum())
        raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
        size, n = max(int(raw.sum()), 1), max(len(words), 1)
        return [
            float(strengths.sum()), float(strengths.max(initial=0.0)),
            float(len(hits)), len(hits) / n, float(len({words[i].lower() for i in hits})), near / n, float((kinds >= self.DISGUISED).sum()),
            raw[65:91].sum() / size, raw[33] / size, (raw[35:39].sum() + raw[42] + raw[64]) / size, float((kinds == self.ODD).sum()) / n,
        ]


def feature_table(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """(doc_id, one double per feature) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = ToxicFeatures(shared.value)
        for batch in batches:
            rows = np.array([extract(text) for text in batch.column("text").to_pylist()], float).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *FEATURES])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{f} double" for f in FEATURES)
    return docs.select(docs["doc_id"], text_of(docs).alias("text")).mapInArrow(features, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out_fold: int = 1, folds: int = 3, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``. Labels of
    ids in the held-out fold are never read."""
    held_out = (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out")
    known = usable_labels(labels, "toxic").filter(fold(F.col("labelled_id"), folds) != held_out_fold)
    known = materialize(known.withColumn("draw", F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000))))
    share = min(1.0, rows / max(known.count(), 1))
    known = known.filter(F.col("draw") < int(share * 1_000_000))
    texts = docs.select(docs["doc_id"], text_of(docs).alias("text"))
    # The drawn labels number at most about `rows`, so they fit a broadcast.
    training = materialize(texts.join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label", "draw"))
    classes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(classes) < 2:
        score = float(next(iter(classes), 0))
        return docs.select("doc_id", held_out, F.lit(score).alias("score"), F.lit(int(score >= TOXIC_FROM)).alias("predicted"))

    # Three of four teach the lexicon and the trees, the fourth calibrates them.
    is_taught = F.col("draw") % 4 != 0
    lexicon = learned_lexicon(training.filter(is_taught))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = feature_table(training, lexicon).join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id"))
    examples = vectors.transform(materialize(examples)).select("features", F.col("label").cast("double"), "draw")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(examples.filter(is_taught))

    def ranked(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("rank", vector_to_array("rawPrediction")[1])

    calibration = IsotonicRegression(featuresCol="rank", predictionCol="score").fit(ranked(examples.filter(~is_taught)).select("rank", "label"))
    scored = calibration.transform(ranked(vectors.transform(feature_table(docs, lexicon))).select("doc_id", "rank"))
    return scored.select("doc_id", held_out, "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, learned from ``labels``."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

"""Quality classifier: regularised quadratic discriminant analysis.

Each class of labelled documents is one Gaussian over transformed text
statistics, with its covariance shrunk towards its diagonal. A document's score
is the posterior probability of the good class, from the difference of the two
log-densities; each density needs one triangular product with the inverse
Cholesky factor that is computed once per class. Junk (shouting, repeated words,
stray symbols, word lists) spreads wide where prose is tight, which is what a
quadratic boundary separates.

The text is read once: statistics of all documents are written as a small
numeric table, class moments are Spark aggregates over its labelled rows, and
scoring is vectorised over Arrow batches.

Rules: NULL text counts as empty and has a score as well. Ids that carry
contradictory labels, and NULL labels, are not learned from. Without labelled
rows of both classes every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.llm.documents import fold, packed, read_table, text_of, unpacked
from callgate.session import materialize

SHRINKAGE = 0.05
RIDGE = 1e-3
ACCEPTED = 0.3

STATISTICS = (
    "log_words", "word_length", "capitals", "symbols", "digits", "bars", "repeated_neighbours",
    "distinct_words", "top_word", "byte_entropy", "sentence_marks", "odd_endings", "repeated_lines",
)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = True


def _log_odds(part: float, whole: float, usual: float = 0.0, weight: float = 15.0) -> float:
    """``part / whole`` on an unbounded scale. Short texts are drawn towards the
    ``usual`` share, as if ``weight`` ordinary items more had been seen."""
    share = min(1.0, (part + usual * weight) / (whole + weight))
    return float(np.log((share + 0.002) / (1.002 - share)))


def text_statistics(text: str) -> list[float]:
    """The classifier's view of one whole text, in the order of STATISTICS."""
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = text.split()
    n, size = max(len(words), 1), len(raw)
    letters = max(int(counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()), 1)
    tally: dict[str, int] = {}
    for word in words:
        tally[word] = tally.get(word, 0) + 1
    neighbours = sum(map(str.__eq__, words, words[1:]))
    odd = sum(c for w, c in tally.items() if w[-1] in "!#$%&*@^~|")
    lines = text.split("\n")
    shares = counts[counts > 0] / size
    return [
        float(np.log1p(len(words))),
        float(np.log1p((size + 60) / (n + 10))),
        _log_odds(counts[65:91].sum(), letters, 0.02, 100),
        _log_odds(counts[_SYMBOL].sum(), size, 0.0, 100),
        _log_odds(counts[48:58].sum(), size, 0.0, 100),
        _log_odds(tally.get("|", 0), n),
        _log_odds(neighbours, n),
        # The number of distinct words grows like a power of the length.
        float(np.log(len(tally) + 10) - 0.8 * np.log(n + 10)),
        _log_odds(max(tally.values(), default=0), n, 0.05, 30),
        float(-(shares * np.log2(shares)).sum() * size / (size + 100)),
        _log_odds(counts[46] + counts[44], n, 0.15, 30),
        _log_odds(odd, n),
        _log_odds(len(lines) - len(set(lines)), len(lines)),
    ]


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text) for text in batch.column("text").to_pylist()]
        columns = np.array(rows, float).reshape(-1, len(STATISTICS)).T
        yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])


def statistics_table(docs: DataFrame) -> DataFrame:
    """(doc_id, one double per statistic) for every row of ``docs``."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{s} double" for s in STATISTICS)
    return docs.select(docs["doc_id"], text_of(docs).alias("text")).mapInArrow(_statistics_batches, schema)


def usable_labels(labels: DataFrame, name: str) -> DataFrame:
    """(doc_id, label) with one row for each id whose labels agree."""
    return (
        labels.filter(labels["doc_id"].isNotNull() & labels[name].isin(0, 1))
        .groupBy(labels["doc_id"].alias("labelled_id"))
        .agg(F.min(name).cast("int").alias("label"), F.max(name).cast("int").alias("highest"))
        .filter("label = highest")
        .select("labelled_id", "label")
    )


class QuadraticDiscriminant:
    """Two Gaussians: ``mean`` and inverse Cholesky factor of each class."""

    def __init__(self, counts, means, covariances):
        self.prior = float(np.log(counts[1] / counts[0]))
        self.means = means
        self.whiteners, self.log_scales = [], []
        pooled = np.diag(sum(c * np.diag(v) for c, v in zip(counts, covariances)) / sum(counts)) + RIDGE * np.eye(len(means[0]))
        for count, covariance in zip(counts, covariances):
            # Small classes lean more on the variance of both classes together.
            pull = len(means[0]) / (len(means[0]) + count)
            diagonal = np.diag(np.diag(covariance)) * (1 - pull) + pooled * pull
            factor = np.linalg.cholesky((1 - SHRINKAGE) * (1 - pull) * covariance + (SHRINKAGE + pull - SHRINKAGE * pull) * diagonal + RIDGE * np.eye(len(diagonal)))
            self.whiteners.append(np.linalg.inv(factor).T)
            self.log_scales.append(float(np.log(np.diag(factor)).sum()))

    def score(self, x: np.ndarray) -> np.ndarray:
        bad, good = (
            -0.5 * (((x - mean) @ whitener) ** 2).sum(axis=1) - log_scale
            for mean, whitener, log_scale in zip(self.means, self.whiteners, self.log_scales)
        )
        return 1 / (1 + np.exp(-np.clip(good - bad + self.prior, -500, 500)))


def fit(labelled: DataFrame) -> QuadraticDiscriminant | float:
    """Fit on all rows of (label, statistics...): one aggregate per class."""
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    sums = [F.avg(s).alias(s) for s in STATISTICS] + [F.avg(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]
    classes = {r["label"]: r for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
    if len(classes) < 2:
        return float(next(iter(classes), 0.5))
    counts, means, covariances = [], [], []
    for label in (0, 1):
        row = classes[label]
        mean, second = np.array([row[s] for s in STATISTICS]), np.zeros((len(STATISTICS),) * 2)
        for a, b in pairs:
            i, j = STATISTICS.index(a), STATISTICS.index(b)
            second[i, j] = second[j, i] = row[f"{a}*{b}"]
        counts.append(row["n"])
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    return QuadraticDiscriminant(counts, means, covariances)


def trained_model(statistics: DataFrame, labels: DataFrame, held_out_fold: int, folds: int) -> QuadraticDiscriminant | float:
    """The model from the labels outside the held-out fold of ids."""
    known = usable_labels(labels, "quality").filter(fold(F.col("labelled_id"), folds) != held_out_fold)
    labelled = statistics.join(known, statistics["doc_id"] == known["labelled_id"])
    return fit(labelled.select("label", *STATISTICS))


def score_with(model: QuadraticDiscriminant | float, statistics: pd.DataFrame) -> pd.Series:
    if isinstance(model, float):
        return pd.Series(np.full(len(statistics), model))
    return pd.Series(model.score(statistics.to_numpy(float)))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``."""
    statistics = materialize(statistics_table(docs))
    model = trained_model(statistics, labels, held_out_fold, folds)

    @F.pandas_udf("double")
    def score(columns: pd.DataFrame) -> pd.Series:
        return score_with(model, columns)

    scored = statistics.select("doc_id", score(F.struct(*STATISTICS)).alias("score"))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def drop_poor_documents(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text the classifier accepts, all columns kept.
    The table is read twice, to fit the model and to judge each row where it is
    read, so no text is shuffled."""
    model = trained_model(statistics_table(docs), labels, held_out_fold, folds)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        statistics = pd.DataFrame([text_statistics(text) for text in texts], columns=STATISTICS)
        return score_with(model, statistics) >= ACCEPTED

    rows = docs.select(packed(docs).alias("row"), text_of(docs).alias("text"))
    return unpacked(rows.filter(accepted("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from ``labels``."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

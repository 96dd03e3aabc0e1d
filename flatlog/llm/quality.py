"""Quality scores of documents from statistics of their texts.

Random Fourier features of the statistics approximate a Gaussian kernel.
Ridge regression on them needs only sums over the labelled rows (the normal
equations), which the partitions add up; isotonic regression on rows that the
fit has not seen turns its output into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.llm.texts import held_out, list_array, saved, small_batches, text_bytes
from flatlog.sources.logs import read_table

#: Random features, the width of the kernel, and the weight that keeps the fit smooth.
FEATURES, WIDTH, RIDGE = 256, 3.0, 1e-3
#: Steps in which scores are counted for calibration.
BINS = 400
#: Scores from here on count as good.
GOOD = 0.3

STATISTICS = ("length", "words", "word_length", "upper", "digits", "symbols", "stops", "non_ascii", "distinct_words",
              "top_word", "repeated_words", "marked_words", "line_length", "distinct_lines", "longest_word")


def statistics(text: bytes) -> list[float]:
    """The ``STATISTICS`` of a text; all zero for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, size, n = seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum(), len(text), len(words)
    counts, lines = Counter(words), [line for line in text.split(b"\n") if line]
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    symbols = seen[33:127].sum() - letters + seen[128:].sum() - seen[48:58].sum() - seen[[44, 46]].sum()
    marked = sum(w[-1] in b"#$%&*!|<>=~^_" for w in words)
    return [np.log1p(size), np.log1p(n), np.log1p(size / n), seen[65:91].sum() / max(1, letters), seen[48:58].sum() / size, symbols / size,
            seen[[44, 46]].sum() / n, seen[128:].sum() / size, len(counts) / n, max(counts.values()) / n, repeated / n, marked / n,
            np.log1p(n / len(lines)), len(set(lines)) / len(lines), np.log1p(max(map(len, counts)))]


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` without the text, with its ``statistics`` instead."""
    others = [f for f in docs.schema.fields if f.name not in ("text", "statistics")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [np.array(statistics(t or b""), np.float64) for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), list_array(rows, pa.float64())], [*(f.name for f in others), "statistics"])

    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "statistics array<double>"])
    return docs.select(*(f.name for f in others), "text").mapInArrow(count, kinds)


class QualityModel:
    """Scale of the statistics, random directions, ridge weights, and the calibration curve."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray):
        rng = np.random.default_rng(6)
        self.centre, self.scale = centre, scale
        self.directions = rng.normal(0, 1 / WIDTH, (len(centre), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights, self.steps, self.levels = np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5])

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((rows - self.centre) / self.scale @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def solve_ridge(products: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Conjugate gradients for ``(products + ridge * I) x = targets``."""
    x, rest = np.zeros(len(targets)), targets.astype(float)
    way, size = rest.copy(), rest @ rest
    for _ in range(4 * len(targets)):
        if size < 1e-18:
            break
        image = products @ way + ridge * way
        step = size / (way @ image)
        x, rest = x + step * way, rest - step * image
        size, last = rest @ rest, size
        way = rest + size / last * way
    return x


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``values``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / (pools[-1][1] + w), pools[-1][1] + w, pools[-1][2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.zeros(0)


def learn_quality(rows: DataFrame) -> QualityModel:
    """Learns from ``statistics`` and ``quality`` (0 or 1); one row in five, by ``fold``, calibrates the scores.

    Without labelled rows every score is 0.5.
    """
    moments = rows.select(F.posexplode("statistics").alias("k", "v")).groupBy("k").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).orderBy("k").collect()
    if not moments:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = QualityModel(np.array([r.m for r in moments]), np.array([max(r.s, 1e-3) for r in moments]))
    send = rows.sparkSession.sparkContext.broadcast

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = shared.value.features(_matrix(batch["statistics"]))
            total += z.T @ np.column_stack([z, batch["quality"].to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), list_array(list(total), pa.float64())], ["k", "sums"])

    def add(key: tuple, group: pa.Table) -> pa.Table:
        return pa.table({"k": [key[0].as_py()], "sums": [np.stack(group["sums"].to_numpy()).sum(axis=0)]})

    shared = send(model)
    sums = rows.filter("fold != 0").select("statistics", "quality").mapInArrow(products, "k long, sums array<double>")
    total = np.array([r.sums for r in sums.groupBy("k").applyInArrow(add, "k long, sums array<double>").orderBy("k").collect()])
    if len(total):
        n = max(1.0, total[-1, -2])
        model.weights = solve_ridge(total[:, :-1] / n, total[:, -1] / n, RIDGE / FEATURES)
    fitted = send(model)

    @F.pandas_udf("double")
    def raw(column: pd.Series) -> pd.Series:
        return pd.Series(fitted.value.raw(np.stack(column.to_numpy())))

    seen = (rows.filter("fold = 0").select(F.round(raw("statistics") * BINS / 2).alias("bin"), "quality")
            .groupBy("bin").agg(F.count("*").alias("n"), F.avg("quality").alias("good")).orderBy("bin").collect())
    if seen:
        # one row of either label in each step keeps rare scores off 0 and 1
        counts, good = np.array([r.n for r in seen], float), np.array([r.good for r in seen])
        model.steps = np.array([r.bin for r in seen]) * 2 / BINS
        model.levels = np.clip(isotonic(good, counts), 1e-3, 1 - 1e-3)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """``docs`` without the text, with ``score`` (0 to 1, higher is better) and ``predicted``.

    Learns from the labelled documents for which ``usable`` holds.  Null texts
    are scored as empty ones.
    """
    described = saved(describe(docs), "statistics")
    known = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    rows = saved(described.filter(usable).select("doc_id", "statistics").join(known, "doc_id")
                 .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(5))), "labelled")
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(rows))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(np.stack(column.to_numpy())) if len(column) else [], dtype=float)

    scored = described.withColumn("score", score("statistics")).drop("statistics")
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of ``documents``, learned from the labels of four in five of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    return score_quality(docs, read_table(spark, folder, "labels"), ~F.col("held_out"))

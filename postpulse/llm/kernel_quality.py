"""Calibrated quality classifier using kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the fit is a
linear system whose size doesn't depend on the number of labels. Each partition computes partial
sums of the normal equations. Isotonic regression then maps ridge scores to probabilities.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, floor, stddev_pop

from postpulse.llm.documents import text_bytes
from postpulse.sources.scratch import stored

# Character classes. The fraction of a text's bytes in each class is one statistic.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&<>{}[]=_~^\\",
    b"|",
    b"!?",
    b".,;:",
)
NUM_STATISTICS = 8 + len(BYTE_CLASSES)
CALIBRATION_BINS = 500
BLOCK_ROWS = 2_048


def text_statistics(text: bytes) -> list[float]:
    """Compute length, diversity, repetition and character statistics; all 0 if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * NUM_STATISTICS
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    num_trigrams = max(len(words) - 2, 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return [
        log1p(len(words)),
        log1p(len(text) / len(words)),
        log1p(len(words) / len(lines)),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        1 - max(len(set(zip(words, words[1:], words[2:]))), 1) / num_trigrams,
        1 - len(set(lines)) / len(lines),
        float(-nonzero_freqs @ np.log2(nonzero_freqs)),
        *(float(byte_freqs[list(byte_class)].sum()) for byte_class in BYTE_CLASSES),
    ]


def _build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text.as_py()) for text in texts]).reshape(
        -1, NUM_STATISTICS
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier whose size depends only on the number of features."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray = field(default_factory=lambda: np.zeros(1))
    probabilities: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return the random Fourier features plus a constant intercept column."""
        fourier_features = np.cos(
            statistics @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        ridge_scores = self.features(statistics) @ self.weights
        return np.where(
            statistics[:, 0] > 0,
            np.interp(ridge_scores, self.knots, self.probabilities),
            0,
        )


def pool_adjacent_violators(bins: list[tuple[int, float, float]]) -> np.ndarray:
    """Fit isotonic regression to (row count, score sum, label sum) bins sorted by score.

    Returns the mean score and the mean label of each pool; both are non-decreasing.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sums = np.array(pools)
    return (sums[:, 1:] / sums[:, :1]).T


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            statistics = (
                block["statistics"].flatten().to_numpy().reshape(-1, NUM_STATISTICS)
            )
            yield statistics, block["label"].to_numpy()


def _normal_equations(
    training_df: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``X.T @ X`` and the feature-label products ``X.T @ y``."""
    num_weights = len(model.weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_weights, num_weights + 1))
        for statistics, labels in _iter_blocks(batches):
            features = model.features(statistics)
            total += features.T @ np.column_stack([features, labels])
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_sums_df = training_df.mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((num_weights, num_weights + 1))
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total[:, :-1], total[:, -1]


def _calibrate(
    training_df: DataFrame, model: QualityModel, gram_inverse: np.ndarray
) -> QualityModel:
    """Calibrate the model's probabilities on leave-one-out scores."""

    def compute_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for statistics, labels in _iter_blocks(batches):
            features = model.features(statistics)
            leverage = ((features @ gram_inverse) * features).sum(axis=1)
            scores = (features @ model.weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-0.5, 1.5), "label": labels})

    bins = (
        training_df.mapInArrow(
            compute_leave_one_out_scores, "score double, label double"
        )
        .groupBy(floor(col("score") * CALIBRATION_BINS / 2).alias("bin"))
        .agg(count("*"), F.sum("score"), F.sum("label"))
        .collect()
    )
    knots, probabilities = pool_adjacent_violators([row[1:] for row in sorted(bins)])
    return replace(model, knots=knots, probabilities=probabilities)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train on every row of ``labels`` (``doc_id``, ``quality`` 0 or 1) that matches a document.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of the statistics. Null labels
    and null ids are ignored, and multiple labels for a document are averaged. With no labels, the
    model returns 0.5 for every text that contains a word.
    """

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_statistics_matrix(texts).tolist(), pa.list_(pa.float64())
        )

    mean_labels_df = (
        labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    )
    statistics_df = docs.select(
        "doc_id", compute_statistics(text_bytes()).alias("statistics")
    )
    with stored(
        statistics_df.join(mean_labels_df, "doc_id").drop("doc_id")
    ) as training_df:
        stddev_exprs = (stddev_pop(col("statistics")[i]) for i in range(NUM_STATISTICS))
        num_examples, *stddevs = training_df.agg(count("*"), *stddev_exprs).first()
        scale = np.array([max(stddev or 0.0, 1e-2) for stddev in stddevs]) * bandwidth
        rng = np.random.default_rng(seed)
        model = QualityModel(
            frequencies=rng.normal(size=(NUM_STATISTICS, num_features))
            / scale[:, None],
            phases=rng.uniform(0, 2 * np.pi, num_features),
            weights=np.zeros(num_features + 1),
        )
        if not num_examples:
            return model
        gram, moments = _normal_equations(training_df, model)
        # Avoid numpy.linalg.inv: its threaded LU can hang in a process that has forked the JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        gram_inverse = (eigenvectors / (eigenvalues + ridge_penalty)) @ eigenvectors.T
        return _calibrate(
            training_df, replace(model, weights=gram_inverse @ moments), gram_inverse
        )


def quality_score(model: QualityModel) -> Column:
    """Return the probability that ``text`` is high quality, or 0 if it is null or has no words."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), BLOCK_ROWS)
        block_scores = [
            model.probability(_build_statistics_matrix(texts.slice(s, BLOCK_ROWS)))
            for s in starts
        ]
        return pa.array(np.concatenate([[], *block_scores]))

    return score(text_bytes())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

    Each result depends only on the row's full text, not on ids, duplicates or row order.
    """
    scored_df = docs.withColumn("score", quality_score(model))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

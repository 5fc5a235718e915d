"""Document quality classifier using logistic regression on hashed word n-grams.

Training uses per-coordinate follow-the-regularised-leader updates (FTRL-Proximal; McMahan et al.,
"Ad click prediction", 2013). Shards of the examples are trained in parallel, and their optimiser
states are averaged after each epoch. Scoring is a sparse dot product per document, with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from math import ceil, tanh
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.documents import document_key, text_bytes, hash_uniform
from tallyhouse.llm.tasks import batched_udf, map_partitions
from tallyhouse.llm.windows import range_hashes, rolling_hashes
from tallyhouse.sources.scratch import materialise, temporary_table

# A token is a run of non-whitespace bytes of the same kind. Runs of ASCII symbols therefore count
# as tokens too: they are a stronger signal of low-quality text than the words between them.
SPACE, SYMBOL, LETTER = range(3)
BYTE_KINDS = np.full(256, LETTER, np.int8)
BYTE_KINDS[list(string.whitespace.encode())] = SPACE
BYTE_KINDS[list(string.punctuation.encode())] = SYMBOL
# Sentinel for a token equal to the previous one, so repetition is learnt once for all words.
REPEAT = np.uint64(xxh3_64_intdigest(b"<repeat>"))

MAX_HASH_BITS = 24
EXAMPLES_PER_SHARD = 4096
# Shard states are split into this many slices, each averaged by a separate task.
STATE_SLICES = 8
SLICE_SCHEMA = "slice int, part binary"
MODEL_SCHEMA = "bits int, ngrams int, columns array<int>, weights array<float>"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing of n-grams of up to `ngrams` tokens into `2 ** bits` columns, plus a bias."""

    bits: int = 18
    ngrams: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= MAX_HASH_BITS or self.ngrams < 1:
            raise ValueError(
                f"bits must be from 1 to {MAX_HASH_BITS}, and ngrams positive"
            )

    @property
    def size(self) -> int:
        """The number of feature columns, which bounds the size of the model and its broadcast."""
        return 2**self.bits + 1

    def of(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the full text's feature indices and values: L2-normalised counts and a bias."""
        padded = np.frombuffer(b" " + data + b" ", np.uint8)
        byte_kinds = BYTE_KINDS.take(padded)
        boundaries = np.flatnonzero(byte_kinds[1:] != byte_kinds[:-1]) + 1
        token_runs = np.flatnonzero(byte_kinds[boundaries] != SPACE)
        tokens = range_hashes(
            padded, boundaries[token_runs], boundaries[token_runs + 1]
        )
        tokens[1:][tokens[1:] == tokens[:-1]] = REPEAT
        ngram_hashes = np.concatenate(
            [rolling_hashes(tokens, n + 1) for n in range(self.ngrams)]
        )
        feature_indices = (ngram_hashes >> np.uint64(64 - self.bits)).astype(np.int32)
        columns, counts = np.unique(feature_indices, return_counts=True)
        values = np.append(counts / max(np.linalg.norm(counts), 1), 1.0)
        return np.append(columns, np.int32(self.size - 1)), values.astype(np.float32)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate `alpha`, smoothing `beta`, L1/L2 penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the sparse weights that minimise the cumulative regularised loss."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the optimiser state (rows `z` and `n`) in place with one training example."""
        z, n = state[:, columns]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, columns] = z + gradient - sigma * weights, n + gradient**2


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature column."""

    features: FeatureConfig
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`, to score another corpus without retraining."""
        row = spark.read.parquet(path).first()
        features = FeatureConfig(row["bits"], row["ngrams"])
        weights = np.zeros(features.size, np.float32)
        weights[row["columns"]] = row["weights"]
        return cls(features, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature config and non-zero weights to a new Parquet table."""
        columns = np.flatnonzero(self.weights)
        row = *astuple(self.features), columns.tolist(), self.weights[columns].tolist()
        spark.createDataFrame([row], MODEL_SCHEMA).write.parquet(path)

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`).

        The score depends only on the text, which is not truncated. Null or empty text is scored
        using the bias alone.
        """
        scored = docs.withColumn("score", self._chance(docs))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score at least `threshold`, with their original columns."""
        return docs.filter(self._chance(docs) >= threshold)

    def _chance(self, docs: DataFrame) -> Column:
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_probability(data: bytes) -> float:
            columns, values = features.of(data)
            return _sigmoid(broadcast_weights.value[columns] @ values)

        return batched_udf(predict_probability, "double")(text_bytes())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    features: FeatureConfig = FeatureConfig(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on the documents that have a `label` of 0 or 1 in `labels`, joined on `doc_id`.

    At most `max_examples` are sampled by hash, so the model does not depend on input order or
    partitioning. Null IDs and other labels are ignored, an ID with both labels is treated as 0, and
    duplicate rows count once. With no training examples, every score is 0.5.
    """
    valid_labels = materialise(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    num_labels = valid_labels.count()
    num_shards = ceil(min(num_labels, max_examples) / EXAMPLES_PER_SHARD)
    state = np.zeros((2, features.size))
    if num_shards > 0:
        # Downsample with a safety margin first, so the task that applies the limit sees few rows.
        candidates = valid_labels.filter(
            hash_uniform("doc_id") * num_labels < 2 * max_examples + 100
        )
        sampled_labels = F.broadcast(
            candidates.orderBy(hash_uniform("doc_id")).limit(max_examples)
        )
        labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        with temporary_table(
            _build_sharded_examples(labelled_docs, features, num_shards), "examples"
        ) as examples:
            for _ in range(ftrl.epochs):
                state = _run_epoch(examples, state, ftrl)
    return QualityModel(features, ftrl.weights(*state))


def _build_sharded_examples(
    labelled_docs: DataFrame, features: FeatureConfig, num_shards: int
) -> DataFrame:
    """Return `shard`, `label` and serialised features per distinct document, in hash order."""
    featurise_udf = batched_udf(
        lambda data: tuple(array.tobytes() for array in features.of(data)),
        "columns binary, values binary",
    )
    return (
        labelled_docs.withColumn("turn", F.xxhash64(document_key()))
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, F.col("shard"))
        .dropDuplicates(["shard", "turn"])
        .sortWithinPartitions("shard", "turn")
        .select("shard", "label", featurise_udf(text_bytes()).alias("features"))
        .select("shard", "label", "features.*")
    )


def _run_epoch(examples: DataFrame, state: np.ndarray, ftrl: FtrlConfig) -> np.ndarray:
    """Train each shard for one epoch starting from `state`, and average the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, shard_rows in groupby(rows, itemgetter(0)):
            local_state = broadcast_state.value.astype(float)
            for _, label, columns, values in shard_rows:
                example = np.frombuffer(columns, np.int32), np.frombuffer(
                    values, np.float32
                )
                ftrl.learn(local_state, *example, label)
            for slice_id, part in enumerate(
                np.array_split(local_state.ravel(), STATE_SLICES)
            ):
                yield slice_id, part.astype(np.float32).tobytes()

    def average_slices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for slice_id, slice_rows in groupby(rows, itemgetter(0)):
            parts = [np.frombuffer(part, np.float32) for _, part in slice_rows]
            yield slice_id, np.mean(parts, axis=0).tobytes()

    slices = map_partitions(examples, train_shards, SLICE_SCHEMA, 1)
    slices = slices.repartitionById(STATE_SLICES, F.col("slice"))
    means = map_partitions(
        slices.sortWithinPartitions("slice", "part"), average_slices, SLICE_SCHEMA, 1
    )
    state_bytes = b"".join(part for _, part in sorted(means.collect()))
    broadcast_state.unpersist()
    return np.frombuffer(state_bytes, np.float32).reshape(state.shape)


def _sigmoid(logit: float) -> float:
    return (1 + tanh(logit / 2)) / 2

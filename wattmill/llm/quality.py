"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each document is a sparse feature vector ``x`` of hashed words, text statistics and metadata. Every
feature has a linear weight and a latent vector ``v``, and the interaction between two features is
the dot product of their latent vectors. The sum over all pairs equals
``(|sum x v|^2 - sum |x v|^2) / 2``, so scoring is linear in the number of features.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log1p,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wattmill.core.sizing import repartition_if_small
from wattmill.llm.frames import (
    OperatorInput,
    lengths_to_offsets,
    sample_by_hash,
    pack_binary_array,
    concat_ranges,
    make_text_udf,
    unpack_binary_array,
)
from wattmill.llm.words import Words

# The fraction of a text's bytes in each of these classes is used as a text statistic.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
    string.whitespace,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7

# Each statistic is in [0, 1] and is linearly interpolated between its two nearest knot features.
_NUM_KNOTS = 16

_NUM_WORD_BUCKETS = 1 << 16
_NUM_METADATA_BUCKETS = 1 << 12
_NUM_FEATURES = _NUM_WORD_BUCKETS + _NUM_METADATA_BUCKETS + _NUM_STATISTICS * _NUM_KNOTS


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_examples`` labelled rows are sampled, by id hash. Only their features are
    collected to the driver, and a document has fewer than 70,000 regardless of its length.
    """

    max_examples: int = 20_000
    rank: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 128
    learning_rate: float = 0.1
    penalty: float = 1e-2
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format, with no empty rows.

    Row ``r`` is the slice ``bounds[r]:bounds[r + 1]`` of ``features`` (indices) and ``values``.
    """

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in the given order."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` per row along the last axis, which has one value per stored entry."""
        return np.add.reduceat(entries, self.bounds[:-1], axis=-1)


@dataclass
class FactorisationMachine:
    """A binary classifier with linear weights in ``table[0]`` and latent vectors in ``table[1:]``."""

    bias: float
    table: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        config: TrainingConfig,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with Adagrad. With no training rows, scores are about 0.5."""
        rng = np.random.default_rng(config.seed)
        table = rng.normal(0, 0.01, (1 + config.rank, num_features)).astype(np.float32)
        table[0] = 0
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), table
        )
        grad_sq_sum = np.ones_like(table)
        steps = max(config.min_steps, config.epochs * len(labels) // config.batch_size)
        for _ in range(steps if len(labels) else 0):
            batch_indices = rng.integers(
                len(labels), size=min(config.batch_size, len(labels))
            )
            active, gradient = model.gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradient += config.penalty * table[:, active]
            grad_sq_sum[:, active] += gradient**2
            table[:, active] -= (
                config.learning_rate * gradient / np.sqrt(grad_sq_sum[:, active])
            )
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the gradient of the total loss for their table columns."""
        logits, terms, sums = self._forward(rows)
        lengths = np.diff(rows.bounds)
        grads = np.repeat(sums, lengths, axis=1) - terms
        grads[0] = 1
        grads *= (
            np.repeat(_sigmoid(logits) - labels, lengths).astype(np.float32)
            * rows.values
        )
        active, inverse = np.unique(rows.features, return_inverse=True)
        return active, np.array(
            [np.bincount(inverse, grad) for grad in grads], np.float32
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        interactions = (sums[1:] ** 2).sum(axis=0) - rows.sums(
            (terms[1:] ** 2).sum(axis=0)
        )
        return self.bias + (sums[0] + interactions / 2).astype(np.float64), terms, sums


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it requires. Picklable."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on the binary ``quality`` column of ``labels``, joined on ``doc_id``.

    Numeric ``metadata`` columns are bucketed on a log scale and others are treated as categorical,
    with null as its own category. Null labels and ids are ignored, and multiple labels for one id
    are averaged.
    """
    source = OperatorInput(documents, ("doc_id", "text", *metadata))
    avg_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    matched_labels = avg_labels.join(source.rows.select("doc_id").distinct(), "doc_id")
    sample = broadcast(
        sample_by_hash(matched_labels, config.max_examples, lit(config.seed), "doc_id")
    )
    rows = source.rows.select(
        "doc_id", "text", _hash_metadata(documents, metadata).alias("metadata")
    )
    encode_udf = make_text_udf(
        _extract_features_as_arrow, "features binary, weights binary"
    )
    encoded = (
        repartition_if_small(rows)
        .join(sample, "doc_id")
        .withColumn("x", encode_udf("text", "metadata"))
    )
    deduplicated = encoded.groupBy("doc_id", "label").agg(F.min("x").alias("x"))
    examples = deduplicated.select("doc_id", "label", "x.*").toArrow().sort_by("doc_id")
    features, offsets = unpack_binary_array(examples["features"], np.int32)
    sparse_rows = SparseRows(
        features, unpack_binary_array(examples["weights"], np.float32)[0], offsets
    )
    machine = FactorisationMachine.fit(
        sparse_rows, examples["label"].to_numpy(), _NUM_FEATURES, config
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1.

    Scoring uses the full text and needs no shuffle. Null text is treated as empty. Ids are not
    used, and identical rows get identical scores.
    """
    source = OperatorInput(documents, ("text", *model.metadata))
    machine = documents.sparkSession.sparkContext.broadcast(model.machine)
    score_udf = make_text_udf(partial(_predict_scores, machine), "double")
    metadata = _hash_metadata(documents, model.metadata)
    return source.result(
        repartition_if_small(source.rows), score=score_udf("text", metadata)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _predict_scores(
    machine: Broadcast, texts: pa.Array, metadata: pa.Array
) -> pa.Array:
    return pa.array(_sigmoid(machine.value.logits(_extract_features(texts, metadata))))


def _hash_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array with one hash bucket per metadata column."""

    def to_categorical(name: str) -> Column:
        if isinstance(documents.schema[name].dataType, NumericType):
            return signum(name) * F.round(2 * log1p(F.abs(col(name).cast("double"))))
        return col(name)

    buckets = (
        pmod(xxhash64(lit(name), to_categorical(name)), _NUM_METADATA_BUCKETS)
        for name in columns
    )
    return array(*buckets).cast("array<long>")


def _extract_features_as_arrow(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = _extract_features(texts, metadata)
    columns = [
        pack_binary_array(rows.features, rows.bounds),
        pack_binary_array(rows.values, rows.bounds),
    ]
    return pa.StructArray.from_arrays(columns, ["features", "weights"])


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    words, num_docs = Words(texts), len(texts)
    buckets = (words.hashes % _NUM_WORD_BUCKETS).astype(np.int64)
    keys, term_counts = np.unique(
        words.owners * _NUM_WORD_BUCKETS + buckets, return_counts=True
    )
    doc_indices, buckets = np.divmod(keys, _NUM_WORD_BUCKETS)
    term_freqs = term_counts / words.counts[doc_indices]

    positions = np.clip(
        _compute_text_statistics(words, doc_indices, term_freqs), 0, 1
    ) * (_NUM_KNOTS - 1)
    lower = np.minimum(positions.astype(np.int64), _NUM_KNOTS - 2)
    knots = (
        _NUM_WORD_BUCKETS
        + _NUM_METADATA_BUCKETS
        + _NUM_KNOTS * np.arange(_NUM_STATISTICS)
        + lower
    )
    metadata_features = _NUM_WORD_BUCKETS + metadata.flatten().to_numpy().reshape(
        num_docs, -1
    )
    fixed_features = np.hstack([knots, knots + 1, metadata_features])
    fixed_values = np.hstack(
        [lower + 1 - positions, positions - lower, np.ones(metadata_features.shape)]
    )

    doc_indices = np.append(
        doc_indices, np.repeat(np.arange(num_docs), fixed_features.shape[1])
    )
    order = np.argsort(doc_indices, kind="stable")
    return SparseRows(
        np.append(buckets, fixed_features)[order].astype(np.int32),
        np.append(np.sqrt(term_freqs), fixed_values)[order].astype(np.float32),
        lengths_to_offsets(np.bincount(doc_indices)),
    )


def _compute_text_statistics(
    words: Words, doc_indices: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per document, given its relative term frequencies."""
    num_docs = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    byte_counts = np.diff(words.offsets)
    window_starts, trigrams = words.windows(3)
    _, first_seen = np.unique(
        trigrams + words.owners[window_starts].astype(np.uint64), return_index=True
    )
    repeated_trigram_docs = np.delete(words.owners[window_starts], first_seen)
    is_adjacent_repeat = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    word_stats = [
        np.log1p(words.counts) / 12,
        np.bincount(words.owners, word_lengths, num_docs) / word_counts / 16,
        np.bincount(words.owners, word_lengths <= 3, num_docs) / word_counts,
        np.bincount(doc_indices, minlength=num_docs) / word_counts,
        np.sqrt(np.bincount(doc_indices, term_freqs**2, num_docs)),
        np.bincount(repeated_trigram_docs, minlength=num_docs) / word_counts,
        np.bincount(words.owners[1:], is_adjacent_repeat, num_docs) / word_counts,
    ]
    byte_stats = []
    for byte_class in _BYTE_CLASSES:
        mask = words.data.translate(
            bytes(chr(byte) in byte_class for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, np.bool_))
        byte_stats.append(
            np.sqrt(np.diff(np.searchsorted(positions, words.offsets)) / byte_counts)
        )
    return np.column_stack([*word_stats, *byte_stats])

"""Approximate nearest neighbour search by cosine with one-bit quantisation (Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and reduced to its sign bits. Three
correction factors turn the dot product of those signs with a query into an unbiased estimate of
the cosine similarity and give its standard error. A vector is reranked exactly only if its
estimate, plus a few standard errors, reaches a known lower bound on the k-th best score.

Every row is indexed. The search splits the queries into blocks and the index into shards, both of
bounded size. Each tile (one block and one shard) emits at most k rows per query.

Null, empty and zero vectors are excluded, as are vectors with a null or non-finite component and
rows with a null ``vec_id``. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattmill.llm.frames import (
    OperatorInput,
    sample_by_hash,
    pack_binary_array,
    iter_runs,
    stage,
    unpack_binary_array,
)

_CODE_SCHEMA = "code binary, scale double, shift double, error double"

# Approximate maximum number of elements in a query block or an index shard.
_NUMBERS_PER_SIDE = 1 << 22

# Number of elements per batch when computing estimated and exact cosines.
_MAX_BATCH_ELEMENTS = 1 << 21

# Added to the error of each estimate to allow for single-precision rounding.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors in at least ``bits`` bits, relative to a centroid for each vector length."""

    bits: int
    seed: int
    centres: Mapping[int, np.ndarray]

    def rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalised vector's rotated residual from the centroid, and its shift.

        The cosine of two vectors is the dot product of their residuals plus both their shifts.
        """
        length = vectors.shape[1]
        centroid = self.centres.get(length, np.zeros(length))
        residuals = _l2_normalise(vectors) - centroid
        rotation = _random_rotation(length, max(self.bits, length), self.seed)
        return residuals @ rotation, residuals @ centroid + centroid @ centroid / 2

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Return each vector's packed sign bits and correction factors."""
        residuals, shifts = self.rotated(vectors)
        bits = residuals.shape[1]
        squared_norms = (residuals**2).sum(axis=1)
        scales = squared_norms / np.maximum(
            np.abs(residuals).sum(axis=1), np.finfo(float).tiny
        )
        signs = np.packbits(residuals > 0, axis=1)
        return {
            "code": pack_binary_array(
                signs.ravel(), np.arange(len(signs) + 1) * signs.shape[1]
            ),
            "scale": scales,
            "shift": shifts,
            "error": np.sqrt(
                np.maximum(bits * scales**2 - squared_norms, 0) / (bits - 1)
            ),
        }


@dataclass(frozen=True)
class VectorIndex:
    """An index's staged ``rows`` (vectors and codes) and the quantiser that encoded them."""

    rows: DataFrame
    quantiser: Quantiser


def build_index(
    vectors: DataFrame, bits: int = 256, centroid_sample_size: int = 4096, seed: int = 0
) -> VectorIndex:
    """Build an index by encoding every (``vec_id``, ``embedding``) row.

    The centroid is the mean of at most ``centroid_sample_size`` rows, sampled by hash. It is only
    used to tighten the error bounds.
    """
    valid_df = _select_valid_vectors(vectors)
    sample = sample_by_hash(
        valid_df, centroid_sample_size, "vec_id", "embedding"
    ).toArrow()
    groups = _group_by_dimension(sample.sort_by("length"))
    centroids = {
        matrix.shape[1]: _l2_normalise(matrix).mean(axis=0) for _, matrix in groups
    }
    quantiser = Quantiser(bits, seed, centroids)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, matrix in _group_by_dimension(batch.sort_by("length")):
                input_columns = dict(zip(group.schema.names, group.columns))
                yield pa.record_batch(input_columns | quantiser.encode(matrix))

    schema = f"vec_id long, embedding array<double>, length int, {_CODE_SCHEMA}"
    return VectorIndex(stage(valid_df.mapInArrow(encode_batches, schema)), quantiser)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, confidence: float = 3.0
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, excluding its own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine similarity.
    Ties go to the smaller id. A true neighbour is missed only if its score is underestimated by
    more than ``confidence`` standard errors. Index rows that share an id are separate candidates.
    Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries_df = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries_df = stage(queries_df.withColumn("length", size("embedding")))
    quantiser = index.quantiser
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = _parts(queries_df, quantiser.bits)
    num_shards = max(_parts(index.rows, quantiser.bits), -(-parallelism // num_blocks))

    def group_by_tile(rows: DataFrame, block: Column, shard: Column) -> GroupedData:
        tiled_df = rows.withColumns({"block": block, "shard": shard})
        return tiled_df.groupBy("length", "block", "shard")

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), num_buckets).cast("int")

    def replicate_to_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    candidates_df = (
        group_by_tile(
            queries_df, hash_to_bucket(num_blocks), replicate_to_buckets(num_shards)
        )
        .cogroup(
            group_by_tile(
                index.rows, replicate_to_buckets(num_blocks), hash_to_bucket(num_shards)
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, quantiser, k, confidence),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    valid_df = OperatorInput(vectors, ("vec_id", "embedding")).rows.filter(is_valid)
    length = size(embedding).alias("length")
    return valid_df.select(
        col("vec_id").cast("long"), embedding.alias("embedding"), length
    )


def _parts(rows: DataFrame, bits: int) -> int:
    num_elements = rows.agg(F.sum(greatest("length", lit(bits)))).first()[0] or 0
    return num_elements // _NUMBERS_PER_SIDE + 1


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    return (
        (rows[run], _to_scaled_matrix(rows[run]))
        for run in iter_runs(rows["length"].to_numpy())
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_rotation(length: int, bits: int, seed: int) -> np.ndarray:
    """Return a random rotation matrix for vectors zero-padded to a multiple of 64 dimensions."""
    gaussian = np.random.default_rng(seed).standard_normal(
        (-(-bits // 64) * 64, length)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def _search_tile(
    block: pa.Table, shard: pa.Table, quantiser: Quantiser, k: int, confidence: float
) -> pa.Table:
    """Find the ``k`` nearest neighbours within one shard for each query in a block."""
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    results = [(query_ids[:0], vec_ids[:0], np.zeros(0))]
    if len(block) and len(shard):
        queries = _to_scaled_matrix(block)
        vectors = _to_scaled_matrix(shard)
        score_pairs = partial(
            _exact_cosines, _l2_normalise(queries), _l2_normalise(vectors)
        )
        for rows, estimates, errors in _estimate_cosines(queries, shard, quantiser):
            is_self_match = query_ids[rows, None] == vec_ids
            estimates[is_self_match] = -np.inf
            lower_bound = _top_k_lower_bound(rows, estimates, score_pairs, k)
            batch_rows, columns = np.nonzero(
                (estimates + confidence * errors >= lower_bound) & ~is_self_match
            )
            scores = score_pairs(rows[batch_rows], columns)
            order = np.lexsort((vec_ids[columns], -scores, batch_rows))
            top_k = order[
                np.arange(len(batch_rows)) - np.searchsorted(batch_rows, batch_rows) < k
            ]
            results.append(
                (
                    query_ids[rows[batch_rows[top_k]]],
                    vec_ids[columns[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _estimate_cosines(
    queries: np.ndarray, shard: pa.Table, quantiser: Quantiser
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, cosines estimated from the codes, and standard errors per query batch."""
    codes = unpack_binary_array(shard["code"], np.uint8)[0].reshape(len(shard), -1)
    scale, shift, error = (
        np.float32(shard[name]) for name in ("scale", "shift", "error")
    )
    signs = (np.unpackbits(codes, axis=1) * np.float32(2) - 1).T * scale
    batch_size = max(1, _MAX_BATCH_ELEMENTS // len(shard))
    for start in range(0, len(queries), batch_size):
        rows = np.arange(start, min(start + batch_size, len(queries)))
        residuals, shifts = (
            array.astype(np.float32) for array in quantiser.rotated(queries[rows])
        )
        errors = (
            np.linalg.norm(residuals, axis=1, keepdims=True) * error
            + _ROUNDING_TOLERANCE
        )
        yield rows, residuals @ signs + shift + shifts[:, None], errors


def _top_k_lower_bound(
    rows: np.ndarray, estimates: np.ndarray, score_pairs: Callable, k: int
) -> np.ndarray:
    """Compute a lower bound on each query's k-th best cosine by rescoring its top candidates."""
    num_candidates = 4 * k
    if estimates.shape[1] <= num_candidates:
        return np.full((len(rows), 1), -np.inf)
    columns = np.argpartition(estimates, -num_candidates, axis=1)[:, -num_candidates:]
    exact_scores = score_pairs(
        np.repeat(rows, num_candidates), columns.ravel()
    ).reshape(columns.shape)
    exact_scores[np.isinf(np.take_along_axis(estimates, columns, axis=1))] = -np.inf
    return np.sort(exact_scores, axis=1)[:, -k, None].astype(np.float32)


def _exact_cosines(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute cosines per pair, not by matrix product, so equal vectors get bit-identical scores."""
    cosines = np.empty(len(rows))
    batch_size = max(1, _MAX_BATCH_ELEMENTS // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
    return cosines

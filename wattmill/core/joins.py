"""Skew-resistant many-to-one joins."""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from wattmill.core.session import shuffle_partitions
from wattmill.core.sizing import fits_broadcast, checkpoint_for_broadcast
from wattmill.functions.arithmetic import bit_mask

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
_HOT_KEY_SHARE_DIVISOR = 1_000
_HOT_KEY_SAMPLE_FRACTION = 0.01

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 22


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is ``inner`` or ``left``.

    The lookup table is broadcast if it is small enough. Otherwise each hot key is salted in
    proportion to its share of the rows, and its lookup rows are replicated once per salt. Hot keys
    are detected by sampling, which affects partitioning but never the result. A streaming
    DataFrame cannot be sampled, so it requires a representative batch in ``typical_rows``.

    The salt is a hash of the row. Pass a few ``salt_by`` columns to allow column pruning.
    """
    keys = list(keys)
    lookup_df = checkpoint_for_broadcast(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot_key_salts = _allocate_hot_key_salts(
        df if typical_rows is None else typical_rows, keys
    )
    key_hash = _key_hash(df, keys)
    is_hot = key_hash.isin(list(hot_key_salts))
    num_salts = map_from_arrays(
        _long_array_literal(hot_key_salts), _long_array_literal(hot_key_salts.values())
    )[key_hash]
    # Hashing the partition ID spreads duplicate rows and, unlike a random salt, is stable on retry.
    salt = pmod(xxhash64(spark_partition_id(), *(salt_by or df.columns)), num_salts)
    salted_df = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose join key may be in ``lookup_df``, without shuffling ``df``.

    Use this before a join in which most rows have no match. Keys too large to broadcast are
    replaced by a bounded-size Bloom filter, which allows false positives but no false negatives.
    """
    return df.join(*_build_key_filter(df, lookup_df, keys), "left_semi")


def split_by_key_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``prefilter_by_keys``) and definite non-matches."""
    key_filter = _build_key_filter(df, lookup_df, keys)
    return df.join(*key_filter, "left_semi"), df.join(*key_filter, "left_anti")


def _build_key_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column | list[str]]:
    """Return a broadcast of the lookup keys or their Bloom filter, plus the join condition."""
    lookup_df = checkpoint_for_broadcast(lookup_df.select(*keys))
    if fits_broadcast(lookup_df):
        return broadcast(lookup_df), list(keys)
    key_hash = _key_hash(df, keys)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = bit_mask(shiftright(key_hash, 32)).bitwiseOR(
        bit_mask(shiftright(key_hash, 48))
    )
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return broadcast(bloom_filter_df), may_match


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``df`` so both sides produce the same hash."""
    key_types = (df.schema[name].dataType.simpleString() for name in keys)
    return xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in zip(keys, key_types))
    )


def _long_array_literal(values: Iterable[int]) -> Column:
    return from_json(lit(str(list(values))), "array<long>")


def _allocate_hot_key_salts(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salts, most frequent key first."""
    sample_df = df.select(_key_hash(df, keys).alias("key_hash")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts_df = sample_df.rollup("key_hash").count()
    top_counts = dict(
        counts_df.orderBy(desc("count")).limit(1 + _HOT_KEY_SHARE_DIVISOR).collect()
    )
    sample_size = top_counts.pop(None, 0)
    total_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    return {
        key_hash: ceil(total_salts * count / sample_size)
        for key_hash, count in top_counts.items()
        if count * _HOT_KEY_SHARE_DIVISOR >= sample_size
    }

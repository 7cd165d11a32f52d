"""Resampling of sources to target mixture weights, using only built-in Spark functions.

Word counts are summed per source, and the weights determine each source's target size and sampling
rate. A document is emitted ``floor(rate)`` times, plus once more with probability equal to the
rate's fractional part. Sampling uses a hash of the document and a seed, so it is deterministic
across reruns and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattmill.core.joins import lookup_join
from wattmill.core.ordered import number_rows
from wattmill.core.scratch import checkpoint, release_checkpoints
from wattmill.llm.frames import OperatorInput
from wattmill.llm.words import WORD_PATTERN

_DRAW_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating a budget of ``volume`` times the total word count across sources.

    ``weights`` is either a mapping by source, where missing sources default to 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_repeats`` times its source's size; the excess is redistributed to the others by weight.

    A few long documents can push a small source far from its target. Each source therefore tries
    ``trials`` consecutive seeds starting at ``seed`` and uses the one that gets closest. This only
    biases the sampling probability of documents long enough to decide which seed is selected.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0
    trials: int = 1

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )
        if self.trials < 1:
            raise ValueError("a mixture needs at least one trial")


def plan_mix(documents: DataFrame, config: Mixture) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and ``copies``.

    A null source is treated as its own group. Null or blank text has size 0 and is sampled at its
    source's rate; a source with no words gets no copies. Rows are not deduplicated by id, and
    identical rows get the same number of copies. Long texts are not truncated.
    """
    source = OperatorInput(documents, ("doc_id", "text", "source"))
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    df = source.rows.withColumns(
        {
            "size": word_count,
            "origin": struct("source"),
            "ticket": xxhash64("doc_id", "text"),
        }
    )
    sizes_df = checkpoint(df.select("origin", "size", "ticket"))
    totals_df = checkpoint(
        sizes_df.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    targets_df = _allocate_targets(_assign_weights(totals_df, config.weights), config)
    seeds_df = checkpoint(
        _select_best_seeds(lookup_join(sizes_df, targets_df, ["origin"]), config)
    )
    plan_df = lookup_join(
        df, seeds_df, ["origin"], salt_by=["doc_id"], typical_rows=sizes_df
    )
    release_checkpoints(sizes_df, totals_df)
    return source.result(
        plan_df,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=_sample_copy_count(col("seed")),
    )


def mix_documents(documents: DataFrame, config: Mixture) -> DataFrame:
    """Return one row per document copy planned by ``plan_mix``, numbered from 1 in ``copy``."""
    source = OperatorInput(documents, ("doc_id", "text", "source"))
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    exploded_df = plan_mix(source.rows, config).withColumn(
        "copy", explode(copy_numbers)
    )
    return source.result(exploded_df, copy=col("copy"))


def _sample_copy_count(seed: Column) -> Column:
    """Compute a document's copy count by stochastically rounding its sampling rate."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    seeded_hash = xxhash64(seed.cast("long"), "ticket")
    uniform = shiftrightunsigned(seeded_hash, 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)
    return floor(rate) + (uniform < rate - floor(rate)).cast("long")


def _select_best_seeds(sizes_df: DataFrame, config: Mixture) -> DataFrame:
    """Select the ``seed`` that brings each source closest to its target, the smallest on ties."""
    group_cols = ("origin", "source_size", "target")
    seeds = sequence(lit(config.seed), lit(config.seed + config.trials - 1))
    sampled_words = F.sum(col("size") * _sample_copy_count(col("seed"))).alias("taken")
    trials_df = (
        sizes_df.withColumn("seed", explode(seeds))
        .groupBy(*group_cols, "seed")
        .agg(sampled_words)
    )
    sort_key = struct(F.abs(col("taken") - col("target")), "seed")
    return trials_df.groupBy(*group_cols).agg(min_by("seed", sort_key).alias("seed"))


def _assign_weights(totals_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return totals_df.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered_df = number_rows(totals_df, [asc_nulls_last("source")], "turn")
    weight_index = ((col("turn") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )


def _allocate_targets(sources_df: DataFrame, config: Mixture) -> DataFrame:
    """Allocate the word budget by weighted water-filling, until no more sources reach their cap."""
    weight = col("weight")
    cap = col("source_size") * float(config.max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, remaining_words, remaining_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") * config.volume
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            break
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped
    target = least(weight * words_per_weight, cap).alias("target")
    return sources_df.select(struct("source").alias("origin"), "source_size", target)

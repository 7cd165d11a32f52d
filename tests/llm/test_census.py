"""Tests for how much data each task holds while counting word windows across a corpus."""

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_documents, prose
from tests.rows import row_group_sizes, values
from wattmill.llm import census
from wattmill.llm.frames import OperatorInput
from wattmill.llm.words import Words


def test_two_round_count_bounds_row_group_size(spark, monkeypatch):
    monkeypatch.setattr(census, "_BLOCK_BYTES", 100)
    monkeypatch.setattr(census, "_MOST_SENDERS", 6)
    original_stage, batch_sizes = census.stage, []

    def stage_spy(df, **options):
        staged_df = original_stage(df, **options)
        batch_sizes.extend(row_group_sizes(staged_df) if "prints" in df.columns else [])
        return staged_df

    def hash_windows(texts):
        _, hashes = Words(texts).windows(30)
        return hashes, np.zeros(len(hashes), np.uint32)

    def get_window_counts(block, counts):
        return pa.table({"total": counts.of(hash_windows(block["text"])[0])[0]})

    monkeypatch.setattr(census, "stage", stage_spy)
    texts = [" ".join(prose(Random(seed), 30)) for seed in range(10)] * 3
    blocks = census.assign_blocks(
        OperatorInput(make_documents(spark, texts)).rows.coalesce(1)
    )
    assert (
        values(
            census.map_with_counts(
                blocks, hash_windows, get_window_counts, "total long"
            )
        )
        == [(3,)] * 30
    )
    assert max(batch_sizes) <= 6


def test_blocks_are_evenly_distributed_when_lane_and_task_counts_share_a_factor(spark):
    first_round = census._plan_first_round(blocks=24, tasks=4)
    assignments_df = first_round.dealt(spark.range(24), col("id"), lit(0)).count()
    assert values(assignments_df.groupBy("task").count()) == [
        (task, 6) for task in range(4)
    ]

"""Tests for peak worker memory usage during random forest training."""

import tracemalloc

import numpy as np
import pyarrow as pa

from riskweave.models import forest_training
from riskweave.models.tree_growth import Growth, GrowthConfig, record_dtype
from riskweave.models.trees import ForestParams

_WIDTH = 36


def _make_records(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    records = np.zeros(count, record_dtype(_WIDTH))
    records["id"], records["hash"] = np.arange(count), rng.integers(0, 1 << 16, count)
    records["codes"] = rng.integers(0, 5, (count, _WIDTH), np.uint8)
    records["label"] = rng.random(count) < records["codes"][:, 0] / 4
    records["fold"] = rng.integers(1, 6, count)
    return records


def _measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_partition_is_fully_read_in_bounded_chunks():
    block = _make_records(10_000)
    compressed = forest_training._compress_records(block)
    blocks = pa.record_batch(
        {"size": [len(block)] * 200, "records": [compressed] * 200}
    )
    chunk_sizes = []

    def read_partition() -> None:
        for records in forest_training._read([blocks], _WIDTH):
            assert records[-len(block) :].tobytes() == block.tobytes()
            chunk_sizes.append(len(records))

    assert _measure_peak_bytes(read_partition) < len(blocks) * block.nbytes / 5
    assert sum(chunk_sizes) == len(blocks) * len(block)


def test_growing_largest_branch_stays_within_memory_limit():
    growth = Growth.of_trees(
        GrowthConfig([ForestParams(8)], _WIDTH, levels=5, seed=0), np.arange(1)
    )
    assert (
        _measure_peak_bytes(
            lambda: growth.finish(_make_records(forest_training.ROWS_PER_BRANCH))
        )
        < 64 << 20
    )
    assert len(growth.tree) > 50

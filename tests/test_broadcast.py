"""Test the memory footprint of a broadcast model on a worker."""

import tracemalloc

import numpy as np
import pyarrow as pa

from riskweave.execution import broadcast_model


def test_worker_holds_single_copy_of_model_arrays(spark):
    model = np.arange(2_000_000).reshape(-1, 2)
    get_model = broadcast_model(spark, model)

    def measure_memory(batches):
        tracemalloc.start()
        total = get_model().sum()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return (
            pa.record_batch({"total": [total], "held": [allocated_bytes]})
            for _ in batches
        )

    [result] = (
        spark.range(1, numPartitions=1)
        .mapInArrow(measure_memory, "total long, held long")
        .collect()
    )
    assert result.total == model.sum()
    assert result.held < 1.2 * model.nbytes

"""Helpers for running jobs safely on a cluster: shared scratch storage and size checks."""

import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.errors import TooLargeError

MAX_BROADCAST_ROWS = 250_000
MAX_PARALLEL_JOBS = 8
# Number of partial sums merged at each node of the tree aggregation.
FAN_IN = 16
MIN_BYTES_PER_TASK = 128 << 10
MAX_TASKS = 100_000
_SMALL_TABLE_BYTES_PER_CORE = 8 << 20

T = TypeVar("T")
Sums = Sequence[np.ndarray]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every machine can reach.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskweave-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if not active_dir or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path in shared scratch storage."""
    return (
        output.rstrip("/")
        if output
        else f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def estimate_size_in_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame`` without scanning any data."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_small_table_parallelism(frame: DataFrame) -> int | None:
    """Return the task count for expensive work on a small table, or ``None`` for a large table.

    Spark sizes tasks by bytes, which leaves most cores idle on small, highly compressed inputs.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_in_bytes(frame)
    is_small = size_bytes < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    return min(size_bytes // MIN_BYTES_PER_TASK + 1, num_cores) if is_small else None


def compute_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return a partition count targeting ``rows_per_task`` rows each, with at least one per core."""
    return min(
        max(num_rows // rows_per_task, spark.sparkContext.defaultParallelism), MAX_TASKS
    )


def repartition_if_small(
    frame: DataFrame, derived_from: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table before expensive per-row work; return a large one unchanged.

    Join size estimates are unreliable, so pass ``derived_from`` to use the source table's size.
    """
    num_tasks = (
        get_small_table_parallelism(frame if derived_from is None else derived_from)
        or 1
    )
    return frame.repartition(num_tasks) if num_tasks > 1 else frame


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``frame``, raising ``TooLargeError`` if it has more than ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(
            f"Expected at most {limit:,} {description}, but found more."
        )
    return rows


def create_single_partition_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame, so fitted parameters are written as one file."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def can_broadcast(num_rows: int) -> bool:
    """Return whether a narrow table with ``num_rows`` rows is small enough to broadcast."""
    return num_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized ``frame`` if it is within the row limit."""
    return (
        F.broadcast(frame)
        if can_broadcast(frame.count() if num_rows is None else num_rows)
        else frame
    )


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model whose size has already been checked, and return a getter for tasks.

    Its arrays are read-only views of the broadcast bytes, so each worker holds only one copy.
    """
    pickle_buffers, cache = [], []
    pickled = cloudpickle.dumps(
        model, protocol=5, buffer_callback=pickle_buffers.append
    )
    broadcast = spark.sparkContext.broadcast(
        (pickled, [bytes(buf.raw()) for buf in pickle_buffers])
    )

    def get_model() -> T:
        if not cache:
            payload, buffers = broadcast.value
            cache.append(pickle.loads(payload, buffers=buffers))
        return cache[0]

    return get_model


def aggregate(
    frame: DataFrame, keys: Sequence[Column | str], /, **exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute the SQL aggregates in ``exprs``, aliased by keyword."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in exprs.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def sum_over_batches(
    frame: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sums]
) -> Sums:
    """Sum fixed-shape arrays, such as gradients, over all batches of a materialized ``frame``.

    Each task sums its own batches, and the partial sums are merged by tree aggregation. The result
    is empty if there are no rows.
    """

    def make_reducer(get_terms: Callable[[pa.RecordBatch], Iterable[Sums]]) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if total := _sum_arrays(
                term for batch in batches for term in get_terms(batch)
            ):
                yield pa.record_batch({"sums": [pickle.dumps(total)]})

        return sum_partition

    def deserialize(batch: pa.RecordBatch | pa.Table) -> Iterator[Sums]:
        return (pickle.loads(sums.as_py()) for sums in batch["sums"])

    sums_df = frame.mapInArrow(
        make_reducer(lambda batch: [batch_fn(batch)]), "sums binary"
    )
    num_tasks = frame.rdd.getNumPartitions()
    while num_tasks > FAN_IN:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        sums_df = sums_df.repartition(num_tasks).mapInArrow(
            make_reducer(deserialize), "sums binary"
        )
    return _sum_arrays(deserialize(sums_df.toArrow()))


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _sum_arrays(terms: Iterable[Sums]) -> Sums:
    total: Sums = ()
    for term in terms:
        total = (
            [left + right for left, right in zip(total, term)] if total else list(term)
        )
    return total

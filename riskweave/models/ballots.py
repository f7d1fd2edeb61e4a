"""Aggregate per-row ensemble votes across tasks.

Every tree votes on every row, so shuffling individual votes is too expensive. Instead, each task
packs its votes into one compressed record per *page*: a fixed range of the row ids assigned by
``monotonically_increasing_id``.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.execution import compute_num_partitions
from riskweave.operators.feature_set import to_arrow_lists

ROWS_PER_PAGE = 1 << 15
VOTE_PAGE_DDL = "page bigint, bytes bigint, votes binary"
VOTE_PAGE_SCHEMA = pa.schema(
    {"page": pa.int64(), "bytes": pa.int64(), "votes": pa.binary()}
)


def pack_votes(keys: Sequence[np.ndarray], votes: np.ndarray) -> pa.RecordBatch:
    """Pack per-row 64-bit ``votes`` into compressed pages. ``keys[0]`` must hold unique row ids."""
    order = keys[0].argsort(kind="stable")
    pages, starts = np.unique(keys[0][order] // ROWS_PER_PAGE, return_index=True)
    codec, sizes, payloads = pa.Codec("zstd"), [], []
    for row_indices in np.split(order, starts)[1:]:
        records = np.column_stack(
            [column.take(row_indices, axis=0) for column in (*keys, votes)]
        )
        sizes.append(records.nbytes)
        payloads.append(codec.compress(records.tobytes(), asbytes=True))
    return pa.record_batch([pages, sizes, payloads], schema=VOTE_PAGE_SCHEMA)


def sum_votes(
    pages: DataFrame, keys: Sequence[str], num_columns: int, num_rows: int
) -> DataFrame:
    """Return the ``keys`` and summed ``votes`` for each row that received votes.

    ``num_rows`` is an approximate row count, used to choose the number of partitions.
    """

    def sum_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((ROWS_PER_PAGE, len(keys) + num_columns), np.int64)
        has_votes = np.zeros(ROWS_PER_PAGE, bool)
        codec = pa.Codec("zstd")
        for size, payload in chain.from_iterable(
            zip(b["bytes"], b["votes"]) for b in batches
        ):
            decompressed = codec.decompress(payload.as_buffer(), size.as_py())
            records = np.frombuffer(decompressed, np.int64).reshape(-1, sums.shape[1])
            row_offsets = records[:, 0] % ROWS_PER_PAGE
            previous_sums = sums.take(row_offsets, axis=0)
            previous_sums[:, : len(keys)] = 0
            sums[row_offsets], has_votes[row_offsets] = previous_sums + records, True
        key_values, votes = np.hsplit(sums[has_votes], [len(keys)])
        yield pa.record_batch(
            [*key_values.T, to_arrow_lists(votes)], names=[*keys, "votes"]
        )

    schema = ", ".join([*(f"{key} bigint" for key in keys), "votes array<bigint>"])
    partitioned = pages.repartition(
        compute_num_partitions(pages.sparkSession, num_rows, ROWS_PER_PAGE), "page"
    )
    return partitioned.groupBy("page").applyInArrow(sum_page, schema)

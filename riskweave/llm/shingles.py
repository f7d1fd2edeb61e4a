"""Build document shingle sets and compute pairwise intersection sizes between blocks of sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from riskweave.llm.hashing import hash_shingles, hash_words
from riskweave.llm.ragged import Ragged, rebatch_by_bytes


def build_shingle_sets(
    texts: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size``, ``digest`` and 64-bit ``shingles``.

    ``shingles`` includes only hashes in the lowest ``sample_fraction`` of the hash range.
    ``size`` and ``digest`` cover the full set.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches):
            text_bytes = Ragged.of_bytes(block["text"])
            lowercased = Ragged(
                np.frombuffer(text_bytes.values.tobytes().lower(), np.uint8),
                text_bytes.bounds,
            )
            sets = _distinct(hash_shingles(hash_words(lowercased), width))
            sampled = sets.where(sets.values <= max_hash)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "size": sets.lengths,
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, sets.rows()), pa.binary()
                    ),
                    "shingles": Ragged(
                        sampled.values.view(np.int64), sampled.bounds
                    ).to_lists(),
                }
            )

    return texts.mapInArrow(
        shingle_partition, "doc_id long, size long, digest binary, shingles array<long>"
    )


def intersection_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes between rows of ``left`` and ``right``. Rows are sets."""
    common = np.intersect1d(
        _distinct_values(left), _distinct_values(right), assume_unique=True
    )
    if len(common) == 0 or len(left) == len(right) == 1:
        return np.full((len(left), len(right)), len(common))

    def to_indicator_matrix(sets: np.ndarray) -> np.ndarray:
        columns = np.searchsorted(common, sets).clip(max=len(common) - 1)
        is_common = common[columns] == sets
        matrix = np.zeros((len(sets), len(common)))
        matrix[is_common.nonzero()[0], columns[is_common]] = 1
        return matrix

    return (to_indicator_matrix(left) @ to_indicator_matrix(right).T).astype(np.int64)


def _distinct_values(sets: np.ndarray) -> np.ndarray:
    return sets[0] if len(sets) == 1 else np.unique(sets)


def _distinct(hashes: Ragged) -> Ragged:
    for row in hashes.rows():
        row.sort()
    is_first = np.ones(len(hashes.values) + 1, bool)
    is_first[1:-1] = hashes.values[1:] != hashes.values[:-1]
    is_first[hashes.bounds] = True
    return hashes.where(is_first[:-1])

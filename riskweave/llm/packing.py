"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Following Csirik and Johnson (2001), each piece goes to the fullest open sequence that can fit it,
and the fullest sequence is closed when the limit on open sequences would be exceeded. Each task
packs the documents it encodes, so tokens are never shuffled and task memory is independent of
corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.corpus import select_texts
from riskweave.llm.encoding import make_document_encoder
from riskweave.llm.ragged import Ragged, coalesce_batches, ragged_arange

_PACKED_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_SEQUENCE_BITS = 33


class OpenBins:
    """A pool of at most ``max_open`` open bins, indexed by free space.

    Bit ``n`` of the index bitset is set when at least one bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, max_open: int, first_bin_id: int = 0):
        self._capacity = capacity
        self._limit = max_open
        self._next_number = first_bin_id
        self._free_sizes = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and the offset within it."""
        if candidate_mask := self._free_sizes >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._next_number
            self._next_number += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if self.count == self._limit:
            self._take(_lowest_set_bit(self._free_sizes))
        self._bins_with[free_space].append(bin_id)
        self._free_sizes |= 1 << free_space
        self.count += 1

    def _take(self, free_space: int) -> int:
        bin_ids = self._bins_with[free_space]
        if len(bin_ids) == 1:
            self._free_sizes ^= 1 << free_space
        self.count -= 1
        return bin_ids.pop()


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    open_bins: int = 2048,
    lookahead: int = 4096,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack every row of ``documents``, returning one row per piece.

    ``eos_token_id`` is appended to each document, so null or empty text yields one token. Only
    documents longer than ``capacity`` are split. Duplicate rows are packed separately, and rows
    with a null ``doc_id`` are kept. Pieces are packed in batches of about ``lookahead``, longest
    first with ties broken by ``doc_id``. Other columns are ignored, and empty input returns no rows.

    Columns: ``doc_id``, ``piece`` (zero-based), ``start`` (in the document), ``length``, ``ids``
    (little-endian 32-bit), ``sequence_id`` and ``offset`` (in the sequence, without gaps).
    """
    if min(capacity, open_bins) < 1:
        raise ValueError(
            "Packing needs a capacity and a number of open bins of at least 1."
        )
    encode = make_document_encoder(documents.sparkSession, tokenizer, eos_token_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(
            capacity, open_bins, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        blocks = (
            _split_into_pieces(doc_ids, token_ids, capacity)
            for doc_ids, token_ids in encode(batches)
        )
        for pieces in coalesce_batches(lookahead, blocks):
            lengths = pieces["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(order), 2), np.int64)
            placements[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            pieces = pieces.append_column("sequence_id", pa.array(placements[:, 0]))
            yield pieces.append_column("offset", pa.array(placements[:, 1]))

    # Sort for determinism: a retried task may receive its rows in a different order.
    return (
        select_texts(documents)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PACKED_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int
) -> pa.RecordBatch:
    piece_indices = ragged_arange(0, -(-token_ids.lengths // capacity))
    doc_indices = piece_indices.row_numbers()
    starts = piece_indices.values * capacity
    pieces = Ragged(
        token_ids.values,
        np.append(token_ids.bounds[doc_indices] + starts, len(token_ids.values)),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.values.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids": pieces.to_binary().cast(pa.binary()),
        }
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

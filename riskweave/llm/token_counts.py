"""Compute exact token counts with a compiled transducer, without materializing tokens.

Texts are split into fixed-size chunks, and all chunks in a block are processed together with one
table lookup per byte. Each chunk maps an entry state to an exit state and a token count. These maps
compose associatively, so a prefix scan gives each text's count in a logarithmic number of steps,
for texts of any length (Mytkowicz et al., 2014). No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.corpus import cache_per_worker, select_texts
from riskweave.llm.hashing import GOLDEN_GAMMA
from riskweave.llm.ragged import Ragged, rebatch_by_bytes, ragged_arange
from riskweave.llm.transducer import END, TokenCounter

BLOCK_BYTES = 4 << 20
CHUNK_BYTES = 256
# The transducer resets at each pre-token boundary, so a short lookback usually predicts its state.
LOOKBACK_BYTES = 24
MAX_STATES = 250_000
_SLOT_BITS = 22
_SYMBOL_BITS = 9
_COUNT_BITS = 16
_COUNT_BIAS = 1 << _COUNT_BITS - 1


class CompiledCounter:
    """A lazily compiled ``TokenCounter`` transition table, with a count delta per transition.

    The full table would have billions of entries, but a corpus uses few of them. Transitions are
    compiled on first use, and the cache is cleared once it exceeds ``MAX_STATES`` states.
    """

    def __init__(self, tokenizer_json: str):
        self._machine = TokenCounter(tokenizer_json)
        self._clear()

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._states) > MAX_STATES:
            self._clear()
        symbols = np.insert(texts.values.astype(np.int16), texts.bounds[1:], END)
        inputs = Ragged.of_lengths(symbols, texts.lengths + 1)
        chunks = ragged_arange(
            inputs.bounds[:-1], -(-inputs.lengths // CHUNK_BYTES), CHUNK_BYTES
        )
        successor, counts = self._chunk_maps(symbols, chunks)
        return compose_transitions(successor, counts)[chunks.bounds[:-1]]

    def _chunk_maps(
        self, symbols: np.ndarray, chunks: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's transition for every possible exit state of the previous chunk.

        Each entry holds the index of its successor in the next chunk (or -1) and a token count.
        Entry ``i`` is chunk ``i`` run from its predicted state; other states are appended after.
        """
        starts = chunks.values
        lengths = np.diff(starts, append=len(symbols))
        lookback = np.minimum(
            starts - starts[chunks.bounds[:-1]].repeat(chunks.lengths), LOOKBACK_BYTES
        )
        predicted, _ = self._run(
            symbols, starts - lookback, lookback, np.zeros_like(starts)
        )
        is_last = symbols[starts + lengths - 1] == END

        mispredictions: dict[tuple[int, int], int] = {}
        successors, counts = [], []
        chunk, state = np.arange(len(starts)), predicted
        while len(chunk):
            state, chunk_counts = self._run(
                symbols, starts[chunk], lengths[chunk], state
            )
            successor = np.where(is_last[chunk], -1, chunk + 1)
            num_processed = len(mispredictions)
            for entry in np.flatnonzero(
                (successor >= 0) & (state != predicted[successor])
            ):
                key = int(successor[entry]), int(state[entry])
                successor[entry] = mispredictions.setdefault(
                    key, len(starts) + len(mispredictions)
                )
            successors.append(successor)
            counts.append(chunk_counts)
            chunk, state = (
                np.array(list(mispredictions)[num_processed:], np.int64)
                .reshape(-1, 2)
                .T
            )
        return np.concatenate(successors), np.concatenate(counts)

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all spans in lockstep from ``states``; return their final states and token counts."""
        order = np.argsort(-lengths, kind="stable")
        positions = starts[order]
        states = states[order]
        counts = -_COUNT_BIAS * lengths[order]
        for num_active in np.searchsorted(-lengths[order], -np.arange(lengths.max())):
            cells = self._cells(
                states[:num_active] << _SYMBOL_BITS | symbols[positions[:num_active]]
            )
            states[:num_active] = cells >> _COUNT_BITS
            counts[:num_active] += cells & (1 << _COUNT_BITS) - 1
            positions += 1
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Look up the packed next state and count per (state, symbol) key, compiling on a miss."""
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _SLOT_BITS).view(np.int64)
        cached_keys, cells = self._table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            missing_keys = keys[misses].tolist()
            compiled = {key: self._compile(key) for key in set(missing_keys)}
            cells[misses] = [compiled[key] for key in missing_keys]
            self._table[slots[misses]] = np.column_stack([missing_keys, cells[misses]])
        return cells

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        state, count = self._machine.step(self._states[state_id], symbol)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id << _COUNT_BITS | count + _COUNT_BIAS

    def _clear(self) -> None:
        self._states, self._numbers = [TokenCounter.START], {TokenCounter.START: 0}
        self._table = np.full((1 << _SLOT_BITS, 2), -1, np.int64)


def compose_transitions(successor: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``counts`` along each entry's successor chain using pointer jumping."""
    successor = successor.copy()
    counts = counts.copy()
    while len(active := np.flatnonzero(successor >= 0)):
        next_entries = successor[active]
        counts[active] += counts[next_entries]
        successor[active] = successor[next_entries]
    return counts


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, including duplicates.

    ``tokenizer`` is the JSON definition of a byte-level BPE. Counts match the ``tokenizers``
    library with ``add_special_tokens=False``; a special token that appears in the text counts as
    one token. Null texts have zero bytes and tokens, and rows with a null ``doc_id`` are kept.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    get_counter = cache_per_worker(
        documents.sparkSession, lambda: CompiledCounter(tokenizer)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            texts = Ragged.of_bytes(block["text"])
            counts = {"n_bytes": texts.lengths, "n_tokens": get_counter().count(texts)}
            yield pa.record_batch({"doc_id": block["doc_id"], **counts})

    return select_texts(documents).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )

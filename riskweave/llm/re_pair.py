"""Re-Pair compression (Larsson and Moffat, 1999) for one shard of token ids.

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass
replaces all pairs whose frequency is close to the maximum, so a shard needs only a few passes
instead of one per rule.
"""

from dataclasses import dataclass

import numpy as np

from riskweave.llm.hashing import GOLDEN_GAMMA, mix64
from riskweave.llm.ragged import Ragged, lengths_to_offsets

# Storing a rule costs as much as four symbols, so replacing rarer pairs saves no space.
MIN_COUNT = 5
# Each pass selects pairs whose count is at least the maximum count divided by this factor.
COUNT_SPREAD = 16
# Stop when frequent pairs account for no more than this fraction of the sequence.
MIN_GAIN = 0.02
_SLOT_BITS = 17


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols. The lowest symbols map to the ids in ``terminals``.

    Each remaining symbol is a nonterminal, defined by a row of ``rules`` that holds two earlier
    symbols. ``expansion_lengths`` gives the number of token ids each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used).astype("<u4")
        dtype = symbol_dtype(len(terminals))
        sequence = (np.cumsum(is_used) - 1).astype(dtype)[ids]
        rules = np.zeros((0, 2), dtype)
        lengths = np.ones(len(terminals), "<u4")
        threshold = len(sequence)
        while num_free_symbols := np.iinfo(dtype).max + 1 - len(lengths):
            pairs = _adjacent_pairs(sequence)
            frequent_pairs, counts = _find_frequent_pairs(pairs)
            if counts.sum() <= MIN_GAIN * len(sequence):
                break
            threshold = min(threshold, counts[0]) / COUNT_SPREAD
            selected = frequent_pairs[counts >= threshold][:num_free_symbols]
            sequence, replaced = _replace(sequence, pairs, selected, len(lengths))
            new_rules = replaced.view(dtype).reshape(-1, 2)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype="<u4")]
            )
        return cls(terminals, rules, lengths[len(terminals) :], sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only overlapping symbols."""
        lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.expansion_lengths]
        )
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        first_index = np.searchsorted(offsets, start, "right") - 1
        symbols = self.sequence[first_index : np.searchsorted(offsets, stop)].astype(
            np.int64
        )
        is_needed = np.bincount(symbols) > 0
        expansions = self._expansions(np.flatnonzero(is_needed), lengths)
        ids = expansions.take((np.cumsum(is_needed) - 1)[symbols]).values
        return ids[start - offsets[first_index] :][: max(stop - start, 0)]

    def _expansions(self, symbols: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Expand all ``symbols`` to token ids together, one grammar level at a time."""
        offsets = lengths_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], self.terminals.dtype)
        positions = offsets[:-1]
        while len(symbols):
            is_rule = symbols >= len(self.terminals)
            ids[positions[~is_rule]] = self.terminals[symbols[~is_rule]]
            left, right = self.rules[symbols[is_rule] - len(self.terminals)].T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[is_rule], positions[is_rule] + lengths[left]]
            )
        return Ragged(ids, offsets)


def symbol_dtype(num_terminals: int) -> np.dtype:
    """Return uint16 if at least a quarter of its range remains for rules, otherwise uint32."""
    return np.dtype("<u2" if num_terminals <= 3 << 14 else "<u4")


def _adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one double-width integer."""
    width = sequence.itemsize
    count = max(len(sequence) - 1, 0)
    return np.ndarray(count, f"<u{2 * width}", sequence, strides=(width,)).copy()


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs seen at least ``MIN_COUNT`` times and their counts, most frequent first.

    Ties are broken by hash so that many pairs in a repeated passage outrank their neighbours.
    """
    sorted_pairs, lag = np.sort(pairs), MIN_COUNT - 1
    repeats = sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag])
    run_starts = np.flatnonzero(np.diff(repeats, prepend=~repeats[:1]) != 0)
    frequent_pairs = repeats[run_starts]
    counts = np.diff(run_starts, append=len(repeats)) + lag
    order = np.argsort((mix64(frequent_pairs) >> 32).view(np.int64) - (counts << 32))
    return frequent_pairs[order], counts[order]


def _replace(
    sequence: np.ndarray, pairs: np.ndarray, selected: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace ``selected`` pairs with new symbols; return the new sequence and the replaced pairs.

    When two pairs overlap, the more frequent takes priority. Runs of one symbol pair left to right.
    """
    positions, ranks = _find_pair_occurrences(pairs, selected)
    overlaps = np.diff(positions) == 1
    rank_diffs = np.diff(ranks)
    is_skipped = np.zeros(len(positions), bool)
    is_skipped[1:] = overlaps & (rank_diffs > 0)
    is_skipped[:-1] |= overlaps & (rank_diffs < 0)
    in_run = np.flatnonzero(overlaps & (rank_diffs == 0)) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(in_run, prepend=-1) > 1, in_run, 0)
    )
    is_skipped[in_run[(in_run - run_start) % 2 == 0]] = True

    to_replace = np.flatnonzero(~is_skipped)
    positions = positions[to_replace]
    ranks = ranks[to_replace]
    is_used = np.bincount(ranks, minlength=len(selected)) > 0
    new_sequence = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    new_sequence[positions] = (first_symbol + np.cumsum(is_used) - 1)[ranks]
    keep_mask[positions + 1] = False
    return new_sequence.compress(keep_mask), selected[is_used]


def _find_pair_occurrences(
    pairs: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each occurrence of a selected pair and its index in ``selected``.

    On a hash collision, the lower-priority pair is deferred to a later pass.
    """
    bits = 8 * pairs.itemsize
    multiplier = (GOLDEN_GAMMA >> (64 - bits)).astype(pairs.dtype)

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys * multiplier >> (bits - _SLOT_BITS)).astype(np.intp)

    occupied_slots, first_ranks = np.unique(hash_to_slots(selected), return_index=True)
    rank_by_slot = np.zeros(1 << _SLOT_BITS, np.int32)
    rank_by_slot[occupied_slots] = first_ranks
    pair_slots = hash_to_slots(pairs)
    positions = np.flatnonzero(selected[rank_by_slot].take(pair_slots) == pairs)
    return positions, rank_by_slot.take(pair_slots[positions])

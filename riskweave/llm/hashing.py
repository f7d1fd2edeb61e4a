"""64-bit hashes of the words, lines and word shingles in a batch of texts."""

import numpy as np

from riskweave.llm.ragged import Ragged, ragged_arange

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def is_word_byte(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x09-0x0D or 0x20)."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``content[start:end]`` span in 8-byte chunks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    offsets = ragged_arange(starts, (ends - starts + 7) >> 3, step=8)
    remaining = np.repeat(ends, offsets.lengths) - offsets.values
    chunks = uint64_view[offsets.values] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return offsets.sums(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA), np.uint64
    )


def runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of runs of True in ``mask``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), ends


def hash_words(texts: Ragged) -> Ragged:
    """Hash the whitespace-delimited words of each text, preserving their order."""
    starts, ends = runs(texts, is_word_byte(texts.values))
    return Ragged(hash_spans(texts.values, starts.values, ends), starts.bounds)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words. A shorter, non-empty text yields one shingle."""
    padding, lengths = width - 1, words.lengths
    starts = words.bounds[:-1] + padding * np.arange(len(words))
    padded = np.zeros(len(words.values) + padding * (len(words) + 1), np.uint64)
    padded[ragged_arange(starts, lengths).values] = words.values
    window_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + len(window_hashes)]
    offsets = ragged_arange(starts, np.maximum(lengths - padding, lengths > 0))
    return Ragged(mix64(window_hashes[offsets.values]), offsets.bounds)

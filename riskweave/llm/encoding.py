"""Tokenization with the ``tokenizers`` library, using a per-worker cache of distinct words.

A pre-tokenizer never lets a token span certain boundaries, such as the one before a space followed
by a letter. Texts are split at these boundaries, and the token ids of each segment are cached.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskweave.llm.corpus import cache_per_worker
from riskweave.llm.hashing import hash_spans
from riskweave.llm.ragged import Ragged, block_spans, rebatch_by_bytes

ID_TYPE = "<u4"
BLOCK_BYTES = 3 << 20
MAX_REMEMBERED_BYTES = 16 << 20
_SLOT_BITS = 23
_BYTES_PER_CALL = 2 << 10

# Two adjacent bytes allow a split if the first has a role flag and the second has flag * _SECOND.
_GAP_AND_WORD, _LETTER_AND_MARK, _SECOND = 1, 2, 4

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = "It's a  test, of\n\nthe cuts:\tone. Two  \n 3.14 été\nend!? x"


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._roles = _build_byte_role_table(
            [token.content.encode() for token in added_tokens]
        )
        self._is_edge, self._edge_is_last = _find_word_boundary_tokens(self._tokenizer)
        self._forget()
        if (
            self.encode(pa.array([_PROBE_TEXT])).values.tolist()
            != self._ids_of([_PROBE_TEXT])[0]
        ):
            # Splitting changes this tokenizer's output, so fall back to encoding each text whole.
            self._roles, self._is_edge = bytes(256), np.zeros_like(self._is_edge)
            self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Nulls are treated as empty strings."""
        text_bytes = Ragged.of_bytes(texts)
        split_offsets = self._cuts(text_bytes)
        words = Ragged(text_bytes.values, split_offsets).to_binary().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(split_offsets, text_bytes.bounds)]
        )

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        roles = np.frombuffer(
            text_bytes.values.tobytes().translate(self._roles), np.uint8
        )
        matches = roles[:-1] & roles[1:] // _SECOND
        is_split = np.zeros(len(roles) + 1, bool)
        is_split[:-2] = matches == _GAP_AND_WORD
        is_split[text_bytes.bounds - 1] = False
        is_split[1:-1] |= matches == _LETTER_AND_MARK
        is_split[text_bytes.bounds] = True
        return np.flatnonzero(is_split)

    def _recall(self, words: pa.Array) -> Ragged:
        """Look up ids for distinct ``words``, encoding cache misses. Hash hits are byte-checked."""
        if self._words.nbytes > MAX_REMEMBERED_BYTES + 8 * len(self._words):
            self._forget()
        word_bytes = Ragged.of_bytes(words)
        hashes = hash_spans(
            word_bytes.values, word_bytes.bounds[:-1], word_bytes.bounds[1:]
        )
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._entry_at[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        texts = words.view(pa.large_string())
        is_alpha = np.array(
            pc.match_substring_regex(texts.take(misses), r"^ \pL+$"), bool
        )
        alpha = texts.take(misses[is_alpha])
        others = texts.take(misses[~is_alpha])
        encoded = [
            self._encode_joined(alpha[span])
            for span in block_spans(alpha, _BYTES_PER_CALL)
        ]
        encoded += [
            self._encode_each(others[span])
            for span in block_spans(others, _BYTES_PER_CALL)
        ]

        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        self._entry_at[slots[misses]] = entries[misses] = len(self._words) + np.arange(
            len(misses)
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = Ragged.concatenate([self._ids, *encoded])
        return self._ids.take(entries)

    def _encode_joined(self, words: pa.Array) -> Ragged:
        """Encode alphabetic words as one string (twice as fast), then split the ids by word."""
        text = Ragged.of_bytes(words).values.tobytes().decode()
        ids = np.array(self._ids_of([text])[0], ID_TYPE)
        bounds = np.flatnonzero(self._is_edge[ids])
        if len(bounds) != len(words):
            return self._encode_each(words)
        return Ragged(
            ids, np.r_[0, bounds + 1] if self._edge_is_last else np.r_[bounds, len(ids)]
        )

    def _encode_each(self, words: pa.Array) -> Ragged:
        id_lists = self._ids_of(words.to_pylist())
        return Ragged.of_lengths(
            np.fromiter(chain(*id_lists), ID_TYPE), list(map(len, id_lists))
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _forget(self) -> None:
        """Reset the cache to the empty-word sentinel, which all unused slots point to."""
        self._entry_at = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([b""], pa.large_binary())
        self._ids = Ragged.of_lengths(np.zeros(0, ID_TYPE), [0])


DocumentEncoder = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[pa.Array, Ragged]]
]


def make_document_encoder(
    spark: SparkSession, tokenizer_json: str, eos_id: int
) -> DocumentEncoder:
    """Return a task function yielding ``doc_id`` and ``eos_id``-terminated token ids per block."""
    get_encoder = cache_per_worker(
        spark, lambda: _build_single_threaded_encoder(tokenizer_json)
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Ragged]]:
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            ids = get_encoder().encode(block["text"])
            ids_with_eos = np.insert(ids.values, ids.bounds[1:], eos_id)
            yield block["doc_id"], Ragged.of_lengths(ids_with_eos, ids.lengths + 1)

    return encode


def _build_single_threaded_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder with tokenizer parallelism disabled, since each task has only one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)


def _find_word_boundary_tokens(tokenizer: Tokenizer) -> tuple[np.ndarray, bool]:
    """Return a mask of word-boundary token ids, and whether they end rather than start a word."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, token_id in vocabulary.items():
        mask[token_id] = (
            token.endswith(suffix) if suffix else token.startswith(_BYTE_LEVEL_SPACE)
        )
    return mask, bool(suffix)


def _build_byte_role_table(added_tokens: list[bytes]) -> bytes:
    """Map bytes to role flags, preventing splits in an added token or the whitespace before it."""
    token_bytes = set(b"".join(added_tokens))
    first_bytes = {token[0] for token in added_tokens}
    role_bytes = {
        _GAP_AND_WORD: set(b" \n") - token_bytes,
        _GAP_AND_WORD * _SECOND: set(range(0x21, 256))
        - {*_SPACE_LEAD_BYTES, *first_bytes},
        _LETTER_AND_MARK: set(string.ascii_letters.encode()),
        _LETTER_AND_MARK * _SECOND: set(string.punctuation.encode())
        - {*b"'_", *token_bytes},
    }
    return bytes(
        sum(role for role in role_bytes if byte in role_bytes[role])
        for byte in range(256)
    )

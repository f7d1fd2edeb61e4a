"""Deterministic finite-state transducers for counting byte-level BPE tokens.

``PreTokenizer`` splits a byte stream into pre-tokens and special tokens. ``BpeMerger`` reads one
pre-token and emits a token count delta per byte. Both have bounded lookback and lookahead, so they
have finitely many states, as does their composition, ``TokenCounter``.
"""

import json
from collections.abc import Iterator
from enum import Enum

from tokenizers import pre_tokenizers

# End-of-text sentinel that follows the last byte of each text.
END = 256

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NO_MERGE_RANK = float("inf")


class SplitMarker(Enum):
    """Markers that the pre-tokenizer emits alongside bytes."""

    BOUNDARY = 0
    SPECIAL_TOKEN = 1


class PreTokenizer:
    """Splits bytes into contractions and runs of letters, digits, punctuation or whitespace.

    The state holds the character class of the current run, pending characters that need more
    lookahead, and buffered bytes of an incomplete character or possible special token.
    """

    State = tuple[str, str, bytes]
    START: State = ("", "", b"")

    def __init__(self, special_tokens: list[bytes]):
        self._special = set(special_tokens)
        self._openings = {
            token[:n] for token in special_tokens for n in range(1, len(token))
        }
        if self._special & self._openings:
            raise ValueError("A special token must not be the beginning of another.")
        self._kinds: dict[str, str] = {}
        self._pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def step(self, state: State, symbol: int) -> tuple[State, list[int | SplitMarker]]:
        run_class, pending, buffer = state
        is_end, emitted = symbol == END, []
        buffer += b"" if is_end else bytes([symbol])
        while buffer and (is_end or buffer not in self._openings):
            if special_token := next(filter(buffer.startswith, self._special), None):
                run_class, pending = self._release(run_class, pending, True, emitted)
                emitted.append(SplitMarker.SPECIAL_TOKEN)
                buffer = buffer[len(special_token) :]
                continue
            width = 1 + (buffer[0] >= 0xC0) + (buffer[0] >= 0xE0) + (buffer[0] >= 0xF0)
            if len(buffer) < width:
                break
            pending = pending + buffer[:width].decode(errors="replace")
            buffer = buffer[width:]
        run_class, pending = self._release(run_class, pending, is_end, emitted)
        return (run_class, pending, b"" if is_end else buffer), emitted

    def _release(
        self, run_class: str, pending: str, is_end: bool, emitted: list
    ) -> tuple[str, str]:
        """Emit pending characters that can be assigned to a pre-token without more lookahead."""
        while pending:
            consumed = pending[0]
            char_class = self._kind(pending[0])
            if run_class and char_class != run_class:
                emitted.append(SplitMarker.BOUNDARY)
                run_class = ""
            if char_class == " ":
                if len(pending) == 1 and not is_end:
                    break
                if len(pending) > 1 and self._kind(pending[1]) != " ":
                    # Split off the run's last whitespace; a plain space joins the next pre-token.
                    emitted.append(SplitMarker.BOUNDARY)
                    char_class = self._kind(pending[1]) if consumed == " " else ""
            elif consumed == "'" and not run_class:
                if contraction := next(filter(pending.startswith, _CONTRACTIONS), None):
                    consumed, char_class = contraction, ""
                elif not is_end and any(
                    suffix.startswith(pending) for suffix in _CONTRACTIONS
                ):
                    break
            emitted.extend(consumed.encode())
            if not char_class:
                emitted.append(SplitMarker.BOUNDARY)
            run_class, pending = char_class, pending[len(consumed) :]
        if is_end:
            emitted.append(SplitMarker.BOUNDARY)
        return "" if is_end else run_class, pending

    def _kind(self, character: str) -> str:
        """Return a representative character for the class of ``character``.

        Delegates to ``tokenizers`` so that classification matches its Unicode tables.
        """
        if character not in self._kinds:
            split = self._pre_tokenizer.pre_tokenize_str
            matches = (probe for probe in "a0!" if len(split(probe + character)) == 1)
            self._kinds[character] = next(matches, " ")
        return self._kinds[character]


class BpeMerger:
    """Applies BPE merges incrementally within a pre-token, one byte at a time.

    Removing the last token of an encoding leaves the encoding of the remaining prefix. The state
    holds the longest input suffix that is a proper prefix of a token and, for each of its bytes,
    the last token and the count delta at that position.
    """

    State = tuple[bytes, tuple[tuple[bytes, int], ...]]
    START: State = (b"", ())

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        # Map each merged token to its merge rank and the length of its right part.
        self._made = {
            left + right: (rank, len(right))
            for rank, (left, right) in enumerate(merges)
        }
        if len(self._made) < len(merges) or any(
            len(part) > 1 and self._made.get(part, (_NO_MERGE_RANK,))[0] >= rank
            for rank, parts in enumerate(merges)
            for part in parts
        ):
            raise ValueError(
                "Every merge must make a new token from tokens of earlier merges."
            )
        self._openings = {
            token[:n] for token in self._made for n in range(1, len(token))
        }

    def step(self, state: State, byte: int) -> tuple[State, int]:
        window, history = state
        token = bytes([byte])
        window += token
        while len(token) <= len(history) and (
            merged := self._grow(history[-len(token)][0], token)
        ):
            token = merged
        delta = 1 - sum(d for _, d in history[len(window) - len(token) :])
        while window and window not in self._openings:
            window = window[1:]
        history = (*history, (token, delta))
        if len(window) < len(history):
            window_history = history[len(history) - len(window) :]
            history = tuple(
                (self._clip(t, n), d) for n, (t, d) in enumerate(window_history, 1)
            )
        return (window, history), delta

    def _grow(self, previous_token: bytes, token: bytes) -> bytes | None:
        """Return the earliest merge of a suffix of ``previous_token`` with ``token``, if any.

        The merge must apply before that suffix is merged into the next longer suffix.
        """
        merged, rank_limit = None, _NO_MERGE_RANK
        for suffix in self._ends(previous_token):
            rank, right_length = self._made.get(suffix + token, (_NO_MERGE_RANK, 0))
            if right_length == len(token) and rank < rank_limit:
                merged = suffix + token
            rank_limit = self._made[suffix][0] if len(suffix) > 1 else 0
        return merged

    def _clip(self, token: bytes, window_size: int) -> bytes:
        """Trim ``token`` to its shortest suffix token longer than ``window_size`` bytes, if any.

        The dropped prefix cannot affect later merges.
        """
        if len(token) <= window_size:
            return token
        return [suffix for suffix in self._ends(token) if len(suffix) > window_size][-1]

    def _ends(self, token: bytes) -> Iterator[bytes]:
        """Yield ``token`` and each successive right child in its merge tree."""
        yield token
        while len(token) > 1:
            token = token[-self._made[token][1] :]
            yield token


class TokenCounter:
    """Consumes a text's bytes followed by ``END``, emitting deltas that sum to its token count.

    A delta is negative when a byte causes earlier tokens to merge.
    """

    State = tuple[PreTokenizer.State, BpeMerger.State]
    START: State = (PreTokenizer.START, BpeMerger.START)

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        if not _is_plain_byte_level_bpe(tokenizer):
            raise ValueError(
                "Only byte-level BPE without normalisation can be compiled."
            )
        self._splitter = PreTokenizer(
            [t["content"].encode() for t in tokenizer["added_tokens"]]
        )
        byte_map = _unicode_to_bytes()
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        self._merger = BpeMerger(
            [
                tuple(part.translate(byte_map).encode("latin-1") for part in pair)
                for pair in pairs
            ]
        )

    def step(self, state: State, symbol: int) -> tuple[State, int]:
        pre_tokenizer_state, emitted = self._splitter.step(state[0], symbol)
        merger_state, count = state[1], 0
        for item in emitted:
            if isinstance(item, SplitMarker):
                merger_state = BpeMerger.START
                delta = item is SplitMarker.SPECIAL_TOKEN
            else:
                merger_state, delta = self._merger.step(merger_state, item)
            count += delta
        return (pre_tokenizer_state, merger_state), count


def _is_plain_byte_level_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, options))
        and not any(
            token[flag] for token in tokenizer["added_tokens"] for flag in token_flags
        )
        and all(chr(code_point) in model["vocab"] for code_point in _unicode_to_bytes())
    )


def _unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary code points to bytes.

    Printable bytes represent themselves; the rest use code points starting at 256.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))

"""Test token encoding, counting, packing and storage against the ``tokenizers`` library."""

import json
import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm import queries
from riskweave.llm.encoding import Encoder
from riskweave.llm.packing import OpenBins, assemble_sequences, pack_documents
from riskweave.llm.ragged import Ragged
from riskweave.llm.re_pair import Grammar
from riskweave.llm.token_counts import CompiledCounter, count_tokens
from riskweave.llm.token_shards import TokenStore
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_fuzz_texts,
)


def _ids(tokenizer_json: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def _token_ids_with_eos(tokenizer_json: str, rows: list[dict]) -> list[list[int]]:
    return [ids + [0] for ids in _ids(tokenizer_json, [row["text"] for row in rows])]


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("tokenizer", ["byte_bpe", "word_bpe"])
def test_cached_word_encoding_matches_full_text_encoding(
    request, monkeypatch, tokenizer
):
    monkeypatch.setattr("riskweave.llm.encoding.MAX_REMEMBERED_BYTES", 100_000)
    monkeypatch.setattr("riskweave.llm.encoding._SLOT_BITS", 10)
    tokenizer_json = request.getfixturevalue(tokenizer)
    encoder = Encoder(tokenizer_json)
    texts = generate_fuzz_texts(4000) + EDGE_CASE_TEXTS
    for batch in (texts[:500], texts[:900], [None], texts, texts[::2]):
        actual = encoder.encode(pa.array(batch, "string"))
        assert actual.to_lists().to_pylist() == _ids(tokenizer_json, batch)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(byte_bpe):
    config = json.loads(byte_bpe)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    texts = generate_fuzz_texts(200)
    actual = Encoder(tokenizer_json).encode(pa.array(texts))
    assert actual.to_lists().to_pylist() == _ids(tokenizer_json, texts)


@pytest.mark.parametrize(("chunk", "lookback"), [(256, 24), (5, 0)])
def test_chunked_token_counts_match_reference_tokenizer(
    byte_bpe, monkeypatch, chunk, lookback
):
    monkeypatch.setattr("riskweave.llm.token_counts.CHUNK_BYTES", chunk)
    monkeypatch.setattr("riskweave.llm.token_counts.LOOKBACK_BYTES", lookback)
    monkeypatch.setattr("riskweave.llm.token_counts.MAX_STATES", 100)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(byte_bpe)
    unspaced_texts = [
        tokenizer.decode(rng.choices(range(50_257), k=12)).replace(" ", "")
        for _ in range(800)
    ]
    unicode_texts = [
        "a".join(map(chr, range(start, start + 90, 9)))
        for start in range(0, 0xD700, 90)
    ]
    repetitive_texts = [
        unit * length
        for unit in ("a", " ", "=", "ab", "\n", "0")
        for length in (63, 700, 1025)
    ]
    counter = CompiledCounter(byte_bpe)
    for texts in (
        generate_fuzz_texts(3000),
        unspaced_texts,
        unicode_texts,
        repetitive_texts,
        [None, ""],
    ):
        actual = counter.count(Ragged.of_bytes(pa.array(texts)))
        assert actual.tolist() == list(map(len, _ids(byte_bpe, texts)))


def test_compiled_counter_requires_byte_level_tokenizer(word_bpe):
    with pytest.raises(ValueError, match="byte-level"):
        CompiledCounter(word_bpe)


def test_document_token_counts_match_reference_tokenizer(
    spark, corpus, corpus_rows, byte_bpe
):
    expected = [
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            len(ids) - 1,
            len(ids) - 1 > 1024,
        )
        for row, ids in zip(corpus_rows, _token_ids_with_eos(byte_bpe, corpus_rows))
    ]
    assert sorted(queries.document_token_counts(spark, corpus).collect()) == sorted(
        expected
    )


def test_count_tokens_preserves_duplicate_rows_with_null_ids(spark, byte_bpe):
    df = make_dataframe(spark, documents(["a b"], doc_id=None) * 2)
    assert count_tokens(df, byte_bpe).collect() == [(None, 3, 2)] * 2


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
@settings(database=None, deadline=None)
def test_bin_packing_uses_bounded_space_best_fit(lengths, max_open_bins):
    bins, free_space, used_space = OpenBins(20, max_open_bins), [], {}
    for length in lengths:
        best_fit = min((space for space in free_space if space >= length), default=20)
        if best_fit < 20:
            free_space.remove(best_fit)
        elif len(free_space) == max_open_bins and length < 20:
            free_space.remove(min(free_space))
        free_space += [best_fit - length] * (best_fit > length)
        bin_id, offset = bins.place(length)
        assert offset == used_space.get(bin_id, 0) == 20 - best_fit
        assert bins.count == len(free_space) <= max_open_bins
        used_space[bin_id] = offset + length


def test_packing_is_space_efficient_and_lossless(spark, corpus, corpus_rows, word_bpe):
    chunks = (
        queries.packed_sequences(spark, corpus)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    expected = [
        (
            row["doc_id"],
            start // 2048,
            start,
            len(chunk),
            zlib.crc32(_pack_token_ids(chunk)),
        )
        for row, ids in zip(corpus_rows, _token_ids_with_eos(word_bpe, corpus_rows))
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert list(chunks.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )
    sequences = chunks.sort_values("offset").groupby("sequence_id")
    for _, sequence_chunks in sequences:
        *offsets, total = accumulate(sequence_chunks.length, initial=0)
        assert sequence_chunks.offset.tolist() == offsets and total <= 2048
    assert len(sequences) <= 1.02 * math.ceil(chunks.length.sum() / 2048)


def test_assembled_sequences_preserve_duplicate_rows(spark, word_bpe):
    rows = documents(["a b c d e", None]) * 2 + documents(["f"], doc_id=None)
    sequences = assemble_sequences(
        pack_documents(make_dataframe(spark, rows), word_bpe, capacity=4, open_bins=1)
    ).collect()
    packed = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert sorted(packed) == sorted(sum(_token_ids_with_eos(word_bpe, rows), []))
    assert sorted(len(row.ids) // 4 for row in sequences) == [4, 4, 4, 4]


@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=300),
    st.integers(0, 320),
    st.integers(0, 320),
)
@settings(database=None, deadline=None)
def test_grammar_compression_round_trips_any_slice(ids, start, stop):
    grammar = Grammar.compress(np.array(ids, "<u4"))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("period", [1, 3, 500, 60_000])
def test_repeated_subsequences_compress_into_grammar_rules(period):
    ids = np.tile(np.arange(period, dtype="<u4"), max(100_000 // period, 6))
    grammar = Grammar.compress(ids)
    assert np.array_equal(grammar.expand(), ids)
    assert len(grammar.sequence) < len(ids) / 100
    assert len(grammar.rules) < period + 40


def test_stored_token_ids_round_trip_in_order(spark, corpus, corpus_rows, byte_bpe):
    rows = sorted(corpus_rows, key=lambda row: row["doc_id"])
    ids = _token_ids_with_eos(byte_bpe, rows)
    expected = [
        (row["doc_id"], start, len(doc_tokens), zlib.crc32(_pack_token_ids(doc_tokens)))
        for row, doc_tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert sorted(queries.stored_token_ids(spark, corpus).collect()) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_sharded_token_store_supports_random_access(
    spark, corpus_rows, byte_bpe, tmp_path
):
    rows = sorted(corpus_rows[:60] + corpus_rows[7:8], key=lambda row: row["doc_id"])
    rows = documents(["no id"], doc_id=None) + rows
    TokenStore.write(
        make_dataframe(spark, rows[::-1]), byte_bpe, str(tmp_path), shard_tokens=2000
    )
    store = TokenStore.open(spark, str(tmp_path))
    ids = _token_ids_with_eos(byte_bpe, rows)
    assert (
        store.release.read("shards").count() > store.release.read("parts").count() > 1
    )

    def collect_bytes(df) -> bytes:
        return b"".join(
            row.ids for row in sorted(df.collect(), key=lambda row: row.start)
        )

    assert collect_bytes(store.documents()) == _pack_token_ids(sum(ids, []))
    assert collect_bytes(store.between(1234, 9876)) == _pack_token_ids(
        sum(ids, [])[1234:9876]
    )
    assert collect_bytes(store.document(rows[8]["doc_id"])) == _pack_token_ids(
        ids[8] * 2
    )

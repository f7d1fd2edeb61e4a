"""Store a tokenized corpus in Re-Pair compressed shards that support random access.

A store is a release of two Parquet tables. ``shards`` has one row per shard, holding its document
ids and lengths and the little-endian arrays of its ``Grammar``. The shards written by one task form
a *part*; parts, shards and documents are all sorted by ascending ``doc_id``. ``parts`` records each
part's global token offset, so no task has to wait for another's token count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.execution import aggregate, broadcast_if_small
from riskweave.llm.encoding import make_document_encoder
from riskweave.llm.ragged import Ragged, lengths_to_offsets
from riskweave.llm.re_pair import Grammar, symbol_dtype
from riskweave.operators.running_totals import with_running_totals
from riskweave.sources import releases

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terminals": pa.binary(),
        "rules": pa.binary(),
        "expansion_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Each shard is a row of about 1 MB, while Parquet's defaults assume small rows.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


@dataclass(frozen=True)
class TokenStore:
    """A persisted tokenized corpus. All read methods return one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``
    (little-endian 32-bit).
    """

    release: releases.Release

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        tokenizer: str,
        output: str | None = None,
        shard_tokens: int = 1_000_000,
        eos_id: int = 0,
    ) -> "TokenStore":
        """Tokenize every row and publish the shards to ``output``, replacing any existing store.

        ``eos_id`` is appended to each document, so a null or empty text yields one token. A shard
        is closed once it reaches ``shard_tokens``; documents never span shards. Null ids sort
        first, and rows with duplicate ids are all written, ordered by text hash. Other columns are
        ignored, and empty input produces a store with no shards.
        """
        spark = documents.sparkSession
        encode = make_document_encoder(spark, tokenizer, eos_id)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for doc_ids, ids in _group_into_shards(encode(batches), shard_tokens):
                yield _compress_shard(
                    doc_ids, ids, TaskContext.get().partitionId(), token_offset
                )
                token_offset += len(ids.values)

        sort_keys = F.col("doc_id"), F.xxhash64("text")
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        with releases.publish(spark, output) as release:
            compressed = sorted_texts.mapInArrow(
                encode_partition, from_arrow_schema(_SHARD_SCHEMA)
            )
            shards = release.write(
                "shards", compressed, options=_LARGE_ROW_PARQUET_OPTIONS
            )
            part_sizes = aggregate(shards, ["part"], size="sum(n_tokens)")
            parts = with_running_totals(part_sizes, [], ["part"], ["size"])
            release.write(
                "parts", parts.selectExpr("part", "size_running - size AS part_start")
            )
        return cls(release)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "TokenStore":
        return cls(releases.get_current_release(spark, location))

    def documents(self) -> DataFrame:
        """Read all documents."""
        return _decode_shards(self._shards(), F.lit(0), F.col("n_tokens"))

    def document(self, doc_id: int) -> DataFrame:
        """Read the documents matching ``doc_id``, expanding only their symbols."""
        shards = self._shards().where(
            F.lit(doc_id).between(F.col("min_doc_id"), F.col("max_doc_id"))
        )

        def count_tokens_where(condition: str) -> Column:
            lengths = (
                f"zip_with(doc_ids, doc_lengths, (id, n) -> if({condition}, n, 0))"
            )
            return F.expr(f"aggregate({lengths}, 0L, (total, n) -> total + n)")

        offset = count_tokens_where(f"id IS NULL OR id < {doc_id:d}")
        return _decode_shards(
            shards, offset, offset + count_tokens_where(f"id = {doc_id:d}")
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)``, trimming documents that cross its boundaries."""
        shards = self._shards().where(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )
        return _decode_shards(shards, start - F.col("start"), stop - F.col("start"))

    def _shards(self) -> DataFrame:
        shards = self.release.read("shards").join(
            broadcast_if_small(self.release.read("parts")), "part"
        )
        return shards.withColumn("start", F.expr("part_start + start_in_part"))


def _group_into_shards(
    blocks: Iterable[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    buffer: list[tuple[pa.Array, Ragged]] = []
    remaining_tokens = shard_tokens

    def build_shard() -> tuple[pa.Array, Ragged]:
        doc_ids, ids = zip(*buffer)
        return pa.concat_arrays(doc_ids), Ragged.concatenate(ids)

    for doc_ids, ids in blocks:
        while len(ids):
            count = min(int(np.searchsorted(ids.bounds, remaining_tokens)), len(ids))
            offset = ids.bounds[count]
            buffer.append(
                (doc_ids[:count], Ragged(ids.values[:offset], ids.bounds[: count + 1]))
            )
            doc_ids, ids = doc_ids[count:], Ragged(
                ids.values[offset:], ids.bounds[count:] - offset
            )
            remaining_tokens -= offset
            if remaining_tokens <= 0:
                yield build_shard()
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield build_shard()


def _compress_shard(
    doc_ids: pa.Array, ids: Ragged, part: int, start_in_part: int
) -> pa.RecordBatch:
    row = {
        "part": part,
        "start_in_part": start_in_part,
        "n_tokens": len(ids.values),
        "min_doc_id": pc.min(doc_ids).as_py(),
        "max_doc_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "doc_lengths": ids.lengths,
        **{
            name: array.tobytes()
            for name, array in vars(Grammar.compress(ids.values)).items()
        },
    }
    return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


def _load_grammar(shard: dict) -> Grammar:
    terminals = np.frombuffer(shard["terminals"], "<u4")
    dtype = symbol_dtype(len(terminals))
    return Grammar(
        terminals,
        np.frombuffer(shard["rules"], dtype).reshape(-1, 2),
        np.frombuffer(shard["expansion_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], dtype),
    )


def _decode_shards(shards: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Decode the shard-relative token range ``[start, stop)`` into one row per document."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for shard in rows:
            offsets = lengths_to_offsets(shard["doc_lengths"]).clip(
                shard["first"], shard["stop"]
            )
            doc_indices = np.flatnonzero(np.diff(offsets))
            expanded = _load_grammar(shard).expand(offsets[0], offsets[-1])
            ids = Ragged.of_lengths(expanded, np.diff(offsets)[doc_indices])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()).take(doc_indices),
                    "start": shard["start"] + offsets[doc_indices],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary().cast(pa.binary()),
                }
            )

    return shards.withColumns({"first": start, "stop": stop}).mapInArrow(
        decode_partition, _DOCUMENT_SCHEMA
    )

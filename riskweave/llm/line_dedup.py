"""Incremental line deduplication that supports inserting and deleting documents.

A line's *key* is the line with surrounding whitespace stripped and ASCII letters lowercased. A key
that occurs in several documents is kept only in the one with the smallest id, its *owner*. The
index consists of three tables, updated in a single commit:

- ``documents``: the key digests of each document, so that it can be deleted by id alone;
- ``references``: the exact document count and the owner of each key;
- ``filters``: one cuckoo filter per shard, storing each key once per document, capped at two.

The filters are a tenth of the size of the references. They have no false negatives, so keys they
report as new or unique can be skipped and only the few remaining keys need a references lookup.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import (
    aggregate,
    resolve_output_path,
    create_single_partition_df,
)
from riskweave.llm.corpus import get_shuffle_partitions, materialize, select_texts
from riskweave.llm.cuckoo import CuckooFilter
from riskweave.llm.joins import semi_join, lookup_join
from riskweave.llm.ragged import block_spans
from riskweave.sources.keyed import KeyedTables

KEYS_PER_SHARD = 500_000

_TABLE_KEYS = {"documents": "doc_id", "references": "key", "filters": "shard"}
_SCHEMAS = {
    "documents": "doc_id long, keys array<binary>",
    "references": "key binary, n_docs long, owner long",
    "filters": "shard long, buckets long, room long, slots binary",
}
_REPEATED = 2


class LineIndex:
    """An incrementally updated index of the lines in a corpus, stored at ``location``.

    Keys shorter than ``min_chars`` code points are ignored. Both ``min_chars`` and ``shards`` are
    fixed by the first insert, which by default creates one shard per ``KEYS_PER_SHARD`` keys. Set
    ``shards`` higher if the corpus is expected to grow to many times its initial size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        min_chars: int = 10,
        shards: int | None = None,
    ):
        self._spark = spark
        self._tables = KeyedTables(
            spark, resolve_output_path(spark, location), _TABLE_KEYS
        )
        self._settings = self._tables.progress or {
            "min_chars": min_chars,
            "shards": shards,
        }

    def insert(self, documents: DataFrame) -> None:
        """Upsert documents by id, replacing any previous text. Reruns are idempotent.

        Rows that share an id count as one document, and rows with a null id are ignored.
        """
        self._insert(self._keyed(documents))

    def delete(self, documents: DataFrame) -> None:
        """Delete documents by ``doc_id`` and reassign the lines they own to the next owner."""
        doc_ids = documents.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        self._apply(
            materialize(doc_ids.withColumn("keys", F.lit(None).cast("array<binary>")))
        )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate lines owned by another document from each row's ``text``.

        Other columns are preserved. ``n_lines`` (the original line count) and ``n_dropped`` are
        added or replaced. Null text counts as one empty line and becomes an empty string. Rows with
        a null id keep all their lines, and lines repeated only within one document are kept. Given
        the original texts, the result after any inserts and deletes matches that of an index
        rebuilt from the remaining documents. Lines and texts may have any length, and empty input
        returns no rows.
        """
        return self._clean(documents, self._keyed(documents))

    def insert_and_clean(self, documents: DataFrame) -> DataFrame:
        """Run ``insert`` and then ``clean``, saving one pass over the texts."""
        line_keys = self._keyed(documents)
        self._insert(line_keys)
        return self._clean(documents, line_keys)

    def _keyed(self, documents: DataFrame) -> DataFrame:
        """Compute the key digest of every line in each ``row``, or null if the key is too short."""
        min_chars = self._settings["min_chars"]

        def hash_lines(text: bytes | None) -> list[bytes | None]:
            keys = (line.strip() for line in (text or b"").lower().split(b"\n"))
            return [
                (
                    blake2b(key, digest_size=16).digest()
                    if len(key[: 4 * min_chars].decode(errors="replace")) >= min_chars
                    else None
                )
                for key in keys
            ]

        @F.arrow_udf("array<binary>")
        def hash_lines_udf(texts: pa.Array) -> pa.Array:
            blocks = (
                texts[span].cast(pa.binary()).to_pylist() for span in block_spans(texts)
            )
            return pa.array(
                (hash_lines(text) for block in blocks for text in block),
                pa.list_(pa.binary()),
            )

        valid_docs = select_texts(documents).where("doc_id IS NOT NULL")
        return materialize(
            valid_docs.select(_row().alias("row"), hash_lines_udf("text").alias("keys"))
        )

    def _insert(self, line_keys: DataFrame) -> None:
        # Cast to string: Spark deduplicates strings by hashing but compares binary values pairwise.
        string_keys = "CAST(flatten(collect_set(keys)) AS array<string>)"
        keys = f"CAST(array_compact(array_distinct({string_keys})) AS array<binary>)"
        self._apply(
            materialize(
                aggregate(line_keys, [F.expr("row.doc_id AS doc_id")], keys=keys)
            )
        )

    def _apply(self, changes: DataFrame) -> None:
        """Replace the ``keys`` of each changed ``doc_id``; null keys delete the document."""
        if not self._settings["shards"]:
            n_keys = changes.agg(F.sum(F.array_size("keys"))).first()[0] or 0
            self._settings["shards"] = max(
                get_shuffle_partitions(self._spark), n_keys // KEYS_PER_SHARD
            )
        ref_counts = materialize(self._recounted(changes))
        with self._tables.commit(self._settings):
            action = F.expr("if(keys IS NULL, 'delete', 'update')")
            self._tables.upsert("documents", changes.withColumn("action", action))
            action = F.expr(
                "if(n_docs = 0, 'delete', if(before = 0, 'insert', 'update'))"
            )
            references = self._with_heirs(ref_counts).withColumn("action", action)
            self._tables.upsert("references", references.drop("before"))
            self._tables.upsert(
                "filters",
                self._refreshed(ref_counts).withColumn("action", F.lit("update")),
            )

    def _recounted(self, changes: DataFrame) -> DataFrame:
        """Return the new (``n_docs``) and previous (``before``) document count of each changed key.

        ``owner`` is null if the previous owner no longer contains the key.
        """
        retractions = semi_join(self._read("documents"), changes, "doc_id").withColumn(
            "step", F.lit(-1)
        )
        changelog = changes.withColumn("step", F.lit(1)).unionByName(retractions)
        deltas = aggregate(
            changelog.withColumn("key", F.explode("keys")),
            ["key"],
            change="sum(step)",
            first_in="min(if(step > 0, doc_id, NULL))",
            first_out="min(if(step < 0, doc_id, NULL))",
        )
        is_owner_removed = (
            "owner = first_out AND NOT coalesce(first_in <= owner, false)"
        )
        return deltas.join(
            self._references(deltas.select("key"), 1), "key", "left"
        ).selectExpr(
            "key",
            "coalesce(n_docs, 0) AS before",
            "before + change AS n_docs",
            f"if({is_owner_removed}, NULL, least(owner, first_in)) AS owner",
        )

    def _with_heirs(self, ref_counts: DataFrame) -> DataFrame:
        """Reassign each key without an owner to the smallest ``doc_id`` that still contains it."""
        orphaned_keys = ref_counts.where("n_docs > 0 AND owner IS NULL").select(
            "key", "n_docs"
        )
        if orphaned_keys.isEmpty():
            return ref_counts
        doc_keys = self._read("documents").select(
            "doc_id", F.explode("keys").alias("key")
        )
        new_owners = aggregate(
            lookup_join(doc_keys, orphaned_keys, "key", "n_docs"),
            ["key"],
            heir="min(doc_id)",
        )
        joined = ref_counts.join(new_owners, "key", "left")
        return joined.withColumn("owner", F.coalesce("owner", "heir")).drop("heir")

    def _refreshed(self, ref_counts: DataFrame) -> DataFrame:
        """Return the updated filters for the affected shards.

        Filters that would exceed their capacity are rebuilt at a larger size from the references.
        """
        capped_count = f"least(n_docs, {_REPEATED})"
        count_delta = F.expr(f"{capped_count} - least(before, {_REPEATED})")
        updates = self._sharded(ref_counts.withColumn("copies", count_delta))
        updates = updates.where("copies != 0").select("shard", "hash", "copies")
        shard_growth = aggregate(updates, ["shard"], growth="sum(copies)")
        affected_shards = materialize(
            shard_growth.join(self._read("filters"), "shard", "left")
        )
        shards_to_update = affected_shards.where("growth <= room")
        shards_to_rebuild = affected_shards.where("room IS NULL OR growth > room")
        if not shards_to_rebuild.isEmpty():
            all_entries = self._sharded(
                self._read("references").withColumn("copies", F.expr(capped_count))
            )
            rebuild_entries = semi_join(all_entries, shards_to_rebuild, "shard").select(
                updates.columns
            )
            updates = semi_join(updates, shards_to_update, "shard").unionByName(
                rebuild_entries
            )
        return _cogroup_by_shard(updates, shards_to_update).applyInArrow(
            _apply_filter_updates, _SCHEMAS["filters"]
        )

    def _references(self, keys: DataFrame, min_docs: int) -> DataFrame:
        """Look up references for the distinct ``keys`` found in at least ``min_docs`` documents."""
        references = self._read("references").where(F.col("n_docs") >= min_docs)
        if not self._tables.has("filters"):
            return references

        def probe_filter(probes: pa.Table, shard: pa.Table) -> pa.Table:
            counts = _load_or_create_filter(shard).copies(probes["hash"].to_numpy())
            return probes.select(["key"]).filter(counts >= min_docs)

        cogrouped = _cogroup_by_shard(self._sharded(keys), self._read("filters"))
        candidate_keys = materialize(cogrouped.applyInArrow(probe_filter, "key binary"))
        return semi_join(references, candidate_keys, "key")

    def _clean(self, documents: DataFrame, line_keys: DataFrame) -> DataFrame:
        lines = line_keys.select(
            "row", F.posexplode("keys").alias("line", "key")
        ).dropna()
        duplicate_keys = materialize(
            self._references(lines.select("key").distinct(), _REPEATED)
        )
        lines_to_drop = lookup_join(lines, duplicate_keys, "key", "n_docs").where(
            "row.doc_id != owner"
        )
        drop_indices = materialize(
            aggregate(lines_to_drop, ["row"], dropped="collect_set(line)")
        )

        rows = documents.select(_row().alias("row"), F.struct("*").alias("document"))
        # The outer transform binds `lines` so the text is split once rather than once per line.
        clean_expr = r"""transform(array(split(coalesce(document.text, ''), '\n')), lines -> struct(
            array_join(transform(
                array_except(sequence(0, size(lines) - 1), coalesce(dropped, array())),
                i -> lines[i]
            ), '\n') AS text,
            bigint(size(lines)) AS n_lines,
            bigint(coalesce(array_size(dropped), 0)) AS n_dropped))"""
        cleaned = rows.join(drop_indices, "row", "left").select(
            "document", F.inline(F.expr(clean_expr))
        )
        document = F.col("document")
        for name in ("text", "n_lines", "n_dropped"):
            document = document.withField(name, F.col(name))
        return cleaned.select(document.alias("document")).select("document.*")

    def _sharded(self, keys: DataFrame) -> DataFrame:
        shard = F.pmod(
            F.xxhash64(F.lit("shard"), "key"), F.lit(self._settings["shards"])
        )
        return keys.withColumns({"shard": shard, "hash": F.xxhash64("key")})

    def _read(self, table: str) -> DataFrame:
        if self._tables.has(table):
            return self._tables.read(table)
        return create_single_partition_df(self._spark, [], _SCHEMAS[table]).limit(0)


def _row() -> Column:
    """Build a row key from ``doc_id`` and the text hash. Duplicate rows share the same key."""
    return F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)")


def _cogroup_by_shard(df: DataFrame, filters: DataFrame):
    """Cogroup each shard's rows with its filter."""
    renamed = filters.selectExpr("shard AS number", "buckets", "slots")
    return df.groupBy("shard").cogroup(renamed.groupBy("number"))


def _load_or_create_filter(shard: pa.Table, n_entries: int = 0) -> CuckooFilter:
    """Load the shard's stored filter, or create one with capacity for twice ``n_entries``."""
    if len(shard):
        return CuckooFilter.from_bytes(
            shard["slots"][0].as_py(), shard["buckets"][0].as_py()
        )
    return CuckooFilter.with_room_for(2 * n_entries)


def _apply_filter_updates(moves: pa.Table, shard: pa.Table) -> pa.Table:
    hashes = moves["hash"].to_numpy()
    deltas = moves["copies"].to_numpy()
    cuckoo = _load_or_create_filter(shard, deltas.sum())
    cuckoo.delete(hashes.repeat(np.maximum(-deltas, 0)))
    cuckoo.insert(hashes.repeat(np.maximum(deltas, 0)))
    fields = {
        "buckets": len(cuckoo.slots),
        "room": cuckoo.room,
        "slots": cuckoo.slots.tobytes(),
    }
    return pa.Table.from_pylist([{"shard": moves["shard"][0].as_py(), **fields}])

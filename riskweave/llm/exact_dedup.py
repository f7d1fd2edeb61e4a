"""Exact deduplication of a stream of Parquet files, with state that never expires.

Texts are duplicates if they match after removing all ASCII whitespace. The RocksDB state store has
one row per SHA-256 digest: the document count, the canonical document, and the id and *locator*
(file and row) of the first occurrence. It stores no text. When a digest recurs, the new documents
and the first occurrence are fetched by locator and compared byte for byte, so a document is never
dropped on a digest match alone.

All logic uses DataFrame expressions. Duplicates are partially aggregated before each shuffle, so
arbitrary skew towards one text is safe. Source files must not be moved or modified.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.execution import (
    aggregate,
    broadcast_if_small,
    resolve_output_path,
    create_single_partition_df,
)
from riskweave.llm.corpus import WHITESPACE_CHARS, materialize
from riskweave.llm.joins import semi_join, lookup_join
from riskweave.sources import files
from riskweave.sources.keyed import KeyedTables
from riskweave.streaming import sinks

_TABLE_KEYS = {"arrivals": "locator", "groups": "digest", "collisions": "digest"}
_DEDUP_RESULT_SCHEMA = (
    "doc_id long, keep_id long, group_size long, kept boolean, digest binary, "
    "locator struct<file: string, row: long>"
)
_GROUP_AGGREGATES = {
    "group_size": "count(*)",
    "keeper": "min(struct(-n_chars AS brevity, doc_id IS NULL AS is_nameless, doc_id, locator))",
}


class ExactDedup:
    """Deduplication state and results for one stream, stored at ``location``.

    Lowering ``digest_bytes`` shrinks the state and increases collisions without changing results.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, digest_bytes: int = 32
    ):
        self._spark = spark
        self._digest_bytes = digest_bytes
        self._location = resolve_output_path(spark, location)
        self._tables = KeyedTables(spark, self._location, _TABLE_KEYS)

    def consume(
        self, documents: DataFrame, trigger_interval: str | None = None
    ) -> "ExactDedup":
        """Ingest files added since the last run, and keep running if ``trigger_interval`` is set."""
        arrivals = documents.select(
            F.col("doc_id").cast("long").alias("id"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            self._digest(_normalised_text()),
            _row_locator(),
        )
        # Both branches below reuse this shuffle of narrow rows, so each text is hashed once.
        # A same-name alias would be optimised away in only one branch, preventing exchange reuse.
        arrivals = arrivals.repartition("locator").withColumnRenamed("id", "doc_id")
        timestamped = arrivals.withColumn("batch_time", F.current_timestamp())
        first_seen_expr = "min(struct(batch_time, doc_id, locator))"
        state = aggregate(
            timestamped, ["digest"], **_GROUP_AGGREGATES, first=first_seen_expr
        )
        combined = arrivals.unionByName(state, allowMissingColumns=True)
        sinks.commit_batches(combined, self._tables, self._record, trigger_interval)
        return self

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per input row.

        Each duplicate group keeps the text with the most code points before normalisation, breaking
        ties by smallest id, nulls last. Among fully identical rows, exactly one is ``kept``. Null
        texts are treated as empty, and long texts are compared in full. Results do not depend on
        other columns, arrival order, batch boundaries or restarts. The result is empty until a
        document has been ingested.
        """
        return self._judged().drop("locator")

    def kept_documents(self, schema: StructType | str) -> DataFrame:
        """Read the deduplicated rows from their source files using ``schema``."""
        retained_locators = materialize(self._judged().where("kept").select("locator"))
        return self._fetch(retained_locators, schema).select("document.*")

    def _judged(self) -> DataFrame:
        if not self._tables.has("arrivals"):
            return create_single_partition_df(self._spark, [], _DEDUP_RESULT_SCHEMA)
        arrivals = self._tables.read("arrivals")
        groups = self._tables.read("groups")
        results = lookup_join(arrivals, groups, "digest", "group_size", "left")
        if self._tables.has("collisions"):
            collisions = broadcast_if_small(self._tables.read("collisions"))
            regrouped = self._by_bytes(
                materialize(arrivals.join(collisions, "digest", "semi"))
            )
            results = results.join(collisions, "digest", "anti").unionByName(regrouped)
        return results.selectExpr(
            "doc_id",
            "if(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keeper.locator = locator, true) AS kept",
            "digest",
            "locator",
        )

    def _by_bytes(self, colliding_docs: DataFrame) -> DataFrame:
        """Resolve hash collisions by regrouping the affected documents on their normalised text."""
        colliding_docs = colliding_docs.join(self._contents(colliding_docs), "locator")
        groups = materialize(
            aggregate(colliding_docs, ["content"], **_GROUP_AGGREGATES)
        )
        return colliding_docs.join(groups, "content").drop("content")

    def _record(self, batch: DataFrame) -> None:
        """Upsert a micro-batch's documents and duplicate groups, then check for hash collisions."""
        batch = materialize(batch, self._spark)
        update_action = F.lit("update").alias("action")
        new_docs = batch.where("group_size IS NULL").select(
            "doc_id", "n_chars", "digest", "locator"
        )
        new_docs = self._tables.upsert(
            "arrivals", new_docs.withColumn("action", F.lit("insert"))
        )
        dup_groups = batch.where("group_size > 1")
        self._tables.upsert(
            "groups", dup_groups.select("digest", *_GROUP_AGGREGATES, update_action)
        )

        new_locators = semi_join(new_docs, dup_groups, "digest").select("locator")
        locators_to_verify = materialize(
            new_locators.union(dup_groups.select("first.locator"))
        )
        distinct_texts = self._contents(locators_to_verify).select("content").distinct()
        counts = aggregate(
            distinct_texts, [self._digest(F.col("content"))], variants="count(*)"
        )
        collisions = materialize(
            counts.where("variants > 1").select("digest", update_action)
        )
        if not collisions.isEmpty():
            self._tables.upsert("collisions", collisions)

    def _contents(self, locators: DataFrame) -> DataFrame:
        texts = self._fetch(locators, "text string").select("locator", "document.text")
        return texts.select("locator", _normalised_text().alias("content"))

    def _fetch(self, locators: DataFrame, schema: StructType | str) -> DataFrame:
        """Fetch the ``document`` at each materialized ``locator``, reading only referenced files."""
        paths = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        df = self._spark.read.schema(schema).parquet(
            *(files.escape_glob(unquote(p)) for p in paths)
        )
        return semi_join(
            df.select(F.struct("*").alias("document"), _row_locator()),
            locators,
            "locator",
        )

    def _digest(self, content: Column) -> Column:
        return F.substring(F.unhex(F.sha2(content, 256)), 1, self._digest_bytes).alias(
            "digest"
        )


def _normalised_text() -> Column:
    text = F.coalesce("text", F.lit(""))
    for char in WHITESPACE_CHARS:
        text = F.replace(text, F.lit(char))
    return text


def _row_locator() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )

"""Queries that run each corpus operator on the full ``documents`` table with production settings.

Text and token id outputs are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.corpus import DOCUMENTS, load_tokenizer_json
from riskweave.llm.exact_dedup import ExactDedup
from riskweave.llm.jaccard_join import JaccardJoin
from riskweave.llm.language_id import LanguageModel, identify_languages
from riskweave.llm.licenses import scan_licenses
from riskweave.llm.line_dedup import LineIndex
from riskweave.llm.mixing import plan_mix
from riskweave.llm.packing import pack_documents
from riskweave.llm.quality import assess_quality
from riskweave.llm.token_counts import count_tokens
from riskweave.llm.token_shards import TokenStore

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024

_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training to measure accuracy."""
    documents = DOCUMENTS.read(spark, source)
    model = LanguageModel.fit(documents.where(f"NOT {_HELD_OUT}"))
    return identify_languages(documents, model).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(
        DOCUMENTS.read(spark, source), width=4, threshold=0.85
    ).components()


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences and legal sentence ids detected in each document."""
    return scan_licenses(DOCUMENTS.read(spark, source))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words ``taken`` from each document with round-robin source weights of 5, 2 and 1.

    The mix is 1.5 times the corpus size and includes each document at most twice.
    """
    plan = plan_mix(
        DOCUMENTS.read(spark, source), weights=(5, 2, 1), total_share=1.5, max_copies=2
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    pieces = pack_documents(
        DOCUMENTS.read(spark, source),
        load_tokenizer_json(WORD_TOKENIZER),
        capacity=2048,
    )
    return _with_checksum(pieces)


def stored_token_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and summarise each document."""
    store = TokenStore.write(
        DOCUMENTS.read(spark, source), load_tokenizer_json(BYTE_TOKENIZER), output
    )
    return _with_checksum(TokenStore.open(spark, store.release.location).documents())


def exact_duplicates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Identify the document to keep in each group of exact duplicates, ignoring whitespace.

    All pending files are processed in one batch, because each batch must read the earlier files
    that it matches.
    """
    documents = DOCUMENTS.stream(spark, source, in_one_batch=True)
    results = ExactDedup(spark, output).consume(documents, every).verdicts()
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def deduplicated_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a digest of each cleaned text."""
    documents = DOCUMENTS.read(spark, source).select("doc_id", "text")
    cleaned = LineIndex(spark, output, min_chars=10).insert_and_clean(documents)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 1,024-token context limit."""
    counts = count_tokens(
        DOCUMENTS.read(spark, source), load_tokenizer_json(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its group's thresholds."""
    return assess_quality(DOCUMENTS.read(spark, source))


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last preserve the input schema. Empty input produces empty output; see the operators in
``riskweave.llm`` for how nulls, ties and duplicate rows are handled.

Stages that send text to Python workers cap the Arrow batch size, unless the session already sets a
limit. ``run_pipeline`` restores the setting on exit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import default_settings
from riskweave.llm.corpus import (
    DOCUMENTS,
    SMALL_BATCH_CONF,
    WORD_PATTERN,
    materialize,
    load_tokenizer_json,
    use_small_batches,
)
from riskweave.llm.jaccard_join import deduplicate_by_component
from riskweave.llm.language_id import LanguageModel, filter_known_languages
from riskweave.llm.line_dedup import LineIndex
from riskweave.llm.mixing import apply_mix, plan_mix
from riskweave.llm.packing import pack_documents
from riskweave.llm.queries import WORD_TOKENIZER


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts without letters are dropped. If no document is labelled, all are dropped.
    """
    use_small_batches(spark)
    return filter_known_languages(docs, LanguageModel.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document. Drop documents that lose all words."""
    use_small_batches(spark)
    input_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cleaned_df = LineIndex(spark).insert_and_clean(input_df)
    retained_df = cleaned_df.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    return retained_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 Jaccard on five-word shingles)."""
    use_small_batches(spark)
    return deduplicate_by_component(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with cyclic weights 5, 2 and 1. A document sampled twice is duplicated."""
    return apply_mix(
        docs, plan_mix(docs, weights=(5, 2, 1), total_share=1.5, max_copies=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and positions in 2,048-token sequences."""
    use_small_batches(spark)
    chunks_df = pack_documents(docs, load_tokenizer_json(WORD_TOKENIZER), capacity=2048)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    with default_settings(spark, SMALL_BATCH_CONF):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Integration tests for the pipeline stages, on a corpus with injected synthetic documents."""

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from riskweave.llm.corpus import DOCUMENTS, materialize
from tests.llm.corpora import documents, make_dataframe, split_words
from tests.support import write_table


def test_each_stage_processes_previous_stage_output(spark, corpus_rows):
    english_texts = [row["text"] for row in corpus_rows if row["lang"] == "en"]
    vocabulary = split_words(" ".join(english_texts[:20]))
    rng = random.Random(0)
    passage, other, notice = (
        " ".join(rng.choices(vocabulary, k=k)) for k in (200, 90, 12)
    )
    texts = [
        passage,
        passage,
        f"{passage} more",
        f"{notice}\nshort",
        f"{other}\n{notice}",
        "12 34",
    ]
    synthetic_rows = documents(texts, first_id=5000, lang="en", source="a")
    docs = input_df = make_dataframe(
        spark, corpus_rows + synthetic_rows + synthetic_rows[:1]
    )

    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        results.append(docs.where("doc_id >= 5000").sort("doc_id").collect())
    assert [[row.doc_id - 5000 for row in rows] for rows in results] == [
        [0, 0, 1, 2, 3, 4],
        [0, 0, 2, 3, 4],
        [0, 3, 4],
        [0, 0, 3, 3, 4, 4],
    ]
    assert (results[-1][-1].text, results[-1][-1].n_chars) == (other, len(other))

    first_chunks = corpus_pipeline.pack_sequences(spark, docs, "unused").where(
        "piece = 0"
    )
    assert Counter(first_chunks.select("doc_id").collect()) == Counter(
        docs.select("doc_id").collect()
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session = spark.newSession()
    docs = session.range(1500, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 4000) AS text", "string(NULL) AS lang"
    )
    corpus_pipeline.keep_known_languages(session, docs, "unused")

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    batch_sizes = [
        row.size for row in docs.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) > 30_000_000
    assert max(batch_sizes) < 8 << 20


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_table(tmp_path, DOCUMENTS, [])
        ).collect()
        == []
    )

"""The documents table and shared I/O, materialization and caching helpers for corpus operators."""

import math
import os
import pickle
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import (
    default_settings,
    resolve_output_path,
    estimate_size_in_bytes,
    get_small_table_parallelism,
)
from riskweave.schemas import LONG, STRING, struct
from riskweave.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    struct(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
)

# Words are delimited by these ASCII whitespace characters.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MIN_BYTES_PER_PYTHON_TASK = 2 << 20
# Several copies of each text batch are held off-heap, and the default batch limit is 64 MB.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20)}

T = TypeVar("T")


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Repartition small tables for parallelism."""
    texts_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", *extra_cols
    )
    max_tasks = math.ceil(estimate_size_in_bytes(documents) / MIN_BYTES_PER_PYTHON_TASK)
    num_tasks = min(get_small_table_parallelism(documents) or 1, max_tasks)
    return texts_df.repartition(num_tasks, "doc_id") if num_tasks > 1 else texts_df


def use_small_batches(spark: SparkSession) -> None:
    """Apply ``SMALL_BATCH_CONF`` to the session without overriding an existing setting.

    Spark reads the setting at execution time, so it must stay set after the plan is built.
    """
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back.

    Unlike a checkpoint, Parquet offers compression, footer-based row counts and column pruning.
    Upstream shuffle files are cleaned up immediately instead of at the next garbage collection.
    """
    spark = read_session or df.sparkSession
    path = resolve_output_path(spark, None)
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per worker. Tasks share the result's state."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def load_tokenizer_json(filename: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as a string. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )

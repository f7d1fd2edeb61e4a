"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import create_single_partition_df
from riskweave.llm.corpus import DOCUMENTS

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n\t\r\x0b\x0c",
        "7",
        "7",
        "?!",
        "\0",
        "one",
        "One  ",
        "two words",
    ),
    "no\xa0break spaces\x85and\x1cseparators are parts of words",
    "ÉCOLE école İstanbul ΣΟΦΟΣ é ß 中文 😀😀",
    "it's  I'LL we've 'll ''re <|endoftext|>  <|startoftext|> <|endof",
    "A line that comes twice\r\n  a LINE that comes twice\n\nshort\nshort\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n",
    "a line that comes twice\nshort\nééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ",
    "a" * 30_001,
    "word " * 12_000,
    " ".join(f"w{number}" for number in range(40_000)),
]

# Column names that the operators also use, for detecting name collisions.
_CONFLICTING_COLUMNS = """
    row key rows copies size digest shingles group label node score lang_pred verdict piece start
    length ids offset sequence_id n_tokens n_words n_lines kept target rank weight document dropped
    licenses locator content action first part bucket signal value priority keys hash shard
""".split()

_TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        " ",
        "\x1c",
        "\x85",
        "'",
        "'s",
        "'re",
        "'l",
        "l",
        "e",
    ),
    *(
        "a",
        "the",
        "aaaa",
        "é",
        "́",
        "Σ",
        "中",
        "😀",
        "1",
        "23",
        "²",
        "!",
        ".",
        ",",
        "_",
        "-" * 7,
    ),
    *("<|endoftext|>", "<|end", "<", "|>"),
]


def documents(texts: Iterable[str | None], first_id: int = 0, **columns) -> list[dict]:
    """Build rows of the documents table from ``texts``. Unspecified columns default to null."""
    defaults = dict.fromkeys(DOCUMENTS.schema.names)
    return [
        {
            **defaults,
            "doc_id": doc_id,
            "text": text,
            "n_chars": text and len(text) or 0,
            **columns,
        }
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_dataframe(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns to expose name collisions."""
    values = ([row[name] for name in DOCUMENTS.schema.names] for row in rows)
    extra_columns = dict.fromkeys([*_CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    return create_single_partition_df(spark, values, DOCUMENTS.schema).withColumns(
        extra_columns
    )


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts from fragments that exercise token boundary rules."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )

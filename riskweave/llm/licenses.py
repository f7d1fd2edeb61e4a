"""Licence detection by sentence matching (German et al., 2010).

Each text is split into sentences. Sentences containing legal keywords are normalised and mapped to
identifiers, and the identifier sequence is matched against ordered rules. This distinguishes
licences with mostly identical wording, such as the BSD family, by which sentences appear and in
what order. The scan is a single pass of SQL expressions with no shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.constants import constant
from riskweave.llm.corpus import select_texts
from riskweave.llm.license_rules import (
    BODY_MARKER,
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    SYNONYMS,
    TITLE_PREFIX,
    UNKNOWN,
    LicenseRule,
)

# Don't split on an ordinary line break (licence texts are hard-wrapped) or on the dot in "v. 2.0".
_SENTENCE_END = (
    r"[.!?](?<!\bv\.)(?<!\bver\.)\s"
    r"|\n[^\p{L}\p{N}\n]{0,80}\n"
    r"|\n(?<=(?:license|identifier):[^\n]{1,80}\n)"
)


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect the licences in each row's full text. Duplicate rows are scanned independently.

    ``sentence_ids`` lists the legal sentences in order, with ``unknown`` for those that match no
    pattern. ``licenses`` lists the distinct licences matched by the rules. ``license`` and
    ``category`` describe the most restrictive match, with ties going to the first; "all rights
    reserved" applies only if no other licence is found. Both are null when nothing matches, as with
    null or empty text. Rows with a null ``doc_id`` are kept, other columns are ignored, and empty
    input returns no rows.
    """
    lowercased = select_texts(documents).select("doc_id", F.lower("text").alias("text"))
    legal_sentences = F.filter(F.split("text", _SENTENCE_END), _has_keyword)
    normalised = F.when(
        _has_keyword(F.col("text")), F.transform(legal_sentences, _normalise_sentence)
    )
    patterns = [
        (name, rf"(?:{pattern})\b") for name, pattern in sentence_patterns.items()
    ]

    def classify_sentence(sentence: Column) -> Column:
        return F.coalesce(
            F.nullif(_match_labels(sentence, patterns), F.array()), F.lit([UNKNOWN])
        )

    sentence_ids = F.coalesce(
        F.flatten(F.transform(normalised, classify_sentence)), F.array()
    )
    classified = lowercased.select("doc_id", sentence_ids.alias("sentence_ids"))

    id_sequence = F.concat(F.array_join("sentence_ids", " "), F.lit(" "))
    matches = _match_labels(
        id_sequence, [(rule.license, _rule_pattern(rule)) for rule in rules]
    )
    licenses = F.when(F.size("sentence_ids") > 0, F.array_distinct(matches)).otherwise(
        F.array()
    )
    categories = {rule.license: rule.category for rule in rules}
    category_map = F.expr(constant(categories, "map<string, string>"))

    def get_strictness(name: Column) -> Column:
        return F.array_position(F.lit(list(CATEGORIES[:-1])), category_map[name])

    strictest_license = F.aggregate(
        "licenses",
        F.get("licenses", 0),
        lambda acc, name: F.when(
            get_strictness(name) > get_strictness(acc), name
        ).otherwise(acc),
    )
    return (
        classified.withColumn("licenses", licenses)
        .withColumn("license", strictest_license)
        .withColumn("category", category_map[F.col("license")])
        .select("doc_id", "license", "category", "licenses", "sentence_ids")
    )


def _has_keyword(text: Column) -> Column:
    return F.exists(F.lit(list(KEYWORDS)), lambda keyword: text.contains(keyword))


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.replace(sentence, F.lit("©"), F.lit(" copyright "))
    sentence = F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
    for pattern, replacement in SYNONYMS.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_labels(text: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    """Return the labels of the non-overlapping matches in ``text``, from left to right.

    Matches begin at the start of a word. If several patterns match at the same position, the first
    takes precedence.
    """
    combined_pattern = rf"(?<!\S)(?:{'|'.join(pattern for _, pattern in patterns)})"

    def get_label(match: Column) -> Column:
        return F.coalesce(
            *(F.when(match.rlike(f"^(?:{p})$"), name) for name, p in patterns)
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(combined_pattern), 0), get_label
    )


def _rule_pattern(rule: LicenseRule) -> str:
    """Build a regex that matches ``rule`` against space-terminated sentence identifiers."""

    def to_regex(name: str) -> str:
        if name == BODY_MARKER:
            return rf"(?:(?!{TITLE_PREFIX}).)*?(?<!\S)"
        sentence = f"(?:{re.escape(name.removesuffix('?'))} (?:{UNKNOWN} ){{0,3}})"
        return f"{sentence}?" if name.endswith("?") else sentence

    return "".join(map(to_regex, rule.sentences))

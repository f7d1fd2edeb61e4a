"""Validate JSON scoring requests against the request schema and serialise customers as requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from riskweave.functions.constants import constant
from riskweave.operators.feature_set import FeatureSet
from riskweave.schemas import (
    REQUEST_COUNTS,
    REQUEST_FEATURES,
    REQUEST_FIELDS,
    REQUEST_MEASURES,
    REQUEST_TYPES,
    STRING,
    struct,
)

MALFORMED = "malformed"

_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PADDED_NUMBER_PATTERN = rf"\A *+{_NUMBER_PATTERN} *+\z"
# Captures the text since the previous match and the next numeric value, skipping over strings.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)

_FIELD_NAMES = constant(REQUEST_FIELDS, "array<string>")
_NUMERIC_FIELD_TYPES = dict(zip(REQUEST_FIELDS, REQUEST_TYPES.values()))
_STRING_FIELD_TYPES = dict.fromkeys(REQUEST_FIELDS, STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_request_bodies(requests_df: DataFrame) -> DataFrame:
    """Parse and validate each body, adding ``features``, exact ``counts`` and ``error``.

    A field is valid if it is a finite JSON number, or a string containing one; a count must also be
    a whole number that fits in 64 bits. An invalid field is null in ``features`` and listed in
    ``error``.

    Most bodies parse directly into the declared types. The rest fall back to a second parse that
    reads every field as its raw text, and are validated field by field. A body nested about 1,000
    levels deep exceeds the JSON parser's limit and is treated as malformed.
    """
    field_sum = " + ".join(f"double(plain.{name})" for name in REQUEST_FIELDS)
    is_fast_path = f"coalesce(abs({field_sum}) < double('Infinity'), false)"
    quoted_body = f"""regexp_replace(if(is_plain, NULL, body), r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    parsed_df = _parse_json_object(requests_df, "plain", "body", _NUMERIC_FIELD_TYPES)
    parsed_df = _parse_json_object(
        parsed_df.withColumn("is_plain", F.expr(is_fast_path)),
        "odd",
        quoted_body,
        _STRING_FIELD_TYPES,
    )

    def to_array(column: str, names: Sequence[str]) -> str:
        return f"if({column} IS NULL, NULL, array({', '.join(f'{column}.{n}' for n in names)}))"

    measures = f"transform({to_array('odd', REQUEST_MEASURES)}, text -> {_parse_finite_number('text')})"
    counts = f"transform({to_array('odd', REQUEST_COUNTS)}, text -> {_parse_whole_number('text')})"
    invalid_fields = f"zip_with(features, {_FIELD_NAMES}, (value, name) -> if(value IS NULL, name, NULL))"
    error = f"coalesce(array_join({invalid_fields}, ','), '{MALFORMED}')"
    return (
        parsed_df.selectExpr(
            "* EXCEPT (plain, odd)",
            f"{to_array('odd', REQUEST_FIELDS)} AS texts",
            f"if(is_plain, {to_array('plain', REQUEST_MEASURES)}, {measures}) AS measures",
            f"if(is_plain, {to_array('plain', REQUEST_COUNTS)}, {counts}) AS counts",
        )
        .selectExpr("*", "concat(measures, counts) AS features")
        .selectExpr("*", f"if(is_plain, NULL, nullif({error}, '')) AS error")
    )


def to_feature_set(requests_df: DataFrame) -> FeatureSet:
    """Return the features of every logged row, with its request ID, timestamp and ``error``."""
    parsed_df = parse_request_bodies(requests_df).select(
        "request_id", "received_at", "error", "features"
    )
    return FeatureSet(parsed_df, REQUEST_FEATURES)


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate by request ID. Batch jobs parse first to avoid shuffling valid bodies."""
    return df.dropDuplicates(["request_id"])


def valid_requests(requests_df: DataFrame) -> FeatureSet:
    """Return the ID and features of every valid request, deduplicated by ID."""
    parsed = to_feature_set(requests_df)
    return (
        parsed.with_rows(deduplicate_requests(parsed.rows))
        .where("error IS NULL")
        .keeping("request_id")
    )


def typed_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per request, with a typed column per field. Invalid ones keep their body."""
    parsed_df = parse_request_bodies(requests_df).withColumn(
        "body", F.expr("if(error IS NULL, NULL, body)")
    )
    return deduplicate_requests(parsed_df).selectExpr(
        *("request_id", "received_at", "error", "body"),
        *(
            f"features[{slot}] AS {name.lower()}"
            for slot, name in enumerate(REQUEST_MEASURES)
        ),
        *(
            f"counts[{slot}] AS {name.lower()}"
            for slot, name in enumerate(REQUEST_COUNTS)
        ),
    )


def explode_field_errors(requests_df: DataFrame) -> DataFrame:
    """Return one row per request and invalid ``field``, with its ``problem`` and timestamp."""
    error_type = f"""
        CASE WHEN features[slot] IS NOT NULL THEN NULL
        WHEN {_parse_finite_number("texts[slot]")} IS NOT NULL THEN 'not_whole'
        WHEN texts[slot] IS NOT NULL THEN 'not_a_number'
        WHEN array_contains(json_object_keys(body), name) THEN 'null'
        ELSE 'missing' END
    """
    field_result = f"named_struct('field', name, 'problem', {error_type})"
    field_results = f"""
        CASE WHEN features IS NULL THEN array(named_struct('field', 'body', 'problem', error))
        WHEN error IS NOT NULL THEN transform({_FIELD_NAMES}, (name, slot) -> {field_result}) END
    """
    validated_df = parse_request_bodies(requests_df).withColumn(
        "verdicts", F.expr(field_results)
    )
    fields_df = deduplicate_requests(validated_df).selectExpr(
        "received_at", "inline(verdicts)"
    )
    return fields_df.where("problem IS NOT NULL")


def build_requests(customers: FeatureSet) -> DataFrame:
    """Return each row's request features as typed columns and as a JSON request ``body``."""
    cast_exprs = (
        f"CAST(features[{slot}] AS {data_type.simpleString()}) AS {name}"
        for slot, (name, data_type) in enumerate(REQUEST_TYPES.items())
    )
    typed_df = customers.select(REQUEST_FEATURES).rows.selectExpr(
        *customers.other_columns, *cast_exprs
    )
    fields = ", ".join(f"'{name}', {name.lower()}" for name in REQUEST_FIELDS)
    return typed_df.selectExpr("*", f"to_json(named_struct({fields})) AS body")


def _parse_json_object(
    df: DataFrame, output_col: str, text: str, field_types: dict[str, DataType]
) -> DataFrame:
    """Parse ``text`` into ``output_col``, or null unless it is one JSON object of ``field_types``.

    ``from_json`` stops after the first value, so the text is wrapped between two sentinel objects
    holding the body's hash, which it cannot forge. Anything but one object between them is rejected.
    """
    sentinel = """concat('{"mark":"', mark, '"}')"""
    envelope = F.expr(
        f"""concat('{{"objects":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    schema = struct(
        objects=ArrayType(struct(**field_types, mark=STRING)), unreadable=STRING
    )
    is_single_object = """
        parsed.unreadable IS NULL AND size(parsed.objects) = 3
        AND get(parsed.objects, 0).mark = mark AND get(parsed.objects, 2).mark = mark
    """
    return (
        df.selectExpr("*", "string(xxhash64(body)) AS mark")
        .withColumn("parsed", F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        .selectExpr(
            *df.columns,
            f"if({is_single_object}, get(parsed.objects, 1), NULL) AS {output_col}",
        )
    )


def _parse_finite_number(text: str) -> str:
    value = f"try_cast({text} AS double)"
    is_finite = f"{text} RLIKE r'{_PADDED_NUMBER_PATTERN}' AND abs({value}) < double('Infinity')"
    return f"if({is_finite}, {value}, NULL)"


def _parse_whole_number(text: str) -> str:
    """Build SQL to parse a count exactly. It is whole if rounding keeps its significant digits."""

    def significant_digits(number: str) -> str:
        return rf"btrim(regexp_replace(string({number}), r'[eE].*|\D', ''), '0')"

    in_range = f"abs(try_cast({text} AS double)) >= 1 AND abs(try_cast({text} AS double)) <= 1e19"
    rounded = (
        f"if({in_range}, try_cast(try_cast({text} AS decimal(38, 0)) AS bigint), NULL)"
    )
    return rf"""
        CASE WHEN {text} RLIKE r'\A{_INTEGER_PATTERN}\z' THEN try_cast({text} AS bigint)
        WHEN {text} NOT RLIKE r'{_PADDED_NUMBER_PATTERN}' THEN NULL
        WHEN {significant_digits(text)} = '' THEN 0
        WHEN {significant_digits(text)} = {significant_digits(rounded)} THEN {rounded} END
    """

"""Test request validation against Python's JSON parser. All request bodies are synthetic."""

import json
import math
import random
import re
from datetime import datetime
from decimal import Decimal

from riskweave.plans import features, scoring
from riskweave.schemas import REQUEST_COUNTS, REQUEST_FEATURES, REQUEST_FIELDS
from riskweave.sources.releases import get_current_release
from riskweave.sources.tables import REQUESTS
from tests.awkward_tables import request_body
from tests.support import write_table

_NUMBER_PATTERN = re.compile(r" *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *")
_NUMBER_LITERALS = [
    *(
        "0",
        "-0",
        "-0.0",
        "0e9",
        "3.0",
        "30e-1",
        "3.000000000000000000001",
        "1e-400",
        "1e400",
    ),
    *(
        "0.5",
        "1E+2",
        "1e18",
        "1e19",
        "9007199254740993.0",
        "-9223372036854775808",
        "9" * 400,
    ),
    *(
        "9223372036854775807.0",
        "9223372036854775808",
        "123456789.123456789",
        "4.9e-324",
    ),
    *(
        "01",
        "1.",
        ".5",
        "+1",
        "1e",
        "0x1p3",
        "1d",
        "1_000",
        "NaN",
        "Infinity",
        "-Infinity",
        "1,2",
    ),
]
_LONG_NUMBER_TEMPLATES = [
    "[N]",
    '["a, 1]", [-N.5 ]]',
    '{"a b?": N}',
    "[0N]",
    "{N: 1}",
    "[N N]",
]


def _expected_result(body: str) -> tuple:
    """Return the expected validation error and parsed field values for a request body."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_field(name: str) -> float | int | None:
        value = request.get(name)
        if isinstance(value, str) and _NUMBER_PATTERN.fullmatch(value):
            value = Decimal(value)
        if not isinstance(value, Decimal) or math.isinf(value):
            return None
        if name not in REQUEST_COUNTS:
            return float(value)
        return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None

    try:
        request = json.loads(
            body, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return ("malformed", *[None] * len(REQUEST_FIELDS))
    values = {name: parse_field(name) for name in REQUEST_FIELDS}
    return (
        ",".join(name for name in values if values[name] is None) or None,
        *values.values(),
    )


def _validate_requests(spark, directory, bodies: list[str]) -> list[tuple]:
    rows = (
        {"request_id": request_id, "received_at": datetime(2024, 3, 1), "body": body}
        for request_id, body in enumerate(bodies)
    )
    validated_df = scoring.validate_requests(
        spark, write_table(directory, REQUESTS, rows)
    )
    return [row[2:] for row in validated_df.sort("request_id").collect()]


def _assert_validation_results(spark, directory, bodies: list[str]) -> None:
    for body, actual in zip(
        bodies, _validate_requests(spark, directory, bodies), strict=True
    ):
        assert actual == _expected_result(body), body


def test_numeric_formats_match_reference_parser(spark, tmp_path):
    literals = [
        template.format(text)
        for text in _NUMBER_LITERALS
        for template in ("{}", '"{}"', '"  {} "')
    ]
    fields = ("Day_std", "Transaction_Count")
    bodies = [request_body(**{field: text}) for text in literals for field in fields]
    _assert_validation_results(spark, tmp_path, bodies)


def test_body_must_be_a_single_well_formed_json_object(spark, tmp_path):
    body = request_body()
    suffixes = ("}", "]", "]}", ",", ",{}", ",null", body, '],"objects":[{},{}')
    bodies = [
        *(body + suffix for suffix in suffixes),
        *(
            f"null,{body}",
            f"[{body}]",
            body.replace('"', "'"),
            body[:-1] + ",}",
            json.dumps(body),
        ),
        *(
            request_body(note=text)
            for text in ("NaN", '"a\tb"', '"\\x"', "[1,]", "/* */ 1", "tru")
        ),
        request_body(
            mark='"1"', unreadable='"x"', objects="[1]", note=json.dumps(body * 20)
        ),
        request_body(Transaction_Count="3.0")
        .replace(": ", " :\n\t")
        .replace(", ", "\r\n,"),
        request_body(Day_std=None, Day_mean='"1,2"'),
        *(
            request_body(note=template.replace("N", "9" * 1200))
            for template in _LONG_NUMBER_TEMPLATES
        ),
        body.replace("Amount_sum", "\\" + "u0041mount_sum"),
    ]
    _assert_validation_results(spark, tmp_path, bodies)


def test_fuzzed_bodies_match_reference_parser(spark, tmp_path):
    rng = random.Random(0)

    def mutate(body: str) -> str:
        pos = rng.randrange(len(body))
        return (
            body[:pos]
            + rng.choice(["", *'{}[]",:\\ .-e0n'])
            + body[pos + rng.randint(0, 2) :]
        )

    bodies = [
        mutate(request_body(seed, extra='{"a": [1, "b"]}')) for seed in range(3000)
    ]
    _assert_validation_results(spark, tmp_path, bodies)


def test_pathological_bodies_are_rejected_without_failing_the_batch(spark, tmp_path):
    values = [
        "[" * 20_000,
        "[" * 9_000 + "]" * 9_000,
        "9" * 20_000,
        f'"1e{"9" * 20_000}"',
    ]
    bodies = [request_body(Transaction_Count=value) for value in values]
    bodies += ['{"a":' * 9_000, '"' * 20_001, "\0", request_body()]
    errors = [error for error, *_ in _validate_requests(spark, tmp_path, bodies)]
    assert [error is None for error in errors] == [False] * 7 + [True]


def test_invalid_requests_are_quarantined_with_body_and_error(
    spark, odd_tables, tmp_path
):
    validated_df = scoring.validate_requests(spark, odd_tables, str(tmp_path))
    requests_path = get_current_release(spark, str(tmp_path)).path("requests")
    accepted_df = spark.read.parquet(f"{requests_path}/outcome=accepted")
    rejected_df = spark.read.parquet(f"{requests_path}/outcome=quarantined")
    errors_by_body = dict(rejected_df.select("body", "error").collect())
    assert (
        accepted_df.dropna(subset=REQUEST_FEATURES).count()
        == validated_df.where("is_valid").count()
    )
    assert errors_by_body["7"] == "malformed"
    assert errors_by_body[request_body(1, Amount_sum='"ten"')] == "Amount_sum"


def test_requests_built_from_transactions_pass_validation_unchanged(
    spark, odd_tables, tmp_path
):
    features.customer_request_fields(spark, odd_tables, str(tmp_path / "out"))
    requests = (
        get_current_release(spark, str(tmp_path / "out")).read("requests").collect()
    )
    actual = _validate_requests(spark, tmp_path, [row.body for row in requests])
    assert actual == [
        (None, *(row[name] for name in REQUEST_FEATURES)) for row in requests
    ]

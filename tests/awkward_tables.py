"""Small input tables that cover edge cases. All customers, lines and requests are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from riskweave.schemas import (
    EXPORT_HEADER,
    LABELLED_TYPES,
    LONG,
    REQUEST_COUNTS,
    REQUEST_FEATURES,
    REQUEST_FIELDS,
)
from riskweave.sources import tables
from tests.support import make_transaction, write_table

_CUSTOMERS = [
    *(f"C{number}" for number in range(60)),
    *(
        "c1",
        "C1 ",
        " C1",
        "",
        "caf\u00e9",
        "cafe\u0301",
        'a "b", c',
        "two\nlines",
        "#7",
        "back\\",
    ),
]
_CATEGORIES = [
    *(
        "airtime",
        "Airtime",
        "airtime ",
        "financial_services",
        "",
        "tv, radio",
        'say "hi"',
        "a.b`c",
    ),
    *("it's", "back\\slash", "\uff5e", "\U0001f600", "x" * 300, "${env:HOME}"),
]
_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 7, 2, 23, 59),
]


def transactions() -> list[dict]:
    """Generate transactions with near-identical ids, nulls, duplicates and corrections.

    The data is skewed: one reseller accounts for a third of the rows.
    """
    rng = random.Random(1)

    def generate_transaction(number: int) -> dict:
        value = rng.choice(
            [0.0, 0.1, 3.6, 500.0, 500.0, 1e7, rng.randrange(10**6) / 100]
        )
        timestamp = datetime(2023, 11, 1) + timedelta(
            seconds=rng.randrange(150 * 86400)
        )
        eligible_customers = _CUSTOMERS[: number // 4 + 1]
        columns = {
            "customer_id": (
                "reseller" if number % 3 == 0 else rng.choice(eligible_customers)
            ),
            "start_time": rng.choice(_TIMES) if number % 9 == 0 else timestamp,
            "amount": rng.choice([value, value, -value]),
            "txn_value": value,
            "provider_id": f"ProviderId_{rng.randint(1, 6)}",
            "product_id": f"ProductId_{rng.choice([3, 6, 10, 15, 2])}",
            "product_category": rng.choice(_CATEGORIES),
            "channel_id": f"ChannelId_{rng.randint(2, 3)}",
            "pricing_strategy": rng.choice([2, 2, 4, 10, -1, 0]),
            "fraud_result": int(rng.random() < 0.05),
            "country_code": 999,
            "currency_code": "XTS",
        }
        columns = {
            name: None if rng.random() < 0.06 else v for name, v in columns.items()
        }
        load_date = date(2024, 4, 1) + timedelta(days=rng.randrange(8))
        return make_transaction(
            number, columns.pop("customer_id"), load_date=load_date, **columns
        )

    rows = [generate_transaction(number) for number in range(600)]
    corrections = [generate_transaction(rng.randrange(600)) for _ in range(80)]
    same_day_rows = [
        {**row, "amount": 1.25, "currency_code": None} for row in rng.sample(rows, 20)
    ]
    return [
        *rows,
        *rng.sample(rows, 30),
        *corrections,
        *same_day_rows,
        make_transaction(1000, "no time", txn_value=5.0),
        make_transaction(1001, "no money", start_time=_TIMES[0]),
        make_transaction(1002, None, start_time=datetime(2024, 5, 20, 6)),
        make_transaction(1003, "moved away", start_time=_TIMES[1], amount=9.0),
        make_transaction(
            1003, "C0", start_time=_TIMES[1], amount=9.0, load_date=date(2024, 4, 8)
        ),
        *(
            make_transaction(1010 + n, "always 0.1", amount=0.1, txn_value=0.1)
            for n in range(7)
        ),
    ]


def export_record(**overrides: str) -> str:
    """Build a well-formed export line, then apply the given field overrides."""
    values = (
        "T1,C1,2024-01-05T10:00:00Z,-10.5,10.5,P1,Pr1,airtime,Ch1,2,0,999,XTS".split(
            ","
        )
    )
    return ",".join(
        {**dict(zip(EXPORT_HEADER.split(","), values)), **overrides}.values()
    )


# Valid and deliberately malformed lines, each with its expected parse status.
LINES_WITH_EXPECTED_STATUS = [
    (export_record(), "ok"),
    (export_record() + "\r", "ok"),
    (export_record() + "\r\r", "ok"),
    (export_record(CurrencyCode='"XTS"') + "\r", "ok"),
    (export_record(CurrencyCode='"XTS"') + "\r\r", "bad_shape"),
    (EXPORT_HEADER, "skipped"),
    ("TransactionId,", "skipped"),
    ("", "skipped"),
    (" \t\r", "skipped"),
    ("\u00a0", "bad_shape"),
    ("T1" + "," * 12, "ok"),
    ("," * 12, "no_id"),
    (export_record(TransactionId='""', Amount="ten"), "no_id"),
    (export_record() + ",", "bad_shape"),
    (export_record().rpartition(",")[0], "bad_shape"),
    (export_record(ProductCategory='"tv, ""radio"""'), "ok"),
    (export_record(ProductCategory='""""'), "ok"),
    (export_record(ProductCategory='"' + 'a""' * 20_000 + '"'), "ok"),
    (export_record(ProductCategory="\U0001f600\u2028 "), "ok"),
    (export_record(ProductCategory='5" screen'), "bad_shape"),
    (export_record(ProductCategory='"open'), "bad_shape"),
    (export_record(ProductCategory='"a"b'), "bad_shape"),
    (export_record(ProductCategory=' "a"'), "bad_shape"),
    (export_record(TransactionStartTime="2024-03-10 02:30:00"), "ok"),
    (export_record(TransactionStartTime='"2024-02-29T23:59:59-03:30"'), "ok"),
    (export_record(TransactionStartTime="2024-01-01T00:00:00+14:00"), "ok"),
    *(
        (export_record(TransactionStartTime=text, Amount="ten"), "bad_time")
        for text in (
            *("2023-02-29T00:00:00Z", "2024-13-01T00:00:00", "2024-01-00T00:00:00"),
            *("2024-01-05T24:00:00Z", "2024-01-05T10:00:60Z", "2024-01-05T10:00:00.5Z"),
            *("2024-01-05", "2024-1-5T10:00:00", "2024-01-05T10:00:00+0100"),
            *(
                "2024-01-05T10:00:00+01:60",
                "2024-01-05T10:00:00z",
                " 2024-01-05T10:00:00",
                "now",
            ),
        )
    ),
    (
        export_record(Amount='"-007.50"', Value="-0", PricingStrategy="-2147483648"),
        "ok",
    ),
    (export_record(FraudResult="0" * 30 + "1"), "ok"),
    *(
        (export_record(Value=text), "bad_number")
        for text in ("1e3", "+1", ".5", "5.", " 5", "NaN", "1d", "-", "\u0665", '"1,5"')
    ),
    *(
        (export_record(CountryCode=text), "bad_number")
        for text in ("2147483648", "1.0", "9" * 30, "+1", "1 ")
    ),
]


def export_lines() -> list[dict]:
    """Return the test lines as rows, spread over files including names that differ only in case."""
    return [
        {
            "line_id": index,
            "file_name": ("a.csv", "A.csv", "b.csv")[index % 3],
            "line_text": text,
        }
        for index, (text, _) in enumerate(LINES_WITH_EXPECTED_STATUS)
    ]


def request_body(seed: int = 0, **raw: str | None) -> str:
    """Build a valid request, then override the given fields with raw JSON (``None`` omits one)."""
    rng = random.Random(seed)
    fields = {
        name: json.dumps(
            rng.randint(0, 6) if name in REQUEST_COUNTS else rng.randint(-4, 12) / 2
        )
        for name in REQUEST_FIELDS
    }
    entries = [
        f'"{name}": {text}'
        for name, text in {**fields, **raw}.items()
        if text is not None
    ]
    return "{" + ", ".join(entries) + "}"


def requests() -> list[dict]:
    """Generate valid, invalid and malformed requests. A third of the rows duplicate one request."""
    values = [
        "null",
        "true",
        "[1]",
        '{"a": 1}',
        '"ten"',
        '""',
        '" 2.5 "',
        '"3"',
        "3.0",
        "3.7",
    ]
    values += [
        "-2",
        "1e2",
        "1e30",
        '"NaN"',
        '"0x10"',
        '"+1"',
        '"1e999"',
        str(2**63 - 1),
        None,
    ]
    bodies = [
        *(request_body(seed) for seed in range(40)),
        *(request_body(1, Amount_sum=text) for text in values),
        *(request_body(2, Hour_std=text, Transaction_Count=text) for text in values),
        request_body(3, Transaction_Count=str(2**63)),
        request_body(4, Amount_sum=None, amount_sum="1", nested='{"Amount_sum": 1}'),
        request_body(5, Day_std='"ten"')[:-1] + ', "Day_std": 1.5}',
        request_body(6)[:-1] + ', "Day_std": null}',
        *(None, "", "{}", "null", "7", f"[{request_body()}]", request_body()[:-1]),
        *(request_body() + "{}", request_body() + " x", f" \n{request_body()}\t"),
    ]
    start = datetime(2024, 3, 10, 1, 59, 59)
    rows = [
        {
            "request_id": index,
            "received_at": start + timedelta(seconds=181 * index),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    return rows + rows[35:60] + rows[:1] * 60


def request_outcomes() -> list[dict]:
    """Generate outcomes with duplicates, nulls, invalid values and unmatched request ids."""
    rng = random.Random(6)
    rows = [
        {
            "request_id": request_id,
            "reported_at": datetime(2024, 5, 1),
            "outcome": rng.choice([0, 1, 0, 1, 2, None]),
        }
        for request_id in (*range(5, 100), -1, 5000)
    ]
    return rows + rows[:20]


def labelled_customers(count: int = 203) -> list[dict]:
    """Generate labelled customers with tied, sparse and constant features.

    One feature separates the classes perfectly.
    """
    rng = random.Random(2)

    def generate_customer(number: int) -> dict:
        label = int(rng.random() < 0.36)
        row = {
            name: (
                rng.randint(0, 4 + 2 * label * (index % 2))
                if data_type == LONG
                else round(rng.gauss(label * (index % 3), 3), 1)
            )
            for index, (name, data_type) in enumerate(LABELLED_TYPES.items())
        }
        return {
            **row,
            "customer_id": (
                _CUSTOMERS[number] if number < len(_CUSTOMERS) else f"L{number}"
            ),
            "is_high_risk": label,
            "amount_sum": number + 1e9 * label,
            "amount_min": rng.choice([0.0, 1.2, 2.4, 3.6, 4.8, 6.0]),
            "hour_std": 0.1,
            "day_std": rng.choice([0.0, -0.0]),
            "channelid_channelid_5": int(rng.random() < 0.05),
            "fraudresult_sum": rng.choice([0, 0, 1, 3]),
        }

    return [generate_customer(number) for number in range(count)]


def holdout_scores() -> list[dict]:
    """Generate scores for tied models, a single-class model and one whose predictions all fail."""
    rng = random.Random(3)
    rows = []
    for number in range(150):
        label = rng.choice([0, 0, 1, 1, None, 2])
        probability = rng.choice(
            [0.0, 0.3, 0.5, 0.7, 1.0, -1.0, rng.random(), (label or 0) / 2]
        )
        prediction = -1 if probability < 0 else rng.randint(0, 1)
        row = {
            "customer_id": f"H{number}",
            "prediction": prediction,
            "probability": probability,
        }
        for model in ("logistic_regression", "random_forest", "Random_Forest"):
            rows.append({**row, "model_name": model, "is_high_risk": label})
        rows.append({**row, "model_name": "one class", "is_high_risk": 0})
        failed_row = {**row, "prediction": -1, "probability": -1}
        rows.append({**failed_row, "model_name": "", "is_high_risk": 1})
    return rows + rows[:50]


def forest_nodes() -> list[dict]:
    """Generate trees with missing children, thresholds and roots, and unknown split features."""
    rng = random.Random(4)

    def build_tree(tree: int, path: str):
        is_leaf = len(path) > 4
        feature = rng.choice([*REQUEST_FEATURES, "Amount_sum", "fraudresult_sum", None])
        yield {
            "tree_id": tree,
            "node_path": path,
            "feature": None if is_leaf else feature,
            "threshold": (
                None if is_leaf or rng.random() < 0.05 else rng.randint(0, 10) / 2
            ),
            "risk_share": round(rng.random(), 6),
        }
        for side in "" if is_leaf else "LR":
            if rng.random() < 0.9:
                yield from build_tree(tree, path + side)

    return [
        node for tree in (-3, 0, 1, 2, 7, 2**40) for node in build_tree(tree, "T")
    ] + [*build_tree(9, "TL")]


def write_models(data_dir: Path) -> None:
    """Write models with missing and unknown features, a duplicate centroid and an outlying one."""
    rng = random.Random(5)
    bins = [
        {
            "feature": name,
            "upper_edge": edge / 2,
            "woe": rng.choice([-1.5, -0.5, 0.0, 0.5, 1.25]),
        }
        for index, name in enumerate(
            [*REQUEST_FEATURES[2:], "Amount_sum", "fraudresult_sum"]
        )
        for edge in rng.sample(range(-4, 10), 1 + index % 7)
    ]
    weights = [
        {"feature": name, "weight": rng.choice([-0.5, -0.25, 0.0, 0.25])}
        for name in (*REQUEST_FEATURES[:-3], "intercept")
    ]
    centroids = [
        (7, 60.0, 8.0, 1e7, 30.0, 5.0, 1e7),
        (-1, 60.0, 8.0, 1e7, 30.0, 5.0, 1e7),
        (2**40, 120.0, 2.0, 1e3, 40.0, 4.0, 2e7),
        (3, 50.0, 200.0, 3e8, 30.0, 5.0, 1e7),
        (5, 9000.0, 1.0, 0.0, 1.0, 1.0, 1.0),
    ]
    columns = tables.SAVED_CENTRES.schema.names
    write_table(data_dir, tables.SAVED_FOREST, forest_nodes())
    write_table(data_dir, tables.SAVED_BINS, bins)
    write_table(data_dir, tables.SAVED_WEIGHTS, weights)
    write_table(
        data_dir, tables.SAVED_CENTRES, (dict(zip(columns, row)) for row in centroids)
    )


_ROW_GENERATORS = {
    tables.TRANSACTIONS: transactions,
    tables.EXPORT_LINES: export_lines,
    tables.REQUESTS: requests,
    tables.REQUEST_OUTCOMES: request_outcomes,
    tables.LABELLED_CUSTOMERS: labelled_customers,
    tables.HOLDOUT_SCORES: holdout_scores,
}


def write_all(data_dir: Path) -> str:
    """Write all tables, splitting each non-model table into three files."""
    write_models(data_dir)
    for table, make_rows in _ROW_GENERATORS.items():
        rows = make_rows()
        for part in range(3):
            write_table(data_dir, table, rows[part::3])
    return str(data_dir)


def write_models_only(data_dir: Path) -> str:
    """Write the saved models and empty versions of the other tables."""
    write_models(data_dir)
    for table in _ROW_GENERATORS:
        write_table(data_dir, table, [])
    return str(data_dir)

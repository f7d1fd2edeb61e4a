"""Deduplicate repeated or corrected transactions to their current version.

The current version is the maximum under a fixed precedence order. The result is therefore
independent of how deliveries are ordered or batched, and duplicates of an ID are partially
aggregated before the shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame

from riskweave.execution import aggregate
from riskweave.schemas import TRANSACTION

COLUMNS = (*TRANSACTION.names, "first_load_date")

_PRIORITY_COLUMNS = ("load_date", "fraud_result", "txn_value")
_PRECEDENCE_COLUMNS = (
    *_PRIORITY_COLUMNS,
    *(name for name in TRANSACTION.names[1:] if name not in _PRIORITY_COLUMNS),
)
_VERSION_STRUCT = f"struct({', '.join(_PRECEDENCE_COLUMNS)})"
# IDs share a common prefix, which makes sorting slow. A leading hash column speeds up comparisons.
_ID_HASH_EXPR = "hash(transaction_id) AS id_hash"
_KEY_COLUMNS = ["id_hash", "transaction_id"]


def compute_upserts(
    incoming: DataFrame, existing: DataFrame | None, earliest: date
) -> DataFrame:
    """Return the inserts and updates needed to merge ``incoming`` into ``existing``.

    ``action`` holds the operation, and updates include ``previous_customer_id`` and
    ``previous_load_date``. An existing version older than the ``earliest`` incoming load date can
    never take precedence, so only four of its columns are read.
    """
    deduplicated = aggregate(
        incoming.selectExpr("*", _ID_HASH_EXPR),
        _KEY_COLUMNS,
        new=f"max({_VERSION_STRUCT})",
        new_first="min(load_date)",
    )
    if existing is None:
        joined = deduplicated.selectExpr(
            "*", "if(false, new, NULL) AS old", "date(NULL) AS old_first"
        )
    else:
        is_older = f"load_date < DATE '{earliest}'"
        older = existing.where(is_older).select(
            "transaction_id", "customer_id", *COLUMNS[-2:]
        )
        target = existing.where(f"NOT {is_older}").unionByName(
            older, allowMissingColumns=True
        )
        target = target.selectExpr(
            _ID_HASH_EXPR,
            "transaction_id",
            f"{_VERSION_STRUCT} AS old",
            "first_load_date AS old_first",
        )
        joined = deduplicated.join(target, _KEY_COLUMNS, "left")
    return (
        joined.where("old IS NULL OR new > old OR new_first < old_first")
        .selectExpr("*", "greatest(new, old) AS version")
        .selectExpr(
            "transaction_id",
            *(f"version.{name}" for name in TRANSACTION.names[1:]),
            "least(new_first, old_first) AS first_load_date",
            "old.customer_id AS previous_customer_id",
            "old.load_date AS previous_load_date",
            "if(old IS NULL, 'insert', 'update') AS action",
        )
    )

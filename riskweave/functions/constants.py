"""Embed fitted parameters in SQL expressions as literals."""

import json
from collections.abc import Mapping, Sequence


def constant(value: Sequence | Mapping, data_type: str) -> str:
    """Encode a nested list or dict as a single literal, which Catalyst parses once per query.

    Quotes and dollar signs are escaped to prevent SQL injection and variable substitution.
    """
    escaped_json = json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{escaped_json}', '{data_type}')"


def by_slot(values: Sequence, element_type: str, index_expr: str = "slot") -> str:
    """Return SQL that looks up the element of ``values`` at ``index_expr``."""
    return f"{constant(list(values), f'array<{element_type}>')}[{index_expr}]"


def string_literal(text: str) -> str:
    """Encode an arbitrary string as a safely escaped SQL constant."""
    return by_slot([text], "string", "0")

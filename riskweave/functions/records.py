"""Unpivot multiple sets of aggregates, computed in a single scan, into rows."""

from collections.abc import Iterable, Mapping


def records(rows: Iterable[Mapping[str, str]]) -> str:
    """Return SQL for an array with one named struct per row, to be exploded with ``inline``."""
    fields = (
        ", ".join(f"'{name}', {sql}" for name, sql in row.items()) for row in rows
    )
    return f"array({', '.join(f'named_struct({row})' for row in fields)})"

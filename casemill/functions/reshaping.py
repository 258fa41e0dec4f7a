"""Unpivoting of columns into rows."""

from collections.abc import Iterable, Sequence


def stack(rows: Iterable[Sequence[str]], *column_names: str) -> str:
    """Return SQL for a generator that yields `rows` of SQL expressions under `column_names`.

    Unlike `unpivot`, it can yield multiple value columns and preserves the input partitioning.
    Unlike the built-in SQL `stack`, it coerces the rows to a common type.
    """
    struct_fields = (
        ", ".join(map("{} AS {}".format, row, column_names)) for row in rows
    )
    return f"inline(array({', '.join(map('struct({})'.format, struct_fields))}))"

"""Sort specifications for ordering and comparing rows. Nulls always sort last."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """A column name and its sort direction."""

    name: str
    descending: bool = False


# A plain column name sorts ascending.
SortOrder = Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    """Return a descending sort key for the column."""
    return SortKey(name, descending=True)


def to_sort_keys(order: SortOrder) -> list[SortKey]:
    """Normalize a sort order to a list of ``SortKey`` objects."""
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def to_sort_columns(order: SortOrder) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy``."""
    return [
        (F.desc_nulls_last if key.descending else F.asc_nulls_last)(key.name)
        for key in to_sort_keys(order)
    ]


def sorts_after_sql(order: SortOrder, other_value_sql: Callable[[str], str]) -> str:
    """Build a SQL predicate that is true if the current row sorts strictly after another row.

    ``other_value_sql`` maps a column name to the SQL expression for the other row's value.
    """
    cases = []
    for key in to_sort_keys(order):
        left = f"`{key.name}`"
        right = other_value_sql(key.name)
        op = "<" if key.descending else ">"
        cases.append(
            f"WHEN NOT {left} <=> {right} THEN coalesce({left} {op} {right}, {left} IS NULL)"
        )
    return f"CASE {' '.join(cases)} ELSE false END"

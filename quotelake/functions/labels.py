"""Helpers for labeling rows with the names of the conditions they match."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in input order."""
    # Unlike array_compact, array_remove supports codegen, so the conditions are compiled rather than interpreted.
    label_exprs = (
        f"if({condition}, '{name}', '')" for name, condition in conditions.items()
    )
    return F.expr(f"array_remove(array({', '.join(label_exprs)}), '')")


def differing_fields(left: str, right: str, names: Sequence[str]) -> Column:
    """Return the ``names`` that differ between two struct columns. Null-safe; NaN equals NaN and -0.0 equals 0.0."""
    return matching_condition_names(
        {
            name: f"NOT ({left}.{quoted(name)} <=> {right}.{quoted(name)})"
            for name in names
        }
    )


def deduplicate_column_names(names: Iterable[str | None]) -> list[str]:
    """Make column names unique by appending the column index to empty names and case-insensitive duplicates."""
    unique_names: dict[str, str] = {}
    for index, raw_name in enumerate(names):
        name = raw_name or f"_c{index}"
        while name.lower() in unique_names:
            name = f"{name}_{index}"
        unique_names[name.lower()] = name
    return list(unique_names.values())

"""Column expressions for array columns such as links, hashtags and job terms."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    expr,
    from_json,
    length,
    lit,
    lower,
    split,
    transform,
    when,
)

_SEPARATOR = ", "


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lowercase_elements(values: Column | str) -> Column:
    """Lowercase every element. Null elements become ``''`` and a null array becomes empty."""
    lowercased = transform(values, lambda value: coalesce(lower(value), lit("")))
    return coalesce(lowercased, array())


def distinct_lowercase_elements(values: Column | str) -> Column:
    """Return the distinct lowercased elements, excluding null and ``''``."""
    return array_distinct(array_remove(lowercase_elements(values), ""))


def join_list(values: Column | str) -> Column:
    """Join the elements with a comma and a space; an empty array yields ``''``."""
    return array_join(values, _SEPARATOR)


def split_list(joined: Column | str) -> Column:
    """Split a string produced by ``join_list``; null and ``''`` yield an empty array."""
    return when(length(joined) > 0, split(joined, _SEPARATOR)).otherwise(array())


def filter_allowed_elements(column: str, allowed: Iterable[str]) -> Column:
    """Filter a string array to the elements in ``allowed``.

    An IN list compiles to a single hash set, whereas ``array_intersect`` rebuilds its set for every
    row. The values are hex-encoded so that no characters need escaping.
    """
    sql_literals = (
        ", ".join(f"string(X'{value.encode().hex()}')" for value in allowed) or "NULL"
    )
    return expr(f"filter(`{column}`, element -> element IN ({sql_literals}))")

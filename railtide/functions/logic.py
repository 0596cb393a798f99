"""SQL literals, lookups in small constant mappings, and multi-column predicates."""

from collections.abc import Iterable, Mapping

from railtide.functions import Sql


def quoted(text: str) -> Sql:
    """Escape and quote an arbitrary string as a SQL literal."""
    escaped = "".join(
        f"\\u{ord(character):04x}" if character in "\\'$" else character
        for character in text
    )
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> Sql:
    """Build an array of string literals."""
    return f"CAST(array({', '.join(map(quoted, values))}) AS ARRAY<STRING>)"


def is_in(value: Sql, allowed_values: Iterable[str]) -> Sql:
    """Check whether the value is in ``allowed_values``; false if that is empty."""
    literals = ", ".join(map(quoted, allowed_values))
    return f"({value} IN ({literals}))" if literals else "false"


def is_between(value: Sql, bounds: tuple[int, int]) -> Sql:
    """Check whether the value is between two integer bounds, inclusive."""
    return f"({value} BETWEEN {bounds[0]:d} AND {bounds[1]:d})"


def lookup(key: Sql, mapping: Mapping[str, Sql]) -> Sql:
    """Build a ``CASE`` expression that maps string keys to expressions; null if no key matches."""
    branches = " ".join(
        f"WHEN {quoted(case_key)} THEN {result}" for case_key, result in mapping.items()
    )
    return f"CASE {key} {branches} END"


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine the conditions with ``AND``; true if there are none."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def all_not_null(values: Iterable[Sql]) -> Sql:
    """Check whether all values are non-null. Zero and false count as present."""
    return all_of(f"{value} IS NOT NULL" for value in values)


def all_finite(values: Iterable[Sql]) -> Sql:
    """Check whether all values are finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return all_of(f"abs(double({value})) < double('inf')" for value in values)


def let(result: Sql, **bindings: Sql) -> Sql:
    """Bind named subexpressions in ``result`` so each is evaluated once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result

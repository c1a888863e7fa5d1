"""Quote and escape literals and identifiers for Spark SQL."""

import re
from collections.abc import Iterable

Sql = str
"""A Spark SQL expression string."""


def literal(value: str) -> Sql:
    """Build a string literal. Values with special characters are hex-encoded, so parser settings cannot affect them."""
    if re.fullmatch(r"[\w ,.:|<>%-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def is_in(expression: Sql, values: Iterable[str]) -> Sql:
    """Build an ``IN`` predicate over the given strings."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def identifier(name: str) -> Sql:
    """Quote a column or field name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def struct(**fields: Sql) -> Sql:
    """Build a struct with the given fields, in order."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def anchor_regex(regex: str) -> str:
    r"""Anchor a Java regex to the whole value. An unterminated ``\Q`` is closed so it cannot quote the anchor."""
    terminated = re.sub(
        r"(?s)(\\Q.*?)(?:\\E|\Z)|\\.",
        lambda match: rf"{match[1]}\E" if match[1] else match[0],
        regex,
    )
    return rf"\A(?:{terminated})\z"


def regexes_to_validate(regexes: Iterable[str]) -> list[str]:
    """List the patterns that must compile for :func:`fully_matches`: ``a)(b`` does only anchored, others only raw."""
    return [variant for regex in regexes for variant in (regex, anchor_regex(regex))]


def fully_matches(expression: Sql, regex: str) -> Sql:
    """Check that a regex matches the whole value. An alternation of plain words uses ``IN`` for predicate pushdown."""
    if re.fullmatch(r"\w+(?:\|\w+)*", regex):
        return is_in(expression, regex.split("|"))
    return f"{expression} RLIKE {literal(anchor_regex(regex))}"

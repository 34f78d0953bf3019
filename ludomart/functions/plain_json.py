"""A fast path for flat, compact JSON objects, which make up nearly all payloads.

Creating a JSON parser for each row costs several times more than the rest of a mart's per-row work.
An object is *plain* if it has no nested objects, escapes or whitespace between tokens, and its known
keys have values in the expected format. One regex validates this, and values are then extracted as
substrings. All other input falls back to :mod:`ludomart.functions.json_values`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class ValueFormat(NamedTuple):
    """A value's expected format: a regex, and a SQL template to extract it from ``{rest}``, the text after its key."""

    pattern: str
    cut: str


def _comma_separated(pattern: str) -> str:
    return f"{pattern}(?:,{pattern})*+"


_CHARACTERS = r'[^"\\\x00-\x1f]*'
_STRING = f'"{_CHARACTERS}"'
_LIST_STRING = r'"[^"\\\x00-\x1f,\]]+"'
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,8})"
_BOOLEAN = "(?:true|false)"
_SCALAR = rf"(?:{_STRING}|{_INTEGER_PATTERN}(?:\.[0-9]{{1,20}})?|{_BOOLEAN}|null)"

_NUMBER_TEXT = "substring_index(substring_index({rest}, ',', 1), '}}', 1)"
_LIST_ELEMENTS = (
    """split(replace(substr(substring_index({rest}, ']', 1), 2), '"'), ',')"""
)

TEXT = ValueFormat(_STRING, """substr(substring_index({rest}, '"', 2), 2)""")
INTEGER = ValueFormat(_INTEGER_PATTERN, f"try_cast({_NUMBER_TEXT} AS INT)")
MONEY = ValueFormat(
    rf"{_INTEGER_PATTERN}(?:\.[0-9]{{1,4}})?",
    f"try_cast({_NUMBER_TEXT} AS DECIMAL(18,4))",
)
TEXT_LIST = ValueFormat(
    rf"\[(?:{_comma_separated(_LIST_STRING)})?\]", f"array_remove({_LIST_ELEMENTS}, '')"
)
BOOLEAN_LIST = ValueFormat(
    rf"\[{_comma_separated(_BOOLEAN)}\]",
    f"try_cast({_LIST_ELEMENTS} AS ARRAY<BOOLEAN>)",
)


def is_plain_json(json_expr: str, formats: Mapping[str, ValueFormat]) -> str:
    """Return a predicate for a plain object in which each key in ``formats`` is absent or matches its format."""
    known_member = "|".join(
        f'{key}":{value_format.pattern}' for key, value_format in formats.items()
    )
    unknown_member = rf'(?!(?:{"|".join(formats)})")\w+":(?:{_SCALAR}|\[(?:{_comma_separated(_SCALAR)})?\])'
    members = _comma_separated(f'"(?:{known_member}|{unknown_member})')
    return rf"{json_expr} RLIKE r'\A\{{{members}\}}\z'"


def value(json_expr: str, key: str, value_format: ValueFormat) -> str:
    """Extract the value of ``key`` from a plain object, or null if absent. For duplicate keys, the last value wins."""
    key_prefix = f'"{key}":'
    remainder = f"substring_index({json_expr}, '{key_prefix}', -1)"
    return f"IF(contains({json_expr}, '{key_prefix}'), {value_format.cut.format(rest=remainder)}, NULL)"


def skeleton(json_expr: str) -> str:
    """Reduce plain values in any string to minimal placeholders, preserving keys, value types and JSON validity."""
    value_pattern = (
        rf'("){_CHARACTERS}(")|([1-9])[0-9]*|(\[){_comma_separated(_SCALAR)}(\])'
    )
    return rf"""regexp_replace({json_expr}, r'":(?<=\w":)(?:{value_pattern})', '":$1$2$3$4$5')"""

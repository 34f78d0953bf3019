"""Strictly typed extractors for JSON sent by clients.

Spark's built-in casts are lenient: they convert objects to strings and ``true`` to 1, and round
decimals. These extractors return null on a type mismatch and never raise on bad input.

Each extractor takes the name of a column added by :func:`with_parsed_json` and a dotted path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def with_parsed_json(df: DataFrame, **json_exprs: str) -> DataFrame:
    """Parse each of ``json_exprs`` into a column named by its keyword; null unless it is exactly one JSON object.

    Spark stops parsing after the first value, so it accepts ``{"a": 1} junk``. To reject trailing content,
    the input is parsed as the first element of an array whose second element must be the input's hash.

    For duplicate keys, the last value wins. Spark accepts duplicate keys only with a session
    config, which is enabled here and must stay enabled while the DataFrame is in use.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS, "true")

    def parse_with_hash(json_expr: str) -> str:
        parsed_array = (
            f"try_parse_json(concat('[', {json_expr}, ',', xxhash64({json_expr}), ']'))"
        )
        return rf"IF(startswith(ltrim(' \t\r\n', {json_expr}), '{{'), {parsed_array}, NULL)"

    def extract_document(name: str) -> str:
        hash_matches = (
            f"try_variant_get(_list_{name}, '$[1]', 'bigint') = xxhash64(_text_{name})"
        )
        return f"IF({hash_matches}, variant_get(_list_{name}, '$[0]'), NULL) AS {name}"

    raw_df = df.selectExpr(
        "*", *(f"{json_expr} AS _text_{name}" for name, json_expr in json_exprs.items())
    )
    parsed_df = raw_df.selectExpr(
        "*",
        *(f"{parse_with_hash(f'_text_{name}')} AS _list_{name}" for name in json_exprs),
    )
    return parsed_df.selectExpr(*df.columns, *map(extract_document, json_exprs))


def quote_numbers(json_expr: str) -> str:
    """Quote each JSON number so that parsing preserves its original formatting. Malformed JSON stays malformed."""
    number_pattern = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})(?=[ \t\r\n]*+[,\]}}])'
    return f"""regexp_replace({json_expr}, r'{number_pattern}', '$1"$2"')"""


def extract_raw_json(json_expr: str, document: str, key: str) -> str:
    """Extract a top-level ``key`` as JSON (null for JSON null), copying objects and arrays verbatim from ``json_expr``.

    The input is scanned in chunks that each end at a bracket outside string literals, tracking the nesting depth.
    """
    chunks = (
        rf"""regexp_extract_all({json_expr}, r'\G(?:{_STRING}|[^"{{}}\[\]]++)*+.', 0)"""
    )
    is_value_start = rf"""run RLIKE r'(?:\A|,)\s*+"{key}"\s*+:\s*+[{{\[]\z'"""
    raw_value = f"""aggregate({chunks}, struct(0 AS depth, false AS inside, string(NULL) AS value), (so_far, run) -> struct(
        so_far.depth + IF(right(run, 1) IN ('{{', '['), 1, -1) AS depth,
        IF(so_far.depth = 1, {is_value_start}, so_far.inside) AS inside,
        CASE WHEN so_far.depth = 1 AND {is_value_start} THEN right(run, 1)
             WHEN so_far.depth > 1 AND so_far.inside THEN so_far.value || run ELSE so_far.value END AS value)).value"""
    value = _variant_get(document, key, "variant")
    is_nested = f"left({_variant_type(document, key)}, 1) IN ('O', 'A')"
    return f"IF(is_variant_null({value}), NULL, coalesce(IF({is_nested}, {raw_value}, NULL), to_json({value})))"


def _variant_get(document: str, path: str, data_type: str) -> str:
    return f"try_variant_get({document}, '$.{path}', '{data_type}')"


def _variant_type(document: str, path: str) -> str:
    return f"schema_of_variant({_variant_get(document, path, 'variant')})"


def _is_scalar(string_expr: str, type_expr: str) -> str:
    # Only strings that look like an object or array need the more expensive type check.
    return f"left({string_expr}, 1) NOT IN ('{{', '[') OR {type_expr} = 'STRING'"


def unquoted_long(document: str, path: str) -> str:
    """Extract an unquoted 64-bit integer."""
    return f"IF({_variant_type(document, path)} = 'BIGINT', {_variant_get(document, path, 'bigint')}, NULL)"


def string(document: str, path: str) -> str:
    """Extract a JSON string without coercing other types."""
    return f"IF({_variant_type(document, path)} = 'STRING', {_variant_get(document, path, 'string')}, NULL)"


def text(document: str, path: str) -> str:
    """Extract a string, number or boolean as a string."""
    value = _variant_get(document, path, "string")
    return f"IF({_is_scalar(value, _variant_type(document, path))}, {value}, NULL)"


def integer(document: str, path: str) -> str:
    """Extract a quoted or unquoted 32-bit integer."""
    return rf"try_cast(regexp_substr({_variant_get(document, path, 'string')}, r'\A-?[0-9]+\z') AS INT)"


def money(document: str, path: str) -> str:
    """Extract a quoted or unquoted decimal, truncated toward zero to four decimal places.

    Digits past the 20th decimal place are dropped first; otherwise the cast would round trailing nines up.
    """
    pattern = r"\A-?[0-9]+(\.[0-9]{20}(?=[0-9]+\z)|(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?\z)"
    decimal_text = (
        f"regexp_substr({_variant_get(document, path, 'string')}, r'{pattern}')"
    )
    return f"CAST((try_cast({decimal_text} AS DECIMAL(34,20)) DIV 0.0001) * 0.0001 AS DECIMAL(18,4))"


def text_list(document: str, path: str) -> str:
    """Extract an array of strings, preserving order; non-scalar elements become null."""
    is_scalar = _is_scalar("CAST(entry AS STRING)", "schema_of_variant(entry)")
    return f"transform({_variant_get(document, path, 'array<variant>')}, entry -> IF({is_scalar}, CAST(entry AS STRING), NULL))"


def boolean_list(document: str, path: str) -> str:
    """Extract an array that contains only booleans and nulls."""
    is_boolean_array = (
        f"{_variant_type(document, path)} IN ('ARRAY<BOOLEAN>', 'ARRAY<VOID>')"
    )
    return f"IF({is_boolean_array}, {_variant_get(document, path, 'array<boolean>')}, NULL)"

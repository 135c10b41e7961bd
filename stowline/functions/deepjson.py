"""Support for JSON that exceeds Spark's parser limits on depth or on number, key or string length.

The parser rejects such text as if it were malformed. This module validates it without recursion
and *escapes* anything over a limit as marker strings, which the parser accepts.
These expressions are slow, and meant only as a fallback when parsing fails. They are part of
every plan that reads JSON, so they are written as SQL, which takes a single call to build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

PARSER_LIMIT = 1000
_ESCAPE_DEPTH = 500
_NAME_LIMIT, _STRING_LIMIT = 50_000, 20_000_000

_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_LONG_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|[-+.0-9eE]{{1,900}}+(?![-+.0-9eE]))*+)([-+.0-9eE]++)'
)
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'
_ESCAPE_MARKER = "folded-json-7d1f0c9a"

# Applied in order, these rewrites reduce the text to brackets, values (=), array separators (,)
# and object separators (;). Invalid syntax leaves characters behind that fail validation.
_REDUCTIONS = (
    (_STRING, '""'),
    ("[=;]", "!"),
    (_SCALAR, "="),
    (r'""[ \t\n\r]*+:', ";"),
    ('""', "="),
    (r"[ \t\n\r]++", ""),
    (r"(?<![{,]);|\{(?![;}])", "!"),
    (r"\[\]|\{\}", "="),
    (r"(?<=\{);|,(?=;)", ""),
)
_VALUES = r"\A[\[{]*+=[\]}]*+(?:[,;][\[{]*+=[\]}]*+)*+\z"

# Track open brackets in a stack, innermost first. It becomes null if a symbol mismatches the top.
_IS_WELL_NESTED = f"""symbols -> symbols rlike r'{_VALUES}' and '' <=> aggregate(
    regexp_extract_all(symbols, '[^=]', 0), '', (opened, symbol) -> case
        when symbol in ('[', '{{') then symbol || opened
        when substr(opened, 1, 1) || symbol in ('[]', '{{}}') then substr(opened, 2)
        when substr(opened, 1, 1) || symbol in ('[,', '{{;') then opened end)"""

# Split the text wherever it crosses the depth limit. Every second segment exceeds it and is escaped.
_ESCAPE_DEEP_VALUES = f"""pieces -> aggregate(
    pieces,
    struct(0 as depth, 0 as passed, array(0) as cuts),
    (seen, piece) -> named_struct(
        'depth', seen.depth + int(piece in ('[', '{{')) - int(piece in (']', '}}')),
        'passed', seen.passed + 1,
        'cuts', case
            when seen.depth = {_ESCAPE_DEPTH} and piece in ('[', '{{')
                then concat(seen.cuts, array(seen.passed))
            when seen.depth = {_ESCAPE_DEPTH + 1} and piece in (']', '}}')
                then concat(seen.cuts, array(seen.passed + 1))
            else seen.cuts end),
    seen -> array_join(transform(
        transform(seen.cuts, (cut, n) -> array_join(
            slice(pieces, cut + 1, coalesce(get(seen.cuts, n + 1), seen.passed) - cut), '')),
        (segment, n) -> if(n % 2 = 0, segment, '"{_ESCAPE_MARKER}<' || hex(segment) || '>{_ESCAPE_MARKER}"')), ''))"""

# An oversized string becomes an array of hex chunks. So does an oversized key, whose chunks are
# stored in an extra field that sorts just before the field holding the original value.
_HEX_CHUNKS = f"""
    '["{_ESCAPE_MARKER}[' || regexp_replace(hex(token), '.{{1000000}}', '$0","') || ']{_ESCAPE_MARKER}"]'"""
_ESCAPE_LONG_STRINGS = f"""json -> array_join(transform(
    regexp_extract_all(json, r'{_STRING}(?:\\s*+:)?|[^"]++', 0),
    token -> case
        when octet_length(token) <= {_NAME_LIMIT} or not startswith(token, '"') then token
        when endswith(token, ':')
            then printf('"{_ESCAPE_MARKER}#%1$s":%2$s,"{_ESCAPE_MARKER}#%1$s+":', md5(token), {_HEX_CHUNKS})
        when octet_length(token) > {_STRING_LIMIT} then {_HEX_CHUNKS}
        else token end), '')"""
_UNESCAPE_LONG_STRINGS = rf"""json -> array_join(transform(
    split(json, r'(?:"{_ESCAPE_MARKER}#\w++":)?\["{_ESCAPE_MARKER}\[|\]{_ESCAPE_MARKER}"\](?:,"{_ESCAPE_MARKER}#\w++\+":)?'),
    (segment, n) -> if(n % 2 = 0, segment, string(unhex(replace(segment, '","'))))), '')"""

_UNESCAPE_VALUES = f"""json -> array_join(transform(
    split(regexp_replace(json, '"{_ESCAPE_MARKER}=([^"]++)"', '$1'), '"{_ESCAPE_MARKER}<|>{_ESCAPE_MARKER}"'),
    (segment, n) -> if(n % 2 = 0, segment, string(unhex(segment)))), '')"""


def _apply_sql_lambdas(value: Column, *sql_lambdas: str) -> Column:
    """Apply a chain of SQL lambdas to a value, in order."""
    values = array(value)
    for sql_lambda in sql_lambdas:
        values = call_function("transform", values, expr(sql_lambda))
    return values[0]


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any size and depth."""
    reduced = "json"
    for pattern, replacement in _REDUCTIONS:
        reduced = f"regexp_replace({reduced}, r'{pattern}', '{replacement}')"
    return _apply_sql_lambdas(text, f"json -> {reduced}", _IS_WELL_NESTED)


def escape_oversized(text: Column) -> Column:
    """Replace anything in valid JSON text that exceeds the parser's limits with marker strings."""
    escaped_numbers = (
        f"""regexp_replace(json, r'{_LONG_NUMBER}', '$1"{_ESCAPE_MARKER}=$2"')"""
    )
    tokenize = (
        f"json -> regexp_extract_all({escaped_numbers}, r'{_BRACKET_OR_CONTENT}', 0)"
    )
    return _apply_sql_lambdas(text, tokenize, _ESCAPE_DEEP_VALUES, _ESCAPE_LONG_STRINGS)


def unescape_oversized(text: Column) -> Column:
    """Restore the original JSON for the marker strings produced by ``escape_oversized``."""
    return _apply_sql_lambdas(text, _UNESCAPE_LONG_STRINGS, _UNESCAPE_VALUES)
